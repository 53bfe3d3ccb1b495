"""Merge the links found by each task into connected components without materializing all pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import Scratch, passing_checkpoints


class UnionFind:
    """Union-find over the rows of a batch, used to reduce their links to a spanning forest."""

    def __init__(self, members: pa.Array) -> None:
        encoded = members.dictionary_encode()
        self._members = encoded.dictionary
        self._node = encoded.indices.to_numpy()
        self._parent = np.arange(len(self._members))

    def _roots(self, nodes: np.ndarray) -> np.ndarray:
        roots = self._parent[nodes]
        while ((parents := self._parent[roots]) != roots).any():
            self._parent[nodes] = roots = parents
        return roots

    def link(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Merge the sets of the members at each pair of row indices in ``src`` and ``dst``."""
        src, dst = self._node[src], self._node[dst]
        while len(src):
            src, dst = self._roots(src), self._roots(dst)
            src, dst = src[src != dst], dst[src != dst]
            np.minimum.at(self._parent, np.maximum(src, dst), np.minimum(src, dst))

    def edges(self) -> list[pa.Array]:
        """Return the non-root members and their roots as parallel arrays."""
        nodes = np.arange(len(self._parent))
        roots = self._roots(nodes)
        return [
            self._members.take(endpoints[nodes != roots])
            for endpoints in (nodes, roots)
        ]


def propagate_component_min(
    members: DataFrame, links: DataFrame, scratch: Scratch
) -> DataFrame:
    """Set each ``member``'s ``first`` to the minimum in its connected component.

    ``links`` is an edge list with columns ``member`` and ``root``. Members with one copy and no
    links are omitted because they have no duplicates.
    """
    with passing_checkpoints():
        components = connected_components(links, "member", "root").drop("size")
        assignments = scratch.checkpoint(
            members.join(
                components.withColumnRenamed("node", "member"), "member", "left"
            )
            .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
            .withColumn("component", F.coalesce("component", "member"))
        )
    minimums = scratch.checkpoint(
        assignments.groupBy("component").agg(F.min("first").alias("first"))
    )
    return lookup_join(
        assignments.drop("first"), minimums, ["component"], "inner"
    ).drop("component")
