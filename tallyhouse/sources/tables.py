"""Table snapshots made up of Parquet partition folders and merge-on-read patches."""

import hashlib
import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tallyhouse.operators.frames import create_small_df, union_by_name
from tallyhouse.operators.joins import join_null_safe, anti_join
from tallyhouse.session import shuffle_partitions, unsorted_writes
from tallyhouse.sources import files

PARTITION_COLUMN = "part"
# Tombstone column that marks a key as deleted in a patch.
DELETED = "_deleted"

_UNPARTITIONED_LABEL = "all"
_NULL_PARTITION_LABEL = "none"
_MAX_FOLDERS_PER_PARTITION = 16
# Files averaging below the small-file threshold are worth compacting, up to the target size.
_SMALL_FILE_BYTES = 8 << 20
_TARGET_FILE_BYTES = 128 << 20
# Zstandard halves hex keys, which Snappy cannot compress. Each open file buffers one row group.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": 32 << 20}

# Write folders created by this process. Cleanup never deletes any others.
_owned_writes: set[str] = set()


def remove_if_owned(spark: SparkSession, folder: str) -> bool:
    """Delete a write or partition folder if this process created it. Return True if deleted."""
    if _owned_writes.isdisjoint((folder, folder.rpartition("/")[0])):
        return False
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    return file_system.delete(hadoop_path, True)


class Layout(NamedTuple):
    """A table's partitioning scheme.

    Attributes:
        label: SQL expression that computes a row's partition label.
        small: Whether partitions stay small regardless of sales volume.
        time_column: The source column for time partitions, which are labelled by start date.
        unshuffled: Whether to skip the shuffle on write, so each task writes a file per partition.
    """

    label: str
    small: bool = False
    time_column: str | None = None
    unshuffled: bool = False


@dataclass(frozen=True)
class Table:
    """An immutable table snapshot. Writes return a new one, hidden from readers until committed.

    Attributes:
        layout: The partitioning scheme, or None for an unpartitioned table.
        partitions: Maps each partition label to its data folders, relative to ``root``.
        patches: Maps each patch folder, oldest first, to the labels of the partitions it affects.
            A patch holds upserts and deletes that are matched on ``key``.
    """

    spark: SparkSession
    root: str
    schema: StructType
    layout: Layout | None = None
    partitions: Mapping[str, list[str]] = field(default_factory=dict)
    patches: Mapping[str, list[str]] = field(default_factory=dict)
    key: Sequence[str] = ()

    @property
    def fingerprint(self) -> str:
        """A hash that identifies this snapshot by its partition and patch folders."""
        manifest = json.dumps({**self.partitions, **self.patches}, sort_keys=True)
        return hashlib.sha256(manifest.encode()).hexdigest()

    @property
    def patched_labels(self) -> set[str]:
        """The labels of the partitions affected by any patch."""
        return {label for labels in self.patches.values() for label in labels}

    @property
    def labels(self) -> set[str]:
        """The labels of all partitions."""
        return {*self.partitions, *self.patched_labels}

    def folders(self, labels: Collection[str] | None = None) -> list[str]:
        """List the data and patch folders of the given partitions, or of the whole table."""
        selected = self.labels if labels is None else set(labels)
        paths = [
            folder
            for label in sorted(selected)
            for folder in self.partitions.get(label, [])
        ]
        paths += [
            folder
            for folder, affected in self.patches.items()
            if selected & set(affected)
        ]
        return [f"{self.root}/{folder}" for folder in paths]

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table, with patches applied."""
        selected = self.labels if labels is None else set(labels)
        patched = selected & self.patched_labels
        unpatched_df = self.read_unpatched(selected - patched)
        if not patched:
            return unpatched_df
        changed_keys = union_by_name(
            patch.select(*self.key) for patch in self.read_patches()
        )
        unchanged_df = anti_join(self.read_unpatched(patched), changed_keys)
        upserts_df = self._latest_changes().filter(
            ~F.col(DELETED) & self._label().isin(*patched)
        )
        return union_by_name([unpatched_df, unchanged_df, upserts_df.drop(DELETED)])

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        """Read rows from ``start_date`` to ``end_date`` inclusive, with partition pruning."""
        if self.layout is None or self.layout.time_column is None:
            raise ValueError(f"{self.root} is not partitioned by time")
        starts = sorted(
            label
            for label in self.labels - {_NULL_PARTITION_LABEL}
            if label <= end_date.isoformat()
        )
        earliest = max(
            (start for start in starts if start <= start_date.isoformat()), default=""
        )
        event_time = F.col(self.layout.time_column)
        df = self.read([start for start in starts if start >= earliest])
        return df.filter(
            (event_time >= start_date) & (event_time < end_date + timedelta(days=1))
        )

    def read_unpatched(self, labels: Collection[str]) -> DataFrame:
        """Read the base data of the given partitions without applying patches."""
        folders = replace(self, patches={}).folders(labels)
        if not folders:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read_patches(self) -> list[DataFrame]:
        """Return one DataFrame per patch, oldest first."""
        reader = self.spark.read.schema(
            StructType([*self.schema, StructField(DELETED, BooleanType())])
        )
        return [reader.parquet(f"{self.root}/{folder}") for folder in self.patches]

    def labels_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition labels of the rows in ``df``."""
        return {label for (label,) in df.select(self._label()).distinct().collect()}

    def fragmented_labels(self) -> set[str]:
        """Return the labels of the partitions that have too many small files."""

        def is_fragmented(paths: Sequence[str]) -> bool:
            folders = [f"{self.root}/{folder}" for folder in paths]
            extra_files = (
                sum(len(files.list_names(self.spark, folder)) for folder in folders) - 1
            )
            sizes = (files.folder_size_bytes(self.spark, folder) for folder in folders)
            return extra_files > 0 and sum(sizes) < extra_files * _SMALL_FILE_BYTES

        return {
            label for label, paths in self.partitions.items() if is_fragmented(paths)
        }

    def without(self, labels: Collection[str]) -> "Table":
        """Return a snapshot with the given partitions dropped."""
        table = self if self.patched_labels.isdisjoint(labels) else self.compacted()
        remaining = {
            label: paths
            for label, paths in table.partitions.items()
            if label not in labels
        }
        return replace(table, partitions=remaining)

    def append(self, df: DataFrame, clustered: bool = False) -> "Table":
        """Write ``df`` to a new folder and return a snapshot with its rows appended.

        Partitions that exceed the folder limit are compacted into one folder each.

        Args:
            clustered: Whether ``df`` is already clustered by partition, which avoids a shuffle.
        """
        if self.patches:
            return self.compacted().append(df, clustered)
        write_id = self._begin_write()
        target = f"{self.root}/{write_id}"
        df = df.select(*self.schema.fieldNames())
        if self.layout is None:
            df.write.options(**_PARQUET_OPTIONS).parquet(target)
            written = {_UNPARTITIONED_LABEL: write_id}
        else:
            labelled_df = df.withColumn(PARTITION_COLUMN, self._label())
            labelled_df = (
                labelled_df
                if clustered or self.layout.unshuffled
                else self._cluster(labelled_df)
            )
            with unsorted_writes(labelled_df.sparkSession):
                labelled_df.write.options(**_PARQUET_OPTIONS).partitionBy(
                    PARTITION_COLUMN
                ).parquet(target)
            written = {
                unquote(name.partition("=")[2]): f"{write_id}/{name}"
                for name in files.list_names(self.spark, target)
            }
        updated = {
            label: [*self.partitions.get(label, []), path]
            for label, path in written.items()
        }
        to_compact = [
            label
            for label in updated
            if len(updated[label]) > _MAX_FOLDERS_PER_PARTITION
        ]
        return replace(self, partitions={**self.partitions, **updated}).compacted(
            to_compact
        )

    def patch(
        self, key: Sequence[str], delete: DataFrame, insert: DataFrame
    ) -> "Table":
        """Write only the changes, as a merge-on-read patch, and return the resulting snapshot."""
        columns = self.schema.fieldNames()
        write_id = self._begin_write()
        deletes_df = delete.select(
            *(name for name in columns if name in delete.columns)
        )
        changes_df = union_by_name(
            df.withColumn(DELETED, F.lit(df is deletes_df))
            for df in (insert.select(*columns), deletes_df)
        )
        changes_df.write.options(**_PARQUET_OPTIONS).parquet(f"{self.root}/{write_id}")
        (patch_df,) = replace(self, patches={write_id: []}).read_patches()
        if not (affected := sorted(self.labels_of(patch_df))):
            return self
        return replace(
            self, patches={**self.patches, write_id: affected}, key=list(key)
        )

    def with_one_patch(self) -> "Table":
        """Merge all patches into one and return the new snapshot."""
        write_id = self._begin_write()
        self._latest_changes().write.options(**_PARQUET_OPTIONS).parquet(
            f"{self.root}/{write_id}"
        )
        return replace(self, patches={write_id: sorted(self.patched_labels)})

    def compacted(self, labels: Collection[str] = ()) -> "Table":
        """Return a snapshot with each patched or listed partition compacted into one folder."""
        if not (to_compact := {*labels, *self.patched_labels}):
            return self
        if labels and self.layout is not None and self.layout.unshuffled:
            return self._combined(labels)
        df = self.read(to_compact)
        if self.layout is None:
            size = sum(
                files.folder_size_bytes(self.spark, folder) for folder in self.folders()
            )
            df = df.coalesce(size // _TARGET_FILE_BYTES + 1)
        return replace(self, patches={}).without(to_compact).append(df)

    def _combined(self, labels: Collection[str]) -> "Table":
        """Apply the patches, then coalesce each listed partition's files without a shuffle."""
        merged = self.compacted()

        def coalesce_partition(label: str) -> DataFrame:
            size = sum(
                files.folder_size_bytes(self.spark, folder)
                for folder in merged.folders([label])
            )
            file_count = sum(
                len(files.list_names(self.spark, folder))
                for folder in self.folders([label])
            )
            return merged.read([label]).coalesce(
                min(size // _TARGET_FILE_BYTES + 1, file_count)
            )

        if not (to_compact := sorted(merged.labels.intersection(labels))):
            return merged
        return merged.without(to_compact).append(
            union_by_name(map(coalesce_partition, to_compact))
        )

    def _begin_write(self) -> str:
        """Return a new write ID and register its folder under ``root`` as owned by this process."""
        write_id = uuid4().hex
        _owned_writes.add(f"{self.root}/{write_id}")
        return write_id

    def _latest_changes(self) -> DataFrame:
        def merge_patches(older: DataFrame, newer: DataFrame) -> DataFrame:
            return join_null_safe(
                older, newer.select(*self.key), self.key, "anti"
            ).union(newer)

        return reduce(merge_patches, self.read_patches())

    def _cluster(self, labelled_df: DataFrame) -> DataFrame:
        """Shuffle rows by partition label; large partitions are still split across tasks."""
        if self.layout.small:
            return labelled_df.repartition(
                shuffle_partitions(self.spark), PARTITION_COLUMN
            )
        return labelled_df.hint("rebalance", PARTITION_COLUMN)

    def _label(self) -> Column:
        if self.layout is None:
            return F.lit(_UNPARTITIONED_LABEL)
        value = F.expr(self.layout.label).cast("string")
        return F.when(value != "", value).otherwise(_NULL_PARTITION_LABEL)
