"""Mix possibly overlapping sources to target weights by upsampling and downsampling documents."""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate, cycle, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.llm.quotas import (
    Pattern,
    Source,
    compute_capped_targets,
    solve_min_cost_flow,
)
from tallyhouse.llm.staging import wrap_with_row_id, unwrap_record
from tallyhouse.operators.frames import create_small_df
from tallyhouse.operators.running import compute_running_sums

# Maximum number of source combinations in a mix. Bounds the data collected and broadcast.
MAX_PATTERNS = 200_000

_PATTERN_SCHEMA = (
    "pattern string, number int, before long, pattern_size long, mean_size double, "
    "stretches array<struct<source: string, low: long, high: long>>"
)
_SOURCE_SCHEMA = "source string, source_size long, target double, routed long"


class MixResult(NamedTuple):
    """The result of ``mix_sources``.

    Attributes:
        sources: One row per ``source`` with its ``source_size``, ``target`` and allocated size
            (``routed``), which falls short only when overlapping sources cannot all meet their
            targets.
    """

    wrapped: DataFrame
    sources: DataFrame

    def decisions(self) -> DataFrame:
        """Return one row per document with its ``size``, ``copies`` and ``counts_for``.

        ``counts_for`` lists the source that each copy is attributed to.
        """
        uses = F.col("uses")
        return unwrap_record(
            self.wrapped, size=F.col("size"), copies=F.size(uses), counts_for=uses
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset, with one row per sampled copy of a document."""
        return unwrap_record(self.wrapped.select("record", F.explode("uses")))


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    count = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(count, F.lit(0)).cast("long")


def _collect_bounded(df: DataFrame) -> list[Row]:
    rows = df.limit(MAX_PATTERNS + 1).collect()
    if len(rows) > MAX_PATTERNS:
        raise ValueError(f"a mix has at most {MAX_PATTERNS} combinations of sources")
    return rows


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source_col: str = "source"
) -> dict[Source, float]:
    """Assign weights round-robin to the sources, sorted by name with null last."""
    names = [name for (name,) in _collect_bounded(docs.select(source_col).distinct())]
    return dict(
        zip(sorted(names, key=lambda name: (name is None, name)), cycle(weights))
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    sources: Column,
    size: Column,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
) -> MixResult:
    """Compute how many copies of each document to sample so that sources match their weights.

    The budget, ``share`` times the total size, is split among sources by weight, with each capped
    at ``max_repeats`` times its own size. A minimum-cost flow determines how much each source
    combination (pattern) contributes to each of its sources. A pattern's documents are placed on a
    ring in seeded order, its sources are assigned consecutive intervals, and a document is sampled
    each time an interval covers its midpoint. No document repeats until its pattern is exhausted,
    and each interval boundary is off by at most half a document.

    Null is treated as a regular source. Documents with no size, no sources or only unweighted
    sources are not sampled. Duplicate rows count as separate documents. Copy counts are
    deterministic for the same ids and sizes, regardless of partitioning. Empty input produces an
    empty mix. Other columns are materialized and joined back, so select only those needed.

    Args:
        sources: Array of the sources that a document belongs to.
        size: Document size in words or tokens.
    """
    spark = docs.sparkSession
    distinct_sources = F.array_distinct(
        F.coalesce(sources.cast("array<string>"), F.array())
    )
    keyed_df = wrap_with_row_id(
        docs,
        pattern=F.to_json(F.sort_array(distinct_sources)),
        size=F.greatest(size.cast("long"), F.lit(0)),
        draw=F.xxhash64(F.lit(seed), id_col) / 2.0**64 + 0.5,
    )
    totals = sorted(
        _collect_bounded(keyed_df.groupBy("pattern").agg(F.sum("size"), F.count("*")))
    )
    pattern_sizes: dict[Pattern, int] = {
        tuple(json.loads(name)): total for name, total, _ in totals
    }
    source_sizes: Counter[Source] = Counter()
    for pattern, total in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, total))

    caps = {source: max_repeats * total for source, total in source_sizes.items()}
    targets = compute_capped_targets(share * sum(pattern_sizes.values()), weights, caps)
    flow = solve_min_cost_flow(
        pattern_sizes,
        {name: round(target) for name, target in targets.items()},
        max_repeats,
    )

    layout, offset = [], 0
    for pattern_id, ((name, total, count), pattern) in enumerate(
        zip(totals, pattern_sizes)
    ):
        bounds = pairwise(
            accumulate((flow[source][pattern] for source in pattern), initial=0)
        )
        intervals = [
            (source, low, high) for source, (low, high) in zip(pattern, bounds)
        ]
        layout.append((name, pattern_id, offset, total, total / count, intervals))
        offset += total
    source_stats = [
        (name, source_sizes[name], target, flow[name].total())
        for name, target in targets.items()
    ]
    assignments = _sample_rows(
        keyed_df.drop("record"),
        F.broadcast(create_small_df(spark, layout, _PATTERN_SCHEMA)),
    )
    return MixResult(
        keyed_df.join(assignments, "row"),
        create_small_df(spark, source_stats, _SOURCE_SCHEMA),
    )


def _sampling_position() -> Column:
    """Return the sort key: the uniform ``draw``, moved away from boundaries for long documents.

    A long document stays on the same side of every interval boundary, but as far from them as
    possible. This leaves short documents at the boundaries, which reduces rounding error.
    """
    draw = F.col("draw")
    ring_size = F.greatest("pattern_size", F.lit(1))
    bounds = F.transform(
        "stretches", lambda interval: interval["high"] % ring_size / ring_size
    )
    lower = F.array_max(F.filter(bounds, lambda bound: (bound > 0) & (bound <= draw)))
    upper = F.array_min(F.filter(bounds, lambda bound: bound > draw))
    return (
        F.when(F.col("size") <= 2 * F.col("mean_size"), draw)
        .when(lower.isNull(), draw - 1)
        .when(upper.isNull(), draw + 1)
        .otherwise((lower + upper) / 2)
    )


def _sample_rows(df: DataFrame, layout: DataFrame) -> DataFrame:
    """Return each ``row`` id with a ``uses`` array holding the source of each sampled copy."""
    sort_cols = [F.col(name) for name in ("number", "draw", "size", "row")]
    positions = (
        df.join(layout, "pattern")
        .withColumn("draw", _sampling_position())
        .select(*sort_cols)
    )
    ring = compute_running_sums(
        positions, sort_cols, {"through": F.col("size")}
    ).rows.join(layout, "number")
    midpoint = F.col("through") - F.col("before") - F.shiftright("size", 1) - 1

    def count_copies_before(position: Column) -> Column:
        ring_size = F.greatest("pattern_size", F.lit(1))
        return F.call_function(
            "div", position - midpoint + ring_size - 1, ring_size
        ).cast("int")

    def assign_copies(interval: Column) -> Column:
        count = count_copies_before(interval["high"]) - count_copies_before(
            interval["low"]
        )
        return F.array_repeat(
            interval["source"], F.when(F.col("size") > 0, count).otherwise(0)
        )

    return ring.select(
        "row", F.flatten(F.transform("stretches", assign_copies)).alias("uses")
    )
