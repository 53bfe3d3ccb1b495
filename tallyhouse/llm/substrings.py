"""Remove all occurrences of long repeated substrings using a distributed suffix sort.

1. Each window of ``length`` bytes selects an anchor (a minimizer) from its leading positions based
   only on content, so identical windows select the same anchor. Adjacent windows usually share
   one, so there are few anchors. The suffixes at the anchors, each with its preceding bytes, form
   a sparse suffix array that covers every repeat.
2. A suffix whose leading bytes (its core) have a unique hash cannot repeat and is filtered out.
3. Each task sorts its suffixes and shuffles them as front-coded runs, bucketed by core.
4. Each bucket merges its runs with a loser tree and finds repeats from the common prefixes.

A hot core, one with too many suffixes for a single task, is not shuffled. Its distinct text
segments are reprocessed with denser anchors and therefore longer cores, until a core spans a full
window, which appears at most once per run. Hashes are used only for filtering and partitioning;
every match is confirmed by comparing bytes.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.batches import (
    Batches,
    rows_to_batch,
    chunk_bounds,
    iter_groups,
    map_batches,
    concat_ranges,
    sanitize_text,
)
from tallyhouse.llm.staging import (
    compute_once,
    hash_columns,
    unwrap_record,
    workspace,
    wrap_record,
)
from tallyhouse.llm.suffix_merge import (
    Suffix,
    decode,
    find_repeats,
    front_code,
    merge_runs,
)
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import lookup_join, build_bloom_filter
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import Scratch, checkpoint

_WINDOWS_PER_CHUNK = 1 << 18
_SUFFIXES_PER_SORT = 20_000
_SUFFIXES_PER_BUCKET = 50_000
_BUCKETS_PER_TASK = 4
# Cores with fewer suffixes than this do not justify another pass, regardless of bucket size.
_MIN_HOT_CORE_COUNT = 1_000
_NARROWING_FACTOR = 16
# Fibonacci hashing constant (2^64 / golden ratio). Mixes the eight bytes used to rank a position.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64((1 << 24) - 1)

_ANCHOR_SCHEMA = pa.schema(
    {"doc": pa.binary(), "start": pa.int32(), "core": pa.int64(), "anchor": pa.int64()}
)
_RUN_TYPE = pa.list_(
    pa.struct(
        {
            "shared": pa.int32(),
            "rest": pa.binary(),
            "context": pa.binary(),
            "doc": pa.binary(),
            "position": pa.int32(),
        }
    )
)
_SPAN_SCHEMA = pa.schema({"doc": pa.binary(), "start": pa.int32(), "stop": pa.int32()})
# A sort task emits three kinds of rows: locally repeated spans, segments to reprocess, and runs.
_SORTED_RUN_SCHEMA = pa.schema(
    [*_SPAN_SCHEMA, ("text", pa.binary()), ("bucket", pa.int32()), ("run", _RUN_TYPE)]
)
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
        "kept": pa.binary(),
    }
)


def _select_anchors(text: bytes, length: int, spread: int) -> Iterator[np.ndarray]:
    """Yield chunks of anchor positions, with how far their windows extend to the left and right.

    Each window selects the position with the minimum hash among its first ``spread`` positions.
    ``spread`` must be a power of two.
    """
    byte_mask = np.uint64((1 << 8 * min(length - spread + 1, 8)) - 1)
    padded = text + bytes(7)
    for offset in range(0, len(text) - length + 1, _WINDOWS_PER_CHUNK):
        num_windows = min(_WINDOWS_PER_CHUNK, len(text) - length + 1 - offset)
        byte_ngrams = np.ndarray(num_windows + spread - 1, "<u8", padded, offset, (1,))
        minimizers = (byte_ngrams & byte_mask) * _HASH_MULTIPLIER & ~_POSITION_MASK
        minimizers |= np.arange(len(byte_ngrams), dtype=np.uint64)
        for power in range(spread.bit_length() - 1):
            minimizers = np.minimum(
                minimizers[: -(1 << power)], minimizers[1 << power :]
            )
        bounds = np.concatenate(
            ([0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, [num_windows])
        )
        positions = (minimizers[bounds[:-1]] & _POSITION_MASK).astype(np.int64)
        yield np.array(
            [
                offset + positions,
                positions - bounds[:-1],
                bounds[1:] - 1 + length - positions,
            ],
            np.int32,
        )


def _hash_anchor_cores(length: int, spread: int, batches: Batches) -> Batches:
    """Yield the ``core`` hash and zero-based ``anchor`` index for each anchor in each segment."""
    core_length = length - spread + 1
    for batch in batches:
        for start, stop in chunk_bounds(batch["text"]):
            core_hashes = []
            for text in batch["text"][start:stop].to_pylist():
                positions = (
                    pos
                    for chunk in _select_anchors(text, length, spread)
                    for pos in chunk[0].tolist()
                )
                cores = (text[pos : pos + core_length] for pos in positions)
                core_hashes.append(
                    np.fromiter(map(xxh3_64_intdigest, cores), np.uint64)
                )
            counts = np.array([len(hashes) for hashes in core_hashes])
            segment_keys = batch.select(["doc", "start"]).take(
                np.arange(start, stop).repeat(counts)
            )
            anchor_cols = [
                np.concatenate(core_hashes).view(np.int64),
                concat_ranges(np.zeros_like(counts), counts),
            ]
            yield pa.record_batch([*segment_keys.columns, *anchor_cols], _ANCHOR_SCHEMA)


def _iter_marked_suffixes(
    length: int, spread: int, batches: Batches
) -> Iterator[tuple[Suffix, bool]]:
    """Yield the suffix at each marked anchor and whether its core is hot."""
    for batch in batches:
        for row in zip(*batch.select(["doc", "start", "text", "marks"]).columns):
            doc, start, text = (value.as_py() for value in row[:3])
            anchor_indices, hot_flags = np.divmod(np.sort(row[3].values.to_numpy()), 2)
            anchors = np.concatenate(
                list(_select_anchors(text, length, spread)), axis=1
            )
            for anchor in np.column_stack([anchors.T[anchor_indices], hot_flags]):
                pos, bytes_before, bytes_after, is_hot = anchor.tolist()
                context = text[pos - bytes_before : pos][::-1]
                yield Suffix(
                    text[pos : pos + bytes_after], context, doc, start + pos
                ), bool(is_hot)


def _merge_spans(spans: Iterable[tuple]) -> list[tuple]:
    """Merge overlapping or adjacent ``(*key, start, stop)`` spans that have the same key."""
    merged: list[tuple] = []
    for span in sorted(spans):
        if merged and merged[-1][:-2] == span[:-2] and span[-2] <= merged[-1][-1]:
            merged[-1] = (*merged[-1][:-1], max(span[-1], merged[-1][-1]))
        else:
            merged.append(span)
    return merged


def _get_suffix_span(suffix: Suffix) -> tuple[bytes, int, int]:
    return (
        suffix.doc,
        suffix.position - len(suffix.context),
        suffix.position + len(suffix.text),
    )


def _sort_into_runs(
    length: int, spread: int, buckets: int, batches: Batches
) -> Batches:
    core_length = length - spread + 1
    sort_key = attrgetter("text", "context")
    marked_suffixes = _iter_marked_suffixes(length, spread, batches)
    while chunk := list(islice(marked_suffixes, _SUFFIXES_PER_SORT)):
        hot_cores = {suffix.text[:core_length] for suffix, is_hot in chunk if is_hot}
        rows, repeated_spans, runs = [], [], defaultdict(list)
        for _, group in groupby(
            sorted((suffix for suffix, _ in chunk), key=sort_key), sort_key
        ):
            suffix, *duplicates = group
            if duplicates:
                repeated_spans += map(_get_suffix_span, (suffix, *duplicates))
            if suffix.text[:core_length] in hot_cores:
                doc, start, _ = _get_suffix_span(suffix)
                rows.append(
                    (doc, start, None, suffix.context[::-1] + suffix.text, None, None)
                )
            else:
                runs[xxh3_64_intdigest(suffix.text[:core_length]) % buckets].append(
                    suffix
                )
        rows += [(*span, None, None, None) for span in _merge_spans(repeated_spans)]
        rows += [
            (*[None] * 4, bucket, list(front_code(run))) for bucket, run in runs.items()
        ]
        yield rows_to_batch(rows, _SORTED_RUN_SCHEMA)


def _merge_buckets(length: int, core: int, batches: Batches) -> Batches:
    for bucket in iter_groups(batches, ["bucket"]):
        entries = zip(
            *(field.to_pylist() for field in bucket["run"].flatten().flatten())
        )
        run_sizes = bucket["run"].value_lengths().to_pylist()
        merged = merge_runs([decode(list(islice(entries, size))) for size in run_sizes])
        spans = [
            (
                suffix.doc,
                suffix.position - suffix.reach_back,
                suffix.position + suffix.reach_on,
            )
            for suffix in find_repeats(merged, length, core)
        ]
        yield rows_to_batch(_merge_spans(spans), _SPAN_SCHEMA)


def _mark_shared_anchors(
    segments: DataFrame, length: int, spread: int, core_limit: int, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Return each segment's anchors with a non-unique core, and the number of buckets they need.

    Each mark is encoded as ``2 * anchor_index + is_hot``. A core is hot if it would skew its
    bucket to twice the size of the others.
    """
    spark = segments.sparkSession
    with Scratch(spark) as temp_scratch:
        anchors_df = temp_scratch.checkpoint(
            map_batches(
                segments, partial(_hash_anchor_cores, length, spread), _ANCHOR_SCHEMA
            )
        )
        shared_cores_df = temp_scratch.checkpoint(
            anchors_df.groupBy("core").count().where(F.col("count") > 1)
        )
        num_suffixes = shared_cores_df.agg(F.sum("count")).first()[0] or 0
        num_partitions = shuffle_partitions(spark)
        num_buckets = num_partitions * max(
            num_suffixes // (num_partitions * _SUFFIXES_PER_BUCKET), _BUCKETS_PER_TASK
        )
        hot_threshold = min(
            max(num_suffixes // num_buckets, _MIN_HOT_CORE_COUNT), core_limit
        )
        is_hot = (F.col("count") > hot_threshold) & F.lit(spread > 1)
        mark = 2 * F.col("anchor") + is_hot.cast("long")
        marks_df = (
            lookup_join(anchors_df, shared_cores_df, ["core"], "inner")
            .groupBy("doc", "start")
            .agg(F.collect_set(mark).alias("marks"))
        )
        return scratch.checkpoint(marks_df), num_buckets


def _find_repeated_spans(texts: DataFrame, length: int, core_limit: int) -> DataFrame:
    """Return each ``doc`` with repeats and the possibly overlapping ``spans`` of repeated bytes."""
    if length < 1:
        raise ValueError("a repeat has at least one byte")
    num_partitions = shuffle_partitions(texts.sparkSession)
    segments_df = texts.where(F.octet_length("text") >= length).withColumn(
        "start", F.lit(0)
    )
    spread = 1 << max(2 * length // 3, 1).bit_length() - 1
    span_dfs = []
    with workspace(texts.sparkSession) as scratch:
        while not span_dfs or not segments_df.isEmpty():
            core_length = length - spread + 1
            marks_df, num_buckets = _mark_shared_anchors(
                segments_df, length, spread, core_limit, scratch
            )
            candidates_df = segments_df.where(
                build_bloom_filter(marks_df.select("doc"))
            )
            marked_df = lookup_join(candidates_df, marks_df, ["doc", "start"], "inner")
            sort_suffixes = partial(_sort_into_runs, length, spread, num_buckets)
            sort_output_df = scratch.checkpoint(
                map_batches(marked_df, sort_suffixes, _SORTED_RUN_SCHEMA)
            )
            runs_df = sort_output_df.where(F.col("bucket").isNotNull()).select(
                "bucket", "run"
            )
            shuffled_df = runs_df.repartitionById(
                num_partitions, "bucket"
            ).sortWithinPartitions("bucket")
            span_dfs.append(
                map_batches(
                    shuffled_df,
                    partial(_merge_buckets, length, core_length),
                    _SPAN_SCHEMA,
                )
            )
            span_dfs.append(
                sort_output_df.where(F.col("stop").isNotNull()).select(
                    *_SPAN_SCHEMA.names
                )
            )
            segments_df = sort_output_df.where(F.col("text").isNotNull()).select(
                "doc", "start", "text"
            )
            spread = max(spread // _NARROWING_FACTOR, 1)
        distinct_spans = F.collect_set(F.struct("start", "stop")).alias("spans")
        return checkpoint(union_by_name(span_dfs).groupBy("doc").agg(distinct_spans))


def _remove_spans(
    text: bytes, spans: list[dict], whole_characters: bool
) -> tuple[list[tuple], bytes]:
    removed_spans = _merge_spans((span["start"], span["stop"]) for span in spans)
    bounds = [0, *(bound for span in removed_spans for bound in span), len(text)]
    parts = [text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])]
    if removed_spans and whole_characters:
        parts = [part.decode(errors="ignore").encode() for part in parts]
    return removed_spans, b"".join(parts)


def _with_removal_result(
    docs: DataFrame, length: int, core_limit: int, text: str, whole_characters: bool
) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for start, stop in chunk_bounds(texts):
                rows = zip(texts[start:stop].to_pylist(), spans[start:stop].to_pylist())
                yield pa.array(
                    [
                        _remove_spans(doc_text, doc_spans or [], whole_characters)
                        for doc_text, doc_spans in rows
                    ],
                    _REMOVAL_RESULT_TYPE,
                )

    # Identical texts have identical spans, so the text hash is the join key and no id is needed.
    keyed_df = wrap_record(docs, text=sanitize_text(text).cast("binary"))
    keyed_df = keyed_df.withColumn("doc", compute_once(hash_columns("text")))
    spans_df = _find_repeated_spans(keyed_df.select("doc", "text"), length, core_limit)
    may_have_repeats = build_bloom_filter(spans_df.select("doc"))
    joined_df = lookup_join(
        keyed_df.where(may_have_repeats).drop("text"), spans_df, ["doc"]
    )
    removal_result = remove_spans_udf.asNondeterministic()(
        sanitize_text(F.col("record")[text]).cast("binary"), "spans"
    )
    unchanged_df = keyed_df.where(~may_have_repeats).select(
        "record", F.struct(F.array(), "text").cast(remove_spans_udf.returnType)
    )
    return joined_df.select("record", removal_result.alias("cut")).union(unchanged_df)


def find_repeated_substrings(
    docs: DataFrame, length: int = 400, text: str = "text", core_limit: int = 20_000
) -> DataFrame:
    """Find all bytes covered by a substring of ``length`` bytes that occurs more than once.

    Adds ``removed_spans``, the maximal ranges of such bytes as ``start`` and ``stop`` offsets in
    the UTF-8 text, and ``kept_bytes``, the remaining bytes. Every occurrence is marked, including
    repeats within one document, and matches never cross document boundaries. Duplicate rows match
    each other. Null text is treated as empty, and text shorter than ``length`` is kept in full.
    Other columns pass through; any with the same name as an output column is replaced.

    Args:
        core_limit: Maximum number of suffixes per core that a task merges. Does not affect results.
    """
    result_df = _with_removal_result(
        docs, length, core_limit, text, whole_characters=False
    )
    return unwrap_record(
        result_df, removed_spans=F.col("cut.spans"), kept_bytes=F.col("cut.kept")
    )


def remove_repeated_substrings(
    docs: DataFrame, length: int = 400, text: str = "text", core_limit: int = 20_000
) -> DataFrame:
    """Remove the spans found by ``find_repeated_substrings`` from each document's text.

    A character is removed entirely if any of its bytes is removed. Documents left empty or
    whitespace-only by the removal are dropped. Text without repeats, including null or empty
    text, is unchanged.
    """
    result_df = _with_removal_result(
        docs, length, core_limit, text, whole_characters=True
    )
    is_unchanged = F.size("cut.spans") == 0
    remaining_text = F.col("cut.kept").cast("string")
    record = F.when(is_unchanged, F.col("record")).otherwise(
        F.col("record").withField(text, remaining_text)
    )
    return unwrap_record(
        result_df.where(is_unchanged | remaining_text.rlike(r"\S")).select(
            record.alias("record")
        )
    )
