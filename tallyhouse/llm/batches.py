"""Helpers for running NumPy and Arrow code on executors in size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial, wraps
from importlib.resources import files
from itertools import pairwise
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.sources.files import resolve_hadoop_path
from tallyhouse.sources.scratch import scratch_folder

Batches = Iterator[pa.RecordBatch]
Loaded = TypeVar("Loaded")

CHUNK_BYTES = 4 << 20
# Word-level processing uses more than ten times the input text size in memory.
_TEXT_BYTES_PER_STEP = CHUNK_BYTES // 2

# Spark's defaults (4,096 rows and 64 MB) suit small rows. With full documents, each task holds
# several on-heap and off-heap buffers of tens of MB, and the executor never releases that memory.
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": "448k",
}
# Limit the size of the batches returned by Python workers for the same reason.
_RESULT_BATCH_BYTES = 448 << 10

_contexts_with_library: WeakSet[SparkContext] = WeakSet()

# Maps each ``kept_while_used`` cache in this process to whether the current task has accessed it.
_asked: dict[Callable, bool] = {}


def ship_library(spark: SparkSession) -> None:
    """Ship this package's source to the executors so it does not need to be installed there."""
    if spark.sparkContext in _contexts_with_library:
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        pending = [("tallyhouse", files("tallyhouse"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                zip_file.writestr(name, entry.read_bytes())
    path = f"{scratch_folder(spark, 'library')}.zip"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    file_system.deleteOnExit(hadoop_path)
    spark.sparkContext.addPyFile(file_system.makeQualified(hadoop_path).toString())
    _contexts_with_library.add(spark.sparkContext)


def _prepare_executors(spark: SparkSession) -> Callable[[Iterable, Callable], Iterator]:
    """Ship the library, configure small batches, and return a function that coalesces them.

    Evaluation is lazy, so the settings stay on the session. Values set by the caller are kept.
    """
    ship_library(spark)
    for name, value in _SMALL_BATCH_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return partial(
        _coalesce_batches,
        int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")),
    )


def _coalesce_batches(most_rows: int, parts: Iterable, concat: Callable) -> Iterator:
    """Concatenate consecutive arrays or batches up to ``CHUNK_BYTES`` and ``most_rows`` if > 0."""
    buffer, num_bytes, num_rows = [], 0, 0
    for part in parts:
        if buffer and (
            num_bytes + part.nbytes > CHUNK_BYTES
            or 0 < most_rows < num_rows + len(part)
        ):
            combined = concat(buffer) if buffer[1:] else buffer[0]
            buffer = []
            num_bytes = 0
            num_rows = 0
            yield combined
        buffer = [*buffer, part]
        num_bytes = num_bytes + part.nbytes
        num_rows = num_rows + len(part)
    if buffer:
        yield concat(buffer) if buffer[1:] else buffer[0]


def kept_while_used(load: Callable[[str], Loaded]) -> Callable[[str], Loaded]:
    """Cache a file loader's latest result per worker, evicting it when a task does not use it.

    Workers are reused across jobs and would otherwise hold every operator's vocabulary at once.
    """
    cached_load = lru_cache(maxsize=1)(load)

    @wraps(load)
    def wrapper(file: str) -> Loaded:
        _asked[cached_load] = True
        if not cached_load.cache_info().currsize:
            _release_unused_memory()
        return cached_load(file)

    return wrapper


def _release_unused_memory() -> None:
    for cached_load, was_accessed in list(_asked.items()):
        if not was_accessed:
            cached_load.cache_clear()
    pa.default_memory_pool().release_unused()
    # The system pool uses the C allocator, which also retains memory freed by NumPy and tokenizers.
    pa.system_memory_pool().release_unused()


def _split_results_and_release_memory(results: Iterable) -> Iterator:
    """Yield a task's results in small batches, then free unused memory, as workers are reused."""
    for result in results:
        batch_size = max(len(result) * _RESULT_BATCH_BYTES // max(result.nbytes, 1), 1)
        yield from (
            result[start : start + batch_size]
            for start in range(0, len(result), batch_size)
        )
    _release_unused_memory()
    _asked.update(dict.fromkeys(_asked, False))


def _release_memory_after_each(items: Iterable) -> Iterator:
    """Yield each item, releasing unused Arrow memory to the OS after it is processed."""
    for item in items:
        yield item
        pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply a function from this package to size-bounded batches using ``mapInArrow``."""
    coalesce_batches = _prepare_executors(df.sparkSession)
    return df.mapInArrow(
        lambda batches: _split_results_and_release_memory(
            func(
                _release_memory_after_each(coalesce_batches(batches, pa.concat_batches))
            )
        ),
        from_arrow_schema(schema),
    )


def sanitize_text(text_col: Column | str) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text_col, F.lit("")))


def map_texts(
    df: DataFrame, text_col: str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to each full text as an Arrow UDF. ``func`` never receives nulls."""
    coalesce_batches = _prepare_executors(df.sparkSession)

    @F.arrow_udf(result_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _split_results_and_release_memory(
            func(texts[start:stop].cast(pa.string()))
            for texts in coalesce_batches(batches, pa.concat_arrays)
            for start, stop in _release_memory_after_each(
                chunk_bounds(texts, _TEXT_BYTES_PER_STEP)
            )
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return text_udf.asNondeterministic()(sanitize_text(text_col))


def chunk_bounds(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> list[tuple[int, int]]:
    """Return row ranges of similar byte size, each at most ``chunk_bytes`` plus one text."""
    if not len(texts):
        return []
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    split_points = np.linspace(
        0, end_offsets[-1], -(-end_offsets[-1] // chunk_bytes) + 1
    )
    return list(
        pairwise(
            np.unique(np.searchsorted(end_offsets, split_points, side="right")).tolist()
        )
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by the integer ``key_cols`` so that no group spans two batches.

    Yields each batch with its group offsets, from 0 to the batch length.
    """
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        key_changed = np.any(
            [np.diff(batch[name].to_numpy()) != 0 for name in key_cols], axis=0
        )
        group_starts = np.append(0, np.flatnonzero(key_changed) + 1)
        if len(group_starts) > 1:
            yield batch[: group_starts[-1]], group_starts
        remainder = batch[group_starts[-1] :]
    if remainder is not None and len(remainder):
        yield remainder, np.array([0, len(remainder)])


def iter_groups(batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]) -> Batches:
    """Yield one batch per group from input sorted by the integer ``key_cols``."""
    for batch, offsets in align_batches_to_groups(batches, key_cols):
        for start, stop in pairwise(offsets.tolist()):
            yield batch[start:stop]


def rows_to_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert Python tuples to an Arrow record batch."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Rebuild an array from ``flatten_bytes`` output; ``data_type`` must be string or binary."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    output_offsets = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - output_offsets, lengths)
