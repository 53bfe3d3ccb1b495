"""Store a tokenized corpus in files that support random access by document.

Each document is one frame of a seekable Zstandard file, stored as little-endian 16-bit token ids,
or 32-bit ids if the vocabulary requires them. The file's metadata records the token dtype and the
document ids. A Parquet manifest, written last, lists the files in order. Each task attempt writes
to a unique file name, so orphaned files from a lost executor are never listed or read.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    CHUNK_BYTES,
    Batches,
    rows_to_batch,
    chunk_bounds,
    unflatten_bytes,
    map_batches,
    sanitize_text,
)
from tallyhouse.llm.seekable import FrameReader, FrameWriter
from tallyhouse.llm.staging import workspace
from tallyhouse.llm.token_ids import ID_TYPE, encoder_for
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.running import compute_running_sums
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.files import exists, resolve_hadoop_path

_MANIFEST_SCHEMA = pa.schema(
    {
        "number": pa.int32(),
        "file": pa.string(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_FRAME_INDEX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "file": pa.string(),
        "start": pa.int64(),
        "frame": pa.int64(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    text_col: str = "text",
    doc_id_col: str = "doc_id",
    level: int = 1,
) -> DataFrame:
    """Write each document's token ids followed by ``end_id``, ordered by integer document id.

    Texts are not truncated, and a null or empty text produces only ``end_id``. Rows are not
    deduplicated: rows sharing an id are ordered by text hash, and null ids sort last. Empty input
    produces an empty manifest. Columns other than ``text_col`` and ``doc_id_col`` are ignored.

    Args:
        folder: The output directory, accessible to Spark and PyArrow. Must not contain a manifest.
        tokenizer_file: Path to a ``tokenizers`` file that every executor can read.
        level: The Zstandard compression level.

    Returns:
        The manifest: one row per ``file`` with its ``number``, ``n_documents``, ``n_tokens`` and
        ``start`` token offset in the corpus.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    sort_keys = [F.col("doc_id").asc_nulls_last(), "text_hash", "origin"]
    sorted_docs = (
        docs.select(
            F.col(doc_id_col).cast("long").alias("doc_id"),
            sanitize_text(text_col).alias("text"),
        )
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_file, _resolve_uri(spark, folder), tokenizer_file, end_id, level
    )
    with workspace(spark) as scratch:
        texts = sorted_docs.select(
            "doc_id", "text", F.spark_partition_id().alias("number")
        )
        file_stats = scratch.checkpoint(
            map_batches(texts, write_partition, _MANIFEST_SCHEMA)
        )
        running_totals = compute_running_sums(
            file_stats, [F.col("number")], {"start": F.col("n_tokens")}
        ).rows
        manifest = running_totals.withColumn(
            "start", F.col("start") - F.col("n_tokens")
        )
        manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, requested_docs: DataFrame | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` corpus offset, ``n_tokens`` and 32-bit ``ids``.

    A frame checksum mismatch fails the job with ``DamagedFileError``.

    Args:
        requested_docs: A DataFrame with a ``doc_id`` column. Only the frames of those documents are
            fetched and decompressed, once each. Ids not found in the files are ignored.
    """
    address = _resolve_uri(spark, folder)
    files = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    if requested_docs is not None:
        files_to_index = files.repartition(shuffle_partitions(spark))
        frame_index = map_batches(
            files_to_index, partial(_list_frames, address), _FRAME_INDEX_SCHEMA
        )
        matched_frames = join_null_safe(
            frame_index, requested_docs.select("doc_id").distinct(), ["doc_id"], "semi"
        )
        files = matched_frames.groupBy("file", "start").agg(
            F.collect_list("frame").alias("frames")
        )
    files_to_read = files.repartition(shuffle_partitions(spark))
    return map_batches(files_to_read, partial(_read_files, address), _DOCUMENT_SCHEMA)


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    file_system, path = resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(path).toUri().toASCIIString()


def _write_file(
    address: str, tokenizer_file: str, end_id: int, level: int, batches: Batches
) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encoder = encoder_for(tokenizer_file)
    id_type = "<u2" if max(encoder.greatest_id, end_id) < 1 << 16 else "<u4"
    partition_id = first_batch["number"][0].as_py()
    file_name = f"tokens-{partition_id:06}-{uuid4().hex}.zst"
    file_system, folder = FileSystem.from_uri(address)
    file_system.create_dir(folder)
    doc_ids, n_tokens = [], 0
    with file_system.open_output_stream(
        f"{folder}/{file_name}", None, CHUNK_BYTES
    ) as sink:
        writer = FrameWriter(sink, level)
        for batch in chain([first_batch], batches):
            doc_ids += batch["doc_id"].to_pylist()
            for start, stop in chunk_bounds(batch["text"]):
                token_ids, offsets = encoder.encode(batch["text"][start:stop], end_id)
                n_tokens += len(token_ids)
                for doc_tokens in np.split(token_ids.astype(id_type), offsets[1:-1]):
                    writer.add(doc_tokens.tobytes())
        schema = pa.schema({"doc_id": pa.int64()}, {"id_type": id_type})
        metadata_parts = (schema, pa.record_batch([doc_ids], schema))
        writer.finish(
            b"".join(part.serialize().to_pybytes() for part in metadata_parts)
        )
    yield rows_to_batch(
        [(partition_id, file_name, len(doc_ids), n_tokens)], _MANIFEST_SCHEMA
    )


def _open_files(
    address: str, batches: Batches
) -> Iterator[tuple[dict, FrameReader, pa.Table]]:
    """Yield each manifest row with an open reader for its file and the file's metadata."""
    file_system, folder = FileSystem.from_uri(address)
    for batch in batches:
        for row in batch.to_pylist():
            with file_system.open_input_file(f"{folder}/{row['file']}") as source:
                reader = FrameReader(source, row["file"])
                yield row, reader, pa.ipc.open_stream(reader.note()).read_all()


def _list_frames(address: str, batches: Batches) -> Batches:
    for row, _, metadata in _open_files(address, batches):
        file_columns = (
            pa.repeat(row[name], len(metadata)) for name in ("file", "start")
        )
        columns = [
            metadata["doc_id"].combine_chunks(),
            *file_columns,
            np.arange(len(metadata)),
        ]
        yield pa.record_batch(columns, _FRAME_INDEX_SCHEMA)


def _read_files(address: str, batches: Batches) -> Batches:
    for row, reader, metadata in _open_files(address, batches):
        id_type = np.dtype(metadata.schema.metadata[b"id_type"].decode())
        doc_ids = metadata["doc_id"].combine_chunks()
        token_counts = reader.sizes() // id_type.itemsize
        doc_starts = row["start"] + np.cumsum(token_counts) - token_counts
        frames = (
            np.sort(row["frames"]) if "frames" in row else np.arange(len(token_counts))
        )
        chunk_ids = np.cumsum(token_counts[frames]) * ID_TYPE.itemsize // CHUNK_BYTES
        for chunk_frames in np.split(frames, np.flatnonzero(np.diff(chunk_ids)) + 1):
            contiguous_runs = np.split(
                chunk_frames, np.flatnonzero(np.diff(chunk_frames) > 1) + 1
            )
            content = b"".join(
                part
                for run in contiguous_runs
                for part in reader.frames(run[0], run[-1] + 1)
            )
            token_ids = np.frombuffer(content, id_type).astype(ID_TYPE)
            offsets = (
                np.append(0, np.cumsum(token_counts[chunk_frames])) * ID_TYPE.itemsize
            )
            columns = [
                doc_ids.take(chunk_frames),
                doc_starts[chunk_frames],
                token_counts[chunk_frames],
            ]
            yield pa.record_batch(
                [*columns, unflatten_bytes(token_ids, offsets, pa.binary())],
                _DOCUMENT_SCHEMA,
            )
