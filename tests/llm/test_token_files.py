"""Test token IDs against the tokenizers library, and token files with write/read round trips."""

import io
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer, normalizers

from tallyhouse.llm.seekable import DamagedFileError, FrameReader, FrameWriter
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.token_ids import Encoder
from tallyhouse.llm.words import get_tokenizer_path
from tallyhouse.operators.frames import create_small_df
from tests.llm import corpus

VOCABULARY = get_tokenizer_path("byte_bpe_50k.json")


def reference_token_ids(
    tokenizer_path: str, texts: list, eos_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, eos_id]
        for t in texts
    ]


def assert_encoding_matches_reference(tokenizer_path: str, texts: list[str]) -> None:
    ids, offsets = Encoder(tokenizer_path).encode(pa.array(texts), 2)
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == reference_token_ids(tokenizer_path, texts, 2)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = Random(4)
    parts = [*"    \n\n\t\r..,,'sdaZΣ1é́   　\x85\x1c\x7f—", "<|endoftext|>"]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)
    ]
    assert_encoding_matches_reference(
        get_tokenizer_path(name), [*corpus.EDGE_CASE_TEXTS[1:], *random_texts]
    )


def test_cross_word_normalizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.normalizer = normalizers.Replace("New York", "NYC")
    tokenizer.save(str(tmp_path / "other.json"))
    assert_encoding_matches_reference(
        str(tmp_path / "other.json"), ["in New York today", ""]
    )


def test_round_trip_returns_all_documents_in_order(spark, as_at_scale, tmp_path):
    rng = Random(5)
    rows = corpus.with_edge_case_rows(
        [corpus.generate_text(rng, n) for n in [300] * 30 + [60_000]]
    )
    output_dir = str(tmp_path / "token files")
    manifest = write_token_files(
        corpus.documents(spark, rows), output_dir, VOCABULARY, 2
    ).collect()
    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in actual]

    assert len(manifest) > 1
    assert [row.doc_id for row in actual] == [
        *sorted(row[0] for row in rows[:-1]),
        None,
    ]
    expected = zip(
        (row[0] for row in rows),
        reference_token_ids(VOCABULARY, [row[1] for row in rows], 2),
    )
    assert sorted(zip((row.doc_id for row in actual), ids), key=str) == sorted(
        expected, key=str
    )
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        list(map(len, ids))
    ).tolist()

    compressed = b"".join(
        Path(output_dir, row.file).read_bytes() for row in sorted(manifest)
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token for doc_tokens in ids for token in doc_tokens
    ]
    with pytest.raises(FileExistsError):
        write_token_files(corpus.documents(spark, rows), output_dir, VOCABULARY, 2)


def test_only_requested_documents_are_decompressed(spark, tmp_path):
    texts = ["the first text", "the second", "the third", "the fourth"]
    docs_df = corpus.documents(spark, enumerate(texts))
    first_file = min(
        write_token_files(docs_df, str(tmp_path), VOCABULARY, 70_000).collect()
    ).file
    # Corrupt the first document's frame and simulate a partial file left by a failed task.
    file_bytes = bytearray((tmp_path / first_file).read_bytes())
    file_bytes[12] ^= 1
    (tmp_path / first_file).write_bytes(file_bytes)
    (tmp_path / "tokens-000000-unfinished.zst").write_bytes(b"cut off")

    requested_df = create_small_df(spark, [(1,), (3,), (3,), (99,)], "doc_id long")
    actual = sorted(read_token_files(spark, str(tmp_path), requested_df).collect())
    assert [(row.doc_id, row.start) for row in actual] == [(1, 4), (3, 10)]
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in actual
    ] == reference_token_ids(VOCABULARY, texts[1::2], 70_000)
    with pytest.raises(PythonException, match="DamagedFileError"):
        read_token_files(spark, str(tmp_path)).collect()


def test_truncated_file_is_rejected():
    sink = io.BytesIO()
    writer = FrameWriter(sink, 1)
    writer.add(b"content")
    writer.finish(b"note")
    reader = FrameReader(sink, "whole")
    assert (reader.frames(0, 1), reader.note()) == ([b"content"], b"note")
    for truncated in (sink.getvalue()[:-1], sink.getvalue()[1:], b""):
        with pytest.raises(DamagedFileError):
            FrameReader(io.BytesIO(truncated), "damaged")


def test_empty_table_produces_no_token_files(spark, tmp_path):
    assert write_token_files(
        corpus.documents(spark, []), str(tmp_path), VOCABULARY, 2
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
