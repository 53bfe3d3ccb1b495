"""Tests for the built-in corpus jobs and pipeline, on a shared sample dataset and synthetic cases."""

import hashlib
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.operators.frames import create_small_df
from tallyhouse.sources.scratch import Scratch
from tests.llm import corpus
from tests.llm.test_packing import count_sequences
from tests.llm.test_search import brute_force_search
from tests.llm.test_simhash import reference_fingerprint, reference_groups
from tests.llm.test_substrings import brute_force_deduplicate
from tests.llm.test_token_counts import PROCESSOR
from tests.llm.test_token_files import VOCABULARY, reference_token_ids
from tests.support import data_dir

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs() -> list[tuple[int, str]]:
    table = pq.read_table(
        f"{data_dir('sf0.001')}/documents.parquet", columns=["doc_id", "text"]
    )
    return sorted(zip(*table.to_pydict().values()))


def collect_job_result(spark, job) -> list:
    return sorted(job(spark, data_dir("sf0.001")).collect())


def test_simhash_groups(spark, docs):
    ids = [doc[0] for doc in docs]
    fingerprints = [reference_fingerprint(doc[1]) for doc in docs]
    expected = zip(
        ids,
        (f"{bits:016x}" for bits in fingerprints),
        reference_groups(ids, fingerprints, 2),
    )
    assert collect_job_result(spark, queries.simhash_groups) == list(expected)


def test_document_token_counts(spark, docs):
    actual = collect_job_result(spark, queries.document_token_counts)
    for row, (doc_id, text) in zip(actual, docs, strict=True):
        token_count = len(PROCESSOR.encode(text))
        assert row[:4] == (doc_id, len(text.encode()), token_count, token_count > 4096)
        assert len(PROCESSOR.encode(text[: row.chars_within_limit])) == min(
            token_count, 4096
        )


def test_token_file_round_trip(spark, docs):
    expected, offset = [], 0
    for (doc_id, _), token_ids in zip(
        docs, reference_token_ids(VOCABULARY, [doc[1] for doc in docs], 2)
    ):
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        offset += len(token_ids)
    assert collect_job_result(spark, queries.token_file_round_trip) == expected


def test_similar_documents(spark, docs):
    expected = brute_force_search(docs, [doc for doc in docs if doc[0] % 50 == 0], 10)
    assert collect_job_result(spark, queries.similar_documents) == expected


def test_repeated_passages(spark, docs):
    expected = []
    for (doc_id, text), (spans, deduplicated) in zip(
        docs, brute_force_deduplicate([d[1] for d in docs], 400)
    ):
        size = len(text.encode())
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.append((doc_id, size, size - len(deduplicated), len(spans), digest))
    assert collect_job_result(spark, queries.repeated_passages) == expected


def test_document_languages(spark):
    labels = queries.read_table(
        spark, data_dir("sf0.001"), "documents", "doc_id", "lang"
    )
    labels, predictions = dict(labels.collect()), collect_job_result(
        spark, queries.document_languages
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.9
    )


def test_packed_documents(spark):
    packed_rows = collect_job_result(spark, queries.packed_documents)
    assert count_sequences(packed_rows, 4096) == -(
        -sum(row.length for row in packed_rows) // 4096
    )


def test_source_mix(spark, docs):
    actual = collect_job_result(spark, queries.source_mix)
    assert [row[:2] for row in actual] == [
        (doc_id, len(text.encode().split())) for doc_id, text in docs
    ]
    sources = {(row.source_size, row.target) for row in actual}
    assert sum(target for _, target in sources) == pytest.approx(
        sum(row.size for row in actual)
    )
    for source in sources:
        source_rows = [row for row in actual if (row.source_size, row.target) == source]
        deviation = abs(sum(row.taken for row in source_rows) - source[1])
        assert deviation <= max(row.size for row in source_rows) / 2 + 1
        assert all(row.taken <= 3 * row.size for row in source_rows)


def test_each_pipeline_stage_handles_its_synthetic_case(spark):
    # All of these documents are synthetic.
    rng = Random(19)
    clean_texts = [corpus.generate_text(rng, 150) for _ in range(30)]
    passage = corpus.generate_text(rng, 90)
    texts_with_passage = [
        f"{corpus.generate_text(rng, 150)}{delimiter}{passage}{delimiter}"
        for delimiter in "#+"
    ]
    texts = [
        *clean_texts,
        *texts_with_passage,
        clean_texts[0],
        clean_texts[1].upper(),
        "12345",
        "",
        None,
    ]
    rows = [
        (n, text, "en", ["a", "b", None][n % 3], None) for n, text in enumerate(texts)
    ]
    docs_df = corpus.with_colliding_columns(
        create_small_df(spark, [*rows, rows[5], (None,) * 5], DOCUMENTS_SCHEMA)
    )
    columns, stage_outputs = docs_df.columns, {}
    with Scratch(spark) as scratch:
        for name, stage in corpus_pipeline.STAGES:
            assert docs_df.columns == columns
            docs_df = scratch.checkpoint(stage(spark, docs_df, ""))
            stage_outputs[name] = docs_df.collect()
    ids_by_stage = {
        name: sorted(row.doc_id for row in output)
        for name, output in stage_outputs.items()
    }

    assert ids_by_stage["language_id"] == sorted([*range(34), 5])
    assert ids_by_stage["simhash_near_dedup"] == list(range(32))
    deduplicated = sorted(
        (row.doc_id, row.text, row.n_chars)
        for row in stage_outputs["suffix_array_dedup"]
    )
    expected_texts = [text.replace(passage, "") for text in texts[:32]]
    assert deduplicated == [
        (doc_id, text, len(text)) for doc_id, text in enumerate(expected_texts)
    ]
    source_counts = Counter(row.source for row in stage_outputs["source_mixing"])
    assert [source_counts[source] for source in ("a", "b", None)] == [20, 8, 4]
    assert ids_by_stage["best_fit_packing"] == ids_by_stage["source_mixing"]
    assert count_sequences(stage_outputs["best_fit_packing"], 4096) <= 4


def test_language_filter_keeps_unlabelled_corpus(spark):
    docs_df = create_small_df(spark, [(1, "some text", None, "a", 9)], DOCUMENTS_SCHEMA)
    assert corpus_pipeline.keep_known_languages(spark, docs_df, "").count() == 1


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_small_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
