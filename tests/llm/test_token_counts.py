"""Test prefix token counts against encoding each prefix separately."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import token_counts
from tallyhouse.llm.words import get_tokenizer_path
from tests.llm import corpus

MODEL = get_tokenizer_path("piece_bpe_32k.model")
PROCESSOR = SentencePieceProcessor(model_file=MODEL)


def reference_prefix_token_counts(text: str | None) -> list[int]:
    return [
        len(PROCESSOR.encode((text or "")[:end])) for end in range(len(text or "") + 1)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(2)
    random_texts = [
        "".join(rng.choices("   aeinst=.\n\r▁é漢", k=80)) for _ in range(150)
    ]
    return corpus.with_edge_case_rows(
        [corpus.generate_text(rng, 60), "a" * 300, *random_texts]
    )


def test_prefix_counts_match_sentencepiece(spark, rows):
    counts_df = token_counts.with_prefix_counts(corpus.documents(spark, rows), MODEL)
    actual = Counter((row.doc_id, *row.prefix_tokens) for row in counts_df.collect())
    assert actual == Counter(
        (doc_id, *reference_prefix_token_counts(text)) for doc_id, text in rows
    )
    corpus.assert_colliding_columns_preserved(counts_df)


def test_token_budget_queries_match_reference_counts(spark, rows):
    counts = F.col("prefix_tokens")
    result_df = token_counts.with_prefix_counts(
        corpus.documents(spark, rows), MODEL
    ).select(
        "text",
        token_counts.total_tokens(counts),
        token_counts.tokens_in_prefix(counts, 20),
        *(token_counts.longest_prefix_within(counts, budget) for budget in (0, 1, 7)),
    )
    for text, total, prefix_count, *prefix_lengths in result_df.collect():
        expected = reference_prefix_token_counts(text)
        assert (total, prefix_count) == (expected[-1], expected[:21][-1])
        assert prefix_lengths == [
            max(i for i, n in enumerate(expected) if n <= budget)
            for budget in (0, 1, 7)
        ]


def test_long_texts_are_counted_without_truncation(spark):
    texts = [corpus.generate_text(Random(3), 20_000) * 40, "ab" * 50_000]
    counts_df = token_counts.with_prefix_counts(
        corpus.documents(spark, enumerate(texts)), MODEL
    )
    totals_df = counts_df.select(
        "doc_id", token_counts.total_tokens(F.col("prefix_tokens"))
    )
    assert sorted(totals_df.collect()) == list(
        enumerate(map(len, PROCESSOR.encode(texts)))
    )


def test_empty_table_has_no_counts(spark):
    assert (
        token_counts.with_prefix_counts(corpus.documents(spark, []), MODEL).collect()
        == []
    )
