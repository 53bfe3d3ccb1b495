"""Tests for BM25 top-k search against brute-force scoring of every document."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex

from tallyhouse.llm.search import build_index, search_top_k
from tallyhouse.llm.wand import Bm25, Searcher, Shard
from tests.llm import corpus


def count_terms(text: str | None) -> Counter:
    return Counter(
        regex.findall(r"[\p{L}\p{M}\p{N}]+", "".join(c.lower()[0] for c in text or ""))
    )


def brute_force_search(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    doc_terms = [(doc_id, count_terms(text)) for doc_id, text in docs]
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)
    avg_doc_length = sum(term_freqs.total() for _, term_freqs in doc_terms) / len(
        doc_terms
    )
    results = []
    for query_id, text in queries:
        query_terms, scored_docs = count_terms(text), []
        for doc_id, term_freqs in doc_terms:
            length_norm, score = (
                1.2 * (0.25 + 0.75 * term_freqs.total() / avg_doc_length),
                0,
            )
            for term in query_terms.keys() & term_freqs.keys():
                idf = math.log(
                    1
                    + (len(doc_terms) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
                )
                score += (
                    query_terms[term]
                    * idf
                    * term_freqs[term]
                    * 2.2
                    / (term_freqs[term] + length_norm)
                )
            if score:
                scored_docs.append((-round(score, 6), doc_id is None, doc_id))
        top_k = enumerate(sorted(scored_docs)[:k], 1)
        results += [
            (query_id, rank, doc_id, -score) for rank, (score, _, doc_id) in top_k
        ]
    return results


def test_top_k_matches_brute_force(spark, as_at_scale, tmp_path):
    rng = Random(8)
    texts = [corpus.generate_text(rng, rng.randint(1, 120)) for _ in range(400)]
    docs = corpus.with_edge_case_rows(
        [*texts, *[texts[7]] * 30, corpus.generate_text(rng, 30_000)]
    )
    queries = [*docs[:400:7], *docs[430:], (900, "unheard"), (901, "TH, th; er")]
    index = build_index(corpus.documents(spark, docs), str(tmp_path))
    result_df = search_top_k(
        index, corpus.documents(spark, queries), 5, query_id="doc_id", block_docs=8
    )
    assert corpus.row_multiset(result_df, "*") == Counter(
        brute_force_search(docs, queries, 5)
    )


@pytest.mark.parametrize("block_docs", [1, 16])
def test_short_queries_skip_most_blocks_and_match_brute_force(block_docs):
    rng = Random(9)
    docs = [(doc_id, corpus.generate_text(rng, 40)) for doc_id in range(1600)]
    queries = [(query_id, corpus.generate_text(rng, 3)) for query_id in range(40)]
    doc_shard, query_batch = (
        Shard.of(np.arange(len(rows)), pa.array([text for _, text in rows]))
        for rows in (docs, queries)
    )
    doc_freqs = dict(zip(doc_shard.terms.to_pylist(), doc_shard.frequencies))
    query_doc_freqs = np.array(
        [doc_freqs.get(term, 0) for term in query_batch.terms.to_pylist()]
    )
    searcher = Searcher(
        query_batch, query_doc_freqs, Bm25(1600, 40, 1.2, 0.75), 3, block_docs
    )
    searcher.search(doc_shard)

    actual = [
        (
            query_batch.ids[query_idx],
            rank_idx + 1,
            searcher.best.ids[query_idx, rank_idx],
            score,
        )
        for (query_idx, rank_idx), score in np.ndenumerate(searcher.best.scores)
    ]
    assert sorted(row for row in actual if row[3]) == brute_force_search(
        docs, queries, 3
    )
    assert searcher.skipped > 0.7 * len(queries) * len(docs) / block_docs


@pytest.mark.parametrize(
    ("docs", "queries"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a"), (2, "")])],
)
def test_empty_documents_or_queries_return_no_results(spark, tmp_path, docs, queries):
    index = build_index(corpus.documents(spark, docs), str(tmp_path))
    assert (
        search_top_k(
            index, corpus.documents(spark, queries), query_id="doc_id"
        ).collect()
        == []
    )


def test_long_queries_score_few_blocks_in_double_precision_and_match_brute_force():
    rng = Random(10)
    texts = [corpus.generate_text(rng, rng.randint(150, 250)) for _ in range(1500)]
    docs = list(enumerate([*texts, *[texts[0]] * 40]))
    queries = docs[:20]
    doc_shard, query_batch = (
        Shard.of(np.arange(len(rows)), pa.array([text for _, text in rows]))
        for rows in (docs, queries)
    )
    doc_freqs = dict(zip(doc_shard.terms.to_pylist(), doc_shard.frequencies))
    query_doc_freqs = np.array(
        [doc_freqs[term] for term in query_batch.terms.to_pylist()]
    )
    searcher = Searcher(
        query_batch,
        query_doc_freqs,
        Bm25(len(docs), doc_shard.lengths.mean(), 1.2, 0.75),
        3,
        8,
    )
    searcher.search(doc_shard)

    actual = [
        (
            query_batch.ids[query_idx],
            rank_idx + 1,
            searcher.best.ids[query_idx, rank_idx],
            score,
        )
        for (query_idx, rank_idx), score in np.ndenumerate(searcher.best.scores)
    ]
    assert sorted(actual) == brute_force_search(docs, queries, 3)
    assert searcher.scored_exactly < 0.2 * len(queries) * len(docs) / 8
