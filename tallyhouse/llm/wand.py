"""Per-shard inverted index and top-k BM25 retrieval using block-max WAND.

Posting lists are split at the same document boundaries, so their blocks are aligned (Dimopoulos,
Nepomnyachiy and Suel, 2013) and a batch of queries can scan the shard together. A query skips a
block unless the sum of its terms' block maxima reaches its threshold, the lowest score in its
current top k. Within a block, the pivots are the documents whose rare-term scores plus the block
maxima of the common terms exceed that threshold. The long posting lists of common terms are read
only for pivots, as one matrix product. That product is first computed in single precision, for
pruning only; every retained score is computed in double precision.
"""

from dataclasses import dataclass, fields
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import unflatten_bytes, flatten_bytes, concat_ranges
from tallyhouse.llm.words import SPACE

# Round scores to this many decimals so that summation order does not affect ties.
SCORE_DECIMALS = 6

_SCORE_TOLERANCE = 10.0**-SCORE_DECIMALS
# The cost of one posting in matrix product cells, and the maximum width of that product.
_CELLS_PER_POSTING = 300
_MAX_COMMON_TERMS = 1024
# Covers the worst-case float32 rounding error in a sum of _MAX_COMMON_TERMS positive products.
_ROUNDING_MARGIN = 1 + _MAX_COMMON_TERMS * 2.0**-22
_QUERIES_PER_ROW = 16
_TERM_BYTES = np.array(
    [b if b > 127 or chr(b).isalnum() else SPACE for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class Shard:
    """An inverted index over a set of documents. A term is a lowercased run of letters and digits.

    Attributes:
        ids, lengths: Each document's id and length in terms.
        terms, frequencies: Each term and its document frequency (posting list length).
        texts, counts: The concatenated posting lists, as document indices and term frequencies.
    """

    ids: np.ndarray
    lengths: np.ndarray
    terms: pa.Array
    frequencies: np.ndarray
    texts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, texts: pa.Array) -> "Shard":
        """Index texts, sorting by most frequent term and length to cluster similar ones in blocks."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7f]", " "
        )
        data, offsets = flatten_bytes(normalized.cast(pa.string()))
        tokens = pc.ascii_split_whitespace(
            unflatten_bytes(_TERM_BYTES[data], offsets, pa.string())
        )
        non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
        token_docs = tokens.value_parent_indices().to_numpy()[non_empty]
        encoded = tokens.flatten().filter(non_empty).dictionary_encode()
        n_docs = len(ids)
        vocab_size = len(encoded.dictionary)

        pairs = encoded.indices.to_numpy().astype(np.int64) * n_docs + token_docs
        pairs, counts = np.unique(pairs, return_counts=True)
        term_idx, doc_idx = np.divmod(pairs, n_docs)
        lengths = np.bincount(token_docs, minlength=n_docs)
        top_term_keys = np.zeros(n_docs, np.int64)
        np.maximum.at(top_term_keys, doc_idx, counts * vocab_size - term_idx)
        doc_order = np.lexsort((-lengths, -top_term_keys % max(vocab_size, 1)))
        doc_idx = np.argsort(doc_order)[doc_idx]
        posting_order = np.argsort(term_idx * n_docs + doc_idx)
        postings = (
            np.bincount(term_idx, minlength=vocab_size),
            doc_idx[posting_order],
            counts[posting_order],
        )
        return cls(
            ids[doc_order],
            lengths[doc_order],
            encoded.dictionary,
            *(x.astype("i4") for x in postings)
        )

    def to_bytes(self) -> bytes:
        """Serialize the shard as a compressed Arrow IPC stream."""
        arrays = {
            field.name: pa.array(getattr(self, field.name)) for field in fields(self)
        }
        table = pa.table(
            {k: pa.ListArray.from_arrays([0, len(v)], v) for k, v in arrays.items()}
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
            stream.write(table)
        return sink.getvalue().to_pybytes()

    @classmethod
    def from_bytes(cls, data: bytes | pa.Buffer) -> "Shard":
        """Deserialize a shard written by ``to_bytes``."""
        options = pa.ipc.IpcReadOptions(use_threads=False)
        batch = pa.ipc.open_stream(data, options=options).read_next_batch()
        arrays = {name: batch[name].values for name in batch.column_names}
        return cls(
            **{k: v if k == "terms" else v.to_numpy() for k, v in arrays.items()}
        )


@dataclass(frozen=True)
class Bm25:
    """The BM25 ranking function, with corpus-wide statistics."""

    documents: int
    mean_length: float
    k1: float
    b: float

    def idf(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Return the inverse document frequency, which is always positive."""
        return np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))

    def saturation(self, term_freqs: np.ndarray, doc_lengths: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency, normalized by document length."""
        length_norm = self.k1 * (1 - self.b + self.b * doc_lengths / self.mean_length)
        return term_freqs * (self.k1 + 1) / (term_freqs + length_norm)


class TopK:
    """The top ``k`` ``scores`` and ``ids`` per query, best first. A zero score means no match."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.scores = np.zeros((n_queries, k))
        self.ids = np.zeros((n_queries, k), np.int64)

    def thresholds(self) -> np.ndarray:
        """Return the per-query value an unrounded score must exceed to be a top-k candidate."""
        return np.maximum(self.scores[:, -1] - _SCORE_TOLERANCE, 0)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidate matches into the top k, breaking ties by ascending id."""
        k = self.scores.shape[1]
        affected_queries = np.unique(query_idx)
        query_idx = np.concatenate([np.repeat(affected_queries, k), query_idx])
        ids = np.concatenate([self.ids[affected_queries].ravel(), ids])
        scores = np.concatenate([self.scores[affected_queries].ravel(), scores])
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], affected_queries)[:, None] + np.arange(k)
        ]
        self.ids[affected_queries], self.scores[affected_queries] = (
            ids[top_idx],
            scores[top_idx],
        )


class _TermQueryIndex:
    """An index from selected terms to their queries and weights, padded into fixed-width rows.

    Gathering fixed-width rows is several times faster than gathering variable-length lists.
    """

    def __init__(
        self, queries: Shard, weights: np.ndarray, term_mask: np.ndarray
    ) -> None:
        lengths = queries.frequencies * term_mask
        posting_mask = term_mask.repeat(queries.frequencies)
        self._heights = -(-lengths // _QUERIES_PER_ROW)
        self._tops = np.cumsum(self._heights) - self._heights
        flat_idx = concat_ranges(self._tops * _QUERIES_PER_ROW, lengths)
        padding = np.arange(_QUERIES_PER_ROW) % len(queries.ids)
        self._queries = np.tile(padding, (self._heights.sum(), 1))
        self._weights = np.zeros(self._queries.shape)
        self._queries.ravel()[flat_idx] = queries.texts[posting_mask]
        self._weights.ravel()[flat_idx] = weights[posting_mask]

    def add(
        self,
        totals: np.ndarray,
        terms: np.ndarray,
        scores: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        """Add the per-query scores of postings ``offsets[i]:offsets[i + 1]`` to ``totals[i]``."""
        row_counts = self._heights[terms]
        rows = concat_ranges(self._tops[terms], row_counts)
        scores = scores.repeat(row_counts)[:, None]
        row_offsets = np.append(0, np.cumsum(row_counts))[offsets].tolist()
        for total, (start, stop) in zip(totals, pairwise(row_offsets)):
            contributions = self._weights.take(rows[start:stop], axis=0)
            contributions *= scores[start:stop]
            np.add.at(
                total,
                self._queries.take(rows[start:stop], axis=0).ravel(),
                contributions.ravel(),
            )


class Searcher:
    """Runs a batch of queries over successive shards, carrying pruning thresholds across them.

    Attributes:
        best: The top-k matches so far.
        skipped: The number of (query, block) pairs skipped without scoring.
        scored_exactly: The number of (query, block) pairs scored in double precision.
    """

    def __init__(
        self, queries: Shard, doc_freqs: np.ndarray, bm25: Bm25, k: int, block_docs: int
    ) -> None:
        self._queries = queries
        self._bm25 = bm25
        self._block_docs = block_docs
        self.best = TopK(len(queries.ids), k)
        self.skipped = self.scored_exactly = 0

        weights = queries.counts * bm25.idf(doc_freqs).repeat(queries.frequencies)
        pair_counts = doc_freqs.astype(float) * queries.frequencies
        common_terms = np.flatnonzero(
            pair_counts * _CELLS_PER_POSTING > bm25.documents * len(queries.ids)
        )
        common_terms = common_terms[
            np.argsort(-pair_counts[common_terms])[:_MAX_COMMON_TERMS]
        ]
        self._column = np.full(len(pair_counts), -1)
        self._column[common_terms] = np.arange(len(common_terms))
        col_idx = self._column.repeat(queries.frequencies)
        self._common = np.zeros((len(queries.ids), len(common_terms)))
        self._common[queries.texts[col_idx >= 0], col_idx[col_idx >= 0]] = weights[
            col_idx >= 0
        ]
        self._common_at_most = (self._common * _ROUNDING_MARGIN).astype("f4")
        self._rare = _TermQueryIndex(queries, weights, self._column < 0)

    def search(self, shard: Shard) -> None:
        """Search a shard and merge its top-k candidates into ``best``."""
        query_term_idx = (
            pc.index_in(shard.terms, value_set=self._queries.terms)
            .fill_null(-1)
            .to_numpy()
        )
        terms = np.repeat(query_term_idx, shard.frequencies)
        order = np.flatnonzero(terms >= 0)
        sort_keys = shard.texts[order].astype(np.min_scalar_type(len(shard.ids)))
        order = order[np.argsort(sort_keys, kind="stable")]
        terms, docs = terms[order], shard.texts[order]
        scores = self._bm25.saturation(shard.counts[order], shard.lengths[docs])

        block_starts = np.arange(0, len(shard.ids) + self._block_docs, self._block_docs)
        for block_start, (start, stop) in zip(
            block_starts, pairwise(np.searchsorted(docs, block_starts))
        ):
            postings = (
                terms[start:stop],
                docs[start:stop] - block_start,
                scores[start:stop],
            )
            self._search_block(
                shard.ids[block_start : block_start + self._block_docs], *postings
            )

    def _rare_bounds(self, terms: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's rare-term score, using each term's best posting."""
        maxima = np.zeros(len(self._column))
        bounds = np.zeros((1, len(self._queries.ids)))
        np.maximum.at(maxima, terms, scores)
        block_terms = np.flatnonzero(maxima > 0)
        self._rare.add(
            bounds, block_terms, maxima[block_terms], np.array([0, len(block_terms)])
        )
        return bounds[0]

    def _search_block(
        self, ids: np.ndarray, terms: np.ndarray, docs: np.ndarray, scores: np.ndarray
    ) -> None:
        col_idx = self._column[terms]
        common_idx = np.flatnonzero(col_idx >= 0)
        rare_idx = np.flatnonzero(col_idx < 0)
        common_scores = np.zeros((len(ids), self._common.shape[1]))
        common_scores[docs[common_idx], col_idx[common_idx]] = scores[common_idx]
        approx_scores = common_scores.astype("f4")
        terms = terms[rare_idx]
        docs = docs[rare_idx]
        scores = scores[rare_idx]

        thresholds = self.best.thresholds()
        common_bounds = self._common_at_most @ approx_scores.max(axis=0)
        needs_scoring = common_bounds + self._rare_bounds(terms, scores) > thresholds
        self.skipped += np.count_nonzero(~needs_scoring)
        if not needs_scoring.any():
            return

        rare_scores = np.zeros((len(ids), len(needs_scoring)))
        self._rare.add(
            rare_scores, terms, scores, np.searchsorted(docs, np.arange(len(ids) + 1))
        )
        rare_max = rare_scores.max(axis=0)
        active_queries = np.flatnonzero(
            needs_scoring & (rare_max + common_bounds > thresholds)
        )
        upper_bounds = (
            approx_scores @ self._common_at_most.take(active_queries, axis=0).T
        )
        candidate_idx = np.flatnonzero(
            upper_bounds.max(axis=0) + rare_max[active_queries]
            > thresholds[active_queries]
        )
        active_queries = active_queries[candidate_idx]
        upper_bounds = upper_bounds.take(candidate_idx, axis=1) + rare_scores.take(
            active_queries, axis=1
        )
        active_queries = active_queries[
            upper_bounds.max(axis=0) > thresholds[active_queries]
        ]

        self.scored_exactly += len(active_queries)
        exact_scores = (
            rare_scores.take(active_queries, axis=1)
            + common_scores @ self._common.take(active_queries, axis=0).T
        )
        k = min(self.best.scores.shape[1], len(ids))
        cutoffs = np.maximum(
            thresholds[active_queries],
            np.partition(exact_scores, -k, axis=0)[-k] - 2 * _SCORE_TOLERANCE,
        )
        doc_idx, query_idx = np.nonzero(exact_scores > cutoffs)
        rounded_scores = np.maximum(
            exact_scores[doc_idx, query_idx].round(SCORE_DECIMALS), _SCORE_TOLERANCE
        )
        self.best.offer(active_queries[query_idx], ids[doc_idx], rounded_scores)
