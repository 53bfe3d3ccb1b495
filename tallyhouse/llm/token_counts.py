"""Compute exact token counts for every prefix of a text with a SentencePiece BPE vocabulary.

Truncating a token sequence is not equivalent to tokenizing the truncated text, because the merges
at the boundary differ. However, a token sequence is the encoding of its text if and only if every
adjacent pair is the encoding of its own text. Only one piece can therefore end a prefix: the one
compatible with the last token of the preceding prefix. Dynamic programming finds that piece for
each prefix, whose count is then the preceding prefix's count plus one. Once persisted, the counts
support truncation and token budget queries in plain SQL, without the tokenizer.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.batches import flatten_bytes, kept_while_used, map_texts
from tallyhouse.llm.lattice import WORD_BOUNDARY_MARKER, at_first_space, vocabulary_for
from tallyhouse.llm.words import WordCache, split_words

_MAX_CACHED_PAIRS = 1 << 20


class _PrefixCounter:
    def __init__(self, model_file: str) -> None:
        self._processor = SentencePieceProcessor(model_file=model_file)
        self._vocabulary = vocabulary_for(model_file)
        # The last entry is a sentinel for the previous token at a word start or after byte fallback.
        self._spelling = [
            piece.decode(errors="ignore") for piece in self._vocabulary.pieces
        ] + [""]
        if (
            self._processor.normalize("ﬁ  A\n")
            != " ﬁ  A\n".replace(" ", WORD_BOUNDARY_MARKER)
            or not self._processor.is_byte(self._processor.encode("\n")[-1])
            or any(" " in piece.lstrip(" ") for piece in self._spelling)
        ):
            raise ValueError(
                f"{model_file} must keep text as it is, with words apart, in bytes"
            )
        self._forget_pairs()
        self._memo = WordCache(self._steps_within)

    def _forget_pairs(self) -> None:
        self._pairs, self._verdicts = np.array([len(self._spelling) ** 2]), np.array(
            [False]
        )

    def _is_own_encoding(self, pair_key: int) -> bool:
        left, right = (
            self._spelling[piece_id]
            for piece_id in divmod(pair_key, len(self._spelling))
        )
        # No piece contains a newline, so it isolates the pair from SentencePiece's leading space.
        tokens = self._processor.encode(f"\n{left}{right}", out_type=str)[2:]
        return list(map(len, tokens)) == [len(left), len(right)][not left :]

    def _go_together(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces is the encoding of its text, caching the results."""
        if len(self._pairs) > _MAX_CACHED_PAIRS:
            self._forget_pairs()
        pair_keys, inverse_indices = np.unique(
            left_ids * len(self._spelling) + right_ids, return_inverse=True
        )
        cache_indices = np.searchsorted(self._pairs, pair_keys)
        is_compatible = self._verdicts[cache_indices]
        is_cache_miss = self._pairs[cache_indices] != pair_keys
        if is_cache_miss.any():
            is_compatible[is_cache_miss] = list(
                map(self._is_own_encoding, pair_keys[is_cache_miss].tolist())
            )
            self._pairs = np.insert(
                self._pairs, cache_indices[is_cache_miss], pair_keys[is_cache_miss]
            )
            self._verdicts = np.insert(
                self._verdicts,
                cache_indices[is_cache_miss],
                is_compatible[is_cache_miss],
            )
        return is_compatible[inverse_indices]

    def _steps_within(self, words: pa.Array) -> pa.Array:
        """Return the token count delta for each character of each word."""
        words = pc.replace_substring(words, WORD_BOUNDARY_MARKER, " ")
        lattice = self._vocabulary.lattice(words)
        counts = np.zeros(lattice.state_count, np.int32)
        last_token = np.full(lattice.state_count, len(self._spelling) - 1)
        for source, target, piece, _ in lattice.steps():
            # Fall back to one token per byte unless a compatible piece ends the prefix.
            counts[target] = counts[target - 1] + 1
            is_compatible = self._go_together(last_token[source], piece)
            counts[target[is_compatible]], last_token[target[is_compatible]] = (
                counts[source[is_compatible]] + 1,
                piece[is_compatible],
            )

        data, bounds = flatten_bytes(words)
        byte_deltas = np.delete(
            np.diff(counts, prepend=0), bounds[:-1] + np.arange(len(words))
        )
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        char_deltas = np.add.reduceat(byte_deltas, char_offsets).astype(np.int32)
        return pa.ListArray.from_arrays(
            np.searchsorted(char_offsets, bounds), char_deltas
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return each text's prefix token counts. SentencePiece's leading space occupies entry 0."""
        prefixed_texts = pa.array(
            [f" {text}" for text in texts.to_pylist()], pa.string()
        )
        words, word_bounds = split_words(prefixed_texts, at_first_space)
        deltas = self._memo(words)
        bounds = deltas.offsets.to_numpy()[word_bounds]
        counts = np.cumsum(deltas.flatten().to_numpy(), dtype=np.int32)
        counts -= np.repeat(np.insert(counts[bounds[1:-1] - 1], 0, 0), np.diff(bounds))
        counts[bounds[:-1]] = 0
        return pa.ListArray.from_arrays(bounds, counts)


@kept_while_used
def _get_prefix_counter(model_file: str) -> _PrefixCounter:
    return _PrefixCounter(model_file)


def _count_prefixes(model_file: str, texts: pa.Array) -> pa.Array:
    return _get_prefix_counter(model_file)(texts)


def with_prefix_counts(
    docs: DataFrame, model_file: str, text: str = "text"
) -> DataFrame:
    """Add ``prefix_tokens``, whose entry ``i`` is the token count of the first ``i`` characters.

    BOS and EOS tokens are not counted. Null or empty text gives ``[0]``, and long text is never
    truncated. Rows, including duplicates, are processed independently without a shuffle. Other
    columns pass through; an existing ``prefix_tokens`` column is replaced.

    Args:
        model_file: A SentencePiece BPE model with byte fallback and without normalization, at a
            path that every executor can read.
    """
    counts = map_texts(docs, text, partial(_count_prefixes, model_file), "array<int>")
    return docs.withColumn("prefix_tokens", counts)


def total_tokens(prefix_tokens: Column) -> Column:
    """Return the token count of the full text."""
    return F.element_at(prefix_tokens, -1).cast("long")


def tokens_in_prefix(prefix_tokens: Column, num_chars: Column | int) -> Column:
    """Return the token count of the text truncated to ``num_chars`` characters."""
    prefix_length = F.greatest(
        F.least(F.lit(num_chars), F.size(prefix_tokens) - 1), F.lit(0)
    )
    return F.get(prefix_tokens, prefix_length.cast("int")).cast("long")


def longest_prefix_within(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix within a non-negative token budget.

    Counts can decrease when a word is completed, so a shorter prefix may still exceed the budget.
    """
    text_length = F.size(prefix_tokens) - 1
    within_budget = F.transform(prefix_tokens, lambda count: count <= budget)
    offset_from_end = F.array_position(F.reverse(within_budget), True) - 1
    return F.when(total_tokens(prefix_tokens) <= budget, text_length).otherwise(
        text_length - offset_from_end
    )
