"""Word splitting and caching, so expensive work runs once per distinct word."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import unflatten_bytes, flatten_bytes

SPACE = ord(" ")

_MAX_CACHE_BYTES = 48 << 20
_CACHE_SEGMENT_BYTES = 512 << 10
_WORDS_PER_CALL = 8_000


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_words(
    texts: pa.Array,
    is_word_start: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly, returning the words and each text's offsets into the word array.

    ``is_word_start(previous, current, following)`` flags the interior bytes that start a word.
    """
    data, text_offsets = flatten_bytes(texts)
    start_mask = np.zeros(len(data) + 1, bool)
    start_mask[1:-2] = is_word_start(data[:-2], data[1:-1], data[2:])
    start_mask[text_offsets[1:] - 1] = False
    start_mask[text_offsets] = True
    word_offsets = np.flatnonzero(start_mask)
    return unflatten_bytes(data, word_offsets, pa.string()), np.searchsorted(
        word_offsets, text_offsets
    )


class WordCache:
    """A memory-bounded cache of per-word results from a vectorized function.

    Entries are stored in small segments so that inserts do not copy the whole cache. When the cache
    is full, the newer half is evicted, since frequent words tend to be seen first.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = _MAX_CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._no_results = compute(pa.array([], pa.string()))
        self._schema = pa.schema({"word": pa.string(), "result": self._no_results.type})
        self._parts: list[pa.RecordBatch] = []

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, computing only the cache misses."""
        encoded = words.dictionary_encode()
        cache = pa.Table.from_batches(self._parts, self._schema)
        match_idx = pc.index_in(cache["word"], value_set=encoded.dictionary)
        hits = cache["result"].filter(match_idx.is_valid())
        result_idx = np.full(len(encoded.dictionary), -1)
        result_idx[match_idx.drop_null().to_numpy()] = np.arange(len(hits))
        misses = encoded.dictionary.filter(result_idx < 0)
        result_idx[result_idx < 0] = len(hits) + np.arange(len(misses))

        batches = (
            misses[i : i + _WORDS_PER_CALL]
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        computed = pa.concat_arrays([self._no_results, *map(self._compute, batches)])
        self._remember(pa.record_batch([misses, computed], self._schema))
        return (
            pa.concat_arrays([*hits.chunks, computed])
            .take(result_idx)
            .take(encoded.indices)
        )

    def _remember(self, batch: pa.RecordBatch) -> None:
        if self._parts and self._parts[-1].nbytes < _CACHE_SEGMENT_BYTES:
            batch = pa.concat_batches([self._parts.pop(), batch])
        self._parts.append(batch)
        if sum(segment.nbytes for segment in self._parts) > self._max_bytes:
            del self._parts[len(self._parts) // 2 :]
