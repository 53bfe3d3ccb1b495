"""Encode full texts as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
import re
from functools import partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyhouse.llm.batches import kept_while_used
from tallyhouse.llm.words import SPACE, WordCache, split_words

# Token id format in binary columns: little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Pre-tokenizer pattern and normalizers used by the public lowercase BPE vocabularies.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Return whether splitting at ``_is_word_start`` is known to leave the token ids unchanged."""
    config = json.loads(tokenizer.to_str())
    if config["model"].get("dropout") or any(
        token["lstrip"]
        or token["rstrip"]
        or not re.fullmatch(r"<[^\s.,]*", token["content"])
        for token in config["added_tokens"]
    ):
        return False
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    first, *rest = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if any(step.get("add_prefix_space") for step in (first, *rest)):
        return False
    if first == _WORD_SPLIT and all(step["type"] == "ByteLevel" for step in rest):
        steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
        return all(step in _WORD_NORMALIZERS for step in steps)
    return (
        first.get("type") == "ByteLevel"
        and first["use_regex"]
        and not (normalizer or rest)
    )


def _is_word_start(
    previous: np.ndarray, current: np.ndarray, following: np.ndarray
) -> np.ndarray:
    """Flag word starts: a space or newline before non-whitespace, or a period or comma after a-z."""
    # In UTF-8, every non-ASCII whitespace character starts with byte C2, E1, E2 or E3.
    before_non_space = (
        (following > SPACE)
        & (following != 0xC2)
        & ((following < 0xE1) | (following > 0xE3))
    )
    # A special token ends the preceding segment, so whitespace before it must not be split.
    is_space = ((current == SPACE) | (current == ord("\n"))) & (following != ord("<"))
    after_letter = (previous >= ord("a")) & (previous <= ord("z"))
    return is_space & before_non_space | after_letter & (
        (current == ord(".")) | (current == ord(","))
    )


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))


class Encoder:
    """A tokenizer wrapper that caches token ids per word when that gives identical output."""

    def __init__(self, tokenizer_file: str) -> None:
        # Disable parallelism by default because a Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.greatest_id = max(tokenizer.get_vocab().values())
        self._encode_each = partial(_encode_each, tokenizer)
        self._memo = (
            WordCache(self._encode_each)
            if _encodes_words_independently(tokenizer)
            else None
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        if self._memo is None:
            token_lists = self._encode_each(texts)
            offsets = token_lists.offsets.to_numpy()
        else:
            words, word_offsets = split_words(texts.cast(pa.string()), _is_word_start)
            token_lists = self._memo(words)
            offsets = token_lists.offsets.to_numpy()[word_offsets]
        token_ids = np.insert(token_lists.flatten().to_numpy(), offsets[1:], end_id)
        return token_ids.astype(ID_TYPE, copy=False), offsets + np.arange(len(offsets))


@kept_while_used
def encoder_for(tokenizer_file: str) -> Encoder:
    """Return this process's cached encoder, so its word cache is reused across tasks."""
    return Encoder(tokenizer_file)
