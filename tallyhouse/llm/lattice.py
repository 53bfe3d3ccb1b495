"""Segmentation lattices over a SentencePiece vocabulary, vectorized across batches of words."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.batches import flatten_bytes, kept_while_used
from tallyhouse.llm.words import SPACE

# The character SentencePiece uses to represent a space.
WORD_BOUNDARY_MARKER = "▁"


def _get_normal_pieces(processor: SentencePieceProcessor) -> list[str]:
    """Return the non-special pieces, with word boundary markers replaced by spaces."""
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    return [
        processor.id_to_piece(piece_id).replace(WORD_BOUNDARY_MARKER, " ")
        for piece_id in range(processor.vocab_size())
        if not any(check(piece_id) for check in special_checks)
    ]


def at_first_space(
    previous: np.ndarray, current: np.ndarray, _: np.ndarray
) -> np.ndarray:
    """Return whether each byte starts a run of spaces. Pieces never cross these boundaries."""
    return (
        (current == SPACE)
        & (previous != SPACE)
        & (previous != WORD_BOUNDARY_MARKER.encode()[-1])
    )


class Vocabulary:
    """A byte-level trie of a SentencePiece model's pieces plus all single bytes."""

    def __init__(self, model_file: str) -> None:
        normal_pieces = _get_normal_pieces(
            SentencePieceProcessor(model_file=model_file)
        )
        self.pieces = sorted(
            {*map(str.encode, normal_pieces), *(bytes([byte]) for byte in range(256))}
        )
        prefixes = {
            piece[:end] for piece in self.pieces for end in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda s: (len(s), s)))
        }
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(self.pieces)}
        self._steps = np.array(
            [nodes[s[:-1]] * 256 + s[-1] if s else -1 for s in nodes]
        )
        self._piece_at = np.array([piece_ids.get(prefix, -1) for prefix in nodes])

    def lattice(self, words: pa.Array) -> "Lattice":
        """Build a lattice with one arc for each occurrence of a piece within a word."""
        data, bounds = flatten_bytes(words)
        word_idx = np.repeat(np.arange(len(words)), np.diff(bounds))
        start = stop = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        arcs = [np.zeros((3, 0), np.int64)]
        while len(start):
            transition = node * 256 + data[stop]
            node = np.searchsorted(self._steps, transition, side="right") - 1
            in_trie = self._steps[node] == transition
            stop = stop + 1
            is_piece = in_trie & (self._piece_at[node] >= 0)
            arcs.append(
                np.array(
                    [start[is_piece], stop[is_piece], self._piece_at[node[is_piece]]]
                )
            )
            is_active = in_trie & (stop < bounds[word_idx[start] + 1])
            start = start[is_active]
            stop = stop[is_active]
            node = node[is_active]
        start, stop, piece = np.concatenate(arcs, axis=1)
        return Lattice(start, stop, piece, word_idx[start], bounds)


@kept_while_used
def vocabulary_for(model_file: str) -> Vocabulary:
    """Load the vocabulary from ``model_file``, cached per process."""
    return Vocabulary(model_file)


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattice for a batch of words whose byte offsets are given by ``bounds``.

    Each arc spans bytes ``start`` to ``stop`` and represents a ``piece`` of a ``word``. A state id
    is the byte offset plus the word index, so adjacent words do not share a boundary state.
    """

    start: np.ndarray
    stop: np.ndarray
    piece: np.ndarray
    word: np.ndarray
    bounds: np.ndarray

    @property
    def state_count(self) -> int:
        """The total number of states across all words."""
        return self.bounds[-1] + len(self.bounds) - 1

    def steps(self, backward: bool = False) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arcs in traversal order, grouped by the depth of their target within its word.

        Each group has source states, target states, pieces and the offset of each target's arcs.
        """
        source, target = (
            (self.stop, self.start) if backward else (self.start, self.stop)
        )
        depth = np.abs(target - self.bounds[self.word + backward])
        source = source + self.word
        target = target + self.word
        order = np.argsort(depth * self.state_count + target, kind="stable")
        source = source[order]
        target = target[order]
        piece = self.piece[order]
        offsets = np.append(np.flatnonzero(np.diff(target, prepend=-1)), len(target))
        levels = np.flatnonzero(
            np.diff(depth[order][offsets[:-1]], prepend=-1, append=-1)
        )
        for low, high in pairwise(levels.tolist()):
            arcs = slice(offsets[low], offsets[high])
            yield source[arcs], target[arcs], piece[arcs], offsets[
                low:high
            ] - arcs.start

    def _sweep(self, log_probs: np.ndarray, backward: bool) -> np.ndarray:
        """Compute the forward or backward log probability of each state under each model."""
        scores = np.zeros((self.state_count, log_probs.shape[1]))
        for source, target, piece, offsets in self.steps(backward):
            scores[target[offsets]] = np.logaddexp.reduceat(
                scores[source] + log_probs[piece], offsets
            )
        return scores

    def _ends(self) -> np.ndarray:
        return self.bounds[1:] + np.arange(len(self.bounds) - 1)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood under each column of piece log probabilities."""
        return self._sweep(log_probs, backward=False)[self._ends()]

    def expected_uses(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece in the weighted words under a single model."""
        forward, backward = (
            self._sweep(log_probs[:, None], reverse)[:, 0] for reverse in (False, True)
        )
        context_scores = (
            forward[self.start + self.word] + backward[self.stop + self.word]
        )
        posterior = np.exp(
            context_scores + log_probs[self.piece] - forward[self._ends()][self.word]
        )
        return np.bincount(self.piece, posterior * weights[self.word], len(log_probs))
