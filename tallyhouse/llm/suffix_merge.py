"""Front coding, longest common prefix (LCP) merging and repeat detection for sorted suffix runs."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from operator import attrgetter


@dataclass(slots=True)
class Suffix:
    """A truncated suffix starting at a given position in a document.

    Attributes:
        context: The bytes preceding the position, in reverse order.
        shared: The LCP length with the previous suffix in the run.
        reach_back, reach_on: How far the repeats found at this position extend left and right.
    """

    text: bytes
    context: bytes
    doc: bytes
    position: int
    shared: int = 0
    reach_back: int = 0
    reach_on: int = 0


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the LCP length, assuming the first ``known`` bytes already match."""
    end = min(len(one), len(other))
    one, other = one[known:end], other[known:end]
    if one == other:
        return end
    return end - ((int.from_bytes(one) ^ int.from_bytes(other)).bit_length() + 7) // 8


def front_code(run: Iterable[Suffix]) -> Iterator[tuple[int, bytes, bytes, bytes, int]]:
    """Encode each text in a sorted run as its LCP length with the previous text plus a remainder."""
    previous = b""
    for suffix in run:
        lcp = common_prefix(previous, suffix.text)
        yield lcp, suffix.text[lcp:], suffix.context, suffix.doc, suffix.position
        previous = suffix.text


def decode(run: Iterable[tuple[int, bytes, bytes, bytes, int]]) -> Iterator[Suffix]:
    """Decode a run produced by ``front_code``."""
    text = b""
    for lcp, remainder, context, doc, position in run:
        text = text[:lcp] + remainder
        yield Suffix(text, context, doc, position, lcp)


def _sorts_first(one: Suffix | None, other: Suffix | None) -> bool:
    """Return whether ``one`` sorts first. None marks an exhausted run and sorts last.

    Both ``shared`` values must be LCP lengths with the same smaller suffix. If they differ, the
    longer LCP wins without a byte comparison; otherwise comparison starts after that prefix. On
    return, the loser's ``shared`` is its LCP length with the winner.
    """
    if one is None or other is None:
        return other is None
    if one.shared != other.shared:
        return one.shared > other.shared
    lcp = common_prefix(one.text, other.text, one.shared)
    is_first = one.text[lcp : lcp + 1] <= other.text[lcp : lcp + 1]
    (other if is_first else one).shared = lcp
    return is_first


def merge_runs(runs: Sequence[Iterator[Suffix]]) -> Iterator[Suffix]:
    """Merge sorted runs with an LCP-aware loser tree that never recompares a known prefix.

    The ``shared`` lengths are updated for the merged order.
    See Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting", 2017.
    """
    num_runs = len(runs)
    heads = [next(run, None) for run in runs]
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        pair = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (
            pair if _sorts_first(heads[pair[0]], heads[pair[1]]) else pair[::-1]
        )
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if not _sorts_first(heads[winner], heads[losers[node]]):
                winner, losers[node] = losers[node], winner
            node //= 2


def _merge_by_context(
    one: list[Suffix], other: list[Suffix], shared: int, length: int
) -> list[Suffix]:
    """Merge two context-sorted lists whose texts have a common prefix of ``shared`` bytes.

    A suffix's longest left match is adjacent to it in this order, so only neighbours are compared.
    """
    smaller, larger = sorted((one, other), key=len)
    for suffix in smaller:
        insert_idx = bisect_left(larger, suffix.context, key=attrgetter("context"))
        for neighbour in larger[max(insert_idx - 1, 0) : insert_idx + 1]:
            context_lcp = common_prefix(suffix.context, neighbour.context)
            if context_lcp + shared >= length:
                for repeat in (suffix, neighbour):
                    repeat.reach_back = max(repeat.reach_back, context_lcp)
                    repeat.reach_on = max(repeat.reach_on, shared)
        larger.insert(insert_idx, suffix)
    return larger


def find_repeats(
    sorted_suffixes: Iterable[Suffix], length: int, core: int
) -> Iterator[Suffix]:
    """Yield suffixes that match another over at least ``length`` bytes, including context.

    LCP intervals are traversed bottom-up, stopping at a depth of ``core`` bytes, the minimum
    common prefix of any such match.
    """
    interval_stack: list[tuple[int, list[Suffix]]] = []
    current: list[Suffix] = []
    for suffix in chain(sorted_suffixes, [Suffix(b"", b"", b"", 0)]):
        while interval_stack and interval_stack[-1][0] >= suffix.shared:
            lcp, previous = interval_stack.pop()
            current = _merge_by_context(previous, current, lcp, length)
        if suffix.shared >= core:
            interval_stack.append((suffix.shared, current))
        else:
            yield from (repeat for repeat in current if repeat.reach_on)
        current = [suffix]
