"""Test repeated substring detection against a brute-force sliding-window count."""

import re
from collections import Counter
from os.path import commonprefix
from random import Random

import pytest

from tallyhouse.llm import suffix_merge
from tallyhouse.llm.substrings import (
    remove_repeated_substrings,
    find_repeated_substrings,
)
from tests.llm import corpus


def brute_force_deduplicate(
    texts: list[str | None], length: int
) -> list[tuple[tuple, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        t[i : i + length] for t in encoded for i in range(len(t) - length + 1)
    )
    results = []
    for text in encoded:
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        spans = tuple(run.span() for run in re.finditer(b"\1+", mask))
        results.append(
            (spans, bytes(byte for byte, removed in zip(text, mask) if not removed))
        )
    return results


def generate_overlapping_texts(rng: Random, length: int) -> list[str]:
    """Generate texts from overlapping slices of a few passages, many near ``length`` bytes."""

    def random_text(size: int) -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz é", k=size))

    passages = [random_text(3 * length) for _ in range(12)]

    def random_slice() -> str:
        start = rng.randint(0, 2 * length)
        return rng.choice(passages)[
            start : start + rng.randint(length // 2, 3 * length // 2)
        ]

    texts = [
        "".join(random_slice() + random_text(rng.randint(0, 9)) for _ in range(3))
        for _ in range(50)
    ]
    common = "".join(rng.choices("0123456789", k=length - 2))
    padded = [f"{random_text(30)}{common}{random_text(30)}" for _ in range(90)]
    repeat = random_text(length)
    return [
        *texts,
        *padded,
        "z" * length,
        "y" * (length + 1),
        "xw" * length,
        f"{repeat}-{repeat}",
    ]


@pytest.mark.parametrize(
    ("length", "core_limit"), [(400, 20_000), (400, 3), (21, 20_000), (1, 3)]
)
def test_spans_match_brute_force(spark, as_at_scale, length, core_limit):
    rows = corpus.with_edge_case_rows(
        generate_overlapping_texts(Random(length + core_limit), length)
    )
    actual_df = find_repeated_substrings(
        corpus.documents(spark, rows), length, core_limit=core_limit
    )
    expected = brute_force_deduplicate([text for _, text in rows], length)
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in actual_df.collect()
    ) == Counter((row[0], *result) for row, result in zip(rows, expected))


def test_removal_preserves_character_boundaries_and_unique_texts(spark):
    rng = Random(10)
    passage = corpus.generate_text(rng, 100)
    long_text = corpus.generate_text(rng, 120_000)
    rows = [
        (1, f"one ä{passage}é one"),
        (2, f"two Ĥ{passage}è two"),
        (3, f" {passage}\n"),
    ]
    rows += [(4, None), (5, ""), (6, "clean"), (7, f"{long_text}<{passage}>")]
    rows += [(8, f"[{'a' * 600_000}]")]
    deduplicated_df = remove_repeated_substrings(corpus.documents(spark, rows))
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == [
        (1, "one  one"),
        (2, "two  two"),
        *rows[3:6],
        (7, f"{long_text}<>"),
        (8, "[]"),
    ]
    corpus.assert_colliding_columns_preserved(deduplicated_df)


def test_empty_table_has_no_repeated_substrings(spark):
    assert find_repeated_substrings(corpus.documents(spark, [])).collect() == []


@pytest.mark.parametrize("run_count", [1, 2, 5, 16])
def test_merge_sorts_without_rescanning_known_prefixes(monkeypatch, run_count):
    rng = Random(run_count)
    runs = [
        sorted(
            b"shared" + bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(n)
        )
        for n in [60, 0, 7, 90][:run_count] + [25] * (run_count - 4)
    ]
    encoded_runs = [
        list(
            suffix_merge.front_code(
                suffix_merge.Suffix(text, b"", b"", 0) for text in run
            )
        )
        for run in runs
    ]
    original_common_prefix = suffix_merge.common_prefix
    matched_lengths = []

    def common_prefix_spy(left: bytes, right: bytes, known_length: int) -> int:
        matched_lengths.append(
            original_common_prefix(left, right, known_length) - known_length
        )
        return known_length + matched_lengths[-1]

    monkeypatch.setattr(suffix_merge, "common_prefix", common_prefix_spy)
    merged = list(
        suffix_merge.merge_runs([suffix_merge.decode(run) for run in encoded_runs])
    )
    expected = sorted(text for run in runs for text in run)
    prefix_lengths = [
        len(commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]
    assert [(suffix.text, suffix.shared) for suffix in merged] == list(
        zip(expected, prefix_lengths)
    )
    assert sum(matched_lengths) == sum(prefix_lengths) - sum(
        entry[0] for run in encoded_runs for entry in run
    )


@pytest.mark.parametrize(("size", "kept"), [(399, True), (400, False)])
def test_length_threshold_counts_bytes_not_words(spark, size, kept):
    passage = " ".join(f"w{i}" for i in range(200))[:size]
    docs_df = corpus.documents(spark, [(1, f"({passage})"), (2, f"[{passage}]")])
    remaining = passage if kept else ""
    deduplicated_df = remove_repeated_substrings(docs_df)
    assert sorted(row.text for row in deduplicated_df.collect()) == [
        f"({remaining})",
        f"[{remaining}]",
    ]
