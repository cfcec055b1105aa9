"""Test periodic run detection against a brute-force search over every period. All texts are synthetic."""

import hashlib
import random
import re
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_words
from touchline.llm.periodic_runs import collapse_runs, find_runs, z_function
from touchline.llm.queries import periodic_run_report


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs_by_brute_force(
    words: list[str], min_length: int = 12
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for every run, using the smallest period of each span."""
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, group in groupby(map(str.__eq__, words, words[period:])):
            size = len(list(group))
            if is_match and size + period >= max(min_length, 2 * period):
                periods.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def report_by_brute_force(doc_id: int | None, words: list[str]) -> tuple:
    """Return the expected report row for a document with the given words."""
    runs = runs_by_brute_force(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    longest_run = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_run_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2])
        if longest_run
        else (None,) * 4
    )
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    collapsed = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    return (
        doc_id,
        len(runs),
        *longest_run_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in (runs_csv, collapsed)),
    )


def repetitive_texts() -> list[tuple[int, str]]:
    """Generate Fibonacci words (densest in runs), random small-vocabulary texts, and nested and truncated repeats."""
    rng, fibonacci = random.Random(5), ["a", "ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        *fibonacci,
        "a" * 11,
        "a" * 12,
        "a" * 300,
        "aA" * 6,
        "abcdef" * 2,
        ("abcdefg" * 2)[:-1],
    ]
    texts += [
        rng.choices("ab", [1, rng.randint(1, 9)], k=rng.randint(0, 200))
        for _ in range(40)
    ]
    for seed in range(120):
        pattern = generate_words(
            rng.choice([1, 2, 3, 4, 7, 8, 15, 16, 17, 31, 32, 33, 63, 64, 70]), seed
        )
        repeated = (pattern * 9)[
            : rng.choice(
                [
                    2 * len(pattern) - 1,
                    2 * len(pattern),
                    rng.randint(0, 5 * len(pattern)),
                ]
            )
        ]
        texts.append(
            generate_words(rng.randint(0, 40), ~seed)
            + (repeated + ["|"]) * rng.choice([1, 1, 2, 3])
            + repeated[:-1]
        )
    return [
        (n, "".join(word + rng.choice([" ", "\n", " \t"]) for word in text))
        for n, text in enumerate(texts)
    ]


@given(st.lists(st.integers(0, 2), max_size=40))
def test_z_function_returns_longest_common_prefix_lengths(items):
    prefix_lengths = [
        max(n for n in range(len(items) + 1) if items[:n] == items[pos : pos + n])
        for pos in range(len(items))
    ]
    assert z_function(items) == prefix_lengths


@pytest.mark.parametrize("min_length", [2, 5, 12, 41])
def test_runs_match_brute_force(spark, min_length):
    rows = repetitive_texts()
    expected = [
        (doc_id, *run)
        for doc_id, text in rows
        for run in runs_by_brute_force(split_words(text), min_length)
    ]
    assert collect_sorted_rows(
        find_runs(documents(spark, rows), min_length)
    ) == sort_rows(expected)


def test_report_matches_brute_force_including_edge_cases(spark):
    periodic_rows = [
        (950, "go on " * 9),
        (950, "go on " * 9),
        (950, "so " * 20),
        (None, "é😀 " * 12),
        (None, "x y z " * 5),
    ]
    rows = [*repetitive_texts(), *make_edge_case_rows(1_500), *periodic_rows]
    expected = [
        report_by_brute_force(doc_id, split_words(text)) for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        periodic_run_report(documents(spark, rows))
    ) == sort_rows(expected)


def test_long_runs_are_merged_across_tiles(spark):
    pattern = [f"w{n}" for n in range(50_001)]
    rows = [
        (1, "start " + "la " * 200_000 + "end"),
        (2, " ".join(["start", *pattern, *pattern, *pattern[:7], "end"])),
    ]
    actual = {
        row.doc_id: row for row in collapse_runs(documents(spark, rows)).collect()
    }
    assert (actual[1].runs, actual[1].collapsed) == ([(1, 1, 200_000)], "start la end")
    assert (actual[2].runs, actual[2].collapsed) == (
        [(1, 50_001, 100_009)],
        " ".join(["start", *pattern, "end"]),
    )


def test_handles_empty_tables_and_blank_texts(spark):
    assert periodic_run_report(documents(spark, [])).count() == 0
    assert collect_sorted_rows(
        collapse_runs(documents(spark, [(1, None), (2, " ")]))
    ) == [(1, [], ""), (2, [], "")]


def test_rejects_min_length_below_two(spark):
    with pytest.raises(ValueError, match="min_length"):
        find_runs(documents(spark, []), min_length=1)
