"""Test PII detection and redaction against reference regexes. All addresses, numbers and secrets are synthetic."""

import hashlib
import random
import re
import time
from collections import defaultdict

import pytest

from tests.llm.corpus import documents, make_edge_case_rows, generate_prose
from touchline.llm.pii import (
    BootstrapSettings,
    bootstrap_patterns,
    find_personal_data,
    redact_personal_data,
)
from touchline.llm.queries import personal_data
from touchline.session import create_local_dataframe
from touchline.sources.tables import read_table


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    checksum = sum(
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def spans_by_brute_force(text):
    matches = (
        (kind, m)
        for kind, (pattern, _) in REFERENCE_RULES.items()
        for m in re.finditer(pattern, text or "")
    )
    return [(kind, *m.span()) for kind, m in matches if REFERENCE_RULES[kind][1](m[0])]


def test_base_spans_match_reference_regexes(spark):
    fragments = "a@b.example|x|@|.|.| | |-|+|😀|\n|1.2.3.4|0255.0.00.9|256.1.1.1|"
    fragments += "4111 1111 1111 1111|4111111111111112|+1 (202) 555-0100|7|_"
    rng = random.Random(3)
    rows = [
        (n, "".join(rng.choices(fragments.split("|"), k=n % 40))) for n in range(400)
    ] + make_edge_case_rows()
    rows.append((950, "a@b.example 10.0.0.1 " * 3_000))
    texts = dict(rows)
    actual = find_personal_data(documents(spark, rows)).collect()
    assert len(actual) == len(rows) and {
        span.kind for row in actual for span in row.base_spans
    } == set(REFERENCE_RULES)
    for row in actual:
        assert row.base_spans == spans_by_brute_force(texts[row.doc_id])
        assert set(row.base_spans) <= set(row.spans)


def test_long_repetitive_input_avoids_stack_overflow_and_quadratic_time(spark):
    rows = [
        (1, "1" * 300_000),
        (2, "a" * 300_000 + "@"),
        (3, "x@y" + ".z" * 100_000),
        (4, "+1" + " " * 300_000 + "1."),
    ]
    actual = {
        row.doc_id: row.base_spans
        for row in find_personal_data(documents(spark, rows)).collect()
    }
    assert actual == {1: [], 2: [], 3: [("email", 0, 200_003)], 4: []}


def contact_corpus():
    """Build rows with order numbers and with phone numbers after "ring me on". Local numbers also follow "hotline"."""
    local_numbers = [f"555-01{n}0" for n in range(5)]
    phrases = [f"ring me on +1 202 555 01{n:02}" for n in range(40)] + [
        f"ring me on {number}" for number in local_numbers
    ]
    phrases += [f"hotline: {number}" for number in [*local_numbers, "ext7731x"]] + [
        f"order A{n}00931" for n in range(9)
    ]
    phrases += [f"the user{n}@mail.example" for n in range(9)] + [
        "the v2.10.4b",
        "the end of the day, " * 200,
    ]
    return [
        (n, f"{generate_prose(9, n)} {phrase} q{'z' * n}")
        for n, phrase in enumerate(phrases)
    ]


def test_bootstrapping_discovers_new_identifiers_from_seed_patterns(spark):
    docs = documents(spark, contact_corpus())
    result = bootstrap_patterns(docs)
    discovered = {
        row.value: (row.kind, row["round"])
        for row in result.entities.where("round > 0").collect()
    }
    assert discovered == {f"555-01{n}0": ("phone", 1) for n in range(5)} | {
        "ext7731x": ("phone", 2)
    }
    assert {row.pattern for row in result.patterns.collect()} == {
        "on _",
        "me on _",
        "hotline _",
    }

    seeds_df = create_local_dataframe(
        spark, [(f"A{n}00931", "order") for n in range(7)], "value string, kind string"
    )
    redacted = " ".join(
        row.text
        for row in redact_personal_data(
            docs, seeds_df, BootstrapSettings(rounds=1)
        ).collect()
    )
    assert redacted.count("[PHONE]") == 50 and redacted.count("[ORDER]") == 9
    assert "ext7731x" in redacted and "v2.10.4b" in redacted


def test_short_discovered_identifier_is_redacted_only_where_its_pattern_matches(spark):
    texts = [
        *(f"password f00dfeed{n}" for n in range(9)),
        "password 42",
        "a team of 42 people",
    ]
    redacted = dict(
        redact_personal_data(documents(spark, enumerate(texts)))
        .select("doc_id", "text")
        .collect()
    )
    assert [redacted[9], redacted[10]] == ["password [SECRET]", "a team of 42 people"]


def confidence_by_brute_force(edges, seeds, settings=BootstrapSettings()):
    """Compute each identifier's confidence and discovery round from (pattern, identifier) edges."""
    values_by_pattern, accepted = defaultdict(set), dict.fromkeys(seeds, (1.0, 0))
    for pattern, value in edges:
        values_by_pattern[pattern].add(value)
    for round_number in range(1, len(edges)):
        confidences = {
            pattern: [accepted[value][0] for value in values if value in accepted]
            for pattern, values in values_by_pattern.items()
        }
        scores = {
            p: sum(support) / (len(values_by_pattern[p]) + 1)
            for p, support in confidences.items()
            if len(support) >= settings.min_support
        }
        for pattern in sorted(
            (p for p in scores if scores[p] >= settings.min_confidence), key=scores.get
        )[::-1]:
            accepted = (
                dict.fromkeys(
                    values_by_pattern[pattern], (scores[pattern], round_number)
                )
                | accepted
            )
    return accepted


def test_multi_round_confidence_propagation_matches_brute_force(spark):
    names = [f"Ka{first} Lo{second}" for first in "abcdef" for second in "abcdef"]
    # Each later pattern depends on the previous one: its support is two seeds plus the name that one discovered.
    edges = [
        (f"cue{'x' * step}", name)
        for step in range(5)
        for name in [*names[:2], *names[2 + step : 4 + step]]
    ]
    edges += [("beside", name) for name in names[20:30]]
    settings = BootstrapSettings(min_confidence=0.45)
    docs = documents(
        spark,
        [(n, f"{pattern}{' ' * 100}{name}") for n, (pattern, name) in enumerate(edges)],
    )
    seeds_df = create_local_dataframe(
        spark, [(name, "name") for name in names[:3]], "value string, kind string"
    )
    actual = {
        row.value: (row.confidence, row["round"])
        for row in bootstrap_patterns(docs, seeds_df, settings).entities.collect()
    }
    expected = confidence_by_brute_force(edges, names[:3], settings)
    assert (
        actual == {name: pytest.approx(result) for name, result in expected.items()}
        and actual[names[7]][1] == 5
    )


def test_redaction_scales_linearly_and_leaves_no_identifiers_on_disk(
    spark, own_shared_folder
):
    def time_redaction(n_spans):
        docs = documents(
            spark,
            [
                (
                    1,
                    "".join(
                        f"é😀 write to user{n}@mail.example, " for n in range(n_spans)
                    ),
                )
            ],
        )
        redacted_df = redact_personal_data(docs)
        start = time.perf_counter()
        assert redacted_df.collect()[0].text == "é😀 write to [EMAIL], " * n_spans
        return time.perf_counter() - start

    assert 8 * time_redaction(5_000) > time_redaction(20_000)
    assert [
        spark.read.parquet(str(path)).columns for path in own_shared_folder.iterdir()
    ] == [["row", "learnt"]] * 2


def test_redaction_preserves_rows_columns_and_non_pii_text(spark):
    pii_cases = {
        1: ("😀 a@b.example, +4222222222222 ok", "😀 [EMAIL], [PHONE] ok"),
        2: ('token = "f00dfeed42" 1.2.3.4', 'token = "[SECRET]" [IP]'),
    }
    clean_rows = [
        *make_edge_case_rows(),
        (3, "version 2.0 of 1999, order 4111111111111112"),
    ]
    docs = documents(
        spark,
        [(doc_id, before) for doc_id, (before, _) in pii_cases.items()] + clean_rows,
    )
    expected_df = documents(
        spark,
        [(doc_id, after) for doc_id, (_, after) in pii_cases.items()] + clean_rows,
    )
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    assert sorted(redacted_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )


def test_empty_input_returns_no_personal_data(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_query_hashes_base_spans_without_python_udfs(spark, medium_folder):
    texts = {
        row.doc_id: row.text
        for row in read_table(spark, medium_folder, "documents").collect()
    }
    result_df = personal_data(spark, medium_folder)
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
    for row in result_df.collect():
        spans = spans_by_brute_force(texts.pop(row.doc_id))
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in formatted_spans
        ] == formatted_spans
    assert not texts
