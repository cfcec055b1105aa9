"""Test the filter audit against applying the filters in every order. All texts and labels are synthetic."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from tests.comparing import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.llm.corpus import make_edge_case_rows, generate_words
from touchline.llm.filter_audit import (
    MAX_FILTERS,
    audit_filters,
    audit_text_filters,
    store_id_tables,
)
from touchline.llm.queries import filter_interactions
from touchline.llm.sql import FILTER_INTERACTIONS_SQL
from touchline.session import create_local_dataframe

SOURCED_DOCS_SCHEMA = (
    "doc_id long, text string, source string, id int, part int, digest int, n_words int"
)
LABELS_SCHEMA = "doc_id long, quality int, toxic int, id int"


def audit_by_brute_force(
    records: list[tuple], filter_names: str, labels: list[str], separator: str = ""
) -> list[tuple]:
    """Return the expected audit rows by applying every filter order to (part, failed filters, labels) records."""
    rows, shapley = [], Counter()
    for part in {record[0] for record in records}:
        part_records = [record[1:] for record in records if record[0] == part]
        for order in permutations(filter_names):
            remaining = part_records
            for step, name in enumerate(order, 1):
                removed = [
                    doc_labels for failed, doc_labels in remaining if name in failed
                ]
                remaining = [
                    (failed, doc_labels)
                    for failed, doc_labels in remaining
                    if name not in failed
                ]
                failing = [failed for failed, _ in part_records if name in failed]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    failing.count({name}),
                )
                removed_per_label = (
                    sum(label in doc_labels for doc_labels in removed)
                    for label in labels
                )
                rows.append(
                    (
                        name,
                        (
                            part,
                            separator.join(order),
                            step,
                            *counts,
                            *removed_per_label,
                        ),
                    )
                )
                shapley[part, name] += len(removed)
    return sort_rows((*row, shapley[row[0], name]) for name, row in rows)


def failed_filters(doc_id: int | None, text: str, rows: list[tuple]) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    same_text_ids = [
        other_id
        for other_id, other_text, _ in rows
        if (other_text or "") == text and None not in (other_id, doc_id)
    ]
    failed_by_filter = {
        "A": len(words) < 200,
        "B": 2 * len(set(words)) < len(words),
        "C": 50 * len(re.findall("[A-Z]", text)) > len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": any(other_id < doc_id for other_id in same_text_ids),
    }
    return {name for name, failed in failed_by_filter.items() if failed}


def test_text_filter_audit_matches_brute_force(spark):
    rng = random.Random(4)
    distinct_words = [f"w{n}" for n in range(200)]
    boundary_cases = [
        distinct_words,
        distinct_words[1:],
        distinct_words[:100] * 2,
        distinct_words[:100] * 2 + ["w0"],
    ]
    boundary_cases += [["A" + "é" * 49], ["A" + "😀" * 48]]
    random_cases = [
        generate_words(rng.choice([20, 250]), n % 9) * rng.choice([1, 3])
        + rng.choice([[], ["SHOUT" * 40]])
        + ["#"] * (n % 2)
        for n in range(150)
    ]
    texts = [
        *enumerate(map(" ".join, boundary_cases + random_cases)),
        *make_edge_case_rows(),
        (0, "other text"),
        (None, ""),
    ]
    rows = [(*row, rng.choice(["web", "web", "books", "", None])) for row in texts]
    label_rows = [
        (rng.choice([*range(170), None]), *rng.choices([0, 1, None], k=2), 0)
        for _ in range(200)
    ]
    ids_by_label = {
        name: {row[0] for row in label_rows if row[i] == 1} - {None}
        for name, i in [("good", 1), ("toxic", 2)]
    }
    records = [
        (
            source or "",
            failed_filters(doc_id, text or "", rows),
            [name for name in ids_by_label if doc_id in ids_by_label[name]],
        )
        for doc_id, text, source in rows
    ]
    assert len({frozenset(failed) for _, failed, _ in records}) > 25
    docs = create_local_dataframe(
        spark, [(*row, 1, 2, 3, 4) for row in rows], SOURCED_DOCS_SCHEMA
    )
    audit = audit_text_filters(
        docs, create_local_dataframe(spark, label_rows, LABELS_SCHEMA)
    )
    assert collect_sorted_rows(audit) == audit_by_brute_force(
        records, "ABCDE", ["good", "toxic"]
    )


def test_audits_arbitrary_id_tables(spark, tmp_path):
    ids_by_filter = {
        "spam": ["a", "b", "b", "stranger", None],
        "copy": ["b", "c"],
        "idle": [],
    }
    tables = {
        name: create_local_dataframe(spark, zip(ids), "url string")
        for name, ids in ids_by_filter.items()
    }
    rows = [
        ("a", "x"),
        ("b", "x"),
        ("b", "x"),
        ("c", None),
        (None, "x"),
        ("d", "clean"),
    ]
    records = [
        (
            part or "",
            {name for name, ids in ids_by_filter.items() if key and key in ids},
            [],
        )
        for key, part in rows
    ]
    failed_id_tables = store_id_tables(tables, str(tmp_path / "ids"))
    audit = audit_filters(
        create_local_dataframe(spark, rows, "id string, part string"),
        failed_id_tables,
        separator=">",
    )
    assert collect_sorted_rows(audit) == audit_by_brute_force(
        records, ids_by_filter, [], ">"
    )


def test_empty_table_produces_empty_audit(spark):
    assert (
        audit_text_filters(
            create_local_dataframe(spark, [], SOURCED_DOCS_SCHEMA),
            create_local_dataframe(spark, [], LABELS_SCHEMA),
        ).count()
        == 0
    )


def test_rejects_too_many_filters(spark):
    empty_df = create_local_dataframe(spark, [], "id long, part string")
    with pytest.raises(ValueError, match="filters"):
        audit_filters(
            empty_df, dict.fromkeys(map(str, range(MAX_FILTERS + 1)), empty_df)
        )


def test_query_matches_reference_sql(spark, medium_folder):
    assert_matches_sql(
        filter_interactions(spark, medium_folder),
        medium_folder,
        FILTER_INTERACTIONS_SQL,
    )
