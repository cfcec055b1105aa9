"""Test the q-gram filter against a brute-force alignment of every passage with every text."""

import random
import re
from itertools import product, takewhile

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from tests.llm.corpus import documents, make_edge_case_rows, generate_prose
from touchline.llm import qgram_filter
from touchline.llm.decontamination import drop_contaminated, find_contamination
from touchline.llm.qgram_filter import MatchRule, QGramIndex
from touchline.llm.queries import benchmark_contamination
from touchline.session import create_local_dataframe
from touchline.sources.tables import read_table

BENCHMARK_SCHEMA = "item_id long, text string"


def normalise_text(text):
    return re.sub(r"[\W_]+", " ", text.lower()).lstrip()


def min_edit_distances(item, text):
    """Yield each length with the minimum edit distance from an item substring of that length to any text substring."""
    text_chars = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1)
    item_chars = np.array(list(map(ord, item)))
    distances = np.zeros((len(item) + 1, len(text) + 1), int)
    for length in range(1, len(item) + 1):
        costs = np.minimum(
            distances[:-1, 1:] + 1,
            distances[:-1, :-1] + (text_chars != item_chars[length - 1 :, None]),
        )
        distances = (
            np.minimum.accumulate(np.insert(costs, 0, length, axis=1) - offsets, axis=1)
            + offsets
        )
        yield length, distances.min()


def is_contaminated_by_brute_force(text, item, rule):
    item = normalise_text(item).strip()
    if len(item) < rule.min_chars:
        return bool(item) and f" {item} " in f" {normalise_text(text)} "
    min_length = max(min(len(item), rule.passage_chars), rule.min_chars)
    max_edits = rule.budget(len(item))
    candidates = takewhile(
        lambda pair: pair[1] <= max_edits,
        min_edit_distances(item, normalise_text(text)),
    )
    return any(
        length >= min_length and edits <= rule.budget(length)
        for length, edits in candidates
    )


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("rule", [MatchRule(), MatchRule(40, 0.15, 4, 12)])
def test_search_has_no_false_negatives_or_false_positives(rule, monkeypatch):
    monkeypatch.setattr(qgram_filter, "STRETCH", 1_000)
    monkeypatch.setattr(qgram_filter, "MOST_HITS", 300)
    rng = random.Random(5)
    items = [generate_prose(size, size) for size in (1, 7, 13, 25)] + ["la " * 40, ""]
    texts = []
    for n in range(120):
        item = rng.choice(items[1:5])
        copy = apply_random_edits(
            item[rng.choice([0, 0, 9]) :],
            rng.randint(0, int(1.7 * rule.error_rate * len(item))),
            rng,
        )
        embedded = (
            generate_prose(n % 3, 100 + n) + copy + generate_prose(n % 2, 300 + n)
        )
        texts += [embedded] if n % 9 else [copy[:30], copy[30:]]
    pairs = product(enumerate(texts), enumerate(items))
    expected = {
        (t, i)
        for (t, text), (i, item) in pairs
        if is_contaminated_by_brute_force(text, item, rule)
    }
    assert 40 < len(expected) < 115
    assert {
        (text, item)
        for text, item, *_ in QGramIndex(items, rule).search(pa.array(texts)).tolist()
    } == expected


def find_undetected_copies(item, copies):
    texts = pa.array([f"{'0' * 20} {copy} {'0' * 20}" for copy in copies])
    matched_indices = set(QGramIndex([item], MatchRule()).search(texts)[:, 0].tolist())
    return [copy for i, copy in enumerate(copies) if i not in matched_indices]


@pytest.mark.parametrize("changed", [range(5, 80, 14), range(32, 50, 3)])
def test_detects_excerpt_with_six_substitutions_at_any_offset(changed):
    item = normalise_text(generate_prose(40, 3)).strip()
    excerpts = [item[start : start + 80] for start in range(len(item) - 79)]
    assert not find_undetected_copies(
        item,
        [
            "".join("x" if n in changed else c for n, c in enumerate(text))
            for text in excerpts
        ],
    )


def test_detects_thirteen_word_excerpt_at_any_offset():
    words = generate_prose(80, 4).split()
    assert not find_undetected_copies(
        " ".join(words),
        [" ".join(words[start : start + 13]) for start in range(len(words) - 12)],
    )


def test_detects_item_with_any_single_word_replaced():
    words = generate_prose(20, 6).split()
    assert not find_undetected_copies(
        " ".join(words),
        [" ".join([*words[:n], "x" * 9, *words[n + 1 :]]) for n in range(len(words))],
    )


def test_short_item_matches_exactly_on_word_boundaries(spark):
    question = "世界上最高的山峰叫什么名字"
    items = [
        (1, "Who wrote Moby Dick?"),
        (2, f"{question}？"),
        (3, "art"),
        (4, "Art!"),
        (5, "?"),
    ]
    texts = [
        "Who wrote Moby Dick?",
        "😀 Q: WHO wrote\nMoby-Dick",
        f"请问{question}呢",
        "party smart",
        "",
        "fine art.",
    ]
    matches_df = find_contamination(
        documents(spark, enumerate(texts)),
        create_local_dataframe(spark, items, BENCHMARK_SCHEMA),
    )
    expected = [
        [(1, 0, 19, 0)],
        [(1, 5, 24, 0)],
        [(2, 2, 15, 0)],
        [],
        [],
        [(3, 5, 8, 0), (4, 5, 8, 0)],
    ]
    assert dict(matches_df.collect()) == dict(enumerate(expected))


def test_rejects_error_rate_too_high_for_qgram_size():
    with pytest.raises(ValueError, match="needs a smaller q"):
        MatchRule(error_rate=0.15)
    assert MatchRule(error_rate=0.15, q=5).budget(60) == 9


def test_match_offsets_are_independent_of_block_size(spark):
    first = generate_prose(30, 1).strip(".,")
    second = generate_prose(40, 2).strip(".,")
    benchmark = create_local_dataframe(
        spark,
        [(1, first), (1, first), (None, second), (3, None), (4, "")],
        BENCHMARK_SCHEMA,
    )
    copies = [
        (1, f"😀 -- {first.upper()}!"),
        (2, second.replace(" ", "\n  ")),
        (3, first[:60]),
        (4, first[:40]),
    ]
    docs = documents(spark, copies + make_edge_case_rows())
    for block_chars in (10, 10_000):
        matches_by_doc = dict(
            find_contamination(docs, benchmark, block_chars=block_chars).collect()
        )
        assert matches_by_doc.pop(1) == [(1, 5, 5 + len(first), 0)]
        assert [match.item_id for match in matches_by_doc.pop(2)] == [None]
        assert matches_by_doc.pop(3) == [(1, 0, 60, 0)]
        assert len(matches_by_doc) == 8 and not any(matches_by_doc.values())
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns and clean_docs.count() == docs.count() - 3


@pytest.mark.parametrize("mounted", [True, False])
def test_blocks_are_loaded_by_tasks_not_serialised_in_closures(
    spark, tmp_path, monkeypatch, mounted
):
    items = [(item_id, generate_prose(40, item_id)) for item_id in range(300)]
    docs = documents(spark, items[::30])
    pickled_closures = []
    map_in_arrow = type(docs).mapInArrow

    def map_in_arrow_spy(df, func, schema):
        pickled_closures.append(cloudpickle.dumps(func))
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", map_in_arrow_spy)
    if not mounted:
        spark.sparkContext._jsc.hadoopConfiguration().set(
            "fs.viewfs.mounttable.blocks.link./shared", tmp_path.as_uri()
        )
        monkeypatch.setattr(
            "touchline.workspace.shared_folder", lambda _: "viewfs://blocks/shared"
        )
    actual = find_contamination(
        docs, create_local_dataframe(spark, items, BENCHMARK_SCHEMA), block_chars=50_000
    ).collect()
    assert {
        doc_id: [match.item_id for match in matches] for doc_id, matches in actual
    } == {n: [n] for n, _ in items[::30]}
    assert len(pickled_closures) == 2 and not any(
        text.encode() in closure for _, text in items for closure in pickled_closures
    )


def test_empty_tables(spark):
    empty_benchmark = create_local_dataframe(spark, [], BENCHMARK_SCHEMA)
    benchmark = create_local_dataframe(
        spark, [(1, generate_prose(30, 1))], BENCHMARK_SCHEMA
    )
    assert find_contamination(
        documents(spark, [(1, generate_prose(30, 1))]), empty_benchmark
    ).collect() == [(1, [])]
    assert find_contamination(documents(spark, []), benchmark).collect() == []


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, medium_folder
):
    items = [
        normalise_text(row.text).strip()
        for row in read_table(spark, medium_folder, "benchmark").collect()
    ]
    texts = {
        row.doc_id: normalise_text(row.text)
        for row in read_table(spark, medium_folder, "documents").collect()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.contaminated
        for row in benchmark_contamination(spark, medium_folder).collect()
    } == expected
