"""Test suffix arrays against a naive sort, and substring deduplication against a brute-force sliding window."""

import hashlib
import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import read_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_prose
from touchline.llm import repeats
from touchline.llm.queries import repeated_passages
from touchline.llm.repeats import deduplicate_substrings
from touchline.llm.suffix_array import (
    common_prefix_lengths,
    is_s_type_suffix,
    build_suffix_array,
)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from([0, 1, 97, 98, 255]), max_size=70).map(bytes),
    st.integers(1, 40),
)
def test_suffix_array_is_sorted_with_correct_lcp_lengths(text, depth):
    data = np.frombuffer(text, np.uint8)
    assert is_s_type_suffix(data).tolist() == [
        text[i:] < text[i + 1 :] for i in range(len(text))
    ]
    suffix_array = build_suffix_array(data, depth)
    keys = [text[i : i + depth].ljust(depth, b"\0") for i in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and keys == sorted(keys)
    expected_lcp = [
        next((i for i in range(depth) if a[i] != b[i]), depth)
        for a, b in zip(keys, keys[1:], strict=False)
    ]
    assert common_prefix_lengths(data, suffix_array, depth)[1:].tolist() == expected_lcp


def test_suffix_array_and_lcp_lengths_are_correct_for_long_repetitive_text():
    text = "".join(
        generate_prose(120, 1)[start:] + generate_prose(5, start)
        for start in range(0, 90, 13)
    ).encode()
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8), 100)
    keys = [text[i : i + 100].ljust(100, b"\0") for i in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and keys == sorted(keys)
    expected_lcp = [len(commonprefix(pair)) for pair in pairwise(keys)]
    assert (
        common_prefix_lengths(np.frombuffer(text, np.uint8), suffix_array, 100)[
            1:
        ].tolist()
        == expected_lcp
    )


def removal_by_brute_force(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data) + 2, bool)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start + 1 : start + 1 + window] = True
            seen.add(data[start : start + window])
        spans = np.flatnonzero(np.diff(removed_mask)).reshape(-1, 2).tolist()
        results[doc_id] = (
            doc_id,
            len(data),
            spans,
            np.frombuffer(data, np.uint8)[~removed_mask[1:-1]].tobytes(),
        )
    return sorted((results[doc_id] for doc_id, _ in rows), key=str)


@pytest.mark.parametrize(
    ("window", "shard_segments"), [(100, 8_192), (100, 3), (7, 50)]
)
def test_substring_deduplication_matches_brute_force(spark, window, shard_segments):
    passage = generate_prose(60, 1)
    line = "x" * 40 + "0123456789" * 5
    texts = [
        f"{generate_prose(n % 7, 100 + n)} {passage[n % 5 * 9 :]}{generate_prose(n % 4, 200 + n)}"
        for n in range(25)
    ]
    texts += [
        f"{generate_prose(5, 300 + n)}{line}{n % 3}{generate_prose(4, 400 + n % 6)}"
        for n in range(25)
    ]
    texts += [
        "a" * 99,
        "a" * 100,
        "a" * 101,
        "ab" * 700,
        "ñ" * 333,
        passage[:50],
        passage[50:],
        passage * 3,
    ]
    texts += [f"{n}é "[: 1 + n % 4] * (window // (1 + n % 4) + n) for n in range(1, 40)]
    texts += [
        "".join(random.Random(n).choices([chr(0x100 + n), "-"], [9, 1], k=2 * window))
        for n in range(40)
    ]
    rows = [
        *zip(range(80, -80, -1), texts, strict=False),
        *make_edge_case_rows(30_000 if shard_segments > 50 else 300),
    ]
    actual = deduplicate_substrings(
        documents(spark, rows), window, shard_segments
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(list, row.removed)), bytes(row.kept))
        for row in actual
    ]
    assert sorted(actual, key=str) == removal_by_brute_force(rows, window)


def test_query_matches_brute_force(spark, medium_folder):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(medium_folder, "documents")
    ]
    assert sorted(repeated_passages(spark, medium_folder).collect()) == sorted(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in removal_by_brute_force(rows, 100)
    )


def test_hash_collisions_do_not_remove_distinct_segments(spark, monkeypatch):
    original_segments = repeats._segments

    def force_hash_collisions(*args):
        for batch in original_segments(*args):
            zero_hashes = pa.array([0] * len(batch), pa.int64())
            yield batch.drop_columns(["anchor", "content"]).append_column(
                "anchor", zero_hashes
            ).append_column("content", zero_hashes)

    monkeypatch.setattr(repeats, "_segments", force_hash_collisions)
    actual_df = deduplicate_substrings(
        documents(spark, [(1, "abcdefg"), (2, "hijklmn"), (3, "opqrstu")]), window=7
    )
    assert [row.removed for row in actual_df.collect()] == [[], [], []]


def test_texts_sharing_an_id_keep_one_copy_of_passage_and_only_spans_remain_on_disk(
    spark, own_shared_folder
):
    passage = generate_prose(900, 2)
    actual = deduplicate_substrings(
        documents(spark, [(1, f"<{passage}>"), (1, f"[{passage}]"), (2, passage)])
    ).collect()
    assert sorted((row.doc_id, len(row.kept)) for row in actual) == [
        (1, 2),
        (1, len(passage.encode()) + 2),
        (2, 0),
    ]
    assert [path.name.partition("-")[0] for path in own_shared_folder.iterdir()] == [
        "repeats"
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(documents(spark, [])).collect() == []
