"""Test SimHash grouping against a brute-force all-pairs comparison. All texts are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash

from tests import brute_force
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_words
from touchline.llm import hamming_join
from touchline.llm.pigeonhole import (
    allocate_thresholds,
    optimal_part_count,
    to_bit_matrix,
    partition_bits,
    bits_to_mask,
    plan_search,
)
from touchline.llm.queries import fingerprint_groups
from touchline.llm.simhash import simhash_groups
from touchline.session import create_local_dataframe


def fingerprint_by_brute_force(text: str | None, width: int) -> int:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    ]
    bit_columns = zip(
        *(f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles),
        strict=True,
    )
    return int(
        "".join(str(int(2 * column.count("1") > len(column))) for column in bit_columns)
        or "0",
        2,
    )


def groups_by_brute_force(fingerprints: list[int], radius: int) -> list[int]:
    """Return, for each fingerprint, the index of the first fingerprint in its connected component."""
    values = np.array(fingerprints, np.uint64)
    groups = np.arange(len(fingerprints))
    for value in values:
        neighbour_groups = groups[np.bitwise_count(values ^ value) <= radius]
        groups[np.isin(groups, neighbour_groups)] = neighbour_groups.min()
    return groups.tolist()


def simhash_by_brute_force(rows: list[tuple], width: int, radius: int) -> list[tuple]:
    fingerprints = [fingerprint_by_brute_force(text, width) for _, text in rows]
    members = list(
        zip(
            [doc_id for doc_id, _ in rows],
            fingerprints,
            groups_by_brute_force(fingerprints, radius),
            strict=True,
        )
    )
    min_doc_ids = {
        group: doc_id
        for doc_id, _, group in sorted(
            (row for row in members if row[0] is not None), reverse=True
        )
    }
    return [
        (doc_id, fingerprint, min_doc_ids.get(group))
        for doc_id, fingerprint, group in members
    ]


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def make_fingerprint_df(spark, fingerprints):
    return create_local_dataframe(
        spark, [(signed(value),) for value in fingerprints], "fingerprint long"
    )


def make_clustered_fingerprints() -> list[int]:
    """Generate one loose cluster, plus chains with Hamming distances both below and above every tested radius."""
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    values = [
        centre ^ int(bits_to_mask(rng.sample(range(40), rng.randint(0, 8))))
        for _ in range(1_000)
    ]
    for _ in range(500):
        values.append(rng.getrandbits(64))
        for _ in range(3):
            values.append(
                values[-1] ^ int(bits_to_mask(rng.sample(range(64), rng.randint(1, 7))))
            )
    return sorted(set(values), key=signed)


@pytest.mark.parametrize(
    ("radius", "n_parts", "cell_entries"),
    [(4, None, 1_024), (4, 3, 16), (3, 2, 64), (6, 7, 32)],
)
def test_clustering_matches_brute_force_across_search_configurations(
    spark, monkeypatch, radius, n_parts, cell_entries
):
    values = make_clustered_fingerprints()
    tile_calls = []
    build_tiles = hamming_join._unsettled_tiles

    def record_tiles(skewed_df, groups, block_rows):
        tile_calls.append((build_tiles(skewed_df, groups, block_rows), block_rows))
        return tile_calls[-1][0]

    monkeypatch.setattr(hamming_join, "_unsettled_tiles", record_tiles)
    roots = [values[index] for index in groups_by_brute_force(values, radius)]
    expected = [
        (signed(value), signed(root))
        for value, root in zip(values, roots, strict=True)
        if value != root
    ]
    assert (
        collect_sorted_rows(
            hamming_join.cluster_fingerprints(
                make_fingerprint_df(spark, values), radius, n_parts, cell_entries
            )
        )
        == expected
    )
    if cell_entries == 16:
        ((tiles_df, block_rows),) = tile_calls
        tile_sizes_df = tiles_df.groupBy(
            "part", "cell", "side", "probe_block", "entry_block"
        ).count()
        assert tile_sizes_df.groupBy().max("count").first()[0] < 3 * block_rows


def test_threshold_allocation_has_minimum_cost():
    costs = np.random.default_rng(1).exponential(size=(50, 3, 5)).cumsum(axis=2) ** 3
    candidates = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    for part_costs, thresholds, min_cost in zip(
        costs, *allocate_thresholds(costs), strict=True
    ):
        total_costs = {
            allocation: sum(
                part_costs[part, t] for part, t in enumerate(allocation) if t >= 0
            )
            for allocation in candidates
        }
        assert (
            total_costs[tuple(thresholds)]
            == pytest.approx(min_cost)
            == min(total_costs.values())
        )


def test_correlated_bits_are_assigned_to_same_part():
    rng = np.random.default_rng(2)
    bit_groups = rng.permutation(64) % 4
    bits = (
        rng.integers(0, 2, (5_000, 4))[:, bit_groups] ^ (rng.random((5_000, 64)) < 0.2)
    ).astype(float)
    assert [
        len(set(bit_groups[list(part)]))
        for part in partition_bits(bits.T @ bits / len(bits), 4)
    ] == [1] * 4


def test_skewed_fingerprints_skip_their_shared_part(spark):
    values = np.random.default_rng(3).integers(0, 2**64, 6_000, np.uint64)
    shared_bits = range(0, 64, 4)
    values[:3_000] |= bits_to_mask(shared_bits)
    plan = plan_search(make_fingerprint_df(spark, values.tolist()), radius=4, n_parts=4)
    part_index = [set(part) for part in plan.parts].index(set(shared_bits))
    thresholds = plan.thresholds(values)
    has_hot_key = to_bit_matrix(values)[:, shared_bits].all(axis=1)
    assert (thresholds.sum(axis=1) == 1).all()
    assert (thresholds[has_hot_key, part_index] == -1).all() and (
        thresholds[~has_hot_key, part_index] >= 0
    ).mean() > 0.9


def test_optimal_part_count_decreases_with_corpus_size():
    assert [optimal_part_count(size, 4) for size in (1_000, 10**7, 10**10)] == [5, 3, 2]


def test_grouping_matches_brute_force_on_near_duplicates_and_edge_cases(
    spark, own_shared_folder
):
    original = generate_words(600, 1)
    near_duplicates = [
        (n, " ".join(original[: 15 * n] + generate_words(n, n) + original[16 * n :]))
        for n in range(30)
    ]
    short_rows = [
        (40, "One two"),
        (41, "one\tTWO "),
        (42, "É"),
        (43, "é"),
        (44, "a b c d e f"),
        (3, "another text"),
    ]
    rows = [
        *near_duplicates,
        *short_rows,
        *make_edge_case_rows(),
        (None, near_duplicates[0][1]),
    ]
    expected = [
        (doc_id, signed(value), group)
        for doc_id, value, group in simhash_by_brute_force(rows, 5, 4)
    ]
    assert collect_sorted_rows(simhash_groups(documents(spark, rows))) == sort_rows(
        expected
    )
    assert 1 < len({value for _, value, group in expected if group == 0}) < 30
    assert len(list(own_shared_folder.iterdir())) == 1


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, medium_folder):
    rows = [
        (row["doc_id"], row["text"])
        for row in brute_force.read_rows(medium_folder, "documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in simhash_by_brute_force(rows, 4, 4)
    ]
    assert collect_sorted_rows(fingerprint_groups(spark, medium_folder)) == sort_rows(
        expected
    )
