"""Test the Jaccard similarity join and connected components against brute-force, all-pairs implementations."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import count

from tests.brute_force import read_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_words
from touchline.llm.components import connected_components
from touchline.llm.jaccard import JaccardJoin, drop_near_duplicates
from touchline.llm.queries import near_duplicate_groups
from touchline.session import create_local_dataframe


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def links_by_brute_force(rows, width, threshold_percent):
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in rows if doc_id is not None
    }
    overlaps = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a]) + len(shingle_sets[b]),
        )
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    unions = (
        (a, b, intersection, total_size - intersection)
        for a, b, intersection, total_size in overlaps
        if intersection
    )
    return {
        (a, b): intersection / union
        for a, b, intersection, union in unions
        if 100 * intersection >= threshold_percent * union
    }


def components_by_brute_force(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_near_duplicate_corpus():
    """Build duplicates, edit chains of varied text sizes, a cluster near the threshold and texts sharing a passage."""
    rng = random.Random(1)
    texts = ["One", "one", "ONE  two", "one\ttwo", "É", "é"]
    shared_passage = generate_words(40, 0)
    for chain_id, size in enumerate([4, 11, 12, 21, 33, 62, 66, 130, 400], 1):
        words = generate_words(size, chain_id)
        for step in range(7):
            texts.append(" ".join(words))
            pos = rng.choice([0, len(words), rng.randrange(len(words))])
            replacement = generate_words(
                rng.randint(0, 1 + size // 25), 99 * chain_id + step
            )
            words = [*words[:pos], *replacement, *words[pos + 1 :]]
    for member in range(60):
        edited_words = generate_words(127, 77)
        for edit in range(rng.randint(0, 3)):
            edited_words[rng.randrange(len(edited_words))] = f"e{member} f{edit}"
        texts += [
            " ".join(edited_words),
            " ".join(shared_passage + generate_words(member % 9, 500 + member)),
        ]
    rng.shuffle(texts)
    return list(enumerate(texts, -20))


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"), [(3, 90, 3_000), (5, 80, 1_000_000)]
)
def test_groups_and_pairs_match_brute_force(spark, width, percent, block_shingles):
    rows = make_near_duplicate_corpus() + make_edge_case_rows()
    edges = links_by_brute_force(rows, width, percent)
    labels = components_by_brute_force([doc_id for doc_id, _ in rows], edges)
    join = JaccardJoin(documents(spark, rows), width, percent / 100, block_shingles)
    expected = {
        (doc_id, len(shingles(text, width)), labels[doc_id]) for doc_id, text in rows
    }
    assert sorted(map(tuple, join.groups().collect()), key=str) == sorted(
        expected, key=str
    )

    representatives = {row.representative for row in join.members.collect()}
    expected_pairs = sorted(
        (*pair, similarity)
        for pair, similarity in edges.items()
        if representatives.issuperset(pair)
    )
    assert (
        len(expected_pairs) > 100
        and sorted(map(tuple, join.pairs().collect())) == expected_pairs
    )
    assert dict(join.link_counts().collect()) == {
        doc_id: sum(doc_id in pair for pair in edges) for doc_id, _ in rows
    }


class JaccardJoinSpy(JaccardJoin):
    """JaccardJoin that records the number of shingle sets in each tile it compares."""

    tile_sizes = ()

    def _filled(self, tiles, *tile_keys):
        grouped_tiles = super()._filled(tiles, *tile_keys)
        self.tile_sizes += tuple(
            row.sets for row in grouped_tiles.agg(count("*").alias("sets")).collect()
        )
        return grouped_tiles


def test_sliding_window_documents_need_linear_work_and_lose_no_edges(spark):
    words = [f"w{n}" for n in range(3_100)]
    starts = [*range(0, 3_000, 10), 501, 1_502, 2_505]
    rows = [
        (doc_id, " ".join(words[start : start + 60]))
        for doc_id, start in enumerate(starts)
    ]
    edges = links_by_brute_force(rows, 5, 80)
    join = JaccardJoinSpy(documents(spark, rows), block_shingles=3_000)
    actual = {row.doc_id: row.component_id for row in join.groups().collect()}
    assert len(edges) == 4 and actual == components_by_brute_force(dict(rows), edges)
    # The documents fill 51 blocks. Comparing every pair of blocks would put each document in 50 tiles.
    assert sum(join.tile_sizes) < 8 * len(rows)


def test_large_cluster_with_outliers_is_split_into_small_tiles(spark):
    words = generate_words(200, 5)
    rows = [(member, " ".join([*words, f"m{member}"])) for member in range(900)]
    rows += [
        (900 + outlier, " ".join([*words[: 165 + outlier], *generate_words(20, 6)]))
        for outlier in range(3)
    ]
    join = JaccardJoinSpy(documents(spark, rows))
    actual = {row.doc_id: row.component_id for row in join.groups().collect()}
    assert actual == dict.fromkeys(range(900), 0) | dict.fromkeys(range(900, 903), 900)
    assert max(join.tile_sizes) < len(rows) / 4


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(generate_words(200, 3))
    docs = documents(
        spark,
        [
            (7, text),
            (3, f"{text} more"),
            (9, text.upper()[:9] + text[9:]),
            *make_edge_case_rows(100),
        ],
    )
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_docs.collect()) == [
        0,
        3,
        900,
        901,
        902,
        903,
        904,
        905,
    ]


def test_query_matches_brute_force_and_cleans_up_intermediate_files(
    spark, small_folder, own_shared_folder
):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(small_folder, "documents")
    ]
    labels = components_by_brute_force(dict(rows), links_by_brute_force(rows, 3, 90))
    expected = [
        (doc_id, len(shingles(text, 3)), labels[doc_id]) for doc_id, text in rows
    ]
    assert sorted(near_duplicate_groups(spark, small_folder).collect()) == sorted(
        expected
    )
    assert [path.name.partition("-")[0] for path in own_shared_folder.iterdir()] == [
        "groups"
    ]


def test_empty_table_has_no_groups(spark):
    assert JaccardJoin(documents(spark, [])).groups().collect() == []


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(1_000), 120)
    edges = [
        *zip(path, path[1:], strict=False),
        *((5_000, leaf) for leaf in range(2_000, 2_300)),
        (-1, -1),
        (None, 4),
    ]
    actual = dict(
        connected_components(
            create_local_dataframe(spark, edges, "a long, b long")
        ).collect()
    )
    expected = dict.fromkeys(path, min(path)) | dict.fromkeys(
        [5_000, *range(2_001, 2_300)], 2_000
    )
    assert actual == {
        node: component for node, component in expected.items() if node != component
    }
