"""Test segmentation sampling against exhaustive enumeration and the SentencePiece decoder."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import documents, make_edge_case_rows, generate_prose
from touchline.llm.arrays import mix64
from touchline.llm.gumbel_search import sample_paths
from touchline.llm.piece_lattice import Lattice
from touchline.llm.pieces import (
    TOKENIZER_MODEL_FILE,
    decode_pieces,
    load_vocabulary,
    sample_segmentations,
)
from touchline.llm.queries import sampled_segmentations
from touchline.session import create_local_dataframe


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def distribution_by_brute_force(vocabulary, text, alpha):
    piece_ids = {
        surface: i for i, surface in enumerate(vocabulary.surfaces.to_pylist())
    }

    def iter_segmentations(suffix):
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            if suffix[:length] in piece_ids:
                yield from (
                    (piece_ids[suffix[:length]], *tail_ids)
                    for tail_ids in iter_segmentations(suffix[length:])
                )

    weights = {
        ids: math.exp(alpha * vocabulary.log_probs[list(ids)].sum())
        for ids in iter_segmentations(f" {text}".encode())
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def draw_samples(vocabulary, text, n_copies, n_samples, alpha):
    """Return one list per sample rank, holding (ids, log probability, log inclusion) for each copy of the text."""
    lattice = Lattice(
        vocabulary, *vocabulary.prepare(pa.array([text] * n_copies)), alpha
    )
    samples_by_rank = []
    for paths, log_inclusion in sample_paths(
        lattice, mix64(np.arange(1, n_copies + 1, dtype=np.uint64)), n_samples
    ):
        ids = [
            tuple(path_ids.tolist())
            for path_ids in np.split(lattice.piece[paths.edges], paths.bounds[1:-1])
        ]
        samples_by_rank.append(
            list(zip(ids, paths.log_prob, log_inclusion, strict=True))
        )
    return samples_by_rank


def test_large_sample_size_returns_each_segmentation_once(vocabulary):
    expected = distribution_by_brute_force(vocabulary, "the cat", 0.3)
    actual = [
        samples[0] for samples in draw_samples(vocabulary, "the cat", 1, 200, 0.3)
    ]
    assert len(actual) == len(expected) > 30
    assert {ids: math.exp(log_prob) for ids, log_prob, _ in actual} == pytest.approx(
        expected
    )
    assert {log_inclusion for *_, log_inclusion in actual} == {0}


def test_samples_without_replacement_and_inclusion_weights_remove_bias(vocabulary):
    n_copies = 30_000
    first_probs = distribution_by_brute_force(vocabulary, "an ox", 0.1)
    second_probs = {
        ids: sum(q * p / (1 - q) for other, q in first_probs.items() if other != ids)
        for ids, p in first_probs.items()
    }
    samples_by_rank = draw_samples(vocabulary, "an ox", n_copies, 4, 0.1)
    estimated_probs = Counter()
    for samples, expected in zip(
        samples_by_rank, (first_probs, second_probs), strict=False
    ):
        frequencies = {
            ids: count / n_copies
            for ids, count in Counter(ids for ids, *_ in samples).items()
        }
        assert frequencies == pytest.approx(expected, abs=0.01)
    for ids, log_prob, log_inclusion in (
        sample for samples in samples_by_rank for sample in samples
    ):
        estimated_probs[ids] += math.exp(log_prob - log_inclusion) / n_copies
    assert estimated_probs == pytest.approx(first_probs, abs=0.01)


def test_finds_alternative_segmentation_after_long_unambiguous_prefix(vocabulary):
    assert (
        len(
            {
                samples[0][0]
                for samples in draw_samples(vocabulary, "1" * 3_000 + "in", 1, 5, 1.0)
            }
        )
        == 2
    )


def test_edge_case_texts_round_trip_and_are_sampled_independently_of_other_rows(
    spark, vocabulary
):
    rows = [
        *make_edge_case_rows(),
        (1, "  two  spaces "),
        (2, "<s>漢字𠀀</s><0x41>"),
        (3, "a" * 3_000),
        (4, generate_prose(80, 905)),
    ]
    texts = {doc_id: text or "" for doc_id, text in rows}
    samples_df = sample_segmentations(documents(spark, rows), vocabulary)
    decoded_rows = samples_df.withColumn(
        "text", decode_pieces("ids", vocabulary)
    ).collect()
    decoder = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL_FILE)
    )
    for row in decoded_rows:
        assert (
            row.round_trip and row.text == decoder.decode(row.ids) == texts[row.doc_id]
        )
        assert -math.inf < row.log_inclusion <= 0
    segmentations = {
        doc_id: {tuple(row.ids) for row in decoded_rows if row.doc_id == doc_id}
        for doc_id in texts
    }
    assert (
        segmentations[900] == segmentations[901] == {()}
        and len(segmentations[905]) == len(segmentations[None]) == 3
    )
    assert segmentations[4].isdisjoint(segmentations[905])
    single_doc_rows = sample_segmentations(
        documents(spark, rows[-1:]), vocabulary
    ).collect()
    assert single_doc_rows == [row[:-1] for row in decoded_rows if row.doc_id == 4]


def test_handles_invalid_token_ids_and_empty_input(spark, vocabulary):
    rows = [(None,), ([1, 2, None, -4, 10**6],), ([int(vocabulary.byte_pieces[0xFF])],)]
    ids_df = create_local_dataframe(spark, rows, "ids array<int>")
    assert [
        row[0] for row in ids_df.select(decode_pieces("ids", vocabulary)).collect()
    ] == ["", "", "�"]
    assert sample_segmentations(documents(spark, []), vocabulary).collect() == []


def test_query_round_trips_every_document(spark, small_folder):
    rows = sampled_segmentations(spark, small_folder).drop("ids").collect()
    assert len({row.doc_id for row in rows}) == 200 and all(
        row.round_trip and row.n_tokens for row in rows
    )
