"""SentencePiece encoding with sampled segmentations (subword regularisation), and decoding."""

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, xxhash64

from touchline.llm.arrays import lengths_to_offsets, to_list_column, slice_text_batches
from touchline.llm.gumbel_search import sample_paths
from touchline.llm.piece_lattice import Lattice, Vocabulary
from touchline.llm.tables import select_texts

TOKENIZER_MODEL_FILE = "piece_bpe_32k.model"

# Bytes of text per lattice. Larger batches share more words but use more memory.
LATTICE_BYTES = 1 << 19


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load the vocabulary from a model file, by default :data:`TOKENIZER_MODEL_FILE` in ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL_FILE)
    )


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = 3,
    alpha: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Sample ``samples`` distinct segmentations of each full text without replacement, or all if it has fewer.

    A segmentation's probability is proportional to the product of its piece probabilities raised to ``alpha``.
    Returns one row per segmentation: ``doc_id``, ``sample`` (draw order, from 0), ``ids``, ``log_prob``, the
    ``perturbed`` score used for ranking, ``log_inclusion`` (log probability of being among the samples) and
    ``round_trip`` (whether it decodes to the original text). Sampling depends only on ``seed``, ``doc_id`` and the
    text, so task retries are deterministic.

    A null text is treated as empty and has one segmentation with no pieces. A null id is an ordinary key, duplicate
    rows produce duplicate samples, other columns are ignored, and empty input returns an empty result.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("samples must be positive and alpha must not be negative")
    seeded_texts = select_texts(docs).withColumn(
        "seed", xxhash64(lit(seed).cast("long"), "doc_id")
    )
    score_fields = "log_prob double, perturbed double, log_inclusion double"
    schema = (
        f"doc_id long, sample int, ids array<int>, {score_fields}, round_trip boolean"
    )
    return seeded_texts.mapInArrow(partial(_sample, vocabulary, samples, alpha), schema)


def decode_pieces(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text. A null array is treated as empty, and invalid UTF-8 becomes U+FFFD."""

    @arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        return vocabulary.decode(column.flatten().fill_null(-1).to_numpy(), offsets)

    return make_valid_utf8(decode(ids).cast("string"))


def _sample(
    vocabulary: Vocabulary,
    samples: int,
    alpha: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, LATTICE_BYTES):
        lattice = Lattice(vocabulary, *vocabulary.prepare(batch["text"]), alpha)
        seeds = batch["seed"].to_numpy().view(np.uint64)
        for sample_idx, (paths, log_inclusion) in enumerate(
            sample_paths(lattice, seeds, samples)
        ):
            ids = lattice.piece.take(paths.edges)
            rows = batch.take(paths.texts)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "sample": np.full(len(rows), sample_idx, np.int32),
                    "ids": to_list_column(ids, paths.bounds),
                    "log_prob": paths.log_prob,
                    "perturbed": paths.perturbed,
                    "log_inclusion": log_inclusion,
                    "round_trip": pc.equal(
                        vocabulary.decode(ids, paths.bounds),
                        rows["text"].cast(pa.binary()),
                    ),
                }
            )
