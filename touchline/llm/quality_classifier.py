"""Scores document quality with boosted trees, using only text statistics as features."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from touchline.llm.arrays import to_list_column, slice_bounds
from touchline.llm.boosting import BoostedTrees, BoostingSettings, fit_trees
from touchline.llm.tables import sample_labelled_texts, spread, text_or_empty
from touchline.llm.text_features import (
    FEATURES,
    build_character_class_table,
    compute_text_features,
)

MAX_TRAINING_ROWS = 100_000


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    max_rows: int = MAX_TRAINING_ROWS,
) -> BoostedTrees:
    """Fit trees to ``labels`` (``doc_id``, ``quality`` 0 or 1) on a deterministic sample of at most ``max_rows`` rows.

    Features are computed on the executors, and only the sample's are collected to the driver. Rows with a null label
    or id are dropped, and duplicate rows count once. With no labelled rows, the model scores every document 0.5.
    """
    n_features = len(FEATURES)
    vectors = _map_text_features(
        lambda matrix: to_list_column(
            matrix.ravel(), np.arange(len(matrix) + 1) * n_features
        ),
        "array<double>",
    )
    sample = (
        sample_labelled_texts(docs, labels, max_rows)
        .select("doc_id", "label", vectors.alias("features"))
        .distinct()
    )
    sample = (
        sample.orderBy(xxhash64("doc_id"), "doc_id", "features")
        .limit(max_rows)
        .toArrow()
    )
    features = (
        sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    return fit_trees(features, sample["label"].to_numpy(), settings)


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add or replace the ``score`` column with the probability that each document is of good quality.

    A null text is scored as empty. All other columns and all rows are preserved, including duplicates and null ids.
    Empty input returns an empty result.
    """
    return spread(docs).withColumn("score", _score_column(model))


def keep_good_documents(
    docs: DataFrame, model: BoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows whose :func:`score_quality` score is at least ``min_score``, leaving the schema unchanged."""
    return spread(docs).filter(_score_column(model) >= min_score)


def _score_column(model: BoostedTrees) -> Column:
    return _map_text_features(
        lambda features: pa.array(model.predict(features)), "double"
    )


def _map_text_features(
    transform_fn: Callable[[np.ndarray], pa.Array], return_type: str
) -> Column:
    """Build a column by applying ``transform_fn`` to the feature matrix of each batch of ``text`` values."""
    char_classes = build_character_class_table()

    @arrow_udf(return_type)
    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            slices = (
                texts.slice(start, end - start) for start, end in slice_bounds(texts)
            )
            yield pa.concat_arrays(
                [
                    transform_fn(compute_text_features(text_slice, char_classes))
                    for text_slice in slices
                ]
            )

    # Mark the UDF as nondeterministic so that a filter on its result is not pushed down below the repartition.
    return transform_batches.asNondeterministic()(text_or_empty())
