"""Random forest baseline: one MLlib forest per minute, tuned by grid search.

Trees are built level by level, so a shallow forest is a truncated deep forest with the same seed. The search therefore
fits only the deepest forest for each feature fraction and prunes it to evaluate the other depths.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, explode, lit

from touchline.functions.outcomes import likeliest_outcome
from touchline.models.features import build_feature_vectors
from touchline.models.inputs import N_SERIES, column_to_numpy, with_array_columns
from touchline.models.passes import TrainingSet
from touchline.operators.scoring import brier_score_expr
from touchline.operators.splits import DEFAULT_SEED, validation_flag
from touchline.schemas import validate_minutes
from touchline.session import (
    MAX_CONCURRENT_JOBS,
    cached,
    create_local_dataframe,
    run_concurrently,
)
from touchline.vocabulary import LOSS, OUTCOMES, PROBABILITY_COLUMNS
from touchline.workspace import child, scratch_folder

log = logging.getLogger(__name__)

SEARCH_SCHEMA = "minute int, feature_share double, max_depth int, validation_brier double, chosen boolean"

# Each running fit holds its own binned copy of all features. Limit concurrency to 256 MB of these copies per core.
CORE_VALUES = 1 << 26


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameter grid, forest size and the fraction of training matches held out for validation."""

    feature_shares: tuple[float, ...] = (0.05, 0.2)
    max_depths: tuple[int, ...] = (4, 6)
    trees: int = 30
    bins: int = 32
    validation_share: float = 0.2
    seed: int = DEFAULT_SEED


def random_forest(
    training: TrainingSet,
    inputs_df: DataFrame,
    minutes: Sequence[int],
    settings: ForestSettings = ForestSettings(),
) -> tuple[DataFrame, DataFrame]:
    """Return the forecasts for ``inputs_df`` at each minute, and the grid search results.

    Each hyperparameter combination is evaluated on a train/validation split. The one with the lowest Brier score
    is then refitted on all training matches. Each split gets at least one match, even for very small datasets.
    """
    spark, minutes, (fold,) = (
        inputs_df.sparkSession,
        validate_minutes(minutes),
        training.folds,
    )
    param_grid = list(product(settings.feature_shares, settings.max_depths))
    label = (col("outcome") - LOSS).cast("double")
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(OUTCOMES)}}
    is_validation = validation_flag(
        training.rows, settings.validation_share, settings.seed
    )
    max_concurrent_fits = max(
        CORE_VALUES
        * spark.sparkContext.defaultParallelism
        // (fold.size * N_SERIES * minutes[-1]),
        1,
    )

    def assemble_features(matches_df: DataFrame, minute: int) -> DataFrame:
        vectors_df = build_feature_vectors(matches_df, [minute], fold, ["x"])
        return vectors_df.withColumn("features", array_to_vector(col("x"))).drop("x")

    def fit_forest(
        examples: DataFrame, feature_fraction: float, max_depth: int
    ) -> Model:
        return RandomForestClassifier(
            numTrees=settings.trees,
            featureSubsetStrategy=str(float(feature_fraction)),
            maxDepth=max_depth,
            maxBins=settings.bins,
            seed=settings.seed,
            leafCol="leaves",
        ).fit(examples)

    def evaluate_depths(examples: DataFrame, feature_fraction: float) -> list[float]:
        forest = fit_forest(
            examples.filter("NOT validates"), feature_fraction, max(settings.max_depths)
        )
        return _errors_by_depth(
            forest, examples.filter("validates"), settings.max_depths
        )

    def tune_and_predict(minute: int) -> tuple[DataFrame, list[tuple]]:
        examples = assemble_features(training.rows, minute).select(
            "features",
            label.alias("label", metadata=label_metadata),
            col("outcome").alias("true_outcome"),
            is_validation.alias("validates"),
        )
        # Cumulative counts are repetitive and compress well, but only with a serialised storage level.
        with cached(examples, StorageLevel.MEMORY_AND_DISK):
            scores_by_fraction = run_concurrently(
                spark,
                partial(evaluate_depths, examples),
                settings.feature_shares,
                max_concurrent_fits,
            )
            scores = [
                score
                for scores_by_depth in scores_by_fraction
                for score in scores_by_depth
            ]
            best_index = scores.index(min(scores))
            forest = fit_forest(examples, *param_grid[best_index])
        log.info(
            "minute %d: the settings %s scored %s, so %s is chosen",
            minute,
            param_grid,
            scores,
            param_grid[best_index],
        )
        search_rows = [
            (minute, *param_grid[i], scores[i], i == best_index)
            for i in range(len(param_grid))
        ]
        return (
            _predict_probabilities(forest, assemble_features(inputs_df, minute)),
            search_rows,
        )

    max_concurrent_minutes = max(max_concurrent_fits // len(settings.feature_shares), 1)
    forecast_dfs, search_results = zip(
        *run_concurrently(
            spark,
            tune_and_predict,
            minutes,
            min(max_concurrent_minutes, MAX_CONCURRENT_JOBS),
        ),
        strict=True
    )
    return (
        reduce(DataFrame.unionByName, forecast_dfs).withColumn(
            "predicted_outcome", likeliest_outcome()
        ),
        create_local_dataframe(
            spark,
            [row for search_rows in search_results for row in search_rows],
            SEARCH_SCHEMA,
        ),
    )


def _predict_probabilities(forest: Model, df: DataFrame) -> DataFrame:
    probabilities = vector_to_array(col("probability"))
    probability_cols = [
        probabilities[i].alias(name) for i, name in enumerate(PROBABILITY_COLUMNS)
    ]
    return forest.transform(df).select(*df.drop("features").columns, *probability_cols)


def _errors_by_depth(
    forest: Model, examples: DataFrame, depths: Sequence[int]
) -> list[float]:
    """Compute the Brier score of the forest pruned to each depth, in a single pass over the data."""
    trees = _extract_trees(forest, examples.sparkSession)
    leaf_probs = [
        np.hstack([_prune_tree(nodes, 0, depth)[0] for depth in depths])
        for nodes in trees
    ]

    def average_probabilities(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        leaf_indices = column_to_numpy(batch, "leaves").astype(int).T
        totals = sum(
            tree_probs[indices]
            for tree_probs, indices in zip(leaf_probs, leaf_indices, strict=True)
        ).reshape(-1, len(OUTCOMES))
        return {
            "chances": (totals / totals.sum(axis=1, keepdims=True)).reshape(
                batch.num_rows, -1
            )
        }

    leaves_df = forest.transform(examples).select(
        "true_outcome", vector_to_array(col("leaves")).alias("leaves")
    )
    averaged_df = with_array_columns(
        leaves_df, ["chances"], average_probabilities, drop=["leaves"]
    )
    by_depth_df = averaged_df.withColumn(
        "first", explode(lit([len(OUTCOMES) * i for i in range(len(depths))]))
    )
    probability_cols = {
        name: col("chances")[col("first") + i]
        for i, name in enumerate(PROBABILITY_COLUMNS)
    }
    return [
        score
        for _, score in sorted(
            by_depth_df.withColumns(probability_cols)
            .groupBy("first")
            .agg(brier_score_expr())
            .collect()
        )
    ]


def _extract_trees(forest: Model, spark: SparkSession) -> list[dict[int, Row]]:
    """Return each tree's nodes keyed by id, with the root at 0.

    The model is saved and read back because only the saved format exposes the class counts of internal nodes.
    """
    trees = [{} for _ in forest.treeWeights]
    with scratch_folder(spark, "forest") as temp_dir:
        forest.write().session(spark).save(child(temp_dir, "model"))
        for tree_id, node in (
            spark.read.parquet(child(temp_dir, "model", "data"))
            .select("treeID", "nodeData")
            .collect()
        ):
            trees[tree_id][node.id] = node
    return trees


def _prune_tree(
    nodes: Mapping[int, Row], node_id: int, depth: int
) -> tuple[np.ndarray, float | None]:
    """Return the class probabilities of each original leaf, left to right, with the subtree pruned to ``depth`` levels.

    Sibling leaves that predict the same class are merged into their parent, as in any fitted tree. The second
    return value is the node's predicted class if it ends up as a leaf, and None otherwise.
    """
    node, num_leaves = nodes[node_id], 1
    if node.leftChild >= 0:
        child_probs, (left_class, right_class) = zip(
            *(
                _prune_tree(nodes, child_id, depth - 1)
                for child_id in (node.leftChild, node.rightChild)
            )
        )
        if depth > 0 and (left_class is None or left_class != right_class):
            return np.vstack(child_probs), None
        num_leaves = sum(map(len, child_probs))
    return (
        np.tile(
            np.array(node.impurityStats) / (sum(node.impurityStats) or 1),
            (num_leaves, 1),
        ),
        node.prediction,
    )
