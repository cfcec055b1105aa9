"""A ``pyspark.ml`` ordered probit estimator for arbitrary numeric columns, using the compact model's priors."""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasMaxIter
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, isnotnull, raise_error, when

from touchline.functions.columns import is_finite, named
from touchline.functions.outcomes import outcome_from_latent, outcome_probabilities
from touchline.models.ascent import NewtonAscent
from touchline.models.compact import CompactSettings
from touchline.models.full import ConvergenceError
from touchline.models.inputs import column_to_numpy
from touchline.models.passes import sum_blocks
from touchline.models.probit import (
    NEWTON_PASSES,
    NEWTON_TOLERANCE,
    cutoff_prior_precision,
    extract_cutoffs,
    newton_terms,
    initial_parameters,
    with_intercept,
)
from touchline.operators.stages import ParamsStage, param
from touchline.schemas import require_columns
from touchline.session import cached
from touchline.vocabulary import OUTCOMES

_BLOCK_ROWS = 8_192


class MissingOutcomeError(ValueError):
    """Raised when the training data lacks a class (loss, draw or win), so the cutoffs cannot be fitted."""


class _ProbitStage(ParamsStage, HasInputCols):
    noiseVariance = param(
        "noiseVariance",
        "the variance of the latent score's noise",
        TypeConverters.toFloat,
    )

    @property
    def _noise(self) -> float:
        return math.sqrt(self.getOrDefault("noiseVariance"))


class OrderedProbit(_ProbitStage, Estimator, HasLabelCol, HasMaxIter):
    """Estimator that finds the posterior mode by Newton's method, with one pass over the data per iteration.

    Only rows labelled -1, 0 or 1 are used. Fitting fails if a class is absent, if any of those rows has a
    missing or infinite input, or if the optimiser does not converge.
    """

    weightDeviation = param(
        "weightDeviation",
        "the deviation of each weight's prior",
        TypeConverters.toFloat,
    )
    cutoffDeviation = param(
        "cutoffDeviation",
        "the deviation of each cutoff's prior",
        TypeConverters.toFloat,
    )
    defaults = {
        "weightDeviation": CompactSettings.weight_deviation,
        "cutoffDeviation": CompactSettings.cutoff_deviation,
        "noiseVariance": CompactSettings.noise_variance,
        "maxIter": NEWTON_PASSES,
    }

    def _fit(self, df: DataFrame) -> "OrderedProbitModel":
        input_cols = self.getInputCols()
        label = named(self.getLabelCol())
        require_columns(df, [*input_cols, self.getLabelCol()], "the training rows")
        features = {name: named(name).cast("double") for name in input_cols}
        validated_cols = (
            when(is_finite(x), x).otherwise(raise_error(f"{name} has gaps"))
            for name, x in features.items()
        )
        training_df = df.filter(label.isin(*OUTCOMES)).select(
            array(*validated_cols).alias("x"), label.cast("int").alias("y")
        )
        with cached(training_df):
            mode = self._find_mode(training_df, len(input_cols))
        fitted_params = {
            "weights": mode[2:].tolist(),
            "cutoffs": extract_cutoffs(mode).tolist(),
        }
        return OrderedProbitModel(
            inputCols=input_cols,
            noiseVariance=self.getOrDefault("noiseVariance"),
            **fitted_params,
        )

    def _find_mode(self, df: DataFrame, width: int) -> np.ndarray:
        class_counts = dict(df.groupBy("y").count().collect())
        noise_std = self._noise
        num_partitions = df.rdd.getNumPartitions()
        if missing_outcomes := [
            outcome for outcome in OUTCOMES if outcome not in class_counts
        ]:
            raise MissingOutcomeError(
                f"no training row has the outcomes {missing_outcomes}"
            )
        group_precisions = [
            cutoff_prior_precision(self.getOrDefault("cutoffDeviation")),
            self.getOrDefault("weightDeviation") ** -2,
        ]
        precisions = np.repeat(group_precisions, [2, width])

        def objective(_: np.ndarray, params: np.ndarray) -> list[np.ndarray]:
            def compute_newton_terms(batch: pa.RecordBatch) -> list[np.ndarray]:
                return newton_terms(
                    with_intercept(column_to_numpy(batch, "x"))[None],
                    column_to_numpy(batch, "y"),
                    params,
                    noise_std,
                )

            log_likelihood, gradient, curvature = sum_blocks(
                df, compute_newton_terms, num_partitions, _BLOCK_ROWS
            )
            penalty_gradient = params * precisions
            return [
                log_likelihood - (params * penalty_gradient).sum(axis=1) / 2,
                gradient - penalty_gradient,
                curvature + np.diag(precisions),
            ]

        initial_guess = initial_parameters(
            [class_counts[outcome] for outcome in OUTCOMES], len(precisions), noise_std
        )
        fit = NewtonAscent(objective, initial_guess[None], NEWTON_TOLERANCE).run(
            self.getMaxIter()
        )
        if not fit.converged.all():
            raise ConvergenceError(
                f"the ordered probit did not converge in {self.getMaxIter()} passes"
            )
        return fit.point[0]


class OrderedProbitModel(_ProbitStage, Model):
    """Adds ``latent``, ``predicted_outcome`` and the three probabilities using only native Spark expressions.

    All outputs are null for rows with a null input.
    """

    weights = param(
        "weights", "one weight per input column", TypeConverters.toListFloat
    )
    cutoffs = param(
        "cutoffs",
        "where loss turns to draw, and draw to win",
        TypeConverters.toListFloat,
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.getInputCols(), "the rows to forecast")
        terms = zip(self.getInputCols(), self.getOrDefault("weights"), strict=True)
        latent_and_cutoffs = (
            "latent",
            *(f"{cutoff!r}D" for cutoff in self.getOrDefault("cutoffs")),
        )
        prediction_cols = {
            "predicted_outcome": outcome_from_latent(*latent_and_cutoffs),
            **outcome_probabilities(*latent_and_cutoffs, self._noise),
        }
        scored_df = df.withColumn(
            "latent", sum(named(name).cast("double") * weight for name, weight in terms)
        )
        return scored_df.withColumns(
            {
                name: when(isnotnull("latent"), value)
                for name, value in prediction_cols.items()
            }
        )
