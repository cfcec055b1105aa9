"""Support vector machine baselines with a linear or Gaussian (RBF) kernel.

Each minute has a one-vs-rest classifier per class. A grid search fits each cost on part of the training matches and
validates it on the rest. The most accurate cost is then used to refit on all training matches.

The Gaussian kernel is approximated with random Fourier features (Rahimi and Recht, 2007) to avoid pairwise match
comparisons. Both the Fourier and linear features are too wide to store, so tasks compute them from the sparse inputs
one block at a time. All classifiers use the squared hinge loss and share the same passes over the data.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, map_from_arrays

from touchline.functions.columns import array_literal
from touchline.models.ascent import QuasiNewtonAscent, inverse_cholesky_factor
from touchline.models.full import build_feature_matrix, require_convergence
from touchline.models.inputs import N_SERIES, column_to_numpy, with_array_columns
from touchline.models.passes import TrainingSet, sum_blocks
from touchline.models.probit import with_intercept
from touchline.operators.splits import DEFAULT_SEED, validation_flag
from touchline.schemas import validate_minutes
from touchline.session import create_local_dataframe
from touchline.vocabulary import OUTCOMES, STRENGTH_COLUMNS

# Maps a block of matches to one feature matrix per minute.
Basis = Callable[[pa.RecordBatch], list[np.ndarray]]

# Takes training matches and each minute's costs. Returns a classes x weights matrix per cost, intercept first.
Solver = Callable[[DataFrame, list[Sequence[float]]], list[list[np.ndarray]]]

SEARCH_SCHEMA = "minute int, cost double, validation_accuracy double, chosen boolean"


@dataclass(frozen=True)
class SvmSettings:
    """SVM hyperparameters: the grid of margin violation costs, validation fraction and stopping criteria.
    ``gamma`` and ``fourier_features`` apply only to the Gaussian kernel.

    Features are scaled to a mean squared norm of 1, and the kernel is ``exp(-gamma * distance ** 2)``.
    ``tolerance`` is relative to the loss at zero weights.
    """

    costs: tuple[float, ...] = (0.1, 0.5, 2.5)
    validation_share: float = 0.2
    tolerance: float = 1e-5
    max_passes: int = 1_000
    gamma: float = 0.25
    fourier_features: int = 512
    seed: int = DEFAULT_SEED


def linear_svm(
    training: TrainingSet,
    inputs: DataFrame,
    minutes: Sequence[int],
    settings: SvmSettings = SvmSettings(),
) -> tuple[DataFrame, DataFrame]:
    """Fit linear SVMs and return the predictions and grid search results.

    Predictions are ``inputs`` with ``minute, predicted_outcome`` added, one row per match and minute.
    The cost is tuned at the middle minute and reused for all minutes.
    """
    minutes = validate_minutes(minutes)
    basis = _standardised_basis(training, minutes)
    solver = partial(
        _fit_in_shared_passes,
        minutes,
        basis,
        N_SERIES * minutes[-1],
        settings,
        training.partitions,
    )
    return _tune_and_predict(
        training,
        inputs,
        dict.fromkeys(minutes, minutes[len(minutes) // 2]),
        basis,
        solver,
        settings,
    )


def radial_svm(
    training: TrainingSet,
    inputs: DataFrame,
    minutes: Sequence[int],
    settings: SvmSettings = SvmSettings(),
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`linear_svm`, but with the Gaussian kernel and a separate grid search for each minute."""
    minutes = validate_minutes(minutes)
    standardised_basis = _standardised_basis(training, minutes)
    rng = np.random.default_rng(settings.seed)
    n_components = settings.fourier_features
    max_features = len(STRENGTH_COLUMNS) + N_SERIES * minutes[-1]
    frequencies = training.rows.sparkSession.sparkContext.broadcast(
        rng.normal(0, np.sqrt(2 * settings.gamma), (max_features, n_components)).astype(
            np.float32
        )
    )
    phases = rng.uniform(0, 2 * np.pi, n_components).astype(np.float32)

    def build_fourier_features(block: pa.RecordBatch) -> list[np.ndarray]:
        angles = (
            x.astype(np.float32) @ frequencies.value[: x.shape[1]] + phases
            for x in standardised_basis(block)
        )
        return [np.sqrt(2 / n_components) * np.cos(angle) for angle in angles]

    solver = partial(
        _fit_in_shared_passes,
        minutes,
        build_fourier_features,
        n_components,
        settings,
        training.partitions,
    )
    return _tune_and_predict(
        training,
        inputs,
        {minute: minute for minute in minutes},
        build_fourier_features,
        solver,
        settings,
    )


def _standardised_basis(training: TrainingSet, minutes: list[int]) -> Basis:
    """Return a basis that centres and scales features so each series, across its minutes, is weighted like one strength."""
    (fold,) = training.folds

    def compute_moment_sums(block: pa.RecordBatch) -> list[np.ndarray]:
        features = build_feature_matrix(block, fold, minutes[-1])
        return [features.sum(axis=0), (features * features).sum(axis=0)]

    means, mean_squares = (
        total / fold.size for total in training.sum(compute_moment_sums)
    )
    variances = (mean_squares - means**2) * (N_SERIES + len(STRENGTH_COLUMNS))
    has_variance = variances > 1e-12 * mean_squares
    inverse_stddevs = has_variance / np.sqrt(np.where(has_variance, variances, 1))
    feature_weights = [
        np.repeat([1, minute**-0.5], [len(STRENGTH_COLUMNS), N_SERIES * minute])
        for minute in minutes
    ]
    scale_factors = [
        weights * inverse_stddevs[: len(weights)] for weights in feature_weights
    ]

    def standardise_features(block: pa.RecordBatch) -> list[np.ndarray]:
        centred = build_feature_matrix(block, fold, minutes[-1]) - means
        return [centred[:, : len(factor)] * factor for factor in scale_factors]

    return standardise_features


def _tune_and_predict(
    training: TrainingSet,
    inputs: DataFrame,
    tuning_minutes: dict[int, int],
    basis: Basis,
    solver: Solver,
    settings: SvmSettings,
) -> tuple[DataFrame, DataFrame]:
    """Tune the cost, refit and classify the inputs at each minute.

    ``tuning_minutes`` maps each minute to the minute used to select its cost. Ties go to the lowest cost.
    """
    minutes = list(tuning_minutes)
    search_minutes = sorted(set(tuning_minutes.values()))
    costs = sorted(settings.costs)
    is_validation = validation_flag(
        training.rows, settings.validation_share, settings.seed
    )
    trial_weights = solver(
        training.rows.filter(~is_validation),
        [costs if minute in search_minutes else [] for minute in minutes],
    )

    def count_correct(block: pa.RecordBatch) -> list[np.ndarray]:
        predictions = [
            [_predict_classes(x, weights) for weights in candidates]
            for x, candidates in zip(basis(block), trial_weights, strict=True)
            if candidates
        ]
        return [
            (np.array(predictions) == column_to_numpy(block, "outcome")).sum(axis=2),
            np.array(block.num_rows),
        ]

    accuracy = np.divide(
        *sum_blocks(
            training.rows.filter(is_validation), count_correct, training.partitions
        )
    )
    best_cost_indices = accuracy.argmax(axis=1)
    final_weights = solver(
        training.rows,
        [
            [costs[best_cost_indices[search_minutes.index(minute)]]]
            for minute in tuning_minutes.values()
        ],
    )

    def classify(block: pa.RecordBatch) -> dict[str, np.ndarray]:
        return {
            "classes": np.column_stack(
                [
                    _predict_classes(x, weights)
                    for x, (weights,) in zip(basis(block), final_weights, strict=True)
                ]
            )
        }

    class_by_minute = map_from_arrays(
        array_literal(minutes, "INT"), F.col("classes").cast("array<int>")
    )
    predictions_df = with_array_columns(inputs, ["classes"], classify)
    grid = product(enumerate(search_minutes), enumerate(costs))
    search_results = [
        (minute, cost, accuracy[row, col], col == best_cost_indices[row])
        for (row, minute), (col, cost) in grid
    ]
    return (
        predictions_df.select(
            "*", explode(class_by_minute).alias("minute", "predicted_outcome")
        ).drop("classes"),
        create_local_dataframe(inputs.sparkSession, search_results, SEARCH_SCHEMA),
    )


def _predict_classes(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the class with the highest decision score for each row."""
    return np.array(OUTCOMES)[
        (features @ weights[:, 1:].T + weights[:, 0]).argmax(axis=1)
    ]


def _fit_in_shared_passes(
    minutes: list[int],
    basis: Basis,
    widest: int,
    settings: SvmSettings,
    partitions: int,
    matches: DataFrame,
    costs: list[Sequence[float]],
) -> list[list[np.ndarray]]:
    trials = [
        (minute_index, cost)
        for minute_index, minute_costs in enumerate(costs)
        for cost in minute_costs
    ]
    classes = np.array(OUTCOMES)
    active_minute_indices = [
        minute_index for minute_index, minute_costs in enumerate(costs) if minute_costs
    ]

    def compute_gram_matrices(block: pa.RecordBatch) -> list[np.ndarray]:
        return [x.T @ x for x in map(with_intercept, compress(basis(block), costs))]

    sums = sum_blocks(
        matches,
        compute_gram_matrices,
        partitions,
        values=len(active_minute_indices) * widest**2,
    )
    gram_matrices = dict(zip(active_minute_indices, sums, strict=True))
    widths = {minute_index: len(gram) for minute_index, gram in gram_matrices.items()}
    n_matches = gram_matrices[active_minute_indices[0]][0, 0]
    inverse_factors = [
        inverse_cholesky_factor(
            np.eye(widths[minute_index]) / cost + 2 * gram_matrices[minute_index]
        )
        for minute_index, cost in trials
    ]
    model_minute_indices, model_costs = (
        np.repeat(column, len(classes)) for column in zip(*trials, strict=True)
    )

    def objective(model_indices: np.ndarray, params: np.ndarray) -> list[np.ndarray]:
        minute_indices = model_minute_indices[model_indices]
        positive_classes = classes[model_indices % len(classes)]

        def compute_hinge_terms(block: pa.RecordBatch) -> list[np.ndarray]:
            labels = np.where(
                column_to_numpy(block, "outcome")[:, None] == positive_classes,
                1.0,
                -1.0,
            )
            loss = np.zeros(len(params))
            neg_grad = np.zeros_like(params)
            for minute_index, features in zip(
                active_minute_indices, compress(basis(block), costs), strict=True
            ):
                mask = minute_indices == minute_index
                width = widths[minute_index]
                slack = np.maximum(
                    1
                    - labels[:, mask]
                    * (features @ params[mask, 1:width].T + params[mask, 0]),
                    0,
                )
                neg_score_grad = 2 * slack * labels[:, mask]
                loss[mask], neg_grad[mask, 0], neg_grad[mask, 1:width] = (
                    (slack**2).sum(0),
                    neg_score_grad.sum(0),
                    neg_score_grad.T @ features,
                )
            return [loss, neg_grad]

        loss, neg_grad = sum_blocks(matches, compute_hinge_terms, partitions)
        penalty_grad = params / model_costs[model_indices, None]
        return [
            -loss - (params * penalty_grad).sum(axis=1) / 2,
            neg_grad - penalty_grad,
        ]

    def precondition(model_indices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        result = np.zeros_like(vectors)
        for trial_index, factor in enumerate(inverse_factors):
            mask = model_indices // len(classes) == trial_index
            result[mask, : len(factor)] = (
                vectors[mask, : len(factor)] @ factor.T @ factor
            )
        return result

    initial_params = np.zeros((len(model_minute_indices), max(widths.values())))
    fit = QuasiNewtonAscent(
        objective, initial_params, settings.tolerance * n_matches, precondition
    ).run(settings.max_passes)
    require_convergence(
        np.array(minutes)[model_minute_indices], fit.converged, fit.passes
    )
    weights = [[] for _ in costs]
    for (minute_index, _), params in zip(
        trials, np.split(fit.point, len(trials)), strict=True
    ):
        weights[minute_index].append(params[:, : widths[minute_index]])
    return weights
