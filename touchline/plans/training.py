"""Training: fit and save the full model for each minute, with support for resuming interrupted runs."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, xxhash64
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from touchline.models.forecasts import MinuteModels
from touchline.models.full import ConvergenceError, ModelSettings, fit_in_waves
from touchline.models.passes import TrainingSet
from touchline.operators.splits import DEFAULT_SEED, holdout_role
from touchline.schemas import SAVED_MODELS_SCHEMA, validate_minutes
from touchline.session import create_local_dataframe
from touchline.vocabulary import ALL_MINUTES, NOISE_VARIANCE, STRENGTH_COLUMNS
from touchline.workspace import (
    child,
    bind_run_settings,
    read_run_settings,
    checkpoint_table,
    read_json_metadata,
    write_json_metadata,
)

log = logging.getLogger(__name__)

TRAINED_MODELS_SCHEMA = StructType(
    [
        *SAVED_MODELS_SCHEMA,
        StructField("n_train", LongType()),
        StructField("log_posterior", DoubleType()),
        StructField("passes", IntegerType()),
        StructField("converged", BooleanType()),
    ]
)

# Number of passes over the training data between saves of newly converged models.
CHECKPOINT_INTERVAL_PASSES = 4


def train_models(
    inputs: DataFrame,
    output: str,
    settings: ModelSettings = ModelSettings(),
    minutes: Sequence[int] = ALL_MINUTES,
    test_share: float = 0.0,
    seed: int = DEFAULT_SEED,
    weight_variances: Mapping[int, float] | None = None,
) -> DataFrame:
    """Fit one model per minute on the finished matches in ``inputs``, and return the saved table.

    Models and their fit diagnostics are appended to ``output``. Minutes that are already saved are skipped; resuming
    requires the same matches and settings, except for ``max_passes``. A fit that does not converge is not saved, and
    fails the job. ``weight_variances`` overrides the prior variance per minute, e.g. with tuned values. Fitting is
    deterministic; ``seed`` only selects the ``test_share`` of matches to hold out. No model is fitted unless the
    training data contains all three outcomes.
    """
    spark = inputs.sparkSession
    variance_overrides = dict(weight_variances or {})
    matches = checkpoint_table(
        inputs.filter(
            col("outcome").isNotNull() & (holdout_role(test_share, seed) == "train")
        )
    )
    fixed_settings = {
        name: value for name, value in asdict(settings).items() if name != "max_passes"
    }
    bind_run_settings(
        spark,
        output,
        {
            **fixed_settings,
            "test_share": test_share,
            "seed": seed,
            "tuned": sorted(variance_overrides.items()),
        },
    )
    fingerprint_path = child(output, "_matches.json")
    fingerprint = _fingerprint(matches)
    if (read_json_metadata(spark, fingerprint_path) or fingerprint) != fingerprint:
        raise ValueError(f"the models in {output} were fitted on other matches")
    write_json_metadata(spark, fingerprint_path, fingerprint)

    saved_minutes = {
        row.minute
        for row in _read_converged_models(spark, output).select("minute").collect()
    }
    pending_variances = {
        m: variance_overrides.get(m, settings.weight_variance)
        for m in validate_minutes(minutes)
        if m not in saved_minutes
    }
    log.info(
        "%d minutes are already saved and %d are left to fit",
        len(saved_minutes),
        len(pending_variances),
    )
    if pending_variances:
        with TrainingSet(matches) as training_set:
            for variance in sorted(set(pending_variances.values())):
                minutes_to_fit = [
                    minute
                    for minute in pending_variances
                    if pending_variances[minute] == variance
                ]
                fit_batches = fit_in_waves(
                    training_set,
                    minutes_to_fit,
                    replace(settings, weight_variance=variance),
                    CHECKPOINT_INTERVAL_PASSES,
                )
                for batch in filter(None, fit_batches):
                    rows = [
                        (
                            *fit.saved_form(),
                            fit.fold.size,
                            fit.log_posterior,
                            fit.passes,
                            True,
                        )
                        for fit in batch
                    ]
                    create_local_dataframe(spark, rows, TRAINED_MODELS_SCHEMA).coalesce(
                        1
                    ).write.mode("append").parquet(output)
    return _read_converged_models(spark, output)


def load_models(spark: SparkSession, path: str) -> MinuteModels:
    """Load the models saved at ``path``, using the noise variance recorded by :func:`train_models` if available.

    Raises ``ConvergenceError`` if all of a minute's models are marked as not converged.
    """
    settings = read_run_settings(spark, path)
    models_df = (
        spark.read if settings is None else spark.read.schema(TRAINED_MODELS_SCHEMA)
    ).parquet(path)
    if "converged" in models_df.columns:
        convergence_rows = (
            models_df.groupBy("minute").agg(bool_or("converged")).collect()
        )
        if unconverged_minutes := sorted(
            minute for minute, converged in convergence_rows if not converged
        ):
            raise ConvergenceError(
                f"the models of minutes {unconverged_minutes} in {path} did not converge"
            )
        models_df = models_df.filter("converged")
    return MinuteModels.from_table(
        models_df, NOISE_VARIANCE if settings is None else settings["noise_variance"]
    )


def _read_converged_models(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRAINED_MODELS_SCHEMA).parquet(path).filter("converged")


def _fingerprint(matches: DataFrame) -> dict:
    """Return the row count and sum of row hashes.

    Strengths are cast to single precision to mask rounding differences caused by summation order in their means.
    """
    row_hash = xxhash64(
        "game_id",
        "events",
        "outcome",
        *(col(name).cast("float") for name in STRENGTH_COLUMNS),
    )
    hash_sum = F.sum(row_hash.cast("decimal(38, 0)")).cast("string")
    return (
        matches.agg(count("*").alias("matches"), hash_sum.alias("hash"))
        .first()
        .asDict()
    )
