"""Prediction and evaluation: forecast matches with saved models, and score stored forecasts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from touchline.models.forecasts import MinuteModels, forecast
from touchline.operators.scoring import summary_metrics, join_results
from touchline.operators.splits import get_finished_matches
from touchline.schemas import PREDICTIONS_SCHEMA
from touchline.sources.csv_files import read_written_csv, write_csv
from touchline.workspace import child, safe_overwrite_writer

log = logging.getLogger(__name__)

PREDICTIONS_FOLDER = "predictions"
METRICS_FOLDER = "metrics"


def predict(models: MinuteModels, inputs: DataFrame, output_dir: str) -> DataFrame:
    """Forecast every match with each per-minute model and overwrite the CSV in ``output_dir/predictions``.

    Nothing is refitted: strengths are scaled with each model's saved scaler.
    """
    forecasts = forecast(inputs, models).withColumnRenamed("outcome", "true_outcome")
    write_csv(
        forecasts.select(PREDICTIONS_SCHEMA.names),
        child(output_dir, PREDICTIONS_FOLDER),
    )
    return read_predictions(inputs.sparkSession, output_dir)


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions that :func:`predict` wrote under ``output_dir``."""
    return read_written_csv(
        spark, child(output_dir, PREDICTIONS_FOLDER), PREDICTIONS_SCHEMA
    )


def save_metrics(metrics: DataFrame, path: str) -> DataFrame:
    """Write metrics as JSON Lines, overwriting any existing output, and read them back."""
    safe_overwrite_writer(metrics, path).json(path, ignoreNullFields=False)
    return metrics.sparkSession.read.schema(metrics.schema).json(path)


def evaluate(forecasts: DataFrame, matches: DataFrame, output_dir: str) -> DataFrame:
    """Score forecasts against final results and save the metrics as JSON in ``output_dir/metrics``.

    Metrics are grouped by minute, and by model if that column is present. Logs the number of forecasts that
    are invalid or have no matching result.
    """
    group_cols = [name for name in ("model", "minute") if name in forecasts.columns]
    labeled_df = join_results(forecasts, get_finished_matches(matches))
    metrics = save_metrics(
        summary_metrics(labeled_df, *group_cols), child(output_dir, METRICS_FOLDER)
    )
    signed_counts = forecasts.select(lit(1).alias("n")).union(metrics.select(-col("n")))
    unscored_count = signed_counts.agg(F.sum("n")).first()[0] or 0
    log.log(
        logging.WARNING if unscored_count else logging.INFO,
        "%d forecasts could not be scored",
        unscored_count,
    )
    return metrics
