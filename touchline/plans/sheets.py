"""Forecasting from feature sheets: raw feature tables produced externally.

Imputation, scaling and the outcome model are fitted and saved as a single ``pyspark.ml`` pipeline, so new rows,
batch or streaming, always get the same preprocessing as the training data.
"""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from touchline.models.estimator import MissingOutcomeError, OrderedProbit
from touchline.operators.cleaning import MissingValueImputer
from touchline.operators.matrix import COUNT_COLUMN_MARKER
from touchline.operators.scaling import Standardizer
from touchline.schemas import (
    PREDICTIONS_SCHEMA,
    validate_minutes,
    require_columns,
    select_fields,
)
from touchline.session import create_local_dataframe
from touchline.vocabulary import HALF_TIME, OUTCOMES, STRENGTH_COLUMNS
from touchline.workspace import child, save_parquet

log = logging.getLogger(__name__)

UNIT, FORECASTS = "pipeline", "forecasts"

_FORECASTS_SCHEMA = select_fields(
    PREDICTIONS_SCHEMA, set(PREDICTIONS_SCHEMA.names) - {"minute"}
)

# Event types that have cumulative count columns in a feature sheet.
SHEET_EVENT_TYPES = ("goal", "card_y", "corner")


def count_columns(minute: int) -> list[str]:
    """Return a feature sheet's cumulative count column names for the given minute."""
    (minute,) = validate_minutes([minute])
    return [
        f"{side}_{event_type}{COUNT_COLUMN_MARKER}{minute}"
        for side in ("home", "away")
        for event_type in SHEET_EVENT_TYPES
    ]


def build_sheet_pipeline(minute: int = HALF_TIME) -> Pipeline:
    """Build a pipeline that zero-fills counts, mean-imputes and standardises strengths, and fits an ordered probit."""
    count_cols = count_columns(minute)
    strength_cols = list(STRENGTH_COLUMNS)
    return Pipeline(
        stages=[
            MissingValueImputer(inputCols=count_cols, strategy="zero"),
            MissingValueImputer(inputCols=strength_cols, strategy="mean"),
            Standardizer(inputCols=strength_cols),
            OrderedProbit(inputCols=[*count_cols, *strength_cols], labelCol="outcome"),
        ]
    )


def forecast_sheets(pipeline_path: str, sheets: DataFrame) -> DataFrame:
    """Forecast raw rows with the saved pipeline. If present, ``outcome`` is passed through as ``true_outcome``."""
    require_columns(sheets, ["match_id"], "the feature sheets")
    true_outcome = (col("outcome") if "outcome" in sheets.columns else lit(None)).cast(
        "int"
    )
    forecasts = PipelineModel.load(pipeline_path).transform(
        sheets.withColumn("true_outcome", true_outcome)
    )
    return forecasts.select("match_id", *_FORECASTS_SCHEMA.names[1:])


def train_and_forecast(
    sheets: DataFrame, output_dir: str, minute: int = HALF_TIME
) -> DataFrame:
    """Fit on labeled rows, save ``output_dir/pipeline``, and write forecasts for all rows to ``output_dir/forecasts``.

    An existing pipeline is never overwritten. Unless all three outcomes occur, nothing is saved and the result is empty.
    """
    require_columns(
        sheets,
        ["match_id", *count_columns(minute), *STRENGTH_COLUMNS, "outcome"],
        "the feature sheets",
    )
    try:
        pipeline_model = build_sheet_pipeline(minute).fit(
            sheets.filter(col("outcome").isin(*OUTCOMES))
        )
    except MissingOutcomeError as error:
        log.warning("nothing is forecast: %s", error)
        return create_local_dataframe(
            sheets.sparkSession, [], _FORECASTS_SCHEMA
        ).withColumnRenamed("game_id", "match_id")
    pipeline_model.save(child(output_dir, UNIT))
    return save_parquet(
        forecast_sheets(child(output_dir, UNIT), sheets), child(output_dir, FORECASTS)
    )
