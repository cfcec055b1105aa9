"""Preprocess raw incidents, matches and ratings into a saved, model-ready feature matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, lit, when

from touchline.functions.outcomes import recorded_outcome
from touchline.models.features import inputs_from_matrix
from touchline.models.inputs import build_model_inputs
from touchline.operators.cleaning import enforce_types, fill_missing
from touchline.operators.event_rules import RESULT_COLUMNS, report_missing_minutes
from touchline.operators.matrix import save_wide, build_sparse_features
from touchline.operators.ratings import LINEUP_COLUMNS
from touchline.operators.scaling import Scaler, fit_array_scaler, scale_columns
from touchline.plans.extraction import extract_incidents
from touchline.schemas import RATINGS_SCHEMA
from touchline.sources.archive import Archive
from touchline.sources.exports import MatchData, read_export, read_match_data
from touchline.vocabulary import DEFAULT_COUNTRY_ID, STRENGTH_COLUMNS
from touchline.workspace import child, exists, save_parquet

MATRIX = "matrix"
SCALER = "scaler"
UNSCORED = "unscored"


def prepare_features(
    data: MatchData, output_dir: str, strategy: str = "mean", strict: bool = False
) -> DataFrame:
    """Build the feature matrix, impute and scale strengths, enforce column types, and save it with its scaler.

    Overwrites ``output_dir/matrix`` and ``output_dir/scaler``; the scaler table is empty if no scaler could be
    fitted. The matrix labels matches without a score as losses, so ``output_dir/unscored`` lists them for
    exclusion from training. Returns the saved matrix with its count columns packed into the ``counts`` array.
    """
    report_missing_minutes(data.incidents, strict)
    sparse_df, layout = build_sparse_features(*data)
    scaled_df, scaler = scale_columns(
        fill_missing(sparse_df, strategy=strategy), STRENGTH_COLUMNS
    )
    unscored_ids = data.matches.filter(recorded_outcome().isNull()).selectExpr(
        "id AS game_id"
    )
    save_parquet(unscored_ids, child(output_dir, UNSCORED))
    (scaler or Scaler()).save_table(sparse_df.sparkSession, child(output_dir, SCALER))
    return save_wide(enforce_types(scaled_df), layout, child(output_dir, MATRIX))


def read_model_inputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read model inputs from :func:`prepare_features` output, falling back to an export or Parquet tables."""
    if not exists(spark, child(input_dir, MATRIX)):
        return build_model_inputs(*read_match_data(spark, input_dir))
    scaler = Scaler.load_table(spark, child(input_dir, SCALER))
    inputs = inputs_from_matrix(spark.read.parquet(child(input_dir, MATRIX)), scaler)
    unscored_ids = spark.read.parquet(child(input_dir, UNSCORED)).withColumn(
        "unscored", lit(True)
    )
    known_outcome = when(col("unscored").isNull(), col("outcome"))
    return (
        inputs.join(unscored_ids, "game_id", "left")
        .withColumn("outcome", known_outcome)
        .drop("unscored")
    )


def preprocess_export(
    spark: SparkSession, export_dir: str, output_dir: str, strategy: str = "mean"
) -> DataFrame:
    """Run :func:`prepare_features` on a directory of CSV datasets."""
    return prepare_features(read_export(spark, export_dir), output_dir, strategy)


def select_archive_inputs(archive: Archive) -> tuple[DataFrame, DataFrame]:
    """Select the archive's match and rating columns needed for features, raising if any are missing."""
    match_columns = list(dict.fromkeys([*RESULT_COLUMNS, *LINEUP_COLUMNS]))
    return archive.table("Match", match_columns), archive.table(
        "Player_Attributes", RATINGS_SCHEMA.names
    )


def preprocess_archive(
    spark: SparkSession,
    source: str,
    output_dir: str,
    country_id: int | None = DEFAULT_COUNTRY_ID,
    strategy: str = "mean",
) -> DataFrame:
    """Run :func:`prepare_features` directly on one country's XML logs, without intermediate CSV files."""
    with Archive(spark, source, country_id).opened() as archive:
        matches, attributes = select_archive_inputs(archive)
        incidents = extract_incidents(archive, output_dir).incidents
    return prepare_features(
        MatchData(incidents, matches, attributes), output_dir, strategy
    )


def fit_matrix_scaler(data: MatchData, output_dir: str) -> Scaler:
    """Fit and save a scaler for all count and strength columns, using matches where both strengths are present.

    The matrix is never expanded to wide format.
    """
    sparse_df, layout = build_sparse_features(*data)
    totals, count_cols = layout.totals(sparse_df.dropna(subset=list(STRENGTH_COLUMNS)))
    values = concat(col("series").cast("array<double>"), array(*STRENGTH_COLUMNS))
    positions = {
        name: position
        for position, name in enumerate(
            ["game_id", *layout.columns, *STRENGTH_COLUMNS], 1
        )
    }
    scaler = fit_array_scaler(
        totals, values, [*count_cols, *STRENGTH_COLUMNS], positions
    )
    scaler.save_table(sparse_df.sparkSession, child(output_dir, SCALER))
    return scaler
