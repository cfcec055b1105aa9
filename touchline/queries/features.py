"""Queries that build the feature matrix and the model input vectors."""

from pyspark.sql import DataFrame, SparkSession

from touchline.models.features import build_feature_vectors
from touchline.models.inputs import finished_match_inputs
from touchline.operators.matrix import (
    LABEL_COLUMN,
    CountLayout,
    save_wide,
    build_sparse_counts,
    build_sparse_features,
    write_wide,
)
from touchline.plans.preprocessing import fit_matrix_scaler, preprocess_archive
from touchline.queries import shared_sql as sql
from touchline.sources.exports import read_match_data
from touchline.sources.tables import read_tables
from touchline.vocabulary import QUARTER_HOURS
from touchline.workspace import checkpoint_table, new_scratch_path

_HOME_SCALED, _AWAY_SCALED = map(
    sql.standardised_sql, ("home_team_strength", "away_team_strength")
)


def cumulative_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the wide table of cumulative event counts and return it with one row per match and series."""
    sparse_df, layout = build_sparse_counts(
        *read_tables(spark, folder, "incidents", "match_details")
    )
    return save_wide(
        sparse_df, layout, new_scratch_path(spark, "counts"), reshape=CountLayout.narrow
    )


COUNT_SERIES_SQL = f"""
WITH {sql.EVENT_COUNT_CTES}, {sql.GRID_CTE}
SELECT game_id, team_ha || '_' || type AS series, list(total ORDER BY minute) AS counts FROM grid GROUP BY ALL"""


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Write the labelled, uncleaned wide feature matrix and return it with the counts packed into an array column."""
    sparse_df, layout = build_sparse_features(*read_match_data(spark, folder))
    write_wide(sparse_df, layout, new_scratch_path(spark, "matrix"))
    return layout.pack_sparse(sparse_df).withColumnRenamed(LABEL_COLUMN, "outcome")


FEATURE_MATRIX_SQL = f"""
WITH {sql.EVENT_COUNT_CTES}, {sql.GRID_CTE}, {sql.STRENGTH_CTES},
packed AS (
    SELECT game_id, list(total ORDER BY minute, team_ha || '_' || type || '_cum_' || minute) AS counts
    FROM grid GROUP BY game_id
)
SELECT game_id, packed.counts, home_team_strength, away_team_strength, 1::BIGINT AS intercept,
       coalesce({sql.OUTCOME_EXPR}, -1) AS outcome
FROM packed LEFT JOIN strengths USING (game_id) JOIN match_details ON id = game_id"""


def archive_to_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build and save the cleaned, scaled feature matrix from the default country's XML logs."""
    return preprocess_archive(
        spark, folder, new_scratch_path(spark, "features")
    ).withColumnRenamed(LABEL_COLUMN, "outcome")


# The preprocessed feature matrix for the events in ``incidents``, regardless of their source.
PREPARED_MATRIX_SQL = f"""
SELECT * REPLACE ({sql.standardised_sql("m.home_team_strength")} AS home_team_strength,
                  {sql.standardised_sql("m.away_team_strength")} AS away_team_strength)
FROM ({FEATURE_MATRIX_SQL}) m
QUALIFY count(m.home_team_strength) OVER () > 0 AND count(m.away_team_strength) OVER () > 0"""


def fit_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a standard scaler on all feature columns, save it and return one row of statistics per column."""
    return fit_matrix_scaler(
        read_match_data(spark, folder), new_scratch_path(spark, "scaler")
    ).to_table(spark)


MATRIX_SCALER_SQL = f"""
WITH {sql.EVENT_COUNT_CTES}, {sql.GRID_CTE}, {sql.STRENGTH_CTES},
complete AS (
    SELECT * FROM strengths SEMI JOIN counts USING (game_id)
    WHERE home_team_strength IS NOT NULL AND away_team_strength IS NOT NULL
),
cells AS (
    SELECT team_ha || '_' || type || '_cum_' || minute AS column_name, minute AS place, total::DOUBLE AS value
    FROM grid SEMI JOIN complete USING (game_id)
    UNION ALL SELECT 'home_team_strength', 91, home_team_strength FROM complete
    UNION ALL SELECT 'away_team_strength', 92, away_team_strength FROM complete
)
SELECT column_name, (1 + row_number() OVER (ORDER BY place, column_name))::INT AS position, count(*) AS n,
       avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS scale
FROM cells GROUP BY column_name, place"""


def features_at_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Return point-in-time feature vectors for each finished match at 15-minute intervals."""
    inputs_df = checkpoint_table(finished_match_inputs(*read_match_data(spark, folder)))
    return build_feature_vectors(inputs_df, QUARTER_HOURS).select(
        "game_id", "minute", "x", "x_per_minute", "outcome"
    )


INPUT_VECTORS_SQL = f"""
WITH {sql.EVENT_COUNT_CTES}, {sql.MODELLED_GRID_CTE}, {sql.STRENGTH_CTES},
finished AS (
    SELECT id AS game_id, {sql.OUTCOME_EXPR} AS outcome, [{_HOME_SCALED}, {_AWAY_SCALED}] AS scaled
    FROM match_details LEFT JOIN strengths ON id = strengths.game_id
    WHERE {sql.OUTCOME_EXPR} IS NOT NULL AND id IN (SELECT game_id FROM counts)
)
SELECT game_id, cut AS minute,
       list(total::DOUBLE ORDER BY modelled.minute, team_ha, type) || scaled AS x,
       list(n::DOUBLE ORDER BY modelled.minute, team_ha, type) || scaled AS x_per_minute, outcome
FROM finished JOIN modelled USING (game_id)
JOIN (SELECT unnest({list(QUARTER_HOURS)}) AS cut) ON modelled.minute <= cut
GROUP BY game_id, cut, scaled, outcome"""
