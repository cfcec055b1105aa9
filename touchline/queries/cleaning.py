"""Queries that audit, impute, scale and cast feature tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, struct
from pyspark.sql.types import StructField

from touchline.functions.columns import is_missing_sql, named, nan_to_null
from touchline.operators import cleaning, scaling
from touchline.operators.matrix import COUNT_COLUMN_MARKER
from touchline.queries import shared_sql as sql
from touchline.queries.ratings import team_strength
from touchline.sources.tables import read_table
from touchline.vocabulary import STRENGTH_COLUMNS
from touchline.workspace import new_scratch_path

AUDITED_TABLES = ("feature_sheets", "match_details", "incidents", "player_attributes")
SCALED_COLUMNS = (*STRENGTH_COLUMNS, "home_possession")

_SHEETS_CTE = """
sheets AS (
    SELECT * REPLACE (if(isnan(home_team_strength), NULL, home_team_strength) AS home_team_strength,
                      if(isnan(away_team_strength), NULL, away_team_strength) AS away_team_strength)
    FROM feature_sheets
)"""


def _format_per_column(
    template: str, columns: tuple[str, ...] = STRENGTH_COLUMNS, separator: str = ", "
) -> str:
    return separator.join(template.format(c=column) for column in columns)


def _read_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_sheets")


def null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the columns with missing values in the raw inputs and the uncleaned feature sheets."""
    missing_counts = (
        cleaning.count_missing(read_table(spark, folder, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in AUDITED_TABLES
    )
    return reduce(DataFrame.union, missing_counts).filter("n_missing > 0")


MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, column_name, n_missing, (SELECT count(*) FROM {name}) AS n_rows
        FROM (SELECT count_if(COLUMNS(*) IS NULL
                              OR typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::TEXT LIKE '%nan')::BIGINT
              FROM {name})
        UNPIVOT (n_missing FOR column_name IN (COLUMNS(*))) WHERE n_missing > 0"""
    for name in AUDITED_TABLES
)


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the feature sheets' missing counts with zero and missing strengths with the column mean."""
    return cleaning.fill_missing(_read_sheets(spark, folder))


FILLED_SHEETS_SQL = f"""
WITH {_SHEETS_CTE}
SELECT match_id, if(NOT isnan(COLUMNS('_cum_')), COLUMNS('_cum_'), 0),
       {_format_per_column("coalesce({c}, avg({c}) OVER ()) AS {c}")}, home_possession, intercept, outcome
FROM sheets"""


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing team strengths with the exact column median."""
    return cleaning.impute(
        _read_sheets(spark, folder).select("match_id", *STRENGTH_COLUMNS),
        strategy="median",
    )


MEDIAN_FILLED_SQL = f"""
WITH {_SHEETS_CTE} SELECT match_id, {_format_per_column("coalesce({c}, (SELECT median({c}) FROM sheets)) AS {c}")} FROM sheets"""


def impute_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing team strengths with zero."""
    return cleaning.impute(
        _read_sheets(spark, folder).select("match_id", *STRENGTH_COLUMNS),
        strategy="zero",
    )


ZERO_FILLED_SQL = f"WITH {_SHEETS_CTE} SELECT match_id, {_format_per_column('coalesce({c}, 0) AS {c}')} FROM sheets"


def approx_impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing team strengths with the approximate median, and add missing-value indicator columns."""
    sheets = _read_sheets(spark, folder)
    missing_flags = [
        f"{is_missing_sql(sheets.schema[f'{side}_team_strength'])} AS {side}_missing"
        for side in ("home", "away")
    ]
    return cleaning.impute(
        sheets.selectExpr("match_id", *STRENGTH_COLUMNS, *missing_flags),
        strategy="approx_median",
    )


def scale_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise team strengths and possession for the rows in which all three values are numeric."""
    scaled, scaler = scaling.scale_columns(
        _read_sheets(spark, folder).select("match_id", *SCALED_COLUMNS), SCALED_COLUMNS
    )
    if scaler:
        scaler.save(new_scratch_path(spark, "scaler"))
    return scaled


SCALED_SHEETS_SQL = rf"""
WITH numbers AS (
    SELECT match_id, home_team_strength, away_team_strength,
           CASE WHEN regexp_full_match(home_possession, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                THEN try_cast(home_possession AS DOUBLE) END AS home_possession
    FROM feature_sheets
),
complete AS (SELECT * FROM numbers WHERE {_format_per_column("NOT isnan({c})", SCALED_COLUMNS, " AND ")}),
infinite AS (SELECT * FROM complete WHERE {_format_per_column("isinf({c})", SCALED_COLUMNS, " OR ")})
SELECT match_id, {", ".join(f"{sql.standardised_sql(column)} AS {column}" for column in SCALED_COLUMNS)}
FROM complete WHERE NOT EXISTS (FROM infinite)
UNION ALL SELECT * FROM numbers WHERE EXISTS (FROM infinite)"""


def apply_saved_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a scaler on the feature sheets, save and reload it, then apply it to every match's team strengths."""
    strengths = team_strength(spark, folder)
    path = new_scratch_path(spark, "scaler")
    _, scaler = scaling.scale_columns(_read_sheets(spark, folder), STRENGTH_COLUMNS)
    if scaler is None:
        return strengths
    scaler.save(path)
    return scaling.Scaler.load(path).transform(strengths)


_STANDARDISE_TEMPLATE = """({c} - (SELECT coalesce(avg({c}), 0) FROM fitting))
    / (SELECT if(min({c}) < max({c}), stddev_pop({c}), 1) FROM fitting) AS {c}"""
SCALED_STRENGTHS_SQL = f"""
WITH {sql.STRENGTH_CTES}, {_SHEETS_CTE},
complete AS (SELECT * FROM sheets WHERE {_format_per_column("{c} IS NOT NULL", separator=" AND ")}),
fitting AS (SELECT * FROM complete WHERE NOT EXISTS (FROM complete WHERE {_format_per_column("isinf({c})", separator=" OR ")}))
SELECT game_id, {_format_per_column(_STANDARDISE_TEMPLATE)} FROM strengths"""


def enforce_types(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the feature sheets to their final types, write them, and return a summary of each written column."""
    path = new_scratch_path(spark, "typed")
    cleaning.enforce_types(_read_sheets(spark, folder), label="outcome").write.parquet(
        path
    )
    typed_sheets = spark.read.parquet(path)

    def summarise_column(position: int, field: StructField) -> Column:
        should_sum = COUNT_COLUMN_MARKER in field.name or field.name == "intercept"
        total = (
            F.sum(nan_to_null(named(field.name).cast("double")))
            if should_sum
            else lit(None).cast("double")
        )
        return struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("position"),
            lit(field.dataType.simpleString()).alias("data_type"),
            expr(f"count_if(NOT {is_missing_sql(field)})").alias("n_filled"),
            total.alias("total"),
            lit(cleaning.get_categorical_levels(field))
            .cast("array<int>")
            .alias("levels"),
        )

    column_summaries = array(
        *(summarise_column(*entry) for entry in enumerate(typed_sheets.schema, 1))
    )
    return typed_sheets.agg(column_summaries.alias("columns")).select(inline("columns"))


TYPED_COLUMNS_SQL = """
WITH declared AS (
    SELECT column_name, (row_number() OVER ())::INT AS position,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS kind,
           contains(column_name, '_cum_') OR column_name = 'intercept' AS counts
    FROM (DESCRIBE feature_sheets)
),
cells AS (SELECT * FROM (SELECT COLUMNS(*)::TEXT FROM feature_sheets) UNPIVOT (cell FOR name IN (COLUMNS(*)))),
filled AS (
    SELECT declared.*, cell, CASE WHEN counts THEN try_cast(cell AS DOUBLE) END AS value
    FROM declared LEFT JOIN cells ON name = column_name AND (kind <> 'double' OR cell NOT LIKE '%nan')
)
SELECT column_name, position,
       if(counts AND coalesce(bool_and(value = floor(value) AND value >= -(2 ^ 63) AND value < 2 ^ 63), true),
          'bigint', kind) AS data_type,
       count(cell) AS n_filled, sum(value) AS total,
       CASE WHEN column_name = 'outcome' THEN list_sort(list_distinct(list(try_cast(cell AS INT)))) END AS levels
FROM filled GROUP BY column_name, position, kind, counts"""
