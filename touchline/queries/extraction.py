"""Queries on the match archive and its XML event logs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from touchline.functions.columns import is_missing_sql
from touchline.operators.cleaning import count_missing
from touchline.operators.event_logs import (
    EVENT_FIELDS,
    audit_logs,
    extract_fields,
    parse_logs,
)
from touchline.operators.xml_records import XmlField
from touchline.plans.extraction import (
    QUARANTINE_TABLE,
    count_rows,
    export_league,
    extract_catalog,
    extract_incidents,
    save_quarantine,
)
from touchline.session import create_local_dataframe
from touchline.sources.archive import Archive
from touchline.sources.exports import INCIDENTS_EXPORT
from touchline.sources.tables import read_table
from touchline.vocabulary import DEFAULT_COUNTRY_ID
from touchline.workspace import new_scratch_path

POSSESSION_FIELDS = {
    "elapsed": XmlField("elapsed", integer=True),
    "home_text": XmlField("share/home"),
    "home_share": XmlField("share/home", integer=True),
    "away_share": XmlField("share/away", integer=True),
}


def extract_events(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the default country's logs into a typed incident table; malformed logs are quarantined and skipped."""
    return extract_incidents(
        Archive(spark, folder, DEFAULT_COUNTRY_ID),
        new_scratch_path(spark, "extraction"),
    ).incidents


def extract_league_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the default country as CSV, and return the row count and non-missing count of each written column."""
    non_missing_count = (col("n_rows") - col("n_missing")).alias("n_filled")
    summaries = (
        count_missing(table).select(
            lit(name), "column_name", "n_rows", non_missing_count
        )
        for name, table in export_league(
            spark, folder, new_scratch_path(spark, "export")
        ).items()
    )
    empty_df = create_local_dataframe(
        spark, [], "dataset string, column_name string, n_rows long, n_filled long"
    )
    return reduce(DataFrame.union, summaries, empty_df)


def extract_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Count the non-missing values in each row of the default country's catalog tables."""

    def count_non_missing_per_row(name: str, table: DataFrame) -> DataFrame:
        non_missing_count_sql = " + ".join(
            f"int(NOT {is_missing_sql(field)})" for field in table.schema
        )
        return table.select(
            lit(name).alias("table_name"),
            "id",
            expr(non_missing_count_sql).alias("n_filled"),
        )

    return reduce(
        DataFrame.union,
        (
            count_non_missing_per_row(*entry)
            for entry in extract_catalog(spark, folder).items()
        ),
    )


CATALOG_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, row_id AS id, count_if(filled)::INT AS n_filled
        FROM (SELECT id AS row_id,
                     COLUMNS(*)::TEXT NOT LIKE '%nan' OR COLUMNS(*) IS NOT NULL AND typeof(COLUMNS(*)) <> 'DOUBLE'
              FROM {source_sql})
        UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE row_id))) GROUP BY row_id"""
    for name, source_sql in {
        "Match": "match_details WHERE country_id = 1729",
        "matchdetails": "match_details WHERE country_id = 1729",
        "Player": "players",
        "Player_Attributes": "player_attributes",
        "Team": "teams",
        "League": "leagues WHERE id = 1729",
        "Country": "countries WHERE id = 1729",
    }.items()
)


def extraction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the default country and return the counts of rows per table, events and malformed logs."""
    with Archive(spark, folder, DEFAULT_COUNTRY_ID).opened() as archive:
        extraction, row_counts = extract_incidents(
            archive, new_scratch_path(spark, "extraction")
        ), count_rows(archive.catalog())
    row_counts |= {
        INCIDENTS_EXPORT: extraction.n_events,
        QUARANTINE_TABLE: extraction.n_malformed,
    }
    return create_local_dataframe(
        spark, row_counts.items(), "table_name string, n_rows long"
    )


def quarantine_bad_xml(spark: SparkSession, folder: str) -> DataFrame:
    """Write malformed XML logs from all countries to a quarantine table, and return it."""
    parsed_logs = parse_logs(
        read_table(spark, folder, "match_details"), fields={"id": EVENT_FIELDS["id"]}
    )
    return save_quarantine(parsed_logs, new_scratch_path(spark, "quarantine"))


def payload_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, repaired and malformed logs, and the records extracted, per country and log column."""
    return audit_logs(read_table(spark, folder, "match_details"))


def extract_xml_field(spark: SparkSession, folder: str) -> DataFrame:
    """Extract possession shares for all matches; the incident table does not include them."""
    return extract_fields(
        read_table(spark, folder, "match_details"), "possession", POSSESSION_FIELDS
    )
