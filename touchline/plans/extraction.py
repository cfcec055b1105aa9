"""Extract an incident table and one league's CSV datasets from the match archive."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit

from touchline.operators.event_logs import (
    EVENT_FIELDS,
    event_count,
    incidents_of,
    unpivot_logs,
    malformed_logs,
    parse_cells,
)
from touchline.schemas import MissingTableError
from touchline.session import run_concurrently
from touchline.sources.archive import Archive
from touchline.sources.csv_files import read_csv_text, write_csv
from touchline.sources.exports import INCIDENTS_EXPORT, MANIFEST_FILE, TABLE_EXPORTS
from touchline.vocabulary import DEFAULT_COUNTRY_ID, LOG_COLUMNS
from touchline.workspace import (
    child,
    checkpoint_table,
    save_parquet,
    write_json_metadata,
)

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "malformed_logs"


class ExtractionResult(NamedTuple):
    """The extracted incidents, with counts of matches, events and malformed logs."""

    incidents: DataFrame
    n_matches: int
    n_events: int
    n_malformed: int


def save_quarantine(parsed_logs: DataFrame, output_dir: str) -> DataFrame:
    """Write malformed logs to ``output_dir/malformed_logs`` and return that table."""
    return save_parquet(
        malformed_logs(parsed_logs).hint("rebalance"),
        child(output_dir, QUARANTINE_TABLE),
    )


def extract_incidents(
    archive: Archive, output_dir: str, columns: Sequence[str] = LOG_COLUMNS
) -> ExtractionResult:
    """Flatten an archive's match logs into incidents, parsing each log once and collecting counts in the same pass.

    A malformed log drops only its own events. It is quarantined under ``output_dir`` with its match id, source
    column and first 100 characters.
    """
    matches = archive.table("Match", ["id", *columns])
    observation = Observation()
    # Skip rows without a log, but keep one row per match so that matches can be counted.
    is_first_column = col("kind") == columns[0]
    raw_logs = unpivot_logs(matches, columns).filter(
        is_first_column | col("status").isin("rooted", "wrapped")
    )
    count_exprs = (
        count_if(is_first_column).alias("n_matches"),
        event_count().alias("n_events"),
        count_if(isnull("records")).alias("n_malformed"),
    )
    parsed_logs = checkpoint_table(
        parse_cells(raw_logs, EVENT_FIELDS, columns).observe(observation, *count_exprs)
    )
    result = ExtractionResult(incidents_of(parsed_logs), **observation.get)
    save_quarantine(parsed_logs, output_dir)
    if result.n_malformed:
        log.warning(
            "%d logs are malformed; they are listed in %s",
            result.n_malformed,
            child(output_dir, QUARANTINE_TABLE),
        )
    log.info("extracted %d events from %d matches", result.n_events, result.n_matches)
    return result


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Compute and log the row counts of several tables in a single job."""
    tagged_rows = reduce(
        DataFrame.union,
        (table.select(lit(name).alias("name")) for name, table in tables.items()),
    )
    row_counts = dict.fromkeys(tables, 0) | dict(
        tagged_rows.groupBy("name").count().collect()
    )
    log.info("rows per table: %s", row_counts)
    return row_counts


def extract_catalog(
    spark: SparkSession, source: str, country_id: int | None = DEFAULT_COUNTRY_ID
) -> dict[str, DataFrame]:
    """Return the archive's tables by name, filtered to one country's league, and log their row counts."""
    catalog = Archive(spark, source, country_id).catalog()
    count_rows(catalog)
    return catalog


def export_league(
    spark: SparkSession,
    source: str,
    output_dir: str,
    country_id: int | None = DEFAULT_COUNTRY_ID,
) -> dict[str, DataFrame]:
    """Write one country's incidents and matches, and all players, ratings and teams, as CSV datasets.

    Existing datasets are overwritten. A dataset that is empty or has no source table is skipped with a warning,
    and the manifest prevents readers from loading a stale copy. The manifest also records match, event and
    malformed log counts and each dataset's row count, all observed during the writes without an extra scan.
    Returns the written datasets by name, with all columns as strings.
    """
    with Archive(spark, source, country_id).opened() as archive:
        extraction = extract_incidents(archive, output_dir)
        tables = {INCIDENTS_EXPORT: extraction.incidents}
        for name, source_table in TABLE_EXPORTS.items():
            try:
                tables[name] = archive.table(source_table)
            except MissingTableError as error:
                log.warning("%s is not written: %s", name, error)

    def write_dataset(name: str) -> int:
        if tables[name].isEmpty():
            log.warning("%s is not written: it has no rows", name)
            return 0
        return write_csv(tables[name], child(output_dir, name))

    write_json_metadata(spark, child(output_dir, MANIFEST_FILE), {"data_sets": []})
    row_counts = dict(
        zip(tables, run_concurrently(spark, write_dataset, tables), strict=True)
    )
    log.info("rows per data set: %s", row_counts)
    written_datasets = [name for name, count in row_counts.items() if count]
    stats = extraction._asdict()
    del stats["incidents"]
    write_json_metadata(
        spark,
        child(output_dir, MANIFEST_FILE),
        {"data_sets": written_datasets, "n_rows": row_counts, **stats},
    )
    return {
        name: read_csv_text(spark, child(output_dir, name), tables[name].columns)
        for name in written_datasets
    }
