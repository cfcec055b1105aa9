"""The export that extraction produces for downstream stages: five CSV datasets in one directory."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.event_rules import INCIDENT_COLUMNS, RESULT_COLUMNS
from touchline.operators.ratings import LINEUP_COLUMNS
from touchline.schemas import (
    INCIDENTS_SCHEMA,
    MATCHES_SCHEMA,
    RATINGS_SCHEMA,
    MissingTableError,
    select_fields,
)
from touchline.session import run_concurrently
from touchline.sources.csv_files import read_csv
from touchline.sources.tables import read_tables, table_path
from touchline.workspace import (
    child,
    exists,
    new_scratch_path,
    read_json_metadata,
    save_parquet,
)

INCIDENTS_EXPORT = "all_incidents"

# Lists the datasets written by the latest run. Any others in the directory are stale output from an earlier run.
MANIFEST_FILE = "_export.json"

# Maps each remaining dataset to its source table in the archive.
TABLE_EXPORTS = {
    "matchdetails": "Match",
    "players": "Player",
    "player_details": "Player_Attributes",
    "teams": "Team",
}


class MatchData(NamedTuple):
    """The three input tables for feature engineering."""

    incidents: DataFrame
    matches: DataFrame
    attributes: DataFrame


def read_export(
    spark: SparkSession,
    export_dir: str,
    match_columns: Sequence[str] = (),
    line_breaks: bool = True,
) -> MatchData:
    """Read the columns required for feature engineering from an export, plus any extra ``match_columns``.

    Each dataset is a directory of files or a single ``<name>.csv``. It is parsed once and staged as Parquet in the
    shared directory. With ``line_breaks=False`` (no multiline fields), even a single file is parsed in parallel.
    If the export has a manifest, datasets missing from it are rejected.
    """
    manifest = read_json_metadata(spark, child(export_dir, MANIFEST_FILE))
    staging_dir = new_scratch_path(spark, "parsed-export")
    schemas = {
        INCIDENTS_EXPORT: select_fields(INCIDENTS_SCHEMA, INCIDENT_COLUMNS),
        "matchdetails": select_fields(
            MATCHES_SCHEMA, [*RESULT_COLUMNS, *LINEUP_COLUMNS, *match_columns]
        ),
        "player_details": RATINGS_SCHEMA,
    }

    def read_dataset(name: str) -> DataFrame:
        if manifest is not None and name not in manifest["data_sets"]:
            raise MissingTableError(
                f"the latest export to {export_dir} did not write {name}"
            )
        path = child(
            export_dir,
            name if exists(spark, child(export_dir, name)) else f"{name}.csv",
        )
        return save_parquet(
            read_csv(spark, path, schemas[name], line_breaks, empty_text=True),
            child(staging_dir, name),
        )

    return MatchData(*run_concurrently(spark, read_dataset, schemas))


def read_match_data(
    spark: SparkSession,
    input_dir: str,
    match_columns: Sequence[str] = (),
    line_breaks: bool = True,
) -> MatchData:
    """Read incidents, matches and ratings from a directory of Parquet tables, falling back to a CSV export."""
    if exists(spark, table_path(input_dir, "incidents")):
        return MatchData(
            *read_tables(
                spark, input_dir, "incidents", "match_details", "player_attributes"
            )
        )
    return read_export(spark, input_dir, match_columns, line_breaks)
