"""Reader for the six match archive tables, stored either in SQLite files or in a directory of Parquet tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.functions.columns import named
from touchline.schemas import MissingTableError, require_columns
from touchline.sources.sqlite_files import SQLITE_FILE_GLOB, open_sqlite
from touchline.sources.sqlite_source import SQLITE_SUFFIXES
from touchline.sources.tables import read_table, table_path
from touchline.workspace import child, exists, glob_paths


class _ArchiveTableSpec(NamedTuple):
    parquet_name: str
    country_column: str | None = None


# Archive tables keyed by SQLite table name. A league's id is the same as its country's id.
ARCHIVE_TABLES = {
    "Match": _ArchiveTableSpec("match_details", "country_id"),
    "Player": _ArchiveTableSpec("players"),
    "Player_Attributes": _ArchiveTableSpec("player_attributes"),
    "Team": _ArchiveTableSpec("teams"),
    "League": _ArchiveTableSpec("leagues", "id"),
    "Country": _ArchiveTableSpec("countries", "id"),
}


class Archive:
    """Archive reader that filters tables by country, except for the player and team tables.

    Pass ``country_id=None`` to disable filtering.
    """

    def __init__(self, spark: SparkSession, source: str, country_id: int | None):
        self.spark = spark
        self.source = str(source)
        self.country_id = country_id
        if not glob_paths(spark, self.source):
            raise FileNotFoundError(f"no archive at {source}")
        sqlite_glob = child(self.source, SQLITE_FILE_GLOB)
        self.is_sqlite = self.source.endswith(SQLITE_SUFFIXES) or bool(
            glob_paths(spark, sqlite_glob)
        )
        self._files = None

    @contextmanager
    def opened(self) -> Iterator["Archive"]:
        """Share one copy of each large remote SQLite file across reads. The DataFrames remain valid after exit."""
        if self._files or not self.is_sqlite:
            yield self
            return
        with open_sqlite(self.spark, self.source) as self._files:
            try:
                yield self
            finally:
                self._files = None

    def table(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally selecting only ``columns``. Raise if the table or a column is missing."""
        parquet_name, country_column = ARCHIVE_TABLES[name]
        filters = (
            {country_column: self.country_id}
            if country_column and self.country_id is not None
            else {}
        )
        if self.is_sqlite:
            with self.opened():
                return self._files.table(name, columns, filters)
        if not exists(self.spark, table_path(self.source, parquet_name)):
            raise MissingTableError(f"{self.source} has no table {parquet_name}")
        df = read_table(self.spark, self.source, parquet_name)
        require_columns(
            df, [*(columns or ()), *filters], f"table {parquet_name} of {self.source}"
        )
        for column, value in filters.items():
            df = df.filter(col(column) == value)
        return df if columns is None else df.select(*map(named, columns))

    def catalog(self) -> dict[str, DataFrame]:
        """Return all six tables keyed by name, plus ``matchdetails`` as an alias for ``Match``."""
        with self.opened():
            tables = {name: self.table(name) for name in ARCHIVE_TABLES}
        return {**tables, "matchdetails": tables["Match"]}
