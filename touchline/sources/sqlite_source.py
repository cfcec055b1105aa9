"""The ``sqlite`` data source: parallel, read-only scans of SQLite files accessible to every executor.

Each file is split into row ID ranges, one per task, with column selection and filters pushed down to SQLite::

    register_sqlite(spark)
    spark.read.format("sqlite").option("table", "Match").load("/archive/*.sqlite")

The options are ``table``; ``columns``, a JSON list, since Spark does not prune columns for Python data sources;
``splitBytes``; and ``pushFilters``. Filter pushdown is off by default because Spark 4.1 caches the most recently
pushed filters on the loaded DataFrame and applies them to every other use of it. With ``pushFilters`` enabled,
reload the DataFrame for each filter, as :func:`touchline.sources.sqlite_files.read_sqlite` does.
"""

import glob
import json
import math
import os
import sqlite3
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from itertools import compress, islice
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from touchline.schemas import MissingTableError, require_columns

SQLITE_SUFFIXES = (".sqlite", ".sqlite3", ".db")
SPLIT_BYTES = 32 << 20
COLUMNS_SQL = "SELECT name, upper(type) FROM pragma_table_info(?)"

# Batches are capped by row count or by approximate size of string and binary data, whichever is reached first.
_FETCH_SIZE = 1_000
BATCH_BYTES = 2 << 20

# Follows SQLite's type affinity rules: the first of these keywords found in the declared type takes precedence.
# Dates, which SQLite stores as text, and columns with no declared type are read as strings.
_DECLARED_TYPES = {
    "INT": pa.int64(),
    "CHAR": pa.string(),
    "CLOB": pa.string(),
    "TEXT": pa.string(),
    "BLOB": pa.binary(),
    "REAL": pa.float64(),
    "FLOA": pa.float64(),
    "DOUB": pa.float64(),
    "NUMERIC": pa.float64(),
    "DECIMAL": pa.float64(),
    "BOOL": pa.int64(),
}
_STORAGE_CLASSES = {
    pa.string(): "TEXT",
    pa.binary(): "BLOB",
    pa.float64(): "REAL",
    pa.int64(): "INTEGER",
}
_LITERAL_TYPES = {pa.string(): str, pa.float64(): float, pa.int64(): int}

# SQLite predicate for each Spark filter, formatted with the column and its bind placeholders.
_FILTER_TEMPLATES = {
    ds.IsNull: "{} IS NULL",
    ds.IsNotNull: "{} IS NOT NULL",
    ds.EqualTo: "{} = {}",
    ds.EqualNullSafe: "{} IS {}",
    ds.In: "{} IN ({})",
    ds.LessThan: "{} < {}",
    ds.LessThanOrEqual: "{} <= {}",
    ds.GreaterThan: "{} > {}",
    ds.GreaterThanOrEqual: "{} >= {}",
    ds.StringStartsWith: "instr({}, {}) = 1",
    ds.StringContains: "instr({}, {}) > 0",
}

# Stay within the per-statement bind parameter limit of older SQLite builds.
_MAX_BIND_PARAMETERS = 990


def quote_identifier(name: str) -> str:
    """Quote a table or column name for SQLite, so that reserved words can be used as identifiers."""
    return '"' + name.replace('"', '""') + '"'


def connect(file: str, content: bytes | None = None) -> closing:
    """Open a mounted or Spark-distributed file read-only, or load ``content`` into an in-memory database if given."""
    uri = (
        f"{Path(SparkFiles.get(file)).as_uri()}?mode=ro"
        if content is None
        else ":memory:"
    )
    conn = sqlite3.connect(uri, uri=True)
    if content is not None:
        conn.deserialize(content)
    return closing(conn)


def list_files(path: str) -> list[str]:
    """List the mounted files matching a file path, directory or glob pattern. Raises if there are none."""
    path = os.path.abspath(
        unquote(urlparse(path).path) if path.startswith("file:") else path
    )
    if os.path.isdir(path):
        files = [
            entry.path
            for entry in os.scandir(path)
            if entry.name.endswith(SQLITE_SUFFIXES)
        ]
    else:
        files = [path] if os.path.exists(path) else glob.glob(path)
    if not files:
        raise FileNotFoundError(f"no SQLite file at {path}")
    return sorted(files)


def parse_column_types(
    columns: Sequence[tuple[str, str]], file: str, table: str
) -> dict[str, pa.DataType]:
    """Map the result rows of :data:`COLUMNS_SQL` to Arrow types. Raises if the table does not exist."""
    if not columns:
        raise MissingTableError(f"{file} has no table {table}")
    return {
        name: next(
            (
                dtype
                for keyword, dtype in _DECLARED_TYPES.items()
                if keyword in sql_type
            ),
            pa.string(),
        )
        for name, sql_type in columns
    }


def read_column_types(
    file: str, table: str, required_columns: Iterable[str] = ()
) -> dict[str, pa.DataType]:
    """Read a table's column types. Raises if the table or any of ``required_columns`` is missing."""
    with connect(file) as conn:
        declared_types = parse_column_types(
            conn.execute(COLUMNS_SQL, [table]).fetchall(), file, table
        )
    require_columns(declared_types, required_columns, f"table {table} of {file}")
    return declared_types


@dataclass
class Split(ds.InputPartition):
    """An input partition covering a file's row IDs from ``low`` to ``high``, or all rows if the bounds are unset."""

    file: str
    low: int | None = None
    high: int | None = None
    content: bytes | None = None


def plan_splits(file: str, table: str, split_bytes: int) -> list[Split]:
    """Partition a table into disjoint row ID ranges using only index seeks. A table without row IDs is one split.

    Each range is bisected and both halves are narrowed to the IDs they contain, which skips gaps of any size.
    """
    bounds_sql = f"""SELECT (SELECT min(_rowid_) FROM {quote_identifier(table)} WHERE _rowid_ >= ?),
                      (SELECT max(_rowid_) FROM {quote_identifier(table)} WHERE _rowid_ <= ?)"""
    target_splits = math.ceil(os.path.getsize(SparkFiles.get(file)) / split_bytes)
    with connect(file) as conn:
        if not conn.execute(
            "SELECT type = 'table' AND NOT wr FROM pragma_table_list(?)", [table]
        ).fetchone()[0]:
            return [Split(file)]
        unsplittable = []
        pending = deque([conn.execute(bounds_sql, [-(2**63), 2**63 - 1]).fetchone()])
        while pending and len(unsplittable) + len(pending) < target_splits:
            low, high = pending.popleft()
            if low == high:
                unsplittable.append((low, high))
                continue
            mid = (low + high) // 2
            pending.extend(
                conn.execute(bounds_sql, half).fetchone()
                for half in ((low, mid), (mid + 1, high))
            )
    return [Split(file, *bounds) for bounds in (*unsplittable, *pending)]


@dataclass
class Select:
    """A SELECT statement to run on each split, with its result schema."""

    table: str
    expressions: list[str]
    schema: pa.Schema
    tests: list[str] = field(default_factory=list)
    arguments: list = field(default_factory=list)

    @classmethod
    def of_columns(cls, table: str, schema: pa.Schema) -> "Select":
        """Build a query for ``schema``. Numbers are not cast, so a type mismatch fails the scan instead of truncating."""
        if unsupported := [
            column.name for column in schema if column.type not in _STORAGE_CLASSES
        ]:
            raise ValueError(
                f"SQLite columns are read as long, double, string or binary: {', '.join(unsupported)}"
            )
        numeric_types = (pa.int64(), pa.float64())
        return cls(
            table,
            [
                quote_identifier(c.name) if c.type in numeric_types else _cast_sql(c)
                for c in schema
            ],
            schema,
        )

    def rows(self, split: Split) -> Iterator[pa.RecordBatch]:
        """Run the query on a split and yield the results as Arrow record batches."""
        has_bounds = split.low is not None
        where_clause = " AND ".join(
            ["_rowid_ BETWEEN ? AND ?" if has_bounds else "1", *self.tests]
        )
        statement = f"SELECT {', '.join(self.expressions)} FROM {quote_identifier(self.table)} WHERE {where_clause}"
        with connect(split.file, split.content) as conn:
            # Prevent SQLite from treating the quoted name of a missing column as a string literal.
            conn.setconfig(sqlite3.SQLITE_DBCONFIG_DQS_DML, False)
            cursor = conn.execute(
                statement, [split.low, split.high] * has_bounds + self.arguments
            )
            while rows := _fetch_batch(cursor, self.schema):
                yield pa.record_batch(
                    list(map(_to_arrow_array, zip(*rows, strict=True), self.schema)),
                    self.schema,
                )


def _fetch_batch(cursor: sqlite3.Cursor, schema: pa.Schema) -> list[tuple]:
    is_variable_width = [dtype in (pa.string(), pa.binary()) for dtype in schema.types]
    rows, size = [], 0
    for row in islice(cursor, _FETCH_SIZE):
        rows.append(row)
        size += sum(map(len, filter(None, compress(row, is_variable_width))))
        if size >= BATCH_BYTES:
            break
    return rows


def _cast_sql(column: pa.Field) -> str:
    return f"CAST({quote_identifier(column.name)} AS {_STORAGE_CLASSES[column.type]})"


def _to_arrow_array(values: tuple, column: pa.Field) -> pa.Array:
    if column.type == pa.int64() and not set(map(type, values)) <= {int, type(None)}:
        raise ValueError(
            f"column {column.name} holds values that are no integers; read it as double or string"
        )
    if column.type == pa.float64():
        values = [None if value is None else float(value) for value in values]
    return pa.array(values, column.type)


class SqliteSource(ds.DataSource):
    """Reads one table from the files at ``path`` or in the JSON list ``files``. All must have the requested columns."""

    @classmethod
    def name(cls) -> str:
        return "sqlite"

    def schema(self) -> StructType:
        requested_columns = json.loads(self.options.get("columns", "[]"))
        declared_types = read_column_types(
            self._files()[0], self._table(), requested_columns
        )
        return from_arrow_schema(
            pa.schema(
                {
                    name: declared_types[name]
                    for name in requested_columns or declared_types
                }
            )
        )

    def reader(self, schema: StructType) -> ds.DataSourceReader:
        reader_cls = (
            FilterPushdownReader
            if self.options.get("pushFilters", "").lower() == "true"
            else RangeReader
        )
        query = Select.of_columns(self._table(), to_arrow_schema(schema))
        return reader_cls(
            self._files(), query, int(self.options.get("splitBytes", SPLIT_BYTES))
        )

    def _files(self) -> list[str]:
        return (
            json.loads(self.options["files"])
            if "files" in self.options
            else list_files(self.options["path"])
        )

    def _table(self) -> str:
        if "table" not in self.options:
            raise ValueError("the sqlite source needs the option table")
        return self.options["table"]


class RangeReader(ds.DataSourceReader):
    """Partitions files by row ID range and reads one split per task."""

    def __init__(self, files: Sequence[str], select: Select, split_bytes: int):
        self.files = files
        self.select = select
        self.split_bytes = split_bytes
        types_per_file = [
            read_column_types(file, select.table, select.schema.names) for file in files
        ]
        self.integers = {
            name
            for name in select.schema.names
            if all(types[name] == pa.int64() for types in types_per_file)
        }

    def partitions(self) -> list[Split]:
        return [
            split
            for file in self.files
            for split in plan_splits(file, self.select.table, self.split_bytes)
        ]

    def read(self, partition: Split) -> Iterator[pa.RecordBatch]:
        return self.select.rows(partition)


class FilterPushdownReader(RangeReader):
    """Pushes down filters that have identical semantics in SQLite and Spark, and leaves the rest to Spark."""

    def pushFilters(self, filters: list[ds.Filter]) -> Iterator[ds.Filter]:
        for spark_filter in filters:
            predicate = self._translate(spark_filter)
            if (
                predicate is None
                or len(self.select.arguments) + len(predicate[1]) > _MAX_BIND_PARAMETERS
            ):
                yield spark_filter
            else:
                self.select.tests.append(predicate[0])
                self.select.arguments += predicate[1]

    def _translate(self, spark_filter: ds.Filter) -> tuple[str, list] | None:
        if isinstance(spark_filter, ds.Not):
            predicate = self._translate(spark_filter.child)
            return predicate and (f"NOT ({predicate[0]})", predicate[1])
        if type(spark_filter) not in _FILTER_TEMPLATES:
            return None
        column = self.select.schema.field(spark_filter.attribute[0])
        filter_value = getattr(spark_filter, "value", ())
        values = (
            list(filter_value) if isinstance(filter_value, tuple) else [filter_value]
        )
        if not all(
            type(value) is _LITERAL_TYPES.get(column.type) and value == value
            for value in values
        ):
            return None
        if column.type == pa.string() and values and not all(map(_is_utf8, self.files)):
            return None
        # Leave integer columns uncast so SQLite can use indexes. Cast others to their read type and ignore their collation.
        skip_cast = column.type == pa.int64() and column.name in self.integers
        operand = (
            quote_identifier(column.name)
            if skip_cast
            else f"{_cast_sql(column)} COLLATE BINARY"
        )
        return (
            _FILTER_TEMPLATES[type(spark_filter)].format(
                operand, ", ".join("?" * len(values))
            ),
            values,
        )


def _is_utf8(file: str) -> bool:
    """Return whether the database is UTF-8 encoded, so that strings sort by code point as they do in Spark."""
    with connect(file) as conn:
        return conn.execute("PRAGMA encoding").fetchone() == ("UTF-8",)


def register_sqlite(spark: SparkSession) -> None:
    """Register the ``sqlite`` format with the session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(SqliteSource)
