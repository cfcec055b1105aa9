"""Read SQLite tables from any file system, widening column types to fit the stored values.

Mounted files are read in place by the ``sqlite`` data source. Large files on remote storage, such as HDFS, are
staged in the shared directory once for all their tables and cleaned up afterwards. Remote files that are small, or
numerous enough to keep all cores busy without splitting, are each loaded into memory by a single task.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import astuple, dataclass, replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.functions.columns import named
from touchline.schemas import require_columns
from touchline.session import create_local_dataframe, run_concurrently
from touchline.sources import sqlite_source as source
from touchline.sources.sqlite_source import (
    SPLIT_BYTES,
    SQLITE_SUFFIXES,
    Select,
    Split,
    quote_identifier,
)
from touchline.workspace import (
    child,
    copy_into,
    checkpoint_table,
    file_size,
    glob_paths,
    qualify_path,
    scratch_folder,
    distribute_file,
)

SQLITE_FILE_GLOB = "*{" + ",".join(SQLITE_SUFFIXES) + "}"
_MAX_IN_MEMORY_BYTES = 512 << 20

# If the shared directory is not mounted either, every node downloads the large files. This caps their total size.
MAX_SHIPPED_BYTES = 16 << 30

Literal = int | float | str


@dataclass(frozen=True)
class SqliteFiles:
    """SQLite files that are either opened by path and scanned in row ID ``ranges``, or loaded ``whole`` by one task.

    If the range-scanned files are temporary ``copies``, each table is checkpointed when it is requested.
    """

    spark: SparkSession
    ranges: Sequence[str]
    whole: Sequence[str] = ()
    split_bytes: int = SPLIT_BYTES
    copies: bool = False

    def table(
        self,
        name: str,
        columns: Sequence[str] | None = None,
        equal_to: Mapping[str, Literal] | None = None,
        where: Column | str = "true",
    ) -> DataFrame:
        """See :func:`read_sqlite`."""
        equal_to = dict(equal_to or {})
        declared_types = self._declared_types(name, [*(columns or ()), *equal_to])
        columns = list(declared_types if columns is None else columns)
        schema = self._fitting_schema(
            name,
            {column: declared_types[column] for column in (*columns, *equal_to)},
            equal_to,
        )
        dfs = [self._load_ranges(name, schema)] if self.ranges else []
        if self.whole:
            dfs.append(
                _execute_select(
                    _with_equality_filters(Select.of_columns(name, schema), equal_to),
                    self._contents(self.whole),
                )
            )
        df = reduce(DataFrame.union, dfs).where(where)
        for column, value in equal_to.items():
            df = df.where(named(column) == lit(value).cast(df.schema[column].dataType))
        # The generator blocks pushdown of later filters, so every use of the result pushes the same filters to the source.
        barrier_df = df.select(inline(array(struct(*map(named, columns)))))
        return checkpoint_table(barrier_df) if self.copies else barrier_df

    def _load_ranges(self, table: str, schema: pa.Schema) -> DataFrame:
        source.register_sqlite(self.spark)
        options = {
            "files": json.dumps(self.ranges),
            "table": table,
            "splitBytes": self.split_bytes,
        }
        return (
            self.spark.read.format("sqlite")
            .schema(from_arrow_schema(schema))
            .load(pushFilters=True, **options)
        )

    def _contents(self, files: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.format("binaryFile")
            .load(list(files))
            .select(col("path").alias("file"), "content")
        )

    def _declared_types(
        self, table: str, required_columns: Sequence[str]
    ) -> dict[str, pa.DataType]:
        """Return the column types declared in the first file. Files loaded whole are validated at read time."""
        if self.ranges:
            return [
                source.read_column_types(file, table, required_columns)
                for file in self.ranges
            ][0]

        def describe_columns(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for file in (row for batch in batches for row in batch.to_pylist()):
                with source.connect(**file) as conn:
                    for name, sql_type in conn.execute(source.COLUMNS_SQL, [table]):
                        yield pa.record_batch({"name": [name], "type": [sql_type]})

        column_info = (
            self._contents(self.whole[:1])
            .mapInArrow(describe_columns, "name string, type string")
            .collect()
        )
        declared_types = source.parse_column_types(column_info, self.whole[0], table)
        require_columns(
            declared_types, required_columns, f"table {table} of {self.whole[0]}"
        )
        return declared_types

    def _fitting_schema(
        self, table: str, declared_types: Mapping[str, pa.DataType], equal_to: Mapping
    ) -> pa.Schema:
        """Infer the schema in a single pass, widening declared numeric types as needed to fit the stored values."""
        widening_order = [pa.int64(), pa.float64(), pa.string()]
        numeric_columns = [
            name
            for name, dtype in declared_types.items()
            if dtype in widening_order[:2]
        ]
        if not numeric_columns:
            return pa.schema(declared_types)
        ranges = [
            astuple(split)
            for file in self.ranges
            for split in source.plan_splits(file, table, self.split_bytes)
        ]
        splits_df = create_local_dataframe(
            self.spark, ranges, "file string, low long, high long, content binary"
        )
        splits_df = splits_df.repartition(max(len(ranges), 1))
        if self.whole:
            splits_df = splits_df.unionByName(
                self._contents(self.whole), allowMissingColumns=True
            )
        rank_sql = "max(CASE typeof({}) WHEN 'null' THEN 0 WHEN 'integer' THEN 0 WHEN 'real' THEN 1 ELSE 2 END)"
        rank_schema = pa.schema(
            [(f"step{i}", pa.int32()) for i in range(len(numeric_columns))]
        )
        query = _with_equality_filters(
            Select(
                table,
                [rank_sql.format(quote_identifier(name)) for name in numeric_columns],
                rank_schema,
            ),
            equal_to,
        )
        type_ranks = zip(
            numeric_columns,
            _execute_select(query, splits_df).groupBy().max().first(),
            strict=True,
        )
        widened_types = {
            name: widening_order[
                max(widening_order.index(declared_types[name]), rank or 0)
            ]
            for name, rank in type_ranks
        }
        return pa.schema({**declared_types, **widened_types})


def _with_equality_filters(query: Select, equal_to: Mapping[str, Literal]) -> Select:
    return replace(
        query,
        tests=[f"{quote_identifier(name)} = ?" for name in equal_to],
        arguments=list(equal_to.values()),
    )


def _execute_select(query: Select, splits_df: DataFrame) -> DataFrame:
    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            yield from query.rows(Split(**split))

    return splits_df.mapInArrow(read_splits, from_arrow_schema(query.schema))


@contextmanager
def open_sqlite(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> Iterator[SqliteFiles]:
    """Open a SQLite file, directory or glob pattern for reading. Its DataFrames remain valid after the context exits."""
    uri = qualify_path(spark, path)
    if uri.startswith("file:"):
        yield SqliteFiles(spark, source.list_files(str(path)), split_bytes=split_bytes)
        return
    files = glob_paths(spark, child(uri, SQLITE_FILE_GLOB)) or glob_paths(spark, uri)
    if not files:
        raise FileNotFoundError(f"no SQLite file at {path}")
    sizes = {file: file_size(spark, file) for file in files}
    bytes_per_task = min(
        sum(sizes.values()) // spark.sparkContext.defaultParallelism,
        _MAX_IN_MEMORY_BYTES,
    )
    large_files = {
        file: size
        for file, size in sizes.items()
        if size > max(bytes_per_task, split_bytes)
    }
    with scratch_folder(spark, "sqlite") as staging_dir:
        if sum(large_files.values()) > MAX_SHIPPED_BYTES and not qualify_path(
            spark, staging_dir
        ).startswith("file:"):
            raise ValueError(
                f"{path} is too large to send to every machine; mount it or the shared folder"
            )
        staged_files = run_concurrently(
            spark,
            lambda file: distribute_file(spark, copy_into(spark, file, staging_dir)),
            large_files,
        )
        yield SqliteFiles(
            spark,
            staged_files,
            [file for file in files if file not in large_files],
            split_bytes,
            bool(staged_files),
        )


def read_sqlite(
    spark: SparkSession,
    path: str,
    table: str,
    columns: Sequence[str] | None = None,
    equal_to: Mapping[str, Literal] | None = None,
    where: Column | str = "true",
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read ``table``, applying the ``equal_to`` equality filters and a ``where`` predicate on the selected ``columns``.

    Both are pushed down to SQLite where possible. The result is safe to filter further and to reuse.

    SQLite allows any value in any column, regardless of its declared type, so numeric columns are widened to double
    or string if the rows matching ``equal_to`` require it. Raises if a file, table or column is missing.
    """
    with open_sqlite(spark, path, split_bytes) as files:
        return files.table(table, columns, equal_to, where)
