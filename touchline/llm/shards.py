"""Sharded storage for hash-keyed numeric tables that are too large to broadcast or join row by row.

A *shard* is a range of 64-bit keys. Each row stores one shard's values as a compressed blob per column, which is
far cheaper to shuffle than one row per key. Stored tables are bucketed, so a lookup shuffles only each task's
distinct lookup keys and their results. The table itself is never shuffled, and there are no hot keys.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.llm.arrays import lengths_to_offsets, find_run_offsets
from touchline.llm.tables import shuffle_cleanup
from touchline.session import temporary_setting
from touchline.workspace import qualify_path, unique_name

# Spark assigns shards to buckets by hash, so use several shards per bucket to keep bucket sizes roughly balanced.
SHARDS_PER_BUCKET = 8

_UNCOMPRESSED_PARQUET_OPTIONS = "compression 'none', 'parquet.enable.dictionary' false"


def split_keys_by_shard(
    sorted_keys: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the shards containing the keys, and the offsets that delimit each shard's keys."""
    shard_ids = (sorted_keys >> np.uint64(32)) * np.uint64(
        n_buckets * SHARDS_PER_BUCKET
    ) >> np.uint64(32)
    offsets = find_run_offsets(shard_ids)
    return shard_ids[offsets[:-1]].view(np.int64), offsets


def pack(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Compress 64-bit numbers into a single blob, or one blob per row delimited by ``offsets``. Rows must be non-empty.

    Unsigned integers are expected in ascending order and are delta-encoded. Deltas and signed integers are small, so
    they are split into byte planes and all-zero high-order planes are dropped. A header byte stores the plane count.
    """
    offsets = np.array([0, len(values)]) if offsets is None else offsets
    compress = zstandard.ZstdCompressor(level=1).compress
    row_ranges = list(pairwise(offsets.tolist()))
    if values.dtype == np.float64:
        return pa.array(
            [compress(values[start:end].data) for start, end in row_ranges], pa.binary()
        )
    if values.dtype == np.uint64:
        values, first_values = (
            np.diff(values, prepend=np.uint64(0)),
            values[offsets[:-1]],
        )
        values[offsets[:-1]] = first_values
    byte_width = (int(values.view(np.uint64).max(initial=1)).bit_length() + 7) // 8
    planes = np.ascontiguousarray(
        values.view(np.uint8).reshape(-1, 8)[:, :byte_width].T
    )
    return pa.array(
        [
            bytes([byte_width]) + compress(planes[:, start:end].ravel().data)
            for start, end in row_ranges
        ],
        pa.binary(),
    )


def unpack_ragged(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by :func:`pack` into its original values and row offsets."""
    decompress = zstandard.ZstdDecompressor().decompress
    packed = column.to_pylist()
    if dtype == np.float64:
        rows = [decompress(row) for row in packed]
        return np.frombuffer(b"".join(rows), dtype), lengths_to_offsets(
            [len(row) // 8 for row in rows]
        )
    rows = [
        np.frombuffer(decompress(row[1:]), np.uint8).reshape(row[0], -1)
        for row in packed
    ]
    offsets = lengths_to_offsets([planes.shape[1] for planes in rows])
    values = np.zeros(offsets[-1], dtype)
    output_planes = values.view(np.uint8).reshape(-1, 8).T
    for planes, (start, end) in zip(rows, pairwise(offsets.tolist()), strict=True):
        for byte_index, plane in enumerate(planes):
            output_planes[byte_index, start:end] = plane
        if dtype == np.uint64:
            values[start:end].cumsum(out=values[start:end])
    return values, offsets


def unpack(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode all rows of a packed column into one flat array."""
    return unpack_ragged(column, dtype)[0]


def concat_column_sets(schema: pa.Schema, column_sets: Iterable[dict]) -> pa.Table:
    """Concatenate dicts of columns into one table, filling missing columns with nulls."""
    return pa.concat_tables(
        [schema.empty_table(), *map(pa.table, column_sets)], promote_options="default"
    )


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table bucketed by its ``key`` column, so Spark can reuse its partitioning."""

    spark: SparkSession
    folder: str
    schema: pa.Schema
    key: str
    buckets: int

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket key into one partition per bucket."""
        return df.repartition(self.buckets, self.key)

    def append(self, df: DataFrame) -> None:
        """Append rows and clean up their shuffle files. Missing columns are filled with nulls."""
        with self._registered() as table_name, shuffle_cleanup(self.spark):
            df.to(from_arrow_schema(self.schema)).write.insertInto(table_name)

    def read(self) -> DataFrame:
        """Return the table's current contents."""
        with self._registered() as table_name:
            return self.spark.table(table_name)

    @contextmanager
    def _registered(self) -> Iterator[str]:
        """Temporarily register the table and yield its name.

        Spark reads bucketing metadata only from the catalog. The table is external, so dropping it keeps the files.
        """
        spark = self.spark
        schema_ddl = from_arrow_schema(self.schema).toDDL()
        table_name = unique_name("shards").replace("-", "_")
        location = qualify_path(spark, self.folder).replace("'", r"\'")
        layout = f"USING parquet OPTIONS ({_UNCOMPRESSED_PARQUET_OPTIONS}) CLUSTERED BY ({self.key}) INTO {self.buckets} BUCKETS"
        with temporary_setting(
            spark, "spark.sql.sources.bucketing.maxBuckets", str(self.buckets)
        ):
            spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) {layout} LOCATION '{location}'"
            )
            try:
                yield table_name
            finally:
                spark.sql(f"DROP TABLE {table_name}")
