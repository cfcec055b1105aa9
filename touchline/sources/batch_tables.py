"""Plain Parquet tables for micro-batch jobs, partitioned by id bucket and batch id.

Batches are idempotent: each overwrites its own partitions and reads only earlier batches, so a failure at any
point causes no data loss or duplicates. The streaming checkpoint determines the next batch id.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc_nulls_last, lit, row_number
from pyspark.sql.types import StructType

from touchline.operators.layout import BUCKET_COLUMN, BatchIdFilter, id_bucket
from touchline.session import create_local_dataframe
from touchline.workspace import child, glob_paths, new_scratch_path

BATCH_COLUMN = "batch"


@dataclass
class BatchTable:
    """A Parquet table partitioned as ``id_bucket=<b>/batch=<n>``, with files sorted by ``id_column``.

    Without ``keys``, the table is an append-only log. With ``keys``, which must include ``id_column``, writes are
    upserts: reads deduplicate by key, keeping the row with the highest ``precedence`` values (nulls rank lowest)
    and breaking ties by latest batch.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str
    id_column: str | None = None
    keys: Sequence[str] = ()
    precedence: Sequence[str] = ()

    def __post_init__(self):
        if isinstance(self.schema, str):
            self.schema = StructType.fromDDL(self.schema)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch with dynamic partition overwrite. Keys must be unique unless ``precedence`` is set."""
        bucket = id_bucket(col(self.id_column)) if self.id_column else lit(0)
        df = df.to(self.schema).withColumns(
            {BUCKET_COLUMN: bucket, BATCH_COLUMN: lit(batch_id)}
        )
        df = (self._winners(df) if self.precedence else df).sortWithinPartitions(
            BUCKET_COLUMN, self.id_column or BATCH_COLUMN
        )
        writer = df.write.partitionBy(BUCKET_COLUMN, BATCH_COLUMN).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.folder)

    def read(
        self, before: int | None = None, only: BatchIdFilter | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding batch ``before``, optionally filtered to ids in ``only``."""
        df = self.history(only)
        if before is not None:
            df = df.filter(col(BATCH_COLUMN) < before)
        return (self._winners(df) if self.keys else df).select(self.schema.names)

    def history(self, only: BatchIdFilter | None = None) -> DataFrame:
        """Read all row versions with their ``batch``. ``only`` filters by id and skips listing other buckets."""
        if only is None:
            return self._partitions(f"{BUCKET_COLUMN}=*").drop(BUCKET_COLUMN)
        buckets = ",".join(map(str, only.buckets))
        return only(
            self._partitions(f"{BUCKET_COLUMN}={{{buckets}}}"), self.id_column
        ).drop(BUCKET_COLUMN)

    def written_by(self, batch_id: int) -> DataFrame:
        """Read the rows written by the given batch."""
        return self._partitions(f"{BUCKET_COLUMN}=*/{BATCH_COLUMN}={batch_id}").select(
            self.schema.names
        )

    def _partitions(self, pattern: str) -> DataFrame:
        read_schema = (
            StructType(list(self.schema))
            .add(BUCKET_COLUMN, "long")
            .add(BATCH_COLUMN, "long")
        )
        partition_paths = glob_paths(self.spark, child(self.folder, pattern))
        if not partition_paths:
            return create_local_dataframe(self.spark, [], read_schema)
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", self.folder)
            .parquet(*partition_paths)
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        # Spark also applies the top-1 window limit map-side, so heavily duplicated keys do not skew the shuffle.
        dedup_window = Window.partitionBy(*self.keys).orderBy(
            *map(desc_nulls_last, [*self.precedence, BATCH_COLUMN])
        )
        return (
            df.withColumn("_place", row_number().over(dedup_window))
            .filter("_place = 1")
            .drop("_place")
        )


def build_bucketed_lookup(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Save ``columns`` of a static table, partitioned by ``key`` bucket so :class:`BatchIdFilter` can prune files.

    An already bucketed DataFrame is returned unchanged, so it can be reused across jobs and restarts.
    """
    if BUCKET_COLUMN in df.columns:
        return df
    spark = df.sparkSession
    bucketed_df = df.select(*columns, id_bucket(col(key)).alias(BUCKET_COLUMN))
    path = new_scratch_path(spark, "lookup")
    bucketed_df.repartitionByRange(BUCKET_COLUMN, key).sortWithinPartitions(
        BUCKET_COLUMN, key
    ).write.partitionBy(BUCKET_COLUMN).parquet(path)
    return spark.read.schema(bucketed_df.schema).parquet(path)
