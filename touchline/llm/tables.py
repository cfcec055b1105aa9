"""Helpers shared by the text operators, implemented with the plain DataFrame API."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    struct,
    xxhash64,
)

from touchline.operators.layout import BROADCAST_ROWS
from touchline.session import temporary_setting
from touchline.workspace import child, new_scratch_path, scratch_folder, unique_name

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SMALL_BYTES_PER_CORE = 4 << 20

_scratch_folder: ContextVar[str | None] = ContextVar("scratch", default=None)


def get_parallelism(table: DataFrame) -> int:
    """Return the default parallelism of the table's Spark session."""
    return table.sparkSession.sparkContext.defaultParallelism


def spread(table: DataFrame) -> DataFrame:
    """Repartition a small table across all cores so it doesn't run as one task. Larger tables are unchanged."""
    estimated_bytes = int(
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    n_cores = get_parallelism(table)
    return (
        table.repartition(n_cores)
        if estimated_bytes < n_cores * _SMALL_BYTES_PER_CORE
        else table
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with temporary columns."""
    return spread(
        docs.select(
            col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
        )
    )


def row_key() -> Column:
    """Build a composite key of ID and text hash that distinguishes documents with null or duplicate IDs."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def unique_column_name(table: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in table.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which each write deletes its shuffle files on completion."""
    return temporary_setting(spark, _SHUFFLE_CLEANUP, "true")


def new_step_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for an intermediate table.

    Uses the scratch folder of the enclosing :func:`materialize_with_cleanup` call, or else the shared folder.
    """
    return (
        child(_scratch_folder.get(), unique_name(label))
        if _scratch_folder.get()
        else new_scratch_path(spark, label)
    )


def materialize(
    table: DataFrame, label: str = "step", path: str | None = None
) -> DataFrame:
    """Write a table to a new Parquet directory, under the shared folder by default, and read it back.

    The output survives executor loss, so upstream shuffle files are deleted immediately. A multi-step job
    therefore only needs enough disk space for its largest step.
    """
    spark = table.sparkSession
    path = path or new_step_path(spark, label)
    with shuffle_cleanup(spark):
        table.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it wrote."""
    path = new_step_path(spark, label)
    with scratch_folder(spark, f"{label}-steps") as folder:
        reset_token = _scratch_folder.set(folder)
        try:
            return materialize(build(), path=path)
        finally:
            _scratch_folder.reset(reset_token)


def broadcast_if_small(table: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint if the table has at most ``BROADCAST_ROWS`` rows. Expects a narrow, materialized table."""
    return (
        broadcast(table)
        if (table.count() if size is None else size) <= BROADCAST_ROWS
        else table
    )


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on its grouping keys while allowing AQE skew join optimization.

    AQE only splits skewed partitions when both join sides come directly from a shuffle. Passing the aggregate
    through a generator hides from the planner that it is already partitioned by the join keys.
    """
    return df.join(agg_df.select(inline(array(struct("*")))), keys, how)


def exclude_keys(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``key`` against the single-column ``excluded_keys``, preserving all columns."""
    key_name = unique_column_name(docs, "unwanted")
    distinct_keys = materialize(excluded_keys.toDF(key_name).distinct(), "unwanted")
    return docs.join(
        broadcast_if_small(distinct_keys), key == col(key_name), "left_anti"
    )


def is_held_out(folds: int) -> Column:
    """Flag holdout rows, where the CRC-32 of ``doc_id`` as a string is 1 modulo ``folds``. False for null IDs."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(1)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled IDs by hash and return their ``doc_id``, ``text`` and ``label``.

    ``quality`` values other than 0 and 1 are ignored. An ID with both values is labelled 0.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("label")
    )
    matched_labels = deduplicated_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    return select_texts(docs).join(broadcast(sampled_labels), "doc_id")
