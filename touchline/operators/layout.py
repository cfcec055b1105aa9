"""Size checks and partitioning helpers that keep skewed keys and large lookup tables from stalling a job."""

import math
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    zeroifnull,
)

from touchline.workspace import checkpoint_table, file_size

# Broadcast threshold. A narrow table with this many rows uses tens of megabytes on each executor.
BROADCAST_ROWS = 500_000
SALT_BUCKETS = 64

# Maximum number of ids to inline in a query plan as an IN filter.
MAX_IN_LIST_IDS = 2_000

# Target number of a batch's ids per task, and therefore per output file.
IDS_PER_TASK = 200

# Stored tables are bucketed by ranges of this many consecutive ids. Bucket numbers wrap around to cap the count.
IDS_PER_BUCKET = 65_536
BUCKETS = 1_024
BUCKET_COLUMN = "id_bucket"

# Maximum number of groups a task buffers during pre-aggregation before flushing.
_MAX_BUFFERED_GROUPS = 20_000

# Target on-disk bytes per grouping or sorting task. The rows take about 20x as much space in its hash tables.
TASK_FILE_BYTES = 8 << 20

# Target rows per grouping or sorting task, regardless of their size on disk.
TASK_ROWS = 400_000

# Maximum number of files sampled to estimate a table's size.
_MAX_PROBED_FILES = 64


def collect_at_most(table: DataFrame, limit: int, label: str) -> list[Row]:
    """Collect a table that must be small, such as a list of column names. Raise if it exceeds ``limit`` rows."""
    rows = table.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {label}")
    return rows


def ensure_min_parallelism(table: DataFrame) -> DataFrame:
    """Repartition a scan or checkpoint to use all cores before expensive per-row work. No-op for large inputs."""
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    return (
        table.repartition(num_cores)
        if table.rdd.getNumPartitions() < num_cores
        else table
    )


def estimate_grouping_partitions(
    table: DataFrame, count_rows: bool = True
) -> int | None:
    """Estimate the partitions needed to group a table in memory, rounded up to a multiple of the core count.

    Adaptive query execution (AQE) sizes tasks by compressed shuffle bytes and never exceeds the session's shuffle
    partition count. Returns None for a small table or a stream, leaving the choice to AQE.

    Files may be highly compressed, and a checkpoint has no input files. With ``count_rows``, the rows are therefore
    counted too, unless the files are small. This triggers a job, which reads no columns for Parquet.
    """
    if table.isStreaming:
        return None
    spark = table.sparkSession
    files = sorted(table.inputFiles())
    sampled_sizes = [
        file_size(spark, unquote(file))
        for file in files[:: len(files) // _MAX_PROBED_FILES + 1]
    ]
    num_tasks = (
        sum(sampled_sizes) * len(files) / max(len(sampled_sizes), 1) / TASK_FILE_BYTES
    )
    if count_rows and (num_tasks > 1 or not files):
        num_tasks = max(num_tasks, table.count() / TASK_ROWS)
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * math.ceil(num_tasks / num_cores) if num_tasks > 1 else None


def find_skewed_keys(table: DataFrame, key: str) -> list:
    """Return the keys with more than ``TASK_ROWS`` rows. There are always fewer such keys than tasks."""
    key_counts = table.filter(col(key).isNotNull()).groupBy(key).count()
    return sorted(
        row[key] for row in key_counts.filter(col("count") > TASK_ROWS).collect()
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_row_count: int,
    spread_by: Column,
    max_broadcast_rows: int = BROADCAST_ROWS,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join on low-cardinality or skewed keys, without shuffling all rows of a key to one task.

    A lookup of up to ``max_broadcast_rows`` rows is broadcast. A larger one is replicated once per salt value, and
    the fact rows are salted with a hash of ``spread_by``.
    """
    if lookup_row_count <= max_broadcast_rows:
        return facts.join(broadcast(lookup), list(keys), how)
    salted_facts = facts.withColumn("_salt", pmod(F.hash(spread_by), lit(SALT_BUCKETS)))
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    return salted_facts.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def pre_aggregate_partitions(
    table: DataFrame, keys: Sequence[str], agg_funcs: Mapping[str, str]
) -> DataFrame:
    """Aggregate each partition by ``keys``, applying ``sum``, ``min`` or ``max`` to long or double columns.

    The aggregation is partial, so a key may still have several rows. It reduces skew before a streaming join or
    stateful operator, where Spark allows no native aggregation and does not split skewed partitions.
    """
    columns = [*keys, *agg_funcs]
    aggregates = list(agg_funcs.items())

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            groups = (
                pa.Table.from_batches([*buffer, batch])
                .group_by(list(keys), use_threads=False)
                .aggregate(aggregates)
            )
            buffer = groups.rename_columns(columns).cast(batch.schema).to_batches()
            if groups.num_rows > _MAX_BUFFERED_GROUPS:
                yield from buffer
                buffer = []
        yield from buffer

    projected = table.select(columns)
    return projected.mapInArrow(aggregate_batches, projected.schema)


def id_bucket(ids: Column) -> Column:
    """Return the bucket number for each id. Null ids map to bucket 0."""
    return pmod(
        call_function("div", zeroifnull(ids.try_cast("long")), lit(IDS_PER_BUCKET)),
        lit(BUCKETS),
    )


class BatchIdFilter:
    """Filters large tables to the ids in one streaming micro-batch.

    A table partitioned by bucket is first pruned to ``buckets``. A small id set becomes an IN filter that is pushed
    down to the row groups. A larger set is broadcast to avoid shuffling the table. A shuffle join is used only when
    the batch is too large to broadcast.
    """

    def __init__(
        self,
        ids: DataFrame,
        max_in_list_ids: int = MAX_IN_LIST_IDS,
        max_broadcast_rows: int = BROADCAST_ROWS,
    ):
        (self._column,) = ids.columns
        distinct_ids = (
            ids.select(col(self._column).cast("long").alias("_id")).dropna().distinct()
        )
        bucket = id_bucket(col("_id"))
        bucket_by_id = dict(
            distinct_ids.select("_id", bucket).take(max_in_list_ids + 1)
        )
        self._listed = list(bucket_by_id)
        self.buckets = set(bucket_by_id.values())
        self._size = len(bucket_by_id)
        if len(bucket_by_id) > max_in_list_ids:
            distinct_ids = checkpoint_table(distinct_ids)
            bucket_counts = dict(distinct_ids.groupBy(bucket).count().collect())
            self._listed = None
            self.buckets = set(bucket_counts)
            self._size = sum(bucket_counts.values())
            self._ids = (
                broadcast(distinct_ids)
                if self._size <= max_broadcast_rows
                else distinct_ids
            )

    def __len__(self) -> int:
        return self._size

    def __call__(self, table: DataFrame, column: str | None = None) -> DataFrame:
        """Return the rows whose ``column`` (by default the original id column) matches one of the batch's ids."""
        column = column or self._column
        if BUCKET_COLUMN in table.columns:
            table = table.filter(
                f"{BUCKET_COLUMN} IN ({', '.join(map(str, self.buckets)) or 'NULL'})"
            )
        if self._listed is not None:
            return table.filter(
                f"{column} IN ({', '.join(f'{key}L' for key in self._listed) or 'NULL'})"
            )
        return table.join(self._ids, col(column) == col("_id"), "left_semi")

    def cluster(self, table: DataFrame, column: str | None = None) -> DataFrame:
        """Repartition by id. The partition count grows with the batch size, up to the shuffle partition count."""
        max_partitions = int(
            table.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return table.repartition(
            min(self._size // IDS_PER_TASK + 1, max_partitions), column or self._column
        )
