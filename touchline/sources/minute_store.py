"""Intermediate tables, partitioned by minute so that each minute can be loaded or overwritten independently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from touchline.functions.columns import normalise_nulls
from touchline.schemas import require_columns
from touchline.session import create_local_dataframe
from touchline.sources.csv_files import CSV_DIALECT
from touchline.workspace import exists

FORMAT_OPTIONS = {"parquet": {}, "csv": CSV_DIALECT, "json": {"lineSep": "\n"}}


class MinutePartitionedStore:
    """A Parquet, CSV or JSON table with one ``minute=t`` partition per minute.

    NaNs and empty strings are stored as null, so all formats load the same rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        file_format: str = "parquet",
    ):
        if file_format not in FORMAT_OPTIONS:
            raise ValueError(
                f"format must be one of {', '.join(FORMAT_OPTIONS)}, not {file_format}"
            )
        require_columns(schema.names, ["minute"], "the schema")
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        self.file_format = file_format

    def save(self, df: DataFrame) -> None:
        """Overwrite the minute partitions present in ``df``, leaving all others unchanged."""
        require_columns(df, self.schema.names, "the rows to save")
        # Rebalance to write few files per minute while still splitting partitions that are too large for one task.
        rebalanced_df = normalise_nulls(df.to(self.schema)).hint("rebalance", "minute")
        writer = rebalanced_df.write.format(self.file_format).options(
            **FORMAT_OPTIONS[self.file_format]
        )
        writer.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("minute").save(self.folder)

    def load(self, minutes: Sequence[int] | None = None) -> DataFrame:
        """Read the table with its declared schema, pruning partitions to ``minutes`` if given."""
        if not exists(self.spark, self.folder):
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.format(self.file_format).options(
            **FORMAT_OPTIONS[self.file_format]
        )
        df = reader.schema(self.schema).load(self.folder).select(self.schema.names)
        return df if minutes is None else df.filter(col("minute").isin(list(minutes)))
