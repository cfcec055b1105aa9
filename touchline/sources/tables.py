"""Read tables from a directory containing one Parquet dataset per table, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from touchline.session import run_concurrently
from touchline.workspace import child


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the named table under ``base_dir``."""
    return child(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables, listing their files concurrently, and return them in the order given."""
    return run_concurrently(
        spark, lambda name: read_table(spark, base_dir, name), names
    )
