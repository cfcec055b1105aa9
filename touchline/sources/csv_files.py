"""CSV datasets: UTF-8 with a header, quotes escaped by doubling, and missing values stored as empty fields.

Fields may contain line breaks, so individual files are not splittable. For parallel reads and writes, a dataset
is stored as a directory of files, and the writer limits the number of records per file.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    input_file_name,
    left,
    length,
    lit,
    octet_length,
    raise_error,
    replace,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from touchline.functions.columns import named, normalise_nulls
from touchline.schemas import require_columns
from touchline.vocabulary import LOG_COLUMNS
from touchline.workspace import safe_overwrite_writer

CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Fail on records with too few or too many fields, even when only a subset of the columns is read.
_STRICT_READ_OPTIONS = {"mode": "FAILFAST", "columnPruning": "false"}

# These limits keep files to tens of megabytes, for plain records and for matches with XML logs respectively.
MAX_RECORDS_PER_FILE = 250_000
MAX_RECORDS_PER_FILE_WITH_LOGS = 5_000


def get_write_options(df: DataFrame) -> dict[str, str]:
    """Return the CSV dialect options plus a record limit that keeps each file small enough for one read task."""
    has_logs = any(name in LOG_COLUMNS for name in df.columns)
    return {
        **CSV_DIALECT,
        "maxRecordsPerFile": str(
            MAX_RECORDS_PER_FILE_WITH_LOGS if has_logs else MAX_RECORDS_PER_FILE
        ),
    }


def write_csv(df: DataFrame, path: str) -> int:
    """Write a CSV dataset, overwriting any existing one, and return the row count observed during the write.

    Nulls, NaNs and empty strings are all written as empty fields.
    """
    observation = Observation()
    observed_df = normalise_nulls(df).observe(observation, count("*").alias("n"))
    safe_overwrite_writer(observed_df, path).options(**get_write_options(df)).csv(path)
    return observation.get["n"]


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset written by :func:`write_csv`. Its columns must match ``schema`` exactly."""
    return (
        spark.read.schema(schema)
        .options(**CSV_DIALECT, **_STRICT_READ_OPTIONS)
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a dataset with a known header, treating every column as a string."""
    return read_written_csv(
        spark, path, StructType([StructField(name, StringType()) for name in columns])
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    line_breaks: bool = True,
    empty_text: bool = False,
) -> DataFrame:
    """Read the columns in ``schema`` by name from any exported CSV file or directory.

    The header must include all schema columns, in any order, and may include extra ones. Integers may be
    formatted as ``673.0``, which is how pandas exports a column with nulls. A value that cannot be cast to its
    declared type fails the job instead of becoming null. Records with the wrong number of fields and unclosed
    quotes also fail the job. If no field spans multiple lines, set ``line_breaks=False`` so that even a single
    large file is read in parallel. With ``empty_text``, a quoted ``""`` is read as an empty string, not null.
    """
    # Spark reads a quoted empty string as null unless nullValue is overridden, so use a sentinel that no field matches.
    null_value = uuid.uuid4().hex if empty_text else ""
    reader = spark.read.options(
        **CSV_DIALECT, **_STRICT_READ_OPTIONS, unescapedQuoteHandling="RAISE_ERROR"
    )
    raw_df = reader.csv(path, multiLine=line_breaks, nullValue=null_value)
    require_columns(raw_df, schema.names, f"the header of {path}")
    _require_closed_quotes(spark, path, line_breaks)
    return raw_df.select([_cast_field(field).alias(field.name) for field in schema])


def _require_closed_quotes(spark: SparkSession, path: str, line_breaks: bool) -> None:
    """Raise on unbalanced quotes, since the parser would read everything after an unclosed quote as one field."""
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    unbalanced_df = (
        spark.read.text(path)
        .where(quote_count % 2 == 1)
        .select(input_file_name().alias("file"))
    )
    file_counts_df = unbalanced_df.groupBy("file").count()
    if malformed := (
        file_counts_df.where("count % 2 = 1") if line_breaks else file_counts_df
    ).first():
        raise ValueError(f"{malformed.file} has a quote that is never closed")


def _cast_field(field: StructField) -> Column:
    raw = named(field.name)
    if isinstance(field.dataType, StringType):
        return raw
    # Strip the ".0" suffix instead of casting through double, which would lose precision for 64-bit integers.
    is_integral = isinstance(field.dataType, IntegralType)
    cleaned = (
        when(raw.endswith(".0"), left(raw, length(raw) - 2)).otherwise(raw)
        if is_integral
        else raw
    )
    error_message = concat(
        lit(
            f"column {field.name} is declared {field.dataType.simpleString()} but holds "
        ),
        raw,
    )
    return coalesce(
        cleaned.try_cast(field.dataType), when(raw != "", raise_error(error_message))
    )
