"""Parse the XML event logs in a match's columns into typed rows.

A log in column K is a ``<K>`` element containing ``<value>`` records. Validation, repair and casting are
Spark expressions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    left,
    lit,
    ltrim,
    nullif,
    posexplode,
    when,
)

from touchline.functions.columns import named
from touchline.functions.parsing import parse_integer
from touchline.operators.layout import ensure_min_parallelism
from touchline.operators.xml_records import XmlField, parse_xml_records
from touchline.schemas import INCIDENTS_SCHEMA, require_columns
from touchline.vocabulary import LOG_COLUMNS

EXCERPT_LENGTH = 100
_WHITE_SPACE = " \t\r\n"

# The fields of an event record.
EVENT_FIELDS = {
    "id": XmlField("id", integer=True),
    "code": XmlField("{kind}_type"),
    "description": XmlField("subtype"),
    "player1": XmlField("player1", integer=True),
    "player2": XmlField("player2", integer=True),
    "team": XmlField("team", integer=True),
    "lon": XmlField("coordinates/value", 0, integer=True),
    "lat": XmlField("coordinates/value", 1, integer=True),
    "elapsed": XmlField("elapsed", integer=True),
    "elapsed_plus": XmlField("elapsed_plus", integer=True),
}


def unpivot_logs(
    matches: DataFrame, columns: Sequence[str] = LOG_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per match and log column: ``game_id``, ``keep``, ``kind``, ``status`` and ``document``.

    The status is ``missing``, ``not_xml``, ``rooted`` or ``wrapped``. The first two have a null document;
    ``wrapped`` means the log did not start with exactly ``<K>``, so that root element was added.
    """
    require_columns(matches, ["id", *keep, *columns], "matches")
    raw_logs = matches.select(
        col("id").alias("game_id"),
        *keep,
        *(named(name).cast("string") for name in columns)
    )
    logs = raw_logs.unpivot(["game_id", *keep], None, "kind", "text")
    open_tag, close_tag = (
        concat(lit(bracket), "kind", lit(">")) for bracket in ("<", "</")
    )
    trimmed_text = ltrim("text", lit(_WHITE_SPACE))
    status = (
        when(trimmed_text.startswith(open_tag), "rooted")
        .when(trimmed_text.startswith("<"), "wrapped")
        .when(trimmed_text != "", "not_xml")
        .otherwise("missing")
    )
    document = when(col("status") == "rooted", col("text")).when(
        col("status") == "wrapped", concat(open_tag, "text", close_tag)
    )
    return (
        logs.withColumn("status", status).withColumn("document", document).drop("text")
    )


def parse_cells(
    logs: DataFrame,
    fields: Mapping[str, XmlField],
    columns: Sequence[str] = LOG_COLUMNS,
) -> DataFrame:
    """Parse unpivoted logs, replacing each document with its ``excerpt`` and ``records``.

    ``records`` is an array with the requested fields of each record. A document that is not well-formed gets the
    status ``malformed`` and null records.
    """
    with_excerpt = ensure_min_parallelism(logs).withColumn(
        "excerpt", left("document", lit(EXCERPT_LENGTH))
    )
    status = when(col("records").isNull(), "malformed").otherwise(col("status"))
    return parse_xml_records(with_excerpt, fields, columns).withColumn("status", status)


def parse_logs(
    matches: DataFrame,
    columns: Sequence[str] = LOG_COLUMNS,
    fields: Mapping[str, XmlField] = EVENT_FIELDS,
) -> DataFrame:
    """Unpivot and parse all logs that contain XML."""
    return parse_cells(
        unpivot_logs(matches, columns).filter("status IN ('rooted', 'wrapped')"),
        fields,
        columns,
    )


def explode_records(
    parsed_logs: DataFrame, fields: Mapping[str, XmlField]
) -> DataFrame:
    """Explode parsed logs to one row per record: ``game_id, kind, position`` (1-based) and the typed fields."""
    string_cols = {name: nullif(col("record")[name], lit("")) for name in fields}
    typed_cols = {
        name: parse_integer(text) if fields[name].integer else text
        for name, text in string_cols.items()
    }
    records = parsed_logs.select(
        "game_id", "kind", posexplode("records").alias("position", "record")
    )
    return records.withColumns({"position": col("position") + 1, **typed_cols}).drop(
        "record"
    )


def incidents_of(parsed_logs: DataFrame) -> DataFrame:
    """Build the incidents table: one row per record with an id, with the log's column name as its ``type``.

    If a record has a code, such as ``o`` for an own goal, the code becomes its first subtype.
    """
    code = col("code")
    description = col("description")
    derived_cols = {
        "type": col("kind"),
        "subtype1": coalesce(code, description),
        "subtype2": when(code.isNotNull(), description),
    }
    return (
        explode_records(parsed_logs, EVENT_FIELDS)
        .filter("id IS NOT NULL")
        .withColumns(derived_cols)
        .select(INCIDENTS_SCHEMA.names)
    )


def malformed_logs(parsed_logs: DataFrame) -> DataFrame:
    """Return ``game_id, kind, excerpt`` for the parsed logs that are not well-formed."""
    return parsed_logs.filter(col("status") == "malformed").select(
        "game_id", "kind", "excerpt"
    )


def extract_fields(
    matches: DataFrame, column: str, fields: Mapping[str, XmlField]
) -> DataFrame:
    """Extract ``fields`` from every record in one log column, as ``game_id, position`` and a column per field."""
    return explode_records(parse_logs(matches, [column], fields), fields).drop("kind")


def audit_logs(matches: DataFrame, columns: Sequence[str] = LOG_COLUMNS) -> DataFrame:
    """Count the logs, records and events per country, log column and status."""
    parsed_logs = parse_cells(
        unpivot_logs(matches, columns, keep=["country_id"]),
        {"id": EVENT_FIELDS["id"]},
        columns,
    )
    return parsed_logs.groupBy("country_id", "kind", "status").agg(
        count("*").alias("n_cells"),
        coalesce(F.sum(array_size("records")), lit(0)).alias("n_records"),
        event_count().alias("n_events"),
    )


def event_count() -> Column:
    """Return an aggregate over parsed logs that counts the records with an id."""
    events = F.filter("records", lambda record: parse_integer(record["id"]).isNotNull())
    return coalesce(F.sum(array_size(events)), lit(0))
