"""Parse XML logs into a column of records, with strict well-formedness checks.

Nearly all logs are plain XML and are parsed in the JVM by ``from_xml``, whose corrupt-record column flags invalid
nesting. It cannot validate every log: it accepts text after the root element and includes child markup in a field's
text. Logs that are not plain therefore fall back to ElementTree, in Arrow batches, and only those leave the JVM.
"""

import gc
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    call_function,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    expr,
    from_xml,
    lit,
    octet_length,
    rtrim,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from touchline.functions.columns import quoted

# Plain XML contains only lowercase tags without attributes, valid XML characters and predefined entities.
_TAG_NAME_PATTERN = "[a-z][a-z0-9_]*+"
_TEXT_PATTERN = r"[^<&\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]*+"
_PLAIN_MARKUP_PATTERN = rf"\A(?:{_TEXT_PATTERN}(?:</{_TAG_NAME_PATTERN}>|<{_TAG_NAME_PATTERN}(?: ?/)?+>|&(?:amp|apos|gt|lt|quot);))*+[ \t\r\n]*+\z"

_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "ignoreSurroundingSpaces": "false",
}


class XmlField(NamedTuple):
    """A field of an XML record: its relative ElementTree path, occurrence index and type.

    ``{kind}`` in the path is a placeholder for the log's root tag.
    """

    path: str
    occurrence: int = 0
    integer: bool = False

    def path_in(self, kind: str) -> str:
        """Resolve the path for the given log kind."""
        return self.path.replace("{kind}", kind)


def is_plain_xml(kind: Column, document: Column) -> Column:
    """Check that a document starting with its root tag has only plain markup and ends at the first closing root tag."""
    closing_tag = concat(lit("</"), kind, lit(">"))
    root_length = octet_length(
        call_function("substring_index", document, closing_tag, lit(1))
    ) + octet_length(closing_tag)
    return (
        root_length == octet_length(rtrim(document, lit(" \t\r\n")))
    ) & document.rlike(_PLAIN_MARKUP_PATTERN)


def parse_xml_records(
    df: DataFrame, fields: Mapping[str, XmlField], kinds: Sequence[str]
) -> DataFrame:
    """Replace ``document``, whose root tag is ``kind``, with ``records``: one struct of field text per ``<value>``.

    A null document yields an empty array and a malformed document yields null. Missing fields are null.
    """
    document = col("document")
    tree = col("_tree")
    jvm_records = col("_quick")
    records_type = ArrayType(
        StructType([StructField(name, StringType()) for name in fields])
    )

    @arrow_udf(records_type)
    def parse_strict(batch_kinds: pa.Array, documents: pa.Array) -> pa.Array:
        with _disable_gc():
            return _parse_records(
                batch_kinds.to_pylist(), documents.to_pylist(), fields
            )

    paths = sorted({field.path_in(kind) for field in fields.values() for kind in kinds})
    if not _are_leaf_paths(paths):
        return df.withColumn("records", parse_strict("kind", document)).drop("document")
    schema = (
        StructType()
        .add("value", _build_record_schema(path.split("/") for path in paths))
        .add(_CORRUPT_RECORD_COLUMN, "string")
    )
    is_plain = col("kind").isin(*kinds) & is_plain_xml(col("kind"), document)
    fields_sql = ", ".join(
        f"{_field_text_sql(field, kinds)} AS {quoted(name)}"
        for name, field in fields.items()
    )
    records_expr = expr(
        f"coalesce(transform(_tree.value, record -> struct({fields_sql})), array())"
    )

    # Wrapping a value in explode(array(...)) makes Spark evaluate it once, however many expressions reference it.
    parsed = df.withColumn(
        "_tree",
        explode(array(when(is_plain, from_xml(document, schema, _XML_OPTIONS)))),
    )
    parsed = parsed.withColumn("_quick", explode(array(records_expr)))
    has_markup = exists(
        jvm_records,
        lambda record: concat_ws("", *(record[name] for name in fields)).contains("<"),
    )
    handled_in_jvm = document.isNull() | (tree.isNotNull() & ~has_markup)
    masked_cols = {
        "document": when(~handled_in_jvm, document),
        "_quick": when(tree[_CORRUPT_RECORD_COLUMN].isNull(), jvm_records),
    }
    records = when(document.isNull(), jvm_records).otherwise(
        parse_strict("kind", document)
    )
    return (
        parsed.withColumns(masked_cols)
        .withColumn("records", records)
        .drop("document", "_tree", "_quick")
    )


def _are_leaf_paths(paths: Sequence[str]) -> bool:
    """Check that a schema can represent the paths: all use plain tag names and none is an ancestor of another."""
    has_nested_path = any(
        other.startswith(f"{path}/") for path in paths for other in paths
    )
    return not has_nested_path and all(
        re.fullmatch(f"{_TAG_NAME_PATTERN}(/{_TAG_NAME_PATTERN})*", path)
        for path in paths
    )


def _build_record_schema(paths: Iterable[list[str]]) -> ArrayType:
    """Build a schema with every element as an array; otherwise Spark keeps only the last occurrence of a repeated tag."""
    children = {}
    for name, *rest in filter(None, paths):
        children.setdefault(name, []).append(rest)
    struct_fields = [
        StructField(name, _build_record_schema(subpaths))
        for name, subpaths in children.items()
    ]
    return ArrayType(StructType(struct_fields) if struct_fields else StringType())


def _field_text_sql(field: XmlField, kinds: Sequence[str]) -> str:
    """Build SQL to extract a field from a parsed ``record``. SQL strings are much cheaper to build than nested Columns."""

    def build_path_sql(path: str) -> str:
        first, *rest = path.split("/")
        nodes = f"record.`{first}`"
        for name in rest:
            nodes = f"flatten(array_compact({nodes}.`{name}`))"
        return f"try_element_at({nodes}, {field.occurrence + (field.occurrence >= 0)})"

    when_clauses = " ".join(
        f"WHEN '{kind}' THEN {build_path_sql(field.path_in(kind))}" for kind in kinds
    )
    return (
        f"CASE kind {when_clauses} END"
        if "{kind}" in field.path
        else build_path_sql(field.path)
    )


@contextmanager
def _disable_gc() -> Iterator[None]:
    """Pause garbage collection. Element trees have no reference cycles, yet scanning them takes a third of parse time."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


def _parse_records(
    kinds: list[str], documents: list[str | None], fields: Mapping[str, XmlField]
) -> pa.ListArray:
    columns = [[] for _ in fields]
    offsets = [0]
    null_mask = []
    for kind, document in zip(kinds, documents, strict=True):
        try:
            records = (
                []
                if document is None
                else ElementTree.fromstring(document).findall("value")
            )
        except ElementTree.ParseError:
            records = None
        if records:
            for column, field in zip(columns, fields.values(), strict=True):
                column += _extract_field_texts(
                    records, field.path_in(kind), field.occurrence
                )
        offsets.append(len(columns[0]))
        null_mask.append(records is None)
    values = pa.StructArray.from_arrays(
        [pa.array(column, pa.string()) for column in columns], list(fields)
    )
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=pa.array(null_mask, pa.bool_())
    )


def _extract_field_texts(
    records: list[ElementTree.Element], path: str, occurrence: int
) -> list[str | None]:
    if occurrence == 0:
        return [record.findtext(path) for record in records]
    nodes_per_record = (record.findall(path) for record in records)
    return [
        (
            (nodes[occurrence].text or "")
            if -len(nodes) <= occurrence < len(nodes)
            else None
        )
        for nodes in nodes_per_record
    ]
