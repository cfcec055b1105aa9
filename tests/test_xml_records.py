"""Tests that JVM parsing of plain XML logs matches a strict parser. The logs are synthetic; many are deliberately malformed."""

import random
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import avg, col

from touchline.operators.event_logs import EVENT_FIELDS, unpivot_logs
from touchline.operators.xml_records import XmlField, is_plain_xml, parse_xml_records
from touchline.session import create_local_dataframe
from touchline.sources.tables import read_table

TAGS = ["value", "value", "id", "coordinates"] * 2 + [
    "subtype",
    "goal_type",
    "card_type",
    "x",
    "goal",
    "row",
]
TEXTS = [""] * 12 + [
    "7",
    "7",
    " 8 ",
    " ",
    "\n",
    "a\r\nb",
    "é😀",
    ">",
    "null",
    " &amp; ",
    "a&quot;b",
]
CORRUPT_FRAGMENTS = ["]]>", "\x01", "\x85", "\ufffe", "&", "&lt;", "&nbsp;"]
CORRUPT_FRAGMENTS += ["<ID>1</ID>", "<!-- -->", "<a:b/>", "<id a='1'>2</id>", "</goal>"]


def random_log(rng: random.Random) -> str:
    def build_element(tag: str, depth: int) -> list[str]:
        if rng.random() < 0.1:
            return [rng.choice([f"<{tag}/>", f"<{tag} />"])]
        allow_children = depth < 3 and (
            tag in ("value", "coordinates", "x") or rng.random() < 0.03
        )
        return [
            f"<{tag}>",
            *build_content(
                rng.choices(TAGS, k=rng.randint(0, 3) * allow_children), depth + 1
            ),
            f"</{tag}>",
        ]

    def build_content(tags: list[str], depth: int) -> list[str]:
        return [
            rng.choice(TEXTS),
            *(
                part
                for tag in tags
                for part in (*build_element(tag, depth), rng.choice(TEXTS))
            ),
        ]

    parts = [
        "<goal>",
        *build_content(
            rng.choices(["value"] * 8 + ["x", "id"], k=rng.randint(0, 3)), 1
        ),
        "</goal>",
        "",
    ]
    if rng.random() < 0.4:
        parts[rng.randrange(1, len(parts))] = rng.choice(
            [*CORRUPT_FRAGMENTS, *parts[-4:], "", ""]
        )
    return rng.choice(["", " \n"]) + "".join(parts)


def parse_records_strictly(
    document: str, fields: dict[str, XmlField]
) -> list[tuple] | None:
    try:
        records = ElementTree.fromstring(document).findall("value")
    except ElementTree.ParseError:
        return None

    def extract_text(record: ElementTree.Element, field: XmlField) -> str | None:
        nodes = record.findall(field.path_in("goal"))
        return (
            (nodes[field.occurrence].text or "")
            if -len(nodes) <= field.occurrence < len(nodes)
            else None
        )

    return [
        tuple(extract_text(record, field) for field in fields.values())
        for record in records
    ]


@pytest.mark.parametrize(
    "fields",
    [
        EVENT_FIELDS,
        {"id": XmlField("id")},
        {"last": XmlField("x/id", -1)},
        {"any": XmlField(".//id"), "x": XmlField("x")},
    ],
    ids=["events", "ids", "nested", "beyond a schema"],
)
def test_parsed_records_match_strict_parser_on_random_logs(spark, fields):
    rng = random.Random(8)
    logs = [random_log(rng) for _ in range(10_000)]
    logs_df = create_local_dataframe(
        spark,
        [(n, "goal", log) for n, log in enumerate(logs)],
        "n int, kind string, document string",
    )
    flagged_df = logs_df.withColumn("plain", is_plain_xml(col("kind"), col("document")))
    rows = parse_xml_records(flagged_df, fields, ["goal", "card"]).collect()
    for row in sorted(rows, key=lambda row: len(logs[row.n])):
        assert row.records == parse_records_strictly(logs[row.n], fields), repr(
            logs[row.n]
        )
    assert sum(row.plain and row.records is None for row in rows) > 300
    assert sum(row.plain and bool(row.records) for row in rows) > 3_000


def test_most_sample_logs_qualify_for_jvm_parsing(spark, medium_folder):
    logs_df = unpivot_logs(read_table(spark, medium_folder, "match_details"))
    assert (
        logs_df.agg(
            avg(is_plain_xml(col("kind"), col("document")).cast("int"))
        ).first()[0]
        > 0.85
    )
