"""Tests for XML log parsing. All logs in this file are synthetic, and many are deliberately malformed."""

from collections import Counter

import pytest

from tests import brute_force
from tests.builders import match, table
from tests.comparing import sort_rows, collect_sorted_rows
from touchline.operators.event_logs import (
    extract_fields,
    incidents_of,
    malformed_logs,
    parse_logs,
)
from touchline.operators.xml_records import XmlField
from touchline.queries import extraction
from touchline.schemas import INCIDENTS_SCHEMA, MissingColumnsError
from touchline.vocabulary import LOG_COLUMNS

parametrize_folders = pytest.mark.parametrize(
    "tables", ["medium_folder", "odd_folder", "empty_folder"]
)


def make_goal_logs_df(spark, *logs):
    return table(
        spark,
        "match_details",
        [match(game_id, goal=log) for game_id, log in enumerate(logs)],
    )


def test_subtype_code_precedes_description_and_type_comes_from_column_name(spark):
    coded_log = (
        "<goal><value><id>1</id><type>z</type><subtype>header</subtype><goal_type>n</goal_type>"
        "<coordinates><value>4</value><value>7</value></coordinates></value></goal>"
    )
    rootless_log = (
        "<value><id>2</id><subtype> shot </subtype></value><value><id>0</id></value>"
    )
    incidents = incidents_of(
        parse_logs(make_goal_logs_df(spark, coded_log, rootless_log))
    )
    assert incidents.columns == INCIDENTS_SCHEMA.names
    assert collect_sorted_rows(
        incidents, "id", "type", "subtype1", "subtype2", "lon", "lat"
    ) == [
        (0, "goal", None, None, None, None),
        (1, "goal", "n", "header", 4, 7),
        (2, "goal", " shot ", None, None, None),
    ]


def test_repeated_tags_use_first_value_and_invalid_values_are_null(spark):
    log = "<value><id>3</id><id>4</id><team>x</team><subtype/><coordinates><value>9</value></coordinates></value>"
    incidents = incidents_of(parse_logs(make_goal_logs_df(spark, log)))
    assert collect_sorted_rows(incidents, "id", "team", "subtype1", "lon", "lat") == [
        (3, None, None, 9, None)
    ]


def test_malformed_logs_yield_no_incidents_and_are_the_only_logs_reported(spark):
    malformed_log = "<goal><value><id>5</id></value><value></goal>"
    logs_without_events = [
        None,
        " ",
        "plain text",
        "<goal />",
        "<goal><value><team>1</team></value></goal>",
    ]
    parsed_df = parse_logs(
        make_goal_logs_df(spark, malformed_log, *logs_without_events)
    )
    assert incidents_of(parsed_df).count() == 0
    assert collect_sorted_rows(malformed_logs(parsed_df)) == [
        (0, "goal", malformed_log)
    ]


def test_extracts_fields_by_path_and_occurrence_index(spark):
    matches = make_goal_logs_df(
        spark,
        '<goal><value><a><b>1</b><b k="v">2</b></a><a><b>x</b></a></value><value/></goal>',
    )
    fields = {
        "second": XmlField("./a/b", 1, integer=True),
        "last": XmlField("a/b", -1),
        "beyond": XmlField("a/b", 3),
        "marked": XmlField(".//b[@k='v']"),
    }
    assert collect_sorted_rows(extract_fields(matches, "goal", fields)) == [
        (0, 1, 2, "x", None, "2"),
        (0, 2, *[None] * 4),
    ]


def test_error_lists_missing_log_columns(spark):
    with pytest.raises(MissingColumnsError, match="cross, corner"):
        parse_logs(make_goal_logs_df(spark).drop("cross", "corner"))


def read_log_cells(folder):
    matches = brute_force.read_rows(folder, "match_details")
    return [
        (row, log_type, *brute_force.parse_log_cell(row[log_type], log_type))
        for row in matches
        for log_type in LOG_COLUMNS
    ]


@parametrize_folders
def test_extracted_events_match_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    league_matches = [
        row
        for row in brute_force.read_rows(folder, "match_details")
        if row["country_id"] == 1729
    ]
    incidents = extraction.extract_events(spark, folder)
    assert incidents.dtypes == [
        (field.name, field.dataType.simpleString()) for field in INCIDENTS_SCHEMA
    ]
    assert collect_sorted_rows(incidents) == sort_rows(
        brute_force.incidents_in(league_matches)
    )


@parametrize_folders
def test_quarantined_logs_match_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = [
        (row["id"], log_type, text[:100])
        for row, log_type, status, text, _ in read_log_cells(folder)
        if status == "malformed"
    ]
    assert collect_sorted_rows(
        extraction.quarantine_bad_xml(spark, folder)
    ) == sort_rows(expected)


def test_extraction_counts_match_reference(spark, odd_folder):
    league_matches = [
        row
        for row in brute_force.read_rows(odd_folder, "match_details")
        if row["country_id"] == 1729
    ]
    malformed_count = sum(
        row in league_matches and status == "malformed"
        for row, _, status, *_ in read_log_cells(odd_folder)
    )
    counts = dict(extraction.extraction_counts(spark, odd_folder).collect())
    assert (counts["Match"], counts["League"], counts["Player_Attributes"]) == (
        len(league_matches),
        1,
        300,
    )
    assert (counts["all_incidents"], counts["malformed_logs"]) == (
        len(brute_force.incidents_in(league_matches)),
        malformed_count,
    )


@parametrize_folders
def test_payload_audit_matches_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    cell_counts = Counter()
    record_counts = Counter()
    event_counts = Counter()
    for row, log_type, status, _, records in read_log_cells(folder):
        key = (row["country_id"], log_type, status)
        cell_counts[key] += 1
        record_counts[key] += len(records)
        event_counts[key] += sum(
            brute_force.get_integer_at_path(record, "id") is not None
            for record in records
        )
    expected = [
        (*key, cell_counts[key], record_counts[key], event_counts[key])
        for key in cell_counts
    ]
    assert collect_sorted_rows(extraction.payload_audit(spark, folder)) == sort_rows(
        expected
    )


@parametrize_folders
def test_possession_shares_match_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = [
        (
            row["id"],
            position,
            brute_force.get_integer_at_path(record, "elapsed"),
            brute_force.get_text_at_path(record, "share/home"),
            brute_force.get_integer_at_path(record, "share/home"),
            brute_force.get_integer_at_path(record, "share/away"),
        )
        for row, log_type, _, _, records in read_log_cells(folder)
        if log_type == "possession"
        for position, record in enumerate(records, 1)
    ]
    assert collect_sorted_rows(
        extraction.extract_xml_field(spark, folder)
    ) == sort_rows(expected)
