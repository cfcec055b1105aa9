"""Tests for the ``sqlite`` data source and remote archives. All rows are synthetic; one text value is deliberately corrupt."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import datasource as ds
from pyspark.sql.functions import col

from tests.builders import NAN, create_sqlite_database, make_edge_case_tables
from tests.comparing import sort_rows, collect_sorted_rows
from touchline.plans.extraction import export_league
from touchline.schemas import MATCHES_SCHEMA
from touchline.session import create_local_dataframe
from touchline.sources import archive, sqlite_files
from touchline.sources.sqlite_files import open_sqlite, read_sqlite
from touchline.sources.sqlite_source import SqliteSource, register_sqlite
from touchline.workspace import exists

NAMES = ["ana", "Ana", "an%", "", "Łódź", "😀", "～", "10", "9", None]
ROWS = [
    (n, [7, 8, None][n % 3], NAMES[n % 10], [1.5, 2.0, None, -3.0][n % 4])
    for n in range(120)
]
FILTERS = {
    "country = 7": ds.EqualTo(("country",), 7),
    "NOT (country <=> 7)": ds.Not(ds.EqualNullSafe(("country",), 7)),
    "country NOT IN (8, 9)": ds.Not(ds.In(("country",), (8, 9))),
    "id < 50": ds.LessThan(("id",), 50),
    "name IS NULL": ds.IsNull(("name",)),
    "name = 'ana'": ds.EqualTo(("name",), "ana"),
    "name > '9'": ds.GreaterThan(("name",), "9"),
    "name <= '～'": ds.LessThanOrEqual(("name",), "～"),
    "startswith(name, 'an%')": ds.StringStartsWith(("name",), "an%"),
    "contains(name, 'ó')": ds.StringContains(("name",), "ó"),
    "height >= 2": ds.GreaterThanOrEqual(("height",), 2.0),
}


def create_players_database(path, encoding="UTF-8"):
    columns = (
        "id INTEGER PRIMARY KEY, country INTEGER, name TEXT COLLATE NOCASE, height REAL"
    )
    script = f"PRAGMA encoding = '{encoding}'; CREATE TABLE t ({columns})"
    return create_sqlite_database(
        path, script, "INSERT INTO t VALUES (?, ?, ?, ?)", ROWS
    )


def make_reader(path):
    source = SqliteSource(
        {"path": path, "table": "t", "pushFilters": "true", "splitBytes": "2000"}
    )
    return source.reader(source.schema())


@pytest.fixture
def load(spark):
    register_sqlite(spark)
    return lambda path, **options: spark.read.format("sqlite").load(
        path, table="t", **options
    )


def test_infers_schema_and_reads_in_parallel(load, tmp_path):
    path = create_players_database(tmp_path / "a.db")
    players_df = load(path, splitBytes=2_000)
    assert players_df.dtypes == [
        ("id", "bigint"),
        ("country", "bigint"),
        ("name", "string"),
        ("height", "double"),
    ]
    assert players_df.filter("id = 3").count() == 1
    assert (
        collect_sorted_rows(players_df) == ROWS
        and players_df.rdd.getNumPartitions() > 3
    )
    assert collect_sorted_rows(
        load(str(tmp_path), columns='["name", "id"]')
    ) == sort_rows(row[2::-2] for row in ROWS)


def test_pushes_down_simple_predicates(spark, load, tmp_path):
    # The second text value is invalid UTF-8, so the scan fails unless SQLite filters that row out.
    script = "CREATE TABLE t (country INTEGER, name TEXT); INSERT INTO t VALUES (7, 'a'), (8, CAST(x'ff' AS TEXT))"
    path = create_sqlite_database(tmp_path / "a.db", script)
    assert collect_sorted_rows(
        load(path, pushFilters=True).filter(col("country") == 7)
    ) == [(7, "a")]
    assert collect_sorted_rows(
        read_sqlite(spark, path, "t", where="country < 8 AND length(name) = 1")
    ) == [(7, "a")]
    with pytest.raises(PySparkException, match="decode"):
        load(path).filter(col("country") == 7).collect()


def test_pushed_filters_match_spark_semantics(spark, tmp_path):
    path = create_players_database(tmp_path / "a.db")
    players_df = create_local_dataframe(
        spark, ROWS, "id long, country long, name string, height double"
    )
    for condition, pushed_filter in FILTERS.items():
        reader = make_reader(path)
        assert list(reader.pushFilters([pushed_filter])) == []
        actual_ids = [
            key
            for split in reader.partitions()
            for batch in reader.read(split)
            for key in batch["id"].tolist()
        ]
        assert (
            sorted(zip(actual_ids))
            == collect_sorted_rows(players_df.filter(condition), "id")
            != []
        ), condition


def test_unsafe_filters_are_not_pushed_down(tmp_path):
    unsafe_filters = [
        ds.LessThan(("height",), NAN),
        ds.In(("id",), tuple(range(5_000))),
        ds.StringEndsWith(("name",), "a"),
        ds.GreaterThan(("name",), "a"),
    ]
    assert (
        list(
            make_reader(
                create_players_database(tmp_path / "a.db", "UTF-16le")
            ).pushFilters(unsafe_filters)
        )
        == unsafe_filters
    )


def test_filtered_read_can_be_reused_with_different_filters(spark, tmp_path):
    league_df = read_sqlite(
        spark, create_players_database(tmp_path / "a.db"), "t", ["id"], {"country": 7}
    )
    assert collect_sorted_rows(
        league_df.filter("id = 3").union(league_df.filter("id = 6"))
    ) == [(3,), (6,)]
    assert league_df.count() == 40


def test_type_mismatch_fails_the_scan(load, tmp_path):
    path = create_sqlite_database(
        tmp_path / "a.db",
        "CREATE TABLE t (height INTEGER); INSERT INTO t VALUES (180), (182.88)",
    )
    with pytest.raises(
        PySparkException, match="height holds values that are no integers"
    ):
        load(path).collect()


def test_remote_archive_is_copied_once_and_cleaned_up(spark, tmp_path, monkeypatch):
    matches = [
        [row.get(name) for name in MATCHES_SCHEMA.names]
        for row in make_edge_case_tables()["match_details"]
    ]
    sqlite_types = {"long": "INTEGER", "string": "TEXT"}
    columns = ", ".join(
        f'"{field.name}" {sqlite_types[field.dataType.typeName()]}'
        for field in MATCHES_SCHEMA
    )
    script = f'CREATE TABLE "Match" ({columns}); CREATE TABLE Team (id INTEGER); INSERT INTO Team VALUES (1)'
    create_sqlite_database(
        tmp_path / "a.sqlite",
        script,
        f'INSERT INTO "Match" VALUES ({", ".join("?" * len(MATCHES_SCHEMA))})',
        matches,
    )
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.once.link./data", tmp_path.as_uri()
    )
    copies, copy_into = [], sqlite_files.copy_into
    monkeypatch.setattr(
        sqlite_files,
        "copy_into",
        lambda *args: copies.append(copy_into(*args)) or copies[-1],
    )
    monkeypatch.setattr(
        archive, "open_sqlite", lambda *args: open_sqlite(*args, split_bytes=30_000)
    )

    exported = export_league(
        spark, "viewfs://once/data/a.sqlite", str(tmp_path / "out"), country_id=None
    )
    assert (list(exported), exported["matchdetails"].count()) == (
        ["all_incidents", "matchdetails", "teams"],
        40,
    )
    assert (
        len(copies) == 1
        and not exists(spark, copies[0])
        and (tmp_path / "a.sqlite").exists()
    )

    monkeypatch.setattr(
        "touchline.workspace.shared_folder", lambda _: "viewfs://once/data/shared"
    )
    monkeypatch.setattr(sqlite_files, "MAX_SHIPPED_BYTES", 1_000)
    with pytest.raises(ValueError, match="too large to send to every machine"):
        read_sqlite(spark, "viewfs://once/data/a.sqlite", "Team", split_bytes=30_000)


@pytest.mark.parametrize(("kind", "unit"), [("TEXT", "x"), ("BLOB", b"x")])
def test_large_values_are_read_untruncated_in_bounded_batches(
    spark, tmp_path, kind, unit
):
    rows = [(key, [None, unit * 0, unit * 100_000][key % 3]) for key in range(360)]
    ddl = f"CREATE TABLE t (id INTEGER PRIMARY KEY, log {kind})"
    path = create_sqlite_database(
        tmp_path / "a.db", ddl, "INSERT INTO t VALUES (?, ?)", rows
    )
    source = SqliteSource({"path": path, "table": "t"})
    reader = source.reader(source.schema())
    batches = [batch for split in reader.partitions() for batch in reader.read(split)]
    assert max(batch.nbytes for batch in batches) < 3 << 20
    assert [
        tuple(row.values()) for batch in batches for row in batch.to_pylist()
    ] == rows
