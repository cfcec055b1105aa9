"""Round-trip tests for CSV, SQLite and stored tables. Edge-case strings and malformed files are synthetic."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tests.builders import INF, NAN, EDGE_CASE_TEXTS, create_sqlite_database
from tests.comparing import sort_rows, collect_sorted_rows
from touchline.operators.layout import IDS_PER_BUCKET, BatchIdFilter
from touchline.schemas import TEAMS_SCHEMA, MissingColumnsError, MissingTableError
from touchline.session import create_local_dataframe
from touchline.sources.archive import ARCHIVE_TABLES, Archive
from touchline.sources.batch_tables import BatchTable
from touchline.sources.csv_files import read_csv, write_csv
from touchline.sources.minute_store import MinutePartitionedStore
from touchline.sources.sqlite_files import read_sqlite

TEAMS_HEADER = "team_short_name,id,team_api_id,extra,team_fifa_api_id,team_long_name"


def test_csv_round_trip_preserves_text_and_64_bit_integers(spark, tmp_path):
    rows = [
        (text, 2**63 - 1 - n, [0.1, NAN, INF, None][n % 4], text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "x" * 200_000])
    ]
    source_df = create_local_dataframe(
        spark, rows, "first string, id long, value double, last string"
    )
    write_csv(source_df, str(tmp_path / "out"))
    expected = [
        (text or None, n, None if value is NAN else value, text or None)
        for text, n, value, _ in rows
    ]
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "out"), source_df.schema)
    ) == sort_rows(expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_resolves_columns_by_name_and_parses_float_formatted_integers(
    spark, tmp_path, line_end
):
    lines = [
        TEAMS_HEADER,
        'ABC,1,10,x,9007199254740993.0,"Rovers, ""Old"" Łąka"',
        ",2,-20.0,,,",
    ]
    (tmp_path / "teams.csv").write_bytes(line_end.join(lines).encode())
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "teams.csv"), TEAMS_SCHEMA)
    ) == [
        (1, 10, 2**53 + 1, 'Rovers, "Old" Łąka', "ABC"),
        (2, -20, None, None, None),
    ]


def test_csv_can_distinguish_quoted_empty_string_from_null(spark, tmp_path):
    (tmp_path / "teams.csv").write_text(f'{TEAMS_HEADER}\n"",1,"",x,,\n')
    for empty_text, short_name in ((False, None), (True, "")):
        teams = read_csv(
            spark,
            str(tmp_path / "teams.csv"),
            TEAMS_SCHEMA,
            line_breaks=False,
            empty_text=empty_text,
        )
        assert collect_sorted_rows(teams) == [(1, None, None, None, short_name)]


def test_csv_rejects_missing_columns_and_invalid_values(spark, tmp_path):
    (tmp_path / "short.csv").write_text("id,team_api_id,team_long_name\n1,2,x\n")
    with pytest.raises(MissingColumnsError, match="team_fifa_api_id, team_short_name"):
        read_csv(spark, str(tmp_path / "short.csv"), TEAMS_SCHEMA)
    (tmp_path / "wrong.csv").write_text(f"{TEAMS_HEADER}\nABC,1,10,x,1.5,name\n")
    with pytest.raises(
        PySparkException, match="team_fifa_api_id is declared bigint but holds 1.5"
    ):
        read_csv(spark, str(tmp_path / "wrong.csv"), TEAMS_SCHEMA).collect()


@pytest.mark.parametrize("line_breaks", [True, False])
@pytest.mark.parametrize(
    "record", ["B,2,20", "B,2,20,x,5,name,more", 'B,2,20,x,5,"name', 'B,2,20,"x,5,name']
)
def test_csv_rejects_malformed_records_despite_column_pruning(
    spark, tmp_path, record, line_breaks
):
    (tmp_path / "teams.csv").write_text(
        f"{TEAMS_HEADER}\nA,1,10,x,5,name\n{record}\nC,3,30,x,5,name\n"
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError, ValueError),
        match="MALFORMED|FAILED_READ_FILE|never closed",
    ):
        read_csv(spark, str(tmp_path / "teams.csv"), TEAMS_SCHEMA, line_breaks).select(
            "id"
        ).collect()


def test_sqlite_reads_from_storage_not_mounted_on_executors(spark, tmp_path):
    for name, rows in (
        ("a.sqlite", [(1, 7, "é"), (2, 8, "x")]),
        ("b.db", [(3, 7, None)]),
    ):
        create_sql = 'CREATE TABLE t (id INTEGER, country_id INTEGER, "cross" TEXT)'
        create_sqlite_database(
            tmp_path / name, create_sql, "INSERT INTO t VALUES (?, ?, ?)", rows
        )
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./archive", tmp_path.as_uri()
    )
    result_df = read_sqlite(
        spark, "viewfs://remote/archive", "t", ["id", "cross"], {"country_id": 7}
    )
    assert collect_sorted_rows(result_df) == [(1, "é"), (3, None)]
    with pytest.raises(MissingTableError):
        read_sqlite(spark, "viewfs://remote/archive/a.sqlite", "other")


@pytest.mark.parametrize("mounted", [True, False])
def test_sqlite_splits_large_remote_files_across_partitions(
    spark, tmp_path, monkeypatch, mounted
):
    rows = [(key, "x" * 500) for key in range(801)]
    mount_table = f"large{int(mounted)}"
    for name, file_rows in (("a", rows[:400]), ("b", rows[400:800]), ("c", rows[800:])):
        (tmp_path / name).mkdir()
        create_sql = "CREATE TABLE t (id INTEGER PRIMARY KEY, note TEXT)"
        create_sqlite_database(
            tmp_path / name / "same name.sqlite",
            create_sql,
            "INSERT INTO t VALUES (?, ?)",
            file_rows,
        )
    original_contents = {file: file.read_bytes() for file in tmp_path.glob("?/*")}
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    if not mounted:
        monkeypatch.setattr(
            "touchline.workspace.shared_folder",
            lambda _: f"viewfs://{mount_table}/data/shared",
        )
    result_df = read_sqlite(
        spark, f"viewfs://{mount_table}/data/*/*.sqlite", "t", split_bytes=30_000
    )
    assert collect_sorted_rows(result_df) == sort_rows(rows)
    assert max(result_df.rdd.glom().map(len).collect()) <= 100
    assert {
        file: file.read_bytes() for file in tmp_path.glob("?/*")
    } == original_contents


def test_sqlite_range_partitions_read_sparse_ids_once_without_modifying_file(
    spark, tmp_path
):
    ids = [-(2**63), -5, *range(200), *range(10**15, 10**15 + 200), 2**63 - 1]
    rows = [
        (key, [1729, 7, None][n % 3], [*EDGE_CASE_TEXTS, None, "x" * 9_000][n % 14])
        for n, key in enumerate(ids)
    ]
    create_sql = 'CREATE TABLE "Match" (id INTEGER PRIMARY KEY, country_id INTEGER, "cross" TEXT)'
    path = create_sqlite_database(
        tmp_path / "a b#.sqlite",
        create_sql,
        'INSERT INTO "Match" VALUES (?, ?, ?)',
        rows,
    )
    original_contents = {file: file.read_bytes() for file in tmp_path.iterdir()}
    matches_df = read_sqlite(spark, path, "Match", split_bytes=30_000)
    assert matches_df.rdd.getNumPartitions() > 4
    assert collect_sorted_rows(matches_df) == sort_rows(rows)
    league_df = read_sqlite(
        spark, path, "Match", ["cross", "id"], {"country_id": 1729}, split_bytes=100_000
    )
    assert collect_sorted_rows(league_df) == sort_rows(
        (text, key) for key, country, text in rows if country == 1729
    )
    assert {file: file.read_bytes() for file in tmp_path.iterdir()} == original_contents


def test_sqlite_widens_column_types_across_files(spark, tmp_path):
    columns_ddl = "(id INTEGER PRIMARY KEY, height INTEGER, note INTEGER, born DATE)"
    insert_sql = "INSERT INTO t VALUES (?, ?, ?, ?)"
    create_sqlite_database(
        tmp_path / "a.sqlite",
        f"CREATE TABLE t {columns_ddl}",
        insert_sql,
        [(1, 180, 5, "1990-01-02")],
    )
    create_sqlite_database(
        tmp_path / "b.db",
        f"CREATE TABLE t {columns_ddl} WITHOUT ROWID",
        insert_sql,
        [(2, 182.88, "n/a", None)],
    )
    create_sqlite_database(tmp_path / "c.sqlite", f"CREATE TABLE t {columns_ddl}")
    assert collect_sorted_rows(read_sqlite(spark, tmp_path.as_uri(), "t")) == [
        (1, 180.0, "5", "1990-01-02"),
        (2, 182.88, "n/a", None),
    ]
    assert read_sqlite(spark, str(tmp_path / "c.*"), "t").count() == 0


def test_sqlite_raises_on_missing_file_table_or_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_sqlite(spark, str(tmp_path / "none.sqlite"), "t")
    path = create_sqlite_database(tmp_path / "a.sqlite", "CREATE TABLE t (id INTEGER)")
    with pytest.raises(MissingTableError):
        read_sqlite(spark, path, "other")
    with pytest.raises(MissingColumnsError, match="goal, country_id"):
        read_sqlite(spark, path, "t", ["id", "goal"], {"country_id": 1})


def test_archive_filters_only_match_league_and_country_tables(spark, tmp_path):
    script = "".join(
        f'CREATE TABLE "{name}" (id INTEGER, country_id INTEGER); INSERT INTO "{name}" VALUES (7, 8), (8, 7);'
        for name in ARCHIVE_TABLES
    )
    create_sqlite_database(tmp_path / "archive.sqlite", script)
    catalog = Archive(spark, str(tmp_path), 7).catalog()
    assert {
        name: [row[0] for row in collect_sorted_rows(df)]
        for name, df in catalog.items()
    } == {
        **dict.fromkeys(["Match", "matchdetails"], [8]),
        **dict.fromkeys(["League", "Country"], [7]),
        **dict.fromkeys(["Player", "Player_Attributes", "Team"], [7, 8]),
    }


def test_archive_raises_on_missing_source_or_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Archive(spark, str(tmp_path / "none"), 7)
    with pytest.raises(MissingTableError, match="match_details"):
        Archive(spark, str(tmp_path), 7).catalog()


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_save_overwrites_only_affected_minute_partition(spark, tmp_path, file_format):
    schema = StructType.fromDDL("name string, minute int, value double")
    store = MinutePartitionedStore(spark, str(tmp_path / "store"), schema, file_format)
    store.save(
        create_local_dataframe(
            spark, [("a", 1, 0.1), ("b", 2, 0.2), ("c", 2, 0.3)], schema
        )
    )
    original_files = set((tmp_path / "store" / "minute=1").iterdir())
    store.save(create_local_dataframe(spark, [("", 2, NAN)], schema))
    assert collect_sorted_rows(store.load()) == [(None, 2, None), ("a", 1, 0.1)]
    assert collect_sorted_rows(store.load([1])) == [("a", 1, 0.1)]
    assert set((tmp_path / "store" / "minute=1").iterdir()) == original_files


def test_keyed_table_upserts_with_skipped_and_replayed_batch_ids(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "key int, value int", "key", ["key"])
    expected = {}
    for batch_id in [0, 1, 2, 3, 4, 6, 7, 10]:
        updates = {batch_id % 3: batch_id, IDS_PER_BUCKET * (batch_id + 1): batch_id}
        previous_rows = sorted(expected.items())
        for _ in range(2):
            table.write(
                create_local_dataframe(spark, updates.items(), table.schema), batch_id
            )
        expected |= updates
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
        assert collect_sorted_rows(table.read(before=batch_id)) == previous_rows
        assert collect_sorted_rows(table.written_by(batch_id)) == sorted(
            updates.items()
        )
    assert collect_sorted_rows(table.read(only=BatchIdFilter(spark.range(1, 2)))) == [
        (1, 10)
    ]
    assert collect_sorted_rows(table.read(only=BatchIdFilter(spark.range(0)))) == []
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "key", "value", "batch"
    ) == collect_sorted_rows(table.history())


@pytest.mark.parametrize("keys", [["key"], []])
def test_batch_retry_ignores_and_overwrites_partial_write(spark, tmp_path, keys):
    table = BatchTable(spark, str(tmp_path), "key int", "key", keys)
    rows = [(1,), (2,), (IDS_PER_BUCKET,)]
    table.write(create_local_dataframe(spark, rows[:1], "key int"), 0)
    assert table.read(before=0).count() == 0
    for _ in range(2):
        table.write(create_local_dataframe(spark, rows, "key int"), 0)
    assert collect_sorted_rows(table.read()) == rows


@pytest.mark.parametrize(("column", "records"), [("goal", 10_001), ("type", 500_001)])
def test_csv_splits_large_partition_into_multiple_files(
    spark, tmp_path, column, records
):
    source_df = spark.range(0, records, numPartitions=1).selectExpr(
        "id", f"'two\\nlines' AS {column}"
    )
    assert write_csv(source_df, str(tmp_path / "out")) == records
    assert len(list((tmp_path / "out").glob("part-*.csv"))) == 3
    result_df = read_csv(spark, str(tmp_path / "out"), source_df.schema)
    assert collect_sorted_rows(result_df.groupBy(column).sum("id")) == [
        ("two\nlines", sum(range(records)))
    ]
