"""Tests for batch job outputs, reported counts and resumption. Malformed logs are synthetic."""

import csv
import json
import logging

import pytest
from pyspark.sql.functions import col, lit

from tests import brute_force
from tests.builders import (
    KICK_OFF,
    match,
    make_edge_case_tables,
    simulate_league,
    write_folder,
    write_table,
)
from tests.comparing import assert_matches_sql, assert_same_table, collect_sorted_rows
from touchline.cli import main
from touchline.operators.cleaning import impute, get_categorical_levels
from touchline.operators.matrix import save_wide, build_sparse_features
from touchline.operators.scaling import Scaler
from touchline.plans import end_to_end, training
from touchline.plans.extraction import export_league, extract_incidents
from touchline.plans.prediction import evaluate, read_predictions
from touchline.plans.preprocessing import (
    prepare_features,
    preprocess_archive,
    preprocess_export,
    read_model_inputs,
)
from touchline.queries import extraction, features
from touchline.schemas import INCIDENTS_SCHEMA, MissingColumnsError, MissingTableError
from touchline.sources.archive import Archive
from touchline.sources.exports import MANIFEST_FILE, read_export, read_match_data
from touchline.sources.tables import read_tables


def read_csv_records(folder):
    records = []
    for file in folder.glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as lines:
            records += csv.DictReader(lines)
    return records


def read_json_records(folder):
    return [
        json.loads(line)
        for file in folder.glob("*.json")
        for line in file.read_text().splitlines()
    ]


def test_extraction_reports_counts_and_saves_malformed_logs(spark, tmp_path):
    logs = {
        "goal": "<goal><value><id>1</id></value><value/></goal>",
        "card": "<card>",
        "corner": "<corner>",
    }
    source = write_folder(
        tmp_path / "in",
        {
            "match_details": [
                match(1, country_id=7, **logs),
                match(2, country_id=7),
                match(3),
            ]
        },
    )
    result = extract_incidents(
        Archive(spark, source, 7), str(tmp_path / "out"), columns=["goal", "card"]
    )
    assert result[1:] == (2, 1, 1)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "malformed_logs"))
    ) == [(1, "card", "<card>")]


def test_export_writes_plain_csv_and_overwrites_on_rerun(spark, odd_folder, tmp_path):
    for _ in range(2):
        export_league(spark, odd_folder, str(tmp_path))
    tables = make_edge_case_tables()
    league_matches = [
        row for row in tables["match_details"] if row["country_id"] == 1729
    ]
    incidents = [
        dict(zip(INCIDENTS_SCHEMA.names, row, strict=True))
        for row in brute_force.incidents_in(league_matches)
    ]
    sources = {
        "all_incidents": incidents,
        "matchdetails": league_matches,
        "player_details": tables["player_attributes"],
    }
    summary = {}
    for name, rows in (
        sources | {"players": tables["players"], "teams": tables["teams"]}
    ).items():
        records = read_csv_records(tmp_path / name)
        fields = [[row.get(column) for column in records[0]] for row in rows]
        expected = [
            ["" if value is None or value != value else str(value) for value in row]
            for row in fields
        ]
        assert sorted(list(record.values()) for record in records) == sorted(
            expected
        ), name
        summary |= {
            (name, column): (len(rows), sum(record[column] != "" for record in records))
            for column in records[0]
        }
    assert {
        row[:2]: row[2:]
        for row in extraction.extract_league_to_csv(spark, odd_folder).collect()
    } == summary


def test_export_reports_counts_without_rescanning(
    spark, odd_folder, tmp_path, monkeypatch
):
    rows_scanned = spark.sparkContext.accumulator(0)
    original_table = Archive.table

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    teams = spark.range(0, 4_000, numPartitions=20).mapInArrow(
        count_scanned_rows, "id long"
    )
    monkeypatch.setattr(
        Archive,
        "table",
        lambda *args: teams if args[1] == "Team" else original_table(*args),
    )
    export_league(spark, odd_folder, str(tmp_path))
    manifest = json.loads((tmp_path / MANIFEST_FILE).read_text())
    assert manifest["n_rows"] == {
        name: len(read_csv_records(tmp_path / name)) for name in manifest["data_sets"]
    }
    assert manifest["n_rows"]["teams"] == 4_000 <= rows_scanned.value <= 4_200
    assert manifest["n_matches"] == manifest["n_rows"]["matchdetails"]
    assert manifest["n_events"] == manifest["n_rows"]["all_incidents"]
    assert (
        manifest["n_malformed"]
        == spark.read.parquet(str(tmp_path / "malformed_logs")).count()
        > 0
    )


def test_export_skips_empty_and_missing_tables(spark, tmp_path, caplog):
    write_table(tmp_path / "in" / "match_details.parquet", "match_details", [match(1)])
    write_table(tmp_path / "in" / "teams.parquet", "teams", [])
    assert list(export_league(spark, str(tmp_path / "in"), str(tmp_path / "out"))) == [
        "matchdetails"
    ]
    assert not (tmp_path / "out" / "teams").exists()
    for name in ("all_incidents", "players", "player_details", "teams"):
        assert f"{name} is not written" in caplog.text


def test_read_export_rejects_stale_dataset_from_previous_export(
    spark, odd_folder, tmp_path
):
    export_league(spark, odd_folder, str(tmp_path))
    assert all(
        file.endswith(".parquet")
        for df in read_export(spark, str(tmp_path))
        for file in df.inputFiles()
    )
    export_league(spark, odd_folder, str(tmp_path), country_id=-404)
    with pytest.raises(MissingTableError, match="did not write all_incidents"):
        read_export(spark, str(tmp_path))


def test_saved_wide_matrix_matches_sparse_counts(spark, odd_folder, tmp_path):
    sparse, layout = build_sparse_features(*read_match_data(spark, odd_folder))
    assert_same_table(
        save_wide(sparse, layout, str(tmp_path)).toArrow(),
        layout.pack_sparse(sparse).toArrow(),
    )


@pytest.mark.parametrize("tables", ["odd_folder", "empty_folder"])
def test_archive_features_match_features_from_extracted_events(
    spark, request, tables, tmp_path
):
    folder = request.getfixturevalue(tables)
    source_tables = {
        name: brute_force.read_rows(folder, name)
        for name in ("match_details", "player_attributes")
    }
    events = brute_force.incidents_in(
        [row for row in source_tables["match_details"] if row["country_id"] == 1729]
    )
    incidents = [
        dict(
            zip(INCIDENTS_SCHEMA.names, row, strict=True),
            event_time=KICK_OFF,
            received_at=KICK_OFF,
        )
        for row in events
    ]
    extracted_folder = write_folder(tmp_path, {**source_tables, "incidents": incidents})
    assert_matches_sql(
        features.archive_to_features(spark, folder),
        extracted_folder,
        features.PREPARED_MATRIX_SQL,
    )


def test_preprocess_export_matches_preprocess_archive(spark, small_folder, tmp_path):
    export_league(spark, small_folder, str(tmp_path / "export"))
    export_df = preprocess_export(spark, str(tmp_path / "export"), str(tmp_path / "a"))
    assert_same_table(
        export_df.toArrow(),
        preprocess_archive(spark, small_folder, str(tmp_path / "b")).toArrow(),
    )
    matrix = spark.read.parquet(str(tmp_path / "a" / "matrix"))
    assert matrix.count() > 0 and dict(matrix.dtypes)["Home_goal_cum_90"] == "bigint"
    assert get_categorical_levels(matrix.schema["Outcome"]) == [
        str(row[0]) for row in collect_sorted_rows(matrix.select("Outcome").distinct())
    ]
    scaler = Scaler.load_table(spark, str(tmp_path / "a" / "scaler"))
    assert [stats.n for stats in scaler.columns] == [matrix.count()] * 2


def test_model_inputs_from_saved_matrix_match_source(spark, small_folder, tmp_path):
    prepare_features(read_match_data(spark, small_folder), str(tmp_path))
    saved_df = read_model_inputs(spark, str(tmp_path))
    source_df = impute(read_model_inputs(spark, small_folder))
    assert collect_sorted_rows(saved_df, "game_id", "events") == collect_sorted_rows(
        source_df, "game_id", "events"
    )
    assert_same_table(
        saved_df.drop("events").toArrow(), source_df.drop("events").toArrow()
    )
    assert not saved_df.filter("outcome IS NULL").isEmpty()


def test_preprocess_export_reports_missing_columns(spark, tmp_path):
    (tmp_path / "all_incidents.csv").write_text("id,game_id,type,elapsed\n")
    with pytest.raises(MissingColumnsError, match="subtype1, team"):
        preprocess_export(spark, str(tmp_path), str(tmp_path / "out"))


def test_training_resumes_without_refitting_saved_minutes(spark, tmp_path, monkeypatch):
    inputs = simulate_league(200).inputs(spark)
    minutes = [1, 2, 80, 90]
    requested_minutes = []
    original_fit_in_waves = training.fit_in_waves

    def interrupt_after_first_saved_wave(matches, remaining_minutes, settings, _):
        requested_minutes.append(remaining_minutes)
        waves = filter(
            None, original_fit_in_waves(matches, remaining_minutes, settings, 1)
        )
        yield next(waves)
        if len(requested_minutes) == 1:
            raise InterruptedError
        yield from waves

    monkeypatch.setattr(training, "fit_in_waves", interrupt_after_first_saved_wave)
    with pytest.raises(InterruptedError):
        training.train_models(inputs, str(tmp_path), minutes=minutes)
    saved_models = spark.read.parquet(str(tmp_path)).collect()
    models = training.train_models(inputs, str(tmp_path), minutes=minutes).collect()
    assert 0 < len(saved_models) < 4 and all(row in models for row in saved_models)
    assert (
        sorted(requested_minutes[1] + [row.minute for row in saved_models])
        == sorted(row.minute for row in models)
        == minutes
    )


def test_saved_models_keep_training_noise_and_reject_changed_settings_or_data(
    spark, tmp_path
):
    inputs = simulate_league(200).inputs(spark)
    settings = training.ModelSettings(noise_variance=25.0)
    (model,) = training.train_models(
        inputs, str(tmp_path), settings, [3], test_share=0.5, seed=1
    ).collect()
    assert 70 < model.n_train < 130
    assert training.load_models(spark, str(tmp_path)).noise == 5.0
    with pytest.raises(ValueError, match="other settings"):
        training.train_models(inputs, str(tmp_path), minutes=[3])
    for changed_inputs in (
        inputs.filter("game_id < 100"),
        inputs.withColumn("outcome", -col("outcome")),
    ):
        with pytest.raises(ValueError, match="other matches"):
            training.train_models(
                changed_inputs, str(tmp_path), settings, [3], test_share=0.5, seed=1
            )


def test_unconverged_model_is_not_saved_or_loaded_and_is_refit_on_rerun(
    spark, tmp_path
):
    inputs = simulate_league(200).inputs(spark)
    output = str(tmp_path / "models")
    with pytest.raises(training.ConvergenceError, match=r"minutes \[3\]"):
        training.train_models(inputs, output, training.ModelSettings(max_passes=1), [3])
    assert not len(training.load_models(spark, output).minutes)
    models = training.train_models(inputs, output, minutes=[3])
    assert collect_sorted_rows(models, "minute", "converged") == [(3, True)]
    models.withColumn("converged", lit(False)).write.parquet(str(tmp_path / "marked"))
    with pytest.raises(training.ConvergenceError, match=r"minutes \[3\]"):
        training.load_models(spark, str(tmp_path / "marked"))


def test_evaluation_saves_json_metrics_and_logs_unscored_count(
    spark, odd_folder, tmp_path, caplog
):
    forecasts, matches = read_tables(spark, odd_folder, "forecast_log", "match_details")
    for _ in range(2):
        metrics = evaluate(forecasts, matches, str(tmp_path)).collect()
    assert sorted(read_json_records(tmp_path / "metrics"), key=str) == sorted(
        (row.asDict() for row in metrics), key=str
    )
    assert (
        f"{forecasts.count() - sum(row.n for row in metrics)} forecasts could not be scored"
        in caplog.text
    )


def test_pipeline_resumes_from_first_incomplete_stage(
    spark, medium_folder, tmp_path, monkeypatch
):
    pipeline = end_to_end.ForecastRun(
        spark, medium_folder, str(tmp_path), None, test_share=0.3, minutes=(5, 90)
    )
    with pytest.raises(ValueError, match="before stage extract"):
        pipeline.run("train")
    assert pipeline.run("extract") == ["extract"]

    def fail_after_partial_write(models, inputs, output):
        (tmp_path / "predict" / "predictions").mkdir(parents=True)
        (tmp_path / "predict" / "predictions" / "part-0.csv").write_text("game_id,min")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "predict", fail_after_partial_write)
        pipeline.run()
    assert (pipeline.run(), pipeline.run()) == (["predict", "evaluate"], [])

    split_df = spark.read.parquet(str(tmp_path / "features" / "matches"))
    assert collect_sorted_rows(
        pipeline.forecasts().filter("minute = 90"), "game_id", "role"
    ) == collect_sorted_rows(split_df, "game_id", "role")
    models = spark.read.parquet(str(tmp_path / "train" / "models"))
    assert models.first().n_train == split_df.filter("role = 'train'").count()
    brier = {
        record["minute"]: record["brier"]
        for record in read_json_records(tmp_path / "evaluate" / "metrics")
    }
    assert brier[90] < 0.5 < brier[5]


def test_cli_chains_jobs_through_output_files(spark, medium_folder, tmp_path, caplog):
    caplog.set_level(logging.INFO, "touchline")
    names = ("export", "matrix", "models", "forecasts", "scores")
    export_dir, matrix_dir, models_dir, forecasts_dir, scores_dir = (
        str(tmp_path / name) for name in names
    )
    main(["extract", medium_folder, export_dir])
    main(["preprocess", export_dir, matrix_dir])
    main(
        [
            "train",
            matrix_dir,
            models_dir,
            "--minutes",
            "10",
            "80",
            "--weight-variance",
            "0.5",
        ]
    )
    main(["predict", export_dir, forecasts_dir, "--models", models_dir])
    main(["evaluate", export_dir, scores_dir, "--forecasts", forecasts_dir])
    n_finished = (
        read_predictions(spark, forecasts_dir)
        .filter("true_outcome IS NOT NULL AND minute = 10")
        .count()
    )
    assert sorted(
        (record["minute"], record["n"])
        for record in read_json_records(tmp_path / "scores" / "metrics")
    ) == [
        (10, n_finished),
        (80, n_finished),
    ]
    assert n_finished > 0 and "minute 80 converged" in caplog.text
