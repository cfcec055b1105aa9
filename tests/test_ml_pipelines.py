"""Tests for imputation, scaling and the ordered probit as ``pyspark.ml`` pipeline stages."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, lit, when

from tests import brute_force
from tests.builders import INF, NAN
from tests.comparing import assert_same_table, collect_sorted_rows
from touchline.cli import main
from touchline.models.estimator import OrderedProbit
from touchline.models.full import ConvergenceError
from touchline.operators.cleaning import MissingValueImputer
from touchline.operators.scaling import ScalingError, Standardizer, scale_columns
from touchline.plans.sheets import count_columns, forecast_sheets, train_and_forecast
from touchline.queries.training import sheets_to_forecasts
from touchline.schemas import MissingColumnsError
from touchline.session import create_local_dataframe
from touchline.sources.tables import read_table, table_path
from touchline.vocabulary import PROBABILITY_COLUMNS, STRENGTH_COLUMNS

COUNTS = count_columns(45)


@pytest.fixture
def sheets(spark, small_folder):
    return read_table(spark, small_folder, "feature_sheets")


def assert_forecasts_match_numpy(forecasts, sheets):
    """Assert that the forecasts match a NumPy reference that preprocesses and fits the same feature sheets."""
    sheets_pdf, forecasts = (
        df.toArrow().to_pandas().sort_values("match_id") for df in (sheets, forecasts)
    )
    train_mask = sheets_pdf.outcome.isin([-1, 0, 1]).to_numpy()
    values = sheets_pdf[[*COUNTS, *STRENGTH_COLUMNS]].to_numpy(float)
    values[~np.isfinite(values)] = NAN
    x = np.nan_to_num(values)
    for strength_index in (-2, -1):
        has_variance = (
            len(
                set(
                    values[train_mask, strength_index][
                        ~np.isnan(values[train_mask, strength_index])
                    ]
                )
            )
            > 1
        )
        x[:, strength_index] = (
            brute_force.standardise(values[:, strength_index], train_mask)
            if has_variance
            else 0
        )
    prior = np.diag([20.0**2] * 8 + [200.0**2] * 2)
    mode, _ = brute_force.Posterior(
        x[train_mask], sheets_pdf.outcome.to_numpy()[train_mask], prior
    ).mode()
    np.testing.assert_array_equal(
        forecasts[["match_id", "true_outcome"]], sheets_pdf[["match_id", "outcome"]]
    )
    np.testing.assert_allclose(forecasts.latent, x @ mode[:-2], atol=1e-5)
    np.testing.assert_allclose(
        forecasts[list(PROBABILITY_COLUMNS)],
        brute_force.predict_probabilities(x, mode),
        atol=1e-6,
    )
    np.testing.assert_array_equal(
        forecasts.predicted_outcome, np.digitize(forecasts.latent, mode[-2:]) - 1
    )


def test_scaler_pipeline_gives_same_values_after_save_and_load(sheets, tmp_path):
    input_cols = [*STRENGTH_COLUMNS, "home_possession"]
    assembler = VectorAssembler(
        inputCols=input_cols, outputCol="features", handleInvalid="skip"
    )
    Pipeline(stages=[Standardizer(inputCols=[*input_cols, "absent"]), assembler]).save(
        str(tmp_path / "unfitted")
    )
    Pipeline.load(str(tmp_path / "unfitted")).fit(sheets).save(str(tmp_path / "fitted"))
    loaded_model = PipelineModel.load(str(tmp_path / "fitted"))
    expected, scaler = scale_columns(sheets, input_cols)
    assert loaded_model.stages[0].columns == scaler.columns
    assert_same_table(
        *(
            df.select("match_id", *input_cols).toArrow()
            for df in (loaded_model.transform(sheets), expected)
        )
    )
    vectors = np.array(
        [row.features for row in loaded_model.transform(sheets).collect()]
    )
    np.testing.assert_allclose(
        [vectors.mean(axis=0), vectors.std(axis=0)], [[0] * 3, [1] * 3], atol=1e-9
    )


def test_scaler_rejects_infinite_values(spark):
    with pytest.raises(ScalingError, match="deviation: b"):
        Standardizer(inputCols=["a", "b"]).fit(
            create_local_dataframe(
                spark, [(1.0, 1.0), (2.0, INF)], "a double, b double"
            )
        )


@pytest.mark.parametrize(
    ("strategy", "fill"), [("mean", 4.0), ("median", 2.5), ("zero", 0.0)]
)
def test_missing_values_are_imputed_from_training_data(spark, strategy, fill):
    schema = "`a.b` double, text string"
    imputer = MissingValueImputer(inputCols=["a.b", "text"])
    train_df = create_local_dataframe(
        spark,
        [(value, "n/a") for value in (1.0, 2.0, 3.0, 10.0, None, NAN, INF)],
        schema,
    )
    model = imputer.fit(train_df, {imputer.strategy: strategy})
    test_df = create_local_dataframe(
        spark, [(-INF, " 7 "), (NAN, None), (99.0, "x")], schema
    )
    assert collect_sorted_rows(model.transform(test_df)) == [
        (fill, 0.0),
        (fill, 7.0),
        (99.0, 0.0),
    ]


def test_forecast_query_matches_numpy_reference(spark, medium_folder):
    sheets = read_table(spark, medium_folder, "feature_sheets")
    assert_forecasts_match_numpy(sheets_to_forecasts(spark, medium_folder), sheets)


@pytest.mark.parametrize(
    "trained_strength", [None, 0.1], ids=["all missing", "constant"]
)
def test_training_excludes_invalid_values_and_unlabelled_rows(
    sheets, tmp_path, trained_strength
):
    is_unlabelled = col("match_id") % 4 == 0
    is_corrupted = col("match_id") % 7 == 0
    dirty_df = sheets.withColumns(
        {
            "outcome": when(is_unlabelled, 2).otherwise(col("outcome")),
            "home_team_strength": when(is_unlabelled, 1e3)
            .when(is_corrupted, INF)
            .otherwise(col(STRENGTH_COLUMNS[0])),
            "away_team_strength": when(is_unlabelled, 55.0).otherwise(trained_strength),
            COUNTS[0]: when(col("match_id") % 5 == 0, -INF).otherwise(
                col(COUNTS[0]) + 0.5
            ),
            "home_goal_cum_90": lit("unreadable"),
        }
    )
    assert_forecasts_match_numpy(train_and_forecast(dirty_df, str(tmp_path)), dirty_df)


def test_saved_pipeline_forecasts_unlabelled_stream(
    spark, small_folder, sheets, tmp_path
):
    main(
        [
            "sheets",
            table_path(small_folder, "feature_sheets"),
            str(tmp_path),
            "--minute",
            "90",
        ]
    )
    unlabelled_df = sheets.where("match_id % 3 = 0").drop("outcome", *COUNTS)
    unlabelled_df.write.parquet(str(tmp_path / "inbox"))
    input_stream = spark.readStream.schema(unlabelled_df.schema).parquet(
        str(tmp_path / "inbox")
    )
    writer = forecast_sheets(
        str(tmp_path / "pipeline"), input_stream
    ).writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "live"), checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    stream_forecasts, batch_forecasts = (
        spark.read.parquet(str(tmp_path / name)).drop("true_outcome")
        for name in ("live", "forecasts")
    )
    assert_same_table(
        stream_forecasts.toArrow(), batch_forecasts.where("match_id % 3 = 0").toArrow()
    )


@pytest.mark.parametrize("kept", ["outcome <> 0", "false"])
def test_forecasts_are_empty_without_all_three_outcomes(sheets, tmp_path, kept):
    forecasts = train_and_forecast(sheets.where(kept), str(tmp_path))
    assert forecasts.isEmpty() and forecasts.columns[:4] == [
        "match_id",
        "true_outcome",
        "predicted_outcome",
        "latent",
    ]


def test_training_raises_on_missing_columns_missing_values_or_non_convergence(
    sheets, tmp_path
):
    with pytest.raises(MissingColumnsError, match="home_goal_cum_45, outcome"):
        train_and_forecast(sheets.drop("outcome", COUNTS[0]), str(tmp_path))
    probit = OrderedProbit(inputCols=COUNTS[:1], labelCol="outcome", maxIter=1)
    with pytest.raises(ConvergenceError):
        probit.fit(sheets.fillna(0))
    with pytest.raises(PySparkException, match="home_goal_cum_45 has gaps"):
        probit.fit(sheets.withColumn(COUNTS[0], lit(NAN)))
