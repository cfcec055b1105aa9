"""Resumable end-to-end pipeline, from a country's XML logs to evaluated forecasts."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.models.full import ModelSettings
from touchline.models.inputs import finished_match_inputs
from touchline.operators.event_rules import report_missing_minutes
from touchline.operators.scoring import summary_metrics
from touchline.operators.splits import DEFAULT_SEED, TEST_FRACTION, holdout_role
from touchline.plans.extraction import extract_incidents
from touchline.plans.prediction import (
    METRICS_FOLDER,
    predict,
    read_predictions,
    save_metrics,
)
from touchline.plans.preprocessing import select_archive_inputs
from touchline.plans.training import load_models, train_models
from touchline.sources.archive import Archive
from touchline.vocabulary import ALL_MINUTES, DEFAULT_COUNTRY_ID, PROBABILITY_COLUMNS
from touchline.workspace import (
    child,
    bind_run_settings,
    is_done,
    mark_done,
    save_parquet,
)

log = logging.getLogger(__name__)

STAGES = ("extract", "features", "train", "predict", "evaluate")


@dataclass(frozen=True)
class ForecastRun:
    """A pipeline run with one directory per stage under ``output``.

    Each stage reads the output of earlier stages and is marked done only after its final write. A rerun
    therefore skips completed stages and overwrites any partial output.
    """

    spark: SparkSession
    source: str
    output: str
    country_id: int | None = DEFAULT_COUNTRY_ID
    test_share: float = TEST_FRACTION
    seed: int = DEFAULT_SEED
    minutes: tuple[int, ...] = ALL_MINUTES
    model: ModelSettings = ModelSettings()

    def run(self, stage: str | None = None) -> list[str]:
        """Run all pending stages, or only ``stage`` if given, and return the names of those that ran."""
        if stage is not None and stage not in STAGES:
            raise ValueError(f"unknown stage {stage}; choose from {STAGES}")
        run_settings = {
            name: getattr(self, name)
            for name in ("source", "country_id", "test_share", "seed", "minutes")
        }
        bind_run_settings(
            self.spark, self.output, {**run_settings, **asdict(self.model)}
        )
        pending = [name for name in STAGES if not is_done(self.spark, self._path(name))]
        if stage is not None:
            if stage in pending[1:]:
                raise ValueError(
                    f"stage {stage} cannot run before stage {pending[0]} has finished"
                )
            pending = [name for name in pending if name == stage]
        stage_runners = (
            self._extract,
            self._features,
            self._train,
            self._predict,
            self._evaluate,
        )
        for name in pending:
            log.info("running stage %s", name)
            stage_runners[STAGES.index(name)]()
            mark_done(self.spark, self._path(name))
        return pending

    def forecasts(self) -> DataFrame:
        """Read the saved forecasts for all finished matches, adding each match's train/test ``role``."""
        role = holdout_role(self.test_share, self.seed).alias("role")
        predictions = read_predictions(self.spark, self._path("predict"))
        return predictions.select(
            "game_id",
            "minute",
            role,
            "true_outcome",
            "predicted_outcome",
            *PROBABILITY_COLUMNS,
        )

    def _path(self, *parts: str) -> str:
        return child(self.output, *parts)

    def _archive(self) -> Archive:
        return Archive(self.spark, self.source, self.country_id)

    def _inputs(self) -> DataFrame:
        return self.spark.read.parquet(self._path("features", "matches"))

    def _extract(self) -> None:
        extraction = extract_incidents(self._archive(), self._path("extract"))
        save_parquet(extraction.incidents, self._path("extract", "incidents"))

    def _features(self) -> None:
        incidents = self.spark.read.parquet(self._path("extract", "incidents"))
        report_missing_minutes(incidents)
        inputs = finished_match_inputs(
            incidents, *select_archive_inputs(self._archive())
        )
        split = inputs.withColumn("role", holdout_role(self.test_share, self.seed))
        save_parquet(split, self._path("features", "matches"))

    def _train(self) -> None:
        train_df = self._inputs().filter(col("role") == "train")
        train_models(train_df, self._path("train", "models"), self.model, self.minutes)

    def _predict(self) -> None:
        predict(
            load_models(self.spark, self._path("train", "models")),
            self._inputs(),
            self._path("predict"),
        )

    def _evaluate(self) -> None:
        test_df = self.forecasts().filter(col("role") == "test")
        save_metrics(
            summary_metrics(test_df, "minute"), self._path("evaluate", METRICS_FOLDER)
        )
