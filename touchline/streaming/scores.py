"""Forecast evaluation metrics, updated incrementally as forecasts arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from touchline.functions.outcomes import brier_score
from touchline.operators.layout import BatchIdFilter
from touchline.operators.scoring import join_results
from touchline.operators.splits import get_finished_matches
from touchline.schemas import FORECAST_LOG_SCHEMA
from touchline.sources.batch_tables import BatchTable
from touchline.streaming.counts import build_match_lookup
from touchline.streaming.job import StreamJob
from touchline.workspace import child

_GROUP_KEYS = ("model", "minute")


class ForecastScores(StreamJob):
    """Maintain the Brier score and number of correct predictions per model and minute.

    Each batch adds its sums to the previous batch's running totals. Match results are joined in a regular batch
    join so Spark can split the partition of a skewed match, which it cannot do upstream of a streaming aggregation.
    """

    schema = FORECAST_LOG_SCHEMA

    def __init__(self, folder: str, matches: DataFrame):
        super().__init__(matches.sparkSession, folder)
        self.matches = build_match_lookup(matches)
        output_schema = "model string, minute int, n long, n_correct long, error double"
        self.table = BatchTable(
            self.spark, child(folder, "scores"), output_schema, keys=_GROUP_KEYS
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        scored = join_results(
            batch_df,
            get_finished_matches(
                BatchIdFilter(batch_df.select("game_id"))(self.matches, "id")
            ),
        )
        is_correct = expr("bigint(predicted_outcome = true_outcome)")
        combined = self.table.written_by(batch_id - 1).union(
            scored.select(*_GROUP_KEYS, lit(1), is_correct, brier_score())
        )
        sum_aggs = [F.sum(name).alias(name) for name in ("n", "n_correct", "error")]
        self.table.write(combined.groupBy(*_GROUP_KEYS).agg(*sum_aggs), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            *_GROUP_KEYS, "n", "n_correct", "error / n AS brier"
        )
