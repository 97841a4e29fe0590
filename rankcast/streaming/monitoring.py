"""Production model monitoring based on the score log stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rankcast.functions.columns import to_expr_columns, utc_date
from rankcast.operators.confusion import ACCURACY, confusion_count_exprs
from rankcast.spec import DEFAULT_THRESHOLD
from rankcast.streaming.running import start_foreach_batch
from rankcast.streaming.stores import KeyedTable


class DailyConfusion:
    """Maintains confusion matrix counts and accuracy per model and UTC day.

    Scores are aggregated by event date with no watermark, so late data is always counted. State is limited
    to five counts per model and day.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        ddl = (
            "model_tag string, score_day date, tn bigint, fp bigint, fn bigint, tp bigint, "
            "unlabelled bigint, accuracy double"
        )
        self._table = KeyedTable(spark, folder, "days", ddl, ["model_tag", "score_day"])

    def start(
        self,
        scores: DataFrame,
        threshold: float = DEFAULT_THRESHOLD,
        interval: str | None = None,
    ) -> StreamingQuery:
        unlabelled_expr = "count_if((true_label IN (0, 1)) IS NOT TRUE) AS unlabelled"
        daily_metrics = (
            scores.groupBy("model_tag", utc_date("scored_at").alias("score_day"))
            .agg(*to_expr_columns(*confusion_count_exprs(threshold), unlabelled_expr))
            .selectExpr("*", ACCURACY)
        )
        return start_foreach_batch(
            daily_metrics, self._table.upsert, self.folder, interval
        )

    def read(self) -> DataFrame:
        return self._table.read()
