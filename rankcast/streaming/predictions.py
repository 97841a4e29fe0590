"""Streaming jobs that score race cards and evaluate the predictions against results.

Cards and results can arrive arbitrarily late, so there is no watermark and the state holds a few values
per entry. ``build_session`` configures RocksDB as the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from rankcast.functions.columns import to_expr_columns
from rankcast.operators.labels import is_non_winner
from rankcast.operators.scoring import predict, with_predictions
from rankcast.streaming.running import start, start_foreach_batch
from rankcast.streaming.stores import KeyedTable
from rankcast.trees.model import RankModel

_PREDICTION_SCHEMA = "entry_id bigint, revision bigint, card_race_id bigint, pred_prob double, pred_label int"
# Entry IDs increase over time, so each batch touches only a few range partitions.
_ENTRY_RANGE_EXPR = f"entry_id DIV {1 << 20}"


class PredictionLog:
    """Append-only log of predictions for every incoming card of a previous non-winner."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._path = f"{folder}/predictions"

    def start(
        self, cards: DataFrame, model: RankModel, interval: str | None = None
    ) -> StreamingQuery:
        scored = predict(cards, model).select(
            "entry_id", "revision", "card_race_id", "pred_prob", "pred_label"
        )
        return start(
            scored.writeStream.format("parquet").option("path", self._path),
            self.folder,
            interval,
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(_PREDICTION_SCHEMA).parquet(self._path)


def _score_cards(cards: DataFrame, model: RankModel) -> DataFrame:
    """Score all cards. Winners' cards have ``counted`` set to false but still supersede earlier revisions."""
    is_counted = coalesce(is_non_winner(cards), lit(False))
    return with_predictions(cards, model).withColumn("counted", is_counted)


def _latest_revision_aggs(*col_names: str) -> list[str]:
    return [f"max_by({name}, revision) AS {name}" for name in col_names]


class CurrentPredictions:
    """Maintains the prediction for each entry's latest revision, ignoring stale and duplicate revisions."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._table = KeyedTable(
            spark,
            folder,
            "predictions",
            _PREDICTION_SCHEMA,
            ["entry_id"],
            _ENTRY_RANGE_EXPR,
        )

    def start(
        self, cards: DataFrame, model: RankModel, interval: str | None = None
    ) -> StreamingQuery:
        latest_aggs = _latest_revision_aggs(
            "card_race_id", "pred_prob", "pred_label", "counted"
        )
        changes = (
            _score_cards(cards, model)
            .groupBy("entry_id")
            .agg(*to_expr_columns(*latest_aggs, "max(revision) AS revision"))
            .selectExpr("*", "NOT counted AS deleted")
        )
        return start_foreach_batch(changes, self._table.upsert, self.folder, interval)

    def read(self) -> DataFrame:
        return self._table.read()


class DailyHitRates:
    """Maintains the number of picks and the hit rate of settled picks per race day.

    Cards and results are merged into one state per entry, so they can arrive in either order. Each batch
    updates the daily counts with the delta between its entries' new and previous states.
    """

    # SQL condition an entry must satisfy to be included in each daily count.
    _COUNTS = {
        "entries": "true",
        "picks": "pred_label = 1",
        "settled_picks": "pred_label = 1 AND next_top3 IN (0, 1)",
        "hits": "pred_label = 1 AND next_top3 = 1",
    }

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        entry_ddl = "entry_id bigint, card_date date, pred_label int, next_top3 int"
        day_ddl = f"card_date date, {', '.join(f'{name} bigint' for name in self._COUNTS)}, hit_rate double"
        self._entries = KeyedTable(
            spark, folder, "entries", entry_ddl, ["entry_id"], _ENTRY_RANGE_EXPR
        )
        self._days = KeyedTable(spark, folder, "days", day_ddl, ["card_date"])

    def start(
        self,
        cards: DataFrame,
        results: DataFrame,
        model: RankModel,
        interval: str | None = None,
    ) -> StreamingQuery:
        latest_aggs = _latest_revision_aggs("card_date", "pred_label", "counted")
        entries = (
            _score_cards(cards, model)
            .select("entry_id", "revision", "card_date", "pred_label", "counted")
            .unionByName(
                results.select("entry_id", "next_top3"), allowMissingColumns=True
            )
            .groupBy("entry_id")
            .agg(*to_expr_columns(*latest_aggs, "max(next_top3) AS next_top3"))
            .selectExpr("* EXCEPT (counted)", "counted IS NOT TRUE AS deleted")
        )
        return start_foreach_batch(entries, self._store, self.folder, interval)

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        def to_signed_counts(entries: DataFrame, sign: int) -> DataFrame:
            count_exprs = [
                f"IF({condition}, {sign}L, 0L) AS {name}"
                for name, condition in self._COUNTS.items()
            ]
            return entries.selectExpr("card_date", *count_exprs)

        previous_entries = self._entries.lookup(changes, batch_id - 1)
        deltas = to_signed_counts(changes.filter("NOT deleted"), 1).union(
            to_signed_counts(previous_entries, -1)
        )
        daily_metrics = (
            self._days.read(batch_id - 1)
            .select(deltas.columns)
            .union(deltas)
            .groupBy("card_date")
            .agg(*to_expr_columns(*(f"sum({name}) AS {name}" for name in self._COUNTS)))
            .selectExpr(
                "*",
                "try_divide(hits, settled_picks) AS hit_rate",
                "entries = 0 AS deleted",
            )
        )
        self._days.upsert(daily_metrics, batch_id)
        self._entries.upsert(changes, batch_id)

    def read(self) -> DataFrame:
        return self._days.read()
