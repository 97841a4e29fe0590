"""Incremental soft label updates for races whose rows may arrive weeks apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rankcast.functions.columns import number
from rankcast.functions.scores import SoftLabelParams
from rankcast.operators.joins import join_summary
from rankcast.operators.labels import (
    group_baselines,
    join_baselines,
    non_winners,
    soft_target,
)
from rankcast.streaming.running import start_foreach_batch
from rankcast.streaming.stores import KeyedTable

# Race IDs are a date followed by five digits, so each range partition covers one month.
IDS_PER_RANGE = 10**7


class LiveLabels:
    """Maintains a table of soft labels for all non-winners seen so far.

    State is limited to each race's row count and baseline, so even a huge race is never collected in one place.
    Each batch labels its own rows and relabels existing rows only in races whose baseline it lowered.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        shape: SoftLabelParams = SoftLabelParams(),
        ids_per_range: int = IDS_PER_RANGE,
    ):
        self.folder = folder
        self.shape = shape
        range_expr = f"race_id DIV {ids_per_range}"
        race_ddl = "race_id bigint, group_rows bigint, baseline double, lowered boolean"
        label_ddl = "row_id bigint, race_id bigint, finish_pos int, margin double, gap double, y_soft double"
        self._races = KeyedTable(
            spark, folder, "races", race_ddl, ["race_id"], range_expr
        )
        self._labels = KeyedTable(
            spark, folder, "labels", label_ddl, ["row_id"], range_expr
        )

    def start(self, runs: DataFrame, interval: str | None = None) -> StreamingQuery:
        results = non_winners(runs).select(
            "row_id", "race_id", "finish_pos", number("margin").alias("margin")
        )
        return start_foreach_batch(results, self._store, self.folder, interval)

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        has_race_id = col("race_id").isNotNull()
        batch_races = group_baselines(batch.filter(has_race_id))
        existing_races = self._races.lookup(batch_races, batch_id - 1)
        merged = batch_races.alias("new").join(
            existing_races.alias("old"), "race_id", "left"
        )
        self._races.upsert(
            merged.selectExpr(
                "race_id",
                "new.group_rows + nvl(old.group_rows, 0) AS group_rows",
                "least(new.baseline, old.baseline) AS baseline",
                "new.baseline < old.baseline AS lowered",
            ),
            batch_id,
        )

        races = self._races.lookup(batch_races, batch_id)
        lowered_races = races.filter("lowered")
        stale_labels = self._labels.lookup(
            lowered_races,
            batch_id - 1,
            lambda df: join_summary(df, lowered_races, ["race_id"]).filter("lowered"),
        )
        gaps = join_baselines(
            batch.filter(has_race_id).union(stale_labels.select(batch.columns)), races
        )
        rows = gaps.unionByName(batch.filter(~has_race_id), allowMissingColumns=True)
        self._labels.upsert(
            rows.withColumn("y_soft", soft_target(self.shape)), batch_id
        )

    def read(self) -> DataFrame:
        return self._labels.read()
