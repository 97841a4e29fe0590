"""Small synthetic inputs for tests."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rankcast.sources.exports import FIELDS
from rankcast.spec import ColumnSpec, Features
from rankcast.trees.ensemble import Ensemble, Node, Split
from rankcast.trees.model import RankModel

# The header and one valid data line of a CSV export.
HEADER = ",".join(field.header for field in FIELDS)
VALID_CSV_LINE = "2020010100001,20200229,3,0.4,480,+2,55.0,0.1146,7,4,2,牡,1"

SPEC = ColumnSpec(features=Features.of(("speed", "age", "noise"), ("stable",)))

TWO_TREE_MODEL = RankModel(
    Ensemble(
        (
            (
                Node(100, 0.0, Split("career_starts", 35.5, None, True), 1, 2, 6.0),
                Node(40, 0.0, Split("sex", 0.0, ("牡",), True), 3, 4, 1.2),
                Node(60, 0.2),
                Node(30, 0.8),
                Node(10, 0.4),
            ),
            (
                Node(100, 0.0, Split("weight_change", 0.5), 1, 2, 4.0),
                Node(50, 0.1),
                Node(50, -0.3),
            ),
        )
    ),
    Features.of(("body_weight", "weight_change", "career_starts"), ("sex",)),
    prob_threshold=0.6,
)


def generate_races(num_races: int = 400, seed: int = 0) -> pd.DataFrame:
    """Generate eight-runner races whose results depend on the ``SPEC`` features, with some missing values."""
    rng = np.random.default_rng(seed)
    num_rows = 8 * num_races
    speed = rng.normal(size=num_rows).round(1)
    age = rng.integers(2, 9, num_rows)
    stable = rng.integers(0, 6, num_rows)
    latent_score = (
        speed - 0.3 * abs(age - 4) + np.array([0.8, -0.6, 0.1, 0.9, -0.7, 0.0])[stable]
    )
    runs = pd.DataFrame(
        {
            "row_id": np.arange(num_rows),
            "race_id": np.arange(num_rows) // 8,
            "margin": (rng.normal(size=num_rows) - latent_score) / 5,
            "speed": np.where(rng.random(num_rows) < 0.1, np.nan, speed),
            "age": age.astype(float),
            "noise": rng.random(num_rows).round(2),
            "stable": np.array(["a", "b", "c", "d", "", None])[stable],
            "next_top3": np.where(
                rng.random(num_rows) < 0.03,
                np.nan,
                latent_score + rng.normal(size=num_rows) > 0.5,
            ),
        }
    )
    runs["finish_pos"] = runs.groupby("race_id").margin.rank().astype(int)
    runs.loc[::50, "margin"] = np.nan
    return runs


def to_spark_df(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))
