"""Operators for race cards: entries for upcoming races, which may include revisions and duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from rankcast.functions.columns import to_expr_columns
from rankcast.operators.features import unpivot_categories
from rankcast.operators.joins import join_summary
from rankcast.operators.labels import non_winners
from rankcast.operators.ordering import top_n_per_group
from rankcast.operators.scoring import with_predictions
from rankcast.trees.model import RankModel


def get_current_candidates(cards: DataFrame) -> DataFrame:
    """Return each entry's latest revision if it shows a previous non-winner, with no fallback to older revisions."""
    return non_winners(
        top_n_per_group(cards, ["entry_id"], [desc("revision")], 1).drop("place")
    )


def select_top_entries(cards: DataFrame, model: RankModel, top_n: int = 3) -> DataFrame:
    """Return the top-scoring candidates per upcoming race, with their ``place`` and the race's ``candidates`` count."""
    candidates = get_current_candidates(cards)
    order = [desc("pred_prob"), "entry_id"]
    top_entries = top_n_per_group(
        with_predictions(candidates, model), ["card_race_id"], order, top_n
    )
    return top_entries.join(
        candidates.groupBy("card_race_id").agg(expr("count(*) AS candidates")),
        "card_race_id",
    )


def find_unseen_categories(
    cards: DataFrame, vocabulary: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Return the cards' out-of-vocabulary categories, with their entry count and earliest race date."""
    keys = ["feature", "category"]
    unpivoted = unpivot_categories(cards, feature_names, keep=["entry_id", "card_date"])
    # Look up each distinct category once, so only rows with an unseen category are shuffled.
    category_summary = (
        unpivoted.groupBy(*keys)
        .agg(expr("count(*) AS group_rows"))
        .join(vocabulary.selectExpr(*keys, "true AS seen"), keys, "left")
    )
    return (
        join_summary(unpivoted, category_summary, keys)
        .filter("seen IS NULL")
        .groupBy(*keys)
        .agg(
            *to_expr_columns(
                "count(DISTINCT entry_id) AS entries",
                "min(card_date) AS first_card_date",
            )
        )
    )
