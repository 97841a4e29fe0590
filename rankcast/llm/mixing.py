"""Mixing sources to target weights by pivotal rounding, with built-in functions only.

A source's target gives each of its documents a fractional number of copies. Rounding these independently would miss
the target by many documents. Pivotal rounding (Deville and Tillé 1998) lets two fractions duel instead: mass moves at
random until one of them is whole, which keeps both expectations and their size-weighted sum. The survivor meets the
next, first within small groups and then up a tree of groups, until a single fraction per source is left. That one is
rounded to the nearer side. A source's long documents go first, so that the short ones can make up for this rounding.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    lit,
    regexp_count,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rankcast.functions.columns import column, to_expr_columns
from rankcast.functions.scores import clip
from rankcast.llm.frames import pack_row_struct, uniform, unpack_row_struct
from rankcast.llm.words import WORD_PATTERN
from rankcast.operators.joins import join_summary
from rankcast.sources.storage import reliable_checkpoint

MAX_COPIES = 3
FAN_IN = 128


def word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def measure(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    source: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """``id, source, size`` of every row, computed once: all that planning a mix needs.

    The size is by default the number of words in the whole ``text``, so 0 for a null or empty one. Null and negative
    sizes count as 0. Other columns play no part, whatever their names.
    """
    size = (
        word_count(col("text")) if size is None else greatest(size.cast("long"), lit(0))
    )
    return reliable_checkpoint(
        docs.select(
            column(key).alias("id"), column(source).alias("source"), size.alias("size")
        )
    )


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """``source, group_rows, source_size, target`` for the sources of ``sizes``. A null source is one like any other.

    The sources divide ``share`` of the total size by their weights. No target exceeds ``max_copies`` times its
    source, and the excess goes to the others, again by weight.

    Args:
        weights: ``source, weight``. Repeated sources add up; absent, null and negative weights count as 0.
    """
    given = weights.filter("weight > 0 AND NOT isnan(weight)").selectExpr(
        "source", "CAST(weight AS DOUBLE)"
    )
    totals = to_expr_columns(
        "count(size) AS group_rows", "sum(size) AS source_size", "sum(weight) AS weight"
    )
    sources = (
        sizes.unionByName(given, allowMissingColumns=True)
        .groupBy("source")
        .agg(*totals)
    )
    sources = reliable_checkpoint(
        sources.filter("group_rows > 0").fillna({"weight": 0.0})
    )
    # The size per unit of weight only rises as more sources fill up, so this ends.
    level = 0.0
    ceiling = col("source_size") * max_copies
    while True:
        full = (col("weight") > 0) & (col("weight") * level >= ceiling)
        total, taken, weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(full, ceiling)),
            F.sum(when(~full, col("weight"))),
        ).first()
        raised = (share * total - (taken or 0)) / weight if weight else level
        if raised <= level * (1 + 1e-12):
            return sources.withColumn(
                "target", F.least(col("weight") * level, ceiling)
            ).drop("weight")
        level = raised


def plan_resampling(
    sizes: DataFrame, targets: DataFrame, *, seed: int = 0, fan_in: int = FAN_IN
) -> DataFrame:
    """Add ``source_size``, ``target`` and the number of ``copies`` to every row of ``sizes``.

    Each document gets its source's rate, rounded down or up. A source misses its target by at most half of one
    document, usually a short one. Draws follow from ids and the seed, so reruns agree however the rows are
    partitioned. Rows that share id and source, null or not, are one document. Documents of size 0 get the rate
    rounded down, and a source of size 0 is left out. An empty table stays empty.
    """
    rated = join_summary(sizes, targets, ["source"]).withColumns(
        {
            "rate": expr("coalesce(try_divide(target, source_size), 0)"),
            "unit": xxhash64(lit(seed), "id"),
        }
    )
    units = (
        rated.filter("size > 0 AND rate > floor(rate)")
        .groupBy(
            "source",
            "unit",
            "group_rows",
            "source_size",
            expr("rate - floor(rate) AS chance"),
        )
        .agg(F.sum("size").cast("double").alias("size"))
    )
    units = reliable_checkpoint(units)
    most_rows = targets.agg(F.max("group_rows")).first()[0] or 1
    is_long = col("size") * col("group_rows") > col("source_size")
    long_winners, owed = _pivotal_round(units.filter(is_long), most_rows, fan_in)

    short = units.filter(~is_long).drop("group_rows")
    debts = (
        short.select("source", "size")
        .unionByName(owed, allowMissingColumns=True)
        .groupBy("source")
    )
    debts = debts.agg(
        *to_expr_columns(
            "count(size) AS group_rows",
            "coalesce(try_divide(sum(owed), sum(size)), 0) AS due",
        )
    )
    short = join_summary(short, debts, ["source"]).withColumn(
        "chance", clip(expr("chance + due"), 0.0, 1.0)
    )
    winners = long_winners.union(_pivotal_round(short, most_rows, fan_in)[0]).toDF(
        "won_source", "won_unit"
    )

    planned = rated.join(
        winners, expr("unit = won_unit AND source <=> won_source"), "left"
    )
    copies = "CAST(floor(rate) + IF(won_unit IS NOT NULL AND size > 0, 1, 0) AS INT) AS copies"
    return planned.selectExpr("id", "source", "size", "source_size", "target", copies)


def apply_resampling(
    docs: DataFrame, plan: DataFrame, *, key: str = "doc_id", source: str = "source"
) -> DataFrame:
    """The mix itself: every row of ``docs``, with all its columns, as often as the ``plan_copies`` result says."""
    wanted = (
        plan.filter("copies > 0")
        .groupBy("id", "source")
        .agg(F.max("copies"))
        .toDF("of_id", "of_source", "copies")
    )
    rows = pack_row_struct(docs, id=column(key), source=column(source))
    joined = rows.join(
        wanted.hint("shuffle_hash"), expr("id <=> of_id AND source <=> of_source")
    )
    return unpack_row_struct(
        joined.select("row", explode(sequence(lit(1), "copies"))), []
    )


def _pivotal_round(
    units: DataFrame, most_rows: int, fan_in: int
) -> tuple[DataFrame, DataFrame]:
    """The ``source, unit`` of those whose ``chance`` is rounded up, and the mass that each source is still ``owed``."""
    fractions = units.select(
        "source",
        floor(uniform("unit") * ceil(col("group_rows") / fan_in)).alias("branch"),
        expr("struct(unit, size, chance * size AS mass) AS open"),
    )
    branches, winners = most_rows, None
    while winners is None or branches > 1:
        branches = math.ceil(branches / fan_in)
        groups = fractions.groupBy("source", "branch").agg(
            sort_array(collect_list("open")).alias("entries")
        )
        duels = reliable_checkpoint(
            groups.select(
                "source",
                "branch",
                _pivotal_sample_group(col("entries"), salt=branches).alias("result"),
            )
        )
        won = duels.selectExpr("source", "explode(result.won) AS unit")
        winners = won if winners is None else winners.union(won)
        fractions = duels.selectExpr(
            "source", f"branch DIV {fan_in} AS branch", "result.open"
        )
    last = fractions.selectExpr("source", "open.*", "2 * open.mass >= open.size AS won")
    owed = last.selectExpr("source", "mass - IF(won, size, 0) AS owed")
    return winners.union(last.filter("won").select("source", "unit")), owed


def _pivotal_sample_group(entries: Column, salt: int) -> Column:
    """Let a group's fractions duel in turn: the ``open`` survivor, and the units that ``won`` a whole copy."""

    def duel(state: Column, second: Column) -> Column:
        first = state["open"]
        mass = first["mass"] + second["mass"]
        most = F.least(mass, first["size"])
        least = greatest(mass - second["size"], lit(0.0))

        def outcome(taker: Column, giver: Column) -> Column:
            filled = _sampling_state(
                giver, mass - taker["size"], array_append(state["won"], taker["unit"])
            )
            return when(mass >= taker["size"], filled).otherwise(
                _sampling_state(taker, mass, state["won"])
            )

        first_takes = (
            uniform(lit(salt), second["unit"]) * (most - least) < first["mass"] - least
        )
        return when(first_takes, outcome(first, second)).otherwise(
            outcome(second, first)
        )

    start = _sampling_state(
        entries[0], entries[0]["mass"], array().cast("array<bigint>")
    )
    return aggregate(F.slice(entries, 2, F.size(entries)), start, duel)


def _sampling_state(survivor: Column, mass: Column, won: Column) -> Column:
    entry = struct(
        survivor["unit"].alias("unit"),
        survivor["size"].alias("size"),
        mass.alias("mass"),
    )
    return struct(entry.alias("open"), won.alias("won"))
