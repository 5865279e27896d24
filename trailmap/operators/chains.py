"""Chances along chains of steps: from a transition table to where its chains lead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmap.operators.chunks import stash

#: Chains that are still under way with less than this chance no longer change a result.
NEGLIGIBLE = 1e-15


def _leading_to(steps: DataFrame, goal: str) -> DataFrame:
    """``item``: the goal and all items from which some chain of steps reaches it."""
    found = steps.sparkSession.range(1).select(F.lit(goal).alias("item"))
    n, before = 1, 0
    while n > before:
        sources = steps.join(found.withColumnRenamed("item", "neighbor"), "neighbor").select("item")
        found = stash(found.union(sources).distinct(), "leading")
        n, before = found.count(), n
    return found


def chances_of_reaching(steps: DataFrame, goal: str) -> DataFrame:
    """``item, chance``: the chance that a chain from ``item`` ever comes to ``goal``.

    ``steps`` holds ``item, neighbor, share``, the chance of each next step; an
    item's shares may sum to less than 1, the rest being chains that end there.
    Items that can't reach the goal have no row; the goal itself has 1.

    This is the smallest solution of ``chance(P) = sum of share(P, Q) *
    chance(Q)``. The table is joined with itself, which doubles the length of the
    chains it covers each time, until all of them have come to the goal or to an
    end: long loops take a few joins instead of thousands of steps. The joined
    table has at most one row per pair of items.
    """
    leading = _leading_to(steps, goal)
    arrived = leading.where(F.col("item") == goal).select("item", "item", F.lit(1.0))
    # Chains that enter an item without a way to the goal are lost, so that item's row is too.
    inner = steps.where(F.col("item") != goal).join(leading, "item").join(leading.withColumnRenamed("item", "neighbor"), "neighbor")
    table = stash(inner.select("item", "neighbor", "share").union(arrived), "chains")
    while _under_way(table, goal) > NEGLIGIBLE:
        onward = table.select(F.col("item").alias("neighbor"), F.col("neighbor").alias("_end"), F.col("share").alias("_onward"))
        joined = table.join(onward, "neighbor").groupBy("item", F.col("_end").alias("neighbor"))
        table = stash(joined.agg(F.sum(F.col("share") * F.col("_onward")).alias("share")), "chains")
    return table.where(F.col("neighbor") == goal).select("item", F.least("share", F.lit(1.0)).alias("chance"))


def _under_way(table: DataFrame, goal: str) -> float:
    """The largest chance of an item that its chains have neither come to the goal nor ended."""
    left = table.where(F.col("neighbor") != goal).groupBy("item").agg(F.sum("share").alias("left"))
    return left.agg(F.max("left")).first()[0] or 0.0
