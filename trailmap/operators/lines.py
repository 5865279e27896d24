"""Neighbor rules on sequences that each lie whole in one row.

A line of text arrives in one row, so its co-occurrences come from array
expressions on that row: one scan, one tokenizer call a line, no join and no
shuffle before the counts are partly summed. Sequences stored one item a row
go through :mod:`trailmap.operators.chunks` instead.

No array column is exploded as it is: Spark would add a filter on its size,
push it below the tokenizer and run the tokenizer twice. The expressions here
explode slices and distinct values, for which it adds none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmap.operators.neighbors import (
    check_rule,
    first_recurrence,
    items_after_first,
    recurrences,
    sorted_occurrences,
)


def _window_rows(df: DataFrame, window: int) -> DataFrame:
    anchors = df.select(
        "items",
        F.posexplode(F.slice("items", F.lit(1), F.greatest(F.size("items") - 1, F.lit(0)))).alias("_i", "item"),
    )
    return anchors.select("item", F.explode(F.slice("items", F.col("_i") + 2, F.lit(window))).alias("neighbor"))


def _halted_rows(df: DataFrame) -> DataFrame:
    """Anchors up to the first one that recurs; only that one's range is cut short."""
    halted = df.select("items", sorted_occurrences("items").alias("_srt")).select(
        "items", first_recurrence("_srt").alias("_r")
    )
    n = F.size("items")
    anchors = halted.select(
        "items", "_r", F.posexplode(F.slice("items", F.lit(1), F.coalesce(F.col("_r.i") + 1, n))).alias("_i", "item")
    )
    end = F.when(F.col("_i") == F.col("_r.i"), F.col("_r.j")).otherwise(n)
    return anchors.select(
        "item", F.explode(F.slice("items", F.col("_i") + 2, end - F.col("_i") - 1)).alias("neighbor")
    )


def line_pair_counts(
    lines: DataFrame, items: str = "tokens", rule: str = "until_repeat", window: int = 3
) -> DataFrame:
    """``item, neighbor, cnt`` over the sequences in the array column ``items``.

    Null and empty arrays add nothing; equal rows each count.
    """
    check_rule(rule, window)
    df = lines.select(F.col(items).alias("items"))
    if rule == "window":
        pairs = _window_rows(df, int(window))
    elif rule == "halt_on_repeat":
        pairs = _halted_rows(df)
    else:
        pairs = df.select("items", F.explode(F.array_distinct("items")).alias("item")).select(
            "item", F.explode(items_after_first("items", F.col("item"))).alias("neighbor")
        )
    return pairs.groupBy("item", "neighbor").agg(F.count(F.lit(1)).alias("cnt"))


def line_fanout(srt: Column, window: int = 3) -> Column:
    """``struct<tokens, until_repeat, window, halt_on_repeat>`` of one sequence.

    ``srt`` holds its :func:`sorted_occurrences`. The co-occurrences are counted
    from the places where items recur, without being produced.
    """

    def counts(x: Column) -> Column:
        n, again = x["n"], x["again"]
        every = F.shiftright(n * (n - 1), 1)
        later = F.aggregate(again, F.lit(0).cast("long"), lambda total, r: total + r["j"])
        # Distinct items times n, less their first positions, less all occurrences.
        until_repeat = (n - F.size(again)) * n - (every - later) - n
        w = F.lit(int(window)).cast("long")
        near = F.when(n <= w, every).otherwise(w * (n - w) + F.shiftright(w * (w - 1), 1))
        h, s = F.array_min(again)["i"].cast("long"), F.array_min(again)["j"].cast("long")
        halted = F.when(F.size(again) == 0, every).otherwise(
            h * (n - 1) - F.shiftright(h * (h - 1), 1) + s - h - 1
        )
        return F.struct(
            n.alias("tokens"),
            until_repeat.alias("until_repeat"),
            near.alias("window"),
            halted.alias("halt_on_repeat"),
        )

    # A one-element array binds the recurrences to a name, so they are found once.
    found = F.array(F.struct(F.size(srt).cast("long").alias("n"), recurrences(srt).alias("again")))
    return F.transform(found, counts)[0]
