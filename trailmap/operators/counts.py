"""Pair counts, marginals and relative frequencies.

``pair_counts`` is the sparse co-occurrence matrix ``N(A,B)``, ``marginals``
its row sums ``N(A,*)`` and ``normalize`` divides each count by its row sum:
``f(B|A) = N(A,B) / N(A,*)``. Counts are exact 64-bit integers and each
frequency is one division of two of them, so results do not depend on
partitioning or on the order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmap.operators.chunks import positions

FREQUENCY_COLUMNS = ["item", "neighbor", "cnt", "total", "rel_freq"]


def pair_counts(pairs: DataFrame) -> DataFrame:
    """``item, neighbor, cnt``: co-occurrences per directed pair.

    Aggregated partially before the shuffle, so each task ships one row per
    distinct pair it saw rather than one per co-occurrence, and the shuffle is
    hashed on the whole pair, which spreads a hot anchor over all reducers.
    """
    return pairs.groupBy("item", "neighbor").agg(F.count(F.lit(1)).alias("cnt"))


def totals(counts: DataFrame) -> DataFrame:
    """``item, total``: the sum of an item's pair counts."""
    return counts.groupBy("item").agg(F.sum("cnt").cast("long").alias("total"))


def normalize(counts: DataFrame) -> DataFrame:
    """``item, neighbor, cnt, total, rel_freq`` from ``item, neighbor, cnt``.

    The totals are joined back rather than computed with a window over
    ``item``: adaptive execution broadcasts them when they are measured to be
    small (no exchange of the counts at all), and otherwise plans a sort-merge
    join whose hot-item partitions it splits.
    """
    return counts.join(totals(counts), "item").select(
        "item",
        "neighbor",
        F.col("cnt").cast("long").alias("cnt"),
        "total",
        (F.col("cnt") / F.col("total")).alias("rel_freq"),
    )


def frequencies(pairs: DataFrame) -> DataFrame:
    """Relative frequencies straight from co-occurrence rows."""
    return normalize(pair_counts(pairs))


def marginals(chunks: DataFrame) -> DataFrame:
    """``item, total``: until-repeat co-occurrences each item anchors.

    Computed from positions, without producing pairs: an item occurring
    ``c`` times in a sequence of length ``n``, first at position ``f``,
    anchors ``n - f - c`` until-repeat pairs there (the gaps between its
    occurrences plus the tail after the last one). Items with a total of 0
    (those that only come last) have no row.
    """
    per_seq = (
        positions(chunks)
        .groupBy("seq", "item")
        .agg(
            F.count(F.lit(1)).alias("c"),
            F.min("pos").alias("f"),
            F.max("n").alias("n"),
        )
    )
    return (
        per_seq.groupBy("item")
        .agg(F.sum(F.col("n") - F.col("f") - F.col("c")).cast("long").alias("total"))
        .where("total > 0")
    )
