"""Building blocks shared by the query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmap.operators.chunks import positions
from trailmap.operators.counts import normalize
from trailmap.operators.neighbors import neighbor_counts, neighbors
from trailmap.operators.stripes import frequency_stripes


def pair_frequencies_of(chunks: DataFrame, rule: str = "until_repeat", window: int = 3) -> DataFrame:
    """``item, neighbor, cnt, total, rel_freq`` under ``rule``."""
    return normalize(neighbor_counts(chunks, rule, window))


def stripes_of(chunks: DataFrame, rule: str = "until_repeat", window: int = 3) -> DataFrame:
    """``item, stripe map<string,double>`` under ``rule``."""
    return frequency_stripes(neighbor_counts(chunks, rule, window))


def listing(chunks: DataFrame, rule: str, window: int, seq_name: str) -> DataFrame:
    """Co-occurrence rows named for their source: ``<seq_name>, pos, item, neighbor``."""
    return neighbors(chunks, rule, window).select(
        F.col("seq").alias(seq_name), F.col("pos").cast("int").alias("pos"), "item", "neighbor"
    )


def top_k(freqs: DataFrame, k: int, value: str = "rel_freq") -> DataFrame:
    """``item, rank, neighbor, rel_freq``: each item's ``k`` best neighbors.

    Ranked by ``value`` descending, ties by neighbor in byte order. The rank
    filter lets Spark keep only the top ``k`` per item in each task before
    the shuffle.
    """
    if int(k) < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy("item").orderBy(F.desc(value), F.asc("neighbor"))
    ranked = freqs.select("item", "neighbor", "rel_freq", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= int(k)).select(
        "item", F.col("rank").cast("int").alias("rank"), "neighbor", "rel_freq"
    )


def window_pair_count(n, w: int):
    """Number of pairs ``i < j <= i + w`` in a sequence of length ``n``."""
    full = F.lit(w) * (n - F.lit(w)) + F.lit(w * (w - 1) // 2)
    short = F.shiftright(n * (n - 1), 1)
    return F.when(n <= w, short).otherwise(full).cast("long")


def item_stats(chunks: DataFrame) -> DataFrame:
    """``seq, item, c, f, n``: occurrences, first position and sequence length."""
    return (
        positions(chunks)
        .groupBy("seq", "item")
        .agg(
            F.count(F.lit(1)).alias("c"),
            F.min("pos").alias("f"),
            F.max("n").alias("n"),
        )
    )


def fanout_per_sequence(chunks: DataFrame, window: int = 3) -> DataFrame:
    """Per sequence: ``seq, n, until_repeat, window3, halt_on_repeat, has_repeat``.

    Counts co-occurrences without producing them. An item with ``c``
    occurrences, the first at ``f``, anchors ``n - f - c`` until-repeat
    pairs. With ``h`` the first position whose item recurs and ``s`` that
    item's second position, the halt-on-repeat count is the pairs of the
    anchors before ``h`` (all of the rest of the sequence) plus ``s - h - 1``.
    """
    stats = item_stats(chunks)
    per = stats.groupBy("seq").agg(
        F.max("n").alias("n"),
        F.sum(F.col("n") - F.col("f") - F.col("c")).cast("long").alias("until_repeat"),
        F.min(F.when(F.col("c") >= 2, F.struct("f", "item"))).alias("_h"),
    )
    per = per.select(
        "seq", "n", "until_repeat", F.col("_h.f").alias("h"), F.col("_h.item").alias("_hitem")
    )
    repeated = per.where(F.col("h").isNotNull()).select(
        "seq", F.col("_hitem").alias("item"), "h"
    )
    second = (
        positions(chunks)
        .select("seq", "item", "pos")
        .join(repeated, ["seq", "item"])
        .where(F.col("pos") > F.col("h"))
        .groupBy("seq")
        .agg(F.min("pos").alias("s"))
    )
    per = per.join(second, "seq", "left")
    n, h, s = F.col("n"), F.col("h"), F.col("s")
    before = h * (n - 1) - F.shiftright(h * (h - 1), 1)
    halt = F.when(h.isNull(), F.shiftright(n * (n - 1), 1)).otherwise(before + s - h - 1)
    return per.select(
        "seq",
        "n",
        "until_repeat",
        window_pair_count(n, window).alias("window3"),
        halt.cast("long").alias("halt_on_repeat"),
        h.isNotNull().alias("has_repeat"),
    )
