"""Stripes: one sparse neighbor map per anchor item.

A stripe is a row of the co-occurrence matrix held as ``map<string, ...>``.
Maps are built only after counts are aggregated, so a map holds one entry per
distinct neighbor: its size is bounded by the vocabulary, not by the data.
Entries are sorted by neighbor (UTF-8 byte order).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmap.operators.counts import pair_counts


def to_stripes(freqs: DataFrame, value: str = "rel_freq") -> DataFrame:
    """``item, stripe``: gathers pair rows into one map per item."""
    return freqs.groupBy("item").agg(
        _map_of_list(F.struct(F.col("neighbor"), F.col(value))).alias("stripe")
    )


def _map_of_list(entry):
    return F.map_from_entries(F.array_sort(F.collect_list(entry)))


def count_stripes(counts: DataFrame) -> DataFrame:
    """``item, stripe map<string,bigint>`` from ``item, neighbor, cnt``."""
    return counts.groupBy("item").agg(
        _map_of_list(F.struct("neighbor", F.col("cnt").cast("long"))).alias("stripe")
    )


def frequency_stripes(counts: DataFrame) -> DataFrame:
    """``item, stripe map<string,double>``: each count over its item's total.

    The total is a real ``sum`` aggregate next to the entry list, so the
    division inside ``transform`` reads one value per row instead of
    re-adding the map for every entry.
    """
    grouped = counts.groupBy("item").agg(
        F.array_sort(F.collect_list(F.struct("neighbor", "cnt"))).alias("_e"),
        F.sum("cnt").alias("_total"),
    )
    return grouped.select(
        "item",
        F.map_from_entries(
            F.transform(
                "_e",
                lambda e: F.struct(
                    e["neighbor"].alias("neighbor"), (e["cnt"] / F.col("_total")).alias("f")
                ),
            )
        ).alias("stripe"),
    )


def stripes_from_pairs(pairs: DataFrame) -> DataFrame:
    """Frequency stripes straight from co-occurrence rows."""
    return frequency_stripes(pair_counts(pairs))


def stripe_entries(stripes: DataFrame, item: str = "item", entries: str = "entries") -> DataFrame:
    """``item, neighbor, cnt`` from stored stripes.

    ``entries`` may be an ``array<struct<neighbor, cnt>>`` or a
    ``map<string, bigint>``. Null or empty stripes and entries with a null
    neighbor or count add nothing; a neighbor twice in one stripe gives two
    rows.
    """
    dtype = stripes.schema[entries].dataType.typeName()
    if dtype == "map":
        exploded = stripes.select(
            F.col(item).alias("item"), F.explode(entries).alias("neighbor", "cnt")
        )
    else:
        exploded = stripes.select(F.col(item).alias("item"), F.inline(entries))
    return exploded.where(
        F.col("item").isNotNull() & F.col("neighbor").isNotNull() & F.col("cnt").isNotNull()
    ).select("item", "neighbor", F.col("cnt").cast("long").alias("cnt"))


def merge_stripes(stripes: DataFrame, item: str = "item", entries: str = "entries") -> DataFrame:
    """``item, stripe map<string,bigint>``: element-wise sum per item.

    Entries are exploded and summed per (item, neighbor) with partial
    aggregation, then gathered, so no two maps are ever concatenated.
    """
    summed = (
        stripe_entries(stripes, item, entries)
        .groupBy("item", "neighbor")
        .agg(F.sum("cnt").cast("long").alias("cnt"))
    )
    return count_stripes(summed)


def normalize_stripes(
    stripes: DataFrame, item: str = "item", entries: str = "entries"
) -> DataFrame:
    """``item, stripe map<string,double>``: merged counts over their total.

    Items whose counts sum to 0 or less have no row.
    """
    summed = (
        stripe_entries(stripes, item, entries)
        .groupBy("item", "neighbor")
        .agg(F.sum("cnt").cast("long").alias("cnt"))
    )
    grouped = summed.groupBy("item").agg(
        F.array_sort(F.collect_list(F.struct("neighbor", "cnt"))).alias("_e"),
        F.sum("cnt").alias("_total"),
    )
    return grouped.where("_total > 0").select(
        "item",
        F.map_from_entries(
            F.transform(
                "_e",
                lambda e: F.struct(
                    e["neighbor"].alias("neighbor"), (e["cnt"] / F.col("_total")).alias("f")
                ),
            )
        ).alias("stripe"),
    )


def _counted(following: str) -> Column:
    """``map<string,bigint>``: how often each item occurs in a short array."""
    return F.map_from_entries(
        F.transform(
            F.array_sort(F.array_distinct(following)),
            lambda x: F.struct(x, F.size(F.filter(following, lambda y: y == x)).cast("long")),
        )
    )


def _windows(items: str, first: Column, start: str, w: int) -> Column:
    """``array<struct<pos, item, following>>`` of the ``items`` up to place ``first`` (not included)."""
    return F.transform(
        F.slice(items, F.lit(1), first),
        lambda x, i: F.struct(
            (F.col(start) + i).alias("pos"), x.alias("item"), F.slice(items, i + 2, F.lit(w)).alias("following")
        ),
    )


def occurrence_stripes(chunks: DataFrame, window: int = 3) -> DataFrame:
    """``seq, pos, item, stripe``: per position, counts of the next ``window`` items.

    Positions without a later item have no row. Windows are built within their
    chunk's row. Only the last items of a chunk look past it, so only these and
    the first items of the chunks behind are exchanged.
    """
    w = int(window)
    if w < 1:
        raise ValueError("window must be at least 1")
    size = F.size("items")
    last = F.col("cno") == F.col("nchunks") - 1
    whole = F.when(last, size).otherwise(F.greatest(size - w, F.lit(0)))
    inside = chunks.select("seq", F.inline(_windows("items", whole, "start", w)))

    several = chunks.where(F.col("nchunks") > 1)
    heads = several.where("cno > 0").select("seq", "start", F.posexplode(F.slice("items", 1, w)).alias("_i", "item"))
    heads = heads.select("seq", (F.col("start") + F.col("_i")).alias("_at"), "item")
    end = F.col("start") + size
    tails = several.where(~last).select(
        "seq",
        (F.col("start") + F.greatest(size - w, F.lit(0))).alias("_from"),
        F.slice("items", F.greatest(size - w, F.lit(0)) + 1, F.lit(w)).alias("_tail"),
        F.explode(F.sequence(end, F.least(end + w, "n") - 1)).alias("_at"),
    )
    behind = F.array_sort(F.collect_list(F.struct("_at", "item")))
    edges = tails.join(heads, ["seq", "_at"]).groupBy("seq", "_from").agg(
        F.any_value("_tail").alias("_tail"), F.transform(behind, lambda x: x["item"]).alias("_behind")
    )
    edges = edges.select("seq", "_from", F.size("_tail").alias("_n"), F.concat("_tail", "_behind").alias("_both"))
    across = edges.select("seq", F.inline(_windows("_both", F.col("_n"), "_from", w)))
    found = inside.unionByName(across).where(F.size("following") > 0)
    return found.select("seq", "pos", "item", _counted("following").alias("stripe"))
