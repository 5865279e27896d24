"""Neighbor rules: from chunked sequences to one row per co-occurrence.

For an anchor at position ``i`` of a sequence ``t``:

``until_repeat``
    every ``t[j]``, ``i < j``, with ``t[i]`` absent from ``t[i+1..j]``: all
    later items up to the anchor's next occurrence. No self-pairs.
``window``
    every ``t[j]`` with ``i < j <= i + w``, self-pairs included.
``halt_on_repeat``
    the ``until_repeat`` pairs of anchors ``i <= h`` only, where ``h`` is the
    lowest position whose item occurs again later (any ``i`` when nothing
    recurs).

The output has one row per co-occurrence, ``seq, pos, item, neighbor``, with
``pos`` the anchor's 0-based position; a neighbor met twice in one anchor's
range gives two rows.

Pairs inside a chunk come from array expressions on that chunk's row. Pairs
that cross a chunk boundary are joined in by chunk key:

* ``window``: the last ``w`` anchors of a chunk look up the first ``w``
  positions of the following chunks (an equi-join on ``(seq, pos)``).
* ``until_repeat``: only the last occurrence of an item in a chunk can reach
  past it. Per (sequence, item) the chunks holding the item are ordered; the
  anchor then meets every chunk up to the next one holding the item, and in
  that one the items before it. The per-item chunk lists are B times smaller
  than the sequence, and the join reads each target chunk by its key.
* ``halt_on_repeat``: ``h`` comes from an in-row computation for one-chunk
  sequences and from an aggregate over (sequence, item) for longer ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmap.operators.chunks import positions

RULES = ("until_repeat", "window", "halt_on_repeat")

PAIR_COLUMNS = ["seq", "pos", "item", "neighbor"]


def check_rule(rule: str, window: int = 3) -> None:
    if rule not in RULES:
        raise ValueError(f"unknown neighbor rule {rule!r}; expected one of {RULES}")
    if rule == "window" and int(window) < 1:
        raise ValueError("window must be at least 1")


def _until_next(items: Column, item: Column) -> Column:
    """The prefix of ``items`` before the first ``item`` (all if absent)."""
    cut = F.array_position(items, item)
    return F.when(cut > 0, F.slice(items, F.lit(1), (cut - 1).cast("int"))).otherwise(items)


def items_after_first(items: str, item: Column) -> Column:
    """Every other item after the first ``item`` of ``items``.

    These are the until-repeat neighbors of all its occurrences together: each
    later position belongs to exactly one of them, the last one before it.
    """
    later = F.slice(items, (F.array_position(items, item) + 1).cast("int"), F.size(items))
    return F.array_remove(later, item)


def _anchors(chunks: DataFrame, *extra: str) -> DataFrame:
    return chunks.select(
        "seq",
        "cno",
        "start",
        "n",
        "nchunks",
        "items",
        *extra,
        F.posexplode("items").alias("_i", "item"),
    )


def sorted_occurrences(items: str | Column) -> Column:
    """``items`` as (item, index) structs sorted by item, then index."""
    arr = F.col(items) if isinstance(items, str) else items
    return F.array_sort(F.transform(arr, lambda x, i: F.struct(x.alias("t"), i.alias("i"))))


def recurrences(srt: Column) -> Column:
    """``array<struct<i, j>>``: each index whose item occurs again, with the next index.

    Sorting puts each occurrence next to the item's following one, so this is
    ``O(n log n)``. ``srt`` (see :func:`sorted_occurrences`) must be a lambda's
    variable or a column computed in an earlier projection: it is read several
    times inside the lambdas, which keeps Catalyst from inlining (and
    re-sorting) it per element.
    """
    hits = F.filter(
        F.sequence(F.lit(1), F.greatest(F.size(srt) - 1, F.lit(1))),
        lambda k: F.try_element_at(srt, k)["t"] == F.try_element_at(srt, k + 1)["t"],
    )
    return F.transform(
        hits,
        lambda k: F.struct(
            F.try_element_at(srt, k)["i"].alias("i"), F.try_element_at(srt, k + 1)["i"].alias("j")
        ),
    )


def next_occurrences(srt: str) -> Column:
    """``array<int>``: for each index, the next one with the same item, or null.

    ``srt`` is a column as :func:`recurrences` needs it; like there, the work is
    one sort, whatever the number of repeats.
    """
    here, after = (lambda k: F.try_element_at(srt, k)), (lambda k: F.try_element_at(srt, k + 1))
    linked = F.transform(
        F.sequence(F.lit(1), F.size(srt)),
        lambda k: F.struct(
            here(k)["i"].alias("i"), F.when(after(k)["t"] == here(k)["t"], after(k)["i"]).alias("j")
        ),
    )
    return F.transform(F.array_sort(linked), lambda x: x["j"])


def first_recurrence(srt: str) -> Column:
    """``struct<i, j>``: the lowest index whose item occurs again, and where; else null."""
    return F.array_min(recurrences(F.col(srt)))


def halt_positions(chunks: DataFrame) -> DataFrame:
    """``seq, h`` for sequences with a recurring item (all chunk counts)."""
    stats = (
        positions(chunks)
        .groupBy("seq", "item")
        .agg(F.count(F.lit(1)).alias("c"), F.min("pos").alias("f"))
    )
    return stats.where("c >= 2").groupBy("seq").agg(F.min("f").alias("h"))


def _with_halt(chunks: DataFrame) -> DataFrame:
    single = (
        chunks.where(F.col("nchunks") == 1)
        .withColumn("_srt", sorted_occurrences("items"))
        .withColumn("h", first_recurrence("_srt")["i"].cast("long"))
        .drop("_srt")
    )
    multi = chunks.where(F.col("nchunks") > 1)
    multi = multi.join(halt_positions(multi), "seq", "left")
    return single.unionByName(multi)


def _until_repeat_in_chunk(chunks: DataFrame, halted: bool) -> DataFrame:
    extra = ["h"] if halted else []
    found = chunks.withColumn("_srt", sorted_occurrences("items")).withColumn("_next", next_occurrences("_srt"))
    a = found.select("seq", "start", "items", *extra, F.posexplode(F.arrays_zip("items", "_next")).alias("_i", "_a"))
    pos = F.col("start") + F.col("_i")
    if halted:
        a = a.where(F.col("h").isNull() | (pos <= F.col("h")))
    between = F.coalesce("_a._next", F.size("items")) - F.col("_i") - 1
    return a.select(
        "seq",
        pos.alias("pos"),
        F.col("_a.items").alias("item"),
        F.explode(F.slice("items", F.col("_i") + 2, between)).alias("neighbor"),
    )


def _until_repeat_cross(chunks: DataFrame, halted: bool) -> DataFrame:
    multi = chunks.where(F.col("nchunks") > 1)
    cols = ["seq", "cno", "nchunks"] + (["h"] if halted else [])
    occ = multi.select(*cols, "start", F.posexplode("items").alias("_i", "item")).select(
        *cols, "item", (F.col("start") + F.col("_i")).alias("pos")
    )
    per_chunk = occ.groupBy("seq", "cno", "item").agg(
        F.max("pos").alias("pos"),
        F.max("nchunks").alias("nchunks"),
        *([F.max("h").alias("h")] if halted else []),
    )
    nxt = F.lead("cno").over(Window.partitionBy("seq", "item").orderBy("cno"))
    reach = per_chunk.select("*", nxt.alias("_next")).where(
        F.col("cno") < F.col("nchunks") - 1
    )
    if halted:
        reach = reach.where(F.col("h").isNull() | (F.col("pos") <= F.col("h")))
    opened = reach.select(
        "seq",
        "item",
        "pos",
        F.explode(
            F.sequence(F.col("cno") + 1, F.coalesce("_next", F.col("nchunks") - 1))
        ).alias("cno"),
    )
    targets = multi.select("seq", "cno", F.col("items").alias("_titems"))
    return opened.join(targets, ["seq", "cno"]).select(
        "seq",
        "pos",
        "item",
        F.explode(_until_next(F.col("_titems"), F.col("item"))).alias("neighbor"),
    )


def _window_pairs(chunks: DataFrame, w: int) -> DataFrame:
    a = _anchors(chunks)
    inside = a.select(
        "seq",
        (F.col("start") + F.col("_i")).alias("pos"),
        "item",
        F.explode(F.slice("items", F.col("_i") + 2, F.lit(w))).alias("neighbor"),
    )
    multi = chunks.where(F.col("nchunks") > 1)
    tails = (
        _anchors(multi)
        .where((F.col("_i") + w >= F.size("items")) & (F.col("cno") < F.col("nchunks") - 1))
        .select(
            "seq",
            (F.col("start") + F.col("_i")).alias("pos"),
            "item",
            F.explode(
                F.sequence(
                    F.col("start") + F.size("items"),
                    F.least(F.col("start") + F.col("_i") + w, F.col("n") - 1),
                )
            ).alias("_tpos"),
        )
    )
    heads = (
        multi.where(F.col("cno") > 0)
        .select("seq", "start", F.posexplode(F.slice("items", 1, w)).alias("_j", "neighbor"))
        .select("seq", (F.col("start") + F.col("_j")).alias("_tpos"), "neighbor")
    )
    cross = tails.join(heads, ["seq", "_tpos"]).select("seq", "pos", "item", "neighbor")
    return inside.unionByName(cross)


def _until_repeat_cross_weighted(chunks: DataFrame, halted: bool) -> DataFrame:
    """Cross-chunk until-repeat pairs as ``seq, item, neighbor, w`` weights.

    A chunk that an anchor spans completely (its item is absent there)
    contributes the chunk's item histogram, one row per distinct item, rather
    than one row per position; only the chunk where the item recurs is cut
    at that recurrence and exploded.
    """
    multi = chunks.where(F.col("nchunks") > 1)
    cols = ["seq", "cno", "nchunks"] + (["h"] if halted else [])
    occ = multi.select(*cols, "start", F.posexplode("items").alias("_i", "item")).select(
        *cols, "item", (F.col("start") + F.col("_i")).alias("pos")
    )
    per_chunk = occ.groupBy("seq", "cno", "item").agg(
        F.max("pos").alias("pos"),
        F.count(F.lit(1)).alias("_c"),
        F.max("nchunks").alias("nchunks"),
        *([F.max("h").alias("h")] if halted else []),
    )
    nxt = F.lead("cno").over(Window.partitionBy("seq", "item").orderBy("cno"))
    reach = per_chunk.select("seq", "cno", "item", "pos", "nchunks", *(["h"] if halted else []),
                             nxt.alias("_next")).where(F.col("cno") < F.col("nchunks") - 1)
    if halted:
        reach = reach.where(F.col("h").isNull() | (F.col("pos") <= F.col("h")))
    last_full = F.coalesce(F.col("_next") - 1, F.col("nchunks") - 1)
    spanned = reach.where(F.col("cno") + 1 <= last_full).select(
        "seq", "item", F.explode(F.sequence(F.col("cno") + 1, last_full)).alias("cno")
    )
    hist = per_chunk.select("seq", "cno", F.col("item").alias("neighbor"), F.col("_c").alias("w"))
    full = spanned.join(hist, ["seq", "cno"]).select("seq", "item", "neighbor", "w")
    stops = reach.where(F.col("_next").isNotNull()).select(
        "seq", "item", F.col("_next").alias("cno")
    )
    targets = multi.select("seq", "cno", F.col("items").alias("_titems"))
    cut = stops.join(targets, ["seq", "cno"]).select(
        "seq",
        "item",
        F.explode(_until_next(F.col("_titems"), F.col("item"))).alias("neighbor"),
        F.lit(1).cast("long").alias("w"),
    )
    return full.unionByName(cut)


def weighted_pairs(chunks: DataFrame, rule: str = "until_repeat", window: int = 3) -> DataFrame:
    """``seq, item, neighbor, w``: co-occurrences, some folded into weights.

    Summing ``w`` per key gives the counts of :func:`neighbors`; the set of
    (item, neighbor) keys is the same. Chunks an anchor spans completely come
    as their item histograms, so a long sequence costs rows in proportion to
    its distinct items per chunk rather than to its pairs.
    """
    check_rule(rule, window)
    keys = ["seq", "item", "neighbor"]
    one = F.lit(1).cast("long").alias("w")
    if rule == "window":
        return _window_pairs(chunks, int(window)).select(*keys, one)
    halted = rule == "halt_on_repeat"
    base = _with_halt(chunks) if halted else chunks
    if halted:
        inside = _until_repeat_in_chunk(base, halted).select(*keys, one)
    else:  # one anchor per distinct item of the chunk stands for all its occurrences
        anchors = base.select("seq", "items", F.explode(F.array_distinct("items")).alias("item"))
        inside = anchors.select(
            "seq", "item", F.explode(items_after_first("items", F.col("item"))).alias("neighbor"), one
        )
    return inside.unionByName(_until_repeat_cross_weighted(base, halted).select(*keys, "w"))


def neighbor_counts(
    chunks: DataFrame, rule: str = "until_repeat", window: int = 3, by_seq: bool = False
) -> DataFrame:
    """``item, neighbor, cnt`` (with ``seq`` first when ``by_seq``) under ``rule``.

    Equal to counting the rows of :func:`neighbors`, computed from
    :func:`weighted_pairs` with partial aggregation before the shuffle.
    """
    keys = (["seq"] if by_seq else []) + ["item", "neighbor"]
    rows = weighted_pairs(chunks, rule, window)
    return rows.groupBy(*keys).agg(F.sum("w").cast("long").alias("cnt"))


def neighbors(chunks: DataFrame, rule: str = "until_repeat", window: int = 3) -> DataFrame:
    """One row per co-occurrence under ``rule``: ``seq, pos, item, neighbor``."""
    check_rule(rule, window)
    if rule == "window":
        return _window_pairs(chunks, int(window))
    halted = rule == "halt_on_repeat"
    base = _with_halt(chunks) if halted else chunks
    return _until_repeat_in_chunk(base, halted).unionByName(
        _until_repeat_cross(base, halted)
    )
