"""Chunked sequences: the representation every neighbor rule runs on.

A sequence (a basket, a visitor's click history, a line of text) is stored as
one or more *chunks* of at most ``chunk_size`` consecutive items:

====== =============================================================
seq    the sequence key (any type, e.g. a basket id or a struct)
cno    chunk number within the sequence, dense from 0
start  global 0-based position of the chunk's first item
items  array<string>, the chunk's items in order
n      length of the whole sequence
nchunks number of chunks of the sequence
====== =============================================================

Most sequences fit in one chunk and are handled entirely inside one row with
array expressions. A sequence longer than a chunk (a bot's click history, a
very long line) is spread over many rows, so no task ever holds more than one
chunk of it; the neighbor operators join chunks where a co-occurrence crosses
a chunk boundary.

Building chunks from a row-per-item table never groups a whole sequence:

1. ``repartitionByRange`` on (sequence, order keys) sorts the table and cuts a
   hot sequence into several contiguous partitions.
2. Within each (partition, sequence) segment a ``row_number`` gives local
   positions; segments are bounded by the partition size.
3. Only sequences that cross a partition boundary need an offset. There are
   at most as many of those as partitions, so their offset table has at most
   ``2 * partitions`` rows and is broadcast with that bound.
4. Rows are grouped into chunks within their segment, and the chunk table
   is written once to the checkpoint folder; offsets are applied to it with
   a broadcast join of that bounded table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmap.session import scratch_path

DEFAULT_CHUNK = 1024

CHUNK_COLUMNS = ["seq", "cno", "start", "items", "n", "nchunks"]


def _check_chunk_size(chunk_size: int) -> int:
    if int(chunk_size) < 1:
        raise ValueError("chunk_size must be at least 1")
    return int(chunk_size)


def chunks_from_arrays(
    df: DataFrame, seq: str | Column, items: str | Column, chunk_size: int = DEFAULT_CHUNK
) -> DataFrame:
    """Chunks of a table holding one array per sequence.

    Rows whose array is null or empty have no chunk. The split happens inside
    each row, so no shuffle is needed.
    """
    b = _check_chunk_size(chunk_size)
    seq_c = F.col(seq) if isinstance(seq, str) else seq
    items_c = F.col(items) if isinstance(items, str) else items
    # No filter on the array here: Spark would push it below the projection
    # and evaluate the (often regex) array expression twice. Empty and null
    # arrays yield no chunk through the empty branch instead.
    base = df.select(seq_c.alias("seq"), items_c.alias("_items"))
    n = F.coalesce(F.size("_items"), F.lit(0)).cast("long")
    nch = ((n + (b - 1)) / b).cast("long").cast("int")
    base = base.select("seq", "_items", n.alias("n"), nch.alias("nchunks"))
    parts = (
        F.when(F.col("n") <= 0, F.array().cast("array<struct<cno:int,items:array<string>>>"))
        .when(
            F.col("nchunks") == 1,
            F.array(F.struct(F.lit(0).alias("cno"), F.col("_items").alias("items"))),
        )
        .otherwise(
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.col("nchunks") - 1, F.lit(0))),
                lambda k: F.struct(
                    k.alias("cno"), F.slice("_items", k * b + 1, F.lit(b)).alias("items")
                ),
            )
        )
    )
    out = base.select("seq", "n", "nchunks", F.inline(parts))
    return out.select(
        "seq",
        F.col("cno").cast("int").alias("cno"),
        (F.col("cno").cast("long") * b).alias("start"),
        "items",
        "n",
        "nchunks",
    )


def chunks_from_rows(
    rows: DataFrame,
    seq: str,
    order: Sequence[str],
    item: str | Column,
    *,
    dedupe: bool = False,
    chunk_size: int = DEFAULT_CHUNK,
    partitions: int | None = None,
) -> DataFrame:
    """Chunks of a table holding one row per item.

    ``order`` lists the columns that order items within a sequence, ascending,
    nulls first. With ``dedupe`` the caller promises that rows equal on
    (``seq``, ``order``) are copies of one row; only one of them is kept, so
    ``order`` must end with a column that identifies the row (such as a row
    id). Rows whose ``seq`` or item is null are the caller's to drop first.

    The chunks are written once to the
    checkpoint folder (see :func:`stash`): every neighbor rule reads them
    several times, and this keeps the sort and shuffles from being redone.
    This runs a Spark job when called.
    """
    b = _check_chunk_size(chunk_size)
    keys = [f"_k{i}" for i in range(len(order))]
    item_c = F.col(item) if isinstance(item, str) else item
    base = rows.select(
        F.col(seq).alias("seq"),
        *[F.col(c).alias(k) for c, k in zip(order, keys)],
        item_c.cast("string").alias("item"),
    )
    if partitions:
        ranged = base.repartitionByRange(int(partitions), "seq", *keys)
    else:
        ranged = base.repartitionByRange("seq", *keys)
    if dedupe:
        # Copies share the whole range key, so they sit in one partition and
        # this aggregate needs no further exchange.
        ranged = ranged.groupBy("seq", *keys).agg(F.min("item").alias("item"))
    tagged = ranged.sortWithinPartitions("seq", *keys).select(
        "seq",
        "item",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_rid"),
    )
    seg_w = Window.partitionBy("_pid", "seq")
    numbered = tagged.select(
        "seq",
        "item",
        "_pid",
        (F.row_number().over(seg_w.orderBy("_rid")) - 1).cast("long").alias("_lidx"),
        F.count(F.lit(1)).over(seg_w).alias("_segn"),
    )
    # Chunks within each (partition, sequence) segment. The grouping keys
    # contain the window's partitioning, so this needs no exchange.
    local = numbered.groupBy(
        "_pid", "seq", F.floor(F.col("_lidx") / b).cast("int").alias("_lc")
    ).agg(
        F.min("_lidx").alias("_lstart"),
        F.array_sort(F.collect_list(F.struct("_lidx", "item"))).alias("_e"),
        F.max("_segn").alias("_segn"),
    ).select(
        "_pid", "seq", "_lc", "_lstart", F.transform("_e", lambda x: x["item"]).alias("items"),
        "_segn",
    )
    local = stash(local, "chunks")
    segments = local.where(F.col("_lc") == 0).select("_pid", "seq", "_segn")
    spanning = (
        segments.groupBy("seq").agg(F.count(F.lit(1)).alias("_k")).where("_k > 1").select("seq")
    )
    seg_chunks = ((F.col("_segn") + (b - 1)) / b).cast("long")
    before = Window.partitionBy("seq").orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy("seq")
    # At most one spanning sequence starts in each partition, so this table
    # has at most 2 * partitions rows: a proven bound for the broadcast.
    offsets = segments.join(spanning, "seq").select(
        "_pid",
        "seq",
        F.coalesce(F.sum("_segn").over(before), F.lit(0)).alias("_off"),
        F.coalesce(F.sum(seg_chunks).over(before), F.lit(0)).alias("_coff"),
        F.sum("_segn").over(whole).alias("_tot"),
        F.sum(seg_chunks).over(whole).alias("_totch"),
    )
    placed = local.join(F.broadcast(offsets), ["_pid", "seq"], "left")
    return placed.select(
        "seq",
        (F.coalesce("_coff", F.lit(0)) + F.col("_lc")).cast("int").alias("cno"),
        (F.col("_lstart") + F.coalesce("_off", F.lit(0))).alias("start"),
        "items",
        F.coalesce("_tot", "_segn").alias("n"),
        F.coalesce("_totch", seg_chunks).cast("int").alias("nchunks"),
    )


def stash(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once as Parquet below the checkpoint folder and reads it back.

    Later plans that use the result several times read the stored table
    instead of recomputing its shuffles, and the lineage is cut there.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def positions(chunks: DataFrame) -> DataFrame:
    """One row per position: ``seq, pos, item`` (plus ``cno``, ``n``, ``nchunks``)."""
    return chunks.select(
        "seq", "cno", "start", "n", "nchunks", F.posexplode("items").alias("_i", "item")
    ).select(
        "seq",
        "cno",
        (F.col("start") + F.col("_i")).alias("pos"),
        "item",
        "n",
        "nchunks",
    )


def sequences_from_chunks(chunks: DataFrame) -> DataFrame:
    """Whole sequences again: ``seq, items, n``.

    This puts each sequence in one row, which is what a stored sequence table
    needs; the co-occurrence operators never call it.
    """
    grouped = chunks.groupBy("seq").agg(
        F.array_sort(F.collect_list(F.struct("cno", "items"))).alias("_c"),
        F.max("n").alias("n"),
    )
    return grouped.select(
        "seq", F.flatten(F.transform("_c", lambda c: c["items"])).alias("items"), "n"
    )
