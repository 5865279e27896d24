"""Shopping-basket analytics over point-of-sale rows (``basket_rows``).

A basket is one ``basket_id``: its item codes in scan order (``line_no``,
then ``row_id``), re-delivered copies counted once and rows without an item
code dropped (see :func:`trailmap.sources.tables.basket_chunks`).

Functions named after a result take ``(spark, tables_dir)`` and read
``basket_rows`` from that folder; the ``*_of`` functions take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.operators.chunks import DEFAULT_CHUNK, sequences_from_chunks, stash
from trailmap.operators.counts import marginals as marginals_of_chunks
from trailmap.operators.neighbors import neighbor_counts, weighted_pairs
from trailmap.plans.common import (
    fanout_per_sequence,
    item_stats,
    pair_frequencies_of,
    stripes_of,
    top_k,
)
from trailmap.sinks.text import cluster_by_item as cluster
from trailmap.session import scratch_path
from trailmap.sources.tables import basket_chunks, read_table


def _baskets(spark: SparkSession, tables_dir: str, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    return basket_chunks(read_table(spark, tables_dir, "basket_rows"), chunk_size)


def basket_pair_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each later item among those following an item before it is bought again."""
    return pair_frequencies_of(_baskets(spark, tables_dir), "until_repeat")


def basket_stripe_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of the next three items after each item, one map per item."""
    return stripes_of(_baskets(spark, tables_dir), "window", 3)


def basket_hybrid_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Following-item distributions, each basket cut after its first item bought twice."""
    return stripes_of(_baskets(spark, tables_dir), "halt_on_repeat")


def pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sparse co-occurrence matrix ``item, neighbor, cnt`` (until-repeat)."""
    return neighbor_counts(_baskets(spark, tables_dir), "until_repeat")


def marginals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item, total``: until-repeat co-occurrences each item anchors.

    Computed from occurrence positions only, without producing the pairs.
    """
    return marginals_of_chunks(_baskets(spark, tables_dir))


def next_item_top_k(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each item's ``k`` likeliest later items in the same basket, with shares."""
    return top_k(basket_pair_frequencies(spark, tables_dir), k)


def anchor_fanout_of(chunks: DataFrame) -> DataFrame:
    """Per item: occurrences, baskets, until-repeat pairs anchored, distinct neighbors."""
    stats = item_stats(chunks)
    per_item = stats.groupBy("item").agg(
        F.sum("c").cast("long").alias("occurrences"),
        F.count(F.lit(1)).cast("long").alias("baskets"),
        F.sum(F.col("n") - F.col("f") - F.col("c")).cast("long").alias("total"),
    )
    distinct = (
        neighbor_counts(chunks, "until_repeat")
        .groupBy("item")
        .agg(F.count(F.lit(1)).cast("long").alias("distinct_neighbors"))
    )
    return per_item.join(distinct, "item", "left").select(
        "item",
        "occurrences",
        "baskets",
        "total",
        F.coalesce("distinct_neighbors", F.lit(0)).cast("long").alias("distinct_neighbors"),
    )


def anchor_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes each item's anchoring work before a frequency run."""
    return anchor_fanout_of(_baskets(spark, tables_dir))


def sequence_profile_of(chunks: DataFrame) -> DataFrame:
    """One row sizing a frequency run over ``chunks``."""
    per = fanout_per_sequence(chunks, 3)
    return per.agg(
        F.count(F.lit(1)).cast("long").alias("baskets"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("positions"),
        F.max("n").cast("int").alias("longest"),
        F.count(F.when(F.col("has_repeat"), 1)).cast("long").alias("with_repeat"),
        F.coalesce(F.sum("until_repeat"), F.lit(0)).cast("long").alias("until_repeat"),
        F.coalesce(F.sum("window3"), F.lit(0)).cast("long").alias("window3"),
        F.coalesce(F.sum("halt_on_repeat"), F.lit(0)).cast("long").alias("halt_on_repeat"),
    )


def basket_sequence_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets, positions, longest basket and pair counts per neighbor rule."""
    return sequence_profile_of(_baskets(spark, tables_dir))


def distinct_neighbor_estimates(chunks: DataFrame, lg_config: int = 14) -> DataFrame:
    """``item, distinct_est``: distinct until-repeat neighbors per item.

    One HyperLogLog sketch per item is built in each task, so the shuffle
    carries sketches rather than pairs. A sketch of few values holds them all,
    so small counts are nearly exact.
    """
    sketch = F.hll_sketch_agg("neighbor", lg_config)
    rows = weighted_pairs(chunks, "until_repeat").groupBy("item").agg(sketch.alias("_s"))
    return rows.select("item", F.hll_sketch_estimate("_s").cast("double").alias("distinct_est"))


def approx_distinct_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct until-repeat neighbors per item, to find hot anchors."""
    return distinct_neighbor_estimates(_baskets(spark, tables_dir))


def frequent_pairs_of(counts: DataFrame, share: float) -> DataFrame:
    """Pairs whose count is at least ``share`` of all co-occurrences.

    The threshold is a scalar subquery over the counts, so no join is
    needed. Counts are exact, which meets any error bound.
    """
    total = counts.agg(F.sum("cnt").alias("n")).scalar()
    return counts.where(F.col("cnt") >= F.lit(float(share)) * total).select(
        "item", "neighbor", F.col("cnt").cast("long").alias("cnt_est")
    )


def approx_frequent_pairs(
    spark: SparkSession, tables_dir: str, share: float = 0.0005
) -> DataFrame:
    """Basket item pairs holding at least ``share`` of all co-occurrences."""
    counts = neighbor_counts(_baskets(spark, tables_dir), "until_repeat")
    return frequent_pairs_of(counts, share)


def _chunks_by_period(basket_rows: DataFrame, cutoff: str, chunk_size: int) -> DataFrame:
    """Basket chunks with ``seq.late``: whether the basket's least ``sold_at`` is at or after ``cutoff``."""
    rows = basket_rows.where(F.col("item_code").isNotNull() & F.col("basket_id").isNotNull())
    cut = F.lit(cutoff).cast(rows.schema["sold_at"].dataType)
    late = rows.groupBy("basket_id").agg((F.min("sold_at") >= cut).alias("late"))
    # The period is part of the basket's key, so one chunk table serves both.
    keyed = rows.join(late, "basket_id").withColumn("basket_id", F.struct("late", "basket_id"))
    return basket_chunks(keyed, chunk_size)


def hit_rate_of(
    basket_rows: DataFrame, cutoff: str = "2026-06-01 00:00:00", k: int = 5,
    chunk_size: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Next-item hit rate of top-``k`` suggestions trained before ``cutoff``.

    A basket's time is the least ``sold_at`` of its kept rows; training
    baskets come before the cutoff, test baskets at or after it. Each adjacent
    pair of a test basket is a case when its first item has a training pair
    (else it is uncovered), and a hit when the second item is among the
    first item's ``k`` most frequent until-repeat neighbors in training.
    """
    chunks = _chunks_by_period(basket_rows, cutoff, chunk_size)
    counts = neighbor_counts(chunks.where(~F.col("seq.late")), "until_repeat")
    suggested = (
        top_k(counts.withColumn("rel_freq", F.col("cnt").cast("double")), k)
        .groupBy("item")
        .agg(F.collect_list("neighbor").alias("_best"))
    )
    # Equal cases are counted before they meet the suggestions, one row an item.
    cases = neighbor_counts(chunks.where("seq.late"), "window", 1).join(suggested, "item", "left")
    known = F.col("_best").isNotNull()

    def cases_where(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("cnt"))), F.lit(0)).cast("long")

    agg = cases.agg(
        cases_where(known).alias("cases"),
        cases_where(F.array_contains("_best", F.col("neighbor"))).alias("hits"),
        cases_where(~known).alias("uncovered"),
    )
    return agg.select(
        "cases",
        "hits",
        "uncovered",
        F.when(F.col("cases") > 0, F.col("hits") / F.col("cases")).alias("hit_rate"),
    )


def next_item_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the next item of a later basket is among the top 5 suggestions."""
    return hit_rate_of(read_table(spark, tables_dir, "basket_rows"))


def share_drift_of(
    basket_rows: DataFrame, cutoff: str = "2026-04-01 00:00:00", chunk_size: int = DEFAULT_CHUNK
) -> DataFrame:
    """``item, total_before, total_after, distance``: how far each item's followers moved at ``cutoff``.

    The distance is half the summed difference of the neighbors' shares in the
    two periods: 0 for equal distributions, 1 for no common neighbor, null when
    the item has no pairs in one of them. Both periods are counted in one pass.
    """
    pairs = weighted_pairs(_chunks_by_period(basket_rows, cutoff, chunk_size), "until_repeat")
    late = F.col("seq.late")

    def weight_where(condition):
        return F.sum(F.when(condition, F.col("w")).otherwise(0)).cast("long")

    counts = pairs.groupBy("item", "neighbor").agg(weight_where(~late).alias("before"), weight_where(late).alias("after"))
    # The same counts give the totals and meet them again, so they are stored.
    counts = stash(counts, "period-counts")
    totals = counts.groupBy("item").agg(F.sum("before").alias("total_before"), F.sum("after").alias("total_after"))
    moved = F.abs(F.try_divide("before", "total_before") - F.try_divide("after", "total_after"))
    return counts.join(totals, "item").groupBy("item", "total_before", "total_after").agg((F.sum(moved) / 2).alias("distance"))


def basket_share_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the items that follow each item in baskets differ between two periods."""
    return share_drift_of(read_table(spark, tables_dir, "basket_rows"))


def shard_check_of(spark: SparkSession, freqs: DataFrame, path: str, num_shards: int) -> DataFrame:
    """Writes ``freqs`` in ``num_shards`` clustered shards and checks them.

    Per item: ``n_shards`` (files holding its rows), ``n_rows`` and
    ``in_order`` (its rows are contiguous and in neighbor order in its file).
    Each row is compared with the row before it in the same file by an
    equi-join on (file, row index), so no file is gathered into one task.
    """
    cluster(freqs.select("item", "neighbor", "rel_freq"), num_shards).write.parquet(path)
    back = spark.read.parquet(path).select(
        "item",
        "neighbor",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    prev = back.select(
        F.col("_file"),
        (F.col("_row") + 1).alias("_row"),
        F.col("item").alias("_pitem"),
        F.col("neighbor").alias("_pneighbor"),
    )
    paired = back.join(prev, ["_file", "_row"], "left")
    ok = (
        F.col("_pitem").isNull()
        | (F.col("_pitem") < F.col("item"))
        | ((F.col("_pitem") == F.col("item")) & (F.col("_pneighbor") < F.col("neighbor")))
    )
    return paired.groupBy("item").agg(
        F.count_distinct("_file").cast("int").alias("n_shards"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        (
            F.bool_and(ok)
            & (F.max("_row") - F.min("_row") + 1 == F.count(F.lit(1)))
        ).alias("in_order"),
    )


def cluster_by_item(spark: SparkSession, tables_dir: str, num_shards: int = 4) -> DataFrame:
    """Shards basket pair frequencies by item and reports how each item landed."""
    freqs = basket_pair_frequencies(spark, tables_dir)
    return shard_check_of(spark, freqs, scratch_path(spark, "cluster_by_item"), num_shards)


def basket_sequences_of(basket_rows: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """``basket_id, items, n_items``: one ordered item sequence per basket."""
    seqs = sequences_from_chunks(basket_chunks(basket_rows, chunk_size))
    return seqs.select(
        F.col("seq").alias("basket_id"), "items", F.col("n").cast("int").alias("n_items")
    )


def build_basket_sequences(
    spark: SparkSession, basket_rows: DataFrame, path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Stores basket sequences at ``path`` and sets aside rows without an item.

    Writes ``path/sequences`` (the table) and ``path/no_item`` (rows with a
    null ``item_code``, kept for inspection); returns the stored table.
    """
    seqs = basket_sequences_of(basket_rows)
    seqs.write.mode(mode).parquet(f"{path}/sequences")
    basket_rows.where(F.col("item_code").isNull()).write.mode(mode).parquet(f"{path}/no_item")
    return spark.read.parquet(f"{path}/sequences")


def basket_sequences_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds and stores the basket sequence table from raw rows."""
    return build_basket_sequences(
        spark, read_table(spark, tables_dir, "basket_rows"), scratch_path(spark, "baskets")
    )
