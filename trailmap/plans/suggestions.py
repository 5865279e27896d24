"""Suggestions: what to buy with what, for all shoppers and for each visitor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmap.functions.tokenize import words
from trailmap.operators.chunks import stash
from trailmap.operators.itemsets import frequent_sets, rules
from trailmap.operators.patterns import ordered_patterns
from trailmap.plans.baskets import basket_pair_frequencies
from trailmap.sources.tables import read_table

#: Tasks over which the visitors who last viewed the same product are spread.
SPREAD = 64


def association_rules(spark: SparkSession, tables_dir: str, percent: int = 1) -> DataFrame:
    """Items bought together in at least ``percent`` in a hundred basket lines, as rules with confidence and lift."""
    lines = read_table(spark, tables_dir, "basket_lines").where(F.col("line").isNotNull())
    sets, n = frequent_sets(lines.select(words("line").alias("items")), percent)
    return rules(stash(sets, "frequent-sets"), n)


def ordered_item_patterns(spark: SparkSession, tables_dir: str, percent: int = 1) -> DataFrame:
    """Item series of any length that at least ``percent`` in a hundred basket lines hold in the same order."""
    lines = read_table(spark, tables_dir, "basket_lines").where(F.col("line").isNotNull())
    return ordered_patterns(lines.select(words("line").alias("items")), percent)


def suggestions_of(shares: DataFrame, page_views: DataFrame, k: int = 5) -> DataFrame:
    """``visitor_id, rank, last_product, suggestion, share``: ``k`` products each visitor hasn't viewed.

    ``shares`` holds ``item, neighbor, rel_freq``. The neighbors of the product a
    visitor viewed last are suggested by share, ties in byte order. Views without
    a visitor or product don't count.

    A visitor who viewed m products finds ``k`` new ones among the best ``k + m``
    neighbors, so no more are looked up: the rows in between grow with the views,
    not with visitors times neighbors. Visitors with the same last product are
    spread over several tasks, each with its own copy of the neighbors it needs.
    """
    if int(k) < 1:
        raise ValueError("k must be at least 1")
    views = page_views.where(F.col("visitor_id").isNotNull() & F.col("product_code").isNotNull())
    visitors = views.groupBy("visitor_id").agg(
        F.max(F.struct("viewed_at", "view_id", "product_code"))["product_code"].alias("last_product"),
        (F.count_distinct("product_code") + int(k)).cast("int").alias("depth"),
    )
    visitors = stash(visitors.withColumn("spread", F.pmod(F.xxhash64("visitor_id"), F.lit(SPREAD))), "visitors")
    best_first = Window.partitionBy("item").orderBy(F.desc("rel_freq"), "neighbor")
    ranked = shares.select(
        F.col("item").alias("last_product"), "neighbor", "rel_freq", F.row_number().over(best_first).alias("place")
    )
    copies = visitors.groupBy("last_product", "spread").agg(F.max("depth").alias("depth"))
    lists = ranked.join(copies, "last_product").where(F.col("place") <= F.col("depth")).drop("depth")
    looked_up = visitors.select("visitor_id", "last_product", "spread", F.explode(F.sequence(F.lit(1), "depth")).alias("place"))
    viewed = views.select("visitor_id", F.col("product_code").alias("neighbor")).distinct()
    fresh = looked_up.join(lists, ["last_product", "spread", "place"]).join(viewed, ["visitor_id", "neighbor"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("visitor_id").orderBy("place"))
    return fresh.withColumn("rank", rank).where(F.col("rank") <= int(k)).select(
        "visitor_id", "rank", "last_product", F.col("neighbor").alias("suggestion"), F.col("rel_freq").alias("share")
    )


def visitor_suggestions(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Products that follow a visitor's last viewed one in baskets and that they haven't viewed."""
    shares = stash(basket_pair_frequencies(spark, tables_dir), "basket-shares")
    return suggestions_of(shares, read_table(spark, tables_dir, "page_views"), k)
