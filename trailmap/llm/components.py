"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from trailmap.operators.chunks import stash


def connected_components(links: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """``node, component``: for each node of a link, the smallest node it can reach.

    Union-find as joins (alternating large-star and small-star steps, Kiveris
    et al., 2014): each step hangs a node's neighbors below the smallest of
    them, so chains shorten quickly. Every link becomes one link in each step, and
    links that have become equal are kept once: a large group soon costs one link
    for each member, however many it began with. Each round is written to the
    checkpoint folder; the driver sees only a count and a checksum. A link with a
    null end is ignored. No links, no rows.
    """
    ends = links.select(F.col(first).alias("u"), F.col(second).alias("v")).where("u <> v")
    edges, seen = _stored(ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    going = seen["n"] > 0
    while going:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # Dealt by the larger end, as the next step needs them, so that equal links meet without a further shuffle.
        large = large.repartition("u").distinct()
        # Every link now points from the larger node to the smaller one. The one to
        # the smallest neighbor stays; the others hang their lower end below that.
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        edges, sums = _stored(small.distinct())
        going, seen = sums != seen, sums
    found = edges.union(edges.select("v", "v"))
    return found.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))


def _stored(edges: DataFrame) -> tuple[DataFrame, dict]:
    """The links written and read back, with their number and a checksum taken on the way."""
    sums = Observation()
    total = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return stash(edges.observe(sums, F.count(F.lit(1)).alias("n"), total.alias("total")), "links"), sums.get
