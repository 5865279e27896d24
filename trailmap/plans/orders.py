"""Orders as baskets of parts (``lineitem``) and user event histories (``events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.operators.chunks import sequences_from_chunks
from trailmap.plans.common import pair_frequencies_of, stripes_of
from trailmap.plans.jobs import METHODS
from trailmap.sources.tables import event_chunks, order_chunks, read_table


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_chunks(read_table(spark, tables_dir, "lineitem"))


def order_part_pair_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each later part among those following a part before it recurs in the order."""
    return pair_frequencies_of(_orders(spark, tables_dir), "until_repeat")


def order_part_stripes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of the next three parts after each part, one map per part."""
    return stripes_of(_orders(spark, tables_dir), "window", 3)


def order_part_hybrid_stripes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Following-part distributions, each order cut after its first recurring part."""
    return stripes_of(_orders(spark, tables_dir), "halt_on_repeat")


def sequences_from_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq_id, items, n_items``: each order's parts in line order."""
    seqs = sequences_from_chunks(_orders(spark, tables_dir))
    return seqs.select(
        F.col("seq").alias("seq_id"), "items", F.col("n").cast("int").alias("n_items")
    )


def by_method_of(chunks: DataFrame) -> DataFrame:
    """``method, item, neighbor, cnt, total, rel_freq`` for the three neighbor rules."""
    out = None
    for method, (_, rule) in METHODS.items():
        freqs = pair_frequencies_of(chunks, rule, 3).select(F.lit(method).alias("method"), "*")
        out = freqs if out is None else out.unionByName(freqs)
    return out


def event_type_frequencies_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-type relative frequencies under each neighbor rule, labeled."""
    return by_method_of(event_chunks(read_table(spark, tables_dir, "events")))
