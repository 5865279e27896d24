"""Stored count stripes (``stripe_parts``): merging, normalizing and upserting.

A stripe store holds one count map per anchor item. Partial stripes from
earlier runs (many per item) merge by element-wise sums; a new batch of
basket lines adds its window-of-three counts.

The store is a folder of versions, ``<store>/v=<n>.batch=<id>``, each a
complete Parquet table written next to the previous one and named for the
batch it added. An upsert writes version ``n + 1`` and never touches older
versions, so a stop leaves the last complete version current; a batch whose
id names any complete version is already in the store and is not added
again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.operators.lines import line_pair_counts
from trailmap.operators.similar import most_similar
from trailmap.operators.stripes import count_stripes, merge_stripes as merge
from trailmap.operators.stripes import normalize_stripes as normalize, stripe_entries
from trailmap.session import scratch_path
from trailmap.sinks.text import fs_path
from trailmap.sources.tables import line_sequences, read_table


def merge_stripes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element-wise sum of the stored stripes that share an anchor."""
    return merge(read_table(spark, tables_dir, "stripe_parts"))


def normalize_stripes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged stored stripes as neighbor frequency maps summing to one."""
    return normalize(read_table(spark, tables_dir, "stripe_parts"))


def similar_items(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each item, the ``k`` items followed by the most similar mix of items: its likely substitutes."""
    entries = stripe_entries(read_table(spark, tables_dir, "stripe_parts"))
    return most_similar(entries.groupBy("item", "neighbor").agg(F.sum("cnt").alias("cnt")), k)


def batch_counts(lines: DataFrame, col: str = "line", window: int = 3) -> DataFrame:
    """``item, neighbor, cnt``: window counts of space-cut lines."""
    return line_pair_counts(line_sequences(lines, col, "space"), "tokens", "window", window)


def merged_with_batch(stored: DataFrame, lines: DataFrame, entries: str = "entries") -> DataFrame:
    """``item, stripe map<string,bigint>``: stored stripes plus a batch's counts."""
    both = stripe_entries(stored, "item", entries).unionByName(batch_counts(lines))
    summed = both.groupBy("item", "neighbor").agg(F.sum("cnt").cast("long").alias("cnt"))
    return count_stripes(summed)


def _versions(spark: SparkSession, store: str) -> list[tuple[int, str, str]]:
    """``(version, batch id, path)`` of the complete versions, ascending."""
    fs, root = fs_path(spark, store)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if not (name.startswith("v=") and ".batch=" in name):
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            version, batch = name[2:].split(".batch=", 1)
            out.append((int(version), batch, st.getPath().toString()))
    return sorted(out)


def current_store(spark: SparkSession, store: str) -> DataFrame | None:
    """The current version of the store, or None when it has none."""
    versions = _versions(spark, store)
    if not versions:
        return None
    return spark.read.parquet(versions[-1][2])


def upsert_batch(
    spark: SparkSession, store: str, lines: DataFrame, batch_id: str, seed: DataFrame | None = None
) -> DataFrame:
    """Adds a batch of basket lines to the stripe store at ``store``.

    ``seed`` (stored partial stripes with ``item, entries``) starts an empty
    store. Returns the new current version. A batch already added (its id
    names a complete version) is not counted again.
    """
    if not batch_id or "/" in batch_id or "." in batch_id:
        raise ValueError("batch_id must be a non-empty name without '/' or '.'")
    versions = _versions(spark, store)
    if any(b == batch_id for _, b, _ in versions):
        return spark.read.parquet(versions[-1][2])
    if versions:
        base = spark.read.parquet(versions[-1][2]).select(
            "item", F.col("stripe").alias("entries")
        )
    else:
        base = seed
    new = (
        merged_with_batch(base, lines)
        if base is not None
        else count_stripes(batch_counts(lines))
    )
    version = (versions[-1][0] + 1) if versions else 0
    path = os.path.join(store, f"v={version}.batch={batch_id}")
    new.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stripe_store_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adds the basket lines to the stored stripes and rewrites the merged store."""
    store = scratch_path(spark, "stripe_store")
    return upsert_batch(
        spark,
        store,
        read_table(spark, tables_dir, "basket_lines"),
        "basket_lines-1",
        seed=read_table(spark, tables_dir, "stripe_parts"),
    )
