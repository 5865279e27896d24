"""Next-item suggestions that are renewed only when newer ones predict no worse.

The store is a folder of runs, each complete in itself:

* ``suggestions``: the published table,
* ``no_item``: rows without an item code, set aside for inspection,
* ``decision``: the hits of both models and the one chosen.

``decision`` is written last and makes its run the current one. A run that was
stopped has none, so readers keep the run before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.operators.chunks import stash
from trailmap.operators.counts import normalize
from trailmap.operators.neighbors import neighbor_counts, weighted_pairs
from trailmap.plans.common import top_k
from trailmap.session import scratch_path
from trailmap.sinks.text import fs_path, path_exists
from trailmap.sources.tables import basket_chunks, read_table


def _runs(spark: SparkSession, store: str) -> list[tuple[int, str]]:
    """Number and path of every run, stopped ones included, ascending."""
    fs, root = fs_path(spark, store)
    if not fs.exists(root):
        return []
    paths = [status.getPath() for status in fs.listStatus(root)]
    return sorted((int(p.getName()[4:]), p.toString()) for p in paths if p.getName().startswith("run-"))


def _current(spark: SparkSession, store: str, table: str) -> DataFrame | None:
    for _, path in reversed(_runs(spark, store)):
        if path_exists(spark, f"{path}/decision/_SUCCESS"):
            return spark.read.parquet(f"{path}/{table}")
    return None


def current_suggestions(spark: SparkSession, store: str) -> DataFrame | None:
    """The published suggestions, or None before the first complete run."""
    return _current(spark, store, "suggestions")


def current_decision(spark: SparkSession, store: str) -> DataFrame | None:
    """``old_hits, new_hits, cases, published`` of the latest complete run, or None."""
    return _current(spark, store, "decision")


def _by_period(basket_rows: DataFrame, old_until: str, new_until: str) -> DataFrame:
    """Basket chunks with ``seq.period``: 0 before ``old_until``, 1 before ``new_until``, else 2."""
    rows = basket_rows.where(F.col("item_code").isNotNull() & F.col("basket_id").isNotNull())
    time = F.min("sold_at")
    old, new = (F.lit(x).cast(rows.schema["sold_at"].dataType) for x in (old_until, new_until))
    period = rows.groupBy("basket_id").agg(F.when(time < old, 0).when(time < new, 1).otherwise(2).alias("period"))
    # The period is part of the basket's key, so one chunk table serves all three.
    return basket_chunks(rows.join(period, "basket_id").withColumn("basket_id", F.struct("period", "basket_id")))


def refresh_suggestions(
    spark: SparkSession, basket_rows: DataFrame, store: str, old_until: str, new_until: str, k: int = 5
) -> DataFrame:
    """Publishes the better of two suggestion models as the next run of ``store``.

    Model ``old`` learns from the baskets before ``old_until``, ``new`` from those
    before ``new_until``. A basket's time is the least ``sold_at`` of its rows. A
    model suggests each item's ``k`` most frequent later items. On all remaining
    baskets it hits when an item's next one is among them. ``new`` is published
    if it has at least as many hits. Returns ``model, item, rank, neighbor, rel_freq``.
    """
    if not old_until <= new_until:
        raise ValueError("old_until must not come after new_until")
    chunks = _by_period(basket_rows, old_until, new_until)
    period = F.col("seq.period")
    learned = weighted_pairs(chunks.where(period < 2), "until_repeat")
    counts = stash(learned.groupBy("item", "neighbor").agg(
        F.sum(F.when(period == 0, F.col("w")).otherwise(0)).alias("old"), F.sum("w").alias("new")
    ), "counts-by-model")

    def model(name):
        shares = normalize(counts.where(F.col(name) > 0).select("item", "neighbor", F.col(name).alias("cnt")))
        return top_k(shares, k, "cnt").select(F.lit(name).alias("model"), "*")

    models = stash(model("old").unionByName(model("new")), "models")
    # Equal cases are counted before they meet the suggestions.
    cases = stash(neighbor_counts(chunks.where(period == 2), "window", 1), "next-items")
    hits = cases.join(models, ["item", "neighbor"]).groupBy("model").agg(F.sum("cnt").alias("hits"))
    hits = {row.model: row.hits for row in hits.collect()}
    old_hits, new_hits = hits.get("old", 0), hits.get("new", 0)
    published = "new" if new_hits >= old_hits else "old"

    runs = _runs(spark, store)
    path = os.path.join(store, f"run-{runs[-1][0] + 1 if runs else 1:06d}")
    basket_rows.where(F.col("item_code").isNull()).write.parquet(f"{path}/no_item")
    models.where(F.col("model") == published).write.parquet(f"{path}/suggestions")
    decision = cases.agg(
        F.lit(old_hits).cast("long").alias("old_hits"),
        F.lit(new_hits).cast("long").alias("new_hits"),
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("cases"),
        F.lit(published).alias("published"),
    )
    decision.write.parquet(f"{path}/decision")
    return spark.read.parquet(f"{path}/suggestions")


def next_item_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renews the next-item suggestions from the baskets of May 2026, tested on those from June on."""
    rows = read_table(spark, tables_dir, "basket_rows")
    return refresh_suggestions(spark, rows, scratch_path(spark, "suggestions"), "2026-05-01 00:00:00", "2026-06-01 00:00:00")
