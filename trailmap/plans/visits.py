"""Visits: a visitor's views cut wherever they paused.

A history may hold a large share of all views, so no task sorts it whole.
Views are numbered within their visitor's day; one summary row for each day
then carries the numbering, and a visit that runs past midnight, into the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmap.operators.chunks import stash
from trailmap.session import scratch_path
from trailmap.sources.tables import read_table


def views_in_visits(page_views: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``visitor_id, visit_no, position, view_id, viewed_at, page_type``: every view's place in its visit.

    Views are ordered by ``viewed_at``, then ``view_id``. One that comes more
    than ``gap_minutes`` after the visitor's previous view starts a visit.
    Visits count from 1, positions from 0. Re-delivered copies count once;
    views without a visitor are left out.
    """
    if gap_minutes < 0:
        raise ValueError("gap_minutes must not be negative")
    pause = F.make_dt_interval(mins=F.lit(int(gap_minutes)))
    day, visitor = Window.partitionBy("visitor_id", "day"), Window.partitionBy("visitor_id").orderBy("day")
    in_order = day.orderBy("viewed_at", "view_id")
    so_far, before = in_order.rowsBetween(Window.unboundedPreceding, 0), visitor.rowsBetween(Window.unboundedPreceding, -1)

    views = page_views.where(F.col("visitor_id").isNotNull()).select("visitor_id", "view_id", "viewed_at", "page_type")
    views = views.dropDuplicates(["view_id"]).withColumn("day", F.to_date("viewed_at"))
    views = views.withColumn("n", F.row_number().over(in_order).cast("long"))
    paused = F.coalesce(F.col("viewed_at") > F.lag("viewed_at").over(in_order) + pause, F.lit(False))
    views = views.withColumn("paused", paused)
    # Visits started within the day so far, and the number of the view that started the latest.
    views = views.withColumn("started", F.count_if("paused").over(so_far)).withColumn("since", F.max(F.when(F.col("paused"), F.col("n"))).over(so_far))
    views = stash(views.drop("paused"), "views-by-day")

    days = views.groupBy("visitor_id", "day").agg(
        F.min("viewed_at").alias("first"), F.max("viewed_at").alias("last"), F.count(F.lit(1)).alias("views"),
        F.max("started").alias("starts"), F.max("since").alias("latest"),
    )
    fresh = F.coalesce(F.col("first") > F.lag("last").over(visitor) + pause, F.row_number().over(visitor) == 1)
    days = days.withColumn("fresh", fresh).withColumn("offset", F.coalesce(F.sum("views").over(before), F.lit(0)))
    days = days.withColumn("visits", F.coalesce(F.sum(F.col("starts") + F.col("fresh").cast("long")).over(before), F.lit(0)))
    latest = F.col("offset") + F.coalesce("latest", F.when(F.col("fresh"), 1))
    days = days.withColumn("running", F.when(F.col("fresh"), F.col("offset") + 1).otherwise(F.max(latest).over(before)))
    days = days.select("visitor_id", "day", "offset", "running", (F.col("visits") + F.col("fresh").cast("long")).alias("visits"))

    return views.join(days.withColumnRenamed("visitor_id", "v").withColumnRenamed("day", "d"), F.expr("visitor_id = v and day <=> d")).select(
        "visitor_id",
        (F.col("visits") + F.col("started")).alias("visit_no"),
        (F.col("offset") + F.col("n") - F.coalesce(F.col("offset") + F.col("since"), F.col("running"))).alias("position"),
        "view_id",
        "viewed_at",
        "page_type",
    )


def visits_of(views: DataFrame) -> DataFrame:
    """One row for each visit of :func:`views_in_visits`: its times, number of views, first and last page type."""
    return views.groupBy("visitor_id", "visit_no").agg(
        F.min("viewed_at").alias("started_at"),
        F.max("viewed_at").alias("ended_at"),
        F.count(F.lit(1)).alias("views"),
        F.min_by("page_type", "position").alias("entry_page"),
        F.max_by("page_type", "position").alias("exit_page"),
    )


def build_visits(
    spark: SparkSession, page_views: DataFrame, path: str, gap_minutes: int = 30, mode: str = "errorifexists"
) -> DataFrame:
    """Stores ``<path>/views`` and, computed from it, ``<path>/visits``; returns the stored visits."""
    views, visits = os.path.join(path, "views"), os.path.join(path, "visits")
    views_in_visits(page_views, gap_minutes).write.mode(mode).parquet(views)
    visits_of(spark.read.parquet(views)).write.mode(mode).parquet(visits)
    return spark.read.parquet(visits)


def visits_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds and stores the visits of the raw click stream."""
    return build_visits(spark, read_table(spark, tables_dir, "page_views"), scratch_path(spark, "visits"))
