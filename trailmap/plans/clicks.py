"""Click-stream analytics over page views (``page_views``).

A history is one non-null ``visitor_id``: its views in ``viewed_at`` then
``view_id`` order, re-delivered copies counted once; late rows take their
place by ``viewed_at`` (see :func:`trailmap.sources.tables.click_chunks`).
The busiest visitor's history is long; it is spread over many chunks and
never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.operators.anchors import chunk_frequencies
from trailmap.operators.chains import chances_of_reaching
from trailmap.operators.chunks import DEFAULT_CHUNK, sequences_from_chunks, stash
from trailmap.operators.counts import normalize
from trailmap.operators.neighbors import neighbor_counts
from trailmap.operators.stripes import occurrence_stripes as occurrence_stripes_of
from trailmap.plans.common import fanout_per_sequence, listing, pair_frequencies_of, stripes_of
from trailmap.session import scratch_path
from trailmap.sinks.text import write_stripes as write_stripe_lines
from trailmap.sources.tables import click_chunks, read_table


def _histories(spark: SparkSession, tables_dir: str, item: str = "page_type") -> DataFrame:
    return click_chunks(read_table(spark, tables_dir, "page_views"), item)


def click_pair_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each later page type among those following a page type before it recurs."""
    return pair_frequencies_of(_histories(spark, tables_dir), "until_repeat")


def normalize_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Until-repeat pair counts of histories as shares of each item's total."""
    return pair_frequencies_of(_histories(spark, tables_dir), "until_repeat")


def click_window_stripes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of the next three page types, one map per page type."""
    return stripes_of(_histories(spark, tables_dir), "window", 3)


def click_hybrid_stripes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Following page types, each history cut after its first recurring page type."""
    return stripes_of(_histories(spark, tables_dir), "halt_on_repeat")


def to_stripes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Until-repeat frequencies gathered into one neighbor map per page type."""
    return stripes_of(_histories(spark, tables_dir), "until_repeat")


def page_transition_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-step transition table: share of each next page type."""
    return pair_frequencies_of(_histories(spark, tables_dir), "window", 1)


def order_chances_of(chunks: DataFrame, goal: str = "confirm") -> DataFrame:
    """``page_type, views, chance``: the chance to come from a page type to ``goal``, however many steps later.

    A step's share is its count over all views of its first page type, so the
    views that end a history count as chains that end.
    """
    views = chunks.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("views"))
    views = stash(views, "page-type-views")
    steps = neighbor_counts(chunks, "window", 1).join(views, "item")
    steps = stash(steps.select("item", "neighbor", (F.col("cnt") / F.col("views")).alias("share")), "steps")
    return views.join(chances_of_reaching(steps, goal), "item", "left").select(
        F.col("item").alias("page_type"), "views", F.coalesce("chance", F.lit(0.0)).alias("chance")
    )


def order_chance_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page type, the chance that a visitor there goes on to confirm an order."""
    return order_chances_of(_histories(spark, tables_dir))


def path_surprise_of(chunks: DataFrame) -> DataFrame:
    """``visitor_id, steps, surprise``: how improbable a visitor's steps are under those of all visitors.

    ``surprise`` is the mean of -ln(share) over the visitor's steps. Equal steps
    of a visitor are counted before they meet the shares.
    """
    own = stash(neighbor_counts(chunks, "window", 1, by_seq=True), "visitor-steps")
    shares = normalize(own.groupBy("item", "neighbor").agg(F.sum("cnt").alias("cnt")))
    scored = own.join(shares.select("item", "neighbor", "rel_freq"), ["item", "neighbor"])
    return scored.groupBy(F.col("seq").alias("visitor_id")).agg(
        F.sum("cnt").cast("long").alias("steps"),
        (F.sum(F.col("cnt") * (F.lit(0.0) - F.ln("rel_freq"))) / F.sum("cnt")).alias("surprise"),
    )


def unusual_visitor_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors by how unusual their page-to-page steps are, to find crawlers and broken journeys."""
    return path_surprise_of(_histories(spark, tables_dir))


def product_view_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each product viewed after a product before it is viewed again."""
    return chunk_frequencies(_histories(spark, tables_dir, "product_code"))


def neighbors_until_repeat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every until-repeat co-occurrence: ``visitor_id, pos, item, neighbor``."""
    return listing(_histories(spark, tables_dir), "until_repeat", 3, "visitor_id")


def neighbors_window(spark: SparkSession, tables_dir: str, window: int = 3) -> DataFrame:
    """Every co-occurrence with the next ``window`` views, self-pairs included."""
    return listing(_histories(spark, tables_dir), "window", window, "visitor_id")


def neighbors_halt_on_repeat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Until-repeat co-occurrences of anchors up to the first recurring one."""
    return listing(_histories(spark, tables_dir), "halt_on_repeat", 3, "visitor_id")


def occurrence_stripes(spark: SparkSession, tables_dir: str, window: int = 3) -> DataFrame:
    """Per history position, counts of the page types among the next ``window`` views."""
    return occurrence_stripes_of(_histories(spark, tables_dir), window).select(
        F.col("seq").alias("visitor_id"),
        F.col("pos").cast("int").alias("pos"),
        "item",
        "stripe",
    )


def history_profile_of(page_views: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """One row sizing a frequency run over visitor histories."""
    per = fanout_per_sequence(click_chunks(page_views, "page_type", chunk_size), 3)
    profile = per.agg(
        F.count(F.lit(1)).cast("long").alias("histories"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("views"),
        F.max("n").cast("int").alias("longest"),
        F.coalesce(F.sum("until_repeat"), F.lit(0)).cast("long").alias("until_repeat"),
        F.coalesce(F.sum("window3"), F.lit(0)).cast("long").alias("window3"),
        F.coalesce(F.sum("halt_on_repeat"), F.lit(0)).cast("long").alias("halt_on_repeat"),
    )
    raw = (
        page_views.where(F.col("visitor_id").isNotNull())
        .agg(F.count(F.lit(1)).alias("_raw"))
        .scalar()
    )
    return profile.select(
        "histories",
        "views",
        "longest",
        (raw - F.col("views")).cast("long").alias("copies"),
        "until_repeat",
        "window3",
        "halt_on_repeat",
    )


def click_history_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histories, views, copies dropped and pair counts per neighbor rule."""
    return history_profile_of(read_table(spark, tables_dir, "page_views"))


def click_sequences_of(page_views: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """``visitor_id, pages, n_views, first_at, last_at``: one row per visitor."""
    seqs = sequences_from_chunks(click_chunks(page_views, "page_type", chunk_size))
    rows = page_views.where(F.col("visitor_id").isNotNull())
    span = rows.groupBy("visitor_id").agg(
        F.min("viewed_at").alias("first_at"), F.max("viewed_at").alias("last_at")
    )
    return seqs.select(
        F.col("seq").alias("visitor_id"), F.col("items").alias("pages"),
        F.col("n").cast("int").alias("n_views"),
    ).join(span, "visitor_id")


def build_click_sequences(
    spark: SparkSession, page_views: DataFrame, path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Stores visitor histories at ``path``; returns the stored table."""
    click_sequences_of(page_views).write.mode(mode).parquet(path)
    return spark.read.parquet(path)


def click_sequences_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds and stores the visitor history table from the raw click stream."""
    return build_click_sequences(
        spark, read_table(spark, tables_dir, "page_views"), scratch_path(spark, "histories")
    )


def write_stripes(
    spark: SparkSession, tables_dir: str, num_files: int = 4, mode: str = "errorifexists"
) -> DataFrame:
    """Writes window-of-three stripes of histories as text; returns the lines read back."""
    stripes = stripes_of(_histories(spark, tables_dir), "window", 3)
    path = scratch_path(spark, "stripes")
    write_stripe_lines(stripes, path, num_files, mode)
    return spark.read.text(path).select(F.col("value").alias("line"))

