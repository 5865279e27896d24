"""A stored index of where each word stands in each document.

It answers which documents hold a word or a phrase, and where, without reading
the texts again. Files are sorted by word, so a search reads only the parts of
each file that can hold its words.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmap.functions.tokenize import WORD_SEPARATORS, words
from trailmap.operators.chunks import stash
from trailmap.session import scratch_path
from trailmap.sources.tables import read_table

#: Line numbers that are numbered in one go; a long document has many such runs.
RUN = 1024


def word_positions(text_lines: DataFrame) -> DataFrame:
    """``word, doc_name, positions``: the numbers of each word in each document, ascending.

    A document is all lines of one ``doc_name`` by ``line_no``, then ``line_id``.
    Its words are numbered from 0 on through all its lines; null and blank lines
    take no number. No task orders a whole document: lines are added up within
    runs of line numbers, and the runs' totals are added up after that.
    """
    lines = text_lines.where(F.col("line").isNotNull() & F.col("doc_name").isNotNull()).select(
        "doc_name", "line_no", "line_id", F.floor(F.col("line_no") / RUN).alias("run"), words("line").alias("words")
    )
    in_run = Window.partitionBy("doc_name", "run").orderBy("line_no", "line_id").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("through", F.sum(F.size("words").cast("long")).over(in_run))
    lines = stash(lines.select("doc_name", "run", "words", "through"), "lines-by-run")
    earlier = Window.partitionBy("doc_name").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = lines.groupBy("doc_name", "run").agg(F.max("through").alias("total")).select(
        "doc_name", "run", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before")
    )
    first = F.col("before") + F.col("through") - F.size("words")
    placed = lines.join(runs, ["doc_name", "run"]).select("doc_name", first.alias("first"), F.posexplode("words").alias("i", "word"))
    return placed.groupBy("word", "doc_name").agg(F.sort_array(F.collect_list(F.col("first") + F.col("i"))).alias("positions"))


def build_word_index(spark: SparkSession, text_lines: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Stores the word index of ``text_lines`` at ``path`` and returns the stored table."""
    word_positions(text_lines).sortWithinPartitions("word", "doc_name").write.mode(mode).parquet(path)
    return spark.read.parquet(path)


def places_of_phrase(index: DataFrame, phrase: str) -> DataFrame:
    """``doc_name, position``: each place where the words of ``phrase`` stand one after another.

    Only the index rows of those words are read. Each occurrence names the place
    where the phrase would start; a place named by all of the words holds it.
    """
    wanted = re.findall(f"[^{WORD_SEPARATORS}]+", phrase)
    if not wanted:
        raise ValueError("phrase must hold a word")
    rows = index.where(F.col("word").isin(sorted(set(wanted))))
    offsets = F.filter(F.sequence(F.lit(0), F.lit(len(wanted) - 1)), lambda i: F.get(F.lit(wanted), i) == F.col("word"))
    starts = rows.select("doc_name", "positions", F.explode(offsets).alias("offset")).select(
        "doc_name", "offset", F.explode("positions").alias("at")
    )
    named = starts.groupBy("doc_name", (F.col("at") - F.col("offset")).alias("position")).agg(F.count(F.lit(1)).alias("n"))
    return named.where(F.col("n") == len(wanted)).select("doc_name", "position")


def word_index_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds and stores the word index of the text lines."""
    return build_word_index(spark, read_table(spark, tables_dir, "text_lines"), scratch_path(spark, "word-index"))
