"""The relative-frequency jobs over lines of basket text.

Three methods answer "given item A, what share of the items that follow it
are B?", each with its own tokenizer and neighbor rule:

=========== ============ ================ =====================
method      tokenizer    neighbor rule    output
=========== ============ ================ =====================
PairCoocur  whitespace   until_repeat     one row per pair
Stripe      space        window of 3      one map per item
Hybrid      space        halt_on_repeat   one map per item
=========== ============ ================ =====================

The column functions take a DataFrame with a line column; the ``*_job``
functions read a folder of text files and write text output
(``item neighbor<TAB>f`` or ``item<TAB><(B,f)...>``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.operators.anchors import line_frequencies
from trailmap.operators.chunks import stash
from trailmap.operators.lines import line_pair_counts
from trailmap.operators.neighbors import RULES, check_rule
from trailmap.operators.stripes import frequency_stripes
from trailmap.operators.counts import normalize
from trailmap.plans.text import word_count_of
from trailmap.session import scratch_path
from trailmap.sinks.text import (
    cluster_by_item,
    read_counts,
    refuse_existing,
    write_counts,
    write_pairs,
    write_stripes,
)
from trailmap.sources.tables import line_sequences, read_table
from trailmap.sources.textfiles import read_lines

METHODS = {
    "PairCoocur": ("whitespace", "until_repeat"),
    "Stripe": ("space", "window"),
    "Hybrid": ("space", "halt_on_repeat"),
}


def check_method(method: str, neighborhood: str | None = None) -> tuple[str, str]:
    """``(tokenizer, rule)`` of ``method``; ``ValueError`` for an unknown name."""
    if method not in METHODS:
        raise ValueError(f"unknown method {method!r}; expected one of {sorted(METHODS)}")
    mode, rule = METHODS[method]
    if neighborhood is not None:
        if neighborhood not in RULES:
            raise ValueError(f"unknown neighborhood {neighborhood!r}; expected one of {RULES}")
        rule = neighborhood
    return mode, rule


def _counts(df: DataFrame, col: str, mode: str, rule: str, window: int = 3) -> DataFrame:
    return line_pair_counts(line_sequences(df, col, mode), "tokens", rule, window)


def pair_frequencies(df: DataFrame, col: str = "line") -> DataFrame:
    """Until-repeat relative frequencies of whitespace-cut lines, as pair rows."""
    return line_frequencies(line_sequences(df, col, "whitespace"))


def stripe_frequencies(df: DataFrame, col: str = "line", window: int = 3) -> DataFrame:
    """Next-``window`` item distributions of space-cut lines, one map per item."""
    return frequency_stripes(_counts(df, col, "space", "window", window))


def hybrid_frequencies(df: DataFrame, col: str = "line") -> DataFrame:
    """Halt-on-repeat distributions of space-cut lines, one map per item."""
    return frequency_stripes(_counts(df, col, "space", "halt_on_repeat"))


def relative_frequencies(
    df: DataFrame,
    col: str = "line",
    method: str = "PairCoocur",
    neighborhood: str | None = None,
    num_partitions: int | None = None,
    window: int = 3,
) -> DataFrame:
    """Pair rows of ``method``, optionally with another neighbor rule.

    With ``num_partitions`` the rows come clustered into that many
    partitions, each item wholly in one and each partition sorted.
    """
    mode, rule = check_method(method, neighborhood)
    if num_partitions is not None and int(num_partitions) < 1:
        raise ValueError("num_partitions must be at least 1")
    freqs = normalize(_counts(df, col, mode, rule, window))
    if num_partitions is None:
        return freqs
    return cluster_by_item(freqs, int(num_partitions))


def item_popularity_of(df: DataFrame, col: str = "line") -> DataFrame:
    """``word, cnt``: the support of each item, items being whitespace runs."""
    return word_count_of(df, col)


# Queries over the stored basket lines table ---------------------------------


def _basket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "basket_lines")


def basket_line_pair_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Until-repeat relative frequencies of the stored basket lines."""
    return pair_frequencies(_basket_lines(spark, tables_dir))


def basket_line_stripe_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-three distributions of the stored basket lines."""
    return stripe_frequencies(_basket_lines(spark, tables_dir))


def basket_line_hybrid_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Halt-on-repeat distributions of the stored basket lines."""
    return hybrid_frequencies(_basket_lines(spark, tables_dir))


def basket_line_relative_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default method's pair rows over the stored basket lines."""
    return relative_frequencies(_basket_lines(spark, tables_dir))


def item_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each item code occurs over all basket lines."""
    return item_popularity_of(_basket_lines(spark, tables_dir))


def write_pairs_query(
    spark: SparkSession, tables_dir: str, num_files: int = 4, mode: str = "errorifexists"
) -> DataFrame:
    """Writes basket-line pair frequencies as text; returns the lines read back."""
    path = scratch_path(spark, "pairs")
    write_pairs(basket_line_pair_frequencies(spark, tables_dir), path, num_files, mode)
    return spark.read.text(path).select(F.col("value").alias("line"))


# Folder-to-folder jobs ----------------------------------------------------


def word_count_job(
    spark: SparkSession, input_path: str, output_path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Counts words in every file of ``input_path`` into one sorted file.

    Writes ``word<TAB>cnt`` lines ordered by the word's UTF-8 bytes into a
    single file and returns the counts read back from it.
    """
    refuse_existing(spark, output_path, mode)
    counts = word_count_of(read_lines(spark, input_path), "line")
    write_counts(counts, output_path, 1, mode)
    return read_counts(spark, output_path)


def pair_frequency_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    num_files: int = 4,
    mode: str = "errorifexists",
) -> DataFrame:
    """The PairCoocur job: ``item neighbor<TAB>f`` lines in at most ``num_files`` files."""
    return run_method(spark, "PairCoocur", num_files, input_path, output_path, mode)


def stripe_frequency_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    num_files: int = 4,
    mode: str = "errorifexists",
) -> DataFrame:
    """The Stripe job: ``item<TAB><(B,f)(C,f)>`` lines; returns the stripes."""
    refuse_existing(spark, output_path, mode)
    if int(num_files) < 1:
        raise ValueError("num_files must be at least 1")
    stripes = stash(stripe_frequencies(read_lines(spark, input_path)), "stripes")
    write_stripes(stripes, output_path, num_files, mode)
    return stripes


def hybrid_frequency_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    num_files: int = 4,
    mode: str = "errorifexists",
) -> DataFrame:
    """The Hybrid job: stripe lines of halt-on-repeat frequencies; returns the stripes."""
    refuse_existing(spark, output_path, mode)
    if int(num_files) < 1:
        raise ValueError("num_files must be at least 1")
    stripes = stash(hybrid_frequencies(read_lines(spark, input_path)), "stripes")
    write_stripes(stripes, output_path, num_files, mode)
    return stripes


def sequence_frequencies(df: DataFrame, items: str, method: str, window: int = 3) -> DataFrame:
    """``item, neighbor, cnt, total, rel_freq`` of ``method`` over a column of item arrays.

    Items are taken as they are: nothing is split or trimmed, and null items are
    left out before positions are counted. An unknown method or a window below
    1 is refused before any work.
    """
    _, rule = check_method(method)
    check_rule(rule, window)
    kept = df.select(F.filter(items, lambda x: x.isNotNull()).alias("items"))
    return normalize(line_pair_counts(kept, "items", rule, window))


def run_method(
    spark: SparkSession,
    method: str,
    reducers: int,
    input_path: str,
    output_path: str,
    mode: str = "errorifexists",
    neighborhood: str | None = None,
    window: int = 3,
) -> DataFrame:
    """The entry point: runs ``method`` over a folder of basket text files.

    The method name and the reducer count are checked before any work.
    PairCoocur writes pair lines, Stripe and Hybrid write stripe lines, into
    at most ``reducers`` files. Returns the pair rows (``item, neighbor, cnt,
    total, rel_freq``), computed once and kept in the checkpoint folder.
    """
    tok, rule = check_method(method, neighborhood)
    if int(reducers) < 1:
        raise ValueError("reducers must be at least 1")
    refuse_existing(spark, output_path, mode)
    lines = read_lines(spark, input_path)
    if rule == "until_repeat":
        freqs = stash(line_frequencies(line_sequences(lines, "line", tok)), "frequencies")
    else:
        freqs = normalize(stash(_counts(lines, "line", tok, rule, window), "pair-counts"))
    if method == "PairCoocur":
        write_pairs(freqs, output_path, reducers, mode)
    else:
        write_stripes(frequency_stripes(freqs.select("item", "neighbor", "cnt")), output_path, reducers, mode)
    return freqs


def frequencies_by_method(
    spark: SparkSession,
    input_path: str,
    output_root: str,
    reducers: int = 4,
    mode: str = "errorifexists",
) -> DataFrame:
    """Runs every method on one folder; each writes to ``output_root/<method>``.

    Returns ``method, item, neighbor, cnt, total, rel_freq`` for all three.
    """
    if int(reducers) < 1:
        raise ValueError("reducers must be at least 1")
    for method in METHODS:  # before any work, so that no result is written if another can't be
        refuse_existing(spark, os.path.join(output_root, method), mode)
    results = []
    for method in METHODS:
        out = os.path.join(output_root, method)
        freqs = run_method(spark, method, reducers, input_path, out, mode)
        results.append(freqs.select(F.lit(method).alias("method"), "*"))
    combined = results[0]
    for r in results[1:]:
        combined = combined.unionByName(r)
    return combined
