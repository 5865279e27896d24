"""Word statistics over prose (``text_lines``, ``documents``).

Text values are cut at LF, CRLF and CR into lines and each line is a word
sequence (``words`` tokenizer); no pair crosses a line break. Words compare
exactly: case, punctuation and Unicode form matter. Every line counts whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.functions.tokenize import tokens as tokens_of
from trailmap.functions.tokenize import split_lines, words
from trailmap.operators.anchors import line_frequencies, window_frequencies
from trailmap.operators.chunks import stash
from trailmap.operators.counts import normalize
from trailmap.operators.lines import line_fanout, line_pair_counts
from trailmap.operators.neighbors import sorted_occurrences
from trailmap.operators.stripes import frequency_stripes
from trailmap.plans.common import top_k
from trailmap.session import scratch_path
from trailmap.sinks.text import write_counts as write_count_lines
from trailmap.sources.tables import read_table, text_sequences


def word_count_of(df: DataFrame, col: str = "line") -> DataFrame:
    """``word, cnt``: occurrences of each word of a text column.

    Exploded words are counted with partial aggregation, so each task ships
    one row per distinct word it saw.
    """
    exploded = df.where(F.col(col).isNotNull()).select(F.explode(words(col)).alias("word"))
    return exploded.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_sequences(read_table(spark, tables_dir, "text_lines"), "line")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word over all text lines."""
    return word_count_of(read_table(spark, tables_dir, "text_lines"), "line")


def document_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word over all documents."""
    return word_count_of(read_table(spark, tables_dir, "documents"), "text")


def keywords_of(df: DataFrame, document: str, text: str) -> DataFrame:
    """``<document>, word, cnt, docs, weight``: each document's words, weighed by how few documents hold them.

    A document is all rows with the same ``document``; null texts add nothing.
    ``weight`` is ``cnt * ln(N / docs)`` over the N documents that hold a word.
    The texts are tokenized once; what follows reads the stored counts.
    """
    held = df.where(F.col(text).isNotNull()).select(document, F.explode(words(text)).alias("word"))
    counts = stash(held.groupBy(document, "word").agg(F.count(F.lit(1)).alias("cnt")), "document-words")
    n = counts.select(document).distinct().count()
    docs = counts.groupBy("word").agg(F.count(F.lit(1)).alias("docs"))
    weight = F.col("cnt") * F.ln(F.lit(n) / F.col("docs"))
    return counts.join(docs, "word").select(document, "word", "cnt", "docs", weight.alias("weight"))


def document_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of each word in each document of the text lines."""
    return keywords_of(read_table(spark, tables_dir, "text_lines"), "doc_name", "line")


def phrases_of(lines: DataFrame, items: str = "tokens", least_score: float = 10.83) -> DataFrame:
    """``word, next_word, cnt, expected, score``: neighbors that stand together more often than chance.

    ``expected`` is the number of such pairs if the second word didn't depend on
    the first; ``score`` is the log-likelihood ratio of that assumption. Pairs
    seen once, no more than expected or with a score below ``least_score``
    (10.83: one chance in a thousand) are left out.
    """
    counts = stash(line_pair_counts(lines, items, "window", 1), "adjacent-words")
    n = F.lit(float(counts.agg(F.sum("cnt")).first()[0] or 0))
    firsts = counts.groupBy("item").agg(F.sum("cnt").cast("double").alias("a"))
    seconds = counts.groupBy("neighbor").agg(F.sum("cnt").cast("double").alias("b"))
    a, b, both = F.col("a"), F.col("b"), F.col("cnt").cast("double")

    def part(seen, row, column):
        return F.when(seen > 0, seen * F.ln(seen / (row * column / n))).otherwise(0.0)

    score = 2 * (part(both, a, b) + part(a - both, a, n - b) + part(b - both, n - a, b) + part(n - a - b + both, n - a, n - b))
    scored = counts.where("cnt >= 2").join(firsts, "item").join(seconds, "neighbor").select(
        F.col("item").alias("word"), F.col("neighbor").alias("next_word"), "cnt", (a * b / n).alias("expected"), score.alias("score")
    )
    return scored.where((F.col("cnt") > F.col("expected")) & (F.col("score") >= least_score))


def text_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word pairs of the text lines to be treated as one term."""
    return phrases_of(_lines(spark, tables_dir))


def text_pair_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each later word among those following a word before it recurs in its line."""
    return line_frequencies(_lines(spark, tables_dir))


def text_window_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each word among the next three words after a word, as pair rows."""
    return normalize(line_pair_counts(_lines(spark, tables_dir), "tokens", "window", 3))


def next_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bigram conditional frequencies within lines."""
    return normalize(line_pair_counts(_lines(spark, tables_dir), "tokens", "window", 1))


def text_hybrid_stripes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Following-word distributions, each line cut after its first recurring word."""
    return frequency_stripes(line_pair_counts(_lines(spark, tables_dir), "tokens", "halt_on_repeat"))


def next_word_top_k(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Each word's ``k`` most frequent next words, with their shares."""
    return top_k(next_word_frequencies(spark, tables_dir), k)


def document_window_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each word among the next three words, over lines of documents."""
    lines = text_sequences(read_table(spark, tables_dir, "documents"), "text")
    return window_frequencies(lines, "tokens", 3)


def line_fanout_of(df: DataFrame, key: str = "line_id", text: str = "line") -> DataFrame:
    """Per non-null text value: tokens and co-occurrences per neighbor rule.

    Counts are summed over the value's lines; blank values give zeros. All of
    it is worked out within the row, so nothing is shuffled.
    """
    ordered = F.transform(split_lines(text), lambda line: sorted_occurrences(words(line)))
    per_line = F.transform(ordered, lambda srt: line_fanout(srt))
    names = ("tokens", "until_repeat", "window", "halt_on_repeat")
    zero = F.struct(*[F.lit(0).cast("long").alias(c) for c in names])
    total = F.aggregate(
        per_line, zero, lambda a, b: F.struct(*[(a[c] + b[c]).alias(c) for c in names])
    )
    sums = df.where(F.col(text).isNotNull()).select(key, total.alias("_s"))
    return sums.select(
        key, "_s.tokens", "_s.until_repeat", F.col("_s.window").alias("window3"), "_s.halt_on_repeat"
    )


def line_fanout_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text line: tokens and co-occurrences per neighbor rule."""
    return line_fanout_of(read_table(spark, tables_dir, "text_lines"))


def top_words_of(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent words (ties by word), from exact counts.

    Spark keeps the top ``k`` of each task and merges them, so only
    ``k`` rows per task travel.
    """
    return (
        counts.orderBy(F.desc("cnt"), F.asc("word"))
        .limit(int(k))
        .select("word", F.col("cnt").cast("long").alias("cnt_est"))
    )


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words of the text lines and their counts."""
    return top_words_of(word_count(spark, tables_dir), k)


def _tokenized(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "text_lines").where(F.col("line").isNotNull())
    return lines.select("line_id", tokens_of("line", mode).alias("tokens"))


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, tokens``: words on runs of common whitespace."""
    return _tokenized(spark, tables_dir, "words")


def tokenize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, tokens``: a cut at every whitespace character."""
    return _tokenized(spark, tables_dir, "whitespace")


def tokenize_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, tokens``: a cut at every space."""
    return _tokenized(spark, tables_dir, "space")


def write_counts(
    spark: SparkSession, tables_dir: str, num_files: int = 1, mode: str = "errorifexists"
) -> DataFrame:
    """Writes the word counts of text lines as text; returns the lines read back."""
    counts = word_count(spark, tables_dir)
    path = scratch_path(spark, "counts")
    write_count_lines(counts, path, num_files, mode)
    return spark.read.text(path).select(F.col("value").alias("line"))

