"""Language identification that weighs the text, what is declared about it and where it comes from."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from trailmap.llm.wordhash import text_blocks
from trailmap.operators.chunks import stash
from trailmap.sources.tables import read_table

#: Texts per declared language that the letter model is fitted on, in the mean.
FIT_TEXTS = 300
#: Texts of 200 to 20,000 characters serve if a language has so many; else all its texts do, up to 20,000 characters of each.
ENOUGH_TEXTS = 5
LONGEST_EXAMPLE = 20_000
BUCKETS = 1 << 14
#: Languages scored at once, so that memory doesn't grow with their number.
LANGUAGES_AT_ONCE = 8
#: Neighboring letters depend on each other, so each counts as this share of an independent observation.
TEMPER = 0.1
#: Weight of the wider group (host, suffix, all) in a narrower group's prior, in texts.
SMOOTHING = 20.0
#: The least probability that the text and its surroundings must give the chosen language.
LEAST_PROBABILITY = 0.6

_BYTE = np.arange(256, dtype=np.uint8)
_LETTER = ((_BYTE | 32) >= 97) & ((_BYTE | 32) <= 122) | (_BYTE >= 128)
#: Letters in lower case; everything else is one sign, so that marks and digits carry no evidence.
_FOLD = np.where(_LETTER, np.where(_BYTE < 128, _BYTE | 32, _BYTE), 32).astype(np.int32)


def _trigrams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each run of three folded bytes, and whether it holds a letter pair."""
    folded = _FOLD[data]
    code = (folded[:-2] * 961 + folded[1:-1] * 31 + folded[2:]) & (BUCKETS - 1)
    return code, (folded[1:-1] != 32) & ((folded[:-2] != 32) | (folded[2:] != 32))


def fit_letters(texts: Iterable[tuple[str, str]]) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of each trigram bucket in each, the last column being noise.

    ``texts`` are (language, text) in any order; only their counts are held.
    """
    seen: dict[str, np.ndarray] = {}
    for name, text in texts:
        code, counted = _trigrams(np.frombuffer(f" {text} ".encode(), np.uint8))
        np.add.at(seen.setdefault(name, np.zeros(BUCKETS, np.int32)), code[counted], 1)
    names = sorted(seen)
    counts = np.full((BUCKETS, len(names) + 1), 0.5)
    for k, name in enumerate(names):
        counts[:, k] += seen[name]
    share = counts / counts.sum(axis=0)
    share[:, -1] = 1 / BUCKETS
    return names, np.log(share).astype(np.float32)


def _score(batches: Iterator[pa.RecordBatch], weights: np.ndarray, text: int) -> Iterator[pa.RecordBatch]:
    """Adds ``evidence``: per language (and noise) the tempered log-likelihood of the text's letters."""
    for batch in batches:
        found = np.zeros((batch.num_rows, weights.shape[1]))
        for first, last, data, offsets in text_blocks(batch.column(text)):
            if len(data) < 3:
                continue
            code, counted = _trigrams(data)
            for end in offsets[1:-1]:  # no trigram spans two texts
                counted[max(0, end - 2) : end] = False
            places = np.flatnonzero(counted)
            code, bounds = code[places], np.searchsorted(places, offsets)
            for k in range(0, weights.shape[1], LANGUAGES_AT_ONCE):
                some = weights[:, k : k + LANGUAGES_AT_ONCE]
                total = np.zeros((len(places) + 1, some.shape[1]))
                np.cumsum(some[code], axis=0, dtype=np.float64, out=total[1:])
                found[first:last, k : k + LANGUAGES_AT_ONCE] = np.diff(total[bounds], axis=0)
        evidence = pa.FixedSizeListArray.from_arrays(pa.array((TEMPER * found).ravel()), weights.shape[1])
        others = [batch.column(i) for i in range(batch.num_columns) if i != text]
        names = [x for i, x in enumerate(batch.schema.names) if i != text]
        yield pa.RecordBatch.from_arrays([*others, evidence.cast(pa.list_(pa.float64()))], [*names, "evidence"])


def _best(scores: Column, names: list[str]) -> Column:
    """The name with the largest score, the first on a tie."""
    return F.element_at(F.array(*map(F.lit, names)), F.array_position(scores, F.array_max(scores)).cast("int"))


def identify_languages(texts: DataFrame, fit_texts: int = FIT_TEXTS) -> DataFrame:
    """``texts`` (``id, text, declared, host, suffix``) with ``language``, ``probability`` and ``text_language`` for ``text``.

    1. Letter trigrams: a naive Bayes model, fitted on about ``fit_texts``
       texts for each declared language, however rare, gives every whole text
       a likelihood per language and one for letter noise. ``en``, ``en-US`` and
       ``EN_gb`` declare one language.
    2. Grouped counts over all rows give, per language, how often each label is
       declared, and a prior for each host, smoothed with that of its address
       suffix, which is smoothed with that of all texts.
    3. The posterior is the product of likelihood, declaration and prior.

    ``language`` is ``und`` if noise explains the letters best, if the text
    holds no letters (null and empty texts too), or if no language reaches the
    least probability. Null declarations, hosts and suffixes add no evidence.
    Repeated rows get equal answers; an empty table, or one that declares no
    language, gives ``und`` for every row.
    """
    code = F.lower(F.regexp_extract("declared", "^[^-_]+", 0))
    declared = texts.select("text", code.alias("declared")).where("declared <> '' and length(text) > 0")
    usual = F.length("text").between(200, LONGEST_EXAMPLE)
    by_label = declared.groupBy("declared").agg(F.count_if(usual).alias("usual"), F.count(F.lit(1)).alias("all")).collect()
    scarce = [r["declared"] for r in by_label if r["usual"] < ENOUGH_TEXTS]
    shares = {r["declared"]: min(1.0, fit_texts / (r["usual"] if r["usual"] >= ENOUGH_TEXTS else r["all"])) for r in by_label}
    examples: Iterable[tuple[str, str]] = ()
    if shares:
        chosen = declared.where(usual | F.col("declared").isin(scarce) if scarce else usual).sampleBy("declared", shares, seed=11)
        examples = chosen.select("declared", F.substring("text", 1, LONGEST_EXAMPLE)).toLocalIterator()
    names, weights = fit_letters(examples)
    columns = ["id", "declared", "host", "suffix"]
    schema = texts.select(*columns).schema.add("evidence", ArrayType(DoubleType()))
    scored = texts.select(*columns, "text").mapInArrow(partial(_score, weights=weights, text=4), schema)
    best = _best(F.col("evidence"), [*names, "und"])
    letters = F.array_min("evidence") < 0
    scored = stash(scored.withColumn("text_language", F.when(letters, best).otherwise("und")), "letter-evidence")
    if not names:
        return scored.select("*", F.lit("und").alias("language"), F.lit(0.0).alias("probability"))

    n = len(names)
    sums = [F.count(F.when(F.col("text_language") == x, 1)).cast("double") for x in names]
    overall = list(scored.agg(*sums).first())

    def tally(*by: str) -> DataFrame:
        return scored.groupBy(*by).agg(F.array(*sums).alias("seen"))

    def smoothed(wider: Column) -> Column:
        total = F.aggregate("seen", F.lit(0.0), lambda a, x: a + x)
        return F.zip_with("seen", wider, lambda own, share: (own + SMOOTHING * share) / (total + SMOOTHING))

    everywhere = F.array(*[F.lit((x + 1) / (sum(overall) + n)) for x in overall])
    suffixes = tally("suffix").select("suffix", smoothed(everywhere).alias("wider"))
    hosts = tally("host", "suffix").where("host is not null").alias("h")
    hosts = hosts.join(suffixes.alias("s"), F.col("h.suffix").eqNullSafe(F.col("s.suffix")))
    hosts = hosts.select("h.host", "h.suffix", smoothed(F.col("wider")).alias("prior"))
    seen = F.array(*map(F.lit, overall))
    labels = tally("declared").where("declared is not null")
    labels = labels.select("declared", F.zip_with("seen", seen, lambda x, y: (x + 1) / (y + n)).alias("said"))

    flat = F.array(*[F.lit(1.0)] * n)
    joined = (
        scored.alias("t")
        .join(hosts.alias("h"), F.col("t.host").eqNullSafe(F.col("h.host")) & F.col("t.suffix").eqNullSafe(F.col("h.suffix")), "left")
        .join(labels.alias("l"), F.col("t.declared") == F.col("l.declared"), "left")
        .select("t.*", F.coalesce("prior", flat).alias("prior"), F.coalesce("said", flat).alias("said"))
    )
    fused = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.get("evidence", i) + F.log(F.get("prior", i)) + F.log(F.get("said", i)))
    joined = joined.withColumn("fused", fused)
    top = F.array_max("fused")
    sure = 1 / F.aggregate("fused", F.lit(0.0), lambda a, x: a + F.exp(x - top))
    known = (F.col("text_language") != "und") & (sure >= LEAST_PROBABILITY)
    return joined.select(
        *columns,
        "text_language",
        F.when(known, _best(F.col("fused"), names)).otherwise("und").alias("language"),
        F.when(F.col("text_language") != "und", sure).otherwise(0.0).alias("probability"),
    )


def with_known_language(docs: DataFrame, declared: str, host: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the documents whose language is ``und``; a row without an id stays."""
    found = identify_languages(_evidence(docs, id_column, text_column, declared, host))
    unknown = found.where("language = 'und'").select(F.col("id").alias(id_column)).distinct()
    return docs.join(unknown, id_column, "left_anti").select(*docs.columns)


def _evidence(docs: DataFrame, id_column: str, text_column: str, declared: str, host: str) -> DataFrame:
    return docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.col(declared).alias("declared"),
        F.col(host).alias("host"),
        F.lit(None).cast("string").alias("suffix"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each text of ``documents``: its ``lang`` is the declaration, its source the host."""
    texts = _evidence(read_table(spark, sf_dir, "documents"), "doc_id", "text", "lang", "source")
    return identify_languages(texts).drop("suffix").withColumnRenamed("id", "doc_id").withColumn("kept", F.col("language") != "und")


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each page of ``pages``, from its text, its markup's ``lang``, its host and the host's last part."""
    host = F.lower(F.regexp_extract("url", r"://([^/?#:]+)", 1))
    found = read_table(spark, sf_dir, "pages").select(
        F.col("page_id").alias("id"),
        F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>", " "), r"<[^>]*>", " ").alias("text"),
        F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html[^>]*?\blang=[\"']?([a-z]+)", 1)), F.lit("")).alias("declared"),
        F.nullif(host, F.lit("")).alias("host"),
        F.nullif(F.regexp_extract(host, r"\.([^.]+)$", 1), F.lit("")).alias("suffix"),
    )
    return identify_languages(found).withColumnRenamed("id", "page_id")
