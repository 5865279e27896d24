"""Allows or blocks addresses: by a list of rules, and beyond it by what labelled addresses have in common."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.operators.chunks import stash
from trailmap.sources.tables import read_table

#: Examples that a mined rule needs, however many there are in all.
LEAST_EXAMPLES = 5
LEAST_CONFIDENCE = 0.9


@dataclass(frozen=True)
class AddressRule:
    """A verdict on a host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    AddressRule("allow", "com", "/"),
    AddressRule("block", "example.com", "/en/"),
    AddressRule("allow", "www.example.com", "/en/"),
    AddressRule("block", "net", "/es/"),
    AddressRule("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def address_tokens(host: Column, path: Column) -> Column:
    """The distinct labels of the host and words of the path, without numbers, in order."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    words = F.transform(F.split(F.lower(path), r"[^\p{L}]+"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, words), lambda x: ~x.endswith(":"))))


def token_classes(labelled: DataFrame) -> DataFrame:
    """``token, class``: tokens that always occur together in ``labelled``, named by the first of them.

    ``labelled`` holds ``row, tokens``. Tokens of fewer than LEAST_EXAMPLES rows
    have no class. A long path that several addresses share becomes one item, not
    a combination of all its words.
    """
    held = labelled.select("row", F.explode("tokens").alias("token"))
    # Equal counts and sums of scrambled row numbers stand for equal sets of rows.
    rows = F.sum(F.xxhash64("row").cast("decimal(38,0)")).alias("rows")
    marked = held.groupBy("token").agg(F.count(F.lit(1)).alias("n"), rows).where(F.col("n") >= LEAST_EXAMPLES)
    return marked.join(marked.groupBy("n", "rows").agg(F.min("token").alias("class")), ["n", "rows"]).select("token", "class")


def in_classes(tokens: DataFrame, classes: DataFrame) -> DataFrame:
    """``tokens, classes``: the classes that a set of tokens has a member of; sets without one are left out."""
    met = tokens.select("tokens", F.explode("tokens").alias("token")).join(classes, "token")
    return met.groupBy("tokens").agg(F.array_sort(F.collect_set("class")).alias("classes"))


def mined_rules(labelled: DataFrame) -> DataFrame:
    """``tokens, verdict, confidence, support``: combinations of tokens that go with one verdict.

    ``labelled`` has ``tokens`` and ``verdict``. Spark's FP-growth finds the
    frequent combinations; a rule stays if its confidence and support suffice
    and no shorter rule for the same verdict is as sure.
    """
    label = F.concat(F.lit("verdict:"), F.col("verdict"))
    baskets = labelled.select(F.array_append("tokens", label).alias("items"))
    n = baskets.count()
    if not n:
        return labelled.select("tokens", "verdict", F.lit(1.0).alias("confidence"), F.lit(1.0).alias("support"))
    support = min(1.0, (LEAST_EXAMPLES - 0.5) / n)  # times n, it is rounded up to whole examples
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=LEAST_CONFIDENCE).fit(baskets)
    found = model.associationRules.select(
        F.array_sort("antecedent").alias("tokens"),
        F.regexp_extract(F.col("consequent")[0], "^verdict:(.*)$", 1).alias("verdict"),
        "confidence",
        "support",
    )
    found = stash(found.where("verdict <> ''"), "address-rules")
    part = F.explode(F.filter(_subsets(F.col("tokens")), lambda x: F.size(x) < F.size("tokens"))).alias("part")
    wider = found.select("tokens", "verdict", "confidence", part).alias("r")
    wider = wider.join(found.alias("s"), (F.col("part") == F.col("s.tokens")) & (F.col("r.verdict") == F.col("s.verdict")))
    needless = wider.where("s.confidence >= r.confidence").select("r.tokens", "r.verdict").distinct()
    return found.join(needless, ["tokens", "verdict"], "left_anti")


def _subsets(tokens: Column) -> Column:
    """All subsets but the empty one of a short array, each in the array's order."""
    return F.filter(
        F.aggregate(
            tokens,
            F.array(F.array().cast("array<string>")),
            lambda made, x: F.concat(made, F.transform(made, lambda y: F.array_append(y, x))),
        ),
        lambda x: F.size(x) > 0,
    )


def match_rules(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """``tokens, mined``: the verdict of the surest rule all of whose tokens an address has.

    An inverted index from token to rules finds the rules that share a token;
    those that meet as many of an address's tokens as they have apply. Of
    equally sure rules the better supported wins, then ``block``.
    """
    keyed = rules.withColumn("rule", F.concat_ws(" ", "tokens")).withColumn("size", F.size("tokens"))
    index = keyed.select(F.explode("tokens").alias("token"), "rule", "size", "verdict", "confidence", "support")
    asked = tokens.select("tokens", F.explode("tokens").alias("token"))
    met = asked.join(index, "token").groupBy("tokens", "rule", "size", "verdict", "confidence", "support")
    whole = met.agg(F.count(F.lit(1)).alias("n")).where("n = size")
    surest = F.max(F.struct("confidence", "support", F.col("verdict")))
    return whole.groupBy("tokens").agg(surest.alias("best")).select("tokens", F.col("best.verdict").alias("mined"))


def judge_addresses(pages: DataFrame, labelled: DataFrame, rules: tuple[AddressRule, ...] = RULES, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """``<id>, host, path, rule, verdict`` for every row of ``pages``.

    The longest rule that fits decides. For the other addresses, combinations
    of tokens that nearly always go with one verdict are mined from
    ``labelled`` (``url, verdict``) and applied. Where none applies, the
    address is allowed; so are null urls and those without ``://``.

    Each distinct set of tokens is judged once. Repeated rows get equal
    verdicts; an empty table gives an empty result.
    """
    host, path = host_of(F.col(url_column)), path_of(F.col(url_column))
    rows = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        own = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        fits = own & F.col("path").startswith(rule.path)
        name, verdict = F.when(fits, rule.name).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    rows = rows.select("*", name.alias("rule"), verdict.alias("listed"), address_tokens(F.col("host"), F.col("path")).alias("tokens"))
    rows = stash(rows, "addresses")
    known = labelled.where("verdict is not null").select(address_tokens(host_of(F.col("url")), path_of(F.col("url"))).alias("tokens"), "verdict")
    known = stash(known.withColumn("row", F.monotonically_increasing_id()), "labelled-addresses")
    classes = stash(token_classes(known), "token-classes")
    # Everything from here on speaks of classes: an address has one if it has any of its tokens.
    known = known.join(in_classes(known.select("tokens").distinct(), classes), "tokens")
    mined = mined_rules(known.select(F.col("classes").alias("tokens"), "verdict"))
    asked = stash(in_classes(rows.where("listed is null").select("tokens").distinct(), classes), "asked-addresses")
    judged = match_rules(asked.select(F.col("classes").alias("tokens")).distinct(), mined)
    judged = asked.join(judged.withColumnRenamed("tokens", "classes"), "classes").select("tokens", "mined")
    decided = F.coalesce("listed", "mined", F.lit("allow"))
    open_rows = rows.where("listed is null").join(judged, "tokens", "left")
    closed = rows.where("listed is not null").withColumn("mined", F.lit(None).cast("string"))
    return closed.unionByName(open_rows).select(id_column, "host", "path", "rule", decided.alias("verdict"))


def page_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts on the address of each page of ``pages``.

    The number that ends an address's path names the document that the page
    shows; the pages of documents that ``labels`` calls toxic or of low quality
    are examples to block.
    """
    pages = read_table(spark, sf_dir, "pages")
    shown = F.try_to_number(F.regexp_extract(path_of(F.col("url")), r"/(\d{1,18})[^/]*/?$", 1), F.lit("9" * 18)).cast("long")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.when(bad, "block").otherwise("allow").alias("verdict"))
    return judge_addresses(pages, pages.select("url", shown.alias("doc_id")).join(labels, "doc_id"))
