"""Rule-based quality filtering as a short-circuit cascade of SQL expressions."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.sources.tables import read_table

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Rows on which the cascade measures its rules, on average; their number
#: doesn't grow with the table. The order affects only speed, never a verdict.
SAMPLE_ROWS = 500
#: Times below this can't be told apart from noise.
LEAST_SECONDS = 0.005


@dataclass(frozen=True)
class Rule:
    """Rejects the texts for which ``rejects`` is true, given a text's measures by name (see :func:`measures`)."""

    name: str
    rejects: Callable[[dict[str, Column]], Column]


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def text_words(text: Column) -> Column:
    """The runs of characters other than space, \\t, \\n, \\v, \\f and \\r, in order."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def without(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are none of ``characters``."""
    return F.length(F.translate(text, characters, ""))


def duplicate_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0)
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """Words covered by runs of ``width`` words that occur at least twice in the text.

    The runs are sorted by hash, so equal ones lie side by side; the places of
    the repeated runs are sorted again and their overlaps counted once. The
    time grows as n log n, also for a text that repeats one word.
    """

    def runs(w: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(w) - width)
        return F.sort_array(
            F.transform(places, lambda i: F.struct(F.xxhash64(*[F.get(w, i + k) for k in range(width)]).alias("run"), i.alias("at")))
        )

    def repeated(r: Column) -> Column:
        twice = F.filter(r, lambda x, k: (F.get(r, k - 1)["run"] == x["run"]) | (F.get(r, k + 1)["run"] == x["run"]))
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, k: F.least(F.lit(width), F.coalesce(F.get(at, k + 1) - x, F.lit(width))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    counted = _let(_let(_let(words, runs), repeated), covered)
    return F.when(F.size(words) >= width, counted).otherwise(0)


def measures(text: Column, words: Column) -> dict[str, Column]:
    """What rules can ask of a text; Spark computes only the measures that a rule uses, when it comes to that rule."""
    return {
        "n_words": F.size(words),
        "word_chars": without(text, SPACES),
        "n_symbols": F.length(text) - without(text, SYMBOLS),
        "n_dup_lines": duplicate_lines(text),
        "n_repeat_words": repeated_window_words(words),
        "n_lines": F.size(F.split(text, "\n")),
        "n_exclamations": F.length(text) - without(text, "!"),
    }


BASE_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
BASE_RULES = [
    Rule("few words", lambda m: m["n_words"] < 50),
    Rule("repetition", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
]
#: Rules beyond length and repetition, for running text of any language.
CONTENT_RULES = [
    Rule("symbols", lambda m: 5 * m["n_symbols"] > m["n_words"]),
    Rule("word length", lambda m: ~m["word_chars"].between(2 * m["n_words"], 20 * m["n_words"])),
    Rule("duplicate lines", lambda m: 3 * m["n_dup_lines"] > m["n_lines"]),
    Rule("exclamation", lambda m: 2 * m["n_exclamations"] > m["n_words"]),
]


def _cascade(rules: list[Rule], known: dict[str, Column]) -> Column:
    """False from the first rule that rejects, after which Spark evaluates no other; else true."""
    verdict = F.when(F.lit(False), False)
    for rule in rules:
        verdict = verdict.when(rule.rejects(known), False)
    return verdict.otherwise(True)


def passes(text_column: str, rules: list[Rule]) -> Column:
    """Whether a text passes ``rules``, each of which computes its own measures."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return _let(text_words(text), lambda words: _cascade(rules, measures(text, words)))


def ordered_rules(docs: DataFrame, text_column: str, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by falling share of rejected rows per second of work, measured on a sample of ``docs``.

    A rule's work is the time it takes beyond a run without rules. With an
    empty sample the given order stays.
    """
    fraction = min(1.0, sample_rows / max(1, docs.count()))
    sample = docs.select(text_column).sample(fraction, seed=7).persist()

    def run(tried: list[Rule]) -> tuple[float, float]:
        share = sample.agg(F.avg((~passes(text_column, tried)).cast("int")))
        share.first()  # compiles the plan, so that the next run shows the rule's own work
        began = time.perf_counter()
        return share.first()[0], time.perf_counter() - began

    try:
        if not sample.count():
            return rules
        _, idle = run([])
        worth = {rule.name: share / max(LEAST_SECONDS, took - idle) for rule in rules for share, took in [run([rule])]}
        return sorted(rules, key=lambda rule: -worth[rule.name])
    finally:
        sample.unpersist()


def good_texts(docs: DataFrame, text_column: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with their columns as they are.

    All rules, those on length and repetition included, form one cascade, and a
    text's costlier measures are computed only if no earlier rule rejects it.
    """
    ordered = ordered_rules(docs, text_column, BASE_RULES + (CONTENT_RULES if rules is None else rules))
    return docs.where(passes(text_column, ordered))


def judge_quality(docs: DataFrame, text_column: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """``docs`` with ``measures``, ``base_failed`` and ``kept``, in place of any columns of these names.

    The base rules reject texts of fewer than 50 words and texts more than
    half of whose words lie in repeated three-word runs. The other rules
    (``CONTENT_RULES`` unless given) follow as a cascade that ends at the first
    rejection; the rules that reject most per second of work, as measured on a
    sample, come first. Where only the verdict matters, :func:`good_texts`
    saves the measures too.

    Null and blank texts have no words and fail the base rule. A rule that
    gives null doesn't reject. Every row is judged by itself, so repeated rows
    get equal verdicts, and an empty table gives an empty result.
    """
    ordered = ordered_rules(docs, text_column, CONTENT_RULES if rules is None else rules)
    text = F.coalesce(F.col(text_column), F.lit(""))

    def counts(words: Column) -> Column:
        found = measures(text, words)
        return F.struct(*[found[name].cast("long").alias(name) for name in BASE_MEASURES])

    def verdicts(m: Column) -> Column:
        known = measures(text, F.array()) | {name: m[name] for name in BASE_MEASURES}
        failed = ~_cascade(BASE_RULES, known)
        return F.struct(m.alias("measures"), failed.alias("base_failed"), (~failed & _cascade(ordered, known)).alias("kept"))

    judged = _let(_let(text_words(text), counts), verdicts)
    names = ["measures", "base_failed", "kept"]
    rest = [F.col(f"`{name}`") for name in docs.columns if name not in names]
    return docs.select(*rest, judged.alias("judged")).select(*rest, *[F.col("judged")[name].alias(name) for name in names])


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The measures and the verdict for each text of ``documents``."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return judge_quality(docs).select("doc_id", "measures.*", "base_failed", "kept")
