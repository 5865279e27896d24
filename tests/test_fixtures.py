"""Small hand-checked inputs for the tokenizers, jobs and sinks."""

import pytest

from trailmap.functions.tokenize import tokens
from trailmap.functions.format import pair_line, stripe_line
from trailmap.plans.jobs import (
    hybrid_frequencies,
    pair_frequencies,
    relative_frequencies,
    stripe_frequencies,
)
from trailmap.plans.text import word_count_of

SENTENCE = "this is a good good student , this is a bad bad engineer"
BASKETS = ["38 39 48 49 ", "39 48 89 ", "50 51 52 53 54 55 56 57 58 ", "90 91 92 93 94 "]


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def _pairs(df):
    return {(r.item, r.neighbor): r.rel_freq for r in df.collect()}


def _stripes(df):
    return {r.item: dict(r.stripe) for r in df.collect()}


def test_word_count_golden(spark):
    got = {r.word: r.cnt for r in word_count_of(_lines(spark, [SENTENCE]), "line").collect()}
    assert got == {",": 1, "a": 2, "bad": 2, "engineer": 1, "good": 2, "is": 2,
                   "student": 1, "this": 2}


@pytest.mark.parametrize(
    "line, words, whitespace, space",
    [
        ("a  b", ["a", "b"], ["a", "", "b"], ["a", "", "b"]),
        (" a b ", ["a", "b"], ["", "a", "b"], ["", "a", "b"]),
        ("a\tb c", ["a", "b", "c"], ["a", "b", "c"], ["a\tb", "c"]),
        ("a b\t", ["a", "b"], ["a", "b"], ["a", "b\t"]),
        ("a\x0bb", ["a\x0bb"], ["a", "b"], ["a\x0bb"]),
        ("", [], [""], [""]),
        ("  ", [], [], []),
        ("a b\r", ["a b"], ["a b"], ["a b\r"]),
        (" \t\n", [], [], ["", "\t\n"]),
    ],
)
def test_tokenizers(spark, line, words, whitespace, space):
    row = _lines(spark, [line]).select(
        tokens("line", "words").alias("w"),
        tokens("line", "whitespace").alias("ws"),
        tokens("line", "space").alias("sp"),
    ).first()
    assert (row.w, row.ws, row.sp) == (words, whitespace, space)


def test_unknown_tokenizer():
    with pytest.raises(ValueError):
        tokens("line", "commas")


def test_basket_pairs(spark):
    got = _pairs(pair_frequencies(_lines(spark, BASKETS)))
    assert len(got) == 54
    assert got[("38", "39")] == pytest.approx(1 / 3)
    assert got[("39", "48")] == 0.5 and got[("39", "49")] == 0.25
    assert got[("50", "58")] == 1 / 8 and got[("57", "58")] == 1.0
    assert not any(a in {"49", "58", "89", "94"} for a, _ in got)


def test_basket_stripes_and_hybrid(spark):
    stripes = _stripes(stripe_frequencies(_lines(spark, BASKETS)))
    assert len(stripes) == 15
    assert stripes["50"] == {"51": 1 / 3, "52": 1 / 3, "53": 1 / 3}
    assert stripes["39"] == {"48": 0.5, "49": 0.25, "89": 0.25}
    hybrid = _stripes(hybrid_frequencies(_lines(spark, BASKETS)))
    pairs = _pairs(pair_frequencies(_lines(spark, BASKETS)))
    flat = {(a, b): f for a, m in hybrid.items() for b, f in m.items()}
    assert flat == pairs


def test_sink_lines(spark):
    pairs = pair_frequencies(_lines(spark, BASKETS))
    lines = {r.v for r in pairs.select(pair_line().alias("v")).collect()}
    assert "39 48\t0.5" in lines and "57 58\t1.0" in lines
    stripes = stripe_frequencies(_lines(spark, BASKETS))
    text = {r.v for r in stripes.select(stripe_line().alias("v")).collect()}
    assert "39\t<(48,0.5)(49,0.25)(89,0.25)>" in text


def test_repeats_counts(spark):
    lines = _lines(spark, ["x a b a c b", "a a b"])
    n1 = pair_frequencies(lines).collect()
    cnt = {(r.item, r.neighbor): r.cnt for r in n1}
    assert cnt == {("x", "a"): 2, ("x", "b"): 2, ("x", "c"): 1, ("a", "b"): 3, ("a", "c"): 1,
                   ("b", "a"): 1, ("b", "c"): 1, ("c", "b"): 1}
    n3 = relative_frequencies(lines, method="Hybrid").collect()
    cnt3 = {(r.item, r.neighbor): r.cnt for r in n3}
    assert cnt3 == {("x", "a"): 2, ("x", "b"): 2, ("x", "c"): 1, ("a", "b"): 1}
    n2 = relative_frequencies(lines, method="Stripe").collect()
    cnt2 = {(r.item, r.neighbor): r.cnt for r in n2}
    assert cnt2 == {("x", "a"): 2, ("x", "b"): 1, ("a", "b"): 4, ("a", "a"): 2, ("a", "c"): 2,
                    ("b", "a"): 1, ("b", "b"): 1, ("b", "c"): 1, ("c", "b"): 1}


def test_sentence_pair_totals(spark):
    lines = _lines(spark, [SENTENCE])
    totals = {}
    for method, expect in (("PairCoocur", 52), ("Stripe", 33), ("Hybrid", 6)):
        rows = relative_frequencies(lines, method=method).collect()
        totals[method] = sum(r.cnt for r in rows)
        assert totals[method] == expect


def test_short_lines_add_nothing(spark):
    lines = spark.createDataFrame([("",), ("   ",), ("a",), (None,)], "line string")
    assert pair_frequencies(lines).count() == 0
    assert hybrid_frequencies(lines).count() == 0
    assert stripe_frequencies(lines).count() == 0


@pytest.mark.parametrize(
    "method, line, expect",
    [
        ("PairCoocur", "a !", {"!": 1.0}),
        ("PairCoocur", "a ! b", {"!": 0.5, "b": 0.5}),
        ("PairCoocur", "a * b", {"*": 0.5, "b": 0.5}),
        ("Stripe", "a 12:30 b", {"12:30": 0.5, "b": 0.5}),
        ("Stripe", "a b,c d", {"b,c": 0.5, "d": 0.5}),
        ("Hybrid", "a b,c d", {"b,c": 0.5, "d": 0.5}),
        ("Hybrid", "a  b", {"": 0.5, "b": 0.5}),
        ("Hybrid", "a", {}),
    ],
)
def test_special_items_are_ordinary(spark, method, line, expect):
    rows = relative_frequencies(_lines(spark, [line]), method=method).collect()
    assert {r.neighbor: r.rel_freq for r in rows if r.item == "a"} == expect


def test_bad_method_and_window(spark):
    lines = _lines(spark, BASKETS)
    with pytest.raises(ValueError):
        relative_frequencies(lines, method="Pairs")
    with pytest.raises(ValueError):
        relative_frequencies(lines, method="Stripe", neighborhood="nearby")
    with pytest.raises(ValueError):
        stripe_frequencies(lines, window=0)


def test_neighborhood_override(spark):
    lines = _lines(spark, ["x a b a c b"])
    rows = relative_frequencies(lines, method="Hybrid", neighborhood="until_repeat").collect()
    assert sum(r.cnt for r in rows) == 11
