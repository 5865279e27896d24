"""Frequencies counted at their anchors equal a brute-force count, and shuffle no pairs."""

import random
from collections import Counter

import pytest

from tests import brute
from trailmap.plans.jobs import pair_frequencies


def _sequences():
    rng = random.Random(5)
    return [[rng.choice("abcdefgh") for _ in range(rng.randrange(30))] for _ in range(40)] + [[], ["a"], ["a", "a"]]


def test_basket_line_pairs_are_not_shuffled(spark):
    df = spark.createDataFrame([("a b c a b",), ("c  a",), (None,), ("",)], "line string")
    found = pair_frequencies(df)
    got = {(r.item, r.neighbor): r.cnt for r in found.collect()}
    lines = (["a", "b", "c", "a", "b"], ["c", "", "a"])
    assert got == Counter((a, b) for s in lines for _, a, b in brute.pairs(s, "until_repeat"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [x for x in plan.splitlines() if "Exchange" in x and "neighbor" in x]
