"""Neighbor rules on sequences that lie whole in one row."""

import os
from collections import Counter

import pytest

from tests import brute
from tests.test_neighbors import _random_seqs
from trailmap.operators.lines import line_pair_counts
from trailmap.operators.neighbors import RULES
from trailmap.plans import jobs, text


@pytest.mark.parametrize("rule", RULES)
def test_counts_match_brute_force(spark, rule):
    seqs = _random_seqs(41) | {100: ["a"], 101: ["a", "a"], 102: ["", "b", ""], 103: ["b"] * 2000 + ["c"]}
    rows = [(t,) for t in seqs.values()] + [(None,)]
    got = line_pair_counts(spark.createDataFrame(rows, "tokens array<string>"), "tokens", rule, 3)
    expect = Counter((a, b) for _, _, a, b in brute.all_pairs(seqs, rule, 3))
    assert {(r.item, r.neighbor): r.cnt for r in got.collect()} == dict(expect)


def test_fanout_matches_brute_force(spark):
    values = ["", " ", "a", "a a", "a b c d e", "a b a c b", "x a\nx x a b\r\n\rb", "a b c c d a " * 60, None]
    df = spark.createDataFrame(list(enumerate(values)), "line_id long, line string")
    got = {r.line_id: tuple(r)[1:] for r in text.line_fanout_of(df).collect()}
    expect = {}
    for i, value in enumerate(values[:-1]):
        lines = [line.split() for line in value.replace("\r\n", "\n").replace("\r", "\n").split("\n")]
        count = [sum(len(brute.pairs(t, rule)) for t in lines) for rule in RULES]
        expect[i] = (sum(map(len, lines)), *count)
    assert got == expect


@pytest.mark.parametrize(
    "query, uses, tokenizer",
    [
        (text.text_pair_frequencies, 2, "regexp_extract_all("),
        (text.text_window_pairs, 2, "regexp_extract_all("),
        (text.text_hybrid_stripes, 1, "regexp_extract_all("),
        (text.line_fanout_profile, 1, "regexp_extract_all("),
        (jobs.basket_line_pair_frequencies, 2, "split("),
    ],
    ids=lambda x: getattr(x, "__name__", None),
)
def test_lines_are_read_and_tokenized_once(spark, data_dir, query, uses, tokenizer):
    """Pair rows use the counts twice: as they are and for the totals."""
    df = query(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == uses
    assert plan.count(tokenizer) == uses
