"""Similar items and ordered patterns against plain Python."""

import math
import os
import random
import re
from collections import defaultdict

import pytest

from trailmap.operators.patterns import ordered_patterns
from trailmap.operators.similar import most_similar
from trailmap.plans.suggestions import ordered_item_patterns
from trailmap.sources.tables import read_table


def brute_similar(counts, k):
    vectors = defaultdict(dict)
    for item, neighbor, cnt in counts:
        vectors[item][neighbor] = cnt
    length = {a: math.sqrt(sum(c * c for c in v.values())) for a, v in vectors.items()}
    out = {}
    for a, v in vectors.items():
        found = []
        for b, w in vectors.items():
            dot = sum(c * w.get(x, 0) for x, c in v.items())
            if a != b and dot > 0:
                found.append((-round(dot / length[a] / length[b], 9), b.encode()))
        out |= {(a, i + 1): (b.decode(), -s) for i, (s, b) in enumerate(sorted(found)[:k])}
    return out


@pytest.mark.parametrize("block", [3, 1000])
def test_most_similar_items(spark, block):
    draw = random.Random(5)
    items = [f"i{n}" for n in range(40)] + ["", "é", "￿", "😀"]
    counts = [(a, n, draw.randint(1, 4)) for a in items for n in draw.sample(items, 6)]
    # Equal vectors tie; one vector is another's triple; two items share no neighbor or have only zeros.
    counts += [(a, n, c) for a in ("tie1", "tie2") for n, c in (("x", 2), ("y", 1))] + [("triple", "x", 6), ("triple", "y", 3)]
    counts += [("alone", "only", 9), ("zero", "x", 0)]
    df = spark.createDataFrame(counts, "item string, neighbor string, cnt long")
    got = {(r.item, r.rank): (r.other, r.similarity) for r in most_similar(df, 4, block).collect()}
    wanted = brute_similar([c for c in counts if c[2]], 4)
    assert {key: other for key, (other, _) in got.items()} == {key: other for key, (other, _) in wanted.items()}
    assert all(math.isclose(got[key][1], wanted[key][1], abs_tol=1e-9) for key in wanted)
    assert got["triple", 1] == ("tie1", 1.0) and got["tie1", 1] == ("tie2", 1.0)
    assert max(s for _, s in got.values()) <= 1.0


def test_no_items_are_similar_in_an_empty_table(spark):
    none = spark.createDataFrame([], "item string, neighbor string, cnt long")
    assert most_similar(none).collect() == []
    with pytest.raises(ValueError):
        most_similar(none, 0)


def holds(line, pattern):
    rest = iter(line)
    return all(x in rest for x in pattern)


def brute_patterns(lines, percent):
    lines = [x for x in lines if x]
    singles = {(x,) for line in lines for x in line}
    level, found = singles, {}
    while level:
        counts = {p: sum(holds(line, p) for line in lines) for p in level}
        kept = {p: c for p, c in counts.items() if 100 * c >= percent * len(lines)}
        found |= kept
        level = {p + q[-1:] for p in kept for q in kept if p[1:] == q[:-1]}
    return {p: (c, c / len(lines)) for p, c in found.items() if len(p) > 1}


def as_dict(patterns):
    rows = patterns.collect()
    found = {tuple(r.pattern): (r.cnt, r.share) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder, percent", [("sf0.001", 1), ("odd", 6)])
def test_patterns_of_basket_lines(spark, data_dir, folder, percent):
    path = os.path.join(data_dir, folder)
    lines = [re.findall(r"[^ \t\n\r\f]+", r.line or "") for r in read_table(spark, path, "basket_lines").collect()]
    wanted = brute_patterns(lines, percent)
    assert wanted and as_dict(ordered_item_patterns(spark, path, percent)) == wanted


def test_patterns_may_repeat_items_and_be_long(spark):
    rows = [list("abac"), list("aaaaaaaaaaaaaa"), list("aaaaaaaaaaaaab"), [], None]
    df = spark.createDataFrame([(r,) for r in rows], "items array<string>")
    found = as_dict(ordered_patterns(df, 60))
    assert found == brute_patterns([r or [] for r in rows], 60)
    assert found["a", "a"] == (3, 1.0) and max(map(len, found)) == 13
    assert as_dict(ordered_patterns(df.limit(0))) == {}
