"""Frequent sets, their rules, and chances along chains, against plain Python."""

import math
import os
import re
from itertools import combinations

import numpy as np
import pytest

from trailmap.operators.chains import chances_of_reaching
from trailmap.operators.itemsets import frequent_sets, rules
from trailmap.plans.clicks import order_chance_by_page
from trailmap.plans.suggestions import association_rules, suggestions_of
from trailmap.sources.tables import read_table


def brute_rules(baskets, percent=1):
    baskets = [frozenset(b) for b in baskets if b]
    n = len(baskets)

    def count(items):
        return sum(items <= b for b in baskets)

    level = {frozenset([x]) for b in baskets for x in b}
    counts = {}
    while level:
        found = {s: c for s in level if 100 * (c := count(s)) >= percent * n}
        counts |= found
        level = {a | b for a, b in combinations(found, 2) if len(a | b) == len(a) + 1}
    return {
        (tuple(sorted(s - {y}, key=str.encode)), y, c, c / counts[s - {y}], c / counts[s - {y}] * n / counts[frozenset([y])])
        for s, c in counts.items() if len(s) > 1 for y in s
    }


def as_comparable(found):
    return {(tuple(a), y, c, round(f, 9), round(g, 9)) for a, y, c, f, g in found}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rules_of_basket_lines(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    lines = [r.line for r in read_table(spark, path, "basket_lines").collect()]
    wanted = brute_rules([re.findall(r"[^ \t\n\r\f]+", x) for x in lines])
    assert as_comparable(map(tuple, association_rules(spark, path).collect())) == as_comparable(wanted)


@pytest.mark.parametrize("n", [99, 100, 101, 300])
def test_floor_is_exact_and_sets_may_be_large(spark, n):
    least = math.ceil(n / 100)
    rows = [["a", "b", "c", "d", "e", "f", "a"]] * least + [["x", "y"]] * (least - 1)
    rows += [["z"]] * (n - len(rows)) + [[], None]
    baskets = spark.createDataFrame([(r,) for r in rows], "items array<string>")
    sets, found_n = frequent_sets(baskets)
    assert found_n == n
    wanted = brute_rules([r or [] for r in rows])
    assert len(wanted) >= 186  # 57 sets of two to six letters
    assert as_comparable(map(tuple, rules(sets, n).collect())) == as_comparable(wanted)


def test_no_baskets(spark):
    sets, n = frequent_sets(spark.createDataFrame([], "items array<string>"))
    assert n == 0 and rules(sets, n).count() == 0


def brute_chances(shares, goal):
    """Smallest solution by linear equations over the items that can reach the goal."""
    reach = {goal}
    while more := {a for a, b in shares if b in reach} - reach:
        reach |= more
    names = sorted(reach - {goal})
    matrix = np.eye(len(names))
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            matrix[i, j] -= shares.get((a, b), 0)
    solved = np.linalg.solve(matrix, [shares.get((a, goal), 0) for a in names]) if names else []
    return {goal: 1.0} | dict(zip(names, solved))


def test_chances_with_loops_and_dead_ends(spark):
    shares = {
        ("a", "b"): 0.5, ("a", "trap"): 0.25, ("b", "a"): 0.9999, ("b", "goal"): 0.0001, ("trap", "pit"): 1.0, ("pit", "trap"): 1.0,
        ("goal", "a"): 1.0, ("c", "c"): 0.999999, ("c", "goal"): 0.000001, ("d", "c"): 0.5, ("e", "e"): 0.5,
    }
    steps = spark.createDataFrame([(a, b, s) for (a, b), s in shares.items()], "item string, neighbor string, share double")
    got = {r.item: r.chance for r in chances_of_reaching(steps, "goal").collect()}
    wanted = brute_chances(shares, "goal")
    assert got.keys() == wanted.keys()
    assert all(math.isclose(got[k], wanted[k], rel_tol=1e-9) for k in wanted)
    assert chances_of_reaching(steps, "elsewhere").where("item <> 'elsewhere'").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_order_chance(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    views = {r.view_id: r for r in read_table(spark, path, "page_views").collect() if r.visitor_id is not None}
    histories, totals, steps = {}, {}, {}
    for r in sorted(views.values(), key=lambda r: (r.viewed_at, r.view_id)):
        histories.setdefault(r.visitor_id, []).append(r.page_type)
        totals[r.page_type] = totals.get(r.page_type, 0) + 1
    for pages in histories.values():
        for step in zip(pages, pages[1:]):
            steps[step] = steps.get(step, 0) + 1
    wanted = brute_chances({(a, b): c / totals[a] for (a, b), c in steps.items()}, "confirm")
    rows = order_chance_by_page(spark, path).collect()
    assert {r.page_type: r.views for r in rows} == totals
    assert all(math.isclose(r.chance, wanted.get(r.page_type, 0.0), rel_tol=1e-9, abs_tol=1e-15) for r in rows if r.page_type in totals)


def test_suggestions_leave_out_viewed_products(spark):
    shares = spark.createDataFrame([("a", f"n{i:02}", 1 / (i + 2)) for i in range(20)] + [("b", "a", 1.0)], "item string, neighbor string, rel_freq double")
    views = [(1, 1, 1, "n00"), (2, 1, 2, "n02"), (3, 1, 3, "a"), (4, 2, 9, "b"), (5, 2, 3, "a"), (6, 3, 1, "q"), (7, None, 1, "a"), (8, 4, 1, "a"), (8, 4, 1, "a"), (9, 4, 2, None)]
    page_views = spark.createDataFrame(views, "view_id long, visitor_id long, viewed_at long, product_code string")
    got = [(r.visitor_id, r.rank, r.suggestion) for r in suggestions_of(shares, page_views, 3).orderBy("visitor_id", "rank").collect()]
    assert got == [(1, 1, "n01"), (1, 2, "n03"), (1, 3, "n04"), (4, 1, "n00"), (4, 2, "n01"), (4, 3, "n02")]
