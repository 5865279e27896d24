"""Near-duplicate groups against all pairs compared with Python sets."""

import os
import random
import re

from trailmap.llm import components
from trailmap.llm.near_duplicates import near_duplicates
from trailmap.operators.chunks import stash
from trailmap.sources.tables import read_table


def brute_groups(rows, width=5, percent=75):
    sets = {}
    for key, text in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets[key] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    parent = {k: k for k in sets}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    holders = {}
    for k, found in sets.items():
        for s in found:
            holders.setdefault(s, []).append(k)
    for k, found in sets.items():
        near = {o for s in found for o in holders[s] if o < k}
        for o in near:
            shared = len(found & sets[o])
            if 100 * shared >= percent * (len(found) + len(sets[o]) - shared):
                a, b = sorted((root(k), root(o)))
                parent[b] = a
    return {k: (len(sets[k]), root(k), root(k) == k) for k in sets}


def found(result):
    return {r[0]: (r[1], r[2], r[3]) for r in result.select("doc_id", "n_shingles", "component_id", "kept").collect()}


def test_small_and_odd_rows(spark):
    a = "one two three four five six seven eight nine ten " * 1
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [
        (1, a), (2, a.upper()), (3, None), (4, ""), (5, " \n\t"), (6, "two words"), (7, "two  words "), (8, "two"),
        (9, long), (10, long + " tail"), (11, "é b c d e f"), (12, "É b c d e f"), (13, "é b c d e f"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "'x' AS component_id", "2 AS key")
    assert found(near_duplicates(docs)) == brute_groups(rows)


def test_empty_table_null_and_repeated_ids(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in got) == [
        ("1", "1", True), ("1", "1", True), ("2", "1", False), ("None", "None", True),
    ]


def test_large_group_of_loose_copies(spark):
    """Copies with one to ten words replaced: many pairs are near, many aren't."""
    rng = random.Random(5)
    base = [f"b{i}" for i in range(120)]
    rows = []
    for k in range(700):
        words = list(base)
        for _ in range(rng.randint(1, 10)):
            words[rng.randrange(120)] = f"x{k}-{rng.randrange(40)}"
        rows.append((k, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(near_duplicates(docs)) == brute_groups(rows)


def test_sample_tables(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        docs = read_table(spark, os.path.join(data_dir, folder), "documents")
        assert found(near_duplicates(docs)) == brute_groups([(r.doc_id, r.text) for r in docs.collect()])


def test_links_of_a_large_group_shrink_to_one_for_each_member(spark, monkeypatch):
    stored = []

    def counting(df, name):
        kept = stash(df, name)
        stored.append(kept.count())
        return kept

    monkeypatch.setattr(components, "stash", counting)
    links = [(member, hub) for member in range(20, 320) for hub in range(20)] * 2
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(320)}
    assert stored[0] == 300 * 20 and max(stored[1:]) < 2 * 320
