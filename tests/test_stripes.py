"""Stripe operators: merging stored stripes, normalizing, and equivalences."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import duck, same_rows
from trailmap.operators.chunks import chunks_from_arrays
from trailmap.operators.counts import marginals, normalize, pair_counts
from trailmap.operators.neighbors import neighbors
from trailmap.operators.stripes import (
    frequency_stripes,
    merge_stripes,
    normalize_stripes,
    occurrence_stripes,
)
from trailmap.plans import stripe_store
from trailmap.plans import reference_sql as sql

STORED = [
    (1, "a", [("b", 2), ("c", 1), ("b", 3)]),
    (2, "a", [("c", 4), (None, 9), ("", 1), ("d", None)]),
    (3, "b", None),
    (4, "c", []),
    (5, "d", [("x", 0)]),
    (6, "e", [("x", -2), ("y", 1)]),
]
SCHEMA = "stripe_id long, item string, entries array<struct<neighbor:string,cnt:bigint>>"


def test_merge_stripes(spark):
    got = {r.item: dict(r.stripe) for r in merge_stripes(spark.createDataFrame(STORED, SCHEMA)).collect()}
    assert got == {"a": {"b": 5, "c": 5, "": 1}, "d": {"x": 0}, "e": {"x": -2, "y": 1}}


def test_normalize_stripes(spark):
    got = {r.item: dict(r.stripe) for r in normalize_stripes(spark.createDataFrame(STORED, SCHEMA)).collect()}
    assert got == {"a": {"b": 5 / 11, "c": 5 / 11, "": 1 / 11}}


def test_merge_does_not_depend_on_grouping(spark):
    split = [(i, "a", [e]) for i, e in enumerate([("b", 2), ("c", 1), ("b", 3)])]
    whole = [(0, "a", [("b", 2), ("c", 1), ("b", 3)])]
    a = merge_stripes(spark.createDataFrame(split, SCHEMA)).collect()
    b = merge_stripes(spark.createDataFrame(whole, SCHEMA)).collect()
    assert [dict(r.stripe) for r in a] == [dict(r.stripe) for r in b]


def test_occurrence_stripes_route_equals_window_stripes(spark):
    seqs = [(1, list("xaba")), (2, list("abcabcaab")), (3, list("z"))]
    chunks = chunks_from_arrays(spark.createDataFrame(seqs, "seq long, items array<string>"), "seq", "items", 3)
    pairs = neighbors(chunks, "window", 3)
    occ = occurrence_stripes(chunks, 3)
    first = {(r.seq, r.pos): dict(r.stripe) for r in occ.collect()}
    assert first[(1, 0)] == {"a": 2, "b": 1} and first[(1, 1)] == {"b": 1, "a": 1}
    assert first[(1, 2)] == {"a": 1} and (1, 3) not in first
    via_maps = normalize_stripes(occ.select("item", F.col("stripe").alias("entries")))
    direct = frequency_stripes(pair_counts(pairs))
    assert {r.item: dict(r.stripe) for r in via_maps.collect()} == {
        r.item: dict(r.stripe) for r in direct.collect()
    }


@pytest.mark.parametrize("chunk_size", [1, 2, 3, 5, 100])
@pytest.mark.parametrize("window", [1, 3, 4])
def test_occurrence_stripes_across_chunks(spark, chunk_size, window):
    seqs = {1: list("xabaxxbaab"), 2: list("abcabcaab"), 3: list("z"), 4: list("aa")}
    df = spark.createDataFrame(list(seqs.items()), "seq long, items array<string>")
    found = occurrence_stripes(chunks_from_arrays(df, "seq", "items", chunk_size), window)
    got = {(r.seq, r.pos, r.item): dict(r.stripe) for r in found.collect()}
    assert got == {
        (k, i, t[i]): dict(Counter(t[i + 1 : i + 1 + window])) for k, t in seqs.items() for i in range(len(t) - 1)
    }


def test_marginals_equal_sum_of_counts(spark):
    seqs = [(1, list("xabacb")), (2, list("aab")), (3, list("abcdefa")), (4, ["q"])]
    chunks = chunks_from_arrays(spark.createDataFrame(seqs, "seq long, items array<string>"), "seq", "items", 2)
    freqs = normalize(pair_counts(neighbors(chunks, "until_repeat")))
    from_counts = {r.item: r.total for r in freqs.select("item", "total").distinct().collect()}
    assert {r.item: r.total for r in marginals(chunks).collect()} == from_counts
    sums = freqs.groupBy("item").agg(F.sum("rel_freq").alias("s")).collect()
    assert all(r.s == pytest.approx(1.0) for r in sums)


def test_merge_stripes_matches_reference(spark, data_dir):
    import os

    path = os.path.join(data_dir, "odd")
    got = stripe_store.merge_stripes(spark, path).select("item", F.explode("stripe"))
    same_rows(got.collect(), duck(path).sql(sql.MERGED_STRIPE_ENTRIES).fetchall())


def test_stripe_store_upsert_is_idempotent(spark, tmp_out):
    stored = spark.createDataFrame(STORED, SCHEMA)
    lines = spark.createDataFrame([("a b a",), ("a  b",)], "line string")
    first = stripe_store.upsert_batch(spark, tmp_out, lines, "batch-1", seed=stored)
    got = {r.item: dict(r.stripe) for r in first.collect()}
    assert got["a"] == {"b": 5 + 2, "c": 5, "": 1 + 1, "a": 1}
    again = stripe_store.upsert_batch(spark, tmp_out, lines, "batch-1", seed=stored)
    assert {r.item: dict(r.stripe) for r in again.collect()} == got
    third = stripe_store.upsert_batch(spark, tmp_out, lines, "batch-2")
    assert {r.item: dict(r.stripe) for r in third.collect()}["a"]["b"] == 7 + 2
