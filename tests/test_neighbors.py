import random

import pytest

from trailmap.operators.chunks import chunks_from_arrays, chunks_from_rows, sequences_from_chunks
from trailmap.operators.neighbors import neighbors, RULES
from tests import brute


def _random_seqs(seed, n_seqs=12, alphabet="abcdefg", max_len=40):
    rnd = random.Random(seed)
    seqs = {}
    for s in range(n_seqs):
        k = rnd.choice([0, 1, 2, 3, 5, 8, max_len])
        seqs[s] = [rnd.choice(alphabet) for _ in range(k)]
    # one long sequence, longer than every chunk and partition below
    seqs[99] = [rnd.choice(alphabet + "xyz") for _ in range(150)]
    return seqs


def _rows_df(spark, seqs, seed):
    rnd = random.Random(seed)
    rows = []
    for s, t in seqs.items():
        for p, x in enumerate(t):
            rows.append((s, p * 10, x))
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, "seq long, k long, item string")


def _collect(df):
    return sorted((r.seq, r.pos, r.item, r.neighbor) for r in df.collect())


@pytest.mark.parametrize("chunk_size", [1, 3, 7, 1024])
@pytest.mark.parametrize("rule", RULES)
def test_rules_from_rows_match_brute_force(spark, rule, chunk_size):
    seqs = _random_seqs(chunk_size)
    df = _rows_df(spark, seqs, 5)
    chunks = chunks_from_rows(df, "seq", ["k"], "item", chunk_size=chunk_size, partitions=5)
    got = _collect(neighbors(chunks, rule, 3))
    assert got == brute.all_pairs(seqs, rule, 3)


@pytest.mark.parametrize("chunk_size", [2, 5, 1024])
@pytest.mark.parametrize("rule", RULES)
def test_rules_from_arrays_match_brute_force(spark, rule, chunk_size):
    seqs = _random_seqs(100 + chunk_size)
    df = spark.createDataFrame([(s, t) for s, t in seqs.items()], "seq long, items array<string>")
    chunks = chunks_from_arrays(df, "seq", "items", chunk_size=chunk_size)
    got = _collect(neighbors(chunks, rule, 3))
    assert got == brute.all_pairs(seqs, rule, 3)


@pytest.mark.parametrize("w", [1, 2, 4, 9])
def test_window_widths_cross_chunks(spark, w):
    seqs = _random_seqs(7)
    df = _rows_df(spark, seqs, 9)
    chunks = chunks_from_rows(df, "seq", ["k"], "item", chunk_size=3, partitions=4)
    assert _collect(neighbors(chunks, "window", w)) == brute.all_pairs(seqs, "window", w)


def test_worked_example(spark):
    df = spark.createDataFrame([(1, list("xabacb"))], "seq long, items array<string>")
    chunks = chunks_from_arrays(df, "seq", "items")
    got = [(r.pos, r.neighbor) for r in neighbors(chunks, "until_repeat").collect()]
    assert sorted(got) == sorted(
        [(0, "a"), (0, "b"), (0, "a"), (0, "c"), (0, "b"), (1, "b"), (2, "a"), (2, "c"),
         (3, "c"), (3, "b"), (4, "b")]
    )
    halted = sorted((r.pos, r.neighbor) for r in neighbors(chunks, "halt_on_repeat").collect())
    assert halted == sorted([(0, "a"), (0, "b"), (0, "a"), (0, "c"), (0, "b"), (1, "b")])


def test_sequences_round_trip(spark):
    seqs = _random_seqs(3)
    df = _rows_df(spark, seqs, 1)
    chunks = chunks_from_rows(df, "seq", ["k"], "item", chunk_size=4, partitions=6)
    back = {r.seq: list(r.items) for r in sequences_from_chunks(chunks).collect()}
    assert back == {s: t for s, t in seqs.items() if t}


def test_dedupe_keeps_one_copy(spark):
    rows = [(1, 1, 10, "a"), (1, 1, 10, "a"), (1, 2, 11, "b"), (1, 2, 11, "b"), (1, 3, 12, "a")]
    df = spark.createDataFrame(rows, "seq long, line long, rid long, item string")
    chunks = chunks_from_rows(df, "seq", ["line", "rid"], "item", dedupe=True, chunk_size=2)
    assert [list(r.items) for r in sequences_from_chunks(chunks).collect()] == [["a", "b", "a"]]


def test_bad_rule(spark):
    df = spark.createDataFrame([(1, ["a"])], "seq long, items array<string>")
    with pytest.raises(ValueError):
        neighbors(chunks_from_arrays(df, "seq", "items"), "nope")
    with pytest.raises(ValueError):
        neighbors(chunks_from_arrays(df, "seq", "items"), "window", 0)


@pytest.mark.parametrize("chunk_size", [1, 2, 5, 1024])
@pytest.mark.parametrize("rule", RULES)
def test_counts_match_listing(spark, rule, chunk_size):
    from collections import Counter

    from trailmap.operators.neighbors import neighbor_counts

    seqs = _random_seqs(300 + chunk_size)
    df = _rows_df(spark, seqs, 3)
    chunks = chunks_from_rows(df, "seq", ["k"], "item", chunk_size=chunk_size, partitions=4)
    expect = Counter((a, b) for _, _, a, b in brute.all_pairs(seqs, rule, 3))
    got = {(r.item, r.neighbor): r.cnt for r in neighbor_counts(chunks, rule, 3).collect()}
    assert got == dict(expect)
    per_seq = Counter((s, a, b) for s, _, a, b in brute.all_pairs(seqs, rule, 3))
    got_seq = {
        (r.seq, r.item, r.neighbor): r.cnt
        for r in neighbor_counts(chunks, rule, 3, by_seq=True).collect()
    }
    assert got_seq == dict(per_seq)
