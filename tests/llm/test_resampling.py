"""Importance resampling against plain Python on small and odd tables."""

import hashlib
import math
import os
import random
import re
import zlib

from pyspark.sql import functions as F

from trailmap.llm.resampling import draw_highest, resample
from trailmap.sources.tables import read_table


def words_of(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def brute_resample(docs, targets):
    def buckets(text):
        words = words_of(text)
        return [zlib.crc32(x.encode()) % 10000 for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    source, target = [0] * 10000, [0] * 10000
    for counts, texts in ((source, [t for _, t in docs]), (target, targets)):
        for text in texts:
            for b in buckets(text):
                counts[b] += 1
    s_all, t_all = sum(source), sum(target)
    gains = [math.floor(1000 * math.log((t + 1) * (s_all + 10000) / ((s + 1) * (t_all + 10000)))) for s, t in zip(source, target)]
    rows, able = {}, []
    for key, text in docs:
        found = buckets(text)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[key] = (len(found), weight, score)
        if len(words_of(text)) >= 20:
            able.append((-score, key))
    ranks = {key: i + 1 for i, (_, key) in enumerate(sorted(able)[: 25 * len(able) // 100])}
    return {(key, *row, ranks.get(key)) for key, row in rows.items()}


def test_sample_tables(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        docs, target = (read_table(spark, os.path.join(data_dir, folder), name) for name in ("documents", "benchmark"))
        wanted = brute_resample([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()])
        assert {tuple(r) for r in resample(docs, target).collect()} == wanted


def test_long_words_and_clashing_columns(spark):
    rng = random.Random(3)
    texts = [None, "", "\x00 -", "A", "é" * 30 + " b", "x" * 100_000 + " Y-" + "z" * 41, "İ\x85ß Q1 q1"]
    texts += [" ".join(rng.choice(("tea", "Cup", "42", "l'eau", "w" * 40)) for _ in range(40)) for _ in range(30)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS score", "3 AS rank", "4 AS weight")
    target = spark.createDataFrame([(0, "cup of tea"), (1, None)], "item_id long, text string")
    assert {tuple(r) for r in resample(docs, target).collect()} == brute_resample(rows, ["cup of tea", None])


def test_ranks_with_ties_in_many_segments(spark):
    rng = random.Random(6)
    rows = [(k, rng.choice((1, 2, 2, 2, rng.randrange(50))), k % 7 > 0) for k in range(20_000)]
    scored = spark.createDataFrame(rows, "id long, score long, eligible boolean").repartition(6)
    able = sorted((-score, key) for key, score, eligible in rows if eligible)
    wanted = {key: i + 1 for i, (_, key) in enumerate(able[: 40 * len(able) // 100])}
    ranked = draw_highest(scored, 40, segments=16)
    assert ranked.count() == len(rows)
    assert {r.id: r.rank for r in ranked.where(F.col("rank").isNotNull()).collect()} == wanted


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(1, text)] * 6 + [(None, text)] * 2, "doc_id long, text string")
    target = spark.createDataFrame([], "item_id long, text string")
    ranked = resample(docs, target).collect()
    assert len(ranked) == 8 and sorted(r.rank for r in ranked if r.rank) == [1, 2]
    assert resample(docs.limit(0), target).count() == 0
