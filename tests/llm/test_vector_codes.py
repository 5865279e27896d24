"""Vector codes against plain Python on small and odd tables."""

import hashlib
import math
import os
import random

from trailmap.llm.vector_codes import compressed_embeddings, encode_vectors, fit_codebooks
from trailmap.sources.tables import read_table


def nearest(piece, book):
    return min((sum((x - y) ** 2 for x, y in zip(piece, entry)), i) for i, entry in enumerate(book))


def brute_codes(rows, parts=4, entries=256, rounds=4):
    """``rows`` are (id, vector, label); ids are distinct."""
    rows = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    cut = []
    for key, vector, label in sorted(rows):
        whole = [math.floor(1024 * x) for x in vector]
        width = len(whole) // parts
        cut.append((key, label, [tuple(whole[p * width : (p + 1) * width]) for p in range(parts)]))
    books = [[pieces[p] for _, _, pieces in cut[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for _, _, pieces in cut:
                members.setdefault(nearest(pieces[p], book)[1], []).append(pieces[p])
            books[p] = [tuple(sum(c) // len(c) for c in zip(*members[i])) if i in members else old for i, old in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = {}
    for key, label, pieces in cut:
        best = [nearest(piece, book) for piece, book in zip(pieces, books)]
        found[key] = ("".join(f"{i:02x}" for _, i in best), sum(e for e, _ in best), label)
    return found, digest


def test_sample_tables(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_dir, folder)
        found, digest = brute_codes([tuple(r) for r in read_table(spark, path, "embeddings").select("vec_id", "embedding", "label").collect()])
        by_label = {}
        for _, error, label in found.values():
            by_label[label] = by_label.get(label, 0) + error
        got = {tuple(r) for r in compressed_embeddings(spark, path).collect()}
        assert got == {(k, code, error, by_label[label], digest) for k, (code, error, label) in found.items()}


def test_more_vectors_than_entries_and_unusable_ones(spark):
    rng = random.Random(4)
    rows = [(k, [rng.choice((-0.5, 0.25, rng.random())) for _ in range(8)], k % 3 or None) for k in range(300)]
    rows += [(-1, None, 1), (-2, [0.5] * 7 + [None], 1), (-3, [0.5] * 7 + [float("nan")], 1), (-4, [float("-inf")] * 8, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "'x' AS code", "1 AS error", "2 AS id").repartition(5)
    codebooks = fit_codebooks(table, entries=16)
    found, _ = brute_codes(rows, entries=16)
    coded = encode_vectors(table, codebooks).collect()
    assert {r.vec_id: (r.code.hex(), r.error, r.label) for r in coded} == found


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(1, [0.0, 1.0, 2.0, 3.0], 1)] * 3 + [(None, [0.0, 1.0, 2.0, 3.5], None), (2, [0.0, 1.0, 2.0, 4.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    codebooks = fit_codebooks(table)
    assert [len(book) for book in codebooks] == [2, 2, 2, 2]
    assert sorted((str(r.vec_id), r.code.hex()) for r in encode_vectors(table, codebooks).collect()) == [
        ("1", "00000000"), ("1", "00000000"), ("1", "00000000"), ("2", "00000001"), ("None", "00000000"),
    ]
    assert fit_codebooks(table.limit(0)) == []
    assert encode_vectors(table, []).count() == 0
