"""Compression of vectors to one byte per part: integer codebooks learned and applied over value dictionaries.

Components become integers, so a dimension holds few distinct values. For each
of them the squared differences to all codebook entries are tabulated once; the
distances of a part are then sums of table rows, picked by the values' places in
the dictionary, and exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.operators.chunks import stash
from trailmap.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Distances are summed for this many vectors at a time, so that the sums stay in the processor's cache.
BLOCK = 512
#: With larger integers, distances might not fit 64 bits.
LARGEST = 1 << 24


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def to_integers(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of floor(1024 * component)."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(flat) % max(1, len(column)):
        raise ValueError("vectors differ in length")
    scaled = np.floor(flat * SCALE)
    if len(scaled) and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"components must lie within {LARGEST // SCALE} of zero")
    return scaled.astype(np.int64).reshape(len(column), -1)


def nearest(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry and squared distance to it; ties go to the lower index."""
    n, width = values.shape
    peak = 2 * int(max(np.abs(values).max(initial=0), np.abs(entries).max(initial=0)))
    kind = np.int32 if width * peak * peak < 1 << 31 else np.int64
    tables, codes = [], []
    for d in range(width):
        distinct, code = np.unique(values[:, d], return_inverse=True)
        tables.append(((distinct[:, None] - entries[:, d]) ** 2).astype(kind))
        codes.append(code)
    index, error = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for first in range(0, n, BLOCK):
        rows = slice(first, min(n, first + BLOCK))
        total = np.zeros((rows.stop - first, len(entries)), kind)
        for table, code in zip(tables, codes, strict=True):
            total += table[code[rows]]
        index[rows] = total.argmin(axis=1)
        error[rows] = total.min(axis=1)
    return index, error


def _smallest(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The vectors of a partition's ``most`` smallest ids; of equal ids the smallest vector."""
    found = {}
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        values = to_integers(batch.column(1))
        for row in np.flatnonzero(np.isin(ids, np.unique(ids)[:most])):
            key, value = int(ids[row]), values[row].tolist()
            found[key] = min(found.get(key, value), value)
        found = dict(sorted(found.items())[:most])
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.list_(pa.int64()))], ["id", "vector"]
    )


def _sums(batches: Iterator[pa.RecordBatch], codebooks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Per part and entry, the number and the sum of a partition's parts that are nearest to it."""
    counts = [np.zeros(len(book), np.int64) for book in codebooks]
    sums = [np.zeros(book.shape, np.int64) for book in codebooks]
    for batch in batches:
        values = to_integers(batch.column(0))
        for p, piece in enumerate(np.split(values, len(codebooks), axis=1)):
            index, _ = nearest(piece, codebooks[p])
            order = np.argsort(index, kind="stable")
            used, first = np.unique(index[order], return_index=True)
            if len(used):
                sums[p][used] += np.add.reduceat(piece[order], first, axis=0)
                counts[p] += np.bincount(index, minlength=len(counts[p]))
    for p, (count, total) in enumerate(zip(counts, sums, strict=True)):
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(used), p, np.int32)),
                pa.array(used.astype(np.int32)),
                pa.array(count[used]),
                pa.array(total[used].tolist(), pa.list_(pa.int64())),
            ],
            ["part", "entry", "n", "total"],
        )


def fit_codebooks(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> list[np.ndarray]:
    """One integer codebook per part, as (entry, component) arrays.

    Codebooks start as the vectors of the smallest ids. Each round assigns every
    part of every vector to the nearest entry and moves the entry to the floored
    mean of its parts; an entry without parts stays. Each task sends only sums by
    entry, so neither shuffles nor the driver see the vectors.

    Unusable vectors (null, or with a null or non-finite component) take no part.
    Without a usable vector that has an id there are no codebooks: an empty list.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must lie between 1 and 256")
    usable = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).where(_usable(F.col("vector")))
    firsts = usable.where("id is not null").mapInArrow(partial(_smallest, most=entries), "id long, vector array<long>")
    firsts = firsts.groupBy("id").agg(F.min("vector").alias("vector")).orderBy("id").limit(entries).collect()
    if not firsts:
        return []
    start = np.array([row.vector for row in firsts], np.int64)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components can't be cut into {parts} equal parts")
    codebooks = np.split(start, parts, axis=1)
    width = start.shape[1] // parts
    for _ in range(rounds):
        sums = usable.select("vector").mapInArrow(partial(_sums, codebooks=codebooks), "part int, entry int, n long, total array<long>")
        moved = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[d]) for d in range(width)]).alias("total"))
        codebooks = [book.copy() for book in codebooks]
        for row in moved.collect():  # at most parts * entries rows
            codebooks[row.part][row.entry] = np.array(row.total, np.int64) // row.n
    return codebooks


def _encode(batches: Iterator[pa.RecordBatch], codebooks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pieces = np.split(to_integers(batch.column(batch.num_columns - 1)), len(codebooks), axis=1)
        found = [nearest(piece, book) for piece, book in zip(pieces, codebooks, strict=True)]
        codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
        error = np.sum([e for _, e in found], axis=0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
            [*batch.schema.names[:-1], "code", "error"],
        )


def encode_vectors(vectors: DataFrame, codebooks: list[np.ndarray], vector_column: str = "embedding", keep: tuple[str, ...] = ("vec_id", "label")) -> DataFrame:
    """The columns of ``keep``, ``code`` (a byte per part: its nearest entry) and ``error`` (squared distance, in units of 1/1024).

    Every usable vector gives one row, repeated rows and null ids included; an
    unusable one gives none, and neither does any without codebooks.
    """
    kept = vectors.where(_usable(F.col(vector_column)) & F.lit(bool(codebooks)))
    kept = kept.select(*[F.col(c) for c in keep], F.col(vector_column).alias("_vector"))
    types = [f"`{c}` {kept.schema[c].dataType.simpleString()}" for c in keep]
    return kept.mapInArrow(partial(_encode, codebooks=codebooks), ", ".join([*types, "code binary", "error long"]))


def checksum(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, comma-joined by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes and errors of the ``embeddings`` table, with the error of each label's vectors together."""
    vectors = read_table(spark, sf_dir, "embeddings")
    codebooks = fit_codebooks(vectors)
    coded = stash(encode_vectors(vectors, codebooks), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(checksum(codebooks)).alias("codebooks_sha256")
    )
