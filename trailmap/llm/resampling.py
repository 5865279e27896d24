"""Importance resampling: draw the documents that look most like a target set of texts.

Words and word pairs are hashed to buckets; a bucket's gain is the logarithm of
how much more frequent it is in the target texts. A document's mean gain plus
seeded Gumbel noise is its score, and the highest scores are drawn, which samples
without replacement in proportion to the importance weights. Exact ranks come from
a parallel sort by regular sampling.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmap.llm.wordhash import text_blocks, word_spans
from trailmap.operators.chunks import stash
from trailmap.sources.tables import read_table

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
#: Regular samples taken from the sorted runs for each segment of the final order.
SAMPLES_PER_SEGMENT = 100

_BYTE = np.arange(256, dtype=np.uint8)
_CAPITAL = (_BYTE >= 65) & (_BYTE <= 90)
_LOWER = np.where(_CAPITAL, _BYTE + 32, _BYTE).astype(np.uint8)
# Words hold digits, letters and all bytes of characters beyond ASCII.
_BETWEEN = ~(((_BYTE >= 48) & (_BYTE <= 57)) | _CAPITAL | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128))
#: Bytes that all words of a block are stepped through together; what is longer goes through zlib.
_COMMON_BYTES = 40


def _crc_steps() -> np.ndarray:
    """What each byte does to a CRC-32 checksum."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1)
    return step


_STEPS = _crc_steps()


def crc_after(crc: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each CRC-32 in ``crc`` continued over the bytes of its span of ``data``."""
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    at, state = starts[order], ~crc[order]
    longer = np.searchsorted(-lengths[order], -np.arange(1, _COMMON_BYTES + 2), "right")
    for i in range(_COMMON_BYTES):
        n = longer[i]
        if not n:
            break
        state[:n] = _STEPS[(state[:n] ^ data[at[:n] + i]) & 255] ^ (state[:n] >> 8)
    out = np.empty_like(state)
    out[order] = ~state
    for row in order[: longer[_COMMON_BYTES]]:
        out[row] = zlib.crc32(data[starts[row] : ends[row]].tobytes(), int(crc[row]))
    return out


def features(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs of some texts, the text of each, and the words per text."""
    data = _LOWER[data]
    starts, ends, bounds = word_spans(data, offsets, _BETWEEN)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    words = crc_after(np.zeros(len(starts), np.uint32), data, starts, ends)
    first = np.flatnonzero(row[:-1] == row[1:])
    spaced = ~words[first]
    spaced = ~(_STEPS[(spaced ^ 32) & 255] ^ (spaced >> 8))
    pairs = crc_after(spaced, data, starts[first + 1], ends[first + 1])
    return np.concatenate([words, pairs]) % np.uint32(buckets), np.concatenate([row, row[first]]), np.diff(bounds)


def _count(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        for _, _, data, offsets in text_blocks(batch.column(0)):
            counts += np.bincount(features(data, offsets, buckets)[0], minlength=buckets)
    held = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])


def bucket_counts(texts: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many words and word pairs of all texts fall in each bucket."""
    counts = np.zeros(buckets, np.int64)
    found = texts.select(F.col(text_column).cast("string")).mapInArrow(partial(_count, buckets=buckets), "bucket long, n long")
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row a bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log ratio of its smoothed share in the target to that in the source, floored."""
    n, s_all, t_all = len(source), float(source.sum()), float(target.sum())
    ratios = ((t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n)) for s, t in zip(source.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def noise(key: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, the same for an id in every run."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 4294967296)))


def _score(batches: Iterator[pa.RecordBatch], gains: np.ndarray, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_blocks(batch.column(1)):
            n = last - first
            bucket, row, n_words = features(data, offsets, len(gains))
            n_features = np.bincount(row, minlength=n)
            total = np.zeros(n, np.int64)
            np.add.at(total, row, gains[bucket])
            weight = total // np.maximum(n_features, 1)
            ids = batch.column(0).slice(first, n)
            drawn = np.array([noise(key, seed) for key in ids.to_pylist()], np.int64)
            columns = [ids, *(pa.array(x.astype(np.int64)) for x in (n_words, n_features, weight, weight + drawn))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_features", "weight", "score"])


def _segment(batches: Iterator[pa.RecordBatch], scores: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Adds the number of splitters that come before each row; they are in order of falling score, then id."""
    for batch in batches:
        score = batch.column("score").to_numpy()
        # A null id comes before all others.
        key = batch.column("id").fill_null(np.iinfo(np.int64).min).to_numpy()
        low, high = np.searchsorted(-scores, -score, "left"), np.searchsorted(-scores, -score, "right")
        for cut in np.unique(low[low < high]):
            tied = np.flatnonzero((low == cut) & (high > cut))
            low[tied] += np.searchsorted(ids[cut : high[tied[0]]], key[tied], "left")
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(low.astype(np.int32))], [*batch.schema.names, "segment"])


def draw_highest(scored: DataFrame, percent: int = PERCENT, segments: int | None = None) -> DataFrame:
    """``scored`` (id, score, eligible and more) with ``rank``: 1, 2, 3 ... for the ``percent`` of eligible rows of highest score.

    Equal scores rank by id, nulls first; the other rows have a null rank. A
    parallel sort by regular sampling:

    1. Each partition sorts its rows; the sorted runs are written once.
    2. Rows at regular distances in the runs give splitters, which cut the order
       into ``segments`` of similar size (by default as many as shuffle partitions).
    3. Rows move to the task of their segment, which merges them.
    4. The sizes of the segments before it turn a row's place into its rank.

    Only segments that reach into the drawn share move at all.
    """
    segments = segments or int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = scored.sortWithinPartitions(F.desc("eligible"), F.desc("score"), "id").withColumn("place", F.monotonically_increasing_id())
    runs = stash(runs, "sorted-runs")
    chosen = runs.where("eligible")
    n = chosen.count()
    step = max(1, n // (segments * SAMPLES_PER_SEGMENT))
    # Places count from 0 in each run; every run starts its samples elsewhere, so short runs are heard too.
    run, within = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    regular = chosen.where(F.pmod(within + F.xxhash64(run), F.lit(step)) == 0).select("score", "id")
    samples = sorted((-r.score, np.iinfo(np.int64).min if r.id is None else r.id) for r in regular.collect())
    cuts = samples[SAMPLES_PER_SEGMENT::SAMPLES_PER_SEGMENT]
    scores, ids = np.array([-s for s, _ in cuts], np.int64), np.array([key for _, key in cuts], np.int64)

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in chosen.schema.fields)
    placed = chosen.mapInArrow(partial(_segment, scores=scores, ids=ids), f"{types}, segment int")
    sizes = dict(placed.groupBy("segment").count().collect())
    wanted = percent * n // 100
    before, total = {}, 0
    for segment in sorted(sizes):
        if total >= wanted:
            break
        before[segment], total = total, total + sizes[segment]
    last = max(before, default=-1)
    starts = F.create_map(*[F.lit(x) for pair in (before or {0: 0}).items() for x in pair])
    in_segment = Window.partitionBy("segment").orderBy(F.desc("score"), "id")
    rank = starts[F.col("segment")] + F.row_number().over(in_segment)
    reached = placed.where(F.col("segment") <= last).withColumn("rank", rank.cast("long"))
    reached = reached.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    rest = placed.where(F.col("segment") > last).unionByName(runs.where("not eligible").withColumn("segment", F.lit(None).cast("int")))
    return reached.unionByName(rest.withColumn("rank", F.lit(None).cast("long"))).drop("segment", "place")


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    buckets: int = BUCKETS,
    least_words: int = LEAST_WORDS,
    percent: int = PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """``<id>, n_features, weight, score, rank`` for every row of ``docs``; ``rank`` is set for those drawn.

    ``target`` holds the texts to resemble, in its column ``text``. Words are runs
    of letters, digits and characters beyond ASCII, with A-Z lower-cased. Of the
    documents with at least ``least_words`` words, ``percent`` in a hundred are drawn.

    A null or blank text has no features and weight 0. Rows that repeat an id are
    scored and drawn each by itself, with the same noise; a null id is like any
    other and comes first among equal scores. Without target texts all gains follow
    from the source alone. An empty table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs, text_column, buckets), bucket_counts(target, "text", buckets))
    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    scored = texts.mapInArrow(partial(_score, gains=gains, seed=seed), "id long, n_words long, n_features long, weight long, score long")
    ranked = draw_highest(scored.withColumn("eligible", F.col("n_words") >= least_words), percent)
    return ranked.select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the ``documents`` table, drawn by likeness to the ``benchmark`` texts."""
    return resample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
