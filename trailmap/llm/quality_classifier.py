"""Scores texts for quality: random-indexing word vectors, averaged per text, and a small neural network."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.llm.labelled import examples, held_out
from trailmap.llm.wordhash import mix, text_blocks, word_hashes, word_spans
from trailmap.sources.tables import read_table

EXAMPLES = 3000
BUCKETS = 1 << 14
DIMENSIONS = 48
HIDDEN = 16
#: Words on each side that shape a word's vector.
CONTEXT = 2
WORDS_AT_ONCE = 1 << 15
LEAST_SCORE = 0.3

_BYTE = np.arange(256)
#: Lower case, upper case, digit and letters outside ASCII; every other byte stands for itself.
_SHAPE = np.select(
    [(_BYTE >= 97) & (_BYTE <= 122), (_BYTE >= 65) & (_BYTE <= 90), (_BYTE >= 48) & (_BYTE <= 57), _BYTE >= 128],
    [97, 65, 48, 97],
    _BYTE,
).astype(np.uint64)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Three vector rows for each word, and the texts' bounds in words.

    The rows stand for the word itself, for the shape of its last three bytes,
    and for whether it repeats the word before it.
    """
    starts, ends, bounds = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    tail = np.zeros(len(words), np.uint64)
    for back in (3, 2, 1):
        at = ends - back
        tail = tail * np.uint64(257) + np.where(at >= starts, _SHAPE[data[np.maximum(at, 0)]], 0).astype(np.uint64)
    again = np.zeros(len(words), np.uint64)
    again[1:] = words[1:] == words[:-1]
    terms = np.stack([words, mix(tail, 21), mix(again, 22)], axis=1) % np.uint64(BUCKETS)
    return terms.astype(np.int32), bounds


class Model(NamedTuple):
    vectors: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    out: np.ndarray
    temperature: float

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_logits(self, pooled) / self.temperature))


def _logits(model: Model, pooled: np.ndarray) -> np.ndarray:
    x = np.c_[(pooled - model.center) / model.scale, np.ones(len(pooled))]
    return np.clip(np.c_[np.tanh(x @ model.hidden), np.ones(len(x))] @ model.out, -30, 30)


def pool(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean vector of each text's terms; zero for a text without words."""
    out = np.zeros((len(column), DIMENSIONS))
    for first, last, data, offsets in text_blocks(column):
        terms, bounds = _terms(data, offsets)
        row = np.repeat(np.arange(last - first), np.diff(bounds))
        for at in range(0, len(row), WORDS_AT_ONCE):
            part = row[at : at + WORDS_AT_ONCE]
            found = vectors[terms[at : at + WORDS_AT_ONCE]].sum(axis=1)
            new = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            out[first + part[new]] += np.add.reduceat(found, new, axis=0)
        out[first:last] /= np.maximum(1, 3 * np.diff(bounds))[:, None]
    return out


def word_vectors(column: pa.Array) -> np.ndarray:
    """Random indexing: each bucket's own sparse random vector plus those of the words that surround it."""
    random = np.random.default_rng(17)
    own = (random.random((BUCKETS, DIMENSIONS)) < 0.15) * random.choice([-1.0, 1.0], (BUCKETS, DIMENSIONS))
    around = np.zeros_like(own)
    for _, _, data, offsets in text_blocks(column):
        terms, bounds = _terms(data, offsets)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        for step in range(1, CONTEXT + 1):
            near = row[step:] == row[:-step]
            left, right = terms[:-step, 0][near], terms[step:, 0][near]
            np.add.at(around, left, own[right])
            np.add.at(around, right, own[left])
    around /= np.maximum(1e-9, np.linalg.norm(around, axis=1, keepdims=True))
    return (own + around).astype(np.float32)


def fit(texts: list[str], labels: list[int], steps: int = 400) -> Model:
    """Train on four fifths of the examples and set the temperature on the rest.

    With examples of one label or none, every score is that of an even guess
    drawn towards the label.
    """
    column, y = pa.array(texts, pa.large_string()), np.array(labels, float)
    vectors = word_vectors(column)
    x = pool(column, vectors)
    random = np.random.default_rng(5)
    hidden = random.normal(0, 0.2, (DIMENSIONS + 1, HIDDEN))
    model = Model(vectors, x.mean(axis=0) if len(x) else np.zeros(DIMENSIONS), (x.std(axis=0) if len(x) else 0) + 1e-3, hidden, np.zeros(HIDDEN + 1), 1.0)
    if len(set(labels)) < 2:
        model.out[-1] = 2 * y.mean() - 1 if len(y) else 0
        return model
    test = random.random(len(y)) < 0.2
    inputs = np.c_[(x - model.center) / model.scale, np.ones(len(x))][~test]
    target = y[~test]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (model.hidden, model.out)]
    for step in range(1, steps + 1):
        middle = np.tanh(inputs @ model.hidden)
        wide = np.c_[middle, np.ones(len(inputs))]
        error = (1 / (1 + np.exp(-np.clip(wide @ model.out, -30, 30))) - target) / len(target)
        back = np.outer(error, model.out[:-1]) * (1 - middle**2)
        for weights, slope, (mean, square) in zip((model.hidden, model.out), (inputs.T @ back, wide.T @ error), moments):
            slope = slope + 1e-4 * weights
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            weights -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    logits = _logits(model, x[test])

    def loss(temperature: float) -> float:
        return float(np.mean(np.logaddexp(0, logits / temperature) - y[test] * logits / temperature)) if test.any() else 0.0

    return model._replace(temperature=min(np.geomspace(0.5, 8, 41), key=loss))


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = model.scores(pool(batch.column(1), model.vectors))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label: str = "quality", most_examples: int = EXAMPLES) -> DataFrame:
    """``<id>, held_out, score, predicted`` for every document; a score near 1 means that label 1 is likely.

    The model learns from about ``most_examples`` labelled texts that aren't
    held out; labels with other values than 0 and 1 are passed over. Only the
    text counts. Null and empty texts get the network's answer for a text
    without words. Repeated rows get equal scores; an empty table, no rows.
    """
    found = examples(docs, labels, label, most_examples, id_column, text_column)
    model = fit([text for _, text, _ in found], [y for _, _, y in found])
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    scored = texts.mapInArrow(partial(_score, model=model), "id long, score double")
    return scored.select(
        F.col("id").alias(id_column),
        F.coalesce(held_out("id"), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of ``documents``, learnt from ``labels``."""
    return score_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
