"""Scores texts for toxicity by the labelled examples that are most like them."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.llm.labelled import examples, held_out
from trailmap.llm.wordhash import text_blocks, word_hashes, word_spans
from trailmap.sources.tables import read_table

EXAMPLES = 8000
#: Least certainty, in standard errors, that a word is more frequent in toxic texts. It doesn't depend on how
#: many texts hold the word, so those of a rare language count as well.
LEAST_Z = 5.0
NEIGHBORS = 15
#: Examples in a block of the index.
BLOCK = 32
#: More than the rounding error of a cosine or its bound.
ROUNDING = 1e-9
#: Weight of the examples' overall share of toxic texts among the votes.
PRIOR_WEIGHT = 0.2
LEAST_SCORE = 0.5

_BYTE = np.arange(256)
_NO_LETTER = ~((((_BYTE | 32) >= 97) & ((_BYTE | 32) <= 122)) | (_BYTE >= 128) | ((_BYTE >= 48) & (_BYTE <= 57)))


def _counts(column: pa.Array, terms: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, count) of each word of each text; only ``terms`` (sorted), by their place in it, if given."""
    parts = []
    for first, last, data, offsets in text_blocks(column):
        starts, ends, bounds = word_spans(data, offsets, _NO_LETTER)
        words = word_hashes(data, starts, ends)
        row = np.repeat(np.arange(first, last), np.diff(bounds))
        if terms is not None:
            place = np.minimum(np.searchsorted(terms, words), max(0, len(terms) - 1))
            known = terms[place] == words if len(terms) else np.zeros(len(words), bool)
            row, words = row[known], place[known].astype(np.uint64)
        order = np.lexsort((words, row))
        row, words = row[order], words[order]
        new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (words[1:] != words[:-1])][: len(row)])
        parts.append((row[new], words[new], np.diff(np.r_[new, len(row)])))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*parts))


def telling_terms(column: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Hashes of the words found in clearly more toxic than other examples, sorted."""
    row, word, _ = _counts(column)
    words, place = np.unique(word, return_inverse=True)
    ones, zeros = toxic.sum(), (1 - toxic).sum()
    if not ones or not zeros:
        return np.zeros(0, np.uint64)
    with_toxic = np.bincount(place, weights=toxic[row], minlength=len(words))
    with_any = np.bincount(place, minlength=len(words))
    share = with_any / len(toxic)
    gap = with_toxic / ones - (with_any - with_toxic) / zeros
    z = gap / np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / ones + 1 / zeros))
    return words[(z >= LEAST_Z) & (with_toxic >= 3)]


class ExampleIndex:
    """A block-max inverted index of the examples' TF-IDF vectors.

    Each term lists the examples that hold it, block by block, and keeps its
    largest weight in each block. These peaks bound the cosine that any example
    of a block can reach, so blocks that can't hold a neighbor are passed over.
    """

    def __init__(self, terms: np.ndarray, idf: np.ndarray, ids: np.ndarray, toxic: np.ndarray, column: pa.Array):
        self.terms, self.idf, self.prior = terms, idf, float(toxic.mean()) if len(toxic) else 0.0
        row, term, weight = self._vectors(column)
        # Examples with the same heaviest term lie side by side: alike vectors in a block make its bound tight.
        by_weight = np.lexsort((-weight, row))
        used, first = np.unique(row[by_weight], return_index=True)
        used = used[np.argsort(term[by_weight][first], kind="stable")]
        self.ids, self.toxic = ids[used], toxic[used]
        place = np.zeros(len(column), np.int64)
        place[used] = np.arange(len(used))
        example = place[row]
        order = np.lexsort((example, term))
        self.example, self.weight = example[order], weight[order]
        self.blocks = -(-len(used) // BLOCK)
        cell = term[order] * self.blocks + self.example // BLOCK
        self.starts = np.searchsorted(cell, np.arange(len(terms) * self.blocks + 1))
        self.peaks = np.zeros(len(terms) * self.blocks)
        np.maximum.at(self.peaks, cell, self.weight)
        self.peaks = self.peaks.reshape(len(terms), self.blocks)

    def _vectors(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, term, count = _counts(column, self.terms)
        term = term.astype(np.int64)
        weight = (1 + np.log(count)) * self.idf[term]
        norm = np.sqrt(np.bincount(row, weights=weight**2, minlength=len(column)))
        return row, term, weight / norm[row]

    def _cosines(self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples of ``blocks`` that share a term, and their cosines."""
        cells = (terms[:, None] * self.blocks + blocks).ravel()
        starts = self.starts[cells]
        sizes = self.starts[cells + 1] - starts
        at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        parts = np.repeat(np.repeat(weights, len(blocks)), sizes) * self.weight[at]
        sums = np.bincount(self.example[at], weights=parts)
        found = np.flatnonzero(sums)
        return found, np.round(sums[found], 12)

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples of largest cosine among all that share a term; ties by id."""
        bounds = weights @ self.peaks[terms]
        order = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]
        found, cosine = np.zeros(0, np.int64), np.zeros(0)
        done, step, least = 0, 2, 0.0
        while done < len(order) and bounds[order[done]] >= least - ROUNDING:
            blocks = order[done : done + step]
            more, near = self._cosines(terms, weights, blocks[bounds[blocks] >= least - ROUNDING])
            found, cosine = np.r_[found, more], np.r_[cosine, near]
            best = np.lexsort((self.ids[found], -cosine))[:NEIGHBORS]
            found, cosine = found[best], cosine[best]
            least = cosine[-1] if len(cosine) == NEIGHBORS else 0.0
            done, step = done + step, 2 * step
        return found, cosine

    def judge(self, column: pa.Array) -> tuple[np.ndarray, list[list[int]]]:
        """Score and nearest examples of each text; texts without any telling word get a score near 0."""
        scores, evidence = np.full(len(column), self.prior / (1 + NEIGHBORS)), [[] for _ in range(len(column))]
        row, term, weight = self._vectors(column)
        texts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]][: len(row)])
        for first, last in zip(texts, np.r_[texts[1:], len(row)]):
            found, cosine = self.nearest(term[first:last], weight[first:last])
            vote = cosine**2
            scores[row[first]] = (vote @ self.toxic[found] + PRIOR_WEIGHT * self.prior) / (vote.sum() + PRIOR_WEIGHT)
            evidence[row[first]] = self.ids[found].tolist()
        return scores, evidence


def _term_counts(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(len(terms), np.int64)
    for batch in batches:
        seen += np.bincount(_counts(batch.column(0), terms)[1].astype(np.int64), minlength=len(terms))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(terms))), pa.array(seen)], ["term", "n"])


def _score(batches: Iterator[pa.RecordBatch], index: ExampleIndex) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores, evidence = index.judge(batch.column(1))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))], ["id", "score", "nearest"]
        )


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label: str = "toxic", most_examples: int = EXAMPLES) -> DataFrame:
    """``<id>, held_out, score, predicted, nearest`` for every document; a score near 1 means toxic.

    About ``most_examples`` labelled texts that aren't held out serve as
    examples. Words found in clearly more of the toxic ones are the terms of a
    TF-IDF space, whose document frequencies are counted over all documents. A
    text's score is the vote of its 15 nearest examples, weighted by squared
    cosine and drawn towards the share of toxic examples; ``nearest`` names
    them. The neighbors are exact: the index passes over a block of examples
    only if none of them can be nearer than those found.

    A text without any such word, null and empty texts among them, gets a score
    near 0 and no neighbors, as do all texts if the examples have one label
    only. Repeated rows get equal scores; an empty table gives no rows.
    """
    found = examples(docs, labels, label, most_examples, id_column, text_column)
    column = pa.array([text for _, text, _ in found], pa.large_string())
    ids, toxic = np.array([x[0] for x in found], np.int64), np.array([x[2] for x in found], float)
    terms = telling_terms(column, toxic)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    counted = texts.select("text").mapInArrow(partial(_term_counts, terms=terms), "term long, n long")
    seen = np.zeros(len(terms))
    for term, n in counted.groupBy("term").agg(F.sum("n")).collect() if len(terms) else []:  # a row for each term
        seen[term] = n
    index = ExampleIndex(terms, np.log((docs.count() + 1) / (seen + 1)) + 1, ids, toxic, column)
    scored = texts.mapInArrow(partial(_score, index=index), "id long, score double, nearest array<long>")
    return scored.select(
        F.col("id").alias(id_column),
        F.coalesce(held_out("id"), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"),
        "nearest",
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity scores of ``documents``, learnt from ``labels``."""
    return score_toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
