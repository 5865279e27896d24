"""Finds benchmark items in documents, with a few words changed: pigeonhole pieces and Myers' distance."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.llm.wordhash import text_blocks, window_hashes, word_hashes, word_spans
from trailmap.operators.chunks import stash
from trailmap.sources.tables import read_table

log = logging.getLogger(__name__)

#: Words of a piece that are looked up. Every piece of an item is as long at least;
#: items shorter than this are everyday phrases and aren't searched for.
PIECE_WORDS = 5
#: One word in so many may be inserted, left out or replaced.
WORDS_PER_EDIT = 10
#: Items searched for in one pass over the documents; more take further passes.
ITEMS_PER_PASS = 50_000

MATCH = "item_id long, distance int, item_words int, first_word int, end_word int"


def edit_ends(pattern: dict[int, int], length: int, text: list[int], anchored: bool = False) -> list[int]:
    """Myers' bit-parallel edit distance of a pattern to the best part of ``text`` ending at each place.

    ``pattern`` maps each symbol to a bit mask of its places. With
    ``anchored`` the part must start where the text starts.
    """
    full, top = (1 << length) - 1, 1 << (length - 1)
    plus, minus, score, out = full, 0, length, []
    for symbol in text:
        equal = pattern.get(symbol, 0)
        vertical = equal | minus
        across = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | (full & ~(across | plus)), plus & across
        score += bool(up & top) - bool(down & top)
        up, down = (up << 1) | anchored, down << 1
        plus = (down | ~(vertical | up)) & full
        minus = up & vertical & full
        out.append(score)
    return out


def masks(words: list[int]) -> dict[int, int]:
    out: dict[int, int] = {}
    for i, word in enumerate(words):
        out[word] = out.get(word, 0) | 1 << i
    return out


class ItemIndex:
    """The pieces of a set of items, sorted by hash."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids, self.words, self.edits = [], [], []
        anchors, owners, places, too_short = [], [], [], 0
        for _, _, data, offsets in text_blocks(pa.array(texts, pa.large_string()), block_bytes=1 << 62):
            starts, ends, bounds = word_spans(data, offsets)
            words = word_hashes(data, starts, ends)
            runs = window_hashes(words, PIECE_WORDS)
            for key, first, last in zip(ids, bounds[:-1], bounds[1:]):
                n = int(last - first)
                if n < PIECE_WORDS:
                    too_short += 1
                    continue
                edits = n // WORDS_PER_EDIT
                for piece in range(edits + 1):
                    at = piece * n // (edits + 1)
                    anchors.append(runs[first + at])
                    owners.append(len(self.ids))
                    places.append(at)
                self.ids.append(key)
                self.edits.append(edits)
                self.words.append(words[first:last].tolist())
        if too_short:
            log.warning("%d benchmark items of fewer than %d words aren't searched for", too_short, PIECE_WORDS)
        order = np.argsort(np.array(anchors, np.uint64), kind="stable")
        self.anchors = np.array(anchors, np.uint64)[order]
        self.owners, self.places = np.array(owners, np.int64)[order], np.array(places, np.int64)[order]

    def matches(self, column: pa.Array) -> Iterator[tuple[int, tuple]]:
        """(row, match) for each item that a text holds within the item's error budget, at its best place."""
        for first, _, data, offsets in text_blocks(column):
            starts, ends, bounds = word_spans(data, offsets)
            words = word_hashes(data, starts, ends)
            runs = window_hashes(words, PIECE_WORDS)
            low = np.searchsorted(self.anchors, runs, "left")
            hits = np.flatnonzero(self.anchors[np.minimum(low, len(self.anchors) - 1)] == runs) if len(self.anchors) else []
            if not len(hits):
                continue
            rows = np.searchsorted(bounds, hits, "right") - 1
            best: dict[tuple[int, int], tuple] = {}
            tried = set()
            for row, at, k in zip(rows.tolist(), np.asarray(hits).tolist(), low[hits].tolist()):
                anchor = self.anchors[k]
                while k < len(self.anchors) and self.anchors[k] == anchor:
                    item, start = int(self.owners[k]), at - int(self.places[k])
                    k += 1
                    held = best.get((row, item))
                    if (row, item, start) in tried or held and held[0] == 0:
                        continue
                    tried.add((row, item, start))
                    found = self._verify(item, words, start, int(bounds[row]), int(bounds[row + 1]))
                    if found and (not held or found < held):
                        best[row, item] = found
            for (row, item), (distance, begin, end) in best.items():
                yield first + row, (self.ids[item], distance, len(self.words[item]), begin - int(bounds[row]), end - int(bounds[row]))

    def _verify(self, item: int, words: np.ndarray, start: int, low: int, high: int) -> tuple[int, int, int] | None:
        """(distance, first word, word after the last) of the best match near ``start``."""
        own, edits = self.words[item], self.edits[item]
        low, high = max(low, start - edits), min(high, start + len(own) + edits)
        text = words[low:high].tolist()
        ends = edit_ends(masks(own), len(own), text)
        if not ends or min(ends) > edits:
            return None
        distance = min(ends)
        end = ends.index(distance) + 1
        back = edit_ends(masks(own[::-1]), len(own), text[:end][::-1], anchored=True)
        return distance, low + end - back.index(distance) - 1, low + end


def _find(batches: Iterator[pa.RecordBatch], index: ItemIndex) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(index.matches(batch.column(1)))
        if found:
            ids = batch.column(0).take(pa.array([row for row, _ in found]))
            columns = zip(*(match for _, match in found))
            types = [pa.int64(), *[pa.int32()] * 4]
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array(x, t) for x, t in zip(columns, types))],
                ["id", "item_id", "distance", "item_words", "first_word", "end_word"],
            )


def _clean(batches: Iterator[pa.RecordBatch], index: ItemIndex, text: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = np.ones(batch.num_rows, bool)
        keep[[row for row, _ in index.matches(batch.column(text))]] = False
        yield batch.filter(pa.array(keep))


def _indexes(items: DataFrame, id_column: str, text_column: str) -> Iterator[ItemIndex]:
    """The items, a bounded number at a time."""
    ids, texts = [], []
    rows = items.select(F.col(id_column).cast("long"), text_column).where(F.col(text_column).isNotNull())
    for key, text in rows.toLocalIterator():
        ids.append(key)
        texts.append(text)
        if len(ids) == ITEMS_PER_PASS:
            yield ItemIndex(ids, texts)
            ids, texts = [], []
    yield ItemIndex(ids, texts)


def benchmark_matches(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row for each document and benchmark item that it holds: ``<id>, item_id, distance, item_words, first_word, end_word``.

    An item of n words may have n // 10 words inserted, left out or replaced
    (A-Z and a-z are the same; punctuation belongs to its word). It is cut into
    one piece more than it may have errors, so one piece at least is unharmed;
    the first five words of each piece are looked up in every text, and the
    surroundings of each hit are compared with the whole item by Myers'
    bit-parallel edit distance. The best place counts, the first on a tie.

    Documents are read once per 50,000 items and never shuffled. Items of 5 to 9
    words must occur unchanged. A warning tells how many items have fewer than 5
    words; these aren't searched for. Null texts match nothing; repeated rows
    and items give repeated matches; an empty table on either side gives an
    empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    out = None
    for index in _indexes(items, item_id_column, item_text_column):
        found = texts.mapInArrow(partial(_find, index=index), f"id long, {MATCH}")
        out = found if out is None else stash(out, "matches").union(found)
    return out.withColumnRenamed("id", id_column)


def without_benchmark(docs: DataFrame, items: DataFrame, text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds an item, as :func:`benchmark_matches` finds them."""
    names = docs.columns
    for i, index in enumerate(_indexes(items, item_id_column, item_text_column)):
        docs = stash(docs, "clean") if i else docs
        docs = docs.mapInArrow(partial(_clean, index=index, text=names.index(text_column)), docs.schema)
    return docs


def document_benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The items of ``benchmark`` that each text of ``documents`` holds."""
    return benchmark_matches(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
