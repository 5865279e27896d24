"""Packs tokenized documents into sequences of fixed length: local best fit, then merging of underfull bins."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trailmap.operators.chunks import stash
from trailmap.sources.tables import read_table

CAPACITY = 2048
END_ID = 0
#: A bin with fewer free places than this is done.
NEARLY_FULL = 16
#: Bins or pieces that one task packs.
ITEMS_PER_TASK = 20_000

PIECES = "id long, piece int, start long, length long, ids_crc32 long"
BINS = "items array<long>, offsets array<int>, used int"

# The byte-level split rule of the vocabulary, in the form that matches without backtracking.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def _bytes_by_letter() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it prints, else one from U+0100 on."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Token ids of whole texts, from a byte-level ``tokenizers`` file.

    In such a vocabulary a token's id is its merge rank, so tiktoken gives the
    same ids in about a quarter of the time. It knows no special tokens; the
    few texts that hold one are left to ``tokenizers``.
    """

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.special = [x.content for x in self.whole.get_added_tokens_decoder().values()]
        letters = _bytes_by_letter()
        vocabulary = self.whole.get_vocab(with_added_tokens=False)
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in self.special}
        self.plain = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if any(x in text for x in self.special):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4")
        return self.plain.encode_to_numpy(text, disallowed_special=())


def _cut(batches: Iterator[pa.RecordBatch], path: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(path)
    for batch in batches:
        rows, out = [], []
        for row, text in enumerate(batch.column(1)):
            ids = np.append(encoder.encode(text.as_py() or ""), END_ID).astype("<u4")
            n = len(ids)
            start, piece = 0, 0
            length = n % capacity or capacity
            while start < n:
                rows.append(row)
                out.append((piece, start, length, zlib.crc32(ids[start : start + length])))
                start, piece, length = start + length, piece + 1, capacity
        columns = zip(*out) if out else [[]] * 4
        types = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(x, t) for x, t in zip(columns, types))],
            ["id", "piece", "start", "length", "ids_crc32"],
        )


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of item indexes: the largest item first, each into the fullest bin that has room.

    Bins are kept by free places, and the bits of ``free`` tell which numbers
    of free places occur, so each item takes the same short time.
    """
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fitting = free >> sizes[item]
        if fitting:
            room = sizes[item] + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                free ^= 1 << room
            bins[chosen].append(item)
        else:
            room, chosen = capacity, len(bins)
            bins.append([item])
        room -= sizes[item]
        by_room[room].append(chosen)
        free |= 1 << room
    return bins


def _pack(frames: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    parts = [x for x in frames if len(x)]
    if not parts:
        return
    rows = pd.concat(parts, ignore_index=True)
    items, offsets, used = rows["items"].tolist(), rows["offsets"].tolist(), rows["used"].tolist()
    packed = []
    for members in best_fit(used, capacity):
        shift = np.concatenate([[0], np.cumsum([used[i] for i in members])])
        packed.append(
            (
                np.concatenate([items[i] for i in members]),
                np.concatenate([offsets[i] + s for i, s in zip(members, shift)]).astype(np.int32),
                int(shift[-1]),
            )
        )
    yield pd.DataFrame(packed, columns=["items", "offsets", "used"])


def pack_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Where each document's tokens go: ``<id>, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its text's token ids and an end id of 0. One longer than
    ``capacity`` is cut into pieces of that length, of which the first may be
    shorter. Tasks of about 20,000 pieces pack them by best fit. Nearly full
    bins are done; the others are dealt out anew, eight tasks' into one, and
    packed as if they were pieces, until a single task is left or a round
    saves less than one bin in 200.

    Null and empty texts hold the end id only. Null ids and repeated rows are
    packed like any other row, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    cut = texts.mapInArrow(partial(_cut, path=tokenizer_path, capacity=capacity), PIECES)
    pieces = stash(cut.withColumn("item", F.monotonically_increasing_id()), "pieces")
    single = F.array("item").alias("items"), F.array(F.lit(0)).alias("offsets"), F.col("length").cast("int").alias("used")
    room = capacity - NEARLY_FULL
    done = pieces.where(F.col("length") > room).select(*single)
    waiting = pieces.where(F.col("length") <= room).select(*single)
    n, tasks = waiting.count(), None
    while n and tasks != 1:
        tasks = -(-n // ITEMS_PER_TASK) if tasks is None else min(-(-tasks // 8), tasks - 1) if n < 8 * ITEMS_PER_TASK else -(-n // ITEMS_PER_TASK)
        dealt = waiting.repartition(tasks, F.xxhash64("items", F.lit(n)))
        packed = stash(dealt.mapInPandas(partial(_pack, capacity=capacity), BINS), "bins")
        done = done.union(packed.where(F.col("used") > room))
        waiting = packed.where(F.col("used") <= room)
        before, n = n, waiting.count()
        if packed.count() > 0.995 * before:
            break
    bins = done.union(waiting).withColumn("sequence_id", F.monotonically_increasing_id())
    placed = bins.select("sequence_id", F.explode(F.arrays_zip("items", "offsets")).alias("at"))
    placed = placed.select(F.col("at.items").alias("item"), "sequence_id", F.col("at.offsets").cast("long").alias("offset"))
    return pieces.join(placed, "item").drop("item").withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packing of the whole ``documents`` table with the byte-level vocabulary in ``$TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, sf_dir, "documents"), path)
