"""Items whose followers are most alike, by the cosine of their count vectors.

An item's vector holds one number for each neighbor. Items are dealt into blocks
of a few hundred, and each task compares two blocks by multiplying matrices. A
neighbor that every item has thus costs one matrix column rather than a row for
each pair of items, and a task passes on only the best few of each item.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmap.operators.chunks import stash

#: Mean number of items in a block.
BLOCK = 256
#: Matrix columns multiplied at a time, which bounds a task's memory.
COLUMNS = 8192

FOUND = "item string, other string, similarity double, place long"


def _matrix(vectors: pd.DataFrame, dims: np.ndarray) -> np.ndarray:
    """One row for each vector, one column for each of the ascending ``dims``."""
    out = np.zeros((len(vectors), len(dims)))
    rows = np.repeat(np.arange(len(vectors)), vectors["dims"].str.len())
    found, counts = np.concatenate(vectors["dims"].to_numpy()), np.concatenate(vectors["counts"].to_numpy())
    column = np.minimum(np.searchsorted(dims, found), len(dims) - 1)
    held = dims[column] == found
    out[rows[held], column[held]] = counts[held]
    return out


def _best(left: pd.DataFrame, right: pd.DataFrame, similarity: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` rows of ``right`` (in byte order) most similar to each row of ``left``."""
    places = np.floor(similarity * 1e9 + 0.5).astype(np.int64)
    # Dissimilar items come last, after those whose similarity rounds to 0.
    order = np.argsort(np.where(similarity > 0, -places, 1), axis=1, kind="stable")[:, :k]
    row = np.repeat(np.arange(len(left)), order.shape[1])
    column = order.ravel()
    found = pd.DataFrame({
        "item": left["item"].to_numpy()[row],
        "other": right["item"].to_numpy()[column],
        "similarity": similarity[row, column],
        "place": places[row, column],
    })
    return found[found["similarity"] > 0]


def _compare_blocks(k: int):
    def compare(key: tuple, vectors: pd.DataFrame) -> pd.DataFrame:
        # Python orders strings by code point, which is UTF-8 byte order.
        vectors = vectors.sort_values("item", ignore_index=True)
        left, right = (vectors[vectors["block"] == b].reset_index(drop=True) for b in key)
        if left.empty or right.empty:
            return pd.DataFrame(columns=["item", "other", "similarity", "place"])
        dims = np.intersect1d(np.concatenate(left["dims"].to_numpy()), np.concatenate(right["dims"].to_numpy()))
        dot = np.zeros((len(left), len(right)))
        for start in range(0, len(dims), COLUMNS):
            part = dims[start : start + COLUMNS]
            dot += _matrix(left, part) @ _matrix(right, part).T
        similarity = np.minimum(dot / np.sqrt(np.outer(left["squares"], right["squares"])), 1.0)
        if key[0] == key[1]:
            np.fill_diagonal(similarity, 0.0)
            return _best(left, right, similarity, k)
        return pd.concat([_best(left, right, similarity, k), _best(right, left, similarity.T, k)])

    return compare


def most_similar(counts: DataFrame, k: int = 5, block: int = BLOCK) -> DataFrame:
    """``item, rank, other, similarity``: the ``k`` items with the most similar counts.

    ``counts`` holds ``item, neighbor, cnt``, one row a pair. Only similarities
    above 0 count. They are ranked to nine decimals, ties in byte order, and
    returned unrounded. An item whose counts are all 0 has no row. Sums of
    products are exact up to 2**53.
    """
    if int(k) < 1 or int(block) < 1:
        raise ValueError("k and block must be at least 1")
    counts = stash(counts.where("cnt <> 0").select("item", "neighbor", F.col("cnt").cast("double").alias("cnt")), "item-counts")
    # Numbers stand for neighbors from here on; they are stored, so that a repeated task sees the same ones.
    numbers = stash(counts.select("neighbor").distinct().withColumn("dim", F.monotonically_increasing_id()), "neighbor-numbers")
    vectors = counts.join(numbers, "neighbor").groupBy("item").agg(
        F.collect_list(F.struct("dim", "cnt")).alias("v"), F.sum(F.col("cnt") * F.col("cnt")).alias("squares")
    )
    vectors = stash(vectors.select("item", "squares", F.col("v.dim").alias("dims"), F.col("v.cnt").alias("counts")), "item-vectors")
    blocks = max(1, -(-vectors.count() // int(block)))
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int"))
    copies = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = copies.groupBy(F.least("block", "with").alias("a"), F.greatest("block", "with").alias("b"))
    found = pairs.applyInPandas(_compare_blocks(int(k)), FOUND)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("place"), "other"))
    return found.withColumn("rank", rank).where(F.col("rank") <= int(k)).select("item", "rank", "other", "similarity")
