"""Groups of near-duplicate documents: SuperMinHash, banding, exact verification, union-find."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.llm.components import connected_components
from trailmap.llm.superminhash import band_keys, signatures
from trailmap.llm.wordhash import mix, shingle_sets, shingles, slices_by_size, text_blocks, word_hashes, word_spans
from trailmap.operators.chunks import stash
from trailmap.sources.tables import read_table

WIDTH = 5
PERCENT = 75
SLOTS = 112
ROWS_PER_BAND = 4
#: A pair whose signatures agree in fewer slots than this share isn't verified;
#: at a similarity of 0.75 that is six standard deviations low.
LEAST_AGREEMENT = 0.5
BLOCK_DOCUMENTS = 256


def _sign(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_blocks(batch.column(1)):
            starts, ends, bounds = word_spans(data, offsets)
            row, value = shingles(word_hashes(data, starts, ends), bounds, width)
            n = last - first
            at = np.searchsorted(row, np.arange(n + 1))
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value, s))]) for s in (1, 2)]
            signed = signatures(row, value, n, SLOTS)
            keys = band_keys(signed, ROWS_PER_BAND).view(np.int64)
            sketch = (mix(signed) & np.uint64(255)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, n),
                    pa.array(np.diff(at).astype(np.int64)),
                    *(pa.array((s[at[1:]] - s[at[:-1]]).view(np.int64)) for s in sums),
                    pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel()),
                    pa.array([x.tobytes() for x in sketch], pa.binary()),
                ],
                ["id", "n_shingles", "set_a", "set_b", "keys", "sketch"],
            )


def _similar(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Of rows (a, b, text of a, text of b), the (a, b) whose shingle sets are similar enough."""
    for whole in batches:
        for batch in slices_by_size(whole, [2, 3]):
            n = batch.num_rows
            (r, v), (s, w) = (shingle_sets(batch.column(i), width) for i in (2, 3))
            row, value = np.concatenate([r, s]), np.concatenate([v, w])
            order = np.lexsort((value, row))
            row, value = row[order], value[order]
            shared = np.bincount(row[1:][(row[1:] == row[:-1]) & (value[1:] == value[:-1])], minlength=n)
            union = np.bincount(row, minlength=n) - shared
            near = (100 * shared >= percent * union) & (union > 0)
            yield batch.select([0, 1]).filter(pa.array(near))


def _links_within(rows: pd.DataFrame, width: int, percent: int) -> pd.DataFrame:
    """Links between the labels of documents of one group that lie in two blocks (or in one), enough to connect them.

    A pair already connected through others isn't compared, so at most one
    link per document comes out.
    """
    rows = rows.sort_values(["team", "side", "id"])
    ids, sides, labels, teams = (rows[c].to_numpy().copy() for c in ("id", "side", "label", "team"))
    row, value = shingle_sets(pa.array(rows["text"], pa.large_string()), width)
    at = np.searchsorted(row, np.arange(len(ids) + 1))
    size = np.diff(at)
    names, place = np.unique(value, return_inverse=True)
    holds = np.zeros(len(names), np.int64)
    found = []
    for i, end in enumerate(np.searchsorted(teams, teams, "right")):
        first = int(np.searchsorted(teams, teams[i]))
        start = i + 1
        if sides[first] != sides[end - 1]:  # two blocks: those of one side meet those of the other
            start = first + int(np.searchsorted(sides[first:end], 1))
            if i >= start:
                continue
        other = labels[start:end] != labels[i]
        if not other.any():
            continue
        own = place[at[i] : at[i + 1]]
        holds[own] = 1
        shared = np.add.reduceat(holds[place[at[start] : at[end]]], at[start:end] - at[start])
        holds[own] = 0
        near = other & (100 * shared >= percent * (size[i] + size[start:end] - shared))
        for j in np.flatnonzero(near) + start:
            if labels[j] != labels[i]:
                found.append((labels[i], labels[j]))
                labels[first:end][labels[first:end] == labels[j]] = labels[i]
    return pd.DataFrame(found, columns=["a", "b"]).astype("int64")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``<id>, n_shingles, component_id, kept`` for every row of ``docs``.

    A document's set holds its distinct runs of ``width`` words (A-Z
    lower-cased); documents whose sets have a Jaccard similarity of at least
    ``percent`` / 100 are linked, and ``component_id`` is the smallest id that a
    document reaches over links. The smallest document of each group is kept.

    1. Each text gets a SuperMinHash signature. Documents with equal sets form
       one class and only its smallest member goes on, so copies cost nothing.
    2. Classes that share a band of the signature are candidates. Each bucket
       compares its members with one of them, a *hub*, on the full sets.
    3. Where a bucket still holds several groups, all its documents are
       compared, block against block, so a large group of loose copies is
       spread over many tasks and no list of its pairs is ever written.

    A pair at the threshold shares no band with a chance of about 2 in 100,000.

    Null or blank text: empty set, linked with nothing. Null id: its own row
    with a null component, kept. Rows that repeat an id are one document. An
    empty table gives an empty result; other columns aren't read.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = stash(
        texts.mapInArrow(
            partial(_sign, width=width),
            "id long, n_shingles long, set_a long, set_b long, keys array<long>, sketch binary",
        ),
        "signatures",
    )
    same = ["n_shingles", "set_a", "set_b"]
    classes = signed.where("n_shingles > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("class"))
    placed = signed.join(classes, same, "left")
    heads = F.col("id") == F.col("class")
    members = stash(
        placed.select(
            "id",
            "n_shingles",
            F.when(F.col("id").isNotNull(), F.col("class")).alias("class"),
            F.when(heads, F.col("keys")).alias("keys"),
            F.when(heads, F.col("sketch")).alias("sketch"),
        ),
        "classes",
    )
    heads = stash(members.where("keys is not null").select("id", "keys", "sketch").dropDuplicates(["id"]), "class-heads")

    # Buckets of two or more classes. The hub is the member whose id, scrambled by the key, is smallest.
    banded = heads.select("id", F.explode("keys").alias("key"))
    scrambled = F.col("id").bitwiseXOR(F.col("key"))
    shared = banded.groupBy("key").agg(F.min(scrambled).alias("low"), F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = stash(
        banded.join(shared, "key").select("key", "id", F.col("low").bitwiseXOR(F.col("key")).alias("hub"), "n"),
        "buckets",
    )
    sketches = heads.select("id", "sketch")
    pairs = buckets.where("id <> hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    pairs = pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
    pairs = stash(pairs.mapInArrow(_agreeing, "a long, b long"), "pairs")

    several = buckets.select("id").distinct()
    wanted = stash(texts.join(several, "id", "left_semi").dropDuplicates(["id"]), "candidate-texts")
    links = stash(
        pairs.join(wanted.toDF("a", "text_a"), "a")
        .join(wanted.toDF("b", "text_b"), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(partial(_similar, width=width, percent=percent), "a long, b long"),
        "near-links",
    )
    groups = _joined_groups(buckets, connected_components(links), wanted, width, percent).toDF("class", "component")
    whole = members.join(groups, "class", "left")
    component = F.coalesce("component", "class", "id")
    return whole.select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            names = batch.schema.names
            a, b = (
                np.frombuffer(b"".join(batch.column(names.index(x)).to_pylist()), np.uint8).reshape(-1, SLOTS)
                for x in ("sketch_a", "sketch_b")
            )
            near = (a == b).mean(axis=1) >= LEAST_AGREEMENT
            yield batch.select(["a", "b"]).filter(pa.array(near))


def _joined_groups(buckets: DataFrame, groups: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``groups`` (node, component) joined where bucket members that hubs have left apart are linked.

    Links come as pairs of components, so only these, not all links, are grouped again.
    """
    groups = stash(groups, "groups")
    labels = groups.toDF("id", "label")
    # A bucket is settled if all members but the hub, which met each of them, are connected.
    met = buckets.where("n > 2").join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    split = met.where("id <> hub").groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.min("id").alias("first"))
    unsettled = stash(met.join(split.where("low <> high").select("key", "first"), "key").select("id", "label", "first"), "unsettled")
    if unsettled.isEmpty():
        return groups
    chains = unsettled.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    teams = connected_components(chains).toDF("id", "team")
    sizes = teams.groupBy("team").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS).alias("blocks"))
    dealt = (
        teams.join(sizes, "team")
        .join(unsettled.select("id", "label").distinct(), "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    )
    # Small teams share a task, about a block's worth of documents in each.
    shelves = max(1, teams.count() // BLOCK_DOCUMENTS)
    shelf = F.when(F.col("blocks") > 1, F.col("team")).otherwise(F.pmod(F.xxhash64("team"), F.lit(shelves)))
    dealt = dealt.select(
        "id",
        "label",
        "team",
        (F.col("blocks") > 1).alias("large"),
        shelf.alias("shelf"),
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        F.when(F.col("block") > F.col("other"), 1).otherwise(0).alias("side"),
    )
    links = (
        dealt.join(texts, "id")
        .groupBy("large", "shelf", "low", "high")
        .applyInPandas(lambda rows: _links_within(rows, width, percent), "a long, b long")
    )
    joined = stash(connected_components(links).toDF("component", "joined"), "joined-groups")
    # A document without a link to a hub is a component of its own that only ``joined`` names.
    alone = joined.join(groups.select(F.col("node").alias("component")), "component", "left_anti")
    merged = groups.join(joined, "component", "left").select("node", F.coalesce("joined", "component").alias("component"))
    return merged.union(alone.select("component", "joined"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
