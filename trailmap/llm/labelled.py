"""Labelled example texts, and the split between those to learn from and those to test on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longer texts aren't used as examples; they are scored whole like all others.
LONGEST_EXAMPLE = 20_000


def held_out(id_column: str) -> Column:
    """True for the fifth of ids, by checksum, that no model learns from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def examples(docs: DataFrame, labels: DataFrame, label: str, most: int, id_column: str = "doc_id", text_column: str = "text") -> list[tuple[int, str, int]]:
    """About ``most`` distinct (id, text, label) that aren't held out, in order of id."""
    known = labels.where(F.col(label).isin(0, 1) & ~held_out(id_column)).select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("y"))
    chosen = known.sample(min(1.0, most / max(1, known.count())), seed=3).dropDuplicates(["id"])
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where(F.length("text").between(1, LONGEST_EXAMPLE))
    # The ids chosen are bounded by ``most``, so they can be sent to every task.
    found = {text: (key, text, y) for key, text, y in texts.join(F.broadcast(chosen), "id").select("id", "text", "y").toLocalIterator()}
    return sorted(found.values())
