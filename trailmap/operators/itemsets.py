"""Sets of items that many baskets hold, and the rules they give.

A basket is a row's set of distinct items. Spark's parallel FP-growth finds the
frequent sets; a set's rules come from joins of the sets with each other.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_sets(baskets: DataFrame, percent: int = 1, items: str = "items") -> tuple[DataFrame, int]:
    """``items, cnt`` for each set held by at least ``percent`` in a hundred baskets, and the number of baskets.

    Each row of ``baskets`` is one basket, whatever the order of its items and
    however often it holds them; rows without an item are none. Sets may have any
    size, one included, and list their items in byte order. The floor is compared
    in whole numbers: ``100 * cnt >= percent * baskets``.

    The driver holds the frequent items, of which there are at most
    ``100 / percent`` times the mean number of distinct items in a basket.
    """
    if not 1 <= int(percent) <= 100:
        raise ValueError("percent must be between 1 and 100")
    sets = baskets.select(F.array_distinct(items).alias("items")).where(F.size("items") > 0)
    n = sets.count()
    least = max(1, -(-int(percent) * n // 100))
    # FP-growth rounds support * n up; half a basket less than the floor keeps rounding errors out.
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / max(n, 1)).fit(sets)
    found = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("cnt"))
    return found, n


def rules(sets: DataFrame, n: int) -> DataFrame:
    """``antecedent, consequent, cnt, confidence, lift`` from frequent sets and the number of baskets.

    Every item of every set of two or more is a consequent once, the set's other
    items being the antecedent. Each part of a frequent set is frequent itself, so
    all counts that the divisions need are in ``sets``.
    """
    several = sets.where(F.size("items") > 1).select("items", "cnt", F.explode("items").alias("consequent"))
    split = several.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "cnt")
    parts = sets.select(F.col("items").alias("antecedent"), F.col("cnt").alias("_of_antecedent"))
    singles = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("cnt").alias("_of_consequent"))
    confidence = F.col("cnt") / F.col("_of_antecedent")
    return split.join(parts, "antecedent").join(singles, "consequent").select(
        "antecedent",
        "consequent",
        "cnt",
        confidence.alias("confidence"),
        (confidence * F.lit(n) / F.col("_of_consequent")).alias("lift"),
    )
