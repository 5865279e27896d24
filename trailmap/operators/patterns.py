"""Series of items that many sequences hold in the same order."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: No pattern is longer than a sequence, and no array longer than this.
ANY_LENGTH = 2**31 - 1


def ordered_patterns(sequences: DataFrame, percent: int = 1, items: str = "items") -> DataFrame:
    """``pattern, cnt, share``: series of two or more items held by at least ``percent`` in a hundred sequences.

    A sequence holds a pattern when the pattern's items occur in it in that order,
    whatever stands between them. It counts once, however often it does. Patterns
    may repeat items and have any length. Rows without an item are no sequences.
    The floor is compared in whole numbers: ``100 * cnt >= percent * sequences``.
    """
    if not 1 <= int(percent) <= 100:
        raise ValueError("percent must be between 1 and 100")
    held = sequences.where(F.size(items) > 0).select(F.transform(items, lambda x: F.array(x)).alias("sequence"))
    n = held.count()
    least = max(1, -(-int(percent) * n // 100))
    # The miner rounds support * n up; half a sequence less than the floor keeps rounding errors out.
    miner = PrefixSpan(minSupport=(least - 0.5) / max(n, 1), maxPatternLength=ANY_LENGTH)
    found = miner.findFrequentSequentialPatterns(held).where(F.size("sequence") > 1)
    cnt = F.col("freq").cast("long")
    return found.select(F.flatten("sequence").alias("pattern"), cnt.alias("cnt"), (cnt / F.lit(max(n, 1))).alias("share"))
