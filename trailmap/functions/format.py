"""Text renderings of results, as written by the text sinks.

Doubles are printed as Spark casts them to string: the fewest digits that
identify the double, plain with at least one decimal from 0.001 up (``0.5``,
``1.0``) and as ``d.dddE-n`` below (``1.0E-4``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_line(word="word", cnt="cnt") -> Column:
    """``word<TAB>cnt``."""
    return F.concat(F.col(word), F.lit("\t"), F.col(cnt).cast("string"))


def pair_line(item="item", neighbor="neighbor", value="rel_freq") -> Column:
    """``item<SPACE>neighbor<TAB>value``."""
    return F.concat(
        F.col(item), F.lit(" "), F.col(neighbor), F.lit("\t"), F.col(value).cast("string")
    )


def stripe_text(stripe="stripe") -> Column:
    """``<(B,f)(C,f)>`` with entries in neighbor (UTF-8 byte) order."""
    entries = F.array_sort(F.map_entries(F.col(stripe)))
    body = F.array_join(
        F.transform(
            entries,
            lambda e: F.concat(
                F.lit("("), e["key"], F.lit(","), e["value"].cast("string"), F.lit(")")
            ),
        ),
        "",
    )
    return F.concat(F.lit("<"), body, F.lit(">"))


def stripe_line(item="item", stripe="stripe") -> Column:
    """``item<TAB><(B,f)(C,f)>``."""
    return F.concat(F.col(item), F.lit("\t"), stripe_text(stripe))
