"""trailmap: co-occurrence analytics over ordered sequences on Spark.

Counts words and directed item pairs in baskets, click histories and lines of
text, and answers "given item A, what share of the items that follow it are
B?" under three neighbor rules:

* ``until_repeat`` - every later item up to the anchor's next occurrence,
* ``window``       - the next ``w`` items, self-pairs included,
* ``halt_on_repeat`` - as ``until_repeat``, but only for anchors at or before
  the first position whose item recurs later in the sequence.

Every operator is a ``DataFrame -> DataFrame`` transformation built from
Spark SQL expressions, so Catalyst plans it and the work is partitioned and
shuffled by Spark.
"""

from trailmap.operators.chunks import (
    DEFAULT_CHUNK,
    chunks_from_arrays,
    chunks_from_rows,
    sequences_from_chunks,
)
from trailmap.operators.neighbors import neighbors, RULES
from trailmap.operators.counts import pair_counts, marginals, normalize, frequencies
from trailmap.operators.stripes import (
    to_stripes,
    merge_stripes,
    occurrence_stripes,
    normalize_stripes,
    count_stripes,
)
from trailmap.functions.tokenize import tokenize, split_lines

__all__ = [
    "DEFAULT_CHUNK",
    "chunks_from_arrays",
    "chunks_from_rows",
    "sequences_from_chunks",
    "neighbors",
    "RULES",
    "pair_counts",
    "marginals",
    "normalize",
    "frequencies",
    "to_stripes",
    "merge_stripes",
    "occurrence_stripes",
    "normalize_stripes",
    "count_stripes",
    "tokenize",
    "split_lines",
]
