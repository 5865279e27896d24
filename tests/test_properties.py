"""Laws of the neighbor rules on random sequences."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute
from trailmap.operators.chunks import chunks_from_rows
from trailmap.operators.counts import normalize, pair_counts
from trailmap.operators.neighbors import neighbors

sequences = st.dictionaries(
    st.integers(0, 20),
    st.lists(st.sampled_from(["a", "b", "c", "", "*", "A", "é"]), max_size=25),
    min_size=1,
    max_size=6,
)


def _rows(spark, seqs, reverse):
    rows = [(s, p, x) for s, t in seqs.items() for p, x in enumerate(t)]
    if reverse:
        rows.reverse()
    return spark.createDataFrame(rows, "seq long, k long, item string")


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(seqs=sequences, chunk=st.integers(1, 6), parts=st.integers(1, 5), rev=st.booleans())
def test_laws(spark, seqs, chunk, parts, rev):
    chunks = chunks_from_rows(
        _rows(spark, seqs, rev), "seq", ["k"], "item", chunk_size=chunk, partitions=parts
    )
    got = {}
    for rule in ("until_repeat", "window", "halt_on_repeat"):
        rows = neighbors(chunks, rule).collect()
        got[rule] = Counter((r.seq, r.pos, r.item, r.neighbor) for r in rows)
        assert sorted(got[rule].elements()) == brute.all_pairs(seqs, rule)
    for rule in ("until_repeat", "halt_on_repeat"):
        assert all(a != b for _, _, a, b in got[rule])
    assert not got["halt_on_repeat"] - got["until_repeat"]
    for s, t in seqs.items():
        if len(set(t)) == len(t):
            mine = Counter({k: v for k, v in got["until_repeat"].items() if k[0] == s})
            halt = Counter({k: v for k, v in got["halt_on_repeat"].items() if k[0] == s})
            assert mine == halt
    sums = normalize(pair_counts(neighbors(chunks, "until_repeat"))).groupBy("item").agg(
        F.sum("rel_freq").alias("s")
    )
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums.collect())
