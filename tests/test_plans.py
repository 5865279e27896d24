"""Physical plans: no Python workers, no cartesian products, pruned scans."""

import os
import re

import pytest

from trailmap.operators import chunks
from trailmap.plans import baskets, clicks, jobs, text

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
          "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

QUERIES = [
    baskets.basket_pair_frequencies,
    baskets.basket_hybrid_frequencies,
    baskets.anchor_fanout,
    baskets.basket_sequence_profile,
    clicks.click_window_stripes,
    clicks.neighbors_halt_on_repeat,
    text.text_pair_frequencies,
    text.next_word_top_k,
    jobs.basket_line_pair_frequencies,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_or_cartesian(spark, data_dir, query):
    plan = _plan(query(spark, os.path.join(data_dir, "sf0.001")))
    for word in BANNED:
        assert word not in plan


def test_scan_reads_only_needed_columns(spark, data_dir, monkeypatch):
    tables = os.path.join(data_dir, "sf0.001")
    # Without the stored chunks in between, the plan shows the scans of the table itself.
    monkeypatch.setattr(chunks, "stash", lambda df, name: df)
    scans = re.findall(r"FileScan parquet \[(.*?)\]", _plan(clicks.click_pair_frequencies(spark, tables)))
    read = {column.split("#")[0] for scan in scans for column in scan.split(",")}
    assert read == {"visitor_id", "viewed_at", "view_id", "page_type"}
    plan = _plan(text.word_count(spark, tables))
    assert "ReadSchema: struct<line:string>" in plan


def test_top_k_is_limited_per_group_before_shuffle(spark, data_dir):
    plan = _plan(text.next_word_top_k(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan
