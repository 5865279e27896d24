"""Text sinks and folder-to-folder jobs, on small made-up inputs."""

import os

import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from trailmap.plans import jobs
from trailmap.sinks.text import cluster_by_item, write_counts, write_pairs, write_stripes
from trailmap.sources.textfiles import read_lines


def _files(path):
    return sorted(f for f in os.listdir(path) if f.startswith("part-"))


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_read_lines_breaks_and_bom(spark, tmp_out):
    folder = os.path.join(tmp_out, "in")
    _write(folder, "a.txt", "﻿hello\r\nworld\rcr\n\nlast\n")
    _write(folder, "b.txt", "x\n﻿mid\n")
    got = sorted(r.line for r in read_lines(spark, folder).collect())
    assert got == sorted(["hello", "world", "cr", "", "last", "x", "﻿mid"])


def test_write_counts_one_sorted_file(spark, tmp_out):
    counts = spark.createDataFrame(
        [("b", 2), ("a", 1), ("10", 3), ("9", 4), ("é", 5)], "word string, cnt bigint"
    )
    out = os.path.join(tmp_out, "counts")
    write_counts(counts, out, 1)
    files = _files(out)
    assert len(files) == 1
    with open(os.path.join(out, files[0]), encoding="utf-8") as fh:
        assert fh.read() == "10\t3\n9\t4\na\t1\nb\t2\né\t5\n"
    with pytest.raises(FileExistsError):
        write_counts(counts, out, 1)
    write_counts(counts.where("word = 'a'"), out, 1, mode="overwrite")
    assert [r.value for r in spark.read.text(out).collect()] == ["a\t1"]


def test_write_pairs_shards(spark, tmp_out):
    rows = [(f"i{k % 7}", f"n{k}", 1, 10, 1 / (k + 1)) for k in range(60)]
    freqs = spark.createDataFrame(rows, "item string, neighbor string, cnt long, total long, rel_freq double")
    out = os.path.join(tmp_out, "pairs")
    write_pairs(freqs, out, 3)
    files = _files(out)
    assert 1 <= len(files) <= 3
    seen = {}
    for f in files:
        with open(os.path.join(out, f), encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        keys = [tuple(line.split("\t")[0].split(" ")) for line in lines]
        assert keys == sorted(keys)
        for item, _ in keys:
            seen.setdefault(item, set()).add(f)
    assert all(len(v) == 1 for v in seen.values())
    assert "i1 n1\t0.5" in {r.value for r in spark.read.text(out).collect()}


def test_write_stripes_format(spark, tmp_out):
    stripes = spark.createDataFrame(
        [("a", {"b": 0.25, "a": 0.75}), ("c", {"x": 1.0e-4, "y": 0.9999})],
        "item string, stripe map<string,double>",
    )
    out = os.path.join(tmp_out, "stripes")
    write_stripes(stripes, out, 2)
    got = sorted(r.value for r in spark.read.text(out).collect())
    assert got == ["a\t<(a,0.75)(b,0.25)>", "c\t<(x,1.0E-4)(y,0.9999)>"]


@pytest.mark.parametrize("write", [write_pairs, write_stripes])
def test_text_larger_than_memory_is_sorted(spark, tmp_out, monkeypatch, write):
    """The few tasks that write hold a set amount of text in memory; here 1 MB of about 15."""
    limits = []
    monkeypatch.setattr(RDD, "_memory_limit", lambda self: limits.append(1) or 1)
    rows = spark.range(3000).select(
        F.format_string("é%04d", F.col("id") * 7 % 3000).alias("item"), F.repeat(F.lit("n"), 10000).alias("neighbor"),
        F.lit(0.5).alias("rel_freq"), F.create_map(F.repeat(F.lit("n"), 10000), F.lit(0.5)).alias("stripe"),
    ).unionByName(spark.sql("select cast(null as string) item, 'x' neighbor, 1D rel_freq, map('x', 1D) stripe"))
    out = os.path.join(tmp_out, "out")
    write(rows.drop("stripe" if write is write_pairs else "neighbor"), out, 2)
    found = []
    for f in _files(out):
        with open(os.path.join(out, f), encoding="utf-8") as fh:
            items = [line[:5] for line in fh]
        assert items == sorted(items)
        found += items
    assert limits and len(_files(out)) <= 2
    assert sorted(found) == ["\n"] + [f"é{i:04d}" for i in range(3000)]


def test_sink_argument_checks(spark, tmp_out):
    df = spark.createDataFrame([("a", 1)], "word string, cnt bigint")
    with pytest.raises(ValueError):
        write_counts(df, os.path.join(tmp_out, "x"), 0)
    with pytest.raises(ValueError):
        write_counts(df, os.path.join(tmp_out, "x"), 1, mode="append")
    with pytest.raises(ValueError):
        cluster_by_item(df, 0, ["word"])


def test_cluster_single_partition_is_total_sort(spark):
    df = spark.range(50).select(F.format_string("%03d", (F.col("id") * 7) % 50).alias("item"),
                                F.lit("x").alias("neighbor"))
    out = cluster_by_item(df, 1)
    assert out.rdd.getNumPartitions() == 1
    items = [r.item for r in out.collect()]
    assert items == sorted(items)


BASKET_TEXT = "38 39 48 49 \n39 48 89 \n50 51 52 53 54 55 56 57 58 \n90 91 92 93 94 \n"


def test_pair_frequency_job(spark, tmp_out):
    folder = os.path.join(tmp_out, "in")
    _write(folder, "part1.txt", BASKET_TEXT)
    out = os.path.join(tmp_out, "out")
    rows = jobs.pair_frequency_job(spark, folder, out, 4).collect()
    assert len(rows) == 54
    lines = {r.value for r in spark.read.text(out).collect()}
    assert "39 48\t0.5" in lines and len(lines) == 54
    assert 1 <= len(_files(out)) <= 4
    with pytest.raises(FileExistsError):
        jobs.pair_frequency_job(spark, folder, out, 4)


def test_stripe_and_hybrid_jobs(spark, tmp_out):
    folder = os.path.join(tmp_out, "in")
    _write(folder, "part1.txt", BASKET_TEXT)
    s_out = os.path.join(tmp_out, "stripes")
    jobs.stripe_frequency_job(spark, folder, s_out, 2)
    lines = {r.value for r in spark.read.text(s_out).collect()}
    assert "50\t<(51,0.3333333333333333)(52,0.3333333333333333)(53,0.3333333333333333)>" in lines
    h_out = os.path.join(tmp_out, "hybrid")
    stripes = jobs.hybrid_frequency_job(spark, folder, h_out, 2).collect()
    assert len(stripes) == 15


def test_hybrid_job_empty_input(spark, tmp_out):
    folder = os.path.join(tmp_out, "in")
    _write(folder, "empty.txt", "")
    out = os.path.join(tmp_out, "out")
    assert jobs.hybrid_frequency_job(spark, folder, out, 4).count() == 0
    assert spark.read.text(out).count() == 0


def test_word_count_job(spark, tmp_out):
    folder = os.path.join(tmp_out, "in")
    _write(folder, "sample.txt", "this is a good good student , this is a bad bad engineer")
    out = os.path.join(tmp_out, "out")
    got = {r.word: r.cnt for r in jobs.word_count_job(spark, folder, out).collect()}
    assert got["good"] == 2 and got[","] == 1 and len(got) == 8
    assert len(_files(out)) == 1


def test_entry_point_checks_before_work(spark, tmp_out):
    with pytest.raises(ValueError):
        jobs.run_method(spark, "Pairs", 4, os.path.join(tmp_out, "missing"), tmp_out)
    with pytest.raises(ValueError):
        jobs.run_method(spark, "Stripe", 0, os.path.join(tmp_out, "missing"), tmp_out)


def test_frequencies_by_method(spark, tmp_out):
    folder = os.path.join(tmp_out, "in")
    _write(folder, "part1.txt", "x a b a c b\na a b\n")
    out = os.path.join(tmp_out, "methods")
    rows = jobs.frequencies_by_method(spark, folder, out, 2).collect()
    totals = {}
    for r in rows:
        totals[r.method] = totals.get(r.method, 0) + r.cnt
    assert totals == {"PairCoocur": 12, "Stripe": 15, "Hybrid": 6}
    assert sorted(os.listdir(out)) == ["Hybrid", "PairCoocur", "Stripe"]


@pytest.mark.parametrize("method", jobs.METHODS)
def test_results_are_stored_in_columns(spark, tmp_out, method):
    """What reads a result again, such as the text output, takes only the columns that it needs."""
    folder = os.path.join(tmp_out, "in")
    _write(folder, "part1.txt", BASKET_TEXT)
    found = jobs.run_method(spark, method, 2, folder, os.path.join(tmp_out, "out"))
    assert found.count() and found.inputFiles() and all(f.endswith(".parquet") for f in found.inputFiles())


def test_relative_frequencies_output_parallelism(spark):
    lines = spark.createDataFrame([(x,) for x in BASKET_TEXT.splitlines()], "line string")
    out = jobs.relative_frequencies(lines, method="PairCoocur", num_partitions=3)
    parts = out.rdd.glom().map(lambda rows: [(r.item, r.neighbor) for r in rows]).collect()
    assert len(parts) <= 3
    seen = {}
    for k, rows in enumerate(parts):
        assert rows == sorted(rows)
        for item, _ in rows:
            seen.setdefault(item, set()).add(k)
    assert all(len(v) == 1 for v in seen.values()) and len(seen) == 15
    with pytest.raises(ValueError):
        jobs.relative_frequencies(lines, num_partitions=0)
