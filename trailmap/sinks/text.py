"""Text sinks: word counts, pair frequencies and stripes as text lines.

Every sink first clusters its rows by key: at most ``num_files`` files, all rows
of one key in one file, each file sorted.

Modes follow Spark's writer: ``errorifexists`` (the default) refuses an
existing folder before any work; ``overwrite`` replaces it. A complete output
holds ``_SUCCESS``; a stopped run leaves a folder without it, which a rerun in
``overwrite`` mode replaces as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.functions.format import count_line, pair_line, stripe_line

ERROR_MODES = ("error", "errorifexists", "default")
MODES = ERROR_MODES + ("overwrite",)


def _check(num_files: int, mode: str) -> None:
    if int(num_files) < 1:
        raise ValueError("num_files must be at least 1")
    if mode not in MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {MODES}")


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


def refuse_existing(spark: SparkSession, path: str, mode: str) -> None:
    """Raises ``FileExistsError`` when ``path`` exists and ``mode`` forbids it."""
    if mode in ERROR_MODES and path_exists(spark, path):
        unfinished = not path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")
        hint = "; its writing was stopped, and mode='overwrite' replaces it" if unfinished else ""
        raise FileExistsError(f"output folder already exists: {path}{hint}")


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes the single string column of ``lines`` as text files at ``path``.

    Spark moves the files into place when all are complete and marks the
    folder with ``_SUCCESS``. A run that was stopped leaves an unmarked folder,
    which a rerun with ``mode="overwrite"`` replaces as a whole.
    """
    if mode not in MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {MODES}")
    refuse_existing(lines.sparkSession, path, mode)
    lines.write.mode(mode).text(path)


def cluster_by_item(
    df: DataFrame, num_partitions: int, keys: Sequence[str] = ("item", "neighbor")
) -> DataFrame:
    """At most ``num_partitions`` partitions, each key wholly in one, sorted.

    The first key decides the partition (hash partitioning); rows are then
    sorted by all keys within each partition. With one partition this is a
    total sort.
    """
    if int(num_partitions) < 1:
        raise ValueError("num_partitions must be at least 1")
    keys = list(keys)
    if int(num_partitions) == 1:
        return df.repartition(1).sortWithinPartitions(*keys)
    return df.repartition(int(num_partitions), keys[0]).sortWithinPartitions(*keys)


def _in_files(lines: DataFrame, num_files: int) -> DataFrame:
    """``value`` of ``item, value`` in at most ``num_files`` partitions, each sorted by item (UTF-8 bytes).

    These few tasks get all of the text. Spark's sorter of key-value pairs holds
    ``spark.python.worker.memory`` of it, whatever its size, and the rest on disk.
    """
    n = int(num_files)
    item = F.coalesce(F.concat(F.lit("+"), "item"), F.lit("")).cast("binary")  # a null item comes first
    keyed = lines.select(F.pmod(F.xxhash64("item"), F.lit(n)), item, F.col("value").cast("binary")).rdd
    ordered = keyed.map(lambda r: ((r[0], r[1]), r[2])).repartitionAndSortWithinPartitions(n, lambda key: key[0])
    found = lines.sparkSession.createDataFrame(ordered.map(lambda r: (r[1],)), "value binary", verifySchema=False)
    return found.select(F.col("value").cast("string"))


def write_counts(
    counts: DataFrame, path: str, num_files: int = 1, mode: str = "errorifexists"
) -> None:
    """``word<TAB>cnt`` lines, files sorted by word."""
    _check(num_files, mode)
    refuse_existing(counts.sparkSession, path, mode)
    clustered = cluster_by_item(counts, num_files, ["word"])
    write_lines(clustered.select(count_line().alias("value")), path, mode)


def write_pairs(
    freqs: DataFrame, path: str, num_files: int = 4, mode: str = "errorifexists"
) -> None:
    """``item<SPACE>neighbor<TAB>rel_freq`` lines; totals are not written.

    The lines of an item are ordered and joined in as many tasks as the session
    has; the few tasks that write the files only put the items in order.
    """
    _check(num_files, mode)
    refuse_existing(freqs.sparkSession, path, mode)
    lines = F.array_sort(F.collect_list(F.struct("neighbor", F.coalesce(pair_line(), F.lit("")).alias("line"))))
    text = F.array_join(F.transform(lines, lambda x: x["line"]), "\n")
    write_lines(_in_files(freqs.groupBy("item").agg(text.alias("value")), num_files), path, mode)


def write_stripes(
    stripes: DataFrame, path: str, num_files: int = 4, mode: str = "errorifexists"
) -> None:
    """``item<TAB><(B,f)(C,f)>`` lines, entries in neighbor order."""
    _check(num_files, mode)
    refuse_existing(stripes.sparkSession, path, mode)
    write_lines(_in_files(stripes.select("item", stripe_line().alias("value")), num_files), path, mode)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Parses ``word<TAB>cnt`` lines back into ``word, cnt``."""
    lines = spark.read.text(path)
    cut = F.length("value") - F.locate("\t", F.reverse("value"))
    return lines.select(
        F.substring("value", F.lit(1), cut).alias("word"),
        F.substring("value", cut + 2, F.lit(1 << 30)).cast("long").alias("cnt"),
    )
