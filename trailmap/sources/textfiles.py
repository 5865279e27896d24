"""Text file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line``: one row per line of a text file or of every file in a folder.

    A line ends at LF, CRLF or a CR not followed by LF; the break is not part
    of the row. A byte-order mark at the start of a file is not part of its
    first line (Spark's line reader skips it), while one inside a file is
    kept. Empty lines are rows holding ``""``; text is not trimmed. Files are
    split across tasks, so one large file is still read in parallel.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    return lines.select(F.col("value").alias("line"))
