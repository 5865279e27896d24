"""Sequence sources: from stored tables to chunked sequences.

Each builder states how a table becomes sequences: which rows count, which
key groups them, how items are ordered and what the item is. Tables with one
item a row give chunks (see :mod:`trailmap.operators.chunks`), text columns one
token array a line (see :mod:`trailmap.operators.lines`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.functions.tokenize import split_lines, tokens, words
from trailmap.operators.chunks import DEFAULT_CHUNK, chunks_from_rows


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``tables_dir``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def basket_chunks(basket_rows: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Point-of-sale rows as baskets.

    One sequence per ``basket_id``; a re-delivered copy (same ``row_id``)
    counts once; rows with a null ``item_code`` are dropped; items in
    ``line_no`` then ``row_id`` order; item codes kept exactly.
    """
    rows = basket_rows.where(F.col("item_code").isNotNull() & F.col("basket_id").isNotNull())
    return chunks_from_rows(
        rows, "basket_id", ["line_no", "row_id"], "item_code", dedupe=True, chunk_size=chunk_size
    )


def click_chunks(
    page_views: DataFrame, item: str = "page_type", chunk_size: int = DEFAULT_CHUNK
) -> DataFrame:
    """Page views as visitor histories.

    One sequence per non-null ``visitor_id``; a re-delivered copy (same
    ``view_id``) counts once; views in ``viewed_at`` then ``view_id`` order,
    whatever their arrival time; the item is ``item`` (``page_type`` or
    ``product_code``), kept exactly. Rows whose item is null are left out.
    """
    rows = page_views.where(F.col("visitor_id").isNotNull() & F.col(item).isNotNull())
    return chunks_from_rows(
        rows, "visitor_id", ["viewed_at", "view_id"], item, dedupe=True, chunk_size=chunk_size
    )


def order_chunks(lineitem: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Order lines as baskets of parts.

    One sequence per ``l_orderkey``; rows with a null ``l_partkey`` dropped;
    ordered by ``l_linenumber`` then ``l_partkey`` as numbers, nulls first;
    the item is the part key as a decimal string. Repeated rows all stay.
    """
    rows = lineitem.where(F.col("l_partkey").isNotNull() & F.col("l_orderkey").isNotNull())
    return chunks_from_rows(
        rows,
        "l_orderkey",
        ["l_linenumber", "l_partkey"],
        F.col("l_partkey").cast("string"),
        chunk_size=chunk_size,
    )


def event_chunks(events: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Events as user histories of event types.

    One sequence per non-null ``user_id``; rows with a null ``event_type``
    dropped; ordered by ``ts``, ``event_id``, ``event_type``, nulls first.
    Repeated rows all stay.
    """
    rows = events.where(F.col("user_id").isNotNull() & F.col("event_type").isNotNull())
    return chunks_from_rows(
        rows, "user_id", ["ts", "event_id", "event_type"], "event_type", chunk_size=chunk_size
    )


def text_sequences(df: DataFrame, text: str) -> DataFrame:
    """``tokens``: the words of each line of a text column.

    Text values are cut at LF, CRLF and CR; no pair crosses a line break.
    """
    lines = df.where(F.col(text).isNotNull()).select(F.explode(split_lines(text)).alias("line"))
    return lines.select(words("line").alias("tokens"))


def line_sequences(df: DataFrame, line: str, mode: str) -> DataFrame:
    """``tokens``: each row's ``line`` as one sequence, tokenized with ``mode``.

    Repeated lines are separate sequences and count every time.
    """
    return df.where(F.col(line).isNotNull()).select(tokens(line, mode).alias("tokens"))
