"""Tokenizers and line splitting as Spark column expressions.

Three tokenizers cover the ways a line becomes a sequence of items:

* ``words``      - maximal runs of characters other than space, tab, LF, CR
  and form feed. Never yields an empty token. Vertical tab and no-break space
  are token characters.
* ``whitespace`` - a cut at every single space, tab, LF, vertical tab, form
  feed and CR. Leading and inner empty pieces are the item ``""``, trailing
  ones are dropped; a line of separators only gives ``[]`` and the empty line
  gives ``[""]``.
* ``space``      - as ``whitespace``, but only U+0020 separates; tabs and other
  whitespace stay inside the tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that separate words: space, tab, LF, CR, form feed.
WORD_SEPARATORS = " \t\n\r\f"
# Characters that separate whitespace pieces: space, tab, LF, VT, FF, CR.
WHITESPACE_SEPARATORS = " \t\n\x0b\f\r"

MODES = ("words", "whitespace", "space")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(line) -> Column:
    """Maximal runs of non-separator characters; ``[]`` for blank lines."""
    return F.regexp_extract_all(_col(line), F.lit("[^ \\t\\n\\r\\f]+"), 0)


def whitespace_pieces(line) -> Column:
    """Cut at every whitespace character, trailing empty pieces dropped."""
    c = _col(line)
    kept = F.rtrim(c, F.lit(WHITESPACE_SEPARATORS))
    return F.when(
        (c != F.lit("")) & (kept == F.lit("")), F.array().cast("array<string>")
    ).otherwise(F.split(kept, "[ \\t\\n\\x0B\\f\\r]", -1))


def space_pieces(line) -> Column:
    """Cut at every space U+0020, trailing empty pieces dropped."""
    c = _col(line)
    kept = F.rtrim(c, F.lit(" "))
    return F.when(
        (c != F.lit("")) & (kept == F.lit("")), F.array().cast("array<string>")
    ).otherwise(F.split(kept, " ", -1))


def tokens(line, mode: str) -> Column:
    """The token array of ``line`` under ``mode`` (see the module docstring)."""
    if mode == "words":
        return words(line)
    if mode == "whitespace":
        return whitespace_pieces(line)
    if mode == "space":
        return space_pieces(line)
    raise ValueError(f"unknown tokenizer mode {mode!r}; expected one of {MODES}")


def tokenize(df: DataFrame, col: str, mode: str = "words", out: str = "tokens") -> DataFrame:
    """Adds ``out``, the tokens of ``col``; rows with a null ``col`` are dropped."""
    return df.where(F.col(col).isNotNull()).withColumn(out, tokens(col, mode))


def split_lines(text) -> Column:
    """Cuts a text value into lines at LF, CRLF and CR (breaks not kept)."""
    return F.split(_col(text), "\\r\\n|\\r|\\n", -1)
