"""Comparison of Spark results with reference SQL run on DuckDB."""

import math
import os

import duckdb


def duck(tables_dir):
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')"
            )
    return con


def _key(row):
    return tuple(
        (x is None, type(x).__name__, round(x, 12) if isinstance(x, float) else x) for x in row
    )


def same_rows(got, expected):
    """Asserts equal multisets of rows; doubles equal to 12 significant digits."""
    got = sorted((tuple(r) for r in got), key=_key)
    expected = sorted((tuple(r) for r in expected), key=_key)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for a, b in zip(got, expected):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-12), (a, b)
            else:
                assert x == y, (a, b)
