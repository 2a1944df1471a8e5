"""Compare Spark results with the same question asked of DuckDB."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duck_rows(sql: str, root: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with every Parquet table under ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        # Round to significant digits so large sums and tiny ratios compare
        # alike whatever order each engine added them in.
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalise(rows, digits=9):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_bag(actual, expected, digits=9):
    """Bags of rows equal after rounding floats to ``digits`` significant digits."""
    a = normalise(actual, digits)
    e = normalise(expected, digits)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(a.values())} vs {sum(e.values())}; "
            f"missing {missing}; unexpected {extra}")


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
