"""Compare a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "is_integer") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of_spark(df, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall())


def _near(a, b, digits: int) -> bool:
    """Equal, but rounded floats may differ by one in the last place."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_near(x, y, digits) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) < 1.5 * 10.0**-digits
    return a == b


def _without_floats(row):
    return tuple(_without_floats(v) if isinstance(v, tuple) else "float" if isinstance(v, float) else v for v in row)


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    """Same columns and the same multiset of rows; floats may differ in the last of ``digits`` places."""
    got, want = rows_of_spark(df, digits), rows_of_duck(con, sql, digits)
    names = [d[0] for d in con.execute(sql).description]
    assert df.columns == names, (df.columns, names)
    missing, extra = want - got, got - want
    # Rounding can send two floats that are nearly equal to different sides.
    order = lambda row: (repr(_without_floats(row)), repr(row))
    pairs = zip(sorted(missing.elements(), key=order), sorted(extra.elements(), key=order))
    same = missing.total() == extra.total() and all(_near(a, b, digits) for a, b in pairs)
    assert same, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
