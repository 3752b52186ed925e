"""Comparison helpers: Spark results against DuckDB check queries."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["shop_events", "product_catalog", "brand_directory", "category_tree", "order_lines", "event_receipts"]


def data_dir(sf: str) -> str:
    """Folder of the tables at scale ``sf`` (for example ``sf0.01`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(x, digits: int = 6):
    """A comparable text form of one value: NULLs, NaN, numbers, dates, instants."""
    if x is None:
        return "NULL"
    if isinstance(x, bool):
        return str(x)
    if isinstance(x, float):
        if math.isnan(x):
            return "NaN"
        if x.is_integer() and abs(x) < 2**53:
            return str(int(x))
        return repr(round(x, digits))
    if isinstance(x, int):
        return str(x)
    if isinstance(x, datetime.datetime):
        if x.tzinfo is not None:
            x = x.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return x.isoformat()
    if isinstance(x, datetime.date):
        return datetime.datetime(x.year, x.month, x.day).isoformat()
    if hasattr(x, "__float__") and not isinstance(x, str):
        return norm_value(float(x), digits)
    return str(x)


def norm_rows(rows, digits: int = 6):
    return sorted(tuple(norm_value(v, digits) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str, columns=None):
    rel = con.sql(sql)
    if columns is not None:
        rel = rel.select(*[f'"{c}"' for c in columns])
    return rel.fetchall()


def assert_same(df, con, sql: str, digits: int = 6):
    """The Spark DataFrame and the DuckDB query return the same multiset of rows."""
    got = norm_rows(spark_rows(df), digits)
    want = norm_rows(duck_rows(con, sql, df.columns), digits)
    if got != want:
        g, w = set(got), set(want)
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; "
            f"only in Spark: {sorted(g - w)[:5]}; only in the check query: {sorted(w - g)[:5]}"
        )
