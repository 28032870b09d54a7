"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

TABLES = ["stock_balances", "stock_reservations", "erp_styles", "erp_colors", "erp_sizes",
          "sku_barcodes", "barcode_prices", "product_variants", "product_notes",
          "store_orders", "order_lines", "contact_history", "erp_replies", "erp_customers", "run_logs"]


def normalise(v):
    """Plain comparable Python value: decimals by value, nested values as tuples."""
    if v is None:
        return None
    if isinstance(v, Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dict):
        return tuple(normalise(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normalise(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(df, root: str, sql: str):
    """The Spark DataFrame and the SQL give the same columns and the same multiset of rows."""
    names, expected = duckdb_rows(root, sql)
    assert df.columns == names, (df.columns, names)
    got = sorted((normalise(tuple(r)) for r in df.collect()), key=sort_key)
    want = sorted((normalise(tuple(r)) for r in expected), key=sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
