"""Compare a Spark query result with a DuckDB statement over the same Parquet tables.

Used by the test suite: rows are normalised (decimals and floats to rounded
floats, dates and times to ISO text) and compared as sorted multisets.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

TABLES = ("web_events", "reservations", "booking_orders", "orderaddresses", "collections", "hotel_chains",
          "event_items", "fx_rates")


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    try:
        for t in TABLES:
            path = os.path.join(root, f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        rel = con.sql(sql)
        return list(rel.columns), rel.fetchall()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _same(got: tuple, want: tuple) -> bool:
    """Equal rows; sums of doubles depend on their order, so floats may be one unit of the sixth decimal apart."""
    return all(g == w or (isinstance(g, float) and isinstance(w, float) and abs(g - w) < 1.5e-6)
               for g, w in zip(got, want))


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(spark_df, sql: str, root: str) -> tuple[bool, str]:
    """Return ``(equal, message)`` for a Spark DataFrame and a DuckDB statement."""
    cols, expected = duckdb_rows(sql, root)
    if list(spark_df.columns) != cols:
        return False, f"columns differ: spark={spark_df.columns} duckdb={cols}"
    got = normalised(tuple(r) for r in spark_df.collect())
    want = normalised(expected)
    if len(got) == len(want) and all(_same(g, w) for g, w in zip(got, want)):
        return True, f"{len(got)} rows equal"
    missing = [r for r in want if r not in got][:3]
    extra = [r for r in got if r not in want][:3]
    return False, f"spark {len(got)} rows, duckdb {len(want)} rows; missing {missing}; extra {extra}"
