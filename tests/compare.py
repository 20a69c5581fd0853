"""Helpers to compare a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLE_NAMES = ("seed_products", "seed_customers", "seed_orders", "order_messages",
               "raw_order_events", "prod_orders", "order_ledger", "task_history")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (dt.date, bytes, bytearray)):
        return v.isoformat() if isinstance(v, dt.date) else bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=_key)


def diff(spark_df, con, sql, limit=5):
    """Empty string when both sides hold the same rows and column names."""
    rel = con.sql(sql)
    problems = []
    if [c.lower() for c in rel.columns] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns {spark_df.columns} != {rel.columns}")
    a, b = spark_rows(spark_df), duck_rows(con, sql)
    if a != b:
        sa, sb = set(a), set(b)
        problems.append(f"rows {len(a)} vs {len(b)}; spark only {sorted(sa - sb, key=_key)[:limit]}; "
                        f"duckdb only {sorted(sb - sa, key=_key)[:limit]}")
    return "; ".join(problems)
