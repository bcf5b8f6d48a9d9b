"""Run a Spark result and a DuckDB query over the same tables and compare them as multisets."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ["trip_history", "history_lines", "topic_messages", "trip_documents", "ride_requests"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _value(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, (int, float, decimal.Decimal)):
        return f"{float(v):.{digits}g}"
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return str({k: _value(x, digits) for k, x in sorted(v.items())})
    if isinstance(v, (list, tuple)):
        return str([_value(x, digits) for x in v])
    if isinstance(v, datetime.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    return str(v)


def rows_of(records, digits: int = 8) -> list[tuple]:
    out = [tuple(_value(x, digits) for x in r) for r in records]
    return sorted(out, key=lambda t: tuple("" if x is None else x for x in t))


def compare(spark_df, con, sql: str, digits: int = 8) -> tuple[list, list]:
    """(spark rows, duckdb rows), each normalised and sorted, in the Spark column order."""
    cols = spark_df.columns
    got = rows_of([tuple(r[c] for c in cols) for r in spark_df.collect()], digits)
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    exp = rows_of([tuple(r[i] for i in idx) for r in rel.fetchall()], digits)
    return got, exp
