"""Helpers to compare a Spark result with a DuckDB result, row for row."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def diff(spark_cols, spark_rows, duck_cols, duck_rows_, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the first differences."""
    if list(spark_cols) != list(duck_cols):
        return f"columns differ: spark={spark_cols} duckdb={duck_cols}"
    a, b = normalized(spark_rows), normalized(duck_rows_)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"rows differ: spark={len(a)} duckdb={len(b)}\n only spark: {only_a}\n only duckdb: {only_b}"
