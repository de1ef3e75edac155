"""Helpers that compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("movies", "ratings", "links", "tags", "users", "rating_uploads", "movie_uploads")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        if os.path.exists(f"{tables_dir}/{t}.parquet"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits)
    if isinstance(v, dict):
        return _norm(tuple(v.values()), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def normalized(rows, digits: int = 9) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def diff(spark_rows, duck_rows_, ordered: bool = False, digits: int = 9) -> str:
    """Empty when both row lists hold the same rows (in order when ``ordered``)."""
    a, b = normalized(spark_rows, digits), normalized(duck_rows_, digits)
    if ordered:
        if a == b:
            return ""
        for i, (x, y) in enumerate(zip(a, b)):
            if x != y:
                return f"row {i}: spark={x} duckdb={y}"
        return f"lengths {len(a)} vs {len(b)}"
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return ""
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return f"{len(a)} vs {len(b)} rows; only spark: {only_a}; only duckdb: {only_b}"
