"""Compare a Spark result with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("log_lines", "tag_lines", "city_lines", "event_pages", "files")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def norm(value):
    """A hashable, order-aware canonical form of one value from either engine."""
    if value is None:
        return None
    if hasattr(value, "asDict") and isinstance(value, tuple):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((norm(k), norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (float, Decimal)):
        return round(float(value), 9)
    return value


def struct_dicts_to_tuples(value):
    """DuckDB returns structs as dicts; turn them into tuples in field order."""
    if isinstance(value, dict):
        return tuple(struct_dicts_to_tuples(v) for v in value.values())
    if isinstance(value, list):
        return [struct_dicts_to_tuples(v) for v in value]
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str, maps: tuple[int, ...] = ()) -> Counter:
    out = Counter()
    for row in con.execute(sql).fetchall():
        vals = []
        for i, v in enumerate(row):
            vals.append(norm(v) if i in maps else norm(struct_dicts_to_tuples(v)))
        out[tuple(vals)] += 1
    return out


def diff(a: Counter, b: Counter, limit: int = 3) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
