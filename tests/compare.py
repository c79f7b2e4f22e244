"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re
from collections import Counter

import duckdb

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "bizlens", "plans", "sql")


def read_sql(name: str) -> str:
    """Reference SQL ``name`` with every ``{other}`` placeholder replaced by that query's SQL."""
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        text = f.read()
    for other in re.findall(r"\{([a-z_]+)\}", text):
        text = text.replace("{" + other + "}", read_sql(other))
    return text


def duck_rows(base_dir: str, sql: str, tables) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return round(float(v), 6)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(spark_df, expected_rows, limit: int = 10):
    got = norm_rows([tuple(r) for r in spark_df.collect()])
    want = norm_rows(expected_rows)
    if got != want:
        extra = list((got - want).items())[:limit]
        missing = list((want - got).items())[:limit]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs reference {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in reference: {missing}"
        )
