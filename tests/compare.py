"""Compare a Spark DataFrame with a DuckDB query result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb

TABLES = ("tweets", "tweet_feed", "lang_names", "blocked_langs")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, json_cols: bool):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dict):
        return tuple((k, _norm(x, json_cols)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, json_cols)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, json_cols) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), json_cols)
    if isinstance(v, str) and json_cols:
        return json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def spark_rows(df, json_columns=()) -> list[tuple]:
    cols = df.columns
    out = []
    for r in df.collect():
        out.append(tuple(_norm(r[c], c in json_columns) for c in cols))
    return out


def duck_rows(con, sql: str, json_columns=()) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    return cols, [tuple(_norm(v, c in json_columns) for c, v in zip(cols, r)) for r in rows]


def assert_same(df, con, sql: str, json_columns=(), name: str = "") -> int:
    """Assert equal column names and equal row multisets; return the row count."""
    cols, expected = duck_rows(con, sql, json_columns)
    assert list(df.columns) == list(cols), f"{name}: columns {df.columns} != {cols}"
    got = spark_rows(df, json_columns)
    ce, cg = Counter(expected), Counter(got)
    if ce != cg:
        missing = list((ce - cg).elements())[:5]
        extra = list((cg - ce).elements())[:5]
        raise AssertionError(f"{name}: {len(got)} rows vs {len(expected)} expected; "
                             f"missing {missing}; unexpected {extra}")
    return len(got)
