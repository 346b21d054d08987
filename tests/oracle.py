"""Compare a Spark DataFrame with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("action_log", "op_codes", "flagged_players", "flag_entries", "saved_features", "model_scores", "documents")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return bool(v)
    return v


def normalized(rows, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df, columns: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    cols = columns or df.columns
    return cols, [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def assert_matches_sql(df, sql: str, data_dir: str, places: int = 6) -> None:
    cols, expected = duckdb_rows(sql, data_dir)
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    _, actual = spark_rows(df, cols)
    a, e = normalized(actual, places), normalized(expected, places)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"first difference:\n spark  {x}\n duckdb {y}"
