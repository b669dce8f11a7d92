"""Comparing Spark results with expected-result SQL run on DuckDB."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ("landed_files", "payroll_lines", "registry_lines", "leave_lines", "note_lines", "payroll_statements")


def data_dir(name: str) -> str:
    """A folder of input tables under ``TEST_DATA_DIR`` (sf0.001, sf0.01, odd...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def rows_of_spark(df, columns=None, digits=6):
    cols = columns or df.columns
    return sorted(
        (tuple(_norm(r[c], digits) for c in cols) for r in df.select(*cols).collect()),
        key=_sort_key,
    )


def rows_of_sql(con, sql, columns=None, digits=6):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns] if columns else range(len(names))
    return sorted(
        (tuple(_norm(r[i], digits) for i in idx) for r in rel.fetchall()), key=_sort_key
    )


def assert_same(df, con, sql, columns=None, digits=6):
    got = rows_of_spark(df, columns, digits)
    want = rows_of_sql(con, sql, columns or df.columns, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark  {g}\n duckdb {w}"
