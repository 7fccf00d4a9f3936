"""Helpers that compare a Spark result with DuckDB SQL over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter
from pathlib import Path

import duckdb

SQL_ROOT = Path(__file__).resolve().parent.parent / "orderflow"


def load_sql(relative: str) -> str:
    return (SQL_ROOT / relative).read_text()


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(f"{tables_dir}/*.parquet"):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same(df, tables_dir: str, sql: str, check_columns: bool = True):
    cols, expected = duck_rows(tables_dir, sql)
    if check_columns:
        assert df.columns == cols, (df.columns, cols)
    got = norm_rows(df.collect())
    exp = norm_rows(expected)
    if got != exp:
        missing = list((exp - got).items())[:10]
        extra = list((got - exp).items())[:10]
        raise AssertionError(f"rows differ: {sum((exp - got).values())} missing {missing}; "
                             f"{sum((got - exp).values())} extra {extra}")
