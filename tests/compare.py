"""Comparing a Spark result with a reference result as multisets of rounded rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from tenantlens.sources.tables import RAW_SCHEMAS, table_path


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        # Sums may differ in the last bits with summation order; compare 8 digits.
        return 0.0 if abs(v) < 1e-9 else float(f"{v:.8g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_result, reference, limit: int = 5) -> None:
    s_cols, s_rows = spark_result
    r_cols, r_rows = reference
    assert s_cols == r_cols, f"columns differ: {s_cols} vs {r_cols}"
    a, b = rows_of(s_rows), rows_of(r_rows)
    only_s, only_r = a - b, b - a
    assert not only_s and not only_r, (
        f"{sum(only_s.values())} rows only in Spark, e.g. {list(only_s)[:limit]}; "
        f"{sum(only_r.values())} only in reference, e.g. {list(only_r)[:limit]}")
