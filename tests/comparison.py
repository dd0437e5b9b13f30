"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from enrolscope.operators.sql import reference_sql

RAW_TABLES = ("enrolment_counts", "demographic_update_counts", "biometric_update_counts",
              "urban_local_bodies", "rural_villages", "centre_zones", "state_centre_zones", "district_population")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(folder: str, name: str, sql: str | None = None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql if sql is not None else reference_sql()[name])
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_df, folder: str, name: str, sql: str | None = None) -> str | None:
    """None when the Spark result equals the reference result, else a short report.

    ``sql`` overrides the library's reference SQL for ``name``.
    """
    cols, expected = duckdb_rows(folder, name, sql)
    got = spark_df.collect()
    if list(spark_df.columns) != cols:
        return f"columns differ: {spark_df.columns} vs {cols}"
    a, b = normalized(got), normalized(expected)
    if a == b:
        return None
    extra, missing = a - b, b - a
    return (f"{sum(extra.values())} unexpected and {sum(missing.values())} missing rows; "
            f"e.g. unexpected {list(extra)[:2]} missing {list(missing)[:2]}")
