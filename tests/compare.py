"""Row comparison of Spark results with reference SQL run by DuckDB."""

import datetime as dt
import math
from collections import Counter

import duckdb

from tests.conftest import TABLES


def duck(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 9)
    return v


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_rows, sql_rows, label=""):
    got, want = normalised(spark_rows), normalised(sql_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{label}: {sum(missing.values())} rows only in the reference, {sum(extra.values())} only in Spark; "
        f"e.g. reference {list(missing)[:3]} spark {list(extra)[:3]}")
