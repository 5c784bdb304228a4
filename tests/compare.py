"""Compare a Spark DataFrame with a DuckDB query as multisets of rows."""

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = [
    "incoming_events", "grade_events", "incoming_log", "kafka_records",
    "sentences", "word_counts", "person_directory",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df: DataFrame):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(df: DataFrame, con, sql: str):
    got = rows_of_spark(df)
    cols = list(df.columns)
    exp_rel = con.execute(sql)
    exp_cols = [d[0] for d in exp_rel.description]
    exp = [tuple(norm(x) for x in r) for r in exp_rel.fetchall()]
    assert [c.lower() for c in cols] == [c.lower() for c in exp_cols], (cols, exp_cols)
    g, e = Counter(got), Counter(exp)
    missing = list((e - g).elements())[:5]
    extra = list((g - e).elements())[:5]
    assert not missing and not extra, f"{len(got)} vs {len(exp)} rows; missing {missing}; extra {extra}"
