"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as row multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("d", str(value.normalize()) if value != 0 else "0")
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", float(f"{value:.9g}"))
    if isinstance(value, int):
        return ("d", str(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value.isoformat())
    if isinstance(value, dt.date):
        return ("t", value.isoformat())
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, (list, tuple)):
        return ("a",) + tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return ("m",) + tuple(sorted(((k, norm(v)) for k, v in value.items()), key=repr))
    return ("s", str(value))


def _key(row):
    return repr(row)


def rows_of_spark(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, duck_rows, label=""):
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(
            f"{label}: {len(a)} spark rows vs {len(b)} duckdb rows\n"
            f" only spark: {only_a}\n only duckdb: {only_b}"
        )


def check_against_sql(spark, data_dir, query, sql, label=""):
    df = query(spark, data_dir)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(data_dir), sql), label)
    return df
