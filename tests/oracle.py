"""Compare a Spark result with an embedded-SQL statement of the same query."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from clinicflow.schema import SCHEMAS


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def norm(v):
    if v is None:
        return ("", None)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, decimal.Decimal):
        return ("n", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("n", f"{v:.9g}")
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", str(v))


def rows_of_spark(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql, ordered=False):
    sql_cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert df.columns == sql_cols, (df.columns, sql_cols)
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    if ordered:
        assert got == want
    else:
        assert sorted(got, key=repr) == sorted(want, key=repr)
