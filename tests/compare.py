"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

def run_duckdb(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in sorted(os.listdir(tables_dir)):
        name, kind = os.path.splitext(file)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, file)}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value.isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, bool):
        return ("i", int(value))
    if isinstance(value, float):
        if math.isnan(value):
            return ("f", "nan")
        return ("f", round(value, 6))
    if isinstance(value, int):
        return ("i", value)
    if value is None:
        return ("", "")
    if hasattr(value, "__float__") and not isinstance(value, str):
        return ("f", round(float(value), 6))
    return ("s", str(value))


def normalized(rows):
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, sql: str, tables_dir: str, float_cols=()):
    columns, expected = run_duckdb(sql, tables_dir)
    got_columns = spark_df.columns
    assert [c.lower() for c in got_columns] == [c.lower() for c in columns], (got_columns, columns)
    got = [tuple(r) for r in spark_df.collect()]
    got_n, exp_n = normalized(got), normalized(expected)
    if got_n != exp_n:
        missing = [r for r in exp_n if r not in got_n][:5]
        extra = [r for r in got_n if r not in exp_n][:5]
        raise AssertionError(f"{len(got_n)} rows vs {len(exp_n)} expected; "
                             f"missing {missing}; extra {extra}")
    return len(got)
