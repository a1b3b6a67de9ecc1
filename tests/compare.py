"""Compare a Spark DataFrame with a DuckDB statement as multisets of rows."""

import datetime as dt
import math
import os

import duckdb

TABLES = ("loan_export", "repayment_export", "monitoring_log")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    cols = [d[0] for d in cursor.description]
    return cols, cursor.fetchall()


def _norm(value, digits):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(df, data_dir, sql, digits=6):
    cols, expected = duck(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = normalise([tuple(r) for r in df.collect()], digits)
    want = normalise(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
