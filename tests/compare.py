"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb

from glucoscope.oracles import all_oracles


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, 6) + 0.0
        return r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duck_rows(tables_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(f"SELECT {', '.join(columns)} FROM ({sql}) AS q")
    return [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def spark_rows(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_matches_oracle(df, name: str, tables_dir: str, min_rows: int = 0):
    sql = all_oracles()[name]
    cols = df.columns
    got = Counter(spark_rows(df))
    want = Counter(duck_rows(tables_dir, sql, cols))
    assert sum(want.values()) >= min_rows, f"{name}: reference has only {sum(want.values())} rows"
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
