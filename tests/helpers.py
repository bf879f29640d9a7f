"""Test helpers: writing small logs and comparing DataFrames with DuckDB."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from eventlens.sources.tables import SCHEMAS, table_path

LOGS = list(SCHEMAS)


def write_logs(spark: SparkSession, root: str, tables: dict[str, list[tuple]]) -> str:
    """Write each ``name: rows`` as ``<root>/<name>.parquet`` with the log's
    declared schema; logs not given are written empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            table_path(root, name))
    return root


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LOGS:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if isinstance(s.dtype, pd.api.extensions.ExtensionDtype) and \
                pd.api.types.is_numeric_dtype(s.dtype):
            # DuckDB gives nullable integers (<NA>); Spark gives floats (NaN).
            df[c] = s.astype("float64")
        elif pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.map(
                lambda v: isinstance(v, dt.date) and not isinstance(v, dt.datetime)).any():
            df[c] = pd.to_datetime(s).astype("datetime64[us]")
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


def assert_same(actual: DataFrame, expected: pd.DataFrame) -> None:
    a = normalise(actual.toPandas())
    expected = expected.copy()
    expected.columns = list(a.columns)
    b = normalise(expected)
    assert a.shape == b.shape, (a.shape, b.shape)
    pd.testing.assert_frame_equal(a, b, check_dtype=False, check_exact=False, rtol=1e-9)


def rows(df: DataFrame) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())
