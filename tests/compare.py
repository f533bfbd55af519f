"""Helpers to compare Spark results with DuckDB reference SQL or with plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

from homelens.sources.tables import LANDING_TABLES, table_path

DIGITS = 6


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in LANDING_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    return con.sql(sql).df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, (list, np.ndarray)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, DIGITS) + 0.0
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(value).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _norm(value.item())
    if value is pd.NaT:
        return None
    return value


def rows_of(frame: pd.DataFrame, columns: list[str], date_columns: tuple[str, ...] = ()) -> Counter:
    frame = frame[columns].copy()
    for c in date_columns:
        frame[c] = [None if v is None or v is pd.NaT else pd.Timestamp(v).date() for v in frame[c]]
    out = Counter()
    for rec in frame.itertuples(index=False, name=None):
        out[tuple(_norm(v) for v in rec)] += 1
    return out


def spark_rows(df) -> tuple[Counter, list[str], tuple[str, ...]]:
    """Rows of a Spark result, its column names and the names of its DATE columns."""
    dates = tuple(f.name for f in df.schema.fields if f.dataType.typeName() == "date")
    pdf = df.toPandas()
    return rows_of(pdf, list(pdf.columns)), list(pdf.columns), dates


def assert_same_rows(expected: Counter, actual: Counter, label: str = "") -> None:
    missing = expected - actual
    extra = actual - expected
    if missing or extra:
        sample_m = list(missing.items())[:5]
        sample_e = list(extra.items())[:5]
        raise AssertionError(
            f"{label}: {sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected rows\n"
            f"missing e.g. {sample_m}\nunexpected e.g. {sample_e}"
        )
