"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt

import pandas as pd


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, pd.Timestamp):
        v = v.tolist()
        if isinstance(v, list):
            return tuple(_norm(x) for x in v)
    if v is None or (not isinstance(v, (str, bytes)) and pd.isna(v)):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, (dt.date, dt.datetime, pd.Timestamp)):
        return pd.Timestamp(v).isoformat()
    return v


def rows(pdf: pd.DataFrame, columns) -> list:
    """Rows of ``pdf`` as comparable tuples, sorted (row order ignored)."""
    out = [tuple(_norm(x) for x in rec) for rec in pdf[list(columns)].itertuples(index=False)]
    return sorted(out, key=repr)


def same_rows(spark_df, expected: pd.DataFrame) -> tuple[bool, str]:
    """Compare a Spark DataFrame with expected rows by column name, as multisets."""
    got = spark_df.toPandas()
    columns = list(spark_df.columns)
    if sorted(columns) != sorted(expected.columns):
        return False, f"columns {columns} vs {list(expected.columns)}"
    a, b = rows(got, columns), rows(expected, columns)
    if a == b:
        return True, ""
    sa, sb = set(a), set(b)
    return False, f"{len(a)} vs {len(b)} rows; only spark {list(sa - sb)[:2]}; only expected {list(sb - sa)[:2]}"
