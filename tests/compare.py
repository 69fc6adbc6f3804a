"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places) + 0.0
    if isinstance(value, decimal.Decimal):
        return round(float(value), places) + 0.0
    if isinstance(value, dict):
        return tuple(_norm(v, places) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v, places) for v in value)
    if isinstance(value, (dt.datetime, dt.date, str, int, bool)):
        return value
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def rows_of(records, places: int):
    return sorted((tuple(_norm(v, places) for v in r) for r in records), key=_key)


def assert_same_rows(spark_df, duck_rel, places: int = 6) -> None:
    """Same column names and the same rows (order ignored, doubles rounded)."""
    duck_cols = [c for c in duck_rel.columns]
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    left = rows_of(spark_df.collect(), places)
    right = rows_of(duck_rel.fetchall(), places)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert a == b, (a, b)
