"""Helpers to compare job results with plain-SQL statements of the same result.

``sql_frame`` runs a SQL statement in an in-process DuckDB connection over the
raw Parquet tables, each registered as a view under its table name.
``assert_same_rows`` compares two results as multisets of rows, with doubles
compared to a relative tolerance.
"""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import pandas as pd

from bankwatch.schemas import RAW_TABLES


def sql_frame(sql: str, data_dir: str, tables=None) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables or RAW_TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=cols, dtype=object)


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _rows(pdf: pd.DataFrame, digits: int) -> Counter:
    cols = list(pdf.columns)
    out = Counter()
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out[tuple(_norm(None if _isna(x) else x, digits) for x in rec)] += 1
    return out, cols


def _isna(x) -> bool:
    return x is None or x is pd.NaT


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns, dtype=object)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 9) -> None:
    """Equal column names and equal rows as multisets (doubles to ``digits`` places)."""
    assert list(actual.columns) == list(expected.columns), (
        list(actual.columns),
        list(expected.columns),
    )
    a, _ = _rows(actual, digits)
    e, _ = _rows(expected, digits)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(a.values())} vs {sum(e.values())}; "
            f"missing {missing}; unexpected {extra}"
        )
