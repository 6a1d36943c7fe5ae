"""Helpers to compare query results with reference results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

FEEDS = ["cost_reports", "report_cells", "report_texts", "code_names", "state_codes", "provider_file", "settlement_cells", "kpi_terms"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return v.strftime("%Y-%m-%d") if (v.hour, v.minute, v.second) == (0, 0, 0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            return _norm_value(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm_value(x) for x in v.asDict().values())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm_value(x) for x in seq)
    if pd.isna(v) if not isinstance(v, str) else False:
        return None
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm_value(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, name: str = "") -> None:
    assert list(actual.columns) == list(expected.columns), (name, list(actual.columns), list(expected.columns))
    a = sorted(rows_of(actual), key=_sort_key)
    e = sorted(rows_of(expected), key=_sort_key)
    assert len(a) == len(e), f"{name}: {len(a)} rows, expected {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q) for p, q in zip(x, y))]
    assert not bad, f"{name}: {len(bad)} differing rows, first: {bad[:3]}"
