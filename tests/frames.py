"""Order-insensitive comparison of two result tables with a float tolerance."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0) and v.tzinfo is None:
        v = v.date()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "as_tuple") and not isinstance(v, float):
        return float(v)
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple(_sort_part(x) for x in r))


def _sort_part(x):
    if x is None:
        return (0, 0.0, "")
    if isinstance(x, (int, float)):
        return (1, float(x), "")
    return (2, 0.0, str(x))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= rel * (1.0 + abs(float(b)))
    return a == b


def diff_frames(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> str | None:
    """None when equal as multisets of rows (floats within ``rel``), else a message."""
    cols = list(expected.columns)
    if list(actual.columns) != cols:
        return f"columns differ: {list(actual.columns)} vs {cols}"
    a, b = rows_of(actual, cols), rows_of(expected, cols)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if not all(_close(p, q, rel) for p, q in zip(x, y)):
            return f"row {i} differs: {x} vs {y}"
    return None
