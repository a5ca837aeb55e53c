"""Size-checked broadcasting.

A side is broadcast only after a count proves it is small; otherwise
callers switch to a shuffle-based plan.  Each partition is counted where it is
read, and only the counts are brought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup table may have and still be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    if max_rows <= 0:
        return False
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame | None:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else None."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else None
