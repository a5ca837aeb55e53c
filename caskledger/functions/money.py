"""Money arithmetic of the settlement; amounts are doubles, never rounded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_default(value: Column, default: Column) -> Column:
    """Two-argument null replacement: ``value`` unless it is null."""
    return F.coalesce(value, default)


def percent_off(amount: Column, percent: Column) -> Column:
    """Amount after taking ``percent`` (0-100 scale) off; null if either is null."""
    return amount - amount * percent / F.lit(100.0)
