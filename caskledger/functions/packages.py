"""Capacity of a beverage package, read from its package label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caskledger.functions.text import trim_text

# "N Liter" or "N.N Liter" gives N litres; "N cm3" with an optional "can" gives
# N/1000 litres.  Words are separated by single spaces and case is ignored.
_LITRES = r"(?i)^([0-9]+(\.[0-9]+)?) liter$"
_CM3 = r"(?i)^([0-9]+(\.[0-9]+)?) cm3( can)?$"


def capacity_litres(package: Column | str) -> Column:
    """Litres as ``decimal(9,3)``; null for labels such as "crate"."""
    p = trim_text(package)
    litres = F.regexp_extract(p, _LITRES, 1).try_cast("decimal(18,6)")
    cm3 = F.regexp_extract(p, _CM3, 1).try_cast("decimal(18,6)")
    return (F.when(p.rlike(_LITRES), litres)
            .when(p.rlike(_CM3), cm3 / F.lit(1000))
            .cast("decimal(9,3)"))
