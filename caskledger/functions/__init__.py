"""Column expressions used by the loads and the settlement.

All of them are built from ``pyspark.sql.functions`` so they run inside the
JVM under whole-stage code generation; none is a Python UDF.
"""

from caskledger.functions.dates import (
    format_mdy, parse_day_first, parse_day_month, parse_stock_time,
    parse_iso_or_day_first,
)
from caskledger.functions.money import null_default, percent_off
from caskledger.functions.packages import capacity_litres
from caskledger.functions.text import blank_to_null, digits_to_long, trim_text

__all__ = [
    "blank_to_null", "capacity_litres", "digits_to_long", "format_mdy",
    "null_default", "parse_day_first", "parse_day_month", "parse_iso_or_day_first",
    "parse_stock_time", "percent_off", "trim_text",
]
