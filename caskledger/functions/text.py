"""Text cleaning for padded fixed-width style feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space: spaces, tabs, carriage returns and line feeds.
_EDGE_SPACE = r"^\s+|\s+$"


def trim_text(col: Column | str) -> Column:
    """Strip white space (not just spaces) from both ends; inner text is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def blank_to_null(col: Column | str) -> Column:
    """Trim, and turn a field that is empty after trimming into null."""
    t = trim_text(col)
    return F.when(F.length(t) > 0, t)


def digits_to_long(col: Column | str) -> Column:
    """Read trimmed text made only of decimal digits as a long; else null.

    Leading zeros are dropped, however many ("00777" is 777).  Signs, spaces
    inside the number and other characters make the value null, as does a
    number beyond the range of a long.
    """
    t = trim_text(col)
    significant = F.regexp_replace(t, "^0+(?=[0-9])", "")
    return F.when(t.rlike(r"^[0-9]+$"), significant.try_cast("bigint"))
