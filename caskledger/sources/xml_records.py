"""XML customer records: validation against the record schema and field extraction.

Each row holds one ``<cliente>`` element as text.  ``from_xml`` parses it in
the JVM and, with ``rowValidationXSDPath``, validates it against the record
schema shipped with this package (element order, at most one of each child,
unsigned ranges, well-formedness).  The schema file is distributed with
``SparkContext.addFile`` so executors on other machines can open it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

RECORD_XSD = os.path.join(os.path.dirname(__file__), "customer_record.xsd")
RECORD_FIELDS = ["CUSTOMER_ID", "FULL_NAME", "BIRTH_DATE", "CITY", "STATE", "ZIPCODE"]
CORRUPT = "_corrupt_record"


_SHIPPED: set[tuple[int, str]] = set()


def _xsd_reference(spark: SparkSession, xsd_path: str) -> str:
    """Path of the schema as executors see it: local path, or a file shipped to them."""
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        return xsd_path
    key = (id(sc), xsd_path)
    if key not in _SHIPPED:
        sc.addFile(xsd_path)
        _SHIPPED.add(key)
    return os.path.basename(xsd_path)


def parse_records(spark: SparkSession, record: Column | str, xsd_path: str = RECORD_XSD) -> Column:
    """Struct of the six fields as text plus ``valid``; invalid records have null fields."""
    rec = F.col(record) if isinstance(record, str) else record
    schema = ", ".join(f"{f} string" for f in RECORD_FIELDS) + f", {CORRUPT} string"
    opts = {"rowValidationXSDPath": _xsd_reference(spark, xsd_path), "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": CORRUPT}
    return F.from_xml(rec, schema, opts)


def digits_only(text: Column) -> Column:
    """True when the trimmed text is only decimal digits (no sign)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "").rlike("^[0-9]+$")


def record_is_valid(parsed: Column) -> Column:
    """Schema-valid and every present number written only in digits."""
    ok = parsed.isNotNull() & parsed[CORRUPT].isNull()
    for f in ("CUSTOMER_ID", "ZIPCODE"):
        ok = ok & (parsed[f].isNull() | digits_only(parsed[f]))
    return F.coalesce(ok, F.lit(False))
