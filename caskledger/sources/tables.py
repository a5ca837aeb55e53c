"""Typed access to the raw feed extracts stored as Parquet.

Each feed arrives as one Parquet dataset per table inside a folder.  The
schemas are declared here, never inferred, and every read selects exactly
these columns so Spark prunes everything else at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared column types of the raw feeds, in feed order.
RAW_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "beverages": [("product_code", "string"), ("product_name", "string"),
                  ("package", "string")],
    "zip_areas": [("zip_code", "string"), ("region", "string"), ("state", "string"),
                  ("city", "string")],
    "holiday_list": [("day_month", "string"), ("holiday", "string")],
    "price_history": [("price_id", "bigint"), ("product_id", "bigint"),
                      ("effective_date", "date"), ("price", "double")],
    "discount_rules": [("discount_id", "bigint"), ("start_date", "date"),
                       ("end_date", "date"), ("percent", "double"),
                       ("min_amount", "double")],
    "employee_feed": [("employee_id", "string"), ("full_name", "string"),
                      ("category", "string"), ("employment_date", "string"),
                      ("birth_date", "string"), ("education_level", "string"),
                      ("gender", "string")],
    "customer_xml": [("record_id", "bigint"), ("feed", "string"), ("record", "string")],
    "stock_feed": [("product_code", "string"), ("stock_time", "string"),
                   ("quantity", "int")],
    "invoices": [("invoice_id", "bigint"), ("employee_id", "bigint"),
                 ("customer_id", "bigint"), ("branch_id", "bigint"),
                 ("invoice_date", "date"), ("received_at", "timestamp_ntz")],
    "invoice_lines": [("invoice_id", "bigint"), ("product_id", "bigint"),
                      ("quantity", "int")],
}


def schema_ddl(name: str) -> str:
    """The declared schema of a raw table as a DDL string."""
    return ", ".join(f"{col} {typ}" for col, typ in RAW_SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` in order, cast to their types."""
    return df.select([F.col(c).cast(t).alias(c) for c, t in RAW_SCHEMAS[name]])


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``base_dir`` with its declared schema."""
    return conform(spark.read.parquet(table_path(base_dir, name)), name)


def read_raw_tables(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_raw(spark, base_dir, n) for n in names}
