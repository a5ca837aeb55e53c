"""Readers and writers for the raw text feeds as the source systems deliver them.

| Feed            | Format                                                        |
|-----------------|---------------------------------------------------------------|
| employee_feed   | ``;``, header line, CRLF, windows-1252, no quoting            |
| zip_areas       | ``|``, no header, CRLF, windows-1252, padded fields           |
| beverages       | ``|``, no header, padded fields                               |
| stock_feed      | tab, no header                                                |
| holiday_list    | ``,``, header line, double-quoted fields                      |
| customer feeds  | XML documents of ``<cliente>`` records, retail and wholesale  |

Fields are read as text exactly as delivered (no trimming, declared schema,
never inferred); the loads type and trim them.  An empty field reads as null;
``plans.dimensions.fill_empty`` gives the empty-value treatment instead.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskledger.sources.tables import RAW_SCHEMAS
from caskledger.sources.xml_records import (CORRUPT, RECORD_FIELDS, RECORD_XSD, parse_records,
                                            record_is_valid)


@dataclass(frozen=True)
class FeedFormat:
    sep: str
    header: bool
    quote: str | None = None
    encoding: str = "UTF-8"
    line_sep: str | None = None


FEED_FORMATS = {
    "employee_feed": FeedFormat(";", True, None, "windows-1252", "\r\n"),
    "zip_areas": FeedFormat("|", False, None, "windows-1252", "\r\n"),
    "beverages": FeedFormat("|", False, None, "UTF-8", "\r\n"),
    "stock_feed": FeedFormat("\t", False, None, "UTF-8", "\r\n"),
    "holiday_list": FeedFormat(",", True, '"', "UTF-8", "\n"),
}

# Header names of the feeds that carry a header line.
FEED_HEADERS = {
    "employee_feed": ["EMPLOYEE_ID", "FULL_NAME", "CATEGORY", "EMPLOYMENT_DATE", "BIRTH_DATE",
                      "EDUCATION_LEVEL", "GENDER"],
    "holiday_list": ["DATE", "HOLIDAY"],
}

# Where each feed lives inside a delivery folder.
FEED_FILES = {"employee_feed": "employees", "zip_areas": "regions", "beverages": "products",
              "stock_feed": "stock", "holiday_list": "holidays"}
CUSTOMER_FOLDER = "customers"

# Root element of each customer document; the repeated record element is "cliente".
CUSTOMER_ROOTS = {"retail": "clientesMinoristas", "wholesale": "clientesMayoristas"}

# The end tag of a record, and a pattern for the beginning of its start tag.
RECORD_END, RECORD_START = "</cliente>", r"<cliente(?=[\s/>])"

_NATIVE_CHARSETS = {"utf-8", "us-ascii", "iso-8859-1", "utf-16", "utf-16be", "utf-16le", "utf-32"}


def _options(spark: SparkSession, fmt: FeedFormat) -> dict[str, str]:
    if fmt.encoding.lower() not in _NATIVE_CHARSETS:
        # Charsets beyond the standard set need the JDK charset lookup.
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    opts = {"sep": fmt.sep, "header": str(fmt.header).lower(), "encoding": fmt.encoding,
            "quote": fmt.quote if fmt.quote else "\u0000", "escape": "\\",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "mode": "PERMISSIVE"}
    if fmt.line_sep and fmt.line_sep != "\r\n":
        opts["lineSep"] = fmt.line_sep
    return opts


def read_delimited(spark: SparkSession, path: str, feed: str,
                   fmt: FeedFormat | None = None) -> DataFrame:
    """Read a delimited feed with an all-text schema, then give columns their feed types.

    The last field runs to the end of the line, so what follows a surplus separator stays in it, as
    written, and is judged by the load instead of being lost.
    """
    fmt = fmt or FEED_FORMATS[feed]
    cols = RAW_SCHEMAS[feed]
    last = cols[-1][0]
    text_schema = ", ".join(f"`{c}` string" for c, _ in cols)
    reader = spark.read.options(**_options(spark, fmt))
    # The reader counts fields only where it parses all of them.
    raw = (reader.options(columnNameOfCorruptRecord=CORRUPT, columnPruning="false")
           .schema(f"{text_schema}, `{CORRUPT}` string").csv(path))
    # A separator inside quotes does not count.
    fields = F.split(CORRUPT, re.escape(fmt.sep) + (f"(?=(?:[^{fmt.quote}]*{fmt.quote}[^{fmt.quote}]*{fmt.quote})*[^{fmt.quote}]*$)" if fmt.quote else ""))
    rest = F.array_join(F.slice(fields, len(cols), F.size(fields)), fmt.sep)
    raw = raw.withColumn(last, F.when(F.size(fields) > len(cols), rest).otherwise(F.col(last)))
    if fmt.line_sep == "\r\n":
        raw = raw.withColumn(last, F.regexp_replace(last, "\r$", ""))
    return raw.select(*[(F.col(c) if t == "string" else F.col(c).try_cast(t)).alias(c)
                        for c, t in cols])


def write_delimited(df: DataFrame, path: str, feed: str, fmt: FeedFormat | None = None) -> None:
    """Write ``df`` in the feed's layout (used for exports and round-trip checks)."""
    fmt = fmt or FEED_FORMATS[feed]
    opts = {"sep": fmt.sep, "header": str(fmt.header).lower(), "encoding": fmt.encoding,
            "quote": fmt.quote if fmt.quote else "\u0000", "escape": "\\",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "emptyValue": "", "nullValue": ""}
    if fmt.quote:
        opts["quoteAll"] = "true"
    if fmt.line_sep:
        opts["lineSep"] = fmt.line_sep
    if fmt.encoding.lower() not in _NATIVE_CHARSETS:
        df.sparkSession.conf.set("spark.sql.legacy.javaCharsets", "true")
    out = df
    if feed in FEED_HEADERS:
        out = df.toDF(*FEED_HEADERS[feed])
    out.select([F.col(c).cast("string") for c in out.columns]).write.mode("errorifexists") \
        .options(**opts).csv(path)


def union_tagged(frames: dict[str, DataFrame], tag_col: str) -> DataFrame:
    """Stack frames with the same columns, recording each row's source in ``tag_col``."""
    out = None
    for tag, df in frames.items():
        tagged = df.withColumn(tag_col, F.lit(tag))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def read_customer_documents(spark: SparkSession, paths: dict[str, str],
                            xsd_path: str = RECORD_XSD) -> DataFrame:
    """Read retail and wholesale customer XML documents, one row per record.

    Documents are read up to the end tag of each record, so any number of tasks share a large one,
    and cut again at start tags: a record that is never closed is a row of its own and takes no
    neighbour along.  Each record is then validated against the record schema; ``valid`` is false
    for those that fail.  Columns: record_id, feed, record (its text), the six fields as text
    (struct ``_x``) and ``valid``, the shape the customer load takes.
    """
    frames = {feed: spark.read.option("lineSep", RECORD_END).text(path) for feed, path in paths.items()}
    pieces = F.split("value", RECORD_START)
    # What comes before the first start tag is no record.  The last one was cut at its end tag.
    started = F.slice(pieces, 2, F.size(pieces))
    cut = union_tagged(frames, "feed").select(
        "feed", F.posexplode(started).alias("_at", "_text"), (F.size(pieces) - 2).alias("_last"))
    record = F.concat(F.lit("<cliente"), F.when(F.col("_at") == F.col("_last"), F.concat("_text", F.lit(RECORD_END)))
                      .otherwise(F.rtrim("_text")))
    records = cut.select(F.monotonically_increasing_id().alias("record_id"), "feed", record.alias("record"))
    parsed = records.withColumn("_x", parse_records(spark, "record", xsd_path))
    return parsed.withColumn("valid", record_is_valid(F.col("_x")))


def write_customer_records(records: DataFrame, folder: str, per_document: int = 10_000) -> None:
    """Write records (record_id, feed, record) as delivered, invalid ones too.

    Each feed gets a folder of XML documents, one for every ``per_document``
    record ids.
    """
    for feed, root in CUSTOMER_ROOTS.items():
        documents = (records.where((F.col("feed") == feed) & F.col("record").isNotNull())
                     .groupBy(F.floor(F.col("record_id") / per_document).alias("document"))
                     .agg(F.array_join(F.collect_list("record"), "\n").alias("body"))
                     .select(F.concat(F.lit(f"<{root}>\n"), "body", F.lit(f"\n</{root}>"))))
        documents.write.mode("errorifexists").option("maxRecordsPerFile", 1).text(f"{folder.rstrip('/')}/{feed}")


def write_customer_documents(records: DataFrame, folder: str) -> dict[str, str]:
    """Write parsed customer records as one XML document set per feed."""
    paths = {}
    for feed, root in CUSTOMER_ROOTS.items():
        path = f"{folder.rstrip('/')}/{feed}"
        (records.where(F.col("feed") == feed).select(*RECORD_FIELDS)
         .write.format("xml").option("rootTag", root).option("rowTag", "cliente")
         .mode("errorifexists").save(path))
        paths[feed] = path
    return paths
