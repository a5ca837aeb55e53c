"""Dimension loads: raw feeds to typed, key-checked dimension tables.

Every load trims padding, types fields with explicit patterns, and sends the
rows it cannot accept to a reject output with the first rule they broke,
instead of failing the whole load (keys that must be unique still fail it).

``load_*`` and ``build_calendar`` replace their table in the warehouse: they write it and its
rejected rows, check the written key, publish both together and return the new table.  All other
tables stay as they were, and a repeated load of the same feed changes nothing.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskledger.functions.dates import (format_mdy, parse_day_first, parse_day_month,
                                        parse_iso_or_day_first, parse_stock_time)
from caskledger.functions.packages import capacity_litres
from caskledger.functions.text import blank_to_null, digits_to_long, trim_text
from caskledger.operators.broadcast import broadcast_if_small
from caskledger.operators.checks import require_primary_key
from caskledger.operators.identity import assign_dense_ids
from caskledger.session import scratch_path
from caskledger.sources.sinks import TableSet, file_fingerprint
from caskledger.sources.tables import RAW_SCHEMAS, read_raw, table_path
from caskledger.sources.xml_records import parse_records, record_is_valid


def lookup_join(facts: DataFrame, dim: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a dimension, broadcasting it only when a bounded count proves it small."""
    small = broadcast_if_small(dim)
    return facts.join(small if small is not None else dim, on, how)


def replace_tables(spark: SparkSession, base_dir: str, root: str | None, feeds: list[str],
                   tables: dict[str, Callable[[], DataFrame]], key: str | None = None,
                   settings: tuple = ()) -> dict[str, DataFrame]:
    """Write ``tables``, check the ``key`` of the first and publish them together in the warehouse
    under ``root`` (by default the one that ``build_warehouse`` builds).  Returns the new tables.

    ``feeds`` and ``settings`` are what the tables are made of; while they stay the same, a repeated
    load writes nothing.
    """
    ts = TableSet(spark, root or scratch_path(spark, "warehouse"))
    first = next(iter(tables))
    run_id = f"{first}-{file_fingerprint(spark, [table_path(base_dir, f) for f in feeds], *settings)}"
    for name, make in tables.items():
        if not ts.is_complete(run_id, name):
            ts.write(run_id, name, make())
    if ts.live().get(first) != run_id:
        if key:
            require_primary_key(ts.read(run_id, first), [key], first)
        ts.publish(run_id, tables)
    return {name: ts.read(run_id, name) for name in tables}


def _first_failure(*checks) -> F.Column:
    """The reason of the first failed check; each check is (failed, reason)."""
    expr = None
    for failed, reason in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


# ------------------------------------------------------------------ regions
def region_rows(zip_areas: DataFrame) -> DataFrame:
    """Trimmed region rows with the ZIP as an integer (null when not all digits)."""
    return zip_areas.select(
        digits_to_long("zip_code").try_cast("int").alias("zip_code"),
        trim_text("region").alias("region"), trim_text("state").alias("state"),
        trim_text("city").alias("city"))


def region_dimension(zip_areas: DataFrame, check_key: bool = True) -> DataFrame:
    """One row per feed row with a numeric ZIP; a repeated ZIP fails the load."""
    dim = region_rows(zip_areas).where(F.col("zip_code").isNotNull())
    if check_key:
        require_primary_key(dim, ["zip_code"], "dim_region")
    return dim


def region_rejects(zip_areas: DataFrame) -> DataFrame:
    """Feed rows without a usable ZIP, as delivered, with the reason."""
    unusable = digits_to_long("zip_code").try_cast("int").isNull()
    return zip_areas.where(unusable).withColumn(
        "reason", F.when(blank_to_null("zip_code").isNull(), "missing ZIP code")
        .otherwise("ZIP code is not a number in range"))


def load_regions(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Replace the region dimension and its rejected rows."""
    feed = read_raw(spark, base_dir, "zip_areas")
    return replace_tables(spark, base_dir, root, ["zip_areas"], {
        "dim_region": lambda: region_dimension(feed, check_key=False),
        "rejected_regions": lambda: region_rejects(feed)}, "zip_code")["dim_region"]


# ----------------------------------------------------------------- products
def product_dimension(beverages: DataFrame, check_key: bool = True) -> DataFrame:
    """Catalogue with integer ids and capacity in litres from the package label."""
    dim = beverages.select(
        digits_to_long("product_code").alias("product_id"),
        trim_text("product_name").alias("product_name"),
        trim_text("package").alias("package"),
        capacity_litres("package").alias("capacity_litres"))
    if check_key:
        require_primary_key(dim, ["product_id"], "dim_product")
    return dim


def catalogue_ids(beverages: DataFrame) -> DataFrame:
    """Distinct catalogue product ids (trimmed codes read as integers)."""
    return (beverages.select(digits_to_long("product_code").alias("product_id"))
            .where(F.col("product_id").isNotNull()).distinct())


def load_products(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Replace the product dimension."""
    feed = read_raw(spark, base_dir, "beverages")
    return replace_tables(spark, base_dir, root, ["beverages"], {
        "dim_product": lambda: product_dimension(feed, check_key=False)}, "product_id")["dim_product"]


# ---------------------------------------------------------------- employees
EMPLOYEE_FIELDS = [c for c, _ in RAW_SCHEMAS["employee_feed"]]
EMPLOYEE_LIMITS = {"full_name": 100, "category": 50, "education_level": 50, "gender": 50}


def _employee_checked(feed: DataFrame) -> DataFrame:
    """Feed rows with typed values and the first rule they break (null if none)."""
    t = {c: blank_to_null(c) for c in EMPLOYEE_FIELDS}
    emp_id = digits_to_long("employee_id")
    hire = parse_day_first("employment_date")
    birth = parse_day_first("birth_date")
    missing = None
    for c in EMPLOYEE_FIELDS:
        if c != "category":
            missing = t[c].isNull() if missing is None else missing | t[c].isNull()
    too_long = None
    for c, n in EMPLOYEE_LIMITS.items():
        cond = F.length(t[c]) > n
        too_long = cond if too_long is None else too_long | cond
    reason = _first_failure(
        # The feed does not quote fields, so a separator in the last one starts a surplus field.
        (F.contains("gender", F.lit(";")), "too many fields"),
        (missing, "missing required field"),
        (emp_id.isNull(), "employee_id is not an integer"),
        (hire.isNull(), "employment_date is not a day/month/year date"),
        (birth.isNull(), "birth_date is not a day/month/year date"),
        (too_long, "text longer than the column allows"))
    return feed.select(
        *EMPLOYEE_FIELDS,
        emp_id.alias("_employee_id"), t["full_name"].alias("_employee_name"),
        t["category"].alias("_category"), hire.alias("_hire_date"),
        birth.alias("_birth_date"), t["education_level"].alias("_education_level"),
        t["gender"].alias("_gender"), reason.alias("_reason"))


def employee_load(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(employee dimension, rejected feed rows with reason).

    Exact copy rows count once.  A valid id carried by two or more different
    feed rows rejects all of them.  Rejected rows keep their fields exactly
    as delivered, one output row per feed row.
    """
    checked = _employee_checked(feed)
    valid = checked.where(F.col("_reason").isNull())
    conflicts = (valid.groupBy("_employee_id")
                 .agg(F.count_distinct(F.struct(*EMPLOYEE_FIELDS)).alias("_versions"))
                 .where(F.col("_versions") > 1)
                 .select("_employee_id", F.lit(True).alias("_conflict")))
    marked = checked.join(conflicts, "_employee_id", "left").withColumn(
        "_reason", F.coalesce(F.col("_reason"), F.when(
            F.col("_conflict"), F.lit("employee_id carried by different rows"))))
    dim = (marked.where(F.col("_reason").isNull())
           .select(F.col("_employee_id").alias("employee_id"),
                   F.col("_employee_name").alias("employee_name"),
                   F.col("_category").alias("category"),
                   F.col("_hire_date").alias("hire_date"),
                   F.col("_birth_date").alias("birth_date"),
                   F.col("_education_level").alias("education_level"),
                   F.col("_gender").alias("gender"))
           .distinct())
    rejects = marked.where(F.col("_reason").isNotNull()).select(
        *EMPLOYEE_FIELDS, F.col("_reason").alias("reason"))
    return dim, rejects


def _replace_employees(spark: SparkSession, base_dir: str, root: str | None) -> dict[str, DataFrame]:
    loaded, rejected = employee_load(read_raw(spark, base_dir, "employee_feed"))
    return replace_tables(spark, base_dir, root, ["employee_feed"], {
        "dim_employee": lambda: loaded, "rejected_employees": lambda: rejected}, "employee_id")


def load_employees(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Replace the employee dimension and its rejected rows."""
    return _replace_employees(spark, base_dir, root)["dim_employee"]


def reject_employee_rows(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The rejected rows that the employee load wrote."""
    return _replace_employees(spark, base_dir, root)["rejected_employees"]


def employee_dates_mdy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded employees' dates as unpadded month-day-year text."""
    dim = employee_load(read_raw(spark, base_dir, "employee_feed"))[0]
    return dim.select("employee_id", format_mdy("hire_date").alias("hire_mdy"),
                      format_mdy("birth_date").alias("birth_mdy"))


# The value an empty field takes per column type when empty fields are not
# read as nulls: empty text, zero numbers, false flags; dates have no empty
# value and stay null.
EMPTY_VALUES = {"string": "", "int": 0, "bigint": 0, "double": 0.0, "boolean": False}


def fill_empty(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Replace nulls by the empty value of each column's type (see EMPTY_VALUES)."""
    cols = []
    for c in df.columns:
        empty = EMPTY_VALUES.get(types.get(c, ""))
        cols.append(F.coalesce(F.col(c), F.lit(empty)).alias(c) if empty is not None else F.col(c))
    return df.select(*cols)


def fill_empty_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    """The employee feed typed the way a loader that keeps no nulls types it.

    Every feed row is typed (id as bigint, dates day-first); an empty or
    missing text field becomes "" and an empty id 0.  An id that is there but
    unreadable stays null, and so do dates that are empty or unreadable,
    because a date has no empty value.
    """
    feed = read_raw(spark, base_dir, "employee_feed")
    others = [
        blank_to_null("full_name").alias("employee_name"),
        blank_to_null("category").alias("category"),
        parse_day_first("employment_date").alias("hire_date"),
        parse_day_first("birth_date").alias("birth_date"),
        blank_to_null("education_level").alias("education_level"),
        blank_to_null("gender").alias("gender")]
    unreadable = blank_to_null("employee_id").isNotNull() & digits_to_long("employee_id").isNull()
    typed = feed.select(F.when(~unreadable, F.coalesce(digits_to_long("employee_id"), F.lit(EMPTY_VALUES["bigint"])))
                        .alias("employee_id"), *others)
    return fill_empty(typed, {"employee_name": "string",
                              "category": "string", "education_level": "string",
                              "gender": "string"})


# ---------------------------------------------------------------- customers
def validate_customer_records(spark: SparkSession, records: DataFrame) -> DataFrame:
    """record_id, feed, record, the parsed fields and ``valid``."""
    parsed = parse_records(spark, "record")
    return records.withColumn("_x", parsed).withColumn("valid", record_is_valid(F.col("_x")))


def validate_customer_xml(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = read_raw(spark, base_dir, "customer_xml")
    return validate_customer_records(spark, recs).select("record_id", "feed", "valid")


def customer_load(spark: SparkSession, records: DataFrame,
                  regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(customer dimension, rejected records with reason).

    Both feeds arrive stacked in one table with their feed name, which becomes
    the customer type.  Region and city are not kept: they are reached
    through the ZIP code.  ``records`` holds raw record text; records already
    parsed while reading XML documents go to :func:`customer_load_parsed`.
    """
    return customer_load_parsed(validate_customer_records(spark, records), regions)


def customer_load_parsed(v: DataFrame, regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The customer load over records with parsed fields ``_x`` and ``valid``."""
    x = F.col("_x")
    cid = digits_to_long(x["CUSTOMER_ID"])
    name = blank_to_null(x["FULL_NAME"])
    birth_text = blank_to_null(x["BIRTH_DATE"])
    birth = parse_iso_or_day_first(birth_text)
    zip_code = digits_to_long(x["ZIPCODE"])
    zips = regions.select(F.col("zip_code").cast("bigint").alias("_zip_ref")).distinct()
    typed = v.select("record_id", "feed", "record", "valid",
                     cid.alias("customer_id"), name.alias("customer_name"),
                     birth_text.alias("_birth_text"), birth.alias("birth_date"),
                     zip_code.alias("_zip"))
    typed = lookup_join(typed, zips, F.col("_zip") == F.col("_zip_ref"), "left")
    reason = _first_failure(
        (~F.col("valid"), "record does not match the record schema"),
        (F.col("customer_id").isNull() | F.col("customer_name").isNull()
         | F.col("_birth_text").isNull() | F.col("_zip").isNull(), "missing required field"),
        (F.col("birth_date").isNull(), "unreadable birth date"),
        (F.col("_zip_ref").isNull(), "ZIP code not in the region dimension"))
    checked = typed.withColumn("_reason", reason)
    repeated = (checked.where(F.col("_reason").isNull()).groupBy("customer_id")
                .agg(F.count(F.lit(1)).alias("_holders")).where(F.col("_holders") > 1)
                .select("customer_id", F.lit(True).alias("_repeated")))
    marked = checked.join(repeated, "customer_id", "left").withColumn(
        "_reason", F.coalesce(
            F.col("_reason"),
            F.when(F.col("_repeated"), F.lit("customer_id held by several records")),
            F.when(F.length("customer_name") > 50, F.lit("name longer than 50 characters"))))
    dim = marked.where(F.col("_reason").isNull()).select(
        "customer_id", "customer_name", "birth_date",
        F.col("feed").alias("customer_type"), F.col("_zip").try_cast("int").alias("zip_code"))
    rejects = marked.where(F.col("_reason").isNotNull()).select(
        "record_id", "feed", "record", F.col("_reason").alias("reason"))
    return dim, rejects


def _customer_inputs(spark: SparkSession, base_dir: str):
    return (read_raw(spark, base_dir, "customer_xml"),
            region_dimension(read_raw(spark, base_dir, "zip_areas"), check_key=False))


def _replace_customers(spark: SparkSession, base_dir: str, root: str | None) -> dict[str, DataFrame]:
    loaded, rejected = customer_load(spark, *_customer_inputs(spark, base_dir))
    return replace_tables(spark, base_dir, root, ["customer_xml", "zip_areas"], {
        "dim_customer": lambda: loaded, "rejected_customers": lambda: rejected}, "customer_id")


def load_customers(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Replace the customer dimension and its rejected records."""
    return _replace_customers(spark, base_dir, root)["dim_customer"]


def reject_customer_records(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The rejected records that the customer load wrote."""
    return _replace_customers(spark, base_dir, root)["rejected_customers"]


# -------------------------------------------------------------------- stock
def stock_checked(feed: DataFrame, beverages: DataFrame) -> DataFrame:
    """Stock rows typed, with the first rule they break (null if accepted)."""
    rows = feed.select(
        "product_code", F.col("stock_time").alias("stock_text"), "quantity",
        digits_to_long("product_code").alias("product_id"),
        parse_stock_time("stock_time", carry=True).alias("stock_time"))
    known = catalogue_ids(beverages).withColumn("_known", F.lit(True))
    rows = lookup_join(rows, known, "product_id", "left")
    reason = _first_failure(
        (F.col("quantity").isNull(), "quantity is null"),
        (F.col("stock_time").isNull(), "stock time does not parse"),
        (F.col("_known").isNull(), "product not in the catalogue"))
    return rows.withColumn("_reason", reason)


def stock_table(checked: DataFrame) -> DataFrame:
    """The accepted rows of ``stock_checked`` with dense stock ids."""
    good = checked.where(F.col("_reason").isNull()).select(
        "product_id", "stock_text", "stock_time", "quantity")
    table = assign_dense_ids(good, ["stock_time", "product_id", "quantity", "stock_text"],
                             "stock_id")
    return table.select("stock_id", "product_id", "stock_text", "stock_time", "quantity")


def stock_rejects(checked: DataFrame) -> DataFrame:
    """The other rows of ``stock_checked``, as delivered, with the reason."""
    return checked.where(F.col("_reason").isNotNull()).select(
        "product_code", F.col("stock_text").alias("stock_time"), "quantity",
        F.col("_reason").alias("reason"))


def accepted_stock_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted stock rows without ids (copies included, times carried)."""
    checked = stock_checked(read_raw(spark, base_dir, "stock_feed"),
                            read_raw(spark, base_dir, "beverages"))
    return checked.where(F.col("_reason").isNull()).select(
        "product_id", "stock_text", "stock_time", "quantity")


def load_stock(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Replace the stock table and its rejected rows."""
    checked = stock_checked(read_raw(spark, base_dir, "stock_feed"), read_raw(spark, base_dir, "beverages"))
    return replace_tables(spark, base_dir, root, ["stock_feed", "beverages"], {
        "stock": lambda: stock_table(checked), "rejected_stock": lambda: stock_rejects(checked)})["stock"]


def parse_stock_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock time text parsed with and without carrying a 60 into the next unit."""
    feed = read_raw(spark, base_dir, "stock_feed")
    return feed.select("product_code", F.col("stock_time").alias("stock_text"),
                       parse_stock_time("stock_time", carry=True).alias("time_carry"),
                       parse_stock_time("stock_time", carry=False).alias("time_strict"))


# ------------------------------------------------------------ calendar
def holiday_rows(holidays: DataFrame) -> DataFrame:
    month, day = parse_day_month("day_month")
    return holidays.select("day_month", month.alias("month"), day.alias("day"),
                           trim_text("holiday").alias("holiday_name"))


def holiday_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return holiday_rows(read_raw(spark, base_dir, "holiday_list"))


CALENDAR_START = datetime.date(2005, 1, 1)
CALENDAR_END = datetime.date(2009, 12, 31)


def calendar(spark: SparkSession, holidays: DataFrame, start: datetime.date = CALENDAR_START,
             end: datetime.date = CALENDAR_END, check_key: bool = True) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with holiday flags.

    Days come from ``spark.range`` so the calendar is generated in parallel.
    Holidays recur yearly on their month and day (29-Feb in leap years only);
    several feed names on one day are joined with " / ".  Monday is day 1; a
    business day is Monday to Friday and not a holiday.
    """
    days = (end - start).days + 1
    base = spark.range(0, max(days, 0)).select(
        (F.col("id") + 1).cast("int").alias("date_id"),
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    hol = (holiday_rows(holidays).where(F.col("month").isNotNull())
           .groupBy(F.col("month").alias("_h_month"), F.col("day").alias("_h_day"))
           .agg(F.concat_ws(" / ", F.array_sort(F.collect_set("holiday_name")))
                .alias("holiday_name")))
    d = F.col("date")
    dow = F.weekday(d) + 1
    cal = lookup_join(base, hol, (F.month(d) == F.col("_h_month"))
                      & (F.dayofmonth(d) == F.col("_h_day")), "left")
    is_holiday = F.col("_h_month").isNotNull()
    out = cal.select(
        "date_id", "date", F.year(d).alias("year"), F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"), F.date_format(d, "MMMM").alias("month_name"),
        F.dayofyear(d).alias("day_of_year"), dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        ((dow <= 5) & ~is_holiday).alias("is_business_day"), is_holiday.alias("is_holiday"),
        "holiday_name", F.quarter(d).alias("quarter"),
        F.when(F.month(d) <= 6, F.lit(1)).otherwise(F.lit(2)).alias("semester"))
    if check_key:
        require_primary_key(out, ["date"], "dim_date")
    return out


def build_calendar(spark: SparkSession, base_dir: str, root: str | None = None,
                   start: datetime.date = CALENDAR_START, end: datetime.date = CALENDAR_END) -> DataFrame:
    """Replace the date dimension."""
    holidays = read_raw(spark, base_dir, "holiday_list")
    return replace_tables(spark, base_dir, root, ["holiday_list"], {
        "dim_date": lambda: calendar(spark, holidays, start, end, check_key=False)}, "date", (start, end))["dim_date"]


def business_days_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days, business days, holidays and weekend days per calendar month."""
    cal = calendar(spark, read_raw(spark, base_dir, "holiday_list"), check_key=False)
    return cal.groupBy("year", "month").agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.count_if("is_business_day").cast("int").alias("business_days"),
        F.count_if("is_holiday").cast("int").alias("holidays"),
        F.count_if(F.col("day_of_week") >= 6).cast("int").alias("weekend_days"))


# ------------------------------------------------------------ text deliveries
def load_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dimensions straight from a delivery folder of text feeds.

    The folder holds the delimited feeds and the two customer XML document
    sets in the layout of ``sources.feeds.FEED_FILES``.  Every load runs as
    it does on the Parquet extracts; the result counts loaded and rejected
    rows per dimension.
    """
    from caskledger.sources.feeds import (CUSTOMER_FOLDER, CUSTOMER_ROOTS, FEED_FILES,
                                          read_customer_documents, read_delimited)

    base = folder.rstrip("/")
    feed = {name: read_delimited(spark, f"{base}/{sub}", name) for name, sub in FEED_FILES.items()}
    regions = region_dimension(feed["zip_areas"])
    products = product_dimension(feed["beverages"])
    employees, rejected_employees = employee_load(feed["employee_feed"])
    docs = read_customer_documents(
        spark, {f: f"{base}/{CUSTOMER_FOLDER}/{f}" for f in CUSTOMER_ROOTS})
    customers, rejected_customers = customer_load_parsed(docs, regions)
    checked = stock_checked(feed["stock_feed"], feed["beverages"])
    cal = calendar(spark, feed["holiday_list"])
    counts = [
        ("dim_region", regions.count(), region_rejects(feed["zip_areas"]).count()),
        ("dim_product", products.count(), 0),
        ("dim_employee", employees.count(), rejected_employees.count()),
        ("dim_customer", customers.count(), rejected_customers.count()),
        ("stock", checked.where(F.col("_reason").isNull()).count(),
         checked.where(F.col("_reason").isNotNull()).count()),
        ("dim_date", cal.count(), 0),
    ]
    return spark.createDataFrame(counts, "table_name string, loaded bigint, rejected bigint")
