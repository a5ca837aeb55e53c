"""Pairs of (query function, independent DuckDB statement) used by the tests."""

from caskledger import streaming
from caskledger.plans import (dimensions, dimensions_sql, quality, quality_sql, reports,
                              reports_sql, settlement, settlement_sql)

CASES = {
    "settle_invoices": (settlement.settle_invoices, settlement_sql.SETTLED_INVOICES_SQL),
    "settled_invoice_lines": (settlement.settled_invoice_lines, settlement_sql.SURVIVING_LINES_SQL),
    "invoice_gross": (settlement.invoice_gross, settlement_sql.GROSS_PER_INVOICE_SQL),
    "best_discount": (settlement.best_discount, settlement_sql.BEST_DISCOUNTS_SQL),
    "eligible_discounts": (settlement.eligible_discounts, settlement_sql.ELIGIBLE_DISCOUNTS_SQL),
    "invoice_net": (settlement.invoice_net, settlement_sql.NET_PER_INVOICE_SQL),
    "invoice_total": (settlement.invoice_total, settlement_sql.TOTAL_PER_INVOICE_SQL),
    "purge_audit": (settlement.purge_audit, settlement_sql.PURGE_REASON_COUNTS_SQL),
    "purged_invoices": (settlement.purged_invoices, settlement_sql.PURGED_INVOICES_SQL),
    "purged_invoice_lines": (settlement.purged_invoice_lines, settlement_sql.PURGED_LINES_SQL),
    "line_prices": (settlement.line_prices, settlement_sql.LINE_PRICES_SQL),
    "unpriced_lines_report": (settlement.unpriced_lines_report, settlement_sql.UNPRICED_LINES_SQL),
    "revenue_by_month": (reports.revenue_by_month, reports_sql.MONTHLY_REVENUE_SQL),
    "product_sales_by_month": (reports.product_sales_by_month,
                               reports_sql.PRODUCT_MONTHLY_SALES_SQL),
    "employee_sales_by_year": (reports.employee_sales_by_year,
                               reports_sql.EMPLOYEE_YEARLY_SALES_SQL),
    "top_customers_by_year": (reports.top_customers_by_year,
                              reports_sql.TOP_CUSTOMERS_PER_YEAR_SQL),
    "top_products_by_revenue": (reports.top_products_by_revenue, reports_sql.TOP_PRODUCTS_SQL),
    "discount_usage_by_rule": (reports.discount_usage_by_rule, reports_sql.DISCOUNT_USAGE_SQL),
    "day_kind_sales": (reports.day_kind_sales, reports_sql.DAY_KIND_SALES_SQL),
    "weekday_sales": (reports.weekday_sales, reports_sql.WEEKDAY_SALES_SQL),
    "basket_size_distribution": (reports.basket_size_distribution, reports_sql.BASKET_SIZES_SQL),
    "customer_purchase_span": (reports.customer_purchase_span, reports_sql.CUSTOMER_SPAN_SQL),
    "monthly_active_customers": (reports.monthly_active_customers,
                                 reports_sql.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    "product_yoy_growth": (reports.product_yoy_growth, reports_sql.PRODUCT_YEARLY_GROWTH_SQL),
    "customer_running_totals": (reports.customer_running_totals,
                                reports_sql.CUSTOMER_RUNNING_TOTALS_SQL),
    "settlement_reconciliation": (reports.settlement_reconciliation,
                                  reports_sql.SETTLEMENT_RECONCILIATION_SQL),
    "price_change_log": (reports.price_change_log, reports_sql.PRICE_CHANGE_LOG_SQL),
    "price_list_as_of": (reports.price_list_as_of, reports_sql.PRICE_LIST_2008_SQL),
    "stock_repeated_readings": (reports.stock_repeated_readings,
                                reports_sql.REPEATED_STOCK_ROWS_SQL),
    "late_invoice_report": (reports.late_invoice_report, reports_sql.LATE_HEADERS_SQL),
    "line_quantity_quality": (reports.line_quantity_quality, reports_sql.LINE_QUANTITY_KINDS_SQL),
    "invoice_key_violations": (quality.invoice_key_violations,
                               quality_sql.INVOICE_KEY_VIOLATIONS_SQL),
    "line_invoice_orphans": (quality.line_invoice_orphans, quality_sql.LINES_WITHOUT_HEADER_SQL),
    "line_product_orphans": (quality.line_product_orphans,
                             quality_sql.LINE_PRODUCTS_NOT_IN_CATALOGUE_SQL),
    "price_product_orphans": (quality.price_product_orphans,
                              quality_sql.PRICES_NOT_IN_CATALOGUE_SQL),
    "same_day_prices": (quality.same_day_prices, quality_sql.SAME_DAY_PRICES_SQL),
    "required_nulls_report": (quality.required_nulls_report, quality_sql.REQUIRED_NULL_COUNTS_SQL),
    "text_length_violations": (quality.text_length_violations,
                               quality_sql.EMPLOYEE_TEXT_TOO_LONG_SQL),
    "invalid_discount_rules": (quality.invalid_discount_rules,
                               quality_sql.DISCOUNT_RULE_PROBLEMS_SQL),
    "discount_rule_overlaps": (quality.discount_rule_overlaps,
                               quality_sql.OVERLAPPING_RULE_PAIRS_SQL),
    "load_regions": (dimensions.load_regions, dimensions_sql.REGION_DIMENSION_SQL),
    "load_products": (dimensions.load_products, dimensions_sql.PRODUCT_DIMENSION_SQL),
    "holiday_dates": (dimensions.holiday_dates, dimensions_sql.HOLIDAY_DAYS_SQL),
    "build_calendar": (dimensions.build_calendar, dimensions_sql.CALENDAR_SQL),
    "business_days_by_month": (dimensions.business_days_by_month,
                               dimensions_sql.BUSINESS_DAYS_PER_MONTH_SQL),
    "parse_stock_times": (dimensions.parse_stock_times, dimensions_sql.STOCK_TIME_PARTS_SQL),
    "stream_settle_invoices": (streaming.stream_settle_invoices,
                               settlement_sql.SETTLED_INVOICES_SQL),
    "stream_dedupe_invoices": (streaming.stream_dedupe_invoices, reports_sql.DISTINCT_HEADERS_SQL),
    "stream_daily_sales": (streaming.stream_daily_sales, reports_sql.DAILY_SETTLED_SALES_SQL),
    "stream_invoice_intake": (streaming.stream_invoice_intake,
                              reports_sql.INTAKE_PER_ARRIVAL_DAY_SQL),
}

TABLES = ["beverages", "zip_areas", "holiday_list", "price_history", "discount_rules",
          "employee_feed", "customer_xml", "stock_feed", "invoices", "invoice_lines"]


def duckdb_for(base_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con
