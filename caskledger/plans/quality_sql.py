"""Independent DuckDB statements of what the quality checks return."""

INVOICE_KEY_VIOLATIONS_SQL = """
SELECT invoice_id, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM invoices d WHERE d.invoice_id = i.invoice_id))
         AS distinct_rows
FROM invoices i GROUP BY invoice_id HAVING count(*) > 1
"""

LINES_WITHOUT_HEADER_SQL = """
SELECT l.* FROM invoice_lines l
WHERE l.invoice_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM invoices h WHERE h.invoice_id = l.invoice_id)
"""

LINE_PRODUCTS_NOT_IN_CATALOGUE_SQL = """
SELECT product_id, count(*) AS lines FROM invoice_lines
WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT CAST(trim(product_code) AS BIGINT) FROM beverages)
GROUP BY 1
"""

PRICES_NOT_IN_CATALOGUE_SQL = """
SELECT * FROM price_history
WHERE product_id NOT IN (SELECT CAST(trim(product_code) AS BIGINT) FROM beverages)
"""

SAME_DAY_PRICES_SQL = """
SELECT product_id, effective_date, count(*) AS price_rows, min(price) AS min_price,
       max(price) AS max_price
FROM price_history GROUP BY 1, 2 HAVING count(*) > 1
"""

REQUIRED_NULL_COUNTS_SQL = """
SELECT 'invoices' AS table_name, 'invoice_id' AS column_name, count(*) - count(invoice_id) AS null_rows FROM invoices
UNION ALL SELECT 'invoices', 'employee_id', count(*) - count(employee_id) FROM invoices
UNION ALL SELECT 'invoices', 'customer_id', count(*) - count(customer_id) FROM invoices
UNION ALL SELECT 'invoices', 'invoice_date', count(*) - count(invoice_date) FROM invoices
UNION ALL SELECT 'invoice_lines', 'invoice_id', count(*) - count(invoice_id) FROM invoice_lines
UNION ALL SELECT 'invoice_lines', 'product_id', count(*) - count(product_id) FROM invoice_lines
UNION ALL SELECT 'invoice_lines', 'quantity', count(*) - count(quantity) FROM invoice_lines
UNION ALL SELECT 'price_history', 'price_id', count(*) - count(price_id) FROM price_history
UNION ALL SELECT 'price_history', 'product_id', count(*) - count(product_id) FROM price_history
UNION ALL SELECT 'price_history', 'effective_date', count(*) - count(effective_date) FROM price_history
UNION ALL SELECT 'price_history', 'price', count(*) - count(price) FROM price_history
UNION ALL SELECT 'discount_rules', 'discount_id', count(*) - count(discount_id) FROM discount_rules
UNION ALL SELECT 'discount_rules', 'start_date', count(*) - count(start_date) FROM discount_rules
UNION ALL SELECT 'stock_feed', 'product_code', count(*) - count(product_code) FROM stock_feed
UNION ALL SELECT 'stock_feed', 'stock_time', count(*) - count(stock_time) FROM stock_feed
UNION ALL SELECT 'stock_feed', 'quantity', count(*) - count(quantity) FROM stock_feed
"""

EMPLOYEE_TEXT_TOO_LONG_SQL = """
WITH f AS (SELECT DISTINCT * FROM employee_feed)
SELECT employee_id, 'full_name' AS column_name, CAST(length(trim(full_name)) AS INTEGER) AS length
FROM f WHERE length(trim(full_name)) > 100
UNION ALL SELECT employee_id, 'category', CAST(length(trim(category)) AS INTEGER) FROM f
WHERE length(trim(category)) > 50
UNION ALL SELECT employee_id, 'education_level', CAST(length(trim(education_level)) AS INTEGER)
FROM f WHERE length(trim(education_level)) > 50
UNION ALL SELECT employee_id, 'gender', CAST(length(trim(gender)) AS INTEGER) FROM f
WHERE length(trim(gender)) > 50
"""

DISCOUNT_RULE_PROBLEMS_SQL = """
SELECT discount_id, coalesce(end_date < start_date, false) AS end_before_start,
       percent IS NULL AS null_percent, min_amount IS NULL AS null_minimum
FROM discount_rules
WHERE coalesce(end_date < start_date, false) OR percent IS NULL OR min_amount IS NULL
"""

OVERLAPPING_RULE_PAIRS_SQL = """
WITH r AS (SELECT discount_id, start_date, end_date FROM discount_rules
           WHERE end_date IS NULL OR end_date >= start_date)
SELECT a.discount_id AS discount_id_a, b.discount_id AS discount_id_b,
       greatest(a.start_date, b.start_date) AS first_shared_day,
       CASE WHEN a.end_date IS NULL THEN b.end_date WHEN b.end_date IS NULL THEN a.end_date
            ELSE least(a.end_date, b.end_date) END AS last_shared_day
FROM r a JOIN r b ON a.discount_id < b.discount_id
WHERE greatest(a.start_date, b.start_date)
      <= coalesce(least(a.end_date, b.end_date), a.end_date, b.end_date,
                  greatest(a.start_date, b.start_date))
"""
