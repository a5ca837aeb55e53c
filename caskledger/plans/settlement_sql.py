"""Independent SQL statements of what the settlement queries return.

They are written for DuckDB over the raw tables registered as views under
their own names, in a deliberately different form from the Spark plans
(an as-of join on distinct price days, window ranks for the best rule),
so the tests can compare two derivations of the same answer.
"""

# Clean headers, line prices as of the invoice date, gross, best rule, settled rows.
SETTLEMENT_CTES = """
WITH hdr AS (
  SELECT invoice_id, min(employee_id) AS employee_id, min(customer_id) AS customer_id,
         min(branch_id) AS branch_id, min(invoice_date) AS invoice_date,
         min(received_at) AS received_at
  FROM (SELECT DISTINCT * FROM invoices) d
  GROUP BY invoice_id
  HAVING count(*) = 1
),
price_day AS (
  SELECT product_id, effective_date, list(price) AS day_prices
  FROM price_history GROUP BY ALL
),
dated_line AS (
  SELECT invoice_id, product_id, quantity, invoice_date FROM hdr JOIN invoice_lines USING (invoice_id)
),
line_price AS (
  SELECT d.*, s.effective_date, unnest(s.day_prices) AS price
  FROM dated_line d ASOF JOIN price_day s
    ON d.product_id = s.product_id AND d.invoice_date >= s.effective_date
),
gross AS (
  SELECT invoice_id, sum(quantity * price) AS gross_amount
  FROM line_price GROUP BY invoice_id
  HAVING sum(quantity * price) IS NOT NULL
),
eligible AS (
  SELECT g.invoice_id, g.gross_amount, d.discount_id, d.percent
  FROM gross g JOIN hdr h ON h.invoice_id = g.invoice_id
  JOIN discount_rules d
    ON h.invoice_date >= d.start_date
   AND (d.end_date IS NULL OR h.invoice_date <= d.end_date)
   AND g.gross_amount >= d.min_amount
),
best AS (
  SELECT invoice_id, discount_id, percent,
         row_number() OVER (PARTITION BY invoice_id ORDER BY percent DESC, discount_id) AS rn
  FROM eligible WHERE percent IS NOT NULL
),
settled AS (
  SELECT h.invoice_id, h.employee_id, h.customer_id, h.branch_id, g.gross_amount,
         b.discount_id,
         g.gross_amount - g.gross_amount * b.percent / 100 AS net_amount,
         coalesce(g.gross_amount - g.gross_amount * b.percent / 100, g.gross_amount)
           AS total_amount,
         h.invoice_date
  FROM hdr h JOIN gross g ON g.invoice_id = h.invoice_id
  LEFT JOIN best b ON b.invoice_id = h.invoice_id AND b.rn = 1
),
line_counts AS (
  SELECT h.invoice_id, count(l.invoice_id) AS line_rows
  FROM hdr h LEFT JOIN invoice_lines l ON l.invoice_id = h.invoice_id
  GROUP BY h.invoice_id
),
purged AS (
  SELECT h.invoice_id, h.invoice_date, h.customer_id,
         CASE WHEN c.line_rows = 0 THEN 'no_lines' ELSE 'no_priced_line' END AS reason
  FROM hdr h JOIN line_counts c ON c.invoice_id = h.invoice_id
  WHERE h.invoice_id NOT IN (SELECT invoice_id FROM gross)
),
kept_lines AS (
  SELECT l.* FROM invoice_lines l WHERE l.invoice_id IN (SELECT invoice_id FROM gross)
)
"""

SETTLED_INVOICES_SQL = SETTLEMENT_CTES + "SELECT * FROM settled"

GROSS_PER_INVOICE_SQL = SETTLEMENT_CTES + "SELECT invoice_id, gross_amount FROM gross"

BEST_DISCOUNTS_SQL = SETTLEMENT_CTES + """
SELECT invoice_id, gross_amount, discount_id FROM eligible WHERE percent IS NOT NULL
QUALIFY rank() OVER (PARTITION BY invoice_id ORDER BY percent DESC) = 1
"""

ELIGIBLE_DISCOUNTS_SQL = SETTLEMENT_CTES + (
    "SELECT invoice_id, gross_amount, discount_id, percent FROM eligible")

NET_PER_INVOICE_SQL = SETTLEMENT_CTES + """
SELECT invoice_id, gross_amount, discount_id, net_amount FROM settled
WHERE discount_id IS NOT NULL
"""

TOTAL_PER_INVOICE_SQL = SETTLEMENT_CTES + "SELECT invoice_id, total_amount FROM settled"

PURGE_REASON_COUNTS_SQL = SETTLEMENT_CTES + """
SELECT r.reason, coalesce(c.invoices, 0) AS invoices
FROM (VALUES ('no_lines'), ('no_priced_line'), ('partly_priced')) r(reason)
LEFT JOIN (
  SELECT reason, count(*) AS invoices FROM purged GROUP BY reason
  UNION ALL
  SELECT 'partly_priced', count(*) FROM gross g
  WHERE EXISTS (SELECT 1 FROM invoice_lines l JOIN hdr h ON h.invoice_id = l.invoice_id
                WHERE l.invoice_id = g.invoice_id
                  AND NOT EXISTS (SELECT 1 FROM price_history p
                                  WHERE p.product_id = l.product_id
                                    AND p.effective_date <= h.invoice_date))
) c ON c.reason = r.reason
"""

PURGED_INVOICES_SQL = SETTLEMENT_CTES + "SELECT * FROM purged"

PURGED_LINES_SQL = SETTLEMENT_CTES + """
SELECT l.invoice_id, l.product_id, l.quantity FROM invoice_lines l
WHERE l.invoice_id IN (SELECT invoice_id FROM purged)
"""

SURVIVING_LINES_SQL = SETTLEMENT_CTES + """
SELECT row_number() OVER (ORDER BY invoice_id, product_id, quantity NULLS FIRST) AS line_id,
       invoice_id, product_id, quantity
FROM kept_lines
"""

LINE_PRICES_SQL = SETTLEMENT_CTES + """
SELECT invoice_id, product_id, quantity, invoice_date, effective_date, price,
       quantity * price AS line_amount
FROM line_price
"""

UNPRICED_LINES_SQL = SETTLEMENT_CTES + """
SELECT l.invoice_id, h.invoice_date, l.product_id, l.quantity
FROM invoice_lines l JOIN hdr h ON h.invoice_id = l.invoice_id
WHERE l.invoice_id IN (SELECT invoice_id FROM gross)
  AND NOT EXISTS (SELECT 1 FROM price_history p
                  WHERE p.product_id = l.product_id AND p.effective_date <= h.invoice_date)
"""
