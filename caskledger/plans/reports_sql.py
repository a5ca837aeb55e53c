"""Independent DuckDB statements of what the sales reports return.

They build on the settlement statements and use plain GROUP BY, correlated
subqueries and self-joins instead of the Spark plans' pre-aggregated line
groups, windows and salted top-k.
"""

from caskledger.plans.settlement_sql import SETTLEMENT_CTES

# Settlement plus the days of the calendar with their kind.
_CALENDAR_CTES = SETTLEMENT_CTES.rstrip() + """,
hol AS (
  SELECT DISTINCT month(d) AS hm, day(d) AS hd FROM (
    SELECT try_strptime(trim(day_month) || '-2000', '%d-%b-%Y') AS d FROM holiday_list)
  WHERE d IS NOT NULL
),
cal AS (
  SELECT CAST(g.day AS DATE) AS date,
         CASE WHEN h.hm IS NOT NULL THEN 'holiday'
              WHEN isodow(g.day) <= 5 THEN 'business_day' ELSE 'weekend' END AS day_kind
  FROM generate_series(TIMESTAMP '2005-01-01', TIMESTAMP '2009-12-31', INTERVAL 1 DAY) g(day)
  LEFT JOIN hol h ON h.hm = month(g.day) AND h.hd = day(g.day)
)
"""

MONTHLY_REVENUE_SQL = SETTLEMENT_CTES + """
SELECT year(invoice_date) AS year, month(invoice_date) AS month, count(*) AS invoices,
       sum(gross_amount) AS gross_amount, sum(gross_amount) - sum(total_amount) AS discount_given,
       sum(total_amount) AS total_amount
FROM settled GROUP BY 1, 2
"""

PRODUCT_MONTHLY_SALES_SQL = SETTLEMENT_CTES + """
, q AS (
  SELECT l.product_id, year(h.invoice_date) AS y, month(h.invoice_date) AS m,
         count(*) AS lines, sum(l.quantity) AS quantity
  FROM kept_lines l JOIN hdr h ON h.invoice_id = l.invoice_id GROUP BY 1, 2, 3
), r AS (
  SELECT product_id, year(invoice_date) AS y, month(invoice_date) AS m,
         sum(quantity * price) AS revenue
  FROM line_price WHERE invoice_id IN (SELECT invoice_id FROM gross) GROUP BY 1, 2, 3
)
SELECT q.product_id, q.y AS year, q.m AS month, q.lines, q.quantity, r.revenue
FROM q LEFT JOIN r ON r.product_id = q.product_id AND r.y = q.y AND r.m = q.m
"""

EMPLOYEE_YEARLY_SALES_SQL = SETTLEMENT_CTES + """
SELECT employee_id, year(invoice_date) AS year, count(*) AS invoices,
       sum(total_amount) AS total_amount
FROM settled GROUP BY 1, 2
"""

TOP_CUSTOMERS_PER_YEAR_SQL = SETTLEMENT_CTES + """
SELECT year, rank, customer_id, invoices, total_amount FROM (
  SELECT year, customer_id, invoices, total_amount,
         row_number() OVER (PARTITION BY year ORDER BY total_amount DESC, customer_id) AS rank
  FROM (SELECT year(invoice_date) AS year, customer_id, count(*) AS invoices,
               sum(total_amount) AS total_amount
        FROM settled GROUP BY 1, 2) t
) r WHERE rank <= 10
"""

TOP_PRODUCTS_SQL = SETTLEMENT_CTES + """
SELECT rank, t.product_id, b.product_name, revenue FROM (
  SELECT product_id, revenue, row_number() OVER (ORDER BY revenue DESC, product_id) AS rank
  FROM (SELECT product_id, sum(quantity * price) AS revenue FROM line_price
        WHERE invoice_id IN (SELECT invoice_id FROM gross) GROUP BY 1) x
  WHERE revenue IS NOT NULL
) t LEFT JOIN (SELECT CAST(trim(product_code) AS BIGINT) AS product_id,
                      trim(product_name) AS product_name FROM beverages) b
  ON b.product_id = t.product_id
WHERE rank <= 20
"""

DISCOUNT_USAGE_SQL = SETTLEMENT_CTES + """
SELECT discount_id, count(*) AS invoices, sum(gross_amount) AS gross_amount,
       sum(gross_amount - net_amount) AS savings
FROM settled WHERE discount_id IS NOT NULL GROUP BY 1
"""

DAY_KIND_SALES_SQL = _CALENDAR_CTES + """
SELECT k.day_kind, coalesce(d.days, 0) AS days, coalesce(s.invoices, 0) AS invoices,
       coalesce(s.total_amount, 0.0) AS total_amount,
       coalesce(s.total_amount, 0.0) / d.days AS total_per_day
FROM (VALUES ('holiday'), ('business_day'), ('weekend')) k(day_kind)
LEFT JOIN (SELECT day_kind, count(*) AS days FROM cal GROUP BY 1) d ON d.day_kind = k.day_kind
LEFT JOIN (SELECT c.day_kind, count(*) AS invoices, sum(s.total_amount) AS total_amount
           FROM settled s JOIN cal c ON c.date = s.invoice_date GROUP BY 1) s
  ON s.day_kind = k.day_kind
"""

WEEKDAY_SALES_SQL = SETTLEMENT_CTES + """
SELECT isodow(invoice_date) AS day_of_week, count(*) AS invoices,
       sum(total_amount) AS total_amount
FROM settled GROUP BY 1
"""

BASKET_SIZES_SQL = SETTLEMENT_CTES + """
SELECT lines, count(*) AS invoices FROM (
  SELECT g.invoice_id, (SELECT count(*) FROM kept_lines l WHERE l.invoice_id = g.invoice_id) AS lines
  FROM gross g) t
GROUP BY 1
"""

CUSTOMER_SPAN_SQL = SETTLEMENT_CTES + """
SELECT customer_id, min(invoice_date) AS first_date, max(invoice_date) AS last_date,
       count(*) AS invoices, sum(total_amount) AS total_amount
FROM settled GROUP BY 1
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = SETTLEMENT_CTES + """
SELECT year(invoice_date) AS year, month(invoice_date) AS month,
       count(DISTINCT customer_id) AS customers
FROM settled GROUP BY 1, 2
"""

PRODUCT_YEARLY_GROWTH_SQL = SETTLEMENT_CTES + """
, rev AS (
  SELECT product_id, year(invoice_date) AS year, sum(quantity * price) AS revenue
  FROM line_price WHERE invoice_id IN (SELECT invoice_id FROM gross)
  GROUP BY 1, 2 HAVING sum(quantity * price) IS NOT NULL
)
SELECT a.product_id, a.year, a.revenue, b.revenue AS previous_revenue,
       CASE WHEN b.revenue <> 0 THEN a.revenue / b.revenue - 1 END AS growth
FROM rev a LEFT JOIN rev b ON b.product_id = a.product_id AND b.year = a.year - 1
"""

CUSTOMER_RUNNING_TOTALS_SQL = SETTLEMENT_CTES + """
, m AS (
  SELECT customer_id, year(invoice_date) AS year, month(invoice_date) AS month,
         sum(total_amount) AS month_total
  FROM settled GROUP BY 1, 2, 3
)
SELECT a.customer_id, a.year, a.month, a.month_total,
       (SELECT sum(b.month_total) FROM m b
        WHERE b.customer_id = a.customer_id
          AND (b.year < a.year OR (b.year = a.year AND b.month <= a.month))) AS running_total
FROM m a
"""

SETTLEMENT_RECONCILIATION_SQL = SETTLEMENT_CTES + """
SELECT h.year, h.header_gross, l.line_gross, h.header_gross - l.line_gross AS difference,
       h.total_amount
FROM (SELECT year(invoice_date) AS year, sum(gross_amount) AS header_gross,
             sum(total_amount) AS total_amount FROM settled GROUP BY 1) h
LEFT JOIN (SELECT year(invoice_date) AS year, sum(quantity * price) AS line_gross
           FROM line_price WHERE invoice_id IN (SELECT invoice_id FROM gross) GROUP BY 1) l
  ON l.year = h.year
"""

PRICE_CHANGE_LOG_SQL = """
WITH d AS (
  SELECT product_id, effective_date, count(*) AS price_rows, min(price) AS min_price,
         max(price) AS max_price
  FROM price_history GROUP BY 1, 2
)
SELECT a.*, p.previous_date, CAST(a.effective_date - p.previous_date AS INTEGER) AS days_since_previous
FROM d a LEFT JOIN LATERAL (
  SELECT max(b.effective_date) AS previous_date FROM d b
  WHERE b.product_id = a.product_id AND b.effective_date < a.effective_date) p ON true
"""

PRICE_LIST_2008_SQL = """
SELECT p.product_id, p.effective_date, p.price_id, p.price FROM price_history p
WHERE p.effective_date = (SELECT max(q.effective_date) FROM price_history q
                          WHERE q.product_id = p.product_id
                            AND q.effective_date <= DATE '2008-01-01')
"""

REPEATED_STOCK_ROWS_SQL = """
SELECT product_code, stock_time, quantity, count(*) AS copies
FROM stock_feed GROUP BY ALL HAVING count(*) > 1
"""

LATE_HEADERS_SQL = """
SELECT invoice_id, invoice_date, received_at,
       CAST(CAST(received_at AS DATE) - invoice_date AS INTEGER) AS delay_days
FROM (SELECT DISTINCT * FROM invoices) h
WHERE invoice_date IS NOT NULL AND CAST(received_at AS DATE) - invoice_date > 7
"""

LINE_QUANTITY_KINDS_SQL = """
SELECT k.kind, count(l.kind) AS lines, CASE WHEN k.kind = 'null' THEN NULL ELSE sum(l.quantity) END
       AS quantity_sum
FROM (VALUES ('null'), ('zero'), ('negative'), ('positive')) k(kind)
LEFT JOIN (SELECT quantity, CASE WHEN quantity IS NULL THEN 'null' WHEN quantity = 0 THEN 'zero'
                                 WHEN quantity < 0 THEN 'negative' ELSE 'positive' END AS kind
           FROM invoice_lines) l ON l.kind = k.kind
GROUP BY k.kind
"""

DISTINCT_HEADERS_SQL = "SELECT DISTINCT * FROM invoices"

DAILY_SETTLED_SALES_SQL = SETTLEMENT_CTES + """
SELECT invoice_date, count(*) AS invoices, sum(total_amount) AS total_amount
FROM settled GROUP BY 1
"""

INTAKE_PER_ARRIVAL_DAY_SQL = """
SELECT d.received_day, d.header_rows, coalesce(n.new_invoices, 0) AS new_invoices
FROM (SELECT CAST(received_at AS DATE) AS received_day, count(*) AS header_rows
      FROM invoices GROUP BY 1) d
LEFT JOIN (SELECT CAST(first_received AS DATE) AS received_day, count(*) AS new_invoices
           FROM (SELECT invoice_id, min(received_at) AS first_received
                 FROM invoices GROUP BY 1) f GROUP BY 1) n
  ON n.received_day = d.received_day
"""
