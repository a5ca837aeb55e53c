"""Independent DuckDB statements of what the simpler dimension loads return."""

REGION_DIMENSION_SQL = """
SELECT TRY_CAST(trim(zip_code) AS INTEGER) AS zip_code, trim(region) AS region,
       trim(state) AS state, trim(city) AS city
FROM zip_areas
WHERE regexp_full_match(trim(zip_code), '[0-9]+') AND TRY_CAST(trim(zip_code) AS INTEGER) IS NOT NULL
"""

PRODUCT_DIMENSION_SQL = """
SELECT CAST(trim(product_code) AS BIGINT) AS product_id, trim(product_name) AS product_name,
       trim(package) AS package,
       CAST(CASE
         WHEN regexp_full_match(lower(trim(package)), '[0-9]+(\\.[0-9]+)? liter')
           THEN CAST(split_part(trim(package), ' ', 1) AS DECIMAL(18,6))
         WHEN regexp_full_match(lower(trim(package)), '[0-9]+(\\.[0-9]+)? cm3( can)?')
           THEN CAST(split_part(trim(package), ' ', 1) AS DECIMAL(18,6)) / 1000
       END AS DECIMAL(9,3)) AS capacity_litres
FROM beverages
"""

HOLIDAY_DAYS_SQL = """
SELECT day_month, month(d) AS month, day(d) AS day, trim(holiday) AS holiday_name
FROM (SELECT *, try_strptime(trim(day_month) || '-2000', '%d-%b-%Y') AS d FROM holiday_list)
"""

CALENDAR_SQL = """
WITH hol AS (
  SELECT month(d) AS hm, day(d) AS hd, string_agg(DISTINCT name, ' / ' ORDER BY name) AS names
  FROM (SELECT try_strptime(trim(day_month) || '-2000', '%d-%b-%Y') AS d, trim(holiday) AS name
        FROM holiday_list) WHERE d IS NOT NULL GROUP BY 1, 2
), days AS (
  SELECT CAST(day AS DATE) AS date FROM generate_series(TIMESTAMP '2005-01-01',
         TIMESTAMP '2009-12-31', INTERVAL 1 DAY) g(day)
)
SELECT CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS date_id, date, year(date) AS year,
       day(date) AS day, month(date) AS month, monthname(date) AS month_name,
       dayofyear(date) AS day_of_year, isodow(date) AS day_of_week, dayname(date) AS day_name,
       isodow(date) <= 5 AND h.hm IS NULL AS is_business_day, h.hm IS NOT NULL AS is_holiday,
       h.names AS holiday_name, quarter(date) AS quarter,
       CASE WHEN month(date) <= 6 THEN 1 ELSE 2 END AS semester
FROM days LEFT JOIN hol h ON h.hm = month(date) AND h.hd = day(date)
"""

BUSINESS_DAYS_PER_MONTH_SQL = """
WITH c AS (""" + CALENDAR_SQL + """)
SELECT year, month, CAST(count(*) AS INTEGER) AS days,
       CAST(count(*) FILTER (WHERE is_business_day) AS INTEGER) AS business_days,
       CAST(count(*) FILTER (WHERE is_holiday) AS INTEGER) AS holidays,
       CAST(count(*) FILTER (WHERE day_of_week >= 6) AS INTEGER) AS weekend_days
FROM c GROUP BY 1, 2
"""

STOCK_TIME_PARTS_SQL = """
WITH p AS (
  SELECT product_code, stock_time AS stock_text,
         regexp_extract(stock_time,
           '^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) ([ap])\\.m\\.$',
           ['mo', 'dd', 'yy', 'hh', 'mi', 'ss', 'ap']) AS x
  FROM stock_feed
), t AS (
  SELECT product_code, stock_text, x.ap AS ap,
         TRY_CAST(x.mo AS INTEGER) AS mo, TRY_CAST(x.dd AS INTEGER) AS dd,
         TRY_CAST(x.yy AS INTEGER) AS yy, TRY_CAST(x.hh AS INTEGER) AS hh,
         TRY_CAST(x.mi AS INTEGER) AS mi, TRY_CAST(x.ss AS INTEGER) AS ss
  FROM p
), v AS (
  SELECT *, try_strptime(printf('%04d-%02d-%02d', yy, mo, dd), '%Y-%m-%d') AS base
  FROM t
)
SELECT product_code, stock_text,
       CASE WHEN ap <> '' AND hh BETWEEN 1 AND 12 AND mi <= 60 AND ss <= 60 AND base IS NOT NULL
            THEN base + to_seconds((hh % 12 + CASE WHEN ap = 'p' THEN 12 ELSE 0 END) * 3600
                                   + mi * 60 + ss) END AS time_carry,
       CASE WHEN ap <> '' AND hh BETWEEN 1 AND 12 AND mi <= 59 AND ss <= 59 AND base IS NOT NULL
            THEN base + to_seconds((hh % 12 + CASE WHEN ap = 'p' THEN 12 ELSE 0 END) * 3600
                                   + mi * 60 + ss) END AS time_strict
FROM v
"""
