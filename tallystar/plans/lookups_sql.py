"""Reference SQL (DuckDB dialect) for the smaller lookups."""

from __future__ import annotations

_NAME = "concat(coalesce(first_name, ''), ' ', coalesce(last_name, ''))"

REPS_WITH_ORDERS = """
SELECT sales_person_id, first_name, last_name FROM sales_person p
WHERE EXISTS (SELECT 1 FROM sales_order o WHERE o.sales_person_id = p.sales_person_id
              AND year(o.sales_order_date) = 2016)
"""

ORDER_REP_NAMES = f"""
SELECT o.sales_order_id, o.sales_person_id,
       (SELECT {_NAME} FROM sales_person p WHERE p.sales_person_id = o.sales_person_id) AS sales_rep_name
FROM sales_order o
"""

PRODUCTS_BY_PREFIX = """
SELECT product_id, product_name FROM product WHERE lower(product_name) LIKE 'eco%'
"""

REP_NAME_TEXTS = f"""
SELECT sales_person_id, trim({_NAME}) AS trimmed_name, upper({_NAME}) AS upper_name, lower({_NAME}) AS lower_name,
       CAST(length(rtrim({_NAME})) AS INTEGER) AS name_length,
       concat_ws(', ', last_name, first_name) AS listed_name,
       first_name || ' ' || last_name AS strict_name
FROM sales_person
"""

ORDER_DATE_TEXTS = """
SELECT sales_order_id, CAST(strftime(sales_order_date, '%Y%m%d') AS INTEGER) AS date_key,
       strftime(sales_order_date, '%d/%m/%Y') AS day_month_year,
       strftime(sales_order_date, '%A, %b %d, %Y') AS long_date,
       dayname(sales_order_date) AS day_name, monthname(sales_order_date) AS month_name,
       CAST(strftime(sales_order_date, '%U') AS INTEGER)
         + CASE WHEN dayofweek(date_trunc('year', sales_order_date)) = 0 THEN 0 ELSE 1 END AS week_of_year,
       CAST(quarter(sales_order_date) AS INTEGER) AS quarter
FROM sales_order
"""

PRODUCT_LINE_PEAKS = """
WITH l AS (SELECT CAST(year(o.sales_order_date) AS INTEGER) AS sales_year, l.product_id
           FROM sales_order_line l JOIN sales_order o ON o.sales_order_id = l.sales_order_id)
SELECT sales_year, MAX(n) AS max_lines FROM (SELECT sales_year, product_id, COUNT(*) AS n FROM l
                                             WHERE sales_year IS NOT NULL GROUP BY ALL)
GROUP BY sales_year
UNION ALL
SELECT CAST(NULL AS INTEGER), MAX(n) FROM (SELECT product_id, COUNT(*) AS n FROM l GROUP BY product_id)
"""

RRP_GAP_TO_MAX = """
SELECT product_id, country_id, rrp, (SELECT MAX(rrp) FROM product_cost) AS max_rrp,
       (SELECT MAX(rrp) FROM product_cost) - rrp AS gap
FROM product_cost
"""

MARKET_LABELS = """
SELECT c.country_name, s.segment_name FROM market m JOIN country c USING (country_id) JOIN segment s USING (segment_id)
UNION
SELECT country_name, CAST(NULL AS VARCHAR) FROM country
"""

GUARDED_PROMOTIONS = """
SELECT * FROM promotion WHERE promotion_year = 2016 AND EXISTS (SELECT 1 FROM sales_kpi WHERE sales_year = 2016)
"""
