"""Reference SQL (DuckDB dialect) for the order and line reports."""

from __future__ import annotations

from tallystar.plans.finance_sql import _SALES, _dec

_TOTALS = f"""
SELECT sales_order_id, SUM({_dec('sale_price')}) AS t
FROM sales_order_line GROUP BY sales_order_id
"""

RANK_ORDERS_GLOBAL = f"""
SELECT sales_order_id, CAST(t AS DOUBLE) AS order_total,
       rank() OVER (ORDER BY t DESC NULLS LAST) AS sales_rank,
       row_number() OVER (ORDER BY t DESC NULLS LAST, sales_order_id) AS row_num
FROM ({_TOTALS})
"""

TOP_PRODUCTS_PER_COUNTRY = f"""
SELECT * FROM (
  SELECT country_name, product_id, CAST(SUM(units_sold) AS BIGINT) AS units,
         CAST(rank() OVER (PARTITION BY country_name ORDER BY SUM(units_sold) DESC NULLS LAST) AS INTEGER)
           AS units_rank
  FROM ({_SALES}) GROUP BY country_name, product_id)
WHERE units_rank <= 3
"""


def _rep_top(n: int, outer: bool) -> str:
    join = "LEFT JOIN" if outer else "JOIN"
    return f"""
WITH t AS (
  SELECT o.sales_person_id, o.sales_order_id, CAST(t.t AS DOUBLE) AS order_total,
         CAST(row_number() OVER (PARTITION BY o.sales_person_id
                                 ORDER BY t.t DESC NULLS LAST, o.sales_order_id) AS INTEGER) AS order_rank
  FROM ({_TOTALS}) t JOIN sales_order o ON o.sales_order_id = t.sales_order_id)
SELECT p.sales_person_id, t.sales_order_id, t.order_total, t.order_rank
FROM sales_person p {join} (SELECT * FROM t WHERE order_rank <= {n}) t ON t.sales_person_id = p.sales_person_id
"""


CROSS_APPLY_TOP_N = _rep_top(3, False)
OUTER_APPLY_TOP_N = _rep_top(2, True)

PIVOT_AVG_PRICE = f"""
SELECT 'AverageLinePrice' AS label, country_name,
       {', '.join(
           f"CAST(SUM({_dec('sale_price')}) FILTER (WHERE sales_year = {y}) AS DOUBLE) "
           f"/ COUNT(sale_price) FILTER (WHERE sales_year = {y}) AS avg_{y}"
           for y in range(2013, 2018))}
FROM ({_SALES}) GROUP BY country_name
"""

RANDOM_SAMPLE_N = """
SELECT sales_order_id, sales_order_number, sales_order_date, sales_month, sales_person_id, sales_region_id
FROM sales_order
ORDER BY md5('42:' || CAST(sales_order_id AS VARCHAR)), sales_order_id
LIMIT 100
"""

ORDERS_ABOVE_AVERAGE = f"""
SELECT sales_order_id, CAST(t AS DOUBLE) AS order_total
FROM ({_TOTALS})
WHERE t > (SELECT AVG(t) FROM ({_TOTALS}))
"""

LINE_ORDER_STATS = f"""
SELECT sales_order_line_id, sales_order_id, sale_price,
       COUNT(*) OVER w AS line_count,
       CAST(SUM({_dec('sale_price')}) OVER w AS DOUBLE) AS order_total,
       CAST(SUM({_dec('sale_price')}) OVER w AS DOUBLE) / COUNT(sale_price) OVER w AS avg_price,
       MIN(sale_price) OVER w AS min_price,
       MAX(sale_price) OVER w AS max_price
FROM sales_order_line
WINDOW w AS (PARTITION BY sales_order_id)
"""

NTH_HIGHEST_PRICE = """
SELECT CAST(3 AS INTEGER) AS n, 'dense' AS method, rrp
FROM (SELECT DISTINCT rrp FROM product_cost WHERE rrp IS NOT NULL ORDER BY rrp DESC LIMIT 1 OFFSET 2)
"""

REP_YEAR_SETS = """
WITH a AS (SELECT sales_person_id, sales_year FROM sales_kpi),
     b AS (SELECT sales_person_id, CAST(year(sales_order_date) AS INTEGER) AS sales_year FROM sales_order
           WHERE sales_person_id IS NOT NULL AND sales_order_date IS NOT NULL)
SELECT 'kpi_only' AS set_name, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'both' AS set_name, * FROM (SELECT * FROM a INTERSECT SELECT * FROM b)
"""

ORDERS_IN_YEAR = """
SELECT sales_order_id, sales_order_number, sales_order_date, sales_month, sales_person_id, sales_region_id
FROM sales_order WHERE year(sales_order_date) = 2016
"""

DELETE_DUPLICATES = """
SELECT DISTINCT ON (sales_order_line_id) *
FROM sales_order_line
ORDER BY sales_order_line_id, entered_at, sales_order_id, product_id, units_sold, sale_price, promotion_id
"""

IDENTITY_KEYS = """
SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id, product_name FROM product
"""
