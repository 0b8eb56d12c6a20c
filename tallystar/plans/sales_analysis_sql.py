"""Reference SQL (DuckDB dialect) for the sales analyses."""

from __future__ import annotations

_LINES = "(SELECT DISTINCT ON (sales_order_line_id) * FROM sales_order_line)"
_SUM = "CAST(COALESCE(SUM(CAST(sale_price AS DECIMAL(18,2))){}, 0) AS DOUBLE)"

COMPANION_PRODUCTS = """
WITH h AS (SELECT DISTINCT sales_order_id, product_id FROM sales_order_line),
     p AS (SELECT a.product_id, b.product_id AS companion_id, COUNT(*) AS shared_orders
           FROM h a JOIN h b ON a.sales_order_id = b.sales_order_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT p.product_id,
       CAST(row_number() OVER (PARTITION BY p.product_id ORDER BY shared_orders DESC, companion_id) AS INTEGER) AS companion_rank,
       companion_id, shared_orders, shared_orders / n AS order_share
FROM p JOIN (SELECT product_id, COUNT(*) AS n FROM h GROUP BY product_id) USING (product_id)
QUALIFY companion_rank <= 3
"""

RESTATED_MONTHLY_SALES = f"""
WITH l AS (
  SELECT CAST(date_trunc('month', sales_order_date) AS DATE) AS month_start, region_id, sale_price, entered_at,
         entered_at >= date_trunc('month', sales_order_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS late
  FROM {_LINES} JOIN sales_order USING (sales_order_id) JOIN sales_region USING (sales_region_id)
  WHERE sales_order_date IS NOT NULL)
SELECT month_start, region_id, {_SUM.format(' FILTER (NOT late)')} AS closed_sales,
       {_SUM.format(' FILTER (late)')} AS late_sales, {_SUM.format('')} AS restated_sales,
       COUNT(*) FILTER (late) AS late_lines, MAX(entered_at) AS last_entered_at
FROM l GROUP BY month_start, region_id
"""

MISSED_PROMOTIONS = f"""
WITH l AS (
  SELECT product_id, CAST(year(sales_order_date) AS INTEGER) AS sales_year, sale_price,
         promotion_id IS NULL OR promotion_id = 0 AS unpromoted
  FROM {_LINES} JOIN sales_order USING (sales_order_id) WHERE sales_order_date IS NOT NULL)
SELECT product_id, sales_year,
       (SELECT MAX(discount) FROM promotion p WHERE p.product_id = l.product_id AND promotion_year = sales_year) AS best_discount,
       COUNT(*) AS all_lines, COUNT(*) FILTER (unpromoted) AS unpromoted_lines,
       {_SUM.format(' FILTER (unpromoted)')} AS unpromoted_sales
FROM l WHERE (product_id, sales_year) IN (SELECT (product_id, promotion_year) FROM promotion)
GROUP BY product_id, sales_year HAVING unpromoted_lines > 0
"""

PRODUCT_SALES_CLASSES = f"""
WITH s AS (SELECT product_id, COALESCE(SUM(CAST(sale_price AS DECIMAL(18,2))), 0) AS s FROM {_LINES} GROUP BY product_id),
     r AS (SELECT product_id, s, row_number() OVER w AS sales_rank, CAST(SUM(s) OVER w AS DOUBLE) AS reached,
                  CAST(SUM(s) OVER () AS DOUBLE) AS total FROM s WINDOW w AS (ORDER BY s DESC, product_id))
SELECT product_id, CAST(s AS DOUBLE) AS sales, sales_rank, reached / NULLIF(total, 0) AS cumulative_share,
       CASE WHEN (reached - s) / NULLIF(total, 0) < 0.8 THEN 'A' WHEN (reached - s) / NULLIF(total, 0) < 0.95 THEN 'B'
            ELSE 'C' END AS sales_class
FROM r
"""

UNPROMOTED_DISCOUNTS = f"""
WITH c AS (SELECT product_id, country_id, CAST(MAX(rrp) AS DECIMAL(18,2)) AS rrp FROM product_cost GROUP BY ALL),
     l AS (SELECT sales_person_id, CAST(year(sales_order_date) AS INTEGER) AS sales_year, rrp * units_sold AS listed, sale_price
           FROM {_LINES} JOIN sales_order o USING (sales_order_id)
           JOIN (SELECT sales_region_id, country_id FROM sales_region JOIN market USING (region_id)) USING (sales_region_id)
           JOIN c USING (product_id, country_id)
           WHERE COALESCE(promotion_id, 0) = 0 AND sales_order_date IS NOT NULL
             AND rrp IS NOT NULL AND units_sold IS NOT NULL AND sale_price IS NOT NULL)
SELECT sales_person_id, sales_year, COUNT(*) AS line_count, CAST(SUM(listed) AS DOUBLE) AS list_value, {_SUM.format('')} AS sales,
       (list_value - {_SUM.format('')}) / NULLIF(list_value, 0) AS percentage_discount
FROM l GROUP BY sales_person_id, sales_year
"""

ORDER_FACT_RECONCILIATION = f"""
WITH j AS (
  SELECT year(o.sales_order_date) AS sales_year, l.sale_price,
         CASE WHEN o.sales_order_id IS NULL THEN 'no order' WHEN sales_order_date IS NULL THEN 'no date'
              WHEN r.sales_region_id IS NULL THEN 'no sales region' WHEN o.sales_person_id IS NULL THEN 'no rep'
              WHEN o.sales_person_id IS DISTINCT FROM r.sales_person_id THEN 'other rep'
              WHEN l.product_id NOT IN (SELECT product_id FROM product_cost) THEN 'no cost' END AS lost,
         row_number() OVER (PARTITION BY l.sales_order_id, l.product_id, l.units_sold, l.sale_price) AS copy
  FROM sales_order_line l LEFT JOIN sales_order o ON o.sales_order_id = l.sales_order_id
  LEFT JOIN sales_region r ON r.sales_region_id = o.sales_region_id)
SELECT CAST(sales_year AS INTEGER) AS sales_year,
       COALESCE(lost, CASE WHEN copy = 1 THEN 'loaded' ELSE 'repeated' END) AS outcome,
       COUNT(*) AS line_count, {_SUM.format('')} AS sales
FROM j GROUP BY ALL
"""
