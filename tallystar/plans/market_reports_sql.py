"""Reference SQL (DuckDB) for :mod:`tallystar.plans.market_reports`."""

_MARKETS = """
m AS (SELECT region_id, country_name, segment_name FROM market JOIN country USING (country_id) JOIN segment USING (segment_id))
"""

MARKET_UNIT_STATS = f"""
WITH {_MARKETS}
SELECT m.region_id, country_name, segment_name, COUNT(*) AS line_count, CAST(SUM(units_sold) AS BIGINT) AS total_units,
       CAST(trunc(SUM(units_sold) / COUNT(units_sold)) AS BIGINT) AS avg_units,
       MIN(units_sold) AS min_units, MAX(units_sold) AS max_units
FROM sales_order_line JOIN sales_order USING (sales_order_id) JOIN sales_region r USING (sales_region_id)
JOIN m ON m.region_id = r.region_id GROUP BY ALL
"""

MARKET_SALES_TREND = f"""
WITH {_MARKETS}, l AS (SELECT sales_order_line_id, any_value(sales_order_id) AS sales_order_id,
                              CAST(any_value(round(sale_price * 100)) AS BIGINT) AS price
                       FROM sales_order_line GROUP BY sales_order_line_id),
s AS (SELECT m.region_id, country_name, segment_name, CAST(date_trunc('month', sales_order_date) AS DATE) AS month_start,
             COALESCE(SUM(price), 0) AS cents
      FROM l JOIN sales_order USING (sales_order_id) JOIN sales_region r USING (sales_region_id)
      JOIN m ON m.region_id = r.region_id WHERE sales_order_date IS NOT NULL GROUP BY ALL)
SELECT s.region_id, s.country_name, s.segment_name, s.month_start, s.cents / 100 AS sales,
       (SELECT SUM(t.cents) FROM s t WHERE t.region_id = s.region_id AND year(t.month_start) = year(s.month_start)
        AND t.month_start <= s.month_start) / 100 AS year_to_date,
       b.cents / 100 AS last_year_sales, 100.0 * s.cents / NULLIF(b.cents, 0) AS percent_of_last_year
FROM s LEFT JOIN s b ON b.region_id = s.region_id AND b.month_start = s.month_start - INTERVAL 1 YEAR
"""

SICK_LEAVE_LEADERS = f"""
WITH {_MARKETS}, b AS (
  SELECT sales_region_id, sales_person_id, country_name, segment_name, first_name || last_name AS rep_name, days_of_sick_leave,
         rank() OVER (ORDER BY days_of_sick_leave DESC NULLS LAST) AS leave_rank
  FROM sales_region r JOIN sales_person USING (sales_person_id) JOIN m ON m.region_id = r.region_id)
SELECT * FROM b WHERE leave_rank <= 5 OR rep_name IN (SELECT rep_name FROM b WHERE leave_rank <= 5 AND rep_name IS NOT NULL)
"""

STEPPED_PRODUCTS = """
SELECT CAST(i + 1 AS INTEGER) AS lookup_number, product_id, product_name
FROM range(3) t(i) JOIN product ON product_id = (SELECT MIN(product_id) FROM product) + 10 * i
"""

EXCEPT_ALL_LINES = """
SELECT sales_order_line_id, sales_order_id, product_id, units_sold, sale_price, promotion_id FROM sales_order_line
EXCEPT ALL
SELECT sales_order_line_id, sales_order_id, product_id, units_sold, sale_price, promotion_id FROM sales_order_line_reload
"""
