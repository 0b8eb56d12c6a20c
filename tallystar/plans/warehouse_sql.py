"""Reference SQL (DuckDB dialect) for the warehouse builders and views.

The calendar is generated with ``generate_series`` and its week number taken
from ``%U``; the facts pair lines with cost rows by join and sum exact
decimals. Tables are expected as views under their source names.
"""

from __future__ import annotations

from tallystar.plans.finance_sql import _SALES, _dec, _ratio


def _calendar(start: str, end: str, fiscal_offset: int) -> str:
    return f"""
WITH d AS (SELECT CAST(x AS DATE) AS full_date
           FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) t(x)),
f AS (SELECT full_date, CAST(full_date + INTERVAL {fiscal_offset} MONTH AS DATE) AS fd FROM d)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key,
       full_date,
       CAST(dayofweek(full_date) + 1 AS SMALLINT) AS day_number_of_week,
       dayname(full_date) AS day_name_of_week,
       CASE WHEN dayofweek(full_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS week_day_type,
       CAST(day(full_date) AS SMALLINT) AS day_number_of_month,
       CAST(dayofyear(full_date) AS SMALLINT) AS day_number_of_year,
       CAST(CAST(strftime(full_date, '%U') AS INTEGER)
            + CASE WHEN dayofweek(date_trunc('year', full_date)) = 0 THEN 0 ELSE 1 END AS SMALLINT)
         AS week_number_of_year,
       monthname(full_date) AS month_name_of_year,
       CAST(month(full_date) AS SMALLINT) AS month_number_of_year,
       CAST(quarter(full_date) AS SMALLINT) AS quarter_number_calendar,
       'Q' || quarter(full_date) AS quarter_name_calendar,
       CAST(CASE WHEN month(full_date) <= 6 THEN 1 ELSE 2 END AS SMALLINT) AS semester_number_calendar,
       CASE WHEN month(full_date) <= 6 THEN 'First Semester' ELSE 'Second Semester' END
         AS semester_name_calendar,
       CAST(year(full_date) AS SMALLINT) AS year_calendar,
       CAST(month(fd) AS SMALLINT) AS month_number_fiscal,
       CAST(quarter(fd) AS SMALLINT) AS quarter_number_fiscal,
       'Q' || quarter(fd) AS quarter_name_fiscal,
       CAST(CASE WHEN month(fd) <= 6 THEN 1 ELSE 2 END AS SMALLINT) AS semester_number_fiscal,
       CASE WHEN month(fd) <= 6 THEN 'First Semester' ELSE 'Second Semester' END AS semester_name_fiscal,
       CAST(year(fd) AS SMALLINT) AS year_fiscal
FROM f
"""


DIM_DATE = _calendar("2000-01-01", "2030-12-31", 6)

DIM_DATE_OBSERVED = """
SELECT v AS date_key, CAST(day(v) AS INTEGER) AS day, CAST(month(v) AS INTEGER) AS month,
       CAST(year(v) AS INTEGER) AS year
FROM (SELECT sales_order_date AS v FROM sales_order
      UNION SELECT make_timestamp(sales_year, 1, 1, 0, 0, 0) FROM sales_kpi
      UNION SELECT make_timestamp(promotion_year, 1, 1, 0, 0, 0) FROM promotion)
WHERE v IS NOT NULL
"""

DIM_PRODUCT = """
SELECT p.product_id, p.product_name, pr.promotion_year
FROM product p JOIN promotion pr ON pr.product_id = p.product_id
"""

DIM_SALES_LOCATION = """
SELECT m.region_id, m.country_id, m.segment_id, c.country_name, s.segment_name
FROM market m JOIN country c ON c.country_id = m.country_id JOIN segment s ON s.segment_id = m.segment_id
"""

DIM_SALES_PERSON = """
SELECT sales_person_id, first_name, last_name, gender, hire_date, day_of_birth, days_of_leave,
       days_of_sick_leave
FROM sales_person
"""

FACT_SALE_PERFORMANCE = f"""
WITH kpi AS (
  SELECT k.sales_year, k.sales_person_id, sr.region_id, c.country_name, s.segment_name,
         SUM({_dec('k.kpi')}) AS tk
  FROM sales_person p
  JOIN sales_kpi k ON k.sales_person_id = p.sales_person_id
  JOIN sales_region sr ON sr.sales_person_id = p.sales_person_id
  JOIN market m ON m.region_id = sr.region_id
  JOIN country c ON c.country_id = m.country_id
  JOIN segment s ON s.segment_id = m.segment_id
  GROUP BY k.sales_year, k.sales_person_id, sr.region_id, c.country_name, s.segment_name),
sales AS ({_SALES}),
yr AS (SELECT sales_year, country_name, segment_name, SUM({_dec('sale_price')}) AS ys
       FROM sales GROUP BY sales_year, country_name, segment_name),
mo AS (SELECT sales_year, CAST(month(sales_order_date) AS INTEGER) AS mon, country_name, segment_name,
              SUM({_dec('sale_price')}) AS ms
       FROM sales GROUP BY sales_year, mon, country_name, segment_name)
SELECT CAST(kpi.sales_year * 10000 + mo.mon * 100 + 1 AS INTEGER) AS date_key,
       kpi.sales_person_id, kpi.region_id,
       CAST(tk AS DOUBLE) AS total_annual_kpi,
       CAST(ys AS DOUBLE) AS annual_sales_price,
       CASE WHEN tk = 0 THEN NULL ELSE ROUND({_ratio('ys', 'tk', 100)}, 2) END AS annual_performance,
       CAST(tk AS DOUBLE) / 12 AS total_monthly_kpi,
       CAST(ms AS DOUBLE) AS monthly_sales_price,
       CASE WHEN tk = 0 THEN NULL ELSE ROUND({_ratio('ms', 'tk', 1200)}, 2) END AS monthly_performance
FROM kpi
JOIN yr ON yr.sales_year = kpi.sales_year AND yr.country_name = kpi.country_name
       AND yr.segment_name = kpi.segment_name
JOIN mo ON mo.sales_year = kpi.sales_year AND mo.country_name = kpi.country_name
       AND mo.segment_name = kpi.segment_name
"""

FACT_SALE_ORDER = f"""
WITH base AS (
  SELECT CAST(strftime(o.sales_order_date, '%Y%m%d') AS INTEGER) AS date_key, sr.region_id,
         o.sales_person_id, sr.sales_person_id AS rp, l.product_id, o.sales_order_id,
         l.units_sold AS u, l.sale_price, l.promotion_id
  FROM sales_order_line l
  JOIN sales_order o ON o.sales_order_id = l.sales_order_id
  JOIN sales_region sr ON sr.sales_region_id = o.sales_region_id),
f1 AS (SELECT DISTINCT date_key, region_id, sales_person_id, product_id, sales_order_id, u, sale_price FROM base),
f2 AS (
  SELECT date_key, region_id, rp, b.product_id, sales_order_id,
         SUM({_dec('sale_price')} * u) AS tsp,
         SUM({_dec('pc.manufacturing_price')} * u) AS tc,
         SUM({_dec('pc.rrp')} * u) AS trrp,
         SUM(u) AS ti,
         SUM(({_dec('sale_price')} - {_dec('pc.manufacturing_price')}) * u) AS gp,
         CAST(SUM(CASE WHEN promotion_id = 0 THEN 0 ELSE 1 END) AS DOUBLE) / COUNT(*) AS pr,
         SUM({_dec('sale_price')}) AS s,
         SUM({_dec('sale_price')} - {_dec('pc.manufacturing_price')} * u) AS mnum,
         SUM({_dec('pc.rrp')} * u - {_dec('sale_price')}) AS dnum
  FROM base b JOIN product_cost pc ON pc.product_id = b.product_id
  GROUP BY date_key, region_id, rp, b.product_id, sales_order_id)
SELECT f1.date_key, f1.sales_order_id, f1.region_id, f1.sales_person_id, f1.product_id,
       f1.u AS units_sold, f1.sale_price,
       CAST(tsp AS DOUBLE) AS total_sales_price, CAST(tc AS DOUBLE) AS total_cost,
       CAST(gp AS DOUBLE) AS gross_profit, CAST(trrp AS DOUBLE) AS total_rrp,
       CAST(ti AS BIGINT) AS total_items, pr AS promotion_rate,
       CASE WHEN s = 0 THEN 0.0 ELSE ROUND({_ratio('mnum', 's')}, 2) END AS margin,
       CASE WHEN trrp = 0 THEN NULL ELSE ROUND({_ratio('dnum', 'trrp')}, 2) END AS percentage_discount
FROM f1 JOIN f2
  ON f1.date_key = f2.date_key AND f1.region_id = f2.region_id AND f1.sales_person_id = f2.rp
 AND f1.product_id = f2.product_id AND f1.sales_order_id = f2.sales_order_id
"""

_REP_NAME = "concat(coalesce(p.first_name, ''), ' ', coalesce(p.last_name, ''))"

VIEW_SALES_PERFORMANCE = f"""
SELECT DISTINCT CAST(f.date_key // 10000 AS INTEGER) AS sales_year, {_REP_NAME} AS sales_rep_name,
       l.country_name, l.segment_name, f.total_annual_kpi, f.annual_sales_price, f.annual_performance
FROM ({FACT_SALE_PERFORMANCE}) f
JOIN sales_person p ON p.sales_person_id = f.sales_person_id
JOIN ({DIM_SALES_LOCATION}) l ON l.region_id = f.region_id
"""

VIEW_SALES_ORDERS = f"""
SELECT CAST(year(d.full_date) AS INTEGER) AS year, d.month_name_of_year,
       CAST(d.month_number_of_year AS INTEGER) AS month_number_of_year,
       f.sales_order_id, {_REP_NAME} AS sales_rep_name, l.country_name, l.segment_name,
       f.total_sales_price, f.total_cost, f.gross_profit, f.total_rrp, f.total_items, f.margin,
       f.percentage_discount
FROM ({FACT_SALE_ORDER}) f
JOIN ({DIM_DATE}) d ON d.date_key = f.date_key
JOIN sales_person p ON p.sales_person_id = f.sales_person_id
JOIN ({DIM_SALES_LOCATION}) l ON l.region_id = f.region_id
"""
