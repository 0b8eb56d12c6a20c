"""Reference SQL (DuckDB dialect) for the finance reports.

Each constant states one report in its plain form: lines really are paired
with cost rows by join, amounts are summed as exact decimals and ratios use the
engine's own ``ROUND``. The Spark builders reach the same numbers through
pre-aggregated cost summaries, so a match checks that algebra. Tables are
expected as views under their source names.
"""

from __future__ import annotations

# Sales lines with order, sales region, the region's market and its names.
_SALES = """
    SELECT l.*, o.sales_order_date, o.sales_month, o.sales_order_number,
           o.sales_person_id AS order_person_id, o.sales_region_id,
           sr.sales_person_id AS region_person_id, m.region_id, m.country_id,
           c.country_name, s.segment_name,
           CAST(year(o.sales_order_date) AS INTEGER) AS sales_year
    FROM sales_order_line l
    JOIN sales_order o ON l.sales_order_id = o.sales_order_id
    JOIN sales_region sr ON o.sales_region_id = sr.sales_region_id
    JOIN market m ON sr.region_id = m.region_id
    JOIN country c ON m.country_id = c.country_id
    JOIN segment s ON m.segment_id = s.segment_id
"""

_NAME = "concat(coalesce(p.first_name, ''), ' ', coalesce(p.last_name, ''))"


def _dec(x: str) -> str:
    return f"CAST({x} AS DECIMAL(18,2))"


def _ratio(num: str, den: str, scale: int = 1) -> str:
    """``scale * num / den`` of two exact decimal amounts, taken as cent counts."""
    return f"(CAST({scale} AS DOUBLE) * CAST(({num}) * 100 AS DOUBLE) / CAST(({den}) * 100 AS DOUBLE))"


def _amount_ratio(num: str, den: str, scale: int = 1) -> str:
    """The same for two ``double`` amounts with two decimals."""
    return f"(CAST({scale} AS DOUBLE) * ROUND(({num}) * 100) / ROUND(({den}) * 100))"


COUNTRY_SEGMENT_PROFIT = f"""
WITH sales AS ({_SALES})
SELECT sales_year, country_name, segment_name,
       CAST(SUM({_dec('sale_price')}) AS DOUBLE) AS total_sale,
       CAST(SUM({_dec('sale_price')} - {_dec('pc.manufacturing_price')}) AS DOUBLE) AS gross_profit
FROM sales JOIN product_cost pc ON pc.country_id = sales.country_id
GROUP BY sales_year, country_name, segment_name
"""

COUNTRY_SEGMENT_PROFIT_MATCHED = f"""
WITH sales AS ({_SALES})
SELECT sales_year, country_name, segment_name,
       CAST(SUM({_dec('sale_price')}) AS DOUBLE) AS total_sale,
       CAST(SUM({_dec('sale_price')} - {_dec('pc.manufacturing_price')} * units_sold) AS DOUBLE) AS gross_profit
FROM sales JOIN product_cost pc
  ON pc.country_id = sales.country_id AND pc.product_id = sales.product_id
GROUP BY sales_year, country_name, segment_name
"""

_REP_YEARLY_KPI = f"""
SELECT k.sales_year, {_NAME} AS sales_rep_name, c.country_name, s.segment_name,
       CAST(SUM({_dec('k.kpi')}) AS DOUBLE) AS total_yearly_kpi
FROM sales_kpi k
JOIN sales_person p ON p.sales_person_id = k.sales_person_id
JOIN sales_region sr ON sr.sales_person_id = k.sales_person_id
JOIN market m ON m.region_id = sr.region_id
JOIN country c ON c.country_id = m.country_id
JOIN segment s ON s.segment_id = m.segment_id
GROUP BY k.sales_year, sales_rep_name, c.country_name, s.segment_name
"""

REP_YEARLY_KPI = _REP_YEARLY_KPI

YEARLY_KPI_ATTAINMENT = f"""
WITH kpi AS ({_REP_YEARLY_KPI}),
     sales AS ({_SALES}),
     ms AS (SELECT sales_year, country_name, segment_name,
                   CAST(SUM({_dec('sale_price')}) AS DOUBLE) AS total_sales
            FROM sales GROUP BY sales_year, country_name, segment_name)
SELECT kpi.sales_year, kpi.sales_rep_name, kpi.country_name, kpi.segment_name,
       kpi.total_yearly_kpi, ms.total_sales,
       CASE WHEN kpi.total_yearly_kpi = 0 THEN NULL
            ELSE ROUND({_amount_ratio('ms.total_sales', 'kpi.total_yearly_kpi', 100)}, 2) END
         AS annual_performance
FROM kpi JOIN ms ON kpi.sales_year = ms.sales_year AND kpi.country_name = ms.country_name
                AND kpi.segment_name = ms.segment_name
"""

MONTHLY_KPI_ATTAINMENT = f"""
WITH sales AS ({_SALES}),
     ms AS (SELECT sales_year, CAST(month(sales_order_date) AS INTEGER) AS sales_month,
                   {_NAME} AS sales_rep_name, country_name, segment_name,
                   CAST(SUM({_dec('sale_price')}) AS DOUBLE) AS total_monthly_sales
            FROM (SELECT * EXCLUDE (sales_month) FROM sales) sales
            JOIN sales_person p ON p.sales_person_id = sales.region_person_id
            WHERE sales_order_date IS NOT NULL
            GROUP BY sales_year, sales_month, sales_rep_name, country_name, segment_name),
     mk AS (SELECT k.sales_year, {_NAME} AS sales_rep_name,
                   ROUND(CAST(SUM({_dec('k.kpi')}) AS DOUBLE) / 12, 2) AS monthly_kpi
            FROM sales_kpi k JOIN sales_person p ON p.sales_person_id = k.sales_person_id
            GROUP BY k.sales_year, sales_rep_name)
SELECT ms.sales_year, ms.sales_month, ms.sales_rep_name, ms.country_name, ms.segment_name,
       ms.total_monthly_sales, mk.monthly_kpi,
       CASE WHEN mk.monthly_kpi = 0 THEN NULL
            ELSE ROUND({_amount_ratio('ms.total_monthly_sales', 'mk.monthly_kpi', 100)}, 2) END
         AS monthly_performance
FROM ms JOIN mk ON ms.sales_year = mk.sales_year AND ms.sales_rep_name = mk.sales_rep_name
"""


def _rep_pairs(year: int) -> str:
    """Lines of orders naming a rep in ``year`` paired with every cost row of the product."""
    return f"""
    SELECT {_NAME} AS sales_rep_name, o.sales_person_id, l.sale_price, pc.manufacturing_price
    FROM sales_order_line l
    JOIN sales_order o ON o.sales_order_id = l.sales_order_id
    JOIN sales_person p ON p.sales_person_id = o.sales_person_id
    JOIN product_cost pc ON pc.product_id = l.product_id
    WHERE year(o.sales_order_date) = {year}
    """


def _rep_totals(year: int) -> str:
    return f"""
    SELECT sales_rep_name,
           CAST(SUM({_dec('sale_price')}) AS DOUBLE) AS total_sales,
           CAST(SUM({_dec('sale_price')} - {_dec('manufacturing_price')}) AS DOUBLE) AS gross_profit
    FROM ({_rep_pairs(year)}) GROUP BY sales_rep_name
    """


REP_SALES_RANK = f"""
SELECT sales_rep_name, total_sales,
       CAST(dense_rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM ({_rep_totals(2016)})
"""

REP_PROFIT_RANK = f"""
SELECT sales_rep_name, gross_profit,
       CAST(dense_rank() OVER (ORDER BY gross_profit DESC NULLS LAST) AS INTEGER) AS profit_rank
FROM ({_rep_totals(2016)})
"""

REP_TOP10 = f"""
SELECT * FROM (
  SELECT sales_rep_name, total_sales, gross_profit,
         CAST(dense_rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS sales_rank,
         CAST(dense_rank() OVER (ORDER BY gross_profit DESC NULLS LAST) AS INTEGER) AS profit_rank
  FROM ({_rep_totals(2016)}))
ORDER BY sales_rank, profit_rank, sales_rep_name
LIMIT 10
"""

REP_COUNTRY_RANK = f"""
WITH credited AS (
  SELECT pr.sales_rep_name, c.country_name, pr.sale_price, pr.manufacturing_price
  FROM ({_rep_pairs(2016)}) pr
  JOIN sales_region sr ON sr.sales_person_id = pr.sales_person_id
  JOIN market m ON m.region_id = sr.region_id
  JOIN country c ON c.country_id = m.country_id),
t AS (
  SELECT sales_rep_name, country_name,
         CAST(SUM({_dec('sale_price')}) AS DOUBLE) AS total_sales,
         CAST(SUM({_dec('sale_price')} - {_dec('manufacturing_price')}) AS DOUBLE) AS gross_profit
  FROM credited GROUP BY sales_rep_name, country_name)
SELECT *, CAST(dense_rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS sales_rank FROM t
"""

_REP_MARKET_RANK = f"""
WITH sales AS ({_SALES}),
t AS (
  SELECT {_NAME} AS sales_rep_name, sales.country_name, sales.segment_name,
         CAST(SUM({_dec('sale_price')}) AS DOUBLE) AS total_sales,
         CAST(SUM({_dec('sale_price')} - {_dec('pc.manufacturing_price')}) AS DOUBLE) AS gross_profit
  FROM sales
  JOIN sales_person p ON p.sales_person_id = sales.region_person_id
  JOIN product_cost pc ON pc.country_id = sales.country_id
  WHERE sales_year = 2016
  GROUP BY sales_rep_name, sales.country_name, sales.segment_name)
SELECT *, CAST(dense_rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS sales_rank FROM t
"""

REP_MARKET_RANK = _REP_MARKET_RANK

REP_MARKET_TOP5 = f"""
SELECT * FROM ({_REP_MARKET_RANK})
ORDER BY sales_rank, sales_rep_name, country_name, segment_name
LIMIT 5
"""

REP_KPI_RANK = f"""
WITH t AS (
  SELECT {_NAME} AS sales_rep_name, SUM({_dec('l.sale_price')}) AS total
  FROM sales_order_line l
  JOIN sales_order o ON o.sales_order_id = l.sales_order_id
  JOIN sales_person p ON p.sales_person_id = o.sales_person_id
  WHERE year(o.sales_order_date) = 2016
  GROUP BY sales_rep_name),
k AS (
  SELECT {_NAME} AS sales_rep_name, k.kpi
  FROM sales_kpi k JOIN sales_person p ON p.sales_person_id = k.sales_person_id),
s AS (
  SELECT t.sales_rep_name,
         list({_ratio('t.total', _dec('k.kpi'), 100)})
           FILTER (WHERE k.kpi IS NOT NULL AND k.kpi <> 0) AS terms
  FROM t JOIN k ON t.sales_rep_name = k.sales_rep_name
  GROUP BY t.sales_rep_name),
scored AS (
  SELECT sales_rep_name,
         ROUND(CASE WHEN len(terms) > 0 THEN list_reduce(list_sort(terms), lambda a, x: a + x) END, 2)
           AS kpi_score
  FROM s)
SELECT sales_rep_name, kpi_score,
       CAST(dense_rank() OVER (ORDER BY kpi_score DESC NULLS LAST) AS INTEGER) AS kpi_rank
FROM scored
"""

PRODUCT_PROMOTION_COUNTS = f"""
WITH sales AS ({_SALES})
SELECT sales_year, country_name, segment_name, p.first_name, p.last_name, pr.product_name,
       COUNT(*) AS total_product_sales,
       SUM(CASE WHEN promotion_id = 0 THEN 0 ELSE 1 END)::BIGINT AS total_promotional_sales
FROM sales
JOIN product pr ON pr.product_id = sales.product_id
JOIN sales_person p ON p.sales_person_id = sales.region_person_id
WHERE sales_year > 2012
GROUP BY ALL
"""

MONTHLY_PROMOTION_RATE = f"""
WITH sales AS ({_SALES})
SELECT sales_region_id, sales_month, country_name, segment_name,
       SUM(CASE WHEN promotion_id = 0 THEN 0 ELSE 1 END) / COUNT(*) AS promotion_rate,
       CAST(SUM({_dec('sale_price')}) AS DOUBLE) AS total_monthly_sales
FROM sales
WHERE sales_month >= DATE '2016-01-01'
GROUP BY sales_region_id, sales_month, country_name, segment_name
"""

_MARKET_MONTH = f"""
WITH sales AS ({_SALES})
SELECT sales_month, country_name, segment_name,
       SUM(CASE WHEN promotion_id = 0 THEN 0 ELSE 1 END) / COUNT(*) AS promotion_rate,
       CAST(SUM({_dec('sale_price')}) AS DOUBLE) AS total_monthly_sales
FROM sales
WHERE sales_month >= DATE '2016-01-01'
GROUP BY sales_month, country_name, segment_name
"""

BEST_MARKET_PER_MONTH = f"""
SELECT sales_month, country_name, segment_name, promotion_rate, total_monthly_sales
FROM (SELECT *, dense_rank() OVER (PARTITION BY sales_month
                                   ORDER BY total_monthly_sales DESC NULLS LAST) AS r
      FROM ({_MARKET_MONTH}))
WHERE r = 1
"""

MULTI_RANK_LEADERS = f"""
SELECT * FROM (
  SELECT *,
    CAST(dense_rank() OVER (PARTITION BY sales_month ORDER BY total_monthly_sales DESC NULLS LAST) AS INTEGER)
      AS month_rank,
    CAST(dense_rank() OVER (PARTITION BY sales_month, country_name
                            ORDER BY total_monthly_sales DESC NULLS LAST) AS INTEGER) AS country_rank,
    CAST(dense_rank() OVER (PARTITION BY sales_month, segment_name
                            ORDER BY promotion_rate DESC NULLS LAST) AS INTEGER) AS segment_promo_rank
  FROM ({_MARKET_MONTH}))
WHERE (month_rank = 1 AND country_rank = 1) OR segment_promo_rank = 1
"""


def _margin_pairs(where: str) -> str:
    return f"""
    SELECT o.sales_order_id, o.sales_order_date, o.sales_order_number, o.sales_person_id,
           l.product_id, l.units_sold AS u, {_dec('l.sale_price')} AS sp,
           {_dec('pc.manufacturing_price')} AS mp, {_dec('pc.rrp')} AS rrp
    FROM sales_order o
    JOIN sales_order_line l ON l.sales_order_id = o.sales_order_id
    JOIN product_cost pc ON pc.product_id = l.product_id
    WHERE {where}
    """


ORDER_MARGIN = f"""
SELECT sales_order_date, sales_order_number, sales_person_id, sales_order_id,
       CAST(SUM(sp) AS DOUBLE) AS total_sales_price,
       CAST(SUM(mp * u) AS DOUBLE) AS total_cost,
       CAST(SUM(rrp * u) AS DOUBLE) AS total_rrp,
       COUNT(DISTINCT product_id) AS unique_items,
       CAST(SUM(u) AS BIGINT) AS total_items,
       CASE WHEN SUM(sp) = 0 THEN 0.0
            ELSE ROUND({_ratio('SUM(sp - mp * u)', 'SUM(sp)')}, 2) END AS margin,
       CASE WHEN SUM(rrp * u) = 0 THEN NULL
            ELSE ROUND({_ratio('SUM(rrp * u - sp)', 'SUM(rrp * u)')}, 2) END
         AS percentage_discount
FROM ({_margin_pairs("o.sales_order_date > TIMESTAMP '2016-01-01 00:00:00'")})
GROUP BY sales_order_id, sales_order_date, sales_order_number, sales_person_id
"""

ORDER_MARGIN_PERIOD = f"""
WITH t AS (
  SELECT sales_order_id, CAST(sales_order_date AS DATE) AS sales_order_date, sales_order_number,
         sales_person_id, SUM(sp) AS s, SUM(mp * u) AS c, SUM(rrp * u) AS r,
         COUNT(DISTINCT product_id) AS unique_items, CAST(SUM(u) AS BIGINT) AS total_items
  FROM ({_margin_pairs(
      "o.sales_order_date BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2016-12-31 00:00:00'")})
  GROUP BY sales_order_id, sales_order_date, sales_order_number, sales_person_id)
SELECT sales_order_date, sales_order_number, sales_person_id, sales_order_id,
       CAST(s AS DOUBLE) AS total_sales_price, CAST(c AS DOUBLE) AS total_cost,
       CAST(r AS DOUBLE) AS total_rrp, unique_items, total_items,
       CASE WHEN s = 0 THEN 0.0 ELSE ROUND({_ratio('s - c', 's')}, 2) END AS margin,
       CASE WHEN r = 0 THEN NULL ELSE ROUND({_ratio('r - s', 'r')}, 2) END
         AS percentage_discount
FROM t
"""
