"""Reference SQL (DuckDB dialect) for the jobs that write tables: what they must read back."""

from __future__ import annotations

from tallystar.plans.loading import FACT_BOUNDS
from tallystar.plans.warehouse_sql import (
    DIM_DATE, DIM_DATE_OBSERVED, DIM_PRODUCT, DIM_SALES_LOCATION, DIM_SALES_PERSON, FACT_SALE_ORDER,
    FACT_SALE_PERFORMANCE)
from tallystar.sources.finance import FINANCE_SCHEMAS

SOURCE_LOAD = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count, "
    f"COUNT(*) FILTER (WHERE {s.split()[0]} IS NULL) AS null_key_rows FROM {t}"
    for t, s in FINANCE_SCHEMAS.items())

_TABLES = {
    "dim_date": DIM_DATE, "dim_date_observed": DIM_DATE_OBSERVED, "dim_product": DIM_PRODUCT,
    "dim_sales_location": DIM_SALES_LOCATION, "dim_sales_person": DIM_SALES_PERSON,
    "fact_sale_performance": FACT_SALE_PERFORMANCE, "fact_sale_order": FACT_SALE_ORDER,
}

WAREHOUSE_FULL_LOAD = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count, "
    + ("COUNT(*) FILTER (WHERE date_key NOT IN (SELECT date_key FROM dim)) " if name.startswith("fact") else
       "CAST(0 AS BIGINT) ")
    + f"AS fact_date_orphans FROM ({sql})"
    for name, sql in _TABLES.items())
WAREHOUSE_FULL_LOAD = f"WITH dim AS ({DIM_DATE})\n" + WAREHOUSE_FULL_LOAD


def _partition(col: str) -> str:
    return "(1 + " + " + ".join(f"CASE WHEN {col} >= {b} THEN 1 ELSE 0 END" for b in FACT_BOUNDS) + ")"


def _profile(name: str, sql: str) -> str:
    bounds = ", ".join(str(b) for b in FACT_BOUNDS)
    return f"""
SELECT '{name}' AS table_name, CAST(p AS INTEGER) AS partition_number,
       CAST(CASE WHEN p > 1 THEN [{bounds}][p - 1] END AS INTEGER) AS lower_bound,
       CAST(CASE WHEN p <= {len(FACT_BOUNDS)} THEN [{bounds}][p] END AS INTEGER) AS upper_bound,
       COUNT(*) AS row_count, MIN(date_key) AS min_key, MAX(date_key) AS max_key
FROM (SELECT date_key, {_partition('date_key')} AS p FROM ({sql})) GROUP BY p
"""


FACT_RANGE_LAYOUT = (_profile("fact_sale_performance", FACT_SALE_PERFORMANCE) + "UNION ALL"
                     + _profile("fact_sale_order", FACT_SALE_ORDER))

LINE_STORAGE_LAYOUTS = """
SELECT 'clustered' AS layout, COUNT(*) AS row_count FROM sales_order_line
UNION ALL SELECT 'projection', COUNT(*) FROM sales_order_line
UNION ALL SELECT 'bucketed_lines', COUNT(*) FROM sales_order_line
UNION ALL SELECT 'bucketed_orders', COUNT(*) FROM sales_order
"""

REPLICATE_ROWS = """
SELECT CAST(c AS INTEGER) AS copy, o.* FROM sales_order o, range(1, 101) t(c)
"""

DIM_DATE_OBSERVED = DIM_DATE_OBSERVED

MERGE_UPSERT = """
WITH v AS (SELECT DISTINCT sales_person_id, first_name, last_name, gender, hire_date, day_of_birth, days_of_leave,
                           days_of_sick_leave FROM sales_person_change WHERE version = 1)
SELECT * FROM v
UNION ALL
SELECT * FROM sales_person WHERE sales_person_id NOT IN (SELECT sales_person_id FROM v)
"""

APPEND_RELOADED_LINES = """
SELECT sales_order_line_id, sales_order_id, product_id, units_sold, sale_price, promotion_id, entered_at
FROM sales_order_line
UNION ALL
SELECT DISTINCT sales_order_line_id, sales_order_id, product_id, units_sold, sale_price, promotion_id, CAST(NULL AS TIMESTAMP)
FROM sales_order_line_reload r
WHERE NOT EXISTS (SELECT 1 FROM sales_order_line l WHERE l.sales_order_line_id = r.sales_order_line_id)
"""

CLEAN_LINE_LOAD = """
SELECT DISTINCT l.sales_order_line_id, l.sales_order_id, l.product_id, l.units_sold, l.sale_price, l.promotion_id, l.entered_at,
  CASE WHEN NOT EXISTS (SELECT 1 FROM sales_order o WHERE o.sales_order_id = l.sales_order_id) THEN 'no order'
       WHEN NOT EXISTS (SELECT 1 FROM sales_order o WHERE o.sales_order_id = l.sales_order_id
                        AND o.sales_order_date IS NOT NULL) THEN 'no date'
       WHEN NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = l.product_id) THEN 'no product'
       WHEN l.promotion_id <> 0 AND NOT EXISTS (SELECT 1 FROM promotion m WHERE m.promotion_id = l.promotion_id)
       THEN 'no promotion' END AS reject_reason
FROM sales_order_line l
"""
