"""Reference SQL (DuckDB dialect) for the reps' past states."""

from __future__ import annotations

_COLUMNS = "first_name, last_name, gender, hire_date, day_of_birth, days_of_leave, days_of_sick_leave"
_RECORDS = f"""
SELECT sales_person_id, NULL::BIGINT AS version, {_COLUMNS}, NULL::TIMESTAMP AS valid_from FROM sales_person
UNION ALL
SELECT DISTINCT ON (sales_person_id, version) sales_person_id, version, {_COLUMNS}, changed_at FROM sales_person_change
"""

SALES_PERSON_HISTORY = f"""
SELECT *, lead(valid_from) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM ({_RECORDS}) WINDOW w AS (PARTITION BY sales_person_id ORDER BY version NULLS FIRST)
"""

ORDERS_WITH_PAST_REP = f"""
SELECT o.sales_order_id, o.sales_order_date, o.sales_person_id, r.version, {_COLUMNS}
FROM sales_order o LEFT JOIN ({_RECORDS}) r ON r.sales_person_id = o.sales_person_id
  AND o.sales_order_date IS NOT NULL AND (r.valid_from IS NULL OR r.valid_from <= o.sales_order_date)
QUALIFY row_number() OVER (PARTITION BY o.sales_order_id ORDER BY r.version DESC NULLS LAST) = 1
"""

MISASSIGNED_ORDERS = """
SELECT o.sales_order_id, o.sales_person_id, o.sales_region_id, r.region_id, r.sales_person_id AS region_person_id,
       own.sales_region_id AS right_sales_region_id
FROM sales_order o JOIN sales_region r USING (sales_region_id)
LEFT JOIN sales_region own ON own.sales_person_id = o.sales_person_id AND own.region_id = r.region_id
WHERE o.sales_person_id IS NOT NULL AND o.sales_person_id IS DISTINCT FROM r.sales_person_id
"""
