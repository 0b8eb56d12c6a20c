"""Reference SQL (DuckDB dialect) for the source checks."""

from __future__ import annotations

from tallystar.plans.source_checks import SOURCE_KEYS, SOURCE_REFERENCES
from tallystar.sources.finance import FINANCE_SCHEMAS


def _key_check(table: str, keys: list[str]) -> str:
    has_null = " OR ".join(f"{k} IS NULL" for k in keys)
    text = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    return f"""
SELECT '{table}' AS table_name, kv AS key_value, COUNT(*) AS row_count,
       COUNT(*) - COUNT(DISTINCT r) AS exact_repeats
FROM (SELECT CASE WHEN {has_null} THEN NULL ELSE {text} END AS kv, t AS r FROM {table} t)
GROUP BY kv HAVING kv IS NULL OR COUNT(*) > 1
"""


SOURCE_KEY_CHECK = "\nUNION ALL\n".join(_key_check(t, k) for t, k in SOURCE_KEYS.items())


def _orphans(child: str, column: str, parent: str, parent_column: str) -> str:
    skip = f" AND {column} <> 0" if column == "promotion_id" else ""
    return f"""
SELECT '{child}' AS child_table, '{column}' AS child_column, {column} AS orphan_value, COUNT(*) AS row_count
FROM {child}
WHERE {column} IS NOT NULL{skip} AND {column} NOT IN (SELECT {parent_column} FROM {parent}
                                                      WHERE {parent_column} IS NOT NULL)
GROUP BY {column}
"""


SOURCE_ORPHAN_CHECK = "\nUNION ALL\n".join(_orphans(*r) for r in SOURCE_REFERENCES)

SOURCE_COLUMN_RULES = """
SELECT 'product' AS table_name, 'product_name' AS column_name, 'max_length' AS rule,
       COUNT(*) FILTER (WHERE length(product_name) > 24) AS violations FROM product
UNION ALL SELECT 'product', 'product_id', 'range',
       COUNT(*) FILTER (WHERE product_id < 0 OR product_id > 32767) FROM product
UNION ALL SELECT 'country', 'country_name', 'max_length',
       COUNT(*) FILTER (WHERE length(country_name) > 56) FROM country
UNION ALL SELECT 'segment', 'segment_name', 'max_length',
       COUNT(*) FILTER (WHERE length(segment_name) > 48) FROM segment
UNION ALL SELECT 'sales_person', 'first_name', 'max_length',
       COUNT(*) FILTER (WHERE length(first_name) > 64) FROM sales_person
UNION ALL SELECT 'sales_person', 'last_name', 'max_length',
       COUNT(*) FILTER (WHERE length(last_name) > 64) FROM sales_person
UNION ALL SELECT 'sales_person', 'gender', 'max_length',
       COUNT(*) FILTER (WHERE length(gender) > 20) FROM sales_person
UNION ALL SELECT 'sales_person', 'sales_person_id', 'range',
       COUNT(*) FILTER (WHERE sales_person_id < 0 OR sales_person_id > 32767) FROM sales_person
UNION ALL SELECT 'sales_person', 'hire_date', 'not_null', COUNT(*) FILTER (WHERE hire_date IS NULL)
       FROM sales_person
UNION ALL SELECT 'sales_person', 'day_of_birth', 'not_null', COUNT(*) FILTER (WHERE day_of_birth IS NULL)
       FROM sales_person
"""


def _profile(table: str, ddl: str) -> str:
    columns = [part.strip().split() for part in ddl.split(",")]
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, CAST({i} AS INTEGER) AS ordinal_position, "
        f"'{dtype}' AS data_type, COUNT(*) FILTER (WHERE {name} IS NULL) AS null_count, COUNT(*) AS row_count "
        f"FROM {table}"
        for i, (name, dtype) in enumerate(columns, start=1))


COLUMN_PROFILE = "\nUNION ALL\n".join(_profile(t, ddl) for t, ddl in FINANCE_SCHEMAS.items())
