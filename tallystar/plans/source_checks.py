"""Source checks: key uniqueness, dangling references, column rules and column profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.checks import column_profile as profile_columns
from tallystar.operators.checks import column_rules, key_violations, orphans
from tallystar.sources.finance import FINANCE_TABLES, load_finance, table_path

# Key of each checked source table.
SOURCE_KEYS = {
    "sales_person": ["sales_person_id"],
    "sales_region": ["sales_region_id"],
    "sales_kpi": ["sales_person_id", "sales_year"],
    "product": ["product_id"],
    "product_cost": ["product_id", "country_id"],
    "promotion": ["promotion_id"],
    "sales_order": ["sales_order_id"],
    "sales_order_line": ["sales_order_line_id"],
}

# (child table, child column, parent table, parent column) of each reference.
SOURCE_REFERENCES = [
    ("sales_order_line", "sales_order_id", "sales_order", "sales_order_id"),
    ("sales_order_line", "product_id", "product", "product_id"),
    ("sales_order_line", "promotion_id", "promotion", "promotion_id"),
    ("sales_order", "sales_region_id", "sales_region", "sales_region_id"),
    ("sales_order", "sales_person_id", "sales_person", "sales_person_id"),
    ("sales_region", "sales_person_id", "sales_person", "sales_person_id"),
    ("sales_region", "region_id", "market", "region_id"),
    ("sales_kpi", "sales_person_id", "sales_person", "sales_person_id"),
    ("product_cost", "product_id", "product", "product_id"),
    ("product_cost", "country_id", "country", "country_id"),
    ("promotion", "product_id", "product", "product_id"),
]

# Column rules from the warehouse declarations: lengths of the declared string
# types, the small-integer id range, and NOT NULL dates.
SOURCE_COLUMN_RULES = {
    "product": [("product_name", "max_length", 24), ("product_id", "range", (0, 32767))],
    "country": [("country_name", "max_length", 56)],
    "segment": [("segment_name", "max_length", 48)],
    "sales_person": [
        ("first_name", "max_length", 64), ("last_name", "max_length", 64), ("gender", "max_length", 20),
        ("sales_person_id", "range", (0, 32767)), ("hire_date", "not_null", None),
        ("day_of_birth", "not_null", None)],
}


def source_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values that are NULL or occur more than once, per source table."""
    fin = load_finance(spark, source_dir)
    return reduce(DataFrame.unionByName, [
        key_violations(fin.table(t), t, keys) for t, keys in SOURCE_KEYS.items()])


def source_orphan_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reference values without a parent row; promotion id 0 means none and is skipped."""
    fin = load_finance(spark, source_dir)
    out = []
    for child, column, parent, parent_column in SOURCE_REFERENCES:
        ignore = (F.col("_v") == 0) if column == "promotion_id" else None
        out.append(orphans(fin.table(child), child, column, fin.table(parent), parent_column, ignore))
    return reduce(DataFrame.unionByName, out)


def source_column_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations per column of the dimension sources against the declared types."""
    fin = load_finance(spark, source_dir)
    return reduce(DataFrame.unionByName, [
        column_rules(fin.table(t), t, rules) for t, rules in SOURCE_COLUMN_RULES.items()])


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name, position, type and NULL count of every column of every source table, as its files store them."""
    return reduce(DataFrame.unionByName, [
        profile_columns(spark.read.parquet(table_path(source_dir, t)), t) for t in FINANCE_TABLES])
