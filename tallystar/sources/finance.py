"""The finance source: twelve tables, read with their declared schemas.

Ids are ``bigint``, money ``double`` in currency units, calendar days ``date``
and times ``timestamp_ntz`` (no time zone), so a year or month taken from a
timestamp never depends on the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Declared schema of each finance source table, in column order.
FINANCE_SCHEMAS: dict[str, str] = {
    "country": "country_id bigint, country_name string",
    "segment": "segment_id bigint, segment_name string",
    "market": "region_id bigint, country_id bigint, segment_id bigint",
    "sales_person": (
        "sales_person_id bigint, first_name string, last_name string, gender string, "
        "hire_date date, day_of_birth date, days_of_leave int, days_of_sick_leave int"
    ),
    "sales_region": "sales_region_id bigint, sales_person_id bigint, region_id bigint",
    "sales_kpi": "sales_person_id bigint, sales_year int, kpi double",
    "product": "product_id bigint, product_name string",
    "product_cost": "product_id bigint, country_id bigint, manufacturing_price double, rrp double",
    "promotion": "promotion_id bigint, product_id bigint, promotion_year int, discount double",
    "sales_order": (
        "sales_order_id bigint, sales_order_number string, sales_order_date timestamp_ntz, "
        "sales_month date, sales_person_id bigint, sales_region_id bigint"
    ),
    "sales_order_line": (
        "sales_order_line_id bigint, sales_order_id bigint, product_id bigint, units_sold int, "
        "sale_price double, promotion_id bigint, entered_at timestamp_ntz"
    ),
    "sales_person_change": (
        "sales_person_id bigint, version bigint, changed_at timestamp_ntz, first_name string, "
        "last_name string, gender string, hire_date date, day_of_birth date, days_of_leave int, "
        "days_of_sick_leave int"
    ),
}

FINANCE_TABLES = tuple(FINANCE_SCHEMAS)

# Tables whose row count is fixed whatever the scale: safe to broadcast.
FIXED_TABLES = ("country", "segment", "market")


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str,
               schema: str | None = None) -> DataFrame:
    """Read one Parquet table, with its declared schema when one is known."""
    schema = schema or FINANCE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(source_dir, name))


@dataclass(frozen=True)
class Finance:
    """The finance source as DataFrames; nothing is read until an action runs."""

    country: DataFrame
    segment: DataFrame
    market: DataFrame
    sales_person: DataFrame
    sales_region: DataFrame
    sales_kpi: DataFrame
    product: DataFrame
    product_cost: DataFrame
    promotion: DataFrame
    sales_order: DataFrame
    sales_order_line: DataFrame
    sales_person_change: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_finance(spark: SparkSession, source_dir: str) -> Finance:
    return Finance(**{name: read_table(spark, source_dir, name) for name in FINANCE_TABLES})
