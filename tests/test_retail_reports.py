"""Retail reports on small stars made up for the tests."""

from __future__ import annotations

import datetime as dt
from dataclasses import fields

import pytest

from tallystar.plans.retail import Retail, territory_quota_attainment, top_reason_per_year

SALES = "sales_order_number string, order_date timestamp_ntz, sales_territory_key int, sales_amount double"


def retail_of(spark, **tables) -> Retail:
    """A retail star from ``name=(schema, rows)``; a report must not touch the tables that are not given."""
    given = {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in tables.items()}
    return Retail(**{f.name: given.get(f.name) for f in fields(Retail)})


@pytest.fixture
def quota_star(spark):
    day, next_year = dt.datetime(2014, 12, 31, 23, 59), dt.datetime(2015, 1, 1)
    return retail_of(
        spark,
        fact_internet_sales=(SALES, [
            ("A", day, 1, 100.1), ("A", day, 1, 50.2), ("B", day, 1, None), ("C", next_year, 1, 40.0),
            ("D", day, 2, 500.0), ("E", day, None, 900.0)]),
        dim_sales_territory=(
            "sales_territory_key int, sales_territory_country string, sales_territory_region string",
            [(1, "Norland", "North"), (2, "Sudavia", None), (3, "Westmark", "West")]),
        dim_employee=(
            "employee_key int, first_name string, last_name string, sales_territory_key int",
            [(1, "Exact", "Match", 1), (2, "Cent", "Short", 1), (3, "Other", "Year", 1), (4, "No", "Quota", 2),
             (5, "No", "Sales", 3), (6, "No", "Territory", None), (7, "Far", "Above", 2)]),
        fact_sales_quota=(
            "employee_key int, calendar_year int, sales_amount_quota double",
            [(1, 2014, 150.3), (2, 2014, 150.31), (3, 2015, 40.0), (3, 2014, 1000.0), (4, 2014, None),
             (5, 2014, 0.0), (6, 2014, 1.0), (7, 2014, 20.0), (1, 2015, 40.01)]))


def test_only_reached_quotas_of_the_same_year_are_reported(quota_star):
    rows = {(r.sales_order_year, r.first_name, r.sales_amount, r.sales_amount_quota)
            for r in territory_quota_attainment(quota_star).collect()}
    assert rows == {(2014, "Exact", 150.3, 150.3), (2015, "Other", 40.0, 40.0), (2014, "Far", 500.0, 20.0)}


def test_quotas_of_every_year_meet_the_total_of_each_line_amount(quota_star):
    rows = sorted((r.sales_order_year, r.first_name, r.sales_amount, r.sales_amount_quota)
                  for r in territory_quota_attainment(quota_star, per_line_amount=True).collect())
    assert rows == [(2014, "Exact", 50.2, 40.01), (2014, "Exact", 100.1, 40.01), (2014, "Far", 500.0, 20.0),
                    (2014, "Other", 50.2, 40.0), (2014, "Other", 100.1, 40.0), (2015, "Other", 40.0, 40.0)]


def test_top_reason_matches_counts_of_any_year_unless_told_otherwise(spark):
    first, second = dt.datetime(2013, 5, 1), dt.datetime(2014, 5, 1)
    star = retail_of(
        spark,
        fact_internet_sales=(SALES, [("A", first, 1, 1.0), ("A", first, 1, 1.0), ("B", second, 1, 1.0),
                                     ("B", second, 1, 1.0), ("C", second, 1, 1.0), ("D", second, 1, 1.0)]),
        fact_internet_sales_reason=("sales_order_number string, sales_reason_key int",
                                    [("A", 1), ("B", 1), ("B", 2), ("C", 2), ("X", 2)]),
        dim_sales_reason=("sales_reason_key int, sales_reason_name string", [(1, "Price"), (2, "Review")]))
    loose = {tuple(r) for r in top_reason_per_year(star).collect()}
    strict = {tuple(r) for r in top_reason_per_year(star, match_year=True).collect()}
    assert strict == {(2013, "Price", 2), (2014, "Review", 3)}
    assert loose == strict | {(2014, "Price", 2)}
