"""Smaller lookups over the finance source: semi-joins, per-row lookups, prefix filters,
name and date texts, aggregates of aggregates and gaps to a global maximum.

Each is a plain composition of built-in operators chosen so the plan stays
distributed: a semi-join for EXISTS, an outer join on a unique key for a
per-row scalar lookup, a prefix predicate the Parquet scan can push down, and
a one-row scalar subquery for a global maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.columns import full_name
from tallystar.functions.dates import date_key, day_name, month_name, week_of_year_sunday
from tallystar.plans.finance_inputs import in_year
from tallystar.sources.finance import load_finance


def reps_with_orders(spark: SparkSession, source_dir: str, year: int = 2016) -> DataFrame:
    """Reps with at least one order in ``year`` (a correlated EXISTS, planned as a semi-join)."""
    fin = load_finance(spark, source_dir)
    orders = fin.sales_order.filter(in_year("sales_order_date", year)).select("sales_person_id")
    return fin.sales_person.join(orders, "sales_person_id", "left_semi").select(
        "sales_person_id", "first_name", "last_name")


def order_rep_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with its rep's name looked up per row; NULL for no rep or an unknown one."""
    fin = load_finance(spark, source_dir)
    names = fin.sales_person.select("sales_person_id", full_name("first_name", "last_name").alias("sales_rep_name"))
    return fin.sales_order.select("sales_order_id", "sales_person_id").join(names, "sales_person_id", "left") \
        .select("sales_order_id", "sales_person_id", "sales_rep_name")


def has_prefix(c: str, prefix: str, ignore_case: bool = False):
    """``c`` starts with ``prefix``; the exact form is pushed to the Parquet scan."""
    if ignore_case:
        return F.lower(F.col(c)).startswith(prefix.lower())
    return F.col(c).startswith(prefix)


def products_by_prefix(spark: SparkSession, source_dir: str, prefix: str = "Eco",
                       ignore_case: bool = True) -> DataFrame:
    """Products whose stored name starts with ``prefix`` (blanks count; case optional)."""
    product = load_finance(spark, source_dir).product
    return product.filter(has_prefix("product_name", prefix, ignore_case)).select("product_id", "product_name")


def rep_name_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rep names trimmed, upper- and lower-cased, their length without trailing blanks,
    joined with a separator that skips NULLs, and joined with ``+`` (NULL if a part is)."""
    reps = load_finance(spark, source_dir).sales_person
    name = full_name("first_name", "last_name")
    return reps.select(
        "sales_person_id",
        F.trim(name).alias("trimmed_name"),
        F.upper(name).alias("upper_name"),
        F.lower(name).alias("lower_name"),
        F.length(F.rtrim(name)).alias("name_length"),
        F.concat_ws(", ", "last_name", "first_name").alias("listed_name"),
        F.concat("first_name", F.lit(" "), "last_name").alias("strict_name"))


def order_date_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order dates as ``yyyyMMdd`` keys and texts: day/month/year, weekday and month names,
    Sunday-based week of year and quarter; NULL dates stay NULL."""
    orders = load_finance(spark, source_dir).sales_order
    d = F.col("sales_order_date")
    return orders.select(
        "sales_order_id", date_key(d).alias("date_key"),
        F.date_format(d, "dd/MM/yyyy").alias("day_month_year"),
        F.date_format(d, "EEEE, MMM dd, yyyy").alias("long_date"),
        day_name(d).alias("day_name"), month_name(d).alias("month_name"),
        week_of_year_sunday(d).alias("week_of_year"), F.quarter(d).alias("quarter"))


def product_line_peaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The largest number of lines any product has, per order year and overall (year NULL).

    Lines of undated orders count overall only.

    Two aggregate stages: lines per (year, product) first, then the maximum.
    """
    fin = load_finance(spark, source_dir)
    lines = fin.sales_order_line.join(fin.sales_order.select("sales_order_id", "sales_order_date"), "sales_order_id")
    per_year = lines.where("sales_order_date is not null").groupBy(F.year("sales_order_date").alias("sales_year"), "product_id").agg(
        F.count(F.lit(1)).alias("lines"))
    overall = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    yearly_max = per_year.groupBy("sales_year").agg(F.max("lines").alias("max_lines"))
    overall_max = overall.agg(F.lit(None).cast("int").alias("sales_year"), F.max("lines").alias("max_lines"))
    return yearly_max.unionByName(overall_max)


def rrp_gap_to_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cost row with the highest recommended retail price and its gap to it."""
    cost = load_finance(spark, source_dir).product_cost
    top = cost.select(F.max("rrp")).scalar()
    return cost.select("product_id", "country_id", "rrp", top.alias("max_rrp"), (top - F.col("rrp")).alias("gap"))


def market_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country-and-segment labels of the markets plus one label per country alone (segment NULL),
    combined and de-duplicated; NULLs compare equal."""
    fin = load_finance(spark, source_dir)
    markets = (fin.market.join(F.broadcast(fin.country), "country_id").join(F.broadcast(fin.segment), "segment_id")
               .select("country_name", "segment_name"))
    countries = fin.country.select("country_name", F.lit(None).cast("string").alias("segment_name"))
    return markets.union(countries).distinct()


def guarded_promotions(spark: SparkSession, source_dir: str, year: int = 2016) -> DataFrame:
    """The year's promotions, returned only when the KPI table has rows for that year."""
    fin = load_finance(spark, source_dir)
    guard = fin.sales_kpi.filter(F.col("sales_year") == year).select(F.lit(1).alias("_g")).limit(1)
    promos = fin.promotion.filter(F.col("promotion_year") == year).withColumn("_g", F.lit(1))
    return promos.join(F.broadcast(guard), "_g", "left_semi").drop("_g")
