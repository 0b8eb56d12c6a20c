"""Reports per market and the reconciliation of two deliveries of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.columns import cents, from_cents
from tallystar.operators.numbering import with_rank
from tallystar.plans.finance_inputs import markets
from tallystar.sources.finance import Finance, load_finance, read_table

MARKET = ["region_id", "country_name", "segment_name"]


def unit_stats(fin: Finance) -> DataFrame:
    """Lines and units per market; the average drops its fraction, below zero too."""
    orders = fin.sales_order.select("sales_order_id", "sales_region_id")
    lines = fin.sales_order_line.select("sales_order_id", "units_sold").join(orders, "sales_order_id")
    per_region = lines.join(fin.sales_region.select("sales_region_id", "region_id"), "sales_region_id").groupBy(
        "region_id").agg(F.count("*").alias("line_count"), F.sum("units_sold").alias("total_units"),
                         F.count("units_sold").alias("known"), F.min("units_sold").alias("min_units"),
                         F.max("units_sold").alias("max_units"))
    whole = F.when(F.col("known") > 0, F.expr("total_units div known"))
    return per_region.join(markets(fin), "region_id").select(
        *MARKET, "line_count", "total_units", whole.alias("avg_units"), "min_units", "max_units")


def market_unit_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of order lines per market with total, whole average, smallest and largest units."""
    return unit_stats(load_finance(spark, source_dir))


def market_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per market with the year's running total and the same month a year earlier.

    Repeated deliveries of a line count once. The windows run over one row per
    market and month.
    """
    fin = load_finance(spark, source_dir)
    orders = fin.sales_order.where("sales_order_date is not null").select(
        "sales_order_id", "sales_region_id", F.trunc("sales_order_date", "month").alias("month_start"))
    lines = fin.sales_order_line.select("sales_order_line_id", "sales_order_id", cents("sale_price").alias("price"))
    monthly = (lines.dropDuplicates(["sales_order_line_id"]).join(orders, "sales_order_id")
               .join(fin.sales_region.select("sales_region_id", "region_id"), "sales_region_id")
               .groupBy("region_id", "month_start").agg(F.coalesce(F.sum("price"), F.lit(0)).alias("sales"))
               .join(markets(fin), "region_id"))
    year = Window.partitionBy("region_id", F.year("month_start")).orderBy("month_start")
    same_month = Window.partitionBy("region_id", F.month("month_start")).orderBy(F.year("month_start")).rangeBetween(-1, -1)
    last = F.sum("sales").over(same_month)
    return monthly.select(
        *MARKET, "month_start", from_cents("sales").alias("sales"), from_cents(F.sum("sales").over(year)).alias("year_to_date"),
        from_cents(last).alias("last_year_sales"), F.when(last != 0, F.lit(100.0) * F.col("sales") / last).alias("percent_of_last_year"))


def sick_leave_leaders(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Market holdings of the reps with the most sick leave, ties kept, and those of everyone with the same name."""
    fin = load_finance(spark, source_dir)
    reps = fin.sales_person.select("sales_person_id", F.concat("first_name", "last_name").alias("rep_name"), "days_of_sick_leave")
    held = fin.sales_region.join(reps, "sales_person_id").join(markets(fin), "region_id").select(
        "sales_region_id", "sales_person_id", "country_name", "segment_name", "rep_name", "days_of_sick_leave")
    ranked = with_rank(held, "days_of_sick_leave", ["sales_region_id"], "leave_rank").withColumn(
        "leave_rank", F.col("leave_rank").cast("bigint"))
    names = ranked.where((F.col("leave_rank") <= n) & F.col("rep_name").isNotNull()).select(F.col("rep_name").alias("leader")).distinct()
    joined = ranked.join(names, F.col("rep_name") == F.col("leader"), "left")
    return joined.where((F.col("leave_rank") <= n) | F.col("leader").isNotNull()).drop("leader")


def stepped_products(spark: SparkSession, source_dir: str, start: int | None = None, step: int = 10, n: int = 3) -> DataFrame:
    """The products at ``n`` evenly spaced ids from ``start`` (default: the smallest id); missing ids give no row."""
    product = read_table(spark, source_dir, "product")
    if start is None:
        start = product.agg(F.min("product_id")).first()[0] or 0
    ids = [start + i * step for i in range(n)]
    number = (F.col("product_id") - start) / step + 1
    return product.where(F.col("product_id").isin(ids)).select(
        F.round(number).cast("int").alias("lookup_number"), "product_id", "product_name")


def except_all_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines that the first delivery has more often than the second, as often as they are missing there."""
    second = read_table(spark, source_dir, "sales_order_line_reload")
    return read_table(spark, source_dir, "sales_order_line").select(*second.columns).exceptAll(second)
