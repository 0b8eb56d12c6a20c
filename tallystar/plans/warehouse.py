"""Star-schema warehouse builders: calendar, dimensions, facts and reporting views.

Builders take the finance model and return DataFrames with the warehouse's
declared column types; the load and refresh jobs in
:mod:`tallystar.plans.loading` write them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.columns import cents, exact_ratio, from_cents, full_name, is_promoted, round_half_away
from tallystar.functions.dates import (
    date_key, day_name, month_name, month_start_key, semester, semester_name, week_of_year_sunday, year_start)
from tallystar.operators.spread import ROWS_PER_TASK, filled_tasks, join_lookup, task_count
from tallystar.plans.finance_inputs import cost_by_product, markets
from tallystar.sources.finance import Finance, load_finance

# --------------------------------------------------------------------------- calendar


def calendar(spark: SparkSession, start: str = "2000-01-01", end: str = "2030-12-31",
             fiscal_offset: int = 0) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, 21 columns.

    Days are generated by ``spark.range`` (split over tasks), not by a
    recursive query. Fiscal parts are the calendar parts of the date moved by
    ``fiscal_offset`` months (``add_months`` clamps to the month's end).
    """
    days = spark.sql(f"SELECT datediff(DATE'{end}', DATE'{start}') AS n").first()["n"] + 1
    d = F.col("full_date")
    f = F.col("_fiscal")
    small = "smallint"
    base = (spark.range(0, days).select(F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("full_date"))
            .withColumn("_fiscal", F.add_months(d, fiscal_offset)))
    dow = F.dayofweek(d)
    return base.select(
        date_key(d).alias("date_key"),
        d,
        dow.cast(small).alias("day_number_of_week"),
        day_name(d).alias("day_name_of_week"),
        F.when(dow.isin(1, 7), "Weekend").otherwise("Weekday").alias("week_day_type"),
        F.dayofmonth(d).cast(small).alias("day_number_of_month"),
        F.dayofyear(d).cast(small).alias("day_number_of_year"),
        week_of_year_sunday(d).cast(small).alias("week_number_of_year"),
        month_name(d).alias("month_name_of_year"),
        F.month(d).cast(small).alias("month_number_of_year"),
        F.quarter(d).cast(small).alias("quarter_number_calendar"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name_calendar"),
        semester(d).cast(small).alias("semester_number_calendar"),
        semester_name(d).alias("semester_name_calendar"),
        F.year(d).cast(small).alias("year_calendar"),
        F.month(f).cast(small).alias("month_number_fiscal"),
        F.quarter(f).cast(small).alias("quarter_number_fiscal"),
        F.concat(F.lit("Q"), F.quarter(f).cast("string")).alias("quarter_name_fiscal"),
        semester(f).cast(small).alias("semester_number_fiscal"),
        semester_name(f).alias("semester_name_fiscal"),
        F.year(f).cast(small).alias("year_fiscal"),
    )


class CalendarRangeError(ValueError):
    """Some source dates fall outside the calendar."""


def check_dates_in_range(dates: DataFrame, col: str, start: str, end: str) -> None:
    """Raise :class:`CalendarRangeError` if a non-NULL ``col`` lies outside [start, end]."""
    outside = dates.filter(F.col(col).isNotNull() & (
        (F.to_date(F.col(col)) < F.lit(start).cast("date")) | (F.to_date(F.col(col)) > F.lit(end).cast("date"))))
    row = outside.agg(F.count(F.lit(1)).alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if row["n"]:
        raise CalendarRangeError(f"{row['n']} dates outside {start}..{end} (from {row['lo']} to {row['hi']})")


def dim_date(spark: SparkSession, source_dir: str, start: str = "2000-01-01", end: str = "2030-12-31",
             fiscal_offset: int = 6) -> DataFrame:
    """The calendar dimension, after checking that every order date lies inside it."""
    fin = load_finance(spark, source_dir)
    check_dates_in_range(fin.sales_order, "sales_order_date", start, end)
    return calendar(spark, start, end, fiscal_offset)


def observed_dates(fin: Finance) -> DataFrame:
    """Distinct order times plus 1 January of every KPI and promotion year."""
    values = (fin.sales_order.select(F.col("sales_order_date").alias("date_key"))
              .union(fin.sales_kpi.select(year_start("sales_year").alias("date_key")))
              .union(fin.promotion.select(year_start("promotion_year").alias("date_key")))
              .filter(F.col("date_key").isNotNull())
              .distinct())
    return values.select("date_key", F.dayofmonth("date_key").alias("day"), F.month("date_key").alias("month"),
                         F.year("date_key").alias("year"))


# --------------------------------------------------------------------------- dimensions


def product_dimension(fin: Finance) -> DataFrame:
    """One row per promotion of a known product: product id, name, promotion year."""
    return (fin.product.join(fin.promotion.select("product_id", "promotion_year"), "product_id")
            .select("product_id", "product_name", "promotion_year"))


def sales_location_dimension(fin: Finance) -> DataFrame:
    return markets(fin).select("region_id", "country_id", "segment_id", "country_name", "segment_name")


REP_ATTRIBUTES = ["first_name", "last_name", "gender", "hire_date", "day_of_birth",
                  "days_of_leave", "days_of_sick_leave"]


def sales_person_dimension(fin: Finance) -> DataFrame:
    return fin.sales_person.select("sales_person_id", *REP_ATTRIBUTES)


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: products joined to their promotions."""
    return product_dimension(load_finance(spark, source_dir))


def dim_sales_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales location dimension: the markets with country and segment names."""
    return sales_location_dimension(load_finance(spark, source_dir))


def dim_sales_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rep dimension: the eight rep attributes, copied exactly."""
    return sales_person_dimension(load_finance(spark, source_dir))


# --------------------------------------------------------------------------- facts

PERFORMANCE_MEASURES = ["total_annual_kpi", "annual_sales_price", "annual_performance",
                        "total_monthly_kpi", "monthly_sales_price", "monthly_performance"]


def sale_performance(fin: Finance) -> DataFrame:
    """Per month, rep and sales-region market: yearly and monthly KPI against market sales.

    The market side sums all reps' sales of the market; the KPI side repeats a
    rep's whole yearly KPI in every market they cover, as the warehouse defines.
    Each of these rows comes once a month, so they are dealt to tasks by that
    number; the sales of the few markets per month are broadcast.
    """
    regions = fin.sales_region.select("sales_person_id", "region_id").join(markets(fin), "region_id")
    targets = (fin.sales_person.select("sales_person_id")
               .join(fin.sales_kpi, "sales_person_id")
               .join(regions, "sales_person_id"))
    kpi = (targets.repartition(filled_tasks(targets, ROWS_PER_TASK // 12), "sales_year", "sales_person_id", "region_id")
           .groupBy("sales_year", "sales_person_id", "region_id", "country_name", "segment_name")
           .agg(F.sum(cents("kpi")).alias("kpi_cents")))
    tasks = task_count(fin.sales_order_line)
    orders = (fin.sales_order.select("sales_order_id", "sales_order_date", "sales_region_id")
              .join(fin.sales_region.select("sales_region_id", "region_id"), "sales_region_id"))
    lines = (fin.sales_order_line.select("sales_order_id", "sale_price").repartition(tasks, "sales_order_id")
             .join(orders.repartition(tasks, "sales_order_id"), "sales_order_id")
             .join(markets(fin), "region_id"))
    monthly = (lines.groupBy(F.year("sales_order_date").alias("sales_year"),
                             F.month("sales_order_date").alias("sales_month"), "country_name", "segment_name")
               .agg(F.sum(cents("sale_price")).alias("month_cents")))
    market_keys = ["sales_year", "country_name", "segment_name"]
    sales = monthly.withColumn("year_cents", F.sum("month_cents").over(Window.partitionBy(*market_keys)))
    joined = kpi.join(F.broadcast(sales), market_keys)
    k = F.col("kpi_cents")
    return joined.select(
        month_start_key(F.make_date("sales_year", "sales_month", F.lit(1))).alias("date_key"),
        "sales_person_id", "region_id",
        from_cents(k).alias("total_annual_kpi"),
        from_cents("year_cents").alias("annual_sales_price"),
        F.when(k == 0, F.lit(None).cast("double"))
         .otherwise(round_half_away(exact_ratio("year_cents", k, 100.0), 2)).alias("annual_performance"),
        (from_cents(k) / 12).alias("total_monthly_kpi"),
        from_cents("month_cents").alias("monthly_sales_price"),
        F.when(k == 0, F.lit(None).cast("double"))
         .otherwise(round_half_away(exact_ratio("month_cents", k, 1200.0), 2)).alias("monthly_performance"),
    )


ORDER_FACT_KEYS = ["date_key", "sales_order_id", "region_id", "sales_person_id", "product_id",
                   "units_sold", "sale_price"]
ORDER_MEASURES = ["total_sales_price", "total_cost", "gross_profit", "total_rrp", "total_items",
                  "promotion_rate", "margin", "percentage_discount"]


def sale_order(fin: Finance) -> DataFrame:
    """Order fact: distinct order lines with per-(order, product) totals.

    Totals pair each line with every cost row of its product (all countries)
    and treat ``sale_price`` as a unit price, as the warehouse defines. A line
    survives only when its order's rep is also its sales region's rep. Lines
    take their product's costs first; then one shuffle brings all lines of an
    order together, where they are summed and equal ones dropped.
    """
    tasks = task_count(fin.sales_order_line)
    orders = (fin.sales_order.select("sales_order_id", date_key("sales_order_date").alias("date_key"),
                                     "sales_person_id", "sales_region_id")
              .join(fin.sales_region.select("sales_region_id", "region_id",
                                            F.col("sales_person_id").alias("region_person_id")),
                    "sales_region_id")
              .where("date_key IS NOT NULL").drop("sales_region_id"))
    lines = fin.sales_order_line.select("sales_order_id", "product_id", "units_sold", "sale_price",
                                        is_promoted("promotion_id").alias("promoted"))
    costed = join_lookup(lines, cost_by_product(fin), "product_id", "sales_order_id", tasks)
    sales = costed.repartition(tasks, "sales_order_id").join(orders.repartition(tasks, "sales_order_id"), "sales_order_id")
    sale, units = cents("sale_price"), F.col("units_sold").cast("bigint")
    both = F.col("sale_price").isNotNull() & F.col("units_sold").isNotNull()
    equal_first = Window.partitionBy("sales_order_id", "product_id", "date_key", "region_id", "region_person_id").orderBy(
        "sales_person_id", "units_sold", "sale_price")
    group = equal_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = sales.withColumns({
        "sale_units": F.sum(sale * units).over(group),
        "sale": F.sum(sale).over(group),
        "units": F.sum(units).over(group),
        "both_sale": F.sum(F.when(both, sale)).over(group),
        "both_units": F.sum(F.when(both, units)).over(group),
        "both_sale_units": F.sum(F.when(both, sale * units)).over(group),
        "both_n": F.count(F.when(both, 1)).over(group),
        "promoted_lines": F.count(F.when(F.col("promoted"), 1)).over(group),
        "lines": F.count(F.lit(1)).over(group),
        "repeated": F.row_number().over(equal_first) != F.rank().over(equal_first),  # equal lines share a rank
    }).where(~F.col("repeated") & (F.col("sales_person_id") == F.col("region_person_id")))
    n, mp_n, mp, rrp_n, rrp = (F.col(x) for x in ("cost_rows", "mp_rows", "mp_cents", "rrp_rows", "rrp_cents"))
    sales_pairs = F.col("sale") * n
    margin_num = F.when(F.col("both_n") * mp_n > 0, F.col("both_sale") * mp_n - F.col("both_units") * mp)
    rrp_units = F.when(rrp_n > 0, F.col("units") * rrp)
    discount_num = F.when(F.col("both_n") * rrp_n > 0, F.col("both_units") * rrp - F.col("both_sale") * rrp_n)
    return totals.select(
        *ORDER_FACT_KEYS,
        from_cents(F.col("sale_units") * n).alias("total_sales_price"),
        from_cents(F.when(mp_n > 0, F.col("units") * mp)).alias("total_cost"),
        from_cents(F.when(F.col("both_n") * mp_n > 0,
                          F.col("both_sale_units") * mp_n - F.col("both_units") * mp)).alias("gross_profit"),
        from_cents(rrp_units).alias("total_rrp"),
        (F.col("units") * n).cast("bigint").alias("total_items"),
        (F.col("promoted_lines") / F.col("lines")).alias("promotion_rate"),
        F.when(sales_pairs == 0, F.lit(0.0))
         .otherwise(round_half_away(exact_ratio(margin_num, sales_pairs), 2)).alias("margin"),
        F.when(rrp_units == 0, F.lit(None).cast("double"))
         .otherwise(round_half_away(exact_ratio(discount_num, rrp_units), 2)).alias("percentage_discount"),
    )


def fact_sale_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly performance fact per rep and sales-region market."""
    return sale_performance(load_finance(spark, source_dir))


def fact_sale_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact: distinct lines with per-order-and-product totals, margin and discount."""
    return sale_order(load_finance(spark, source_dir))


# --------------------------------------------------------------------------- views


def sales_performance_view(performance: DataFrame, reps: DataFrame, locations: DataFrame) -> DataFrame:
    joined = (performance.join(reps, "sales_person_id").join(locations, "region_id"))
    return joined.select(
        (F.col("date_key") / 10000).cast("int").alias("sales_year"),
        full_name("first_name", "last_name").alias("sales_rep_name"),
        "country_name", "segment_name", "total_annual_kpi", "annual_sales_price", "annual_performance",
    ).distinct()


def sales_orders_view(orders: DataFrame, dates: DataFrame, reps: DataFrame, locations: DataFrame) -> DataFrame:
    cal = F.broadcast(dates.select("date_key", "full_date", "month_name_of_year", "month_number_of_year"))
    joined = orders.join(cal, "date_key").join(reps, "sales_person_id").join(locations, "region_id")
    return joined.select(
        F.year("full_date").alias("year"), "month_name_of_year",
        F.col("month_number_of_year").cast("int").alias("month_number_of_year"),
        "sales_order_id", full_name("first_name", "last_name").alias("sales_rep_name"),
        "country_name", "segment_name", "total_sales_price", "total_cost", "gross_profit", "total_rrp",
        "total_items", "margin", "percentage_discount")


def view_sales_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct yearly KPI, sales and attainment per rep name and market."""
    fin = load_finance(spark, source_dir)
    return sales_performance_view(sale_performance(fin), sales_person_dimension(fin), sales_location_dimension(fin))


def view_sales_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order-fact row with its year, month, rep name and market."""
    fin = load_finance(spark, source_dir)
    return sales_orders_view(sale_order(fin), calendar(spark, "2000-01-01", "2030-12-31", 6),
                             sales_person_dimension(fin), sales_location_dimension(fin))
