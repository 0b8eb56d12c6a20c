"""Finance reports: profit, KPI attainment, rankings, promotions and order margin.

Each report has a builder taking a :class:`Finance` model and parameters, and a
job of ``(spark, source_dir, **params)`` that loads the source first. Several
reports define cost by country only or by product only (a line then pairs with
every cost row of its country, or of its product in every country); parameters
switch to the matched product-and-country form.

Every report pre-aggregates lines before a cost join, so the hot product never
reaches a join as millions of rows, and every rank over all rows uses the
distributed numbering in :mod:`tallystar.operators.numbering`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.columns import (
    cents, exact_ratio, from_cents, full_name, is_promoted, percent, round_half_away)
from tallystar.operators.numbering import with_dense_rank
from tallystar.operators.spread import join_lookup, task_count
from tallystar.plans.finance_inputs import (
    cost_by_country, cost_by_product, cost_summary, in_year, line_measures, markets,
    order_markets, paired_totals, reps, sales_lines, stored_cost_by_product)
from tallystar.sources.finance import Finance, load_finance

# --------------------------------------------------------------------------- profit


def market_profit(fin: Finance, cost_on: str = "country", per_unit: bool = False) -> DataFrame:
    """Yearly total sales and gross profit per country and segment.

    ``cost_on`` picks the cost join: ``country`` pairs each line with every cost
    row of its market's country, ``product`` with every row of its product, and
    ``product_country`` with the rows of its product in its country.
    ``per_unit`` multiplies the manufacturing price by the units sold.
    """
    cost_keys = {"country": ["country_id"], "product": ["product_id"],
                 "product_country": ["product_id", "country_id"]}[cost_on]
    group = ["sales_year", "country_id", "country_name", "segment_name"]
    group += [k for k in cost_keys if k not in group]
    lines = sales_lines(fin).withColumn("sales_year", F.year("sales_order_date"))
    per_group = lines.groupBy(*group).agg(*line_measures())
    cost = cost_summary(fin, cost_keys)
    if cost_keys == ["country_id"]:
        cost = F.broadcast(cost)
    totals = per_group.join(cost, cost_keys).withColumns(paired_totals(per_unit))
    out = totals.groupBy("sales_year", "country_name", "segment_name").agg(
        F.sum("sale_pairs").alias("sale_pairs"),
        F.sum("profit").alias("profit"))
    return out.select(
        "sales_year", "country_name", "segment_name",
        from_cents("sale_pairs").alias("total_sale"),
        from_cents("profit").alias("gross_profit"))


def country_segment_profit(spark: SparkSession, source_dir: str, cost_on: str = "country",
                           per_unit: bool = False) -> DataFrame:
    """Yearly sales and gross profit per country and segment, cost joined by country."""
    return market_profit(load_finance(spark, source_dir), cost_on, per_unit)


def country_segment_profit_matched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales and profit with each line costed by its own product and country."""
    return market_profit(load_finance(spark, source_dir), "product_country", per_unit=True)


# --------------------------------------------------------------------------- KPI


def kpi_by_rep_market(fin: Finance) -> DataFrame:
    """Σ KPI per year, rep name, country and segment over the markets each rep covers."""
    kpi = (fin.sales_kpi.join(reps(fin), "sales_person_id")
           .groupBy("sales_person_id", "sales_year", "sales_rep_name")
           .agg(F.sum(cents("kpi")).alias("kpi_cents")))
    regions = fin.sales_region.select("sales_person_id", "region_id").join(markets(fin), "region_id")
    return (kpi.join(regions, "sales_person_id")
            .groupBy("sales_year", "sales_rep_name", "country_name", "segment_name")
            .agg(from_cents(F.sum("kpi_cents")).alias("total_yearly_kpi")))


def market_sales(fin: Finance, monthly: bool = False) -> DataFrame:
    """Σ sale_price per year [and month], country and segment, all reps together."""
    keys = ["sales_year"] + (["sales_month_number"] if monthly else []) + ["country_name", "segment_name"]
    lines = sales_lines(fin).withColumns({
        "sales_year": F.year("sales_order_date"),
        "sales_month_number": F.month("sales_order_date")})
    return lines.groupBy(*keys).agg(F.sum(cents("sale_price")).alias("sales_cents"))


def rep_yearly_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total yearly KPI per rep name, country and segment."""
    return kpi_by_rep_market(load_finance(spark, source_dir))


def yearly_attainment(fin: Finance) -> DataFrame:
    sales = market_sales(fin).withColumn("total_sales", from_cents("sales_cents")).drop("sales_cents")
    out = kpi_by_rep_market(fin).join(sales, ["sales_year", "country_name", "segment_name"])
    return out.select(
        "sales_year", "sales_rep_name", "country_name", "segment_name", "total_yearly_kpi",
        "total_sales", percent("total_sales", "total_yearly_kpi").alias("annual_performance"))


def yearly_kpi_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rep's yearly KPI per market against the market's yearly sales."""
    return yearly_attainment(load_finance(spark, source_dir))


def monthly_attainment(fin: Finance) -> DataFrame:
    orders = fin.sales_order.filter(F.col("sales_order_date").isNotNull())
    lines = sales_lines(fin, orders).join(
        reps(fin).withColumnRenamed("sales_person_id", "region_person_id"), "region_person_id")
    sales = (lines.groupBy(
        F.year("sales_order_date").alias("sales_year"), F.month("sales_order_date").alias("sales_month"),
        "sales_rep_name", "country_name", "segment_name")
        .agg(from_cents(F.sum(cents("sale_price"))).alias("total_monthly_sales")))
    kpi = (fin.sales_kpi.join(reps(fin), "sales_person_id")
           .groupBy("sales_year", "sales_rep_name")
           .agg(round_half_away(from_cents(F.sum(cents("kpi"))) / 12, 2).alias("monthly_kpi")))
    out = sales.join(kpi, ["sales_year", "sales_rep_name"])
    return out.select(
        "sales_year", "sales_month", "sales_rep_name", "country_name", "segment_name",
        "total_monthly_sales", "monthly_kpi",
        percent("total_monthly_sales", "monthly_kpi").alias("monthly_performance"))


def monthly_kpi_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per rep and market against a twelfth of the rep's yearly KPI."""
    return monthly_attainment(load_finance(spark, source_dir))


# --------------------------------------------------------------------------- rep rankings


def rep_year_lines(fin: Finance, year: int) -> DataFrame:
    """Lines of orders naming a rep, dated in ``year``, with the order's rep id."""
    orders = (fin.sales_order.filter(in_year("sales_order_date", year) & F.col("sales_person_id").isNotNull())
              .select("sales_order_id", "sales_person_id"))
    return fin.sales_order_line.join(orders, "sales_order_id")


def rep_cost_totals(fin: Finance, year: int, per_rep_id: bool = False) -> DataFrame:
    """Per rep name (or rep id): sales and gross profit over (line, cost row of its product) pairs."""
    per_product = (rep_year_lines(fin, year).groupBy("sales_person_id", "product_id")
                   .agg(*line_measures()))
    paired = per_product.join(cost_by_product(fin), "product_id").withColumns(paired_totals(False))
    by_id = paired.groupBy("sales_person_id").agg(
        F.sum("sale_pairs").alias("sale_pairs"), F.sum("profit").alias("profit"))
    if per_rep_id:
        return by_id
    return (by_id.join(reps(fin), "sales_person_id")
            .groupBy("sales_rep_name")
            .agg(F.sum("sale_pairs").alias("sale_pairs"), F.sum("profit").alias("profit"))
            .select("sales_rep_name", from_cents("sale_pairs").alias("total_sales"),
                    from_cents("profit").alias("gross_profit")))


def rep_sales_rank(spark: SparkSession, source_dir: str, year: int = 2016) -> DataFrame:
    """Reps dense-ranked by their total sales in one year (cost joined by product)."""
    totals = rep_cost_totals(load_finance(spark, source_dir), year)
    ranked = with_dense_rank(totals.select("sales_rep_name", "total_sales"), "total_sales", "sales_rank")
    return ranked.select("sales_rep_name", "total_sales", F.col("sales_rank").cast("int"))


def rep_profit_rank(spark: SparkSession, source_dir: str, year: int = 2016) -> DataFrame:
    """Reps dense-ranked by their gross profit in one year."""
    totals = rep_cost_totals(load_finance(spark, source_dir), year)
    ranked = with_dense_rank(totals.select("sales_rep_name", "gross_profit"), "gross_profit", "profit_rank")
    return ranked.select("sales_rep_name", "gross_profit", F.col("profit_rank").cast("int"))


def rep_rankings(fin: Finance, year: int) -> DataFrame:
    totals = rep_cost_totals(fin, year)
    ranked = with_dense_rank(with_dense_rank(totals, "total_sales", "sales_rank"), "gross_profit", "profit_rank")
    return ranked.select("sales_rep_name", "total_sales", "gross_profit",
                         F.col("sales_rank").cast("int"), F.col("profit_rank").cast("int"))


def rep_top10(spark: SparkSession, source_dir: str, year: int = 2016, n: int = 10) -> DataFrame:
    """The best reps of a year by sales rank, then profit rank, then name."""
    ranked = rep_rankings(load_finance(spark, source_dir), year)
    return ranked.orderBy("sales_rank", "profit_rank", "sales_rep_name").limit(n)


def rep_country_totals(fin: Finance, year: int) -> DataFrame:
    by_id = rep_cost_totals(fin, year, per_rep_id=True)
    holdings = (fin.sales_region.join(markets(fin), "region_id")
                .groupBy("sales_person_id", "country_name").agg(F.count(F.lit(1)).alias("holdings")))
    credited = by_id.join(holdings, "sales_person_id").join(reps(fin), "sales_person_id")
    return (credited.groupBy("sales_rep_name", "country_name")
            .agg(F.sum(F.col("sale_pairs") * F.col("holdings")).alias("sale_pairs"),
                 F.sum(F.col("profit") * F.col("holdings")).alias("profit"))
            .select("sales_rep_name", "country_name", from_cents("sale_pairs").alias("total_sales"),
                    from_cents("profit").alias("gross_profit")))


def rep_country_rank(spark: SparkSession, source_dir: str, year: int = 2016) -> DataFrame:
    """Sales and profit per rep and country, each sales region of the rep credited in full."""
    totals = rep_country_totals(load_finance(spark, source_dir), year)
    ranked = with_dense_rank(totals, "total_sales", "sales_rank")
    return ranked.select("sales_rep_name", "country_name", "total_sales", "gross_profit",
                         F.col("sales_rank").cast("int"))


def rep_market_totals(fin: Finance, year: int) -> DataFrame:
    orders = fin.sales_order.filter(in_year("sales_order_date", year))
    lines = sales_lines(fin, orders)
    per_group = (lines.groupBy("region_person_id", "country_id", "country_name", "segment_name")
                 .agg(*line_measures()))
    paired = per_group.join(cost_by_country(fin), "country_id").withColumns(paired_totals(False))
    named = paired.join(reps(fin).withColumnRenamed("sales_person_id", "region_person_id"), "region_person_id")
    return (named.groupBy("sales_rep_name", "country_name", "segment_name")
            .agg(F.sum("sale_pairs").alias("sale_pairs"), F.sum("profit").alias("profit"))
            .select("sales_rep_name", "country_name", "segment_name",
                    from_cents("sale_pairs").alias("total_sales"), from_cents("profit").alias("gross_profit")))


def rep_market_ranking(fin: Finance, year: int) -> DataFrame:
    ranked = with_dense_rank(rep_market_totals(fin, year), "total_sales", "sales_rank")
    return ranked.select("sales_rep_name", "country_name", "segment_name", "total_sales", "gross_profit",
                         F.col("sales_rank").cast("int"))


def rep_market_rank(spark: SparkSession, source_dir: str, year: int = 2016) -> DataFrame:
    """Sales, profit and a global dense rank per rep, country and segment (cost by country)."""
    return rep_market_ranking(load_finance(spark, source_dir), year)


def rep_market_top5(spark: SparkSession, source_dir: str, year: int = 2016, n: int = 5) -> DataFrame:
    """The first rows of the rep-market ranking in a total order."""
    ranked = rep_market_ranking(load_finance(spark, source_dir), year)
    return ranked.orderBy("sales_rank", "sales_rep_name", "country_name", "segment_name").limit(n)


def kpi_scores(fin: Finance, year: int, match_year: bool = False) -> DataFrame:
    """Per rep name: round(Σ 100 × one year's sales / kpi, 2) over the name's KPI rows.

    The terms are decimals, whose sum is exact: it doesn't depend on how rows
    were partitioned, and names are summed in part before the shuffle. ``match_year`` keeps only KPI rows
    of the same year.
    """
    totals = (rep_year_lines(fin, year).groupBy("sales_person_id")
              .agg(F.sum(cents("sale_price")).alias("sale_cents"))
              .join(reps(fin), "sales_person_id")
              .groupBy("sales_rep_name").agg(F.sum("sale_cents").alias("total_cents")))
    kpi = fin.sales_kpi.join(reps(fin), "sales_person_id")
    if match_year:
        kpi = kpi.filter(F.col("sales_year") == year)
    joined = totals.join(kpi.select("sales_rep_name", "kpi"), "sales_rep_name")
    term = F.when((F.col("kpi").isNotNull()) & (F.col("kpi") != 0),
                  F.col("total_cents").cast("decimal(18,0)") * 100 / cents("kpi").cast("decimal(15,0)"))
    return joined.groupBy("sales_rep_name").agg(F.round(F.sum(term), 2).cast("double").alias("kpi_score"))


def rep_kpi_rank(spark: SparkSession, source_dir: str, year: int = 2016, match_year: bool = False) -> DataFrame:
    """Reps dense-ranked by their one-year sales as a percentage of each KPI row."""
    ranked = with_dense_rank(kpi_scores(load_finance(spark, source_dir), year, match_year), "kpi_score", "kpi_rank")
    return ranked.select("sales_rep_name", "kpi_score", F.col("kpi_rank").cast("int"))


# --------------------------------------------------------------------------- promotions


def promotion_counts(fin: Finance, after_year: int) -> DataFrame:
    """Lines and promoted lines per year, market, rep and product name.

    Lines meet their order, then their product, in tasks whose number follows
    the number of lines; product names, which may be long, come last.
    """
    orders = fin.sales_order.filter(
        F.col("sales_order_date") >= F.lit(f"{after_year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz"))
    sales_reps = fin.sales_person.select(
        F.col("sales_person_id").alias("region_person_id"), "first_name", "last_name")
    booked = order_markets(fin, orders).join(sales_reps, "region_person_id").select(
        "sales_order_id", F.year("sales_order_date").alias("sales_year"), "country_name", "segment_name", "first_name", "last_name")
    lines = fin.sales_order_line.select("sales_order_id", "product_id", is_promoted("promotion_id").alias("promoted"))
    tasks = task_count(lines)
    sold = lines.repartition(tasks, "sales_order_id").join(booked.repartition(tasks, "sales_order_id"), "sales_order_id")
    named = join_lookup(sold, fin.product, "product_id", "sales_order_id", tasks, counted=lines)
    return (named.groupBy("sales_year", "country_name", "segment_name", "first_name", "last_name", "product_name")
            .agg(F.count(F.lit(1)).alias("total_product_sales"), F.count_if("promoted").alias("total_promotional_sales")))


def product_promotion_counts(spark: SparkSession, source_dir: str, after_year: int = 2012) -> DataFrame:
    """Lines and promoted lines per year, market, sales-region rep and product name."""
    return promotion_counts(load_finance(spark, source_dir), after_year)


def _month_start(start: str):
    return F.col("sales_month") >= F.lit(start).cast("date")


def region_month_promotions(fin: Finance, start: str) -> DataFrame:
    orders = fin.sales_order.filter(_month_start(start)).select("sales_order_id", "sales_region_id", "sales_month")
    lines = fin.sales_order_line.join(orders, "sales_order_id")
    per_region = lines.groupBy("sales_region_id", "sales_month").agg(
        F.count(F.when(is_promoted("promotion_id"), F.lit(1))).alias("promoted"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(cents("sale_price")).alias("sales_cents"))
    labels = (fin.sales_region.select("sales_region_id", "region_id").join(markets(fin), "region_id")
              .select("sales_region_id", "country_name", "segment_name"))
    return per_region.join(labels, "sales_region_id").select(
        "sales_region_id", "sales_month", "country_name", "segment_name",
        (F.col("promoted") / F.col("lines")).alias("promotion_rate"),
        from_cents("sales_cents").alias("total_monthly_sales"))


def monthly_promotion_rate(spark: SparkSession, source_dir: str, start: str = "2016-01-01") -> DataFrame:
    """Promoted share of lines and total sales per sales region and month, from ``start``."""
    return region_month_promotions(load_finance(spark, source_dir), start)


def market_month_sales(fin: Finance, start: str) -> DataFrame:
    """Per month and market: total sales and the promoted share of lines."""
    orders = fin.sales_order.filter(_month_start(start))
    lines = sales_lines(fin, orders)
    return lines.groupBy("sales_month", "country_name", "segment_name").agg(
        (F.count(F.when(is_promoted("promotion_id"), F.lit(1))) / F.count(F.lit(1))).alias("promotion_rate"),
        from_cents(F.sum(cents("sale_price"))).alias("total_monthly_sales"))


def best_market_per_month(spark: SparkSession, source_dir: str, start: str = "2016-01-01") -> DataFrame:
    """The top-selling market of each month, ties kept. Months are few, so a window per month is small."""
    monthly = market_month_sales(load_finance(spark, source_dir), start)
    by_month = Window.partitionBy("sales_month").orderBy(F.col("total_monthly_sales").desc_nulls_last())
    return (monthly.withColumn("_rank", F.dense_rank().over(by_month)).filter(F.col("_rank") == 1)
            .select("sales_month", "country_name", "segment_name", "promotion_rate", "total_monthly_sales"))


def multi_rank_leaders(spark: SparkSession, source_dir: str, start: str = "2016-01-01") -> DataFrame:
    """Market-months leading their month and country in sales, or their segment in promotion rate."""
    monthly = market_month_sales(load_finance(spark, source_dir), start)
    sales = F.col("total_monthly_sales").desc_nulls_last()
    ranked = monthly.withColumns({
        "month_rank": F.dense_rank().over(Window.partitionBy("sales_month").orderBy(sales)),
        "country_rank": F.dense_rank().over(Window.partitionBy("sales_month", "country_name").orderBy(sales)),
        "segment_promo_rank": F.dense_rank().over(
            Window.partitionBy("sales_month", "segment_name").orderBy(F.col("promotion_rate").desc_nulls_last())),
    })
    keep = ((F.col("month_rank") == 1) & (F.col("country_rank") == 1)) | (F.col("segment_promo_rank") == 1)
    return ranked.filter(keep).select(
        "sales_month", "country_name", "segment_name", "promotion_rate", "total_monthly_sales",
        F.col("month_rank").cast("int"), F.col("country_rank").cast("int"),
        F.col("segment_promo_rank").cast("int"))


# --------------------------------------------------------------------------- order margin

ORDER_HEADER = ["sales_order_id", "sales_order_date", "sales_order_number", "sales_person_id"]


def order_totals(lines: DataFrame, orders: DataFrame, cost: DataFrame) -> DataFrame:
    """Per order: totals over (line, cost row of its product) pairs, NULL terms skipped.

    Lines are first reduced to one row per (order, product), which is also how
    ``unique_items`` is counted without a distinct aggregate; then each row
    meets the product's cost summary, and one more aggregate gives the order.
    Lines are hash-partitioned on the order id once: that single shuffle
    serves the join with the orders and both aggregates.
    """
    per_product = (lines.repartition("sales_order_id").join(orders.select(*ORDER_HEADER), "sales_order_id")
                   .groupBy(*ORDER_HEADER, "product_id")
                   .agg(*line_measures()))
    paired = per_product.join(cost, "product_id")
    bu, bs = F.col("both_units"), F.col("both_sale")
    return paired.groupBy(*ORDER_HEADER).agg(
        F.sum(F.col("sale") * F.col("cost_rows")).alias("sales_cents"),
        F.sum(F.when(F.col("mp_rows") > 0, F.col("units") * F.col("mp_cents"))).alias("cost_cents"),
        F.sum(F.when(F.col("rrp_rows") > 0, F.col("units") * F.col("rrp_cents"))).alias("rrp_cents"),
        F.count(F.lit(1)).alias("unique_items"),
        F.sum(F.col("units") * F.col("cost_rows")).alias("total_items"),
        F.sum(F.when(F.col("both_n") * F.col("mp_rows") > 0,
                     bs * F.col("mp_rows") - bu * F.col("mp_cents"))).alias("margin_cents"),
        F.sum(F.when(F.col("both_n") * F.col("rrp_rows") > 0,
                     bu * F.col("rrp_cents") - bs * F.col("rrp_rows"))).alias("discount_cents"),
    )


def _margin_columns(totals: DataFrame, from_totals: bool) -> DataFrame:
    sales, cost, rrp = F.col("sales_cents"), F.col("cost_cents"), F.col("rrp_cents")
    if from_totals:
        margin_num, discount_num = sales - cost, rrp - sales
    else:
        margin_num, discount_num = F.col("margin_cents"), F.col("discount_cents")
    margin = F.when(sales == 0, F.lit(0.0)).otherwise(round_half_away(exact_ratio(margin_num, sales), 2))
    discount = F.when(rrp == 0, F.lit(None).cast("double")).otherwise(
        round_half_away(exact_ratio(discount_num, rrp), 2))
    return totals.select(
        "sales_order_date", "sales_order_number", "sales_person_id", "sales_order_id",
        from_cents("sales_cents").alias("total_sales_price"),
        from_cents("cost_cents").alias("total_cost"),
        from_cents("rrp_cents").alias("total_rrp"),
        F.col("unique_items").cast("bigint"),
        F.col("total_items").cast("bigint"),
        margin.alias("margin"),
        discount.alias("percentage_discount"))


def margin_per_order(fin: Finance, orders: DataFrame, from_totals: bool = False) -> DataFrame:
    """Order margin and discount for the given orders, each line paired with its product's cost rows in every country.

    ``from_totals`` derives both ratios from the order totals; otherwise the
    numerators are summed over pairs whose operands are all non-NULL.
    """
    totals = order_totals(fin.sales_order_line, orders, stored_cost_by_product(fin))
    return _margin_columns(totals, from_totals)


def order_margin(spark: SparkSession, source_dir: str, cutoff: str = "2016-01-01 00:00:00") -> DataFrame:
    """Per order strictly after ``cutoff``: sales, cost, RRP, items, margin and discount."""
    fin = load_finance(spark, source_dir)
    orders = fin.sales_order.filter(F.col("sales_order_date") > F.lit(cutoff).cast("timestamp_ntz"))
    return margin_per_order(fin, orders)


def order_margin_period(spark: SparkSession, source_dir: str, start: str = "2016-01-01",
                        end: str = "2016-12-31") -> DataFrame:
    """Order margin for orders between ``start`` and ``end`` inclusive, compared as timestamps."""
    fin = load_finance(spark, source_dir)
    orders = fin.sales_order.filter(F.col("sales_order_date").between(
        F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")))
    out = margin_per_order(fin, orders, from_totals=True)
    return out.withColumn("sales_order_date", F.to_date("sales_order_date"))


__all__ = [
    "market_profit", "country_segment_profit", "country_segment_profit_matched", "kpi_by_rep_market",
    "market_sales", "rep_yearly_kpi", "yearly_kpi_attainment", "monthly_kpi_attainment",
    "rep_sales_rank", "rep_profit_rank", "rep_top10", "rep_country_rank", "rep_market_rank",
    "rep_market_top5", "rep_kpi_rank", "product_promotion_counts", "monthly_promotion_rate",
    "best_market_per_month", "multi_rank_leaders", "order_margin", "order_margin_period",
    "margin_per_order", "order_totals", "order_markets", "full_name",
]
