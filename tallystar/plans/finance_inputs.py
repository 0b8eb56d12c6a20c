"""Shared inputs of the finance reports.

* markets: the 25 fixed markets with country and segment names (broadcast);
* order markets: orders with their sales region, the region's rep and market;
* sales lines: order lines inner-joined to order markets;
* cost summaries: product cost reduced to counts and cent sums per join key.

A cost join never pairs a line with cost rows one by one. Summing over the pairs
of a line and ``n`` cost rows equals the line's value times ``n`` (or times the
sum of the cost column), so the summary carries the multiplicities as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.columns import cents, full_name
from tallystar.session import shared_dir
from tallystar.sources.finance import Finance


def markets(fin: Finance) -> DataFrame:
    """region_id, country_id, segment_id, country_name, segment_name (fixed 25 rows)."""
    flat = (fin.market
            .join(F.broadcast(fin.country), "country_id")
            .join(F.broadcast(fin.segment), "segment_id")
            .select("region_id", "country_id", "segment_id", "country_name", "segment_name"))
    return F.broadcast(flat)


def reps(fin: Finance) -> DataFrame:
    """sales_person_id and the rep name (first + ' ' + last, NULL parts empty)."""
    return fin.sales_person.select(
        "sales_person_id", full_name("first_name", "last_name").alias("sales_rep_name"))


def order_markets(fin: Finance, orders: DataFrame | None = None) -> DataFrame:
    """Orders with region_person_id (the sales region's rep) and market columns."""
    orders = fin.sales_order if orders is None else orders
    regions = fin.sales_region.select(
        "sales_region_id", F.col("sales_person_id").alias("region_person_id"), "region_id")
    return (orders.join(regions, "sales_region_id")
            .join(markets(fin), "region_id"))


def sales_lines(fin: Finance, orders: DataFrame | None = None) -> DataFrame:
    """Order lines inner-joined to their order, sales region and market."""
    lines = fin.sales_order_line.select(
        "sales_order_id", "product_id", "units_sold", "sale_price", "promotion_id")
    return lines.join(order_markets(fin, orders), "sales_order_id")


def in_year(c: str, year: int) -> Column:
    """``year <= c < year + 1`` as a range, which the Parquet scan can prune on."""
    return (F.col(c) >= F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")) & (
        F.col(c) < F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz"))


def cost_summary(fin: Finance, keys: list[str]) -> DataFrame:
    """Per key: cost rows, non-NULL manufacturing and RRP rows, and their cent sums."""
    return fin.product_cost.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cost_rows"),
        F.count("manufacturing_price").alias("mp_rows"),
        F.sum(cents("manufacturing_price")).alias("mp_cents"),
        F.count("rrp").alias("rrp_rows"),
        F.sum(cents("rrp")).alias("rrp_cents"),
    )


def cost_by_country(fin: Finance) -> DataFrame:
    """Cost summary per country; one row per country, so it is broadcast."""
    return F.broadcast(cost_summary(fin, ["country_id"]))


def cost_by_product(fin: Finance) -> DataFrame:
    """Cost summary per product; it grows with the product list, so Spark sizes the join."""
    return cost_summary(fin, ["product_id"])


def stored_cost_by_product(fin: Finance) -> DataFrame:
    """Cost summary per product, checkpointed in no particular partitioning.

    That makes its side of a join a plain shuffle, so Spark can split the other
    side where one product holds a large share of the lines.
    """
    spark = fin.product_cost.sparkSession
    shared_dir(spark)
    return cost_by_product(fin).repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).checkpoint()


def line_measures() -> list[Column]:
    """Per-group sums of a line group that pair with a cost summary.

    ``sale``/``sale_n`` cover lines with a price; ``both_*`` cover lines with a
    price and units, which are the ones a per-unit cost term can use.
    """
    sale = cents("sale_price")
    both = F.col("sale_price").isNotNull() & F.col("units_sold").isNotNull()
    return [
        F.sum(sale).alias("sale"),
        F.count(sale).alias("sale_n"),
        F.sum(F.when(both, sale)).alias("both_sale"),
        F.sum(F.when(both, F.col("units_sold").cast("bigint"))).alias("both_units"),
        F.count(F.when(both, F.lit(1))).alias("both_n"),
        F.sum(F.col("units_sold").cast("bigint")).alias("units"),
        F.count(F.lit(1)).alias("lines"),
    ]


def paired_totals(per_unit: bool) -> dict[str, Column]:
    """Sums over (line, cost row) pairs of a line group joined to a cost summary.

    ``profit`` is Σ(price − manufacturing price [× units]) over pairs whose
    operands are all non-NULL; ``profit_pairs`` counts those pairs. Pairs grow
    with the square of the data, so totals are decimals of 38 digits.
    """
    sale, sale_n, both_sale, both_units, both_n, cost_rows, mp_rows, mp_cents = (
        F.col(c).cast("decimal(19,0)") for c in (
            "sale", "sale_n", "both_sale", "both_units", "both_n", "cost_rows", "mp_rows", "mp_cents"))
    if per_unit:
        profit = both_sale * mp_rows - both_units * mp_cents
        pairs = both_n * mp_rows
    else:
        profit = sale * mp_rows - sale_n * mp_cents
        pairs = sale_n * mp_rows
    return {
        "sale_pairs": sale * cost_rows,
        "profit": F.when(pairs > 0, profit),
        "profit_pairs": pairs,
    }
