"""Retail reports over an internet-sales star schema.

The star: one fact line per sold item (``fact_internet_sales``), products with
subcategories and categories, customers, sales territories, employees with
yearly sales quotas, a sales-reason bridge keyed by order number, promotions
and a calendar. Column names are snake_case forms of the usual retail star.
"Orders" in these counts are fact lines.

Bridge joins carry multiplicities as numbers: lines are counted per order
number first, so a line meets its order's reasons as a count, not as rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.columns import cents, from_cents
from tallystar.operators.relational import top_n


@dataclass(frozen=True)
class Retail:
    fact_internet_sales: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_product_subcategory: DataFrame
    dim_product_category: DataFrame
    dim_sales_territory: DataFrame
    dim_employee: DataFrame
    fact_sales_quota: DataFrame
    fact_internet_sales_reason: DataFrame
    dim_sales_reason: DataFrame
    dim_promotion: DataFrame
    dim_date: DataFrame


def _year_range(year: int):
    c = F.col("order_date")
    return (c >= F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")) & (
        c < F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz"))


def _category_products(r: Retail, category: str) -> DataFrame:
    cats = r.dim_product_category.filter(F.col("english_product_category_name") == category)
    subs = r.dim_product_subcategory.join(F.broadcast(cats), "product_category_key")
    return r.dim_product.join(subs, "product_subcategory_key")


def category_products(r: Retail, category: str) -> DataFrame:
    """Products of one category with their subcategory name."""
    return _category_products(r, category).select(
        "product_key", F.col("english_product_name").alias("product_name"),
        F.col("english_product_subcategory_name").alias("subcategory_name"))


def category_description_counts(r: Retail, category: str) -> DataFrame:
    """Distinct product descriptions in a category, with the number of products having each."""
    return (_category_products(r, category).groupBy(F.col("english_description").alias("description"))
            .agg(F.count(F.lit(1)).alias("product_count")))


def formatted_order_list(r: Retail, n: int = 10, year: int | None = None) -> DataFrame:
    """The first ``n`` fact lines by order date, with customer, product, country and date text."""
    lines = r.fact_internet_sales if year is None else r.fact_internet_sales.filter(_year_range(year))
    joined = (lines.join(r.dim_product.select("product_key", "english_description"), "product_key")
              .join(r.dim_sales_territory.select("sales_territory_key", "sales_territory_country"),
                    "sales_territory_key")
              .join(r.dim_customer.select("customer_key", "first_name", "last_name"), "customer_key"))
    ordered = joined.orderBy("order_date", "sales_order_number", "product_key", "sales_amount", "ship_date_key",
                             "order_quantity").limit(n)
    return ordered.select(
        F.concat_ws("", "first_name", "last_name").alias("customer_name"),
        F.col("english_description").alias("description"),
        F.col("sales_territory_country").alias("country"),
        F.date_format("order_date", "dd/MM/yyyy").alias("order_date"),
        F.year("order_date").alias("year_ordered"))


def top_quota_employees(r: Retail, year: int, n: int = 5) -> DataFrame:
    """Employees with the largest total quota in ``year``, ties to the smaller key."""
    totals = (r.fact_sales_quota.filter(F.col("calendar_year") == year)
              .groupBy("employee_key").agg(F.sum("sales_amount_quota").alias("total_quota")))
    return totals.orderBy(F.col("total_quota").desc(), "employee_key").limit(n)


def department_quota(r: Retail) -> DataFrame:
    """Quota per department and year; staff counts quota rows, not people."""
    joined = r.dim_employee.select("employee_key", "department_name").join(r.fact_sales_quota, "employee_key")
    return joined.groupBy("department_name", "calendar_year").agg(
        F.sum("sales_amount_quota").alias("total_quota"), F.count("employee_key").alias("total_staff"))


def product_order_counts(r: Retail, year: int) -> DataFrame:
    """Fact lines per product in ``year``."""
    return (r.fact_internet_sales.filter(_year_range(year)).groupBy("product_key")
            .agg(F.count(F.lit(1)).alias("line_count")))


def product_quantity_sold(r: Retail) -> DataFrame:
    """Units sold per product, with its name."""
    units = r.fact_internet_sales.groupBy("product_key").agg(
        F.sum(F.col("order_quantity").cast("bigint")).alias("quantity"))
    return units.join(r.dim_product.select("product_key", F.col("english_product_name").alias("product_name")),
                      "product_key").select("product_key", "product_name", "quantity")


def _reason_lines(r: Retail, by_year: bool, year: int | None = None) -> DataFrame:
    """Line counts per reason (and year): each line meets every reason row of its order number."""
    lines = r.fact_internet_sales if year is None else r.fact_internet_sales.filter(_year_range(year))
    keys = ["sales_order_number"] + (["calendar_year"] if by_year else [])
    per_order = (lines.withColumn("calendar_year", F.year("order_date")).groupBy(*keys)
                 .agg(F.count(F.lit(1)).alias("_lines")))
    bridge = r.fact_internet_sales_reason.join(r.dim_sales_reason, "sales_reason_key")
    out_keys = (["calendar_year"] if by_year else []) + [F.col("sales_reason_name").alias("reason_name")]
    return (per_order.join(bridge, "sales_order_number").groupBy(*out_keys)
            .agg(F.sum("_lines").cast("bigint").alias("line_count")))


def orders_by_reason(r: Retail, year: int | None = None) -> DataFrame:
    """Fact lines per sales reason through the order-number bridge, for one year or all."""
    return _reason_lines(r, by_year=False, year=year)


def reason_counts_by_year(r: Retail) -> DataFrame:
    """Fact lines per order year and sales reason."""
    return _reason_lines(r, by_year=True).select(F.col("calendar_year").cast("int"), "reason_name", "line_count")


def top_reason_per_year(r: Retail, match_year: bool = False) -> DataFrame:
    """The most common reason each year.

    By default the yearly maxima join back on the count alone, so a count equal
    to any year's maximum qualifies in every year; ``match_year`` also matches
    the year.
    """
    counts = reason_counts_by_year(r)
    maxima = counts.groupBy("calendar_year").agg(F.max("line_count").alias("line_count"))
    keys = ["calendar_year", "line_count"] if match_year else ["line_count"]
    best = counts.join(F.broadcast(maxima.select(*keys).distinct()), keys, "left_semi")
    return best.select("calendar_year", "reason_name", "line_count")


def promotion_yearly_sales(r: Retail) -> DataFrame:
    """Lines and sales amount per order year and promotion."""
    joined = r.fact_internet_sales.join(r.dim_promotion, "promotion_key")
    return joined.groupBy(F.year("order_date").alias("calendar_year"),
                          F.col("english_promotion_name").alias("promotion_name")).agg(
        F.count(F.lit(1)).alias("line_count"), from_cents(F.sum(cents("sales_amount"))).alias("sales_amount"))


def sales_year_coverage(r: Retail) -> DataFrame:
    """First and last order year among lines whose ship date key is in the calendar."""
    shipped = r.fact_internet_sales.join(
        F.broadcast(r.dim_date.select(F.col("date_key").alias("ship_date_key"))), "ship_date_key", "left_semi")
    return shipped.agg(F.min(F.year("order_date")).alias("first_year"), F.max(F.year("order_date")).alias("last_year"))


def top_customers(r: Retail, year: int, n: int = 10, per_day: bool = True) -> DataFrame:
    """Customers with the most lines in ``year``, counted per order day (``per_day=False``: per customer)."""
    cal = F.broadcast(r.dim_date.filter(F.col("calendar_year") == year).select(
        F.col("date_key").alias("order_date_key")))
    lines = r.fact_internet_sales.join(cal, "order_date_key", "left_semi")
    keys = ["customer_key"] + ([F.to_date("order_date").alias("order_date")] if per_day else [])
    counts = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("line_count"))
    order = [F.col("line_count").desc(), F.col("customer_key")] + ([F.col("order_date")] if per_day else [])
    return counts.orderBy(*order).limit(n)


def _gender_counts(r: Retail, year: int) -> DataFrame:
    lines = r.fact_internet_sales.filter(_year_range(year)).join(
        r.dim_customer.select("customer_key", "gender"), "customer_key")
    return lines.groupBy("product_key").agg(
        F.count(F.when(F.col("gender") == "M", 1)).alias("men"),
        F.count(F.when(F.col("gender") == "F", 1)).alias("women"))


def top_products_by_gender(r: Retail, year: int, n: int = 3) -> DataFrame:
    """The best-selling products per customer gender in ``year`` (row numbers 1..n)."""
    lines = r.fact_internet_sales.filter(_year_range(year)).join(
        r.dim_customer.select("customer_key", "gender"), "customer_key")
    counts = lines.groupBy("gender", "product_key").agg(F.count(F.lit(1)).alias("line_count"))
    best = top_n(counts, [F.col("line_count").desc(), F.col("product_key")], n, by=["gender"], rank_col="row_num")
    return best.select("gender", "product_key", "line_count", F.col("row_num").cast("int"))


def gender_skew_log(r: Retail, year: int, threshold: float = 2.0) -> DataFrame:
    """Products whose smoothed log2 ratio of lines to men over women is at least ``threshold``."""
    ratio = F.log2((F.col("men") + 0.5) / (F.col("women") + 0.5))
    return (_gender_counts(r, year).withColumn("log_ratio", ratio).filter(F.col("log_ratio") >= threshold)
            .select("product_key", "men", "women", "log_ratio"))


def gender_skew_ratio(r: Retail, year: int, factor: int = 4) -> DataFrame:
    """Products sold to men at least ``factor`` times as often as to women."""
    return _gender_counts(r, year).filter(F.col("men") >= F.col("women") * factor)


def territory_quota_attainment(r: Retail, per_line_amount: bool = False) -> DataFrame:
    """Per year, territory and employee: territory sales that reach the employee's quota.

    By default a territory's yearly sales are compared with the quota of each
    of its employees for the same year. ``per_line_amount`` instead also groups
    by the single line amount and compares with the employee's quotas of every
    year.
    """
    territory = r.dim_sales_territory.select(
        "sales_territory_key", "sales_territory_country", "sales_territory_region")
    staff = r.dim_employee.select("employee_key", "first_name", "last_name", "sales_territory_key")
    quota = r.fact_sales_quota.select("employee_key", "calendar_year", "sales_amount_quota")
    lines = r.fact_internet_sales.withColumn("sales_order_year", F.year("order_date"))
    if per_line_amount:
        sold = lines.groupBy("sales_order_year", "sales_territory_key", "sales_amount").agg(
            F.count(F.lit(1)).alias("_lines"))
        per_staff = staff.join(quota, "employee_key")
        joined = sold.join(territory, "sales_territory_key").join(per_staff, "sales_territory_key")
        grouped = joined.groupBy("sales_order_year", "sales_territory_key", "sales_territory_country",
                                 "sales_territory_region", "first_name", "last_name", "sales_amount",
                                 "sales_amount_quota").agg(F.sum(F.col("sales_amount") * F.col("_lines"))
                                                           .alias("_total"))
        out = grouped.withColumn("sales_amount", F.col("_total")).drop("_total")
    else:
        sold = lines.groupBy("sales_order_year", "sales_territory_key").agg(
            from_cents(F.sum(cents("sales_amount"))).alias("sales_amount"))
        per_staff = staff.join(quota.withColumnRenamed("calendar_year", "sales_order_year"), "employee_key")
        out = sold.join(territory, "sales_territory_key").join(
            per_staff, ["sales_territory_key", "sales_order_year"])
    return out.filter(F.col("sales_amount") >= F.col("sales_amount_quota")).select(
        F.col("sales_order_year").cast("int"), "sales_territory_key", "sales_territory_country",
        "sales_territory_region", "first_name", "last_name", "sales_amount", "sales_amount_quota")

