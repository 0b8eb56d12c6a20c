"""Tables made for others: price lists, pseudonymous orders, orders in random order, and dates that arrive as text."""

from __future__ import annotations

from uuid import UUID

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.columns import cents, from_cents
from tallystar.operators.numbering import with_row_number
from tallystar.operators.relational import seeded_order
from tallystar.plans.sales_analysis import distinct_lines
from tallystar.session import run_dir
from tallystar.sources.finance import load_finance

NAMESPACE = "6ba7b811-9dad-11d1-80b4-00c04fd430c8"


def define_promotions_in(promotion: DataFrame) -> None:
    """Define ``promotions_in(product, year)`` in the session: a table function with a product's promotions of a year."""
    promotion.createOrReplaceTempView("offered_promotions")
    promotion.sparkSession.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION promotions_in(product BIGINT, year INT)
        RETURNS TABLE (promotion_id BIGINT, discount DOUBLE)
        RETURN SELECT p.promotion_id, p.discount FROM offered_promotions p
               WHERE p.product_id = promotions_in.product AND p.promotion_year = promotions_in.year""")


def promotion_price_list(spark: SparkSession, source_dir: str, year: int = 2016, promoted_only: bool = False) -> DataFrame:
    """Every product's list price in every country, and its price under each promotion of the year.

    Products without a promotion keep one row for each country, unless
    ``promoted_only``. The promotions come from a table function that is applied to each row.
    """
    fin = load_finance(spark, source_dir)
    define_promotions_in(fin.promotion)
    prices = fin.product_cost.groupBy("product_id", "country_id").agg(F.max("rrp").alias("rrp"))
    join = "JOIN" if promoted_only else "LEFT JOIN"
    return spark.sql(f"""
        SELECT c.product_id, c.country_id, n.product_name, c.rrp, o.promotion_id, o.discount,
               c.rrp * (1 - coalesce(o.discount, 0)) AS offer_price
        FROM {{prices}} c LEFT JOIN {{names}} n ON n.product_id = c.product_id
        {join} LATERAL promotions_in(c.product_id, :year) o""", args={"year": year}, prices=prices, names=fin.product)


def name_uuid(name: Column, namespace: str = NAMESPACE) -> Column:
    """The name-based UUID (version 5) of a text: equal names give equal ids, in every run."""
    digest = F.sha1(F.concat(F.unhex(F.lit(UUID(namespace).hex)), name.cast("binary")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.concat(F.lit("5"), F.substring(digest, 14, 3)),
                       F.concat(variant, F.substring(digest, 18, 3)), F.substring(digest, 21, 12))


def pseudonymous_orders(spark: SparkSession, source_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Orders with lasting pseudonyms in place of the ids of orders and reps, their market, day and sales."""
    fin = load_finance(spark, source_dir)

    def pseudonym(kind: str, key: str) -> Column:
        return F.when(F.col(key).isNotNull(), name_uuid(F.concat(F.lit(f"{kind}:"), F.col(key).cast("string")), namespace))

    sales = distinct_lines(fin.sales_order_line, "sales_order_id", "sale_price").groupBy("sales_order_id").agg(
        F.sum(cents("sale_price")).alias("sales"))
    regions = fin.sales_region.select("sales_region_id", "region_id")
    return fin.sales_order.join(regions, "sales_region_id", "left").join(sales, "sales_order_id", "left").select(
        pseudonym("sales_order", "sales_order_id").alias("order_uuid"), pseudonym("sales_person", "sales_person_id").alias("rep_uuid"),
        F.to_date("sales_order_date").alias("order_day"), "region_id", from_cents(F.coalesce("sales", F.lit(0))).alias("sales"))


def store_shuffled(rows: DataFrame, key: str, seed: int, path: str) -> DataFrame:
    """Store ``rows`` in an order that follows from ``seed`` and the unique ``key`` alone, and return them with ``position``.

    Every file holds one unbroken range of positions, and all about as many.
    """
    placed = with_row_number(rows, [seeded_order(key, seed), F.col(key)], "position").select("position", *rows.columns)
    placed.write.parquet(path)
    return rows.sparkSession.read.schema(placed.schema).parquet(path)


def random_shuffle(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """All orders, stored in random order, the same for a seed."""
    return store_shuffled(load_finance(spark, source_dir).sales_order, "sales_order_id", seed, run_dir(spark, "shuffled-orders"))


def parsed_date(text: Column) -> tuple[Column, Column]:
    """The date that a text names, and why it names none.

    Read are 2016-03-09, 20160309, 09/03/2016 (day first) and 2016 (1 January), with blanks around them.
    """
    trimmed = F.trim(text)
    forms = {r"^(\d{4})-(\d{2})-(\d{2})$": "$1-$2-$3", r"^(\d{4})(\d{2})(\d{2})$": "$1-$2-$3",
             r"^(\d{2})/(\d{2})/(\d{4})$": "$3-$2-$1", r"^(\d{4})$": "$1-01-01"}
    written = F.coalesce(*(F.when(trimmed.rlike(form), F.regexp_replace(trimmed, form, order)) for form, order in forms.items()))
    day = written.try_cast("date")
    return day, (F.when(text.isNull(), "no text").when(written.isNull(), "unknown format").when(day.isNull(), "no such day"))


def load_text_dates(delivery: DataFrame, path: str) -> DataFrame:
    """Read the dates of ``delivery(sales_order_id, date_text)`` into a typed table and quarantine the rest with the reason.

    Both tables lie under ``path``. Returns the rows of both; no text stops the load.
    """
    day, reason = parsed_date(F.col("date_text"))
    judged = delivery.select("sales_order_id", "date_text", day.alias("order_date"), reason.alias("reject_reason"))
    tables = {"dates": judged.where("reject_reason is null"), "quarantine": judged.where("reject_reason is not null")}
    for name, rows in tables.items():
        rows.write.parquet(f"{path}/{name}")
    dates, quarantine = (delivery.sparkSession.read.schema(judged.schema).parquet(f"{path}/{name}") for name in tables)
    return dates.union(quarantine)
