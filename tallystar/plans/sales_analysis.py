"""Sales analyses on the order lines: companions, restated months, missed promotions, classes, discounts, reconciliation.

A line that was delivered more than once counts once wherever a report says so;
its copies are told by the line id. Amounts are summed in integer cents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.columns import cents, exact_ratio, from_cents, ratio
from tallystar.operators.numbering import with_running_total
from tallystar.operators.relational import top_n
from tallystar.operators.spread import join_lookup, task_count, tasks_for
from tallystar.plans import warehouse
from tallystar.session import run_dir, shared_dir
from tallystar.sources.finance import Finance, load_finance
from tallystar.sources.tables import CODEC

BLOCK_PRODUCTS = 512


def distinct_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Each order line once, with ``columns``."""
    return lines.select("sales_order_line_id", *columns).dropDuplicates(["sales_order_line_id"])


def total_sales(price: str = "sale_price") -> Column:
    """The summed cents of a group; 0 if it has no prices."""
    return F.coalesce(F.sum(cents(price)), F.lit(0))


def unpromoted() -> Column:
    """The line names no promotion: its id is NULL or 0. The scan takes this filter."""
    return F.col("promotion_id").isNull() | (F.col("promotion_id") == 0)


def stored_baskets(lines: DataFrame) -> DataFrame:
    """``(sales_order_id, product_id, products)``: each product of an order once, with the order's number of products.

    They are stored, since pairs need them several times.
    """
    path = f"{run_dir(lines.sparkSession, 'baskets')}/held"
    held = lines.select("sales_order_id", "product_id").repartition(task_count(lines), "sales_order_id").distinct()
    (held.withColumn("products", F.count("*").over(Window.partitionBy("sales_order_id")))
     .write.option("compression", CODEC).parquet(path))
    return lines.sparkSession.read.parquet(path)


def product_pairs(lines: DataFrame) -> DataFrame:
    """``(product_id, companion_id, shared_orders)`` for both directions of every pair that some order holds."""
    return basket_pairs(stored_baskets(lines))


def basket_pairs(baskets: DataFrame) -> DataFrame:
    """The pairs of :func:`product_pairs`, with all pairs of a product in one task.

    The products of a large order are dealt to blocks, and each pair of blocks is
    joined on its own, so an order with very many products is spread over tasks.
    The number of tasks follows the number of pairs.
    """
    several = baskets.where("sales_order_id IS NOT NULL AND products > 1")
    found = several.agg(F.sum(F.col("products") - 1)).first()[0] or 0  # each pair twice
    tasks = tasks_for(baskets.sparkSession, found // 2)
    blocks = F.ceil(F.col("products") / BLOCK_PRODUCTS).cast("int")
    dealt = several.select(
        "sales_order_id", "product_id", F.pmod(F.xxhash64("product_id"), blocks).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    one = dealt.select("sales_order_id", F.col("own").alias("i"), F.col("other").alias("j"), F.col("product_id").alias("a"))
    two = dealt.select("sales_order_id", F.col("other").alias("i"), F.col("own").alias("j"), F.col("product_id").alias("b"))
    cell = ["sales_order_id", "i", "j"]
    pairs = one.repartition(tasks, *cell).join(two.repartition(tasks, *cell), cell).where("a < b").select("a", "b")
    counted = pairs.repartition(tasks, "a", "b").groupBy("a", "b").agg(F.count("*").alias("shared_orders"))
    both = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("companion_id")),
                             F.struct(F.col("b").alias("product_id"), F.col("a").alias("companion_id"))))
    return counted.select(both.alias("pair"), "shared_orders").select("pair.*", "shared_orders").repartition(tasks, "product_id")


def companion_products(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """For each product the ``n`` products most often sold in the same order, smaller ids first among equals."""
    baskets = stored_baskets(load_finance(spark, source_dir).sales_order_line)
    best = top_n(basket_pairs(baskets), [F.desc("shared_orders"), F.asc("companion_id")], n, ["product_id"],
                 rank_col="companion_rank")
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    return best.join(orders, "product_id").select(
        "product_id", "companion_rank", "companion_id", "shared_orders",
        (F.col("shared_orders") / F.col("orders")).alias("order_share"))


def restated_monthly_sales(spark: SparkSession, source_dir: str, close_days: int = 5) -> DataFrame:
    """Monthly sales per market as known ``close_days`` days after the month's end, and with lines entered later."""
    fin = load_finance(spark, source_dir)
    month = F.trunc("sales_order_date", "month")
    orders = fin.sales_order.where("sales_order_date is not null").join(fin.sales_region, "sales_region_id").select(
        "sales_order_id", month.alias("month_start"), "region_id")
    late = F.col("entered_at") >= F.date_add(F.add_months("month_start", 1), close_days).cast("timestamp_ntz")
    lines = distinct_lines(fin.sales_order_line, "sales_order_id", "sale_price", "entered_at")
    months = lines.join(orders, "sales_order_id").withColumn("late", late).groupBy("month_start", "region_id").agg(
        F.coalesce(F.sum(F.when(~F.col("late"), cents("sale_price"))), F.lit(0)).alias("closed"),
        F.coalesce(F.sum(F.when(F.col("late"), cents("sale_price"))), F.lit(0)).alias("late"),
        F.count_if("late").alias("late_lines"), F.max("entered_at").alias("last_entered_at"))
    return months.select("month_start", "region_id", from_cents("closed").alias("closed_sales"),
                         from_cents("late").alias("late_sales"), from_cents(F.col("closed") + F.col("late")).alias("restated_sales"),
                         "late_lines", "last_entered_at")


def missed_promotions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products sold without a promotion in a year in which they had one, with the best discount and the sales concerned.

    Lines are summed per product and year before they meet the promotions, so several promotions multiply nothing.
    """
    fin = load_finance(spark, source_dir)
    orders = fin.sales_order.where("sales_order_date is not null").select(
        "sales_order_id", F.year("sales_order_date").alias("sales_year"))
    lines = distinct_lines(fin.sales_order_line, "sales_order_id", "product_id", "sale_price", "promotion_id")
    years = lines.join(orders, "sales_order_id").groupBy("product_id", "sales_year").agg(
        F.count("*").alias("all_lines"), F.count_if(unpromoted()).alias("unpromoted_lines"),
        F.coalesce(F.sum(F.when(unpromoted(), cents("sale_price"))), F.lit(0)).alias("sales")).where("unpromoted_lines > 0")
    offers = fin.promotion.groupBy("product_id", F.col("promotion_year").alias("sales_year")).agg(
        F.max("discount").alias("best_discount"))
    return years.join(offers, ["product_id", "sales_year"]).select(
        "product_id", "sales_year", "best_discount", "all_lines", "unpromoted_lines", from_cents("sales").alias("unpromoted_sales"))


def product_sales_classes(spark: SparkSession, source_dir: str, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """Products by sales, best first, in classes A, B and C by the share of all sales that the better ones reach.

    A product is in class A while those before it hold less than ``a_share`` of
    all sales, and in B below ``b_share``. Shares are NULL if nothing was sold.
    """
    lines = distinct_lines(load_finance(spark, source_dir).sales_order_line, "product_id", "sale_price")
    sales = lines.groupBy("product_id").agg(total_sales().alias("sales"))
    ranked, total = with_running_total(sales, [F.desc("sales"), F.asc("product_id")], "sales", "reached", "sales_rank")
    before = F.when(F.lit(total) != 0, exact_ratio(F.col("reached") - F.col("sales"), F.lit(total or 1)))
    return ranked.select(
        "product_id", from_cents("sales").alias("sales"), "sales_rank",
        F.when(F.lit(total) != 0, exact_ratio("reached", F.lit(total or 1))).alias("cumulative_share"),
        F.when(before < a_share, "A").when(before < b_share, "B").otherwise("C").alias("sales_class"))


def unpromoted_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discount off the list price that each rep gave per year on lines without a promotion.

    The list price is the largest of a product in the country of the order's
    market. Orders without a rep form a group of their own.
    """
    fin = load_finance(spark, source_dir)
    countries = fin.sales_region.join(F.broadcast(fin.market), "region_id").select("sales_region_id", "country_id")
    orders = fin.sales_order.where("sales_order_date is not null").join(countries, "sales_region_id").select(
        "sales_order_id", "sales_person_id", F.year("sales_order_date").alias("sales_year"), "country_id")
    prices = fin.product_cost.groupBy("product_id", "country_id").agg(F.max("rrp").alias("rrp")).where("rrp is not null")
    sold = fin.sales_order_line.where(unpromoted() & F.col("units_sold").isNotNull() & F.col("sale_price").isNotNull())
    lines = distinct_lines(sold, "sales_order_id", "product_id", "units_sold", "sale_price")
    given = lines.join(orders, "sales_order_id").join(prices, ["product_id", "country_id"]).groupBy(
        "sales_person_id", "sales_year").agg(
        F.count("*").alias("line_count"), F.sum(cents("rrp") * F.col("units_sold")).alias("listed"), total_sales().alias("sales"))
    return given.select(
        "sales_person_id", "sales_year", "line_count", from_cents("listed").alias("list_value"),
        from_cents("sales").alias("sales"), ratio(F.col("listed") - F.col("sales"), "listed").alias("percentage_discount"))


def fact_outcomes(fin: Finance) -> DataFrame:
    """``(sales_year, outcome, line_count, sales)``: what becomes of every delivered order line in the order fact.

    Lines are dealt to tasks whose number follows theirs, a frequent product to several.
    """
    tasks = task_count(fin.sales_order_line)
    regions = fin.sales_region.select("sales_region_id", F.col("sales_person_id").alias("region_rep"), F.lit(True).alias("listed"))
    orders = fin.sales_order.join(regions, "sales_region_id", "left").select(
        "sales_order_id", F.lit(True).alias("known"), "sales_order_date", "listed", "sales_person_id", "region_rep")
    costed = fin.product_cost.select("product_id", F.lit(True).alias("costed")).distinct()
    keys = ["sales_order_id", "product_id", "units_sold", "sale_price"]
    # equal lines share their outcome, so they are counted before they meet their order
    lines = (join_lookup(fin.sales_order_line.select(*keys), costed, "product_id", "sales_order_id", tasks, how="left")
             .repartition(tasks, "sales_order_id").groupBy(*keys, "costed").agg(F.count("*").alias("n"))
             .join(orders.repartition(tasks, "sales_order_id"), "sales_order_id", "left"))
    lost = (F.when(F.col("known").isNull(), "no order").when(F.col("sales_order_date").isNull(), "no date")
            .when(F.col("listed").isNull(), "no sales region").when(F.col("sales_person_id").isNull(), "no rep")
            .when(~F.col("sales_person_id").eqNullSafe(F.col("region_rep")), "other rep").when(F.col("costed").isNull(), "no cost"))

    def part(outcome: Column | str, n: Column) -> Column:
        return F.struct((F.lit(outcome) if isinstance(outcome, str) else outcome).alias("outcome"), n.alias("n"))

    parts = F.when(lost.isNotNull(), F.array(part(lost, F.col("n")))).otherwise(
        F.array(part("loaded", F.lit(1).cast("long")), part("repeated", F.col("n") - 1)))
    return lines.select(F.year("sales_order_date").alias("sales_year"), "sale_price", F.explode(parts).alias("part")).where(
        "part.n > 0").groupBy("sales_year", "part.outcome").agg(
        F.sum("part.n").alias("line_count"), F.coalesce(F.sum(cents("sale_price") * F.col("part.n")), F.lit(0)).alias("sales")).select(
        "sales_year", "outcome", "line_count", from_cents("sales").alias("sales"))


def order_fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many order lines and which sales reach the order fact each year, and why the others don't.

    Raises ValueError if the order fact has another number of rows than lines were found to reach it.
    """
    shared_dir(spark)
    outcomes = fact_outcomes(load_finance(spark, source_dir)).checkpoint()  # a row per year and outcome
    loaded = outcomes.where("outcome = 'loaded'").agg(F.sum("line_count")).first()[0] or 0
    rows = warehouse.fact_sale_order(spark, source_dir).count()
    if loaded != rows:
        raise ValueError(f"{loaded} order lines should have reached the order fact, which has {rows} rows")
    return outcomes
