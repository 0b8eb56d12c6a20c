"""Sales reps as they were: every past state with its time, orders read with it, and orders booked on another's region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.session import run_dir
from tallystar.sources.finance import Finance, load_finance

ATTRIBUTES = ["first_name", "last_name", "gender", "hire_date", "day_of_birth", "days_of_leave", "days_of_sick_leave"]
ORDERS_VIEW = "orders_with_past_rep"


def rep_records(fin: Finance) -> DataFrame:
    """All records of all reps: the starting one without a version or time, and each version of the feed once."""
    start = fin.sales_person.select("sales_person_id", F.lit(None).cast("bigint").alias("version"), *ATTRIBUTES,
                                    F.lit(None).cast("timestamp_ntz").alias("valid_from"))
    changes = fin.sales_person_change.dropDuplicates(["sales_person_id", "version"]).select(
        "sales_person_id", "version", *ATTRIBUTES, F.col("changed_at").alias("valid_from"))
    return start.union(changes)


def sales_person_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every past state of each rep, in the order of versions, as a table and return it.

    A state lasts until the next version's time; the last one is current.
    """
    following = Window.partitionBy("sales_person_id").orderBy(F.asc_nulls_first("version"))
    history = rep_records(load_finance(spark, source_dir)).withColumns({
        "valid_to": F.lead("valid_from").over(following),
        "is_current": F.lead(F.lit(False), 1, True).over(following)})
    path = run_dir(spark, "sales-person-history")
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def states_in_time(fin: Finance) -> DataFrame:
    """The record that applied to each rep in each span ``since <= t < until``: the highest version known by then.

    A version that arrives after a higher one never applies. Open ends are NULL.
    """
    by_time = Window.partitionBy("sales_person_id").orderBy(F.asc_nulls_first("valid_from"), F.asc_nulls_first("version"))
    highest = F.max(F.coalesce("version", F.lit(-1))).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    applied = rep_records(fin).withColumn("highest", highest).where(
        "highest is null or coalesce(version, -1) > highest").withColumnRenamed("valid_from", "since")
    return applied.withColumn("until", F.lead("since").over(
        Window.partitionBy("sales_person_id").orderBy(F.asc_nulls_first("since"), F.asc_nulls_first("version")))).drop("highest")


def orders_with_past_rep(spark: SparkSession, source_dir: str) -> DataFrame:
    """All orders with their rep's attributes at the time of the order, published as the view ``orders_with_past_rep``.

    Without a date, a rep or a record of that time, the attributes are NULL.
    """
    fin = load_finance(spark, source_dir)
    orders, states = fin.sales_order.alias("o"), states_in_time(fin).alias("s")
    same = F.expr("""o.sales_person_id = s.sales_person_id and o.sales_order_date is not null
        and (s.since is null or s.since <= o.sales_order_date) and (s.until is null or o.sales_order_date < s.until)""")
    joined = orders.join(states, same, "left").select(
        "o.sales_order_id", "o.sales_order_date", "o.sales_person_id", "s.version", *(f"s.{c}" for c in ATTRIBUTES))
    joined.createOrReplaceTempView(ORDERS_VIEW)
    return spark.sql("SELECT * FROM IDENTIFIER(:view)", args={"view": ORDERS_VIEW})


def misassigned_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders booked on another rep's sales region, with the one that their own rep has in the same market.

    That one is looked up per order by a correlated scalar subquery: it is NULL
    where the rep doesn't cover the market, and the query fails where there are several.
    """
    fin = load_finance(spark, source_dir)
    return spark.sql("""
        SELECT o.sales_order_id, o.sales_person_id, o.sales_region_id, r.region_id, r.sales_person_id AS region_person_id,
               (SELECT own.sales_region_id FROM {regions} own
                WHERE own.sales_person_id = o.sales_person_id AND own.region_id = r.region_id) AS right_sales_region_id
        FROM {orders} o JOIN {regions} r ON r.sales_region_id = o.sales_region_id
        WHERE o.sales_person_id IS NOT NULL AND NOT o.sales_person_id <=> r.sales_person_id""",
                     orders=fin.sales_order, regions=fin.sales_region)
