"""Jobs that write tables: source load, warehouse full load, merges and refresh, layouts.

Every table is a :class:`VersionedTable` under one folder; a job never
overwrites what it reads. The ``(spark, source_dir)`` jobs write under a fresh
folder inside the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from dataclasses import dataclass
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystar.operators.mutate import STATUS_COL, UpsertResult, check_unique_source, update_where, upsert
from tallystar.operators.spread import partitioned_joins, task_count
from tallystar.plans import warehouse as wh
from tallystar.session import run_dir
from tallystar.sources.finance import FINANCE_TABLES, Finance, load_finance, read_table
from tallystar.sources.tables import VersionedTable, range_partition, replicate, write_bucketed, \
    write_clustered, write_projection

FACT_BOUNDS = [20000101, 20050101, 20100101, 20150101]
PARTITION_COL = "date_partition"


# --------------------------------------------------------------------------- source load


def load_sources(spark: SparkSession, fin: Finance, path: str) -> DataFrame:
    """Write each source table unchanged as a typed table and reconcile its row count.

    Returns one row per table with the read-back count and the rows whose first
    column is NULL; a count that differs from the source fails the query.
    """
    results = []
    for name in FINANCE_TABLES:
        src = fin.table(name)
        table = VersionedTable(spark, f"{path}/{name}")
        table.overwrite(src)
        back = table.read()
        first = src.columns[0]
        source_rows = src.count()
        count = F.count(F.lit(1))
        results.append(back.agg(
            F.lit(name).alias("table_name"),
            F.when(count == F.lit(source_rows), count)
             .otherwise(F.raise_error(F.lit(f"row count of {name} changed on load")).cast("bigint"))
             .alias("row_count"),
            F.count(F.when(F.col(first).isNull(), 1)).alias("null_key_rows")))
    return reduce(DataFrame.unionByName, results)


def source_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the twelve finance source tables as typed tables and reconcile row counts."""
    return load_sources(spark, load_finance(spark, source_dir), run_dir(spark, "source-load"))


# --------------------------------------------------------------------------- warehouse


@dataclass(frozen=True)
class Warehouse:
    """The warehouse tables under one folder."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> VersionedTable:
        part = PARTITION_COL if name in ("fact_sale_performance", "fact_sale_order") else None
        return VersionedTable(self.spark, f"{self.path}/{name}", part)

    def read(self, name: str) -> DataFrame:
        df = self.table(name).read()
        return df.drop(PARTITION_COL) if PARTITION_COL in df.columns else df

    def read_dates(self, name: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
        """A fact's rows with ``lo <= date_key < hi``; the partition filter prunes folders."""
        df = self.table(name).read()
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("date_key") >= lo) & (F.col(PARTITION_COL) >= range_partition(F.lit(lo), FACT_BOUNDS))
        if hi is not None:
            cond = cond & (F.col("date_key") < hi) & (F.col(PARTITION_COL) <= range_partition(F.lit(hi), FACT_BOUNDS))
        return df.filter(cond).drop(PARTITION_COL)


DIMENSIONS = ["dim_date", "dim_date_observed", "dim_product", "dim_sales_location", "dim_sales_person"]
FACTS = ["fact_sale_performance", "fact_sale_order"]


def with_partition(fact: DataFrame) -> DataFrame:
    return fact.withColumn(PARTITION_COL, range_partition("date_key", FACT_BOUNDS))


def full_load(spark: SparkSession, fin: Finance, path: str) -> DataFrame:
    """Recreate the warehouse at ``path``: calendar and dimensions first, then the facts.

    Each fact is range-partitioned by date key. Returns one row per table with
    its read-back row count and, for facts, the rows whose date key is not in
    the calendar.
    """
    w = Warehouse(spark, path)
    wh.check_dates_in_range(fin.sales_order, "sales_order_date", "2000-01-01", "2030-12-31")
    builders = {
        "dim_date": lambda: wh.calendar(spark, "2000-01-01", "2030-12-31", 6),
        "dim_date_observed": lambda: wh.observed_dates(fin),
        "dim_product": lambda: wh.product_dimension(fin),
        "dim_sales_location": lambda: wh.sales_location_dimension(fin),
        "dim_sales_person": lambda: wh.sales_person_dimension(fin),
        "fact_sale_performance": lambda: with_partition(wh.sale_performance(fin)),
        "fact_sale_order": lambda: with_partition(wh.sale_order(fin)),
    }
    for name in DIMENSIONS + FACTS:
        w.table(name).overwrite(builders[name]())
    return warehouse_counts(w)


def warehouse_counts(w: Warehouse) -> DataFrame:
    """Rows per table and, for facts, rows whose date key is missing from the calendar."""
    calendar = F.broadcast(w.read("dim_date").select("date_key", F.lit(True).alias("_in_calendar")))
    rows = []
    for name in DIMENSIONS + FACTS:
        df = w.read(name)
        if name in FACTS:
            df = df.join(calendar, "date_key", "left")
            orphan = F.count(F.when(F.col("_in_calendar").isNull(), 1))
        else:
            orphan = F.lit(0).cast("bigint")
        rows.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                           orphan.alias("fact_date_orphans")))
    return reduce(DataFrame.unionByName, rows)


def warehouse_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recreate the star-schema warehouse and return row counts per table."""
    return full_load(spark, load_finance(spark, source_dir), run_dir(spark, "warehouse"))


# --------------------------------------------------------------------------- merges

MERGES = {
    # table: (key columns, updated columns, keys where NULL matches NULL)
    "dim_product": (["product_id", "product_name", "promotion_year"], [], ("product_name",)),
    "dim_sales_location": (["region_id", "country_id", "segment_id"], ["country_name", "segment_name"], ()),
    "dim_sales_person": (["sales_person_id"], wh.REP_ATTRIBUTES, ()),
    "fact_sale_performance": (["date_key", "sales_person_id", "region_id"], wh.PERFORMANCE_MEASURES, ()),
    "fact_sale_order": (wh.ORDER_FACT_KEYS, wh.ORDER_MEASURES, ("units_sold", "sale_price")),
}

MERGE_ORDER = ["dim_product", "dim_sales_location", "dim_sales_person", "fact_sale_performance",
               "fact_sale_order"]


def merge_source(fin: Finance, name: str) -> DataFrame:
    """The rows a refresh merges into ``name``, recomputed over all history."""
    return {
        "dim_product": lambda: wh.product_dimension(fin).distinct(),
        "dim_sales_location": lambda: wh.sales_location_dimension(fin),
        "dim_sales_person": lambda: wh.sales_person_dimension(fin),
        "fact_sale_performance": lambda: wh.sale_performance(fin),
        "fact_sale_order": lambda: wh.sale_order(fin),
    }[name]()


def merge_table(target: DataFrame, source: DataFrame, name: str) -> UpsertResult:
    """Merge without a look at the source's keys, which :func:`merge_into` checks in the result."""
    keys, updates, null_safe = MERGES[name]
    return upsert(target, source, keys, updates, check_unique=False, null_safe_keys=null_safe)


def merge_into(w: Warehouse, fin: Finance, name: str) -> DataFrame:
    """Upsert ``name`` from the source and publish a new version; returns its counts.

    The merged rows are written once, with their status, as a version that is
    not yet published. As all columns are keys or updated, two different source
    rows for one key show there as well. Of a fact, only the date partitions
    that hold an inserted or updated row get the new version. A
    table whose key is every column (the product dimension) keeps one row per
    distinct value. The order fact is built with all rows of an order in one
    task, so only the target is shuffled to meet it.
    """
    target, source, table = w.read(name), merge_source(fin, name), w.table(name)
    if not MERGES[name][1]:
        target = target.distinct()
    if name == "fact_sale_order":
        target = target.repartition(task_count(fin.sales_order_line), "sales_order_id")
    with partitioned_joins(w.spark):
        flagged = merge_table(target, source, name).flagged
        version = table.stage(with_partition(flagged) if name in FACTS else flagged)
    merged = table.read_staged(version)
    check_unique_source(merged.filter(F.col(STATUS_COL) != "kept").select(source.columns), MERGES[name][0], task_count(merged))
    if name in FACTS:
        changed = F.col(STATUS_COL).isin("inserted", "updated")
        touched = dict(merged.groupBy(PARTITION_COL).agg(F.max(changed)).collect())
        if any(touched.values()):
            table.publish(version, "part", without=[part for part, is_touched in touched.items() if not is_touched])
    else:
        table.publish(version)
    return UpsertResult(merged).counts.select(
        F.lit(name).alias("table_name"), "inserted", "updated", "unchanged", "kept")


def refresh(w: Warehouse, fin: Finance) -> DataFrame:
    """Run the five merges in order; the calendar is untouched. Returns counts per table."""
    counts = [merge_into(w, fin, name) for name in MERGE_ORDER]
    return reduce(DataFrame.unionByName, [c.checkpoint(eager=True) for c in counts])


def observed_dates_upsert(table: VersionedTable, fin: Finance) -> DataFrame:
    """Upsert the dates seen in the source into ``table`` on ``date_key``; returns the table."""
    source = wh.observed_dates(fin)
    if table.exists():
        merged = upsert(table.read(), source, ["date_key"], ["day", "month", "year"]).merged
        table.overwrite(merged.checkpoint(eager=True))
    else:
        table.overwrite(source)
    return table.read()


def dim_date_observed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar of dates seen in the source: loaded from the dated orders, then upserted with all the source's dates."""
    fin = load_finance(spark, source_dir)
    table = VersionedTable(spark, f"{run_dir(spark, 'observed-dates')}/dim_date_observed")
    orders_only = replace(fin, sales_kpi=fin.sales_kpi.limit(0), promotion=fin.promotion.limit(0))
    observed_dates_upsert(table, orders_only)
    return observed_dates_upsert(table, fin)


def carry_renames(products: VersionedTable, dimension: VersionedTable, old: str, new: str) -> DataFrame:
    """Give products whose name ends in ``old`` the ending ``new``, and the dimension the names of all products.

    ``dimension(product_id, product_name, promotion_year)`` is matched on the
    product id alone: all rows of a product take its current name, a NULL one
    included, and a product without a row gets one without a year. Both tables
    get a new version. Returns the dimension; a second run changes nothing.
    """
    name = F.col("product_name")
    stem = F.left(name, F.length(name) - len(old))
    products.overwrite(update_where(products.read(), name.endswith(old), {"product_name": F.concat(stem, F.lit(new))}))
    source = products.read().filter("product_id IS NOT NULL").select("product_id", "product_name").distinct()
    dimension.overwrite(upsert(dimension.read(), source, ["product_id"], ["product_name"]).merged.distinct())
    return dimension.read()


# --------------------------------------------------------------------------- order lines


def append_missing(path: str, rows: DataFrame, key: str, schema: str | StructType) -> DataFrame:
    """Append the ``rows`` whose ``key`` the Parquet table at ``path`` lacks, each key once; return the whole table.

    The files that the table has stay as they are. A second run appends
    nothing, and a retry only what a stopped run has left out. Values go to the columns of the same name; columns that ``rows`` lacks are NULL.
    """
    stored = rows.sparkSession.read.schema(schema).parquet(path)
    named = rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in stored.schema])
    held = stored.select(F.col(key).alias("_held"))
    new = (named.join(held, F.col(key).eqNullSafe(F.col("_held")), "left_anti")
           .dropDuplicates([key]).checkpoint(eager=True))
    if not new.isEmpty():
        new.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(schema).parquet(path)


def append_reloaded_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the order lines, then append those that only a second delivery has."""
    path = f"{run_dir(spark, 'reloaded-lines')}/sales_order_line"
    lines = read_table(spark, source_dir, "sales_order_line")
    lines.write.parquet(path)
    return append_missing(path, read_table(spark, source_dir, "sales_order_line_reload"), "sales_order_line_id", lines.schema)


def split_lines(fin: Finance, accepted: VersionedTable, rejected: VersionedTable) -> DataFrame:
    """Write the order lines that the warehouse can take to one table and all others, with the reason, to another.

    Repeated deliveries of a line count once. A line is rejected for the first
    that applies: its order is unknown or has no date, its product is unknown,
    or its promotion is given (not NULL or 0) but unknown. Returns both tables
    as one, with a NULL ``reject_reason`` for accepted lines.
    """
    lines = fin.sales_order_line.dropDuplicates(["sales_order_line_id"])
    orders = fin.sales_order.groupBy(F.col("sales_order_id").alias("_order")).agg(F.max("sales_order_date").alias("_date"))
    products = fin.product.select(F.col("product_id").alias("_product")).distinct()
    promotions = fin.promotion.select(F.col("promotion_id").alias("_promotion")).distinct()
    reason = (F.when(F.col("_order").isNull(), "no order").when(F.col("_date").isNull(), "no date")
              .when(F.col("_product").isNull(), "no product")
              .when((F.col("promotion_id") != 0) & F.col("_promotion").isNull(), "no promotion"))
    judged = (lines.join(orders, F.col("sales_order_id") == F.col("_order"), "left")
              .join(products, F.col("product_id") == F.col("_product"), "left")
              .join(promotions, F.col("promotion_id") == F.col("_promotion"), "left")
              .select(*lines.columns, reason.alias("reject_reason")).checkpoint(eager=True))
    accepted.overwrite(judged.filter("reject_reason IS NULL").drop("reject_reason"))
    rejected.overwrite(judged.filter("reject_reason IS NOT NULL"))
    return accepted.read().withColumn("reject_reason", F.lit(None).cast("string")).unionByName(rejected.read())


def clean_line_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines split into those the warehouse can take and those it rejects, with the reason."""
    path = run_dir(spark, "clean-lines")
    return split_lines(load_finance(spark, source_dir), VersionedTable(spark, f"{path}/accepted"),
                       VersionedTable(spark, f"{path}/rejected"))


# --------------------------------------------------------------------------- layouts


def partition_profile(df: DataFrame, table_name: str, bounds: list[int]) -> DataFrame:
    """Per non-empty range partition: bounds, rows and the date-key range."""
    lowers = F.element_at(F.array(*[F.lit(b) for b in bounds]), F.col("partition_number") - 1)
    uppers = F.element_at(F.array(*[F.lit(b) for b in bounds]), F.col("partition_number"))
    per = df.groupBy(F.col(PARTITION_COL).alias("partition_number")).agg(
        F.count(F.lit(1)).alias("row_count"), F.min("date_key").alias("min_key"), F.max("date_key").alias("max_key"))
    return per.select(
        F.lit(table_name).alias("table_name"), F.col("partition_number").cast("int"),
        F.when(F.col("partition_number") > 1, lowers).cast("int").alias("lower_bound"),
        F.when(F.col("partition_number") <= len(bounds), uppers).cast("int").alias("upper_bound"),
        "row_count", F.col("min_key").cast("int"), F.col("max_key").cast("int"))


def fact_range_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write both facts range-partitioned by date key and profile each partition."""
    fin = load_finance(spark, source_dir)
    w = Warehouse(spark, run_dir(spark, "fact-layout"))
    w.table("fact_sale_performance").overwrite(with_partition(wh.sale_performance(fin)))
    w.table("fact_sale_order").overwrite(with_partition(wh.sale_order(fin)))
    return reduce(DataFrame.unionByName, [
        partition_profile(w.table(name).read(), name, FACT_BOUNDS) for name in FACTS])


def line_layouts(spark: SparkSession, fin: Finance, path: str, buckets: int | None = None) -> DataFrame:
    """Clustered, narrow sorted and bucketed copies of the order lines; counts read back.

    There are as many ``buckets`` as the session has shuffle partitions, unless given.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines, orders = fin.sales_order_line, fin.sales_order
    write_clustered(lines, f"{path}/clustered", ["sales_order_id", "sales_order_line_id"])
    write_projection(lines, f"{path}/projection", ["sales_order_id"], ["product_id", "units_sold", "sale_price"])
    tag = path.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    lines_table, orders_table = f"lines_bucketed_{tag}", f"orders_bucketed_{tag}"
    write_bucketed(lines, lines_table, "sales_order_id", buckets, f"{path}/bucketed_lines")
    write_bucketed(orders, orders_table, "sales_order_id", buckets, f"{path}/bucketed_orders")
    copies = {
        "clustered": spark.read.parquet(f"{path}/clustered"),
        "projection": spark.read.parquet(f"{path}/projection"),
        "bucketed_lines": spark.table(lines_table),
        "bucketed_orders": spark.table(orders_table),
    }
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layout"), "row_count")
        for name, df in copies.items()])


def line_storage_layouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store order lines clustered, as a covering projection and bucketed with orders."""
    return line_layouts(spark, load_finance(spark, source_dir), run_dir(spark, "line-layouts"))


def replicate_rows(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """Every order ``n`` times in one written table, with ``copy`` = 1..n."""
    fin = load_finance(spark, source_dir)
    table = VersionedTable(spark, f"{run_dir(spark, 'replicate')}/sales_order_copies")
    table.overwrite(replicate(fin.sales_order, n))
    return table.read()


def merge_upsert(spark: SparkSession, source_dir: str, version: int = 1) -> DataFrame:
    """Upsert one version of the rep change feed into the rep table on the rep id.

    Replayed copies collapse to one row; two different rows for one rep fail the job.
    """
    fin = load_finance(spark, source_dir)
    changes = (fin.sales_person_change.filter(F.col("version") == version)
               .select("sales_person_id", *wh.REP_ATTRIBUTES).distinct())
    return upsert(fin.sales_person, changes, ["sales_person_id"], wh.REP_ATTRIBUTES).merged
