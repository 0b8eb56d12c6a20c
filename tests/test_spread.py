"""Joins dealt to even tasks, and the order fact that is built on them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallystar.operators.mutate import check_unique_source
from tallystar.operators.spread import join_lookup
from tallystar.plans import finance, loading, sales_analysis, warehouse
from tallystar.plans.warehouse import fact_sale_order, sale_performance
from tallystar.session import shared_dir
from tallystar.sources.finance import load_finance
from tallystar.sources.tables import replicate


def shuffles_by_count(df) -> int:
    """Shuffles whose number of tasks the job sets, since it follows the number of rows."""
    return df._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM")


def test_frequent_key_is_dealt_to_several_tasks(spark):
    rows = spark.range(1000).select(F.col("id").alias("order"), F.when(F.col("id") < 900, 1).otherwise(F.col("id")).alias("product"))
    lookup = spark.range(950).select(F.col("id").alias("product"), (F.col("id") * 2).alias("cost"))
    joined = join_lookup(rows, lookup, "product", "order", 8, rows_per_task=100)
    assert joined.exceptAll(rows.join(lookup, "product").select(joined.columns)).isEmpty()
    assert joined.count() == 950
    assert max(r["n"] for r in joined.where("product = 1").groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()) < 900


def test_order_fact_reads_the_lines_once(spark, data_root):
    plan = fact_sale_order(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sales_order_line_id") == 1


def test_equal_source_rows_are_not_ambiguous(spark):
    check_unique_source(spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k int, v string"), ["k"])


def test_copies_of_one_partition_are_made_in_many_tasks(spark):
    copies = replicate(spark.range(1000).coalesce(1), 3)
    assert copies.count() == 3000
    assert copies.select(F.spark_partition_id()).distinct().count() == 8


def test_left_join_keeps_rows_of_a_frequent_key_without_a_match(spark):
    rows = spark.range(1000).select(F.col("id").alias("order"), (F.col("id") % 2).alias("product"))
    lookup = spark.createDataFrame([(1, 5)], "product long, cost long")
    joined = join_lookup(rows, lookup, "product", "order", 8, rows_per_task=100, how="left", counted=rows)
    assert {(r[0], r[1]): r[2] for r in joined.groupBy("product", "cost").count().collect()} == {(0, None): 500, (1, 5): 500}


def test_tasks_of_companions_follow_the_pairs(spark, data_root):
    assert shuffles_by_count(sales_analysis.companion_products(spark, os.path.join(data_root, "sf0.001"))) >= 4


def test_tasks_of_promotion_counts_follow_the_lines(spark, data_root):
    assert shuffles_by_count(finance.product_promotion_counts(spark, os.path.join(data_root, "sf0.001"))) >= 4


def test_tasks_of_the_reconciliation_follow_the_lines(spark, data_root):
    assert shuffles_by_count(sales_analysis.fact_outcomes(load_finance(spark, os.path.join(data_root, "sf0.001")))) >= 4


def test_merge_writes_its_rows_once_and_replaces_only_changed_date_ranges(spark, data_root, tmp_path):
    fin, w, name = load_finance(spark, os.path.join(data_root, "sf0.001")), loading.Warehouse(spark, str(tmp_path)), "fact_sale_performance"
    built = sale_performance(fin)
    w.table(name).overwrite(loading.with_partition(built.where("date_key < 20150101 or region_id % 2 = 0")))
    folders = os.listdir(shared_dir(spark))
    counts = loading.merge_into(w, fin, name).first()
    assert os.listdir(shared_dir(spark)) == folders
    assert counts["inserted"] > 0 and counts["unchanged"] > 0 and counts["updated"] == counts["kept"] == 0
    merged = w.table(name).read()
    assert {tuple(f.split("/")[-3:-1]) for f in merged.inputFiles()} == {("date_partition=4", "version=1"), ("date_partition=5", "version=2")}
    assert w.read(name).columns == built.columns
    assert w.read(name).exceptAll(built).isEmpty() and built.exceptAll(w.read(name)).isEmpty()


def test_monthly_rows_of_the_performance_fact_are_dealt_to_many_tasks(spark, data_root, monkeypatch):
    monkeypatch.setattr(warehouse, "ROWS_PER_TASK", 1200)
    fact = sale_performance(load_finance(spark, os.path.join(data_root, "sf0.01")))
    rows = [r["count"] for r in fact.groupBy(F.spark_partition_id()).count().collect()]
    assert max(rows) < sum(rows) / 2
