"""Physical plans: filters reach the scan, no Python runs per row, layouts avoid shuffles."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallystar.plans import finance, loading
from tallystar.plans.finance import margin_per_order
from tallystar.plans.warehouse import sale_order
from tallystar.sources.finance import load_finance
from tallystar.sources.tables import VersionedTable


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_use_no_python_and_prune_columns(spark, data_root):
    df = finance.order_margin(spark, os.path.join(data_root, "sf0.001"))
    text = plan(df)
    assert "Python" not in text and "BatchEvalPython" not in text
    assert "entered_at" not in text


def test_fixed_tables_are_broadcast(spark, data_root):
    df = finance.country_segment_profit(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    assert "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_layout_joins_without_a_shuffle(spark, data_root, tmp_path):
    fin = load_finance(spark, os.path.join(data_root, "sf0.001"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = str(tmp_path / "layouts-x")
        loading.line_layouts(spark, fin, out, buckets=4).collect()
        tag = "layouts_x"
        joined = spark.table(f"lines_bucketed_{tag}").join(spark.table(f"orders_bucketed_{tag}"), "sales_order_id")
        text = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in text and "Exchange" not in text
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_range_partitions_are_pruned_and_replaced_alone(spark, tmp_path):
    df = spark.range(0, 100).select((F.col("id") % 4 + 1).cast("int").alias("p"), F.col("id").alias("v"))
    table = VersionedTable(spark, str(tmp_path / "t"), "p")
    table.overwrite(df)
    table.replace_partitions(df.filter("p = 2").withColumn("v", F.col("v") + 1000))
    back = table.read()
    assert back.count() == 100
    assert back.filter("p = 2").agg(F.min("v")).first()[0] >= 1000
    assert back.filter("p = 1").agg(F.max("v")).first()[0] < 1000
    text = plan(back.filter("p = 3"))
    assert "PartitionFilters: [isnotnull(p" in text


def test_warehouse_facts_read_by_date_range(spark, data_root, tmp_path):
    fin = load_finance(spark, os.path.join(data_root, "sf0.001"))
    w = loading.Warehouse(spark, str(tmp_path / "wh"))
    w.table("fact_sale_order").overwrite(loading.with_partition(sale_order(fin)))
    part = w.read_dates("fact_sale_order", 20160101, 20170101)
    assert part.filter((F.col("date_key") < 20160101) | (F.col("date_key") >= 20170101)).count() == 0
    assert "PartitionFilters: []" not in plan(part) and "PartitionFilters: [" in plan(part)


def test_hot_product_is_split_in_the_cost_join(spark, data_root):
    low = {"autoBroadcastJoinThreshold": "-1", "adaptive.coalescePartitions.enabled": "false",
           "adaptive.advisoryPartitionSizeInBytes": "1k",
           "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "adaptive.skewJoin.skewedPartitionFactor": "1.1"}
    fin = load_finance(spark, os.path.join(data_root, "sf0.01"))
    before = {k: spark.conf.get(f"spark.sql.{k}") for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(f"spark.sql.{k}", v)
        out = margin_per_order(fin, fin.sales_order)
        out.collect()
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(f"spark.sql.{k}", v)
