"""Sales jobs on rows made up to be hard: huge orders, versions out of order, ambiguous regions, odd date texts, stopped streams."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tallystar.plans import extracts, finance, rep_history, sales_analysis
from tallystar.sources.finance import FINANCE_SCHEMAS, load_finance, table_path


def write_finance(spark, folder, **tables):
    """A finance source whose tables hold the given rows, or none."""
    for name, schema in FINANCE_SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(table_path(str(folder), name))
    return str(folder)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_companions_of_a_huge_order_count_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(sales_analysis, "BLOCK_PRODUCTS", 4)
    orders = {1: range(30), 2: [3, 4, 4], 3: [7], 4: [4, 3], 5: []}
    lines = spark.createDataFrame([(o, p) for o, ps in orders.items() for p in ps] * 2, "sales_order_id long, product_id long")
    want = Counter(pair for ps in orders.values() for pair in permutations(set(ps), 2))
    assert {(r[0], r[1]): r[2] for r in sales_analysis.product_pairs(lines).collect()} == want


def test_filter_for_no_promotion_reaches_the_scan(spark, data_root):
    lines = load_finance(spark, os.path.join(data_root, "odd")).sales_order_line
    kept = lines.where(sales_analysis.unpromoted())
    assert "PushedFilters: [Or(IsNull(promotion_id),EqualTo(promotion_id,0))]" in plan(kept)
    assert kept.where("promotion_id is null").count() == lines.where("promotion_id is null").count() > 0


def test_reconciliation_notices_lost_fact_rows(spark, data_root, monkeypatch):
    path = os.path.join(data_root, "sf0.001")
    fact = sales_analysis.warehouse.fact_sale_order
    monkeypatch.setattr(sales_analysis.warehouse, "fact_sale_order", lambda *a: fact(*a).limit(5))
    with pytest.raises(ValueError, match="has 5 rows"):
        sales_analysis.order_fact_reconciliation(spark, path)


def test_the_highest_version_known_at_the_time_applies(spark, tmp_path):
    def day(n):
        return dt.datetime(2016, 1, n)

    def person(name):
        return (name, "x", None, None, None, None, None)

    path = write_finance(
        spark, tmp_path, sales_person=[(1, *person("start"))],
        sales_person_change=[(1, 2, day(5), *person("two")), (1, 1, day(9), *person("late one")), (1, 3, day(9), *person(None)),
                             (1, 3, day(9), *person(None)), (2, 1, day(5), *person("new"))],
        sales_order=[(i, "n", when, None, rep, 1) for i, (when, rep) in enumerate(
            [(day(1), 1), (day(5), 1), (day(8), 1), (day(9), 1), (day(1), 2), (day(6), 2), (None, 1), (day(9), None), (day(9), 7)])])
    found = {r.sales_order_id: (r.version, r.first_name) for r in rep_history.orders_with_past_rep(spark, path).collect()}
    assert found == {0: (None, "start"), 1: (2, "two"), 2: (2, "two"), 3: (3, None), 4: (None, None), 5: (1, "new"),
                     6: (None, None), 7: (None, None), 8: (None, None)}
    assert spark.table("orders_with_past_rep").count() == 9


def test_a_market_that_a_rep_covers_twice_is_an_error(spark, tmp_path):
    regions = [(1, 10, 5), (2, 20, 5)]
    order = [(1, "n", None, None, 20, 1)]
    path = write_finance(spark, tmp_path / "one", sales_region=regions, sales_order=order)
    assert [tuple(r) for r in rep_history.misassigned_orders(spark, path).collect()] == [(1, 20, 1, 5, 10, 2)]
    path = write_finance(spark, tmp_path / "two", sales_region=[*regions, (3, 20, 5)], sales_order=order)
    with pytest.raises(Exception, match="more than one row|TOO_MANY_ROWS"):
        rep_history.misassigned_orders(spark, path).collect()


def test_promotions_are_applied_per_row_with_and_without_products_that_have_none(spark, tmp_path):
    path = write_finance(spark, tmp_path, product=[(1, "a")], promotion=[(7, 1, 2016, 0.5), (8, 1, 2016, 0.25), (9, 2, 2015, 0.5)],
                         product_cost=[(1, 1, 5.0, 8.0), (1, 1, 5.0, 8.0), (2, 1, 5.0, None), (2, 2, 5.0, 4.0)])
    promoted = {(1, 1, "a", 8.0, 7, 0.5, 4.0), (1, 1, "a", 8.0, 8, 0.25, 6.0)}
    found = extracts.promotion_price_list(spark, path)
    assert {tuple(r) for r in found.collect()} == promoted | {(2, 1, None, None, None, None, None), (2, 2, None, 4.0, None, None, 4.0)}
    assert "NestedLoop" not in plan(found)
    assert {tuple(r) for r in extracts.promotion_price_list(spark, path, promoted_only=True).collect()} == promoted


def test_pseudonyms_are_name_based_uuids(spark, data_root):
    path = os.path.join(data_root, "odd")
    orders = load_finance(spark, path).sales_order.select("sales_order_id", "sales_person_id").collect()
    space = uuid.UUID(extracts.NAMESPACE)
    want = Counter((str(uuid.uuid5(space, f"sales_order:{o}")), None if p is None else str(uuid.uuid5(space, f"sales_person:{p}")))
                   for o, p in orders)
    assert Counter((r.order_uuid, r.rep_uuid) for r in extracts.pseudonymous_orders(spark, path).collect()) == want


def test_a_stored_shuffle_repeats_for_its_seed(spark, tmp_path):
    rows = spark.range(5000).select(F.col("id"), (F.col("id") * 2).alias("twice"))
    stored = extracts.store_shuffled(rows, "id", 3, str(tmp_path / "a"))
    files = stored.groupBy(F.input_file_name()).agg(F.min("position"), F.max("position"), F.count("*")).collect()
    assert sum(f[3] for f in files) == 5000 and all(f[2] - f[1] + 1 == f[3] for f in files)
    assert len(files) > 1 and max(f[3] for f in files) < 1.5 * 5000 / len(files)
    order = {r.position: r.id for r in stored.collect()}
    assert sorted(order) == list(range(1, 5001)) and sorted(order.values()) == list(range(5000))
    again = extracts.store_shuffled(rows.repartition(3), "id", 3, str(tmp_path / "b"))
    other = extracts.store_shuffled(rows, "id", 4, str(tmp_path / "c"))
    assert {r.position: r.id for r in again.collect()} == order != {r.position: r.id for r in other.collect()}


def test_date_texts_are_read_or_kept_with_the_reason(spark, tmp_path):
    texts = {" 2016-03-09 ": (dt.date(2016, 3, 9), None), "20160309": (dt.date(2016, 3, 9), None), "09/03/2016": (dt.date(2016, 3, 9), None),
             "2016": (dt.date(2016, 1, 1), None), "2016-02-30": (None, "no such day"), "31/04/2016": (None, "no such day"),
             "2016-3-9": (None, "unknown format"), "": (None, "unknown format"), None: (None, "no text"), "9-Mar": (None, "unknown format")}
    delivery = spark.createDataFrame(list(enumerate(texts)), "sales_order_id long, date_text string")
    found = extracts.load_text_dates(delivery, str(tmp_path / "dates"))
    assert {r.date_text: (r.order_date, r.reject_reason) for r in found.collect()} == texts
    assert spark.read.parquet(str(tmp_path / "dates" / "quarantine")).count() == 6


def test_kpi_scores_are_summed_without_lists(spark, data_root):
    found = finance.rep_kpi_rank(spark, os.path.join(data_root, "odd"))
    assert "collect_list" not in plan(found)
