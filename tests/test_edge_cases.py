"""Hand-built inputs for the rules that the large tables do not pin down."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallystar.functions.columns import percent, round_half_away
from tallystar.functions.dates import week_of_year_sunday, years_since
from tallystar.operators.mutate import AmbiguousSourceError, upsert, update_where
from tallystar.operators.numbering import with_dense_rank, with_rank, with_row_number
from tallystar.operators.relational import apply_top, dedupe, nth_highest, sample_n, top_n
from tallystar.plans.finance import margin_per_order, market_profit
from tallystar.plans.loading import append_missing, carry_renames
from tallystar.plans.market_reports import unit_stats
from tallystar.plans.warehouse import calendar
from tallystar.sources import tables
from tallystar.sources.finance import FINANCE_SCHEMAS, Finance
from tallystar.sources.tables import VersionedTable

# Staff made up for the test: id, team, pay.
STAFF = [(21, "north", 60), (22, "south", 80), (23, "north", 90), (24, "west", 60), (25, "south", 60),
         (26, "west", 70), (27, "south", 80), (28, "north", 50)]


def finance_of(spark, **rows) -> Finance:
    """A finance model from literal rows; tables not given are empty."""
    return Finance(**{name: spark.createDataFrame(rows.get(name, []), schema)
                      for name, schema in FINANCE_SCHEMAS.items()})


def one_line_order(spark, cost_rows):
    ts = dt.datetime(2016, 3, 1, 10, 0)
    return finance_of(
        spark,
        country=[(1, "Norland"), (2, "Sudavia")], segment=[(1, "Retail")],
        market=[(11, 1, 1)], sales_person=[(7, "Ann", "Lee", "F", None, None, 0, 0)],
        sales_region=[(100, 7, 11)],
        product_cost=cost_rows,
        sales_order=[(1, "SO1", ts, dt.date(2016, 3, 1), 7, 100)],
        sales_order_line=[(10, 1, 5, 2, 180.0, 0, ts)])


def test_order_margin_cost_by_product_repeats_each_country(spark):
    fin = one_line_order(spark, [(5, 1, 50.0, 100.0), (5, 2, 70.0, 100.0)])
    row = margin_per_order(fin, fin.sales_order).first()
    assert (row.total_sales_price, row.total_cost, row.total_rrp, row.total_items) == (360.0, 240.0, 400.0, 4)
    assert (row.margin, row.percentage_discount, row.unique_items) == (0.33, 0.10, 1)


def test_matched_profit_costs_the_line_once(spark):
    fin = one_line_order(spark, [(5, 1, 50.0, 100.0), (5, 2, 70.0, 100.0)])
    row = market_profit(fin, "product_country", per_unit=True).first()
    assert (row.total_sale, row.gross_profit) == (180.0, 80.0)


def test_free_order_has_zero_margin_and_full_discount(spark):
    fin = one_line_order(spark, [(5, 1, 50.0, 100.0)])
    fin = Finance(**{**fin.__dict__, "sales_order_line": fin.sales_order_line.withColumn("sale_price", F.lit(0.0))})
    row = margin_per_order(fin, fin.sales_order).first()
    assert (row.margin, row.percentage_discount) == (0.0, 1.0)


def test_attainment_worked_example(spark):
    df = spark.createDataFrame([(110000.0, 100000.0), (5.0, 0.0), (5.0, None)], "s double, k double")
    assert [r.p for r in df.select(percent("s", "k").alias("p")).collect()] == [110.0, None, None]


def test_rounding_halves_away_from_zero(spark):
    df = spark.createDataFrame([(0.125,), (-0.125,), (2.675,), (-0.001,)], "x double")
    assert [r.r for r in df.select(round_half_away("x", 2).alias("r")).collect()] == [0.13, -0.13, 2.68, 0.0]


def test_upsert_source_null_overwrites_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    once = upsert(target, source, ["k"]).merged
    assert sorted(once.collect()) == [(1, "a"), (2, None), (3, "c")]
    twice = upsert(once, source, ["k"])
    assert sorted(twice.merged.collect()) == sorted(once.collect())
    counts = twice.counts.first()
    assert (counts.inserted, counts.updated, counts.unchanged, counts.kept) == (0, 0, 2, 1)


def test_upsert_null_keys_never_match(spark):
    target = spark.createDataFrame([(None, "a")], "k int, v string")
    source = spark.createDataFrame([(None, "b")], "k int, v string")
    assert sorted(upsert(target, source, ["k"]).merged.collect(), key=str) == sorted(
        [(None, "a"), (None, "b")], key=str)


def test_upsert_rejects_two_source_rows_for_one_key(spark):
    target = spark.createDataFrame([(2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, "x"), (2, "y")], "k int, v string")
    with pytest.raises(AmbiguousSourceError):
        upsert(target, source, ["k"])


def test_update_where_leaves_null_conditions_alone(spark):
    df = spark.createDataFrame([(1, 5), (None, 6)], "a int, b int")
    out = update_where(df, F.col("a") == 1, {"b": F.lit(0)})
    assert sorted(out.collect(), key=str) == sorted([(1, 0), (None, 6)], key=str)


def test_global_numbering_is_consecutive_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("v")).repartition(13)
    rows = with_row_number(df, ["v"], "n", start=1, step=1, num_partitions=7).collect()
    assert sorted(r.n for r in rows) == list(range(1, 5001))
    assert all(r.n == r.v + 1 for r in rows)


def test_rank_and_dense_rank_on_ties(spark):
    df = spark.createDataFrame(STAFF, "id int, team string, pay int")
    ranked = with_rank(df, "pay", ["id"], "r").collect()
    assert sorted(r.r for r in ranked) == [1, 2, 2, 4, 5, 5, 5, 8]
    dense = {r.pay: r.d for r in with_dense_rank(df, "pay", "d").collect()}
    assert dense == {90: 1, 80: 2, 70: 3, 60: 4, 50: 5}


def test_nth_highest_by_rank_can_be_empty(spark):
    df = spark.createDataFrame(STAFF, "id int, team string, pay int")
    assert nth_highest(df, "pay", 2, "rank").first().pay == 80
    assert nth_highest(df, "pay", 2, "dense").first().pay == 80
    assert nth_highest(df, "pay", 3, "dense").first().pay == 70
    assert nth_highest(df, "pay", 3, "rank").count() == 0


def test_market_unit_average_drops_the_fraction(spark):
    fin = one_line_order(spark, [])
    line = fin.sales_order_line
    lines = line.union(line.withColumn("units_sold", F.lit(3))).union(line.withColumn("units_sold", F.lit(None).cast("int")))
    row = unit_stats(replace(fin, sales_order_line=lines)).first()
    assert tuple(row)[3:] == (3, 5, 2, 2, 3)
    lines = line.withColumn("units_sold", F.explode(F.array(F.lit(-1), F.lit(-2))))
    assert unit_stats(replace(fin, sales_order_line=lines)).first().avg_units == -1


def test_pair_totals_beyond_64_bits_are_exact(spark):
    ts = dt.datetime(2016, 3, 1, 10, 0)
    fin = one_line_order(spark, [(5, 1, 50.0, 100.0)])
    costs = spark.range(100_000).select(F.lit(5).cast("bigint").alias("product_id"), F.lit(1).cast("bigint").alias("country_id"),
                                        F.lit(50.0).alias("manufacturing_price"), F.lit(100.0).alias("rrp"))
    lines = spark.createDataFrame([(10, 1, 5, 2, 2.0e13, 0, ts)], FINANCE_SCHEMAS["sales_order_line"])
    row = market_profit(replace(fin, product_cost=costs, sales_order_line=lines), "country").first()
    assert row.total_sale == 2.0e18 and row.gross_profit == pytest.approx(2.0e18 - 5.0e6, rel=1e-15)


def test_retried_write_stores_rows_once(spark, tmp_path, monkeypatch):
    for part in (None, "p"):
        table = VersionedTable(spark, str(tmp_path / f"t{part}"), part)
        rows = spark.range(10).select("id", (F.col("id") % 2).cast("int").alias("p"))
        table.overwrite(rows)
        touch = tables._touch

        def stop(session, path):
            if not path.endswith(".begun"):
                raise RuntimeError("stopped before the marker")
            touch(session, path)

        monkeypatch.setattr(tables, "_touch", stop)
        with pytest.raises(RuntimeError):
            table.replace_partitions(rows)
        assert table.read().count() == 10
        monkeypatch.setattr(tables, "_touch", touch)
        table.replace_partitions(rows)
        assert sorted(r.id for r in table.read().collect()) == list(range(10))


def test_dedupe_keeps_one_row_per_key_and_prefers_earliest(spark):
    rows = [(1, 5, "b"), (1, 3, "z"), (1, 3, "a"), (2, 1, "x"), (2, 1, "x")]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    assert sorted(dedupe(df, ["k"], ["t"]).collect()) == [(1, 3, "a"), (2, 1, "x")]


def test_apply_top_inner_and_outer(spark):
    owners = spark.createDataFrame([(i,) for i in range(1, 6)], "owner int")
    parcels = spark.createDataFrame([(10, 90, 2), (11, 40, 2), (12, 75, 4), (13, 60, 4), (14, 60, 5)], "id int, weight int, owner int")
    order = [F.col("weight").desc(), F.col("id")]
    assert sorted(r.id for r in apply_top(owners, parcels, ["owner"], order, 1).collect()) == [10, 12, 14]
    outer = apply_top(owners, parcels, ["owner"], order, 10, outer=True)
    assert outer.count() == 7
    assert sorted(r.owner for r in outer.filter(F.col("id").isNull()).collect()) == [1, 3]


def test_top_n_keeps_ties_by_rank(spark):
    df = spark.createDataFrame([("a", 5), ("a", 5), ("a", 4), ("a", 3), ("b", 1)], "g string, v int")
    out = top_n(df, [F.col("v").desc()], 2, by=["g"], method="rank")
    assert sorted((r.g, r.v) for r in out.collect()) == [("a", 5), ("a", 5), ("b", 1)]


def test_sample_is_exact_and_repeatable(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    a = sorted(r.k for r in sample_n(df, 37, "k", seed=7).collect())
    b = sorted(r.k for r in sample_n(df.repartition(5), 37, "k", seed=7).collect())
    assert len(a) == 37 and a == b


def test_calendar_rows_and_known_days(spark):
    cal = calendar(spark, "2000-01-01", "2030-12-31", 6)
    assert cal.count() == 11323
    rows = {r.date_key: r for r in cal.filter(F.col("date_key").isin(20000101, 20000102, 20001231)).collect()}
    r = rows[20000101]
    assert (r.day_number_of_week, r.day_name_of_week, r.week_day_type, r.week_number_of_year) == (
        7, "Saturday", "Weekend", 1)
    assert (r.quarter_name_calendar, r.month_number_fiscal, r.year_fiscal) == ("Q1", 7, 2000)
    r = rows[20000102]
    assert (r.day_number_of_week, r.day_name_of_week, r.week_number_of_year) == (1, "Sunday", 2)
    r = rows[20001231]
    assert (r.week_number_of_year, r.quarter_name_calendar, r.month_number_fiscal, r.year_fiscal) == (
        54, "Q4", 6, 2001)


def test_week_number_and_year_difference(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1), dt.date(2020, 12, 31))], "a date, b date")
    row = df.select(years_since("b", F.col("a")).alias("y"), week_of_year_sunday("a").alias("w")).first()
    assert (row.y, row.w) == (1, 1)


def test_append_adds_missing_keys_once_and_keeps_stored_rows(spark, tmp_path):
    stored, path = spark.createDataFrame([(1, 10, "a"), (1, 10, "a"), (2, 20, None)], "id long, units int, note string"), str(tmp_path / "lines")
    stored.write.parquet(path)
    more = spark.createDataFrame([(99, 2), (30, 3), (30, 3), (40, 4)], "units int, id long")
    for _ in range(2):
        assert sorted(map(tuple, append_missing(path, more, "id", stored.schema).fillna("").collect())) == [
            (1, 10, "a"), (1, 10, "a"), (2, 20, ""), (3, 30, ""), (4, 40, "")]


def test_renames_reach_all_rows_of_a_product(spark, tmp_path):
    products, dimension = (VersionedTable(spark, str(tmp_path / name)) for name in ("product", "dimension"))
    products.overwrite(spark.createDataFrame(
        [(1, "Lamp old"), (2, None), (3, "Desk OLD"), (4, "Chair old ")], "product_id long, product_name string"))
    dimension.overwrite(spark.createDataFrame(
        [(1, "Lamp", 2001), (1, "Lamp old", 2002), (2, "Rug", 2001), (9, "Gone", 2003)],
        "product_id long, product_name string, promotion_year int"))
    for _ in range(2):
        found = {tuple(r) for r in carry_renames(products, dimension, " old", " new").collect()}
        assert found == {(1, "Lamp new", 2001), (1, "Lamp new", 2002), (2, None, 2001), (3, "Desk OLD", None),
                         (4, "Chair old ", None), (9, "Gone", 2003)}


def test_empty_table_can_be_stored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "empty"))
    table.overwrite(spark.createDataFrame([], "id long"))
    assert table.read().count() == 0
