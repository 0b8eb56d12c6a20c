"""Data checks that stand in for constraints: keys, references, column rules, profiles.

Each check is one or two aggregates over the whole table and returns the
offending values as rows, so a pipeline can store, count or fail on them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Key values occurring in two or more rows, and all rows with a NULL key part as one group.

    ``key_value`` joins the parts as text with ``|`` (NULL for the NULL group);
    ``exact_repeats`` is the row count minus the distinct whole rows of the key.
    Keys are counted alone first; whole rows are compared only for those found.
    """
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    text = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    keyed = df.withColumn("_key_value", F.when(has_null, F.lit(None)).otherwise(text))
    found = (keyed.groupBy(F.col("_key_value").alias("_found")).count()
             .filter(F.col("_found").isNull() | (F.col("count") > 1)).select("_found"))
    keyed = keyed.join(found, F.col("_key_value").eqNullSafe(F.col("_found")), "left_semi")
    per_row = keyed.groupBy("_key_value", *df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy("_key_value").agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("_distinct"))
    return per_key.select(
        F.lit(table_name).alias("table_name"), F.col("_key_value").alias("key_value"), F.col("row_count").cast("bigint"),
        (F.col("row_count") - F.col("_distinct")).cast("bigint").alias("exact_repeats"))


def orphans(child: DataFrame, child_table: str, child_column: str, parent: DataFrame, parent_column: str,
            ignore: Column | None = None) -> DataFrame:
    """Distinct non-NULL child values missing from the parent key, with their row counts."""
    values = child.select(F.col(child_column).alias("_v")).filter(F.col("_v").isNotNull())
    if ignore is not None:
        values = values.filter(~ignore)
    counted = values.groupBy("_v").agg(F.count(F.lit(1)).alias("row_count"))
    parents = parent.select(F.col(parent_column).alias("_v")).distinct()
    return counted.join(parents, "_v", "left_anti").select(
        F.lit(child_table).alias("child_table"), F.lit(child_column).alias("child_column"),
        F.col("_v").cast("bigint").alias("orphan_value"), "row_count")


def column_rules(df: DataFrame, table_name: str, rules: list[tuple[str, str, object]]) -> DataFrame:
    """Violations per (column, rule) in one pass: ``max_length`` n, ``range`` (lo, hi), ``not_null``.

    A NULL value breaks only ``not_null``. Every listed rule yields a row.
    """
    aggs, names = [], []
    for column, rule, arg in rules:
        c = F.col(column)
        if rule == "max_length":
            bad = F.length(c) > F.lit(arg)
        elif rule == "range":
            lo, hi = arg
            bad = (c < F.lit(lo)) | (c > F.lit(hi))
        elif rule == "not_null":
            bad = c.isNull()
        else:
            raise ValueError(f"unknown rule {rule}")
        aggs.append(F.count(F.when(bad, 1)).alias(f"_r{len(aggs)}"))
        names.append((column, rule))
    counted = df.agg(*aggs)
    stack = ", ".join(f"'{col}', '{rule}', _r{i}" for i, (col, rule) in enumerate(names))
    return counted.selectExpr(f"stack({len(names)}, {stack}) AS (column_name, rule, violations)").select(
        F.lit(table_name).alias("table_name"), "column_name", "rule", F.col("violations").cast("bigint"))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Name, position, Spark type and NULL count of every column, in one aggregate."""
    fields = df.schema.fields
    counted = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count(F.when(F.col(f"`{f.name}`").isNull(), 1)).alias(f"_n{i}")
                       for i, f in enumerate(fields)])
    rows = ", ".join(
        f"'{f.name}', {i + 1}, '{f.dataType.simpleString()}', _n{i}" for i, f in enumerate(fields))
    return counted.selectExpr(
        f"stack({len(fields)}, {rows}) AS (column_name, ordinal_position, data_type, null_count)", "_rows"
    ).select(F.lit(table_name).alias("table_name"), "column_name", F.col("ordinal_position").cast("int"),
             "data_type", F.col("null_count").cast("bigint"), F.col("_rows").cast("bigint").alias("row_count"))
