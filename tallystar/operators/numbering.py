"""Global numbering and ranking without a single-task window.

``Window.orderBy(...)`` with no partition runs in one task. These operators
number a whole DataFrame in a distributed way instead:

1. range-partition and sort by the order, so partition ``i`` holds only rows
   that come before partition ``i + 1``;
2. tag each row with ``monotonically_increasing_id`` (partition index in the
   upper bits, position within the sorted partition in the lower 33 bits) and
   checkpoint, so the tags are fixed and survive a lost executor;
3. count rows per partition (one row per partition), turn the counts into
   offsets and broadcast them back: their size is bounded by the partition
   count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.session import shared_dir

_LOCAL_BITS = 33


def _order_cols(order: list[Column | str]) -> list[Column]:
    return [F.col(o).asc_nulls_first() if isinstance(o, str) else o for o in order]


def with_row_number(df: DataFrame, order: list[Column | str], name: str = "row_num",
                    start: int = 1, step: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start + step, ... following ``order``, with no gaps.

    ``order`` should be a total order; ties are numbered in an arbitrary but
    fixed way within one run.
    """
    spark = df.sparkSession
    shared_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _order_cols(order)
    tagged = (df.repartitionByRange(parts, *cols)
              .sortWithinPartitions(*cols)
              .withColumn("_tag", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_tag"), _LOCAL_BITS)
    local = F.col("_tag").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = (tagged.withColumn("_part", part)
                .join(F.broadcast(offsets), "_part")
                .withColumn(name, (F.lit(start) + F.lit(step) * (F.col("_offset") + local)).cast("bigint")))
    return numbered.drop("_tag", "_part", "_offset")


def with_running_total(df: DataFrame, order: list[Column | str], value: str, total: str,
                       row_number: str) -> tuple[DataFrame, int]:
    """Add the running sum of an integer ``value`` along a total ``order``, and each row's number from 1.

    Also returns the sum of all rows. Sums run within range partitions; what
    the partitions before hold is added from a table with a row for each.
    """
    spark = df.sparkSession
    shared_dir(spark)
    cols = _order_cols(order)
    tagged = (df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *cols).sortWithinPartitions(*cols)
              .withColumn("_tag", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_tag", _LOCAL_BITS))
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_rows"), F.sum(value).alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("_rows", "_sum")])
    within = Window.partitionBy("_part").orderBy("_tag").rowsBetween(Window.unboundedPreceding, 0)
    out = tagged.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_sum") + F.sum(value).over(within)).alias(total),
        (F.col("_rows") + F.col("_tag").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)) + 1).alias(row_number))
    return out, sizes.agg(F.sum("_sum")).first()[0] or 0


def _value_order(value: str, descending: bool) -> Column:
    c = F.col(value)
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def with_dense_rank(df: DataFrame, value: str, name: str = "dense_rank",
                    descending: bool = True) -> DataFrame:
    """Dense rank of ``value`` over all rows (ties share, no gaps; NULL last).

    ``df`` is read twice, so it is checkpointed rather than computed twice.
    """
    shared_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    values = df.select(F.col(value).alias("_value")).distinct()
    ranked = with_row_number(values, [_value_order("_value", descending)], name)
    return (df.join(ranked, df[value].eqNullSafe(ranked["_value"]), "inner")
            .drop("_value"))


def with_rank(df: DataFrame, value: str, tiebreak: list[Column | str], name: str = "rank",
              descending: bool = True, row_number: str | None = None) -> DataFrame:
    """Rank with gaps: 1 + rows with a strictly better ``value`` (NULL last).

    Rows are numbered by ``value`` then ``tiebreak``; the rank of a value is the
    number of its first row. ``row_number`` keeps that numbering as a column.
    """
    keep = row_number or "_row_num"
    numbered = with_row_number(df, [_value_order(value, descending), *_order_cols(tiebreak)], keep)
    firsts = numbered.groupBy(F.col(value).alias("_value")).agg(F.min(keep).alias(name))
    out = (numbered.join(firsts, numbered[value].eqNullSafe(firsts["_value"]), "inner")
           .drop("_value"))
    return out if row_number else out.drop(keep)
