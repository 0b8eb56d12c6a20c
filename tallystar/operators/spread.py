"""Even tasks for large joins: as many as the rows need, whatever the size of the input.

A session's number of shuffle partitions is fixed and small ones are merged, so
the rows of one task grow with the table. Here their number stays the same, and
so does the memory that a task takes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000


def tasks_for(spark: SparkSession, number: int, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Tasks for a ``number`` of rows, as many as the session's shuffles have at least."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-number // rows_per_task))


def task_count(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Tasks for ``rows``, as many as the session's shuffles have at least. A plain table is counted from its file footers."""
    return tasks_for(rows.sparkSession, rows.count(), rows_per_task)


def filled_tasks(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Tasks for ``rows`` that each write files to many folders: few for few rows, at most all cores until these are full."""
    number, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    return max(1, min(cores, number * 10 // rows_per_task), -(-number // rows_per_task))


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, deal_by: str, tasks: int,
                rows_per_task: int = ROWS_PER_TASK, how: str = "inner", counted: DataFrame | None = None) -> DataFrame:
    """Inner or left join of ``rows`` with ``lookup`` on ``key`` in ``tasks`` tasks.

    The rows of a key that fill more than one task are dealt to several by
    ``deal_by``, and each of these gets the key's lookup rows. There are never
    more such keys than tasks full of rows. If ``rows`` is costly to compute,
    keys can be ``counted`` in a plain table that holds them as often.
    """
    counts = (rows if counted is None else counted).groupBy(key).agg(F.count("*").alias("n")).where((F.col("n") > rows_per_task) & F.col(key).isNotNull())
    frequent = counts.collect()
    if not frequent:
        return rows.repartition(tasks, key).join(lookup.repartition(tasks, key), key, how)
    parts = -(-max(row["n"] for row in frequent) // rows_per_task)
    is_frequent = F.col(key).isin([row[key] for row in frequent])
    dealt = rows.withColumn("_part", F.when(is_frequent, F.pmod(F.xxhash64(deal_by), F.lit(parts)).cast("int")).otherwise(0))
    copied = lookup.withColumn("_part", F.explode(F.when(is_frequent, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(
        F.array(F.lit(0)))))
    return dealt.repartition(tasks, key, "_part").join(copied.repartition(tasks, key, "_part"), [key, "_part"], how).drop("_part")


@contextmanager
def partitioned_joins(spark: SparkSession) -> Iterator[None]:
    """Joins that run inside take both sides as they are if they are partitioned alike on some of the join's keys."""
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)
