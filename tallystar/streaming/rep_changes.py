"""Apply the rep change feed, read as a stream, to the rep dimension.

Each micro-batch is reduced to the highest version per rep and upserted into
the dimension where it is newer than what the table holds, so the result does
not depend on batch boundaries, arrival order or a replayed batch. Progress
lives in the stream checkpoint; the table is a :class:`VersionedTable` that
keeps the applied version next to the attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.plans.warehouse import REP_ATTRIBUTES
from tallystar.sources.finance import FINANCE_SCHEMAS
from tallystar.sources.tables import VersionedTable

APPLIED = "applied_version"
REP_COLUMNS = ["sales_person_id", *REP_ATTRIBUTES]


def latest_versions(changes: DataFrame) -> DataFrame:
    """One row per rep: its highest version (copies of one version are equal)."""
    best = F.max(F.struct(F.col("version"), *[F.col(c) for c in REP_ATTRIBUTES])).alias("_best")
    return changes.groupBy("sales_person_id").agg(best).select(
        "sales_person_id", F.col("_best.version").alias(APPLIED),
        *[F.col(f"_best.{c}").alias(c) for c in REP_ATTRIBUTES])


def apply_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """The dimension after ``changes``: a rep takes a change only if its version is newer."""
    latest = latest_versions(changes).select(*[F.col(c).alias(f"_n_{c}") for c in [*REP_COLUMNS, APPLIED]])
    joined = current.join(latest, current["sales_person_id"] == latest["_n_sales_person_id"], "full_outer")
    newer = F.col("_n_sales_person_id").isNotNull() & (
        F.col(APPLIED).isNull() | (F.col(f"_n_{APPLIED}") > F.col(APPLIED)))
    return joined.select(*[F.when(newer, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c)
                           for c in [*REP_COLUMNS, APPLIED]])


def start_dimension(table: VersionedTable, reps: DataFrame) -> None:
    """Create the dimension from the rep table if it does not exist yet."""
    if not table.exists():
        table.overwrite(reps.select(*REP_COLUMNS, F.lit(None).cast("bigint").alias(APPLIED)))


def merge_change_stream(spark: SparkSession, feed_dir: str, table: VersionedTable, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Run the feed at ``feed_dir`` into ``table`` until all available files are applied."""
    reader = spark.readStream.schema(FINANCE_SCHEMAS["sales_person_change"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(feed_dir)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        merged = apply_changes(table.read(), batch).checkpoint(eager=True)
        table.overwrite(merged)

    query = (feed.writeStream.foreachBatch(apply_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_dimension(table: VersionedTable) -> DataFrame:
    return table.read().select(*REP_COLUMNS)
