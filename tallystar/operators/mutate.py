"""Row changes as DataFrame functions: upsert and conditional update.

The result of a change is a new DataFrame, written by the caller as a new table
version (:class:`tallystar.sources.tables.VersionedTable`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class AmbiguousSourceError(ValueError):
    """Two different source rows share a key, so an upsert has no single answer."""


STATUS_COL = "_status"


@dataclass(frozen=True)
class UpsertResult:
    # The merged rows with STATUS_COL: inserted, updated, unchanged or kept.
    flagged: DataFrame

    @property
    def merged(self) -> DataFrame:
        return self.flagged.drop(STATUS_COL)

    @property
    def counts(self) -> DataFrame:
        """One row: inserted, updated, unchanged, kept."""
        return self.flagged.agg(*[F.count(F.when(F.col(STATUS_COL) == s, 1)).alias(s)
                                  for s in ("inserted", "updated", "unchanged", "kept")])


def check_unique_source(source: DataFrame, keys: list[str], tasks: int | None = None) -> None:
    """Raise :class:`AmbiguousSourceError` if a non-NULL key has two different rows.

    Only hashes of the keys are shuffled, to as many ``tasks`` as given; whole rows are compared where a hash occurs more than once.
    """
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    rows = source.filter(complete).withColumn("_hash", F.xxhash64(*keys))
    hashes = rows.select("_hash").repartition(tasks, "_hash") if tasks else rows
    repeated = hashes.groupBy("_hash").count().filter(F.col("count") > 1).select("_hash")
    if repeated.isEmpty():
        return
    clashes = rows.join(repeated, "_hash", "left_semi").distinct().groupBy(*keys).count().filter(F.col("count") > 1)
    found = clashes.limit(1).collect()
    if found:
        raise AmbiguousSourceError(f"two source rows for key {found[0].asDict()}")


def upsert(target: DataFrame, source: DataFrame, keys: list[str],
           update_cols: list[str] | None = None, insert_cols: list[str] | None = None,
           check_unique: bool = True, null_safe_keys: tuple[str, ...] = ()) -> UpsertResult:
    """Update matched target rows, insert new source rows, keep target-only rows.

    * Keys match by plain equality, so a NULL key never matches (a NULL-key
      source row is inserted, a NULL-key target row kept).
    * Matched rows take the source value of every ``update_cols`` column, a
      source NULL included; other target columns keep their value.
    * Inserted rows carry the keys and ``insert_cols`` (default: every source
      column); target columns the source lacks are NULL.
    * Two different source rows for one key raise :class:`AmbiguousSourceError`.
    * ``null_safe_keys`` lists key columns where NULL matches NULL, for keys
      that may legitimately be NULL and must still be idempotent.

    The full outer join shuffles both sides once on the keys; nothing is
    collected except the ambiguity probe, which returns at most one row.
    """
    cols = target.columns
    update_cols = [c for c in (update_cols if update_cols is not None else cols) if c not in keys]
    insert_cols = insert_cols if insert_cols is not None else [c for c in source.columns]
    if check_unique:
        check_unique_source(source, keys)
    src = source.select(*[F.col(c).alias(f"_s_{c}") for c in source.columns]).withColumn("_in_s", F.lit(True))
    tgt = target.select(*[F.col(c).alias(f"_t_{c}") for c in cols]).withColumn("_in_t", F.lit(True))
    cond = None
    for k in keys:
        t_k, s_k = F.col(f"_t_{k}"), F.col(f"_s_{k}")
        term = t_k.eqNullSafe(s_k) if k in null_safe_keys else t_k == s_k
        cond = term if cond is None else cond & term
    joined = tgt.join(src, cond, "full_outer")
    in_s, in_t = F.col("_in_s").isNotNull(), F.col("_in_t").isNotNull()

    def out_col(c: str) -> Column:
        t = F.col(f"_t_{c}")
        s = F.col(f"_s_{c}") if c in source.columns else F.lit(None).cast(target.schema[c].dataType)
        if c in keys:
            return F.when(in_t, t).otherwise(s).alias(c)
        if c in update_cols:
            new = F.when(in_s, s).otherwise(t)
            return F.when(in_t, new).otherwise(s if c in insert_cols else F.lit(None)).cast(
                target.schema[c].dataType).alias(c)
        return F.when(in_t, t).otherwise(s if c in insert_cols else F.lit(None)).cast(
            target.schema[c].dataType).alias(c)

    same = F.lit(True)
    for c in update_cols:
        if c in source.columns:
            same = same & F.col(f"_t_{c}").eqNullSafe(F.col(f"_s_{c}"))
    status = (F.when(in_s & ~in_t, "inserted").when(in_t & ~in_s, "kept")
              .when(same, "unchanged").otherwise("updated"))
    flagged = joined.select(*[out_col(c) for c in cols], status.alias(STATUS_COL))
    return UpsertResult(flagged)


def update_where(df: DataFrame, cond: Column, sets: dict[str, Column]) -> DataFrame:
    """Set columns on the rows meeting ``cond``; other rows pass unchanged."""
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in sets.items()})
