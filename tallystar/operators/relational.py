"""Reusable relational operators: top-N per group, apply, de-duplication, sampling, nth value.

All are compositions of built-in DataFrame operators. Top-N filters on a
ranking window let Spark plan a partial ``WindowGroupLimit`` before the
shuffle, so even a group holding a third of the rows sends only N rows per map
task; de-duplication is an aggregate, which pre-aggregates the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANKERS = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}


def top_n(df: DataFrame, order: list[Column], n: int, by: list[str] | None = None,
          method: str = "row_number", rank_col: str = "rank") -> DataFrame:
    """Rows whose rank within ``by`` (or overall) is at most ``n``.

    ``method`` is ``row_number`` (exactly n; give a total order), ``rank``
    (ties kept, gaps after them) or ``dense_rank``.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(rank_col, _RANKERS[method]().over(w)).filter(F.col(rank_col) <= n)


def apply_top(left: DataFrame, right: DataFrame, on: list[str], order: list[Column], n: int,
              outer: bool = False, rank_col: str = "rank") -> DataFrame:
    """For each left row, the ``n`` first matching right rows in ``order``.

    ``outer`` keeps left rows without a match once, with NULL right columns.
    """
    best = top_n(right, order, n, by=on, rank_col=rank_col)
    return left.join(best, on, "left" if outer else "inner")


def dedupe(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the smallest by ``order`` then the remaining columns.

    Written as ``min`` of a struct, which combines partially before the
    shuffle, so a key repeated millions of times costs one row per map task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]) \
        .select(*df.columns)


def seeded_order(key: Column | str, seed: int) -> Column:
    """A repeatable pseudo-random order: the md5 of the seed and the key."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def sample_n(df: DataFrame, n: int, key: str, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows with equal chances, the same for a seed and input.

    Planned as a distributed top-k (``TakeOrderedAndProject``), not a full sort.
    """
    return df.orderBy(seeded_order(key, seed), F.col(key)).limit(n)


def shuffle(df: DataFrame, key: str, seed: int | None = None) -> DataFrame:
    """Rows in random order; with a seed, the order repeats."""
    return df.orderBy(F.rand() if seed is None else seeded_order(key, seed))


def nth_highest(df: DataFrame, col: str, n: int, method: str = "dense") -> DataFrame:
    """The ``n``-th highest non-NULL value of ``col`` by dense rank or by rank.

    Only the ``n`` largest distinct values (with their counts) are kept, a
    bounded top-k, so the final window runs over at most ``n`` rows.
    """
    values = (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_rows"))
              .orderBy(F.col(col).desc()).limit(n))
    w = Window.orderBy(F.col(col).desc())
    ranked = values.withColumns({
        "_dense": F.row_number().over(w),
        "_rank": F.coalesce(F.sum("_rows").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1,
    })
    pick = "_dense" if method == "dense" else "_rank"
    return ranked.filter(F.col(pick) == n).select(
        F.lit(n).cast("int").alias("n"), F.lit(method).alias("method"), F.col(col))
