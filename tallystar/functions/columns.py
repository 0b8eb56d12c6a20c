"""Column expressions with fixed semantics.

Money is held as integer cents while it is summed: the source prices carry two
decimals, so cents are exact, sums of ``bigint`` stay inside whole-stage codegen
and no result depends on the order in which partitions are added. Amounts turn
back into ``double`` only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: Column | str) -> Column:
    """An amount with two decimals as exact integer cents (NULL stays NULL)."""
    return F.rint(_c(c) * 100).cast("bigint")


def from_cents(c: Column | str) -> Column:
    """Integer cents back to a ``double`` amount."""
    return _c(c).cast("double") / 100


def round_half_away(c: Column | str, places: int = 2) -> Column:
    """Round a ``double`` to ``places`` decimals, halves away from zero.

    Spark's ``round`` on doubles goes through a decimal conversion and can
    differ from the usual reading of a double by one unit in the last place;
    this form is plain IEEE arithmetic. ``+ 0.0`` turns ``-0.0`` into ``0.0``.
    """
    x = _c(c).cast("double")
    scale = float(10 ** places)
    up = F.floor(x * scale + 0.5) / scale
    down = -(F.floor(-x * scale + 0.5) / scale)
    return F.when(x < 0, down).otherwise(up) + F.lit(0.0)


def ratio(num: Column | str, den: Column | str, on_zero: Column | float | None = None) -> Column:
    """``num / den`` as doubles; ``on_zero`` (default NULL) where ``den`` is 0."""
    n, d = _c(num).cast("double"), _c(den).cast("double")
    fallback = on_zero if isinstance(on_zero, Column) else F.lit(on_zero).cast("double")
    return F.when(d == 0, fallback).otherwise(n / d)


def exact_ratio(num_cents: Column | str, den_cents: Column | str, scale: float = 1.0) -> Column:
    """``scale * num / den`` for two amounts given in integer cents.

    Both cent counts are exact doubles, so the quotient is the exact ratio
    rounded once; a ratio of two inexact ``double`` amounts can land on the
    wrong side of a half when it is rounded afterwards.
    """
    return F.lit(float(scale)) * _c(num_cents).cast("double") / _c(den_cents).cast("double")


def percent(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den`` for two amounts with two decimals, rounded to 2 places.

    NULL for a NULL or zero ``den``.
    """
    n, d = cents(num), cents(den)
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(round_half_away(exact_ratio(n, d, 100.0), 2))


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last`` with a NULL part read as empty; blanks are kept."""
    return F.concat(F.coalesce(_c(first), F.lit("")), F.lit(" "), F.coalesce(_c(last), F.lit("")))


def is_promoted(promotion_id: Column | str) -> Column:
    """A line is promoted unless its promotion id is 0; a NULL id counts as promoted."""
    return F.coalesce(_c(promotion_id) != 0, F.lit(True))
