"""Calendar expressions with the conventions of the warehouse.

Weeks start on Sunday (Sunday = 1); week 1 of a year is the week holding
1 January, so weeks run 1 to 54 (``weekofyear`` is ISO and differs). Names are
full English names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: Column | str) -> Column:
    """``yyyyMMdd`` of a date or timestamp as an integer."""
    d = _c(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start_key(c: Column | str) -> Column:
    """``yyyyMM01`` of a date or timestamp as an integer."""
    d = _c(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + 1).cast("int")


def week_of_year_sunday(c: Column | str) -> Column:
    """Week number with weeks from Sunday and week 1 holding 1 January (1–54)."""
    d = F.to_date(_c(c))
    return (F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1).cast("int")


def day_name(c: Column | str) -> Column:
    return F.date_format(_c(c), "EEEE")


def month_name(c: Column | str) -> Column:
    return F.date_format(_c(c), "MMMM")


def semester(c: Column | str) -> Column:
    """1 for January to June, 2 for July to December."""
    return F.when(F.month(_c(c)) <= 6, F.lit(1)).otherwise(F.lit(2))


def semester_name(c: Column | str) -> Column:
    return F.when(F.month(_c(c)) <= 6, F.lit("First Semester")).otherwise(F.lit("Second Semester"))


def years_since(c: Column | str, as_of: Column | str | None = None) -> Column:
    """Year boundaries crossed between ``c`` and ``as_of`` (default today)."""
    end = F.current_date() if as_of is None else (F.lit(as_of).cast("date") if isinstance(as_of, str) else as_of)
    return F.year(end) - F.year(_c(c))


def year_start(year: Column | str) -> Column:
    """Midnight of 1 January of an integer year, as ``timestamp_ntz``."""
    return F.make_timestamp_ntz(_c(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
