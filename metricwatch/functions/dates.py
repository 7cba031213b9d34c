"""Calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_week(d: Column) -> Column:
    """'yyyy-WW' with Monday weeks; days before the year's first Monday are week 00.

    This is strftime's %W, not the ISO week: 2024-01-01 (a Monday) is
    '2024-01' and 2023-12-31 is '2023-52'.
    """
    week = F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")
    return F.concat(F.year(d).cast("string"), F.lit("-"), F.lpad(week.cast("string"), 2, "0"))


def year_month(d: Column) -> Column:
    """'yyyy-MM'."""
    return F.concat(F.year(d).cast("string"), F.lit("-"), F.lpad(F.month(d).cast("string"), 2, "0"))


def weekday_name(d: Column) -> Column:
    """Full English weekday name, e.g. 'Wednesday'."""
    return F.date_format(d, "EEEE")
