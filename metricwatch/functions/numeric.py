"""Numeric parsing, rounding and ratio expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricwatch.functions.text import strip_text

# Money is summed as whole micro-units (1e-6 pound) in a long: integer sums are
# exact, so totals do not depend on the order in which partitions combine,
# and they stay on Spark's fast primitive path, unlike wide decimals. Whole
# pounds and the rest are summed apart, so a group can hold 9.2e18 pounds.
# Amounts below half a millionth count as 0.
MONEY_SCALE = 1_000_000

_PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Too short to overflow, and without white space: the usual case, parsed in one go.
_SHORT_NUMBER = r"^[+-]?[0-9]{1,300}[.]?[0-9]*\z"


def to_number(c: str | Column) -> Column:
    """Parse plain decimal text, with or without an exponent, as a double; all else is null.

    Going through double matters: '17850.0' cast straight to bigint is null. A
    cast alone would also take '12f', '0x1p3' and 'inf'.
    """
    col = F.col(c) if isinstance(c, str) else c
    raw = col.cast("string")
    text = strip_text(raw)
    parsed = F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("double"))
    return F.when(raw.rlike(_SHORT_NUMBER), raw.try_cast("double")).when(F.abs(parsed) < float("inf"), parsed)


def round_even(x: Column, digits: int) -> Column:
    """Round half to even on the binary value, as NumPy and pandas do."""
    scale = float(10**digits)
    return F.rint(x * scale) / scale


def round_away(x: Column, digits: int) -> Column:
    """Round halves away from zero (the usual display rounding of reports)."""
    scale = float(10**digits)
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5) / scale


def units_sum(x: Column) -> Column:
    """Exact sum of a money column in micro-units, as decimal(38,0); null when there is no value."""
    pounds, scale = F.floor(x), F.lit(MONEY_SCALE)
    rest = F.rint((x - pounds) * scale).cast("long")
    return (F.sum(pounds).cast("decimal(20,0)") * scale + F.sum(rest)).cast("decimal(38,0)")


def from_units(total: Column) -> Column:
    """Pounds from a sum of micro-units; an empty (null) sum is 0."""
    return F.coalesce(total, F.lit(0).cast("long")).cast("double") / MONEY_SCALE


def money_sum(x: Column) -> Column:
    """Exact, order-independent sum of a money column; nulls skipped, empty is 0."""
    return from_units(units_sum(x))


def ratio_pct(num: Column, den: Column, otherwise: Column | None = None) -> Column:
    """num / den * 100 when den > 0, else ``otherwise`` (null by default)."""
    out = F.when(den > 0, num / den * 100)
    return out.otherwise(otherwise) if otherwise is not None else out
