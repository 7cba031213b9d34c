"""Column-level building blocks, all built-in Spark expressions (no Python UDFs)."""

from metricwatch.functions.dates import weekday_name, year_month, year_week
from metricwatch.functions.numeric import (
    from_units,
    money_sum,
    ratio_pct,
    round_away,
    round_even,
    to_number,
    units_sum,
)
from metricwatch.functions.text import map_values, normalize_code, strip_text, title_case

__all__ = [
    "from_units",
    "map_values",
    "money_sum",
    "normalize_code",
    "ratio_pct",
    "round_away",
    "round_even",
    "strip_text",
    "title_case",
    "to_number",
    "units_sum",
    "weekday_name",
    "year_month",
    "year_week",
]
