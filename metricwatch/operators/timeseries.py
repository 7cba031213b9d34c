"""Row-based rolling statistics over ordered series.

Every window here runs on a table already reduced to one row per series and
period (day, week, hour), and partitions on the series keys, so no window ever
sorts raw fact rows or pulls more than one series into a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trailing_window(order: Sequence[str | Column], rows: int, by: Sequence[str] = ()):
    """The current row and the ``rows - 1`` rows before it, per series."""
    return Window.partitionBy(*by).orderBy(*order).rowsBetween(-(rows - 1), 0)


def rolling_mean_std(
    value: str, order: Sequence[str | Column], rows: int, min_values: int, by: Sequence[str] = ()
) -> tuple[Column, Column]:
    """Trailing mean and sample deviation, null below ``min_values`` non-null values."""
    w = trailing_window(order, rows, by)
    enough = F.count(value).over(w) >= min_values
    return F.when(enough, F.avg(value).over(w)), F.when(enough, F.stddev_samp(value).over(w))


def add_baselines(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[str | Column],
    rows: int = 7,
    min_values: int = 3,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<c>_7d_avg`` and ``<c>_7d_std`` for each column (suffix names the row count)."""
    new = {}
    for c in columns:
        mean, std = rolling_mean_std(c, order, rows, min_values, by)
        new[f"{c}_{rows}d_avg"] = mean
        new[f"{c}_{rows}d_std"] = std
    return df.withColumns(new)


def rolling_zscore(
    value: str, order: Sequence[str | Column], rows: int, min_values: int = 7, by: Sequence[str] = ()
) -> Column:
    """(x - mean) / std over the current and preceding rows; null when std is 0 or undefined."""
    mean, std = rolling_mean_std(value, order, rows, min_values, by)
    return F.when(std != 0, (F.col(value) - mean) / std)
