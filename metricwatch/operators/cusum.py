"""Cumulative-sum detection of slow, lasting shifts in a KPI, which trailing z-scores adapt to and miss."""

from __future__ import annotations

import math
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_HISTORY = 14  # values before the first score
SLACK = 0.5  # deviations that each value may be off without adding up
LIMIT = 5.0  # sum that raises an alert

# KPI names with the column that holds each, in the daily and the inventory table.
DAILY_SERIES = {"Profit": "Profit", "ConversionRate": "ConversionRate", "RefundRate": "RefundRatePct"}
INVENTORY_SERIES = {"InventoryInconsistency": "InconsistencyRatePct"}


START = (0, 0.0, 0.0, 0.0, 0.0)  # values in the history, their mean and squared deviations, and both sums


def advance(state: tuple, x: float, min_history: int, slack: float, limit: float) -> tuple[tuple, tuple[str, float] | None]:
    """The state after the next value, and the (direction, sum) of the alert it raises, if any.

    Each value is scored against all values since the last alert. An alert clears that history and both sums, and
    the value that raised it doesn't join the new history.
    """
    n, mean, squares, up, down = state
    if n >= min_history and squares > 0:
        z = (x - mean) / math.sqrt(squares / (n - 1))
        up, down = max(0.0, up + z - slack), max(0.0, down - z - slack)
        if max(up, down) > limit:
            return START, ("Spike", up) if up > limit else ("Drop", down)
    n += 1
    step = x - mean
    mean += step / n
    return (n, mean, squares + step * (x - mean), up, down), None


def shifts(values: list[float], min_history: int, slack: float, limit: float) -> list[tuple[int, str, float]]:
    """Where an ordered series has drifted: (position, direction, sum) of each alert."""
    found, state = [], START
    for k, x in enumerate(values):
        state, alert = advance(state, x, min_history, slack, limit)
        if alert:
            found.append((k, *alert))
    return found


def cusum_alerts(
    series: DataFrame, min_history: int = MIN_HISTORY, slack: float = SLACK, limit: float = LIMIT
) -> DataFrame:
    """Alerts of every series in a table of ``KPI``, ``Date``, ``Value`` and ``Place``, the order within a date.

    The state after a value depends on all values before it, so a series is folded in order in one task. It has
    about one value a day, and series run side by side. Null values are skipped.
    """

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["Date", "Place", "Value"], kind="mergesort", ignore_index=True)
        date, value, kpi = pdf["Date"].tolist(), pdf["Value"].tolist(), pdf["KPI"].iloc[0]
        found = [(date[k], kpi, value[k], way, score) for k, way, score in shifts(value, min_history, slack, limit)]
        return pd.DataFrame(found, columns=["Date", "KPI", "Value", "Direction", "Score"])

    known = series.where(F.col("Value").isNotNull())
    return known.groupBy("KPI").applyInPandas(fold, "Date date, KPI string, Value double, Direction string, Score double")


def kpi_series(daily: DataFrame, inventory_daily: DataFrame) -> DataFrame:
    """Profit, conversion, refund rate and stock consistency as one long table for :func:`cusum_alerts`."""
    pick = lambda table, kpi, column, place: table.select(
        F.lit(kpi).alias("KPI"), "Date", F.col(column).cast("double").alias("Value"), place.cast("double").alias("Place")
    )
    parts = [pick(daily, kpi, c, F.col("Sessions")) for kpi, c in DAILY_SERIES.items()]
    parts += [pick(inventory_daily, kpi, c, F.lit(0)) for kpi, c in INVENTORY_SERIES.items()]
    return reduce(DataFrame.unionByName, parts)


def cusum_drift_alerts(daily: DataFrame, inventory_daily: DataFrame) -> DataFrame:
    """Lasting shifts of profit, conversion, refund rate and stock consistency."""
    return cusum_alerts(kpi_series(daily, inventory_daily))
