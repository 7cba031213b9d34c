"""How well the alert rules work: shifts of known size are planted in the KPI history, and alerts on them counted."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch import config
from metricwatch.config import ZRule
from metricwatch.operators import cusum

SIZES = (1, 2, 3, 4)  # shifts, in sample deviations of the whole series
LENGTHS = (1, 7)  # successive values that a shift lasts
MIN_BEFORE = 20  # values before the first shifted one
FALLS = ("Profit", "ConversionRate")  # KPIs whose bad news is a drop
RULES = {r.kpi: r for r in (config.PROFIT_RULE, config.CONVERSION_RULE, config.REFUND_RULE, config.INVENTORY_RULE)}

RESULT = "KPI string, Rule string, Size int, Length int, Trials bigint, Caught bigint, MeanDelay double"


def zscore_fires(values: np.ndarray, ends: np.ndarray, rule: ZRule, shifted: int, by: float) -> np.ndarray:
    """Whether the z-score rule fires at each of ``ends`` when the last ``shifted`` values up to there are moved ``by``."""
    rows = values[ends[:, None] + np.arange(1 - rule.window, 1)]
    rows[:, -min(shifted, rule.window):] += by if shifted else 0.0
    last, std = rows[:, -1], rows.std(axis=1, ddof=1)
    z = np.divide(last - rows.mean(axis=1), std, out=np.zeros(len(rows)), where=std > 0)
    fires = np.abs(z) > rule.threshold
    return fires & (last > rows[:, -config.BASELINE_ROWS:].mean(axis=1)) if rule.only_above_mean else fires


def zscore_delays(values: np.ndarray, rule: ZRule, by: float, length: int) -> np.ndarray:
    """For each start, how many values after it the z-score rule first fires anew; -1 where it doesn't."""
    starts = np.arange(MIN_BEFORE, len(values) - length + 1)
    delays = np.full(len(starts), -1)
    for k in range(length):
        new = zscore_fires(values, starts + k, rule, k + 1, by) & ~zscore_fires(values, starts + k, rule, 0, 0.0)
        delays[new & (delays < 0)] = k
    return delays


def cusum_delays(values: np.ndarray, by: float, length: int) -> np.ndarray:
    """The same for cumulative sums. Each trial goes on from the state that the unshifted series had before its start."""
    options = cusum.MIN_HISTORY, cusum.SLACK, cusum.LIMIT
    states, fired = [cusum.START], []
    for x in values.tolist():
        state, alert = cusum.advance(states[-1], x, *options)
        states.append(state)
        fired.append(alert is not None)
    delays = []
    for start in range(MIN_BEFORE, len(values) - length + 1):
        state, delay = states[start], -1
        for k in range(length):
            state, alert = cusum.advance(state, float(values[start + k]) + by, *options)
            if alert and not fired[start + k]:
                delay = k
                break
        delays.append(delay)
    return np.array(delays, int)


def alert_backtest(series: DataFrame) -> DataFrame:
    """How many planted shifts each rule catches, and how soon, for a table like that of :func:`cusum.kpi_series`.

    A trial moves 1 or 7 successive values by 1 to 4 deviations, from every start with 20 values before it. It is
    caught by an alert on a moved value that the untouched series doesn't raise. A trial looks at its own values and
    the state before them, so the work grows with the days, not their square. A series has about one value a day and
    is tried in one task. Null values are skipped; series too short for a trial have no rows.
    """

    def trials(pdf: pd.DataFrame) -> pd.DataFrame:
        kpi = pdf["KPI"].iloc[0]
        values = pdf.sort_values(["Date", "Place", "Value"], kind="mergesort")["Value"].to_numpy(float)
        found = []
        for length in LENGTHS if len(values) > MIN_BEFORE else ():
            for size in SIZES:
                by = size * values.std(ddof=1) * (-1 if kpi in FALLS else 1)
                for rule, delays in (
                    ("zscore", zscore_delays(values, RULES[kpi], by, length)), ("cusum", cusum_delays(values, by, length)),
                ):
                    caught = delays[delays >= 0]
                    if len(delays):
                        mean = float(caught.mean()) if len(caught) else None
                        found.append((kpi, rule, size, length, len(delays), len(caught), mean))
        return pd.DataFrame(found, columns=["KPI", "Rule", "Size", "Length", "Trials", "Caught", "MeanDelay"])

    return series.where(F.col("Value").isNotNull()).groupBy("KPI").applyInPandas(trials, RESULT)
