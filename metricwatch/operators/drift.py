"""Rolling z-score drift rules and the combined alert table.

The four business rules are one operator driven by :class:`ZRule` records.
Each works on a KPI table with one row per period and series, so its window
partitions on the series keys and never sees raw facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch import config
from metricwatch.config import ZRule
from metricwatch.functions import round_even
from metricwatch.operators.timeseries import rolling_mean_std, rolling_zscore
from metricwatch.schemas import ALERT_SCHEMA

ALERT_COLUMNS = tuple(ALERT_SCHEMA.fieldNames())


def detect_rule(
    kpis: DataFrame,
    rule: ZRule,
    order: Sequence[str | Column],
    by: Sequence[str] = (),
    date_column: str = "Date",
    mean_column: str | None = None,
) -> DataFrame:
    """Rows of ``kpis`` on which ``rule`` fires, as alert rows (series keys first).

    ``mean_column`` is the baseline mean that sets the direction (and, for
    spike-only rules, gates the alert); it defaults to the rule's own column
    and, when absent from the table, is computed as a 7-row trailing mean.
    """
    value = F.col(rule.column)
    z = rolling_zscore(rule.column, order, rule.window, rule.min_values, by)
    mean_name = mean_column or rule.mean_column
    if mean_name and mean_name in kpis.columns:
        mean = F.col(mean_name)
    else:
        mean, _ = rolling_mean_std(rule.column, order, config.BASELINE_ROWS, config.BASELINE_MIN_VALUES, by)
    scored = kpis.select(*by, F.col(date_column), value.alias("_v"), z.alias("_z"), mean.alias("_m"))
    fires = F.abs(F.col("_z")) > rule.threshold
    if rule.only_above_mean:
        fires = fires & (F.col("_v") > F.col("_m"))
    if rule.direction == "mean":
        direction = F.when(F.col("_v") < F.col("_m"), "Drop").otherwise("Spike")
    else:
        direction = F.lit("Spike")
    if rule.high_above is None:
        severity = F.lit("Medium")
    else:
        severity = F.when(F.abs(F.col("_z")) > rule.high_above, "High").otherwise("Medium")
    return scored.where(F.coalesce(fires, F.lit(False))).select(
        *by,
        F.col(date_column),
        F.lit(rule.kpi).alias("KPI"),
        round_even(F.col("_v"), rule.value_digits).alias("Value"),
        round_even(F.col("_z"), 2).alias("ZScore"),
        direction.alias("Direction"),
        severity.alias("Severity"),
    )


def daily_order() -> list[Column]:
    """Row order of the daily KPI table: by day, then traffic."""
    return [F.col("Date"), F.col("Sessions")]


def profit_drift_alerts(daily: DataFrame, rule: ZRule = config.PROFIT_RULE) -> DataFrame:
    return detect_rule(daily, rule, daily_order())


def conversion_drift_alerts(daily: DataFrame, rule: ZRule = config.CONVERSION_RULE) -> DataFrame:
    return detect_rule(daily, rule, daily_order())


def refund_spike_alerts(daily: DataFrame, rule: ZRule = config.REFUND_RULE) -> DataFrame:
    return detect_rule(daily, rule, daily_order())


def inventory_drift_alerts(inventory_daily: DataFrame, rule: ZRule = config.INVENTORY_RULE) -> DataFrame:
    return detect_rule(inventory_daily, rule, [F.col("Date")])


def country_profit_drift_alerts(country_daily: DataFrame, rule: ZRule = config.PROFIT_RULE) -> DataFrame:
    """Profit rule run separately on each country's daily series."""
    return detect_rule(country_daily, rule, [F.col("Date")], by=("Country",))


def warehouse_inventory_drift_alerts(
    warehouse_daily: DataFrame, rule: ZRule = config.INVENTORY_RULE
) -> DataFrame:
    """Inventory rule run separately on each warehouse's daily series."""
    return detect_rule(warehouse_daily, rule, [F.col("Date")], by=("WarehouseClean",))


def supplier_weekly_drift(supplier_weekly: DataFrame, rule: ZRule = config.SUPPLIER_REVENUE_RULE) -> DataFrame:
    """Weeks whose supplier revenue departs from that supplier's trailing weekly history."""
    out = detect_rule(supplier_weekly, rule, [F.col("YearWeek")], by=("SupplierClean",), date_column="YearWeek")
    return out.select("SupplierClean", "YearWeek", "KPI", "Value", "ZScore", "Direction", "Severity")


def rule_alerts(daily: DataFrame, inventory_daily: DataFrame) -> list[DataFrame]:
    """The four z-score detectors, in detector order."""
    return [
        profit_drift_alerts(daily),
        conversion_drift_alerts(daily),
        refund_spike_alerts(daily),
        inventory_drift_alerts(inventory_daily),
    ]


def combine_alerts(parts: Sequence[DataFrame], value_tiebreak: bool = False) -> DataFrame:
    """Union detector outputs and number them: date, Medium before High, detector order.

    The alert table holds at most a few rows per day, so numbering it with one
    global window is cheap at any input size.
    """
    typed = [p.select(*[F.col(f.name).cast(f.dataType) for f in ALERT_SCHEMA.fields]) for p in parts]
    alerts = typed[0]
    for p in typed[1:]:
        alerts = alerts.unionByName(p)
    detector = F.array_position(F.array(*[F.lit(k) for k in config.DETECTOR_ORDER]), F.col("KPI"))
    order = [F.col("Date"), F.col("Severity").desc(), detector]
    if value_tiebreak:
        order.append(F.col("Value").asc_nulls_first())
    order += [F.col("ZScore").asc_nulls_first(), F.col("Direction")]
    seq = F.row_number().over(Window.orderBy(*order)).cast("int")
    return alerts.select(seq.alias("Seq"), *ALERT_COLUMNS)


def dedupe_alerts(alerts: DataFrame) -> DataFrame:
    """One alert per date and KPI: the first High row by Seq, else the first row."""
    w = Window.partitionBy("Date", "KPI").orderBy((F.col("Severity") == "High").desc(), F.col("Seq"))
    return alerts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*ALERT_COLUMNS)


def event_rolling_zscores(events: DataFrame, window: int = 14, min_rows: int = 7, threshold: float = 2.5) -> DataFrame:
    """Hourly event counts per event type with trailing z-scores (types never mix)."""
    hourly = (
        events.where(F.col("ts").isNotNull() & F.col("event_type").isNotNull())
        # date_trunc would go through the session's zone and merge hours where its clock changes.
        .select("event_type", F.window("ts", "1 hour")["start"].cast("timestamp_ntz").alias("Hour"))
        .groupBy("event_type", "Hour")
        .agg(F.count(F.lit(1)).alias("Events"))
    )
    mean, std = rolling_mean_std("Events", [F.col("Hour")], window, min_rows, by=("event_type",))
    w = Window.partitionBy("event_type").orderBy("Hour").rowsBetween(-(window - 1), 0)
    enough = F.count(F.lit(1)).over(w) >= min_rows
    out = hourly.select(
        "event_type",
        "Hour",
        "Events",
        F.when(enough, mean).alias("Mean"),
        F.when(enough, std).alias("Std"),
    )
    z = F.when(F.col("Std") != 0, (F.col("Events") - F.col("Mean")) / F.col("Std"))
    return out.withColumn("ZScore", z).withColumn(
        "Flag", F.coalesce(F.abs(F.col("ZScore")) > threshold, F.lit(False))
    )
