"""Dashboard and workbook tables built from the KPI, alert and cause tables.

All inputs here are already reduced (one row per day, alert or cause), so the
global orderings used for Seq and Rank numbering stay small at any scale;
the one report over sales lines aggregates per SKU before ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch import config
from metricwatch.functions import money_sum, round_away
from metricwatch.schemas import DAILY_KPI_COLUMNS

def daily_order() -> list[F.Column]:
    """Oldest-first order of daily KPI rows, with a full tie-break."""
    return [F.col("Date"), F.col("Sessions").asc_nulls_last(), F.col("Orders"), F.col("Profit")]


def daily_order_desc() -> list[F.Column]:
    return [F.col("Date").desc(), F.col("Sessions").desc_nulls_first(), F.col("Orders").desc(), F.col("Profit").desc()]


def _seq(*order) -> F.Column:
    return F.row_number().over(Window.orderBy(*order)).cast("int")


def report_profit_trend(daily: DataFrame) -> DataFrame:
    """Daily profit, margin, gross revenue and refunds rounded for display, in date order."""
    return daily.select(
        _seq(*daily_order()).alias("Seq"),
        "Date",
        round_away(F.col("Profit"), 2).alias("Profit"),
        round_away(F.col("ProfitMarginPct"), 2).alias("MarginPct"),
        round_away(F.col("GrossRevenue"), 2).alias("GrossRevenue"),
        round_away(F.col("RefundAmount"), 2).alias("Refunds"),
    )


def report_conversion_check(daily: DataFrame) -> DataFrame:
    """Conversion rate against its 7-row mean, with the percentage gap, where a baseline exists."""
    mean = F.col("ConversionRate_7d_avg")
    gap = F.when(mean != 0, (F.col("ConversionRate") - mean) / mean * 100)
    return daily.where(mean.isNotNull()).select(
        _seq(*daily_order()).alias("Seq"),
        "Date",
        round_away(F.col("ConversionRate"), 3).alias("ConversionRate"),
        round_away(mean, 3).alias("Avg7d"),
        round_away(gap, 1).alias("PctVs7d"),
    )


def report_refund_spikes(daily: DataFrame) -> DataFrame:
    """Days whose refund rate exceeds its 7-row mean by more than two deviations, highest first."""
    rate = F.col("RefundRatePct")
    spikes = daily.where(rate > F.col("RefundRatePct_7d_avg") + 2 * F.col("RefundRatePct_7d_std"))
    return spikes.select(
        _seq(rate.desc(), F.col("Date"), F.col("RefundAmount")).alias("Rank"),
        "Date",
        round_away(rate, 2).alias("RefundRatePct"),
        round_away(F.col("RefundRatePct_7d_avg"), 2).alias("Avg7d"),
        round_away(F.col("RefundAmount"), 2).alias("RefundAmount"),
    )


def report_top_return_skus(enriched: DataFrame, k: int = config.TOP_RETURN_SKU_REPORT) -> DataFrame:
    """The k SKUs with the largest refunded value from negative-quantity lines."""
    neg = enriched.where(F.col("Quantity") < 0)
    per_sku = neg.groupBy("StockCode").agg(
        money_sum(-F.col("Quantity") * F.col("UnitPrice")).alias("RefundAmt"),
        F.count(F.lit(1)).alias("ReturnLines"),
    )
    top = per_sku.where(F.col("RefundAmt") > 0).orderBy(F.col("RefundAmt").desc(), F.col("StockCode")).limit(k)
    return top.select(
        _seq(F.col("RefundAmt").desc(), F.col("StockCode")).alias("Rank"), "StockCode", "RefundAmt", "ReturnLines"
    )


def report_recent_daily_kpis(daily: DataFrame, n: int = config.RECENT_DAILY_ROWS) -> DataFrame:
    """The last n daily KPI rows, numbered from the oldest."""
    last = daily.withColumn("_back", _seq(*daily_order_desc())).where(F.col("_back") <= n)
    return last.select(_seq(*daily_order()).alias("Seq"), *DAILY_KPI_COLUMNS)


def report_recent_inventory_kpis(inventory_daily: DataFrame, n: int = config.RECENT_INVENTORY_ROWS) -> DataFrame:
    """The n latest inventory KPI days."""
    return inventory_daily.orderBy(F.col("Date").desc()).limit(n)


def report_kpi_stats(daily: DataFrame, columns: Sequence[str] | None = None, digits: int | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of the chosen KPIs, by default all numeric ones.

    With ``digits``, the figures are rounded for display.
    """
    cols = list(columns or (c for c in DAILY_KPI_COLUMNS if c != "Date"))
    long = daily.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], cols, "Column", "Value"
    )
    v = F.col("Value")
    stats = long.groupBy("Column").agg(
        F.count(v).alias("Count"),
        F.avg(v).alias("Mean"),
        F.stddev_samp(v).alias("Std"),
        F.min(v).alias("Min"),
        F.percentile(v, [0.25, 0.5, 0.75]).alias("_q"),
        F.max(v).alias("Max"),
    )
    figures = {c: F.col(c) for c in ("Mean", "Std", "Min")}
    figures |= {c: F.get(F.col("_q"), k) for k, c in enumerate(("P25", "P50", "P75"))} | {"Max": F.col("Max")}
    shown = (lambda c: c) if digits is None else (lambda c: round_away(c, digits))
    return stats.select("Column", "Count", *(shown(c).alias(name) for name, c in figures.items()))


TREND_SERIES = (
    ("Profit", "Profit", "Profit"),
    ("Profit_7d_avg", "Profit_7d_avg", None),
    ("ConversionRate", "ConversionRate", "ConversionRate"),
    ("RefundRatePct", "RefundRatePct", "RefundRate"),
)


def report_trend_series(daily: DataFrame, inventory_daily: DataFrame, alerts: DataFrame) -> DataFrame:
    """Long-form chart points, each marked when its KPI alerted on that day."""
    stack = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(series).alias("Series"),
                    F.col(column).cast("double").alias("Value"),
                    F.lit(kpi).cast("string").alias("_kpi"),
                )
                for series, column, kpi in TREND_SERIES
            ]
        )
    )
    points = daily.select("Date", stack).unionByName(
        inventory_daily.select(
            "Date",
            F.lit("InventoryInconsistency").alias("Series"),
            F.col("InconsistencyRatePct").alias("Value"),
            F.lit("InventoryInconsistency").alias("_kpi"),
        )
    )
    fired = alerts.select(F.col("Date").alias("_d"), F.col("KPI").alias("_k")).distinct()
    marked = points.join(fired, (points["Date"] == fired["_d"]) & (points["_kpi"] == fired["_k"]), "left")
    return marked.select("Series", "Date", "Value", F.col("_k").isNotNull().alias("IsAlert"))


def report_alert_summary(alerts: DataFrame) -> DataFrame:
    """Alert counts with first and last date per KPI and severity."""
    return alerts.groupBy("KPI", "Severity").agg(
        F.count(F.lit(1)).alias("Alerts"), F.min("Date").alias("FirstDate"), F.max("Date").alias("LastDate")
    )


def report_top_causes(causes: DataFrame) -> DataFrame:
    """How often each cause ranks first, with its mean probability when first."""
    return (
        causes.where(F.col("Rank") == 1)
        .groupBy("CauseCode")
        .agg(F.count(F.lit(1)).alias("TimesFirst"), F.avg("Probability").alias("MeanProbability"))
    )
