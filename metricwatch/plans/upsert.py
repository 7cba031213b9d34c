"""Merge newly arrived rows into a stored daily KPI table.

Only the days that new sales, refunds or traffic touch are recomputed from
facts: the fact tables are cut to those days by a broadcast semi-join on the
day column (the day list is bounded by the calendar) before any aggregation.
The day-level tables are then re-merged, one row per day, so rolling
baselines of later rows that a change reaches are recomputed too, and the
result equals a full rebuild. Only month partitions holding a changed row are
rewritten, and a second run of the same merge finds nothing to change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.operators import kpis as K
from metricwatch.schemas import DAILY_KPI_COLUMNS
from metricwatch.session import materialize
from metricwatch.streaming.state import month_of, read_days, upsert_days

SALES_SIDE = (
    "GrossRevenue", "NetRevenue", "TotalCost", "Orders", "UnitsSold", "ReturnUnits", "ReturnRows",
    "UniqueCustomers", "Profit", "ProfitMarginPct",
)


def touched_days(*frames: DataFrame) -> DataFrame:
    """Distinct days of newly arrived rows (each frame has a ``Date`` column)."""
    days = frames[0].select("Date")
    for f in frames[1:]:
        days = days.unionByName(f.select("Date"))
    return days.distinct()


def merge_daily_kpis(
    stored: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    returns: DataFrame,
    sessions: DataFrame,
    days: DataFrame,
) -> DataFrame:
    """The daily KPI table after merging, from the stored table and the full clean history.

    ``sales``, ``returns`` and ``sessions`` are the clean tables including the
    new rows; ``days`` lists the days the new rows touch.
    """
    touched = F.broadcast(days.select("Date").distinct())
    fresh_sales = K.daily_sales_side(K.enrich_sales(sales.join(touched, "Date", "left_semi"), products))
    kept_sales = stored.join(touched, "Date", "left_anti").select("Date", *SALES_SIDE).distinct()
    sales_side = fresh_sales.select("Date", *SALES_SIDE).unionByName(kept_sales)

    fresh_refunds = K.daily_refunds(returns.join(touched, "Date", "left_semi")).select("Date", "RefundAmount")
    kept_refunds = stored.join(touched, "Date", "left_anti").select("Date", "RefundAmount").distinct()
    refunds = fresh_refunds.unionByName(kept_refunds)
    return K.finish_daily_kpis(sales_side, refunds, sessions)


def changed_days(merged: DataFrame, stored: DataFrame) -> DataFrame:
    """Days whose rows differ between the merged and the stored table."""
    cols = list(DAILY_KPI_COLUMNS)
    new_rows = merged.select(*cols).exceptAll(stored.select(*cols))
    gone_rows = stored.select(*cols).exceptAll(merged.select(*cols))
    return new_rows.select("Date").unionByName(gone_rows.select("Date")).distinct()


def write_merge(merged: DataFrame, stored_path: str) -> int:
    """Rewrite only the months of the stored table that hold a changed day; returns the changed days."""
    spark = merged.sparkSession
    stored = read_days(spark, stored_path)
    if stored is None:
        upsert_days(merged, stored_path)
        return merged.select("Date").distinct().count()
    changed = materialize(changed_days(merged, stored))
    n = changed.count()
    if n:
        # The new rows are computed from the stored files, so they are
        # materialised before those files' partitions are replaced.
        months = changed.select(month_of(F.col("Date")).alias("_m")).distinct()
        rows = merged.join(F.broadcast(months), month_of(F.col("Date")) == F.col("_m"), "left_semi")
        upsert_days(materialize(rows), stored_path)
    return n
