"""Stock counts against what was sold and returned between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOVEMENTS = ("UnitsSold", "UnitsReturned", "RefundClaims")


def daily_movements(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Units sold, units returned and refund claims per code and day."""
    qty, none = F.col("Quantity"), F.lit(0).cast("bigint")
    sold = sales.select(
        "StockCode", "Date", F.when(qty > 0, qty).otherwise(none).alias("UnitsSold"),
        F.when(qty < 0, -qty).otherwise(none).alias("UnitsReturned"), none.alias("RefundClaims"),
    )
    claims = returns.select(
        "StockCode", "Date", none.alias("UnitsSold"), none.alias("UnitsReturned"), F.lit(1).cast("bigint").alias("RefundClaims")
    )
    return sold.unionByName(claims).groupBy("StockCode", "Date").agg(*(F.sum(c).alias(c) for c in MOVEMENTS))


def stock_reconciliation(inventory: DataFrame, sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Successive counts of a code in a warehouse, and the part of the change that no movement explains.

    A day's last count holds at its end; of equal times, the largest. Movements are reduced per code and day, and
    counts and movements are merged in day order: a running total at each count makes the movements between
    two counts a subtraction, so no span of days is ever expanded. A positive ``Unexplained`` means deliveries or
    unrecorded returns, a negative one losses. Sales name no warehouse, so each warehouse of a code sees all of them.
    """
    latest = F.max(F.struct("SnapshotDate", "OnHandQty"))
    counts = (
        inventory.where(F.col("OnHandQty").isNotNull())
        .groupBy("StockCode", "WarehouseClean", F.to_date("SnapshotDate").alias("Date"))
        .agg(latest["OnHandQty"].alias("ToQty"))
        .withColumns({c: F.lit(0).cast("bigint") for c in MOVEMENTS})
        .withColumn("_count", F.lit(True))
    )
    moved = daily_movements(sales, returns).withColumn("_count", F.lit(False))
    to_date = Window.partitionBy("StockCode").orderBy("Date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    merged = counts.unionByName(moved, allowMissingColumns=True)
    totals = merged.withColumns({c: F.sum(c).over(to_date) for c in MOVEMENTS}).where("_count")
    before = Window.partitionBy("StockCode", "WarehouseClean").orderBy("Date")
    since = {c: F.col(c) - F.lag(c).over(before) for c in MOVEMENTS}
    pairs = totals.select(
        "StockCode", "WarehouseClean", F.lag("Date").over(before).alias("FromDate"), F.col("Date").alias("ToDate"),
        F.lag("ToQty").over(before).alias("FromQty"), "ToQty", *(v.alias(c) for c, v in since.items()),
    )
    unexplained = F.col("ToQty") - F.col("FromQty") + F.col("UnitsSold") - F.col("UnitsReturned")
    return pairs.where(F.col("FromDate").isNotNull()).withColumn("Unexplained", unexplained)
