"""Data-quality summaries and key checks of the cleaned inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch import config
from metricwatch.functions import money_sum, round_even


class KeyCheckError(ValueError):
    """A key that the join plans rely on is not unique."""


def dq_sales(sales: DataFrame) -> DataFrame:
    """One-row profile of clean sales: size, date range, distinct keys, returns, missing shares (null without rows).

    Each key is counted over its own column: counted in one aggregation, every line would be repeated per key.
    """
    rows = F.count(F.lit(1))
    distinct = lambda c: sales.select(c).distinct().agg(F.count(c)).scalar()
    profile = sales.agg(
        rows.alias("TotalRows"),
        F.to_date(F.min("InvoiceDate")).alias("FirstDate"),
        F.to_date(F.max("InvoiceDate")).alias("LastDate"),
        F.count_if("IsReturn").alias("ReturnRows"),
        round_even(F.try_divide(F.count_if(F.col("CustomerID").isNull()), rows) * 100, 1).alias("MissingCustomerPct"),
        round_even(
            F.try_divide(F.count_if(F.col("Description") == config.DESCRIPTION_MISSING), rows) * 100, 1
        ).alias("MissingDescriptionPct"),
    )
    return profile.select(
        "TotalRows", "FirstDate", "LastDate", distinct("InvoiceNo").alias("UniqueInvoices"),
        distinct("StockCode").alias("UniqueSKUs"), "ReturnRows", "MissingCustomerPct", "MissingDescriptionPct",
    )


def dq_inventory(inventory: DataFrame) -> DataFrame:
    """One-row profile of clean stock counts, with distinct raw warehouse spellings."""
    return inventory.agg(
        F.count(F.lit(1)).alias("Snapshots"),
        F.count_if("IsNegativeStock").alias("NegativeStockRows"),
        F.count_if("IsMissingQty").alias("MissingQtyRows"),
        F.count_distinct("Warehouse").alias("RawWarehouses"),
    )


def dq_suppliers(products: DataFrame) -> DataFrame:
    """Product rows per cleaned supplier name."""
    return products.groupBy("SupplierClean").agg(F.count(F.lit(1)).alias("SKU_Count"))


def dq_return_reasons(returns: DataFrame) -> DataFrame:
    """Frequency and share of each cleaned return reason, most frequent first."""
    counts = returns.groupBy("ReturnReasonClean").agg(F.count(F.lit(1)).alias("Count"))
    total = returns.agg(F.count(F.lit(1))).scalar()
    rank = F.row_number().over(Window.orderBy(F.col("Count").desc(), F.col("ReturnReasonClean"))).cast("int")
    return counts.select("ReturnReasonClean", "Count", (F.col("Count") / total).alias("Share"), rank.alias("Rank"))


def product_key_check(products: DataFrame) -> DataFrame:
    """Cleaned SKUs on more than one product row, with how many distinct rows they have.

    An empty result means the product join cannot multiply sales lines.
    """
    row = F.struct(*[F.col(c) for c in products.columns])
    return (
        products.groupBy("StockCode")
        .agg(F.count(F.lit(1)).alias("Rows"), F.count_distinct(row).alias("DistinctRows"))
        .where(F.col("Rows") > 1)
    )


def session_date_check(raw_sessions: DataFrame) -> DataFrame:
    """Traffic dates on more than one row, with how many distinct raw session texts they carry."""
    return (
        raw_sessions.groupBy("Date")
        .agg(F.count(F.lit(1)).alias("Rows"), F.count_distinct("Sessions").alias("DistinctSessions"))
        .where(F.col("Rows") > 1)
    )


def assert_unique(check: DataFrame, what: str) -> None:
    """Fail the run when a key check found repeated keys."""
    bad = check.limit(5).collect()
    if bad:
        raise KeyCheckError(f"{what}: repeated keys, e.g. {[r[0] for r in bad]}")


def checked(check: DataFrame, what: str, strict: bool) -> DataFrame:
    """The check's rows; if ``strict``, any row fails the run."""
    if strict:
        assert_unique(check, what)
    return check


def orphan_refund_days(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """Days with refund claims but no clean sales line; their refunds never reach the daily KPIs."""
    refunds = returns.groupBy("Date").agg(
        F.count(F.lit(1)).alias("Claims"), money_sum(F.col("RefundAmount")).alias("RefundAmount")
    )
    return refunds.join(sales.select("Date").distinct(), "Date", "left_anti")


def unmatched_sales_skus(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sold codes with no product row: their cost is estimated and they drop out of supplier KPIs."""
    lines = sales.join(products.select("StockCode").distinct(), "StockCode", "left_anti")
    return lines.groupBy("StockCode").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.coalesce(F.sum(F.when(F.col("Quantity") > 0, F.col("Quantity"))), F.lit(0)).cast("bigint").alias("UnitsSold"),
        money_sum(F.col("LineRevenueAbs")).alias("GrossRevenue"),
    )
