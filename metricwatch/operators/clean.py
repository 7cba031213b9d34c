"""Cleaning of the five raw inputs.

Each cleaner is a narrow projection (plus one filter for sales), so it runs
map-side without a shuffle and streams as well as it batches. Only the
session gap fill needs an ordered window; that table has one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch import config
from metricwatch.functions import (
    map_values,
    normalize_code,
    strip_text,
    title_case,
    to_number,
    year_month,
    year_week,
)

SALES_COLUMNS = (
    "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID",
    "Country", "IsReturn", "QuantityAbs", "LineRevenue", "LineRevenueAbs", "Date", "YearWeek", "YearMonth",
)
RAW_SALES_COLUMNS = (
    "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country",
)


def junk_reason(price: Column, qty: Column) -> Column:
    """Why sales cleaning drops a line, or null when it keeps it."""
    return (
        F.when(price.isNull(), "missing_price")
        .when(price < 0, "negative_price")
        .when((price == 0) & (qty == 0), "zero_price_and_quantity")
    )


def keeps_line(price: Column, qty: Column) -> Column:
    """The complement of :func:`junk_reason`, as plain predicates the Parquet scan can push down."""
    return price.isNotNull() & (price >= 0) & ~F.coalesce((price == 0) & (qty == 0), F.lit(False))


def clean_sales(raw: DataFrame) -> DataFrame:
    """Analysis-ready invoice lines: return flag, amounts and calendar keys.

    Lines with a missing or negative price, or with both price and quantity 0,
    are dropped (see :func:`sales_junk_rows`); zero-price lines with another
    quantity stay. Repeated lines are kept: the source has no line key.
    """
    qty = F.col("Quantity")
    invoice = strip_text("InvoiceNo")
    kept = raw.where(keeps_line(F.col("UnitPrice"), qty))
    out = kept.select(
        invoice.alias("InvoiceNo"),
        normalize_code("StockCode").alias("StockCode"),
        F.upper(strip_text(F.coalesce(F.col("Description"), F.lit(config.DESCRIPTION_MISSING)))).alias(
            "Description"
        ),
        qty.alias("Quantity"),
        F.col("InvoiceDate"),
        F.col("UnitPrice"),
        to_number("CustomerID").alias("CustomerID"),
        strip_text("Country").alias("Country"),
        (F.coalesce(qty < 0, F.lit(False)) | F.coalesce(invoice.startswith("C"), F.lit(False))).alias("IsReturn"),
        F.abs(qty).alias("QuantityAbs"),
        (qty * F.col("UnitPrice")).alias("LineRevenue"),
        (F.abs(qty) * F.col("UnitPrice")).alias("LineRevenueAbs"),
        F.to_date("InvoiceDate").alias("Date"),
    )
    return out.withColumns({"YearWeek": year_week(F.col("Date")), "YearMonth": year_month(F.col("Date"))})


def sales_junk_rows(raw: DataFrame) -> DataFrame:
    """The raw lines that :func:`clean_sales` drops, each with the rule that dropped it."""
    reason = junk_reason(F.col("UnitPrice"), F.col("Quantity"))
    return raw.select(*RAW_SALES_COLUMNS, reason.alias("Reason")).where(F.col("Reason").isNotNull())


def clean_products(raw: DataFrame) -> DataFrame:
    """Product list with normalised codes, supplier and category labels and repaired costs.

    A missing lead time takes the exact median of the known ones, computed as
    a scalar subquery inside the same plan. Repeated SKUs are kept; see
    :func:`metricwatch.operators.quality.product_key_check`.
    """
    median_lead = raw.agg(F.median("LeadTimeDays")).scalar()
    return raw.select(
        normalize_code("StockCode").alias("StockCode"),
        F.upper(strip_text(F.coalesce(F.col("Description"), F.lit(config.DESCRIPTION_MISSING)))).alias(
            "Description"
        ),
        F.col("Supplier"),
        F.coalesce(
            F.abs(F.col("CostPrice")), F.col("UnitPrice_median") * config.COST_SHARE_OF_PRICE
        ).alias("CostPrice"),
        F.col("UnitPrice_median"),
        F.coalesce(F.col("LeadTimeDays"), median_lead).alias("LeadTimeDays"),
        F.col("Category"),
        strip_text(map_values("Supplier", config.SUPPLIER_ALIASES, config.SUPPLIER_MISSING)).alias(
            "SupplierClean"
        ),
        map_values("Category", config.CATEGORY_ALIASES, config.CATEGORY_MISSING).alias("CategoryClean"),
    )


def clean_inventory(raw: DataFrame) -> DataFrame:
    """Stock counts with a parsed quantity, a cleaned warehouse and stock-issue flags."""
    qty = to_number("OnHandQty")
    return raw.select(
        F.col("SnapshotDate"),
        normalize_code("StockCode").alias("StockCode"),
        F.col("Warehouse"),
        qty.alias("OnHandQty"),
        map_values("Warehouse", config.WAREHOUSE_ALIASES, config.WAREHOUSE_MISSING).alias("WarehouseClean"),
        F.coalesce(qty < 0, F.lit(False)).alias("IsNegativeStock"),
        qty.isNull().alias("IsMissingQty"),
    )


def fill_gaps(column: str, order: Sequence[str | Column], by: Sequence[str] = ()) -> Column:
    """Forward fill ``column`` in ``order``, then give leading nulls the first value.

    Returned as a column expression; a column with no value stays null.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    forward = F.last(column, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    first = F.first(column, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return F.coalesce(F.col(column), forward, first)


def clean_sessions(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Daily traffic with parsed, gap-filled counts and cleaned channel and device labels.

    Gaps are filled in date order (values before nulls, then ascending within
    a date), not in file order, so the result does not depend on how the rows
    arrived.
    """
    parsed = raw.withColumns({"Sessions": to_number("Sessions"), "UniqueVisitors": to_number("UniqueVisitors")})
    filled = parsed.withColumns(
        {
            c: fill_gaps(c, [F.col("Date"), F.col(c).isNull(), F.col(c)], by)
            for c in ("Sessions", "UniqueVisitors")
        }
    )
    return filled.select(
        *by,
        "Date",
        "Sessions",
        "UniqueVisitors",
        "Channel",
        "Device",
        map_values("Channel", config.CHANNEL_ALIASES, config.CHANNEL_MISSING).alias("ChannelClean"),
        F.coalesce(title_case("Device"), F.lit(config.DEVICE_MISSING)).alias("DeviceClean"),
    )


def clean_returns(raw: DataFrame) -> DataFrame:
    """Refund claims with a normalised SKU, a cleaned reason and the booking day."""
    return raw.select(
        F.col("InvoiceDate"),
        normalize_code("StockCode").alias("StockCode"),
        F.col("ReturnReason"),
        F.col("RefundAmount"),
        map_values("ReturnReason", config.RETURN_REASON_ALIASES, config.RETURN_REASON_MISSING).alias(
            "ReturnReasonClean"
        ),
        F.to_date("InvoiceDate").alias("Date"),
    )
