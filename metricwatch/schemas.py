"""Declared schemas of the raw inputs and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "boolean": BooleanType(),
}


def flat_schema(ddl: str) -> StructType:
    """``StructType`` from 'name type, ...' with flat types, usable before any session exists."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


RAW_SCHEMAS: dict[str, StructType] = {
    "invoice_lines": flat_schema(
        "InvoiceNo string, StockCode string, Description string, Quantity bigint, "
        "InvoiceDate timestamp_ntz, UnitPrice double, CustomerID string, Country string"
    ),
    "products": flat_schema(
        "StockCode string, Description string, Supplier string, CostPrice double, "
        "UnitPrice_median double, LeadTimeDays double, Category string"
    ),
    "stock_snapshots": flat_schema(
        "SnapshotDate timestamp_ntz, StockCode string, Warehouse string, OnHandQty string"
    ),
    "web_sessions": flat_schema(
        "Date date, Sessions string, UniqueVisitors string, Channel string, Device string"
    ),
    "return_lines": flat_schema(
        "InvoiceDate timestamp_ntz, StockCode string, ReturnReason string, RefundAmount double"
    ),
    "events": flat_schema(
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
    ),
}

ALERT_SCHEMA = flat_schema(
    "Date date, KPI string, Value double, ZScore double, Direction string, Severity string"
)

CAUSE_COLUMNS = (
    "AlertDate", "KPI", "Severity", "Rank", "CauseCode", "Score", "Probability",
    "EvidenceNumber", "EvidenceBaseline", "EvidenceCount", "EvidenceText",
)

DAILY_KPI_COLUMNS = (
    "Date", "GrossRevenue", "NetRevenue", "TotalCost", "Orders", "UnitsSold", "ReturnUnits",
    "ReturnRows", "UniqueCustomers", "RefundAmount", "Profit", "ProfitMarginPct", "Sessions",
    "ConversionRate", "RefundRatePct",
    "Profit_7d_avg", "Profit_7d_std", "ConversionRate_7d_avg", "ConversionRate_7d_std",
    "RefundRatePct_7d_avg", "RefundRatePct_7d_std", "GrossRevenue_7d_avg", "GrossRevenue_7d_std",
)

SALES_DAY_COLUMNS = (
    "Date", "GrossRevenue", "NetRevenue", "TotalCost", "Orders", "UnitsSold", "ReturnUnits",
    "ReturnRows", "UniqueCustomers", "Profit", "ProfitMarginPct",
)

INVENTORY_KPI_COLUMNS = (
    "Date", "Snapshots", "NegativeStockCount", "MissingQtyCount", "TotalOnHand", "InconsistencyRatePct",
)
