"""Daily, weekly and per-site KPI tables.

Fact rows are reduced by a grouped aggregation first (partial aggregation
runs map-side, so a hot day or SKU is pre-combined before the shuffle); joins
to refunds and traffic and all rolling windows then work on one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch import config
from metricwatch.functions import from_units, money_sum, ratio_pct, units_sum
from metricwatch.operators.timeseries import add_baselines
from metricwatch.schemas import DAILY_KPI_COLUMNS

def enrich_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Attach product cost, supplier and category to clean sales lines.

    A left join on the cleaned code: a line whose code is on k product rows
    appears k times, an unmatched line once with null supplier and category.
    The product list grows with the business, so no broadcast is forced:
    adaptive execution broadcasts it when its measured size is small and
    otherwise splits the hot codes (the packing fee is on a tenth of all
    lines) of the sort-merge join.
    """
    lookup = products.select(
        "StockCode",
        F.col("CostPrice").alias("_ProductCost"),
        "SupplierClean",
        "CategoryClean",
    )
    joined = sales.join(lookup, "StockCode", "left")
    cost = F.coalesce(F.col("_ProductCost"), F.col("UnitPrice") * config.COST_SHARE_OF_PRICE)
    return joined.select(
        *[c for c in sales.columns],
        cost.alias("CostPrice"),
        "SupplierClean",
        "CategoryClean",
        (F.col("QuantityAbs") * cost).alias("LineCost"),
        (F.col("LineRevenue") - F.col("Quantity") * cost).alias("LineProfit"),
    )


def sales_measures() -> dict[str, Column]:
    """Sales-side daily sums over enriched lines."""
    qty = F.col("Quantity")
    return {
        "GrossRevenue": money_sum(F.col("LineRevenueAbs")),
        "NetRevenue": money_sum(F.col("LineRevenue")),
        "TotalCost": money_sum(F.col("LineCost")),
        "UnitsSold": F.coalesce(F.sum(F.when(qty > 0, qty)), F.lit(0)).cast("bigint"),
        "ReturnUnits": F.coalesce(F.sum(F.when(qty < 0, -qty)), F.lit(0)).cast("bigint"),
        "ReturnRows": F.count_if("IsReturn"),
    }


def _agg(df: DataFrame, keys: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    return df.groupBy(*keys).agg(*[c.alias(n) for n, c in measures.items()])


def daily_sales_side(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per day (and series): revenue, cost, orders, units, customers, profit and margin.

    Invoices and customers are counted over their distinct pairs, apart from
    the sums: counted together, every line would be repeated per distinct count.
    """
    keys = [*by, "Date"]
    sums = _agg(enriched, keys, sales_measures())
    pairs = enriched.select(*keys, "InvoiceNo", "CustomerID").distinct()
    counts = pairs.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.count_distinct("InvoiceNo").alias("Orders"), F.count_distinct("CustomerID").alias("UniqueCustomers")
    )
    same_day = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    daily = sums.join(counts, same_day).select(
        *keys, "GrossRevenue", "NetRevenue", "TotalCost", "Orders", "UnitsSold", "ReturnUnits", "ReturnRows", "UniqueCustomers"
    )
    profit = F.col("NetRevenue") - F.col("TotalCost")
    return daily.withColumns(
        {"Profit": profit, "ProfitMarginPct": ratio_pct(profit, F.col("GrossRevenue"))}
    )


def daily_refunds(returns: DataFrame) -> DataFrame:
    """Refunded pounds and claims per booking day, days without sales included."""
    return returns.groupBy("Date").agg(
        money_sum(F.col("RefundAmount")).alias("RefundAmount"), F.count(F.lit(1)).alias("Claims")
    )


def finish_daily_kpis(sales_side: DataFrame, refunds: DataFrame, sessions: DataFrame) -> DataFrame:
    """Join day-level sales, refunds and traffic into the 23-column daily KPI table.

    All three inputs have about one row per day. Refunds on days without
    sales are dropped (the table is keyed by sales days); a day with several
    traffic rows appears once per traffic row.
    """
    daily = sales_side.join(refunds.select("Date", "RefundAmount"), "Date", "left").join(
        sessions.select("Date", F.col("Sessions").alias("_SessionsRaw")), "Date", "left"
    )
    order = [F.col("Date"), F.col("_SessionsRaw").asc_nulls_last()]
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sessions_filled = F.coalesce(
        F.last("_SessionsRaw", ignorenulls=True).over(w), F.col("Orders") * float(config.SESSIONS_PER_ORDER)
    )
    refund = F.coalesce(F.col("RefundAmount"), F.lit(0.0))
    daily = daily.withColumns({"RefundAmount": refund, "Sessions": sessions_filled})
    daily = daily.withColumns(
        {
            "ConversionRate": F.when(F.col("Sessions") != 0, F.col("Orders") / F.col("Sessions") * 100),
            "RefundRatePct": ratio_pct(F.col("RefundAmount"), F.col("GrossRevenue"), F.lit(0.0)),
        }
    )
    daily = add_baselines(
        daily,
        config.BASELINE_COLUMNS,
        [F.col("Date"), F.col("Sessions")],
        config.BASELINE_ROWS,
        config.BASELINE_MIN_VALUES,
    )
    return daily.select(*DAILY_KPI_COLUMNS)


def daily_kpis(sales: DataFrame, products: DataFrame, sessions: DataFrame, returns: DataFrame) -> DataFrame:
    """Daily business KPIs with seven-row rolling baselines, from the clean tables."""
    enriched = enrich_sales(sales, products)
    return finish_daily_kpis(daily_sales_side(enriched), daily_refunds(returns), sessions)


def supplier_weekly_kpis(enriched: DataFrame) -> DataFrame:
    """Revenue, units, mean unit price and distinct invoices per week and supplier.

    Only sold lines (quantity > 0) with a product row count. The mean price is
    an exact sum of micro-units divided once, to ten decimals.
    """
    price = units_sum(F.col("UnitPrice")).cast("decimal(26,0)") * F.lit(Decimal("0.000001"))
    sold = enriched.where((F.col("Quantity") > 0) & F.col("SupplierClean").isNotNull())
    return sold.groupBy("YearWeek", "SupplierClean").agg(
        money_sum(F.col("LineRevenueAbs")).alias("Revenue"),
        F.sum("Quantity").cast("bigint").alias("Units"),
        (price / F.count("UnitPrice")).cast("decimal(32,10)").cast("double").alias("AvgUnitPrice"),
        F.count_distinct("InvoiceNo").alias("Orders"),
    )


def inventory_daily_kpis(inventory: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Snapshot count, negative and missing counts, stock on hand and inconsistency rate per day."""
    out = inventory.groupBy(*by, F.to_date("SnapshotDate").alias("Date")).agg(
        F.count(F.lit(1)).alias("Snapshots"),
        F.count_if("IsNegativeStock").alias("NegativeStockCount"),
        F.count_if("IsMissingQty").alias("MissingQtyCount"),
        money_sum(F.col("OnHandQty")).alias("TotalOnHand"),
    )
    rate = (F.col("NegativeStockCount") + F.col("MissingQtyCount")) / F.col("Snapshots") * 100
    return out.withColumn("InconsistencyRatePct", rate)


def warehouse_inventory_kpis(inventory: DataFrame) -> DataFrame:
    """Inventory daily KPIs per cleaned warehouse, so drift can be watched per site."""
    return inventory_daily_kpis(inventory, by=("WarehouseClean",))


def country_daily_kpis(enriched: DataFrame) -> DataFrame:
    """Sales-side daily KPIs per customer country with per-country rolling baselines."""
    daily = daily_sales_side(enriched.where(F.col("Country").isNotNull()), by=("Country",))
    return add_baselines(
        daily,
        ("Profit", "GrossRevenue"),
        [F.col("Date")],
        config.BASELINE_ROWS,
        config.BASELINE_MIN_VALUES,
        by=("Country",),
    )


def category_daily_profit(enriched: DataFrame) -> DataFrame:
    """Profit per cleaned category and day, with its share of the day's profit."""
    out = enriched.groupBy("CategoryClean", "Date").agg(
        money_sum(F.col("LineRevenueAbs")).alias("GrossRevenue"),
        money_sum(F.col("LineRevenue")).alias("NetRevenue"),
        money_sum(F.col("LineCost")).alias("TotalCost"),
        (
            F.coalesce(units_sum(F.col("LineRevenue")), F.lit(0))
            - F.coalesce(units_sum(F.col("LineCost")), F.lit(0))
        ).alias("_ProfitUnits"),
    )
    day_total = F.sum("_ProfitUnits").over(Window.partitionBy("Date"))
    return out.select(
        "CategoryClean",
        "Date",
        "GrossRevenue",
        "NetRevenue",
        "TotalCost",
        (F.col("NetRevenue") - F.col("TotalCost")).alias("Profit"),
        F.when(day_total != 0, from_units(F.col("_ProfitUnits")) / from_units(day_total)).alias("ProfitShare"),
    )


def session_channel_mix(sessions: DataFrame) -> DataFrame:
    """Days, sessions and share of days per cleaned channel and device."""
    mix = sessions.groupBy("ChannelClean", "DeviceClean").agg(
        F.count(F.lit(1)).alias("Days"), money_sum(F.col("Sessions")).alias("Sessions")
    )
    total = sessions.agg(F.count(F.lit(1))).scalar()
    return mix.withColumn("Share", F.col("Days") / total)


def approx_daily_distinct_counts(sales: DataFrame, log_size: int = config.APPROX_DISTINCT_LOG_SIZE) -> DataFrame:
    """HyperLogLog estimates of daily distinct invoices and customers.

    For histories too large for exact distinct counts: each day keeps a
    fixed-size sketch instead of every key, so the shuffle carries sketches,
    not invoice numbers. Sketches have 2 to ``log_size`` cells and are exact for small days.
    """
    estimate = lambda c: F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, log_size)), F.lit(0)).cast("double")
    return sales.groupBy("Date").agg(
        estimate(F.col("InvoiceNo")).alias("Orders"),
        estimate(F.col("CustomerID").cast("long")).alias("UniqueCustomers"),
    )
