"""Who buys: exact distinct customers over any period, and guests against known customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.functions import from_units, money_sum, units_sum, year_month, year_week

EXACT = float(1 << 53)  # from here on, a double no longer tells whole numbers apart


def customer_days(sales: DataFrame) -> DataFrame:
    """Each day's customers as bitmaps, from which any longer period can be counted without the sales lines.

    Whole customer numbers set a bit in the bitmap of their range of 32,768 numbers (``Bucket``). The rare others,
    fractional or very large, have a row each with the number itself in ``Other``. A day without any known customer has one
    row with an empty bitmap. Numbers given out in sequence fill few ranges, whatever the number of sales.
    """
    id = F.col("CustomerID")
    whole = (id == F.floor(id)) & (F.abs(id) < EXACT)
    number = F.when(whole, id.cast("bigint"))
    keyed = sales.select(
        "Date", F.bitmap_bucket_number(number).alias("Bucket"), F.when(~whole, id).alias("Other"),
        F.bitmap_bit_position(number).alias("_bit"),
    )
    return keyed.groupBy("Date", "Bucket", "Other").agg(F.bitmap_construct_agg("_bit").alias("Customers"))


def customers_by_period(days: DataFrame) -> DataFrame:
    """Distinct customers per day, week and month from the table of :func:`customer_days`."""
    date = F.col("Date")
    periods = F.array(*(
        F.struct(F.lit(kind).alias("PeriodType"), value.alias("Period"))
        for kind, value in (("day", date.cast("string")), ("week", year_week(date)), ("month", year_month(date)))
    ))
    merged = (
        days.select("*", F.inline(periods)).groupBy("PeriodType", "Period", "Bucket", "Other")
        .agg(F.bitmap_count(F.bitmap_or_agg("Customers")).alias("_n"))
    )
    people = F.when(F.col("Other").isNotNull(), 1).otherwise(F.col("_n"))
    return merged.groupBy("PeriodType", "Period").agg(F.sum(people).cast("bigint").alias("UniqueCustomers"))


def guest_checkout_kpis(sales: DataFrame) -> DataFrame:
    """Orders, revenue and returns per month of guests (lines without a customer number) and of known customers.

    An invoice with lines of both kinds counts as an order of each.
    """
    monthly = sales.groupBy("YearMonth", F.col("CustomerID").isNull().alias("Guest")).agg(
        F.count_distinct("InvoiceNo").alias("Orders"),
        F.coalesce(units_sum(F.col("LineRevenueAbs")), F.lit(0)).cast("decimal(38,0)").alias("_gross"),
        money_sum(F.col("LineRevenue")).alias("NetRevenue"),
        F.count_if("IsReturn").alias("ReturnRows"),
    )
    gross, month = from_units(F.col("_gross")), F.sum("_gross").over(Window.partitionBy("YearMonth"))
    return monthly.select(
        "YearMonth", "Guest", "Orders", gross.alias("GrossRevenue"), "NetRevenue", "ReturnRows",
        F.when(month != 0, gross / from_units(month) * 100).alias("RevenueSharePct"),
    )
