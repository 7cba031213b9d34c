"""Which purchases returned goods came from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_STATE = "struct<top:bigint,floor:bigint,open:array<struct<low:bigint,high:bigint,date:date>>," \
    "found:array<struct<PurchaseDate:date,ReturnDate:date,Units:bigint>>>"


def lines_of_returned_codes(sales: DataFrame) -> DataFrame:
    """Purchases and returns of every customer and code that has a return; the others give no row.

    Few codes come back, so this one pass over narrow lines leaves little for the steps after it. Hashing the returns
    spares sorting all purchases.
    """
    quantity = F.col("Quantity")
    known = sales.where(F.col("CustomerID").isNotNull()).select("CustomerID", "StockCode", "Date", "InvoiceDate", "Quantity", "IsReturn")
    moved = known.where((quantity < 0) | (quantity > 0) & ~F.col("IsReturn")).drop("IsReturn")
    returned = known.where(quantity < 0).select(F.col("CustomerID").alias("_customer"), F.col("StockCode").alias("_code"))
    same = (F.col("CustomerID") == F.col("_customer")) & F.col("StockCode").eqNullSafe(F.col("_code"))
    return moved.join(returned.hint("shuffle_hash"), same, "left_semi")


def daily_balance(lines: DataFrame) -> DataFrame:
    """Per customer, code and day: units returned (``Returned``), those of them bought earlier (``Earlier``), and units kept.

    Within a day, the running balance of units tells all three: how far it falls below the day's start is what
    must come from earlier days, and what stands above that low at the end is kept (``Kept``).
    """
    moments = lines.groupBy("CustomerID", "StockCode", "Date", "InvoiceDate", (F.col("Quantity") < 0).alias("_back")).agg(
        F.sum("Quantity").alias("_units")
    )
    in_order = Window.partitionBy("CustomerID", "StockCode", "Date").orderBy("InvoiceDate", "_back")
    lowest = F.least(F.min("_balance"), F.lit(0))
    return moments.withColumn("_balance", F.sum("_units").over(in_order)).groupBy("CustomerID", "StockCode", "Date").agg(
        F.coalesce(-F.sum(F.when(F.col("_back"), F.col("_units"))), F.lit(0)).alias("Returned"),
        (-lowest).alias("Earlier"), (F.sum("_units") - lowest).alias("Kept"),
    )


def _take_back(state: Column, day: Column) -> Column:
    """Lay the day's balance on the units still out: ``open`` holds them as levels of the running balance, oldest lowest."""
    level = state["top"] - day["Earlier"]
    taken = F.transform(
        F.filter(state["open"], lambda u: u["high"] > level),
        lambda u: F.struct(
            u["date"].alias("PurchaseDate"), day["Date"].alias("ReturnDate"),
            (u["high"] - F.greatest(u["low"], level)).alias("Units"),
        ),
    )
    unmatched = F.struct(
        F.lit(None).cast("date").alias("PurchaseDate"), day["Date"].alias("ReturnDate"), (state["floor"] - level).alias("Units")
    )
    left = F.transform(
        F.filter(state["open"], lambda u: u["low"] < level),
        lambda u: F.struct(u["low"].alias("low"), F.least(u["high"], level).alias("high"), u["date"].alias("date")),
    )
    bought = F.struct(level.alias("low"), (level + day["Kept"]).alias("high"), day["Date"].alias("date"))
    some = lambda entry, units: F.filter(F.array(entry), lambda _: units > 0)
    return F.struct(
        (level + day["Kept"]).alias("top"), F.least(state["floor"], level).alias("floor"),
        F.concat(left, some(bought, day["Kept"])).alias("open"),
        F.concat(state["found"], taken, some(unmatched, state["floor"] - level)).alias("found"),
    ).cast(_STATE)


def returned_purchases(sales: DataFrame) -> DataFrame:
    """Units returned per customer, code, day of purchase and day of return.

    A returned unit takes back the customer's latest purchase of that code that isn't taken back yet; at the same
    moment, purchases come first. Units without such a purchase have no purchase date, and later purchases don't make
    up for them. Lines are reduced to one balance per day before days are matched in order, so what a task holds of a
    customer and code is bounded by the number of days, whatever the number of lines. Lines without a customer play no part.
    """
    day = F.struct("Date", "Earlier", "Kept", "Returned")
    histories = daily_balance(lines_of_returned_codes(sales)).groupBy("CustomerID", "StockCode").agg(
        F.sort_array(F.collect_list(day)).alias("_days")
    )
    zero = F.lit(0).cast("bigint")
    start = F.struct(zero.alias("top"), zero.alias("floor"), F.array().alias("open"), F.array().alias("found")).cast(_STATE)
    across = F.aggregate("_days", start, _take_back, lambda state: state["found"])
    same_day = F.transform(
        F.filter("_days", lambda d: d["Returned"] > d["Earlier"]),
        lambda d: F.struct(
            d["Date"].alias("PurchaseDate"), d["Date"].alias("ReturnDate"), (d["Returned"] - d["Earlier"]).alias("Units")
        ),
    )
    found = histories.select("CustomerID", "StockCode", F.inline(F.concat(across, same_day)))
    return found.withColumn("DaysKept", F.datediff("ReturnDate", "PurchaseDate"))
