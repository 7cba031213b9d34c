"""What changed around alert days: profit by dimension, selling prices, and claims without a sale.

Facts are reduced per day first. An alert's look-back span becomes one row per calendar day, as in
:mod:`metricwatch.operators.causes`, so overlapping spans repeat reduced rows and never raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch import config
from metricwatch.functions import money_sum, units_sum
from metricwatch.functions.numeric import MONEY_SCALE
from metricwatch.operators.causes import alert_days

DIMENSIONS = ("Country", "SupplierClean", "CategoryClean", "StockCode")
PRICE_SPAN = 7  # days before a conversion alert whose prices are compared
CLAIM_DAYS = 11  # a claim is booked at most so many days after its return


def _alerts(days: DataFrame) -> DataFrame:
    return days.select(F.col("Date").alias("AlertDate")).distinct()


def profit_alert_contributions(alerts: DataFrame, enriched: DataFrame) -> DataFrame:
    """How much each country, supplier, category and code contributed to the change behind each profit alert.

    Daily profit of the 8 days up to the alert is compared with that of the 14 days before. Lines are summed once
    per day and combination of the four dimensions; all four splits are made from that. Profits are whole micro-units
    until the end, so every dimension has exactly the same total change. Null is a member like any other.
    """
    days = alert_days(_alerts(alerts), config.BASELINE_FROM, 0)
    units = F.coalesce(units_sum(F.col("LineRevenue")), F.lit(0)) - F.coalesce(units_sum(F.col("LineCost")), F.lit(0))
    wanted = enriched.join(F.broadcast(days.select("Day").distinct()), F.col("Date") == F.col("Day"), "left_semi")
    daily = wanted.groupBy("Date", *DIMENSIONS).agg(units.cast("decimal(38,0)").alias("_units"))
    member = F.array(*(F.struct(F.lit(d).alias("Dimension"), F.col(d).alias("Member")) for d in DIMENSIONS))
    members = (
        daily.select("Date", "_units", F.inline(member)).groupBy("Date", "Dimension", "Member").agg(F.sum("_units").alias("_units"))
    )
    recent = F.col("Back") <= config.RECENT_DAYS
    span = lambda inside: F.coalesce(F.sum(F.when(inside, F.col("_units"))), F.lit(0)).cast("decimal(38,0)")
    sums = members.join(days, F.col("Date") == F.col("Day")).groupBy("AlertDate", "Dimension", "Member").agg(
        span(recent).alias("_recent"), span(~recent).alias("_baseline")
    )
    n_recent = config.RECENT_DAYS + 1
    n_baseline = config.BASELINE_FROM - config.RECENT_DAYS
    # The change times both numbers of days is a whole number.
    change = (F.col("_recent") * n_baseline - F.col("_baseline") * n_recent).cast("decimal(38,0)")
    whole = Window.partitionBy("AlertDate", "Dimension")
    total = F.sum(F.col("_change").cast("double")).over(whole)
    is_zero = F.sum("_change").over(whole) == 0
    pounds = lambda c, n: F.col(c).cast("double") / MONEY_SCALE / n
    return sums.withColumn("_change", change).select(
        "AlertDate", "Dimension", "Member",
        pounds("_recent", n_recent).alias("RecentProfit"),
        pounds("_baseline", n_baseline).alias("BaselineProfit"),
        pounds("_change", n_recent * n_baseline).alias("Change"),
        F.when(~is_zero, F.col("_change").cast("double") / total).alias("Contribution"),
        F.row_number().over(whole.orderBy(F.abs("_change").desc(), "Member")).cast("bigint").alias("Rank"),
    )


def profit_change_bridge(alerts: DataFrame, enriched: DataFrame) -> DataFrame:
    """Why daily profit changed before each profit alert: volume, mix, price, cost, range and returns.

    The 8 days up to the alert are compared with the 14 days before, per day. For codes sold in both spans, volume is
    what selling more or fewer units overall would have brought, mix what the shift between codes did, and price
    and cost what each unit brought and cost more. Range is the profit of codes sold in one span only. The six effects add up
    to the change. Lines are summed once per day and code, so overlapping spans repeat those sums only.
    """
    days = alert_days(_alerts(alerts), config.BASELINE_FROM, 0)
    sold, back = F.col("Quantity") > 0, F.col("Quantity") < 0
    revenue, cost = F.col("LineRevenue"), F.col("LineCost")
    wanted = enriched.join(F.broadcast(days.select("Day").distinct()), F.col("Date") == F.col("Day"), "left_semi")
    daily = wanted.groupBy("Date", "StockCode").agg(
        F.sum(F.when(sold, F.col("Quantity"))).alias("_q"),
        money_sum(F.when(sold, revenue)).alias("_r"), money_sum(F.when(sold, cost)).alias("_c"),
        (money_sum(F.when(back, revenue)) - money_sum(F.when(back, cost))).alias("_b"),
    )
    recent = F.col("Back") <= config.RECENT_DAYS
    n_recent, n_baseline = config.RECENT_DAYS + 1, config.BASELINE_FROM - config.RECENT_DAYS
    rate = lambda c, inside, n: F.coalesce(F.sum(F.when(inside, F.col(c))), F.lit(0)) / n
    codes = daily.join(days, F.col("Date") == F.col("Day")).groupBy("AlertDate", "StockCode").agg(
        *(rate(f"_{c}", recent, n_recent).alias(f"{c}1") for c in "qrcb"),
        *(rate(f"_{c}", ~recent, n_baseline).alias(f"{c}0") for c in "qrcb"),
    )
    q1, r1, c1, b1, q0, r0, c0, b0 = (F.col(c + n) for n in "10" for c in "qrcb")
    both = (q1 > 0) & (q0 > 0)
    total = lambda x: F.coalesce(F.sum(x), F.lit(0.0))
    shared = lambda x: total(F.when(both, x))
    sums = codes.groupBy("AlertDate").agg(
        (total(r1 - c1 + b1) - total(r0 - c0 + b0)).alias("Change"),
        F.coalesce(F.sum(F.when(both, q1)) / F.sum(F.when(both, q0)), F.lit(1.0)).alias("_growth"),
        shared(r0 - c0).alias("_before"), shared(q1 * (r0 - c0) / q0).alias("_same_margin"),
        shared(r1 - q1 * r0 / q0).alias("Price"), shared(q1 * c0 / q0 - c1).alias("Cost"),
        total(F.when(~both, r1 - c1 - (r0 - c0))).alias("Range"), total(b1 - b0).alias("Returns"),
    )
    return sums.select(
        "AlertDate", "Change", ((F.col("_growth") - 1) * F.col("_before")).alias("Volume"),
        (F.col("_same_margin") - F.col("_growth") * F.col("_before")).alias("Mix"), "Price", "Cost", "Range", "Returns",
    )


def conversion_price_changes(alerts: DataFrame, sales: DataFrame) -> DataFrame:
    """Every code's median price on the day of a conversion alert and in the week before.

    Sale lines are first counted per day, code and price. A median over any span comes from these counts, so it
    is exact and no line is read again for another alert.
    """
    days = alert_days(_alerts(alerts), PRICE_SPAN, 0)
    sold = sales.where((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0))
    prices = sold.groupBy("Date", "StockCode", "UnitPrice").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("Quantity").alias("_units")
    )
    today = F.col("Back") == 0
    spans = prices.join(days, F.col("Date") == F.col("Day")).groupBy("AlertDate", "StockCode")
    median = lambda inside: F.percentile(F.when(inside, F.col("UnitPrice")), 0.5, F.when(inside, F.col("_lines")).otherwise(0))
    found = spans.agg(
        median(today).alias("DayPrice"), median(~today).alias("PriorPrice"),
        F.sum(F.when(today, F.col("_units"))).alias("DayUnits"), F.sum(F.when(~today, F.col("_units"))).alias("PriorUnits"),
    )
    change = (F.col("DayPrice") - F.col("PriorPrice")) / F.col("PriorPrice") * 100
    return found.where(F.col("DayUnits").isNotNull() & F.col("PriorUnits").isNotNull()).select(
        "AlertDate", "StockCode", "DayPrice", "PriorPrice", change.alias("ChangePct"), "DayUnits", "PriorUnits"
    )


def refund_claims_without_sale(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """Refund claims without a returned line of the same code on the day or in the 11 days before.

    Only whether a code was returned on a day matters, so both sides are reduced to codes and days. In day order, the
    last return day seen so far tells whether a claim day is matched; claims on matched days then go.
    """
    returned = sales.where("IsReturn").select("StockCode", "Date", F.col("Date").alias("_returned")).distinct()
    claimed = returns.select("StockCode", "Date", F.lit(None).cast("date").alias("_returned")).distinct()
    so_far = Window.partitionBy("StockCode").orderBy("Date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.max("_returned").over(so_far)
    days = returned.unionByName(claimed).withColumn("_last", last).where(F.col("_returned").isNull())
    matched = days.where(F.datediff("Date", "_last") <= CLAIM_DAYS).select("StockCode", "Date")
    return returns.join(matched, ["StockCode", "Date"], "left_anti").select(*returns.columns)
