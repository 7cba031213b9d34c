"""Root-cause ranking for alerts.

Every explainer is a set operation over all alerts at once, never a loop per
alert. Facts are first reduced per day (and code, reason or invoice). An
alert's look-back span is exploded into one row per calendar day, and that
small (alert, day) table is broadcast-joined to the reduced facts, so the
overlapping spans of nearby alerts never repeat a raw line.

Broadcast bound: deduplicated alerts hold at most one row per day and KPI,
so the span table has at most (days in history x KPIs x span length) rows,
a few hundred thousand for a decade of history, whatever the fact volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch import config
from metricwatch.functions import from_units, round_even, units_sum, weekday_name
from metricwatch.schemas import CAUSE_COLUMNS

ALERT_KEYS = ("AlertDate", "KPI", "Severity")


def alerts_of(alerts: DataFrame, kpi: str) -> DataFrame:
    """Deduplicated alerts of one KPI, keyed by ``AlertDate``."""
    return alerts.where(F.col("KPI") == kpi).select(
        F.col("Date").alias("AlertDate"), "KPI", "Severity"
    )


def alert_days(alerts: DataFrame, first_back: int, last_back: int) -> DataFrame:
    """One row per alert and calendar day from d - first_back to d - last_back.

    ``Back`` is the number of days before the alert day.
    """
    days = alerts.select("AlertDate").distinct().select(
        "AlertDate",
        F.explode(
            F.sequence(F.date_sub("AlertDate", first_back), F.date_sub("AlertDate", last_back))
        ).alias("Day"),
    )
    return F.broadcast(days.withColumn("Back", F.datediff("AlertDate", "Day")))


def _in_spans(facts: DataFrame, spans: DataFrame) -> DataFrame:
    return facts.join(spans, facts["Date"] == spans["Day"]).drop("Day")


def refund_lift(alerts: DataFrame, returns: DataFrame) -> DataFrame:
    """Refunds of the 8 days up to each profit alert against the 14 days before, and their lift."""
    profit = alerts_of(alerts, "Profit")
    spans = alert_days(profit, config.BASELINE_FROM, 0)
    refunded = returns.groupBy("Date").agg(units_sum(F.col("RefundAmount")).alias("_units"))
    facts = _in_spans(refunded, spans)
    recent = F.col("Back") <= config.RECENT_DAYS
    sums = facts.groupBy("AlertDate").agg(
        F.sum(F.when(recent, F.col("_units"))).alias("_recent"),
        F.sum(F.when(~recent, F.col("_units"))).alias("_base"),
    )
    out = profit.select("AlertDate").join(sums, "AlertDate", "left")
    r = from_units(F.col("_recent"))
    b = from_units(F.col("_base"))
    out = out.select("AlertDate", r.alias("RecentRefunds"), b.alias("BaselineRefunds"))
    lift = (
        F.when(F.col("BaselineRefunds") > 0, (F.col("RecentRefunds") - F.col("BaselineRefunds")) / F.col("BaselineRefunds"))
        .when(F.col("RecentRefunds") > 0, 1.0)
        .otherwise(0.0)
    )
    score = F.least(F.lit(0.95), F.greatest(F.lit(0.1), F.abs(F.col("Lift")) * 0.6 + 0.2))
    return out.withColumn("Lift", lift).withColumn("Score", score)


def top_returned_skus_by_alert(
    alerts: DataFrame, sales: DataFrame, products: DataFrame, k: int = config.TOP_RETURN_SKUS
) -> DataFrame:
    """The k SKUs with the largest returned line value in the 8 days up to each profit alert.

    Return lines are summed per day and code before they meet the overlapping
    alert spans, and cut to those before the product join. That join only repeats a line once per product row of its code (as the enriched
    sales table does), so only the code column of the product list is read.
    """
    spans = alert_days(alerts_of(alerts, "Profit"), config.RECENT_DAYS, 0)
    returned = sales.where(F.col("IsReturn")).groupBy("Date", "StockCode").agg(
        units_sum(F.col("LineRevenueAbs")).alias("_units")
    )
    facts = _in_spans(returned, spans).join(products.select("StockCode"), "StockCode", "left")
    amounts = facts.groupBy("AlertDate", "StockCode").agg(
        from_units(F.sum("_units")).alias("Amount")
    )
    w = Window.partitionBy("AlertDate").orderBy(F.col("Amount").desc(), F.col("StockCode"))
    ranked = amounts.withColumn("Rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("Rank") <= k).select("AlertDate", "Rank", "StockCode", "Amount")


def order_volume_decline(alerts: DataFrame, sales: DataFrame) -> DataFrame:
    """Distinct invoices of the 8 days up to each profit alert against half the 14 days before."""
    profit = alerts_of(alerts, "Profit")
    spans = alert_days(profit, config.BASELINE_FROM, 0)
    facts = _in_spans(sales.select("Date", "InvoiceNo").distinct(), spans)
    recent = F.col("Back") <= config.RECENT_DAYS
    counts = facts.groupBy("AlertDate").agg(
        F.count_distinct(F.when(recent, F.col("InvoiceNo"))).alias("_recent"),
        F.count_distinct(F.when(~recent, F.col("InvoiceNo"))).alias("_base"),
    )
    out = profit.select("AlertDate").join(counts, "AlertDate", "left").select(
        "AlertDate",
        F.coalesce("_recent", F.lit(0)).cast("bigint").alias("RecentInvoices"),
        F.coalesce("_base", F.lit(0)).cast("bigint").alias("BaselineInvoices"),
    )
    half = F.col("BaselineInvoices") / 2
    declining = (half > 0) & (F.col("RecentInvoices") < config.ORDER_DECLINE_FACTOR * half)
    return out.withColumn("Declining", declining)


def _candidate(
    code: str,
    ordinal: int,
    score: Column | float,
    number: Column | None = None,
    baseline: Column | None = None,
    count: Column | None = None,
    text: Column | None = None,
) -> Column:
    return F.struct(
        F.lit(ordinal).alias("Ordinal"),
        F.lit(code).alias("CauseCode"),
        (score if isinstance(score, Column) else F.lit(float(score))).cast("double").alias("Score"),
        (number if number is not None else F.lit(None)).cast("double").alias("EvidenceNumber"),
        (baseline if baseline is not None else F.lit(None)).cast("double").alias("EvidenceBaseline"),
        (count if count is not None else F.lit(None)).cast("bigint").alias("EvidenceCount"),
        (text if text is not None else F.lit(None)).cast("string").alias("EvidenceText"),
    )


def _explode_candidates(base: DataFrame, candidates: list[tuple[Column, Column | None]]) -> DataFrame:
    """One row per kept candidate; a candidate with a null condition is always kept."""
    arr = F.array(*[c for c, _ in candidates])
    keep = F.array(*[(w if w is not None else F.lit(True)) for _, w in candidates])
    zipped = F.arrays_zip(arr.alias("c"), keep.alias("k"))
    chosen = F.transform(F.filter(zipped, lambda z: z["k"]), lambda z: z["c"])
    return base.select(*ALERT_KEYS, F.inline(chosen))


def rank_candidates(candidates: DataFrame) -> DataFrame:
    """Normalise scores per alert (3 decimals, half to even) and rank them from 1.

    Ties keep the candidate order of the explainer.
    """
    alert = Window.partitionBy("AlertDate", "KPI")
    total = F.sum("Score").over(alert)
    prob = round_even(F.col("Score") / F.when(total != 0, total).otherwise(F.lit(1.0)), 3)
    scored = candidates.withColumn("Probability", prob)
    rank = F.row_number().over(alert.orderBy(F.col("Probability").desc(), F.col("Ordinal"))).cast("int")
    return scored.withColumn("Rank", rank).select(*CAUSE_COLUMNS)


def explain_profit_alerts(
    alerts: DataFrame, sales: DataFrame, products: DataFrame, returns: DataFrame
) -> DataFrame:
    """Rank refund lift, returned SKUs, supplier mix, order decline and product mix per profit alert."""
    profit = alerts_of(alerts, "Profit")
    lift = refund_lift(alerts, returns)
    skus = top_returned_skus_by_alert(alerts, sales, products)
    top = skus.groupBy("AlertDate").agg(
        F.array_join(
            F.transform(
                F.slice(F.sort_array(F.collect_list(F.struct("Rank", "StockCode"))), 1, 3),
                lambda s: s["StockCode"],
            ),
            ", ",
        ).alias("_codes"),
        F.max(F.when(F.col("Rank") == 1, F.col("Amount"))).alias("_top_amount"),
    )
    orders = order_volume_decline(alerts, sales)
    base = profit.join(lift, "AlertDate", "left").join(top, "AlertDate", "left").join(orders, "AlertDate", "left")
    cands = [
        (
            _candidate(
                "refund_lift", 1, F.col("Score"), F.col("RecentRefunds"), F.col("BaselineRefunds")
            ),
            None,
        ),
        (
            _candidate("sku_returns", 2, config.SKU_RETURNS_SCORE, F.col("_top_amount"), text=F.col("_codes")),
            F.col("_codes").isNotNull(),
        ),
        (_candidate("supplier_mix", 3, config.SUPPLIER_MIX_SCORE), None),
        (
            _candidate("order_decline", 4, config.ORDER_DECLINE_SCORE, count=F.col("RecentInvoices")),
            F.coalesce(F.col("Declining"), F.lit(False)),
        ),
        (_candidate("product_mix", 5, config.PRODUCT_MIX_SCORE), None),
    ]
    return rank_candidates(_explode_candidates(base, cands))


def first_daily_row(daily: DataFrame) -> DataFrame:
    """The first daily KPI row of each date in Sessions order."""
    w = Window.partitionBy("Date").orderBy(F.col("Sessions").asc_nulls_last(), F.col("ConversionRate"))
    return daily.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def explain_conversion_alerts(alerts: DataFrame, daily: DataFrame) -> DataFrame:
    """The four fixed prior causes of each conversion alert, with the day's rate as evidence."""
    conv = alerts_of(alerts, "ConversionRate")
    day = first_daily_row(daily).select(
        F.col("Date").alias("AlertDate"), "ConversionRate", "ConversionRate_7d_avg", F.lit(True).alias("_has_row")
    )
    base = conv.join(day, "AlertDate", "left")
    has = F.coalesce(F.col("_has_row"), F.lit(False))
    (c1, s1), (c2, s2), (c3, s3), (c4, s4) = config.CONVERSION_PRIORS
    code, score = config.INSUFFICIENT_DATA
    cands = [
        (_candidate(c1, 1, s1, F.col("ConversionRate"), F.col("ConversionRate_7d_avg")), has),
        (_candidate(c2, 2, s2), has),
        (_candidate(c3, 3, s3), has),
        (_candidate(c4, 4, s4, text=weekday_name(F.col("AlertDate"))), has),
        (_candidate(code, 1, score), ~has),
    ]
    return rank_candidates(_explode_candidates(base, cands))


def explain_refund_alerts(alerts: DataFrame, returns: DataFrame, k: int = config.TOP_RETURN_REASONS) -> DataFrame:
    """Top return reasons by share and the most refunded SKU of the 4 days up to each refund alert."""
    refund = alerts_of(alerts, "RefundRate")
    spans = alert_days(refund, config.REFUND_WINDOW_DAYS, 0)
    claims = returns.groupBy("Date", "StockCode", "ReturnReasonClean").agg(
        F.count(F.lit(1)).alias("_claims"), units_sum(F.col("RefundAmount")).alias("_units")
    )
    facts = _in_spans(claims, spans)
    keys = [F.col(c) for c in ALERT_KEYS]
    facts = facts.join(refund, "AlertDate")

    reasons = facts.groupBy(*ALERT_KEYS, "ReturnReasonClean").agg(F.sum("_claims").alias("_n"))
    alert = Window.partitionBy("AlertDate", "KPI")
    reasons = reasons.withColumn("_total", F.sum("_n").over(alert)).withColumn(
        "_r", F.row_number().over(alert.orderBy(F.col("_n").desc(), F.col("ReturnReasonClean")))
    )
    reason_rows = reasons.where(F.col("_r") <= k).select(
        *keys,
        F.col("_r").cast("int").alias("Ordinal"),
        F.lit("return_reason").alias("CauseCode"),
        (F.col("_n") / F.col("_total")).alias("Score"),
        F.lit(None).cast("double").alias("EvidenceNumber"),
        F.lit(None).cast("double").alias("EvidenceBaseline"),
        F.col("_n").cast("bigint").alias("EvidenceCount"),
        F.col("ReturnReasonClean").alias("EvidenceText"),
    )
    skus = facts.groupBy(*ALERT_KEYS, "StockCode").agg(
        from_units(F.sum("_units")).alias("_amt")
    )
    skus = skus.withColumn("_r", F.row_number().over(alert.orderBy(F.col("_amt").desc(), F.col("StockCode"))))
    sku_rows = skus.where(F.col("_r") == 1).select(
        *keys,
        F.lit(k + 1).alias("Ordinal"),
        F.lit("sku_concentration").alias("CauseCode"),
        F.lit(config.SKU_CONCENTRATION_SCORE).alias("Score"),
        F.col("_amt").alias("EvidenceNumber"),
        F.lit(None).cast("double").alias("EvidenceBaseline"),
        F.lit(None).cast("bigint").alias("EvidenceCount"),
        F.col("StockCode").alias("EvidenceText"),
    )
    empty = refund.join(facts.select("AlertDate").distinct(), "AlertDate", "left_anti").select(
        *keys,
        F.lit(1).alias("Ordinal"),
        F.lit("unspecified_quality").alias("CauseCode"),
        F.lit(config.UNSPECIFIED_QUALITY_SCORE).alias("Score"),
        F.lit(None).cast("double").alias("EvidenceNumber"),
        F.lit(None).cast("double").alias("EvidenceBaseline"),
        F.lit(None).cast("bigint").alias("EvidenceCount"),
        F.lit(None).cast("string").alias("EvidenceText"),
    )
    return rank_candidates(reason_rows.unionByName(sku_rows).unionByName(empty))


def explain_inventory_alerts(alerts: DataFrame) -> DataFrame:
    """The three fixed prior causes of every stock-inconsistency alert."""
    inv = alerts_of(alerts, "InventoryInconsistency")
    cands = [(_candidate(code, i + 1, score), None) for i, (code, score) in enumerate(config.INVENTORY_PRIORS)]
    return rank_candidates(_explode_candidates(inv, cands))


def explain_other_alerts(alerts: DataFrame, routed: tuple[str, ...]) -> DataFrame:
    """One catch-all cause for alerts of any KPI without its own explainer."""
    other = alerts.where(~F.col("KPI").isin(*routed)).select(F.col("Date").alias("AlertDate"), "KPI", "Severity")
    code, score = config.MULTI_KPI_CAUSE
    return rank_candidates(_explode_candidates(other, [(_candidate(code, 1, score), None)]))


def _pounds(c: Column) -> Column:
    return F.concat(F.lit("£"), F.format_number(c, 0))


def describe_causes(causes: DataFrame) -> DataFrame:
    """Add readable ``Cause`` and ``Evidence`` messages built from the typed evidence."""
    code = F.col("CauseCode")
    measured = code.isin(*config.MEASURED_CAUSES)
    kind = F.when(measured, "Measured: ").when(code == config.INSUFFICIENT_DATA[0], "Not judged: ").otherwise("Standing assumption: ")
    cause = F.concat(kind, code)
    evidence = (
        F.when(
            code == "refund_lift",
            F.concat(
                F.lit("8-day refund total "), _pounds(F.col("EvidenceNumber")),
                F.lit("; the 14 days before that came to "), _pounds(F.col("EvidenceBaseline")),
            ),
        )
        .when(
            code == "sku_returns",
            F.concat(F.lit("By returned value: "), F.col("EvidenceText"), F.lit("; the first accounts for "), _pounds(F.col("EvidenceNumber"))),
        )
        .when(code == "order_decline", F.concat(F.lit("8-day invoice count: "), F.col("EvidenceCount").cast("string")))
        .when(
            code == "traffic_mix",
            F.concat(
                F.lit("Orders per visit stood at "), F.format_number(F.col("EvidenceNumber"), 2), F.lit("%, baseline "),
                F.format_number(F.col("EvidenceBaseline"), 2), F.lit("%"),
            ),
        )
        .when(code == "seasonality", F.concat(F.lit("It fell on a "), F.col("EvidenceText")))
        .when(
            code == "return_reason",
            F.concat(
                F.col("EvidenceText"), F.lit(": "), F.format_number(F.col("Score") * 100, 0), F.lit("% of the 4-day claims; n = "),
                F.col("EvidenceCount").cast("string"),
            ),
        )
        .when(code == "sku_concentration", F.concat(F.col("EvidenceText"), F.lit(": "), _pounds(F.col("EvidenceNumber")), F.lit(" in 4 days")))
        .otherwise(F.lit(""))
    )
    return causes.select(
        *CAUSE_COLUMNS[:7], cause.alias("Cause"), evidence.alias("Evidence"), *CAUSE_COLUMNS[7:]
    )


ROUTED_KPIS = ("Profit", "ConversionRate", "RefundRate", "InventoryInconsistency")


def explain_alerts(
    alerts: DataFrame,
    daily: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    returns: DataFrame,
    max_causes: int = config.MAX_CAUSES_PER_ALERT,
) -> DataFrame:
    """Route deduplicated alerts to their explainers and keep the most probable causes.

    Probabilities are normalised before the cut, so the kept ones may sum
    below 1.
    """
    ranked = (
        explain_profit_alerts(alerts, sales, products, returns)
        .unionByName(explain_conversion_alerts(alerts, daily))
        .unionByName(explain_refund_alerts(alerts, returns))
        .unionByName(explain_inventory_alerts(alerts))
        .unionByName(explain_other_alerts(alerts, ROUTED_KPIS))
    )
    return describe_causes(ranked.where(F.col("Rank") <= max_causes))


def alert_kpi_context(alerts: DataFrame, daily: DataFrame, inventory_daily: DataFrame) -> DataFrame:
    """Each deduplicated alert with the KPI values of its day."""
    day = first_daily_row(daily).select(
        F.col("Date").alias("AlertDate"), "Profit", "ConversionRate", "RefundRatePct", "GrossRevenue",
        F.lit(True).alias("HasKpiRow"),
    )
    inv = inventory_daily.select(F.col("Date").alias("AlertDate"), "InconsistencyRatePct")
    out = alerts.select(F.col("Date").alias("AlertDate"), "KPI", "Severity").join(day, "AlertDate", "left").join(
        inv, "AlertDate", "left"
    )
    return out.select(
        "AlertDate", "KPI", "Severity", F.coalesce("HasKpiRow", F.lit(False)).alias("HasKpiRow"),
        "Profit", "ConversionRate", "RefundRatePct", "GrossRevenue", "InconsistencyRatePct",
    )
