"""Every table of the metric watch as a function of (spark, raw input folder).

These are the functions a scheduler or notebook calls. Each reads the raw
inputs with declared schemas and chains the operators; tables that several
branches read (daily KPIs, alerts) are computed once per call. Jobs that
write stages use a fresh folder under the session's shared checkpoint folder
unless given one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricwatch.operators import causes as C
from metricwatch.operators import clean as CL
from metricwatch.operators import customers as CU
from metricwatch.operators import drift as D
from metricwatch.operators import forest as FO
from metricwatch.operators import kpis as K
from metricwatch.operators import quality as Q
from metricwatch.operators import reports as R
from metricwatch.operators import spans as SP
from metricwatch.operators.backtest import alert_backtest as _alert_backtest
from metricwatch.operators.cusum import cusum_drift_alerts as _cusum_drift_alerts
from metricwatch.operators.cusum import kpi_series
from metricwatch.operators.forest_history import multi_kpi_anomalies_as_of as _anomalies_as_of
from metricwatch.operators.purchases import returned_purchases as _returned_purchases
from metricwatch.operators.sampling import sales_sample as _sales_sample
from metricwatch.operators.stock import stock_reconciliation as _stock_reconciliation
from metricwatch.plans import jobs
from metricwatch.schemas import SALES_DAY_COLUMNS
from metricwatch.session import materialize, work_dir
from metricwatch.sources import read_raw, read_raw_inputs, write_table


def _clean(spark: SparkSession, base: str) -> jobs.CleanTables:
    return jobs.clean_inputs(read_raw_inputs(spark, base))


def _enriched(spark: SparkSession, base: str) -> DataFrame:
    c = _clean(spark, base)
    return K.enrich_sales(c.sales, c.products)


def _daily(spark: SparkSession, base: str) -> DataFrame:
    c = _clean(spark, base)
    return materialize(K.daily_kpis(c.sales, c.products, c.sessions, c.returns))


def _inventory_daily(spark: SparkSession, base: str) -> DataFrame:
    return K.inventory_daily_kpis(clean_inventory(spark, base))


# Cleaning and quality


def clean_sales(spark: SparkSession, base: str) -> DataFrame:
    """Invoice lines cleaned for analysis: return flag, line amounts, calendar keys; junk lines dropped."""
    return CL.clean_sales(read_raw(spark, base, "invoice_lines"))


def clean_products(spark: SparkSession, base: str) -> DataFrame:
    """Product list with normalised codes, supplier and category labels, repaired cost and lead time."""
    return CL.clean_products(read_raw(spark, base, "products"))


def clean_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Stock counts with parsed quantities, cleaned warehouse names and stock-issue flags."""
    return CL.clean_inventory(read_raw(spark, base, "stock_snapshots"))


def clean_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Daily traffic with parsed, gap-filled counts and cleaned channel and device labels."""
    return CL.clean_sessions(read_raw(spark, base, "web_sessions"))


def clean_returns(spark: SparkSession, base: str) -> DataFrame:
    """Refund claims with a normalised code, a cleaned reason and the booking day."""
    return CL.clean_returns(read_raw(spark, base, "return_lines"))


def sales_junk_rows(spark: SparkSession, base: str) -> DataFrame:
    """The raw invoice lines that cleaning drops, each with the rule that dropped it."""
    return CL.sales_junk_rows(read_raw(spark, base, "invoice_lines"))


def product_key_check(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Cleaned codes on more than one product row (each would multiply sales lines in the cost join).

    With ``strict``, any such code stops the run.
    """
    return Q.checked(Q.product_key_check(clean_products(spark, base)), "products", strict)


def session_date_check(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Traffic dates on more than one row (each would multiply daily KPI rows); with ``strict``, any stops the run."""
    return Q.checked(Q.session_date_check(read_raw(spark, base, "web_sessions")), "web sessions", strict)


def dq_sales(spark: SparkSession, base: str) -> DataFrame:
    """One-row quality profile of clean sales."""
    return Q.dq_sales(clean_sales(spark, base))


def dq_inventory(spark: SparkSession, base: str) -> DataFrame:
    """One-row quality profile of clean stock counts."""
    return Q.dq_inventory(clean_inventory(spark, base))


def dq_suppliers(spark: SparkSession, base: str) -> DataFrame:
    """Product rows per cleaned supplier name."""
    return Q.dq_suppliers(clean_products(spark, base))


def dq_return_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Frequency, share and rank of cleaned return reasons."""
    return Q.dq_return_reasons(clean_returns(spark, base))


def orphan_refund_days(spark: SparkSession, base: str) -> DataFrame:
    """Days with refunds but no sales, whose refunds the daily KPI table cannot show."""
    c = _clean(spark, base)
    return Q.orphan_refund_days(c.returns, c.sales)


def unmatched_sales_skus(spark: SparkSession, base: str) -> DataFrame:
    """Sold codes without a product row, whose cost is estimated."""
    c = _clean(spark, base)
    return Q.unmatched_sales_skus(c.sales, c.products)


# KPIs


def enrich_sales(spark: SparkSession, base: str) -> DataFrame:
    """Clean sales lines with product cost, supplier, category, line cost and line profit."""
    return _enriched(spark, base)


def daily_kpis(spark: SparkSession, base: str) -> DataFrame:
    """The 23-column daily KPI table with seven-row rolling baselines (computed once per call)."""
    return _daily(spark, base)


def daily_sales_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Sales side of the daily KPIs, one row per sales day."""
    return K.daily_sales_side(_enriched(spark, base)).select(*SALES_DAY_COLUMNS)


def daily_refunds(spark: SparkSession, base: str) -> DataFrame:
    """Refunds and claims per booking day, days without sales included."""
    return K.daily_refunds(clean_returns(spark, base))


def supplier_weekly_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, units, mean price and invoices per week and supplier."""
    return K.supplier_weekly_kpis(_enriched(spark, base))


def inventory_daily_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot, negative and missing counts, stock on hand and inconsistency rate per day."""
    return _inventory_daily(spark, base)


def country_daily_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Sales-side daily KPIs per country with per-country baselines."""
    return K.country_daily_kpis(_enriched(spark, base))


def warehouse_inventory_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Inventory daily KPIs per cleaned warehouse."""
    return K.warehouse_inventory_kpis(clean_inventory(spark, base))


def category_daily_profit(spark: SparkSession, base: str) -> DataFrame:
    """Profit per category and day with its share of the day's profit."""
    return K.category_daily_profit(_enriched(spark, base))


def session_channel_mix(spark: SparkSession, base: str) -> DataFrame:
    """Days, sessions and share per cleaned channel and device."""
    return K.session_channel_mix(clean_sessions(spark, base))


def approx_daily_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based daily distinct invoices and customers for very large histories."""
    return K.approx_daily_distinct_counts(clean_sales(spark, base))


def customers_by_period(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Exact distinct customers per day, week and month; writes each day's customers and counts from that table."""
    path = f"{out or work_dir(spark, 'customers_by_period')}/customer_days"
    write_table(CU.customer_days(clean_sales(spark, base)), path)
    return CU.customers_by_period(spark.read.parquet(path))


def guest_checkout_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Monthly orders, revenue and returns of guests and of known customers."""
    return CU.guest_checkout_kpis(clean_sales(spark, base))


def stock_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Successive stock counts with the sales, returns and claims between them, and what these don't explain."""
    c = _clean(spark, base)
    return _stock_reconciliation(c.inventory, c.sales, c.returns)


def sales_sample(spark: SparkSession, base: str) -> DataFrame:
    """The seeded sample, also registered with the daily KPIs as SQL views.

    The daily view is registered as a plan; it is computed only when queried.
    """
    lines = read_raw(spark, base, "invoice_lines").count()  # from Parquet footers, no data read
    sample = _sales_sample(_enriched(spark, base), rows_hint=lines)
    c = _clean(spark, base)
    jobs.register_views(K.daily_kpis(c.sales, c.products, c.sessions, c.returns), sample)
    return sample


# Drift detection


def profit_drift_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Days whose profit departs from its trailing 14-row history."""
    return D.profit_drift_alerts(_daily(spark, base))


def conversion_drift_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Days whose conversion rate departs from its trailing 14-row history."""
    return D.conversion_drift_alerts(_daily(spark, base))


def refund_spike_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Days whose refund rate jumps above its trailing history and 7-row mean."""
    return D.refund_spike_alerts(_daily(spark, base))


def inventory_drift_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot days whose inconsistency rate departs from its trailing 10-row history."""
    return D.inventory_drift_alerts(_inventory_daily(spark, base))


def multi_kpi_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """The most isolated 5% of days on four KPIs together, by isolation forest."""
    return FO.multi_kpi_anomalies(_daily(spark, base))


def multi_kpi_anomalies_as_of(spark: SparkSession, base: str) -> DataFrame:
    """The forest's alerts as they would have fired on each day, from the history up to it."""
    return _anomalies_as_of(_daily(spark, base))


def cusum_drift_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Slow, lasting shifts of profit, conversion, refund rate and stock consistency, by cumulative sums."""
    return _cusum_drift_alerts(_daily(spark, base), _inventory_daily(spark, base))


def alert_backtest(spark: SparkSession, base: str) -> DataFrame:
    """How many planted shifts of each KPI the z-score rules and the cumulative sums catch, and how soon."""
    return _alert_backtest(kpi_series(_daily(spark, base), _inventory_daily(spark, base)))


def country_multi_kpi_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Isolation-forest anomalies per country's daily sales KPIs."""
    return FO.country_multi_kpi_anomalies(materialize(country_daily_kpis(spark, base)))


def drift_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The ordered alert table: four z-score rules and the isolation forest."""
    return jobs.detect(_daily(spark, base), _inventory_daily(spark, base), with_forest=True)


def drift_alerts_rules_only(spark: SparkSession, base: str) -> DataFrame:
    """The ordered alert table from the four z-score rules alone."""
    return jobs.detect(_daily(spark, base), _inventory_daily(spark, base), with_forest=False)


def country_profit_drift_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The profit rule run on each country's daily series."""
    return D.country_profit_drift_alerts(country_daily_kpis(spark, base))


def warehouse_inventory_drift_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The inventory rule run on each warehouse's daily series."""
    return D.warehouse_inventory_drift_alerts(warehouse_inventory_kpis(spark, base))


def supplier_weekly_drift(spark: SparkSession, base: str) -> DataFrame:
    """Weeks whose supplier revenue departs from that supplier's weekly history."""
    return D.supplier_weekly_drift(supplier_weekly_kpis(spark, base))


def event_rolling_zscores(spark: SparkSession, base: str) -> DataFrame:
    """Hourly event counts per event type with trailing z-scores."""
    return D.event_rolling_zscores(read_raw(spark, base, "events"))


# Cause ranking


def dedupe_alerts(spark: SparkSession, base: str) -> DataFrame:
    """One rule-based alert per day and KPI, High preferred (computed once per call)."""
    return _rule_alerts(_daily(spark, base), _inventory_daily(spark, base))


def _rule_alerts(daily: DataFrame, inventory_daily: DataFrame) -> DataFrame:
    return materialize(D.dedupe_alerts(jobs.detect(daily, inventory_daily, with_forest=False)))


def _distinct_alerts(found: DataFrame) -> DataFrame:
    """One detector's alerts, one per day."""
    return D.dedupe_alerts(D.combine_alerts([found]))


def _profit_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The profit rule's alerts alone, for explainers that look at no others."""
    return materialize(_distinct_alerts(profit_drift_alerts(spark, base)))


def refund_lift(spark: SparkSession, base: str) -> DataFrame:
    """Refunds before each profit alert against the weeks before, and their lift score."""
    return C.refund_lift(_profit_alerts(spark, base), clean_returns(spark, base))


def top_returned_skus_by_alert(spark: SparkSession, base: str) -> DataFrame:
    """The five most-returned codes in the eight days up to each profit alert."""
    return C.top_returned_skus_by_alert(_profit_alerts(spark, base), clean_sales(spark, base), clean_products(spark, base))


def order_volume_decline(spark: SparkSession, base: str) -> DataFrame:
    """Whether distinct invoices fell before each profit alert."""
    return C.order_volume_decline(_profit_alerts(spark, base), clean_sales(spark, base))


def explain_profit_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Ranked candidate causes of each profit alert."""
    c = _clean(spark, base)
    return C.explain_profit_alerts(_profit_alerts(spark, base), c.sales, c.products, c.returns)


def explain_conversion_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The four prior causes of each conversion alert with the day's evidence."""
    daily = _daily(spark, base)
    return C.explain_conversion_alerts(_distinct_alerts(D.conversion_drift_alerts(daily)), daily)


def explain_refund_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Top return reasons and the most refunded code behind each refund spike."""
    alerts = materialize(_distinct_alerts(refund_spike_alerts(spark, base)))
    return C.explain_refund_alerts(alerts, clean_returns(spark, base))


def explain_inventory_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The three prior causes of each stock-inconsistency alert."""
    return C.explain_inventory_alerts(_distinct_alerts(inventory_drift_alerts(spark, base)))


def profit_alert_contributions(spark: SparkSession, base: str) -> DataFrame:
    """What each country, supplier, category and code contributed to the change behind each profit alert."""
    return SP.profit_alert_contributions(materialize(profit_drift_alerts(spark, base)), _enriched(spark, base))


def profit_change_bridge(spark: SparkSession, base: str) -> DataFrame:
    """The change behind each profit alert as volume, mix, price, cost, range and returns."""
    return SP.profit_change_bridge(materialize(profit_drift_alerts(spark, base)), _enriched(spark, base))


def returned_purchases(spark: SparkSession, base: str) -> DataFrame:
    """The purchases that returned units came from, and how long they were kept."""
    return _returned_purchases(clean_sales(spark, base))


def conversion_price_changes(spark: SparkSession, base: str) -> DataFrame:
    """Median prices on the day of each conversion alert against the week before."""
    return SP.conversion_price_changes(materialize(conversion_drift_alerts(spark, base)), clean_sales(spark, base))


def refund_claims_without_sale(spark: SparkSession, base: str) -> DataFrame:
    """Refund claims that no returned sale line of the same code explains."""
    return SP.refund_claims_without_sale(clean_returns(spark, base), clean_sales(spark, base))


def _explain(spark: SparkSession, base: str, alerts: DataFrame, daily: DataFrame) -> DataFrame:
    c = _clean(spark, base)
    return C.explain_alerts(alerts, daily, c.sales, c.products, c.returns)


def explain_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The four most probable causes of every alert, forest alerts included."""
    daily = _daily(spark, base)
    alerts = materialize(D.dedupe_alerts(jobs.detect(daily, _inventory_daily(spark, base), with_forest=True)))
    return _explain(spark, base, alerts, daily)


def explain_alerts_rules_only(spark: SparkSession, base: str) -> DataFrame:
    """The four most probable causes of every rule-based alert."""
    daily = _daily(spark, base)
    return _explain(spark, base, _rule_alerts(daily, _inventory_daily(spark, base)), daily)


def alert_kpi_context(spark: SparkSession, base: str) -> DataFrame:
    """Each alert with its day's KPI values."""
    daily, inventory = _daily(spark, base), materialize(_inventory_daily(spark, base))
    return C.alert_kpi_context(_rule_alerts(daily, inventory), daily, inventory)


# Reports


def report_profit_trend(spark: SparkSession, base: str) -> DataFrame:
    """Daily profit, margin, revenue and refunds rounded for display."""
    return R.report_profit_trend(_daily(spark, base))


def report_conversion_check(spark: SparkSession, base: str) -> DataFrame:
    """Conversion against its seven-row mean, with the gap in percent."""
    return R.report_conversion_check(_daily(spark, base))


def report_refund_spikes(spark: SparkSession, base: str) -> DataFrame:
    """Days whose refund rate is over two deviations above its mean, highest first."""
    return R.report_refund_spikes(_daily(spark, base))


def report_top_return_skus(spark: SparkSession, base: str) -> DataFrame:
    """The twenty codes with the largest refunded value."""
    return R.report_top_return_skus(_enriched(spark, base))


def report_recent_daily_kpis(spark: SparkSession, base: str) -> DataFrame:
    """The last sixty daily KPI rows."""
    return R.report_recent_daily_kpis(_daily(spark, base))


def report_recent_inventory_kpis(spark: SparkSession, base: str) -> DataFrame:
    """The thirty latest inventory KPI days."""
    return R.report_recent_inventory_kpis(_inventory_daily(spark, base))


def report_kpi_stats(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, deviation, quartiles and range of every daily KPI."""
    return R.report_kpi_stats(_daily(spark, base))


def report_trend_series(spark: SparkSession, base: str) -> DataFrame:
    """Long-form chart points marked where an alert fired."""
    daily = _daily(spark, base)
    inv = materialize(_inventory_daily(spark, base))
    alerts = jobs.detect(daily, inv, with_forest=False)
    return R.report_trend_series(daily, inv, alerts)


def report_alert_summary(spark: SparkSession, base: str) -> DataFrame:
    """Alert counts and date range per KPI and severity."""
    return R.report_alert_summary(drift_alerts(spark, base))


def report_top_causes(spark: SparkSession, base: str) -> DataFrame:
    """How often each cause ranks first, and its mean probability then."""
    return R.report_top_causes(explain_alerts(spark, base))


# Whole jobs that write their stages


def clean_all(spark: SparkSession, base: str, out: str | None = None, strict: bool = False) -> DataFrame:
    """Write the five clean tables and four quality tables; returns rows in and out.

    With ``strict``, repeated product codes or traffic dates stop the run.
    """
    return jobs.clean_all(spark, base, out or work_dir(spark, "clean_all"), strict)


def kpi_refresh(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the KPI tables and the SQL sample from raw inputs; returns rows written."""
    return jobs.kpi_refresh(spark, base, out or work_dir(spark, "kpi_refresh"))


def full_refresh_run(spark: SparkSession, base: str, out: str | None = None, strict: bool = False) -> DataFrame:
    """Run cleaning, KPIs, detection and cause ranking, writing every stage; returns rows written."""
    return jobs.full_refresh_run(spark, base, out or work_dir(spark, "full_refresh_run"), strict)


def export_dashboard(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publish KPI, alert and cause tables as headed CSV; returns data rows per file."""
    return jobs.export_dashboard(spark, base, out or work_dir(spark, "export_dashboard"))
