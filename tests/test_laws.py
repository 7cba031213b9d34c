"""Whole-table laws of the KPI and drift tables on the shared test data."""

import os

import pytest
from pyspark.sql import functions as F

from metricwatch.operators import drift as D
from metricwatch.operators import kpis as K
from metricwatch.plans import entrypoints as E


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approximate_distinct_counts_within_five_percent(spark, base):
    approx = {r.Date: r for r in E.approx_daily_distinct_counts(spark, base).collect()}
    exact = {r.Date: r for r in E.daily_sales_kpis(spark, base).collect()}
    assert approx.keys() == exact.keys()
    for d, a in approx.items():
        assert abs(a.Orders - exact[d].Orders) <= 0.05 * exact[d].Orders
        assert abs(a.UniqueCustomers - exact[d].UniqueCustomers) <= 0.05 * exact[d].UniqueCustomers


def test_category_profit_sums_to_daily_profit(spark, base):
    cats = E.category_daily_profit(spark, base).groupBy("Date").agg(F.sum("Profit").alias("p"))
    daily = E.daily_sales_kpis(spark, base).select("Date", "Profit")
    for r in cats.join(daily, "Date").collect():
        assert abs(r.p - r.Profit) <= 1e-6 * max(1.0, abs(r.Profit))


def test_junk_and_clean_lines_add_up_to_the_input(spark, base):
    raw = spark.read.parquet(os.path.join(base, "invoice_lines.parquet")).count()
    assert E.clean_sales(spark, base).count() + E.sales_junk_rows(spark, base).count() == raw


def test_warehouse_counts_add_up_to_daily_counts(spark, base):
    per_site = E.warehouse_inventory_kpis(spark, base).groupBy("Date").agg(
        *[F.sum(c).alias(c) for c in ("Snapshots", "NegativeStockCount", "MissingQtyCount")]
    )
    daily = E.inventory_daily_kpis(spark, base)
    cols = ["Date", "Snapshots", "NegativeStockCount", "MissingQtyCount"]
    assert sorted(map(tuple, per_site.select(*cols).collect())) == sorted(map(tuple, daily.select(*cols).collect()))


def test_one_country_run_alone_equals_its_rows(spark, base):
    enriched = E.enrich_sales(spark, base)
    together = E.country_profit_drift_alerts(spark, base)
    country = together.groupBy("Country").count().orderBy(F.desc("count")).first().Country
    alone = D.country_profit_drift_alerts(K.country_daily_kpis(enriched.where(F.col("Country") == country)))
    assert sorted(map(tuple, alone.collect())) == sorted(map(tuple, together.where(F.col("Country") == country).collect()))


def test_supplier_series_never_mix(spark, base):
    weekly = E.supplier_weekly_kpis(spark, base)
    together = D.supplier_weekly_drift(weekly)
    for supplier in [r.SupplierClean for r in weekly.select("SupplierClean").distinct().collect()]:
        alone = D.supplier_weekly_drift(weekly.where(F.col("SupplierClean") == supplier))
        assert sorted(map(tuple, alone.collect())) == sorted(
            map(tuple, together.where(F.col("SupplierClean") == supplier).collect())
        )


def test_country_forest_flags_about_five_percent_per_country(spark, base):
    flagged = E.country_multi_kpi_anomalies(spark, base).groupBy("Country").count()
    days = E.country_daily_kpis(spark, base).dropna(subset=["ProfitMarginPct"]).groupBy("Country").agg(
        F.count(F.lit(1)).alias("n")
    )
    for r in flagged.join(days, "Country").collect():
        assert r.n > 30 and r["count"] <= 0.05 * r.n + 1
