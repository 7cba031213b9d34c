"""Hand-worked answers for reports, quality tables and cause evidence. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from metricwatch.functions import money_sum
from metricwatch.operators import causes, kpis, quality, reports
from metricwatch.operators.sampling import seeded_sample
from metricwatch.schemas import DAILY_KPI_COLUMNS

D = lambda k: dt.date(2024, 5, 1) + dt.timedelta(days=k)


def _rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


@pytest.fixture(scope="module")
def daily(spark):
    """Three days; columns that a report doesn't read stay null."""
    known = [
        {"Date": D(2), "Profit": -1.005, "ProfitMarginPct": None, "GrossRevenue": 10.0, "RefundAmount": 9.0, "Sessions": 10.0,
         "Orders": 1, "ConversionRate": 1.5, "ConversionRate_7d_avg": 2.0, "RefundRatePct": 90.0, "RefundRatePct_7d_avg": 30.0,
         "RefundRatePct_7d_std": 20.0},
        {"Date": D(0), "Profit": 2.5, "ProfitMarginPct": 25.0, "GrossRevenue": 10.0, "RefundAmount": 0.0, "Sessions": 7.0,
         "Orders": 3, "ConversionRate": 4.0, "RefundRatePct": 0.0},
        {"Date": D(1), "Profit": 7.125, "ProfitMarginPct": 71.246, "GrossRevenue": 10.0, "RefundAmount": 7.0, "Sessions": 8.0,
         "Orders": 2, "ConversionRate": 2.0, "ConversionRate_7d_avg": 0.0, "RefundRatePct": 70.0, "RefundRatePct_7d_avg": 30.0,
         "RefundRatePct_7d_std": 20.0},
    ]
    kind = lambda c: "date" if c == "Date" else "bigint" if c == "Orders" else "double"
    return spark.createDataFrame([tuple(r.get(c) for c in DAILY_KPI_COLUMNS) for r in known], ", ".join(f"{c} {kind(c)}" for c in DAILY_KPI_COLUMNS))


def test_daily_reports(daily):
    assert _rows(reports.report_profit_trend(daily), "Seq") == [
        (1, D(0), 2.5, 25.0, 10.0, 0.0), (2, D(1), 7.13, 71.25, 10.0, 7.0), (3, D(2), pytest.approx(-1.0, abs=0.011), None, 10.0, 9.0)
    ]
    assert _rows(reports.report_conversion_check(daily), "Seq") == [(1, D(1), 2.0, 0.0, None), (2, D(2), 1.5, 2.0, -25.0)]
    assert _rows(reports.report_refund_spikes(daily), "Rank") == [(1, D(2), 90.0, 30.0, 9.0)]  # 70 is exactly two deviations up
    assert [r.Date for r in reports.report_recent_daily_kpis(daily, 2).orderBy("Date").collect()] == [D(1), D(2)]


def test_statistics_of_chosen_columns(daily):
    got = _rows(reports.report_kpi_stats(daily, ["Sessions", "RefundRatePct_7d_avg"], digits=1), "Column")
    assert got == [("RefundRatePct_7d_avg", 2, 30.0, 0.0, 30.0, 30.0, 30.0, 30.0, 30.0), ("Sessions", 3, 8.3, 1.5, 7.0, 7.5, 8.0, 9.0, 10.0)]
    assert reports.report_kpi_stats(daily).count() == len(DAILY_KPI_COLUMNS) - 1


def test_trend_points_are_marked_by_their_own_alert(spark, daily):
    inventory = spark.createDataFrame([(D(1), 5.0)], "Date date, InconsistencyRatePct double")
    alerts = spark.createDataFrame([(D(1), "Profit"), (D(1), "Profit"), (D(2), "InventoryInconsistency")], "Date date, KPI string")
    got = reports.report_trend_series(daily, inventory, alerts)
    assert got.count() == 3 * 4 + 1
    assert _rows(got.where("IsAlert")) == [("Profit", D(1), 7.125, True)]


def test_alert_and_cause_summaries(spark):
    alerts = spark.createDataFrame([(D(3), "A", "High"), (D(1), "A", "High"), (D(2), "A", "Medium")], "Date date, KPI string, Severity string")
    assert _rows(reports.report_alert_summary(alerts), "Severity") == [("A", "High", 2, D(1), D(3)), ("A", "Medium", 1, D(2), D(2))]
    ranked = spark.createDataFrame([(1, "x", 0.5), (1, "x", 0.25), (2, "x", 1.0), (1, "y", 0.1)], "Rank int, CauseCode string, Probability double")
    assert _rows(reports.report_top_causes(ranked), "CauseCode") == [("x", 2, 0.375), ("y", 1, 0.1)]


def test_returned_value_by_code(spark):
    lines = [("A", -2, 3.0), ("A", 5, 100.0), ("B", -1, 6.0), ("C", -1, 0.0), ("D", -1, 9.5), ("A", None, 1.0)]
    enriched = spark.createDataFrame(lines, "StockCode string, Quantity bigint, UnitPrice double")
    assert _rows(reports.report_top_return_skus(enriched, 2), "Rank") == [(1, "D", 9.5, 1), (2, "A", 6.0, 1)]


def test_quality_tables(spark):
    stock = spark.createDataFrame([(True, False, "Main"), (False, True, None), (False, True, "main")], "IsNegativeStock boolean, IsMissingQty boolean, Warehouse string")
    assert _rows(quality.dq_inventory(stock)) == [(3, 1, 2, 2)]
    products = spark.createDataFrame([("S",), ("S",), ("T",)], "SupplierClean string")
    assert _rows(quality.dq_suppliers(products), "SupplierClean") == [("S", 2), ("T", 1)]
    reasons = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "ReturnReasonClean string")
    assert _rows(quality.dq_return_reasons(reasons), "Rank") == [("c", 2, 0.5, 1), ("a", 1, 0.25, 2), ("b", 1, 0.25, 3)]
    with pytest.raises(quality.KeyCheckError, match="products"):
        quality.checked(reasons, "products", strict=True)
    assert quality.checked(reasons, "products", strict=False) is reasons


def test_supplier_weeks(spark):
    lines = [("2024-01", "S", 2, 10.0, 5.0, "i1"), ("2024-01", "S", 1, 2.0, 2.0, "i1"), ("2024-01", "S", -1, 9.0, 9.0, "i2"),
             ("2024-01", None, 4, 8.0, 2.0, "i3"), ("2024-02", "S", 3, 3.0, 1.0, "i4")]
    enriched = spark.createDataFrame(lines, "YearWeek string, SupplierClean string, Quantity bigint, LineRevenueAbs double, UnitPrice double, InvoiceNo string")
    assert _rows(kpis.supplier_weekly_kpis(enriched), "YearWeek") == [("2024-01", "S", 12.0, 3, 3.5, 1), ("2024-02", "S", 3.0, 3, 1.0, 1)]


def test_evidence_before_a_profit_alert(spark):
    alerts = spark.createDataFrame([(D(30), "Profit", "High")], "Date date, KPI string, Severity string")
    day = lambda back: D(30 - back)
    rows = [(day(k), f"i{k}", "A", True, 1.0) for k in (0, 7)] + [(day(k), f"i{k}", "B", True, 1.5) for k in (7, 8, 21, 22)]
    rows += [(day(k), f"j{k}", "C", False, 99.0) for k in (9, 10, 11, 12)]
    sales = spark.createDataFrame(rows, "Date date, InvoiceNo string, StockCode string, IsReturn boolean, LineRevenueAbs double")
    # Invoices i0 and i7 against i8, i21 and the four others: 2 < 0.8 * 3.
    assert _rows(causes.order_volume_decline(alerts, sales)) == [(D(30), 2, 6, True)]
    products = spark.createDataFrame([("B",), ("B",)], "StockCode string")  # on two product rows, so each line counts twice
    assert _rows(causes.top_returned_skus_by_alert(alerts, sales, products), "Rank") == [(D(30), 1, "B", 3.0), (D(30), 2, "A", 2.0)]


def test_one_huge_count_does_not_stop_a_sum(spark):
    df = spark.createDataFrame([(15012345678907.0,), (-0.25,), (None,), (7.5,)], "x double")
    assert df.agg(money_sum(F.col("x"))).first()[0] == 15012345678914.25


def test_a_sample_as_large_as_the_table_is_the_table(spark):
    assert seeded_sample(spark.range(50), 50, 3, rows_hint=50).count() == 50
