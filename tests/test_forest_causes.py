import datetime as dt
import random

from pyspark.sql import functions as F

from metricwatch.operators import causes as C
from metricwatch.operators import forest as FO
from metricwatch.schemas import RAW_SCHEMAS

DAY = dt.date(2024, 6, 1)


def daily_features(spark, n, planted=()):
    rng = random.Random(7)
    rows = []
    for i in range(n):
        d = DAY + dt.timedelta(days=i)
        f = [rng.gauss(1000, 50), rng.gauss(5, 0.3), rng.gauss(1, 0.1), rng.gauss(20000, 500)]
        if i in planted:
            f = [-50000.0, 40.0, 30.0, 900000.0]
        rows.append((d, 100.0 + i, *f))
    return spark.createDataFrame(
        rows, "Date date, Sessions double, Profit double, ConversionRate double, RefundRatePct double, GrossRevenue double"
    )


def test_forest_flags_planted_day_and_about_five_percent(spark):
    daily = daily_features(spark, 200, planted={50, 120})
    flagged = {r.Date for r in FO.multi_kpi_anomalies(daily).collect()}
    assert DAY + dt.timedelta(days=50) in flagged and DAY + dt.timedelta(days=120) in flagged
    assert 8 <= len(flagged) <= 11  # strictly above the 95th percentile of 200 scores


def test_forest_ignores_partitioning_and_input_order(spark):
    daily = daily_features(spark, 120, planted={3})
    a = sorted(r.Date for r in FO.multi_kpi_anomalies(daily).collect())
    shuffled = daily.repartition(7).orderBy(F.rand(3))
    b = sorted(r.Date for r in FO.multi_kpi_anomalies(shuffled).collect())
    assert a == b


def test_forest_needs_more_than_thirty_rows(spark):
    assert FO.multi_kpi_anomalies(daily_features(spark, 30, planted={1})).count() == 0
    assert FO.multi_kpi_anomalies(daily_features(spark, 31, planted={1})).count() >= 1


def test_average_path_length():
    assert FO.average_path_length(1) == 0 and FO.average_path_length(2) == 1
    assert abs(FO.average_path_length(256) - 10.2448) < 1e-3


def alerts(spark, rows):
    return spark.createDataFrame(rows, "Date date, KPI string, Value double, ZScore double, Direction string, Severity string")


def test_profit_known_probabilities(spark):
    cands = spark.createDataFrame(
        [(DAY, "Profit", "Medium", o, c, s, None, None, None, None) for o, c, s in
         [(1, "refund_lift", 0.95), (2, "sku_returns", 0.55), (3, "supplier_mix", 0.35), (4, "order_decline", 0.45),
          (5, "product_mix", 0.25)]],
        "AlertDate date, KPI string, Severity string, Ordinal int, CauseCode string, Score double, "
        "EvidenceNumber double, EvidenceBaseline double, EvidenceCount bigint, EvidenceText string",
    )
    got = [(r.Rank, r.CauseCode, r.Probability) for r in C.rank_candidates(cands).orderBy("Rank").collect()]
    assert got == [(1, "refund_lift", 0.373), (2, "sku_returns", 0.216), (3, "order_decline", 0.176),
                   (4, "supplier_mix", 0.137), (5, "product_mix", 0.098)]


def returns(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["return_lines"])


def test_refund_known_probabilities_and_ties(spark):
    t = dt.datetime(2024, 6, 10, 12)
    reasons = ["Damaged"] * 10 + ["Wrong Item"] * 7 + ["Late"] * 4 + ["Changed Mind"] * 3 + ["Other"] * 3 + ["Zz"] * 2
    rows = [(t - dt.timedelta(days=i % 4), f"SKU{i % 5}", r, 1.0 + (i % 5 == 2)) for i, r in enumerate(reasons)]
    rows.append((t - dt.timedelta(days=4), "OUT", "Damaged", 99.0))  # outside the four-day window
    from metricwatch.operators.clean import clean_returns

    a = alerts(spark, [(t.date(), "RefundRate", 3.0, 2.5, "Spike", "Medium")])
    out = C.explain_refund_alerts(a, clean_returns(returns(spark, rows))).orderBy("Rank").collect()
    assert [(r.CauseCode, r.Probability) for r in out] == [
        ("sku_concentration", 0.326), ("return_reason", 0.321), ("return_reason", 0.225), ("return_reason", 0.128)]
    assert [r.EvidenceText for r in out[1:]] == ["Damaged", "Wrong Item", "Late"]
    assert out[0].EvidenceText == "SKU2"


def test_refund_alert_without_returns_gets_unspecified(spark):
    from metricwatch.operators.clean import clean_returns

    a = alerts(spark, [(DAY, "RefundRate", 3.0, 2.5, "Spike", "High")])
    out = C.explain_refund_alerts(a, clean_returns(returns(spark, [(dt.datetime(2020, 1, 1), "X", None, 1.0)]))).collect()
    assert [(r.CauseCode, r.Probability, r.Rank) for r in out] == [("unspecified_quality", 1.0, 1)]


def test_refund_lift_span_edges(spark):
    d = dt.date(2024, 6, 30)
    offsets = {22: 1000.0, 21: 1.0, 8: 2.0, 7: 4.0, 4: 8.0, 3: 16.0, 0: 32.0, -1: 1000.0}
    rows = [(dt.datetime.combine(d - dt.timedelta(days=k), dt.time(9)), "A", None, v) for k, v in offsets.items()]
    rows.append((dt.datetime.combine(d, dt.time(9)), "A", None, None))
    from metricwatch.operators.clean import clean_returns

    a = alerts(spark, [(d, "Profit", -1.0, -2.6, "Drop", "Medium"), (d - dt.timedelta(days=2), "Profit", -1.0, -2.6, "Drop", "Medium"),
                       (dt.date(2020, 1, 1), "Profit", 1.0, 2.6, "Spike", "Medium")])
    out = {r.AlertDate: r for r in C.refund_lift(a, clean_returns(returns(spark, rows))).collect()}
    r = out[d]
    assert r.RecentRefunds == 4 + 8 + 16 + 32 and r.BaselineRefunds == 1 + 2
    assert abs(r.Lift - (60 - 3) / 3) < 1e-12 and r.Score == 0.95
    empty = out[dt.date(2020, 1, 1)]
    assert (empty.RecentRefunds, empty.BaselineRefunds, empty.Lift) == (0.0, 0.0, 0.0)
    assert abs(empty.Score - 0.2) < 1e-12  # an empty span scores 0.2, not the 0.1 floor


def test_conversion_priors_and_missing_day(spark):
    daily = spark.createDataFrame([(DAY, 200.0, 4.5, 3.0), (DAY, 100.0, 9.0, 3.0)],
                                  "Date date, Sessions double, ConversionRate double, ConversionRate_7d_avg double")
    a = alerts(spark, [(DAY, "ConversionRate", 9.0, 2.5, "Spike", "High"), (DAY + dt.timedelta(days=1), "ConversionRate", 1.0, 2.1, "Drop", "Medium")])
    out = C.explain_conversion_alerts(a, daily).orderBy("AlertDate", "Rank").collect()
    assert [(r.CauseCode, r.Probability) for r in out[:4]] == [("traffic_mix", 0.4), ("checkout_friction", 0.3), ("pricing", 0.2), ("seasonality", 0.1)]
    assert out[0].EvidenceNumber == 9.0 and out[3].EvidenceText == "Saturday"
    assert [(r.CauseCode, r.Probability) for r in out[4:]] == [("insufficient_data", 1.0)]


def test_whole_ranking_keeps_four_and_routes_other_kpis(spark):
    from metricwatch.operators.clean import clean_products, clean_returns, clean_sales

    sales = clean_sales(spark.createDataFrame([("1", "A", "a", 1, dt.datetime(2024, 6, 1), 1.0, "1", "UK")], RAW_SCHEMAS["invoice_lines"]))
    products = clean_products(spark.createDataFrame([("A", "a", None, 1.0, 1.0, 1.0, None)], RAW_SCHEMAS["products"]))
    rets = clean_returns(returns(spark, []))
    daily = spark.createDataFrame([(DAY, 10.0, 1.0, 1.0)], "Date date, Sessions double, ConversionRate double, ConversionRate_7d_avg double")
    a = alerts(spark, [(DAY, "Profit", -1.0, -2.6, "Drop", "Medium"), (DAY, "MultiKPI_Anomaly", None, None, "Anomaly", "High"),
                       (DAY, "InventoryInconsistency", 20.0, 2.2, "Spike", "Medium")])
    out = C.explain_alerts(a, daily, sales, products, rets).collect()
    by_kpi = {}
    for r in out:
        by_kpi.setdefault(r.KPI, []).append(r)
    assert len(by_kpi["Profit"]) == 3  # refund lift, supplier mix, product mix: no returns, orders steady
    assert [(r.CauseCode, r.Probability) for r in by_kpi["MultiKPI_Anomaly"]] == [("multi_kpi", 1.0)]
    assert sorted(r.Rank for r in by_kpi["InventoryInconsistency"]) == [1, 2, 3]
    assert all(r.Cause and r.Evidence is not None for r in out)
