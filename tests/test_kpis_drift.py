import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from metricwatch.operators import clean as CL
from metricwatch.operators import drift as D
from metricwatch.operators import kpis as K
from metricwatch.operators.timeseries import rolling_zscore
from metricwatch.schemas import RAW_SCHEMAS

DAY = dt.date(2024, 3, 4)


def at(day, hour=10):
    return dt.datetime(day.year, day.month, day.day, hour)


def test_inventory_rate_known_answer(spark):
    rows = [(at(DAY), f"S{i}", "WH-North", "5") for i in range(72)]
    rows += [(at(DAY, 15), f"N{i}", "WH-North", "-1") for i in range(6)]
    rows += [(at(DAY), f"M{i}", "WH-North", "n/a") for i in range(2)]
    inv = CL.clean_inventory(spark.createDataFrame(rows, RAW_SCHEMAS["stock_snapshots"]))
    r = K.inventory_daily_kpis(inv).first()
    assert (r.Date, r.Snapshots, r.NegativeStockCount, r.MissingQtyCount) == (DAY, 80, 6, 2)
    assert r.InconsistencyRatePct == 10.0 and r.TotalOnHand == 72 * 5 - 6


def _daily(spark, sales_rows, product_rows, session_rows, return_rows):
    s = CL.clean_sales(spark.createDataFrame(sales_rows, RAW_SCHEMAS["invoice_lines"]))
    p = CL.clean_products(spark.createDataFrame(product_rows, RAW_SCHEMAS["products"]))
    w = CL.clean_sessions(spark.createDataFrame(session_rows, RAW_SCHEMAS["web_sessions"]))
    r = CL.clean_returns(spark.createDataFrame(return_rows, RAW_SCHEMAS["return_lines"]))
    return K.daily_kpis(s, p, w, r).orderBy("Date", "Sessions").collect()


def test_daily_kpi_edge_days(spark):
    d1, d2, d3 = DAY, DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=2)
    sales = [
        ("1", "A", "a", 10, at(d1), 2.0, "1", "UK"),
        ("C2", "A", "a", -2, at(d1), 2.0, "2", "UK"),
        ("3", "ZZ", "z", 4, at(d1), 1.0, None, "UK"),   # no product row: cost is 0.55 x price
        ("4", "A", "a", 5, at(d2), 0.0, "1", "UK"),     # zero gross revenue day
        ("5", "A", "a", -3, at(d3), 2.0, "1", "UK"),    # returns-only day
    ]
    products = [("A", "a", "Euro Parts", 1.0, 2.0, 5.0, "Toys")]
    sessions = [(d2, "100", "90", "Direct", "Desktop"), (d2, "120", "95", "Email", "Mobile")]
    returns = [(at(d1), "A", "damaged", 4.0), (at(d1), "A", None, None), (at(DAY - dt.timedelta(days=5)), "A", None, 9.0)]
    rows = _daily(spark, sales, products, sessions, returns)
    assert [r.Date for r in rows] == [d1, d2, d2, d3]  # the repeated traffic day gives two rows
    first = rows[0]
    assert first.GrossRevenue == 20 + 4 + 4 and first.NetRevenue == 20 - 4 + 4
    assert math.isclose(first.TotalCost, 10 * 1.0 + 2 * 1.0 + 4 * 0.55)
    assert (first.Orders, first.UnitsSold, first.ReturnUnits, first.ReturnRows, first.UniqueCustomers) == (3, 14, 2, 1, 2)
    assert first.RefundAmount == 4.0  # the refund on a day without sales is not counted anywhere
    assert first.Sessions == first.Orders * 40.0  # no traffic yet: orders x 40
    assert math.isclose(first.RefundRatePct, 4.0 / 28 * 100)
    zero = rows[1]
    assert zero.GrossRevenue == 0 and zero.ProfitMarginPct is None and zero.RefundRatePct == 0.0
    assert [r.Sessions for r in rows[1:]] == [100.0, 120.0, 120.0]  # last matched traffic carries forward
    assert rows[3].GrossRevenue == 6.0 and rows[3].NetRevenue == -6.0 and rows[3].Profit == -6.0 - 3.0
    assert rows[2].Profit_7d_avg is not None and rows[1].Profit_7d_avg is None


def _series(spark, values, start=DAY):
    rows = [(start + dt.timedelta(days=2 * i), float(v) if v is not None else None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "Date date, InconsistencyRatePct double")


def test_inventory_rule_known_case(spark):
    rates = [17.5, 16.25, 13.75, 17.5, 17.5, 10, 16.25, 15, 21.25, 6.25]
    alerts = D.inventory_drift_alerts(_series(spark, rates)).collect()
    assert len(alerts) == 1
    a = alerts[0]
    assert (a.KPI, a.Value, a.ZScore, a.Direction, a.Severity) == ("InventoryInconsistency", 6.25, -2.08, "Spike", "Medium")


def test_zscore_needs_seven_values_and_nonzero_deviation(spark):
    z = rolling_zscore("InconsistencyRatePct", [F.col("Date")], 10, 7)
    six = _series(spark, [1, 2, 3, 4, 5, 50]).select(z.alias("z")).collect()
    assert all(r.z is None for r in six)
    flat = _series(spark, [5] * 9).select(z.alias("z")).collect()
    assert all(r.z is None for r in flat)
    gap = _series(spark, [1, None, 2, 3, 4, 5, 6, 7, 40]).select(z.alias("z")).collect()
    assert gap[7].z is not None and gap[6].z is None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=8, max_size=40))
def test_zscore_is_bounded_by_window_size(spark, values):
    n = 10
    z = rolling_zscore("InconsistencyRatePct", [F.col("Date")], n, 7)
    got = _series(spark, values).select(z.alias("z")).collect()
    bound = (n - 1) / math.sqrt(n) + 1e-9
    assert all(r.z is None or abs(r.z) <= bound for r in got)


def test_profit_rule_direction_severity_and_never_high(spark):
    values = [100, 102, 98, 101, 99, 100, 103, 97, 100, 101, 99, 100, 98, 10]
    rows = [(DAY + dt.timedelta(days=i), float(v), 1000.0 + i) for i, v in enumerate(values)]
    daily = spark.createDataFrame(rows, "Date date, Profit double, Sessions double")
    from metricwatch.operators.timeseries import add_baselines

    daily = add_baselines(daily, ["Profit"], [F.col("Date"), F.col("Sessions")])
    alerts = D.profit_drift_alerts(daily).collect()
    assert len(alerts) == 1 and alerts[0].Direction == "Drop" and alerts[0].Severity == "Medium"
    assert alerts[0].ZScore < -3.4  # the most extreme possible with 14 rows stays below 3.5


def test_series_never_mix_in_a_window(spark):
    base = [17.5, 16.25, 13.75, 17.5, 17.5, 10, 16.25, 15, 21.25, 6.25]
    rows = [("A", DAY + dt.timedelta(days=2 * i), float(v)) for i, v in enumerate(base)]
    rows += [("B", DAY + dt.timedelta(days=2 * i + 1), 50.0) for i in range(10)]
    wh = spark.createDataFrame(rows, "WarehouseClean string, Date date, InconsistencyRatePct double")
    alerts = D.warehouse_inventory_drift_alerts(wh).collect()
    assert [(a.WarehouseClean, a.ZScore) for a in alerts] == [("A", -2.08)]


def test_alert_table_order_and_dedupe(spark):
    a = spark.createDataFrame(
        [(DAY, "RefundRate", 3.0, 3.1, "Spike", "High"), (DAY, "Profit", -5.0, -2.6, "Drop", "Medium"),
         (DAY, "MultiKPI_Anomaly", None, None, "Anomaly", "High"), (DAY - dt.timedelta(days=1), "ConversionRate", 1.0, 2.1, "Spike", "Medium"),
         (DAY, "Profit", -6.0, -2.7, "Drop", "High")],
        "Date date, KPI string, Value double, ZScore double, Direction string, Severity string",
    )
    table = D.combine_alerts([a]).orderBy("Seq").collect()
    assert [(r.KPI, r.Severity) for r in table] == [
        ("ConversionRate", "Medium"), ("Profit", "Medium"), ("Profit", "High"), ("RefundRate", "High"),
        ("MultiKPI_Anomaly", "High")]
    kept = {(r.KPI): r for r in D.dedupe_alerts(D.combine_alerts([a])).collect() if r.Date == DAY}
    assert kept["Profit"].Severity == "High" and kept["Profit"].Value == -6.0


def test_empty_alert_table_keeps_schema(spark):
    empty = spark.createDataFrame([], "Date date, KPI string, Value double, ZScore double, Direction string, Severity string")
    out = D.combine_alerts([empty])
    assert out.count() == 0 and out.columns == ["Seq", *config_alert_columns()]


def config_alert_columns():
    return ["Date", "KPI", "Value", "ZScore", "Direction", "Severity"]


def test_event_series_are_hourly_per_type(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i, t0 + dt.timedelta(minutes=7 * i), 1, "click" if i % 3 else "view", 1.0, None) for i in range(200)]
    rows.append((999, None, 1, "click", 1.0, None))
    ev = spark.createDataFrame(rows, RAW_SCHEMAS["events"])
    out = D.event_rolling_zscores(ev).collect()
    assert sum(r.Events for r in out) == 200
    assert {r.event_type for r in out} == {"click", "view"}
    assert all(r.Mean is None for r in out if r.Hour == t0)


def test_weekly_mean_price_has_ten_decimals(spark):
    rows = [("2024-45", "Acme", str(k), 1, price, price) for k, price in enumerate((1.0, 1.0, 2.000001))]
    rows += [("2024-46", "Acme", "9", 1, price, price) for price in (1e15, 0.25)]
    lines = spark.createDataFrame(
        rows, "YearWeek string, SupplierClean string, InvoiceNo string, Quantity bigint, UnitPrice double, LineRevenueAbs double"
    )
    means = {r.YearWeek: r.AvgUnitPrice for r in K.supplier_weekly_kpis(lines).collect()}
    assert means == {"2024-45": 1.3333336667, "2024-46": 500000000000000.125}
