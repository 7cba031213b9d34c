"""Hand-worked and brute-force checks of shifts, claims, stock, customers, and alerts as of a day. All rows are made up."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from metricwatch.operators import customers, cusum, spans, stock
from metricwatch.operators.forest_history import multi_kpi_anomalies_as_of

DAY = dt.date(2024, 3, 1)


def _day(k):
    return DAY + dt.timedelta(days=k)


def _plain_shifts(values):
    """Every score from the whole history anew."""
    found, history, up, down = [], [], 0.0, 0.0
    for k, x in enumerate(values):
        if x is None:
            continue
        if len(history) < 14 or len(set(history)) == 1:
            history.append(x)
            continue
        z = (x - statistics.mean(history)) / statistics.stdev(history)
        up, down = max(0, up + z - 0.5), max(0, down - z - 0.5)
        if up > 5 or down > 5:
            found.append((_day(k), x, "Spike" if up > 5 else "Drop", up if up > 5 else down))
            history, up, down = [], 0.0, 0.0
        else:
            history.append(x)
    return found


def test_shifts_equal_a_plain_loop(spark):
    rnd = random.Random(7)
    series = {"flat": [3.3] * 60, "short": [1.0] * 5, "step": [rnd.gauss(10 + 2 * (k > 90), 1) for k in range(200)]}
    for n in range(6):
        series[f"s{n}"] = [None if rnd.random() < 0.1 else rnd.gauss((k // 50) * (n - 3), 1) for k in range(250)]
    series["then"] = [5.0] * 20 + [rnd.gauss(5, 1) for _ in range(40)] + [0.0] * 20
    rows = [(kpi, _day(k), x, 0.0) for kpi, values in series.items() for k, x in enumerate(values)]
    df = spark.createDataFrame(rows, "KPI string, Date date, Value double, Place double").repartition(4)
    got = cusum.cusum_alerts(df).collect()
    expected = [(date, kpi, x, way, s) for kpi, values in series.items() for date, x, way, s in _plain_shifts(values)]
    assert len(expected) > 10 and len(got) == len(expected)
    for a, b in zip(sorted(map(tuple, got)), sorted(expected)):
        assert a[:4] == b[:4] and a[4] == pytest.approx(b[4])


def test_a_day_fires_as_if_history_ended_there(spark):
    rnd = random.Random(2)
    rows = [(_day(k), *(rnd.gauss(0, 1) + 6 * (k % 37 == 36) for _ in range(4))) for k in range(150)]
    rows[60] = (rows[60][0], None, 1.0, 1.0, 1.0)
    df = spark.createDataFrame(rows, "Date date, a double, b double, c double, d double")
    run = lambda table: {r.Date: r for r in multi_kpi_anomalies_as_of(table, ["a", "b", "c", "d"], trees=20, sample_size=64).collect()}
    whole = run(df)
    assert _day(110) in whole and _day(147) in whole and len(whole) < 30
    for k in (40, 73, 110, 111):
        assert run(df.where(F.col("Date") <= _day(k))).get(_day(k)) == whole.get(_day(k))


def test_claims_are_matched_up_to_eleven_days_after_a_return(spark):
    sales = spark.createDataFrame(
        [("A", _day(0), True), ("A", _day(3), False), ("B", _day(5), True), (None, _day(0), True)],
        "StockCode string, Date date, IsReturn boolean",
    )
    claims = [("A", -1), ("A", 0), ("A", 11), ("A", 12), ("A", 12), ("B", 4), ("B", 16), ("C", 0), (None, 0)]
    returns = spark.createDataFrame([(c, _day(k), float(k)) for c, k in claims], "StockCode string, Date date, RefundAmount double")
    got = spans.refund_claims_without_sale(returns, sales).collect()
    left = [("A", -1), ("A", 12), ("A", 12), ("B", 4), ("C", 0), (None, 0)]
    assert sorted(map(str, got)) == sorted(str(r) for r in returns.collect() if (r.StockCode, int(r.RefundAmount)) in left)


def test_stock_is_reconciled_per_warehouse(spark):
    at = lambda k, hour: dt.datetime.combine(_day(k), dt.time(hour))
    counts = [("A", "N", at(0, 8), 1.0), ("A", "N", at(0, 9), 50.0), ("A", "N", at(0, 9), 40.0), ("A", "S", at(1, 0), 10.0),
              ("A", "N", at(4, 0), 45.0), ("A", "N", at(6, 0), None), ("A", "S", at(9, 0), 0.0), ("B", "N", at(2, 0), 7.0)]
    inventory = spark.createDataFrame(counts, "StockCode string, WarehouseClean string, SnapshotDate timestamp_ntz, OnHandQty double")
    moves = [("A", 0, 99), ("A", 1, 8), ("A", 1, None), ("A", 4, 4), ("A", 4, 4), ("A", 5, -3), ("A", 10, 70), ("B", 3, 1)]
    sales = spark.createDataFrame([(c, _day(k), q) for c, k, q in moves], "StockCode string, Date date, Quantity bigint")
    returns = spark.createDataFrame([("A", _day(2)), ("A", _day(6)), ("A", _day(6))], "StockCode string, Date date")
    got = stock.stock_reconciliation(inventory, sales, returns).collect()
    assert sorted(map(tuple, got)) == [
        ("A", "N", _day(0), _day(4), 50.0, 45.0, 16, 0, 1, 11.0),
        ("A", "S", _day(1), _day(9), 10.0, 0.0, 8, 3, 3, -5.0),
    ]


def test_customers_of_any_number_count_once_per_period(spark):
    people = [12345.0, 12345.0, -1.0, 0.0, 32768.0, 32769.0, 1.5, 1.5, -1.5, 1e300, 2.0**53, 2.0**53 + 2, None]
    rows = [(_day(k), p) for k in (0, 1, 40) for p in people] + [(_day(80), None)]
    days = customers.customer_days(spark.createDataFrame(rows, "Date date, CustomerID double"))
    got = {(r.PeriodType, r.Period): r.UniqueCustomers for r in customers.customers_by_period(days).collect()}
    known = len(set(people) - {None})
    assert got == {
        ("day", "2024-03-01"): known, ("day", "2024-03-02"): known, ("day", "2024-04-10"): known, ("day", "2024-05-20"): 0,
        ("week", "2024-09"): known, ("week", "2024-15"): known, ("week", "2024-21"): 0,
        ("month", "2024-03"): known, ("month", "2024-04"): known, ("month", "2024-05"): 0,
    }


def test_all_dimensions_explain_the_same_change(spark):
    rnd = random.Random(1)
    pick = lambda *x: rnd.choice(x)
    rows = [(_day(rnd.randrange(40)), pick("UK", "FR", None), pick("S1", None), pick("C1", "C2"), f"K{rnd.randrange(30)}",
             rnd.uniform(-5, 90), pick(rnd.uniform(0, 50), None)) for _ in range(3000)]
    enriched = spark.createDataFrame(
        rows, "Date date, Country string, SupplierClean string, CategoryClean string, StockCode string, LineRevenue double, LineCost double"
    )
    alerts = spark.createDataFrame([(_day(25),), (_day(28),), (_day(28),)], "Date date")
    got = spans.profit_alert_contributions(alerts, enriched).groupBy("AlertDate", "Dimension").agg(
        F.sum("Change").alias("change"), F.sum("Contribution").alias("one"), F.max("Rank").alias("last"), F.count("*").alias("n")
    ).collect()
    assert len(got) == 8 and all(r.one == pytest.approx(1) and r["last"] == r.n for r in got)
    for day in (25, 28):
        assert len({round(r.change, 6) for r in got if r.AlertDate == _day(day)}) == 1
