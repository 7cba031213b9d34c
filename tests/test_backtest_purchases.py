"""Brute-force checks of the rules' backtest, returned purchases and the profit bridge. All rows are made up."""

import datetime as dt
import random
import statistics

import pytest

from metricwatch.operators import backtest, cusum, spans
from metricwatch.operators.purchases import lines_of_returned_codes, returned_purchases

DAY = dt.date(2024, 3, 1)


def _unit_by_unit(lines):
    """Every returned unit takes the last purchase off its customer's pile."""
    piles, found = {}, {}
    moved = [x for x in lines if x[0] is not None and x[3] and (x[3] < 0 or not x[4])]
    for customer, code, moment, units, _ in sorted(moved, key=lambda x: (x[2], x[3] < 0)):
        pile = piles.setdefault((customer, code), [])
        if units > 0:
            pile += [moment.date()] * units
        for _ in range(-units):
            key = customer, code, pile.pop() if pile else None, moment.date()
            found[key] = found.get(key, 0) + 1
    return {(*key, units, (key[3] - key[2]).days if key[2] else None) for key, units in found.items()}


def test_returned_units_take_back_the_latest_purchase(spark):
    rnd = random.Random(5)
    lines = [(1.0, "A", dt.datetime(2024, 3, 1, 9), 5, False), (1.0, "A", dt.datetime(2024, 3, 1, 9), -7, True)]
    lines += [(None, "A", dt.datetime(2024, 3, 1), -3, True), (2.0, None, dt.datetime(2024, 3, 2), -1, True), (2.0, "B", dt.datetime(2024, 3, 2), None, False)]
    for _ in range(900):
        moment = dt.datetime(2024, 3, 1) + dt.timedelta(hours=rnd.randrange(24 * 12))
        units = rnd.choice([-4, -2, -1, 0, 1, 2, 3])
        lines.append((float(rnd.randrange(6)), rnd.choice("AB"), moment, units, units < 0 or rnd.random() < 0.05))
    schema = "CustomerID double, StockCode string, InvoiceDate timestamp_ntz, Quantity bigint, IsReturn boolean"
    df = spark.createDataFrame(lines, schema).selectExpr("*", "to_date(InvoiceDate) AS Date")
    got = returned_purchases(df.repartition(5)).collect()
    expected = _unit_by_unit(lines)
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 100
    assert returned_purchases(df.limit(0)).collect() == []


def test_bridge_effects_of_a_hand_worked_change(spark):
    before, after = DAY - dt.timedelta(days=10), DAY - dt.timedelta(days=1)
    rows = [  # A sells twice as much at a higher price and cost, B the same; C is new, D is gone, A has a return
        (before, "A", 14, 140.0, 70.0), (before, "B", 14, 280.0, 140.0), (before, "D", 14, 28.0, 14.0),
        (after, "A", 16, 176.0, 96.0), (after, "B", 8, 160.0, 80.0), (after, "C", 8, 40.0, 16.0), (after, "A", -8, -80.0, None),
    ]
    sales = spark.createDataFrame(rows, "Date date, StockCode string, Quantity bigint, LineRevenue double, LineCost double")
    alerts = spark.createDataFrame([(DAY,), (DAY,)], "Date date")
    (row,) = spans.profit_change_bridge(alerts, sales).collect()
    # Per day: before A 1 x (10 - 5), B 1 x (20 - 10), D 1; after A 2 x (11 - 6), B 10, C 3, returns -10.
    assert row.Change == pytest.approx(13 - 16) and row.Range == pytest.approx(3 - 1) and row.Returns == pytest.approx(-10)
    assert row.Volume == pytest.approx(0.5 * 15) and row.Mix == pytest.approx(20 - 1.5 * 15)
    assert row.Price == pytest.approx(2) and row.Cost == pytest.approx(-2)


def _plain_alerts(kpi, rule, values):
    """Where a rule fires in a whole series, from its definition."""
    if rule == "cusum":
        return {k for k, *_ in cusum.shifts(values, 14, 0.5, 5.0)}
    r, found = backtest.RULES[kpi], set()
    for k in range(r.window - 1, len(values)):
        window = values[k - r.window + 1:k + 1]
        std = statistics.stdev(window)
        if std and abs(values[k] - statistics.mean(window)) / std > r.threshold:
            if not r.only_above_mean or values[k] > statistics.mean(values[k - 6:k + 1]):
                found.add(k)
    return found


def test_backtest_equals_whole_series_tried_one_by_one(spark):
    rnd = random.Random(11)
    series = {kpi: [rnd.gauss(10, 2) + 7 * (k % 23 == 22) for k in range(70)] for kpi in backtest.RULES}
    series["RefundRate"] = series["RefundRate"][:22]
    rows = [(kpi, DAY + dt.timedelta(days=k), x, 0.0) for kpi, values in series.items() for k, x in enumerate(values)]
    rows += [("Profit", DAY + dt.timedelta(days=5), None, 1.0)]
    df = spark.createDataFrame(rows, "KPI string, Date date, Value double, Place double").repartition(3)
    got = {tuple(r[:4]): tuple(r[4:]) for r in backtest.alert_backtest(df).collect()}
    expected = {}
    for kpi, values in series.items():
        for rule in ("zscore", "cusum"):
            untouched = _plain_alerts(kpi, rule, values)
            for size in (1, 2, 3, 4):
                for length in (1, 7):
                    by = size * statistics.stdev(values) * (-1 if kpi in ("Profit", "ConversionRate") else 1)
                    delays, starts = [], range(20, len(values) - length + 1)
                    for start in starts:
                        moved = [x + by * (start <= k < start + length) for k, x in enumerate(values)]
                        new = [k - start for k in _plain_alerts(kpi, rule, moved) - untouched if start <= k < start + length]
                        delays += [min(new)] if new else []
                    if len(starts):
                        expected[kpi, rule, size, length] = len(starts), len(delays), statistics.mean(delays) if delays else None
    assert got.keys() == expected.keys() and len(got) == 56
    for key, (trials, caught, delay) in expected.items():
        assert got[key] == (trials, caught, delay if delay is None else pytest.approx(delay))


def test_only_codes_that_came_back_are_matched(spark):
    at = dt.datetime(2024, 11, 12, 9)
    rows = [(1.0, "A", 5, False), (1.0, "A", -2, True), (1.0, "B", 3, False), (2.0, "A", 4, False), (2.0, None, 1, False), (2.0, None, -1, True)]
    rows = [(c, s, at.date(), at, q, r) for c, s, q, r in rows]
    sales = spark.createDataFrame(rows, "CustomerID double, StockCode string, Date date, InvoiceDate timestamp_ntz, Quantity bigint, IsReturn boolean")
    kept = {(r.CustomerID, r.StockCode, r.Quantity) for r in lines_of_returned_codes(sales).collect()}
    assert kept == {(1.0, "A", 5), (1.0, "A", -2), (2.0, None, 1), (2.0, None, -1)}
