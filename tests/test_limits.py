"""Values at the edges of what the cleaners and sums accept."""

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from metricwatch.functions import money_sum, to_number
from metricwatch.operators.kpis import approx_daily_distinct_counts, daily_sales_side
from metricwatch.operators.drift import event_rolling_zscores
from metricwatch.operators.quality import dq_sales
from metricwatch.sources.tables import read_csv_table


def test_money_sums_are_exact_beyond_ten_trillion(spark):
    rows = spark.range(20).select(F.lit(1e12).alias("x")).unionByName(spark.range(3).select(F.lit(-0.25).alias("x")))
    assert rows.agg(money_sum(F.col("x"))).first()[0] == 2e13 - 0.75
    assert rows.where("x > 1e13").agg(money_sum(F.col("x"))).first()[0] == 0


@pytest.mark.parametrize("text, value", [
    ("12f", None), ("12345d", None), ("0x1p3", None), ("inf", None), ("NaN", None), ("1e999", None), ("1,204", None),
    ("", None), (None, None), (" 42 ", 42.0), ("-4.5e2", -450.0), (".5", 0.5), ("12345.0", 12345.0),
])
def test_only_plain_numbers_parse(spark, text, value):
    assert spark.createDataFrame([(text,)], "x string").select(to_number("x")).first()[0] == value


def test_profile_of_no_sales_is_one_row(spark):
    schema = "InvoiceDate timestamp, InvoiceNo string, StockCode string, IsReturn boolean, CustomerID double, Description string"
    row = dq_sales(spark.createDataFrame([], schema)).collect()
    assert len(row) == 1 and row[0].TotalRows == 0 and row[0].MissingCustomerPct is None


def test_missing_tokens_in_number_columns_are_null(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as out:
        out.write("Code,Cost\nNA,1.5\nb,NA\nc,\n")
    schema = StructType([StructField("Code", StringType()), StructField("Cost", DoubleType())])
    assert [tuple(r) for r in read_csv_table(spark, f"{scratch}/a.csv", schema).collect()] == [(None, 1.5), ("b", None), ("c", None)]


def test_small_days_are_counted_exactly(spark):
    day = datetime.date(2024, 11, 12)
    rows = [(day, str(k % 11), float(k % 7) if k % 3 else None) for k in range(60)]
    got = approx_daily_distinct_counts(spark.createDataFrame(rows, "Date date, InvoiceNo string, CustomerID double")).first()
    assert (got.Orders, got.UniqueCustomers) == (11, 7)


def test_event_hours_stay_apart_where_the_clock_changes(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        events = spark.sql(
            "SELECT 'view' AS event_type, ts FROM VALUES "
            "(TIMESTAMP_NTZ '2024-03-10 02:30:00'), (TIMESTAMP_NTZ '2024-03-10 03:30:00') AS t(ts)"
        )
        hours = [r["Hour"].hour for r in event_rolling_zscores(events).orderBy("Hour").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert hours == [2, 3]


def test_distinct_counts_do_not_repeat_sales_lines(spark):
    day = datetime.date(2024, 11, 12)
    rows = [
        (day, datetime.datetime(2024, 11, 12, 9), "1", "A", 1.0, "X"), (day, datetime.datetime(2024, 11, 12, 9), "1", "B", None, "X"),
        (day, datetime.datetime(2024, 11, 12, 9), "2", "A", 1.0, "X"), (None, None, None, "A", 2.0, "X"),
    ]
    lines = spark.createDataFrame(rows, "Date date, InvoiceDate timestamp_ntz, InvoiceNo string, StockCode string, CustomerID double, Description string")
    money = {c: F.lit(2.5) for c in ("LineRevenueAbs", "LineRevenue", "LineCost")}
    sales = lines.withColumns(money | {"Quantity": F.lit(2).cast("long"), "IsReturn": F.lit(False)})
    daily, profile = daily_sales_side(sales), dq_sales(sales)
    found = {r.Date: (r.GrossRevenue, r.Orders, r.UnitsSold, r.UniqueCustomers) for r in daily.collect()}
    assert found == {day: (7.5, 2, 6, 1), None: (2.5, 0, 2, 1)}
    assert [(r.TotalRows, r.UniqueInvoices, r.UniqueSKUs) for r in profile.collect()] == [(4, 2, 2)]
    # Only the distinct pairs of invoice and customer may be repeated, not the lines with their amounts.
    for df in (daily, profile):
        repeated = [x for x in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in x]
        assert not any("LineRevenue" in x or "InvoiceDate" in x or "Quantity" in x for x in repeated)
