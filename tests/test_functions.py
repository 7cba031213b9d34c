import datetime as dt

import pytest
from pyspark.sql import functions as F

from metricwatch.functions import round_away, round_even, strip_text, title_case, to_number, year_week
from metricwatch.functions.text import WHITE_SPACE


def one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "raw, expected",
    [("\t85123A \n", "85123A"), (" ab c　", "ab c"), ("  ", ""), (None, None), ("x", "x")],
)
def test_strip_text_removes_unicode_edge_space(spark, raw, expected):
    assert one(spark, strip_text, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("MOBILE", "Mobile"), ("desktop", "Desktop"), ("smart-tv", "Smart-Tv"), ("tv2go", "Tv2Go"), (None, None)],
)
def test_title_case_per_letter_run(spark, raw, expected):
    assert one(spark, title_case, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("17850.0", 17850.0), (" 42 ", 42.0), ("-3", -3.0), ("n/a", None), ("1,204", None), ("", None),
     ("TBC", None), ("NaN", None), (None, None), ("guest", None)],
)
def test_to_number_parses_or_nulls(spark, raw, expected):
    assert one(spark, to_number, raw) == expected


@pytest.mark.parametrize(
    "day, week",
    [(dt.date(2010, 12, 1), "2010-48"), (dt.date(2011, 1, 2), "2011-00"), (dt.date(2011, 1, 3), "2011-01"),
     (dt.date(2024, 1, 1), "2024-01"), (dt.date(2023, 12, 31), "2023-52"), (dt.date(2024, 12, 31), "2024-53")],
)
def test_year_week_is_monday_based_not_iso(spark, day, week):
    assert one(spark, year_week, day, "x date") == week


def test_year_week_matches_strftime_for_every_day(spark):
    days = [dt.date(1999, 12, 20) + dt.timedelta(days=i) for i in range(3 * 366)]
    got = spark.createDataFrame([(d,) for d in days], "x date").select("x", year_week(F.col("x")).alias("w")).collect()
    assert all(r["w"] == r["x"].strftime("%Y-%W") for r in got)


def test_rounding_modes(spark):
    df = spark.createDataFrame([(2.675,), (-2.5,), (0.125,), (1.5,), (None,)], "x double")
    rows = df.select(round_even(F.col("x"), 2).alias("e"), round_away(F.col("x"), 0).alias("a")).collect()
    assert [r["a"] for r in rows] == [3.0, -3.0, 0.0, 2.0, None]
    assert rows[2]["e"] == 0.12 and rows[3]["e"] == 1.5 and rows[4]["e"] is None


def test_stripping_and_parsing_look_at_both_ends(spark):
    ends = ["", *WHITE_SPACE, "\u0001", "~", "é"]
    rows = [(a, b, a + "12" + b) for a in ends for b in ends]
    got = spark.createDataFrame(rows, "a string, b string, x string").select("a", "b", "x", strip_text("x").alias("s"), to_number("x").alias("n"))
    for r in got.collect():
        assert r.s == r.x.strip(WHITE_SPACE)
        assert r.n == (12.0 if r.s == "12" else None)
