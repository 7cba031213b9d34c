import datetime as dt

from pyspark.sql import functions as F

from metricwatch.operators.sampling import seeded_sample
from metricwatch.sources import read_csv_table, write_csv_export
from metricwatch.sources.tables import read_csv_export


def test_sample_is_exact_repeatable_and_partition_free(spark):
    df = spark.range(5000).select((F.col("id") % 1700).alias("k"), (F.col("id") % 3).alias("g"))
    a = seeded_sample(df, 600, 42)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert len(rows_a) == 600
    b = sorted(tuple(r) for r in seeded_sample(df.repartition(9).orderBy(F.rand(1)), 600, 42).collect())
    assert rows_a == b
    c = sorted(tuple(r) for r in seeded_sample(df, 600, 43).collect())
    assert c != rows_a


def test_sample_keeps_identical_rows_as_separate_rows(spark):
    df = spark.createDataFrame([(1,)] * 50 + [(2,)] * 50, "x int")
    out = seeded_sample(df, 70, 42).collect()
    assert len(out) == 70


def test_sample_smaller_input_returns_everything(spark):
    df = spark.range(10)
    assert seeded_sample(df, 50, 42).count() == 10


def test_csv_export_round_trip_is_exact(spark, scratch):
    # made-up values for the test, including edge white space, quotes, commas and empty text
    rows = [
        ("WH-London ", 'say "hi"', 1.5, dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 3, 4, 5, 678901)),
        (" lead", "a,b", None, None, None),
        ("", None, -0.25, dt.date(2024, 2, 29), dt.datetime(2024, 2, 29)),
        ("multi\nline", "tab\tin", 1e-7, dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 23, 59)),
    ]
    schema = "k string, t string, v double, d date, ts timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    path = scratch + "/export"
    write_csv_export(df, path, ["d", "k"])
    back = read_csv_export(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_csv_reader_nulls_missing_tokens(spark, scratch):
    path = scratch + "/in.csv"
    with open(path, "w") as f:
        f.write('a,b\nN/A,1\n"x ""y""",2\n,3\nNone,\n')
    df = read_csv_table(spark, path, spark.createDataFrame([], "a string, b int").schema)
    assert [tuple(r) for r in df.collect()] == [(None, 1), ('x "y"', 2), (None, 3), (None, None)]


def test_sample_with_a_wrong_row_hint_is_still_exact(spark):
    df = spark.range(3000).select((F.col("id") * 7).alias("k"))
    exact = sorted(tuple(r) for r in seeded_sample(df, 400, 42).collect())
    for hint in (10, 3000, 10**9):
        assert sorted(tuple(r) for r in seeded_sample(df, 400, 42, rows_hint=hint).collect()) == exact
    assert seeded_sample(df, 5000, 42, rows_hint=10**6).count() == 3000


def test_raw_csv_input_is_read_with_its_schema(spark, scratch):
    import datetime as dt

    from metricwatch.operators.clean import clean_sessions
    from metricwatch.sources import read_raw

    # made-up daily traffic rows for the test
    with open(scratch + "/web_sessions.csv", "w") as f:
        f.write("Date,Sessions,UniqueVisitors,Channel,Device\n")
        f.write("2011-01-18,2225.0,1900,PAID,\n2011-01-19,,1850,Paid Search,MOBILE\n2011-01-20,NA,1800,organic,desktop\n")
    rows = clean_sessions(read_raw(spark, scratch, "web_sessions")).orderBy("Date").collect()
    assert [r.Date for r in rows] == [dt.date(2011, 1, 18), dt.date(2011, 1, 19), dt.date(2011, 1, 20)]
    assert [r.Sessions for r in rows] == [2225.0, 2225.0, 2225.0]
    assert [(r.ChannelClean, r.DeviceClean) for r in rows] == [
        ("Paid Search", "Unknown"), ("Paid Search", "Mobile"), ("Organic", "Desktop")]
