"""Loading headed CSV files. All cells are made up for the tests."""

import os

import pytest

from metricwatch.plans.imports import RAW_INPUTS, import_csv_inputs
from metricwatch.schemas import RAW_SCHEMAS
from metricwatch.sources import read_csv_table

HEADERS = {name: ",".join(RAW_SCHEMAS[name].fieldNames()) for name in RAW_INPUTS}


def _write(folder, files):
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", newline="") as f:
            f.write(text)


def test_cells_arrive_as_written_and_totals_count_them(spark, scratch):
    lines = [
        HEADERS["return_lines"],
        '2024-01-02 03:04:05.123456, a ,"broken, or\n ""bent""",1.5', "2024-01-02 00:00:00,NA,-1.#IND,nan",
        "2024-01-02 00:00:00,na,\"null\",-0.25", "2024-01-02 00:00:00,na, NA,", "2024-01-02 00:00:00,é漢,#N/A N/A,3",
    ]
    files = {f"{name}.csv": header + "\n" for name, header in HEADERS.items()} | {"return_lines.csv": "\n".join(lines) + "\n"}
    _write(f"{scratch}/in", files)
    got = {(r.TableName, r.ColumnName): tuple(r[2:]) for r in import_csv_inputs(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert len(got) == sum(len(RAW_SCHEMAS[n].fields) for n in RAW_INPUTS)
    assert [got["return_lines", c] for c in RAW_SCHEMAS["return_lines"].fieldNames()] == [
        (5, 0, None), (5, 1, 9), (5, 3, 21), (5, 2, None)
    ]
    assert got["products", "Supplier"] == (0, 0, 0) and got["web_sessions", "Date"] == (0, 0, None)
    table = spark.read.parquet(f"{scratch}/out/return_lines.parquet")
    assert table.schema == RAW_SCHEMAS["return_lines"]
    assert {(r.StockCode, r.ReturnReason, r.RefundAmount) for r in table.collect()} == {
        (" a ", 'broken, or\n "bent"', 1.5), (None, None, None), ("na", None, -0.25), ("na", " NA", None), ("é漢", None, 3.0)
    }


def test_columns_go_by_name_and_missing_ones_stop_the_read(spark, scratch):
    schema = spark.createDataFrame([], "Code string, Cost double").schema
    _write(scratch, {"a.csv": "Cost,More,Code\n1.5,x,A\n", "b.csv": "Code,Price\nA,1\n", "c/1.csv": "Code,Cost\nA,1\n", "c/2.csv": "Cost,Code\n2,B\n"})
    assert [tuple(r) for r in read_csv_table(spark, f"{scratch}/a.csv", schema).collect()] == [("A", 1.5)]
    with pytest.raises(ValueError, match="no column Cost"):
        read_csv_table(spark, f"{scratch}/b.csv", schema)
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_table(spark, f"{scratch}/c", schema).collect()
