"""Loading the raw inputs from headed CSV files into typed tables, with control totals to compare with the source."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from metricwatch.schemas import RAW_SCHEMAS
from metricwatch.sources import read_csv_table, write_table

RAW_INPUTS = ("invoice_lines", "products", "stock_snapshots", "web_sessions", "return_lines")


def control_totals(table: DataFrame, name: str) -> DataFrame:
    """Rows, missing cells and characters of every column of a table, in one pass over it.

    ``Characters`` counts the code points of text columns and is null for others.
    """
    column = lambda f: F.struct(
        F.lit(name).alias("TableName"),
        F.lit(f.name).alias("ColumnName"),
        F.count(F.lit(1)).alias("Rows"),
        F.count_if(F.col(f.name).isNull()).alias("Missing"),
        (
            F.coalesce(F.sum(F.char_length(f.name).cast("bigint")), F.lit(0))
            if isinstance(f.dataType, StringType)
            else F.lit(None).cast("bigint")
        ).alias("Characters"),
    )
    return table.agg(F.array(*map(column, table.schema.fields)).alias("c")).select(F.inline("c"))


def import_csv_inputs(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Write the five raw inputs as typed Parquet tables and return their control totals.

    ``source`` holds a CSV file, or a folder of them, for each input (``invoice_lines.csv`` and so on). The totals are
    taken from the written tables. The run stops at a file that lacks an expected column.
    """
    totals = []
    for name in RAW_INPUTS:
        path = os.path.join(out, f"{name}.parquet")
        write_table(read_csv_table(spark, os.path.join(source, f"{name}.csv"), RAW_SCHEMAS[name], multi_line=True), path)
        totals.append(control_totals(spark.read.parquet(path), name))
    return reduce(DataFrame.unionByName, totals)
