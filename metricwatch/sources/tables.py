"""Table sources and sinks.

Raw inputs are Parquet, one file or folder per table, always read with a
declared schema so that a drifted upstream column fails at the scan instead of
silently changing a KPI. Stage outputs are Parquet; dashboard exports are
headed CSV that read back exactly.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricwatch.schemas import RAW_SCHEMAS

# Text that CSV producers use for "no value".
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
)


def _exists(path: str) -> bool:
    return os.path.exists(path.removeprefix("file:"))


def _local(base: str) -> bool:
    return base.startswith(("/", "file:")) or "://" not in base


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw input table with its declared schema.

    ``base/name.parquet`` (a file or a folder of parts) is the usual layout;
    on a local or mounted folder, ``base/name`` (Parquet parts) and
    ``base/name.csv`` (headed CSV, read with :func:`read_csv_table`) are
    accepted too.
    """
    parquet = os.path.join(base, f"{name}.parquet")
    if _local(base) and not _exists(parquet):
        csv = os.path.join(base, f"{name}.csv")
        if _exists(csv):
            return read_csv_table(spark, csv, RAW_SCHEMAS[name])
        parquet = os.path.join(base, name)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(parquet)


def stream_raw(
    spark: SparkSession,
    folder: str,
    name: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a raw input as a stream of Parquet files arriving in ``folder``.

    ``file_glob`` selects this table's files when the folder holds several
    tables; new files are picked up in later micro-batches.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).option("pathGlobFilter", file_glob or "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


@dataclass(frozen=True)
class RawInputs:
    """The five raw inputs of the metric watch, as lazy DataFrames."""

    sales: DataFrame
    products: DataFrame
    inventory: DataFrame
    sessions: DataFrame
    returns: DataFrame


def read_raw_inputs(spark: SparkSession, base: str) -> RawInputs:
    return RawInputs(
        sales=read_raw(spark, base, "invoice_lines"),
        products=read_raw(spark, base, "products"),
        inventory=read_raw(spark, base, "stock_snapshots"),
        sessions=read_raw(spark, base, "web_sessions"),
        returns=read_raw(spark, base, "return_lines"),
    )


def read_csv_table(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Read headed CSV with a declared schema; common "missing" tokens become null in every column.

    Columns are found by their names in the header, in any order; others are ignored. A file without one of the
    expected columns stops the read, and so does a file whose header differs from the first one's. White
    space inside values is kept, and doubled quotes are unescaped. Values that don't fit their column's type stop the
    read. Files with line breaks inside values need ``multi_line``, which reads each file in one task, so large tables
    should come as many files.
    """
    found = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    missing = [f.name for f in schema.fields if f.name not in found.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}; its header names {', '.join(found.columns)}")
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        cols.append(F.when(~c.isin(*NULL_TOKENS), c).cast(field.dataType).alias(field.name))
    return found.select(*cols)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Overwrite a stage's output as Parquet."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv_export(df: DataFrame, path: str, order_by: list[str]) -> None:
    """Overwrite a flat headed CSV export for BI tools, sorted by ``order_by``.

    Exports are the small result tables (one row per day, alert or cause), so
    one sorted file per folder is what the dashboard expects. Nulls are empty
    fields; empty strings are quoted; leading and trailing spaces are kept.
    """
    (
        df.orderBy(*order_by)
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a table written by :func:`write_csv_export`.

    Unquoted empty fields are nulls and quoted empty fields are empty text;
    the null marker is set to a character that never occurs so that the two
    stay apart.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", "\u0000")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )
