"""Per-day state kept across micro-batches, stored as month-partitioned Parquet.

Exactly-once without a transactional table format: every micro-batch writes
its partial aggregates under ``Month=<yyyy-MM>/batch=<id>`` with dynamic
partition overwrite, so a batch replayed after a failure overwrites exactly
what it wrote before. Day tables are recomputed only for the months the batch
touched, reading just those month partitions, and replaced month by month.
Months rather than days keep files large: a backfill touching a year writes
twelve folders, not three hundred and sixty-five. Money partials are integer
micro-units, so re-summing them equals a one-pass sum.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from metricwatch.functions import year_month


def month_of(day: Column) -> Column:
    return year_month(day)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``.

    Month partitions get one file each (rows are shuffled by month first,
    which for per-day partials is a small shuffle); batch-only partitions keep
    the batch's own parallelism.
    """
    if "Month" in partition_by:
        df = df.repartition("Month")
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_batch(df: DataFrame, path: str, batch_id: int, by_day: bool = True) -> None:
    """Store one micro-batch's rows idempotently, partitioned by month (of ``Date``) and batch."""
    df = df.withColumn("batch", F.lit(batch_id).cast("bigint"))
    if by_day:
        write_partitions(df.withColumn("Month", month_of(F.col("Date"))), path, ("Month", "batch"))
    else:
        write_partitions(df, path, ("batch",))


def touched_months(df: DataFrame) -> list[str]:
    """Distinct months of the days in a micro-batch (bounded by the calendar, not by rows)."""
    return [r[0] for r in df.select(month_of(F.col("Date"))).distinct().collect()]


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, or None before anything is stored."""
    if path.startswith(("/", "file:")) and not os.path.exists(path.removeprefix("file:")):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_days(spark: SparkSession, path: str, months: list[str] | None = None) -> DataFrame | None:
    """Rows of a month-partitioned state table, pruned to ``months`` when given."""
    df = read_stored(spark, path)
    if df is None:
        return None
    if "Month" in df.columns:
        df = df.withColumn("Month", F.col("Month").cast("string"))
        if months is not None:
            df = df.where(F.col("Month").isin(months))
        df = df.drop("Month")
    return df.withColumn("Date", F.col("Date").cast("date"))


def upsert_days(df: DataFrame, path: str) -> None:
    """Replace the stored rows of every month present in ``df`` (pass whole months)."""
    write_partitions(df.withColumn("Month", month_of(F.col("Date"))), path, ("Month",))
