"""Structured Streaming versions of the cleaning, KPI and detection jobs.

Inputs arrive as Parquet files in a landing folder (late rows included). Each
job is a ``foreachBatch`` sink whose writes are keyed by batch id (see
:mod:`metricwatch.streaming.state`), and Spark's checkpoint keeps the source
offsets, so a stop and restart resumes without loss or double counting and
the final tables do not depend on how the input was split into batches.

Day-level KPIs need exact distinct counts, which cannot be merged from daily
numbers, so the sales job keeps the distinct (day, invoice) and (day,
customer) keys of every batch and recounts only the months a batch touches.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricwatch.functions import from_units, ratio_pct, units_sum
from metricwatch.operators import clean as CL
from metricwatch.operators import drift as D
from metricwatch.operators import kpis as K
from metricwatch.schemas import INVENTORY_KPI_COLUMNS, RAW_SCHEMAS, SALES_DAY_COLUMNS
from metricwatch.session import work_dir
from metricwatch.sources import read_raw, stream_raw
from metricwatch.streaming.state import read_days, read_stored, touched_months, upsert_days, write_batch

AVAILABLE_NOW = {"availableNow": True}


def _start(
    source: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None
) -> StreamingQuery:
    writer = source.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], RAW_SCHEMAS[name])


# Clean sales


def start_clean_sales(source: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Append cleaned lines of each micro-batch to ``out/clean_sales``; dropped lines go to ``out/junk``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(CL.clean_sales(batch), os.path.join(out, "clean_sales"), batch_id, by_day=False)
        write_batch(CL.sales_junk_rows(batch), os.path.join(out, "junk"), batch_id, by_day=False)
        batch.unpersist()

    return _start(source, handle, os.path.join(out, "_checkpoint"), trigger)


def read_clean_sales(spark: SparkSession, out: str) -> DataFrame:
    stored = read_stored(spark, os.path.join(out, "clean_sales"))
    return (CL.clean_sales(_empty(spark, "invoice_lines")) if stored is None else stored).select(*CL.SALES_COLUMNS)


def dropped_junk_rows(spark: SparkSession, out: str) -> int:
    """Lines that cleaning dropped so far."""
    stored = read_stored(spark, os.path.join(out, "junk"))
    return 0 if stored is None else stored.count()


# Sales-side daily KPIs


def sales_partials(enriched: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Additive sums per day, and the distinct invoice and customer keys per day."""
    q = F.col("Quantity")
    sums = enriched.groupBy("Date").agg(
        units_sum(F.col("LineRevenueAbs")).alias("GrossRevenue"),
        units_sum(F.col("LineRevenue")).alias("NetRevenue"),
        units_sum(F.col("LineCost")).alias("TotalCost"),
        F.sum(F.when(q > 0, q)).alias("UnitsSold"),
        F.sum(F.when(q < 0, -q)).alias("ReturnUnits"),
        F.count_if("IsReturn").alias("ReturnRows"),
    )
    invoices = enriched.select("Date", "InvoiceNo").distinct()
    customers = enriched.where(F.col("CustomerID").isNotNull()).select("Date", "CustomerID").distinct()
    return sums, invoices, customers


def sales_days(sums: DataFrame, invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Day rows of the sales-side KPIs from stored partials."""

    def money(c: str):
        return from_units(F.sum(c)).alias(c)

    s = sums.groupBy("Date").agg(
        money("GrossRevenue"), money("NetRevenue"), money("TotalCost"),
        F.coalesce(F.sum("UnitsSold"), F.lit(0)).cast("bigint").alias("UnitsSold"),
        F.coalesce(F.sum("ReturnUnits"), F.lit(0)).cast("bigint").alias("ReturnUnits"),
        F.sum("ReturnRows").cast("bigint").alias("ReturnRows"),
    )
    o = invoices.groupBy("Date").agg(F.count_distinct("InvoiceNo").alias("Orders"))
    c = customers.groupBy("Date").agg(F.count_distinct("CustomerID").alias("UniqueCustomers"))
    days = s.join(o, "Date", "left").join(c, "Date", "left").withColumns(
        {
            "Orders": F.coalesce("Orders", F.lit(0)).cast("bigint"),
            "UniqueCustomers": F.coalesce("UniqueCustomers", F.lit(0)).cast("bigint"),
            "Profit": F.col("NetRevenue") - F.col("TotalCost"),
        }
    )
    return days.withColumn("ProfitMarginPct", ratio_pct(F.col("Profit"), F.col("GrossRevenue"))).select(
        *SALES_DAY_COLUMNS
    )


def update_sales_days(spark: SparkSession, batch: DataFrame, products: DataFrame, out: str, batch_id: int) -> None:
    enriched = K.enrich_sales(CL.clean_sales(batch), products).persist()
    paths = {k: os.path.join(out, k) for k in ("sales_sums", "sales_invoices", "sales_customers", "sales_days")}
    for part, key in zip(sales_partials(enriched), ("sales_sums", "sales_invoices", "sales_customers")):
        write_batch(part, paths[key], batch_id)
    months = touched_months(enriched)
    enriched.unpersist()
    if months:
        stored = [read_days(spark, paths[k], months) for k in ("sales_sums", "sales_invoices", "sales_customers")]
        customers = stored[2] if stored[2] is not None else spark.createDataFrame([], "Date date, CustomerID double")
        upsert_days(sales_days(stored[0], stored[1], customers), paths["sales_days"])


def start_daily_sales_kpis(
    source: DataFrame, products: DataFrame, out: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``out/sales_days`` equal to the sales side of the daily KPIs, late lines included."""
    spark = source.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        update_sales_days(spark, batch, products, out, batch_id)

    return _start(source, handle, os.path.join(out, "_checkpoint_sales"), trigger)


# Refunds and stock


def update_refund_days(spark: SparkSession, batch: DataFrame, out: str, batch_id: int) -> None:
    returns = CL.clean_returns(batch)
    part = returns.groupBy("Date").agg(
        units_sum(F.col("RefundAmount")).alias("RefundAmount"), F.count(F.lit(1)).alias("Claims")
    )
    write_batch(part, os.path.join(out, "refund_parts"), batch_id)
    months = touched_months(part)
    if months:
        stored = read_days(spark, os.path.join(out, "refund_parts"), months)
        upsert_days(
            stored.groupBy("Date").agg(
                from_units(F.sum("RefundAmount")).alias("RefundAmount"),
                F.sum("Claims").cast("bigint").alias("Claims"),
            ),
            os.path.join(out, "refund_days"),
        )


def start_daily_refunds(source: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``out/refund_days`` (refunds and claims per booking day) up to date."""
    spark = source.sparkSession
    return _start(
        source, lambda b, i: update_refund_days(spark, b, out, i), os.path.join(out, "_checkpoint_refunds"), trigger
    )


def update_inventory_days(spark: SparkSession, batch: DataFrame, out: str, batch_id: int) -> None:
    inv = CL.clean_inventory(batch)
    part = inv.groupBy(F.to_date("SnapshotDate").alias("Date")).agg(
        F.count(F.lit(1)).alias("Snapshots"),
        F.count_if("IsNegativeStock").alias("NegativeStockCount"),
        F.count_if("IsMissingQty").alias("MissingQtyCount"),
        units_sum(F.col("OnHandQty")).alias("TotalOnHand"),
    )
    write_batch(part, os.path.join(out, "inventory_parts"), batch_id)
    months = touched_months(part)
    if months:
        stored = read_days(spark, os.path.join(out, "inventory_parts"), months)
        agg = stored.groupBy("Date").agg(
            F.sum("Snapshots").cast("bigint").alias("Snapshots"),
            F.sum("NegativeStockCount").cast("bigint").alias("NegativeStockCount"),
            F.sum("MissingQtyCount").cast("bigint").alias("MissingQtyCount"),
            from_units(F.sum("TotalOnHand")).alias("TotalOnHand"),
        )
        rate = (F.col("NegativeStockCount") + F.col("MissingQtyCount")) / F.col("Snapshots") * 100
        upsert_days(agg.withColumn("InconsistencyRatePct", rate), os.path.join(out, "inventory_days"))


def start_inventory_kpis(source: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``out/inventory_days`` equal to the inventory daily KPIs, late snapshots included."""
    spark = source.sparkSession
    return _start(
        source, lambda b, i: update_inventory_days(spark, b, out, i), os.path.join(out, "_checkpoint_inventory"), trigger
    )


def _no_days(spark: SparkSession, name: str) -> DataFrame:
    """A day table as it is before any input has arrived."""
    if name == "refund_days":
        return K.daily_refunds(CL.clean_returns(_empty(spark, "return_lines")))
    if name == "inventory_days":
        return K.inventory_daily_kpis(CL.clean_inventory(_empty(spark, "stock_snapshots")))
    products = CL.clean_products(_empty(spark, "products"))
    return K.daily_sales_side(K.enrich_sales(CL.clean_sales(_empty(spark, "invoice_lines")), products))


DAY_COLUMNS = {
    "sales_days": SALES_DAY_COLUMNS, "refund_days": ("Date", "RefundAmount", "Claims"), "inventory_days": INVENTORY_KPI_COLUMNS,
}


def _day_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    stored = read_days(spark, os.path.join(out, name))
    return (_no_days(spark, name) if stored is None else stored).select(*DAY_COLUMNS[name])


# Alerts


def refresh_alerts(spark: SparkSession, out: str) -> None:
    """Recompute the z-score alert table from the day state and replace it.

    The state is one row per day, so the rolling windows rerun over whole
    series cheaply; an alert changed by late data is replaced and one that no
    longer fires disappears.
    """
    sales, refunds, inventory = (_day_table(spark, out, name) for name in DAY_COLUMNS)
    raw_sessions = read_days(spark, os.path.join(out, "session_rows"))
    raw_sessions = (
        raw_sessions.select(*RAW_SCHEMAS["web_sessions"].fieldNames())
        if raw_sessions is not None
        else _empty(spark, "web_sessions")
    )
    daily = K.finish_daily_kpis(sales, refunds, CL.clean_sessions(raw_sessions))
    alerts = D.combine_alerts(D.rule_alerts(daily, inventory), value_tiebreak=True)
    alerts.write.mode("overwrite").parquet(os.path.join(out, "alerts"))


def start_drift_alerts(
    sources: dict[str, DataFrame], products: DataFrame, out: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Maintain day state from the four streams and refresh the alert table after each batch.

    ``sources`` maps 'invoice_lines', 'return_lines', 'web_sessions' and
    'stock_snapshots' to streaming DataFrames. Batch handlers are serialised
    on the driver (each batch's jobs still run in parallel on the cluster), so
    a refresh never reads a day table that another stream is replacing.
    """
    spark = products.sparkSession
    lock = threading.Lock()

    def refreshing(update: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
        def handle(batch: DataFrame, batch_id: int) -> None:
            # A refresh reads every stream's day tables, so no day table may be
            # replaced while it runs: updates and refreshes take turns.
            with lock:
                update(batch, batch_id)
                refresh_alerts(spark, out)

        return handle

    handlers = {
        "invoice_lines": lambda b, i: update_sales_days(spark, b, products, out, i),
        "return_lines": lambda b, i: update_refund_days(spark, b, out, i),
        "web_sessions": lambda b, i: write_batch(b, os.path.join(out, "session_rows"), i),
        "stock_snapshots": lambda b, i: update_inventory_days(spark, b, out, i),
    }
    return [
        _start(sources[name], refreshing(fn), os.path.join(out, f"_checkpoint_{name}"), trigger)
        for name, fn in handlers.items()
    ]


# Runs over a landing folder


def _source(spark: SparkSession, landing: str, name: str, file_glob: str | None, max_files: int | None) -> DataFrame:
    return stream_raw(spark, landing, name, file_glob or f"{name}*.parquet", max_files)


def _await(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def stream_clean_sales(
    spark: SparkSession, landing: str, out: str | None = None, file_glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Clean every invoice-line file available in ``landing``; returns the appended clean table."""
    out = out or work_dir(spark, "stream_clean_sales")
    _await([start_clean_sales(_source(spark, landing, "invoice_lines", file_glob, max_files), out, AVAILABLE_NOW)])
    return read_clean_sales(spark, out)


def stream_daily_sales_kpis(
    spark: SparkSession, landing: str, out: str | None = None, file_glob: str | None = None, max_files: int | None = None,
    products_base: str | None = None,
) -> DataFrame:
    """Sales-side daily KPIs kept up to date from streaming invoice lines (products static)."""
    out = out or work_dir(spark, "stream_daily_sales_kpis")
    products = CL.clean_products(read_raw(spark, products_base or landing, "products"))
    source = _source(spark, landing, "invoice_lines", file_glob, max_files)
    _await([start_daily_sales_kpis(source, products, out, AVAILABLE_NOW)])
    return _day_table(spark, out, "sales_days")


def stream_daily_refunds(
    spark: SparkSession, landing: str, out: str | None = None, file_glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Refunds and claims per booking day kept up to date from streaming refund claims."""
    out = out or work_dir(spark, "stream_daily_refunds")
    _await([start_daily_refunds(_source(spark, landing, "return_lines", file_glob, max_files), out, AVAILABLE_NOW)])
    return _day_table(spark, out, "refund_days")


def stream_inventory_kpis(
    spark: SparkSession, landing: str, out: str | None = None, file_glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Inventory daily KPIs kept up to date from streaming stock snapshots."""
    out = out or work_dir(spark, "stream_inventory_kpis")
    _await([start_inventory_kpis(_source(spark, landing, "stock_snapshots", file_glob, max_files), out, AVAILABLE_NOW)])
    return _day_table(spark, out, "inventory_days")


def stream_drift_alerts(
    spark: SparkSession, landing: str, out: str | None = None, max_files: int | None = None,
    products_base: str | None = None,
) -> DataFrame:
    """Z-score alerts kept up to date from the four streaming inputs."""
    out = out or work_dir(spark, "stream_drift_alerts")
    products = CL.clean_products(read_raw(spark, products_base or landing, "products"))
    names = ("invoice_lines", "return_lines", "web_sessions", "stock_snapshots")
    sources = {n: _source(spark, landing, n, None, max_files) for n in names}
    _await(start_drift_alerts(sources, products, out, AVAILABLE_NOW))
    refresh_alerts(spark, out)
    return spark.read.parquet(os.path.join(out, "alerts"))
