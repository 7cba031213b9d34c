"""The four stages of the metric watch as jobs that write their outputs.

Each stage reads the previous stage's written tables, so a failure or a lost
executor only reruns one stage, and no plan carries the whole lineage from
raw files to ranked causes. Row counts come from the written Parquet footers.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from metricwatch.operators import causes as C
from metricwatch.operators import clean as CL
from metricwatch.operators import drift as D
from metricwatch.operators import forest as FO
from metricwatch.operators import kpis as K
from metricwatch.operators import quality as Q
from metricwatch.operators.sampling import sales_sample
from metricwatch.sources import RawInputs, read_raw_inputs, write_csv_export, write_table
from metricwatch.sources.tables import read_csv_export


@dataclass(frozen=True)
class CleanTables:
    sales: DataFrame
    products: DataFrame
    inventory: DataFrame
    sessions: DataFrame
    returns: DataFrame


def clean_inputs(raw: RawInputs) -> CleanTables:
    """Cleaned views of the raw inputs (lazy; nothing is written)."""
    return CleanTables(
        sales=CL.clean_sales(raw.sales),
        products=CL.clean_products(raw.products),
        inventory=CL.clean_inventory(raw.inventory),
        sessions=CL.clean_sessions(raw.sessions),
        returns=CL.clean_returns(raw.returns),
    )


CLEAN_NAMES = {
    "sales": "clean_sales",
    "products": "clean_products",
    "inventory": "clean_inventory",
    "sessions": "clean_sessions",
    "returns": "clean_returns",
}
QUALITY_NAMES = ("dq_sales", "dq_inventory", "dq_suppliers", "dq_return_reasons")


def _rows(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count()


def read_clean(spark: SparkSession, out: str) -> CleanTables:
    return CleanTables(**{k: spark.read.parquet(os.path.join(out, v)) for k, v in CLEAN_NAMES.items()})


def run_clean(spark: SparkSession, raw: RawInputs, out: str, strict: bool = False) -> tuple[list[tuple[str, int, int]], dict[str, int]]:
    """Write the five clean tables and the four quality tables.

    Returns (source, rows in, rows out) per input, and the rows of every
    written table. The dropped junk rows are written to their own table for
    inspection. Sales lines read are those kept plus those dropped, so they
    need no counting of their own; the other inputs are counted by an
    observation in the pass that writes them. With ``strict``, product codes or traffic dates on several rows stop the run before anything
    is written, since each would multiply rows in later joins.
    """
    Q.checked(Q.product_key_check(CL.clean_products(raw.products)), "products", strict)
    Q.checked(Q.session_date_check(raw.sessions), "web sessions", strict)
    sizes: list[tuple[str, int, int]] = []
    written: dict[str, int] = {}
    cleaners = {
        "sales": CL.clean_sales,
        "products": CL.clean_products,
        "inventory": CL.clean_inventory,
        "sessions": CL.clean_sessions,
        "returns": CL.clean_returns,
    }
    junk_path = os.path.join(out, "sales_junk_rows")
    write_table(CL.sales_junk_rows(raw.sales), junk_path)
    for source, fn in cleaners.items():
        raw_df = getattr(raw, source)
        path = os.path.join(out, CLEAN_NAMES[source])
        if source == "sales":
            write_table(fn(raw_df), path)
            rows_out = _rows(spark, path)
            rows_in = rows_out + _rows(spark, junk_path)
        else:
            obs = Observation(f"rows_in_{source}")
            write_table(fn(raw_df.observe(obs, F.count(F.lit(1)).alias("rows"))), path)
            rows_out = _rows(spark, path)
            rows_in = int(obs.get["rows"])
        sizes.append((source, rows_in, rows_out))
        written[CLEAN_NAMES[source]] = rows_out

    clean = read_clean(spark, out)
    quality = {
        "dq_sales": Q.dq_sales(clean.sales),
        "dq_inventory": Q.dq_inventory(clean.inventory),
        "dq_suppliers": Q.dq_suppliers(clean.products),
        "dq_return_reasons": Q.dq_return_reasons(clean.returns),
    }
    for name, df in quality.items():
        path = os.path.join(out, name)
        write_table(df, path)
        written[name] = _rows(spark, path)
    return sizes, written


def register_views(daily: DataFrame, sample: DataFrame) -> None:
    """Expose daily KPIs and the sales sample to ad-hoc SQL as ``daily_kpis`` and ``sales_sample``."""
    daily.createOrReplaceTempView("daily_kpis")
    sample.createOrReplaceTempView("sales_sample")


KPI_EXPORTS = {
    "daily_kpis": ("daily_kpis", ["Date", "Sessions"]),
    "inventory_daily": ("inventory_kpis", ["Date"]),
    "supplier_weekly": ("supplier_kpis", ["YearWeek", "SupplierClean"]),
}


def run_kpis(spark: SparkSession, clean: CleanTables, out: str, export: str | None = None) -> dict[str, int]:
    """Write the daily, supplier-weekly and inventory KPI tables and the SQL sample."""
    enriched = K.enrich_sales(clean.sales, clean.products)
    tables = {
        "daily_kpis": K.finish_daily_kpis(K.daily_sales_side(enriched), K.daily_refunds(clean.returns), clean.sessions),
        "supplier_weekly": K.supplier_weekly_kpis(enriched),
        "inventory_daily": K.inventory_daily_kpis(clean.inventory),
    }
    written = {}
    for name, df in tables.items():
        path = os.path.join(out, name)
        write_table(df, path)
        written[name] = _rows(spark, path)
    sample_path = os.path.join(out, "sales_sample")
    write_table(sales_sample(enriched, rows_hint=clean.sales.count()), sample_path)
    written["sales_sample"] = _rows(spark, sample_path)
    register_views(spark.read.parquet(os.path.join(out, "daily_kpis")), spark.read.parquet(sample_path))
    if export:
        for name, (file_name, keys) in KPI_EXPORTS.items():
            write_csv_export(spark.read.parquet(os.path.join(out, name)), os.path.join(export, file_name), keys)
    return written


def detect(daily: DataFrame, inventory_daily: DataFrame, with_forest: bool = True) -> DataFrame:
    """The ordered alert table from the four z-score rules and, optionally, the isolation forest."""
    parts = D.rule_alerts(daily, inventory_daily)
    if with_forest:
        parts.append(FO.multi_kpi_anomalies(daily))
    return D.combine_alerts(parts, value_tiebreak=not with_forest)


def run_detect(spark: SparkSession, out: str, export: str | None = None) -> int:
    """Read the KPI tables, write the alerts table and its dashboard export."""
    daily = spark.read.parquet(os.path.join(out, "daily_kpis"))
    inventory_daily = spark.read.parquet(os.path.join(out, "inventory_daily"))
    path = os.path.join(out, "drift_alerts")
    write_table(detect(daily, inventory_daily), path)
    if export:
        write_csv_export(spark.read.parquet(path), os.path.join(export, "drift_alerts"), ["Seq"])
    return _rows(spark, path)


def run_explain(spark: SparkSession, out: str, export: str | None = None) -> int:
    """Read alerts, daily KPIs and clean facts; write the ranked causes and their export."""
    alerts = D.dedupe_alerts(spark.read.parquet(os.path.join(out, "drift_alerts")))
    daily = spark.read.parquet(os.path.join(out, "daily_kpis"))
    clean = read_clean(spark, out)
    causes = C.explain_alerts(alerts, daily, clean.sales, clean.products, clean.returns)
    path = os.path.join(out, "root_causes")
    write_table(causes, path)
    if export:
        write_csv_export(spark.read.parquet(path), os.path.join(export, "root_causes"), ["AlertDate", "KPI", "Rank"])
    return _rows(spark, path)


def _counts(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(rows, ddl)


def clean_all(spark: SparkSession, raw_base: str, out: str, strict: bool = False) -> DataFrame:
    """Whole cleaning job; returns rows in and out per raw input."""
    sizes, _ = run_clean(spark, read_raw_inputs(spark, raw_base), out, strict)
    return _counts(spark, sizes, "Source string, RowsIn bigint, RowsOut bigint")


def kpi_refresh(spark: SparkSession, raw_base: str, out: str) -> DataFrame:
    """Whole KPI job from raw inputs; returns rows written per output table."""
    clean = clean_inputs(read_raw_inputs(spark, raw_base))
    written = run_kpis(spark, clean, out, export=os.path.join(out, "exports"))
    return _counts(spark, list(written.items()), "Output string, Rows bigint")


def full_refresh_run(spark: SparkSession, raw_base: str, out: str, strict: bool = False) -> DataFrame:
    """Cleaning, KPIs, detection and cause ranking in order, every stage written.

    Stops at the first failing stage (the exception propagates). Outputs are
    overwritten, so a rerun on the same input gives the same tables.
    """
    export = os.path.join(out, "exports")
    _, clean_rows = run_clean(spark, read_raw_inputs(spark, raw_base), out, strict)
    kpi_rows = run_kpis(spark, read_clean(spark, out), out, export=export)
    alert_rows = run_detect(spark, out, export=export)
    cause_rows = run_explain(spark, out, export=export)
    rows = [("clean", name, clean_rows[name]) for name in CLEAN_NAMES.values()]
    rows += [("quality", name, clean_rows[name]) for name in QUALITY_NAMES]
    rows += [("kpi", name, n) for name, n in kpi_rows.items()]
    rows += [("detect", "drift_alerts", alert_rows), ("explain", "root_causes", cause_rows)]
    return _counts(spark, rows, "Stage string, Output string, Rows bigint")


EXPORT_TABLES = (
    ("daily_kpis", "daily_kpis", ["Date", "Sessions"]),
    ("inventory_kpis", "inventory_daily", ["Date"]),
    ("supplier_kpis", "supplier_weekly", ["YearWeek", "SupplierClean"]),
    ("drift_alerts", "drift_alerts", ["Seq"]),
    ("root_causes", "root_causes", ["AlertDate", "KPI", "Rank"]),
)


def export_dashboard(spark: SparkSession, raw_base: str, out: str) -> DataFrame:
    """Publish the KPI tables, alerts and causes as flat headed CSV; returns data rows per file."""
    stages = os.path.join(out, "stages")
    _, _ = run_clean(spark, read_raw_inputs(spark, raw_base), stages)
    run_kpis(spark, read_clean(spark, stages), stages)
    run_detect(spark, stages)
    run_explain(spark, stages)
    rows = []
    for name, table, keys in EXPORT_TABLES:
        target = os.path.join(out, name)
        write_csv_export(spark.read.parquet(os.path.join(stages, table)), target, keys)
        rows.append((name, read_csv_export(spark, target, spark.read.parquet(os.path.join(stages, table)).schema).count()))
    return _counts(spark, rows, "Name string, Rows bigint")
