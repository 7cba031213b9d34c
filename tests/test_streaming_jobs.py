import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from metricwatch.operators import kpis as K
from metricwatch.plans import entrypoints as E
from metricwatch.plans import jobs
from metricwatch.schemas import RAW_SCHEMAS
from metricwatch.streaming import jobs as S
from tests.compare import diff

SPLITS = (dt.datetime(2024, 4, 1), dt.datetime(2024, 9, 1))


def land(base, landing, name, column):
    """Split a table into three arrival files by time; the last also carries late rows of early days."""
    table = pq.read_table(os.path.join(base, f"{name}.parquet"))
    ts = table[column]
    first = pc.less(ts, SPLITS[0])
    late = pc.and_(first, pc.equal(pc.day(ts), 15))
    parts = [
        table.filter(pc.and_(first, pc.invert(late))),
        table.filter(pc.and_(pc.greater_equal(ts, SPLITS[0]), pc.less(ts, SPLITS[1]))),
        table.filter(pc.or_(pc.greater_equal(ts, SPLITS[1]), late)),
    ]
    assert sum(p.num_rows for p in parts) == table.num_rows
    paths = []
    for i, part in enumerate(parts):
        path = os.path.join(landing, f"{name}-{i}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def test_stream_clean_sales_survives_restart(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    paths = land(base, os.path.join(scratch), "invoice_lines", "InvoiceDate")
    out = os.path.join(scratch, "state")
    for p in paths[:2]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    S.stream_clean_sales(spark, landing, out=out, max_files=1)
    os.link(paths[2], os.path.join(landing, os.path.basename(paths[2])))
    got = S.stream_clean_sales(spark, landing, out=out, max_files=1)
    assert not diff(got.toPandas(), E.clean_sales(spark, base).toPandas())
    assert S.dropped_junk_rows(spark, out) == E.sales_junk_rows(spark, base).count()


def test_stream_day_kpis_with_late_rows_equal_batch(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    land(base, landing, "invoice_lines", "InvoiceDate")
    land(base, landing, "return_lines", "InvoiceDate")
    land(base, landing, "stock_snapshots", "SnapshotDate")
    pq.write_table(pq.read_table(os.path.join(base, "web_sessions.parquet")), os.path.join(landing, "web_sessions-0.parquet"))
    c = jobs.clean_inputs(jobs.read_raw_inputs(spark, base))
    sales = S.stream_daily_sales_kpis(spark, landing, max_files=1, products_base=base)
    expected = K.daily_sales_side(K.enrich_sales(c.sales, c.products)).select(*S.SALES_DAY_COLUMNS)
    assert not diff(sales.toPandas(), expected.toPandas())
    refunds = S.stream_daily_refunds(spark, landing, max_files=1)
    assert not diff(refunds.toPandas(), K.daily_refunds(c.returns).toPandas())
    inv = S.stream_inventory_kpis(spark, landing, max_files=2)
    assert not diff(inv.toPandas(), E.inventory_daily_kpis(spark, base).toPandas())
    alerts = S.stream_drift_alerts(spark, landing, max_files=1, products_base=base)
    assert not diff(alerts.toPandas(), E.drift_alerts_rules_only(spark, base).toPandas())


def test_full_refresh_writes_every_stage_and_reruns_identically(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "run")
    first = {r.Output: r.Rows for r in jobs.full_refresh_run(spark, base, out).collect()}
    assert first["clean_sales"] == E.clean_sales(spark, base).count()
    assert first["daily_kpis"] == E.daily_kpis(spark, base).count()
    assert first["sales_sample"] == min(50_000, E.enrich_sales(spark, base).count())
    assert first["drift_alerts"] == spark.read.parquet(os.path.join(out, "drift_alerts")).count()
    causes_before = spark.read.parquet(os.path.join(out, "root_causes")).toPandas()
    second = {r.Output: r.Rows for r in jobs.full_refresh_run(spark, base, out).collect()}
    assert first == second
    assert not diff(spark.read.parquet(os.path.join(out, "root_causes")).toPandas(), causes_before)
    assert spark.sql("SELECT COUNT(*) AS n FROM daily_kpis").first().n == first["daily_kpis"]


def test_clean_all_reports_rows_in_and_out(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    rows = {r.Source: (r.RowsIn, r.RowsOut) for r in jobs.clean_all(spark, base, os.path.join(scratch, "c")).collect()}
    raw = spark.read.parquet(os.path.join(base, "invoice_lines.parquet")).count()
    junk = E.sales_junk_rows(spark, base).count()
    assert rows["sales"] == (raw, raw - junk)
    assert all(i == o for s, (i, o) in rows.items() if s != "sales")


def test_dashboard_exports_read_back_exactly(spark, data_dir, scratch):
    from metricwatch.sources.tables import read_csv_export

    base = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "dash")
    counts = {r.Name: r.Rows for r in jobs.export_dashboard(spark, base, out).collect()}
    assert set(counts) == {"daily_kpis", "inventory_kpis", "supplier_kpis", "drift_alerts", "root_causes"}
    for name, table, _ in jobs.EXPORT_TABLES:
        stage = spark.read.parquet(os.path.join(out, "stages", table))
        back = read_csv_export(spark, os.path.join(out, name), stage.schema)
        assert counts[name] == stage.count()
        assert not diff(back.toPandas(), stage.toPandas())


def test_streams_without_input_give_empty_tables(spark, scratch):
    spark.createDataFrame([], RAW_SCHEMAS["products"]).write.parquet(f"{scratch}/in/products.parquet")
    os.makedirs(f"{scratch}/new")
    made = {
        "sales": S.stream_daily_sales_kpis(spark, f"{scratch}/new", f"{scratch}/a", products_base=f"{scratch}/in"),
        "refunds": S.stream_daily_refunds(spark, f"{scratch}/new", f"{scratch}/b"),
        "stock": S.stream_inventory_kpis(spark, f"{scratch}/new", f"{scratch}/c"),
        "clean": S.stream_clean_sales(spark, f"{scratch}/new", f"{scratch}/d"),
    }
    assert {name: df.count() for name, df in made.items()} == dict.fromkeys(made, 0)
    assert made["sales"].columns[0] == "Date" and "InconsistencyRatePct" in made["stock"].columns
    assert S.dropped_junk_rows(spark, f"{scratch}/d") == 0
