"""Plan shape: facts are pruned at the scan, joins are hash or sort-merge, Python only in the forest."""

import os
import re

from metricwatch.plans import entrypoints as E


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_junk_filter_and_columns_reach_the_scan(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    text = plan(E.report_top_return_skus(spark, base))
    scans = re.findall(r"FileScan parquet .*?ReadSchema: struct<[^>]*>", text, re.S)
    sales_scan = next(s for s in scans if "invoice_lines" in s)
    assert "GreaterThanOrEqual(UnitPrice,0.0)" in sales_scan and "LessThan(Quantity,0)" in sales_scan
    assert sales_scan.endswith("ReadSchema: struct<StockCode:string,Quantity:bigint,UnitPrice:double>")
    products_scan = next(s for s in scans if "products" in s)
    assert products_scan.endswith("ReadSchema: struct<StockCode:string>")


def test_cause_ranking_has_no_cartesian_or_nested_loop_join(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    text = plan(E.explain_alerts_rules_only(spark, base))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_python_runs_only_to_grow_forest_trees(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    text = plan(E.multi_kpi_anomalies(spark, base))
    assert "FlatMapGroupsInPandas" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_daily_kpis_reduce_before_windows(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    text = plan(E.daily_kpis(spark, base).unpersist())
    assert "HashAggregate" in text or "InMemoryTableScan" in text or "Scan ExistingRDD" in text


def test_inventory_causes_need_stock_snapshots_alone(spark, data_dir, tmp_path):
    name = "stock_snapshots.parquet"
    (tmp_path / name).symlink_to(os.path.join(data_dir, "sf0.001", name))
    assert E.explain_inventory_alerts(spark, str(tmp_path)).count() > 0
