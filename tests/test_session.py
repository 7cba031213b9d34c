import os

from metricwatch import session
from metricwatch.plans import entrypoints as E


def test_without_a_checkpoint_folder_tables_are_cached_and_jobs_use_the_warehouse(spark, data_dir, monkeypatch):
    monkeypatch.setattr(session, "checkpoint_root", lambda s: None)
    base = os.path.join(data_dir, "sf0.001")
    daily = E.daily_kpis(spark, base)
    assert daily.is_cached and daily.count() > 0
    daily.unpersist()
    folder = session.work_dir(spark, "probe")
    assert folder.startswith(spark.conf.get("spark.sql.warehouse.dir").rstrip("/"))


def test_checkpoint_folder_comes_from_the_session(spark):
    root = session.checkpoint_root(spark)
    assert root and session.work_dir(spark, "x").startswith(root.rstrip("/") + "/metricwatch/x-")
