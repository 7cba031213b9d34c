"""Session-level helpers: where to keep intermediate state, and cutting lineage.

The library never creates its own session and never picks a machine-local
folder: shared state goes under the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, if one is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the shared checkpoint folder, else the warehouse folder."""
    root = checkpoint_root(spark)
    if root is None:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith(("/", "file:")) and not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("executors can't share a local folder: set spark.checkpoint.dir to shared storage")
    return f"{root.rstrip('/')}/metricwatch/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute once a small table that several branches read (daily KPIs, alerts).

    With a shared checkpoint folder the rows are written there reliably and
    the lineage is cut, so a lost executor does not rerun the fact scans;
    without one the table is cached and Spark recomputes lost blocks from
    lineage.
    """
    if checkpoint_root(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist()
