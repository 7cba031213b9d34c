"""Isolation forest over KPI series (Liu, Ting and Zhou, ICDM 2008).

Plan, per series (``by`` keys) and tree:

1. every complete row is paired with the tree ids and given a hash priority
   from (seed, series, tree, row); the ``min(256, n)`` lowest priorities form
   that tree's sample, drawn without replacement (a per-group top-k);
2. ``applyInPandas`` grows one tree per (series, tree) group from at most 256
   rows and returns it as flat node arrays;
3. scoring joins each (row, tree) pair to its tree on equal keys and walks
   the node arrays with a JVM-side higher-order ``aggregate``; no Python runs
   per scored row;
4. the mean path length gives the anomaly score, and rows strictly above
   the series' exact, interpolated 95th percentile are flagged.

All randomness comes from hashes of the keys and a seed, and every group is
sorted before fitting, so reruns agree whatever the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from metricwatch import config

EULER_GAMMA = 0.5772156649


def average_path_length(m: float) -> float:
    """Expected path length of an unsuccessful search in a binary tree of m points."""
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    """One isolation tree as node arrays (feature, threshold, left, right, leaf path length).

    A node splits on a random feature that is not constant in it, at a
    uniform point between the feature's minimum and maximum; it becomes a leaf
    at ``max_depth``, with one row, or when every feature is constant.
    """
    feature: list[int] = []
    threshold: list[float] = []
    left: list[int] = []
    right: list[int] = []
    leaf_path: list[float] = []

    def new_node() -> int:
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        leaf_path.append(0.0)
        return len(feature) - 1

    stack = [(np.arange(len(x)), 0, new_node())]
    while stack:
        idx, depth, node = stack.pop()
        if depth < max_depth and len(idx) > 1:
            sub = x[idx]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            candidates = np.flatnonzero(hi > lo)
            if len(candidates):
                f = int(candidates[rng.integers(len(candidates))])
                t = float(rng.uniform(lo[f], hi[f]))
                goes_left = sub[:, f] < t
                lnode, rnode = new_node(), new_node()
                feature[node], threshold[node], left[node], right[node] = f, t, lnode, rnode
                stack.append((idx[~goes_left], depth + 1, rnode))
                stack.append((idx[goes_left], depth + 1, lnode))
                continue
        leaf_path[node] = depth + average_path_length(len(idx))
    return feature, threshold, left, right, leaf_path


def _tree_schema(by_fields: list[StructField]) -> StructType:
    return StructType(
        [
            *by_fields,
            StructField("_tree", IntegerType()),
            StructField("_feature", ArrayType(IntegerType())),
            StructField("_threshold", ArrayType(DoubleType())),
            StructField("_left", ArrayType(IntegerType())),
            StructField("_right", ArrayType(IntegerType())),
            StructField("_leaf_path", ArrayType(DoubleType())),
        ]
    )


def _fit_group(by: Sequence[str], n_features: int, seed: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_rowkey", "_dup"], kind="mergesort")
        x = np.array(pdf["_x"].tolist(), dtype=float).reshape(len(pdf), n_features)
        series_hash = int(pdf["_series"].iloc[0]) & 0xFFFFFFFF
        tree = int(pdf["_tree"].iloc[0])
        rng = np.random.default_rng([seed, series_hash, tree])
        max_depth = int(math.ceil(math.log2(max(len(x), 2))))
        f, t, lft, rgt, leaf = grow_tree(x, rng, max_depth)
        row = {k: pdf[k].iloc[0] for k in by}
        row.update(
            {"_tree": tree, "_feature": f, "_threshold": t, "_left": lft, "_right": rgt, "_leaf_path": leaf}
        )
        return pd.DataFrame([row])

    return fit


def isolation_scores(
    df: DataFrame,
    features: Sequence[str],
    row_keys: Sequence[str],
    by: Sequence[str] = (),
    n_trees: int = config.FOREST_TREES,
    sample_size: int = config.FOREST_SAMPLE,
    seed: int = config.FOREST_SEED,
) -> DataFrame:
    """Anomaly score in (0, 1] for every complete row, per series.

    Returns ``by``, ``row_keys``, ``Rows`` (complete rows in the series) and
    ``Score``. Rows with a missing feature are left out.
    """
    keys = [*by, *row_keys]
    complete = df.select(*keys, *features).dropna(subset=list(features))
    x = F.array(*[F.col(c).cast("double") for c in features])
    series = F.xxhash64(*[F.col(c) for c in by]) if by else F.lit(0).cast("long")
    dup = F.row_number().over(Window.partitionBy(*keys).orderBy(*features))
    rows = complete.select(
        *keys,
        x.alias("_x"),
        series.alias("_series"),
        F.xxhash64(*[F.col(c) for c in row_keys]).alias("_rowkey"),
        dup.alias("_dup"),
        F.count(F.lit(1)).over(Window.partitionBy(*by)).alias("Rows"),
    )
    pairs = rows.withColumn("_tree", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))))
    priority = F.xxhash64(F.lit(seed), F.col("_series"), F.col("_tree"), F.col("_rowkey"), F.col("_dup"))
    pick = Window.partitionBy(*by, "_tree").orderBy(priority, F.col("_rowkey"), F.col("_dup"))
    sample = pairs.withColumn("_pick", F.row_number().over(pick)).where(F.col("_pick") <= sample_size)

    by_fields = [f for f in df.schema.fields if f.name in by]
    trees = (
        sample.select(*by, "_tree", "_series", "_rowkey", "_dup", "_x")
        .groupBy(*by, "_tree")
        .applyInPandas(_fit_group(by, len(features), seed), _tree_schema(by_fields))
    )

    max_depth = int(math.ceil(math.log2(sample_size)))

    def step(node, _):
        f = F.get(F.col("_feature"), node)
        goes_left = F.get(F.col("_x"), f) < F.get(F.col("_threshold"), node)
        child = F.when(goes_left, F.get(F.col("_left"), node)).otherwise(F.get(F.col("_right"), node))
        return F.when(f < 0, node).otherwise(child)

    leaf = F.aggregate(F.sequence(F.lit(1), F.lit(max_depth)), F.lit(0), step)
    paths = pairs.join(trees, [*by, "_tree"]).select(
        *keys, "_dup", "Rows", F.get(F.col("_leaf_path"), leaf).alias("_path")
    )
    mean_path = paths.groupBy(*keys, "_dup", "Rows").agg(F.avg("_path").alias("_mean_path"))
    psi = F.least(F.col("Rows"), F.lit(sample_size)).cast("double")
    c_psi = F.when(psi <= 1, 0.0).when(psi == 2, 1.0).otherwise(
        2.0 * (F.log(psi - 1.0) + EULER_GAMMA) - 2.0 * (psi - 1.0) / psi
    )
    return mean_path.select(*keys, "_dup", "Rows", F.pow(F.lit(2.0), -F.col("_mean_path") / c_psi).alias("Score"))


def forest_outliers(
    df: DataFrame,
    features: Sequence[str],
    row_keys: Sequence[str],
    by: Sequence[str] = (),
    contamination: float = config.FOREST_CONTAMINATION,
    min_rows: int = config.FOREST_MIN_ROWS,
    **kwargs,
) -> DataFrame:
    """Rows whose score is strictly above the series' (1 - contamination) percentile.

    A series with ``min_rows`` or fewer complete rows flags nothing.
    """
    scores = isolation_scores(df, features, row_keys, by, **kwargs).where(F.col("Rows") > min_rows)
    q = 1.0 - contamination
    if by:
        cut = scores.groupBy(*by).agg(F.percentile("Score", q).alias("_cut"))
        flagged = scores.join(cut, list(by)).where(F.col("Score") > F.col("_cut"))
    else:
        flagged = scores.where(F.col("Score") > scores.agg(F.percentile("Score", q)).scalar())
    return flagged.select(*by, *row_keys, "Score")


def multi_kpi_anomalies(daily: DataFrame, features: Sequence[str] = config.FOREST_FEATURES, **kwargs) -> DataFrame:
    """Forest alerts on the daily KPI table: one High 'Anomaly' row per flagged date."""
    flagged = forest_outliers(daily, features, ["Date", "Sessions"], **kwargs)
    return flagged.select("Date").distinct().select(
        "Date",
        F.lit(config.FOREST_KPI).alias("KPI"),
        F.lit(None).cast("double").alias("Value"),
        F.lit(None).cast("double").alias("ZScore"),
        F.lit("Anomaly").alias("Direction"),
        F.lit("High").alias("Severity"),
    )


COUNTRY_FOREST_FEATURES = ("Profit", "ProfitMarginPct", "GrossRevenue", "Orders")


def country_multi_kpi_anomalies(country_daily: DataFrame, features: Sequence[str] = COUNTRY_FOREST_FEATURES, **kwargs) -> DataFrame:
    """Forest alerts computed separately on each country's daily sales KPIs."""
    flagged = forest_outliers(country_daily, features, ["Date"], by=("Country",), **kwargs)
    return flagged.select(
        "Country",
        "Date",
        F.lit(config.FOREST_KPI).alias("KPI"),
        F.col("Score"),
        F.lit("Anomaly").alias("Direction"),
        F.lit("High").alias("Severity"),
    )
