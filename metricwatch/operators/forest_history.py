"""Isolation-forest alerts as they would have fired on each day, from the history up to that day alone.

A forest per day would cost the square of the history if each were grown anew. Here a tree's sample is the 256 rows
with the smallest hashes for that tree. A new day enters the sample of few trees, the fewer the longer the
history, and only those trees grow again. A day fires when it scores above the 95th percentile of a sample of its
history drawn in the same way. Samples, trees and scores follow from the rows up to the day and nothing else.

Days are worked off in blocks side by side. Each block gets the rows before it, about one a day.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch import config
from metricwatch.operators.forest import average_path_length, grow_tree

BLOCK_DAYS = 16


class Forest:
    """Trees over a growing table; ``add`` takes the next row."""

    def __init__(self, rows: np.ndarray, keys: np.ndarray, trees: int, sample_size: int, seed: int):
        self.rows, self.keys, self.sample_size, self.seed = rows, keys, sample_size, seed
        number = np.arange(trees + 1, dtype=np.uint64)[:, None]  # the last one draws the sample to compare with
        mixed = (keys[None] ^ (number + np.uint64(seed + 1)) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
        self.priority = ((mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)) >> np.uint64(1)
        self.samples: list[list[tuple[int, int]]] = [[] for _ in range(trees + 1)]
        self.stale = set(range(trees))
        size = 2 * sample_size
        self.feature, self.left, self.right = (np.full((trees, size), -1) for _ in range(3))
        self.threshold, self.path = np.zeros((trees, size)), np.zeros((trees, size))
        self.depth = int(np.ceil(np.log2(max(sample_size, 2))))

    def add(self, row: int) -> None:
        for t, sample in enumerate(self.samples):
            entry = (int(self.priority[t, row]), row)
            if len(sample) == self.sample_size:
                if entry > sample[-1]:
                    continue
                sample.pop()
            insort(sample, entry)
            if t < len(self.path):
                self.stale.add(t)

    def scores(self, rows: Sequence[int]) -> np.ndarray:
        """Anomaly scores between 0 and 1, after growing the trees whose sample has changed."""
        for t in self.stale:
            chosen = sorted((int(self.keys[r]), r) for _, r in self.samples[t])
            x = self.rows[[r for _, r in chosen]]
            grown = grow_tree(x, np.random.default_rng([self.seed, t]), int(np.ceil(np.log2(max(len(x), 2)))))
            for into, values in zip((self.feature, self.threshold, self.left, self.right, self.path), grown):
                into[t, : len(values)] = values
        self.stale.clear()
        x, tree = self.rows[rows], np.arange(len(self.path))[:, None]
        node = np.zeros((len(self.path), len(x)), np.int64)
        for _ in range(self.depth):
            f = self.feature[tree, node]
            goes_left = x[np.arange(len(x))[None], f] < self.threshold[tree, node]
            node = np.where(f < 0, node, np.where(goes_left, self.left[tree, node], self.right[tree, node]))
        usual = average_path_length(len(self.samples[0])) or 1.0
        return 2.0 ** (-self.path[tree, node].mean(axis=0) / usual)


def multi_kpi_anomalies_as_of(
    daily: DataFrame,
    features: Sequence[str] = config.FOREST_FEATURES,
    trees: int = config.FOREST_TREES,
    sample_size: int = config.FOREST_SAMPLE,
    seed: int = config.FOREST_SEED,
    contamination: float = config.FOREST_CONTAMINATION,
    min_rows: int = config.FOREST_MIN_ROWS,
) -> DataFrame:
    """One High 'Anomaly' row, with its ``Score`` and the ``Cut`` it exceeds, per day that stood out when it came.

    Days with a missing feature are left out. A day with ``min_rows`` or fewer rows up to it never fires.
    """
    number = F.floor(F.datediff("Date", F.lit("1970-01-01").cast("date")) / BLOCK_DAYS)
    rows = daily.select("Date", *(F.col(c).cast("double").alias(c) for c in features)).dropna().select(
        "*", F.xxhash64("Date", *features).alias("_key"), number.alias("_own")
    )
    first, last = rows.agg(F.min("_own"), F.max("_own")).first()
    n_blocks = 1 if last is None else last - first + 1
    blocks = rows.withColumn("_block", F.explode(F.sequence(F.col("_own"), F.lit(last).cast("bigint"))))

    def backfill(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["Date", "_key"], kind="mergesort", ignore_index=True)
        keys = pdf["_key"].to_numpy(np.int64).view(np.uint64)
        forest = Forest(pdf[list(features)].to_numpy(float), keys, trees, sample_size, seed)
        found = []
        for date, day in pdf.groupby("Date", sort=True).indices.items():
            for row in day:
                forest.add(int(row))
            if pdf["_own"].iloc[day[0]] < pdf["_block"].iloc[0] or day[-1] < min_rows:
                continue
            known = [r for _, r in forest.samples[-1]]
            scores = forest.scores([*known, *day])
            cut, score = np.quantile(scores[: len(known)], 1 - contamination), scores[len(known) :].max()
            if score > cut:
                found.append((date, float(score), float(cut)))
        return pd.DataFrame(found, columns=["Date", "Score", "Cut"])

    # Blocks are small and slow, so they must not be merged into few tasks by their size.
    found = blocks.repartition(n_blocks, "_block").groupBy("_block").applyInPandas(backfill, "Date date, Score double, Cut double")
    return found.select(
        "Date", F.lit(config.FOREST_KPI).alias("KPI"), F.lit("Anomaly").alias("Direction"), F.lit("High").alias("Severity"),
        "Score", "Cut",
    )
