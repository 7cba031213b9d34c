"""Repeatable seeded sampling of exactly n rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch import config
from metricwatch.session import materialize

_HASH_SPAN = float(2**64)


def seeded_sample(df: DataFrame, n: int, seed: int, rows_hint: int | None = None) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the same for the same seed and input.

    Every row gets a uniform priority in [0, 1) from a seeded hash of all its
    columns, and the n lowest priorities are kept; this does not depend on
    partitioning or input order, and every row has the same chance. Instead
    of sorting the whole input, only rows below a priority bound set six
    standard deviations above the expected n-th priority (about n rows) are
    kept and ranked. The bound needs the row count: ``rows_hint`` (an
    estimate, e.g. from file footers) saves a counting pass. Should the bound
    hold fewer than n rows it is doubled until it does or covers every row,
    so the result always equals the full top-n whatever the hint. Identical
    input rows share a priority and are interchangeable.
    """
    total = rows_hint if rows_hint is not None else df.count()
    if rows_hint is None and total <= n:
        return df
    priority = (F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]).cast("double") + 2.0**63) / _HASH_SPAN
    ranked = df.withColumn("_priority", priority)
    bound = min(1.0, (n + 6.0 * (n**0.5) + 10.0) / max(total, 1))
    while True:
        # A hash can round up to exactly 1, so the last bound lets everything through.
        candidates = materialize(ranked.where(F.col("_priority") < bound) if bound < 1.0 else ranked)
        if bound >= 1.0 or candidates.count() >= n:
            break
        bound = min(1.0, bound * 2)
    return candidates.orderBy("_priority", *df.columns).limit(n).drop("_priority")


def sales_sample(
    enriched: DataFrame,
    n: int = config.SAMPLE_ROWS,
    seed: int = config.SAMPLE_SEED,
    columns: Sequence[str] = config.SAMPLE_COLUMNS,
    rows_hint: int | None = None,
) -> DataFrame:
    """Seeded sample of n enriched sales lines, with the twelve columns exposed to ad-hoc SQL."""
    return seeded_sample(enriched, n, seed, rows_hint).select(*columns)
