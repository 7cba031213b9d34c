"""Clusters by bit planes against plain arithmetic, on small vectors with odd ones among them."""

import hashlib
import math
import random

import numpy as np
import pytest

from metricwatch.llm import clustering

SCHEMA = "vec_id long, embedding array<double>, id string, planes int"


def _plain(rows, clusters, rounds):
    """The same clusters with Python integers and no planes."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    key = lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centres = [v for _, v in sorted(kept, key=key)[:clusters]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((far(v, c), k) for k, c in enumerate(centres))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centres = [[sum(x) // len(x) for x in zip(*groups[k])] if k in groups else c for k, c in enumerate(centres)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    return [
        (i, k, d, sum(e for _, j, e in found if j == k), sum(e for *_, e in found),
         hashlib.sha256(",".join(map(str, centres[k])).encode()).hexdigest())
        for i, k, d in found
    ]


def _vectors():
    """Made-up vectors: ordinary, repeated, of other lengths, far out, and with components that don't count."""
    rnd = random.Random(5)
    near = lambda c: [c + rnd.gauss(0, 0.2) for _ in range(64)]
    rows = [(k, near(k % 5)) for k in range(120)]
    rows += [rows[3], rows[3], (None, near(2)), (500, None), (501, []), (502, near(0)[:63]), (503, near(0) + [0.0])]
    rows += [(504, [None] + near(0)[1:]), (505, [math.nan] + near(0)[1:]), (506, [math.inf] + near(0)[1:])]
    return rows + [(507, [-1e6, 1e6] * 32), (508, [0.0] * 64), (509, [-1 / 64] * 64)]


@pytest.mark.parametrize("clusters, rounds", [(16, 3), (3, 1), (200, 2)])
def test_clusters_equal_plain_arithmetic(spark, clusters, rounds):
    rows = _vectors()
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(5)
    got = clustering.cluster_vectors(df, clusters=clusters, rounds=rounds)
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got.collect()), key=key) == sorted(_plain(rows, clusters, rounds), key=key)


def test_planes_give_exact_products():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(1 << 26), 1 << 26, (50, 64)), rng.integers(-70, 70, 64)
    planes = clustering.to_planes(a)
    assert (clustering.from_planes(planes) == a).all()
    assert (clustering.dot_products(planes, clustering.to_planes(b[None])[0]) == a @ b).all()
    assert (clustering.dot_square(planes) == (a * a).sum(1)).all()


def test_no_vectors_give_no_clusters(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert clustering.cluster_vectors(empty).count() == 0
    assert clustering.cluster_vectors(spark.createDataFrame([(1, None, "", 0)], SCHEMA)).count() == 0


def test_components_too_large_for_exact_distances_stop_the_run(spark):
    with pytest.raises(Exception, match="exact distances"):
        clustering.cluster_vectors(spark.createDataFrame([(1, [1e300] * 64, "", 0)], SCHEMA))
