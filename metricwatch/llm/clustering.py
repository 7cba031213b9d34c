"""Clustering vectors with exact integer distances from bit planes.

A vector's 64 components become integers. Bit b of all of them is one plane, a single 64-bit word, so a vector
is a handful of words. The dot product of two vectors is the sum, over all pairs of planes, of the number of
bits that both have, weighted by the planes' values; the highest plane counts negative, as in two's complement.
Nothing is rounded, so centroids and assignments are the same however Spark deals the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.storage import stored

WIDTH = 64  # components of a vector, one bit of a word each
SCALE = 64  # a component's steps per unit
BITS = 27  # with more, a squared distance may not fit in 64 bits

CLUSTERS = 16
ROUNDS = 3


def to_planes(values: np.ndarray) -> np.ndarray:
    """Rows of 64 integers as rows of planes, as many as the largest of them needs."""
    top = int(np.maximum(values, ~values).max(initial=0))
    bits = np.stack([(values >> b) & 1 for b in range(top.bit_length() + 1)], axis=1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The integers that :func:`to_planes` packed."""
    bits = np.unpackbits(np.ascontiguousarray(planes)[:, :, None].view(np.uint8), axis=2, bitorder="little")
    return np.einsum("npc,p->nc", bits, _weights(planes.shape[1]), dtype=np.int64)


def _weights(n: int) -> np.ndarray:
    """What a bit of each plane adds to a component."""
    weights = np.left_shift(1, np.arange(n, dtype=np.int64))
    weights[-1] *= -1
    return weights


def dot_products(planes: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """The dot product of every row of planes with one vector's planes."""
    total = np.zeros(len(planes), np.int64)
    for j, v in enumerate(_weights(len(centre))):
        for i, w in enumerate(_weights(planes.shape[1])):
            total += w * v * np.bitwise_count(planes[:, i] & centre[j]).astype(np.int64)
    return total


def nearest_centre(planes: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centre, the first of equally near ones, and the squared distance to it."""
    length, cluster, best = dot_square(planes), np.zeros(len(planes), np.int32), None
    for k, centre in enumerate(centres):
        far = length - 2 * dot_products(planes, to_planes(centre[None])[0]) + int((centre * centre).sum())
        if best is None:
            best = far
            continue
        nearer = far < best
        cluster[nearer], best[nearer] = k, far[nearer]
    return cluster, best


def dot_square(planes: np.ndarray) -> np.ndarray:
    """The squared length of every row."""
    total, weights = np.zeros(len(planes), np.int64), _weights(planes.shape[1])
    for i, w in enumerate(weights):
        for j, v in enumerate(weights[: i + 1]):
            total += (1 + (i != j)) * w * v * np.bitwise_count(planes[:, i] & planes[:, j]).astype(np.int64)
    return total


def packed(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """``id`` and ``planes`` of every vector with exactly 64 finite components."""
    value = F.col("vector")
    whole = (F.size(value) == WIDTH) & F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = vectors.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(whole)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.floor(SCALE * batch.column(1).flatten().to_numpy().reshape(-1, WIDTH))
            if np.abs(steps).max(initial=0) >= 1 << BITS:
                raise ValueError(f"components must lie within {(1 << BITS) // SCALE} for exact distances")
            planes = to_planes(steps.astype(np.int64))
            ends = pa.array(np.arange(len(planes) + 1) * planes.shape[1], pa.int32())
            words = pa.ListArray.from_arrays(ends, pa.array(planes.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), words], ["id", "planes"])

    return kept.mapInArrow(pack, f"id {kept.schema['id'].dataType.simpleString()}, planes array<long>")


def _planes(column: pa.ListArray) -> np.ndarray:
    """The planes of a batch; all its rows were packed together or get the sign plane repeated up to the longest."""
    counts = np.diff(column.offsets.to_numpy())
    words, starts = column.flatten().to_numpy().view(np.uint64), np.cumsum(counts) - counts
    at = np.minimum(np.arange(counts.max(initial=1))[None], counts[:, None] - 1)
    return words[starts[:, None] + at]


def first_centres(rows: DataFrame, clusters: int) -> np.ndarray:
    """The vectors whose id has the smallest SHA-256 digest, after the number of the draw; null ids come last."""
    order = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")).cast("binary"), 256)
    found = rows.orderBy(order.asc_nulls_last(), "planes").limit(clusters).select("planes").collect()
    return np.array([from_planes(np.array([r.planes], np.int64).view(np.uint64))[0] for r in found]).reshape(-1, WIDTH)


def moved(rows: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The centres after a round: each becomes the mean of the vectors nearest to it, rounded down.

    Tasks add up their own vectors, so at most one sum for each centre and component leaves a task.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centres), np.int64), np.zeros((len(centres), WIDTH), np.int64)
        for batch in batches:
            planes = _planes(batch.column(0))
            cluster, values = nearest_centre(planes, centres)[0], from_planes(planes)
            for k in np.unique(cluster):
                count[k] += (cluster == k).sum()
                total[k] += values[cluster == k].sum(0)
        k, c = np.divmod(np.arange(total.size), WIDTH)
        used = count[k] > 0
        columns = [k[used], c[used], count[k][used], total.reshape(-1)[used]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["k", "c", "n", "total"])

    added = rows.select("planes").mapInArrow(sums, "k long, c long, n long, total long").groupBy("k", "c").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    )
    centres = centres.copy()
    for r in added.collect():
        centres[r.k, r.c] = int(r.total) // r.n
    return centres


def cluster_vectors(
    vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS
) -> DataFrame:
    """Assign vectors to the nearest of ``clusters`` centres that moved ``rounds`` times.

    Returns the id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed
    over the cluster and over all) and ``centroid_sha256``, the digest of the centre's components. Components
    are taken in steps of 1/64. Vectors that are null, not 64 components long, or hold null or non-finite
    components are left out; an empty table gives no rows. Repeated rows are vectors of their own, and rows
    without an id are kept. Equally near centres go to the smaller number; a centre without vectors stays.
    With fewer vectors than clusters, each starts one. Components beyond about two million stop the run.
    """
    rows = stored(packed(vectors, id, vector), "planes")
    centres = first_centres(rows, clusters)
    for _ in range(rounds if len(centres) else 0):
        centres = moved(rows, centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centre(_planes(batch.column(1)), centres)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster), pa.array(distance)], ["id", "cluster", "distance"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, cluster int, distance long"
    found = stored(rows.mapInArrow(assign, schema), "clusters")
    inertia = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centres]
    of_cluster = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    return found.select(
        F.col("id").alias(id), "cluster", "distance",
        of_cluster([inertia.get(k, 0) for k in range(len(centres))], "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        of_cluster(digest, "string").alias("centroid_sha256"),
    )
