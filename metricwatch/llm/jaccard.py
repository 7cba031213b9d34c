"""Joining texts whose sets of word n-grams are nearly the same.

Texts with equal sets count as one. The others meet through keys: each set's
smallest hashes, taken as neighbouring pairs. Two sets of similarity 0.8 share such a key but for
one pair in a thousand million, and always if they have no more hashes than are
taken. Sets connected by keys go to one task, or, where they are too many, to tasks for
each two blocks of sets of like size. There a signature tree finds the similar ones: nodes hold
the OR of their sets' bitmaps and the range of sizes, and two nodes are opened only if their
members could overlap enough. Every link is then checked on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from metricwatch.llm.components import components
from metricwatch.llm.storage import likely_in, stored

NGRAM = 5
SIMILARITY = 80  # percent

KEY_HASHES = 32  # smallest hashes of a set that make its keys
TASK_HASHES = 1 << 20  # hashes of one block of sets
BITMAP_WORDS = 32  # 64-bit words of a set's bitmap
FANOUT = 8
PAIRS_AT_ONCE = 1 << 18

_MULTIPLY, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def shingles(text: bytes, ngram: int = NGRAM) -> np.ndarray:
    """The sorted distinct hashes of a text's word n-grams, A-Z in lower case.

    A text with fewer words has one n-gram, all of its words; one without words has none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(ngram, len(words))
    if not width:
        return hashes
    rows = len(words) - width + 1
    mixed = np.full(rows, width, np.uint64)
    for k in range(width):
        mixed = mixed * _MULTIPLY + hashes[k : k + rows]
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * _MIX)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets' Jaccard similarity reaches ``percent``."""
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


class _Groups:
    """Which sets are known to be connected."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, k: int) -> int:
        while self.parent[k] != k:
            self.parent[k] = k = self.parent[self.parent[k]]
        return k

    def join(self, a: int, b: int) -> None:
        a, b = sorted((self.find(a), self.find(b)))
        self.parent[b] = a

    def labels(self) -> np.ndarray:
        return np.array([self.find(k) for k in range(len(self.parent))])


class _Level:
    """The nodes of one level: OR-combined bitmaps, size range, hashes beyond the bitmap, common group."""

    def __init__(self, bits: np.ndarray, low: np.ndarray, high: np.ndarray, extra: np.ndarray, group: np.ndarray):
        self.bits, self.low, self.high, self.extra, self.group = bits, low, high, extra, group

    def above(self) -> _Level:
        """The level whose nodes each hold FANOUT nodes of this one."""
        at = np.arange(0, len(self.low), FANOUT)
        least, most = np.minimum.reduceat(self.group, at), np.maximum.reduceat(self.group, at)
        return _Level(
            np.bitwise_or.reduceat(self.bits, at), np.minimum.reduceat(self.low, at), np.maximum.reduceat(self.high, at),
            np.maximum.reduceat(self.extra, at), np.where(least == most, least, -1),
        )

    def may_link(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether members of nodes a and b could be similar and aren't connected yet."""
        low, high = np.minimum(self.high[a], self.high[b]), np.maximum(self.low[a], self.low[b])
        open_ = (low * 100 >= percent * high) & ((self.group[a] != self.group[b]) | (self.group[a] < 0))
        at = np.flatnonzero(open_)
        a, b = a[at], b[at]
        most = np.bitwise_count(self.bits[a] & self.bits[b]).sum(axis=1, dtype=np.int64)
        most += np.minimum(self.extra[a], self.extra[b])
        open_[at] = most * (100 + percent) >= percent * (self.low[a] + self.low[b])
        return open_


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    flags = np.zeros((len(sets), BITMAP_WORDS * 8), np.uint8)
    for row, one in zip(flags, sets):
        bit = (one >> np.uint64(40)).astype(np.int64) % (BITMAP_WORDS * 64)
        row[:] = np.packbits(np.bincount(bit, minlength=BITMAP_WORDS * 64) > 0)
    return flags.view(np.uint64)


def connect(sets: list[np.ndarray], percent: int = SIMILARITY) -> np.ndarray:
    """For each set, the first set that it is connected to by links of at least ``percent`` similarity."""
    groups = _Groups(len(sets))
    # Copies with small changes mostly agree in one of their first hashes: link neighbours by those first.
    for k in range(4):
        first = np.array([s[min(k, len(s) - 1)] for s in sets], np.uint64)
        order = np.argsort(first, kind="stable")
        for a, b in zip(order[:-1].tolist(), order[1:].tolist()):
            if first[a] == first[b] and groups.find(a) != groups.find(b) and similar(sets[a], sets[b], percent):
                groups.join(a, b)

    size = np.array([len(s) for s in sets])
    order = np.lexsort((groups.labels(), size))
    bits, size = _bitmaps([sets[k] for k in order]), size[order]
    extra = size - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    levels = [_Level(bits, size, size, extra, groups.labels()[order])]
    while len(levels[-1].low) > 1:
        levels.append(levels[-1].above())

    waiting = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        depth, a, b = waiting.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            waiting += [(depth, a[:half], b[:half]), (depth, a[half:], b[half:])]
            continue
        # A node is opened against itself whatever its bitmap says, to compare its members.
        go = levels[depth].may_link(a, b, percent) | ((a == b) & (levels[depth].group[a] < 0))
        a, b = a[go], b[go]
        if depth == 0:
            for x, y in zip(order[a[a < b]].tolist(), order[b[a < b]].tolist()):
                if groups.find(x) != groups.find(y) and similar(sets[x], sets[y], percent):
                    groups.join(x, y)
        elif len(a):
            step = np.arange(FANOUT)
            left = np.repeat(a[:, None] * FANOUT + step, FANOUT, axis=1).ravel()
            right = np.tile(b[:, None] * FANOUT + step, (1, FANOUT)).ravel()
            inside = (left <= right) & (right < len(levels[depth - 1].low))
            waiting.append((depth - 1, left[inside], right[inside]))
    return groups.labels()


def _sketches(docs: DataFrame, ngram: int) -> DataFrame:
    """id, n (size of the set), digest (of the whole set) and keys of every row."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, digest, keys = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                hashes = shingles(text or b"", ngram)
                size.append(len(hashes))
                digest.append(xxh3_128_digest(hashes.tobytes()))
                low = hashes[:KEY_HASHES]
                keys.append((low[:-1] * _MULTIPLY ^ low[1:]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(size, pa.int64()), pa.array(digest, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["id", "n", "digest", "keys"],
            )

    return docs.mapInArrow(sketch, "id long, n long, digest binary, keys array<long>")


def _tasks(members: DataFrame, percent: int) -> DataFrame:
    """Give each set (id, n, met) one or more tasks, so that all similar sets of a ``met`` group share one.

    Small groups are one task. Larger ones are cut into bands of sizes, of which only the same and the next can
    be similar, and bands into blocks; every two blocks that may hold similar sets make a task.
    """
    band = F.floor(F.log(F.col("n")) / float(-np.log(percent / 100 - 0.01)))
    whole = members.groupBy("met").agg((F.sum("n") <= TASK_HASHES).alias("small"))
    placed = members.join(whole, "met").withColumn("band", F.when(F.col("small"), F.lit(0)).otherwise(band))
    cells = placed.groupBy("met", "band").agg(F.ceil(F.sum("n") / TASK_HASHES).alias("blocks"))
    blocks = cells.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    a = blocks.select("met", "band", "block", F.explode(F.array("band", F.col("band") + 1)).alias("other_band"))
    b = blocks.select("met", F.col("band").alias("other_band"), F.col("block").alias("other_block"))
    pairs = a.join(b, ["met", "other_band"]).where("band < other_band or block <= other_block")
    task = F.xxhash64("met", "band", "block", "other_band", "other_block").alias("task")
    seats = pairs.select("met", "band", "block", task).unionByName(
        pairs.select("met", F.col("other_band").alias("band"), F.col("other_block").alias("block"), task)
    ).distinct()
    dealt = placed.join(cells, ["met", "band"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    return dealt.join(seats, ["met", "band", "block"]).select("id", "task")


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", ngram: int = NGRAM, percent: int = SIMILARITY
) -> DataFrame:
    """One row per input row: the id, n_shingles, and component_id, the smallest id reachable by links.

    Two texts link when their sets of word n-grams have a Jaccard similarity of at least
    ``percent``. Null, empty and blank texts have an empty set and link with nothing. Rows without an
    id come back with a null component; rows that share an id count as linked.
    """
    slim = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = stored(_sketches(slim, ngram), "sketches")
    classes = stored(
        sketches.where("n > 0 and id is not null").groupBy("digest")
        .agg(F.min("id").alias("first"), F.any_value("n").alias("n"), F.any_value("keys").alias("keys")),
        "shingle-classes",
    )
    keyed = classes.select(F.col("first").alias("a"), F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("a").alias("b"), F.max("a").alias("top")).where("b < top").drop("top")
    met = components(keyed.join(shared, "key").select("a", "b"))
    met = met.unionByName(met.select(F.col("component").alias("node"), "component")).distinct()
    members = classes.select(F.col("first").alias("id"), "n").join(
        met.select(F.col("node").alias("id"), F.col("component").alias("met")), "id"
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        sets = [shingles(t.encode(), ngram) for t in group.pop("text")]
        ids = group["id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[connect(sets, percent)]}).query("a != b")

    tasks = stored(_tasks(stored(members, "near-members"), percent), "near-tasks")
    links = likely_in(slim, "id", tasks).join(tasks, "id").groupBy("task").applyInPandas(compare, "a long, b long")
    linked = components(links)
    copies = classes.select("digest", "first").join(
        linked.select(F.col("node").alias("first"), "component"), "first", "left"
    ).select("digest", F.coalesce("component", "first").alias("component"))
    return sketches.select("id", "n", "digest").join(copies, "digest", "left").select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
    )


def keep_one(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows with one document of each group of near duplicates, the one with the smallest id.

    Of rows that share an id, one stays. Rows without an id all stay.
    """
    found = near_duplicates(docs, id, text)
    firsts = found.where(F.col(id) == F.col("component_id")).select(F.col(id).alias("_first")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id).alias("_id"))
    kept = rows.join(firsts, F.col("_id") == F.col("_first")).drop("_first").dropDuplicates(["_id"])
    return kept.unionByName(rows.where("_id is null")).select("row.*")
