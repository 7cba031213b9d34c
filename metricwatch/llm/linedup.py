"""Removing lines that many documents share.

Lines are counted by 64-bit hash, once per document. The lines at or above the
limit go into an index of shards, each a minimal perfect hash over its lines with
a fingerprint and a count per line, stored in the folder that all executors share.
Tasks read the shards they need and look each document's lines up in place, so texts
are never shuffled or joined.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from xxhash import xxh3_64_intdigest

from metricwatch.llm.storage import shared_file, stored
from metricwatch.session import work_dir

MIN_DOCS = 10
MIN_CHARS = 1
SPACE = b" \t\n\x0b\x0c\r"

SHARD_LINES = 1 << 16  # lines of an index shard, about 1 MB
CACHED_SHARDS = 64  # shards that a task keeps in memory


def line_hashes(text: bytes, min_chars: int) -> np.ndarray:
    """The hash of each line's key, 0 for keys that are too short to count.

    A key is the line without white space at its ends and with A-Z in lower case.
    """
    keys = (line.strip(SPACE).lower() for line in text.split(b"\n"))
    long_enough = (lambda k: len(k) > 0) if min_chars <= 1 else (lambda k: len(k.decode()) >= min_chars)
    return np.array([max(1, xxh3_64_intdigest(k)) if long_enough(k) else 0 for k in keys], np.uint64)


def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys ^ np.uint64(level * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


class LineShard:
    """A minimal perfect hash over distinct line hashes, with a fingerprint and a count for each.

    Level by level, a bit marks the slots that exactly one of the remaining
    keys falls on; the others go on to the next level. A key's place is the number of
    marked bits before its own.
    """

    def __init__(self, levels: list[np.ndarray], prints: np.ndarray, counts: np.ndarray):
        self.levels, self.prints, self.counts = levels, prints, counts
        self.ranks = [np.cumsum(bits, dtype=np.int64) - 1 for bits in levels]
        self.bases = np.cumsum([0] + [int(bits.sum()) for bits in levels])

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> LineShard:
        levels, left = [], keys
        while len(left):
            at = _slot(left, len(levels), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            levels.append(alone)
            left = left[~alone[at]]
        shard = cls(levels, keys.copy(), counts.copy())
        place = shard.places(keys)
        shard.prints[place], shard.counts[place] = keys, counts
        return shard

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; keys outside the index get any place, or -1."""
        place, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (bits, rank, base) in enumerate(zip(self.levels, self.ranks, self.bases)):
            at = _slot(keys[left], level, len(bits))
            hit = bits[at]
            place[left[hit]] = base + rank[at[hit]]
            left = left[~hit]
        return place

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The count of each key, 0 for keys whose fingerprint isn't in the index."""
        place = self.places(keys)
        known = (place >= 0) & (self.prints[place] == keys)
        return np.where(known, self.counts[place], 0)

    def row(self, shard: int) -> dict:
        return {
            "shard": shard, "sizes": [len(bits) for bits in self.levels],
            "bits": np.packbits(np.concatenate(self.levels)).tobytes(),
            "prints": self.prints.tobytes(), "counts": self.counts.tobytes(),
        }

    @classmethod
    def of_row(cls, row: dict) -> LineShard:
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["sizes"])).astype(bool)
        return cls(
            np.split(bits, np.cumsum(row["sizes"])[:-1]),
            np.frombuffer(row["prints"], np.uint64), np.frombuffer(row["counts"], np.int64),
        )


class LineIndex:
    """The shards of a stored index, read when first needed; the least recently used ones are let go."""

    def __init__(self, folder: str, n_shards: int):
        self.folder, self.n_shards = folder, n_shards
        self.loaded: OrderedDict[int, LineShard | None] = OrderedDict()

    def _shard(self, k: int) -> LineShard | None:
        if k not in self.loaded:
            files, path = shared_file(f"{self.folder}/part={k}")
            found = [f.path for f in files.get_file_info(_tree(path)) if f.path.endswith(".parquet")]
            rows = [row for f in found for row in pq.read_table(files.open_input_file(f)).to_pylist()]
            self.loaded[k] = LineShard.of_row(rows[0]) if rows else None
            if len(self.loaded) > CACHED_SHARDS:
                self.loaded.popitem(last=False)
        self.loaded.move_to_end(k)
        return self.loaded[k]

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """In how many documents each key occurs, 0 below the index's limit."""
        counts, shard = np.zeros(len(keys), np.int64), keys % np.uint64(self.n_shards)
        for k in np.unique(shard).tolist():
            at = np.flatnonzero(shard == k)
            if (index := self._shard(k)) is not None:
                counts[at] = index.lookup(keys[at])
        return counts


def _tree(path: str) -> pa.fs.FileSelector:
    return pa.fs.FileSelector(path, allow_not_found=True)


def build_index(docs: DataFrame, text: str, min_docs: int, min_chars: int, copies_once: bool = False) -> tuple[str, int]:
    """Index the lines found in at least ``min_docs`` documents; returns its folder and number of shards.

    With ``copies_once``, documents of equal text count as one.
    """

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).cast(pa.binary()).to_pylist()
            found = [np.unique(line_hashes(t or b"", min_chars)) for t in texts]
            keys = np.concatenate([*found, np.zeros(0, np.uint64)])
            columns = [pa.array(keys[keys > 0].view(np.int64))]
            if copies_once:
                whole = np.array([xxh3_64_intdigest(t or b"") for t in texts], np.uint64)
                columns.append(pa.array(np.repeat(whole, [len(k) for k in found])[keys > 0].view(np.int64)))
            yield pa.RecordBatch.from_arrays(columns, ["line", "whole"][: len(columns)])

    lines = docs.select(text).mapInArrow(distinct, "line long, whole long" if copies_once else "line long")
    if copies_once:
        lines = lines.distinct()
    shared = stored(lines.groupBy("line").count().where(F.col("count") >= min_docs), "shared-lines")
    n_shards = shared.count() // SHARD_LINES + 1

    def shard(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("line")
        made = LineShard.build(group["line"].to_numpy(np.int64).view(np.uint64), group["count"].to_numpy(np.int64))
        return pd.DataFrame([made.row(int(group["part"].iloc[0])) | {"part": int(group["part"].iloc[0])}])

    # The unsigned remainder, as tasks take it.
    part = F.pmod(F.shiftrightunsigned("line", 1) % n_shards * 2 + F.col("line").bitwiseAND(F.lit(1)), F.lit(n_shards))
    folder = work_dir(docs.sparkSession, "line-index")
    schema = "shard long, sizes array<long>, bits binary, prints binary, counts binary, part long"
    shared.withColumn("part", part).groupBy("part").applyInPandas(shard, schema).write.partitionBy("part").parquet(folder)
    return folder, n_shards


def drop_shared_lines(
    docs: DataFrame, text: str = "text", min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS, copies_once: bool = False
) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_docs`` documents, in all of them.

    Returns the rows with all columns, the text without those lines, and
    ``lines``, a struct of ``total`` and ``dropped``. A null text is one empty line and
    becomes empty. Each row is a document, repeated rows too, but with ``copies_once`` rows of equal
    text count as one, so that a text's own copies don't empty it.
    """
    folder, n_shards = build_index(docs, text, min_docs, min_chars, copies_once)
    place = docs.columns.index(text)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LineIndex(folder, n_shards)
        for batch in batches:
            texts = [t or b"" for t in batch.column(place).cast(pa.binary()).to_pylist()]
            keys = [line_hashes(t, min_chars) for t in texts]
            ends = np.cumsum([0] + [len(k) for k in keys])
            every = np.concatenate([*keys, np.zeros(0, np.uint64)])
            drop = (index.lookup(every) > 0) & (every > 0)
            dropped = []
            for k, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                gone = drop[a:b]
                dropped.append(int(gone.sum()))
                if dropped[-1]:
                    texts[k] = b"\n".join(line for line, out in zip(texts[k].split(b"\n"), gone) if not out)
            columns = list(batch.columns)
            columns[place] = pa.array(texts, pa.binary()).cast(pa.string())
            counts = pa.StructArray.from_arrays(
                [pa.array(np.diff(ends), pa.int64()), pa.array(dropped, pa.int64())], ["total", "dropped"]
            )
            yield pa.RecordBatch.from_arrays([*columns, counts], [*map(str, range(len(columns))), "lines"])

    # Arrow finds columns by name, and names may repeat or differ in case only.
    plain = docs.toDF(*map(str, range(len(docs.columns))))
    counts = StructType([StructField("total", LongType()), StructField("dropped", LongType())])
    fields = [StructField(f.name, StringType() if k == place else f.dataType) for k, f in enumerate(plain.schema)]
    return plain.mapInArrow(clean, StructType([*fields, StructField("lines", counts)])).toDF(*docs.columns, "lines")
