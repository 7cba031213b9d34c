"""Intermediate tables and files in the folder that all executors of a session share."""


import uuid

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.session import work_dir

FILTER_BITS = 27  # of the largest map of ids, 16 MB
KEYS_PER_SHARD = 32  # keys that decide about the borders of ordered shards


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    The lineage ends there, so a lost executor repeats a read and not the work
    before it, and the planner knows the table's size.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_file(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a file in the shared folder, for use inside a task."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def likely_in(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows whose key is in ``ids``, a stored table of its own, and a few others.

    For use before a join that few rows survive, so that the others aren't shuffled. Each id sets one bit of a map with
    16 bits an id, and at most FILTER_BITS: with more ids than that, more other rows pass, and the join stays as right.
    """
    size = 1 << min(FILTER_BITS, max(15, (16 * ids.count()).bit_length()))
    place = lambda c: F.pmod(F.xxhash64(F.col(c)), F.lit(size)) + 1
    found = ids.select(place(key).alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")
    )
    flags = np.zeros(size // 8, np.uint8)
    for part, bits in found.collect():
        flags[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)

    @F.pandas_udf("boolean")
    def marked(at: pd.Series) -> pd.Series:
        bit = at.to_numpy(np.int64) - 1
        return pd.Series(flags[bit >> 3] >> (bit & 7) & 1 == 1)

    return df.where(F.col(key).isNotNull()).where(marked(place(key)))


def ordered_shards(df: DataFrame, key: str, weight: Column, target: int) -> DataFrame:
    """Add ``shard``: neighbouring keys together, about ``target`` of ``weight`` in each.

    The borders come from keys picked by hash, some for each shard, so the same rows always make the
    same shards, however Spark deals them. Null keys are in the first shard.
    """
    rows, total = df.agg(F.count("*"), F.sum(weight)).first()
    shards = (total or 0) // target + 1
    picked = min(1.0, KEYS_PER_SHARD * shards / max(1, rows))
    chance = F.pmod(F.xxhash64(F.lit(11), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    keys = sorted(r[0] for r in df.where(F.col(key).isNotNull() & (chance < picked)).select(key).collect()) if shards > 1 else []
    borders = np.array([keys[k * len(keys) // shards] for k in range(1, shards)] if keys else [], np.int64)

    @F.pandas_udf("long")
    def shard(found: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, found.fillna(-(1 << 63)).to_numpy(np.int64), side="right"))

    return df.withColumn("shard", shard(F.col(key).cast("long")))


def write_whole(folder: str, name: str, data: bytes) -> str:
    """Write a file under a temporary name and then give it its own; readers never see a part of it.

    A repeated task writes the same bytes again.
    """
    files, path = shared_file(folder)
    files.create_dir(path)
    waiting = f"{path}/.{name}.{uuid.uuid4().hex}"
    with files.open_output_stream(waiting, compression=None) as out:
        out.write(data)
    files.move(waiting, f"{path}/{name}")
    return f"{folder}/{name}"


def read_whole(uri: str) -> bytes:
    files, path = shared_file(uri)
    with files.open_input_stream(path, compression=None) as data:
        return data.read()
