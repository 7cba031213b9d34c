"""Packing documents into sequences of a fixed length.

Best fit decreasing with conflicts: a document goes to the fullest bin that
still has room for it and holds neither a copy of it nor too much of its source.
Bins are kept in order of the room they have left, and the search goes from one to
the next until one fits. Each bin's documents are marked in a bitmap.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.storage import stored
from metricwatch.llm.text import word_count

CAPACITY = 2048
SHARD_PIECES = 8192
SOURCE_SHARE = 2.0


def best_fit(pieces: pd.DataFrame, capacity: int) -> tuple[list[int], list[int]]:
    """The bin and the offset of each piece, which are given in the order to place them.

    Pieces have ``n_words``, ``lane`` and ``cluster``; no two of a bin share a lane or a cluster.
    """
    number: dict[tuple, int] = {}
    repeated = pieces["cluster"].duplicated(keep=False)  # a cluster met once can't conflict
    bins, offsets, rooms, held = [], [], [], []  # rooms: (room left, bin), in order; held: bitmap by bin
    for size, lane, cluster, again in zip(pieces["n_words"], pieces["lane"], pieces["cluster"], repeated):
        bits = 1 << number.setdefault(("lane", lane), len(number))
        if again:
            bits |= 1 << number.setdefault(("cluster", cluster), len(number))
        at = bisect_left(rooms, (size, -1))
        while at < len(rooms) and held[rooms[at][1]] & bits:
            at += 1
        room, bin_ = rooms.pop(at) if at < len(rooms) else (capacity, len(held))
        if bin_ == len(held):
            held.append(0)
        held[bin_] |= bits
        bins.append(bin_)
        offsets.append(capacity - room)
        insort(rooms, (room - size, bin_))
    return bins, offsets


def pack(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    cluster: Column | None = None,
    capacity: int = CAPACITY,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Place every word of every document in a sequence of at most ``capacity`` words.

    Returns one row per piece: shard, bin, offset, the document's id and source,
    first_word and n_words. Longer documents are cut into full sequences and a rest. A bin takes
    at most one document of each ``cluster`` (by default: of equal text), and of a source at
    most about SOURCE_SHARE times its share. ``groups`` has a cluster for some ids, one row each, which
    goes before the document's own. Null, empty and blank texts are pieces of no
    words, which take up no room; null sources and clusters are values like others, and repeated
    rows are copies. Documents are dealt at random to shards of bounded size that are packed each alone.
    """
    cluster = F.xxhash64(F.col(text)) if cluster is None else cluster
    sized = docs.select(F.col(id).alias("id"), F.col(source).alias("source"), cluster.cast("string").alias("cluster"),
                        word_count(F.col(text)).alias("size"))
    if groups is not None:
        # Joined to the sizes, so texts aren't shuffled.
        given = groups.toDF("of", "given").withColumn("given", F.concat(F.lit("group "), F.col("given").cast("string")))
        sized = sized.join(given, F.col("id") == F.col("of"), "left").select(
            "id", "source", F.coalesce("given", "cluster").alias("cluster"), "size"
        )
    sized = stored(sized, "pack-sizes")
    rests = sized.withColumn("first_word", F.explode(
        F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(capacity).cast("long"))
    )).withColumn("n_words", F.least(F.lit(capacity), F.col("size") - F.col("first_word")))

    # How many documents of a source a bin may hold follows from its share and the bins' mean content.
    total = sized.agg(F.count("*").alias("n"), F.sum("size").alias("words")).first()
    n, words = total["n"] or 1, total["words"] or 1
    lanes = F.greatest(F.lit(1), F.ceil(F.count("*") / n * SOURCE_SHARE * max(1.0, capacity * n / words)))
    sources = sized.groupBy("source").agg(lanes.alias("lanes")).withColumnRenamed("source", "of")

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["n_words", "id", "first_word", "source", "cluster"], ascending=[False] + [True] * 4)
        group["bin"], group["offset"] = best_fit(group, capacity)
        return group[["shard", "bin", "offset", "id", "source", "first_word", "n_words"]]

    shards = (n + words // capacity) // SHARD_PIECES + 1
    key = sized.schema["id"].dataType.simpleString()
    return (
        rests.join(sources, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("lane", F.concat_ws(":", F.pmod(F.xxhash64("id"), F.col("lanes")), "source"))
        .withColumn("shard", F.pmod(F.xxhash64(F.lit(5), "id", "first_word"), F.lit(shards)))
        .select("shard", "id", "source", "lane", "cluster", "first_word", "n_words")
        .groupBy("shard").applyInPandas(
            place, f"shard long, bin long, offset long, id {key}, source string, first_word long, n_words long"
        )
        .withColumnRenamed("id", id)
    )
