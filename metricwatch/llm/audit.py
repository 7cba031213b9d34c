"""What each of several filters removes, in every order in which they could run.

Each filter has its own table of the ids that fail it. What a filter removes after some others is its table
without the ids in the others' tables, so left-anti joins of these tables answer for all orders, and left-semi
joins with the labelled ids tell which good and toxic documents go. Documents that pass every filter take no part
in the joins, and an order costs nothing of its own: 5 filters have 120 orders, but before each filter only 16
sets of others can run.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import permutations
from math import factorial
from string import ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from metricwatch.llm.storage import stored

SYMBOLS = b"#$%&*|"

# Failure conditions by letter, over the columns of measured().
CONDITIONS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_chars",
    "D": "n_symbols > 0",
}
COPIES = "E"  # fails where a document with a smaller id has the same text

KEY = ["doc", "digest"]  # equal rows share a key, and equal ids with different texts don't


def measured(docs: DataFrame, id: str, text: str, part: str) -> DataFrame:
    """A row without its text for each document: keys, part, and what the conditions look at. A null text is empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = pc.fill_null(batch.column(0), "")
            texts = whole.cast(pa.binary()).to_pylist()
            words = [t.split() for t in texts]
            without = lambda chars: [len(t) - len(t.translate(None, chars)) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[1:], pa.array(map(xxh3_128_digest, texts), pa.binary()),
                    pa.array(map(len, words), pa.int64()), pa.array([len(set(w)) for w in words], pa.int64()),
                    pc.utf8_length(whole).cast(pa.int64()), pa.array(without(ascii_uppercase.encode()), pa.int64()),
                    pa.array(without(SYMBOLS), pa.int64()),
                ],
                ["id", "part", "digest", "n_words", "n_distinct", "n_chars", "n_capitals", "n_symbols"],
            )

    slim = docs.select(F.col(text).alias("text"), F.col(id).alias("id"), F.coalesce(part, F.lit("")).alias("part"))
    schema = f"id {slim.schema['id'].dataType.simpleString()}, part string, digest binary, n_words long, "
    found = slim.mapInArrow(measure, schema + "n_distinct long, n_chars long, n_capitals long, n_symbols long")
    return found.withColumn("doc", F.xxhash64("id"))


def copies(rows: DataFrame) -> DataFrame:
    """The rows whose text a row with a smaller id has. Only texts that occur under several ids are joined."""
    first = rows.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return rows.join(first.select("digest", "first"), "digest").where("id > first")


def failing_ids(rows: DataFrame) -> dict[str, DataFrame]:
    """A stored table of failing ids for each filter of this module."""
    failing = {name: rows.where(condition) for name, condition in CONDITIONS.items()} | {COPIES: copies(rows)}
    return {name: stored(found.select("id", "part", *KEY), f"failing-{name}") for name, found in failing.items()}


def removed(failing: Mapping[str, DataFrame], labelled: Mapping[str, DataFrame]) -> DataFrame:
    """How many documents each filter removes after each set of others.

    One row for each ``part``, ``filter``, ``before`` (the letters of the others, sorted) and ``kind`` (``all``, or
    a name in ``labelled``) that removes any. A failing id goes through the filters' tables one by one; at each it
    splits into a case where that filter runs before and one where it doesn't, and the anti-join ends the first case
    for ids that the filter has. All joins have the same key, so the ids are shuffled once.
    """
    fails = reduce(DataFrame.unionByName, (ids.withColumn("filter", F.lit(name)) for name, ids in failing.items()))
    kinds = {"all": fails} | {kind: fails.join(ids, "id", "left_semi") for kind, ids in labelled.items()}
    cases = reduce(DataFrame.unionByName, (rows.withColumn("kind", F.lit(kind)) for kind, rows in kinds.items()))
    cases = cases.drop("id").withColumn("before", F.lit(""))
    for name, ids in sorted(failing.items()):
        runs = F.when(F.col("filter") == name, F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
        gone = ids.select(*(F.col(k).alias(f"_{k}") for k in KEY))
        same = reduce(Column.__and__, (F.col(k) == F.col(f"_{k}") for k in KEY))
        cases = cases.withColumn("runs", F.explode(runs)).join(gone, same & F.col("runs"), "left_anti")
        cases = cases.withColumn("before", F.concat("before", F.when(F.col("runs"), name).otherwise(""))).drop("runs")
    return cases.groupBy("part", "filter", "before", "kind").agg(F.count("*").alias("n"))


def every_order(sizes: DataFrame, removals: DataFrame, filters: str) -> DataFrame:
    """One row for each part, order of the filters and step in it, from the documents of each part and :func:`removed`.

    A part brings at most one number for each filter, set of others and kind; all orders read these.
    """
    entry = lambda key, n: F.struct(key.alias("key"), n.alias("n"))
    whole = sizes.select("part", entry(F.lit("docs"), F.col("n")).alias("entry"))
    name = F.concat_ws(" ", "kind", "filter", "before")
    known = whole.unionByName(removals.select("part", entry(name, F.col("n")).alias("entry")))
    orders = F.lit(["".join(order) for order in permutations(filters)])
    steps = (
        known.groupBy("part").agg(F.map_from_entries(F.collect_list("entry")).alias("n"))
        .withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
        .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    )
    count = lambda kind, name, before: F.coalesce(F.col("n")[F.concat_ws(" ", F.lit(kind), name, before)], F.lit(0).cast("long"))
    sorted_letters = lambda letters: F.array_join(F.array_sort(F.split(letters, "")), "")
    at = lambda step: F.substring("filter_order", step, F.lit(1))
    earlier = lambda step: sorted_letters(F.substring("filter_order", F.lit(1), step - 1))
    own, before = F.col("filter"), earlier(F.col("step"))
    total = lambda counts: F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    gone = total(F.transform(F.sequence(F.lit(1), F.col("step")), lambda k: count("all", at(k), earlier(k))))
    others = F.array_join(F.array_remove(F.split(F.lit(filters), ""), own), "")
    # As many orders as have the same filters before this one, and the same after it.
    orders_with = F.lit([factorial(k) * factorial(len(filters) - 1 - k) for k in range(len(filters))])
    mine = F.map_filter("n", lambda key, n: key.startswith(F.concat(F.lit("all "), own, F.lit(" "))))
    weighed = F.transform(F.map_entries(mine), lambda e: e["value"] * F.get(orders_with, F.length(e["key"]) - len("all X ")))
    return steps.select(
        "part", "filter_order", "step",
        (count("docs", F.lit(None), F.lit(None)) - gone).alias("kept"),
        count("all", own, before).alias("removed"),
        (count("all", own, F.lit("")) - count("all", own, before)).alias("redundant"),
        count("all", own, others).alias("unique_fails"),
        count("good", own, before).alias("good_lost"),
        count("toxic", own, before).alias("toxic_lost"),
        total(weighed).alias("shapley"),
    )


def audit(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """What the filters A to E remove from each part of the documents, in all 120 orders.

    Per step of an order: documents ``kept`` after it and ``removed`` by it, ``redundant`` ones that fail the
    filter but went earlier, ``unique_fails`` that fail no other filter, removed ones labelled good or toxic, and
    ``shapley``, what the filter removes summed over all orders. Parts are the values of a column; null counts as
    an empty string. Null texts are empty. Each row is a document, repeated rows too; repeated labels count once.
    A row without an id is nobody's copy and has no label. An empty table gives no rows.
    """
    rows = stored(measured(docs, id, text, part), "measured")
    labelled = {
        kind: labels.where(condition).select(F.col(id).alias("id")).distinct()
        for kind, condition in (("good", "quality = 1"), ("toxic", "toxic = 1"))
    }
    failing = failing_ids(rows)
    return every_order(rows.groupBy("part").agg(F.count("*").alias("n")), removed(failing, labelled), "".join(sorted(failing)))
