"""Mixing text sources to target weights.

Each source's documents form one stream of words, cut into blocks of a fixed
length. The mix is a set of slots, each filled by one block. Every slot draws
its output shard at random, so a shard's counts by source are a multinomial draw
whose totals meet the targets. A pseudorandom permutation of each source's block
numbers, another one for each pass over the source, says which block a slot takes,
and a join by source and block number fetches it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.llm.storage import stored
from metricwatch.llm.text import word_count

BLOCK_WORDS = 128
SHARD_SLOTS = 4096
MAX_REPEATS = 3
SEED = 17

# Steps of the permutations: primes, of which those that divide a source's block count are passed over.
STEPS = (1_000_000_007, 1_000_000_009, 1_000_000_021, 1_000_000_033)

# Rows of one running sum within a source; its groups hold about so many documents.
RUN_DOCS = 256
# Source tables up to this many rows are sent whole to every task.
SMALL_SOURCES = 50_000


@dataclass(frozen=True)
class Mix:
    """``documents``: id, source, size. ``sources``: source, source_size, target. ``spans``: the mix.

    A span is a run of words of one document: shard, slot, id, source, first_word, n_words.
    """

    documents: DataFrame
    sources: DataFrame
    spans: DataFrame


def cycled_weights(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weigh sources by repeating ``weights`` over their names in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)))


def targets(weighted: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share all words out by weight, no source above ``max_repeats`` times its size.

    What a full source can't take goes to the others by weight. In order of
    room for each unit of weight, the level that the sources from each one on would get is
    highest at the first that isn't full; that level holds for all others.
    """
    room = max_repeats * F.col("source_size")
    order = Window.orderBy(room / F.col("weight"), "source")
    everything = Window.partitionBy()
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(before), F.lit(0))
    ) / F.sum("weight").over(after)
    levels = weighted.withColumn("level", level)
    return levels.withColumn(
        "target", F.least(room.cast("double"), F.max("level").over(everything) * F.col("weight"))
    ).drop("level")


def _random(seed: int, *parts: Column) -> Column:
    return F.xxhash64(F.lit(seed), *parts)


def _starts(sized: DataFrame, n_docs: int) -> DataFrame:
    """Add ``start``, the words before each document in its source's stream.

    A source may hold any share of the documents, so its running sum has two
    levels: over groups of documents dealt by hash, and within each group.
    """
    groups = max(1, n_docs // RUN_DOCS)
    dealt = sized.withColumn("run", F.pmod(_random(SEED, F.col("id")), F.lit(groups)))
    runs = dealt.groupBy("key", "run").agg(F.sum("size").alias("run_size"))
    ahead = Window.partitionBy("key").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("key", "run", F.coalesce(F.sum("run_size").over(ahead), F.lit(0)).alias("run_start"))
    within = Window.partitionBy("key", "run").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    inner = dealt.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return inner.join(runs, ["key", "run"]).withColumn("start", F.col("start") + F.col("run_start"))


def mix(
    docs: DataFrame,
    weigh=cycled_weights,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    block_words: int = BLOCK_WORDS,
    max_repeats: int = MAX_REPEATS,
) -> Mix:
    """Mix the documents' words so that each source comes near its target.

    ``weigh`` adds a positive ``weight`` to a table of sources. A null source is a
    source of its own. Texts without words take no part; rows that share an id
    are separate documents with that id. Reruns give the same mix.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key")  # null is a key too
    sized = stored(
        docs.select(F.col(id).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
        .select("*", key),
        "mix-sizes",
    )
    totals = sized.groupBy("source", "key").agg(F.sum("size").alias("source_size"))
    n_blocks = F.ceil(F.col("source_size") / block_words)
    sources = stored(
        targets(weigh(totals), max_repeats)
        .withColumn("n_blocks", n_blocks)
        .withColumn("n_slots", F.when(n_blocks > 0, F.round(F.col("target") * n_blocks / F.col("source_size")))
                    .otherwise(0).cast("long")),
        "mix-sources",
    )

    n_shards = F.ceil(F.sum("n_slots").over(Window.partitionBy()) / SHARD_SLOTS)
    stretch = F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(n_slots - 1) div {SHARD_SLOTS}")))
    last = F.least(F.col("n_slots"), (F.col("stretch") + 1) * SHARD_SLOTS) - 1
    slots = (
        sources.withColumn("n_shards", n_shards).where("n_slots > 0").withColumn("stretch", stretch)
        .repartition("key", "stretch")
        .withColumn("slot", F.explode(F.sequence(F.col("stretch") * SHARD_SLOTS, last)))
        .withColumn("pass", F.expr("slot div n_blocks"))
        .withColumn("step", F.filter(F.array(*map(F.lit, STEPS)), lambda p: F.col("n_blocks") % p != 0))
        .withColumn("step", F.get("step", F.pmod(_random(SEED, F.col("key"), F.col("pass")), F.size("step")).cast("int")))
        .select(
            "key",
            F.pmod(_random(SEED + 1, F.col("key"), F.col("slot")), F.col("n_shards")).alias("shard"),
            "slot",
            # As a decimal, since the product of a large source's block number and the step exceeds a long.
            F.pmod(
                (F.col("slot") % F.col("n_blocks")).cast("decimal(19,0)") * F.col("step").cast("decimal(10,0)")
                + F.pmod(_random(SEED + 2, F.col("key"), F.col("pass")), F.col("n_blocks")),
                F.col("n_blocks"),
            ).cast("long").alias("block"),
        )
    )
    first, end = F.col("block") * block_words, (F.col("block") + 1) * block_words
    blocks = F.sequence(F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}"))
    pieces = (
        _starts(sized.where("size > 0"), sized.count())
        .withColumn("block", F.explode(blocks))
        .select(
            "id", "source", "key", "block",
            F.greatest(F.lit(0), first - F.col("start")).alias("first_word"),
            (F.least(end, F.col("start") + F.col("size")) - F.greatest(first, F.col("start"))).alias("n_words"),
        )
    )
    # Slots grow with the words, but look small to the planner, which sees them before they are listed.
    spans = pieces.join(slots.hint("merge"), ["key", "block"]).select("shard", "slot", "id", "source", "first_word", "n_words")
    return Mix(sized.select("id", "source", "size"), sources, spans)


def taken_words(mixed: Mix) -> DataFrame:
    """Per document: id, source, size, and ``taken``, the words the mix takes from it, repeats counted.

    Rows with the same id and source count together.
    """
    zero = F.lit(0).cast("long")
    return (
        mixed.documents.select("id", "source", "size", zero.alias("taken"))
        .unionByName(mixed.spans.select("id", "source", zero.alias("size"), F.col("n_words").alias("taken")))
        .groupBy("id", "source").agg(F.sum("size").alias("size"), F.sum("taken").alias("taken"))
    )


def with_targets(rows: DataFrame, mixed: Mix) -> DataFrame:
    """Add source_size and target to rows that have a ``source``."""
    sources = mixed.sources.select(F.col("source").alias("of"), "source_size", "target")
    if sources.count() <= SMALL_SOURCES:
        sources = F.broadcast(sources)
    return rows.join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("of")


def resample(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix as whole documents, for steps that need them uncut.

    A document appears as often as the mix takes its words: the part of a
    copy is rounded up or down at random, by id, in proportion. Texts without words go.
    """
    taken = taken_words(mix(docs, id=id, text=text, source=source)).where("taken > 0")
    part = F.pmod(_random(SEED + 3, F.col("id")), F.lit(1 << 20)) / float(1 << 20)
    copies = taken.select(
        F.col("id").alias("_id"), F.floor(F.col("taken") / F.col("size") + part).cast("int").alias("_copies")
    ).where("_copies > 0")
    rows = docs.select(F.struct("*").alias("row"))
    return (
        rows.join(copies, F.col("row")[id] == F.col("_id"))
        .select("row", F.explode(F.sequence(F.lit(1), "_copies")))
        .select("row.*")
    )
