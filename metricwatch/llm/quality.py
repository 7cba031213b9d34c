"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule, so a policy is a bit mask: applying another
version, or asking what one rule costs, reads the ledger and never the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.text import SPACE, words

SYMBOLS = "#*$%&|<>"

# Rules in bit order; a rule's bit never changes, new rules are added at the end.
RULES = {
    "few_words": lambda m: m.n_words < 50,
    "repeated_words": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "repeated_lines": lambda m: (m.n_dup_lines >= 3) & (10 * m.n_dup_lines > 3 * m.n_lines),
    "word_length": lambda m: (m.word_chars < 3 * m.n_words) | (m.word_chars > 10 * m.n_words),
    "capitals": lambda m: 2 * m.n_capitals > m.word_chars,
}

# Policies by version: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length", "capitals"),
}


def policy_mask(version: str) -> int:
    """The bits of the rules that a policy version enforces."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[version])


def _windows(word: Column) -> Column:
    """The 64-bit hash of every 3-word window, in text order."""
    return F.transform(
        F.when(F.size(word) >= 3, F.sequence(F.lit(0), F.size(word) - 3)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(F.get(word, i), F.get(word, i + 1), F.get(word, i + 2)),
    )


# Low bits that hold a window's position while the high bits of hashes are sorted.
PLACE_BITS = 24


def _repeated_words(window: Column) -> Column:
    """Words inside windows that occur twice or more in the text.

    Most texts repeat no window, which the distinct count shows. In the others,
    sorting the hashes with their last bits replaced by the position makes
    possible repeats neighbours at the price of sorting plain numbers; only these
    few are compared by whole hash. Back in text order, each repeated window
    covers the words up to the next one. The one-element arrays bind a computed
    array to a name, so that it is computed once.
    """
    low = (1 << PLACE_BITS) - 1
    packed = F.sort_array(F.transform(window, lambda h, i: h.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long"))))
    near = lambda x, y: F.coalesce(F.shiftrightunsigned(x.bitwiseXOR(y), PLACE_BITS) == 0, F.lit(False))
    possible = F.transform(F.array(packed), lambda p: F.transform(
        F.filter(p, lambda x, k: near(x, F.get(p, k - 1)) | near(x, F.get(p, k + 1))),
        lambda x: x.bitwiseAND(F.lit(low)).cast("int"),
    ))
    everywhere = F.array(F.sequence(F.lit(0), F.size(window) - 1))
    placed = F.transform(
        F.when(F.size(window) <= low, possible).otherwise(everywhere),
        lambda at: F.sort_array(F.transform(at, lambda i: F.struct(F.get(window, i).alias("h"), i.alias("i")))),
    )
    same = lambda x, y: F.coalesce(x.h == y.h, F.lit(False))
    starts = F.transform(placed, lambda w: F.sort_array(F.transform(
        F.filter(w, lambda x, k: same(x, F.get(w, k - 1)) | same(x, F.get(w, k + 1))), lambda x: x.i
    )))
    covered = F.transform(starts, lambda s: F.aggregate(
        F.transform(s, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(s, k + 1) - at, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, n: total + n,
    ))
    repeats = F.size(F.array_distinct(window)) < F.size(window)
    return F.when(repeats, F.get(covered, F.lit(0))).otherwise(F.lit(0).cast("long"))


def measured(docs: DataFrame, text: str) -> DataFrame:
    """Each input row as ``row``, and as ``m`` everything that the rules look at.

    The steps are separate so that words and windows are built once, and the
    generator keeps later filters from being pushed below them.
    """
    whole = F.coalesce(F.col("row")[text], F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    split = docs.select(F.struct("*").alias("row")).select("row", words(whole).alias("word"), lines.alias("line"))
    word, line = F.col("word"), F.col("line")
    values = {
        "n_words": F.size(word),
        "word_chars": F.length(F.concat_ws("", word)),
        "n_symbols": F.length(F.regexp_replace(whole, f"[^{SYMBOLS}]+", "")),
        "n_capitals": F.length(F.regexp_replace(whole, r"\P{Lu}+", "")),
        "n_lines": F.size(line),
        "n_dup_lines": F.size(line) - F.size(F.array_distinct(line)),
        "n_repeat_words": _repeated_words(F.col("window")),
    }
    return (
        split.withColumn("window", _windows(word))
        .select("row", F.struct(*(v.cast("long").alias(k) for k, v in values.items())).alias("m"))
        .select("row", F.explode(F.array("m")).alias("m"))
    )


def ledger(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: the id, every measurement, and ``failed``, one bit per failed rule.

    Null, empty and blank texts count no words and fail ``few_words`` alone.
    Repeated rows are judged one by one; other columns are ignored.
    """
    bits = (F.when(rule(F.col("m")), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values()))
    failed = reduce(Column.bitwiseOR, bits).cast("long")
    slim = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return measured(slim, "text").select(F.col("row.id").alias(id), "m.*", failed.alias("failed"))


def fails(failed: Column, version: str) -> Column:
    """Whether a policy version rejects a document with these failure bits."""
    return failed.bitwiseAND(F.lit(policy_mask(version))) != 0


def ablation(entries: DataFrame, version: str) -> DataFrame:
    """What each rule of a policy costs.

    ``rejected`` documents fail the rule; ``only`` of them fail no other rule of
    the policy, so they would stay without it. The ledger is first counted by
    its bit pattern, of which there are at most 2 to the number of rules.
    """
    mask = policy_mask(version)
    patterns = entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*(
        F.struct(F.lit(name).alias("rule"), F.lit(1 << k).cast("long").alias("bit"))
        for k, name in enumerate(RULES) if mask >> k & 1
    ))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        patterns.withColumn("r", F.explode(rules))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("rejected"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("only"),
        )
    )


def keep_good(docs: DataFrame, version: str = "v1", text: str = "text") -> DataFrame:
    """The rows whose text passes a policy version, with all their columns."""
    rejected = reduce(Column.__or__, (RULES[rule](F.col("m")) for rule in POLICIES[version]))
    return measured(docs, text).where(~rejected).select("row.*")
