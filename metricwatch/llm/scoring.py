"""Scoring texts by the probability that a model of the corpus gives them.

A text's language is drawn first, then its length, then its words. A word has two ways into a text: as a whole, as
often as the training texts have it, or spelled from the pieces of a tokenizer's vocabulary, summed over all
ways to cut it (see :mod:`metricwatch.llm.lattice`). The share of spelled words is what absolute discounting takes
from the counts. Words that a text has already used become more likely in it, as in Pólya's urn. The score
sums over the languages too, so it depends on the text alone.

The counts of all words stay a distributed table. The most frequent ones, up to a fixed number of bytes, go to every
task; the other words of each text are joined with the table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.lattice import Lattice, Pieces
from metricwatch.llm.storage import stored

LANGUAGES = 16  # languages with a model of their own; rarer ones share one
ROUNDS = 3  # of fitting the pieces
PRIOR = 1000.0  # uses of pieces that the vocabulary's own order counts for
REPEATS = 3000.0  # words after which a text's own words weigh as much as the model

COUNTED = 1 << 19  # different words that a task counts before it passes them on
SHARED = 1 << 20  # numbers in the table of frequent words, 8 bytes each
SHARED_BYTES = 64  # longest word in it
ROWS = 1 << 16  # rows of words that a task returns at a time
TEXTS = 256  # texts that a task scores at a time


def _words(text: bytes | None) -> list[bytes]:
    """The words of a text, A-Z in lower case. Bytes split at the same white space as everywhere in this package."""
    return (text or b"").lower().split()


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln Γ(x) for x of 1 or more, by Stirling's series eight steps up."""
    y, steps = x + 8, np.log(x * (x + 1) * (x + 2) * (x + 3)) + np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + (1 / 12 - (1 / 360 - 1 / 1260 / y**2) / y**2) / y - steps


def _drawn(log_p: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The log weight of drawing a word so many times from the urn, of which each draw adds one more."""
    weight, again = log_p + np.log(REPEATS), np.flatnonzero(times > 1)
    start = np.exp(weight[again])
    weight[again] += _log_gamma(start + times[again, None]) - _log_gamma(start + 1)
    return weight


@dataclass(frozen=True)
class Totals:
    """What the model knows of the training texts as a whole; arrays have one number for each language."""

    texts: np.ndarray
    words: np.ndarray
    different: np.ndarray  # different words
    discount: np.ndarray
    all_different: int

    @property
    def tokens(self) -> int:
        """Words and ends of texts."""
        return int(self.words.sum() + self.texts.sum())

    def base(self, count: np.ndarray | int) -> np.ndarray:
        """The log10 probability of a token by plain counts with a tenth added."""
        different = self.all_different + (self.texts.sum() > 0)
        return np.log10((count + 0.1) / (self.tokens + 0.1 * (different + 1)))

    def log_p(self, counts: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """The log probability of words in each language, from their counts and the log probability of their spelling."""
        whole = np.maximum(counts - self.discount, 0)
        with np.errstate(divide="ignore"):
            ways = np.logaddexp(np.log(whole), np.log(self.discount * self.different + 0.5) + spelled)
        return ways - np.log(self.words + 0.5)

    def frame(self, words: int) -> np.ndarray:
        """The log probability, in each language, of the language itself and a text of so many words, words aside."""
        language = np.log((self.texts + 0.5) / (self.texts + 0.5).sum())
        stop = (self.texts + 0.5) / (self.words + self.texts + 1)
        urn = _log_gamma(np.array([REPEATS])) - _log_gamma(np.array([REPEATS + words]))
        return language + np.log(stop) + words * np.log1p(-stop) + urn


def _with_language(docs: DataFrame, id: str, text: str, lang: str) -> tuple[DataFrame, int]:
    """``id``, ``text``, ``held_out`` and the number of the language; and how many languages there are."""
    key = F.coalesce(F.col(id).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"), (F.crc32(key) % 10 == 0).alias("held_out")
    )
    found = rows.where("not held_out").groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES + 1).collect()
    number = F.lit(min(len(found), LANGUAGES + 1) - 1 if found else 0)
    for k, r in reversed(list(enumerate(found[:LANGUAGES]))):
        number = F.when(F.col("lang").eqNullSafe(F.lit(r.lang)), k).otherwise(number)
    return rows.select("id", "text", "held_out", number.cast("int").alias("lang")), max(1, len(found))


def word_counts(rows: DataFrame, languages: int) -> DataFrame:
    """Every word of every text with its count in the training texts of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [Counter() for _ in range(languages)]

        def counted() -> Iterator[pa.RecordBatch]:
            for k, found in enumerate(counts):
                words, n = list(found), np.fromiter(found.values(), np.int64, len(found))
                for a in range(0, len(words), ROWS):
                    part = pa.array(words[a : a + ROWS], pa.binary())
                    yield pa.RecordBatch.from_arrays([part, pa.array(np.full(len(part), k)), pa.array(n[a : a + ROWS])], ["word", "lang", "n"])
                found.clear()

        for batch in batches:
            for text, held_out, lang in zip(batch.column(0).cast(pa.binary()), *map(pa.Array.to_pylist, batch.columns[1:])):
                words = _words(text.as_py())
                counts[lang].update(dict.fromkeys(words, 0) if held_out else words)
                if sum(map(len, counts)) > COUNTED:
                    yield from counted()
        yield from counted()

    found = rows.select("text", "held_out", "lang").mapInArrow(count, "word binary, lang long, n long")
    sums = (F.sum(F.when(F.col("lang") == k, F.col("n")).otherwise(0)) for k in range(languages))
    return found.groupBy("word").agg(F.array(*sums).alias("n"))


def _matrix(column: pa.ListArray, languages: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, languages)


def _lists(matrix: np.ndarray) -> pa.ListArray:
    ends = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(matrix.reshape(-1)))


def _totals(words: DataFrame, rows: DataFrame, languages: int) -> Totals:
    n = [F.col("n")[k] for k in range(languages)]
    several = lambda condition: F.array(*(F.count_if(condition(x)) for x in n))
    r = words.agg(
        F.array(*(F.coalesce(F.sum(x), F.lit(0)) for x in n)), several(lambda x: x > 0), several(lambda x: x == 1),
        several(lambda x: x == 2), F.count_if(F.exists("n", lambda x: x > 0)),
    ).first()
    total, different, once, twice = (np.array(x, np.float64) for x in r[:4])
    texts = {t.lang: t["count"] for t in rows.where("not held_out").groupBy("lang").count().collect()}
    discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
    return Totals(np.array([float(texts.get(k, 0)) for k in range(languages)]), total, different, discount, r[4])


def fit_pieces(words: DataFrame, model: str, languages: int) -> Pieces:
    """Fit the vocabulary's probabilities to each language's different words, by expectation and maximisation.

    Each task sums up its own words, so what reaches the driver is at most a number for each piece and language.
    """
    pieces = Pieces.read(model, languages)
    for _ in range(ROUNDS):

        def uses(batches: Iterator[pa.RecordBatch], pieces: Pieces = pieces) -> Iterator[pa.RecordBatch]:
            used = np.zeros(pieces.log_p.shape)
            for batch in batches:
                words, (at, lang) = batch.column(0).to_pylist(), np.nonzero(_matrix(batch.column(1), languages))
                used += Lattice([words[k] for k in at], pieces, lang).uses()
            piece, lang = np.nonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (piece, lang, used[piece, lang])], ["piece", "lang", "used"])

        seen = words.where(F.exists("n", lambda x: x > 0)).mapInArrow(uses, "piece long, lang long, used double")
        found = seen.groupBy("piece", "lang").agg(F.sum("used").alias("used")).toArrow()
        used = np.zeros(pieces.log_p.shape)
        used[found["piece"].to_numpy(), found["lang"].to_numpy()] = found["used"].to_numpy()
        pieces = pieces.fitted(used, PRIOR)
    return pieces


def text_scores(
    docs: DataFrame, model: str, id: str = "doc_id", text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Each text's log10 probability, learned from the nine tenths of the texts that the CRC-32 of the id picks.

    ``model`` is a SentencePiece file whose vocabulary is used. Returns the id, ``held_out``, ``n_tokens`` (words and
    one end), ``n_known`` (tokens that training texts have), ``train_tokens``, ``base_score`` (plain smoothed word
    counts) and ``score``. Null and empty texts have no words and are scored by their end alone. Rows without an
    id are held out; repeated rows are texts of their own; a null language is one more language. Without
    training texts, words are scored by their spelling under the vocabulary's own order. An empty table gives no rows.
    """
    rows, languages = _with_language(docs, id, text, lang)
    words = stored(word_counts(rows, languages), "word-counts")
    totals = _totals(words, rows, languages)
    pieces = fit_pieces(words, model, languages)

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _matrix(batch.column(1), languages)
            log_p = totals.log_p(counts, Lattice(batch.column(0).to_pylist(), pieces).log_probability())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts.sum(1)), _lists(log_p)], ["word", "n", "log_p"])

    scored = stored(words.mapInArrow(score_words, "word binary, n long, log_p array<double>"), "word-scores")
    short = scored.where((F.octet_length("word") <= SHARED_BYTES) & (F.col("n") > 0))
    frequent = short.orderBy(F.desc("n"), "word").limit(SHARED // (languages + 1)).toArrow().combine_chunks()
    shared_words = frequent["word"].to_pylist()
    shared_n = frequent["n"].to_numpy()
    shared_p = np.array(frequent["log_p"].to_pylist(), np.float64).reshape(-1, languages)

    def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, base = {w: k for k, w in enumerate(shared_words)}, totals.base(shared_n)
        for batch in batches:
            for part in (batch.slice(a, TEXTS) for a in range(0, len(batch), TEXTS)):
                at, times, words, sizes, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [], [], []
                for text in part.column(1).cast(pa.binary()):
                    counts = Counter(_words(text.as_py()))
                    at.append(np.fromiter(map(place.get, counts, repeat(-1)), np.int64, len(counts)))
                    times.append(np.fromiter(counts.values(), np.int64, len(counts)))
                    words += compress(counts, at[-1] < 0)
                    sizes.append(len(counts))
                    lengths.append(counts.total())
                at, times, text = np.concatenate(at), np.concatenate(times), np.repeat(np.arange(len(part)), sizes)
                known = at >= 0
                here, n = text[known], times[known]
                each = lambda x: np.bincount(here, x, len(part)).astype(np.float64)
                log_p = np.stack([each(x) for x in _drawn(shared_p[at[known]], n).T], axis=1)
                log_p += np.array([totals.frame(x) for x in lengths]).reshape(-1, languages)
                rare = pa.StructArray.from_arrays([pa.array(words, pa.binary()), pa.array(times[~known])], ["word", "n"])
                ends = np.cumsum([0, *np.bincount(text[~known], minlength=len(part))])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0), part.column(2), pa.array(lengths, pa.int64()), pa.array(each(n).astype(np.int64)),
                        pa.array(each(base[at[known]] * n)), _lists(log_p),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare),
                    ],
                    ["id", "held_out", "n_words", "n_known", "base", "log_p", "rare"],
                )

    schema = (
        f"id {rows.schema['id'].dataType.simpleString()}, held_out boolean, n_words long, n_known long, base double, "
        "log_p array<double>, rare array<struct<word: binary, n: long>>"
    )
    texts = rows.select("id", "text", "held_out").mapInArrow(score_texts, schema)
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "texts")

    def score_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            times, n = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            log_p = _drawn(_matrix(batch.column(3), languages), times)
            columns = [batch.column(0), *map(pa.array, ((n > 0) * times, totals.base(n) * times, *log_p.T))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "n_known", "base", *(f"p{k}" for k in range(languages))])

    each = texts.select("row", F.explode("rare").alias("r")).select("row", F.col("r.word").alias("word"), F.col("r.n").alias("times"))
    numbers = ["n_known", "base", *(f"p{k}" for k in range(languages))]
    schema = "row long, n_known long, base double, " + ", ".join(f"p{k} double" for k in range(languages))
    rare = each.join(scored, "word").select("row", "times", "n", "log_p").mapInArrow(score_rare, schema)
    rare = rare.groupBy("row").agg(*(F.sum(c).alias(f"rare_{c}") for c in numbers))
    whole = texts.join(rare, "row", "left")
    with_rare = lambda c, own: own + F.coalesce(F.col(f"rare_{c}"), F.lit(0))
    log_p = F.array(*(with_rare(f"p{k}", F.col("log_p")[k]) for k in range(languages)))
    summed = lambda x: F.array_max(x) + F.log(F.aggregate(x, F.lit(0.0), lambda total, y: total + F.exp(y - F.array_max(x))))
    end_known, end = int(totals.texts.sum() > 0), float(totals.base(totals.texts.sum()))
    return whole.withColumn("all_p", log_p).select(
        F.col("id").alias(id), "held_out", (F.col("n_words") + 1).alias("n_tokens"),
        (with_rare("n_known", F.col("n_known")) + end_known).alias("n_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"),
        (with_rare("base", F.col("base")) + end).alias("base_score"),
        (summed(F.col("all_p")) / float(np.log(10))).alias("score"),
    )
