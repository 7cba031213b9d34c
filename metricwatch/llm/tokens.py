"""Token ids in compressed binary files that can be read from any document on.

Documents are dealt to shards of neighbouring ids, one file each. A shard's ids are
compressed by Re-Pair (Larsson and Moffat, 1999): pairs of neighbouring ids that occur often get a symbol of their own,
again and again, many pairs at a time. Pairs never cross from one document into the next. The file holds
the pairs, every symbol's length in ids, the symbols, and where each document begins, so one
document is found and expanded without the rest.
"""

from __future__ import annotations

import io
import os
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metricwatch.llm.storage import ordered_shards, read_whole, stored, write_whole
from metricwatch.session import work_dir

END_ID = 2
SHARD_BYTES = 16 << 20  # text of one file
KNOWN_WORDS = 400_000
TEXTS_A_TIME = 1_000
STOPS = (b".", b",")

PAIRS_A_ROUND = 1 << 14
PLACES_A_TIME = 1 << 20
CELL_BITS = 20
MIN_COUNT = 16  # a pair's own cost is a rule, so rare pairs stay


def joined(pieces: np.ndarray, lengths: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """The picked pieces in a row; ``pieces`` holds all of them end to end, ``lengths`` long each."""
    first, repeats = np.cumsum(lengths) - lengths, lengths[picks]
    shift, total = first[picks] - (np.cumsum(repeats) - repeats), int(repeats.sum())
    kind = np.int32 if max(total, len(pieces)) < 1 << 31 else np.int64
    place = np.repeat(shift.astype(kind), repeats)
    place += np.arange(total, dtype=kind)
    return pieces[place]


# How byte-level tokenizers write the 256 bytes as characters: printable ones as they are, the others from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: b if b in _PRINTABLE else 256 + n for n, b in enumerate(sorted(range(256), key=lambda b: (b in _PRINTABLE, b)))}

PROBE = "It's 3.5% of co-op #7, (Été) naïve_x... über-Größe; 東京 ok?! fin.  a\tb,c d'accord Ünit. été, end"


class WordEncoder:
    """Encodes texts word by word, each distinct word once, and remembers the first KNOWN_WORDS of them.

    For tokenizers that ignore case, give white space no ids, never join text across it,
    cut between a letter or digit and a full stop or comma, and pass words of lower-case letters to their model as
    they are, byte by byte. A word is then encoded without the stop after it, and one of letters by the model alone. Other
    tokenizers are refused, as their ids for PROBE differ.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        whole = self.tokenizer.encode(PROBE, add_special_tokens=False).ids
        if self.encode([PROBE], END_ID)[0].tolist() != [*whole, END_ID]:
            raise ValueError(f"{path} does not encode texts word by word")

    def _new(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of words that aren't known."""
        packed = lambda ids: array("i", ids).tobytes()
        made, other, model = {}, [], self.tokenizer.model
        for word in words:
            if word.isalpha():
                made[word] = packed([t.id for t in model.tokenize(word.decode())])
            elif (text := word.decode()).isalpha() and text.islower() and is_normalized("NFC", text):
                made[word] = packed([t.id for t in model.tokenize(word.decode("latin-1").translate(BYTE_CHARS))])
            else:
                other.append(word)
        for k in range(0, len(other), 10_000):
            part = other[k : k + 10_000]
            encoded = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            made |= zip(part, (packed(e.ids) for e in encoded))
        return made

    def _ids(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, four bytes each: far smaller than lists of numbers."""
        found = list(map(self.known.get, words))
        missing = [k for k, ids in enumerate(found) if ids is None]
        stems = [w[:-1] if w[-1:] in STOPS and w[-2:-1].isalnum() else w for w in (words[k] for k in missing)]
        made = self._new([w for w in dict.fromkeys([*STOPS, *stems]) if w not in self.known])
        self.known |= islice(made.items(), max(0, KNOWN_WORDS - len(self.known)))
        for k, stem in zip(missing, stems):
            ids = made.get(stem) or self.known.get(stem, b"")
            found[k] = ids if len(stem) == len(words[k]) else ids + (made.get(words[k][-1:]) or self.known[words[k][-1:]])
        return found

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by ``end_id``, and the number of ids of each."""
        words = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.large_string())))
        found = words.flatten().dictionary_encode()
        distinct = found.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        pieces = [*self._ids(distinct), np.int32(end_id).tobytes()]
        length = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        flat = np.frombuffer(b"".join(pieces), np.int32)
        bounds, indices = words.offsets.to_numpy(), found.indices.to_numpy()
        del words, found, distinct
        ids, sizes = [], []
        for k in range(0, max(1, len(texts)), TEXTS_A_TIME):  # a part at a time, to save memory
            part = bounds[k : k + TEXTS_A_TIME + 1]
            ends = part[1:] - part[0]
            sequence = np.insert(indices[part[0] : part[-1]], ends, len(pieces) - 1)
            sizes.append(np.diff(np.cumsum(length[sequence])[ends + np.arange(len(ends))], prepend=0))
            ids.append(joined(flat, length, sequence))
        return np.concatenate(ids), np.concatenate(sizes)


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """The encoder that a worker process keeps from one task to the next."""
    return WordEncoder(path)


def cell_of(pairs: np.ndarray) -> np.ndarray:
    """A hash of each pair, below 2 ** CELL_BITS."""
    return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - CELL_BITS)).astype(np.int32)


def _slices(symbols: np.ndarray, places: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places and the pairs that begin there, PLACES_A_TIME at a time to save memory."""
    for k in range(0, len(places), PLACES_A_TIME):
        at = places[k : k + PLACES_A_TIME].astype(np.intp)
        yield at, symbols[at].astype(np.int64) << 32 | symbols[at + 1]


def _counted(symbols: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs at the places, in ascending order, and how often each occurs."""
    found = [np.unique(pairs, return_counts=True) for _, pairs in _slices(symbols, places)]
    if len(found) == 1:
        return found[0]
    pairs, counts = map(np.concatenate, zip(*found))
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[first], np.add.reduceat(counts[order], first)


def _winners(at: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Marks the pairs to replace: of overlapping ones the more frequent, of equal ones every other, from the first on."""
    touch = at[1:] - at[:-1] == 1
    win = np.ones(len(at), bool)
    win[1:] &= ~touch | (own[1:] <= own[:-1])
    win[:-1] &= ~touch | (own[:-1] <= own[1:])
    run = np.flatnonzero(touch & (own[1:] == own[:-1])) + 1  # in runs of one id, all pairs but the first
    begins = np.flatnonzero(np.diff(run, prepend=-2) != 1)
    nth = np.arange(len(run)) - np.repeat(begins, np.diff(begins, append=len(run)))
    win[run[nth % 2 == 0]] = False
    return win


@dataclass
class Grammar:
    """Ids as symbols: those from ``base`` on stand for the pair in ``rules``."""

    base: int
    rules: np.ndarray  # two symbols each, of ids or earlier rules
    lengths: np.ndarray  # ids that each rule stands for
    symbols: np.ndarray
    starts: np.ndarray  # first symbol of each document, and the end

    @classmethod
    def compress(cls, ids: np.ndarray, sizes: np.ndarray) -> Grammar:
        """Compress documents of the given sizes."""
        base = int(ids.max()) + 1 if len(ids) else 0
        symbols, closes, rules = ids.astype(np.int32), np.zeros(len(ids), bool), []
        closes[np.cumsum(sizes) - 1] = True
        known = base
        # A pair that is rare stays rare, so after the first round only new and frequent pairs are counted.
        kind = np.int32 if len(ids) < 1 << 31 else np.int64
        places = np.flatnonzero(~closes).astype(kind)
        while len(places):
            found, counts = _counted(symbols, places)
            often = np.flatnonzero(counts >= MIN_COUNT)
            if not len(often):
                break
            chosen = found[often[np.argsort(-counts[often], kind="stable")[:PAIRS_A_ROUND]]]
            # Looking pairs up by hash is fast. A rare pair may pass for a frequent one, which costs time only.
            maybe = np.zeros(1 << CELL_BITS, bool)
            maybe[cell_of(found[often])] = True
            # Of chosen pairs with one hash the most frequent is replaced now, the others in the next round.
            table = np.zeros(1 << CELL_BITS, np.int32)
            table[cell_of(chosen[::-1])] = np.arange(len(chosen), dtype=np.int32)[::-1]
            again, hits = np.zeros(len(symbols), bool), []
            for at, pairs in _slices(symbols, places):
                cell = cell_of(pairs)
                again[at] = maybe[cell]
                own = table[cell]
                hit = np.flatnonzero(chosen[own] == pairs)
                hits.append((at[hit].astype(kind), own[hit]))
            at, own = map(np.concatenate, zip(*hits))
            del places, found, counts, hits, pairs, cell
            win = _winners(at, own)
            at, own = at[win], own[win]
            symbols[at] = known + own
            closes[at] = closes[at + 1]
            again[at] = False
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            del at, own, win
            symbols, closes, again = symbols[keep], closes[keep], again[keep]
            made = symbols >= known
            again |= made
            again[:-1] |= made[1:]
            places = np.flatnonzero(again & ~closes).astype(kind)
            rules.append(np.stack([chosen >> 32, chosen & 0xFFFFFFFF], axis=1))
            known += len(chosen)
        rules = np.concatenate(rules) if rules else np.zeros((0, 2), np.int64)
        lengths = np.ones(known, np.int64)
        for k, (a, b) in enumerate(rules.tolist(), base):
            lengths[k] = lengths[a] + lengths[b]
        starts = np.concatenate([[0], np.flatnonzero(closes) + 1])
        return cls(base, rules, lengths[base:], symbols, starts)

    def expand(self, first: int, last: int) -> np.ndarray:
        """The ids of documents first to last, the last one left out."""
        symbols = self.symbols[self.starts[first] : self.starts[last]].astype(np.int64)
        lengths = np.concatenate([np.ones(self.base, np.int64), self.lengths])
        return joined(np.concatenate([np.arange(self.base), self._spelled()]), lengths, symbols).astype("<u4")

    def _spelled(self) -> np.ndarray:
        """The ids that each rule stands for, end to end."""
        symbols = np.arange(self.base, self.base + len(self.rules))
        while (made := symbols >= self.base).any():
            width = np.where(made, 2, 1)
            place = np.cumsum(width) - width
            out = np.empty(int(width.sum()), np.int64)
            out[place[~made]] = symbols[~made]
            pair = self.rules[symbols[made] - self.base]
            out[place[made]], out[place[made] + 1] = pair[:, 0], pair[:, 1]
            symbols = out
        return symbols

    def sizes(self) -> np.ndarray:
        """The number of ids of each document, from the stored lengths alone."""
        length = np.ones(len(self.symbols), np.int64)
        made = self.symbols >= self.base
        length[made] = self.lengths[self.symbols[made] - self.base]
        return np.add.reduceat(length, self.starts[:-1]) if len(length) else length

    def to_bytes(self, docs: np.ndarray) -> bytes:
        out = io.BytesIO()
        np.savez(out, docs=docs, base=self.base, rules=self.rules.astype("<u4"), lengths=self.lengths.astype("<u4"),
                 symbols=self.symbols.astype("<u4"), starts=self.starts)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[np.ndarray, Grammar]:
        """The documents' ids and their grammar."""
        held = np.load(io.BytesIO(data))
        return held["docs"], cls(int(held["base"]), held["rules"], held["lengths"], held["symbols"], held["starts"])


def write_tokens(
    docs: DataFrame, tokenizer: str, end_id: int = END_ID, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write every text's ids in ascending order of document ids; returns the manifest: shard, file, n_docs, n_tokens.

    A null text is an empty one and has the end id alone. Repeated rows are written each. Rows need an id.
    ``tokenizer`` is a file that every worker can read.
    """
    slim = docs.where(F.col(id).isNotNull()).select(
        F.col(id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    folder = work_dir(docs.sparkSession, "token-ids")

    def write(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "text"])
        shard, docs_ = int(group["shard"].iloc[0]), group["id"].to_numpy(np.int64)
        ids, sizes = _encoder(tokenizer).encode(group.pop("text").tolist(), end_id)
        file = write_whole(folder, f"{shard:07d}.ids", Grammar.compress(ids, sizes).to_bytes(docs_))
        return pd.DataFrame({"shard": [shard], "file": [file], "n_docs": [len(docs_)], "n_tokens": [len(ids)]})

    shards = ordered_shards(slim, "id", F.octet_length("text"), SHARD_BYTES)
    written = shards.groupBy("shard").applyInPandas(write, "shard long, file string, n_docs long, n_tokens long")
    return stored(written, "token-manifest")


def read_tokens(manifest: DataFrame) -> DataFrame:
    """Per document of the listed files: id, start (ids before it in all files), n_tokens, and ids_crc32."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            for file, start in zip(table["file"], table["before"]):
                docs, grammar = Grammar.from_bytes(read_whole(file))
                sizes = grammar.sizes()
                ids = grammar.expand(0, len(docs))
                ends = np.cumsum(sizes)
                yield pd.DataFrame({
                    "id": docs, "start": start + ends - sizes, "n_tokens": sizes,
                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(ends - sizes, ends)],
                })

    files = placed.repartition(max(1, manifest.count()), "file")
    return files.mapInPandas(read, "id long, start long, n_tokens long, ids_crc32 long")
