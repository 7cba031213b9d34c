"""The probability of words under a vocabulary of pieces, summed over every way to cut them.

A word is a path from its first byte to its last through pieces of the vocabulary. Each piece has a probability,
a path has the product of its pieces', and the word has the sum over all its paths. That sum comes from one forward
pass over the word in log space; with a backward pass, the same numbers tell how often each piece is
used, which is how the probabilities are fitted. Words are processed side by side, many in one pass, and
under several sets of probabilities at once, such as one for each language.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from sentencepiece import SentencePieceProcessor

START = b"\xff"  # before each word; UTF-8 has no such byte, so pieces that begin words stay apart
STOP = 0  # the number of the piece that ends a word
STEP = np.uint64(0x9E3779B97F4A7C15)  # an odd factor for hashes of byte strings


def _hash(piece: bytes) -> int:
    value = 0
    for byte in piece:
        value = (value * int(STEP) + byte + 1) & 0xFFFFFFFFFFFFFFFF
    return value


@dataclass(frozen=True)
class Pieces:
    """Pieces by length, each with its hash and number, and their log probabilities by number and set."""

    by_length: dict[int, tuple[np.ndarray, np.ndarray]]
    log_p: np.ndarray

    @classmethod
    def read(cls, model: str, sets: int = 1) -> Pieces:
        """The vocabulary of a SentencePiece model, and single bytes so that every word has a path.

        A piece's score gives its rank, and its probability is taken to fall with the rank by Zipf's law. So models
        whose scores are log probabilities and those whose scores are an order of merges serve alike.
        """
        source = SentencePieceProcessor(model_file=model)
        plain = [k for k in range(len(source)) if not (source.is_control(k) or source.is_unknown(k) or source.is_byte(k))]
        plain.sort(key=lambda k: (-source.get_score(k), k))
        found = [source.id_to_piece(k).replace("▁", " ").encode().replace(b" ", START) for k in plain]
        pieces = list(dict.fromkeys([b"", *(p for p in found if START not in p[1:]), *(bytes([b]) for b in range(256))]))
        rank = np.arange(1, len(pieces) + 1)
        lengths = np.array([len(p) for p in pieces])
        hashes = np.array([_hash(p) for p in pieces], np.uint64)
        by_length = {}
        for n in np.unique(lengths[1:]).tolist():
            number = np.flatnonzero(lengths == n)
            number = number[np.argsort(hashes[number])]
            by_length[n] = (hashes[number], number)
        return cls(by_length, np.repeat(np.log(1 / rank / (1 / rank).sum())[:, None], sets, axis=1))

    def fitted(self, used: np.ndarray, prior: float) -> Pieces:
        """The same pieces with probabilities from how often they are used, and ``prior`` uses spread as before."""
        uses = used + prior * np.exp(self.log_p)
        return replace(self, log_p=np.log(uses / uses.sum(axis=0)))


class Lattice:
    """All paths through a list of words, each under all sets of probabilities or under its own one in ``sets``."""

    def __init__(self, words: list[bytes], pieces: Pieces, sets: np.ndarray | None = None):
        text = np.frombuffer(b"".join(START + w + b"\0" for w in words), np.uint8).astype(np.uint64)
        lengths = np.array([len(w) + 2 for w in words], np.int64)  # a node before each byte and one at the end
        first = np.cumsum(lengths) - lengths
        self.shape, self.first, self.last = pieces.log_p.shape, first, first + lengths - 1
        depth = np.arange(len(text)) - np.repeat(first, lengths)
        left = np.repeat(self.last, lengths) - np.arange(len(text))
        found, at, hashes = [], np.arange(len(text)), np.zeros(len(text), np.uint64)
        for n in range(1, max(pieces.by_length) + 1):
            inside = left[at] >= n
            at = at[inside]
            hashes = hashes[inside] * STEP + text[at + n - 1] + np.uint64(1)
            if n in pieces.by_length and len(at):
                known, number = pieces.by_length[n]
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[place] == hashes
                found.append(np.stack([at[hit], at[hit] + n, number[place[hit]]]))
        self.start, self.end, self.piece = np.concatenate(found, axis=1)
        self.depth, self.sets = depth, sets
        if sets is None:
            self.log_p, self.stop = pieces.log_p[self.piece], pieces.log_p[STOP]
        else:
            self.edge_set = np.repeat(sets, lengths)[self.start]
            self.log_p, self.stop = pieces.log_p[self.piece, self.edge_set][:, None], pieces.log_p[STOP, sets][:, None]

    def _sums(self, near: np.ndarray, far: np.ndarray, begin: np.ndarray, backward: bool = False) -> np.ndarray:
        """At each node, the log of the summed probability of all paths between it and its word's begin."""
        score = np.full((len(self.depth), self.log_p.shape[1]), -np.inf)
        score[begin] = 0.0
        depth = -self.depth[far] if backward else self.depth[far]
        order = np.argsort(depth * len(self.depth) + far)
        near, far, depth, log_p = near[order], far[order], depth[order], self.log_p[order]
        groups = np.flatnonzero(np.diff(far, prepend=-1))  # pieces that lead to the same node
        levels = np.flatnonzero(np.diff(depth[groups], prepend=np.iinfo(np.int64).min // 2))
        for a, b in zip(levels, [*levels[1:], len(groups)]):
            low, high = groups[a], groups[b] if b < len(groups) else len(far)
            value, at = score[near[low:high]] + log_p[low:high], groups[a:b] - low
            most = np.maximum.reduceat(value, at)
            most[most == -np.inf] = 0.0
            sizes = np.diff(at, append=high - low)
            with np.errstate(divide="ignore"):
                score[far[groups[a:b]]] = most + np.log(np.add.reduceat(np.exp(value - np.repeat(most, sizes, axis=0)), at))
        return score

    def log_probability(self) -> np.ndarray:
        """The natural logarithm of each word's probability, one column for each set."""
        return self._sums(self.start, self.end, self.first)[self.last] + self.stop

    def uses(self) -> np.ndarray:
        """How often each piece is expected in the words of each set."""
        ahead = self._sums(self.start, self.end, self.first)[:, 0]
        behind = self._sums(self.end, self.start, self.last, backward=True)[:, 0]
        whole = np.repeat(ahead[self.last], self.last - self.first + 1)[self.start]
        share = np.exp(ahead[self.start] + self.log_p[:, 0] + behind[self.end] - whole)
        used = np.bincount(self.piece * self.shape[1] + self.edge_set, share, self.shape[0] * self.shape[1]).reshape(self.shape)
        used[STOP] = np.bincount(self.sets, minlength=self.shape[1])
        return used
