"""Text scores against plain sums over all ways to cut words, on small rows with odd ones among them."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from metricwatch.llm import scoring
from metricwatch.llm.lattice import START, STOP, Lattice, Pieces

SCHEMA = "doc_id long, text string, lang string, row string, n long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _pieces(words):
    """A small made-up vocabulary, two sets of probabilities."""
    known = [b"", *words, *(bytes([b]) for b in range(256))]
    full = Pieces.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 2)
    by_length = {}
    for n in {len(w) for w in known[1:]}:
        hashes, number = zip(*sorted((_hash(w), k) for k, w in enumerate(known) if len(w) == n and k))
        by_length[n] = (np.array(hashes, np.uint64), np.array(number))
    p = np.random.default_rng(3).random((len(known), 2))
    return known, type(full)(by_length, np.log(p / p.sum(0)))


def _hash(piece):
    value = 0
    for byte in piece:
        value = (value * 0x9E3779B97F4A7C15 + byte + 1) % 2**64
    return value


def _cuts(word):
    if not word:
        yield []
    for n in range(1, len(word) + 1):
        yield from ([word[:n], *rest] for rest in _cuts(word[n:]))


def test_word_probability_and_uses_sum_over_all_cuts():
    known, pieces = _pieces([START + b"a", START + b"ab", b"ba", b"abab", b"bb", "é".encode(), START])
    words = [b"a", b"", b"abab", b"bbabab", "éa".encode(), b"\xff", b"zzzz"]
    lattice = Lattice(words, pieces)
    number = {w: k for k, w in reversed(list(enumerate(known)))}
    uses = np.zeros(pieces.log_p.shape)
    for word, got in zip(words, lattice.log_probability()):
        cuts = [[number[p] for p in cut] + [STOP] for cut in _cuts(START + word) if all(p in number for p in cut)]
        each = np.array([np.exp(pieces.log_p[cut].sum(0)) for cut in cuts])
        assert np.allclose(got, np.log(each.sum(0)))
        for cut, share in zip(cuts, each / each.sum(0)):
            np.add.at(uses, cut, share)
    both = Lattice(words * 2, pieces, np.repeat([0, 1], len(words)))
    assert np.allclose(both.uses(), uses)


def _docs():
    """Made-up texts of two languages with words of their own, and odd rows."""
    rnd = random.Random(4)
    parts = {"x": ["ka", "lo", "mi", "ru", "te"], "y": ["an", "ing", "st", "er", "ou"]}
    word = lambda lang: "".join(rnd.choices(parts[lang], k=rnd.randint(1, 3)))
    texts = [(" \n".join(word(lang) for _ in range(150)), lang) for _ in range(120) for lang in "xy"]
    odd = [None, "", " \n\t ", "Ka KA ka", "unseen" * 3000, "é漢 \x00 ka", "ka " * 3000, "ka lo", "ka lo"]
    rows = [(k, t, lang, "r", 1) for k, (t, lang) in enumerate(texts + [(t, None) for t in odd])]
    return rows + [rows[1], rows[1], (None, "ka lo", "x", "r", 1)]


def test_scores_follow_counts_and_beat_them_on_unseen_texts(spark, model, monkeypatch):
    rows = _docs()
    held = lambda id: zlib.crc32(("" if id is None else str(id)).encode()) % 10 == 0
    words = lambda t: [w.translate({k: k + 32 for k in range(65, 91)}) for w in WORD.findall(t or "")]
    count = Counter(w for i, t, *_ in rows if not held(i) for w in [*words(t), " "])
    total = sum(count.values())
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = scoring.text_scores(df, model).collect()
    expected = []
    for i, t, *_ in rows:
        tokens = [*words(t), " "]
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in tokens)
        expected.append((str(i), held(i), len(tokens), sum(count[w] > 0 for w in tokens), total, round(base, 5)))
    assert sorted((str(r[0]), *r[1:5], round(r[5], 5)) for r in got) == sorted(expected)
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)
    unseen = [r for r in got if r.held_out and r.n_tokens == 151]
    assert len(unseen) > 10 and sum(r.score for r in unseen) > sum(r.base_score for r in unseen)

    # The same when nearly all words go through the join with the distributed table.
    monkeypatch.setattr(scoring, "SHARED", 9)
    again = scoring.text_scores(df, model).collect()
    key = lambda r: (str(r.doc_id), r.n_tokens)
    for a, b in zip(sorted(got, key=key), sorted(again, key=key)):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:])


def test_urn_equals_drawing_word_by_word():
    log_p, weight, order = np.log([[0.2], [0.03]]), scoring.REPEATS, [0, 1, 0, 0, 1, 0]
    seen, plain = Counter(), 0.0
    for k, w in enumerate(order):
        plain += math.log((weight * math.exp(log_p[w, 0]) + seen[w]) / (weight + k))
        seen[w] += 1
    totals = scoring.Totals(np.array([1.0]), np.array([10.0]), np.array([3.0]), np.array([0.5]), 3)
    stop = 1.5 / 12
    urn = totals.frame(len(order))[0] - math.log(stop) - len(order) * math.log(1 - stop)
    assert scoring._drawn(log_p, np.array([4, 2])).sum() + urn == pytest.approx(plain)


def test_no_texts_and_no_training_texts(spark, model):
    assert scoring.text_scores(spark.createDataFrame([], SCHEMA), model).count() == 0
    alone = scoring.text_scores(spark.createDataFrame([(None, "one two", None, "r", 1)], SCHEMA), model).first()
    assert (alone.held_out, alone.n_tokens, alone.n_known, alone.train_tokens, alone.base_score) == (True, 3, 0, 0, 0.0)
    assert alone.score < 0
