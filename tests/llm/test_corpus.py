"""Corpus operators against plain versions of what they compute, on small rows with odd ones among them."""

import hashlib
import itertools
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from metricwatch.llm import components, jaccard, linedup, mixing, packing, quality, queries
from metricwatch.llm.storage import likely_in
from metricwatch.llm.text import word_count

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row string, size long, id string"


def _text(start, n):
    return " ".join(f"w{start + k}" for k in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: long, short, empty, null and repeated ones, near copies, shared lines, junk."""
    texts = [
        None, "", " \n\t", "one", "One two", _text(0, 300), _text(0, 300).replace("w150", "x"), _text(0, 300).upper(),
        _text(1000, 5000), "a b c " * 40, "\n".join(["same line here"] * 5 + [_text(50, 60)]), "x y   z\x0bq",
        "# * % " + _text(7, 20), _text(2000, 64), _text(2000, 60),
    ]
    texts += [f"  Shared LINE \n{_text(10_000 + 100 * k, 80)}" for k in range(12)]
    rows = [(k, t, None, [None, "s1", "s2", "é"][k % 4], None, "r", 1, "i") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_ledger_measures_what_a_plain_count_finds(docs, texts):
    got = {r.doc_id: r for r in quality.ledger(docs).collect()}
    for id, text in texts.items():
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        seen = Counter(zip(words, words[1:], words[2:]))
        again = {j for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
                    len(lines) - len(set(lines)), len(again))
        r = got[id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, id


def test_ablation_counts_documents_that_only_one_rule_rejects(docs):
    ledger = quality.ledger(docs)
    mask = quality.policy_mask("v1")
    bits = [r.failed & mask for r in ledger.collect()]
    for r in quality.ablation(ledger, "v1").collect():
        bit = 1 << list(quality.RULES).index(r.rule)
        assert (r.rejected, r.only) == (sum(b & bit > 0 for b in bits), sum(b == bit for b in bits))


def test_keep_good_returns_whole_rows(docs):
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    good = quality.ledger(docs).where(~quality.fails(F.col("failed"), "v1"))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in good.collect())


def _key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate({k: k + 32 for k in range(65, 91)})


def test_shared_lines_go_from_every_document(docs, texts):
    found = Counter(k for t in texts.values() for k in {_key(x) for x in (t or "").split("\n")} - {""})
    for r in linedup.drop_shared_lines(docs).collect():
        lines = (texts[r.doc_id] or "").split("\n")
        kept = [x for x in lines if found[_key(x)] < linedup.MIN_DOCS]
        assert (r.text, r.lines.total, r.lines.dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_line_shard_knows_its_lines_and_no_others():
    import numpy as np

    keys = np.array([int(hashlib.sha256(b"%d" % k).hexdigest()[:16], 16) for k in range(4000)], np.uint64)
    shard = linedup.LineShard.build(keys[:2000], np.arange(1, 2001))
    shard = linedup.LineShard.of_row(shard.row(0))
    assert sorted(shard.places(keys[:2000])) == list(range(2000))
    assert shard.lookup(keys).tolist() == [*range(1, 2001), *[0] * 2000]


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_are_those_of_all_pairs(docs, texts):
    sets, group = {k: _shingles(t) for k, t in texts.items()}, {k: k for k in texts}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if g == old else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in texts}
    assert len(set(group.values())) == len(group) - 3


def test_large_groups_are_cut_into_blocks_and_still_joined(docs, monkeypatch):
    whole = {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs).collect()}
    monkeypatch.setattr(jaccard, "TASK_HASHES", 100)
    assert {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs).collect()} == whole


def test_signature_tree_connects_as_all_pairs_do():
    import numpy as np

    rng = np.random.default_rng(3)
    base = [rng.integers(0, 1 << 63, n).astype(np.uint64) for n in (5, 60, 65, 400, 900)]
    sets = [np.unique(np.where(rng.random(len(b)) < rate, rng.integers(0, 1 << 63, len(b)).astype(np.uint64), b))
            for b in base for rate in np.linspace(0, 0.3, 25)]
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if jaccard.similar(sets[a], sets[b], 80):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    assert jaccard.connect(sets).tolist() == group


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id as a", "id + 1 as b")
    assert {r.component for r in components.components(links).collect()} == {0}


def test_mix_meets_its_targets_and_repeats_itself(docs, texts):
    mixed = mixing.mix(docs, block_words=8)
    rows = mixing.with_targets(mixing.taken_words(mixed), mixed).collect()
    assert sorted(r.id for r in rows) == sorted(texts)
    taken = Counter()
    for r in rows:
        assert r.size == len(WORD.findall(texts[r.id] or "")) and r.taken <= 3 * r.size
        taken[r.source] += r.taken
    for r in rows:
        assert abs(taken[r.source] - r.target) <= 16
    assert abs(sum({r.source: r.target for r in rows}.values()) - sum(r.size for r in rows)) < 1e-6
    again = mixing.mix(docs.repartition(5), block_words=8)
    assert sorted(again.spans.collect()) == sorted(mixed.spans.collect())


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 10), (None, 50)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.targets(mixing.cycled_weights(sizes)).collect()}
    assert got == pytest.approx({"a": 30, "b": 860, "c": 30, None: 150})


def test_packing_places_every_word_once_without_conflicts(docs, texts):
    rows = packing.pack(docs.unionByName(docs), capacity=100).collect()
    assert sum(r.n_words for r in rows) == 2 * sum(len(WORD.findall(t or "")) for t in texts.values())
    bins = {}
    for r in rows:
        bins.setdefault((r.shard, r.bin), []).append(r)
    for held in bins.values():
        held.sort(key=lambda r: (r.offset, r.n_words))
        assert all(a.offset + a.n_words <= b.offset for a, b in zip(held, held[1:]))
        assert held[-1].offset + held[-1].n_words <= 100
        assert len({texts[r.doc_id] for r in held}) == len(held)


def test_packed_near_duplicates_go_to_different_sequences(spark, scratch):
    texts = [_text(0, 300), _text(0, 300).replace("w150", "x"), _text(0, 300).upper(), _text(1000, 200), "", "", None]
    rows = [(k, t, f"s{k}") for k, t in enumerate(texts)] + [(None, "no id", "s"), (0, texts[0], "s0")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    packed = queries.packed_sequences(spark, scratch).collect()
    assert len(packed) == len(rows)
    assert len({(r.shard, r.bin) for r in packed if r.doc_id in (0, 1, 2)}) == 4


def test_copies_of_a_document_reach_the_near_duplicate_stage(spark):
    rows = [(k, "s", f"{_text(0, 50)}\n{_text(50, 50)}") for k in range(12)]
    rows += [(100 + k, "s", f"Shared line\n{_text(1000 * k + 1000, 50)}") for k in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("n_chars", F.length("text"))
    cleaned = corpus_pipeline.drop_shared_lines(spark, docs, "")
    assert {r.text for r in cleaned.collect()} == {rows[0][2]} | {r[2].split("\n")[1] for r in rows[12:]}
    assert corpus_pipeline.drop_near_duplicates(spark, cleaned, "").where("doc_id < 100").count() == 1


def test_every_stage_takes_rows_like_these_and_none(spark, docs):
    for rows in (docs.drop("row", "size", "id"), docs.drop("row", "size", "id").limit(0)):
        columns = rows.columns
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, rows, "")
            out.collect()
            assert out.columns == columns or name == "packing"


def test_whole_pipeline(spark, data_dir):
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert packed.count() > 0


def test_likely_rows_hold_all_wanted_ones(spark):
    wanted = [0, 1, 7, -5, 10**15, 999]
    ids = spark.createDataFrame([(k,) for k in wanted], "id long")
    rows = spark.range(-10, 40_000).unionByName(ids).unionByName(spark.createDataFrame([(None,)], "id long"))
    got = [r.id for r in likely_in(rows, "id", ids).collect()]
    assert set(wanted) <= set(got) and len(got) < 60
    assert likely_in(rows, "id", ids.where("id is null")).count() == 0


def test_words_are_counted_in_time_with_long_white_space(spark):
    text = "one  two" + " " * 1_000_000
    began = time.time()
    assert spark.createDataFrame([(text,), (None,)], "t string").select(word_count(F.col("t"))).collect() == [(2,), (0,)]
    assert time.time() - began < 10
