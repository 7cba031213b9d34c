"""Archives, token files, vector search, page texts and surrogates, on small made-up rows with odd ones among them."""

import random
import time
import tracemalloc
import hashlib
import itertools
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from metricwatch.llm import extraction, neighbours, storage, surrogates, tokens, warc

TREE = extraction.learn()
PAGES = "page_id long, url string, html string, file string"


@pytest.fixture(scope="module")
def pages(spark):
    long = "<p>ä " + "text " * 60
    rows = [(9, "http://a/x y\r\n", long), (2, None, long), (-3, "http://b", None), (4, "u", ""), (5, "u", "short"),
            (6, "u", "short"), (1 << 60, "u", long), (7, "u", "<p>other " * 5000)]
    return spark.createDataFrame([(*r, "f") for r in rows], PAGES).repartition(3)


def test_archives_give_every_page_back(pages, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_BYTES", 500)
    monkeypatch.setattr(warc, "FILE_BYTES", 300)
    html = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    manifest = warc.write_archives(pages)
    got = {r.page: r for r in warc.read_archives(manifest).collect()}
    assert got.keys() == html.keys() and manifest.count() > 2
    for id, payload in html.items():
        same = min(k for k, v in html.items() if v == payload) if len(payload) >= 100 else id
        r = got[id]
        assert (r.size, r.digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if same == id else ("revisit", same))
        assert same != id or bytes(r.payload) == payload
    again = warc.write_archives(pages.repartition(2))
    listed = lambda m: sorted((os.path.basename(r.file), r.sha256) for r in m.collect())
    assert listed(again) == listed(manifest)


def test_no_pages_make_no_archives(pages):
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_token_files_hold_what_the_tokenizer_gives(spark, monkeypatch):
    monkeypatch.setattr(tokens, "SHARD_BYTES", 20_000)
    texts = [None, "", "  ", "Ärger, isn't it? 123", "the same words again " * 800, "x y <|endoftext|> z"]
    texts += ["One. Two, 3. one.. É. é, (x). a.b.\x0bEnd.", "It's. '. ., . don't, \x1f.\u00a0x. İ. Σας."]
    texts += [f"doc {k} of many, the same words again" for k in range(200)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(7 * k - 5, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, id int")
    got = sorted(tokens.read_tokens(tokens.write_tokens(docs.repartition(4), path)).collect())
    start, plain = 0, Tokenizer.from_file(path)
    for k, (text, row) in enumerate(zip(texts, got, strict=True)):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (7 * k - 5, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_grammar_expands_single_documents_and_saves_space():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 400, 300)
    ids = np.tile(rng.integers(0, 50, 997), 100)[: sizes.sum()]
    ids[:50] = 7  # a run of one id
    docs, grammar = tokens.Grammar.from_bytes(tokens.Grammar.compress(ids, sizes).to_bytes(np.arange(300)))
    ends = np.cumsum(sizes)
    assert grammar.sizes().tolist() == sizes.tolist() and len(grammar.symbols) < len(ids) / 3
    for k in (0, 5, 299):
        assert grammar.expand(k, k + 1).tolist() == ids[ends[k] - sizes[k] : ends[k]].tolist()


def test_long_repeated_passages_become_one_symbol():
    passage, run = np.arange(1000), np.full(5000, 7)
    ids = np.concatenate([*[passage] * 20, run])
    grammar = tokens.Grammar.compress(ids, np.array([1000] * 20 + [5000]))
    assert np.diff(grammar.starts).tolist()[:20] == [1] * 20 and len(grammar.symbols) < 20 + 2 * tokens.MIN_COUNT
    assert grammar.expand(0, 21).tolist() == ids.tolist()


def test_compressing_takes_little_memory_besides_the_ids():
    rng = np.random.default_rng(2)
    sizes = np.full(6000, 1000)
    ids = (rng.pareto(1, sizes.sum()) * 20 % 50_000).astype(np.int32)
    tracemalloc.start()
    try:
        grammar = tokens.Grammar.compress(ids, sizes)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 40 * len(ids)
    assert grammar.expand(2999, 3001).tolist() == ids[2_999_000:3_001_000].tolist()


def test_nearest_finds_what_brute_force_finds(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(3000, 16)) + 3 * rng.normal(size=(10, 16))[rng.integers(0, 10, 3000)]
    data[50:90] = data[49]
    rows = [(k, x.tolist(), 1.0) for k, x in enumerate(data)]
    rows += [(9000, None, 1.0), (9020, [0.0] * 16, 1.0), (9040, [float("nan")] * 16, 1.0), (9060, [None] * 16, 1.0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double")
    got = {}
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert len(got) == 150
    hits = 0
    for query, found in got.items():
        score = (data * data[query]).sum(axis=1)
        assert [s for _, s in found] == pytest.approx([score[k] for k, _ in found], rel=1e-12)
        assert found == sorted(found, key=lambda x: (-x[1], x[0]))
        score[query] = -np.inf
        hits += len({k for k, _ in found} & set(np.argsort(-score, kind="stable")[:20].tolist()))
    assert hits / (20 * len(got)) >= 0.9
    assert neighbours.nearest(table.limit(0), table).count() == 0


PAGE = """<html><head><title>No</title><style>p{}</style><script>var t="<p>No</p>";</script></head><body class="x-sidebar">
<header><h1>No site</h1></header><nav><ul><li><a href=/>No</a><li><a href=/>No</a></ul></nav>
<div class="cookie-notice">No, we use cookies and say so at some length, more than ten words of it.</div>
<div id=main><article><header><h1>Yes &amp; title</h1></header><p>Yes  first\n<b>bold</b> one<br>line.<p>Yes, unclosed.
<div class=ad>No advert</div><p>Yes</p><ul class="related"><li><a href=/>No, read this</a></ul></article>
<section class="comments"><article class="comment"><p>No, a reader says something long about the article above.</p>
</article></section></div><aside><p>No sidebar</p></aside><form>No <input></form><footer>No &copy;</footer>"""


def test_main_text_leaves_out_what_surrounds_an_article(spark):
    """The page is made up."""
    pages = spark.createDataFrame([(1, PAGE, "a"), (2, None, "b"), (3, "", "c"), (4, "<p", "d")], "page_id int, html string, text string")
    got = {r.page_id: r.main_text for r in extraction.main_text(pages).collect()}
    assert got[1] == "Yes & title\nYes first bold one line.\nYes, unclosed.\nYes"
    assert got[2] == got[3] == ""


def _main(html):
    return extraction.main_blocks(html, TREE)


@pytest.mark.parametrize("names", ["content-sidebar-wrap", "layout has-sidebar", "has-comments", "nav-open site"])
def test_wrappers_named_after_what_is_beside_an_article_do_not_hide_it(names):
    """The pages are made up."""
    beside = "<nav>No</nav><div class=comments><article>No</article></div><div class=related-posts><article>No</article></div><p>No"
    for page in ("<main><article><p>Yes</article></main>", "<article><p>Yes</article>", "<main><p>Yes</main>"):
        assert _main(f"<body><div class='{names}'>{page}{beside}</div>") == ["Yes"]
    assert _main("<div class=sidebar><aside><article>No</article></aside></div>") == []


@pytest.mark.parametrize("start", ["<body><article>", "<article>", "<noscript><p>No</p></noscript><body><article>", "</head><body><article>"])
def test_a_head_may_lack_its_end_tag(start):
    assert _main(f"<html><head><title>No</title><meta name=a>{start}<p>Yes") == ["Yes"]


def test_an_article_keeps_links_and_parts_with_odd_names():
    """The page is made up."""
    page = """<nav><a>No</a></nav><article><h1>Yes</h1><p><a>Yes, a paragraph that is one link</a><ul><li><a>Yes, a source</a><li><a>Yes</a></ul>
    <p id=search>Yes<div class="share-price">Yes, up 5%</div><figure class=widget><figcaption>Yes</figcaption></figure>
    <div class="share-buttons"><a>No</a></div><div class="ad-slot-2">No</div><p>Yes</article><footer><p>No<p>""" + "No " * 30
    got = _main(page)
    assert len(got) == 8 and all(text.startswith("Yes") for text in got)


def test_pages_without_an_article_are_judged_by_their_text():
    """The pages are made up. Here the markup says nothing, and long text in a box with a doubtful name is kept."""
    long = "Yes " * 40
    assert len(_main(f"<h1>Yes</h1><p>{long}<p>Yes.<p>{long}<p>Yes.<p>{long}<div><a>No</a> <a>No</a></div>")) == 6
    assert _main("<h1>Closed</h1><p>The office is closed on Monday.") == ["Closed", "The office is closed on Monday."]
    assert len(_main(f"<p>{long}<div class=widget>{long * 2}</div><div class=widget>No</div>")) == 2


def test_blocks_of_unseen_pages_are_told_apart():
    """Accuracy on made-up pages that the tree has not learnt from: + is main text, - is not."""
    rnd, right, total = random.Random(3), 0, 0
    text = lambda sign, low, high: f"{sign} " * rnd.randint(low, high)
    for k in range(300):
        links = "".join(f"<li><a>{text('-', 1, 4)}</a>" for _ in range(rnd.randint(2, 8)))
        body = f"<h1>{text('+', 2, 12)}</h1>" + "".join(f"<p>{text('+', 3, 150)}" for _ in range(rnd.randint(2, 9)))
        if k % 3:
            tag = rnd.choice(["article", "main"])
            aside = f"<div class={rnd.choice(['ad', 'sidebar', 'promo'])}>{text('-', 2, 20)}</div>"
            body = f"<{tag}>{body}{aside}<p>{text('+', 1, 60)}</{tag}><div>{text('-', 1, 30)}</div>"
        page = f"<ul>{links}</ul>{body}<footer>{text('-', 3, 80)}</footer>"
        blocks, kept = extraction.page_blocks(page), _main(page)
        found = [b.text[0] for b in blocks]
        wrong = sum(t[0] == "-" for t in kept) + found.count("+") - sum(t[0] == "+" for t in kept)
        right, total = right + len(blocks) - wrong, total + len(blocks)
    assert right / total > 0.97


@pytest.mark.parametrize("odd", ["<a ", "</a ", "<!-- ", "<!-- > ", "<![ ", "<![CDATA[ > ", '<a b="', "<a b='>", "<div>", "<? ", "</"])
def test_broken_markup_takes_linear_time_and_hides_nothing_before_it(odd):
    """The pages are made up."""
    start = time.process_time()
    assert _main("<article><p>Yes</p>" + odd * 50_000)[0] == "Yes"
    assert time.process_time() - start < 10


def test_comments_and_scripts_are_no_text():
    page = "<article><p>Yes<!-- <p>No --><script>t = '<!--';</script> and<style>p{}</style> yes<!--[if IE]> No <![endif]--><![endif]> too<!-->!"
    assert _main(page) == ["Yes and yes too!"]


def test_no_pages_give_no_texts(spark):
    assert extraction.main_text(spark.createDataFrame([], "page_id int, html string")).collect() == []


def test_surrogates_are_of_the_same_kind_and_distinct(spark):
    """All persons, numbers and tokens are made up."""
    text = ("Dear Mrs. Anna Smith, Herr Bauer calls +1 (017) 555-7713, pays with 4242 4242 4242 4242, writes to ann@mail.example.com "
            "from 10.20.30.4, token = \"" + "0f" * 20 + "\".")
    many = [(k, f"from 1.1.1.{k % 9 + 1} and 2.2.2.{k % 9 + 1}", "x") for k in range(2, 30)]
    docs = spark.createDataFrame([(0, text, "x"), (1, "Nothing here, in 2024, at 10:30.", "x"), (None, "1.1.1.1", "x"), (99, None, "x"), *many],
                                 "doc_id long, text string, value string")
    rows = surrogates.replace_personal(docs, b"key").collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == docs.count() and got[99].text is None and got[1].text == "Nothing here, in 2024, at 10:30."
    before, after = list(surrogates.find(text)), list(surrogates.find(got[0].text))
    assert [k for *_, k, _ in before] == [k for *_, k, _ in after] and got[0].replaced == len(before) == 7
    assert not {v for *_, v in before} & {v for *_, v in after}
    pairs = {(a[3], b[3]) for r in many for a, b in zip(surrogates.find(r[1]), surrogates.find(got[r[0]].text), strict=True)}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs}) == 18


@pytest.mark.parametrize("phone", ["415-555-0132", "415.555.0132", "030 1234567", "030/1234567", "555-0132", "1-800-555-0199",
                                   "06 12 34 56 78", "020 7946 0958", "612 345 678", "98765 43210"])
def test_phone_numbers_need_no_brackets_or_plus(phone):
    """The numbers are made up."""
    assert [(k, v) for *_, k, v in surrogates.find(f"In 2024 {phone}, since 2024-05-12.")] == [("phone", phone)]
    made = surrogates.surrogate("phone", phone, b"key")
    assert made != phone and [(k, v) for *_, k, v in surrogates.find(made)] == [("phone", made)]


def test_dates_ranges_and_quantities_are_no_phone_numbers():
    text = ("2024-05-12 10:30, 12.05.2024, 12 05 2024, 1990-1995, 1000-2000, 500-1500, 12 500 000, 1.234.567, 3.14159265, "
            "10 20 30 40 50, 2016/679, 10.0.19045")
    assert not list(surrogates.find(text))


def test_names_are_replaced_wherever_they_stand(spark):
    """All persons are made up."""
    texts = ["Mr John Smith called. Smith said so, and JOHN SMITH left. Blacksmith.", "Prof. Dr. Weiß, Miss Marple. Weiß and Marple.",
             "Доктор Петров пришёл. Петров сказал.", "Mrs Emma Smith. Smith.", "Ask the Dr. The end. The house."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_personal(docs, b"key").collect()}
    for real in ("John", "JOHN", "Smith", "SMITH", "Weiß", "Marple", "Петров", "Emma"):
        assert not any(real in text for text in got.values())
    given, family = got[0].split()[1:3]
    assert got[0] == f"Mr {given} {family} called. {family} said so, and {given.upper()} {family.upper()} left. Blacksmith."
    assert got[3].split()[2:] == [f"{family}.", f"{family}."] and got[3].split()[1] != given
    assert got[4] == texts[4]


def test_ordered_shards_keep_the_order_of_keys(spark):
    from pyspark.sql import functions as F

    rows = spark.range(5000).select((F.col("id") * 3).alias("id"))
    shards = [r.shard for r in storage.ordered_shards(rows.repartition(5), "id", F.lit(1), 500).orderBy("id").collect()]
    assert shards == sorted(shards) and 8 <= len(set(shards)) <= 11


def test_surrogates_end_where_a_corpus_holds_every_value_of_a_format(spark):
    """All addresses of four digits from 1 to 9, made up for the test, leave none of that format for surrogates."""
    every = [".".join(d) for d in itertools.product("123456789", repeat=4)]
    docs = spark.createDataFrame([(1, " and ".join(every)), (2, "at 1.2.3.4")], "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal(docs, b"key").collect()}
    made = got[1].text.split(" and ")
    assert got[1].replaced == len(every) == len(set(made)) and not set(made) & set(every)
    assert got[2].text == f"at {made[every.index('1.2.3.4')]}"
