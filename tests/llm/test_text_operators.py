"""Operators that work on one text at a time, against other implementations of the same rule."""

import base64
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from featureline.llm import bpe, decontaminate, pages, quality
from featureline.llm.queries import vocabulary_path

# made up for the test: contractions, odd white space, several scripts
LETTERS = "ab'sStT re ve  \n\t\r\x0b\x1c\x85\xa0 　é漢字1२½!?’lL<|endoftext|>\U0001f600́​"


@pytest.fixture(scope="module")
def rank_file():
    with open(vocabulary_path(), "rb") as file:
        return file.read()


def _texts(n, size):
    pick = random.Random(5)
    return ["".join(pick.choice(LETTERS) for _ in range(pick.randrange(size))) for _ in range(n)]


def test_encoding_equals_tiktoken(rank_file):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
    other = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in [*_texts(3000, 60), "", " " * 300 + "x", "!" * 500, "a" * 2000, "internationalisation's"]:
        assert bpe.encode_text(rank_file, text).tolist() == other.encode_ordinary(text)


def test_a_word_is_encoded_once_whatever_follows_it(rank_file, monkeypatch):
    encoded, encode = [], bpe.Vocabulary.encode
    monkeypatch.setattr(bpe.Vocabulary, "encode", lambda self, piece: encoded.append(piece) or encode(self, piece))
    bpe._units.cache_clear()
    bpe.encode_text(rank_file, "a zyxwvut, a zyxwvut. a zyxwvut! (a zyxwvut)")
    assert encoded.count(b" zyxwvut") == 1


def test_neighbours_fit_when_merging_them_gives_them_back(rank_file):
    vocabulary = bpe._units(rank_file).vocabulary
    tokens = sorted(vocabulary.ranks)[::97]
    pairs = [(a, b) for a in tokens[::5] for b in tokens[::7]] + [(a, a) for a in tokens]
    assert [vocabulary._fit(p) for p in pairs] == [vocabulary._merged(p[0] + p[1]) == list(p) for p in pairs]


def test_appending_and_editing_equal_a_fresh_encoding(rank_file):
    words = bpe._units(rank_file).vocabulary
    grown = bpe.PrefixEncoding(words, b"unbeliev")
    grown.append(b"ableness")
    assert grown.tokens() == bpe.PrefixEncoding(words, b"unbelievableness").tokens()
    text = b"counterrevolutionaries" * 10
    edited = bpe.PrefixEncoding(words, text)
    assert edited.replace(30, 33, b"xyzzy") < len(text) - 30
    assert edited.tokens() == bpe.PrefixEncoding(words, text[:30] + b"xyzzy" + text[33:]).tokens()


def test_round_trip_keeps_other_columns(spark):
    rows = [(1, "Hello there", "x"), (2, None, None), (3, "", "y"), (3, "漢字 'll", "y")]
    df = spark.createDataFrame(rows, "id int, text string, ids string")
    path = vocabulary_path()
    out = bpe.decode(bpe.encode(df, path), path).collect()
    assert sorted((r.id, bytes(r.decoded).decode()) for r in out) == [(1, "Hello there"), (2, ""), (3, ""), (3, "漢字 'll")]
    with pytest.raises(ValueError, match="already has a column"):
        bpe.encode(df, path, out="ids")


def test_ids_of_a_large_batch_come_in_small_ones(rank_file):
    texts = [f"text {i}" for i in range(1201)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(1201)), "text": texts})
    parts = list(bpe._with_ids(iter([batch, batch.slice(0, 0)]), rank_file, 1, "ids"))
    assert [part.num_rows for part in parts] == [500, 500, 201]
    found = pa.Table.from_batches(parts).to_pydict()
    assert found["id"] == list(range(1201))
    assert found["ids"] == [bpe.encode_text(rank_file, text).tolist() for text in texts]


def test_digests_are_those_of_ids_and_text(spark, rank_file):
    rows = [(1, "Hello there"), (2, None), (3, ""), (4, "漢字 'll " * 50)]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_tokens int")
    found = {r.doc_id: tuple(r)[1:] for r in bpe.digests(df, vocabulary_path()).collect()}
    for i, text in rows:
        ids = bpe.encode_text(rank_file, text).tolist()
        packed = b"".join(x.to_bytes(4, "little") for x in ids)
        assert found[i] == (len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
    assert bpe.digests(df.limit(0), vocabulary_path()).count() == 0


def _edits(item, text):
    row = list(range(len(item) + 1))
    best = row[-1]
    for letter in text:
        new = [0]
        for i, c in enumerate(item):
            new.append(min(row[i] + (c != letter), row[i + 1] + 1, new[i] + 1))
        row, best = new, min(best, new[-1])
    return best


def test_bit_parallel_distance_equals_the_table():
    pick = random.Random(2)
    for _ in range(300):
        item = "".join(pick.choice("abc") for _ in range(pick.randrange(1, 12)))
        text = "".join(pick.choice("abc") for _ in range(pick.randrange(20)))
        assert decontaminate.Pattern(item, 3).find(text)[0] == _edits(item, text)


def test_leaks_within_the_budget_are_found(spark):
    item = "the quick brown fox jumps over the lazy dog while the slow cat sleeps on a warm red mat"
    changed = item.replace("quick", "quack").replace("slow", "slaw").upper()
    docs = [(1, f"before {item} after"), (2, f"x\n{changed}\ty"), (3, "nothing of the kind"), (4, None), (5, ""), (6, item[:40])]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "short"), (10, " ")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.edits) for r in decontaminate.find_leaks(table, bench).collect()) == [(1, 7, 0), (2, 7, 2)]
    assert decontaminate.find_leaks(table, bench.limit(0)).count() == 0


def test_leaks_equal_a_search_at_every_place(spark):
    pick = random.Random(7)  # made-up items: some hold one phrase several times, some are short, some share an id
    phrase = lambda n: " ".join(pick.choice(["red", "tea", "on", "a"]) for _ in range(n))
    items = [(i, phrase(4) + " " + phrase(12) + " " + phrase(4)) for i in range(12)] + [(20, "red tea cup"), (21, "on"), (3, phrase(15)), (4, "tea for two")]
    items += [(30, "the same start " + phrase(14) + " the same start")]
    docs = []
    for i in range(250):
        text = list(pick.choice(items)[1])
        for _ in range(pick.randrange(5)):
            at = pick.randrange(len(text))
            text[at : at + pick.randrange(2)] = pick.choice(["x", "", "e"])
        docs.append((i, phrase(pick.randrange(9)) + pick.choice([" ", "", "s"]) + "".join(text) + pick.choice([" ", "s", ". "]) + phrase(pick.randrange(9))))
    expected = {}
    for doc_id, raw in docs:
        text = decontaminate.normal(raw)
        for item_id, item in items:
            if len(item) < 40:
                edits = 0 if re.search(rf"(?<!\w){re.escape(item)}(?!\w)", text) else None
            else:
                edits = _edits(item, text)
                edits = edits if edits <= int(len(item) * 0.05) else None
            if edits is not None:
                expected[doc_id, item_id] = min(edits, expected.get((doc_id, item_id), edits))
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.edits for r in found.collect()} == expected
    assert len(expected) > 300


def test_quality_tables_learn_a_rule_and_hold_out():
    pick = np.random.default_rng(3)
    values = pick.random((3000, len(quality.FEATURES)))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)  # only the pair tells
    model = quality.fit(values[:2000], labels[:2000])
    assert ((model.score(values[2000:]) > 0.5) == labels[2000:]).mean() > 0.9
    assert np.isfinite(quality.fit(np.empty((0, len(quality.FEATURES))), np.empty(0)).score(quality.measures([None, "", "a b"]))).all()


def test_main_text_leaves_out_what_is_not_the_article():
    page = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>Title &amp; more</h1><p>First <b>bold</b>
    text.<p>Second<br>line &lt;b&gt;.</p><form><p>Sign up</p></form><div class="comments"><p>Nice!</p></div></article>
    <aside>Side</aside><footer>Foot</footer></body></html>"""
    weights = {"word": 3.0, "link": 0.1, "aside": -1.0, "other": -0.5}
    assert pages.main_text(page, weights) == "Title & more\n\nFirst bold text.\n\nSecond line <b>."
    assert pages.main_text(None, weights) == pages.main_text("<p></p>", weights) == ""


def test_main_text_goes_on_behind_a_long_part_left_out():
    advert = f"<div class='ad'><ul>{'<li>Buy this now</li>' * 40}</ul></div>"
    weights = {"word": 3.0, "link": 0.1, "aside": -3.0, "li": -4.0, "ul": -4.0, "div": -4.0, "p": -0.05, "other": -0.5}
    for before, after in (("Short start.", "The rest is longer than that."), ("The first part is the longer one.", "Short end.")):
        page = f"<body><article><p>{before}</p>{advert}<p>{after}</p></article></body>"
        assert pages.main_text(page, weights) == f"{before}\n\n{after}"


@pytest.mark.parametrize("before, after", [
    ('<div class="content has-sidebar">', "</div>"), ('<div class="no-sidebar">', "</div>"), ('<div class="main-content nav-open">', "</div>"),
    ('<section id="related-work">', "</section>"), ('<form id="aspnetForm"><div class="header-wrap">', "</div></form>"), ('<div><svg class="i"/>', "</div>"),
    ('<div><svg><path d="M0 0"/></svg>', "</div>"), ("<div><object>old</object>", "</div>"), ('<div class=wide data-x="a>b">', "</div>"),
])
def test_articles_stay_whatever_the_layout_is_called(before, after):
    menu = '<nav><a href="/">Home</a> <a href="/b">About</a></nav>'
    comments = f'<div id="comments">{"<p>I do not agree with any of this at all.</p>" * 9}</div>'
    page = f"""<body>{menu}{before}<header class="entry-header"><h1>The headline</h1></header>
    <p title="5" tall">First paragraph with a number of words.</p><p>Second one, which has some more.</p>{after}{{}}<footer>Foot</footer></body>"""
    weights = {"word": 3.0, "link": 0.1, "other": -0.5}
    text = "The headline\n\nFirst paragraph with a number of words.\n\nSecond one, which has some more."
    assert pages.main_text(page.format(""), weights) == text
    if "-" not in before or "has-" in before or "no-" in before:  # named after its surroundings, if at all
        assert pages.main_text(page.format(comments), weights) == text


def test_best_run_equals_trying_all_runs():
    pick = random.Random(4)
    weights = {"word": 1.0, "p": -1.3, "li": -2.2, "other": -0.7}
    for _ in range(100):
        parts = [(pick.choice(["p", "li", "td"]), " ".join(f"w{i}x{j}" for j in range(pick.randrange(6)))) for i in range(9)]
        page = "".join(f"<{tag}>{words}</{tag}>" for tag, words in parts)
        scores = [weights.get(kind, -0.7) * pages._size(kind, text) for kind, text, _, _ in pages.tokens(page)]
        best = max((sum(scores[a:b]) for a in range(len(scores)) for b in range(a, len(scores) + 1)), default=0)
        kept = pages.main_text(page, weights).split()
        inside = [i for i, (_, text, _, _) in enumerate(pages.tokens(page)) if text and text.split()[:1] and text.split()[0] in kept]
        assert (sum(scores[inside[0] : inside[-1] + 1]) if inside else 0) == pytest.approx(best)


def test_pages_without_rows(spark):
    table = spark.createDataFrame([], "page_id long, html string, text string")
    assert pages.extract_text(table, pages.learn_weights(table)).count() == 0
