"""Fingerprints, language identification, page text and bigram scores."""

import math
from collections import Counter

import numpy as np
import pytest

from shelfsight.llm import fingerprints, language_id, ngram_lm
from shelfsight.llm.page_text import extract, main_text

WORDS = {"en": "the of and that with from this which have were".split(), "de": "der und nicht auch eine sich werden über können für".split()}


def _texts(seed, lang, n):
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(WORDS[lang], 30)) for _ in range(n)]


def test_languages_of_texts_not_seen_before(spark):
    rows = [(i, t, lang) for lang in WORDS for i, t in enumerate(_texts(1, lang, 40))] + [(99, None, "en"), (98, "the", None)]
    learned = language_id.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(i, t, lang) for lang in WORDS for i, t in enumerate(_texts(2, lang, 20))] + [(None, "12 !?", "und"), (1, None, "und"), (1, "", "und")]
    docs = spark.createDataFrame(new, "doc_id long, text string, lang_pred string")
    got = language_id.predict(docs, learned).collect()
    assert [r.lang_pred for r in got] == [lang for _, _, lang in new]
    assert all(0 <= r.score <= 1 for r in got) and got[-1].score == 0
    assert language_id.keep_determined(docs, learned).count() == len(new) - 3
    assert language_id.learn(docs.limit(0).withColumnRenamed("lang_pred", "lang")) == {}


def test_window_entropies():
    data = np.random.default_rng(0).integers(97, 110, 500).astype(np.uint8)
    for i, got in enumerate(fingerprints._entropies(data)):
        share = np.unique(data[i : i + 64], return_counts=True)[1] / 64
        assert abs(got + (share * np.log2(share)).sum()) < 1e-9


def test_edited_texts_stay_alike_and_the_next_document_is_the_right_one(spark):
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(list("abcdefgh klmno é"), rng.integers(0, 4_000))) for _ in range(30)] + [None, "", "short"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, part string")
    got = {r.doc_id: r for r in fingerprints.edit_sensitivity(docs).collect()}
    digest = lambda t: fingerprints.as_text(fingerprints.digest(t))
    for i, text in enumerate(t or "" for t in texts):
        third, following = len(text) // 3, texts[i - 1] or ""
        edited = text[: len(text) - third] + following[:third]
        assert (got[i].n_chars, got[i].fingerprint, got[i].edited_fingerprint) == (len(text), digest(text), digest(edited))
    assert np.mean([got[i].near_edited for i in range(30) if len(texts[i]) > 1_000]) > 0.5
    assert np.mean([got[i].near_next for i in range(30)]) < 0.1
    assert fingerprints.edit_sensitivity(docs.limit(0)).count() == 0


def test_bigram_scores_equal_a_direct_count(spark):
    texts = ["a b a b c", "a b d", None, "", "B, c! a", "e"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = ngram_lm.learn_words(docs)
    split = [ngram_lm.words(t or "") for t in texts]
    ones, pairs = Counter(w for t in split for w in t), Counter(p for t in split for p in zip(t, t[1:]))
    total = sum(ones.values())

    def score(words):
        out = math.log(ones[words[0]] / total) if words else 0.0
        for v, w in zip(words, words[1:]):
            out += math.log(pairs[v, w] / ones[v]) if pairs[v, w] else math.log(0.4 * ones[w] / total)
        return out

    for r in ngram_lm.score(docs, model, ngram_lm.count_pairs(docs, model)).collect():
        assert r.n_words == len(split[r.doc_id]) and abs(r.log_score - score(split[r.doc_id])) < 1e-9
    repeated = ngram_lm.count_pairs(docs, model).where("n > 1")
    for r in ngram_lm.score(docs, model, repeated, all_known=True).collect():
        assert r.n_words == len(split[r.doc_id]) and abs(r.log_score - score(split[r.doc_id])) < 1e-9
    unnamed = spark.createDataFrame([(None, "a b d"), (0, "b c"), (None, "c a b")], "doc_id long, text string")
    got = {r.doc_id: r.log_score for r in ngram_lm.score(unnamed, model, ngram_lm.count_pairs(docs, model)).collect()}
    assert abs(got[None] - score(["a", "b", "d"]) - score(["c", "a", "b"])) < 1e-9 and abs(got[0] - score(["b", "c"])) < 1e-9
    none = docs.limit(0)
    empty = ngram_lm.learn_words(none)
    assert ngram_lm.score(none, empty, ngram_lm.count_pairs(none, empty)).count() == 0


@pytest.mark.parametrize("head_pairs", [0, 1, 500_000])
def test_every_word_has_its_own_count_however_small_the_head(spark, monkeypatch, head_pairs):
    monkeypatch.setattr(ngram_lm, "HEAD_PAIRS", head_pairs)
    texts = ["a b a b c", "a b d c b", "c d c d e f", "f", "e g"]
    new = ["a b z y", "g f e", "d c a", "z", "c d e"]
    docs, others = (spark.createDataFrame(list(enumerate(t)), "doc_id long, text string") for t in (texts, new))
    whole, small = ngram_lm.learn_words(docs), ngram_lm.learn_words(docs, head=2)
    assert len(small.head.numbers) <= 2 < len(whole.head.numbers)
    ones = Counter(w for t in texts for w in t.split())
    pairs = Counter(p for t in texts for p in zip(t.split(), t.split()[1:]))
    total = sum(ones.values())
    for rows, frame in ((texts, docs), (new, others)):
        for model in (whole, small):
            for r in ngram_lm.score(frame, model, ngram_lm.count_pairs(docs, model)).collect():
                split = rows[r.doc_id].split()
                want = math.log(max(ones[split[0]], 1) / total)
                for v, w in zip(split, split[1:]):
                    want += math.log(pairs[v, w] / ones[v] if pairs[v, w] else 0.4 * max(ones[w], 1) / total)
                assert r.n_words == len(split) and abs(r.log_score - want) < 1e-9


# An invented page: the article is the post, everything around it is furniture.
PAGE = """<html><head><title>No</title></head><body><div class="site-header"><a href="/">Home</a></div>
<div class="sideBar"><p>Side text, with, many, commas, and more words than most of the others.</p></div>
<div id="content"><h1>Title &amp; more</h1><div class="post"><p>First   paragraph, long enough to count, with <a href="x">a link</a>.
<p>Second one &mdash; also long enough, surely.<ul><li>one<li>two</ul><form><p>Subscribe, now, please, to our letter!</p></form></div>
<div id="comments"><p>I liked this, really, a lot, so much that I wrote a long comment.</p></div></div><footer>&copy;</footer>"""


def test_article_without_furniture(spark):
    want = "Title & more\nFirst paragraph, long enough to count, with a link.\nSecond one — also long enough, surely.\none\ntwo"
    assert main_text(PAGE) == want
    pages = spark.createDataFrame([(1, "u", PAGE, 0), (1, None, None, 0), (None, "v", "", 0), (2, "w", "<div>" * 3_000 + "deep", 0)], "page_id long, url string, html string, text int")
    assert [r.text for r in extract(pages).collect()] == [want, "", "", "deep"]


def test_an_article_inside_marked_wrappers_stays():
    # Invented pages: elements around the whole page bear the names of furniture.
    post = "<h1>A title</h1><p>" + "The article goes on, with some more words. " * 8 + "</p>"
    text = "A title\n" + ("The article goes on, with some more words. " * 8).strip()
    comments = '<div id="comments">' + "<p>A reader says, at some length, what they think of it.</p>" * 30 + "</div>"
    side = '<div class="sidebar"><p>Side text, with, many, commas, and more words.</p></div>'
    for start, end in (('<div class="has-sidebar">', "</div>"), ('<div class="content-sidebar-wrap"><form>', "</form></div>"), ('<div class="comments-open">', "</div>"), ("", "")):
        for inner in (f"<article>{post}</article>", f"<div>{post}</div>"):
            assert main_text(f"<body>{start}{inner}{comments}{side}{end}<p>A line below.</p></body>").removesuffix("\nA line below.") == text
            assert main_text(f"<body>{start}{inner}{end}{comments}{side}</body>") == text
    assert main_text('<p>Short.</p><div class="ad">An advert, of more words than the page has.</div>') == "Short."


def test_numbers_are_no_letters():
    texts = ["½", "² ① 12", "", "_ 3.5 %", "Ⅷ", "ª", "x²", "\U00010107", "\U00010107 \U00010400"]
    assert language_id.text_vectors(texts).any(1).tolist() == [any(c.isalpha() for c in t) for t in texts]


def test_notices_go_and_loose_text_beside_the_article_stays():
    paragraph = "A short article, which has a few words, and no more than that."
    notice = "We use cookies to remember your settings, to count visits, and to show what fits your interests. " * 3
    assert main_text(f"<body><div><p>{paragraph}</p></div><div class='cookie-notice'><p>{notice}</p></div></body>") == paragraph
    page = f"<body><section>Loose words before it. <b>Bold</b> ones too.<div><p>{paragraph}</p><p>{paragraph}</p></div>And <a href='x'>one</a> more sentence after it.</section></body>"
    assert main_text(page).split("\n") == ["Loose words before it. Bold ones too.", paragraph, paragraph, "And one more sentence after it."]
    links = f"<body><section><a>Home</a> | <a>About</a><div><p>{paragraph}</p><p>{paragraph}</p></div></section></body>"
    assert main_text(links) == f"{paragraph}\n{paragraph}"
