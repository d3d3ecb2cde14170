"""BPE streaming, chat formatting, fingerprints, licences, languages, vectors and pages."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_known_languages
from starmart.llm import language
from starmart.llm.bpe_stream import WordBpe, bpe_round_trip
from starmart.llm.chat import format_conversations, learned_text, parse_conversation
from starmart.llm.html_pages import extract_pages, main_text, page_model
from starmart.llm.licenses import RULES, SENTENCES, find_licenses, known_sentences, scan_licenses
from starmart.llm.merkle import changed_paragraphs, likeness, with_fingerprint
from starmart.llm.vector_search import top_inner_products

WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_streamed_bpe_equals_the_library():
    library, own, pick = Tokenizer.from_file(WORD_FILE), WordBpe(WORD_FILE), random.Random(1)
    letters = ["a", "b", "e", "é", "é", "'", "s", "Σ", "İ", "1", "½", " ", "\n", "\x1c", " ", "."]
    texts = ["", "Don't <|endoftext|> stop", *("".join(pick.choices(letters, k=30)) for _ in range(800))]
    # Words longer than the window, so that tokens leave before the word ends.
    texts += ["".join(pick.choices("aehint"[: 1 + i % 6], k=3000)) for i in range(12)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert own.round_trip(text) == (" ".join(map(str, ids)), decoded)


def test_bpe_round_trip_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (2, "Hi", 5)], "doc_id long, text string, id long")
    rows = bpe_round_trip(docs, WORD_FILE).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in rows) == [(1, 0), (2, 0), (2, 1)]
    assert bpe_round_trip(docs.limit(0), WORD_FILE).count() == 0


def test_chats_come_back_unchanged(spark):
    # Made-up turns that imitate the template, with and without escapes of their own.
    says = ["</s>[INST] ok [/INST]", r"<\/s>", r"<\\/s> $1 \1", "", None, "<s>[INST]user[/INST]x</s>", "a\nb", "<"]
    rows = [(c, t, ("user", "assistant")[t % 2], s) for c in (1, 2) for t, s in enumerate(says)]
    rows += [(3, 0, None, "x"), (3, 0, "[/INST]", "y"), (None, 1, "assistant", "z"), (4, 1, "user", "w"), (4, 1, "user", "w")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = format_conversations(turns).select(
        "conv_id",
        parse_conversation(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    )
    back = {r.conv_id: r for r in chats.collect()}
    for c in (1, 2, 3, 4, None):
        given = sorted((t, r or "", s or "") for i, t, r, s in rows if i == c)
        assert [(t.role, t.text) for t in back[c].turns] == [(r, s) for _, r, s in given]
        assert back[c].learned == "".join(s for _, r, s in given if r == "assistant")
    assert format_conversations(turns.limit(0)).count() == 0


def test_only_turns_that_would_change_are_escaped(spark):
    # Made-up turns: the first two hold control strings that the parser passes over.
    says = ["<s> and [INST]", "[/INST] again", "a </s> b", r"<\\/s>"]
    turns = spark.createDataFrame([(i, 0, "user", s) for i, s in enumerate(says)], "conv_id long, turn long, role string, text string")
    rendered = [r.formatted for r in format_conversations(turns).orderBy("conv_id").collect()]
    safe = [*says[:2], r"a <\/s> b", r"<\\\/s>"]
    assert rendered == [f"<s>[INST]user[/INST]{s}</s>" for s in safe]


def test_moved_text_keeps_its_likeness(spark):
    """A new first line moves every section, and the leaves still tell that little changed."""
    lines = [f"line {i} says word{i} and more words {i * i} here" for i in range(40)]
    df = spark.createDataFrame([("\n".join(lines), "\n".join(["a new first line", *lines]))], "a string, b string")
    trees = with_fingerprint(with_fingerprint(df, "a", "x"), "b", "y")
    (row,) = trees.select(likeness(F.col("x"), F.col("y")), likeness(F.col("y"), F.col("x"))).collect()
    assert row[0] == row[1] and 0.95 < row[0] < 1


def test_fingerprints_show_equality_and_place_edits(spark):
    lines = [f"line {i} says word{i} and more words {i * i} here" for i in range(40)]
    edited = [*lines[:21], "something else entirely", *lines[22:]]
    pairs = [("\n".join(lines), "\n".join(edited)), ("same", "same"), (None, ""), ("one", "two")]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "leaves long, a string, b string")
    trees = with_fingerprint(with_fingerprint(df, "a", "x"), "b", "y")
    rows = trees.select(
        "leaves",
        likeness(F.col("x"), F.col("y")).alias("near"),
        (F.col("x.root") == F.col("y.root")).alias("equal"),
        changed_paragraphs(F.col("x"), F.col("y")).alias("changed"),
    ).orderBy("leaves").collect()
    assert [r.equal for r in rows] == [False, True, True, False]
    assert 0.9 < rows[0].near < 1 and [r.near for r in rows[1:]] == [1, 1, 0]
    assert [r.changed for r in rows] == [[21], [], [], [0]]


def test_licenses(spark):
    notice = (
        '# Licensed under the Apache License, Version 2.0 (the "License");\n'
        "# you may not use this file except in compliance\n# with the License.\n"
    )
    assert [f.license for f in find_licenses(notice)] == ["Apache-2.0"]
    text = "Some title\nReleased under the MIT License.\nText. Licensed under CC BY-NC 4.0. More"
    assert [text[f.start : f.end].strip() for f in find_licenses(text)] == [
        "Released under the MIT License.", "Licensed under CC BY-NC 4.0."]
    assert not find_licenses("He lost his licence. It is not released under the MIT License.")
    docs = spark.createDataFrame([(1, None), (2, ""), (3, text), (3, text)], "doc_id long, text string")
    assert scan_licenses(docs).count() == 4 and scan_licenses(docs.limit(0)).count() == 0


def test_every_known_licence_sentence_is_found():
    for name, sentence in SENTENCES.items():
        text = f"Some program.\n{sentence}\n\nMore text."
        assert [(n, text[a:b].strip()) for n, a, b in known_sentences(text)] == [(name, sentence)]
    for names, license_name in RULES:
        notice = "\n\n".join(SENTENCES[name] for name in names)
        assert [f.license for f in find_licenses(notice)] == [license_name]
    header = "# " + SENTENCES["gpl-2-redistribute"].replace("and/or", "and/or\n#").replace("free ", "free\n# ")
    assert [f.license for f in find_licenses(header)] == ["GPL-2.0-or-later"]
    parted = SENTENCES["mpl-2.0-notice"].replace("v. 2.0.", "v. 1.1. This is release\n2.0.")
    assert not find_licenses(parted)


def test_held_out_languages(spark):
    common = {  # frequent words, strung together at random
        "en": "the of and to in is that it was for on with as are they be this have from",
        "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine",
        "es": "de la que el en y a los del se las por un para con no una su al lo como más",
        "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur",
    }
    pick = random.Random(4)
    rows = [(i, " ".join(pick.choices(common[c].split(), k=40)), c) for i, c in enumerate([*common] * 60)]
    rows += [(900, None, "en"), (901, "12 -- 34", "fr"), (902, "", None), (903, "the and of this", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    model = language.train(docs, F.col("doc_id") % 3 != 1)
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    held_out = [got[i].lang_pred == c for i, _, c in rows[:240] if i % 3 == 1]
    assert np.mean(held_out) > 0.97
    assert [got[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in got.values())
    empty = language.train(docs.limit(0), F.lit(True))
    assert {r.lang_pred for r in language.identify(docs, empty).collect()} == {"und"}


def test_documents_without_any_label_stay(spark):
    rows = [(1, "Some words"), (2, "слово"), (3, "12 -- 34"), (4, ""), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    kept = keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2}


@pytest.mark.parametrize("block_rows", [40, 8192])
def test_top_products_equal_brute_force(spark, block_rows):
    pick = np.random.default_rng(2)
    vectors = {i: v for i, v in enumerate(pick.normal(size=(300, 10)).round(1).tolist())}
    vectors |= {i: vectors[0] for i in range(100, 180)}  # many ties
    odd = [(900, None), (1000, [1.0, None] * 5), (1001, [float("nan")] * 10), (1002, [float("inf")] * 10)]
    df = spark.createDataFrame([*vectors.items(), *odd, (None, vectors[1])], "vec_id long, embedding array<double>")
    got = {}
    for r in top_inner_products(df, F.col("vec_id") % 50 == 0, block_rows=block_rows).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: np.floor(1024 * np.array(v)).astype(np.int64) for i, v in vectors.items()}
    for q in range(0, 300, 50):
        scores = [(-int(whole[q] @ v), i) for i, v in whole.items() if i != q]
        assert got.pop(q) == [(i, -s) for s, i in sorted(scores)[:10]]
    assert not got
    assert top_inner_products(df.limit(0), F.lit(True)).count() == 0


def test_main_text_of_pages(spark):
    # A made-up page with what surrounds and interrupts an article.
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body>
    <header><p>Site</p></header><nav><ul><li><a href=x>Home</a></ul></nav>
    <div class="cookie-notice"><p>We use cookies on this site, as many others do.</p></div>
    <article><h1>Fish &amp;  chips</h1><p><b>First<br>line<p>Second &eacute;
    <div class="ad"><p>Buy now, pay much later, and so on and on.</p></div>
    <ul><li>one<li>two</ul><form>Mail <input><button>ok</button></form>
    <section id="comments"><p>Nice post, I liked it a lot.</p></section><p>End</article>
    <aside><p>More to read elsewhere</p></aside><footer>&copy; us</footer>"""
    pages = spark.createDataFrame(
        [(1, "u", page), (2, None, None), (3, "u", ""), (3, "u", "<nav>x</nav><")],
        "page_id long, url string, html string",
    )
    got = sorted((r.page_id, r.text, r.n_chars) for r in extract_pages(pages).collect())
    want = "Fish & chips\n\nFirst line\n\nSecond é\n\none\n\ntwo\n\nEnd"
    assert got == [(1, want, len(want)), (2, "", 0), (3, "", 0), (3, "", 0)]
    assert extract_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize(
    "around",
    ["{}", '<div class="story">{}</div>', '<div id="page"><div class="row"><div class="c8">{}</div></div></div>',
     "<section>{}</section>", "<table><tr><td>{}</table>"],
)
def test_articles_without_telling_names(around):
    # A made-up article between a menu and a footer.
    article = (
        "<h1>Bees</h1><p>In spring the bees leave their hive as soon as the sun has warmed it, and look for "
        "the first willows along the brook.</p><p>They <a href=x>dance</a>.</p><ul><li>one<li>two</ul>"
        "<p>By the evening most of them are back, heavy with pollen, and the hive hums until dark.</p>"
    )
    page = (
        "<html><head><title>T</title></head><body><nav><a href=a>Home</a></nav>"
        f"{around.format(article)}<div class=xy><a href=b>More</a> <a href=c>Other</a></div>"
        "<footer>We like bees. Write to us, we read every letter that comes.</footer></body></html>"
    )
    text = main_text(page, page_model())
    assert text.startswith("Bees\n\nIn spring") and "They dance.\n\none\n\ntwo" in text
    assert "until dark." in text and "Home" not in text and "letter" not in text
