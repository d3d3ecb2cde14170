"""The whole way from documents to packed sequences on a small made-up corpus with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"
ENGLISH = "the of and to in is that for it was on are with they have this from had but some what there we can".split()
GERMAN = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden".split()


def _text(words, seed, length=120):
    return " ".join(random.Random(seed).choices(words, k=length))


def _run(spark, folder, rows):
    table = [(i, t, lang, "made up", len(t or "")) for i, t, lang in rows]
    spark.createDataFrame(table, COLUMNS).coalesce(1).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, folder).collect()


@pytest.mark.parametrize("labelled", [True, False])
def test_only_unreadable_and_repeated_texts_go(spark, scratch_dir, labelled):
    clean = [(i, _text((ENGLISH, GERMAN)[i % 2], i), ("en", "de")[i % 2]) for i in range(40)]
    odd = [
        (None, _text(ENGLISH, 100), "en"),  # without an id
        (3, _text(GERMAN, 101), None),  # another text under a known id
        (50, clean[0][1], "en"),  # a copy
        (51, clean[0][1].upper(), None),
        (52, None, "en"),
        (53, "", None),
        (54, "12 34 !", "en"),
    ]
    rows = clean + odd if labelled else [(i, t, None) for i, t, _ in clean + odd]
    pieces = _run(spark, scratch_dir, rows)
    kept = sorted((p.doc_id is None, p.doc_id) for p in pieces if p.start == 0)
    assert kept == sorted([*((False, i) for i in range(40)), (False, 3), (True, None)])
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 2048


def test_an_empty_corpus_gives_no_sequences(spark, scratch_dir):
    assert _run(spark, scratch_dir, []) == []


def test_missing_labels_are_filled_and_passages_cut(spark):
    shared = _text(ENGLISH, 7, 60)
    rows = [(i, _text((ENGLISH, GERMAN)[i % 2], i), ("en", "de")[i % 2]) for i in range(40)]
    rows += [(60, f"{_text(GERMAN, 200)} {shared}", None), (60, f"{_text(ENGLISH, 201)} {shared}", None)]
    docs = spark.createDataFrame([(i, t, lang, "made up", 0) for i, t, lang in rows], COLUMNS)
    named = corpus_pipeline.keep_known_languages(spark, docs, "").where("doc_id = 60")
    assert [r.lang for r in named.orderBy("lang").collect()] == ["de", "en"]
    cut = corpus_pipeline.cut_repeated_passages(spark, docs.coalesce(1), "").where("doc_id = 60").collect()
    assert sorted(shared in r.text for r in cut) == [False, True]
    assert all(r.n_chars == len(r.text) for r in cut)


def test_the_language_of_a_text_is_judged_once(spark):
    rows = [(i, _text((ENGLISH, GERMAN)[i % 2], i), ("en", "de")[i % 2], "made up", 0) for i in range(20)]
    known = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert known._jdf.queryExecution().executedPlan().toString().count("EvalPython") == 1
    assert known.count() == 20
