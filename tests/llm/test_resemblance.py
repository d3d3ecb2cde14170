"""Near-duplicates by MinHash, against all pairs of full shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import minhash
from starmart.llm.hot_keys import join_members
from starmart.llm.minhash import near_duplicates, reachable, whole_groups
from starmart.llm.words import shingle_set, word_hashes


def _shingles(text, k=5):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def _brute_force(rows, percent):
    """Per row the set's size and the smallest id that links reach."""
    sets = [_shingles(text) for _, text in rows]
    root = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and 100 * len(x & y) >= percent * len(x | y):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    smallest = {}
    for (i, _), r in zip(rows, root, strict=True):
        if i is not None:
            smallest[r] = min(i, smallest.get(r, i))
    return sorted(
        ((i, len(s), smallest.get(r)) for (i, _), s, r in zip(rows, sets, root, strict=True)), key=str
    )


def _made_up_corpus():
    """Copies with few and many changed words, one large group of them, and odd rows."""
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(pick.choices(vocabulary, k=pick.randint(3, 150))) for _ in range(40)]
    for source, copies in [(texts[0] + " " + texts[1], 120), (texts[2], 5), (texts[3] * 2, 9)]:
        for _ in range(copies):
            words = source.split()
            for _ in range(pick.randint(0, max(1, len(words) // 15))):
                words[pick.randrange(len(words))] = pick.choice(vocabulary)
            texts.append(" ".join(words))
    texts += [None, None, "", " \n\t", "one", "One", "two words", "É a b c d e", "é a b c d e"]
    texts += ["word " * 30_000, "word " * 7, "same text here"] * 2
    pick.shuffle(texts)
    rows = list(enumerate(texts))
    return rows + [rows[5], rows[5], (None, texts[7]), (None, "nobody else says this at all")]


@pytest.mark.parametrize("blocks", [1_000_000, 2_000])
def test_equals_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(minhash, "_BLOCK_SHINGLES", blocks)
    rows = _made_up_corpus()
    docs = spark.createDataFrame(
        [(i, t, "clash") for i, t in rows], "doc_id long, text string, component_id string"
    ).repartition(5)
    found = near_duplicates(docs, percent=85).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == (
        _brute_force(rows, 85)
    )
    assert all(r.kept == (r.doc_id is not None and r.doc_id == r.component_id) for r in found)


def test_long_lists_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_LONG_LIST", 20)
    rows = _made_up_corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates(docs, percent=70).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == (
        _brute_force(rows, 70)
    )


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).collect() == []


def test_words_are_split_and_compared_as_stated():
    text = "Ab\tcd  ÀB x\nab "
    hashes, places = word_hashes(text)
    assert len(hashes) == 4 and hashes[0] == hashes[3] and len(set(hashes)) == 3
    data = text.encode()
    assert [data[a:b].split()[0] for a, b in zip(places, places[1:])] == data.split()
    assert len(shingle_set("a b c d e f a b c d e", 5)) == 6
    assert len(shingle_set("a b", 5)) == 1 and len(shingle_set(" ", 5)) == 0


def test_search_connects_all_that_is_linked():
    near = np.abs(np.subtract.outer(np.arange(50), np.arange(50))) == 3
    edges = reachable(50, lambda i, rest: near[i][rest])
    assert edges.shape[1] == 47 and all(near[a, b] for a, b in edges.T)


def test_groups_are_never_split_between_tables():
    keys = np.repeat([1, 2, 3, 4, 5], [1, 700, 3, 1, 40])
    table = pa.table({"key": keys, "n": np.arange(len(keys))})
    parts = list(whole_groups(iter(table.to_batches(max_chunksize=64)), ["key"]))
    assert pa.concat_tables(parts)["n"].to_pylist() == list(range(len(keys)))
    seen = [set(p["key"].to_pylist()) for p in parts]
    assert sum(map(len, seen)) == 5


def test_hot_keys_join_like_others(spark):
    members = spark.range(5000).selectExpr("if(id < 3000, 7, id) as key", "id as n")
    groups = spark.range(4000).selectExpr("id as key", "id * 2 as value")
    found = join_members(members, groups, "key")
    assert sorted(found.collect()) == sorted(members.join(groups, "key").collect())
