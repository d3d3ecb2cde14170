"""SimHash groups and repeated passages against brute force on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from starmart.llm.components import connected_components
from starmart.llm.passages import cut_passages, repeated_passages
from starmart.llm.scratch import Scratch
from starmart.llm.simhash import close_pairs, fingerprint, near_duplicate_classes


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(n)]


def test_components_of_a_path_a_star_and_a_loop(spark):
    path = [(i, i + 1) for i in range(100, 140)]
    star = [(900, i) for i in range(200, 260)]
    edges = spark.createDataFrame([*path, *star, (7, 7), (None, 8)], "a long, b long")
    roots = dict(connected_components(edges, Scratch(spark, "test")).collect())
    assert {roots[i] for i in range(100, 141)} == {100}
    assert {roots[i] for i in [900, *range(200, 260)]} == {200}
    assert roots[7] == 7 and 8 not in roots
    assert connected_components(edges.limit(0), Scratch(spark, "test")).count() == 0


@pytest.mark.parametrize("text", ["", "One", "a b c D", "The same words  the same\nwords again", "é ß"])
def test_fingerprint_by_definition(text):
    tokens = text.encode().lower().split()
    shingles = [b" ".join(tokens[i : i + 4]) for i in range(max(1, len(tokens) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles] if tokens else []
    bits = [sum(h >> b & 1 for h in hashes) * 2 > len(hashes) for b in range(64)]
    assert fingerprint(text, 4) == sum(1 << b for b, one in enumerate(bits) if one)


def test_all_links_within_four_bits_are_found(spark):
    pick = np.random.default_rng(5)
    centres = pick.integers(0, 2**63, 20, dtype=np.uint64)
    fps = {0}
    for centre in centres.tolist():
        for _ in range(60):  # dense groups, more than a small cell holds
            fps.add(centre ^ int(sum(1 << int(b) for b in pick.choice(64, pick.integers(0, 7), False))))
    values = np.array(sorted(fps), dtype=np.uint64)
    rows = [(int(v),) for v in values.view(np.int64)]
    edges = close_pairs(spark.createDataFrame(rows, "fp long"), 4)
    found = dict(connected_components(edges, Scratch(spark, "test")).collect())
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    signed, seen = values.view(np.int64), np.zeros(len(values), dtype=bool)
    for i in range(len(values)):
        if not seen[i]:
            group = near[i]
            while (wider := near[group].any(axis=0)).sum() > group.sum():
                group = wider
            seen |= group
            members = signed[group].tolist()
            assert {found.get(fp, fp) for fp in members} == {min(members)}


def test_near_duplicate_classes(spark):
    long = " ".join(words(1, 400))
    rows = [(5, long), (3, long.upper()), (9, long + " end"), (4, None), (2, " \n"), (8, "other"),
            (8, "other"), (None, "other")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fp string")
    got = sorted((r.doc_id or -1, r.component_id) for r in near_duplicate_classes(docs).collect())
    assert got == [(-1, 8), (2, 2), (3, 3), (4, 2), (5, 3), (8, 8), (8, 8), (9, 3)]
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_passages_are_found_and_cut(spark):
    shared = words(0, 60)
    texts = {i: words(i + 10, 150) for i in range(12)}
    for i in range(6):
        texts[i][20 + 9 * i : 20 + 9 * i] = shared
    heading = "All rights reserved by nobody at all ."  # made up, too short to count
    rows = [(i, f"{heading}\n{' '.join(t)}", i) for i, t in texts.items()]
    rows += [(50, None, 1), (51, "", 1), (52, "é " * 500, 1), (None, " ".join(shared), 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long")
    found = repeated_passages(docs)
    assert {(r.doc_id, r.kept_in) for r in found.collect()} == {(i, 0) for i in range(1, 6)}
    before = {r.doc_id: r.text for r in docs.collect()}
    for row in cut_passages(docs, found).collect():
        if row.doc_id in range(1, 6):
            assert " ".join(shared) not in row.text and len(row.text) < len(before[row.doc_id])
            assert " ".join(texts[row.doc_id][-60:]) in row.text
        else:
            assert row.text == before[row.doc_id]
    assert repeated_passages(docs.limit(0)).count() == 0


def test_passages_stay_with_the_smallest_of_very_large_and_negative_ids(spark):
    shared = " ".join(words(0, 80))
    ids = [-(2**63), -7, 0, 2**62, 2**63 - 1]
    docs = spark.createDataFrame([(i, shared) for i in ids], "doc_id long, text string")
    assert {(r.doc_id, r.kept_in) for r in repeated_passages(docs).collect()} == {
        (i, ids[0]) for i in ids[1:]
    }


def test_copies_are_passages_from_twenty_words_on(spark):
    texts = {n: f" {'  '.join(words(n, n))}\n" for n in (1, 19, 20, 21, 300)}
    rows = [(1000 * copy + n, t) for n, t in texts.items() for copy in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.start, r.end, r.kept_in) for r in repeated_passages(docs).collect()}
    assert found == {(1000 + n, 1, len(texts[n]) - 1, n) for n in (20, 21, 300)}


def test_passages_are_cut_whole_wherever_they_stand(spark):
    texts, gone = {0: words(100, 30)}, {}
    for i in range(1, 60):
        shared = words(i, 20 + i % 45)
        own = [words(200 + i, i % 30), words(300 + i, i % 7 * 5)]
        texts[0] += [*shared, *words(400 + i, 8)]
        texts[i], gone[i] = [*own[0], *shared, *own[1]], (own[0], own[1])
    line = "one short line again".split() * 12  # a made-up text that repeats every four words
    texts[70], texts[71] = [*words(501, 40), *line], [*line, *words(502, 40)]
    gone[71] = ([], words(502, 40))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    left = {r.doc_id: r.text.split() for r in cut_passages(docs, repeated_passages(docs)).collect()}
    assert left == texts | {i: [*a, *b] for i, (a, b) in gone.items()}


def test_near_copies_with_changed_words_are_cut_whole(spark):
    pick, texts, own = random.Random(8), {0: []}, {}
    for i in range(1, 80):
        shared = words(i, 55 + i)
        texts[0] += [*shared, *words(400 + i, 8)]
        near = list(shared)
        # One word replaced, dropped or added; in longer ones a second is replaced near the end.
        at = pick.randrange(5, len(near) - 20)
        near[at : at + (i % 3 > 0)] = ["changed"] * (i % 3 < 2)
        if len(near) > 110:
            near[-12] = "altered"
        texts[i] = [*words(200 + i, 30), *near, *words(300 + i, 30)]
        own[i] = [*words(200 + i, 30), *words(300 + i, 30)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    left = {r.doc_id: r.text.split() for r in cut_passages(docs, repeated_passages(docs)).collect()}
    for i, kept in own.items():
        assert [w for w in left[i] if w not in ("changed", "altered")] == kept


def test_chains_of_near_copies_are_cut_whole(spark):
    first = words(1, 60)
    second = [*first[:15], "changed", *first[16:]]
    third = [*second[:45], "altered", *second[46:]]  # similar to the second, not to the first
    own = {i: words(10 + i, 40) for i in (1, 2, 3)}
    rows = [(i, " ".join([*own[i], *t])) for i, t in enumerate((first, second, third), 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text.split() for r in cut_passages(docs, repeated_passages(docs)).collect()}
    assert left == {1: [*own[1], *first], 2: own[2], 3: own[3]}
