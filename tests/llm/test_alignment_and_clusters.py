"""Tokenizer alignment and centroid clusters, against plain versions of their definitions."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from starmart.llm import alignment
from starmart.llm.alignment import align_tokenizers
from starmart.llm.centroids import cluster_vectors
from starmart.llm.token_ids import byte_alphabet

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _aligned(text, a_model, b_model):
    """Token counts, links and groups of one text; None without tokens."""
    byte_of = byte_alphabet()
    if not text:
        return None
    a = a_model.encode(f" {text}", add_special_tokens=False)
    a_bytes = [bytes(byte_of[c] for c in token) for token in a.tokens]
    b = b_model.encode(text)
    b_bytes = [
        bytes([int(b_model.id_to_piece(i)[3:5], 16)])
        if b_model.is_byte(i)
        else b_model.id_to_piece(i).replace("▁", " ").encode()
        for i in b
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return None
    a_ends, b_ends, n = {}, {}, 0
    for k, token in enumerate(a_bytes):
        a_ends[n := n + len(token)] = k + 1
    n = 0
    for k, token in enumerate(b_bytes):
        b_ends[n := n + len(token)] = k + 1
    links, groups, i, j = [], [], 0, 0
    for end in sorted(a_ends.keys() & b_ends.keys()):
        left, right = a.ids[i : a_ends[end]], b[j : b_ends[end]]
        groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
        links.append((left[-1], right[-1]))
        i, j = a_ends[end], b_ends[end]
    return len(a.ids), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()


def test_alignment_equals_the_definition(spark, monkeypatch):
    pick = random.Random(4)
    texts = [None, "", " ", "\n", "a▁b", "<|endoftext|> <s> x", "tab\there  two\n\n and \x00 zero"]
    texts += ["".join(pick.choices("abE st 12\n\t .é中😀▁", k=60)) for _ in range(150)]
    texts += [" ".join(pick.choices("hello worldwide tokenizers unhappiness 2024 naïve".split(), k=40))] * 3
    texts += ["long " * 20_000, "x" * 5_000]
    library, pieces = Tokenizer.from_file(BPE), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    library.encode_special_tokens = True
    plain = [_aligned(t, library, pieces) for t in texts]
    counts = Counter(link for p in plain if p for link in p[2])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    expected = {}
    for i, p in enumerate(plain):
        links = p[2] if p else []
        expected[i] = (
            *(p[:2] if p else (0, 0)),
            len(links),
            len(links),
            sum(counts[link] == best[link[1]] for link in links),
            sum(counts[link] for link in links),
            p[3] if p else "",
        )
    docs = spark.createDataFrame(
        [(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_a int"
    ).repartition(3)
    for hot_share in (50_000, 20):  # with and without pairs that are joined
        monkeypatch.setattr(alignment, "_HOT_SHARE", hot_share)
        found = align_tokenizers(docs, BPE, PIECES).collect()
        assert {r.doc_id: tuple(r)[1:] for r in found} == expected


def test_alignment_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokenizers(docs, BPE, PIECES).collect() == []


def _clusters(rows, k, dimensions, rounds=3, scale=64):
    kept = [
        (i, [math.floor(scale * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, vs in groups.items():
            centroids[n] = [sum(column) // len(vs) for column in zip(*vs)]
    placed = [(i, *nearest(v)[::-1]) for i, v in kept]
    return sorted(
        (
            i,
            n,
            d,
            sum(p[2] for p in placed if p[1] == n),
            sum(p[2] for p in placed),
            hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest(),
        )
        for i, n, d in placed
    )


def test_clusters_equal_the_definition(spark):
    pick = random.Random(2)
    rows = [(i, [pick.gauss(i % 3, 1) for _ in range(6)]) for i in range(200)]
    rows += [(3, rows[3][1]), (4, rows[9][1])]  # repeated rows and a repeated id
    rows += [(900, None), (901, []), (902, [1.0] * 5), (903, [None] + [1.0] * 5)]
    rows += [(904, [math.nan] + [1.0] * 5), (905, [math.inf] + [1.0] * 5)]
    vectors = spark.createDataFrame(
        [(i, v, "clash") for i, v in rows], "vec_id long, embedding array<double>, cluster string"
    ).repartition(4)
    found = cluster_vectors(vectors, clusters=5, dimensions=6).collect()
    assert sorted(map(tuple, found)) == _clusters(rows, 5, 6)


def test_few_and_no_vectors(spark):
    rows = [(1, [0.5, 1.0]), (2, [0.5, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, cluster_vectors(vectors, dimensions=2).collect())) == _clusters(rows, 16, 2)
    assert cluster_vectors(vectors.limit(0), dimensions=2).collect() == []
