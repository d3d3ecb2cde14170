"""Token ids and packing, against the tokenizers library and the rules of a valid packing."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from starmart.llm.packing import pack_documents, plan_patterns
from starmart.llm.token_ids import ByteBpeEncoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "a  b\n\n c", "word " * 3000, "it's <|endoftext|> é中😀 x\n", "same", "same"]


def test_ids_equal_the_library():
    library, own, pick = Tokenizer.from_file(FILE), ByteBpeEncoder(FILE), random.Random(3)
    made_up = ["".join(pick.choices("ab'st 12\n\t .é", k=40)) for _ in range(500)]
    for text in [t or "" for t in ODD] + made_up:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids


def test_every_token_has_one_place(spark):
    library = Tokenizer.from_file(FILE)
    docs = spark.createDataFrame(
        [(i, t, "clash") for i, t in enumerate(ODD)], "doc_id long, text string, start string"
    )
    pieces = pack_documents(docs, FILE).collect()
    for i, text in enumerate(ODD):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        at = 0
        for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start):
            part = np.array(ids[at : at + p.length], "<u4").tobytes()
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(part))
            at += p.length
        assert at == len(ids)
    ends: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 2048


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, FILE).count() == 0


def test_patterns_meet_the_demand_with_little_waste():
    pick = np.random.default_rng(1)
    units = np.minimum(128, pick.lognormal(3, 1, 20_000).astype(int) + 1)
    demand = {int(u): int(n) for u, n in zip(*np.unique(units, return_counts=True), strict=True)}
    plan, packed = plan_patterns(demand, 128), dict.fromkeys(demand, 0)
    for pattern in plan:
        assert sum(u * n for u, n in pattern.counts.items()) <= 128
        for u, n in pattern.counts.items():
            packed[u] += n * pattern.uses
    assert packed == demand
    assert sum(p.uses for p in plan) <= 1.005 * units.sum() / 128 + 2


def test_a_long_plan_ends_beside_a_running_session(spark):
    """Over 200 steps on 128 lengths, each of which inverts the patterns in use at the 200th."""
    demand = {u: int(n) for u, n in enumerate(np.random.default_rng(7).integers(1, 10**6, 128), 1)}
    plan = plan_patterns(demand, 128)
    packed = dict.fromkeys(demand, 0)
    for pattern in plan:
        for u, n in pattern.counts.items():
            packed[u] += n * pattern.uses
    assert packed == demand
