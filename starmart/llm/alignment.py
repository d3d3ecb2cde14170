"""Alignment of the tokens that two tokenizers give for the same texts, with corpus-wide counts.

Byte offsets at which tokens of both end cut a text into groups, and the two tokens that end a
group are linked.  Most groups are one token of each with the same bytes.  They follow from the first
token alone, so they are counted in a vector as long as its vocabulary; only links of irregular
groups are counted by a shuffle of id pairs.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.centroids import long_array
from starmart.llm.scratch import Scratch
from starmart.llm.token_ids import byte_bpe_encoder

_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
_HOT_SHARE = 50_000  # at most this many pairs hold a share of 1 / _HOT_SHARE each
_SHIFT = 1 << 32  # a pair of ids is one number: a * _SHIFT + b


class Aligned(NamedTuple):
    """Token counts, the groups' digest, linked tokens with an equal partner, and other links."""

    n_a: int
    n_b: int
    n_groups: int
    groups_sha256: str
    same: np.ndarray
    pairs: np.ndarray


_NOTHING = Aligned(0, 0, 0, "", np.empty(0, np.uint32), np.empty(0, np.int64))


class Aligner:
    """Aligns a byte-level BPE (a) with a SentencePiece model that puts a space before texts (b)."""

    def __init__(self, bpe_file: str, piece_file: str) -> None:
        self._a = byte_bpe_encoder(bpe_file)
        self._b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self._a_bytes = self._a.token_bytes()
        self._b_bytes = [self._piece_bytes(i) for i in range(self._b.get_piece_size())]
        self._a_sizes = np.array([len(token) for token in self._a_bytes])
        self._b_sizes = np.array([len(token) for token in self._b_bytes])
        self.n_pieces = len(self._b_bytes)
        # Of several pieces with equal bytes the last counts as equal; single bytes come first.
        by_bytes = {piece: i for i, piece in enumerate(self._b_bytes)}
        self.equal_b = np.array([by_bytes.get(token, -1) for token in self._a_bytes])
        # Every id as text with the mark that may follow it, within a group and at its end: one row
        # of characters each, filled up with zeros.
        a_ids, b_ids = range(len(self._a_bytes)), range(self.n_pieces)
        written = [
            b"%d%s" % (i, mark)
            for ids, marks in ((a_ids, (b",", b"|")), (b_ids, (b",", b";")))
            for mark in marks
            for i in ids
        ]
        self._written = np.array(written).view(np.uint8).reshape(len(written), -1)

    def _piece_bytes(self, piece_id: int) -> bytes:
        piece = self._b.id_to_piece(piece_id)
        byte = _BYTE_PIECE.fullmatch(piece) if self._b.is_byte(piece_id) else None
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def align(self, text: str | None) -> Aligned:
        """Align a text with a space before it; no tokens if a tokenizer doesn't keep its bytes."""
        if not text:
            return _NOTHING
        a_ids, b_ids = self._a.ordinary(f" {text}"), self._b.encode(text)
        # Byte-level BPE keeps every byte, so only the pieces need a check.
        if b"".join(map(self._b_bytes.__getitem__, b_ids)) != f" {text}".encode():
            return _NOTHING
        a, b = np.array(a_ids), np.array(b_ids)
        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        at = np.searchsorted(b_ends, a_ends)
        closes_a = b_ends[at] == a_ends
        last_a, last_b = np.flatnonzero(closes_a), at[closes_a]
        link_a, link_b = a[last_a], b[last_b]
        single = (np.diff(last_a, prepend=-1) == 1) & (np.diff(last_b, prepend=-1) == 1)
        same = single & (self.equal_b[link_a] == link_b)
        return Aligned(
            len(a),
            len(b),
            len(last_a),
            self._digest(a, b, last_a, last_b),
            link_a[same].astype(np.uint32),
            link_a[~same] * _SHIFT + link_b[~same],
        )

    def _digest(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """Digest of the groups written as ``a1,a2|b1;a3|b2``."""
        ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        ends_a[last_a] = ends_b[last_b] = 1
        # A token stands behind the other tokenizer's tokens of the groups before (for b: up to) its own.
        before_a = np.append(0, last_b + 1)[np.cumsum(ends_a) - ends_a]
        before_b = (last_a + 1)[np.cumsum(ends_b) - ends_b]
        written = np.empty(len(a) + len(b), np.int64)
        n_a = len(self._a_bytes)
        written[np.arange(len(a)) + before_a] = a + n_a * ends_a
        written[np.arange(len(b)) + before_b] = b + 2 * n_a + self.n_pieces * ends_b
        characters = self._written[written]
        return hashlib.sha256(characters[characters > 0][:-1]).hexdigest()


@lru_cache(maxsize=1)
def aligner(bpe_file: str, piece_file: str) -> Aligner:
    """One aligner per worker process."""
    return Aligner(bpe_file, piece_file)


def align_tokenizers(
    docs: DataFrame,
    bpe_file: str,
    piece_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Align both tokenizers' tokens in every text and weigh each link by its count in all texts.

    Returns one row per input row: the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links whose id pair is the most frequent of its b id, ties included), ``count_sum``
    (the counts of the links' pairs added up) and ``groups_sha256``, the digest of the groups
    written as ``a1,a2|b1;a3|b2``.  Null and empty texts, and texts whose bytes a tokenizer does not
    keep, have no tokens: zeros and an empty digest.  Repeated rows stay and count each time; other
    columns are not read.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "alignment")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    aligned = scratch.store(_aligned(texts, bpe_file, piece_file))
    counted = scratch.store(_link_counts(aligned.select("same", "pairs")))
    model = aligner(bpe_file, piece_file)
    same = np.zeros(len(model.equal_b), dtype=np.int64)
    # One row for each token id at most.
    for row in counted.where("pair is null").groupBy("same").agg(F.sum("n").alias("n")).collect():
        same[row.same] = row.n
    pairs = counted.where("pair is not null").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = scratch.store(pairs)
    best = np.zeros(model.n_pieces, dtype=np.int64)
    known = model.equal_b >= 0
    np.maximum.at(best, model.equal_b[known], same[known])
    b_id = (F.col("pair") % _SHIFT).alias("b")
    for row in pairs.groupBy(b_id).agg(F.max("n").alias("n")).collect():
        best[row.b] = max(best[row.b], row.n)
    # Frequent pairs travel with the tasks, at most _HOT_SHARE of them; the rest are joined.
    total = pairs.agg(F.sum("n")).first()[0] or 0
    is_hot = F.col("n") * _HOT_SHARE >= total
    hot = {row.pair: row.n for row in pairs.where(is_hot).collect()}
    weighed = scratch.store(_weighed(aligned, model.equal_b, same, best, hot))
    best_of_b = long_array(best.tolist())[(F.col("pair") % _SHIFT).cast("int")]
    rare = pairs.where(~is_hot).select("pair", "n", (F.col("n") == best_of_b).alias("top"))
    links = weighed.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").count()
    more = links.join(rare, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("top"), F.col("count")).otherwise(0)).alias("more_best"),
        F.sum(F.col("count") * F.col("n")).alias("more_sum"),
    )
    return weighed.join(more, "row", "left").select(
        F.col("id").alias(id_col),
        "n_a",
        "n_b",
        "n_groups",
        F.col("n_groups").alias("n_links"),
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )


_ALIGNED = "row long, n_a long, n_b long, n_groups long, groups_sha256 string, same binary, pairs binary"


def _aligned(texts: DataFrame, bpe_file: str, piece_file: str) -> DataFrame:
    """Every text's alignment, its links as the bytes of their ids."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = aligner(bpe_file, piece_file)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                *figures, same, pairs = model.align(text.as_py())
                rows.append((row, *figures, same.tobytes(), pairs.tobytes()))
                row += 1
            types = [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.binary()]
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *arrays], names=_names(_ALIGNED))

    return texts.mapInArrow(align, f"id {texts.schema['id'].dataType.simpleString()}, {_ALIGNED}")


def _names(columns: str) -> list[str]:
    return ["id", *(column.split()[0] for column in columns.split(", "))]


def _link_counts(links: DataFrame) -> DataFrame:
    """Counts of links by task: of token ids with an equal partner (``same``) and of other pairs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same = np.zeros(0, dtype=np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column("same").to_pylist()), np.uint32)
            met = np.bincount(ids, minlength=len(same))
            met[: len(same)] += same
            same = met
            joined = np.frombuffer(b"".join(batch.column("pairs").to_pylist()), np.int64)
            pairs, counts = np.unique(joined, return_counts=True)
            yield _count_rows(None, pairs, counts)
        ids = np.flatnonzero(same)
        yield _count_rows(ids, None, same[ids])

    return links.mapInArrow(count, "same int, pair long, n long")


def _count_rows(
    same: np.ndarray | None, pairs: np.ndarray | None, counts: np.ndarray
) -> pa.RecordBatch:
    columns = [
        pa.nulls(len(counts), pa.int32()) if same is None else pa.array(same, pa.int32()),
        pa.nulls(len(counts), pa.int64()) if pairs is None else pa.array(pairs, pa.int64()),
        pa.array(counts, pa.int64()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["same", "pair", "n"])


_WEIGHED = "row long, n_a long, n_b long, n_groups long, groups_sha256 string, n_best long, count_sum long, rare array<bigint>"


def _weighed(
    aligned: DataFrame, equal_b: np.ndarray, same: np.ndarray, best: np.ndarray, hot: dict[int, int]
) -> DataFrame:
    """Every text's figures, without the links of the pairs in ``rare``, which repeat as linked."""
    same_top = same == best[equal_b]
    hot_pairs = np.array(sorted(hot), dtype=np.int64)
    hot_counts = np.array([hot[pair] for pair in hot_pairs.tolist()], dtype=np.int64)
    hot_top = hot_counts == best[hot_pairs % _SHIFT]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bests, sums, rares = [], [], []
            for ids, joined in zip(batch.column("same"), batch.column("pairs"), strict=True):
                ids = np.frombuffer(ids.as_py(), np.uint32)
                pairs = np.frombuffer(joined.as_py(), np.int64)
                at = np.searchsorted(hot_pairs, pairs)
                known = at < len(hot_pairs)
                known[known] = hot_pairs[at[known]] == pairs[known]
                bests.append(int(same_top[ids].sum() + hot_top[at[known]].sum()))
                sums.append(int(same[ids].sum() + hot_counts[at[known]].sum()))
                rares.append(pairs[~known].tolist())
            kept = [batch.column(c) for c in _names(_WEIGHED)[:6]]
            new = [pa.array(bests, pa.int64()), pa.array(sums, pa.int64())]
            new.append(pa.array(rares, pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays([*kept, *new], names=_names(_WEIGHED))

    return aligned.mapInArrow(weigh, f"id {aligned.schema['id'].dataType.simpleString()}, {_WEIGHED}")
