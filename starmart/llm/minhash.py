"""Near-duplicate documents by MinHash signatures, joined coordinate by coordinate.

Two documents agree in each coordinate of their signatures with a probability equal to the Jaccard
similarity of their shingle sets.  Every document is posted under pairs of coordinate and value, and
the coordinates in which members of a list agree are counted.

* Prefix: a pair that agrees in ``least`` of the coordinates shares one of the
  ``coordinates - least + 1`` rarest values of either, so only those are posted.
* Skip: the lists of the frequent values are not merged.  Postings carry the signature, and the
  agreements in those coordinates are read from it.

Pairs above the match threshold connect documents to clusters.  A search through a list that leaves
out what it has reached finds them, so a group of copies costs one pair a member.  Within a cluster,
links are then confirmed on the full shingle sets.  Large clusters are cut into blocks, and every
two blocks meet in a task of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.hot_keys import join_members
from starmart.llm.scratch import Scratch
from starmart.llm.words import shingle_set

COORDINATES = 32
_COUNTERS = 1 << 16  # tell frequent values from rare ones; shared by values with equal low bits
_LONG_LIST = 20_000  # members; a longer list is one cluster without a comparison
_BLOCK_SHINGLES = 1_000_000  # a cluster with more shingles is cut into blocks of about this size
_FILTER_BITS = 1 << 23
_RANDOM = np.random.default_rng(11).integers(1, 2**63, (2, COORDINATES), dtype=np.uint64) * 2 + 1

Linker = Callable[[int, np.ndarray], np.ndarray]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the shingles' hashes under each of ``COORDINATES`` hash functions."""
    least = np.full(COORDINATES, 2**32 - 1, dtype=np.uint64)
    for at in range(0, len(shingles), 2048):
        hashes = shingles[at : at + 2048, None] * _RANDOM[0] + _RANDOM[1]
        np.minimum(least, (hashes >> np.uint64(32)).min(axis=0), out=least)
    return least.astype(np.uint32)


def least_agreement(similarity: float, missed: float = 1e-4) -> int:
    """Coordinates in which a pair of this similarity agrees, but for a share ``missed`` of pairs."""
    chance, total, k = (1 - similarity) ** COORDINATES, 0.0, 0
    while total + chance <= missed:
        total += chance
        chance *= (COORDINATES - k) / (k + 1) * similarity / (1 - similarity)
        k += 1
    return max(1, k)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 85,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per input row: the id, ``n_shingles`` (distinct runs of ``shingle_words`` words;
    a shorter text is one run), ``component_id`` (the smallest id that links reach, its own
    included) and ``kept`` (whether that is its own id).  Null texts and texts without words have
    no shingles and no links.  Repeated rows stay and share a component.  Rows without an id are
    linked like others but never name a component; without a named member ``component_id`` is null
    and ``kept`` false.  Other columns are not read.  ``percent`` lies between 1 and 99.
    """
    if not 1 <= percent <= 99:
        raise ValueError("percent must lie between 1 and 99")
    scratch = Scratch(docs.sparkSession, "minhash")
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(F.lit(1), F.col(text_col)).alias("text_key"),
        F.col(text_col).alias("text"),
    )
    rows = scratch.store(_sketches(texts, shingle_words))
    # Equal sets are one node, named by one of their rows and read again from one of their texts.
    sets = rows.where("n_shingles > 0").groupBy("set").agg(
        F.min("row").alias("node"),
        F.min("id").alias("first_id"),
        F.min(F.struct("text_key", "id")).alias("source"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature"),
    )
    sets = scratch.store(sets)
    least = least_agreement(percent / 100)
    clusters = connected_components(_candidates(sets, least, scratch), scratch)
    members = scratch.store(sets.drop("signature").join(clusters, "node"))
    links = scratch.store(_confirmed(texts, members, shingle_words, percent, scratch))
    roots = connected_components(links, scratch)
    linked = scratch.store(sets.select("set", "node", "first_id").join(roots, "node"))
    firsts = linked.groupBy("root").agg(F.min("first_id").alias("linked_id"))
    linked = join_members(linked.select("set", "root"), firsts, "root").select("set", "linked_id")
    named = sets.select("set", "first_id").join(linked, "set", "left")
    named = scratch.store(
        named.select("set", F.coalesce("linked_id", "first_id").alias("component_id"))
    )
    alone = rows.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    grouped = join_members(rows.where("n_shingles > 0").select("id", "n_shingles", "set"), named, "set")
    return grouped.drop("set").unionByName(alone).select(
        F.col("id").alias(id_col),
        "n_shingles",
        "component_id",
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(False)).alias("kept"),
    )


def _sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Per row its number, the size and digest of its shingle set, and the signature."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            found = []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), shingle_words)
                digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                found.append((row, len(shingles), digest, signature(shingles).tobytes()))
                row += 1
            columns = zip(*found, strict=True) if found else [[]] * 4
            types = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), *arrays],
                names=["id", "text_key", "row", "n_shingles", "set", "signature"],
            )

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        sketch,
        f"id {id_type}, text_key long, row long, n_shingles long, set binary, signature binary",
    )


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, COORDINATES)


def _slots(values: np.ndarray) -> np.ndarray:
    return (values + np.arange(COORDINATES, dtype=np.uint32) * np.uint32(40503)) % _COUNTERS


def _frequencies(signatures: DataFrame) -> np.ndarray:
    """How often values fall into each of ``_COUNTERS`` counters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros(_COUNTERS, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                slots = _slots(_signatures(batch.column(0))).ravel()
                met += np.bincount(slots, minlength=_COUNTERS)
        slots = np.flatnonzero(met)
        yield pa.RecordBatch.from_arrays(
            [pa.array(slots, pa.int32()), pa.array(met[slots])], names=["slot", "n"]
        )

    total = np.zeros(_COUNTERS, dtype=np.int64)
    counts = signatures.mapInArrow(count, "slot int, n long")
    for row in counts.groupBy("slot").agg(F.sum("n").alias("n")).collect():
        total[row.slot] = row.n
    return total


def _candidates(sets: DataFrame, least: int, scratch: Scratch) -> DataFrame:
    """Edges ``a``, ``b`` that connect all nodes whose signatures agree in ``least`` coordinates."""
    frequency = _frequencies(sets.select("signature"))
    posted = COORDINATES - least + 1

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = _signatures(batch.column("signature"))
            # The same order of values for all documents: by frequency, coordinate and value.
            order = np.argsort(frequency[_slots(values)], axis=1, kind="stable")[:, :posted]
            chosen = np.take_along_axis(values, order, axis=1).astype(np.int64)
            brief = values.astype(np.uint8)  # the low bytes are enough to count agreements
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array((order * 2**32 + chosen).ravel()),
                    pa.array(np.repeat(batch.column("node").to_numpy(), posted)),
                    pa.array([s.tobytes() for s in brief]).take(
                        pa.array(np.repeat(np.arange(len(brief)), posted))
                    ),
                ],
                names=["list", "node", "signature"],
            )

    postings = sets.select("node", "signature").mapInArrow(
        post, "list long, node long, signature binary"
    )
    postings = scratch.store(postings)
    sizes = postings.groupBy("list").agg(F.count("*").alias("n"), F.min("node").alias("first"))
    # At most one list for every _LONG_LIST postings, and never over 100,000.
    limit = max(_LONG_LIST, postings.count() // 100_000)
    long_lists = F.broadcast(scratch.store(sizes.where(F.col("n") > limit).select("list", "first")))
    whole = postings.join(long_lists, "list").select(
        F.col("first").alias("a"), F.col("node").alias("b")
    )
    short = postings.join(long_lists, "list", "left_anti")
    short = short.repartition("list").sortWithinPartitions("list", "node")

    def agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, ["list"]):
            a, b = _agreeing(part, least)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return short.mapInArrow(agreeing, "a long, b long").unionByName(whole)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that rows with equal keys are in one table."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = _group_starts(batch, keys)
        if held and all(held[-1][k][-1] == batch[k][0] for k in keys):
            first_end = starts[1] if len(starts) > 1 else batch.num_rows
            held.append(batch.slice(0, first_end))
            if first_end == batch.num_rows:
                continue
        else:
            first_end = 0
        last = int(starts[-1])
        if held:
            yield pa.Table.from_batches(held)
        if last > first_end:
            yield pa.Table.from_batches([batch.slice(first_end, last - first_end)])
        held = [batch.slice(last)]
    if held:
        yield pa.Table.from_batches(held)


def _group_starts(rows: pa.RecordBatch | pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(rows.num_rows, dtype=bool)
    new[:1] = True
    for key in keys:
        values = rows[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _agreeing(part: pa.Table, least: int) -> tuple[np.ndarray, np.ndarray]:
    nodes = part["node"].to_numpy()
    brief = np.frombuffer(b"".join(part["signature"].to_pylist()), np.uint8)
    brief = brief.reshape(-1, COORDINATES)
    starts = _group_starts(part, ["list"])
    sizes = np.diff(np.append(starts, len(nodes)))
    # Lists of two are compared all at once.
    two = starts[sizes == 2]
    near = two[(brief[two] == brief[two + 1]).sum(axis=1) >= least]
    edges = [np.stack([near, near + 1])]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
        rows = brief[start : start + size]
        found = reachable(size, lambda i, rest, r=rows: (r[rest] == r[i]).sum(axis=1) >= least)
        edges.append(found + start)
    a, b = np.concatenate(edges, axis=1)
    return nodes[a], nodes[b]


def reachable(size: int, linked: Linker) -> np.ndarray:
    """Edges that connect what is linked among ``size`` members, one for each member reached.

    ``linked(i, rest)`` tells which of ``rest`` are linked with member ``i``.
    """
    edges = [np.empty((2, 0), np.int64)]
    rest = np.arange(size)
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            at = front.pop()
            near = linked(at, rest)
            if near.any():
                edges.append(np.stack([np.full(near.sum(), at), rest[near]]))
                front.extend(rest[near])
                rest = rest[~near]
    return np.concatenate(edges, axis=1)


def _confirmed(
    texts: DataFrame, members: DataFrame, shingle_words: int, percent: int, scratch: Scratch
) -> DataFrame:
    """Edges ``a``, ``b`` between members of a cluster whose full shingle sets are similar."""
    volumes = members.groupBy("root").agg(F.sum("n_shingles").alias("volume"))
    # Fewer large clusters than there are blocks in all.
    large = volumes.where(F.col("volume") > _BLOCK_SHINGLES).select(
        "root", F.ceil(F.col("volume") / _BLOCK_SHINGLES).cast("int").alias("blocks")
    )
    placed = members.join(F.broadcast(large), "root", "left").select(
        "root", "node", F.coalesce("blocks", F.lit(1)).alias("blocks"), "source.text_key",
        F.col("source.id").alias("source_id"),
    )
    placed = scratch.store(placed)
    wanted = _with_key_among(texts, placed)
    same_row = (wanted["text_key"] == placed["text_key"]) & wanted["id"].eqNullSafe(placed["source_id"])
    found = wanted.join(placed, same_row).select("root", "node", "blocks", "text")

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), shingle_words).tobytes() for t in batch.column("text")]
            columns = [batch.column(c) for c in ("root", "node", "blocks")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sets, pa.binary())], names=["root", "node", "blocks", "shingles"]
            )

    sets = found.mapInArrow(shingled, "root long, node long, blocks int, shingles binary")
    cells = sets.select("root", "node", "shingles", F.explode(_block_pairs()).alias("cell"))
    ordered = cells.repartition("root", "cell").sortWithinPartitions("root", "cell", "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, ["root", "cell"]):
            starts = _group_starts(part, ["root", "cell"])
            for start, end in zip(starts, np.append(starts[1:], part.num_rows), strict=True):
                a, b = _similar(part.slice(start, end - start), percent)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return ordered.mapInArrow(compare, "a long, b long")


def _with_key_among(texts: DataFrame, placed: DataFrame) -> DataFrame:
    """The texts whose key may be in ``placed``, so that the others need not be shuffled.

    A table of ``_FILTER_BITS`` bits marks the keys.  Its size is fixed, so it can be broadcast
    whatever there is to mark; a fuller table only lets more texts pass.
    """
    slot = F.pmod("text_key", F.lit(_FILTER_BITS))
    word, bit = F.floor(slot / 64), (slot % 64).cast("int")
    mark = F.expr(f"shiftleft(1L, cast(pmod(text_key, {_FILTER_BITS}) % 64 as int))")
    marks = placed.groupBy(word.alias("word")).agg(F.bit_or(mark).alias("marks"))
    passed = texts.withColumn("word", word).join(F.broadcast(marks), "word")
    return passed.where(F.getbit("marks", bit) == 1).drop("word", "marks")


def _block_pairs() -> Column:
    """The pairs of blocks, as one number each, in which a node's block takes part."""
    blocks = F.col("blocks").cast("long")
    own = F.pmod(F.xxhash64("node"), blocks)
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1),
        lambda other: F.least(own, other) * blocks + F.greatest(own, other),
    )
    return pairs


def _similar(cell: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    nodes, first = np.unique(cell["node"].to_numpy(), return_index=True)
    sets = [np.frombuffer(cell["shingles"][i].as_py(), np.uint64) for i in first.tolist()]
    sizes = np.array([len(s) for s in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.append(0, np.cumsum(sizes))
    marked = np.zeros(ids.max() + 1, dtype=np.int32)

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        own = ids[starts[i] : starts[i + 1]]
        marked[own] = 1
        if len(rest) > len(nodes) // 2:
            shared = np.add.reduceat(marked[ids], starts[:-1])[rest]
        else:
            shared = np.array([marked[ids[starts[j] : starts[j + 1]]].sum() for j in rest])
        marked[own] = 0
        return 100 * shared >= percent * (sizes[i] + sizes[rest] - shared)

    a, b = reachable(len(nodes), linked)
    return nodes[a], nodes[b]
