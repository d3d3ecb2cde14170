"""Near-duplicate documents by SimHash fingerprints of word shingles.

The similarity search embeds each 64-bit fingerprint by the number of ones in each of its 32
two-bit segments.  The Manhattan distance of two such vectors never exceeds the number of bits in
which the fingerprints differ, so it serves as the lower bound of a grid join: the segments form
``distance + 2`` groups, fingerprints within the distance agree on all segments of at least two
groups, and every pair of groups is one grid whose cells hold the fingerprints that agree there.
Within a cell the exact bit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.scratch import Scratch

_EVEN_BITS = 0x5555555555555555
_SMALL_CELL = 16  # cells up to this size are compared by shifting the whole column


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text: a bit is set if over half of the shingles' XXH64 hashes set it.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A text with fewer
    words than a shingle is one shingle; a text without words (or null) has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - k + 1].tolist(), (ends[k - 1 :] - 1).tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[part : part + 65536].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Columns ``id`` and ``fp`` (the fingerprint's bits as a signed long), one row per document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            fps = pa.array(np.array(values, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), fps], names=["id", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(compute, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def near_duplicate_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    distance: int = 4,
) -> DataFrame:
    """Fingerprint every document and group those linked by at most ``distance`` differing bits.

    Returns one row per input row: the id, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest id that links reach from the document, its own included.  Texts
    that are null or blank share fingerprint zero.  Repeated rows stay; rows with a null id are
    linked like others but never name a component.  Other columns are not read.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    fps = scratch.store(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = fps.groupBy("fp").agg(F.min("id").alias("first_id"))
    roots = connected_components(close_pairs(distinct.select("fp"), distance), scratch)
    classes = distinct.join(roots, distinct["fp"] == roots["node"], "left")
    classes = classes.select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    firsts = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = classes.join(firsts, "root").select("fp", "component_id")
    return fps.join(named, "fp").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def close_pairs(distinct_fps: DataFrame, distance: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct fingerprints within ``distance`` bits.

    Two fingerprints within the distance are always connected, if not always by an edge of their
    own: a cell's members are linked to one another along the search that finds them, so that a
    dense group costs one edge per member instead of one per pair.
    """
    fp = F.col("fp")
    low = fp.bitwiseAND(F.lit(_EVEN_BITS))
    high = F.shiftrightunsigned(fp, 1).bitwiseAND(F.lit(_EVEN_BITS))
    # 32 two-bit counters: the sum's low bits, then its carries.
    ones = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    cells = [
        F.struct(F.lit(i).alias("grid"), ones.bitwiseAND(F.lit(mask)).alias("cell"))
        for i, mask in enumerate(_grid_masks(distance + 2))
    ]
    placed = distinct_fps.select("fp", F.inline(F.array(*cells)))
    ordered = placed.repartition("grid", "cell").sortWithinPartitions("grid", "cell", "fp")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fps, cell_starts in _whole_cells(batches):
            a, b = _cell_links(fps, cell_starts, distance)
            yield pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"]
            )

    return ordered.mapInArrow(link, "a long, b long")


def _grid_masks(groups: int) -> list[int]:
    """For each pair of segment groups, the mask (as a signed long) of their counters."""
    bounds = np.linspace(0, 32, groups + 1).astype(int)
    group = [
        sum(3 << (2 * s) for s in range(a, b)) for a, b in zip(bounds, bounds[1:], strict=False)
    ]
    masks = [x | y for x, y in combinations(group, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Regroup sorted batches so that no cell is split; yields fingerprints and cell starts."""
    held: list[np.ndarray] = []

    def cut(rows: np.ndarray) -> np.ndarray:
        return np.flatnonzero((rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])) + 1

    for batch in batches:
        fp, grid, cell = (batch.column(n).to_numpy() for n in ("fp", "grid", "cell"))
        rows = np.stack([grid.astype(np.int64), cell, fp])
        if held and np.array_equal(held[-1][:2, -1], rows[:2, -1]):
            held.append(rows)
            continue
        last = cut(rows)[-1] if len(cut(rows)) else 0
        whole = np.concatenate([*held, rows[:, :last]], axis=1)
        held = [rows[:, last:]]
        if whole.shape[1]:
            yield whole[2].view(np.uint64), np.concatenate(([0], cut(whole)))
    if held:
        whole = np.concatenate(held, axis=1)
        yield whole[2].view(np.uint64), np.concatenate(([0], cut(whole)))


def _cell_links(
    fps: np.ndarray, starts: np.ndarray, distance: int
) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(np.append(starts, len(fps)))
    number = np.repeat(np.arange(len(starts)), sizes)
    small = np.repeat(sizes <= _SMALL_CELL, sizes)
    left, right = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    for shift in range(1, min(_SMALL_CELL, len(fps))):
        near = small[shift:] & (number[shift:] == number[:-shift])
        if not near.any():
            break
        near &= np.bitwise_count(fps[shift:] ^ fps[:-shift]) <= distance
        left.append(fps[:-shift][near])
        right.append(fps[shift:][near])
    for k in np.flatnonzero(sizes > _SMALL_CELL):
        rest = fps[starts[k] : starts[k] + sizes[k]]
        while len(rest):
            front, rest = [rest[0]], rest[1:]
            while front and len(rest):
                at = front.pop()
                near = np.bitwise_count(rest ^ at) <= distance
                if near.any():
                    found, rest = rest[near], rest[~near]
                    left.append(np.full(len(found), at))
                    right.append(found)
                    front.extend(found)
    return np.concatenate(left), np.concatenate(right)
