"""Packing of tokenised documents into training sequences as a cutting-stock problem.

Every document becomes pieces of at most one sequence.  The lengths of all pieces, rounded up to a
grain, form a histogram of bounded size, and that histogram alone decides how sequences are filled:
a linear program chooses how often to use each pattern (a multiset of lengths that fits into a
sequence), and a knapsack dynamic program finds the patterns worth adding (column generation).  The
rounded solution says which lengths share a sequence; pieces take the slots of their length by rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.scratch import Scratch
from starmart.llm.token_ids import byte_bpe_encoder

_PIECES = (
    "start long, length long, ids_crc32 long, doc_tokens long, units int, task int, "
    "rank_in_task long"
)

# The best new pattern's value bounds how far the plan is from the optimum: stop within 0.1 %.
_CLOSE_ENOUGH = 1.001


def token_pieces(
    docs: DataFrame, id_col: str, text_col: str, tokenizer_file: str, end_id: int, size: int,
    grain: int,
) -> DataFrame:
    """Tokenise documents, close each with ``end_id`` and cut it into pieces of at most ``size``.

    ``units`` is a piece's length in grains, rounded up; ``rank_in_task`` numbers the pieces of
    equal units within a task.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe_encoder(tokenizer_file)
        task = TaskContext.get().partitionId()
        met = [0] * (size // grain + 2)
        for batch in batches:
            rows = []
            keep = []
            texts = (t.as_py() or "" for t in batch.column(1))
            for at, text in enumerate(texts):
                ids = encoder.encode(text) + end
                total = len(ids) // 4
                for start in range(0, total, size):
                    piece = ids[4 * start : 4 * (start + size)]
                    length = len(piece) // 4
                    units = -(-length // grain)
                    rows.append((start, length, zlib.crc32(piece), total, units, task, met[units]))
                    met[units] += 1
                    keep.append(at)
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            arrays = [batch.column(0).take(pa.array(keep, pa.int64()))]
            types = [pa.int64()] * 4 + [pa.int32()] * 2 + [pa.int64()]
            arrays += [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=["id", *_NAMES])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, f"id {rows.schema['id'].dataType.simpleString()}, {_PIECES}")


_NAMES = [field.split()[0] for field in _PIECES.split(", ")]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 1,
    size: int = 2048,
    grain: int = 16,
) -> DataFrame:
    """Assign every token of every document to a place in a sequence of at most ``size`` tokens.

    Returns one row per piece: the document's id, ``start`` (its tokens before the piece),
    ``length``, ``ids_crc32`` of the piece's ids, ``doc_tokens``, ``sequence_id`` and ``offset`` in
    the sequence, where pieces follow each other without gaps from 0.  A null or empty text is the
    end token alone.  Repeated rows are packed as often as they occur; other columns are not read.
    ``size`` must be a multiple of ``grain``.
    """
    if size % grain:
        raise ValueError("size must be a multiple of grain")
    spark = docs.sparkSession
    scratch = Scratch(spark, "packing")
    pieces = scratch.store(
        token_pieces(docs, id_col, text_col, tokenizer_file, end_id, size, grain)
    )
    # Ranks over all tasks: what earlier tasks hold of the same length comes first.
    per_task = pieces.groupBy("units", "task").count()
    before = F.sum("count").over(
        Window.partitionBy("units").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    )
    before_task = per_task.select("units", "task", F.coalesce(before, F.lit(0)).alias("before"))
    ranked = pieces.join(before_task, ["units", "task"]).withColumn(
        "rank", F.col("before") + F.col("rank_in_task")
    )
    # At most size / grain rows.
    histogram = dict(per_task.groupBy("units").agg(F.sum("count")).collect())
    slots = slot_table(plan_patterns(histogram, size // grain))
    slot_df = spark.createDataFrame(
        slots, "units int, first_rank long, ranks long, first_sequence long, per_sequence long"
    )
    # A few patterns hold each length, so the table of slots stays as small as the histogram.
    rank = F.col("rank") - F.col("first_rank")
    placed = ranked.join(F.broadcast(slot_df), "units").where(
        (rank >= 0) & (rank < F.col("ranks"))
    )
    placed = placed.withColumn(
        "sequence_id", F.col("first_sequence") + F.floor(rank / F.col("per_sequence"))
    )
    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("units"), "rank")
    filled = F.sum("length").over(in_sequence.rowsBetween(Window.unboundedPreceding, -1))
    return placed.select(
        F.col("id").alias(id_col),
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        F.coalesce(filled, F.lit(0)).alias("offset"),
    )


@dataclass(frozen=True)
class Pattern:
    """``uses`` sequences that each hold ``counts[u]`` pieces of ``u`` units."""

    counts: dict[int, int]
    uses: int


def plan_patterns(demand: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that hold exactly ``demand`` (pieces by units) in close to the fewest sequences."""
    sizes = np.array(sorted((u for u, n in demand.items() if n), reverse=True), dtype=np.int64)
    if not len(sizes):
        return []
    wanted = np.array([demand[int(u)] for u in sizes], dtype=np.int64)
    columns, amounts = _solve_relaxation(sizes, wanted.astype(float), capacity)
    left = wanted.copy()
    plan = []
    for column, amount in sorted(
        zip(columns.T, amounts, strict=True), key=lambda x: -x[1]
    ):
        held = column > 0
        uses = int(min(np.floor(amount + 1e-6), (left[held] // column[held]).min()))
        if uses:
            left -= uses * column
            plan.append(_pattern(sizes, column, uses))
    # What rounding down left over is bounded by the number of lengths; the longest that fits
    # goes in first.
    while left.any():
        column, room = np.zeros_like(left), capacity
        for k, u in enumerate(sizes):
            column[k] = min(left[k], room // u)
            room -= column[k] * u
        held = column > 0
        uses = int((left[held] // column[held]).min())
        left -= uses * column
        plan.append(_pattern(sizes, column, uses))
    return plan


def _pattern(sizes: np.ndarray, column: np.ndarray, uses: int) -> Pattern:
    return Pattern({int(u): int(n) for u, n in zip(sizes, column, strict=True) if n}, uses)


def _solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Basis patterns (as columns) and how often to use each, by the revised simplex method."""
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1.0 / np.diag(basis))
    # A tiny spread of the demands keeps ties from stalling the pivots.
    amounts = _times(inverse, demand * (1 + 1e-7 * np.arange(1, len(sizes) + 1) / len(sizes)))
    for step in range(1, 40 * len(sizes) + 400):
        prices = inverse.sum(axis=0)
        column = _best_pattern(sizes, prices, capacity)
        if (prices * column).sum() <= _CLOSE_ENOUGH:
            break
        change = _times(inverse, column)
        rising = change > 1e-9
        ratios = np.where(rising, amounts / np.where(rising, change, 1), np.inf)
        out = int(ratios.argmin())
        amounts = amounts - ratios[out] * change
        amounts[out] = ratios[out]
        basis[:, out] = column
        if step % 200 == 0:
            inverse = _inverse(basis)
            continue
        pivot = inverse[out] / change[out]
        inverse -= np.outer(change, pivot)
        inverse[out] = pivot
    amounts = _times(_inverse(basis), demand)
    return basis.round().astype(np.int64), np.maximum(amounts, 0)


def _times(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    # Not the @ operator: the threads of a linear algebra library can block beside a running JVM.
    return (matrix * vector).sum(axis=1)


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """The inverse by elimination with row exchanges."""
    n = len(matrix)
    rows = np.concatenate([matrix, np.eye(n)], axis=1)
    for k in range(n):
        largest = k + int(np.abs(rows[k:, k]).argmax())
        rows[[k, largest]] = rows[[largest, k]]
        rows[k] /= rows[k, k]
        others = rows[:, k].copy()
        others[k] = 0
        rows -= others[:, None] * rows[k]
    return rows[:, n:]


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable multiset of sizes within the capacity (unbounded knapsack)."""
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    order = np.argsort(sizes, kind="stable")
    fitting = np.searchsorted(sizes[order], np.arange(capacity + 1), side="right")
    by_size, by_price = sizes[order], prices[order]
    for room in range(1, capacity + 1):
        n = fitting[room]
        best[room] = best[room - 1]
        if n:
            values = best[room - by_size[:n]] + by_price[:n]
            top = values.argmax()
            if values[top] > best[room] + 1e-12:
                best[room], choice[room] = values[top], order[top]
    column, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            column[choice[room]] += 1
            room -= sizes[choice[room]]
    return column


def slot_table(plan: list[Pattern]) -> list[tuple[int, int, int, int, int]]:
    """For each pattern and length: which ranks of that length go to which sequences."""
    rows, given, sequence = [], {}, 0
    for pattern in plan:
        for units, count in pattern.counts.items():
            first = given.get(units, 0)
            ranks = count * pattern.uses
            rows.append((units, first, ranks, sequence, count))
            given[units] = first + ranks
        sequence += pattern.uses
    return rows
