"""Exact top-k search by inner product over integer vectors.

Queries and candidates meet in blocks of bounded size.  Within a block, each vector is described by
the mean and the deviation of its components in a few segments.  Those statistics bound the inner
product (equivalently, they bound the distance from below), first over a few long segments, then
over more short ones; the exact product is computed only for candidates whose bound still beats a
query's current k-th score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SEGMENTS = (4, 16)  # coarse to fine
_CHUNK = 1024  # candidates compared at once
_EXACT = 2.0**52  # whole numbers below this are exact as doubles


def scaled_vector(vector: Column, scale: int) -> Column:
    """Components as floor(scale * x); null if the vector or a component is null or not finite."""
    finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
        & ~F.isnan(x.cast("double"))
    )
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 10,
    scale: int = 1024,
    block_rows: int = 8192,
) -> DataFrame:
    """For each row chosen by ``is_query`` the ``k`` other rows with the highest inner product.

    Returns ``query_id``, ``rank`` from 1, the candidate's id and ``score``; equal scores go to the
    smaller id, and a query with fewer than ``k`` candidates returns them all.  Rows without an id,
    without a vector or with a component that is null or not finite take no part.  Vectors meet
    only vectors of the same number of components.  Rows that share an id count once, with the
    smallest of their vectors.  ``is_query`` may use any column; no other column is read.  Products
    must fit a long.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        scaled_vector(F.col(vector_col), scale).alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    ).where("id is not null and v is not null and size(v) > 0")
    rows = rows.groupBy("id").agg(F.min("v").alias("v"), F.max("asks").alias("asks"))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    sides = max(1, -(-total // block_rows)), max(1, -(-asking // block_rows))
    spread = F.xxhash64("id")
    candidates = rows.select(
        "id", "v", F.lit(False).alias("asks"), F.pmod(spread, F.lit(sides[0])).alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sides[1] - 1).cast("long"))).alias("query_block"),
    )
    queries = rows.where("asks").select(
        "id", "v", "asks",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sides[0] - 1).cast("long"))).alias("block"),
        F.pmod(spread, F.lit(sides[1])).alias("query_block"),
    )
    both = candidates.unionByName(queries).withColumn("parts", F.size("v"))

    def search(table: pa.Table) -> pa.Table:
        width = table.column("parts")[0].as_py()
        ids = table.column("id").to_numpy()
        flat = table.column("v").combine_chunks().flatten().to_numpy()
        values, asks = flat.reshape(-1, width), table.column("asks").to_numpy()
        order = np.argsort(ids[~asks], kind="stable")
        found = _block_top(
            ids[asks], values[asks], ids[~asks][order], values[~asks][order], k
        )
        return pa.table(dict(zip(("query_id", "id", "score"), found, strict=True)))

    best = both.groupBy("block", "query_block", "parts").applyInArrow(
        search, "query_id long, id long, score long"
    )
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        best.withColumn("rank", F.row_number().over(place))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def _statistics(values: np.ndarray, segments: int) -> np.ndarray:
    """Rows whose plain product bounds the inner product of the vectors from above."""
    columns = []
    for part in np.array_split(values.astype(float), min(segments, values.shape[1]), axis=1):
        weight = np.sqrt(part.shape[1])
        columns += [part.mean(axis=1) * weight, part.std(axis=1) * weight]
    return np.stack(columns, axis=1)


def _block_top(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, values: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Top ``k`` of candidates sorted by id, as flat columns: query id, candidate id, score."""
    none = np.iinfo(np.int64).min
    best = np.full((len(queries), k), none)
    best_ids = np.zeros((len(queries), k), dtype=np.int64)
    if not len(queries) or not len(ids):
        return (np.zeros(0, np.int64),) * 3
    top = np.abs(queries).max(initial=0).astype(float) * np.abs(values).max(initial=0)
    as_doubles = top * values.shape[1] < _EXACT
    asked = [_statistics(queries, s) for s in _SEGMENTS]
    for at in range(0, len(ids), _CHUNK):
        part, part_ids = values[at : at + _CHUNK], ids[at : at + _CHUNK]
        alive = query_ids[:, None] != part_ids[None, :]
        # Ids rise from chunk to chunk, so a later candidate must beat the k-th score outright.
        floor = best[:, -1].astype(float)[:, None]
        if (best[:, -1] != none).any():
            for segments, stats in zip(_SEGMENTS, asked, strict=True):
                bound = stats @ _statistics(part, segments).T
                alive &= bound * (1 + 1e-9) + 1e-3 + 1e-9 * np.abs(bound) > floor
        rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
        if not len(rows):
            continue
        left, right = queries[rows], part[columns].T
        if as_doubles:
            scores = (left.astype(float) @ right.astype(float)).astype(np.int64)
        else:
            scores = left @ right
        scores[~alive[np.ix_(rows, columns)]] = none
        joined = np.concatenate([best[rows], scores], axis=1)
        joined_ids = np.concatenate(
            [best_ids[rows], np.broadcast_to(part_ids[columns], scores.shape)], axis=1
        )
        # Descending and stable: ~x reverses the order of whole numbers without overflow.
        order = np.argsort(~joined, axis=1, kind="stable")[:, :k]
        best[rows] = np.take_along_axis(joined, order, axis=1)
        best_ids[rows] = np.take_along_axis(joined_ids, order, axis=1)
    held = best != none
    return np.repeat(query_ids, held.sum(axis=1)), best_ids[held], best[held]
