"""Centroid clustering of vectors with exact whole numbers, in DataFrame expressions only.

Centroids are few, so they travel as literal arrays.  Each round measures every vector against them
(``zip_with`` and ``aggregate``), takes the smallest pair of distance and number, and sums each
component by cluster.  Sums are taken before the shuffle, so a cluster that holds most vectors costs
no more than others; the driver receives one row of sums for each cluster.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.scratch import Scratch


def whole_components(vector: Column, scale: int) -> Column:
    """Every component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has exactly ``dimensions`` components, all finite numbers."""
    finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
    )
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def long_array(numbers: Sequence) -> Column:
    """A constant array (or array of arrays) of whole numbers.

    It is parsed from one text, since planning a literal for each number takes long.
    """
    kind = "array<array<bigint>>" if isinstance(numbers[0], list) else "array<bigint>"
    return F.from_json(F.lit(json.dumps(numbers)), kind)


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """Struct of the squared ``distance`` to the nearest centroid and its number ``cluster``."""

    def distance(centroid: Column) -> Column:
        squares = F.zip_with(vector, centroid, lambda x, c: (x - c) * (x - c))
        return F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, s: total + s)

    options = F.transform(
        long_array(centroids),
        lambda centroid, i: F.struct(distance(centroid).alias("distance"), i.alias("cluster")),
    )
    return F.array_min(options)


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    clusters: int = 16,
    dimensions: int = 64,
    scale: int = 64,
    rounds: int = 3,
    seed: int = 1,
) -> DataFrame:
    """Assign vectors to ``clusters`` centroids after ``rounds`` rounds of moving the centroids.

    Vectors of another length or with a null or non-finite component are left out; the components
    of the others become whole numbers by ``scale``.  The first centroids are the vectors whose
    ``<seed>:<id>`` has the smallest SHA-256 (repeated ids: the smaller vector first; null ids
    last), so they don't depend on the order of rows.  A centroid moves to the floored mean of its
    vectors and stays where it is without any.

    Returns one row per vector: the id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and ``centroid_sha256``, the digest
    of the final centroid's components joined by commas.  Fewer vectors than ``clusters`` give
    fewer centroids, and none give no rows.  Repeated rows stay; other columns are not read.
    Components times ``scale`` must stay below 2^27 in size, or their squares overflow and the job
    fails.
    """
    scratch = Scratch(vectors.sparkSession, "centroids")
    kept = vectors.where(usable(F.col(vector_col), dimensions)).select(
        F.col(id_col).alias("id"), whole_components(F.col(vector_col), scale).alias("v")
    )
    kept = scratch.store(kept)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(drawn.asc_nulls_last(), "v").limit(clusters)
    centroids = [list(row.v) for row in first.select("v").collect()]
    if not centroids:
        centroids = [[0] * dimensions]  # never used: there are no vectors
    for _ in range(rounds):
        sums = [F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(dimensions)]
        assigned = kept.select(nearest(F.col("v"), centroids)["cluster"].alias("cluster"), "v")
        for row in assigned.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
            centroids[row.cluster] = [row[f"s{i}"] // row.n for i in range(dimensions)]
    placed = kept.select("id", nearest(F.col("v"), centroids).alias("to"))
    placed = scratch.store(placed.select("id", "to.cluster", "to.distance"))
    by_cluster = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    scratch.drop(kept)
    inertias = long_array([by_cluster.get(i, 0) for i in range(len(centroids))])
    digests = F.lit([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids])
    return placed.select(
        F.col("id").alias(id_col),
        "cluster",
        "distance",
        inertias[F.col("cluster")].alias("cluster_inertia"),
        F.lit(sum(by_cluster.values())).cast("bigint").alias("inertia"),
        digests[F.col("cluster")].alias("centroid_sha256"),
    )
