"""Dense surrogate keys 1..n in a chosen order, computed in parallel.

A global ``row_number()`` window runs in a single task, and ``monotonically_increasing_id`` leaves
gaps.  Instead the rows are range-partitioned and sorted on the key order, each row records its
partition and position, and the result is checkpointed to reliable storage so that the layout is
fixed: range bounds are sampled, and a recomputation could otherwise move rows between
partitions.  The per-partition row counts (one number per partition, so bounded by the
partition count, not by the data) become offsets that travel with the plan as one array literal;
a row's key is its partition's offset plus its position.

Rows that tie on the whole ordering are interchangeable, so a tiebreak is added before sorting.
It lets a long run of equal keys (even a group of identical copies) spread over several
partitions instead of one, it cannot change the keyed table as a multiset, and it is computed
deterministically so that a recomputed task sends every row to the same partition again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    Uses the folder already set on the context, else the ``spark.checkpoint.dir`` setting.  When
    neither is set, a folder under the session's warehouse location (``spark.sql.warehouse.dir``,
    the shared table store of a cluster) is used.  On a cluster that location must not be a local
    folder, since the machines would not see each other's files.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if warehouse.startswith(("file:", "/")) and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        configured = f"{warehouse}/_starmart_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def with_dense_key(
    df: DataFrame,
    name: str,
    order_by: Sequence[str | Column],
    key_type: str = "int",
) -> DataFrame:
    """Add column ``name`` numbering the rows 1..n in ``order_by`` order (ascending, NULLs last).

    The key is placed first.  The returned DataFrame reads from a checkpoint, so it is cheap to
    reuse and its keys never change on recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order = [(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in order_by]
    order.append(F.col("_tiebreak").asc())
    # The tiebreak numbers rows after a local sort on every column, so it depends only on which
    # rows a partition holds, not on the order a shuffle delivered them in: a retried task
    # reproduces it exactly, and identical copies still get distinct values to spread on.
    tiebroken = (
        df.sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in df.columns])
        .withColumn("_tiebreak", F.monotonically_increasing_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # The range bounds are sampled in a first pass over the input and the shuffle reads it
    # again; the persisted copy keeps the input (for the fact: all of its joins) from being
    # evaluated twice.  It is released once the numbered rows are checkpointed.
    try:
        tagged = (
            tiebroken.orderBy(*order)
            .withColumn("_position", F.monotonically_increasing_id())
            .drop("_tiebreak")
            .checkpoint(eager=True)
        )
    finally:
        tiebroken.unpersist()
    partition = F.shiftright(F.col("_position"), _POSITION_BITS)
    # One count per partition: a list bounded by the partition count, not by the data.
    sizes = dict(tagged.groupBy(partition.alias("p")).count().collect())
    offsets, running = [], 0
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(p, 0)
    offset = F.element_at(F.lit(offsets or [0]).cast("array<bigint>"), (partition + 1).cast("int"))
    in_partition = F.col("_position") - F.shiftleft(partition, _POSITION_BITS)
    key = (offset + in_partition + 1).cast(key_type)
    return tagged.select(key.alias(name), *[F.col(c) for c in df.columns])
