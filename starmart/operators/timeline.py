"""Running values along the time line of each key, for keys of any size.

A window over a key reads all rows of that key in one task.  These operators cut each time line into
blocks (days, for instance) that are windowed on their own.  What a block passes on to the later ones
is one row, so a task never holds more of a key than one block, or one row per block.

Keys must not be null.  Rows that tie in ``order_by`` count in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _carried(
    df: DataFrame, keys: Sequence[str], block: str, per_block: Column, over_blocks: Column
) -> DataFrame:
    """One row per key and block with ``_carried``, the ``over_blocks`` of all earlier blocks."""
    blocks = df.groupBy(*keys, block).agg(per_block.alias("_of_block"))
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select(*keys, block, over_blocks.over(earlier).alias("_carried"))


def with_latest(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    block: str,
    order_by: Sequence[str],
    before: bool = False,
) -> DataFrame:
    """Add ``name``: the newest value that isn't null up to each row, or before it with ``before``.

    Rows count in ascending order of ``order_by`` within a block, and blocks in ascending order.
    """
    end = -1 if before else Window.currentRow
    in_block = Window.partitionBy(*keys, block).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, end)
    place = F.when(value.isNotNull(), F.struct(*order_by))
    carried = _carried(df, keys, block, F.max_by(value, place), F.last("_of_block", ignorenulls=True))
    within = df.withColumn("_within", F.last(value, ignorenulls=True).over(in_block))
    joined = within.join(carried, [*keys, block], "left")
    return joined.withColumn(name, F.coalesce("_within", "_carried")).drop("_within", "_carried")


def with_running_sum(
    df: DataFrame, name: str, value: str, keys: Sequence[str], block: str, order_by: Sequence[str | Column]
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows of the key up to each row."""
    in_block = Window.partitionBy(*keys, block).orderBy(*order_by)
    running = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = _carried(df, keys, block, F.sum(value), F.sum("_of_block"))
    within = df.withColumn("_within", F.sum(value).over(running))
    joined = within.join(carried, [*keys, block], "left")
    total = F.coalesce("_within", F.lit(0)) + F.coalesce("_carried", F.lit(0))
    return joined.withColumn(name, total).drop("_within", "_carried")
