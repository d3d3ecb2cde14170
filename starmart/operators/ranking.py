"""Group-wise selection: first row per key, top-n per group, previous period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import with_dense_key


def _cols(cs: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep, per key, the whole row that sorts first on ``order_by`` (ascending, NULLs last).

    Written as ``min`` over a struct rather than a ``row_number`` window: the aggregate is combined
    map-side, so a key with a huge number of rows is reduced before the shuffle instead of being
    sorted in one task.  Rows tied on every ``order_by`` column are identical in what is kept.
    The struct holds each column once, since all of it is shuffled.
    """
    rest = [c for c in df.columns if c not in keys]
    ordering: list[Column] = []
    for c in order_by:
        ordering.extend([F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(f"_v_{c}")])
    payload = [F.col(c).alias(f"_v_{c}") for c in rest if c not in order_by]
    best = F.min(F.struct(*ordering, *payload)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best._v_{c}").alias(c) for c in rest])


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str | Column],
    order_by: Sequence[Column],
    n: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Number rows within each group by ``order_by`` (``row_number``) and keep numbers 1..n.

    Filtering directly on the row number lets Spark insert a per-group limit before the shuffle
    (``WindowGroupLimit``), so each task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*_cols(partition_by)).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= n)


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows under a total order; Spark plans a per-task top-n and a final merge."""
    return df.orderBy(*order_by).limit(n)


def with_previous(
    df: DataFrame,
    columns: Sequence[str],
    partition_by: Sequence[str],
    order_by: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c``: the value of ``c`` in the previous row of the same partition."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    for c in columns:
        df = df.withColumn(prefix + c, F.lag(c).over(w))
    return df


def rank_within_groups(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str | Column], name: str = "rank"
) -> DataFrame:
    """Number rows 1, 2, 3, ... within each group, in ``order_by`` order (ascending, NULLs last;
    negate a numeric column to order it descending), without putting a group in one task.

    Rows are numbered once over the whole table in (group, order) order by the dense-key
    operator, which range-partitions the rows, so a group holding a large share of them spreads
    over many tasks.  A row's number in its group is its global number minus the group's first
    number, plus one; the first numbers come from a grouped minimum (combined map-side).  NULL
    group values form a group of their own.
    """
    keyed = with_dense_key(df, "_global", [*partition_by, *order_by], key_type="bigint")
    firsts = keyed.groupBy(*[F.col(c).alias(f"_group_{c}") for c in partition_by]).agg(
        F.min("_global").alias("_first")
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_group_{c}")) for c in partition_by]
    joined = keyed.join(firsts, cond)
    return joined.select(*df.columns, (F.col("_global") - F.col("_first") + 1).alias(name))
