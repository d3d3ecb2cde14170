"""Joins in which one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SHARE = 2000  # a key with more than 1 / _SHARE of all rows is hot, so fewer than _SHARE keys are


def join_members(members: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Inner join of many ``members`` to their ``groups``, which hold every key once.

    Members of hot keys stay where they are and meet a broadcast copy of their few groups; only the
    others are shuffled, so no task receives a large group.
    """
    sizes = members.groupBy(key).count()
    most = members.count() / _SHARE
    hot = F.broadcast(sizes.where(F.col("count") > most).select(key))
    frequent = members.join(F.broadcast(groups.join(hot, key, "left_semi")), key)
    return frequent.unionByName(members.join(hot, key, "left_anti").join(groups, key))
