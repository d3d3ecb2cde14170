"""Row counts of several tables in one labelled result."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each table, largest first (0 for an empty table).

    Each branch is an ungrouped count, which Spark computes as per-task partial counts plus one
    tiny final merge; the branches are stacked with ``unionByName``.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint")
        )
        for name, df in tables.items()
    ]
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.orderBy(F.col("row_count").desc(), F.col("table_name"))


def reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row: ``staging_rows``, ``warehouse_rows`` and ``rows_filtered`` (their difference).

    Both inputs are reduced to a side marker and counted in a single aggregate, so each side is
    scanned once and only per-task partial counts cross the shuffle.
    """
    marked = source.select(F.lit(True).alias("_source")).unionByName(
        target.select(F.lit(False).alias("_source"))
    )
    counts = marked.agg(
        F.count_if(F.col("_source")).cast("bigint").alias("staging_rows"),
        F.count_if(~F.col("_source")).cast("bigint").alias("warehouse_rows"),
    )
    return counts.select(
        "staging_rows",
        "warehouse_rows",
        (F.col("staging_rows") - F.col("warehouse_rows")).alias("rows_filtered"),
    )
