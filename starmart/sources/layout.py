"""Clustered table layout: rows ordered by a key so that key filters skip unrelated files.

Parquet keeps min/max statistics per file and row group.  When a table is range-partitioned and
sorted on a key before writing, each file covers a narrow, mostly disjoint key range, and a filter
on that key reads only the files whose range can match (``PushedFilters`` in the scan).  Optionally
the files are also split into folders by a low-cardinality column for partition pruning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_clustered(
    df: DataFrame,
    path: str,
    sort_by: Sequence[str],
    partition_by: Sequence[str] | None = None,
    files: int | None = None,
) -> None:
    """Write ``df`` to ``path`` range-partitioned and sorted on ``sort_by``.

    ``files`` fixes the number of range partitions (default: the session's shuffle partitions).
    The rows are unchanged; only their placement in files differs.
    """
    spark = df.sparkSession
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartitionByRange(n, *sort_by).sortWithinPartitions(*sort_by)
    writer = laid_out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)

