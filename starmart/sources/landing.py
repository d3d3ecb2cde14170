"""Landing the nine raw CSV files as staged text tables.

Each file is read with its table's fixed all-text schema (columns bind by position, nothing is
inferred or trimmed), written to Parquet, and the nine tables are published together as one set:
a rerun replaces the whole set, never appends, and a ragged row in any file fails the run before
anything is published.  Writing all columns to Parquet is also what makes every row get parsed;
a pruned read (such as a bare ``count()``) would skip the field-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import STAGING_TABLES
from starmart.sources.staging import Staging, read_raw_csv
from starmart.sources.store import PublishedSet, open_current, publish_set


def raw_file_path(csv_dir: str, table: str) -> str:
    """Where the raw file (or folder of part files) of ``table`` lies: ``<csv_dir>/<table>.csv``."""
    return f"{csv_dir.rstrip('/')}/{table}.csv"


def stage_raw_files(spark: SparkSession, csv_dir: str, target: str) -> PublishedSet:
    """Read the nine raw files and publish them as the staged table set under ``target``.

    Line breaks inside quoted fields are kept in every table.  A ragged row fails the whole run, and
    nothing is published.
    """
    tables = {t: read_raw_csv(spark, raw_file_path(csv_dir, t), t) for t in STAGING_TABLES}
    return publish_set(spark, target, tables)


def staged_tables(spark: SparkSession, target: str) -> Staging:
    """The currently published staged tables under ``target``."""
    current = open_current(spark, target)
    if current is None:
        raise FileNotFoundError(f"nothing staged under {target}")
    return Staging(spark, current.tables())


def staged_row_counts(published: PublishedSet) -> DataFrame:
    """``table_name, row_count`` of a staged set, in the staged table order."""
    order = {t: i for i, t in enumerate(STAGING_TABLES)}
    rows = sorted(published.row_counts.items(), key=lambda kv: order.get(kv[0], len(order)))
    return published.spark.createDataFrame(rows, "table_name string, row_count bigint")
