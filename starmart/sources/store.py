"""Publishing a set of tables as one unit.

Parquet overwrites are not atomic, and a refresh writes several tables.  Each refresh therefore
writes into its own run folder, ``<root>/runs/<run_id>/<table>``, and becomes visible only when a
one-row commit record ``<root>/commits/run_id=<run_id>`` is written after every table is complete.
Readers take the newest committed run, so they see either the previous complete set or the new
complete set, never a mix.  A run that stopped part-way leaves a begin record without a commit
record; it is recognised as unfinished and its folder is never read.

Everything goes through Spark's own readers and writers, so ``root`` may be any Hadoop-compatible
shared location.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import run_concurrently


def new_run_id() -> str:
    """Sortable, unique run identifier: UTC time to the microsecond plus a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _root(root: str) -> str:
    return root.rstrip("/")


def run_table_path(root: str, run_id: str, table: str) -> str:
    return f"{_root(root)}/runs/{run_id}/{table}"


def _record(spark: SparkSession, root: str, kind: str, run_id: str, tables: Mapping[str, int]) -> None:
    rows = [(run_id, name, int(n)) for name, n in tables.items()] or [(run_id, "", 0)]
    df = spark.createDataFrame(rows, "run_id string, table_name string, row_count bigint")
    df.coalesce(1).write.mode("overwrite").parquet(f"{_root(root)}/{kind}/run_id={run_id}")


def _records(spark: SparkSession, root: str, kind: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{_root(root)}/{kind}")
    except Exception as exc:  # no record written yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def committed_runs(spark: SparkSession, root: str) -> list[str]:
    """Committed run ids, oldest first."""
    df = _records(spark, root, "commits")
    if df is None:
        return []
    return [r.run_id for r in df.select("run_id").distinct().orderBy("run_id").collect()]


def unfinished_runs(spark: SparkSession, root: str) -> list[str]:
    """Runs that began but never committed: their output is partial and is never read."""
    begun = _records(spark, root, "begins")
    if begun is None:
        return []
    done = _records(spark, root, "commits")
    ids = begun.select("run_id").distinct()
    if done is not None:
        ids = ids.join(done.select("run_id").distinct(), "run_id", "left_anti")
    return [r.run_id for r in ids.orderBy("run_id").collect()]


def current_run(spark: SparkSession, root: str) -> str | None:
    runs = committed_runs(spark, root)
    return runs[-1] if runs else None


@dataclass
class PublishedSet:
    """The tables of one committed run."""

    spark: SparkSession
    root: str
    run_id: str
    row_counts: dict[str, int]

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(run_table_path(self.root, self.run_id, name))

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in self.row_counts}

    def counts_frame(self) -> DataFrame:
        rows = sorted(self.row_counts.items(), key=lambda kv: (-kv[1], kv[0]))
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")


def open_current(spark: SparkSession, root: str) -> PublishedSet | None:
    """The newest committed set under ``root``, or None when nothing was ever published."""
    run_id = current_run(spark, root)
    if run_id is None:
        return None
    commits = _records(spark, root, "commits")
    rows = commits.filter(F.col("run_id") == run_id).collect()
    counts = {r.table_name: int(r.row_count) for r in rows if r.table_name}
    return PublishedSet(spark, root, run_id, counts)


def begin_run(spark: SparkSession, root: str) -> str:
    """Record that a run starts; until it commits it counts as unfinished.  Returns its id."""
    run_id = new_run_id()
    _record(spark, root, "begins", run_id, {})
    return run_id


def publish_set(
    spark: SparkSession,
    root: str,
    tables: Mapping[str, DataFrame],
    write: Callable[[DataFrame, str], None] | None = None,
    on_written: Callable[[str], None] | None = None,
    run_id: str | None = None,
) -> PublishedSet:
    """Write every table into a fresh run folder, then commit the run.

    ``write(df, path)`` stores one table (Parquet overwrite by default).  ``on_written(name)`` is
    called after each table is stored, e.g. to report progress.  If anything fails before the
    commit record is written, the previously committed set stays current.  ``run_id`` names a run
    that ``begin_run`` started; without it a new one starts here.
    """
    run_id = run_id or begin_run(spark, root)
    write = write or (lambda df, path: df.write.mode("overwrite").parquet(path))

    def store(name: str, df: DataFrame) -> int:
        path = run_table_path(root, run_id, name)
        write(df, path)
        if on_written is not None:
            on_written(name)
        return spark.read.parquet(path).count()

    # Tables are independent: write them concurrently; the commit waits for all of them.
    counts = run_concurrently({name: (lambda n=name, d=df: store(n, d)) for name, df in tables.items()})
    _record(spark, root, "commits", run_id, counts)
    return PublishedSet(spark, root, run_id, counts)


def list_tables(spark: SparkSession, root: str) -> list[str]:
    """Names of the tables in the current committed set under ``root`` (empty when none)."""
    current = open_current(spark, root)
    return sorted(current.row_counts) if current is not None else []


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the current committed set under ``root``."""
    current = open_current(spark, root)
    if current is None or name not in current.row_counts:
        raise FileNotFoundError(f"no published table {name} under {root}")
    return current.table(name)


def serve_tables(published: PublishedSet, database: str) -> None:
    """Point the views ``<database>.<table>`` at a published set, so that queries keep their names.

    Each view is replaced in one step.  A query that needs all tables of one set together reads
    them with ``open_current``.
    """
    spark = published.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in published.row_counts:
        path = run_table_path(published.root, published.run_id, name)
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{path}`")


def served_tables(spark: SparkSession, database: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """The tables served under fixed names."""
    return {name: spark.table(f"`{database}`.`{name}`") for name in names}


class OwnRuns:
    """The runs that this object began under ``root``, which it may also remove."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root, self._begun = spark, _root(root), []

    def begin(self) -> str:
        self._begun.append(begin_run(self._spark, self._root))
        return self._begun[-1]

    def remove_all_but(self, run_id: str | None) -> None:
        """Remove tables and records of every other run begun here, finished or not.

        Commit records go first, so a reader never finds a committed run without its tables."""
        for old in [run for run in self._begun if run != run_id]:
            for folder in (f"commits/run_id={old}", f"runs/{old}", f"begins/run_id={old}"):
                path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._root}/{folder}")
                path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
            self._begun.remove(old)
