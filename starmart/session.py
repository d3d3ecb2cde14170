"""Session settings the jobs rely on, and the shared work folder they write into."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

from starmart.operators.keys import ensure_checkpoint_dir

# Settings every job expects.  They are runtime SQL settings, so they can be applied to a
# session that a scheduler or notebook created.
RECOMMENDED_SQL_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

WORK_DIR_CONF = "spark.starmart.workDir"

T = TypeVar("T")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs expect to an existing session."""
    for key, value in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs: ``spark.starmart.workDir``, else ``<checkpoint dir>/starmart``."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/starmart"


def run_concurrently(tasks: dict[str, Callable[[], T]], max_workers: int = 8) -> dict[str, T]:
    """Run independent Spark actions from several driver threads, so that their jobs share the
    cluster instead of queueing one after another.  Results keep the order of ``tasks``; the
    first failure is raised."""
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: futures[name].result() for name in tasks}
