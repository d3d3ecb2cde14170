"""The end-to-end refresh: stage the raw files, build and audit the warehouse, reconcile, and
write both reports, in that order.  A step starts only after the previous one succeeded.

Every step publishes through ``sources.store``, so a rerun on the same files leaves the same
tables, and a failure leaves the previously published sets current.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import reconcile
from starmart.plans import reports
from starmart.plans.warehouse import Warehouse, build_warehouse, published_warehouse
from starmart.sources.landing import stage_raw_files, staged_tables
from starmart.sources.store import publish_set

_log = logging.getLogger(__name__)

STEPS = [
    "stage_raw_files",
    "build_warehouse",
    "load_reconciliation",
    "monthly_revenue_yoy",
    "top_sellers_per_state",
]


@dataclass
class RefreshLayout:
    """Folders of one refresh root: staged set, warehouse set, and a set per reconciliation or report."""

    root: str

    @property
    def staging(self) -> str:
        return f"{self.root.rstrip('/')}/staging"

    @property
    def warehouse(self) -> str:
        return f"{self.root.rstrip('/')}/warehouse"

    def result(self, step: str) -> str:
        """Where the reconciliation or a report is published."""
        return f"{self.root.rstrip('/')}/reports/{step}"


def full_refresh(spark: SparkSession, csv_dir: str, root: str) -> DataFrame:
    """Run the five steps; return ``step, status, rows`` (rows returned by each step).

    The reconciliation and each report are stored as table sets of their own.  The cause of a
    failed step is logged.
    """
    layout = RefreshLayout(root)

    def stage() -> int:
        return len(stage_raw_files(spark, csv_dir, layout.staging).row_counts)

    def build() -> int:
        result = build_warehouse(spark, staged_tables(spark, layout.staging), layout.warehouse)
        if not result.ok:
            raise RuntimeError(f"audits failed: {result.violations}")
        return len(result.published.row_counts)

    def stored(name: str, result: DataFrame) -> int:
        return publish_set(spark, layout.result(name), {name: result}).row_counts[name]

    def reconciliation() -> int:
        lines = staged_tables(spark, layout.staging)["order_items"]
        loaded = published_warehouse(spark, layout.warehouse).fact_order_items
        return stored("load_reconciliation", reconcile(lines, loaded))

    def report(plan: Callable[[Warehouse], DataFrame]) -> int:
        return stored(plan.__name__, plan(published_warehouse(spark, layout.warehouse)))

    steps = [
        stage,
        build,
        reconciliation,
        lambda: report(reports.monthly_revenue_yoy),
        lambda: report(reports.top_sellers_per_state),
    ]
    results: list[tuple[str, str, int | None]] = []
    for name, step in zip(STEPS, steps, strict=True):
        if results and results[-1][1] != "ok":
            results.append((name, "skipped", None))
            continue
        try:
            results.append((name, "ok", step()))
        except Exception:
            _log.exception("refresh step %s failed", name)
            results.append((name, "failed", None))
    return spark.createDataFrame(results, "step string, status string, rows bigint")
