"""Refreshing the warehouse again and again, from one full delivery of raw tables after another.

Each delivery is built, audited and published like any refresh.  Reports and users read the tables
under fixed names, which move to the new set once it is complete.  The sets before it are removed
then, and so is what an unfinished run left; the figures of every load stay.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import reconcile
from starmart.plans.reports import monthly_revenue_yoy
from starmart.plans.warehouse import TABLE_NAMES, Warehouse, build_warehouse
from starmart.sources.store import OwnRuns, serve_tables, served_tables


class RecurringRefresh:
    """Keeps the views ``<database>.<table>`` at the latest good delivery.

    ``root`` holds the current set below ``warehouse`` and one record per delivery below ``loads``.
    Only runs that this object began are removed.
    """

    def __init__(self, spark: SparkSession, root: str, database: str) -> None:
        self._spark, self._root, self._database = spark, root.rstrip("/"), database
        self._target = f"{self._root}/warehouse"
        self._runs = OwnRuns(spark, self._target)
        self._current: str | None = None

    def warehouse(self) -> Warehouse:
        """The tables under their fixed names."""
        return Warehouse.from_tables(served_tables(self._spark, self._database, TABLE_NAMES))

    def refresh(self, delivery: int, staging: Mapping[str, DataFrame]) -> None:
        """Replace the served tables by those built from ``staging`` and record the load's figures.

        If the build stops or an audit fails, its partial output is removed, the tables stay as they
        are, and the cause is raised.  A repeated delivery replaces its own record.
        """
        run = self._runs.begin()
        try:
            result = build_warehouse(self._spark, staging, self._target, run_id=run)
            if not result.ok:
                raise RuntimeError(f"audits failed, delivery {delivery} not published: {result.violations}")
            serve_tables(result.published, self._database)
            self._current = run
        finally:
            self._runs.remove_all_but(self._current)
        stored = self.warehouse()
        revenue = monthly_revenue_yoy(stored).agg(F.sum("revenue").alias("revenue"))
        figures = reconcile(staging["order_items"], stored.fact_order_items).crossJoin(revenue)
        figures.select(
            F.col("staging_rows").cast("bigint").alias("staging_rows"),
            F.col("warehouse_rows").cast("bigint").alias("warehouse_rows"),
            F.col("rows_filtered").cast("bigint").alias("rows_filtered"),
            F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("reported_revenue"),
        ).coalesce(1).write.mode("overwrite").parquet(f"{self._root}/loads/delivery={delivery}")

    def loads(self) -> DataFrame:
        """The figures of every delivery: rows staged, loaded and dropped, and revenue reported."""
        columns = "staging_rows bigint, warehouse_rows bigint, rows_filtered bigint, reported_revenue decimal(20,2)"
        loads = self._spark.read.schema(f"{columns}, delivery int").parquet(f"{self._root}/loads")
        return loads.select("delivery", *[c for c in loads.columns if c != "delivery"])
