"""Building, auditing and publishing the star schema.

``build_star`` turns the nine staged tables into the six dimensions and the item fact as lazy
DataFrames (the dimension keys are materialised once, see ``operators.keys``).  ``build_warehouse``
is the refresh job: it audits the staged text first, builds the star, audits the built tables,
and publishes all seven tables as one set only when every audit passes.  The previously published
set stays current otherwise, and a refresh that stopped part-way is simply superseded by the next
one (see ``sources.store``).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import dimensions as D
from starmart.plans.fact import conform_fact, fact_rows, in_calendar_or_fail, with_fact_key
from starmart.plans.quality import (
    AUDIT_COLUMNS,
    audit_foreign_keys,
    audit_not_null,
    audit_types,
    audit_unique,
    customer_flag_audit,
    fact_flag_audit,
)
from starmart.schemas import CALENDAR_END, CALENDAR_START, WAREHOUSE
from starmart.session import run_concurrently
from starmart.sources.staging import Staging
from starmart.sources.store import PublishedSet, begin_run, open_current, publish_set, unfinished_runs

TABLE_NAMES = [t.name for t in WAREHOUSE]


@dataclass
class Warehouse:
    """The seven warehouse tables."""

    dim_date: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_seller: DataFrame
    dim_order_status: DataFrame
    dim_payment_type: DataFrame
    fact_order_items: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}

    @classmethod
    def from_tables(cls, tables: Mapping[str, DataFrame]) -> Warehouse:
        return cls(**{name: tables[name] for name in TABLE_NAMES})

    @classmethod
    def from_published(cls, published: PublishedSet) -> Warehouse:
        return cls.from_tables(published.tables())


def surviving_lines(staging: Mapping[str, DataFrame]) -> DataFrame:
    """Staged lines that the fact keeps, as text, multiplied by repeated order and customer rows.

    Dimension membership is tested with semi-joins on the natural keys, so no cast runs here.
    """
    orders = staging["order_headers"].filter(F.col("order_purchase_timestamp") != "")
    orders = orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
    customers = staging["customers"].select("customer_id", "customer_unique_id")
    persons = staging["customers"].filter(F.col("customer_unique_id") != "").select("customer_unique_id")
    statuses = D.order_status_rows(staging["order_headers"])
    products = staging["products"].filter(F.col("product_id") != "").select("product_id")
    sellers = staging["sellers"].filter(F.col("seller_id") != "").select("seller_id")
    by_order = (
        orders.join(customers, "customer_id")
        .join(persons, "customer_unique_id", "left_semi")
        .join(statuses, "order_status", "left_semi")
    )
    lines = staging["order_items"].filter((F.col("price") != "") & (F.col("freight_value") != ""))
    return (
        lines.join(by_order, "order_id")
        .join(products, "product_id", "left_semi")
        .join(sellers, "seller_id", "left_semi")
    )


def audit_candidates(staging: Mapping[str, DataFrame], with_fact_lines: bool = True) -> dict[str, DataFrame]:
    """The staged text rows that feed each typed warehouse column, before any cast.

    ``with_fact_lines=False`` leaves out the surviving item lines, whose rules a refresh counts
    from flags on the built fact instead."""
    candidates = {
        "dim_customer": D.customer_rows(staging["customers"]),
        "dim_product": D.product_rows(staging["products"], staging["category_translation"]),
        "dim_seller": D.seller_rows(staging["sellers"]),
        "dim_order_status": D.order_status_rows(staging["order_headers"]),
        "dim_payment_type": D.payment_type_rows(staging["order_payments"]),
        "order_payments": staging["order_payments"],
    }
    if with_fact_lines:
        candidates["fact_order_items"] = surviving_lines(staging)
    return candidates


def build_star(
    staging: Mapping[str, DataFrame],
    spark: SparkSession | None = None,
    calendar_start: str = CALENDAR_START,
    calendar_end: str = CALENDAR_END,
    fact_key: bool = False,
    type_flags: bool = False,
) -> Warehouse:
    """The six dimensions and the fact built from staging.

    Dimension keys are computed now (each dimension is materialised once); the fact stays lazy.
    ``fact_key`` adds ``order_item_fact_sk``, which needs one more materialisation of the fact and
    is only worth it when the fact is published or returned.  ``type_flags`` casts the fact
    leniently and carries one violation flag per type rule of the fact and the persons (see
    ``quality.fact_flag_audit`` and ``quality.customer_flag_audit``).
    """
    spark = spark or staging["order_items"].sparkSession
    calendar = D.dim_date(spark, calendar_start, calendar_end)
    # The five keyed dimensions are independent: materialise them concurrently.
    dims = run_concurrently(
        {
            "customer": lambda: D.dim_customer(staging["customers"], flagged=type_flags),
            "product": lambda: D.dim_product(staging["products"], staging["category_translation"]),
            "seller": lambda: D.dim_seller(staging["sellers"]),
            "status": lambda: D.dim_order_status(staging["order_headers"]),
            "payment_type": lambda: D.dim_payment_type(staging["order_payments"]),
        }
    )
    customer, product, seller = dims["customer"], dims["product"], dims["seller"]
    status, payment_type = dims["status"], dims["payment_type"]
    rows = fact_rows(staging, customer, product, seller, status, payment_type)
    if not type_flags:  # an audited build reports such lines instead
        rows = rows.filter(in_calendar_or_fail(calendar_start, calendar_end))
    fact = conform_fact(rows, type_flags=type_flags)
    if fact_key:
        fact = with_fact_key(fact)
    return Warehouse(calendar, customer, product, seller, status, payment_type, fact)


def warehouse_from_folder(spark: SparkSession, staging_dir: str, fact_key: bool = False) -> Warehouse:
    return build_star(Staging.from_folder(spark, staging_dir), spark, fact_key=fact_key)


@dataclass
class BuildResult:
    ok: bool
    row_counts: DataFrame | None
    audits: list[tuple[str, str, str, int]] = field(default_factory=list)
    published: PublishedSet | None = None
    unfinished_before: list[str] = field(default_factory=list)

    @property
    def violations(self) -> list[tuple[str, str, str, int]]:
        return [a for a in self.audits if a[3] > 0]


def collect_audits(df: DataFrame) -> list[tuple[str, str, str, int]]:
    # A few dozen rows: one per audited rule.
    return [tuple(r) for r in df.select(*AUDIT_COLUMNS).collect()]


def audit_built(tables: Mapping[str, DataFrame], flagged_lines: DataFrame) -> list[tuple[str, str, str, int]]:
    """Audit built tables, and the type flags of the fact lines that were built from text.

    All audits are one job, so their stages run side by side."""
    return collect_audits(
        audit_not_null(tables)
        .unionByName(audit_unique(tables))
        .unionByName(audit_foreign_keys(tables))
        .unionByName(fact_flag_audit(flagged_lines))
    )


def without_flags(table: DataFrame) -> DataFrame:
    return table.drop(*[c for c in table.columns if c.startswith("_bad_")])


def build_warehouse(
    spark: SparkSession,
    staging: Mapping[str, DataFrame],
    target: str,
    calendar_start: str = CALENDAR_START,
    calendar_end: str = CALENDAR_END,
    on_written: Callable[[str], None] | None = None,
    run_id: str | None = None,
) -> BuildResult:
    """Refresh the warehouse under ``target``: build, audit, publish all seven tables or none.

    Steps: audit the staged text (a malformed value would otherwise abort the casts) while the
    dimensions, then the fact, are built; audit NULLs, uniqueness and references on the built
    tables; publish the seven tables as one set when every count is zero.  On failure nothing
    is published and the previous set stays current.  Surrogate keys restart at 1 each build.
    ``run_id`` names a run that the caller began.
    """
    unfinished = [run for run in unfinished_runs(spark, target) if run != run_id]
    run_id = run_id or begin_run(spark, target)  # a stop at any later point leaves this trace

    def build() -> Warehouse | Exception:
        try:
            return build_star(staging, spark, calendar_start, calendar_end, fact_key=True, type_flags=True)
        except Exception as exc:  # a value the type audit reports; decided below
            return exc

    # The text audit of the dimensions and payments runs beside the build.  A malformed
    # dimension value that aborts a cast in the build is reported by it, which then decides the
    # outcome.  The text rules of the fact and the persons come from flags computed in the build;
    # persons are audited from their text only if the build stopped.
    candidates = audit_candidates(staging, with_fact_lines=False)
    others = {name: rows for name, rows in candidates.items() if name != "dim_customer"}
    done = run_concurrently({"types": lambda: collect_audits(audit_types(others)), "star": build})
    type_audit, wh = done["types"], done["star"]
    if isinstance(wh, Exception):
        type_audit = collect_audits(audit_types(candidates))
    else:
        type_audit = collect_audits(customer_flag_audit(wh.dim_customer)) + type_audit
    if any(v > 0 for *_, v in type_audit):
        return BuildResult(False, None, type_audit, None, unfinished)
    if isinstance(wh, Exception):
        raise wh
    tables = wh.tables()
    audits = audit_built(tables, tables["fact_order_items"]) + type_audit
    if any(v > 0 for *_, v in audits):
        return BuildResult(False, None, audits, None, unfinished)

    tables = {name: without_flags(table) for name, table in tables.items()}
    published = publish_set(spark, target, tables, write=_writer_for, on_written=on_written, run_id=run_id)
    return BuildResult(True, published.counts_frame(), audits, published, unfinished)


def _writer_for(df: DataFrame, path: str) -> None:
    """Store a warehouse table.  The keyed fact is already range-partitioned and sorted by date
    key (see ``fact.FACT_KEY_ORDER``), so writing it as it is gives date-clustered files."""
    df.write.mode("overwrite").parquet(path)


def published_warehouse(spark: SparkSession, target: str) -> Warehouse | None:
    current = open_current(spark, target)
    return Warehouse.from_published(current) if current is not None else None

