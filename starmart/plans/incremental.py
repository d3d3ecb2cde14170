"""Applying a later batch of orders to an existing warehouse without a full rebuild.

A batch carries order headers with their items, payments and reviews, plus the customers, products,
sellers and translations that came with them.  Merging it:

* updates the attributes of known dimension members and adds the members not seen before, numbered
  after the current largest key, so existing keys never change;
* rebuilds the fact rows of the batch's orders against the merged dimensions;
* replaces, per ``order_id``, every existing fact row of an order the batch carries (an upsert on
  ``order_id``: a left anti-join on the batch's order ids plus a union).

The result equals a full rebuild over both batches, up to the values of the surrogate keys, which
is why ``natural_fact`` projects the fact onto natural values for comparison and export.
``merge_refresh`` applies a batch to the published tables: it merges, audits and publishes.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import with_dense_key
from starmart.operators.keys import ensure_checkpoint_dir
from starmart.plans import dimensions as D
from starmart.plans.fact import FACT_KEY_ORDER, conform_fact, fact_rows, in_calendar_or_fail
from starmart.plans.quality import audit_types
from starmart.plans.warehouse import (
    Warehouse,
    audit_built,
    audit_candidates,
    collect_audits,
    published_warehouse,
    without_flags,
)
from starmart.schemas import CALENDAR_END, CALENDAR_START, WAREHOUSE_BY_NAME
from starmart.session import run_concurrently
from starmart.sources.layout import write_clustered
from starmart.sources.store import PublishedSet, open_current, publish_set


def merge_dimension(current: DataFrame, members: DataFrame, key: str, sk: str) -> DataFrame:
    """``current`` with the attributes of ``members`` where the natural ``key`` is known, plus the
    members whose key it lacks, keyed after its largest key."""
    attributes = [c for c in current.columns if c not in (key, sk)]
    updated = current
    if attributes:
        # One row per key, so that a repeated member cannot multiply a known one.
        incoming = members.groupBy(F.col(key).alias("_key")).agg(F.min(F.struct(*attributes)).alias("_new"))
        joined = current.join(incoming, current[key] == incoming["_key"], "left")
        values = [
            F.when(F.col("_key").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
            for c in attributes
        ]
        # Audits, the fact and the published table all read the result, so it is stored.
        ensure_checkpoint_dir(current.sparkSession)
        updated = joined.select(sk, key, *values).checkpoint()
    fresh = members.join(current.select(key), key, "left_anti")
    offset = F.coalesce(current.agg(F.max(sk)).scalar(), F.lit(0))
    keyed = with_dense_key(fresh, sk, [key])
    keyed = keyed.withColumn(sk, (F.col(sk) + offset).cast(current.schema[sk].dataType))
    return updated.select(*current.columns).unionByName(keyed.select(*current.columns))


def _with_earlier(customers: DataFrame, earlier: DataFrame | None, keys: DataFrame) -> DataFrame:
    """A batch's accounts and the earlier accounts that share a value with the column of ``keys``."""
    if earlier is None:
        return customers
    found = earlier.join(keys.distinct(), keys.columns, "left_semi")
    return customers.unionByName(found.select(*customers.columns))


def merge_batch(
    wh: Warehouse,
    batch: Mapping[str, DataFrame],
    earlier_customers: DataFrame | None = None,
    type_flags: bool = False,
) -> tuple[Warehouse, DataFrame]:
    """The warehouse after upserting ``batch`` by ``order_id``, and the batch's own fact lines.

    A person's address is that of the lowest account, so unless the batch holds all accounts, those
    delivered before are needed as ``earlier_customers``; only those of the batch's persons and
    orders are used.  ``type_flags`` lets malformed lines through with flags for an audit; otherwise they and
    lines outside the calendar fail the job.
    """
    accounts = batch["customers"]
    persons = _with_earlier(accounts, earlier_customers, accounts.select("customer_unique_id"))
    buyers = _with_earlier(accounts, earlier_customers, batch["order_headers"].select("customer_id"))
    products = D.product_rows(batch["products"], batch["category_translation"])
    incoming = {
        "dim_customer": D.conform_customer(D.customer_rows(persons)),
        "dim_product": D.conform_product(products),
        "dim_seller": D.conform_seller(D.seller_rows(batch["sellers"])),
        "dim_order_status": D.order_status_rows(batch["order_headers"]),
        "dim_payment_type": D.payment_type_rows(batch["order_payments"]),
    }
    current = wh.tables()

    def merged(name: str) -> DataFrame:
        spec = WAREHOUSE_BY_NAME[name]
        return merge_dimension(current[name], incoming[name], spec.natural_key, spec.primary_key)

    dims = run_concurrently({name: (lambda n=name: merged(n)) for name in incoming})
    rows = fact_rows({**batch, "customers": buyers}, *dims.values())
    if not type_flags:
        rows = rows.filter(in_calendar_or_fail(CALENDAR_START, CALENDAR_END))
    lines = conform_fact(rows, type_flags=type_flags)
    fact_sk = WAREHOUSE_BY_NAME["fact_order_items"].primary_key
    if fact_sk in wh.fact_order_items.columns:
        last = F.coalesce(wh.fact_order_items.agg(F.max(fact_sk)).scalar(), F.lit(0))
        lines = with_dense_key(lines, fact_sk, FACT_KEY_ORDER, key_type="bigint")
        lines = lines.withColumn(fact_sk, F.col(fact_sk) + last)
    batch_orders = batch["order_headers"].select("order_id").distinct()
    kept = wh.fact_order_items.join(batch_orders, "order_id", "left_anti")
    new = without_flags(lines)
    fact = kept.select(*new.columns).unionByName(new)
    return Warehouse(wh.dim_date, *dims.values(), fact), lines


@dataclass
class MergeResult:
    """Outcome of a merge: ``changes`` has one row per table, or is None if an audit failed."""

    ok: bool
    changes: DataFrame | None
    audits: list[tuple[str, str, str, int]] = field(default_factory=list)
    published: PublishedSet | None = None

    @property
    def violations(self) -> list[tuple[str, str, str, int]]:
        return [a for a in self.audits if a[3] > 0]


def merge_refresh(
    spark: SparkSession, target: str, batch: Mapping[str, DataFrame], earlier_customers: DataFrame | None = None
) -> MergeResult:
    """Merge a batch into the warehouse published under ``target``, audit it and publish all tables.

    ``changes`` reports ``table_name``, ``rows_before``, ``rows_after`` and ``members_changed``
    (members published before whose attributes differ now; 0 for the fact).  If an audit fails,
    nothing is published and the previous tables stay current.
    """
    before = open_current(spark, target)
    if before is None:
        raise FileNotFoundError(f"no warehouse published under {target}")
    type_audit = collect_audits(audit_types(audit_candidates(batch, with_fact_lines=False)))
    if any(n > 0 for *_, n in type_audit):
        return MergeResult(False, None, type_audit)
    merged, lines = merge_batch(published_warehouse(spark, target), batch, earlier_customers, type_flags=True)
    tables = merged.tables()
    audits = audit_built(tables, lines) + type_audit
    if any(n > 0 for *_, n in audits):
        return MergeResult(False, None, audits)

    def write(df: DataFrame, path: str) -> None:
        if "date_sk" in df.columns and "order_id" in df.columns:  # the fact, clustered by date
            write_clustered(df, path, sort_by=FACT_KEY_ORDER[:3])
        else:
            df.write.mode("overwrite").parquet(path)

    published = publish_set(spark, target, tables, write=write)
    changed = run_concurrently(
        {name: (lambda n=name: _members_changed(n, before, published)) for name in tables}
    )
    rows = [(t, before.row_counts[t], published.row_counts[t], changed[t]) for t in tables]
    columns = "table_name string, rows_before bigint, rows_after bigint, members_changed bigint"
    return MergeResult(True, spark.createDataFrame(rows, columns), audits, published)


def _members_changed(name: str, before: PublishedSet, after: PublishedSet) -> int:
    spec = WAREHOUSE_BY_NAME[name]
    if name == "fact_order_items":
        return 0
    old, new = before.table(name), after.table(name)
    others = [c for c in old.columns if c != spec.primary_key]
    old = old.select(spec.primary_key, F.struct(*others).alias("_old"))
    new = new.select(spec.primary_key, F.struct(*others).alias("_new"))
    return old.join(new, spec.primary_key).where(~F.col("_old").eqNullSafe(F.col("_new"))).count()


def natural_fact(wh: Warehouse) -> DataFrame:
    """The fact with natural values in place of the dimension keys."""
    f = wh.fact_order_items
    return (
        f.join(wh.dim_customer.select("customer_sk", "customer_unique_id"), "customer_sk")
        .join(wh.dim_product.select("product_sk", "product_id"), "product_sk")
        .join(wh.dim_seller.select("seller_sk", "seller_id"), "seller_sk")
        .join(wh.dim_order_status.select("order_status_sk", "order_status"), "order_status_sk")
        .join(wh.dim_payment_type.select("payment_type_sk", "payment_type"), "payment_type_sk", "left")
        .select(
            "order_id",
            "order_item_id",
            "customer_unique_id",
            "product_id",
            "seller_id",
            "date_sk",
            "order_status",
            "payment_type",
            "price",
            "freight_value",
            "payment_value",
            "payment_installments",
            "total_value",
        )
    )
