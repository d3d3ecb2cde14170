"""Merging batches into published tables, and refreshing them from one delivery after another."""

from __future__ import annotations

import pytest
from golden import GOLDEN, golden_staging
from oracle import diff
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans.incremental import merge_refresh, natural_fact
from starmart.plans.recurring import RecurringRefresh
from starmart.plans.reports import monthly_revenue_yoy
from starmart.plans.warehouse import build_warehouse, published_warehouse
from starmart.schemas import STAGING_TABLES, WAREHOUSE
from starmart.sources.store import committed_runs, open_current, unfinished_runs

LATE_ORDERS = {"o2", "o4", "o5"}


def _batches(spark):
    """The made-up tables in two batches; the lowest account of person u1 comes with the second."""
    first, second = {}, {}
    for table in ("order_headers", "order_items", "order_payments"):
        first[table] = [r for r in GOLDEN[table] if r[0] not in LATE_ORDERS]
        second[table] = [r for r in GOLDEN[table] if r[0] in LATE_ORDERS]
    late_account = ("a0", "u1", "50000", "recife", "PE")
    new_person = ("c9", "u0", "60000", "fortaleza", "CE")
    second["order_headers"] += [
        ("o9", "a0", "invoiced", "2018-04-01 10:00:00", None, None, None, None),
        ("o10", "c9", "delivered", "2018-04-02 10:00:00", None, None, None, None),
    ]
    second["order_items"] += [("o9", "1", "p1", "s1", None, "5", "1"), ("o10", "1", "p2", "s2", None, "7", "1")]
    first["customers"], second["customers"] = GOLDEN["customers"], [late_account, new_person]
    whole = {t: first[t] + second[t] for t in first}
    return [golden_staging(spark, **tables) for tables in (first, second, whole)]


def _without_keys(wh):
    keys = {t.name: t.primary_key for t in WAREHOUSE}
    tables = {n: t.drop(keys[n]) for n, t in wh.tables().items() if n not in ("fact_order_items", "dim_date")}
    return tables | {"fact": natural_fact(wh)}


def test_merged_tables_equal_a_full_build(spark, scratch_dir):
    first, second, whole = _batches(spark)
    target = f"{scratch_dir}/warehouse"
    before = build_warehouse(spark, first, target).published
    result = merge_refresh(spark, target, second, first["customers"])
    assert result.ok
    merged = published_warehouse(spark, target)
    full = _published(build_warehouse(spark, whole, f"{scratch_dir}/full"))
    for (name, a), b in zip(_without_keys(merged).items(), _without_keys(full).values(), strict=True):
        problem = diff([tuple(r) for r in a.collect()], [tuple(r) for r in b.select(a.columns).collect()])
        assert not problem, (name, problem)
    changes = {r.table_name: tuple(r)[1:] for r in result.changes.collect()}
    assert changes["dim_customer"] == (2, 3, 1)  # u1 moved to the address of the lower account
    assert changes["dim_order_status"][2] == 0 and changes["fact_order_items"][2] == 0
    old = {r.customer_unique_id: r.customer_sk for r in before.table("dim_customer").collect()}
    new = {r.customer_unique_id: r.customer_sk for r in merged.dim_customer.collect()}
    assert old.items() <= new.items() and len(set(new.values())) == 3


def _published(result):
    assert result.ok, result.violations
    return type(published_warehouse(result.published.spark, result.published.root)).from_published(result.published)


@pytest.mark.parametrize(
    "line, day", [("not a number", "2018-04-01 10:00:00"), ("5", "2019-04-01 10:00:00")]
)
def test_a_failed_audit_keeps_the_first_batch(spark, scratch_dir, line, day):
    first, second, _ = _batches(spark)
    order = ("o9", "c1", "delivered", day, None, None, None, None)
    bad = golden_staging(spark, order_headers=[order], order_items=[("o9", "1", "p1", "s1", None, line, "1")])
    target = f"{scratch_dir}/warehouse"
    published = build_warehouse(spark, first, target).published
    result = merge_refresh(spark, target, bad, first["customers"])
    assert not result.ok and result.violations and result.changes is None
    assert open_current(spark, target).run_id == published.run_id


def test_deliveries_replace_each_other_under_fixed_names(spark, scratch_dir):
    first, _, whole = _batches(spark)
    refresh = RecurringRefresh(spark, scratch_dir, f"sales_{scratch_dir[-8:]}")
    refresh.refresh(1, first)
    small = refresh.warehouse().fact_order_items.count()
    bad = golden_staging(spark, order_items=[("o1", "1", "p1", "s1", None, "free", "1")])
    with pytest.raises(RuntimeError, match="delivery 2"):
        refresh.refresh(2, bad)
    assert refresh.warehouse().fact_order_items.count() == small
    refresh.refresh(2, whole)
    stored = refresh.warehouse()
    assert stored.fact_order_items.count() > small
    loads = {r.delivery: r for r in refresh.loads().collect()}
    assert sorted(loads) == [1, 2] and loads[1].warehouse_rows == small
    assert all(r.rows_filtered == r.staging_rows - r.warehouse_rows for r in loads.values())
    reported = monthly_revenue_yoy(stored).agg(F.sum("revenue")).first()[0]
    assert loads[2].reported_revenue == reported
    target = f"{scratch_dir}/warehouse"
    assert len(committed_runs(spark, target)) == 1 and not unfinished_runs(spark, target)


def test_audits_report_a_purchase_outside_the_calendar(spark, scratch_dir):
    orders = [*GOLDEN["order_headers"], ("o9", "c1", "delivered", "2019-05-01 10:00:00", None, None, None, None)]
    lines = [*GOLDEN["order_items"], ("o9", "1", "p1", "s1", None, "5", "1")]
    staging = golden_staging(spark, order_headers=orders, order_items=lines)
    for table in STAGING_TABLES:
        staging[table].write.parquet(f"{scratch_dir}/{table}.parquet")
    broken = {r.column_name: r.violations for r in jobs.audit_foreign_keys(spark, scratch_dir).collect()}
    assert broken == dict.fromkeys(broken, 0) | {"date_sk": 1} and len(broken) == 6
    for audit in (jobs.audit_not_null, jobs.audit_unique):
        assert all(r.violations == 0 for r in audit(spark, scratch_dir).collect())
