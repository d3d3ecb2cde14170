"""Physical plan checks: no Python in the hot path, filters reach the scan, per-group limits run
before the shuffle, and small fixed tables are broadcast."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from golden import golden_staging
from starmart import jobs
from starmart.plans import dashboard, reports, warehouse
from starmart.plans.fact import fact_rows
from starmart.plans.predictions import category_demand_forecast
from starmart.plans.warehouse import build_star, build_warehouse, collect_audits
from starmart.sources.staging import Staging
from starmart.streaming.jobs import delivered_stream_lines, parquet_file_stream


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def wh(spark, sf0001):
    return build_star(Staging.from_folder(spark, sf0001), spark)


def test_no_python_udf_in_reports(spark, wh, sf0001):
    staging = Staging.from_folder(spark, sf0001)
    for df in [reports.monthly_revenue_yoy(wh), reports.top_sellers_per_state(wh), *dashboard.dashboard_tables(wh, staging).values()]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_blank_filters_reach_the_scan(spark, sf0001):
    df = jobs.delivery_performance(spark, sf0001)
    plan = _plan(df)
    assert "EqualTo(order_status,delivered)" in plan
    assert "Not(EqualTo(order_delivered_customer_date,))" in plan
    # Only the four columns the job reads are scanned.
    assert (
        "ReadSchema: struct<order_status:string,order_purchase_timestamp:string,"
        "order_delivered_customer_date:string,order_estimated_delivery_date:string>"
    ) in plan


def test_top_n_per_group_limits_before_shuffle(wh):
    plan = _plan(reports.top_sellers_per_state(wh))
    assert "WindowGroupLimit" in plan


def test_calendar_is_broadcast(wh):
    plan = _plan(reports.monthly_revenue_yoy(wh))
    assert "BroadcastHashJoin" in plan


def test_lines_take_their_keys_before_they_meet_their_orders(spark, wh, sf0001):
    staging = Staging.from_folder(spark, sf0001)
    dims = (wh.dim_customer, wh.dim_product, wh.dim_seller, wh.dim_order_status, wh.dim_payment_type)
    plan = fact_rows(staging, *dims)._jdf.queryExecution().optimizedPlan().toString()
    keys = re.findall(r"Join Inner, \((\w+)#", plan)  # the last join comes first
    assert keys.index("order_id") < keys.index("seller_id") < keys.index("product_id")


def test_refresh_reduces_accounts_to_persons_once(spark, scratch_dir, monkeypatch):
    audited = []
    monkeypatch.setattr(warehouse, "collect_audits", lambda df: audited.append(df) or collect_audits(df))
    assert build_warehouse(spark, golden_staging(spark), scratch_dir).ok
    assert audited and not [df for df in audited if "_v_customer_id" in df._jdf.queryExecution().toString()]


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _sql_checked_jobs():
    from starmart.plans.reference_sql import ORACLE_SQL

    return sorted(name for name in ORACLE_SQL if name in jobs.JOBS)


@pytest.mark.parametrize("name", _sql_checked_jobs())
def test_exact_jobs_stay_in_the_jvm(spark, sf0001, name):
    plan = _plan(jobs.JOBS[name](spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_timeline_audit_reads_only_its_columns(spark, sf0001):
    plan = _plan(jobs.order_timeline_anomalies(spark, sf0001))
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert len(read) == 1
    for unused in ("order_id", "customer_id", "order_estimated_delivery_date"):
        assert f"{unused}:" not in read[0]
    assert "order_approved_at:" in read[0]


def test_dashboard_builds_its_lines_once(spark, sf0001, monkeypatch):
    seen = []
    monkeypatch.setattr(dashboard, "dashboard_extract", lambda spark, wh, *rest: seen.append(wh))
    jobs.dashboard_extract(spark, sf0001)
    assert "Join" not in _plan(seen[0].fact_order_items)


def test_arriving_lines_meet_stored_orders(spark, sf0001, wh, scratch_dir):
    """The payments behind the orders are not read again for each micro-batch."""
    items = parquet_file_stream(spark, scratch_dir, "order_items")
    lines = delivered_stream_lines(items, Staging.from_folder(spark, sf0001), wh)
    assert "payment_sequential" not in _plan(lines)


def test_forecast_reads_the_sales_once(wh):
    assert "date_sk" not in _plan(category_demand_forecast(wh))
