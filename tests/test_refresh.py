"""Refresh life cycle: a stopped refresh is never visible and a rerun completes it; an
incremental batch merged by order id equals a full rebuild; the clustered fact layout keeps its
rows and gives each file a narrow, disjoint date range."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from golden import golden_staging
from oracle import diff
from starmart.plans import warehouse
from starmart.plans.incremental import merge_batch, natural_fact
from starmart.plans.warehouse import build_star, build_warehouse, published_warehouse
from starmart.sources.layout import write_clustered
from starmart.sources.staging import Staging
from starmart.sources.store import committed_runs, list_tables, load_table, unfinished_runs


class Stop(RuntimeError):
    pass


def test_stopped_refresh_is_invisible_and_rerun_completes(spark, scratch_dir):
    staging = golden_staging(spark)
    target = f"{scratch_dir}/warehouse"
    first = build_warehouse(spark, staging, target)
    assert first.ok
    written = []

    def stop_after_two(name):
        written.append(name)
        if len(written) == 2:
            raise Stop(name)

    with pytest.raises(Stop):
        build_warehouse(spark, staging, target, on_written=stop_after_two)
    assert committed_runs(spark, target) == [first.published.run_id]
    assert len(unfinished_runs(spark, target)) == 1
    assert published_warehouse(spark, target).fact_order_items.count() == 8

    again = build_warehouse(spark, staging, target)
    assert again.ok and again.unfinished_before
    assert list_tables(spark, target) == sorted(first.published.row_counts)
    assert load_table(spark, target, "dim_seller").count() == 5
    counts = {r.table_name: r.row_count for r in again.row_counts.collect()}
    assert counts == {r.table_name: r.row_count for r in first.row_counts.collect()}
    a = first.published.table("fact_order_items")
    b = published_warehouse(spark, target).fact_order_items
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_stopped_while_building_leaves_a_trace(spark, scratch_dir, monkeypatch):
    staging, target = golden_staging(spark), f"{scratch_dir}/warehouse"

    def stop(*_, **__):
        raise Stop("build")

    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "build_star", stop)
        with pytest.raises(Stop):
            build_warehouse(spark, staging, target)
    stopped = unfinished_runs(spark, target)
    assert len(stopped) == 1 and not committed_runs(spark, target)
    again = build_warehouse(spark, staging, target)
    assert again.ok and again.unfinished_before == stopped
    assert unfinished_runs(spark, target) == stopped


def _split(staging, cutoff="2018-01-01"):
    orders = staging["order_headers"]
    ts = F.col("order_purchase_timestamp")
    first = (ts < cutoff) | ts.isNull() | (ts == "")
    later = orders.filter(~first).select("order_id")

    def part(table, keep_later):
        how = "left_semi" if keep_later else "left_anti"
        return staging[table].join(later, "order_id", how)

    b1 = staging.replace(
        order_headers=orders.filter(first),
        order_items=part("order_items", False),
        order_payments=part("order_payments", False),
        order_reviews=part("order_reviews", False),
    )
    b2 = staging.replace(
        order_headers=orders.filter(~first),
        order_items=part("order_items", True),
        order_payments=part("order_payments", True),
        order_reviews=part("order_reviews", True),
    )
    return b1, b2


@pytest.mark.parametrize("source", ["golden", "sf0001"])
def test_incremental_merge_equals_full_build(spark, request, source):
    staging = golden_staging(spark) if source == "golden" else Staging.from_folder(spark, request.getfixturevalue(source))
    b1, b2 = _split(staging)
    merged = natural_fact(merge_batch(build_star(b1, spark), b2)[0])
    full = natural_fact(build_star(staging, spark))
    problem = diff([tuple(r) for r in merged.collect()], [tuple(r) for r in full.collect()])
    assert not problem, problem


def test_clustered_layout_keeps_rows_and_narrows_files(spark, sf0001, scratch_dir):
    fact = build_star(Staging.from_folder(spark, sf0001), spark, fact_key=True).fact_order_items
    path = f"{scratch_dir}/fact"
    write_clustered(fact, path, sort_by=["date_sk", "order_id"], files=4)
    back = spark.read.parquet(path)
    assert back.schema == fact.schema
    assert back.exceptAll(fact).count() == 0 and fact.exceptAll(back).count() == 0
    ranges = sorted(
        (r.lo, r.hi)
        for r in back.groupBy(F.input_file_name()).agg(F.min("date_sk").alias("lo"), F.max("date_sk").alias("hi")).collect()
    )
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2


def test_published_fact_is_date_clustered(spark, sf0001, scratch_dir):
    # Small data would be coalesced into a single partition; keep the eight range partitions.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result = build_warehouse(spark, Staging.from_folder(spark, sf0001), f"{scratch_dir}/warehouse")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert result.ok
    fact = result.published.table("fact_order_items")
    ranges = sorted(
        (r.lo, r.hi)
        for r in fact.groupBy(F.input_file_name()).agg(F.min("date_sk").alias("lo"), F.max("date_sk").alias("hi")).collect()
    )
    assert len(ranges) > 1
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2
