"""Properties that hold whatever the data: dense keys, repeatable builds, consistent totals, and
approximate answers within their stated bounds (checked against brute-force exact answers)."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators import with_dense_key
from starmart.plans import approx
from starmart.plans.warehouse import build_star
from starmart.sources.staging import Staging


def test_dense_keys_any_layout(spark):
    # Repeated values and a hot value: keys are still 1..n, and tied rows get a contiguous run.
    rows = [(f"k{i % 7:02d}",) for i in range(500)] + [("hot",)] * 300
    for parts in (1, 3, 17):
        df = spark.createDataFrame(rows, "k string").repartition(parts)
        keyed = with_dense_key(df, "sk", ["k"]).collect()
        sks = sorted(r.sk for r in keyed)
        assert sks == list(range(1, len(rows) + 1))
        by_key = {}
        for r in keyed:
            by_key.setdefault(r.k, []).append(r.sk)
        ordered = sorted(by_key)
        for a, b in zip(ordered, ordered[1:]):
            assert max(by_key[a]) < min(by_key[b])


def test_build_is_repeatable(spark, sf0001):
    staging = Staging.from_folder(spark, sf0001)
    first = build_star(staging, spark, fact_key=True).tables()
    second = build_star(staging, spark, fact_key=True).tables()
    for name in first:
        a, b = first[name], second[name]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_revenue_totals_agree(spark, sf001):
    monthly = jobs.monthly_revenue_yoy(spark, sf001).agg(F.sum("revenue")).collect()[0][0]
    yearly = jobs.revenue_trend_yearly(spark, sf001).agg(F.sum("revenue")).collect()[0][0]
    states = jobs.sales_by_state(spark, sf001).agg(F.sum("revenue")).collect()[0][0]
    daily = jobs.daily_orders_calendar(spark, sf001).agg(F.sum("revenue")).collect()[0][0]
    assert monthly == yearly == states == daily


def test_fact_rows_equal_status_mix_lines(spark, sf001):
    fact_rows = jobs.load_reconciliation(spark, sf001).collect()[0].warehouse_rows
    mix = jobs.order_status_mix(spark, sf001).agg(F.sum("items_sold")).collect()[0][0]
    assert fact_rows == mix


def test_customer_counts_agree(spark, sf001):
    freq = jobs.customer_order_frequency(spark, sf001).agg(F.sum("customers")).collect()[0][0]
    new = jobs.new_vs_returning_customers_monthly(spark, sf001).agg(F.sum("new_customers")).collect()[0][0]
    assert freq == new



def test_category_and_band_totals_agree(spark, sf001):
    def total(name, column):
        return jobs.JOBS[name](spark, sf001).agg(F.sum(column)).collect()[0][0]

    monthly = total("monthly_revenue_yoy", "revenue")
    assert total("category_price_bands", "revenue") == monthly
    assert total("category_monthly_revenue", "revenue") == monthly
    assert total("state_revenue_growth_yearly", "revenue") == monthly
    lines = total("monthly_revenue_yoy", "items_sold")
    assert total("freight_by_weight_band", "items_sold") == lines
    assert total("category_price_bands", "items_sold") == lines


def test_person_and_seller_counts_agree(spark, sf001):
    def total(name, column):
        return jobs.JOBS[name](spark, sf001).agg(F.sum(column)).collect()[0][0]

    # Every person with a delivered purchase falls in exactly one repurchase band and is new once.
    assert total("days_to_second_purchase", "persons") == total("new_vs_returning_customers_monthly", "new_customers")
    # Every seller with a delivered sale is new in exactly one month.
    sellers = jobs.seller_revenue(spark, sf001).count()
    assert total("seller_monthly_activity", "new_sellers") == sellers
    # Every order of the fact falls in exactly one value band.
    orders = total("order_status_mix", "orders_count")
    assert total("installments_by_order_value", "orders_count") == orders

def test_approx_distinct_buyers_within_bound(spark, sf001):
    s = Staging.from_folder(spark, sf001)
    est = {(r.year, r.month): r.buyers for r in approx.approx_distinct_buyers_monthly(s["order_headers"], s["customers"]).collect()}
    o = s["order_headers"].filter(F.col("order_purchase_timestamp") != "")
    c = s["customers"].filter(F.col("customer_unique_id") != "")
    ts = F.col("order_purchase_timestamp").cast("timestamp_ntz")
    exact = (
        o.join(c, "customer_id")
        .groupBy(F.year(ts).alias("y"), F.month(ts).alias("m"))
        .agg(F.count_distinct("customer_unique_id").alias("n"))
        .collect()
    )
    assert len(exact) == len(est)
    for r in exact:
        assert abs(est[(r.y, r.m)] - r.n) <= 0.05 * r.n


def test_approx_quantiles_within_rank_error(spark, sf001):
    s = Staging.from_folder(spark, sf001)
    got = {r.customer_state: r for r in approx.approx_delivery_days_quantiles(s["order_headers"], s["customers"]).collect()}
    from starmart.plans.analytics import delivery_days_by_state

    values = {}
    for r in delivery_days_by_state(s["order_headers"], s["customers"]).collect():
        values.setdefault(r.customer_state, []).append(r.delivery_days)
    for state, days in values.items():
        days.sort()
        n = len(days)
        row = got[state]
        assert row.orders_count == n
        for q, v in ((0.5, row.p50_days), (0.9, row.p90_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, d in enumerate(days) if d == v]
            assert ranks, (state, v)
            assert min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_approx_top_products_within_bound(spark, sf001):
    items = Staging.from_folder(spark, sf001)["order_items"]
    got = {r.product_id: r.est_lines for r in approx.approx_top_products(items).collect()}
    counts = {r.product_id: r["count"] for r in items.filter(F.col("product_id").isNotNull()).groupBy("product_id").count().collect()}
    n = sum(counts.values())
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * n
    twentieth = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    for p, c in counts.items():
        if c > twentieth + 0.002 * n:
            assert p in got


def test_rank_within_groups_matches_row_number(spark):
    from pyspark.sql import Window

    from starmart.operators import rank_within_groups

    # A hot group with most of the rows, ties on the ordering value, and a NULL group.
    rows = [("hot", i % 50, f"id{i:04d}") for i in range(600)]
    rows += [("cold", i % 5, f"id{i:04d}") for i in range(30)] + [(None, 1, "n1"), (None, 2, "n2")]
    df = spark.createDataFrame(rows, "g string, v int, id string").repartition(7)
    got = rank_within_groups(df, ["g"], [-F.col("v"), F.col("id")], "rk")
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("id"))
    want = df.withColumn("rk", F.row_number().over(w).cast("bigint"))
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_top_products_when_all_sell_equally(spark):
    items = spark.range(8000).selectExpr("concat('p', id % 4000) product_id")
    rows = approx.approx_top_products(items).collect()
    assert len(rows) == 20 and {r.est_lines for r in rows} == {2.0}
