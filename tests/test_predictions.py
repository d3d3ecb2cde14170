"""Predictions: quality on held-back time, and independence from what happens later."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

import pytest
from conftest import data_dir
from golden import golden_staging
from pyspark.sql import functions as F

from starmart.plans.predictions import category_demand_forecast, late_delivery_prediction
from starmart.plans.warehouse import build_star
from starmart.sources.staging import Staging


@pytest.fixture(scope="module")
def staging(spark):
    return Staging.from_folder(spark, f"{data_dir()}/sf0.1")


def _day(text):
    return dt.date.fromisoformat(text[:10])


def _pairs_ranked_right(late, punctual):
    """Share of (late, punctual) pairs in which the late order's score is higher; ties count half."""
    scores = sorted([(s, 1) for s in late] + [(s, 0) for s in punctual])
    right, below = 0.0, 0
    for _, same in groupby(scores, key=lambda pair: pair[0]):
        kinds = [is_late for _, is_late in same]
        right += sum(kinds) * (below + kinds.count(0) / 2)
        below += kinds.count(0)
    return right / (len(late) * len(punctual))


def test_late_orders_score_higher(staging):
    scores = {r.order_id: r.late_probability for r in late_delivery_prediction(staging).collect()}
    orders = [r for r in staging["order_headers"].collect() if (r.order_purchase_timestamp or "") >= "2018-05-01"]
    assert scores.keys() == {r.order_id for r in orders}
    assert all(0 <= s <= 1 for s in scores.values())
    by_score, by_days = ([], []), ([], [])
    for r in orders:
        if r.order_status == "delivered" and r.order_delivered_customer_date and r.order_estimated_delivery_date:
            late = _day(r.order_delivered_customer_date) > _day(r.order_estimated_delivery_date)
            by_score[late].append(scores[r.order_id])
            by_days[late].append((_day(r.order_purchase_timestamp) - _day(r.order_estimated_delivery_date)).days)
    model, rule = (_pairs_ranked_right(s[1], s[0]) for s in (by_score, by_days))
    assert model >= rule - 0.02 and rule > 0.6


def test_later_events_do_not_change_a_score(spark, sf001):
    staging = Staging.from_folder(spark, sf001)
    orders = staging["order_headers"]
    new = F.col("order_purchase_timestamp") >= "2018-05-01"
    later = ["order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"]
    changed = orders.withColumn("order_status", F.when(new, "canceled").otherwise(F.col("order_status")))
    for c in later:
        changed = changed.withColumn(c, F.when(~new, F.col(c)))
    a = late_delivery_prediction(staging).collect()
    b = late_delivery_prediction(staging.replace(order_headers=changed)).collect()
    assert {r.order_id: round(r[1], 9) for r in a} == {r.order_id: round(r[1], 9) for r in b}


def test_nothing_to_learn_from(spark):
    found = late_delivery_prediction(golden_staging(spark), since="2018-01-01").collect()
    assert {r.order_id for r in found} == {"o2", "o4", "o5", "o6", "o8"}
    assert {r.late_probability for r in found} == {0.0}


def test_forecast_is_near_what_was_sold(spark, staging):
    wh = build_star(staging, spark)
    forecast = {(r.category, r.week_start): r.predicted_lines for r in category_demand_forecast(wh).collect()}
    names = wh.dim_product.select(
        "product_sk", F.coalesce("product_category_en", "product_category_pt", F.lit("unknown")).alias("category")
    )
    day = F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd")
    lines = wh.fact_order_items.join(names, "product_sk")
    sold = {tuple(r[:2]): r[2] for r in lines.groupBy("category", F.trunc(day, "week")).count().collect()}
    start = dt.date(2018, 7, 30)
    mondays = [start + dt.timedelta(weeks=k) for k in range(4)]
    known = {category for category, week in sold if week < start}
    assert forecast.keys() == {(category, week) for category in known for week in mondays}
    before = [start - dt.timedelta(weeks=k) for k in range(1, 9)]
    error = sum(abs(p - sold.get(key, 0)) for key, p in forecast.items())
    plain = sum(
        abs(sum(sold.get((c, w), 0) for w in before) / 8 - sold.get((c, week), 0)) for c in known for week in mondays
    )
    assert error <= 1.1 * plain


def test_forecast_of_one_sale(spark):
    """A single line in the week before: the backtest has nothing, and the level is its share."""
    wh = build_star(golden_staging(spark), spark)
    found = category_demand_forecast(wh, first_week="2016-10-10").collect()
    assert {(r.category, str(r.week_start)) for r in found} == {
        (c, d)
        for c in ("health_beauty", "pc_gamer")
        for d in ("2016-10-10", "2016-10-17", "2016-10-24", "2016-10-31")
    }
    assert all(r.predicted_lines == pytest.approx(1) for r in found)
