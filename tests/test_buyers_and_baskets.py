"""Addresses at purchase, product rules and buyer summaries against plain Python over small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starmart.operators.timeline import with_latest, with_running_sum
from starmart.plans.approx import buyers_between, daily_buyer_summaries, rolling_buyers
from starmart.plans.baskets import set_rules
from starmart.plans.buyers import address_at_purchase, customer_address_history
from starmart.plans.reports import delivered_lines
from starmart.plans.warehouse import warehouse_from_folder


def _random_times(seed: int, n: int):
    """Rows of few keys over few days, with many equal times; one key holds half of them."""
    pick = random.Random(seed)
    start = dt.datetime(2018, 1, 1)
    for i in range(n):
        at = start + dt.timedelta(hours=6 * pick.randrange(40))
        yield pick.choice("aaabc"), at, i, pick.choice([None, None, 1, 2, 3])


def test_running_values_equal_a_plain_pass(spark):
    rows = list(_random_times(1, 300))
    df = spark.createDataFrame(rows, "k string, at timestamp_ntz, i int, v int").withColumn("day", F.to_date("at"))
    order = ("at", "i")
    out = with_latest(df, "newest", F.col("v"), ["k"], "day", order)
    out = with_latest(out, "earlier", F.col("v"), ["k"], "day", order, before=True)
    out = with_running_sum(out, "total", "v", ["k"], "day", order)
    got = {r.i: (r.newest, r.earlier, r.total) for r in out.collect()}
    latest, total = {}, {}
    for k, _, i, v in sorted(rows, key=lambda r: r[1:3]):
        earlier = latest.get(k)
        latest[k] = earlier if v is None else v
        total[k] = total.get(k, 0) + (v or 0)
        assert got[i] == (latest[k], earlier, total[k])
    assert len(got) == len(rows)


def test_address_at_purchase_equals_brute_force(spark):
    """Moves, returns to an earlier address, ties, repeated rows, and a buyer with half of the orders."""
    pick = random.Random(2)
    people = {f"c{i}": (pick.choice("ppq"), pick.choice(["1000", "2000", "01000"])) for i in range(40)}
    customers = [(c, p, z, f"city {c}", "SP") for c, (p, z) in people.items()]
    start = dt.datetime(2018, 1, 1)
    orders = [(f"o{i:03}", f"c{i % 40}", str(start + dt.timedelta(hours=8 * pick.randrange(60)))) for i in range(120)]
    history = customer_address_history(
        spark.createDataFrame(
            customers + customers[:1],
            "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
            "customer_city string, customer_state string",
        ),
        spark.createDataFrame(orders, "order_id string, customer_id string, order_purchase_timestamp string"),
    )
    lines = [(o, people[c][0], dt.datetime.fromisoformat(at)) for o, c, at in orders + orders[:5]]
    lines += [("early", "p", start - dt.timedelta(days=1)), ("stranger", "x", start)]
    df = spark.createDataFrame(lines, "order_id string, customer_unique_id string, purchased_at timestamp_ntz")
    periods = history.collect()
    assert sum(r.orders_count for r in periods) == 120 + sum(c == "c0" for _, c, _ in orders)

    def address(person, at):
        known = [r for r in periods if r.customer_unique_id == person and r.valid_from <= at]
        newest = max(known, key=lambda r: r.period_no, default=None)
        return (None,) * 3 if newest is None else (newest.period_no, newest.zip_prefix, newest.customer_city)

    got = [(r.order_id, r.period_no, r.zip_prefix, r.customer_city) for r in address_at_purchase(df, history).collect()]
    want = [(o, *address(person, at)) for o, person, at in lines]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("min_baskets", [2, 3])
def test_product_rules_equal_brute_force(spark, min_baskets):
    pick = random.Random(3)
    baskets = [frozenset(pick.choices("abcdefg", k=pick.randint(1, 5))) for _ in range(40)]
    held = {
        s: sum(basket.issuperset(s) for basket in baskets)
        for size in range(1, 8)
        for s in map(frozenset, combinations("abcdefg", size))
    }
    want = {}
    for products, n in held.items():
        if len(products) > 1 and n >= min_baskets:
            for c in products:
                confidence = n / held[products - {c}]
                want[tuple(sorted(products - {c})), c] = (n, confidence, confidence / (held[frozenset(c)] / 40))
    df = spark.createDataFrame([(sorted(b),) for b in baskets], "products array<string>")
    rows = set_rules(df, min_baskets).collect()
    got = {(tuple(r.antecedent), r.consequent): (r.baskets, r.confidence, r.lift) for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    assert all(got[rule] == pytest.approx(want[rule]) for rule in want)
    assert max(len(antecedent) for antecedent, _ in got) > 1


def test_no_baskets_no_rules(spark):
    none = spark.createDataFrame([], "products array<string>")
    assert set_rules(none).count() == 0


def test_buyers_of_any_days_from_summaries(spark, sf001):
    wh = warehouse_from_folder(spark, sf001)
    summaries = daily_buyer_summaries(wh).checkpoint()
    bought = delivered_lines(wh).select("date_sk", "customer_sk").distinct().collect()
    days = {}
    for r in bought:
        days.setdefault(dt.datetime.strptime(str(r.date_sk), "%Y%m%d").date(), set()).add(r.customer_sk)
    rows = rolling_buyers(summaries).collect()
    span = (max(days) - min(days)).days + 1
    assert len(rows) == len({(r.day, r.window_days) for r in rows}) == 4 * span
    for r in rows:
        exact = len(set().union(*[days.get(r.day - dt.timedelta(days=i), set()) for i in range(r.window_days)]))
        assert abs(r.buyers - exact) <= 0.05 * exact
    first = min(days)
    (some,) = buyers_between(summaries, str(first), str(first + dt.timedelta(days=200))).collect()
    exact = len(set().union(*[p for day, p in days.items() if day <= first + dt.timedelta(days=200)]))
    assert abs(some.buyers - exact) <= 0.05 * exact
    (none,) = buyers_between(summaries, "1999-01-01", "1999-12-31").collect()
    assert none.buyers == 0
