"""Alerts for overdue hand-overs, and orders matched with payments, over made-up events."""

from __future__ import annotations

import datetime as dt

import pytest

from starmart.streaming.orders import match_payments, missed_handover_alerts, start_append

EVENTS = "order_id string, purchased_at timestamp_ntz, shipping_limit timestamp_ntz, handed_over_at timestamp_ntz"
ORDERS = "order_id string, purchased_at timestamp_ntz"
PAYMENTS = "order_id string, paid_at timestamp_ntz, payment_value string"


def _day(day: float) -> dt.datetime:
    return dt.datetime(2018, 1, 1) + dt.timedelta(days=day)


def _placed(order: str, day: float, limit: float):
    return (order, _day(day), _day(limit), None)


def _handed(order: str, day: float, handed: float):
    return (order, _day(day), None, _day(handed))


def _run_alerts(spark, folder, arrivals):
    """Alerts after each arrival, with a restart in between."""
    stream = spark.readStream.schema(EVENTS).parquet(f"{folder}/events/*")
    seen = []
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, EVENTS).write.parquet(f"{folder}/events/arrival={i}")
        start_append(missed_handover_alerts(stream), f"{folder}/alerts", f"{folder}/checkpoint").awaitTermination()
        seen.append(sorted(r.order_id for r in spark.read.parquet(f"{folder}/alerts").collect()))
    return seen


def test_one_alert_per_overdue_order(spark, scratch_dir):
    arrivals = [
        [
            _placed("in time", 0, 3),
            _placed("at the limit", 0, 3),
            _placed("never", 0, 3),
            _placed("late", 0, 3),
            _placed("limit before purchase", 1, 0),
            _handed("handed before purchase", 1.5, 1),
        ],
        [_handed("in time", 0, 2), _placed("handed before purchase", 1.5, 4), _handed("at the limit", 0, 3)],
        [_placed("other", 6, 90)],
        [_handed("late", 0, 7), _placed("other 2", 8, 90)],
        [_handed("late", 0, 9), _placed("other 3", 20, 90)],
    ]
    seen = _run_alerts(spark, scratch_dir, arrivals)
    assert "never" not in seen[1]  # its limit has not safely passed yet
    assert seen[2] == seen[4] == ["late", "limit before purchase", "never"]


def test_alerts_carry_their_times(spark, scratch_dir):
    _run_alerts(spark, scratch_dir, [[_placed("a", 0.25, 3)], [_placed("b", 9, 90)]])
    (row,) = spark.read.parquet(f"{scratch_dir}/alerts").collect()
    assert tuple(row) == ("a", _day(0.25), _day(3))


def test_many_orders_share_a_state(spark, scratch_dir):
    """Orders are followed in groups, so the calls and states do not grow with them."""
    stream = spark.readStream.schema(EVENTS).parquet(f"{scratch_dir}/events/*")
    placed = [_placed(f"order {i}", 0, 3) for i in range(2000)]
    states = []
    for i, rows in enumerate([placed, [_handed(f"order {i}", 0, 2) for i in range(1990)], [_placed("later", 9, 90)]]):
        spark.createDataFrame(rows, EVENTS).write.parquet(f"{scratch_dir}/events/arrival={i}")
        query = start_append(missed_handover_alerts(stream), f"{scratch_dir}/alerts", f"{scratch_dir}/checkpoint")
        query.awaitTermination()
        states.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    assert 0 < states[0] < 1000 and states[2] == 1
    alerts = [r.order_id for r in spark.read.parquet(f"{scratch_dir}/alerts").collect()]
    assert sorted(alerts) == [f"order {i}" for i in range(1990, 2000)]


@pytest.mark.parametrize("payments_behind", [0, 1])
def test_orders_meet_their_payments(spark, scratch_dir, payments_behind):
    orders = [
        [("paid", _day(0)), ("at the end", _day(0)), ("too late", _day(0)), ("too early", _day(1)), ("unpaid", _day(1))],
        [("second", _day(5))],
        [("time goes on", _day(50))],
        [("time goes on 2", _day(60))],
    ]
    payments = [
        [("paid", _day(0), "1"), ("too early", _day(0.5), "2"), ("paid", _day(1), "3"), ("paid", _day(1), "3")],
        [("at the end", _day(3), "4"), ("too late", _day(3.01), "5"), ("second", _day(6), "6")],
        [("no such order", _day(50), "7")],
        [("no such order", _day(60), "8")],
    ]
    payments = [[]] * payments_behind + payments
    orders += [[("time goes on 3", _day(70))]] * payments_behind
    bought = spark.readStream.schema(ORDERS).parquet(f"{scratch_dir}/orders/*")
    paid = spark.readStream.schema(PAYMENTS).parquet(f"{scratch_dir}/payments/*")
    for i, (order_rows, payment_rows) in enumerate(zip(orders, payments)):
        spark.createDataFrame(order_rows, ORDERS).write.parquet(f"{scratch_dir}/orders/arrival={i}")
        spark.createDataFrame(payment_rows, PAYMENTS).write.parquet(f"{scratch_dir}/payments/arrival={i}")
        matched = match_payments(bought, paid)
        start_append(matched, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
    rows = spark.read.parquet(f"{scratch_dir}/out").collect()
    got = sorted((r.order_id, r.payment_value or "") for r in rows if not r.order_id.startswith("time"))
    assert got == [
        ("at the end", "4"),
        ("paid", "1"),
        ("paid", "3"),
        ("paid", "3"),
        ("second", "6"),
        ("too early", ""),
        ("too late", ""),
        ("unpaid", ""),
    ]
