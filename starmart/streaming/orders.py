"""Following single orders while events arrive: overdue hand-overs, and payments for each order.

Events may be out of order by up to ``lateness``; an event that comes later than that is ignored.  Both
jobs keep only orders that are still open, save their state in the checkpoint, and append each result
once.  Times count to the second.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starmart.functions import utc_instant, wall_clock_of

_ALERT = "order_id string, purchased bigint, due bigint"
_OPEN = "order_id array<string>, purchased array<double>, due array<double>, handed array<double>"

# Orders are followed in this many groups by a hash of their id.  A call handles all orders of a group
# at once, which is much faster than one call per order.  Saved state depends on it.
_GROUPS = 256


def missed_handover_alerts(events: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """One alert per order that wasn't handed to the carrier by its shipping limit.

    ``events`` has ``order_id``, ``purchased_at``, ``shipping_limit`` and ``handed_over_at``.  An order is
    placed by a row with a limit, at its purchase time, and handed over by a row with ``handed_over_at``,
    at that time.  Both carry the purchase time.  The alert comes as soon as event time has passed the
    limit.  A hand-over exactly at the limit is in time; a later one withdraws nothing.  Of several rows
    that place one order, the first counts.
    """
    seconds = {"purchased": "purchased_at", "due": "shipping_limit", "handed": "handed_over_at"}
    timed = events.select(
        "order_id",
        utc_instant(F.coalesce("handed_over_at", "purchased_at")).alias("at"),
        *[F.unix_seconds(utc_instant(column)).alias(name) for name, column in seconds.items()],
        F.pmod(F.hash("order_id"), F.lit(_GROUPS)).alias("order_group"),
    )
    alerts = (
        timed.withWatermark("at", lateness)
        .groupBy("order_group")
        .applyInPandasWithState(_follow_orders, _ALERT, _OPEN, "append", GroupStateTimeout.EventTimeTimeout)
    )
    return alerts.select(
        "order_id",
        wall_clock_of(F.timestamp_seconds("purchased")).alias("purchased_at"),
        wall_clock_of(F.timestamp_seconds("due")).alias("shipping_limit"),
    )


def _follow_orders(key: tuple[Any], events: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Settle orders by their hand-over or by an alert, and keep those whose limit has not passed."""
    columns = ["order_id", "purchased", "due", "handed"]
    known = [pd.DataFrame(dict(zip(columns, state.get)))] if state.exists else []
    if not state.hasTimedOut:
        known += [rows[columns] for rows in events]
    rows = pd.concat(known, ignore_index=True).astype(dict.fromkeys(columns[1:], "float64"))
    # The first row with a limit places the order; what was kept comes before what is new.
    rows["placed"] = rows["purchased"].where(rows["due"].notna())
    by_order = rows.groupby("order_id", sort=False, dropna=False)
    orders = by_order.agg({"placed": "first", "purchased": "first", "due": "first", "handed": "min"}).reset_index()
    orders["purchased"] = orders["placed"].fillna(orders["purchased"])
    # Without a limit, the row that places the order is still to come, or the order was settled.
    wait_until = 1000 * orders["due"].fillna(orders["purchased"])
    unsettled = orders["due"].isna() | orders["handed"].isna()
    kept = unsettled & (wait_until >= state.getCurrentWatermarkMs())
    if kept.any():
        state.update(tuple(orders.loc[kept, c].tolist() for c in columns))
        state.setTimeoutTimestamp(int(wait_until[kept].min()))
    elif state.exists:
        state.remove()
    missed = orders["due"].notna() & ~(orders["handed"] <= orders["due"])
    alerts = orders.loc[missed & ~kept, ["order_id", "purchased", "due"]]
    if len(alerts):
        yield alerts.astype({"purchased": "int64", "due": "int64"})


def match_payments(
    orders: DataFrame, payments: DataFrame, within: str = "72 hours", lateness: str = "1 hour"
) -> DataFrame:
    """Each order with its payments from the purchase until ``within`` after it, both ends included.

    ``orders`` has ``order_id`` and ``purchased_at``, ``payments`` has ``order_id``, ``paid_at`` and columns
    of its own.  An order without a match gives one row with nulls, once its time is over.  Event time
    is that of the stream which lies behind, so either may run ahead.  After a restart it moves on once
    both streams have brought something new.
    """
    bought = orders.select("order_id", "purchased_at", utc_instant("purchased_at").alias("_bought"))
    details = [c for c in payments.columns if c != "order_id"]
    paid = payments.select(F.col("order_id").alias("_for"), *details, utc_instant("paid_at").alias("_paid"))
    in_time = F.expr(f"order_id = _for AND _paid >= _bought AND _paid <= _bought + INTERVAL {within}")
    matched = bought.withWatermark("_bought", lateness).join(paid.withWatermark("_paid", lateness), in_time, "left")
    return matched.select("order_id", "purchased_at", *details)


def start_append(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the results of a stream to the table at ``path``, each exactly once."""
    writer = df.writeStream.outputMode("append").format("parquet").option("path", path)
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
