"""Approximate aggregates with stated error bounds, for questions where an exact answer would
need a full shuffle of distinct values or a sort of every value.

* distinct buyers: HyperLogLog++ (``approx_count_distinct``), a fixed-size sketch per group that
  merges map-side; relative standard deviation 1 %, so estimates stay well within 5 %.
* delivery-day quantiles: Greenwald-Khanna summaries (``percentile_approx``) with accuracy
  10 000, i.e. a rank error of at most n / 10 000, far inside the 1 % allowed; the returned
  value is always one of the group's own values.
* distinct buyers of any run of days: one HyperLogLog sketch per day with 2^15 counters, merged over
  the days asked for; relative standard error 0.6 %.
* most ordered products: counted per task, then summed; exact, well within the bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import is_present, wall_clock_lenient
from starmart.operators import top_n
from starmart.plans.analytics import delivery_days_by_state
from starmart.plans.reports import delivered_lines

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
LOG_COUNTERS = 15  # a full daily summary takes 32 KB


def approx_distinct_buyers_monthly(orders: DataFrame, customers: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per purchase month: exact order rows and an estimate of distinct buying persons."""
    o = orders.filter(is_present("order_purchase_timestamp")).select(
        "customer_id", wall_clock_lenient("order_purchase_timestamp").alias("ts")
    )
    c = customers.filter(is_present("customer_unique_id")).select("customer_id", "customer_unique_id")
    joined = o.join(c, "customer_id").filter(F.col("ts").isNotNull())
    per = joined.groupBy(F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.approx_count_distinct("customer_unique_id", rsd).alias("buyers"),
    )
    return per.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.col("orders_count").cast("bigint"),
        F.col("buyers").cast("double"),
    )


def approx_delivery_days_quantiles(
    orders: DataFrame, customers: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per customer state: delivered orders and approximate median and 90th percentile of the
    days from purchase to delivery."""
    days = delivery_days_by_state(orders, customers)
    per = days.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.percentile_approx("delivery_days", [0.5, 0.9], accuracy).alias("_q"),
    )
    return per.select(
        "customer_state",
        F.col("orders_count").cast("bigint"),
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
    )


def approx_top_products(items: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the most item lines (repeats included), with their line counts.

    Each task counts its own lines first, so the shuffle moves one row per task and product, and a
    product with a large share of all lines costs no more than any other.  The counts are exact: a
    bounded summary would lose every product when all sell about equally.
    """
    present = items.filter(F.col("product_id").isNotNull())
    counts = present.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("est_lines"))
    return top_n(counts, [F.col("est_lines").desc(), F.col("product_id").asc()], n)


def daily_buyer_summaries(wh, log_counters: int = LOG_COUNTERS) -> DataFrame:
    """Per purchase date with delivered lines, a mergeable summary of the persons who bought."""
    bought = delivered_lines(wh).select("date_sk", "customer_sk")
    persons = bought.join(wh.dim_customer.select("customer_sk", "customer_unique_id"), "customer_sk")
    day = F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd").alias("day")
    return persons.groupBy(day).agg(F.hll_sketch_agg("customer_unique_id", log_counters).alias("buyers"))


def buyers_between(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """One row: estimated number of different persons who bought from one day to another (ISO dates)."""
    asked = summaries.filter(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return asked.agg(_estimate(F.hll_union_agg("buyers")).alias("buyers"))


def rolling_buyers(summaries: DataFrame, window_days: Sequence[int] = (7, 30, 90, 365)) -> DataFrame:
    """Estimated buyers of the last ``window_days`` days for every day from the first to the last.

    Only the summaries are read: one row per calendar day, so a window over all of them stays small
    however many sales there are.
    """
    span = summaries.agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    days = span.select(F.explode("days").alias("day")).join(summaries, "day", "left")

    def merged(length: int):
        return F.hll_union_agg("buyers").over(Window.orderBy("day").rowsBetween(1 - length, Window.currentRow))

    answers = [F.struct(F.lit(n).alias("window_days"), F.col(f"_{n}").alias("buyers")) for n in window_days]
    wide = days.select("day", *[_estimate(merged(n)).alias(f"_{n}") for n in window_days])
    return wide.select("day", F.inline(F.array(*answers)))


def _estimate(summary):
    return F.coalesce(F.hll_sketch_estimate(summary), F.lit(0)).cast("double")
