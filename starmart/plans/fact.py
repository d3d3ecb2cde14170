"""The item-grain sales fact.

One row per combination of a staged item line, an order row with the same ``order_id`` and a
customer row with the order's ``customer_id``.  Nothing is deduplicated: repeated orders or customer
rows multiply lines, as the source relations do.  A line is kept only when its person, product,
seller and status find their dimension rows and its purchase time, price and freight are present.
Each line carries its order's payment totals, reduced to order grain first so that payments do
not multiply lines.

Plan shape: the order-level side (orders, customers, person key, status key, payment rollup) is
assembled at order grain, which is smaller than the line grain.  The lines swap their long product
and seller ids for keys first and are then shuffled on ``order_id`` to meet it, so that no shuffle
carries both those ids and the order's columns.  Dimension lookups are ordinary equi-joins; Spark
broadcasts a dimension only when its measured size is under the broadcast threshold, and adaptive
execution splits a skewed key (a seller with a large share of the lines) across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import date_key, lenient_cast, strict_cast, wall_clock, wall_clock_lenient
from starmart.operators import payment_rollup, require, with_dense_key
from starmart.plans.quality import fact_type_flags

# Text columns of the staged line that the fact reads, plus those of its order.
LINE_TEXT_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"]


def order_rows(
    staging,
    dim_customer: DataFrame,
    dim_order_status: DataFrame,
    dim_payment_type: DataFrame,
    rollup: DataFrame | None = None,
) -> DataFrame:
    """Orders with a purchase time as text, with their person, dimension keys and payment totals.

    Accounts meet their person first, so that the wider order rows are shuffled only twice: to find
    their account, and by ``order_id``, where payments and lines join them.
    """
    if rollup is None:
        rollup = payment_rollup(staging["order_payments"])
    orders = require(staging["order_headers"], ["order_purchase_timestamp"]).select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp"
    )
    accounts = staging["customers"].select("customer_id", "customer_unique_id")
    accounts = accounts.join(dim_customer.select("customer_unique_id", "customer_sk"), "customer_unique_id")
    types = dim_payment_type.select(F.col("payment_type").alias("dominant_payment_type"), "payment_type_sk")
    return (
        orders.join(dim_order_status.select("order_status", "order_status_sk"), "order_status")
        .join(accounts, "customer_id")
        .drop("customer_id")
        .join(rollup, "order_id", "left")
        .join(types, "dominant_payment_type", "left")
    )


def fact_rows(
    staging,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_seller: DataFrame,
    dim_order_status: DataFrame,
    dim_payment_type: DataFrame,
    rollup: DataFrame | None = None,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Surviving lines as text, with their dimension keys and the order's payment totals.

    ``orders`` holds the result of ``order_rows`` if the caller has it already.
    """
    if orders is None:
        orders = order_rows(staging, dim_customer, dim_order_status, dim_payment_type, rollup)
    lines = require(staging["order_items"], ["price", "freight_value"]).select(*LINE_TEXT_COLUMNS)
    return (
        lines.join(dim_product.select("product_id", "product_sk"), "product_id")
        .join(dim_seller.select("seller_id", "seller_sk"), "seller_id")
        .join(orders, "order_id")
    )


def in_calendar_or_fail(start: str, end: str) -> Column:
    """True for a line bought between two days, both included; any other line fails the job.

    As a filter it is evaluated whatever columns a report reads.  The message names the line as well
    as the order, which keeps the check behind their join: orders without lines may lie outside.
    """
    day = F.to_date(wall_clock("order_purchase_timestamp"))
    problem = F.concat_ws(
        " ", F.lit("purchase date outside the calendar: order"), "order_id", F.lit("line"), "order_item_id"
    )
    return F.when(day.between(start, end), True).otherwise(F.raise_error(problem).cast("boolean"))


def conform_fact(rows: DataFrame, type_flags: bool = False) -> DataFrame:
    """Cast the surviving lines to the fact's declared types (no fact key yet).

    By default a malformed value fails the job (ANSI casts).  With ``type_flags`` the casts are
    lenient and one ``_bad_<column>`` flag per type rule is added, computed from the same text,
    so a refresh can count violations from the built fact instead of joining the lines again.
    """
    cast = lenient_cast if type_flags else strict_cast
    ts = wall_clock_lenient if type_flags else wall_clock
    price = cast("price", "decimal(10,2)")
    freight = cast("freight_value", "decimal(10,2)")
    flags = fact_type_flags() if type_flags else []
    return rows.select(
        "order_id",
        cast("order_item_id", "smallint").alias("order_item_id"),
        F.col("customer_sk").cast("int"),
        F.col("product_sk").cast("int"),
        F.col("seller_sk").cast("int"),
        date_key(ts("order_purchase_timestamp")).alias("date_sk"),
        F.col("order_status_sk").cast("int"),
        F.col("payment_type_sk").cast("int"),
        price.alias("price"),
        freight.alias("freight_value"),
        F.col("total_payment_value").cast("decimal(10,2)").alias("payment_value"),
        F.col("total_installments").cast("smallint").alias("payment_installments"),
        (price + freight).try_cast("decimal(10,2)").alias("total_value")
        if type_flags
        else (price + freight).cast("decimal(10,2)").alias("total_value"),
        *flags,
    )


# Fact key order.  It leads with the date key, so the keyed fact comes out range-partitioned and
# sorted by date: written as it is, each file covers a narrow date range and date filters skip
# the other files, without a second shuffle of the fact.
FACT_KEY_ORDER = [
    "date_sk",
    "order_id",
    "order_item_id",
    "customer_sk",
    "product_sk",
    "seller_sk",
    "order_status_sk",
    "payment_type_sk",
    "price",
    "freight_value",
]


def with_fact_key(fact: DataFrame) -> DataFrame:
    """Add ``order_item_fact_sk`` 1..n in ``FACT_KEY_ORDER``: by purchase date, then order and
    line, then the remaining columns."""
    return with_dense_key(fact, "order_item_fact_sk", FACT_KEY_ORDER, key_type="bigint")
