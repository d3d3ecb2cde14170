"""The two headline sales reports and the per-seller revenue they rank.

Revenue is the sum of item prices (freight and payments excluded) over lines whose order status is
exactly ``'delivered'``.  Aggregation runs on the fact's surrogate keys first, and dimension
attributes are attached to the aggregated rows, so the dimension joins see one row per group
instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import growth_pct, money
from starmart.operators import rank_within_groups, top_n_per_group, with_previous

DELIVERED = "delivered"


def delivered_lines(wh, status: str = DELIVERED) -> DataFrame:
    """Fact rows whose order status text equals ``status`` exactly (``'DELIVERED'`` does not)."""
    keys = wh.dim_order_status.filter(F.col("order_status") == status).select("order_status_sk")
    return wh.fact_order_items.join(keys, "order_status_sk", "left_semi")


def with_calendar(df: DataFrame, wh, *columns: str) -> DataFrame:
    """Attach calendar attributes by ``date_sk``.  The calendar is bounded by its date range, so it
    is broadcast."""
    cal = wh.dim_date.select("date_sk", *columns)
    return df.join(F.broadcast(cal), "date_sk")


def sales_measures(df: DataFrame, *by: str) -> DataFrame:
    """``revenue`` (sum of price, 2 decimals), ``items_sold`` (lines), ``orders_count`` (distinct orders)."""
    return df.groupBy(*by).agg(
        money(F.sum("price")).alias("revenue"),
        F.count(F.lit(1)).alias("items_sold"),
        F.count_distinct("order_id").alias("orders_count"),
    )


def monthly_revenue(wh) -> DataFrame:
    """Delivered revenue, lines and distinct orders per (year, month) of the purchase date."""
    lines = delivered_lines(wh).select("date_sk", "price", "order_id")
    return sales_measures(with_calendar(lines, wh, "year", "month", "month_name"), "year", "month", "month_name")


def previous_period_lag(wh) -> DataFrame:
    """Each month's revenue and lines next to those of the same month in the latest earlier year
    with delivered sales (the lag behind ``monthly_revenue_yoy``, with the lines kept)."""
    m = monthly_revenue(wh)
    prev = with_previous(m, ["revenue", "items_sold"], partition_by=["month"], order_by=["year"], prefix="prev_")
    return prev.select(
        F.col("year").cast("smallint"),
        F.col("month").cast("smallint"),
        F.col("revenue").cast("decimal(20,2)"),
        F.col("items_sold").cast("bigint"),
        F.col("prev_revenue").cast("decimal(20,2)").alias("prev_year_revenue"),
        F.col("prev_items_sold").cast("bigint").alias("prev_year_items"),
    )


def monthly_revenue_yoy(wh) -> DataFrame:
    """Each month against the same month of the latest earlier year that has delivered sales.

    The previous value is the preceding row of the same month ordered by year, so a year without
    sales in that month is skipped rather than compared as zero.  Growth is rounded once from the
    exact quotient; it is NULL when there is no earlier year or its revenue is 0.
    """
    m = monthly_revenue(wh)
    prev = with_previous(m, ["revenue"], partition_by=["month"], order_by=["year"], prefix="prev_")
    return prev.select(
        F.col("year").cast("smallint"),
        F.col("month").cast("smallint"),
        "month_name",
        F.col("revenue").cast("decimal(20,2)"),
        F.col("items_sold").cast("bigint"),
        F.col("orders_count").cast("bigint"),
        F.col("prev_revenue").cast("decimal(20,2)").alias("prev_year_revenue"),
        growth_pct("revenue", "prev_revenue").alias("yoy_growth_pct"),
    ).orderBy("year", "month")


def seller_revenue(wh) -> DataFrame:
    """Delivered revenue, lines and distinct orders of every seller with a delivered line."""
    per_key = (
        delivered_lines(wh)
        .groupBy("seller_sk")
        .agg(
            money(F.sum("price")).alias("total_revenue"),
            F.count(F.lit(1)).alias("items_sold"),
            F.count_distinct("order_id").alias("orders_count"),
        )
    )
    sellers = wh.dim_seller.select("seller_sk", "seller_id", "seller_state", "seller_city")
    return per_key.join(sellers, "seller_sk").select(
        "seller_id",
        "seller_state",
        "seller_city",
        F.col("total_revenue").cast("decimal(20,2)"),
        F.col("items_sold").cast("bigint"),
        F.col("orders_count").cast("bigint"),
    )


def seller_rank_in_state(wh) -> DataFrame:
    """Every seller of a non-NULL state numbered within the state by delivered revenue (ties by
    seller id), without a cut.  The numbering is distributed (``rank_within_groups``), so a state
    with a large share of the sellers does not land in one task."""
    sellers = seller_revenue(wh).filter(F.col("seller_state").isNotNull())
    ranked = rank_within_groups(
        sellers, ["seller_state"], [-F.col("total_revenue"), F.col("seller_id")], "rank_in_state"
    )
    return ranked.select(
        "seller_state", F.col("rank_in_state").cast("int"), "seller_id", "total_revenue"
    )


def top_sellers_per_state(wh, n: int = 3) -> DataFrame:
    """The ``n`` best sellers of each non-NULL seller state by delivered revenue; ties by seller id.

    A state of ``''`` is its own group, stored as two spaces.  An order with lines from two
    sellers counts once for each.
    """
    ranked = top_n_per_group(
        seller_revenue(wh).filter(F.col("seller_state").isNotNull()),
        ["seller_state"],
        [F.col("total_revenue").desc(), F.col("seller_id").asc()],
        n,
        "rank_in_state",
    )
    return ranked.select(
        "seller_state",
        F.col("rank_in_state").cast("int"),
        "seller_id",
        "seller_city",
        "total_revenue",
        "items_sold",
        "orders_count",
    ).orderBy("seller_state", "rank_in_state")
