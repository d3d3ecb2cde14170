"""Dashboard aggregates over the published star: revenue trends, best sellers and categories,
customers, payments, fulfilment, delivery and geography.

Conventions shared by every aggregate here:

* revenue is the sum of item prices of delivered lines (exact status text ``'delivered'``) unless
  the aggregate covers all statuses;
* order-level values (payment totals, payment type, customer) repeat on every line of an order,
  so they are reduced to one row per ``order_id`` before they are summed;
* ratios are exact and rounded once, half away from zero (``functions.numeric``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import (
    calendar_date,
    growth_pct,
    is_present,
    money,
    pct,
    round_ratio,
)
from starmart.operators import top_n
from starmart.plans.reports import delivered_lines, sales_measures, with_calendar

UNKNOWN = "unknown"


def category_of(product_en: str = "product_category_en", product_pt: str = "product_category_pt"):
    """A line's category: the English name, else the Portuguese one, else ``'unknown'``."""
    return F.coalesce(F.col(product_en), F.col(product_pt), F.lit(UNKNOWN))


def revenue_trend_monthly(wh) -> DataFrame:
    """Delivered revenue per purchase month against the immediately preceding calendar month.

    The monthly table has one row per month with sales, so the ordering window over it is small;
    the previous value is used only when it belongs to the month just before.
    """
    lines = delivered_lines(wh).select("date_sk", "price", "order_id")
    m = sales_measures(with_calendar(lines, wh, "year", "month"), "year", "month")
    idx = F.col("year").cast("int") * 12 + F.col("month").cast("int")
    w = Window.orderBy(idx)
    prev_idx = F.lag(idx).over(w)
    prev_rev = F.when(prev_idx == idx - 1, F.lag("revenue").over(w))
    out = m.select("year", "month", "revenue", "orders_count", prev_rev.alias("prev_month_revenue"))
    return out.select(
        F.col("year").cast("smallint"),
        F.col("month").cast("smallint"),
        F.col("revenue").cast("decimal(20,2)"),
        F.col("orders_count").cast("bigint"),
        F.col("prev_month_revenue").cast("decimal(20,2)"),
        growth_pct("revenue", "prev_month_revenue").alias("mom_growth_pct"),
    ).orderBy("year", "month")


def revenue_trend_yearly(wh) -> DataFrame:
    """Delivered revenue per purchase year against the previous calendar year."""
    lines = delivered_lines(wh).select("date_sk", "price", "order_id")
    y = sales_measures(with_calendar(lines, wh, "year"), "year")
    w = Window.orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("revenue").over(w))
    out = y.select("year", "revenue", "items_sold", "orders_count", prev.alias("prev_year_revenue"))
    return out.select(
        F.col("year").cast("smallint"),
        F.col("revenue").cast("decimal(20,2)"),
        F.col("items_sold").cast("bigint"),
        F.col("orders_count").cast("bigint"),
        F.col("prev_year_revenue").cast("decimal(20,2)"),
        growth_pct("revenue", "prev_year_revenue").alias("yoy_growth_pct"),
    ).orderBy("year")


def top_sellers_overall(wh, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the most delivered revenue; ties by seller id."""
    per_key = delivered_lines(wh).groupBy("seller_sk").agg(
        money(F.sum("price")).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("items_sold"),
        F.count_distinct("order_id").cast("bigint").alias("orders_count"),
    )
    sellers = wh.dim_seller.select("seller_sk", "seller_id", "seller_state")
    per_seller = per_key.join(sellers, "seller_sk")
    best = top_n(per_seller, [F.col("revenue").desc(), F.col("seller_id").asc()], n)
    return best.select("seller_id", "seller_state", "revenue", "items_sold", "orders_count")


def _lines_with_category(wh, lines: DataFrame | None = None) -> DataFrame:
    lines = delivered_lines(wh) if lines is None else lines
    products = wh.dim_product.select("product_sk", category_of().alias("category"))
    return lines.join(products, "product_sk")


def top_categories(wh, n: int = 10) -> DataFrame:
    """The ``n`` categories with the most delivered revenue; ties by category text (binary).

    Lines are first reduced to (product, order) grain, which keeps the distinct order count exact
    while the join to the product dimension sees far fewer rows.
    """
    grain = delivered_lines(wh).groupBy("product_sk", "order_id").agg(
        F.sum("price").alias("_revenue"), F.count(F.lit(1)).alias("_items")
    )
    per_cat = (
        _lines_with_category(wh, grain)
        .groupBy("category")
        .agg(
            money(F.sum("_revenue")).alias("revenue"),
            F.sum("_items").cast("bigint").alias("items_sold"),
            F.count_distinct("order_id").cast("bigint").alias("orders_count"),
        )
    )
    best = top_n(per_cat, [F.col("revenue").desc(), F.col("category").asc()], n)
    return best.select("category", "revenue", "items_sold", "orders_count")


def delivered_orders(wh) -> DataFrame:
    """Delivered order grain: per ``order_id`` its revenue and its customer key."""
    return delivered_lines(wh).groupBy("order_id").agg(
        F.sum("price").alias("order_revenue"), F.max("customer_sk").alias("customer_sk")
    )


def customers_by_state(wh) -> DataFrame:
    """Buying persons, orders and average order value per customer state as stored."""
    orders = delivered_orders(wh)
    states = wh.dim_customer.select("customer_sk", "customer_state")
    per_state = (
        orders.join(states, "customer_sk")
        .groupBy("customer_state")
        .agg(
            F.count_distinct("customer_sk").alias("customers"),
            F.count_distinct("order_id").alias("orders_count"),
            F.sum("order_revenue").alias("_revenue"),
        )
    )
    return per_state.select(
        "customer_state",
        F.col("customers").cast("bigint"),
        F.col("orders_count").cast("bigint"),
        round_ratio("_revenue", "orders_count", 2, result_type="decimal(20,2)").alias("avg_order_value"),
    )


def customer_order_frequency(wh) -> DataFrame:
    """How many persons placed one, two, three or more delivered orders, and their order value."""
    per_customer = delivered_lines(wh).groupBy("customer_sk").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("price").alias("revenue")
    )
    per_count = per_customer.groupBy("orders").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("revenue").alias("_revenue"),
        F.sum("orders").alias("_orders"),
    )
    return per_count.select(
        F.col("orders").cast("bigint").alias("orders_count"),
        F.col("customers").cast("bigint"),
        round_ratio("_revenue", "_orders", 2, result_type="decimal(20,2)").alias("avg_order_value"),
    )


def _payment_orders(wh) -> DataFrame:
    """All-status order grain with the payment type name and the order's payment totals."""
    per_order = wh.fact_order_items.groupBy("order_id").agg(
        F.max("payment_type_sk").alias("payment_type_sk"),
        F.max("payment_value").alias("payment_value"),
        F.max("payment_installments").alias("payment_installments"),
    )
    types = wh.dim_payment_type.select("payment_type_sk", "payment_type")
    joined = per_order.join(types, "payment_type_sk", "left")
    return joined.select(
        "order_id",
        F.coalesce(F.col("payment_type"), F.lit(UNKNOWN)).alias("payment_type"),
        "payment_value",
        "payment_installments",
    )


def payment_method_mix(wh) -> DataFrame:
    """Orders and money per dominant payment type, each order counted once (all statuses)."""
    per_type = _payment_orders(wh).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("orders_count"),
        money(F.coalesce(F.sum("payment_value"), F.lit(0))).alias("payment_value"),
    )
    # Each order falls in exactly one type, so all orders are the sum over the (few) type rows.
    total = F.sum("orders_count").over(Window.partitionBy())
    return per_type.select(
        "payment_type",
        F.col("orders_count").cast("bigint"),
        F.col("payment_value").cast("decimal(20,2)"),
        pct("orders_count", total).alias("order_share_pct"),
    )


def installment_patterns(wh) -> DataFrame:
    """Orders and money per dominant payment type and summed installments (all statuses)."""
    per = _payment_orders(wh).groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("orders_count"),
        money(F.coalesce(F.sum("payment_value"), F.lit(0))).alias("payment_value"),
    )
    return per.select(
        "payment_type",
        F.col("payment_installments").cast("smallint"),
        F.col("orders_count").cast("bigint"),
        F.col("payment_value").cast("decimal(20,2)"),
    )


def order_status_mix(wh) -> DataFrame:
    """Orders, lines and share of all orders per order status present in the fact."""
    fact = wh.fact_order_items
    total = fact.agg(F.count_distinct("order_id")).scalar()
    per = fact.groupBy("order_status_sk").agg(
        F.count_distinct("order_id").alias("orders_count"), F.count(F.lit(1)).alias("items_sold")
    )
    statuses = wh.dim_order_status.select("order_status_sk", "order_status")
    return per.join(statuses, "order_status_sk").select(
        "order_status",
        F.col("orders_count").cast("bigint"),
        F.col("items_sold").cast("bigint"),
        pct("orders_count", total).alias("order_share_pct"),
    )


def delivered_order_dates(orders: DataFrame) -> DataFrame:
    """Staged delivered orders with purchase, delivery and estimated dates all present."""
    kept = orders.filter(
        (F.col("order_status") == "delivered")
        & is_present("order_purchase_timestamp")
        & is_present("order_delivered_customer_date")
        & is_present("order_estimated_delivery_date")
    )
    dated = kept.select(
        "order_id",
        "customer_id",
        calendar_date("order_purchase_timestamp").alias("purchase_date"),
        calendar_date("order_delivered_customer_date").alias("delivered_date"),
        calendar_date("order_estimated_delivery_date").alias("estimated_date"),
    )
    return dated.filter(
        F.col("purchase_date").isNotNull()
        & F.col("delivered_date").isNotNull()
        & F.col("estimated_date").isNotNull()
    )


def delivery_performance(orders: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders, mean days to deliver and share delivered on time."""
    d = delivered_order_dates(orders).select(
        F.year("purchase_date").alias("year"),
        F.month("purchase_date").alias("month"),
        F.datediff("delivered_date", "purchase_date").alias("days"),
        (F.col("delivered_date") <= F.col("estimated_date")).alias("on_time"),
    )
    per = d.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("days").alias("_days"),
        F.count_if("on_time").alias("_on_time"),
    )
    return per.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.col("orders_count").cast("bigint"),
        round_ratio("_days", "orders_count", 2, result_type="decimal(10,2)").alias("avg_delivery_days"),
        pct("_on_time", "orders_count").alias("on_time_pct"),
    )


def sales_by_state(wh) -> DataFrame:
    """Delivered revenue, freight, lines and orders per customer state as stored.

    Lines are reduced to (customer, order) grain before the join to the customer dimension.
    """
    grain = delivered_lines(wh).groupBy("customer_sk", "order_id").agg(
        F.sum("price").alias("_revenue"),
        F.sum("freight_value").alias("_freight"),
        F.count(F.lit(1)).alias("_items"),
    )
    states = wh.dim_customer.select("customer_sk", "customer_state")
    return (
        grain.join(states, "customer_sk")
        .groupBy("customer_state")
        .agg(
            money(F.sum("_revenue")).alias("revenue"),
            money(F.sum("_freight")).alias("freight_value"),
            F.sum("_items").cast("bigint").alias("items_sold"),
            F.count_distinct("order_id").cast("bigint").alias("orders_count"),
        )
    )


def sales_cube(wh) -> DataFrame:
    """Delivered sales by year, customer state, category and payment type, with all subtotals.

    An attribute that is NULL stands for all its values.  Lines are reduced to orders before each
    one is counted in its sixteen totals.
    """
    by = ["year", "customer_state", "category", "payment_type"]
    lines = _lines_with_category(wh).groupBy(
        "order_id", "customer_sk", "date_sk", "payment_type_sk", "category"
    ).agg(
        F.sum("price").alias("_revenue"),
        F.sum("freight_value").alias("_freight"),
        F.count(F.lit(1)).alias("_items"),
    )
    states = wh.dim_customer.select("customer_sk", "customer_state")
    named = with_calendar(lines, wh, "year").join(states, "customer_sk").join(
        wh.dim_payment_type, "payment_type_sk", "left"
    )
    known = named.select(
        F.col("year").cast("smallint"),
        *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) for c in by[1:]],
        "order_id", "customer_sk", "_revenue", "_freight", "_items",
    )
    return known.cube(*by).agg(
        money(F.sum("_revenue")).alias("revenue"),
        money(F.sum("_freight")).alias("freight_value"),
        F.sum("_items").cast("bigint").alias("items_sold"),
        F.count_distinct("order_id").alias("orders_count"),
        F.count_distinct("customer_sk").alias("customers"),
    )


def state_coordinates(geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude per ``geolocation_state`` (exact text), all rows, 4 decimals."""
    lat = F.col("geolocation_lat").try_cast("decimal(30,17)")
    lng = F.col("geolocation_lng").try_cast("decimal(30,17)")
    return geolocation.groupBy("geolocation_state").agg(
        F.round(F.avg(lat), 4).cast("double").alias("lat"),
        F.round(F.avg(lng), 4).cast("double").alias("lng"),
    )


def state_map_points(wh, geolocation: DataFrame) -> DataFrame:
    """Delivered revenue per customer state with the state's mean coordinate, for a map."""
    sales = sales_by_state(wh).select("customer_state", "revenue")
    coords = state_coordinates(geolocation)
    joined = sales.join(coords, F.rtrim(sales["customer_state"]) == coords["geolocation_state"], "left")
    return joined.select("customer_state", "revenue", "lat", "lng")


DASHBOARD_AGGREGATES = [
    "revenue_trend_monthly",
    "revenue_trend_yearly",
    "top_sellers_overall",
    "top_categories",
    "customers_by_state",
    "customer_order_frequency",
    "payment_method_mix",
    "installment_patterns",
    "order_status_mix",
    "delivery_performance",
    "sales_by_state",
    "state_map_points",
]


def dashboard_tables(wh, staging) -> dict[str, DataFrame]:
    """Every dashboard aggregate by name, computed from the warehouse (and staged dates and
    coordinates, which the warehouse does not hold)."""
    return {
        "revenue_trend_monthly": revenue_trend_monthly(wh),
        "revenue_trend_yearly": revenue_trend_yearly(wh),
        "top_sellers_overall": top_sellers_overall(wh),
        "top_categories": top_categories(wh),
        "customers_by_state": customers_by_state(wh),
        "customer_order_frequency": customer_order_frequency(wh),
        "payment_method_mix": payment_method_mix(wh),
        "installment_patterns": installment_patterns(wh),
        "order_status_mix": order_status_mix(wh),
        "delivery_performance": delivery_performance(staging["order_headers"]),
        "sales_by_state": sales_by_state(wh),
        "state_map_points": state_map_points(wh, staging["geolocation"]),
    }


def dashboard_extract(spark, wh, staging, target: str) -> DataFrame:
    """Write every dashboard aggregate as a table set under ``target`` for the reporting tool,
    and report each table's row count."""
    from starmart.sources.store import publish_set

    published = publish_set(spark, target, dashboard_tables(wh, staging))
    return published.counts_frame()
