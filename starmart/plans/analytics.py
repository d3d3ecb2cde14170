"""Sales analyses over the star: calendars, cohorts, baskets, categories, sellers and reviews.

Each function takes the warehouse (and, where the warehouse does not keep a value such as
delivery dates or reviews, the staged tables) and returns one aggregate.  Line-grain data is
reduced by partial aggregation as early as possible; windows run only over already aggregated,
bounded rows (days, months, or one row per customer).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import (
    calendar_date,
    growth_pct,
    is_present,
    money,
    month_start,
    months_between_starts,
    pct,
    round_ratio,
    wall_clock_lenient,
)
from starmart.functions.dates import day_of_week_sunday0
from starmart.operators import payment_rollup
from starmart.plans.dashboard import category_of, delivered_order_dates
from starmart.plans.reports import delivered_lines, with_calendar

VALID_SCORES = ["1", "2", "3", "4", "5"]


def has_text(c: str) -> Column:
    """True when the text holds anything besides spaces, tabs and line breaks (False for NULL)."""
    return F.coalesce(F.col(c).rlike(r"[^ \t\r\n]"), F.lit(False))


# ---------------------------------------------------------------------------------------------
# Calendar views


def _delivered_days(wh) -> DataFrame:
    lines = delivered_lines(wh).select("date_sk", "price", "order_id")
    return lines.groupBy("date_sk").agg(
        F.sum("price").alias("revenue"), F.count_distinct("order_id").alias("orders_count")
    )


def _day_spine(wh, per_day: DataFrame) -> DataFrame:
    """Every calendar day between the first and last day with sales, with the day's sales.

    The calendar is joined to the daily sales once; the first and last sales day come from a
    window over the calendar rows, which are bounded by the calendar's range, not by the data.
    """
    days = wh.dim_date.join(per_day, "date_sk", "left")
    whole = Window.partitionBy()
    with_sales = F.when(F.col("orders_count").isNotNull(), F.col("date_sk"))
    bounded = days.select(
        "*", F.min(with_sales).over(whole).alias("_lo"), F.max(with_sales).over(whole).alias("_hi")
    )
    return bounded.filter(F.col("date_sk").between(F.col("_lo"), F.col("_hi"))).drop("_lo", "_hi")


def daily_orders_calendar(wh) -> DataFrame:
    """Delivered orders and revenue for every day of the sales period, empty days included."""
    spine = _day_spine(wh, _delivered_days(wh))
    return spine.select(
        F.col("date_actual").alias("date"),
        "day_name",
        F.coalesce(F.col("orders_count"), F.lit(0)).cast("bigint").alias("orders_count"),
        money(F.coalesce(F.col("revenue"), F.lit(0))).alias("revenue"),
    )


def moving_average_daily_revenue(wh, days: int = 7) -> DataFrame:
    """Daily delivered revenue and its trailing ``days``-day mean, empty days counted as zero.

    Days before the first day of sales are absent, so the first day averages one value.  The
    window runs over one row per calendar day.
    """
    spine = _day_spine(wh, _delivered_days(wh)).select(
        "date_actual", F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue")
    )
    w = Window.orderBy("date_actual").rowsBetween(-(days - 1), 0)
    trailing = spine.select(
        "date_actual",
        "revenue",
        F.sum("revenue").over(w).alias("_sum"),
        F.count(F.lit(1)).over(w).alias("_n"),
    )
    return trailing.select(
        F.col("date_actual").alias("date"),
        money("revenue").alias("revenue"),
        round_ratio("_sum", "_n", 2, result_type="decimal(20,2)").alias("avg_7d"),
    )


def cumulative_revenue_by_year(wh) -> DataFrame:
    """Delivered revenue per month with a running total restarting each year and its share of
    the year's total."""
    lines = delivered_lines(wh).select("date_sk", "price")
    monthly = (
        with_calendar(lines, wh, "year", "month")
        .groupBy("year", "month")
        .agg(money(F.sum("price")).alias("revenue"))
    )
    running = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("year")
    out = monthly.select(
        "year",
        "month",
        "revenue",
        F.sum("revenue").over(running).alias("ytd_revenue"),
        F.sum("revenue").over(whole).alias("_year_total"),
    )
    return out.select(
        F.col("year").cast("smallint"),
        F.col("month").cast("smallint"),
        F.col("revenue").cast("decimal(20,2)"),
        F.col("ytd_revenue").cast("decimal(20,2)"),
        pct("ytd_revenue", "_year_total").alias("ytd_share_pct"),
    )


def weekday_hour_orders(orders: DataFrame) -> DataFrame:
    """Staged orders (all statuses) per day of week (Sunday 0) and hour of the purchase time."""
    ts = wall_clock_lenient("order_purchase_timestamp")
    timed = orders.filter(is_present("order_purchase_timestamp")).select(
        ts.alias("ts"), (F.col("order_status") == "delivered").alias("delivered")
    )
    timed = timed.filter(F.col("ts").isNotNull())
    per = timed.groupBy(
        day_of_week_sunday0("ts").cast("int").alias("day_of_week"), F.hour("ts").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("orders_count"), F.count_if("delivered").alias("delivered_count"))
    return per.select(
        "day_of_week", "hour", F.col("orders_count").cast("bigint"), F.col("delivered_count").cast("bigint")
    )


def cancellation_rate_monthly(orders: DataFrame) -> DataFrame:
    """Per purchase month, the share of staged orders that were canceled or unavailable."""
    ts = wall_clock_lenient("order_purchase_timestamp")
    timed = orders.filter(is_present("order_purchase_timestamp")).select(ts.alias("ts"), "order_status")
    timed = timed.filter(F.col("ts").isNotNull())
    per = timed.groupBy(F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.count_if(F.col("order_status") == "canceled").alias("canceled"),
        F.count_if(F.col("order_status") == "unavailable").alias("unavailable"),
    )
    return per.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.col("orders_count").cast("bigint"),
        F.col("canceled").cast("bigint"),
        F.col("unavailable").cast("bigint"),
        pct(F.col("canceled") + F.col("unavailable"), "orders_count").alias("lost_pct"),
    )


def state_revenue_growth_yearly(wh) -> DataFrame:
    """Per customer state (as stored) and purchase year: delivered revenue and distinct orders
    beside the state's revenue in the previous calendar year, and the growth, to see which
    regions grow.

    Lines are reduced to (customer, day, order) before the calendar and customer joins; the
    previous year is a lag over the years of one state, a handful of aggregated rows."""
    grain = delivered_lines(wh).groupBy("customer_sk", "date_sk", "order_id").agg(
        F.sum("price").alias("_revenue")
    )
    states = wh.dim_customer.select("customer_sk", "customer_state")
    per = (
        with_calendar(grain, wh, "year")
        .join(states, "customer_sk")
        .groupBy("customer_state", "year")
        .agg(money(F.sum("_revenue")).alias("revenue"), F.count_distinct("order_id").alias("orders_count"))
    )
    w = Window.partitionBy("customer_state").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("revenue").over(w))
    out = per.select("customer_state", "year", "revenue", "orders_count", prev.alias("prev_year_revenue"))
    return out.select(
        "customer_state",
        F.col("year").cast("smallint"),
        F.col("revenue").cast("decimal(20,2)"),
        F.col("orders_count").cast("bigint"),
        F.col("prev_year_revenue").cast("decimal(20,2)"),
        growth_pct("revenue", "prev_year_revenue").alias("yoy_growth_pct"),
    )


def busiest_purchase_days(orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` days with the most staged orders (all statuses; ties by the earlier day), with
    delivered and canceled orders and the day's share of all orders, to find sales peaks.

    Orders are first reduced to one row per day, so the share window and the top-n run over at
    most one row per calendar day."""
    days = orders.filter(is_present("order_purchase_timestamp")).select(
        calendar_date("order_purchase_timestamp").alias("date"), "order_status"
    ).filter(F.col("date").isNotNull())
    per = days.groupBy("date").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.count_if(F.col("order_status") == "delivered").alias("delivered_count"),
        F.count_if(F.col("order_status") == "canceled").alias("canceled_count"),
    )
    per = per.withColumn("_all", F.sum("orders_count").over(Window.partitionBy()))
    top = per.orderBy(F.col("orders_count").desc(), F.col("date").asc()).limit(n)
    return top.select(
        "date",
        F.col("orders_count").cast("bigint"),
        F.col("delivered_count").cast("bigint"),
        F.col("canceled_count").cast("bigint"),
        pct("orders_count", "_all", 2, result_type="decimal(6,2)").alias("share_pct"),
    )


# ---------------------------------------------------------------------------------------------
# Customers


def _customer_months(wh) -> DataFrame:
    """Distinct (customer, purchase month) pairs of delivered lines, with the line revenue."""
    lines = delivered_lines(wh).select("customer_sk", "date_sk", "price")
    dated = with_calendar(lines, wh, "date_actual")
    return dated.groupBy("customer_sk", month_start("date_actual").alias("month")).agg(
        F.sum("price").alias("revenue")
    )


def _first_months(active: DataFrame) -> DataFrame:
    return active.groupBy("customer_sk").agg(F.min("month").alias("first_month"))


def monthly_cohort_retention(wh) -> DataFrame:
    """Persons grouped by the month of their first delivered purchase, and how many of each
    cohort buy in each later month."""
    active = _customer_months(wh)
    with_first = active.join(_first_months(active), "customer_sk")
    per = with_first.groupBy(
        F.col("first_month").alias("cohort_month"),
        months_between_starts("month", "first_month").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    size = Window.partitionBy("cohort_month")
    sized = per.withColumn(
        "cohort_size", F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(size)
    )
    return sized.select(
        "cohort_month",
        F.col("months_since").cast("int"),
        F.col("cohort_size").cast("bigint"),
        F.col("active_customers").cast("bigint"),
        pct("active_customers", "cohort_size").alias("retention_pct"),
    )


def new_vs_returning_customers_monthly(wh) -> DataFrame:
    """Per purchase month: active persons, how many were new, how many returned, and the new
    persons' revenue."""
    active = _customer_months(wh)
    with_first = active.join(_first_months(active), "customer_sk")
    is_new = F.col("month") == F.col("first_month")
    per = with_first.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(is_new).alias("new_customers"),
        F.sum(F.when(is_new, F.col("revenue"))).alias("_revenue_new"),
    )
    return per.select(
        F.year("month").cast("smallint").alias("year"),
        F.month("month").cast("smallint").alias("month"),
        F.col("active_customers").cast("bigint"),
        F.col("new_customers").cast("bigint"),
        (F.col("active_customers") - F.col("new_customers")).cast("bigint").alias("returning_customers"),
        money(F.coalesce(F.col("_revenue_new"), F.lit(0))).alias("revenue_new"),
    )


def seller_monthly_activity(wh) -> DataFrame:
    """Per purchase month: sellers with a delivered sale, how many sold for the first time, and
    how many had sold before, to follow how the seller base grows.

    Built from distinct (seller, month) pairs, bounded per seller by the calendar; the first
    month is a ``min`` per seller, so a seller with a tenth of all lines is reduced per task."""
    days = delivered_lines(wh).select("seller_sk", "date_sk").distinct()
    months = (
        with_calendar(days, wh, "date_actual")
        .select("seller_sk", month_start("date_actual").alias("month"))
        .distinct()
    )
    first = months.groupBy("seller_sk").agg(F.min("month").alias("first_month"))
    is_new = F.col("month") == F.col("first_month")
    per = months.join(first, "seller_sk").groupBy("month").agg(
        F.count(F.lit(1)).alias("active_sellers"), F.count_if(is_new).alias("new_sellers")
    )
    return per.select(
        F.year("month").cast("smallint").alias("year"),
        F.month("month").cast("smallint").alias("month"),
        F.col("active_sellers").cast("bigint"),
        F.col("new_sellers").cast("bigint"),
        (F.col("active_sellers") - F.col("new_sellers")).cast("bigint").alias("returning_sellers"),
    )


def customer_lifetime_value(wh) -> DataFrame:
    """Per person: delivered orders, lines, spend, freight, first and last purchase date."""
    lines = delivered_lines(wh).select("customer_sk", "order_id", "date_sk", "price", "freight_value")
    per = lines.groupBy("customer_sk").agg(
        F.count_distinct("order_id").alias("orders_count"),
        F.count(F.lit(1)).alias("items_sold"),
        F.sum("price").alias("_revenue"),
        F.sum("freight_value").alias("_freight"),
        F.min("date_sk").alias("_first"),
        F.max("date_sk").alias("_last"),
    )
    persons = wh.dim_customer.select("customer_sk", "customer_unique_id")
    first = F.to_date(F.col("_first").cast("string"), "yyyyMMdd")
    last = F.to_date(F.col("_last").cast("string"), "yyyyMMdd")
    return per.join(persons, "customer_sk").select(
        "customer_unique_id",
        F.col("orders_count").cast("bigint"),
        F.col("items_sold").cast("bigint"),
        money("_revenue").alias("revenue"),
        money("_freight").alias("freight"),
        first.alias("first_purchase"),
        last.alias("last_purchase"),
        round_ratio("_revenue", "orders_count", 2, result_type="decimal(20,2)").alias("avg_order_value"),
        F.datediff(last, first).cast("int").alias("active_days"),
    )


def basket_size_distribution(wh) -> DataFrame:
    """Delivered orders by number of item lines: how many, how many mix products, their value."""
    per_order = delivered_lines(wh).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_sk").alias("products"),
        F.sum("price").alias("revenue"),
    )
    per = per_order.groupBy("lines").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.count_if(F.col("products") > 1).alias("multi_product_orders"),
        F.sum("revenue").alias("_revenue"),
    )
    return per.select(
        F.col("lines").cast("bigint").alias("basket_lines"),
        F.col("orders_count").cast("bigint"),
        F.col("multi_product_orders").cast("bigint"),
        round_ratio("_revenue", "orders_count", 2, result_type="decimal(20,2)").alias("avg_order_value"),
    )


# ---------------------------------------------------------------------------------------------
# Products and categories


def _category_lines(wh) -> DataFrame:
    products = wh.dim_product.select("product_sk", "product_id", category_of().alias("category"))
    return delivered_lines(wh).join(products, "product_sk")


def freight_share_by_category(wh) -> DataFrame:
    """Per category: delivered lines, revenue, freight and freight's share of what buyers paid."""
    per_product = delivered_lines(wh).groupBy("product_sk").agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum("price").alias("_revenue"),
        F.sum("freight_value").alias("_freight"),
    )
    products = wh.dim_product.select("product_sk", category_of().alias("category"))
    per = (
        per_product.join(products, "product_sk")
        .groupBy("category")
        .agg(
            F.sum("_items").alias("items_sold"),
            F.sum("_revenue").alias("_revenue"),
            F.sum("_freight").alias("_freight"),
        )
    )
    return per.select(
        "category",
        F.col("items_sold").cast("bigint"),
        money("_revenue").alias("revenue"),
        money("_freight").alias("freight"),
        pct("_freight", F.col("_revenue") + F.col("_freight")).alias("freight_share_pct"),
        round_ratio("_freight", "items_sold", 2, result_type="decimal(20,2)").alias("avg_freight"),
    )


def top_products_per_category(wh, n: int = 3) -> DataFrame:
    """The ``n`` products with the most delivered revenue in each category; ties by product id."""
    from starmart.operators import top_n_per_group

    per_key = delivered_lines(wh).groupBy("product_sk").agg(
        money(F.sum("price")).alias("revenue"),
        F.count(F.lit(1)).alias("items_sold"),
        F.count_distinct("order_id").alias("orders_count"),
    )
    products = wh.dim_product.select("product_sk", "product_id", category_of().alias("category"))
    per_product = per_key.join(products, "product_sk")
    ranked = top_n_per_group(
        per_product,
        ["category"],
        [F.col("revenue").desc(), F.col("product_id").asc()],
        n,
        "rank_in_category",
    )
    return ranked.select(
        "category",
        F.col("rank_in_category").cast("int"),
        "product_id",
        F.col("revenue").cast("decimal(20,2)"),
        F.col("items_sold").cast("bigint"),
        F.col("orders_count").cast("bigint"),
    )


def category_monthly_revenue(wh) -> DataFrame:
    """Per category and purchase month: delivered lines, revenue, distinct orders, and the
    category's share of the month's revenue, to follow each category's trend.

    Lines are reduced to (product, day, order) before the calendar and product joins; the share
    is a window over the categories of one month, which are bounded by the category count.
    """
    per_product = delivered_lines(wh).groupBy("product_sk", "date_sk", "order_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum("price").alias("_revenue")
    )
    products = wh.dim_product.select("product_sk", category_of().alias("category"))
    per = (
        with_calendar(per_product, wh, "year", "month")
        .join(products, "product_sk")
        .groupBy("category", "year", "month")
        .agg(
            F.sum("_items").alias("items_sold"),
            F.sum("_revenue").alias("_revenue"),
            F.count_distinct("order_id").alias("orders_count"),
        )
    )
    per = per.withColumn("_month_revenue", F.sum("_revenue").over(Window.partitionBy("year", "month")))
    return per.select(
        "category",
        F.col("year").cast("smallint"),
        F.col("month").cast("smallint"),
        F.col("items_sold").cast("bigint"),
        money("_revenue").alias("revenue"),
        F.col("orders_count").cast("bigint"),
        pct("_revenue", "_month_revenue").alias("month_share_pct"),
    )


def photos_vs_sales(wh) -> DataFrame:
    """Per number of listing photos: products, products with a delivered sale, the share sold,
    their delivered revenue and revenue per sold product, to see whether richer listings sell.

    Lines are reduced per product before they meet the product dimension."""
    sales = delivered_lines(wh).groupBy("product_sk").agg(F.sum("price").alias("_revenue"))
    per = (
        wh.dim_product.select("product_sk", "product_photos_qty")
        .join(sales, "product_sk", "left")
        .groupBy("product_photos_qty")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.count("_revenue").alias("products_sold"),
            F.sum("_revenue").alias("_revenue"),
        )
    )
    return per.select(
        F.col("product_photos_qty").cast("smallint"),
        F.col("products").cast("bigint"),
        F.col("products_sold").cast("bigint"),
        pct("products_sold", "products").alias("sold_pct"),
        money(F.coalesce(F.col("_revenue"), F.lit(0))).alias("revenue"),
        round_ratio("_revenue", "products_sold", 2, result_type="decimal(20,2)").alias("revenue_per_sold_product"),
    )


# Upper edges of the price bands, in currency units: a line falls in the first band whose edge is
# above its unit price; the last band (500 and over) is open-ended.
PRICE_BAND_EDGES = (50, 100, 200, 500)

# Upper edges of the product weight bands, in grams, read the same way (10000 and over is last).
WEIGHT_BAND_EDGES = (500, 1000, 5000, 10000)


def band_number(column: str, edges) -> Column:
    """The band of a value: 1 below the first edge, ``len(edges) + 1`` from the last edge on;
    NULL for a NULL value."""
    number = F.when(F.col(column).isNotNull(), F.lit(len(edges) + 1))
    for i in reversed(range(len(edges))):
        number = F.when(F.col(column) < edges[i], F.lit(i + 1)).otherwise(number)
    return number


def band_label(band: str, edges) -> Column:
    """The label of a band number, such as ``'50 to under 100'``; NULL for a NULL band (guarded
    here: ``element_at`` on a literal array does not give NULL for a NULL index)."""
    labels = [f"under {edges[0]}"]
    labels += [f"{lo} to under {hi}" for lo, hi in zip(edges, edges[1:])]
    labels.append(f"{edges[-1]} and over")
    return F.when(F.col(band).isNotNull(), F.element_at(F.array(*[F.lit(s) for s in labels]), F.col(band)))


# Upper edges of the order value bands (sum of the order's item prices), in currency units.
ORDER_VALUE_BAND_EDGES = (50, 100, 200, 500, 1000)


def installments_by_order_value(wh, edges=ORDER_VALUE_BAND_EDGES) -> DataFrame:
    """Per band of order value (the order's item prices, all statuses): orders, orders whose
    installments are known, their mean installment count and the share paid in more than one
    installment, to show how basket size drives credit use.

    The fact is reduced to one row per order first (the order's installments repeat on each of its
    lines, so ``max`` takes one copy); the bands are a handful of groups."""
    orders = wh.fact_order_items.groupBy("order_id").agg(
        F.sum("price").alias("_value"), F.max("payment_installments").alias("_installments")
    )
    per = orders.groupBy(band_number("_value", edges).alias("band")).agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.count("_installments").alias("orders_with_installments"),
        F.sum("_installments").alias("_sum"),
        F.count_if(F.col("_installments") > 1).alias("_multi"),
    )
    return per.select(
        F.col("band").cast("smallint"),
        band_label("band", edges).alias("value_band"),
        F.col("orders_count").cast("bigint"),
        F.col("orders_with_installments").cast("bigint"),
        round_ratio("_sum", "orders_with_installments", 2, result_type="decimal(10,2)").alias("avg_installments"),
        pct("_multi", "orders_with_installments").alias("multi_installment_pct"),
    )


def category_price_bands(wh, edges=PRICE_BAND_EDGES) -> DataFrame:
    """Per category and price band of the line's unit price: delivered lines, revenue, distinct
    orders, and the band's share of the category's revenue, to show where each category earns.

    Lines are reduced to (product, band, order) by partial aggregation before the product
    dimension is joined; the distinct order count is a two-level aggregation keyed by the order
    as well, so a category holding most lines is still spread over tasks.  The share is a window
    over at most ``len(edges) + 1`` aggregated rows per category.
    """
    per_product = (
        delivered_lines(wh)
        .withColumn("band", band_number("price", edges))
        .groupBy("product_sk", "band", "order_id")
        .agg(F.count(F.lit(1)).alias("_items"), F.sum("price").alias("_revenue"))
    )
    products = wh.dim_product.select("product_sk", category_of().alias("category"))
    per = (
        per_product.join(products, "product_sk")
        .groupBy("category", "band")
        .agg(
            F.sum("_items").alias("items_sold"),
            F.sum("_revenue").alias("_revenue"),
            F.count_distinct("order_id").alias("orders_count"),
        )
    )
    per = per.withColumn("_category_revenue", F.sum("_revenue").over(Window.partitionBy("category")))
    return per.select(
        "category",
        F.col("band").cast("smallint"),
        band_label("band", edges).alias("price_band"),
        F.col("items_sold").cast("bigint"),
        money("_revenue").alias("revenue"),
        F.col("orders_count").cast("bigint"),
        pct("_revenue", "_category_revenue").alias("revenue_share_pct"),
    )


def freight_by_weight_band(wh, edges=WEIGHT_BAND_EDGES) -> DataFrame:
    """Per product weight band in grams (band 0, ``'unknown'``, when the weight is blank):
    delivered lines, freight charged, mean freight per line and freight's share of what buyers
    paid, to show how weight drives shipping cost.

    Lines are reduced per product before the weight of the product is attached."""
    per_product = delivered_lines(wh).groupBy("product_sk").agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum("price").alias("_revenue"),
        F.sum("freight_value").alias("_freight"),
    )
    weights = wh.dim_product.select("product_sk", band_number("product_weight_g", edges).alias("band"))
    per = (
        per_product.join(weights, "product_sk")
        .groupBy("band")
        .agg(
            F.sum("_items").alias("items_sold"),
            F.sum("_revenue").alias("_revenue"),
            F.sum("_freight").alias("_freight"),
        )
    )
    return per.select(
        F.coalesce(F.col("band"), F.lit(0)).cast("smallint").alias("band"),
        F.coalesce(band_label("band", edges), F.lit("unknown")).alias("weight_band"),
        F.col("items_sold").cast("bigint"),
        money("_freight").alias("freight"),
        round_ratio("_freight", "items_sold", 2, result_type="decimal(20,2)").alias("avg_freight"),
        pct("_freight", F.col("_revenue") + F.col("_freight")).alias("freight_share_pct"),
    )


# Bands of days from a person's first to second purchase day: upper edges, inclusive, with labels.
REPURCHASE_BANDS = [
    (30, "1 to 30 days"),
    (90, "31 to 90 days"),
    (180, "91 to 180 days"),
    (365, "181 to 365 days"),
    (None, "over 365 days"),
]
NO_REPURCHASE = "no second purchase"


def days_to_second_purchase(wh) -> DataFrame:
    """Persons with a delivered purchase, by the days from their first purchase day to the next
    day they bought again (band 0 when they never did), with the share of all such persons.

    Built from distinct (person, day) pairs, which are bounded per person by the calendar: the
    first day is a ``min`` per person, the second a ``min`` over the later days, both aggregates
    with constant-size state, so no per-person window or list is formed.
    """
    pairs = delivered_lines(wh).select("customer_sk", "date_sk").distinct()
    days = with_calendar(pairs, wh, "date_actual").select("customer_sk", F.col("date_actual").alias("day"))
    first = days.groupBy("customer_sk").agg(F.min("day").alias("first_day"))
    second = (
        days.join(first, "customer_sk")
        .filter(F.col("day") > F.col("first_day"))
        .groupBy("customer_sk")
        .agg(F.min("day").alias("second_day"))
    )
    gap = F.datediff("second_day", "first_day")
    band = F.lit(len(REPURCHASE_BANDS))
    for i in reversed(range(len(REPURCHASE_BANDS) - 1)):
        band = F.when(gap <= REPURCHASE_BANDS[i][0], F.lit(i + 1)).otherwise(band)
    band = F.when(F.col("second_day").isNull(), F.lit(0)).otherwise(band)
    per = (
        first.join(second, "customer_sk", "left")
        .groupBy(band.alias("band"))
        .agg(F.count(F.lit(1)).alias("persons"))
    )
    labels = F.array(*[F.lit(NO_REPURCHASE)], *[F.lit(label) for _, label in REPURCHASE_BANDS])
    per = per.withColumn("_all", F.sum("persons").over(Window.partitionBy()))
    return per.select(
        F.col("band").cast("smallint"),
        F.element_at(labels, F.col("band") + 1).alias("days_band"),
        F.col("persons").cast("bigint"),
        pct("persons", "_all").alias("persons_pct"),
    )


def approval_time_by_payment_type(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per dominant payment type of the order (``'unknown'`` without payments or with a blank
    type): staged orders with both a purchase and an approval time, mean hours to approval and
    the share approved within 24 hours, to show how the payment method delays fulfilment.

    Payments are reduced to one row per order before they meet the orders; the result has one
    row per type, each reduced per task before the shuffle."""
    timed = orders.filter(is_present("order_purchase_timestamp") & is_present("order_approved_at")).select(
        "order_id",
        F.timestamp_diff(
            "SECOND", wall_clock_lenient("order_purchase_timestamp"), wall_clock_lenient("order_approved_at")
        ).alias("seconds"),
    ).filter(F.col("seconds").isNotNull())
    types = payment_rollup(payments, strict=False).select("order_id", "dominant_payment_type")
    typed_orders = timed.join(types, "order_id", "left").select(
        F.when(is_present("dominant_payment_type"), F.col("dominant_payment_type"))
        .otherwise(F.lit("unknown"))
        .alias("payment_type"),
        "seconds",
    )
    per = typed_orders.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("seconds").alias("_seconds"),
        F.count_if(F.col("seconds") <= 24 * 3600).alias("_within"),
    )
    return per.select(
        "payment_type",
        F.col("orders_count").cast("bigint"),
        round_ratio("_seconds", F.col("orders_count") * 3600, 2, result_type="decimal(20,2)").alias(
            "avg_approval_hours"
        ),
        pct("_within", "orders_count").alias("within_24h_pct"),
    )


# ---------------------------------------------------------------------------------------------
# Reviews


def scored_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct review rows (exact repeats once) whose score text is exactly '1' to '5'."""
    return (
        reviews.filter(F.col("review_score").isin(*VALID_SCORES))
        .distinct()
        .select("order_id", F.col("review_score").cast("int").alias("score"))
    )


def _review_stats(pairs: DataFrame, key: str, reviews: DataFrame) -> DataFrame:
    """Per ``key``: number and mean score of the scored reviews of its distinct orders."""
    scored = scored_reviews(reviews)
    joined = pairs.join(scored, "order_id")
    return joined.groupBy(key).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("score").alias("_score_sum")
    )


def category_review_scores(wh, reviews: DataFrame) -> DataFrame:
    """Per category: distinct delivered orders, their scored reviews and the mean score."""
    pairs = _category_lines(wh).select("category", "order_id").distinct()
    orders = pairs.groupBy("category").agg(F.count(F.lit(1)).alias("orders_count"))
    stats = _review_stats(pairs, "category", reviews)
    out = orders.join(stats, "category", "left")
    return out.select(
        "category",
        F.col("orders_count").cast("bigint"),
        F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
        round_ratio("_score_sum", "reviews", 2, result_type="decimal(10,2)").alias("avg_score"),
    )


def review_score_by_delivery_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per number of days between estimated and actual delivery (negative when early): delivered
    orders, their scored reviews and the mean score."""
    kept = orders.filter(
        (F.col("order_status") == "delivered")
        & is_present("order_delivered_customer_date")
        & is_present("order_estimated_delivery_date")
    )
    delay = F.datediff(
        calendar_date("order_delivered_customer_date"), calendar_date("order_estimated_delivery_date")
    )
    pairs = kept.select(delay.cast("int").alias("delay_days"), "order_id").filter(
        F.col("delay_days").isNotNull()
    )
    counts = pairs.groupBy("delay_days").agg(F.count(F.lit(1)).alias("orders_count"))
    stats = _review_stats(pairs.distinct(), "delay_days", reviews)
    out = counts.join(stats, "delay_days", "left")
    return out.select(
        "delay_days",
        F.col("orders_count").cast("bigint"),
        F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
        round_ratio("_score_sum", "reviews", 2, result_type="decimal(10,2)").alias("avg_score"),
    )


def review_comment_rate_by_score(reviews: DataFrame) -> DataFrame:
    """Per review score: scored reviews (exact repeats once), how many carry a comment title or
    message (text besides whitespace), and the share with a message, to see whether unhappy
    buyers write more.  Five groups, each reduced per task before the shuffle."""
    scored = reviews.filter(F.col("review_score").isin(*VALID_SCORES)).distinct()
    per = scored.groupBy(F.col("review_score").cast("int").alias("review_score")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(has_text("review_comment_title")).alias("with_title"),
        F.count_if(has_text("review_comment_message")).alias("with_message"),
    )
    return per.select(
        "review_score",
        F.col("reviews").cast("bigint"),
        F.col("with_title").cast("bigint"),
        F.col("with_message").cast("bigint"),
        pct("with_message", "reviews").alias("message_pct"),
    )


def review_response_times(reviews: DataFrame) -> DataFrame:
    """Per review score: reviews, mean hours to answer, answers within 48 hours, and reviews with
    a message."""
    kept = reviews.filter(is_present("review_creation_date") & is_present("review_answer_timestamp"))
    kept = kept.distinct()
    seconds = F.timestamp_diff(
        "SECOND", wall_clock_lenient("review_creation_date"), wall_clock_lenient("review_answer_timestamp")
    )
    rows = kept.select(
        F.when(F.col("review_score").isin(*VALID_SCORES), F.col("review_score").cast("int")).alias("review_score"),
        seconds.alias("seconds"),
        has_text("review_comment_message").alias("has_message"),
    ).filter(F.col("seconds").isNotNull())
    per = rows.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("seconds").alias("_seconds"),
        F.count_if(F.col("seconds") <= 48 * 3600).alias("answered_within_48h"),
        F.count_if("has_message").alias("with_message"),
    )
    return per.select(
        "review_score",
        F.col("reviews").cast("bigint"),
        round_ratio("_seconds", F.col("reviews") * 3600, 2, result_type="decimal(20,2)").alias(
            "avg_response_hours"
        ),
        F.col("answered_within_48h").cast("bigint"),
        F.col("with_message").cast("bigint"),
    )


# ---------------------------------------------------------------------------------------------
# Sellers


def _seller_orders(wh) -> DataFrame:
    """Distinct (seller, order) pairs of delivered lines with the seller's id and state."""
    sellers = wh.dim_seller.select("seller_sk", "seller_id", "seller_state")
    pairs = delivered_lines(wh).select("seller_sk", "order_id").distinct()
    return pairs.join(sellers, "seller_sk")


def seller_scorecard(wh, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: delivered revenue and orders, mean review score of those orders, and the share
    delivered on or before the estimated day."""
    money_per = delivered_lines(wh).groupBy("seller_sk").agg(
        money(F.sum("price")).alias("revenue"), F.count_distinct("order_id").alias("orders_count")
    )
    pairs = _seller_orders(wh).select("seller_id", "order_id")
    stats = _review_stats(pairs, "seller_id", reviews)
    dates = orders.filter(
        is_present("order_delivered_customer_date") & is_present("order_estimated_delivery_date")
    ).select(
        "order_id",
        (calendar_date("order_delivered_customer_date") <= calendar_date("order_estimated_delivery_date")).alias(
            "on_time"
        ),
    )
    timely = pairs.join(dates, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("_dated"), F.count_if("on_time").alias("_on_time")
    )
    sellers = wh.dim_seller.select("seller_sk", "seller_id")
    base = money_per.join(sellers, "seller_sk")
    out = base.join(stats, "seller_id", "left").join(timely, "seller_id", "left")
    return out.select(
        "seller_id",
        F.col("revenue").cast("decimal(20,2)"),
        F.col("orders_count").cast("bigint"),
        round_ratio("_score_sum", "reviews", 2, result_type="decimal(10,2)").alias("avg_review_score"),
        pct("_on_time", "_dated").alias("on_time_pct"),
    )


def late_delivery_by_seller_state(wh, orders: DataFrame) -> DataFrame:
    """Per seller state: delivered orders with both dates, how many arrived after the estimate,
    and the mean days late among those."""
    pairs = _seller_orders(wh).select("seller_state", "order_id").distinct()
    dated = orders.filter(
        is_present("order_delivered_customer_date") & is_present("order_estimated_delivery_date")
    ).select(
        "order_id",
        F.datediff(
            calendar_date("order_delivered_customer_date"), calendar_date("order_estimated_delivery_date")
        ).alias("days_late"),
    ).filter(F.col("days_late").isNotNull())
    joined = pairs.join(dated, "order_id")
    late = F.col("days_late") > 0
    per = joined.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.count_if(late).alias("late_orders"),
        F.sum(F.when(late, F.col("days_late"))).alias("_late_days"),
    )
    return per.select(
        "seller_state",
        F.col("orders_count").cast("bigint"),
        F.col("late_orders").cast("bigint"),
        pct("late_orders", "orders_count").alias("late_pct"),
        round_ratio("_late_days", "late_orders", 2, result_type="decimal(10,2)").alias("avg_days_late"),
    )


def seller_customer_state_flows(wh) -> DataFrame:
    """Delivered sales between each seller state and each customer state."""
    grain = delivered_lines(wh).groupBy("seller_sk", "customer_sk", "order_id").agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum("price").alias("_revenue"),
        F.sum("freight_value").alias("_freight"),
    )
    sellers = wh.dim_seller.select("seller_sk", "seller_state")
    customers = wh.dim_customer.select("customer_sk", "customer_state")
    per = (
        grain.join(sellers, "seller_sk")
        .join(customers, "customer_sk")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.sum("_items").alias("items_sold"),
            F.count_distinct("order_id").alias("orders_count"),
            money(F.sum("_revenue")).alias("revenue"),
            money(F.sum("_freight")).alias("freight"),
        )
    )
    same = F.coalesce(F.col("seller_state") == F.col("customer_state"), F.lit(False))
    return per.select(
        "seller_state",
        "customer_state",
        F.col("items_sold").cast("bigint"),
        F.col("orders_count").cast("bigint"),
        "revenue",
        "freight",
        same.alias("same_state"),
    )


def delivery_days_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders with their customer's state and whole days from purchase to delivery."""
    d = delivered_order_dates(orders)
    c = customers.select("customer_id", "customer_state")
    return d.join(c, "customer_id").select(
        "customer_state", F.datediff("delivered_date", "purchase_date").cast("int").alias("delivery_days")
    )


def carrier_lead_time_by_route(wh, orders: DataFrame) -> DataFrame:
    """Per (seller state, customer state): delivered orders with carrier hand-off and delivery
    dates, mean days from hand-off to the customer, and mean days from purchase to the customer.

    Separates the carrier's share of delivery time from the seller's.  Each (route, order) pair
    counts once; an order with sellers in two states counts for both routes.
    """
    sellers = wh.dim_seller.select("seller_sk", "seller_state")
    customers = wh.dim_customer.select("customer_sk", "customer_state")
    routes = (
        delivered_lines(wh)
        .select("seller_sk", "customer_sk", "order_id")
        .distinct()
        .join(sellers, "seller_sk")
        .join(customers, "customer_sk")
        .select("seller_state", "customer_state", "order_id")
        .distinct()
    )
    dated = orders.filter(
        is_present("order_delivered_carrier_date") & is_present("order_delivered_customer_date")
    ).select(
        "order_id",
        F.datediff(
            calendar_date("order_delivered_customer_date"), calendar_date("order_delivered_carrier_date")
        ).alias("carrier_days"),
        F.datediff(
            calendar_date("order_delivered_customer_date"), calendar_date("order_purchase_timestamp")
        ).alias("total_days"),
    ).filter(F.col("carrier_days").isNotNull() & F.col("total_days").isNotNull())
    per = routes.join(dated, "order_id").groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("carrier_days").alias("_carrier"),
        F.sum("total_days").alias("_total"),
    )
    return per.select(
        "seller_state",
        "customer_state",
        F.col("orders_count").cast("bigint"),
        round_ratio("_carrier", "orders_count", 2, result_type="decimal(10,2)").alias("avg_carrier_days"),
        round_ratio("_total", "orders_count", 2, result_type="decimal(10,2)").alias("avg_total_days"),
    )


def seller_rating_trend_monthly(wh, reviews: DataFrame) -> DataFrame:
    """Per seller and purchase month of its delivered orders: the scored reviews of those orders
    (exact repeats once) and their mean score, to spot sellers whose rating is falling."""
    sellers = wh.dim_seller.select("seller_sk", "seller_id")
    lines = delivered_lines(wh).select("seller_sk", "order_id", "date_sk")
    pairs = (
        with_calendar(lines, wh, "year", "month")
        .select("seller_sk", "order_id", "year", "month")
        .distinct()
        .join(sellers, "seller_sk")
    )
    per = pairs.join(scored_reviews(reviews), "order_id").groupBy("seller_id", "year", "month").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("score").alias("_score_sum")
    )
    return per.select(
        "seller_id",
        F.col("year").cast("smallint"),
        F.col("month").cast("smallint"),
        F.col("reviews").cast("bigint"),
        round_ratio("_score_sum", "reviews", 2, result_type="decimal(10,2)").alias("avg_score"),
    )


def shipping_limit_compliance(staging) -> DataFrame:
    """Per seller: staged item lines of delivered orders whose carrier hand-off time is known, and
    how many were handed to the carrier after the line's shipping limit (wall-clock times).

    Read from staging because the warehouse keeps neither the shipping limit nor the hand-off."""
    items = staging["order_items"].filter(is_present("shipping_limit_date")).select(
        "order_id", "seller_id", wall_clock_lenient("shipping_limit_date").alias("limit_ts")
    )
    orders = (
        staging["order_headers"]
        .filter((F.col("order_status") == "delivered") & is_present("order_delivered_carrier_date"))
        .select("order_id", wall_clock_lenient("order_delivered_carrier_date").alias("carrier_ts"))
    )
    lines = items.join(orders, "order_id").filter(F.col("limit_ts").isNotNull() & F.col("carrier_ts").isNotNull())
    per = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("carrier_ts") > F.col("limit_ts")).alias("late_handoffs"),
    )
    return per.select(
        "seller_id",
        F.col("lines").cast("bigint"),
        F.col("late_handoffs").cast("bigint"),
        pct("late_handoffs", "lines").alias("late_handoff_pct"),
    )


# ---------------------------------------------------------------------------------------------
# Open orders, baskets and words


def daily_open_orders(orders: DataFrame) -> DataFrame:
    """Orders waiting for approval, carrier or delivery on every day, and those overdue.

    Each order adds one to a count on the day it enters a state and takes it back on the day it
    leaves, so only sums per day reach the running totals.
    """
    bought, approved, carried, delivered, due = (
        calendar_date(c)
        for c in (
            "order_purchase_timestamp",
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        )
    )
    dates = orders.select(
        F.coalesce(F.col("order_status"), F.lit("")).alias("status"),
        bought.alias("bought"),
        approved.alias("approved"),
        carried.alias("carried"),
        delivered.alias("delivered"),
        due.alias("due"),
    )
    never_closed = F.col("status").isin("canceled", "unavailable") | (
        (F.col("status") == "delivered") & F.col("delivered").isNull()
    )
    kept = dates.filter(F.col("bought").isNotNull() & ~never_closed)
    # A later step counts for all earlier ones, and nothing happens before the purchase.
    closed = F.greatest("bought", "delivered")
    left = F.when(F.col("delivered").isNotNull(), closed)
    sent = F.when(F.coalesce("carried", left).isNotNull(), F.greatest("bought", F.least("carried", left)))
    passed = F.when(F.coalesce("approved", sent).isNotNull(), F.greatest("bought", F.least("approved", sent)))
    late = F.when(F.col("due").isNotNull(), F.greatest("bought", F.date_add("due", 1)))
    states = {
        "awaiting_approval": (F.col("bought"), passed),
        "awaiting_carrier": (passed, sent),
        "in_transit": (sent, left),
        "overdue": (late, F.when(late.isNotNull() & left.isNotNull(), F.greatest(late, left))),
    }
    changes = [
        F.struct(day.alias("day"), *[F.lit(sign * (s == state)).alias(s) for s in states], F.lit(0).alias("bought"))
        for state, days in states.items()
        for day, sign in zip(days, (1, -1), strict=True)
    ]
    purchase = F.struct(F.col("bought").alias("day"), *[F.lit(0).alias(s) for s in states], F.lit(1).alias("bought"))
    moves = kept.select(F.inline(F.array(purchase, *changes))).filter(F.col("day").isNotNull())
    per_day = moves.groupBy("day").agg(*[F.sum(c).alias(c) for c in (*states, "bought")])
    purchase_day = F.when(F.col("bought") > 0, F.col("day"))
    span = per_day.agg(F.min(purchase_day).alias("lo"), F.max(purchase_day).alias("hi"))
    spine = span.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    so_far = Window.partitionBy().orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = [F.coalesce(F.sum(s).over(so_far), F.lit(0)).cast("bigint").alias(s) for s in states]
    return spine.join(per_day, "day", "left").select("day", *totals)


def products_bought_together(wh) -> DataFrame:
    """Pairs of products that share a delivered order, and how much more often than by chance."""
    lines = delivered_lines(wh).select("order_id", "product_sk").distinct()
    names = wh.dim_product.select("product_sk", "product_id")
    baskets = lines.join(names, "product_sk").select("order_id", "product_id").distinct()
    first = baskets.withColumnRenamed("product_id", "product_a")
    second = baskets.withColumnRenamed("product_id", "product_b")
    pairs = first.join(second, "order_id").filter(F.col("product_a") < F.col("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    all_orders = baskets.agg(F.count_distinct("order_id")).scalar()
    return (
        together.join(orders.toDF("product_a", "orders_a"), "product_a")
        .join(orders.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (
                F.col("orders_together").cast("double") * all_orders
                / (F.col("orders_a").cast("double") * F.col("orders_b"))
            ).alias("lift"),
        )
    )


def review_words_by_score(reviews: DataFrame) -> DataFrame:
    """Per word of the comments: reviews that use it, those with score 1 or 2, and the mean score.

    A word is a run of letters and combining marks, in lower case.  Repeated rows count once.
    """
    scored = reviews.filter(F.col("review_score").isin(*VALID_SCORES)).distinct()
    words = F.flatten(
        F.array(
            *[
                F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
                for c in (F.col("review_comment_title"), F.col("review_comment_message"))
            ]
        )
    )
    lowered = F.array_distinct(F.transform(words, F.lower))
    used = scored.select(F.col("review_score").cast("int").alias("score"), F.explode(lowered).alias("word"))
    per = used.groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("score") <= 2).alias("low_reviews"),
        F.sum("score").alias("_sum"),
    )
    return per.select(
        "word",
        "reviews",
        "low_reviews",
        round_ratio("_sum", "reviews", 2, result_type="decimal(10,2)").alias("avg_score"),
    )
