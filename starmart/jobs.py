"""Runnable jobs: each takes a Spark session and the folder of staged tables and returns a
DataFrame.

The staged folder holds the nine raw tables as ``<table>.parquet`` with every column as text
(``sources.staging``).  Jobs that need the star build it from staging with ``build_star``; jobs that
write (warehouse refresh, clustered fact, quarantine, dashboard extract) write under the session's
shared work folder (``session.work_dir``) and return what they wrote, read back.

Run one from the command line with ``python -m starmart <job> <staging_dir>``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starmart.functions import strict_cast, wall_clock
from starmart.operators import payment_rollup as _payment_rollup
from starmart.operators import reconcile, row_counts
from starmart.plans import analytics, approx, baskets, buyers, dashboard, geo, predictions, profiling, quality, reports
from starmart.plans import dimensions as D
from starmart.plans.fact import FACT_KEY_ORDER, fact_rows
from starmart.plans.warehouse import (
    Warehouse,
    audit_candidates,
    build_star,
    build_warehouse as _build_warehouse,
)
from starmart.session import work_dir
from starmart.sources.layout import write_clustered
from starmart.sources.staging import Staging
from starmart.sources.store import new_run_id, publish_set


class WarehouseAuditError(RuntimeError):
    """A refresh found violations; nothing was published."""

    def __init__(self, violations):
        self.violations = violations
        lines = "\n".join(f"  {t}.{c} {r}: {v}" for t, c, r, v in violations)
        super().__init__(f"warehouse audits failed, nothing published:\n{lines}")


def _staging(spark: SparkSession, staging_dir: str) -> Staging:
    return Staging.from_folder(spark, staging_dir)


def _star(spark: SparkSession, staging_dir: str, fact_key: bool = False) -> tuple[Staging, Warehouse]:
    staging = _staging(spark, staging_dir)
    return staging, build_star(staging, spark, fact_key=fact_key)


def _audited_tables(spark: SparkSession, staging_dir: str, fact_key: bool = True) -> dict[str, DataFrame]:
    """The tables as a refresh audits them: a line outside the calendar is built, not refused."""
    staging = _staging(spark, staging_dir)
    return build_star(staging, spark, fact_key=fact_key, type_flags=True).tables()


# --- warehouse tables ---------------------------------------------------------------------------


def dim_customer(spark: SparkSession, staging_dir: str) -> DataFrame:
    return D.dim_customer(_staging(spark, staging_dir)["customers"])


def dim_product(spark: SparkSession, staging_dir: str) -> DataFrame:
    s = _staging(spark, staging_dir)
    return D.dim_product(s["products"], s["category_translation"])


def dim_seller(spark: SparkSession, staging_dir: str) -> DataFrame:
    return D.dim_seller(_staging(spark, staging_dir)["sellers"])


def dim_order_status(spark: SparkSession, staging_dir: str) -> DataFrame:
    return D.dim_order_status(_staging(spark, staging_dir)["order_headers"])


def dim_payment_type(spark: SparkSession, staging_dir: str) -> DataFrame:
    return D.dim_payment_type(_staging(spark, staging_dir)["order_payments"])


def fact_order_items(spark: SparkSession, staging_dir: str) -> DataFrame:
    return _star(spark, staging_dir, fact_key=True)[1].fact_order_items


def payment_rollup(spark: SparkSession, staging_dir: str) -> DataFrame:
    return _payment_rollup(_staging(spark, staging_dir)["order_payments"])


def load_reconciliation(spark: SparkSession, staging_dir: str) -> DataFrame:
    staging, wh = _star(spark, staging_dir)
    return reconcile(staging["order_items"], wh.fact_order_items)


def warehouse_row_counts(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Row count of each warehouse table as built from staging, largest first."""
    return row_counts(_star(spark, staging_dir)[1].tables())


def order_lines(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Staged item lines with their order and the order's customer account and person; lines
    without an order row or whose order has no customer row are dropped."""
    s = _staging(spark, staging_dir)
    orders = s["order_headers"].select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
    customers = s["customers"].select("customer_id", "customer_unique_id")
    items = s["order_items"].select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    return items.join(orders, "order_id").join(customers, "customer_id").select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        "customer_id",
        "customer_unique_id",
        "order_status",
        "order_purchase_timestamp",
    )


def build_warehouse(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Refresh the warehouse published under ``<work dir>/warehouse`` and report its row counts."""
    result = _build_warehouse(spark, _staging(spark, staging_dir), work_dir(spark) + "/warehouse")
    if not result.ok:
        raise WarehouseAuditError(result.violations)
    return result.row_counts


def fact_clustered_layout(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Store the fact range-partitioned and sorted by ``date_sk`` and read it back."""
    fact = _star(spark, staging_dir, fact_key=True)[1].fact_order_items
    path = f"{work_dir(spark)}/fact_clustered/{new_run_id()}"
    write_clustered(fact, path, sort_by=FACT_KEY_ORDER[:3])
    return spark.read.parquet(path)


def fact_address_at_purchase(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Every fact line with the address where its buyer lived at purchase."""
    staging, wh = _star(spark, staging_dir)
    rows = fact_rows(
        staging, wh.dim_customer, wh.dim_product, wh.dim_seller, wh.dim_order_status, wh.dim_payment_type
    )
    lines = rows.select(
        "order_id",
        strict_cast("order_item_id", "smallint").alias("order_item_id"),
        "customer_unique_id",
        wall_clock("order_purchase_timestamp").alias("purchased_at"),
    )
    periods = buyers.customer_address_history(staging["customers"], staging["order_headers"])
    return buyers.address_at_purchase(lines, periods)


# --- audits ----------------------------------------------------------------------------------------


def audit_not_null(spark: SparkSession, staging_dir: str) -> DataFrame:
    return quality.audit_not_null(_audited_tables(spark, staging_dir))


def audit_unique(spark: SparkSession, staging_dir: str) -> DataFrame:
    return quality.audit_unique(_audited_tables(spark, staging_dir))


def audit_foreign_keys(spark: SparkSession, staging_dir: str) -> DataFrame:
    return quality.audit_foreign_keys(_audited_tables(spark, staging_dir, fact_key=False))


def audit_types(spark: SparkSession, staging_dir: str) -> DataFrame:
    return quality.audit_types(audit_candidates(_staging(spark, staging_dir)))


# --- staged-data checks ------------------------------------------------------------------------------


def surrogate_key_ranges(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Rows, key range and distinct keys of each densely keyed warehouse table as built."""
    return quality.surrogate_key_ranges(_star(spark, staging_dir, fact_key=True)[1].tables())


def staging_profile(spark: SparkSession, staging_dir: str) -> DataFrame:
    return profiling.staging_profile(_staging(spark, staging_dir))


def staging_row_counts(spark: SparkSession, staging_dir: str) -> DataFrame:
    return row_counts(_staging(spark, staging_dir))


def orphan_references(spark: SparkSession, staging_dir: str) -> DataFrame:
    return profiling.orphan_references(_staging(spark, staging_dir))


def duplicate_item_lines(spark: SparkSession, staging_dir: str) -> DataFrame:
    return profiling.duplicate_item_lines(_staging(spark, staging_dir)["order_items"])


def payment_item_mismatch(spark: SparkSession, staging_dir: str) -> DataFrame:
    s = _staging(spark, staging_dir)
    return profiling.payment_item_mismatch(s["order_headers"], s["order_items"], s["order_payments"])


def rejected_item_lines(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Write the quarantined lines as a table under the work folder and read them back."""
    path = f"{work_dir(spark)}/quarantine/{new_run_id()}"
    profiling.rejected_item_lines(_staging(spark, staging_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- reports -----------------------------------------------------------------------------------------


def monthly_revenue_yoy(spark: SparkSession, staging_dir: str) -> DataFrame:
    return reports.monthly_revenue_yoy(_star(spark, staging_dir)[1])


def monthly_revenue(spark: SparkSession, staging_dir: str) -> DataFrame:
    m = reports.monthly_revenue(_star(spark, staging_dir)[1])
    return m.select(
        m["year"].cast("smallint").alias("year"),
        m["month"].cast("smallint").alias("month"),
        "month_name",
        m["revenue"].cast("decimal(20,2)").alias("revenue"),
        m["items_sold"].cast("bigint").alias("items_sold"),
        m["orders_count"].cast("bigint").alias("orders_count"),
    )


def previous_period_lag(spark: SparkSession, staging_dir: str) -> DataFrame:
    return reports.previous_period_lag(_star(spark, staging_dir)[1])


def seller_rank_in_state(spark: SparkSession, staging_dir: str) -> DataFrame:
    return reports.seller_rank_in_state(_star(spark, staging_dir)[1])


def top_sellers_per_state(spark: SparkSession, staging_dir: str) -> DataFrame:
    return reports.top_sellers_per_state(_star(spark, staging_dir)[1])


def seller_revenue(spark: SparkSession, staging_dir: str) -> DataFrame:
    return reports.seller_revenue(_star(spark, staging_dir)[1])


# --- dashboard -------------------------------------------------------------------------------------


def revenue_trend_monthly(spark: SparkSession, staging_dir: str) -> DataFrame:
    return dashboard.revenue_trend_monthly(_star(spark, staging_dir)[1])


def revenue_trend_yearly(spark: SparkSession, staging_dir: str) -> DataFrame:
    return dashboard.revenue_trend_yearly(_star(spark, staging_dir)[1])


def top_sellers_overall(spark: SparkSession, staging_dir: str) -> DataFrame:
    return dashboard.top_sellers_overall(_star(spark, staging_dir)[1])


def top_categories(spark: SparkSession, staging_dir: str) -> DataFrame:
    return dashboard.top_categories(_star(spark, staging_dir)[1])


def customers_by_state(spark: SparkSession, staging_dir: str) -> DataFrame:
    return dashboard.customers_by_state(_star(spark, staging_dir)[1])


def customer_order_frequency(spark: SparkSession, staging_dir: str) -> DataFrame:
    return dashboard.customer_order_frequency(_star(spark, staging_dir)[1])


def payment_method_mix(spark: SparkSession, staging_dir: str) -> DataFrame:
    return dashboard.payment_method_mix(_star(spark, staging_dir)[1])


def installment_patterns(spark: SparkSession, staging_dir: str) -> DataFrame:
    return dashboard.installment_patterns(_star(spark, staging_dir)[1])


def order_status_mix(spark: SparkSession, staging_dir: str) -> DataFrame:
    return dashboard.order_status_mix(_star(spark, staging_dir)[1])


def delivery_performance(spark: SparkSession, staging_dir: str) -> DataFrame:
    return dashboard.delivery_performance(_staging(spark, staging_dir)["order_headers"])


def sales_by_state(spark: SparkSession, staging_dir: str) -> DataFrame:
    return dashboard.sales_by_state(_star(spark, staging_dir)[1])


def state_map_points(spark: SparkSession, staging_dir: str) -> DataFrame:
    staging, wh = _star(spark, staging_dir)
    return dashboard.state_map_points(wh, staging["geolocation"])


def dashboard_extract(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Write every dashboard aggregate under ``<work dir>/dashboard`` and report row counts.

    The fact is stored once under the work folder, and all aggregates read it from there."""
    staging, wh = _star(spark, staging_dir)
    path = f"{work_dir(spark)}/dashboard_lines/{new_run_id()}"
    wh.fact_order_items.write.parquet(path)
    wh = replace(wh, fact_order_items=spark.read.parquet(path))
    return dashboard.dashboard_extract(spark, wh, staging, work_dir(spark) + "/dashboard")


# --- analyses --------------------------------------------------------------------------------------


def daily_orders_calendar(spark: SparkSession, staging_dir: str) -> DataFrame:
    return analytics.daily_orders_calendar(_star(spark, staging_dir)[1])


def moving_average_daily_revenue(spark: SparkSession, staging_dir: str) -> DataFrame:
    return analytics.moving_average_daily_revenue(_star(spark, staging_dir)[1])


def cumulative_revenue_by_year(spark: SparkSession, staging_dir: str) -> DataFrame:
    return analytics.cumulative_revenue_by_year(_star(spark, staging_dir)[1])


def weekday_hour_orders(spark: SparkSession, staging_dir: str) -> DataFrame:
    return analytics.weekday_hour_orders(_staging(spark, staging_dir)["order_headers"])


def cancellation_rate_monthly(spark: SparkSession, staging_dir: str) -> DataFrame:
    return analytics.cancellation_rate_monthly(_staging(spark, staging_dir)["order_headers"])


def monthly_cohort_retention(spark: SparkSession, staging_dir: str) -> DataFrame:
    return analytics.monthly_cohort_retention(_star(spark, staging_dir)[1])


def new_vs_returning_customers_monthly(spark: SparkSession, staging_dir: str) -> DataFrame:
    return analytics.new_vs_returning_customers_monthly(_star(spark, staging_dir)[1])


def customer_lifetime_value(spark: SparkSession, staging_dir: str) -> DataFrame:
    return analytics.customer_lifetime_value(_star(spark, staging_dir)[1])


def basket_size_distribution(spark: SparkSession, staging_dir: str) -> DataFrame:
    return analytics.basket_size_distribution(_star(spark, staging_dir)[1])


def freight_share_by_category(spark: SparkSession, staging_dir: str) -> DataFrame:
    return analytics.freight_share_by_category(_star(spark, staging_dir)[1])


def top_products_per_category(spark: SparkSession, staging_dir: str) -> DataFrame:
    return analytics.top_products_per_category(_star(spark, staging_dir)[1])


def category_monthly_revenue(spark: SparkSession, staging_dir: str) -> DataFrame:
    return analytics.category_monthly_revenue(_star(spark, staging_dir)[1])


def freight_by_weight_band(spark: SparkSession, staging_dir: str) -> DataFrame:
    return analytics.freight_by_weight_band(_star(spark, staging_dir)[1])


def days_to_second_purchase(spark: SparkSession, staging_dir: str) -> DataFrame:
    return analytics.days_to_second_purchase(_star(spark, staging_dir)[1])


def seller_monthly_activity(spark: SparkSession, staging_dir: str) -> DataFrame:
    return analytics.seller_monthly_activity(_star(spark, staging_dir)[1])


def installments_by_order_value(spark: SparkSession, staging_dir: str) -> DataFrame:
    return analytics.installments_by_order_value(_star(spark, staging_dir)[1])


def state_revenue_growth_yearly(spark: SparkSession, staging_dir: str) -> DataFrame:
    return analytics.state_revenue_growth_yearly(_star(spark, staging_dir)[1])


def busiest_purchase_days(spark: SparkSession, staging_dir: str) -> DataFrame:
    return analytics.busiest_purchase_days(_staging(spark, staging_dir)["order_headers"])


def photos_vs_sales(spark: SparkSession, staging_dir: str) -> DataFrame:
    return analytics.photos_vs_sales(_star(spark, staging_dir)[1])


def category_price_bands(spark: SparkSession, staging_dir: str) -> DataFrame:
    return analytics.category_price_bands(_star(spark, staging_dir)[1])


def category_review_scores(spark: SparkSession, staging_dir: str) -> DataFrame:
    staging, wh = _star(spark, staging_dir)
    return analytics.category_review_scores(wh, staging["order_reviews"])


def review_score_by_delivery_delay(spark: SparkSession, staging_dir: str) -> DataFrame:
    s = _staging(spark, staging_dir)
    return analytics.review_score_by_delivery_delay(s["order_headers"], s["order_reviews"])


def product_attribute_gaps(spark: SparkSession, staging_dir: str) -> DataFrame:
    return profiling.product_attribute_gaps(_staging(spark, staging_dir)["products"])


def approval_time_by_payment_type(spark: SparkSession, staging_dir: str) -> DataFrame:
    s = _staging(spark, staging_dir)
    return analytics.approval_time_by_payment_type(s["order_headers"], s["order_payments"])


def order_timeline_anomalies(spark: SparkSession, staging_dir: str) -> DataFrame:
    return profiling.order_timeline_anomalies(_staging(spark, staging_dir)["order_headers"])


def review_comment_rate_by_score(spark: SparkSession, staging_dir: str) -> DataFrame:
    return analytics.review_comment_rate_by_score(_staging(spark, staging_dir)["order_reviews"])


def review_response_times(spark: SparkSession, staging_dir: str) -> DataFrame:
    return analytics.review_response_times(_staging(spark, staging_dir)["order_reviews"])


def seller_scorecard(spark: SparkSession, staging_dir: str) -> DataFrame:
    staging, wh = _star(spark, staging_dir)
    return analytics.seller_scorecard(wh, staging["order_headers"], staging["order_reviews"])


def late_delivery_by_seller_state(spark: SparkSession, staging_dir: str) -> DataFrame:
    staging, wh = _star(spark, staging_dir)
    return analytics.late_delivery_by_seller_state(wh, staging["order_headers"])


def seller_customer_state_flows(spark: SparkSession, staging_dir: str) -> DataFrame:
    return analytics.seller_customer_state_flows(_star(spark, staging_dir)[1])


def carrier_lead_time_by_route(spark: SparkSession, staging_dir: str) -> DataFrame:
    staging, wh = _star(spark, staging_dir)
    return analytics.carrier_lead_time_by_route(wh, staging["order_headers"])


def seller_rating_trend_monthly(spark: SparkSession, staging_dir: str) -> DataFrame:
    staging, wh = _star(spark, staging_dir)
    return analytics.seller_rating_trend_monthly(wh, staging["order_reviews"])


def shipping_limit_compliance(spark: SparkSession, staging_dir: str) -> DataFrame:
    return analytics.shipping_limit_compliance(_staging(spark, staging_dir))


def customer_rfm_scores(spark: SparkSession, staging_dir: str) -> DataFrame:
    return buyers.customer_rfm_scores(_star(spark, staging_dir)[1])


def customer_address_history(spark: SparkSession, staging_dir: str) -> DataFrame:
    s = _staging(spark, staging_dir)
    return buyers.customer_address_history(s["customers"], s["order_headers"])


def daily_open_orders(spark: SparkSession, staging_dir: str) -> DataFrame:
    return analytics.daily_open_orders(_staging(spark, staging_dir)["order_headers"])


def products_bought_together(spark: SparkSession, staging_dir: str) -> DataFrame:
    return analytics.products_bought_together(_star(spark, staging_dir)[1])


def product_set_rules(spark: SparkSession, staging_dir: str) -> DataFrame:
    return baskets.product_set_rules(_star(spark, staging_dir)[1])


def review_words_by_score(spark: SparkSession, staging_dir: str) -> DataFrame:
    return analytics.review_words_by_score(_staging(spark, staging_dir)["order_reviews"])


def sales_cube(spark: SparkSession, staging_dir: str) -> DataFrame:
    return dashboard.sales_cube(_star(spark, staging_dir)[1])


# --- geography -------------------------------------------------------------------------------------


def zip_centroids(spark: SparkSession, staging_dir: str) -> DataFrame:
    return geo.zip_centroids(_staging(spark, staging_dir)["geolocation"])


def canonical_city_per_zip(spark: SparkSession, staging_dir: str) -> DataFrame:
    return geo.canonical_city_per_zip(_staging(spark, staging_dir)["geolocation"])


def seller_customer_distance(spark: SparkSession, staging_dir: str) -> DataFrame:
    staging, wh = _star(spark, staging_dir)
    return geo.seller_customer_distance(wh, staging["geolocation"])


# --- approximate ---------------------------------------------------------------------------------


def approx_distinct_buyers_monthly(spark: SparkSession, staging_dir: str) -> DataFrame:
    s = _staging(spark, staging_dir)
    return approx.approx_distinct_buyers_monthly(s["order_headers"], s["customers"])


def approx_delivery_days_quantiles(spark: SparkSession, staging_dir: str) -> DataFrame:
    s = _staging(spark, staging_dir)
    return approx.approx_delivery_days_quantiles(s["order_headers"], s["customers"])


def approx_top_products(spark: SparkSession, staging_dir: str) -> DataFrame:
    return approx.approx_top_products(_staging(spark, staging_dir)["order_items"])


def rolling_active_buyers(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Store one summary of the buyers per day, then answer runs of days from the summaries alone."""
    summaries = approx.daily_buyer_summaries(_star(spark, staging_dir)[1])
    stored = publish_set(spark, work_dir(spark) + "/buyer_summaries", {"buyers_per_day": summaries})
    return approx.rolling_buyers(stored.table("buyers_per_day"))


# --- looking ahead -------------------------------------------------------------------------------------


def late_delivery_prediction(spark: SparkSession, staging_dir: str) -> DataFrame:
    return predictions.late_delivery_prediction(_staging(spark, staging_dir))


def category_demand_forecast(spark: SparkSession, staging_dir: str) -> DataFrame:
    return predictions.category_demand_forecast(_star(spark, staging_dir)[1])


JOBS = {
    name: fn
    for name, fn in list(globals().items())
    if callable(fn) and getattr(fn, "__module__", None) == __name__ and not name.startswith("_")
    and name not in {"WarehouseAuditError"}
}
