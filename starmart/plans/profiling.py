"""Checks on the staged (raw) tables: column profiles, broken links, repeated item lines,
payment mismatches, order events out of sequence, product attribute gaps, and the quarantine of
lines the fact drops.

All of them work on the text as staged, before any cast, so they can describe data that the
warehouse build would reject.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import is_blank, is_present, lenient_cast, pct, wall_clock_lenient
from starmart.schemas import STAGING_COLUMNS

_EDGE_SPACE = r"^[ \t\r\n]|[ \t\r\n]$"


_PROFILE_COUNTS = ["row_count", "null_count", "empty_count", "padded_count", "distinct_count"]


def staging_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column of every staged table: rows, NULLs, empty strings, padded values, exact distinct
    non-NULL values and the longest value in code points.

    All tables are unpivoted into one long (table, column, value) relation and grouped twice:
    once by value, which also yields the exact distinct counts, and once by column.  That is two
    shuffles for every column of every table, with counts combined map-side, so a value that
    fills most of a column (such as NULL) never gathers in one task.
    """
    longs = []
    for table, df in tables.items():
        cells = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])
        )
        longs.append(df.select(F.lit(table).alias("table_name"), cells.alias("cell")))
    long = reduce(DataFrame.unionByName, longs).select("table_name", "cell.column_name", "cell.value")
    per_value = long.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    per_col = per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(v.isNull(), F.col("n"))).alias("null_count"),
        F.sum(F.when(v == "", F.col("n"))).alias("empty_count"),
        F.sum(F.when((v != "") & v.rlike(_EDGE_SPACE), F.col("n"))).alias("padded_count"),
        F.count(v).alias("distinct_count"),
        F.max(F.length(v)).alias("max_length"),
    )
    # Every column is listed, with zero counts when its table is empty.
    spark = next(iter(tables.values())).sparkSession
    names = spark.createDataFrame(
        [(t, c) for t, df in tables.items() for c in df.columns], "table_name string, column_name string"
    )
    out = names.join(per_col, ["table_name", "column_name"], "left")
    return out.select(
        "table_name",
        "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in _PROFILE_COUNTS],
        F.col("max_length").cast("int"),
    )


# Links between raw tables: (child table, child column, parent table, parent column).
LINKS = [
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
]


def orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each link, child rows, blank references, references matching no parent row, and the
    distinct orphan values.

    Child values are first counted per value (combined map-side), so the anti-join with the
    parent's distinct keys handles one row per distinct value.
    """
    parts = []
    for child, ccol, parent, pcol in LINKS:
        c = tables[child].select(F.col(ccol).alias("v"))
        totals = c.agg(
            F.count(F.lit(1)).alias("child_rows"), F.count_if(is_blank("v")).alias("blank_rows")
        )
        per_value = c.filter(is_present("v")).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
        parents = tables[parent].select(F.col(pcol).alias("v")).filter(F.col("v").isNotNull()).distinct()
        orphans = per_value.join(parents, "v", "left_anti").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_values")
        )
        link = f"{child}.{ccol}->{parent}.{pcol}"
        marked = totals.select(F.lit(link).alias("link"), "*").join(orphans.select(F.lit(link).alias("link"), "*"), "link")
        parts.append(marked)
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "link",
        *[F.col(c).cast("bigint").alias(c) for c in ["child_rows", "blank_rows", "orphan_rows", "orphan_values"]],
    )


def duplicate_item_lines(items: DataFrame) -> DataFrame:
    """``(order_id, order_item_id)`` pairs used by two or more staged rows.

    Rows are first grouped on all seven columns (NULL equal to NULL), which yields each distinct
    row with its multiplicity; the pair-level counts then follow from those groups.
    """
    cols = items.columns
    distinct_rows = items.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    per_pair = distinct_rows.groupBy("order_id", "order_item_id").agg(
        F.sum("n").alias("line_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("product_id").alias("products"),
    )
    return per_pair.filter(F.col("line_rows") >= 2).select(
        "order_id",
        "order_item_id",
        F.col("line_rows").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
        F.col("products").cast("bigint"),
    )


def payment_item_mismatch(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose recorded payments differ from the price plus freight of their lines."""
    amount = "decimal(28,10)"
    line_total = F.coalesce(lenient_cast("price", amount), F.lit(0)) + F.coalesce(
        lenient_cast("freight_value", amount), F.lit(0)
    )
    item_sums = items.groupBy("order_id").agg(F.sum(line_total).alias("_items"))
    paid_sums = payments.groupBy("order_id").agg(F.sum(lenient_cast("payment_value", amount)).alias("_paid"))
    heads = orders.groupBy("order_id").agg(F.min("order_status").alias("order_status"))
    joined = heads.join(item_sums, "order_id", "left").join(paid_sums, "order_id", "left")
    totals = joined.select(
        "order_id",
        "order_status",
        F.round(F.coalesce(F.col("_items"), F.lit(0)), 2).cast("decimal(20,2)").alias("items_total"),
        F.round(F.coalesce(F.col("_paid"), F.lit(0)), 2).cast("decimal(20,2)").alias("paid_total"),
    )
    return totals.filter(F.col("items_total") != F.col("paid_total")).select(
        "order_id",
        "order_status",
        "items_total",
        "paid_total",
        (F.col("paid_total") - F.col("items_total")).cast("decimal(21,2)").alias("difference"),
    )


REJECT_REASONS = [
    "unknown_order",
    "unknown_customer",
    "blank_person",
    "unknown_product",
    "unknown_seller",
    "blank_status",
    "blank_purchase_time",
    "blank_price",
    "blank_freight",
]


def rejected_item_lines(staging: Mapping[str, DataFrame]) -> DataFrame:
    """Every staged line the fact build drops, unchanged, with the first reason that applies.

    Reasons are checked in a fixed order: unknown order, unknown customer, blank person, unknown
    product, unknown seller, blank status, blank purchase time, blank price, blank freight.
    Lookups are left joins on distinct keys, so a line is never multiplied by them.
    """
    items = staging["order_items"]
    orders = (
        staging["order_headers"]
        .select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
        .distinct()
        .withColumn("_order", F.lit(True))
    )
    customers = (
        staging["customers"].select("customer_id", "customer_unique_id").distinct().withColumn("_customer", F.lit(True))
    )
    products = (
        staging["products"].filter(is_present("product_id")).select("product_id").distinct().withColumn("_product", F.lit(True))
    )
    sellers = (
        staging["sellers"].filter(is_present("seller_id")).select("seller_id").distinct().withColumn("_seller", F.lit(True))
    )
    o = orders.alias("o")
    joined = (
        items.join(o, "order_id", "left")
        .join(customers, "customer_id", "left")
        .join(products, "product_id", "left")
        .join(sellers, "seller_id", "left")
    )
    checks = [
        F.col("_order").isNull(),
        F.col("_customer").isNull(),
        is_blank("customer_unique_id"),
        F.col("_product").isNull(),
        F.col("_seller").isNull(),
        is_blank("order_status"),
        is_blank("order_purchase_timestamp"),
        is_blank("price"),
        is_blank("freight_value"),
    ]
    reason = F.lit(None).cast("string")
    for check, name in reversed(list(zip(checks, REJECT_REASONS))):
        reason = F.when(check, F.lit(name)).otherwise(reason)
    return joined.select(*[F.col(c) for c in STAGING_COLUMNS["order_items"]], reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


# Order events that must not go backwards: (rule, earlier time column, later time column).
TIMELINE_RULES = [
    ("approved_before_purchase", "order_purchase_timestamp", "order_approved_at"),
    ("carrier_before_approval", "order_approved_at", "order_delivered_carrier_date"),
    ("delivered_before_carrier", "order_delivered_carrier_date", "order_delivered_customer_date"),
    ("delivered_before_purchase", "order_purchase_timestamp", "order_delivered_customer_date"),
]


def order_timeline_anomalies(orders: DataFrame) -> DataFrame:
    """Per rule, staged orders that can be checked and how many break it: the later event's time
    before the earlier one's (both times must parse), and delivered orders without a customer
    delivery time.  One pass over the orders; the counts are unpacked into one row per rule."""
    aggs, entries = [], []
    for rule, earlier, later in TIMELINE_RULES:
        a, b = wall_clock_lenient(earlier), wall_clock_lenient(later)
        both = a.isNotNull() & b.isNotNull()
        aggs += [F.count_if(both).alias(f"{rule}_n"), F.count_if(both & (b < a)).alias(f"{rule}_v")]
        entries.append((rule, f"{rule}_n", f"{rule}_v"))
    delivered = F.col("order_status") == "delivered"
    missing = wall_clock_lenient("order_delivered_customer_date").isNull()
    rule = "delivered_without_delivery_date"
    aggs += [F.count_if(delivered).alias(f"{rule}_n"), F.count_if(delivered & missing).alias(f"{rule}_v")]
    entries.append((rule, f"{rule}_n", f"{rule}_v"))
    counts = orders.agg(*aggs)
    rows = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(r).alias("rule"), F.col(n).alias("orders_checked"), F.col(v).alias("violations"))
                    for r, n, v in entries
                ]
            )
        )
    )
    return rows.select(
        "rule",
        F.col("orders_checked").cast("bigint"),
        F.col("violations").cast("bigint"),
        pct("violations", "orders_checked").alias("violation_pct"),
    )


def product_attribute_gaps(products: DataFrame) -> DataFrame:
    """Per rule, staged product rows and how many lack an attribute the catalogue should carry:
    a category, a weight, a non-zero weight, all three sizes, a photo count.  One pass over the
    products; the counts are unpacked into one row per rule."""
    weight = lenient_cast("product_weight_g", "int")
    rules = [
        ("category_missing", is_blank("product_category_name")),
        ("weight_missing", is_blank("product_weight_g")),
        ("weight_zero", F.coalesce(weight == 0, F.lit(False))),
        (
            "size_missing",
            is_blank("product_length_cm") | is_blank("product_height_cm") | is_blank("product_width_cm"),
        ),
        ("photos_missing", is_blank("product_photos_qty")),
    ]
    counts = products.agg(
        F.count(F.lit(1)).alias("_products"), *[F.count_if(rule).alias(f"_{name}") for name, rule in rules]
    )
    rows = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("rule"), F.col("_products").alias("products"), F.col(f"_{name}").alias("violations"))
                    for name, _ in rules
                ]
            )
        )
    )
    return rows.select(
        "rule",
        F.col("products").cast("bigint"),
        F.col("violations").cast("bigint"),
        pct("violations", "products").alias("violation_pct"),
    )
