"""The six dimensions of the star, built from staged text.

Each dimension is built in two steps.  ``*_rows`` selects the staged rows that survive the
dimension's own filters, still as text; the audits inspect exactly these values.  ``conform``
then casts and pads them to the declared types, and a dense surrogate key is added in natural-key
order, restarting at 1 on every build.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import date_key, day_name, day_of_week_sunday0, month_name, pad_char
from starmart.operators import first_per_key, keep_keyed, typed, with_dense_key
from starmart.plans.quality import customer_type_flags
from starmart.schemas import CALENDAR_END, CALENDAR_START


def date_spine(spark: SparkSession, start: str, end: str, name: str = "d") -> DataFrame:
    """One row per day from ``start`` to ``end`` (ISO dates), both included.

    The days are generated by ``spark.range``, so they are spread over tasks like any other
    table rather than exploded from a single row.
    """
    first, last = _dt.date.fromisoformat(start), _dt.date.fromisoformat(end)
    days = (last - first).days + 1
    return spark.range(0, max(days, 0)).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias(name))


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """The calendar dimension: one row per day from ``start`` to ``end``, both included, with its
    ``yyyymmdd`` key, calendar parts, full English names, weekend flag and ISO week."""
    cal = date_spine(spark, start, end)
    dow = day_of_week_sunday0("d")
    return cal.select(
        date_key("d").alias("date_sk"),
        F.col("d").alias("date_actual"),
        F.year("d").cast("smallint").alias("year"),
        F.quarter("d").cast("smallint").alias("quarter"),
        F.month("d").cast("smallint").alias("month"),
        month_name("d").alias("month_name"),
        F.dayofmonth("d").cast("smallint").alias("day"),
        dow.alias("day_of_week"),
        day_name("d").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
        F.weekofyear("d").cast("smallint").alias("week_of_year"),
    )


def customer_rows(customers: DataFrame) -> DataFrame:
    """One text row per person (``customer_unique_id``, exact text), blank ids dropped.

    The address comes from the person's row with the smallest ``customer_id`` in binary order,
    NULL ids last, remaining ties by city, state and zip.  It is the lowest account, not the
    newest address.
    """
    keyed = keep_keyed(customers, "customer_unique_id")
    return first_per_key(
        keyed.select(
            "customer_unique_id",
            "customer_id",
            "customer_city",
            "customer_state",
            "customer_zip_code_prefix",
        ),
        keys=["customer_unique_id"],
        order_by=["customer_id", "customer_city", "customer_state", "customer_zip_code_prefix"],
    ).drop("customer_id")


def product_rows(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with a usable id and the translation row of exactly their category text.

    Products are not deduplicated; a repeated id, or a category with two translations, shows up
    as a duplicated ``product_id`` in the audits.
    """
    tr = translation.select(
        F.col("product_category_name").alias("_category"),
        F.col("product_category_name_english"),
    )
    p = keep_keyed(products, "product_id")
    return p.join(tr, p["product_category_name"] == tr["_category"], "left").select(
        "product_id",
        "product_category_name",
        "product_category_name_english",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "product_photos_qty",
    )


def seller_rows(sellers: DataFrame) -> DataFrame:
    """Sellers with a usable id; attributes as given.  Not deduplicated."""
    return keep_keyed(sellers, "seller_id").select(
        "seller_id", "seller_city", "seller_state", "seller_zip_code_prefix"
    )


def order_status_rows(orders: DataFrame) -> DataFrame:
    """Every distinct non-blank status text of the staged orders (case and spaces matter)."""
    return keep_keyed(orders, "order_status").select("order_status").distinct()


def payment_type_rows(payments: DataFrame) -> DataFrame:
    """Every distinct non-blank payment type text of the staged payments."""
    return keep_keyed(payments, "payment_type").select("payment_type").distinct()


def conform_customer(rows: DataFrame, flagged: bool = False) -> DataFrame:
    """``flagged`` adds one ``_bad_<column>`` flag per type rule, computed from the text as staged."""
    return rows.select(
        "customer_unique_id",
        "customer_city",
        pad_char("customer_state", 2).alias("customer_state"),
        "customer_zip_code_prefix",
        *(customer_type_flags() if flagged else []),
    )


def conform_product(rows: DataFrame) -> DataFrame:
    return typed(
        rows,
        {
            "product_id": ("product_id", "string"),
            "product_category_pt": ("product_category_name", "string"),
            "product_category_en": ("product_category_name_english", "string"),
            "product_weight_g": ("product_weight_g", "int"),
            "product_length_cm": ("product_length_cm", "int"),
            "product_height_cm": ("product_height_cm", "int"),
            "product_width_cm": ("product_width_cm", "int"),
            "product_photos_qty": ("product_photos_qty", "smallint"),
        },
    )


def conform_seller(rows: DataFrame) -> DataFrame:
    return rows.select(
        "seller_id",
        "seller_city",
        pad_char("seller_state", 2).alias("seller_state"),
        "seller_zip_code_prefix",
    )


def dim_customer(customers: DataFrame, flagged: bool = False) -> DataFrame:
    """``customer_sk`` numbers the persons 1..n in ascending ``customer_unique_id`` order."""
    rows = conform_customer(customer_rows(customers), flagged)
    return with_dense_key(rows, "customer_sk", ["customer_unique_id"])


def dim_product(products: DataFrame, translation: DataFrame) -> DataFrame:
    rows = conform_product(product_rows(products, translation))
    return with_dense_key(rows, "product_sk", rows.columns)


def dim_seller(sellers: DataFrame) -> DataFrame:
    rows = conform_seller(seller_rows(sellers))
    return with_dense_key(rows, "seller_sk", rows.columns)


def dim_order_status(orders: DataFrame) -> DataFrame:
    """``order_status_sk`` numbers the statuses 1..n in ascending binary order."""
    return with_dense_key(order_status_rows(orders), "order_status_sk", ["order_status"])


def dim_payment_type(payments: DataFrame) -> DataFrame:
    return with_dense_key(payment_type_rows(payments), "payment_type_sk", ["payment_type"])
