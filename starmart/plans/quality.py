"""Data-quality audits of a built warehouse, run before anything is published.

Spark's Parquet tables enforce no primary key, uniqueness, reference or length rule, so the
declared constraints are checked here as distributed aggregates.  Every audit returns
``table_name, column_name, rule, violations`` with one row per rule, zero counts included.

* ``audit_not_null``: NULLs in required columns, one pass per table.
* ``audit_unique``: distinct key values that occur more than once.
* ``audit_foreign_keys``: fact keys that match no dimension row, all six references in one scan
  of the fact; only distinct key values with their counts cross the shuffle.
* ``audit_types``: staged text that would not fit its declared type, range or length, checked on
  the text before any cast so that a bad value is reported instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import money_limit
from starmart.functions import (
    fits_integer,
    fits_length,
    fits_money,
    parses_timestamp,
)
from starmart.schemas import FACT_ORDER_ITEMS, WAREHOUSE, WAREHOUSE_BY_NAME

AUDIT_COLUMNS = ["table_name", "column_name", "rule", "violations"]

# Fact columns that may be NULL; every other fact column is required.
FACT_OPTIONAL = {"payment_type_sk", "payment_value", "payment_installments", "total_value"}


def _stack(df: DataFrame, table: str, rule: str, counts: Mapping[str, Column]) -> DataFrame:
    """One aggregate pass over ``df`` producing one audit row per named count."""
    names = list(counts)
    agg = df.agg(*[c.cast("bigint").alias(f"_{i}") for i, c in enumerate(counts.values())])
    pairs = ", ".join(f"'{n}', _{i}" for i, n in enumerate(names))
    return agg.selectExpr(f"stack({len(names)}, {pairs}) as (column_name, violations)").select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.lit(rule).alias("rule"),
        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def required_columns(table: str) -> list[str]:
    spec = WAREHOUSE_BY_NAME[table]
    if table == "dim_date":
        return spec.column_names
    if table == FACT_ORDER_ITEMS.name:
        return [c for c in spec.column_names if c not in FACT_OPTIONAL]
    return [spec.primary_key, spec.natural_key]


def audit_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    for spec in WAREHOUSE:
        cols = required_columns(spec.name)
        counts = {c: F.count_if(F.col(c).isNull()) for c in cols}
        parts.append(_stack(tables[spec.name], spec.name, "not_null", counts))
    return _union(parts)


def unique_keys(table: str) -> list[str]:
    spec = WAREHOUSE_BY_NAME[table]
    return [k for k in (spec.primary_key, spec.natural_key) if k]


def audit_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    for spec in WAREHOUSE:
        for key in unique_keys(spec.name):
            dupes = (
                tables[spec.name]
                .filter(F.col(key).isNotNull())
                .groupBy(key)
                .agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1)
            )
            parts.append(_stack(dupes, spec.name, "unique", {key: F.count(F.lit(1))}))
    return _union(parts)


def audit_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One pass over the fact for all six references.

    The fact's key columns are unpivoted to (column, value) and counted per distinct value
    (combined map-side), then anti-joined in one go with the union of the dimensions' keys, so the
    fact is scanned once and only distinct key values cross the shuffle.
    """
    fact = tables[FACT_ORDER_ITEMS.name]
    refs = FACT_ORDER_ITEMS.references
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("key")) for c in refs])
    )
    used = (
        fact.select(pairs.alias("p"))
        .select("p.column_name", "p.key")
        .filter(F.col("key").isNotNull())
        .groupBy("column_name", "key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = reduce(
        DataFrame.unionByName,
        [
            tables[dim].select(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("key")).distinct()
            for c, dim in refs.items()
        ],
    )
    missing = used.join(known, ["column_name", "key"], "left_anti").groupBy("column_name").agg(
        F.sum("n").alias("violations")
    )
    names = fact.sparkSession.createDataFrame([(c,) for c in refs], "column_name string")
    return names.join(missing, "column_name", "left").select(
        F.lit(FACT_ORDER_ITEMS.name).alias("table_name"),
        "column_name",
        F.lit("foreign_key").alias("rule"),
        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
    )


def _type_checks(df: DataFrame, table: str, columns: Mapping[str, Column]) -> DataFrame:
    """Count rows whose text is neither NULL nor '' and fails its check."""
    counts = {}
    for name, ok in columns.items():
        counts[name] = F.count_if(F.coalesce(~ok, F.lit(True)))
    return _stack(df, table, "type", counts)


def _present_and(c: str, ok: Column) -> Column:
    """A check that passes for blank text (blank is handled by the not-NULL rules)."""
    col = F.col(c)
    return F.when(col.isNull() | (col == ""), F.lit(True)).otherwise(ok)


def _length_rule(c: str, n: int) -> Column:
    return _present_and(c, fits_length(c, n))


def audit_types(candidates: Mapping[str, DataFrame]) -> DataFrame:
    """Type, range and length rules on the staged text that feeds each warehouse column.

    ``candidates`` holds the surviving text rows: ``dim_customer`` (optional, see
    ``customer_flag_audit``), ``dim_product``, ``dim_seller``, ``dim_order_status``,
    ``dim_payment_type``, ``fact_order_items`` (lines with ``order_purchase_timestamp``; optional,
    see ``fact_flag_audit``) and ``order_payments`` (every staged payment row).
    """
    cust = candidates.get("dim_customer")
    prod = candidates["dim_product"]
    sell = candidates["dim_seller"]
    lines = candidates.get("fact_order_items")
    pays = candidates["order_payments"]

    parts = [] if cust is None else [_type_checks(cust, "dim_customer", customer_rules())]
    parts += [
        _type_checks(
            prod,
            "dim_product",
            {
                "product_id": _length_rule("product_id", 50),
                "product_category_pt": _length_rule("product_category_name", 100),
                "product_category_en": _length_rule("product_category_name_english", 100),
                "product_weight_g": _present_and("product_weight_g", fits_integer("product_weight_g", "int")),
                "product_length_cm": _present_and("product_length_cm", fits_integer("product_length_cm", "int")),
                "product_height_cm": _present_and("product_height_cm", fits_integer("product_height_cm", "int")),
                "product_width_cm": _present_and("product_width_cm", fits_integer("product_width_cm", "int")),
                "product_photos_qty": _present_and(
                    "product_photos_qty", fits_integer("product_photos_qty", "smallint")
                ),
            },
        ),
        _type_checks(
            sell,
            "dim_seller",
            {
                "seller_id": _length_rule("seller_id", 50),
                "seller_city": _length_rule("seller_city", 100),
                "seller_state": _length_rule("seller_state", 2),
                "seller_zip_code_prefix": _length_rule("seller_zip_code_prefix", 10),
            },
        ),
        _type_checks(
            candidates["dim_order_status"], "dim_order_status", {"order_status": _length_rule("order_status", 20)}
        ),
        _type_checks(
            candidates["dim_payment_type"], "dim_payment_type", {"payment_type": _length_rule("payment_type", 20)}
        ),
    ]
    if lines is not None:
        parts.append(_type_checks(lines, "fact_order_items", fact_line_rules()))
    parts.append(
        _type_checks(
            pays,
            "fact_order_items",
            {
                "payment_value": _present_and("payment_value", fits_money("payment_value")),
                "payment_installments": _present_and(
                    "payment_installments", fits_integer("payment_installments", "smallint")
                ),
            },
        )
    )
    return _union(parts)


def customer_rules() -> dict[str, Column]:
    """Type rules on the text of a person's row: true when the text fits."""
    return {
        "customer_unique_id": _length_rule("customer_unique_id", 50),
        "customer_city": _length_rule("customer_city", 100),
        "customer_state": _length_rule("customer_state", 2),
        "customer_zip_code_prefix": _length_rule("customer_zip_code_prefix", 10),
    }


def fact_line_rules() -> dict[str, Column]:
    """Type rules on the text of a surviving line, by the fact column it feeds: true when the
    text fits (blank text passes; the not-NULL rules handle it)."""
    price_ok = fits_money("price")
    freight_ok = fits_money("freight_value")
    total = F.round(F.col("price").try_cast("decimal(38,10)"), 2) + F.round(
        F.col("freight_value").try_cast("decimal(38,10)"), 2
    )
    total_ok = F.when(price_ok & freight_ok, F.abs(total) < money_limit()).otherwise(F.lit(True))
    return {
        "order_id": _length_rule("order_id", 50),
        "order_item_id": _present_and("order_item_id", fits_integer("order_item_id", "smallint")),
        "date_sk": _present_and("order_purchase_timestamp", parses_timestamp("order_purchase_timestamp")),
        "price": _present_and("price", price_ok),
        "freight_value": _present_and("freight_value", freight_ok),
        "total_value": total_ok,
    }


def flag_column(column: str) -> str:
    """Name of the column flagging a type violation of ``column``'s source text."""
    return f"_bad_{column}"


def _type_flags(rules: Mapping[str, Column]) -> list[Column]:
    return [F.coalesce(~ok, F.lit(True)).alias(flag_column(c)) for c, ok in rules.items()]


def fact_type_flags() -> list[Column]:
    """One boolean column per fact line rule, true where the line's text breaks it."""
    return _type_flags(fact_line_rules())


def customer_type_flags() -> list[Column]:
    """One boolean column per rule on a person's row, true where the text breaks it."""
    return _type_flags(customer_rules())


def _flag_audit(df: DataFrame, table: str, rules: Mapping[str, Column]) -> DataFrame:
    return _stack(df, table, "type", {c: F.count_if(F.col(flag_column(c))) for c in rules})


def fact_flag_audit(fact: DataFrame) -> DataFrame:
    """The fact's type rules counted from the flag columns carried by a fact built with
    ``type_flags`` (see ``fact.conform_fact``), so the lines are not joined a second time."""
    return _flag_audit(fact, FACT_ORDER_ITEMS.name, fact_line_rules())


def customer_flag_audit(dim_customer: DataFrame) -> DataFrame:
    """The persons' type rules counted from the flag columns of a dimension built with
    ``type_flags``, so the accounts are not reduced to persons a second time."""
    return _flag_audit(dim_customer, "dim_customer", customer_rules())


def audit_all(tables: Mapping[str, DataFrame], candidates: Mapping[str, DataFrame]) -> DataFrame:
    return _union(
        [audit_not_null(tables), audit_unique(tables), audit_foreign_keys(tables), audit_types(candidates)]
    )


# Tables whose primary key is a dense surrogate numbered 1..n on every build; the calendar is
# keyed by its yyyymmdd date instead.
DENSE_KEYED_TABLES = [
    "dim_customer",
    "dim_product",
    "dim_seller",
    "dim_order_status",
    "dim_payment_type",
    "fact_order_items",
]


def surrogate_key_ranges(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table with a dense surrogate key: rows, lowest and highest key, and distinct keys.

    The keys are dense exactly when ``min_key = 1`` and ``max_key = distinct_keys = row_count``.
    Each branch is one ungrouped aggregate (the distinct count is a two-level aggregation keyed
    by the key itself, so no key value gathers in one task); the branches run as one job.
    """
    parts = []
    for name in DENSE_KEYED_TABLES:
        key = WAREHOUSE_BY_NAME[name].primary_key
        parts.append(
            tables[name].agg(
                F.count(F.lit(1)).alias("row_count"),
                F.min(key).alias("min_key"),
                F.max(key).alias("max_key"),
                F.count_distinct(key).alias("distinct_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(key).alias("key_column"),
                F.col("row_count").cast("bigint"),
                F.col("min_key").cast("bigint"),
                F.col("max_key").cast("bigint"),
                F.col("distinct_keys").cast("bigint"),
            )
        )
    return _union(parts)
