"""Table definitions: the nine all-text staging tables and the seven warehouse tables.

Staging tables hold every column as a nullable string, exactly as the raw CSV files carry them.
Warehouse specs declare, per column, the Spark type, an optional text length limit (for
``varchar(n)`` / ``char(n)`` columns) and whether the column is required.  One spec feeds the
conforming casts, the audits and the publishing step.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Staging tables and their columns, in file order (columns bind by position).
STAGING_COLUMNS: dict[str, list[str]] = {
    "customers": [
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ],
    "order_headers": [
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ],
    "order_items": [
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ],
    "order_payments": [
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ],
    "order_reviews": [
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ],
    "products": [
        "product_id",
        "product_category_name",
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ],
    "sellers": [
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
    ],
    "geolocation": [
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ],
    "category_translation": [
        "product_category_name",
        "product_category_name_english",
    ],
}

STAGING_TABLES: list[str] = list(STAGING_COLUMNS)


def staging_schema(table: str) -> T.StructType:
    """The fixed all-text schema of a staging table; never inferred."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in STAGING_COLUMNS[table]])


@dataclass(frozen=True)
class Column:
    name: str
    type: str  # Spark SQL type name
    required: bool = False
    max_length: int | None = None  # varchar(n) / char(n) limit on the text without trailing spaces
    pad_to: int | None = None  # char(n): stored blank-padded to n characters


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: list[Column]
    primary_key: str
    natural_key: str | None = None
    references: dict[str, str] = field(default_factory=dict)  # fact column -> dimension table

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def struct(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, T._parse_datatype_string(c.type), True) for c in self.columns]
        )


DIM_DATE = TableSpec(
    "dim_date",
    [
        Column("date_sk", "int", True),
        Column("date_actual", "date", True),
        Column("year", "smallint", True),
        Column("quarter", "smallint", True),
        Column("month", "smallint", True),
        Column("month_name", "string", True, 10),
        Column("day", "smallint", True),
        Column("day_of_week", "smallint", True),
        Column("day_name", "string", True, 10),
        Column("is_weekend", "boolean", True),
        Column("week_of_year", "smallint", True),
    ],
    primary_key="date_sk",
    natural_key="date_actual",
)

DIM_CUSTOMER = TableSpec(
    "dim_customer",
    [
        Column("customer_sk", "int", True),
        Column("customer_unique_id", "string", True, 50),
        Column("customer_city", "string", False, 100),
        Column("customer_state", "string", False, 2, pad_to=2),
        Column("customer_zip_code_prefix", "string", False, 10),
    ],
    primary_key="customer_sk",
    natural_key="customer_unique_id",
)

DIM_PRODUCT = TableSpec(
    "dim_product",
    [
        Column("product_sk", "int", True),
        Column("product_id", "string", True, 50),
        Column("product_category_pt", "string", False, 100),
        Column("product_category_en", "string", False, 100),
        Column("product_weight_g", "int"),
        Column("product_length_cm", "int"),
        Column("product_height_cm", "int"),
        Column("product_width_cm", "int"),
        Column("product_photos_qty", "smallint"),
    ],
    primary_key="product_sk",
    natural_key="product_id",
)

DIM_SELLER = TableSpec(
    "dim_seller",
    [
        Column("seller_sk", "int", True),
        Column("seller_id", "string", True, 50),
        Column("seller_city", "string", False, 100),
        Column("seller_state", "string", False, 2, pad_to=2),
        Column("seller_zip_code_prefix", "string", False, 10),
    ],
    primary_key="seller_sk",
    natural_key="seller_id",
)

DIM_ORDER_STATUS = TableSpec(
    "dim_order_status",
    [Column("order_status_sk", "int", True), Column("order_status", "string", True, 20)],
    primary_key="order_status_sk",
    natural_key="order_status",
)

DIM_PAYMENT_TYPE = TableSpec(
    "dim_payment_type",
    [Column("payment_type_sk", "int", True), Column("payment_type", "string", True, 20)],
    primary_key="payment_type_sk",
    natural_key="payment_type",
)

FACT_ORDER_ITEMS = TableSpec(
    "fact_order_items",
    [
        Column("order_item_fact_sk", "bigint", True),
        Column("order_id", "string", True, 50),
        Column("order_item_id", "smallint", True),
        Column("customer_sk", "int", True),
        Column("product_sk", "int", True),
        Column("seller_sk", "int", True),
        Column("date_sk", "int", True),
        Column("order_status_sk", "int", True),
        Column("payment_type_sk", "int"),
        Column("price", "decimal(10,2)", True),
        Column("freight_value", "decimal(10,2)", True),
        Column("payment_value", "decimal(10,2)"),
        Column("payment_installments", "smallint"),
        Column("total_value", "decimal(10,2)"),
    ],
    primary_key="order_item_fact_sk",
    references={
        "customer_sk": "dim_customer",
        "product_sk": "dim_product",
        "seller_sk": "dim_seller",
        "date_sk": "dim_date",
        "order_status_sk": "dim_order_status",
        "payment_type_sk": "dim_payment_type",
    },
)

DIMENSIONS: list[TableSpec] = [
    DIM_DATE,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    DIM_ORDER_STATUS,
    DIM_PAYMENT_TYPE,
]
WAREHOUSE: list[TableSpec] = DIMENSIONS + [FACT_ORDER_ITEMS]
WAREHOUSE_BY_NAME: dict[str, TableSpec] = {t.name: t for t in WAREHOUSE}

# Default calendar range of dim_date, both ends included.
CALENDAR_START = "2016-01-01"
CALENDAR_END = "2018-12-31"
