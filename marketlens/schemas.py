"""Declared layout of the marketplace export tables.

Every raw (staging) column is text. The core form of each table is declared
here once, column by column, with the typing rule that turns the text into its
core value. Staging schemas, the core typing operator, the value audit and the
blank-value profile all derive from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Column kinds understood by the core typing operator.
TEXT = "text"  # passes through unchanged, '' stays ''
TEXT_OPT = "text_opt"  # exactly '' becomes NULL, anything else unchanged
UINT = "uint"  # unsigned integer written as plain digits, bounded by ``max_value``
DOUBLE = "double"  # decimal number parsed to the nearest double
TIMESTAMP = "timestamp"  # one of the accepted timestamp forms, UTC wall time

UINT8_MAX = 255
UINT16_MAX = 65535
UINT32_MAX = 4294967295


@dataclass(frozen=True)
class Column:
    name: str
    kind: str = TEXT
    required: bool = True
    max_value: int | None = None
    out_name: str | None = None

    @property
    def core_name(self) -> str:
        return self.out_name or self.name

    @property
    def spark_type(self) -> T.DataType:
        if self.kind in (TEXT, TEXT_OPT):
            return T.StringType()
        if self.kind == DOUBLE:
            return T.DoubleType()
        if self.kind == TIMESTAMP:
            return T.TimestampNTZType()
        if self.kind == UINT:
            return T.LongType() if (self.max_value or 0) > 2**31 - 1 else T.IntegerType()
        raise ValueError(f"unknown column kind {self.kind}")

    @property
    def is_typed(self) -> bool:
        """True when the core rule can reject a raw value."""
        return self.kind in (UINT, DOUBLE, TIMESTAMP)


@dataclass(frozen=True)
class Table:
    """One export table: raw name, CSV member name, staging columns and core rules."""

    name: str
    member: str
    staging_columns: tuple[str, ...]
    core_columns: tuple[Column, ...]
    key: tuple[str, ...] = ()
    copies_share: tuple[str, ...] = field(default=())

    @property
    def staging_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType(), False) for c in self.staging_columns])


def _text(*names: str) -> tuple[Column, ...]:
    return tuple(Column(n) for n in names)


CUSTOMERS = Table(
    name="customers",
    member="customers.csv",
    staging_columns=(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    core_columns=_text(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"
    ),
    key=("customer_id",),
)

ORDERS = Table(
    name="shop_orders",
    member="orders.csv",
    staging_columns=(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    core_columns=_text("order_id", "customer_id", "order_status")
    + (
        Column("order_purchase_timestamp", TIMESTAMP),
        Column("order_approved_at", TIMESTAMP, required=False),
        Column("order_delivered_carrier_date", TIMESTAMP, required=False),
        Column("order_delivered_customer_date", TIMESTAMP, required=False),
        Column("order_estimated_delivery_date", TIMESTAMP),
    ),
    key=("order_purchase_timestamp",),
    copies_share=("order_id",),
)

ORDER_ITEMS = Table(
    name="order_items",
    member="order_items.csv",
    staging_columns=(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    core_columns=(
        Column("order_id"),
        Column("order_item_id", UINT, max_value=UINT8_MAX),
        Column("product_id"),
        Column("seller_id"),
        Column("shipping_limit_date", TIMESTAMP),
        Column("price", DOUBLE),
        Column("freight_value", DOUBLE),
    ),
    key=("order_id",),
    copies_share=("order_id", "order_item_id"),
)

ORDER_REVIEWS = Table(
    name="order_reviews",
    member="order_reviews.csv",
    staging_columns=(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    core_columns=(
        Column("review_id"),
        Column("order_id"),
        Column("review_score", UINT, max_value=UINT8_MAX),
        Column("review_comment_title", TEXT_OPT, required=False),
        Column("review_comment_message", TEXT_OPT, required=False),
        Column("review_creation_date", TIMESTAMP),
        Column("review_answer_timestamp", TIMESTAMP),
    ),
    key=("order_id", "review_id"),
    copies_share=("order_id", "review_id"),
)

ORDER_PAYMENTS = Table(
    name="order_payments",
    member="order_payments.csv",
    staging_columns=(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    core_columns=(
        Column("order_id"),
        Column("payment_sequential", UINT, max_value=UINT8_MAX),
        Column("payment_type"),
        Column("payment_installments", UINT, max_value=UINT8_MAX),
        Column("payment_value", DOUBLE),
    ),
    key=("order_id",),
    copies_share=("order_id", "payment_sequential"),
)

PRODUCTS = Table(
    name="products",
    member="products.csv",
    staging_columns=(
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    core_columns=(
        Column("product_id"),
        Column("product_category_name", TEXT_OPT, required=False),
        Column("product_name_lenght", UINT, required=False, max_value=UINT16_MAX),
        Column("product_description_lenght", UINT, required=False, max_value=UINT16_MAX),
        Column("product_photos_qty", UINT, required=False, max_value=UINT8_MAX),
        Column("product_weight_g", UINT, required=False, max_value=UINT32_MAX),
        Column("product_length_cm", UINT, required=False, max_value=UINT8_MAX),
        Column("product_height_cm", UINT, required=False, max_value=UINT8_MAX),
        Column("product_width_cm", UINT, required=False, max_value=UINT8_MAX),
    ),
    key=("product_id",),
)

SELLERS = Table(
    name="sellers",
    member="sellers.csv",
    staging_columns=("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    core_columns=_text("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    key=("seller_id",),
)

GEOLOCATION = Table(
    name="geolocation",
    member="geolocation.csv",
    staging_columns=(
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    core_columns=(
        Column("geolocation_zip_code_prefix"),
        Column("geolocation_lat", DOUBLE),
        Column("geolocation_lng", DOUBLE),
        Column("geolocation_city"),
        Column("geolocation_state"),
    ),
    key=("geolocation_zip_code_prefix",),
)

CATEGORY_TRANSLATION = Table(
    name="category_translation",
    member="category_translation.csv",
    staging_columns=("product_category_name", "product_category_name_english"),
    core_columns=_text("product_category_name", "product_category_name_english"),
    key=("product_category_name",),
)

MQL = Table(
    name="mql",
    member="mql.csv",
    staging_columns=("mql_id", "first_contact_date", "landing_page_id", "origin"),
    core_columns=(
        Column("mql_id"),
        Column("first_contact_date", TIMESTAMP, required=False),
        Column("landing_page_id"),
        Column("origin", TEXT_OPT, required=False),
    ),
    key=("mql_id",),
)

CLOSED_DEALS = Table(
    name="closed_deals",
    member="closed_deals.csv",
    staging_columns=(
        "mql_id",
        "seller_id",
        "sdr_id",
        "sr_id",
        "won_date",
        "business_segment",
        "lead_type",
        "lead_behaviour_profile",
        "has_company",
        "has_gtin",
        "average_stock",
        "business_type",
        "declared_product_catalog_size",
        "declared_monthly_revenue",
    ),
    core_columns=(
        Column("mql_id"),
        Column("seller_id"),
        Column("sdr_id"),
        Column("sr_id"),
        Column("won_date", TIMESTAMP, required=False),
        Column("business_segment", TEXT_OPT, required=False),
        Column("lead_type", TEXT_OPT, required=False),
        Column("business_type", TEXT_OPT, required=False),
        Column("declared_monthly_revenue", DOUBLE, required=False),
    ),
    key=("mql_id",),
)

# The eleven export tables, in the order the core refresh types them.
EXPORT_TABLES: tuple[Table, ...] = (
    CUSTOMERS,
    ORDERS,
    ORDER_ITEMS,
    ORDER_REVIEWS,
    ORDER_PAYMENTS,
    PRODUCTS,
    SELLERS,
    GEOLOCATION,
    CATEGORY_TRANSLATION,
    MQL,
    CLOSED_DEALS,
)

BY_NAME: dict[str, Table] = {t.name: t for t in EXPORT_TABLES}


def table(name: str) -> Table:
    return BY_NAME[name]
