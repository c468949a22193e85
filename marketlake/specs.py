"""Table specifications: names, landing zones, key and date columns, raw schemas.

One spec drives landing, cleaning, cataloguing and duplicate checks, so every stage agrees on
where a table lives and which of its columns must be filled.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """A raw marketplace table: its zone in the raw area, key columns and date columns.

    ``keys`` are the columns that must be non-blank for a row to enter the trusted zone.
    ``date_columns`` are parsed into timestamps when they arrive as text.
    ``identity`` are the columns that identify one logical record (for duplicate checks);
    empty means the whole row.
    ``catalog_name`` is the SQL name the table is registered under.
    """

    name: str
    zone: str
    keys: tuple[str, ...]
    date_columns: tuple[str, ...]
    schema: T.StructType
    identity: tuple[str, ...] = field(default=())
    catalog_name: str = ""

    @property
    def sql_name(self) -> str:
        return self.catalog_name or self.name


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name](), True))
    return T.StructType(fields)


_TYPES = {
    "string": T.StringType,
    "int": T.IntegerType,
    "double": T.DoubleType,
    "timestamp_ntz": T.TimestampNTZType,
}

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

REVIEW_DATES = ("review_creation_date", "review_answer_timestamp")

SHOP_ORDERS = TableSpec(
    name="shop_orders",
    zone="rds",
    keys=("order_id", "customer_id"),
    date_columns=ORDER_TIMES,
    schema=_schema(
        "order_id string, customer_id string, order_status string,"
        + ",".join(f"{c} timestamp_ntz" for c in ORDER_TIMES)
    ),
    identity=("order_id",),
    catalog_name="orders",
)

CUSTOMERS = TableSpec(
    name="customers",
    zone="rds",
    keys=("customer_id",),
    date_columns=(),
    schema=_schema(
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string,"
        "customer_city string, customer_state string"
    ),
    identity=("customer_id",),
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    zone="rds",
    keys=("order_id", "product_id"),
    date_columns=(),
    schema=_schema(
        "order_id string, order_item_id int, product_id string, seller_id string,"
        "shipping_limit_date timestamp_ntz, price double, freight_value double"
    ),
    identity=("order_id", "order_item_id"),
)

ORDER_PAYMENTS = TableSpec(
    name="order_payments",
    zone="rds",
    keys=("order_id",),
    date_columns=(),
    schema=_schema(
        "order_id string, payment_sequential int, payment_type string,"
        "payment_installments int, payment_value double"
    ),
    identity=("order_id", "payment_sequential"),
)

ORDER_REVIEWS = TableSpec(
    name="order_reviews",
    zone="rds",
    keys=("review_id", "order_id"),
    date_columns=REVIEW_DATES,
    schema=_schema(
        "review_id string, order_id string, review_score int, review_comment_title string,"
        "review_comment_message string, review_creation_date string,"
        "review_answer_timestamp string"
    ),
    identity=("review_id", "order_id"),
)

PRODUCTS = TableSpec(
    name="products",
    zone="rds",
    keys=("product_id",),
    date_columns=(),
    schema=_schema(
        "product_id string, product_category_name string, product_name_length int,"
        "product_description_length int, product_photos_qty int, product_weight_g int,"
        "product_length_cm int, product_height_cm int, product_width_cm int"
    ),
    identity=("product_id",),
)

SELLERS = TableSpec(
    name="sellers",
    zone="rds",
    keys=("seller_id",),
    date_columns=(),
    schema=_schema(
        "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string"
    ),
    identity=("seller_id",),
)

GEOLOCATION = TableSpec(
    name="geolocation",
    zone="ec2",
    keys=("geolocation_zip_code_prefix",),
    date_columns=(),
    schema=_schema(
        "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double,"
        "geolocation_city string, geolocation_state string"
    ),
    identity=(),
)

CATEGORY_TRANSLATION = TableSpec(
    name="category_translation",
    zone="url",
    keys=("product_category_name",),
    date_columns=(),
    schema=_schema("product_category_name string, product_category_name_english string"),
    identity=("product_category_name",),
)

TABLES: tuple[TableSpec, ...] = (
    SHOP_ORDERS,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    PRODUCTS,
    SELLERS,
    GEOLOCATION,
    CATEGORY_TRANSLATION,
)

SPECS: dict[str, TableSpec] = {s.name: s for s in TABLES}

# Parcels of earlier years: what models learn delivery times from. Not part of the lake.
PAST_DELIVERIES = TableSpec(
    name="past_deliveries",
    zone="",
    keys=("delivery_id",),
    date_columns=(),
    schema=_schema(
        "delivery_id string, seller_id string, product_id string, customer_zip_code_prefix string,"
        "customer_state string, purchase_timestamp timestamp_ntz, delivered_timestamp timestamp_ntz"
    ),
    identity=("delivery_id",),
)

# Raw-zone names, in the order they are reported.
ZONES = ("rds", "ec2", "url")

# Tables served by the file host, listed in the source-file manifest.
FILE_HOST_TABLES = ("products", "sellers", "order_items", "geolocation", "category_translation")

# Source tables loaded into the relational database, and their database table names.
DATABASE_TABLES = {
    "orders": "shop_orders",
    "customers": "customers",
    "payments": "order_payments",
    "reviews": "order_reviews",
}


def spec(name: str) -> TableSpec:
    try:
        return PAST_DELIVERIES if name == PAST_DELIVERIES.name else SPECS[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}; known: {sorted(SPECS)}") from None
