"""Declared marketplace schema: column types, required columns, text limits and keys.

Everything that validation, loading and the change operators need to know about
a table is written here once, as data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
WIDE_MONEY = T.DecimalType(38, 2)
TS = T.TimestampNTZType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


@dataclass(frozen=True)
class Table:
    name: str
    schema: T.StructType
    primary_key: tuple[str, ...]
    required: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    text_limits: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


CATEGORIES = Table(
    "categories",
    _struct(("id", T.LongType()), ("name", T.StringType())),
    primary_key=("id",),
    required=("id", "name"),
    unique=(("name",),),
    text_limits={"name": 100},
)

ACCOUNTS = Table(
    "accounts",
    _struct(
        ("id", T.LongType()),
        ("email", T.StringType()),
        ("password", T.StringType()),
        ("firstname", T.StringType()),
        ("lastname", T.StringType()),
        ("address", T.StringType()),
        ("balance", MONEY),
    ),
    primary_key=("id",),
    required=("id", "email", "password", "firstname", "lastname"),
    unique=(("email",),),
    text_limits={"email": 255, "password": 255, "firstname": 255, "lastname": 255, "address": 255},
)

PRODUCTS = Table(
    "products",
    _struct(
        ("id", T.LongType()),
        ("name", T.StringType()),
        ("description", T.StringType()),
        ("image_url", T.StringType()),
        ("price", MONEY),
        ("available", T.BooleanType()),
        ("category_id", T.LongType()),
        ("creator_id", T.LongType()),
    ),
    primary_key=("id",),
    required=("id", "name", "price"),
    unique=(("name",),),
    text_limits={"name": 255},
)

INVENTORY = Table(
    "inventory",
    _struct(
        ("seller_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", T.IntegerType()),
        ("seller_price", MONEY),
    ),
    primary_key=("seller_id", "product_id"),
    required=("seller_id", "product_id", "quantity"),
)

WISHES = Table(
    "wishes",
    _struct(("id", T.LongType()), ("uid", T.LongType()), ("pid", T.LongType()), ("time_added", TS)),
    primary_key=("id",),
    required=("id", "uid", "pid", "time_added"),
    unique=(("uid", "pid"),),
)

CART_ITEMS = Table(
    "cart_items",
    _struct(
        ("id", T.LongType()),
        ("uid", T.LongType()),
        ("pid", T.LongType()),
        ("seller_id", T.LongType()),
        ("quantity", T.IntegerType()),
        ("saved", T.BooleanType()),
        ("time_added", TS),
    ),
    primary_key=("id",),
    required=("id", "uid", "pid", "seller_id", "quantity", "saved"),
    unique=(("uid", "pid", "seller_id"),),
)

ORDER_HEADERS = Table(
    "order_headers",
    _struct(
        ("id", T.LongType()),
        ("user_id", T.LongType()),
        ("order_date", TS),
        ("status", T.StringType()),
        ("total_amount", MONEY),
    ),
    primary_key=("id",),
    required=("id", "user_id", "order_date", "total_amount"),
    text_limits={"status": 50},
)

ORDER_LINES = Table(
    "order_lines",
    _struct(
        ("id", T.LongType()),
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("seller_id", T.LongType()),
        ("quantity", T.IntegerType()),
        ("price", MONEY),
        ("fulfillment_status", T.StringType()),
        ("fulfilled_date", TS),
    ),
    primary_key=("id",),
    required=("id", "order_id", "product_id", "seller_id", "quantity", "price"),
    text_limits={"fulfillment_status": 50},
)

PRODUCT_REVIEWS = Table(
    "product_reviews",
    _struct(
        ("review_id", T.LongType()),
        ("product_id", T.LongType()),
        ("user_id", T.LongType()),
        ("rating", T.IntegerType()),
        ("comment", T.StringType()),
        ("date_reviewed", TS),
    ),
    primary_key=("review_id",),
    required=("review_id", "product_id", "user_id", "rating", "comment", "date_reviewed"),
    unique=(("product_id", "user_id"),),
    text_limits={"comment": 255},
)

SELLER_REVIEWS = Table(
    "seller_reviews",
    _struct(
        ("id", T.LongType()),
        ("seller_id", T.LongType()),
        ("user_id", T.LongType()),
        ("rating", T.IntegerType()),
        ("comment", T.StringType()),
        ("date_reviewed", TS),
    ),
    primary_key=("id",),
    required=("id",),
)

CHANGE_REQUESTS = Table(
    "change_requests",
    _struct(
        ("seq", T.LongType()),
        ("ts", TS),
        ("op", T.StringType()),
        ("actor_id", T.LongType()),
        ("product_id", T.LongType()),
        ("seller_id", T.LongType()),
        ("target_id", T.LongType()),
        ("value", T.StringType()),
        ("amount", T.StringType()),
        ("rating", T.IntegerType()),
        ("comment", T.StringType()),
        ("name", T.StringType()),
        ("description", T.StringType()),
        ("image_url", T.StringType()),
        ("category", T.StringType()),
        ("email", T.StringType()),
        ("firstname", T.StringType()),
        ("lastname", T.StringType()),
        ("address", T.StringType()),
        ("password_hash", T.StringType()),
        ("mode", T.StringType()),
    ),
    primary_key=("seq",),
    required=("seq", "ts", "op"),
)

CHECKOUT_REQUESTS = Table(
    "checkout_requests",
    _struct(("seq", T.LongType()), ("uid", T.LongType()), ("coupon", T.StringType()), ("ts", TS)),
    primary_key=("seq",),
    required=("seq", "uid", "ts"),
)

# State tables, parents before children.
STATE_TABLES: tuple[Table, ...] = (
    CATEGORIES,
    ACCOUNTS,
    PRODUCTS,
    INVENTORY,
    WISHES,
    CART_ITEMS,
    ORDER_HEADERS,
    ORDER_LINES,
    PRODUCT_REVIEWS,
    SELLER_REVIEWS,
)
REQUEST_TABLES: tuple[Table, ...] = (CHANGE_REQUESTS, CHECKOUT_REQUESTS)
TABLES: dict[str, Table] = {t.name: t for t in STATE_TABLES + REQUEST_TABLES}

# Seller ratings must lie in this range; product ratings carry no declared check.
SELLER_RATING_RANGE = (1, 5)

# Foreign keys: (child table, child column, parent table). Parents are keyed by id.
REFERENCES: tuple[tuple[str, str, str], ...] = (
    ("products", "category_id", "categories"),
    ("products", "creator_id", "accounts"),
    ("inventory", "seller_id", "accounts"),
    ("inventory", "product_id", "products"),
    ("wishes", "uid", "accounts"),
    ("wishes", "pid", "products"),
    ("cart_items", "uid", "accounts"),
    ("cart_items", "pid", "products"),
    ("cart_items", "seller_id", "accounts"),
    ("order_headers", "user_id", "accounts"),
    ("order_lines", "order_id", "order_headers"),
    ("order_lines", "product_id", "products"),
    ("order_lines", "seller_id", "accounts"),
    ("product_reviews", "product_id", "products"),
    ("product_reviews", "user_id", "accounts"),
    ("seller_reviews", "seller_id", "accounts"),
    ("seller_reviews", "user_id", "accounts"),
)
