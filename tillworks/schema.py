"""Single source of truth for the shop's table schemas.

Reader schemas, consumer validation rules and data quality audits are all derived from these definitions,
so a column change propagates to all three.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from enum import Enum, StrEnum, auto
from graphlib import TopologicalSorter

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class FieldKind(Enum):
    """Logical column type, which determines the Spark type and how values are serialized in messages."""

    ID = auto()
    TEXT = auto()
    TIME = auto()
    INT = auto()
    SECONDS = auto()
    MONEY = auto()
    BOOL = auto()
    RATINGS = auto()
    DEMOGRAPHICS = auto()


_DEMOGRAPHICS_FIELDS = (
    "demographic_id",
    "age_range",
    "gender",
    "income_bracket",
    "occupation",
)

_SPARK_TYPES = {
    FieldKind.ID: StringType(),
    FieldKind.TEXT: StringType(),
    FieldKind.TIME: TimestampNTZType(),
    FieldKind.INT: IntegerType(),
    FieldKind.SECONDS: IntegerType(),
    FieldKind.MONEY: DecimalType(10, 2),
    FieldKind.BOOL: BooleanType(),
    FieldKind.RATINGS: ArrayType(IntegerType()),
    FieldKind.DEMOGRAPHICS: StructType(
        [StructField(name, StringType()) for name in _DEMOGRAPHICS_FIELDS]
    ),
}


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is the maximum length in code points; ``parent`` is the referenced table."""

    name: str
    kind: FieldKind
    required: bool = False
    width: int | None = None
    parent: str | None = None

    @property
    def spark_type(self) -> DataType:
        return _SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class Table:
    """A table definition whose first field is the primary key.

    ``second_key`` lists the columns of a secondary unique key. Rows with a null in any of them are exempt.
    ``mutable`` lists the only columns that later messages may update. If empty, the table is insert-only.
    """

    name: str
    fields: tuple[Field, ...]
    second_key: tuple[str, ...] = ()
    mutable: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def parents(self) -> list[Table]:
        return [TABLES[fk.parent] for fk in self.foreign_keys]

    @property
    def spark_schema(self) -> StructType:
        """The Spark schema. All columns are nullable because stored rows may fail the separate ``required`` check."""
        return StructType(
            [StructField(field.name, field.spark_type) for field in self.fields]
        )


PRODUCT_CATEGORIES = Table(
    "product_categories",
    (
        Field("category_id", FieldKind.ID, required=True),
        Field("parent_category_id", FieldKind.ID, parent="product_categories"),
        Field("name", FieldKind.TEXT, width=100),
        Field("description", FieldKind.TEXT),
        Field("created_at", FieldKind.TIME),
        Field("updated_at", FieldKind.TIME),
    ),
)

PRODUCTS = Table(
    "products",
    (
        Field("product_id", FieldKind.ID, required=True),
        Field("sku", FieldKind.TEXT, width=50),
        Field("name", FieldKind.TEXT, width=255),
        Field("description", FieldKind.TEXT),
        Field("category_id", FieldKind.ID, parent="product_categories"),
        Field("price", FieldKind.MONEY),
        Field("cost", FieldKind.MONEY),
        Field("stock_quantity", FieldKind.INT),
        Field("is_active", FieldKind.BOOL),
        Field("created_at", FieldKind.TIME),
        Field("updated_at", FieldKind.TIME),
        Field("ratings", FieldKind.RATINGS),
    ),
    second_key=("sku",),
)

SHOP_USERS = Table(
    "shop_users",
    (
        Field("user_id", FieldKind.ID, required=True),
        Field("email", FieldKind.TEXT, required=True, width=255),
        Field("password_hash", FieldKind.TEXT, required=True, width=255),
        Field("first_name", FieldKind.TEXT, width=50),
        Field("last_name", FieldKind.TEXT, width=50),
        Field("registration_date", FieldKind.TIME),
        Field("last_login", FieldKind.TIME),
        Field("is_active", FieldKind.BOOL),
        Field("preferences", FieldKind.TEXT),
        Field("created_at", FieldKind.TIME),
        Field("updated_at", FieldKind.TIME),
        Field("demographics", FieldKind.DEMOGRAPHICS),
    ),
    second_key=("email",),
)

USER_DEMOGRAPHICS = Table(
    "user_demographics",
    (
        Field("demographic_id", FieldKind.ID, required=True),
        Field("user_id", FieldKind.ID, parent="shop_users"),
        Field("age_range", FieldKind.TEXT, width=20),
        Field("gender", FieldKind.TEXT, width=20),
        Field("income_bracket", FieldKind.TEXT, width=20),
        Field("occupation", FieldKind.TEXT, width=100),
        Field("created_at", FieldKind.TIME),
        Field("updated_at", FieldKind.TIME),
    ),
)

USER_ADDRESSES = Table(
    "user_addresses",
    (
        Field("address_id", FieldKind.ID, required=True),
        Field("user_id", FieldKind.ID, parent="shop_users"),
        Field("address_type", FieldKind.TEXT, width=20),
        Field("street_address", FieldKind.TEXT),
        Field("city", FieldKind.TEXT, width=255),
        Field("state", FieldKind.TEXT, width=100),
        Field("country", FieldKind.TEXT, width=100),
        Field("postal_code", FieldKind.TEXT, width=100),
        Field("is_default", FieldKind.BOOL),
        Field("created_at", FieldKind.TIME),
        Field("updated_at", FieldKind.TIME),
    ),
)

SHOP_SESSIONS = Table(
    "shop_sessions",
    (
        Field("session_id", FieldKind.ID, required=True),
        Field("user_id", FieldKind.ID, required=True, parent="shop_users"),
        Field("timestamp_start", FieldKind.TIME, required=True),
        Field("timestamp_end", FieldKind.TIME, required=True),
        Field("device_type", FieldKind.TEXT, width=50),
        Field("os_info", FieldKind.TEXT, width=50),
        Field("browser_info", FieldKind.TEXT, width=50),
        Field("ip_address", FieldKind.TEXT, width=50),
        Field("referral_source", FieldKind.TEXT, width=50),
        Field("utm_source", FieldKind.TEXT, width=50),
        Field("utm_medium", FieldKind.TEXT, width=50),
        Field("utm_campaign", FieldKind.TEXT, width=50),
        Field("created_at", FieldKind.TIME, required=True),
    ),
    second_key=("user_id", "timestamp_start"),
)

PRODUCT_VIEWS = Table(
    "product_views",
    (
        Field("view_id", FieldKind.ID, required=True),
        Field("session_id", FieldKind.ID, parent="shop_sessions"),
        Field("product_id", FieldKind.ID, parent="products"),
        Field("view_timestamp", FieldKind.TIME),
        Field("view_duration", FieldKind.SECONDS),
        Field("source_page", FieldKind.TEXT, width=255),
    ),
    second_key=("session_id", "view_timestamp"),
)

WISHLISTS = Table(
    "wishlists",
    (
        Field("wishlist_id", FieldKind.ID, required=True),
        Field("user_id", FieldKind.ID, required=True, parent="shop_users"),
        Field("product_id", FieldKind.ID, required=True, parent="products"),
        Field("added_timestamp", FieldKind.TIME, required=True),
        Field("removed_timestamp", FieldKind.TIME),
        Field("notes", FieldKind.TEXT),
    ),
)

CARTS = Table(
    "carts",
    (
        Field("cart_id", FieldKind.ID, required=True),
        Field("user_id", FieldKind.ID, required=True, parent="shop_users"),
        Field("session_id", FieldKind.ID, required=True, parent="shop_sessions"),
        Field("status", FieldKind.TEXT, required=True, width=20),
        Field("created_at", FieldKind.TIME, required=True),
        Field("updated_at", FieldKind.TIME, required=True),
    ),
    mutable=("status", "updated_at"),
)

CART_ITEMS = Table(
    "cart_items",
    (
        Field("cart_item_id", FieldKind.ID, required=True),
        Field("cart_id", FieldKind.ID, required=True, parent="carts"),
        Field("product_id", FieldKind.ID, required=True, parent="products"),
        Field("quantity", FieldKind.INT, required=True),
        Field("added_timestamp", FieldKind.TIME, required=True),
        Field("removed_timestamp", FieldKind.TIME),
        Field("unit_price", FieldKind.MONEY, required=True),
    ),
    second_key=("cart_id", "added_timestamp"),
)

SHOP_ORDERS = Table(
    "shop_orders",
    (
        Field("order_id", FieldKind.ID, required=True),
        Field("user_id", FieldKind.ID, required=True, parent="shop_users"),
        Field("cart_id", FieldKind.ID, required=True, parent="carts"),
        Field("status", FieldKind.TEXT, required=True, width=20),
        Field("total_amount", FieldKind.MONEY, required=True),
        Field("tax_amount", FieldKind.MONEY, required=True),
        Field("shipping_amount", FieldKind.MONEY),
        Field("discount_amount", FieldKind.MONEY),
        Field("payment_method", FieldKind.TEXT, width=50),
        Field("delivery_method", FieldKind.TEXT, width=50),
        Field("billing_address_id", FieldKind.ID, parent="user_addresses"),
        Field("shipping_address_id", FieldKind.ID, parent="user_addresses"),
        Field("created_at", FieldKind.TIME, required=True),
        Field("updated_at", FieldKind.TIME, required=True),
    ),
    second_key=("user_id", "created_at"),
    mutable=("status", "total_amount", "tax_amount", "updated_at"),
)

ORDER_ITEMS = Table(
    "order_items",
    (
        Field("order_item_id", FieldKind.ID, required=True),
        Field("order_id", FieldKind.ID, required=True, parent="shop_orders"),
        Field("product_id", FieldKind.ID, required=True, parent="products"),
        Field("quantity", FieldKind.INT, required=True),
        Field("unit_price", FieldKind.MONEY, required=True),
        Field("discount_amount", FieldKind.MONEY),
        Field("created_at", FieldKind.TIME, required=True),
    ),
)

SUPPORT_TICKETS = Table(
    "support_tickets",
    (
        Field("ticket_id", FieldKind.ID, required=True),
        Field("user_id", FieldKind.ID, required=True, parent="shop_users"),
        Field("order_id", FieldKind.ID, parent="shop_orders"),
        Field("issue_type", FieldKind.TEXT, width=50),
        Field("priority", FieldKind.TEXT, width=20),
        Field("status", FieldKind.TEXT, width=20),
        Field("created_at", FieldKind.TIME, required=True),
        Field("resolved_at", FieldKind.TIME),
        Field("satisfaction_score", FieldKind.INT),
    ),
    second_key=("user_id", "created_at"),
)

TICKET_MESSAGES = Table(
    "ticket_messages",
    (
        Field("message_id", FieldKind.ID, required=True),
        Field("ticket_id", FieldKind.ID, required=True, parent="support_tickets"),
        Field("sender_type", FieldKind.TEXT, width=20),
        Field("message_text", FieldKind.TEXT),
        Field("created_at", FieldKind.TIME, required=True),
    ),
)

# Tables included in a database export. The other three are populated from messages or nested in shop_users.
STORED_TABLES = (
    PRODUCT_CATEGORIES,
    PRODUCTS,
    SHOP_USERS,
    USER_ADDRESSES,
    SHOP_SESSIONS,
    PRODUCT_VIEWS,
    CARTS,
    CART_ITEMS,
    SHOP_ORDERS,
    ORDER_ITEMS,
    SUPPORT_TICKETS,
)

TABLES = {
    table.name: table
    for table in (*STORED_TABLES, USER_DEMOGRAPHICS, WISHLISTS, TICKET_MESSAGES)
}


def sort_by_dependency(tables: Collection[Table]) -> list[Table]:
    """Sort tables topologically so that each comes after the tables it references."""
    return [table for level in group_by_dependency_level(tables) for table in level]


def group_by_dependency_level(tables: Collection[Table]) -> list[tuple[Table, ...]]:
    """Group tables into levels so that each references only itself and tables in earlier levels."""
    parents = {
        table: [
            parent for parent in table.parents if parent in tables and parent != table
        ]
        for table in tables
    }
    sorter, levels = TopologicalSorter(parents), []
    sorter.prepare()
    while level := sorter.get_ready():
        levels.append(level)
        sorter.done(*level)
    return levels


class Outcome(StrEnum):
    """Result of processing a message. ``INSERTED`` and ``UPDATED`` modify a table; all others are quarantined."""

    INSERTED = auto()
    UPDATED = auto()
    IGNORED = auto()
    KEY_CLASH = auto()
    MISSING_PARENT = auto()
    MALFORMED = auto()
    STOPPED = auto()


# Message log for all topics, ordered by ``arrival_no``. Rows sharing that value are redeliveries of one message.
MESSAGE_SCHEMA = StructType(
    [
        StructField("arrival_no", LongType()),
        StructField("topic", StringType()),
        StructField("arrived_at", TimestampNTZType()),
        StructField("payload", StringType()),
    ]
)
