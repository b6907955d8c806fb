"""Definitions of the message log's topics and their target tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from graphlib import TopologicalSorter

from tillworks import schema
from tillworks.schema import Field, FieldKind, Table


@dataclass(frozen=True, eq=False)
class Topic:
    """A topic whose messages are JSON objects with the given fields. The first field is the primary key.

    If ``defaults`` is set, optional fields may be omitted and default to their listed SQL expression, or
    null. ``derived`` maps table columns that are not in the payload to the SQL expressions that compute them.
    If ``holds_secret`` is set, the topic's payloads are never persisted.
    """

    name: str
    table: Table
    fields: tuple[Field, ...]
    defaults: Mapping[str, str] | None = None
    derived: Mapping[str, str] = field(default_factory=dict)
    holds_secret: bool = False

    @property
    def key(self) -> str:
        return self.table.key

    @property
    def columns(self) -> list[str]:
        """The table columns populated by a message, including derived columns."""
        populated = {message_field.name for message_field in self.fields} | set(
            self.derived
        )
        return [name for name in self.table.columns if name in populated]

    def __repr__(self) -> str:
        return f"Topic({self.name!r})"


SESSIONS = Topic("sessions", schema.SHOP_SESSIONS, schema.SHOP_SESSIONS.fields)
PRODUCT_VIEWS = Topic(
    "product_views",
    schema.PRODUCT_VIEWS,
    tuple(
        (
            replace(table_field, required=True)
            if table_field.name == "view_duration"
            else table_field
        )
        for table_field in schema.PRODUCT_VIEWS.fields
    ),
)
WISHLISTS = Topic("wishlists", schema.WISHLISTS, schema.WISHLISTS.fields)
CARTS = Topic("carts", schema.CARTS, schema.CARTS.fields)
CART_ITEMS = Topic("cart_items", schema.CART_ITEMS, schema.CART_ITEMS.fields)
ORDERS = Topic("orders", schema.SHOP_ORDERS, schema.SHOP_ORDERS.fields)
ORDER_ITEMS = Topic("order_items", schema.ORDER_ITEMS, schema.ORDER_ITEMS.fields)
SUPPORT_TICKETS = Topic(
    "support_tickets", schema.SUPPORT_TICKETS, schema.SUPPORT_TICKETS.fields
)
TICKET_MESSAGES = Topic(
    "ticket_messages", schema.TICKET_MESSAGES, schema.TICKET_MESSAGES.fields
)

EVENT_TOPICS = (
    SESSIONS,
    PRODUCT_VIEWS,
    WISHLISTS,
    CARTS,
    CART_ITEMS,
    ORDERS,
    ORDER_ITEMS,
    SUPPORT_TICKETS,
    TICKET_MESSAGES,
)

# Column defaults for the master data tables. Timestamps default to the arrival time rather than the current
# time, so that reloading a record produces the same row.
_LOAD_DEFAULTS = {
    "is_active": "true",
    "registration_date": "arrived_at",
    "created_at": "arrived_at",
    "updated_at": "arrived_at",
}

PRODUCT_CATEGORIES = Topic(
    "product_categories",
    schema.PRODUCT_CATEGORIES,
    schema.PRODUCT_CATEGORIES.fields,
    _LOAD_DEFAULTS,
)
PRODUCTS = Topic(
    "products",
    schema.PRODUCTS,
    tuple(
        table_field
        for table_field in schema.PRODUCTS.fields
        if table_field.name != "ratings"
    ),
    _LOAD_DEFAULTS,
)
USERS = Topic(
    "users",
    schema.SHOP_USERS,
    (
        Field("user_id", FieldKind.ID, required=True),
        Field("email", FieldKind.TEXT, required=True, width=255),
        Field("password", FieldKind.TEXT, required=True),
        Field("first_name", FieldKind.TEXT, width=50),
        Field("last_name", FieldKind.TEXT, width=50),
        Field("registration_date", FieldKind.TIME),
        Field("last_login", FieldKind.TIME),
        Field("is_active", FieldKind.BOOL),
        Field("preferences", FieldKind.TEXT),
    ),
    _LOAD_DEFAULTS,
    derived={
        "password_hash": "sha2(password, 256)",
        "created_at": "registration_date",
        "updated_at": "coalesce(last_login, registration_date)",
    },
    holds_secret=True,
)
USER_DEMOGRAPHICS = Topic(
    "user_demographics",
    schema.USER_DEMOGRAPHICS,
    schema.USER_DEMOGRAPHICS.fields,
    _LOAD_DEFAULTS,
)
USER_ADDRESSES = Topic(
    "user_addresses",
    schema.USER_ADDRESSES,
    schema.USER_ADDRESSES.fields,
    _LOAD_DEFAULTS,
)

LOAD_TOPICS = (PRODUCT_CATEGORIES, PRODUCTS, USERS, USER_DEMOGRAPHICS, USER_ADDRESSES)

TOPICS = {topic.name: topic for topic in (*EVENT_TOPICS, *LOAD_TOPICS)}


def group_by_dependency_level(
    topics: Iterable[Topic], dependent_topics: Iterable[Topic]
) -> list[list[Topic]]:
    """Topologically sort topics into levels, placing each of ``dependent_topics`` after its parent tables' topics."""
    topics_by_table = {topic.table.name: topic for topic in topics}
    sorter = TopologicalSorter({topic: () for topic in topics_by_table.values()})
    for topic in dependent_topics:
        parents = (
            topics_by_table.get(foreign_key.parent)
            for foreign_key in topic.table.foreign_keys
        )
        sorter.add(
            topic, *(parent for parent in parents if parent not in (None, topic))
        )
    sorter.prepare()
    levels = []
    while sorter.is_active():
        levels.append(list(sorter.get_ready()))
        sorter.done(*levels[-1])
    return levels
