"""Expected values and thresholds used by the data quality checks."""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

# Rounding tolerance for derived amounts, since amounts are stored to the cent.
CENT = Decimal("0.01")

# Thresholds for orders and line items.
TAX_RATE = Decimal("0.1")
MAX_ORDER_DISCOUNT = 50
MAX_DISCOUNT_SHARE = Decimal("0.2")
SHIPPING_RANGE = (5, 20)
QUANTITY_RANGE = (1, 5)

# Valid ranges for session duration (by device type), view duration and satisfaction score.
SESSION_MINUTES = {"mobile": (5, 30)}
DEFAULT_SESSION_MINUTES = (15, 120)
VIEW_SECONDS = (10, 300)
SCORE_RANGE = (1, 5)

# Allowed values for each categorical column.
DOMAINS = {
    "shop_orders": {
        "status": ("completed", "pending", "cancelled"),
        "payment_method": ("credit_card", "paypal", "bank_transfer"),
        "delivery_method": ("standard", "express"),
    },
    "carts": {"status": ("active", "abandoned", "completed")},
    "support_tickets": {
        "issue_type": ("Delivery Issue", "Payment Issue", "Product Defect", "Other"),
        "priority": ("High", "Medium", "Low"),
        "status": ("Open", "In Progress", "Resolved"),
    },
    "product_views": {"source_page": ("homepage", "search", "recommendations", "ads")},
    "shop_sessions": {"device_type": ("mobile", "desktop", "tablet")},
    "user_addresses": {"address_type": ("billing", "shipping")},
    "ticket_messages": {"sender_type": ("Customer", "Support Agent")},
    "wishlists": {"notes": ("Favorite item", "Gift idea", "Will buy later", "On sale")},
}

# Expected distribution of categorical values, as a percentage of the table's rows.
EXPECTED_SHARES = {
    "shop_sessions": {
        "device_type": {"mobile": 65, "desktop": 25, "tablet": 10},
        "utm_medium": {"organic": 35, "cpc": 25, "social": 20, "email": 15},
    },
    "product_views": {
        "source_page": {"homepage": 50, "search": 30, "recommendations": 15, "ads": 5}
    },
    "carts": {"status": {"active": 60, "abandoned": 30, "completed": 10}},
    "shop_orders": {"status": {"completed": 70, "pending": 20, "cancelled": 10}},
    "support_tickets": {
        "priority": {"High": 30, "Medium": 50, "Low": 20},
        "status": {"Open": 50, "In Progress": 30, "Resolved": 20},
        "issue_type": {
            "Delivery Issue": 50,
            "Payment Issue": 20,
            "Product Defect": 20,
            "Other": 10,
        },
    },
    "shop_users": {"is_active": {"true": 95}},
    "products": {"is_active": {"true": 95}},
}
SHARE_TOLERANCE_POINTS = 2


class TimeOrder(NamedTuple):
    first: str
    second: str
    may_be_equal: bool = False


# The pair of timestamp columns in each table that must be in chronological order.
TIME_ORDERS = {
    "shop_sessions": TimeOrder("timestamp_start", "timestamp_end"),
    "cart_items": TimeOrder("added_timestamp", "removed_timestamp"),
    "wishlists": TimeOrder("added_timestamp", "removed_timestamp"),
    "support_tickets": TimeOrder("created_at", "resolved_at"),
    "carts": TimeOrder("created_at", "updated_at", may_be_equal=True),
    "shop_users": TimeOrder("registration_date", "last_login", may_be_equal=True),
}

# Allowed operating systems and browsers for each device type.
DEVICE_PROFILES = {
    "mobile": {
        "os_info": ("iOS 16", "iOS 17", "Android 13", "Android 14"),
        "browser_info": ("Mobile Safari", "Chrome Mobile", "Samsung Internet"),
    },
    "desktop": {
        "os_info": ("Windows 11", "macOS 13", "macOS 14", "Ubuntu 22.04"),
        "browser_info": ("Chrome", "Firefox", "Safari", "Edge"),
    },
    "tablet": {
        "os_info": ("iPadOS 16", "iPadOS 17", "Android 13"),
        "browser_info": ("Mobile Safari", "Chrome", "Samsung Internet"),
    },
}

# Expected UTM medium for each UTM source. Both are null for direct traffic.
SOURCE_MEDIUMS = {
    "google": "organic",
    "google_ads": "cpc",
    "facebook": "social",
    "instagram": "social",
    "twitter": "social",
    "newsletter": "email",
}

# Name prefix for each medium that runs campaigns. Campaign names follow <prefix>_<slug>_<yyyyMM>.
CAMPAIGN_PREFIXES = {"cpc": "paid_search", "email": "email"}
CAMPAIGN_SUFFIX = r"_[a-z0-9-]+_[0-9]{4}(0[1-9]|1[0-2])"

# Regex for the part of a SKU after the category's initials.
SKU_SUFFIX = r"-[0-9A-F]{8}"


class ProductPattern(NamedTuple):
    price: tuple[int, int]
    cost_ratio: tuple[Decimal, Decimal]
    stock: tuple[int, int]


# Expected product ranges, keyed by a substring of the category name. The first match applies.
PRODUCT_PATTERNS = {
    "Electronics & Computers": ProductPattern(
        (100, 2000), (Decimal("0.6"), Decimal("0.8")), (5, 100)
    ),
    "Clothing & Fashion": ProductPattern(
        (20, 200), (Decimal("0.3"), Decimal("0.5")), (10, 200)
    ),
    "Home & Kitchen": ProductPattern(
        (30, 500), (Decimal("0.4"), Decimal("0.6")), (15, 150)
    ),
    "Sports & Outdoors": ProductPattern(
        (25, 400), (Decimal("0.4"), Decimal("0.7")), (10, 100)
    ),
}
DEFAULT_PRODUCT_PATTERN = ProductPattern(
    (10, 100), (Decimal("0.4"), Decimal("0.6")), (10, 100)
)
