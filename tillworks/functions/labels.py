"""Column expressions for labels, category names and product ratings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
)

# Statuses in which a support ticket still accepts messages.
OPEN_TICKET_STATUSES = ("Open", "In Progress")


def has_status(status: str) -> Column:
    """Return whether the ``status`` column equals the given value, ignoring case. Whitespace is not trimmed."""
    return lower("status") == status.lower()


def is_open_ticket() -> Column:
    return col("status").isin(*OPEN_TICKET_STATUSES)


def lookup_list(
    key_col: str,
    mapping: Mapping[str, Sequence[object]],
    default: Sequence[object] | None = None,
) -> Column:
    """Look up the list for ``key_col`` in a small mapping, returning ``default`` for unknown or null keys."""
    cases = (
        when(col(key_col) == key, lit(list(values))) for key, values in mapping.items()
    )
    return coalesce(*cases, lit(default and list(default)))


def sku_prefix(category_name_col: str) -> Column:
    """Return the uppercase initials of the first two words of a category name."""
    words = regexp_extract_all(category_name_col, lit(r"\S+"), 0)
    initials = transform(F.slice(words, 1, 2), lambda word: substring(word, 1, 1))
    return upper(array_join(initials, ""))


def rating_count() -> Column:
    """Count the non-null entries in a product's ``ratings``."""
    return zeroifnull(array_size(array_compact("ratings"))).cast("bigint")


def rating_sum() -> Column:
    """Sum the non-null entries in a product's ``ratings``. Return null if there are none."""
    initial_value = lit(None).cast("bigint")
    return aggregate(
        "ratings",
        initial_value,
        lambda acc, rating: coalesce(acc + rating, acc, rating),
    )
