"""Encode every table's primary and secondary keys in one string format, so a single join can look them all up."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillworks.schema import FieldKind, Table

# Encode timestamps as epoch microseconds, which is several times faster than the default string formatting.
_MICROSECONDS = (
    "string(({} - TIMESTAMP_NTZ '1970-01-01') div INTERVAL '0.000001' SECOND)"
)


def primary_key_sql(table: Table) -> str:
    """Return the SQL expression for a row's encoded primary key."""
    return f"'{table.name}:' || {table.key}"


def second_key(table: Table) -> str:
    """Return the SQL expression for a row's secondary key: null if any part is null or the table has none."""
    timestamp_columns = {
        field.name for field in table.fields if field.kind is FieldKind.TIME
    }
    parts = [
        _MICROSECONDS.format(name) if name in timestamp_columns else name
        for name in table.second_key
    ]
    return " || '|' || ".join([f"'{table.name}'", *parts]) if parts else "string(NULL)"


def unique_keys_sql(table: Table) -> list[str]:
    """Return the SQL expressions for a row's primary key and its secondary key, if any."""
    return (
        [primary_key_sql(table), second_key(table)]
        if table.second_key
        else [primary_key_sql(table)]
    )


def foreign_keys_sql(table: Table) -> dict[str, str]:
    """Map each foreign key to the SQL expression for its parent key. Self-references are not enforced."""
    return {
        fk.name: f"'{fk.parent}:' || {fk.name}"
        for fk in table.foreign_keys
        if fk.parent != table.name
    }


def explode_keys(
    df: DataFrame, key_exprs: Iterable[str], *extra_exprs: str
) -> DataFrame:
    """Explode each row into one row per non-null ``key``, also selecting the SQL expressions ``extra_exprs``."""
    return df.selectExpr(
        f"explode(array({', '.join(key_exprs)})) AS key", *extra_exprs
    ).filter("key IS NOT NULL")


def exclude_keys_claimed_by(
    existing_keys: DataFrame, messages: DataFrame, *join_columns: str
) -> DataFrame:
    """Drop the keys that match a message on ``held`` = ``arrival_no`` and on ``join_columns``.

    Avoids an anti join, which Spark would push below the lookup that produced ``existing_keys``, shuffling all of
    the table's keys.
    """
    exclusions = messages.selectExpr(
        "arrival_no AS holder", "true AS is_excluded", *join_columns
    )
    # Keys of seed rows have a null ``held``. Substitute a hash so the nulls don't skew the join into one task.
    salted_keys = existing_keys.withColumn(
        "holder", expr("coalesce(held, xxhash64(key))")
    )
    joined = salted_keys.join(exclusions, ["holder", *join_columns], "left")
    return joined.filter("held IS NULL OR is_excluded IS NULL").select("key", "held")
