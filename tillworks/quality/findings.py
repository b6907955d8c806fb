"""Shared helpers for evaluating all of a table's rules in a single scan and reporting each violation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from tillworks.schema import TABLES

Rule = tuple[Column, Mapping[str, object]]


def find_violations(
    df: DataFrame, id_columns: Iterable[Column | str], rules: Iterable[Rule]
) -> DataFrame:
    """Return one row per input row and violated rule, with ``id_columns`` followed by the rule's details.

    Each rule pairs a condition that is true on violation with details given as columns or literals. Only a
    filter and a projection are applied, so streaming DataFrames are also supported.
    """
    rules = list(rules)
    violations = (
        when(
            is_violated,
            struct(*(lit(value).alias(name) for name, value in details.items())),
        )
        for is_violated, details in rules
    )
    invalid_rows = df.filter(reduce(or_, (is_violated for is_violated, _ in rules)))
    return invalid_rows.select(*id_columns, inline(array_compact(array(*violations))))


def build_named_rules(**conditions: Column) -> list[Rule]:
    """Build one rule per condition, with ``rule_name`` as its only detail."""
    return [
        (is_violated, {"rule_name": name}) for name, is_violated in conditions.items()
    ]


def row_identity_columns(table_name: str) -> list[Column]:
    """Return the ``table_name`` and ``row_id`` columns that identify a row in a multi-table check."""
    return [
        lit(table_name).alias("table_name"),
        col(TABLES[table_name].key).alias("row_id"),
    ]
