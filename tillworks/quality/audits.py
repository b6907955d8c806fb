"""Data quality checks that span multiple tables, driven by the schema and the declared expectations."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnull,
    lit,
    nullifzero,
    struct,
)

from tillworks.functions.arithmetic import percent
from tillworks.operators.frames import union_all
from tillworks.operators.joins import skew_join
from tillworks.quality import expectations as expected
from tillworks.quality.findings import Rule, find_violations, row_identity_columns
from tillworks.schema import STORED_TABLES, TABLES, Table
from tillworks.sources.tables import TableSource


def check_required_and_widths(
    source: TableSource, tables: Iterable[Table] = STORED_TABLES
) -> DataFrame:
    """Find nulls in required columns and values that exceed their column's maximum length in code points."""
    null_length = lit(None).cast("int")

    def build_rules(table: Table) -> Iterator[Rule]:
        for field in table.fields:
            details = {"column_name": field.name}
            if field.required:
                yield isnull(field.name), {
                    **details,
                    "rule_name": "null_required",
                    "text_length": null_length,
                }
            if field.width:
                length = F.length(field.name)
                yield length > field.width, {
                    **details,
                    "rule_name": "too_long",
                    "text_length": length,
                }

    return union_all(
        find_violations(
            source.table(table.name),
            row_identity_columns(table.name),
            build_rules(table),
        )
        for table in tables
    )


def check_references(
    source: TableSource, tables: Iterable[Table] = STORED_TABLES
) -> DataFrame:
    """Find non-null foreign keys with no matching parent row, using one join per parent table."""
    refs_by_parent = defaultdict(list)
    for table in tables:
        df = source.table(table.name)
        for fk in table.foreign_keys:
            fk_cols = (
                lit(fk.name).alias("column_name"),
                col(fk.name).alias("missing_id"),
            )
            refs_by_parent[fk.parent].append(
                df.select(*row_identity_columns(table.name), *fk_cols).filter(
                    "missing_id IS NOT NULL"
                )
            )

    def find_orphans(parent: str) -> DataFrame:
        parent_keys_df = source.table(parent).select(
            col(TABLES[parent].key).alias("missing_id")
        )
        return skew_join(
            union_all(refs_by_parent[parent]), parent_keys_df, "missing_id", "left_anti"
        )

    return union_all(map(find_orphans, refs_by_parent)).select(
        "table_name", "row_id", "column_name", "missing_id"
    )


def check_secondary_keys(
    source: TableSource, tables: Iterable[Table] = STORED_TABLES
) -> DataFrame:
    """Find duplicate secondary keys, with the row count and lowest row ID for each."""

    def find_duplicates(table: Table) -> DataFrame:
        df = source.table(table.name).dropna(subset=list(table.second_key))
        key_counts_df = df.groupBy(*table.second_key).agg(
            count("*").alias("row_count"), F.min(table.key).alias("first_row_id")
        )
        return key_counts_df.filter("row_count > 1").select(
            lit(table.name).alias("table_name"),
            lit(", ".join(table.second_key)).alias("key_columns"),
            concat_ws(", ", *table.second_key).alias("key_value"),
            "row_count",
            "first_row_id",
        )

    return union_all(find_duplicates(table) for table in tables if table.second_key)


def check_value_domains(source: TableSource) -> DataFrame:
    """Find non-null values that do not exactly match one of their column's allowed values."""

    def build_rules(domains: dict[str, tuple[str, ...]]) -> Iterator[Rule]:
        for column, allowed_values in domains.items():
            yield ~col(column).isin(*allowed_values), {
                "column_name": column,
                "bad_value": col(column),
            }

    return union_all(
        find_violations(
            source.table(table), row_identity_columns(table), build_rules(domains)
        )
        for table, domains in expected.DOMAINS.items()
    )


def check_time_order(source: TableSource) -> DataFrame:
    """Find rows whose end, removal or update timestamp is out of order with their start timestamp."""

    def find_out_of_order_rows(table: str, rule: expected.TimeOrder) -> DataFrame:
        first = col(rule.first)
        second = col(rule.second)
        invalid_df = source.table(table).filter(
            second < first if rule.may_be_equal else second <= first
        )
        return invalid_df.select(
            *row_identity_columns(table),
            first.alias("first_time"),
            second.alias("second_time"),
        )

    return union_all(
        find_out_of_order_rows(table, rule)
        for table, rule in expected.TIME_ORDERS.items()
    )


def check_value_shares(
    source: TableSource, tolerance: float = expected.SHARE_TOLERANCE_POINTS
) -> DataFrame:
    """Compare observed and expected value shares; ``drifted`` flags gaps above ``tolerance`` percentage points."""

    def count_labels(
        table: str, shares_by_column: dict[str, dict[str, int]]
    ) -> DataFrame:
        label_counts = (
            struct(
                lit(column).alias("column_name"),
                lit(label).alias("label"),
                lit(share).alias("expected_pct"),
                count_if(col(column).cast("string") == label).alias("row_count"),
            )
            for column, shares in shares_by_column.items()
            for label, share in shares.items()
        )
        counts_df = source.table(table).agg(
            array(*label_counts).alias("labels"), count("*").alias("all_rows")
        )
        return counts_df.select(
            lit(table).alias("table_name"), inline("labels"), "all_rows"
        )

    # Cross-multiply to avoid floating-point error when a share is exactly on the tolerance boundary.
    total_rows = nullifzero("all_rows")
    drifted = F.abs(
        100 * col("row_count") - col("expected_pct") * total_rows
    ) > total_rows * Decimal(str(tolerance))
    shares_df = union_all(
        count_labels(table, columns)
        for table, columns in expected.EXPECTED_SHARES.items()
    )
    return shares_df.withColumns(
        {"observed_pct": percent("row_count", total_rows), "drifted": drifted}
    ).drop("all_rows")
