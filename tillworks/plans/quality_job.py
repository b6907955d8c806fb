"""Data quality job: run the checks, then write and count their findings."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.frames import union_all
from tillworks.quality import audits, master_data, orders, traffic
from tillworks.session import run_concurrently
from tillworks.sources import files
from tillworks.sources.tables import TableSource
from tillworks.streaming.logged_tables import with_full_log

Check = Callable[[TableSource], DataFrame]


def _bind_tables(check: Callable[..., DataFrame], *table_names: str) -> Check:
    return lambda source: check(*map(source.table, table_names))


CHECKS: dict[str, Check] = {
    "order_amounts": _bind_tables(orders.check_order_amounts, "shop_orders"),
    "item_lines": _bind_tables(
        orders.check_item_lines, "cart_items", "order_items", "products"
    ),
    "ticket_scores": _bind_tables(orders.check_ticket_scores, "support_tickets"),
    "durations": _bind_tables(
        traffic.check_durations, "shop_sessions", "product_views"
    ),
    "device_profiles": _bind_tables(traffic.check_device_profiles, "shop_sessions"),
    "traffic_tags": _bind_tables(traffic.check_traffic_tags, "shop_sessions"),
    "product_patterns": _bind_tables(
        master_data.check_product_patterns, "products", "product_categories"
    ),
    "sku_prefixes": _bind_tables(
        master_data.check_sku_prefixes, "products", "product_categories"
    ),
    "category_tree": _bind_tables(
        master_data.check_category_tree, "product_categories", "products"
    ),
    "user_addresses": _bind_tables(
        master_data.check_user_addresses, "shop_users", "user_addresses"
    ),
    "required_and_widths": audits.check_required_and_widths,
    "references": audits.check_references,
    "second_keys": lambda source: audits.check_secondary_keys(with_full_log(source)),
    "value_domains": audits.check_value_domains,
    "time_order": audits.check_time_order,
    "value_shares": lambda source: audits.check_value_shares(source).filter("drifted"),
}


def run_checks(
    spark: SparkSession,
    source: TableSource,
    output_root: str,
    check_names: Iterable[str] = tuple(CHECKS),
) -> DataFrame:
    """Overwrite ``<output_root>/<check>`` with each check's findings, and return the finding count per check."""

    def run_check(name: str) -> DataFrame:
        path = files.join(output_root, name)
        findings_df = CHECKS[name](source)
        findings_df.write.mode("overwrite").parquet(path)
        written_df = spark.read.schema(findings_df.schema).parquet(path)
        return written_df.selectExpr(f"'{name}' AS check_name", "count(*) AS findings")

    return union_all(run_concurrently(spark, run_check, check_names).values())
