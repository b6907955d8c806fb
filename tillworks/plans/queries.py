"""Entry points that run the batch jobs against a directory of shop tables.

Each call writes to a new path in the cluster's shared scratch directory and returns the output read back
from it. Recurring jobs are run twice where the result is meant to demonstrate idempotency.

Database jobs connect to ``spark.tillworks.database.url``. If it is unset, they use the embedded Derby
database that ships with Spark, which only works in local mode.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillworks.operators.frames import union_all
from tillworks.plans import end_to_end, kpi_jobs, loads, quality_job, sales_export
from tillworks.reports.accounts import compute_distribution
from tillworks.schema import ORDER_ITEMS, STORED_TABLES, Table
from tillworks.sources import catalog
from tillworks.sources.message_log import get_log_path, read_log
from tillworks.sources.scratch import ScratchSpace, new_scratch_path
from tillworks.sources.store import Store, Version
from tillworks.sources.tables import TableFolder, read_table
from tillworks.streaming import topics
from tillworks.streaming.logged_tables import FolderWithLog
from tillworks.streaming.topics import Topic

STORED_TABLES_PATTERN = "|".join(table.name for table in STORED_TABLES)
DATABASE_URL_SETTING = "spark.tillworks.database.url"
LOAD_TIME = datetime(2024, 3, 1)

# Maps each KPI to its key column (None for single-row KPIs) and its headline metric column.
_DAILY_HEADLINES = {
    "total_revenue": (None, "total_revenue"),
    "aov": (None, "average_order_value"),
    "revenue_growth": (None, "revenue_growth_rate"),
    "refund_rate": (None, "refund_rate"),
    "abandoned_cart_rate": (None, "abandoned_cart_rate"),
    "top_selling_products": ("product_id", "total_sales"),
    "low_stock_products": ("product_id", "stock_quantity"),
    "product_conversion_rate": ("product_id", "conversion_rate"),
}
_WEEKLY_HEADLINES = {
    "sales_by_category": ("category_id", "total_revenue"),
    "customer_reviews": ("product_id", "average_rating"),
    "payment_method_usage": ("payment_method", "usage_count"),
}


def daily_kpis_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily KPI job and return the headline metric for every row of its eight outputs."""
    return _collect_headline_metrics(
        _run_kpis(spark, sf_dir, "daily"), _DAILY_HEADLINES, "product_id"
    )


def weekly_kpis_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the weekly KPI job and return the headline metric for every row of its three outputs."""
    return _collect_headline_metrics(
        _run_kpis(spark, sf_dir, "weekly"), _WEEKLY_HEADLINES, "group_key"
    )


def monthly_kpis_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the monthly KPI job and return the churn rate and all per-product funnel metrics in long format."""
    kpi_dfs = _run_kpis(spark, sf_dir, "monthly")
    churn_df = kpi_dfs["churn_rate"].selectExpr(
        "string(NULL) AS product_id", "churn_rate"
    )
    return union_all(
        df.unpivot("product_id", None, "metric", "value").select(
            lit(kpi).alias("kpi"), "*"
        )
        for kpi, df in {**kpi_dfs, "churn_rate": churn_df}.items()
    )


def kpi_run_all_periods(
    spark: SparkSession, sf_dir: str, num_runs: int = 2
) -> DataFrame:
    """Run all three KPI jobs repeatedly with the same output path and return the final row count per KPI."""
    root = new_scratch_path(spark, "kpis")
    for _ in range(num_runs):
        results = kpi_jobs.run_periods(
            spark, list(kpi_jobs.KPIS_BY_RUN_TYPE), TableFolder(spark, sf_dir), root
        )
    return union_all(
        result.read(spark).selectExpr(
            f"'{run_type}' AS run_type", f"'{kpi}' AS kpi", "count(*) AS row_count"
        )
        for run_type, results_by_kpi in results.items()
        for kpi, result in results_by_kpi.items()
    )


def monthly_sales_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export order items partitioned by year and month, and return the registered table's monthly totals."""
    root = new_scratch_path(spark, "export")
    database = _create_unique_database(spark, "reporting", root)
    exported_df = sales_export.export_monthly_sales(
        spark, TableFolder(spark, sf_dir), root, database
    )
    return sales_export.compute_monthly_totals(exported_df)


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all data quality checks, write their findings and return the finding count per check."""
    return quality_job.run_checks(
        spark, FolderWithLog(spark, sf_dir), new_scratch_path(spark, "quality")
    )


def catalog_registration(
    spark: SparkSession, sf_dir: str, num_runs: int = 2
) -> DataFrame:
    """Register the stored tables in a catalog database, refresh them and return the database profile."""
    database = _create_unique_database(
        spark, "shop", new_scratch_path(spark, "catalog")
    )
    for _ in range(num_runs):
        catalog.register_folder(spark, sf_dir, database, STORED_TABLES_PATTERN)
    return catalog.profile_database(spark, database)


def load_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load categories with a new ID and return the resulting table."""
    return _load_table(spark, sf_dir, topics.PRODUCT_CATEGORIES)


def load_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load products with a new ID, an unused SKU and a known category, and return the resulting table."""
    return _load_table(spark, sf_dir, topics.PRODUCTS)


def load_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load accounts with a new ID and email address, hashing their passwords, and return the resulting table."""
    return _load_table(spark, sf_dir, topics.USERS)


def load_demographics_and_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load demographics and addresses for known accounts, and return the age range and address type distributions."""
    version = _load_topics(
        spark, sf_dir, topics.USER_DEMOGRAPHICS, topics.USER_ADDRESSES
    )
    return union_all(
        compute_distribution(version.table(table), column).select(
            lit(column).alias("report"),
            col(column).alias("bucket"),
            "row_count",
            "unique_users",
            "percentage",
        )
        for table, column in (
            ("user_demographics", "age_range"),
            ("user_addresses", "address_type"),
        )
    )


def backfill_demographic_records(
    spark: SparkSession, sf_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Backfill and return empty demographics records for accounts that have none."""
    return loads.backfill_demographics(
        Store(spark, new_scratch_path(spark, "load"), sf_dir), load_time
    )


def topics_to_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the cart, order and order item topics and return the shop-wide KPIs."""
    return end_to_end.refresh_shop_kpis(
        spark, sf_dir, get_log_path(sf_dir), new_scratch_path(spark, "platform")
    )


def _run_kpis(
    spark: SparkSession, tables_dir: str, run_type: str
) -> dict[str, DataFrame]:
    results = kpi_jobs.run_kpis(
        spark, run_type, TableFolder(spark, tables_dir), new_scratch_path(spark, "kpis")
    )
    return {kpi: result.read(spark) for kpi, result in results.items()}


def _collect_headline_metrics(
    kpi_dfs: Mapping[str, DataFrame],
    headline_cols: Mapping[str, tuple[str | None, str]],
    key_alias: str,
) -> DataFrame:
    return union_all(
        kpi_dfs[kpi].selectExpr(
            f"'{kpi}' AS kpi",
            f"string({key_col or 'NULL'}) AS {key_alias}",
            f"double({metric_col}) AS value",
        )
        for kpi, (key_col, metric_col) in headline_cols.items()
    )


def _create_unique_database(spark: SparkSession, prefix: str, location: str) -> str:
    database = f"{prefix}_{uuid.uuid4().hex}"
    catalog.create_database(spark, database, location)
    return database


def _load_topics(spark: SparkSession, tables_dir: str, *load_topics: Topic) -> Version:
    return loads.load_records(
        Store(spark, new_scratch_path(spark, "load"), tables_dir),
        read_log(spark, get_log_path(tables_dir)),
        load_topics,
    )


def _load_table(spark: SparkSession, tables_dir: str, topic: Topic) -> DataFrame:
    return (
        _load_topics(spark, tables_dir, topic)
        .table(topic.table.name)
        .select(*topic.columns)
    )
