"""End-to-end pipeline: ingest the cart and order topics, snapshot the tables and compute shop-wide KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.kpis import customers, sales
from tillworks.plans.kpi_jobs import Kpi, write_kpis
from tillworks.plans.migration import migrate
from tillworks.sources import files
from tillworks.sources.store import Store
from tillworks.sources.tables import TableFolder
from tillworks.streaming import topics
from tillworks.streaming.consumer import Consumer

CONSUMED_TOPICS = (topics.CARTS, topics.ORDERS, topics.ORDER_ITEMS)

# Each KPI is named after the column that holds its headline metric.
KPIS = (
    Kpi("total_revenue", sales.total_revenue, ("order_items",)),
    Kpi(
        "average_order_value", sales.average_order_value, ("shop_orders", "order_items")
    ),
    Kpi("refund_rate", sales.refund_rate, ("shop_orders",)),
    Kpi("abandoned_cart_rate", customers.abandoned_cart_rate, ("carts",)),
    Kpi("churn_rate", customers.churn_rate, ("shop_orders",)),
)


def refresh_shop_kpis(
    spark: SparkSession, tables_dir: str, log_path: str, output_root: str
) -> DataFrame:
    """Consume new messages, snapshot and verify the tables, then write the KPIs and return them as one row.

    Writes ``store``, ``progress``, ``snapshot`` and ``kpis`` under ``output_root``. The consumer resumes from
    its checkpoint and later stages overwrite their output, so the job is safe to rerun after any interruption.
    """
    store = Store(spark, files.join(output_root, "store"), tables_dir)
    version = Consumer(store, CONSUMED_TOPICS).run(
        log_path, files.join(output_root, "progress")
    )

    snapshot = TableFolder(spark, files.join(output_root, "snapshot"))
    migrate(
        spark,
        version,
        snapshot,
        "|".join(topic.table.name for topic in CONSUMED_TOPICS),
    )

    kpis_by_path = {files.join(output_root, "kpis", kpi.name): kpi for kpi in KPIS}
    results = write_kpis(spark, kpis_by_path, snapshot)
    metrics = (
        results[path].read(spark).select(kpi.name).scalar().alias(kpi.name)
        for path, kpi in kpis_by_path.items()
    )
    return spark.range(1, numPartitions=1).select(*metrics)
