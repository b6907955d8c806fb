"""Daily, weekly and monthly KPI jobs. Each KPI overwrites its own Parquet directory."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.kpis import customers, products, sales
from tillworks.session import run_concurrently
from tillworks.sources import files
from tillworks.sources.database import Database
from tillworks.sources.scratch import ScratchSpace
from tillworks.sources.tables import TableSource

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Kpi:
    """A KPI definition: its output directory name, compute function and input tables in argument order."""

    name: str
    compute: Callable[..., DataFrame]
    reads: tuple[str, ...]


KPIS_BY_RUN_TYPE = {
    "daily": (
        Kpi("total_revenue", sales.total_revenue, ("order_items",)),
        Kpi("aov", sales.average_order_value, ("shop_orders", "order_items")),
        Kpi("revenue_growth", sales.revenue_growth, ("order_items",)),
        Kpi("refund_rate", sales.refund_rate, ("shop_orders",)),
        Kpi(
            "abandoned_cart_rate",
            customers.abandoned_cart_rate,
            ("carts", "cart_items"),
        ),
        Kpi(
            "top_selling_products",
            products.top_selling_products,
            ("order_items", "products"),
        ),
        Kpi("low_stock_products", products.low_stock_products, ("products",)),
        Kpi(
            "product_conversion_rate",
            products.product_conversion_rate,
            ("product_views", "order_items"),
        ),
    ),
    "weekly": (
        Kpi("sales_by_category", sales.sales_by_category, ("order_items", "products")),
        Kpi("customer_reviews", products.customer_reviews, ("products",)),
        Kpi("payment_method_usage", sales.payment_method_usage, ("shop_orders",)),
    ),
    "monthly": (
        Kpi("churn_rate", customers.churn_rate, ("shop_orders",)),
        Kpi(
            "conversion_funnel",
            products.conversion_funnel,
            ("product_views", "cart_items", "order_items"),
        ),
    ),
}


class KpiFailedError(RuntimeError):
    """Raised when reading the result of a KPI that could not be computed or written."""


@dataclass(frozen=True)
class KpiWriteResult:
    """The result of writing a KPI: its output path, and either the output schema or the error."""

    path: str
    schema: StructType | None = None
    error: Exception | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        if self.error is not None:
            raise KpiFailedError(self.path) from self.error
        return spark.read.schema(self.schema).parquet(self.path)


def run_kpis(
    spark: SparkSession, run_type: str, source: TableSource, output_root: str
) -> dict[str, KpiWriteResult]:
    """Write the KPIs of one run type to ``<output_root>/<run_type>_kpis/<kpi>``."""
    return run_periods(spark, [run_type], source, output_root)[run_type]


def run_periods(
    spark: SparkSession, run_types: Sequence[str], source: TableSource, output_root: str
) -> dict[str, dict[str, KpiWriteResult]]:
    """Write the KPIs of several run types concurrently. Nothing is written if any run type is unknown."""
    unknown_types = [
        run_type for run_type in run_types if run_type not in KPIS_BY_RUN_TYPE
    ]
    if unknown_types:
        raise ValueError(
            f"unknown run type {unknown_types[0]!r}; choose from {', '.join(KPIS_BY_RUN_TYPE)}"
        )

    jobs_by_path = {
        files.join(output_root, f"{run_type}_kpis", kpi.name): (run_type, kpi)
        for run_type in run_types
        for kpi in KPIS_BY_RUN_TYPE[run_type]
    }
    results_by_path = write_kpis(
        spark, {path: kpi for path, (_, kpi) in jobs_by_path.items()}, source
    )
    results_by_run_type: dict[str, dict[str, KpiWriteResult]] = {
        run_type: {} for run_type in run_types
    }
    for path, (run_type, kpi) in jobs_by_path.items():
        results_by_run_type[run_type][kpi.name] = results_by_path[path]
    return results_by_run_type


def write_kpis(
    spark: SparkSession, kpis_by_path: Mapping[str, Kpi], source: TableSource
) -> dict[str, KpiWriteResult]:
    """Write the KPIs concurrently, overwriting each path. A failed KPI is reported without stopping the others.

    Parquet inputs are not cached: each KPI scans only a few columns, which is cheaper than caching an
    arbitrarily large table. Database tables shared by several KPIs are read once to reduce database load.
    """
    read_counts = Counter(name for kpi in kpis_by_path.values() for name in kpi.reads)
    table_locks = {
        name: Lock()
        for name, count in read_counts.items()
        if count > 1 and isinstance(source, Database)
    }
    cached_tables: dict[str, DataFrame] = {}

    def get_table(name: str) -> DataFrame:
        if name not in table_locks:
            return source.table(name)
        with table_locks[name]:
            if name not in cached_tables:
                cached_tables[name] = scratch.keep(source.table(name))
            return cached_tables[name]

    def write_kpi(path: str) -> KpiWriteResult:
        kpi = kpis_by_path[path]
        try:
            kpi_df = kpi.compute(*map(get_table, kpi.reads))
            kpi_df.write.mode("overwrite").parquet(path)
        except Exception as error:
            logger.exception("indicator %s failed", kpi.name)
            return KpiWriteResult(path, error=error)
        return KpiWriteResult(path, kpi_df.schema)

    with ScratchSpace(spark) as scratch:
        return run_concurrently(spark, write_kpi, kpis_by_path)
