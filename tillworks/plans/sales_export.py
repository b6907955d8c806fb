"""Sales export for reporting tools: all order items with their revenue, partitioned by year and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, month, year

from tillworks.functions.arithmetic import line_revenue
from tillworks.sources import catalog, files
from tillworks.sources.tables import TableSource

DATABASE = "reporting"
TABLE = "monthly_sales"

_PARTITION_COLUMNS = ("year", "month")


def export_monthly_sales(
    spark: SparkSession, source: TableSource, output_root: str, database: str = DATABASE
) -> DataFrame:
    """Overwrite ``<output_root>/monthly_sales``, register it in the catalog and return the registered table.

    Items without a date go to the null partition. The whole directory is overwritten, so no stale data
    remains from an earlier or interrupted run.
    """
    sales_df = source.table("order_items").withColumns(
        {
            "revenue": line_revenue(),
            "year": year("created_at"),
            "month": month("created_at"),
        }
    )
    path = files.join(output_root, TABLE)
    # Rebalance to avoid small files and to split months that are too large for one task.
    writer = sales_df.hint("rebalance", *_PARTITION_COLUMNS).write.partitionBy(
        *_PARTITION_COLUMNS
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)

    catalog.create_database(spark, database)
    catalog.register_table(
        spark, database, TABLE, path, sales_df.schema, _PARTITION_COLUMNS
    )
    return spark.table(f"{database}.{TABLE}")


def compute_monthly_totals(exported_df: DataFrame) -> DataFrame:
    """Aggregate item count, quantity and revenue by month, to reconcile an export with its source."""
    return exported_df.groupBy(*_PARTITION_COLUMNS).agg(
        count("*").alias("item_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("revenue").alias("revenue"),
    )
