"""Register Parquet tables in the Spark catalog without moving or modifying their files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import StructType

from tillworks.operators.frames import union_all
from tillworks.session import run_concurrently
from tillworks.sources import files
from tillworks.sources.tables import TableFolder, filter_by_pattern


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a catalog database if it does not exist, by default in Spark's warehouse directory."""
    location_clause = f" LOCATION {_quote_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}{location_clause}"
    )


def register_table(
    spark: SparkSession,
    database: str,
    name: str,
    location: str,
    schema: StructType,
    partition_by: tuple[str, ...] = (),
) -> None:
    """Register Parquet files as an external table, replacing any external table of the same name."""
    table = _quote_identifier(database, name)
    if spark.catalog.tableExists(table):
        # Dropping an external table only removes its metadata. Dropping a managed table would delete its data.
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} exists and is not an external table")
        spark.sql(f"DROP TABLE {table}")
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))})"
        if partition_by
        else ""
    )
    path = _quote_literal(files.qualify_path(spark, location))
    spark.sql(
        f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet {partition_clause} LOCATION {path}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(table)


def register_folder(
    spark: SparkSession, folder: str, database: str, pattern: str = "%"
) -> list[str]:
    """Register the tables in ``folder`` that match ``pattern`` with inferred schemas, and return their names."""
    source = TableFolder(spark, folder, declared=False)
    schemas = run_concurrently(
        spark,
        lambda name: source.table(name).schema,
        filter_by_pattern(source.names(), pattern),
    )
    create_database(spark, database)
    for name, schema in schemas.items():
        register_table(spark, database, name, source.location(name), schema)
    return list(schemas)


def profile_database(spark: SparkSession, database: str) -> DataFrame:
    """Return the data type, row count and non-null count for each column of each table in a database."""
    tables = spark.sql(f"SHOW TABLES IN {_quote_identifier(database)}").collect()
    names = [table.tableName for table in tables if not table.isTemporary]
    if not names:
        raise ValueError(f"database {database} has no tables")
    return union_all(
        _profile_table(name, spark.table(_quote_identifier(database, name)))
        for name in names
    )


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    stats_sql = ", ".join(
        f"struct({_quote_literal(column)} AS column_name, {ordinal} AS ordinal, {_quote_literal(data_type)} AS data_type,"
        f" count(*) AS row_count, count({_quote_identifier(column)}) AS filled_count)"
        for ordinal, (column, data_type) in enumerate(df.dtypes, start=1)
    )
    stats_df = df.selectExpr(f"array({stats_sql}) AS columns")
    return stats_df.select(lit(name).alias("table_name"), inline("columns"))


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
