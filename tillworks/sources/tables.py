"""Table source and sink interfaces, and the most common implementation: a directory of Parquet tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from pathlib import PurePosixPath
from typing import Protocol, runtime_checkable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillworks.schema import TABLES, USER_DEMOGRAPHICS, Table
from tillworks.session import run_concurrently
from tillworks.sources import files

SUFFIX = ".parquet"


class TableSource(Protocol):
    """Read interface for job inputs, implemented by folders, databases and store versions."""

    def names(self) -> list[str]: ...

    def table(self, name: str) -> DataFrame: ...


@runtime_checkable
class TableSink(TableSource, Protocol):
    """A table source that also supports overwriting its tables."""

    def location(self, name: str) -> str: ...

    def overwrite_all(self, tables: Mapping[str, DataFrame]) -> None: ...


class TableFolder:
    """A folder with one ``<name>.parquet`` file or directory per table.

    The shop's tables are read with their declared schemas, which also avoids a schema inference job.
    With ``declared=False``, every table's schema is inferred from its files.
    """

    def __init__(self, spark: SparkSession, root: str, declared: bool = True):
        self.spark = spark
        self.root = str(root)
        self.declared = declared

    def location(self, name: str) -> str:
        return files.join(self.root, name + SUFFIX)

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.location(name))

    def names(self) -> list[str]:
        entries = files.list_names(self.spark, self.root)
        return [
            entry.removesuffix(SUFFIX) for entry in entries if entry.endswith(SUFFIX)
        ]

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        if self.declared and name in TABLES:
            reader = reader.schema(TABLES[name].spark_schema)
        return reader.parquet(self.location(name))

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Overwrite a table. Spark deletes the target before writing, so ``df`` must not read from it."""
        target = files.qualify_path(self.spark, self.location(name))
        if any(
            PurePosixPath(unquote(input_file)).is_relative_to(target)
            for input_file in df.inputFiles()
        ):
            raise ValueError(
                f"cannot overwrite {target} with rows that are read from it"
            )
        df.write.mode("overwrite").parquet(target)

    def overwrite_all(self, tables: Mapping[str, DataFrame]) -> None:
        run_concurrently(
            self.spark, lambda name: self.overwrite(name, tables[name]), tables
        )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from a Parquet folder."""
    return TableFolder(spark, folder).table(name)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a Parquet folder, in the order given."""
    return [read_table(spark, folder, name) for name in names]


def filter_by_pattern(names: Iterable[str], pattern: str) -> list[str]:
    """Return the names matching ``pattern``, where ``%`` matches any text and ``|`` separates alternatives."""
    alternatives = (
        ".*".join(map(re.escape, part.split("%"))) for part in pattern.split("|")
    )
    regex = re.compile("|".join(alternatives))
    return [name for name in names if regex.fullmatch(name)]


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def conform_to_schema(df: DataFrame, table: Table, *extra_cols: str) -> DataFrame:
    """Select and cast a table's declared columns, followed by ``extra_cols``. Missing columns become null."""
    existing_cols = set(df.columns)
    cast_exprs = (
        f"CAST({field.name if field.name in existing_cols else 'NULL'} AS {field.spark_type.simpleString()})"
        f" AS {field.name}"
        for field in table.fields
    )
    return df.selectExpr(*cast_exprs, *extra_cols)


def extract_demographics(users: DataFrame) -> DataFrame:
    """Build the demographics table from the nested ``demographics`` struct in a users export."""
    records = users.filter(col("demographics").isNotNull()).select(
        "user_id", "demographics.*"
    )
    return conform_to_schema(records, USER_DEMOGRAPHICS)
