"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names.

    Spark reanalyzes both sides of each union, so a balanced tree is cheaper than appending one DataFrame at a time.
    """
    dfs = list(dfs)
    if len(dfs) > 2:
        dfs = [union_all(dfs[: len(dfs) // 2]), union_all(dfs[len(dfs) // 2 :])]
    return reduce(DataFrame.unionByName, dfs)


def grand_total(df: DataFrame, column: str) -> Column:
    """Return a column's sum as a scalar subquery; an unpartitioned window would shuffle all rows to one task."""
    return df.select(F.sum(column)).scalar()


def literal_rows(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema_ddl: str
) -> DataFrame:
    """Embed a few rows (e.g. one per table) in the plan; ``createDataFrame`` on a list would start Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)
