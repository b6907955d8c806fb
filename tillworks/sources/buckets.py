"""Read and write bucketed Parquet, which can be joined on the bucket column without a shuffle.

Spark normally keeps the bucket spec in its catalog. Here it is stored in a sidecar file, and a catalog entry exists
only long enough to plan a read or a write, so no metastore is needed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.joins import get_shuffle_partitions
from tillworks.sources import files

_LAYOUT_FILE = "_layout.json"


def write_bucketed(df: DataFrame, folder: str, bucket_column: str) -> None:
    """Write ``df`` to a new folder, with one bucket per shuffle partition and one file per bucket."""
    spark = df.sparkSession
    num_buckets = get_shuffle_partitions(df.sparkSession)
    with _temporary_table_name(spark) as name:
        writer = df.repartition(num_buckets, bucket_column).write.bucketBy(
            num_buckets, bucket_column
        )
        # Keys are unique, so Parquet would build a dictionary for each file only to discard it.
        writer = writer.option(f"parquet.enable.dictionary#{bucket_column}", "false")
        writer.saveAsTable(name, "parquet", path=files.qualify_path(spark, folder))
    layout = {
        "columns": df.schema.toNullable().toDDL(),
        "column": bucket_column,
        "buckets": num_buckets,
    }
    files.create_json(spark, files.join(folder, _LAYOUT_FILE), layout)


def read_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, _read_table_definition(spark, folder), folder)


def read_all_bucketed(
    spark: SparkSession, root: str, names: Iterable[str]
) -> list[DataFrame]:
    """Read folders under ``root`` with one scan per distinct layout, since a union would lose the bucketing."""
    names_by_layout: dict[str, list[str]] = {}
    for name in names:
        names_by_layout.setdefault(
            _read_table_definition(spark, files.join(root, name)), []
        ).append(name)
    patterns = {
        layout: group[0] if len(group) == 1 else f"{{{','.join(group)}}}"
        for layout, group in names_by_layout.items()
    }
    return [
        _read(spark, layout, files.join(root, pattern))
        for layout, pattern in patterns.items()
    ]


def _read_table_definition(spark: SparkSession, folder: str) -> str:
    layout = files.read_json(spark, files.join(folder, _LAYOUT_FILE))
    return "({columns}) USING parquet CLUSTERED BY ({column}) INTO {buckets} BUCKETS".format(
        **layout
    )


def _read(spark: SparkSession, definition: str, path: str) -> DataFrame:
    location = files.qualify_path(spark, path).replace("'", r"\'")
    with _temporary_table_name(spark) as name:
        spark.sql(f"CREATE TABLE {name} {definition} LOCATION '{location}'")
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop it on exit. Its files and DataFrames remain valid."""
    name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
