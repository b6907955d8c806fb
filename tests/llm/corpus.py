"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tillworks.operators.frames import literal_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that collide with the operators' temporary and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "bits",
    "root",
    "size",
    "number",
    "position",
    "start",
    "_salt",
    "_piece",
    "peers",
    "a.b",
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu xa ye zi".split()


def generate_text(seed: int, n_words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang, source])`` tuples, adding columns with conflicting names."""
    padded_rows = [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows]
    return with_conflicting_columns(
        literal_rows(spark, padded_rows, DOCUMENT_SCHEMA).coalesce(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            create_map(lit("name"), lit(name)).alias(name)
            for name in CONFLICTING_COLUMNS
        ),
    )


def keeps_extra_columns(row) -> bool:
    return all(row[name] == {"name": name} for name in CONFLICTING_COLUMNS)


def read_sample_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()
