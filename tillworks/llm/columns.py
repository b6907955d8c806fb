"""Column expressions shared by several operators. A word is a run of characters other than ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    inline,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def document_key() -> Column:
    """Build the key for joining results back to documents. A text hash distinguishes null or duplicate ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("digest"),
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact beyond the 53-bit precision of a double."""
    return call_function("div", dividend.cast("long"), lit(divisor).cast("long"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Pass ``value`` to ``body``, evaluating it once per row instead of once per element in array functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def evaluate_once(**columns: Column) -> Column:
    """Project expensive columns so that a downstream filter reuses their values instead of recomputing them."""
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
