"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Items and documents are canonicalised to :mod:`~tillworks.llm.templates`, whose sliding windows are joined by hash.
Windows that match at the same offset form an alignment, which counts only if its placeholders are consistent:
values repeated in the item must be repeated in the document, and distinct names must stay distinct. Windows of
the literal words are joined as well, because a change of case prevents name detection.

A size-bounded Bloom filter drops windows that cannot match before the join. The benchmark itself is never
collected to the driver, so it can be of any size. Documents that match the same windows at the same relative
positions share a match digest (``trace``), which is evaluated once. This avoids a Cartesian product when many
items and many documents contain the same instruction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    bit_xor,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    expr,
    flatten,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillworks.llm import templates
from tillworks.llm.arrays import (
    split_batches_by_text_size,
    to_list_array,
    to_python_strings,
)
from tillworks.llm.columns import document_key, text_or_empty
from tillworks.llm.frames import pack_rows, stored, unpack_rows
from tillworks.llm.templates import Canonicaliser, Tokens
from tillworks.operators.joins import many_to_many_join, skew_join
from tillworks.sources.scratch import ScratchSpace

WINDOW = 8
MIN_WORDS = 13
MIN_COVERAGE = 0.6
# Shorter items are common phrases that could appear in any text.
MIN_ITEM_TOKENS = 5
MAX_FILTER_WORDS = 1 << 22

_FILTER_BIT_SHIFTS = (46, 52, 58)
_BYTES_AT_ONCE = 1 << 17
_WINDOW_KEY = ("hash", "is_template")
_WINDOW_COLUMNS = "hash long, is_template boolean, position long, slots array<long>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_words: int = MIN_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return one row per document ``key`` that contains an item from ``benchmark`` (``item_id``, ``text``).

    A document contains an item if consistent alignments cover at least ``min_words`` of the item's words, or at
    least the fraction ``min_coverage``. Each row reports the ``item_id`` with the highest coverage (the smallest
    id on a tie), its ``matched_words``, its ``coverage`` and whether it was ``reparameterised``. ``n_items`` is the
    number of distinct item texts found.
    """
    items = benchmark.groupBy(text_or_empty().alias("text")).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        benchmark_windows = scratch.keep(_build_benchmark_windows(items, window))
        candidates = scratch.keep(
            _find_candidate_windows(docs, benchmark_windows).distinct()
        )
        hits = scratch.keep(
            _with_match_digests(
                skew_join(
                    candidates,
                    benchmark_windows.select(*_WINDOW_KEY).distinct(),
                    _WINDOW_KEY,
                )
            )
        )
        matches = many_to_many_join(
            scratch.keep(hits.drop("key").distinct()), benchmark_windows, _WINDOW_KEY
        )

        grouped_words = _consistent_alignments(matches).groupBy(
            "trace", "item", "n_words"
        )
        match_stats = grouped_words.agg(
            F.size(collect_set("word")).alias("matched"),
            bool_or("changed").alias("changed"),
        )
        coverage = col("matched") / col("n_words")
        leaked_items = match_stats.filter(
            (col("matched") >= min_words) | (coverage >= min_coverage)
        )

        best_match = F.min(
            struct((-coverage).alias("rank"), "item.item_id", "matched", "changed")
        )
        per_digest = scratch.keep(
            leaked_items.groupBy("trace").agg(
                best_match.alias("best"), count("*").alias("n_items")
            )
        )
        per_document = skew_join(
            hits.select("key", "trace").distinct(), per_digest, "trace"
        )
        detail_exprs = (
            "bigint(best.matched) AS matched_words",
            "-best.rank AS coverage",
            "best.changed AS reparameterised",
        )
        return stored(
            per_document.selectExpr("key", "n_items", "best.item_id", *detail_exprs)
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and any match details from :func:`find_contamination` for each row.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Items with fewer than five
    tokens, including null items, never match. Duplicate rows and rows with null ids are preserved.
    """
    joined = docs.select(document_key().alias("key")).join(
        find_contamination(docs, benchmark, **settings), "key", "left"
    )
    return joined.select(
        "key.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        *joined.columns[1:],
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, leaving the columns unchanged."""
    contaminated_keys = find_contamination(docs, benchmark, **settings).select("key")
    return unpack_rows(
        pack_rows(docs, key=document_key()).join(contaminated_keys, "key", "left_anti")
    )


def _build_benchmark_windows(items: DataFrame, window: int) -> DataFrame:
    """Build each item's windows (one for a short item), dropping uninformative ones that are mostly placeholders."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        canonicaliser = Canonicaliser()
        for batch in split_batches_by_text_size(batches, _BYTES_AT_ONCE):
            forms = canonicaliser.forms(to_python_strings(batch["text"]))
            n_words = np.bincount(forms[0].rows, minlength=len(batch))
            for is_template, tokens in enumerate(forms):
                lengths = np.minimum(
                    np.bincount(tokens.rows, minlength=len(batch)), window
                )
                for length in np.unique(
                    lengths[lengths >= min(MIN_ITEM_TOKENS, window)]
                ).tolist():
                    hashes = canonicaliser.window_hashes(tokens, length)
                    starts = _drop_cross_document_windows(
                        tokens, np.flatnonzero(lengths[tokens.rows] == length), length
                    )
                    placeholder_indices, n_placeholders = _find_placeholders(
                        tokens, starts, length
                    )
                    columns = {
                        **_build_window_columns(
                            tokens, hashes, starts, length, is_template
                        ),
                        "kinds": to_list_array(
                            tokens.kinds[placeholder_indices].astype(np.int32),
                            n_placeholders,
                        ),
                        "item": batch["item"].take(tokens.rows[starts]),
                        "n_words": n_words[tokens.rows[starts]],
                        "first_word": tokens.first_word[starts],
                        "end_word": tokens.end_word[starts + length - 1],
                        "length": np.full(len(starts), length),
                    }
                    yield pa.record_batch(columns).filter(
                        3 * n_placeholders < 2 * length
                    )

    schema = f"""{_WINDOW_COLUMNS}, kinds array<int>, item struct<item_id: long, digest: long>, n_words long,
        first_word long, end_word long, length long"""
    keyed_items = items.select(
        struct("item_id", xxhash64("text").alias("digest")).alias("item"), "text"
    )
    return keyed_items.mapInArrow(extract_windows, schema).withColumnsRenamed(
        {"position": "item_position", "slots": "item_slots"}
    )


def _find_candidate_windows(docs: DataFrame, benchmark_windows: DataFrame) -> DataFrame:
    """Return the document windows that pass a Bloom filter built from ``benchmark_windows``."""
    lengths = [
        row["length"] for row in benchmark_windows.select("length").distinct().collect()
    ]
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_windows)
    )

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        canonicaliser = Canonicaliser()
        for batch in split_batches_by_text_size(batches, _BYTES_AT_ONCE):
            for is_template, tokens in enumerate(
                canonicaliser.forms(to_python_strings(batch["text"]))
            ):
                for length in lengths:
                    hashes = canonicaliser.window_hashes(tokens, length)
                    starts = _drop_cross_document_windows(
                        tokens, _probe_bloom_filter(bloom.value, hashes), length
                    )
                    if len(starts):
                        columns = _build_window_columns(
                            tokens, hashes, starts, length, is_template
                        )
                        yield pa.record_batch(
                            {**columns, "key": batch["key"].take(tokens.rows[starts])}
                        )

    keyed_docs = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    return keyed_docs.mapInArrow(
        extract_windows, f"{_WINDOW_COLUMNS}, key struct<doc_id: long, digest: long>"
    )


def _with_match_digests(hits: DataFrame) -> DataFrame:
    """Make positions relative to a document's first hit per form, and add ``trace``, a 128-bit digest of its hits."""
    doc_window = Window.partitionBy("key")
    first_template_position, first_literal_position = (
        F.min(when(col("is_template") == form, col("position"))).over(doc_window)
        for form in (True, False)
    )
    first_position = when(col("is_template"), first_template_position).otherwise(
        first_literal_position
    )
    hashes = (
        xxhash64(lit(seed), *_WINDOW_KEY, "position", "slots") for seed in range(2)
    )
    digest = array(*(bit_xor(hit_hash).over(doc_window) for hit_hash in hashes))
    return hits.withColumn("position", col("position") - first_position).withColumn(
        "trace", digest
    )


def _consistent_alignments(matches: DataFrame) -> DataFrame:
    """Return each item ``word`` covered by a consistent alignment. An alignment's size is bounded by its item's."""

    def collect_distinct(arrays: Column) -> Column:
        return array_distinct(flatten(collect_list(arrays)))

    def count_distinct(values: Column) -> Column:
        return F.size(array_distinct(values))

    offset = col("position") - col("item_position")
    alignments = matches.groupBy("trace", "item", "n_words", "is_template", offset).agg(
        collect_distinct(arrays_zip("kinds", "item_slots", "slots")).alias("bindings"),
        collect_distinct(sequence("first_word", col("end_word") - 1)).alias("words"),
    )
    name_bindings = F.filter(
        "bindings", lambda binding: binding["kinds"] == templates.NAME
    )
    has_unique_bindings = count_distinct(col("bindings.item_slots")) == F.size(
        "bindings"
    )
    is_changed = exists(
        "bindings", lambda binding: binding["item_slots"] != binding["slots"]
    )
    consistent = alignments.filter(
        has_unique_bindings
        & (count_distinct(name_bindings["slots"]) == F.size(name_bindings))
    )
    return consistent.select(
        "trace",
        "item",
        "n_words",
        is_changed.alias("changed"),
        explode("words").alias("word"),
    )


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter that sets three bits in one 64-bit word per hash.

    The size is capped at ``MAX_FILTER_WORDS``; hitting the cap only lets more false positives reach the join.
    """
    size = min(4 << windows.count().bit_length(), MAX_FILTER_WORDS)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(hash >> {shift} & 63))" for shift in _FILTER_BIT_SHIFTS
        )
    )
    word_index = col("hash").bitwiseAND(size - 1).alias("word")
    nonzero_words = (
        windows.groupBy(word_index).agg(bit_or(bitmask).alias("bits")).toArrow()
    )
    bloom = np.zeros(size, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom


def _probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    hashes = hashes.view(np.int64)
    words = bloom.take(hashes & (len(bloom) - 1))
    indices = np.flatnonzero(words)
    for shift in _FILTER_BIT_SHIFTS:
        indices = indices[
            (words[indices] >> (hashes[indices] >> shift & 63) & 1).astype(bool)
        ]
    return indices


def _drop_cross_document_windows(
    tokens: Tokens, starts: np.ndarray, length: int
) -> np.ndarray:
    starts = starts[starts + length <= len(tokens.rows)]
    return starts[tokens.rows[starts] == tokens.rows[starts + length - 1]]


def _find_placeholders(
    tokens: Tokens, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token indices of the placeholders in the given windows, and the placeholder count per window."""
    indices = starts[:, None] + np.arange(length)
    is_placeholder = tokens.kinds[indices] != templates.WORD
    return indices[is_placeholder], is_placeholder.sum(axis=1)


def _build_window_columns(
    tokens: Tokens,
    hashes: np.ndarray,
    starts: np.ndarray,
    length: int,
    is_template: int,
) -> dict:
    placeholder_indices, n_placeholders = _find_placeholders(tokens, starts, length)
    return {
        "hash": hashes[starts].view(np.int64),
        "is_template": np.full(len(starts), bool(is_template)),
        "position": starts - np.searchsorted(tokens.rows, tokens.rows[starts]),
        "slots": to_list_array(
            tokens.values[placeholder_indices].view(np.int64), n_placeholders
        ),
    }
