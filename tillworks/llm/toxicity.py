"""Toxicity classifier: logistic regression on character n-grams, scaled by naive Bayes log-count ratios.

With this scaling (Wang and Manning, 2012), the ratio acts as a prior for n-grams with few training examples.
Each feature is the square root of the n-gram's length-normalized frequency, so length alone does not raise the score.
Scoring is a single pass with no shuffle, and the model size is bounded by ``max_features``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, ln, when, xxhash64
from pyspark.sql.types import StructType

from tillworks.llm.arrays import (
    split_batches_by_text_size,
    to_code_points,
    to_list_array,
    to_python_strings,
)
from tillworks.llm.columns import text_or_empty
from tillworks.operators.frames import union_all
from tillworks.sources.scratch import ScratchSpace

NGRAM_LENGTHS = range(3, 7)
HASH_BITS = 22
THRESHOLD = 0.7

MAX_EXAMPLES = 50_000
MAX_FEATURES = 50_000
# Critical value of the likelihood ratio test (G-test) for independence of n-gram and label, at p = 0.001.
MIN_EVIDENCE = 10.83
PENALTY = 1e-3

_RATE_PER_CHARS = 1000
# Smoothing term added to each text's length, so one word in a very short text does not produce an extreme rate.
_PRIOR_CHARS = 200
_BYTES_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class ToxicityModel:
    """Selected n-gram hashes in ascending order, with their log-count ``ratios`` and fitted ``weights``."""

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train the model on the documents labeled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Samples at most ``max_examples`` documents by ID hash, up to half per class, and weights both classes equally.
    Null labels and labels with no matching document are ignored, and conflicting labels resolve to toxic.
    If either class is empty or no n-gram discriminates between them, the model scores every text 0.5.
    """
    labeled = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    labeled = (
        labeled.groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    by_class = (
        labeled.filter(col("label") == label).orderBy(xxhash64("doc_id"), "doc_id")
        for label in (0, 1)
    )

    with ScratchSpace(docs.sparkSession) as scratch:
        sample = scratch.keep(
            union_all(class_df.limit(max_examples // 2) for class_df in by_class)
        )
        examples = docs.select("doc_id", text_or_empty().alias("text")).join(
            broadcast(sample), "doc_id"
        )
        examples = scratch.keep(examples.select("label", "text"))

        ngrams, ratios = _select_top_ngrams(
            scratch.keep(_compute_document_frequencies(examples)), max_features
        )
        if not len(ngrams):
            return ToxicityModel(ngrams, ratios, ratios, 0.0)
        return ToxicityModel(
            ngrams,
            ratios,
            *_fit(scratch.keep(_build_scaled_features(examples, ngrams, ratios))),
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``) for each row.

    The score depends only on the document's full text. A null or empty text scores the same as one that contains
    none of the model's n-grams. Duplicate rows and null IDs are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.ngrams, model.ratios * model.weights)
    )
    intercept = model.intercept

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams, weights = broadcast_model.value
        for batch, row_idx, feature_idx, rates in _compute_ngram_rates(batches, ngrams):
            margins = intercept + np.bincount(
                row_idx, weights[feature_idx] * rates, len(batch)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": np.exp(-np.logaddexp(0, -margins))}
            )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    scores = texts.mapInArrow(score_batches, "doc_id long, score double")
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _compute_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the ``clean`` and ``toxic`` examples containing each ``ngram``, pre-aggregating within each task."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << HASH_BITS), np.int32)
        for batch in split_batches_by_text_size(batches, _BYTES_PER_BATCH):
            for label, text in zip(
                batch["label"].to_pylist(), to_python_strings(batch["text"])
            ):
                code_points, _ = to_code_points([text.lower()], " ")
                counts[
                    label,
                    np.concatenate([hashes for _, hashes in _hash_ngrams(code_points)]),
                ] += 1
        observed = np.flatnonzero(counts[0] | counts[1]).astype(np.int32)
        yield pa.record_batch(
            {
                "ngram": observed,
                "clean": counts[0, observed],
                "toxic": counts[1, observed],
            }
        )

    partial_counts = examples.mapInArrow(
        count_ngrams, "ngram int, clean int, toxic int"
    )
    return partial_counts.groupBy("ngram").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )


def _select_top_ngrams(
    counts: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most significant n-grams by G-test statistic, and their log-count ratios."""
    totals = counts.agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    ).first()
    if not all(totals):
        return np.empty(0, np.int32), np.empty(0)
    class_shares = {
        label: total / sum(totals) for label, total in totals.asDict().items()
    }

    def g_test_term(label: str) -> Column:
        expected = (col("clean") + col("toxic")) * class_shares[label]
        return when(
            col(label) > 0, 2 * col(label) * ln(col(label) / expected)
        ).otherwise(0.0)

    def smoothed_log_rate(label: str) -> Column:
        """Return the log rate, smoothed in proportion to class size so rare n-grams do not favor the minority class."""
        return ln(col(label) / class_shares[label] + 2)

    g_statistic = g_test_term("clean") + g_test_term("toxic")
    selected = (
        counts.filter(g_statistic > MIN_EVIDENCE)
        .orderBy(g_statistic.desc(), "ngram")
        .limit(max_features)
    )
    table = (
        selected.select(
            "ngram",
            (smoothed_log_rate("toxic") - smoothed_log_rate("clean")).alias("ratio"),
        )
        .toArrow()
        .sort_by("ngram")
    )
    return table["ngram"].to_numpy(), table["ratio"].to_numpy()


def _build_scaled_features(
    examples: DataFrame, ngrams: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return each example's ``label`` and sparse ``features``, built in Arrow to use one Python worker per task."""
    field_names = VectorUDT.sqlType().names

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row_idx, feature_idx, rates in _compute_ngram_rates(batches, ngrams):
            lengths = np.bincount(row_idx, minlength=len(batch))
            vector_types = np.zeros(len(batch), np.int8)
            sizes = np.full(len(batch), len(ngrams), np.int32)
            arrays = (
                to_list_array(x, lengths)
                for x in (feature_idx.astype(np.int32), ratios[feature_idx] * rates)
            )
            vectors = pa.StructArray.from_arrays(
                [vector_types, sizes, *arrays], field_names
            )
            yield pa.record_batch({"label": batch["label"], "features": vectors})

    return examples.mapInArrow(
        extract_features,
        StructType().add("label", "integer").add("features", VectorUDT()),
    )


def _fit(examples: DataFrame) -> tuple[np.ndarray, float]:
    toxic_share = examples.agg(avg("label")).first()[0]
    balanced = examples.withColumn(
        "weight", when(col("label") == 1, 1 - toxic_share).otherwise(toxic_share)
    )
    # Standardizing the features would undo the log-count ratio scaling.
    estimator = LogisticRegression(
        regParam=PENALTY,
        standardization=False,
        weightCol="weight",
        maxIter=60,
        tol=1e-4,
    )
    model = estimator.fit(
        balanced.coalesce(examples.sparkSession.sparkContext.defaultParallelism)
    )
    return model.coefficients.toArray(), model.intercept


def _hash_ngrams(code_points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length with the hash at every start position. Control characters are treated as spaces."""
    hashes = code_points = np.maximum(code_points, ord(" "))
    for length in range(2, NGRAM_LENGTHS.stop):
        hashes = hashes[:-1] * np.uint32(1_000_003) + code_points[length - 1 :]
        if length in NGRAM_LENGTHS:
            yield length, (hashes * np.uint32(0x9E3779B1)) >> (32 - HASH_BITS)


def _compute_ngram_rates(
    batches: Iterator[pa.RecordBatch], ngrams: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield small batches with their square-root rates in COO format: row indices, indices into ``ngrams``, values."""
    in_vocabulary = np.zeros(1 << HASH_BITS, bool)
    in_vocabulary[ngrams] = True
    for batch in split_batches_by_text_size(batches, _BYTES_PER_BATCH):
        code_points, offsets = to_code_points(
            [text.lower() for text in to_python_strings(batch["text"])], " "
        )
        matches = []
        for length, hashes in _hash_ngrams(code_points):
            starts = np.flatnonzero(in_vocabulary.take(hashes))
            row_idx = np.searchsorted(offsets, starts, "right") - 1
            matches.append(
                (row_idx << HASH_BITS | hashes[starts])[
                    starts + length - 1 <= offsets[row_idx + 1]
                ]
            )
        packed_keys, counts = np.unique(np.concatenate(matches), return_counts=True)
        row_idx, hashes = np.divmod(packed_keys, 1 << HASH_BITS)
        rates = counts * _RATE_PER_CHARS / (np.diff(offsets)[row_idx] + _PRIOR_CHARS)
        yield batch, row_idx, np.searchsorted(ngrams, hashes), np.sqrt(rates)
