"""Near-duplicate detection using SimHash and an exact, tiled comparison of fingerprints.

The difference between two fingerprints' population counts (popcounts) is a lower bound on their Hamming distance.
Fingerprints are therefore grouped into tiles by popcount, and an equi-join generates only the tile pairs whose
popcounts differ by at most the radius. These candidate pairs are compared exhaustively using XOR and popcount.

A single popcount per fingerprint prunes only two thirds of the comparisons. The same bound holds for the sum of
popcount differences across bit segments, and each additional segment prunes more. The number of segments
therefore grows with the corpus, which keeps the cost near linear without affecting the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    lower,
    lpad,
    pmod,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from tillworks.llm.columns import document_key, text_or_empty
from tillworks.llm.frames import pack_rows, stored, unpack_rows
from tillworks.operators.components import connected_components
from tillworks.operators.joins import get_shuffle_partitions, skew_join
from tillworks.sources.scratch import ScratchSpace

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
TILE_SIZE = 1024

_SHINGLE_BATCH_SIZE = 1 << 15
_TILE_ROW_BATCH_SIZE = 64


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's document ``key`` and 64-bit SimHash fingerprint, ``bits``.

    ASCII letters are lowercased, and every shingle of ``shingle_words`` words is hashed with XXH64, including
    duplicates. A fingerprint bit is set if it is set in more than half of the hashes. A text with fewer words
    forms a single shingle; null texts and texts with no words have a fingerprint of zero.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                _compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield pa.record_batch(
                {"key": batch["key"], "bits": pa.array(fingerprints, pa.int64())}
            )

    texts_df = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    return texts_df.mapInArrow(
        hash_batches, "key struct<doc_id: long, digest: long>, bits long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return each row's ``doc_id``, hexadecimal ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the smallest ID in the
    connected component. Null texts and texts with no words share fingerprint zero. Duplicate rows are preserved.
    Rows with a null ID are matched normally; a component containing only such rows has a null ``component_id``.
    """
    groups_df = group_fingerprints(
        stored(compute_fingerprints(docs, shingle_words)), radius
    )
    hex_fingerprint = lower(lpad(F.hex("bits"), FINGERPRINT_BITS // 4, "0"))
    return groups_df.select(
        "key.doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Deduplicate to exactly one row per near-duplicate group, keeping the smallest ID and preserving all columns."""
    groups_df = group_fingerprints(
        stored(compute_fingerprints(docs, shingle_words)), radius
    )
    canonical_keys_df = (
        groups_df.filter("key.doc_id <=> component_id")
        .groupBy("root")
        .agg(F.min("key").alias("key"))
    )
    # Cast before the join: an implicit cast inside it would prevent Spark from reusing the join's partitioning.
    packed_df = pack_rows(
        docs, key=document_key().cast(canonical_keys_df.schema["key"].dataType)
    )
    return unpack_rows(
        packed_df.join(canonical_keys_df, "key", "left_semi").dropDuplicates(["key"])
    )


def group_fingerprints(
    fingerprints_df: DataFrame, radius: int = HAMMING_RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Add each group's minimum fingerprint (``root``) and ID (``component_id``) to :func:`compute_fingerprints` output."""
    if not 0 <= radius <= FINGERPRINT_BITS:
        raise ValueError(f"the radius must lie between 0 and {FINGERPRINT_BITS}")
    with ScratchSpace(fingerprints_df.sparkSession) as scratch:
        distinct_df = scratch.keep(
            fingerprints_df.groupBy("bits").agg(F.min("key.doc_id").alias("first_id"))
        )
        widths = _choose_segment_widths(distinct_df.count(), radius, tile_size)
        tiles_df = scratch.keep(_build_tiles(distinct_df, widths, tile_size))
        edges_df = _find_candidate_tile_pairs(tiles_df, widths, radius).mapInArrow(
            partial(_link_tiles, radius), "node long, root long"
        )
        roots_df = connected_components(edges_df, scratch).withColumnRenamed(
            "node", "bits"
        )

        labeled_df = scratch.keep(
            distinct_df.join(roots_df, "bits", "left").withColumn(
                "root", coalesce("root", "bits")
            )
        )
        component_ids_df = labeled_df.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        groups_df = stored(
            skew_join(labeled_df, component_ids_df, "root").drop("first_id")
        )
    return skew_join(fingerprints_df, groups_df, "bits")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while chunk := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _choose_segment_widths(
    num_fingerprints: int, radius: int, tile_size: int
) -> list[int]:
    """Choose the lowest-cost segment widths. More segments give smaller tiles but more candidate pairs per tile."""

    def estimate_cost(widths: list[int]) -> float:
        bucket_size = num_fingerprints * math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        num_neighbors = sum(
            2**k * math.comb(len(widths), k) * math.comb(radius, k)
            for k in range(radius + 1)
        )
        return num_neighbors * (bucket_size + tile_size)

    candidates = (
        [(FINGERPRINT_BITS + i) // num_segments for i in range(num_segments)]
        for num_segments in range(1, 17)
    )
    return min(candidates, key=estimate_cost)


def _compute_radix_weights(widths: list[int]) -> list[int]:
    """Return the mixed-radix weights that encode the segment popcounts as a single integer."""
    return [math.prod(width + 1 for width in widths[:i]) for i in range(len(widths))]


def _encode_segment_popcounts(widths: list[int]) -> Column:
    popcount_key = lit(0).cast("long")
    bit_offset = 0
    for width, weight in zip(widths, _compute_radix_weights(widths)):
        segment = shiftrightunsigned(
            shiftleft("bits", bit_offset), FINGERPRINT_BITS - width
        )
        popcount_key += bit_count(segment).cast("long") * weight
        bit_offset += width
    return popcount_key


def _build_tiles(
    distinct_df: DataFrame, widths: list[int], tile_size: int
) -> DataFrame:
    """Group fingerprints into arrays by popcount key, salting skewed keys to limit each to roughly ``tile_size``."""
    popcounts_df = distinct_df.select(
        "bits", _encode_segment_popcounts(widths).alias("counts")
    )
    skewed_keys_df = (
        popcounts_df.groupBy("counts")
        .agg(ceil(count("*") / tile_size).alias("tiles"))
        .filter("tiles > 1")
    )
    salt = pmod(xxhash64("bits"), coalesce("tiles", lit(1))).alias("tile")
    joined_df = skew_join(popcounts_df, skewed_keys_df, "counts", "left")
    return joined_df.groupBy("counts", salt).agg(collect_list("bits").alias("members"))


def _find_candidate_tile_pairs(
    tiles_df: DataFrame, widths: list[int], radius: int
) -> DataFrame:
    """Return the unique tile pairs whose popcounts differ by at most ``radius``, including self-pairs."""
    reachable = {(0, radius)}
    for weight in _compute_radix_weights(widths):
        reachable = {
            (offset + delta * weight, budget - abs(delta))
            for offset, budget in reachable
            for delta in range(-budget, budget + 1)
        }
    offsets = sorted({offset for offset, _ in reachable if offset >= 0})

    partitioned_df = tiles_df.repartition(
        get_shuffle_partitions(tiles_df.sparkSession), "counts", "tile"
    )
    probes_df = partitioned_df.withColumn(
        "step", explode(expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"))
    )
    neighbors_df = tiles_df.toDF("counts", "other_tile", "others")
    pairs_df = probes_df.withColumn("counts", col("counts") + col("step")).join(
        neighbors_df, "counts"
    )
    return pairs_df.filter("step > 0 OR tile <= other_tile").select("members", "others")


def _link_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = []
        for left_tile, right_tile in zip(batch["members"], batch["others"]):
            edges = _find_pairs_within_radius(
                left_tile.values.to_numpy(), right_tile.values.to_numpy(), radius
            )
            if edges.size:
                forests.append(_build_spanning_forest(edges))
        if forests:
            nodes, roots = _build_spanning_forest(np.hstack(forests))
            yield pa.record_batch({"node": nodes, "root": roots})


def _find_pairs_within_radius(
    left_tile: np.ndarray, right_tile: np.ndarray, radius: int
) -> np.ndarray:
    """Return the fingerprint pairs from two tiles within Hamming distance ``radius``, as a ``(2, n)`` edge array."""
    edges = [np.empty((2, 0), np.int64)]
    for start in range(0, len(left_tile), _TILE_ROW_BATCH_SIZE):
        chunk = left_tile[start : start + _TILE_ROW_BATCH_SIZE]
        distances = np.bitwise_count((chunk[:, None] ^ right_tile).view(np.uint64))
        if distances.min() <= radius:
            rows, columns = np.nonzero(distances <= radius)
            edges.append(np.stack([chunk[rows], right_tile[columns]]))
    return np.hstack(edges)


def _build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce the graph to one node-to-root edge per non-root node, so dense components do not emit all pairs."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
