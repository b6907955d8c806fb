"""Deterministically shuffle rows into evenly sized shards using a Feistel permutation of global row numbers.

Rows are numbered in ``doc_id`` order. A keyed permutation maps each row number to a shuffled position, which
determines the row's shard and slot. The mapping and its inverse are purely arithmetic, so a reader can find the
row in a given slot without a lookup table.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, to_json, xxhash64

from tillworks.llm.arrays import splitmix64_finalize
from tillworks.llm.columns import integer_divide
from tillworks.llm.frames import (
    assign_salted_range_bucket,
    pack_rows,
    unpack_rows,
    with_prefix_sum,
)

FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of ``range(size)``, determined by ``seed``."""

    size: int
    seed: int = 0

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions, where a position is ``slot * shards + shard``."""
        return self._walk(row_numbers, self._keys())

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers. This is the inverse of :meth:`positions`."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(str(self.seed).encode()).digest(8 * FEISTEL_ROUNDS), "<u8"
        )

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Cycle-walk each value until it is in range, as the Feistel domain can be up to four times ``size``."""
        values = np.asarray(values, np.int64).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], round_keys)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        shift = np.uint64(half_bits)
        mask = np.uint64((1 << half_bits) - 1)
        left, right = values >> shift, values & mask
        for key in round_keys:
            left, right = right, left ^ (splitmix64_finalize(right ^ key) & mask)
        return (right << shift) | left


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` in it. Shard sizes differ by at most one row.

    The result depends only on the data and the seed, not on file layout or partitioning. Duplicate texts are
    distributed like any other rows. Rows with the same ID are ordered by content hash and each get their own slot;
    null IDs are numbered last. Existing ``shard`` and ``slot`` columns are overwritten. The rows are shuffled once.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    packed_df = pack_rows(docs, doc_id=col("doc_id").cast("long"))
    row_hash = xxhash64(to_json("row"))
    numbered_df = with_prefix_sum(
        packed_df,
        "number",
        lit(1),
        assign_salted_range_bucket(packed_df, "doc_id", row_hash),
        ["doc_id", row_hash],
    )
    permutation = Permutation(docs.count(), seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(row_numbers.to_numpy()))

    permuted_df = numbered_df.withColumn("position", permute("number"))
    shard_cols = {
        "shard": (col("position") % shards).cast("int"),
        "slot": integer_divide(col("position"), shards),
    }
    return unpack_rows(permuted_df.withColumns(shard_cols), "shard", "slot")


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write :func:`assign_shards` output to a new directory, partitioned as ``shard=<n>/part=<m>`` and sorted by slot.

    A row's part is ``slot // rows_per_file``. Parts are written in parallel, even when there are few shards.
    """
    if "part" in map(str.lower, sharded_df.columns):
        raise ValueError("the column name 'part' is needed for the folders")
    partitioned_df = sharded_df.withColumn(
        "part", integer_divide(col("slot"), rows_per_file)
    ).repartition("shard", "part")
    partitioned_df.sortWithinPartitions("shard", "part", "slot").write.parquet(
        path, partitionBy=["shard", "part"]
    )
