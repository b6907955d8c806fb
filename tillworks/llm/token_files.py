"""Read and write entropy-coded token files, ordered by ``doc_id``, with support for parallel and random access.

A dataset directory contains ``blocks``, uncompressed Parquet with one :mod:`~tillworks.llm.rans` block of whole
documents per row; ``index``, each block's offset in the global token sequence; and ``table.json``, the frequency
table shared by all blocks. The table is written last and serves as the completion marker. Files are written by
Spark's native writer, so any file system is supported and task retries do not produce duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillworks.llm import rans
from tillworks.llm.arrays import to_list_array
from tillworks.llm.frames import assign_range_bucket, with_prefix_sum
from tillworks.llm.tokenizing import get_id_dtype
from tillworks.sources import files
from tillworks.sources.scratch import ScratchSpace

BLOCK_IDS = 1 << 20

_BLOCKS_SCHEMA = "part int, number int, n_ids long, doc_ids array<long>, lengths array<long>, block binary"
_INDEX_SCHEMA = "part int, number int, n_ids long, start long"
_IDS_PER_BATCH = 1 << 20


def write_token_files(
    tokens_df: DataFrame, path: str, vocabulary_size: int, block_ids: int = BLOCK_IDS
) -> None:
    """Write the output of ``tokenize`` to a new directory. Token IDs are shuffled only once, in packed form.

    Frequencies are computed over all documents. A block ends at the first document boundary where it holds at least
    ``block_ids`` tokens. Rows with the same ``doc_id`` are all written, ordered by ``ids``; a null ``doc_id`` sorts
    last. Empty input produces no blocks.
    """
    spark = tokens_df.sparkSession
    id_dtype = get_id_dtype(vocabulary_size)
    with ScratchSpace(spark) as scratch:
        tokens_df = scratch.keep(tokens_df.select("doc_id", "ids"))
        frequencies = rans.normalize_frequencies(_count_ids(tokens_df, vocabulary_size))

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            coder = rans.RansCoder(frequencies)
            for part, block_number, doc_ids, packed_docs in _group_into_blocks(
                batches, block_ids * id_dtype.itemsize
            ):
                ids = np.frombuffer(b"".join(packed_docs), id_dtype)
                columns = {
                    "part": pa.array([part], pa.int32()),
                    "number": pa.array([block_number], pa.int32()),
                    "n_ids": [len(ids)],
                    "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                    "lengths": [[len(doc) // id_dtype.itemsize for doc in packed_docs]],
                    "block": [coder.encode(ids)],
                }
                yield pa.record_batch(columns)

        partitioned_df = tokens_df.withColumn(
            "part", assign_range_bucket(tokens_df, "doc_id")
        ).repartition("part")
        blocks_df = partitioned_df.sortWithinPartitions(
            "part", "doc_id", "ids"
        ).mapInArrow(encode, _BLOCKS_SCHEMA)
        # These rows are large, and by default Parquet buffers 100 rows before its first size check.
        writer = blocks_df.write.option("parquet.page.size.row.check.min", 1).option(
            "parquet.block.size", 1 << 24
        )
        writer.option("parquet.enable.dictionary", False).parquet(
            files.join(path, "blocks"), compression="none"
        )

    sizes_df = _read_blocks(spark, path).select("part", "number", "n_ids")
    with_prefix_sum(
        sizes_df, "start", col("n_ids"), col("part"), ["number"]
    ).write.parquet(files.join(path, "index"))
    files.create_json(
        spark, files.join(path, "table.json"), {"frequencies": frequencies.tolist()}
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``) and ``ids`` packed as little-endian uint32.

    Blocks are decoded and verified in parallel; a corrupt block fails the job.
    """
    frequencies = _frequencies(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = rans.RansCoder(frequencies)
        for batch in batches:
            for block_start, doc_ids, lengths, block in zip(*batch.columns):
                ids, ends = coder.decode(block.as_py()).astype("<u4"), np.cumsum(
                    lengths.values.to_numpy()
                )
                if ends[-1] != len(ids):
                    raise rans.CorruptBlockError(
                        "the documents' lengths do not add up to the block"
                    )
                packed_docs = pa.array(
                    [doc.tobytes() for doc in np.split(ids, ends[:-1])], pa.binary()
                )
                starts = block_start.as_py() + ends - lengths.values.to_numpy()
                yield pa.record_batch(
                    {"doc_id": doc_ids.values, "start": starts, "ids": packed_docs}
                )

    blocks_df = _read_blocks(spark, path).join(
        _read_index(spark, path), ["part", "number"]
    )
    encoded_df = blocks_df.select("start", "doc_ids", "lengths", "block")
    return encoded_df.mapInArrow(decode, "doc_id long, start long, ids binary")


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token IDs at global offsets ``[start, stop)``, returning one row of ``start`` and ``ids`` per block.

    The index is used to prune parts, and decoding begins at the last checkpoint at or before ``start``.
    """
    frequencies = _frequencies(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = rans.RansCoder(frequencies)
        for batch in batches:
            for block_start, block in zip(batch["start"].to_pylist(), batch["block"]):
                ids = coder.decode(
                    block.as_py(), max(start - block_start, 0), stop - block_start
                ).astype(np.int64)
                yield pa.record_batch(
                    {
                        "start": [max(start, block_start)],
                        "ids": to_list_array(ids, [len(ids)]),
                    }
                )

    overlapping_df = _read_index(spark, path).filter(
        (col("start") < stop) & (col("start") + col("n_ids") > start)
    )
    blocks_df = _read_blocks(spark, path).filter(
        col("part").between(*overlapping_df.agg(F.min("part"), F.max("part")).first())
    )
    encoded_df = blocks_df.join(overlapping_df, ["part", "number"]).select(
        "start", "block"
    )
    return encoded_df.mapInArrow(decode, "start long, ids array<long>")


def _count_ids(tokens_df: DataFrame, vocabulary_size: int) -> np.ndarray:
    id_dtype = get_id_dtype(vocabulary_size)

    def count_partition_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), id_dtype)
            for start in range(0, len(ids), _IDS_PER_BATCH):
                counts += np.bincount(
                    ids[start : start + _IDS_PER_BATCH], minlength=vocabulary_size
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = tokens_df.select("ids").mapInArrow(
        count_partition_ids, "id long, count long"
    )
    totals = (
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _group_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[int, int, list, list]]:
    """Group sorted rows into blocks, yielding (part, block number within the part, document IDs, packed token IDs)."""
    part = None
    block_number = 0
    doc_ids = []
    packed_docs = []
    num_bytes = 0
    for batch in batches:
        for row_part, doc_id, ids in zip(
            batch["part"].to_pylist(), batch["doc_id"].to_pylist(), batch["ids"]
        ):
            if doc_ids and (row_part != part or num_bytes >= block_bytes):
                yield part, block_number, doc_ids, packed_docs
                block_number = block_number + 1 if row_part == part else 0
                doc_ids = []
                packed_docs = []
                num_bytes = 0
            part = row_part
            doc_ids.append(doc_id)
            packed_docs.append(ids.as_py())
            num_bytes += len(packed_docs[-1])
    if doc_ids:
        yield part, block_number, doc_ids, packed_docs


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(files.join(path, "blocks"))


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(files.join(path, "index"))


def _frequencies(spark: SparkSession, path: str) -> np.ndarray:
    return np.array(
        files.read_json(spark, files.join(path, "table.json"))["frequencies"], np.uint32
    )
