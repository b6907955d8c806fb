"""Shard assignment is a deterministic permutation of the rows."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    documents,
    keeps_extra_columns,
    generate_text,
    read_sample_table,
)
from tillworks.llm import queries
from tillworks.llm.sharding import Permutation, assign_shards, write_shards


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 64, 65, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    positions = Permutation(size, seed=7).positions(np.arange(size))
    assert (
        sorted(positions)
        == Permutation(size, seed=7).numbers(positions).tolist()
        == list(range(size))
    )


def test_permutation_is_uncorrelated_and_supports_large_sizes():
    row_numbers = np.arange(10_000)
    first, second = (
        Permutation(10_000, seed).positions(row_numbers) for seed in (0, 1)
    )
    assert (
        np.abs(
            np.corrcoef([row_numbers, first, np.roll(first, 1), second]) - np.eye(4)
        ).max()
        < 0.05
    )
    large_permutation = Permutation(10**18)
    assert (
        large_permutation.numbers(large_permutation.positions(row_numbers))
        == row_numbers
    ).all()
    with pytest.raises(ValueError):
        Permutation(5).positions([5])


def test_shard_and_slot_are_derived_from_row_number(spark, sample_folder):
    docs = sorted(
        read_sample_table(sample_folder, "documents"), key=lambda doc: doc["doc_id"]
    )
    texts = [doc["text"].encode() for doc in docs]
    positions = Permutation(len(texts)).positions(np.arange(len(texts)))
    expected = [
        (len(text) + 8, zlib.crc32(text), "rows", n % 24, n // 24, None)
        for text, n in zip(texts, positions)
    ]
    assert [
        tuple(row)[1:]
        for row in sorted(queries.shuffled_shards(spark, sample_folder).collect())
    ] == expected


def test_edge_case_rows_get_same_slots_regardless_of_input_order(spark, tmp_path):
    rows = (
        [(None, f"no id {n}") for n in range(9)]
        + [(7, f"reused id {n}") for n in range(9)]
        + [(8, "twice")] * 2
    )
    rows += [
        (-(2**63), None, None, None),
        (2**63 - 1, ""),
        (0, generate_text(0, 50_000)),
    ]
    input_dfs = documents(spark, rows), documents(spark, rows[::-1], partitions=5)
    sharded_df, reversed_df = (
        assign_shards(df.selectExpr("*", "'old' AS Slot"), shards=4) for df in input_dfs
    )
    assignments, reversed_assignments = (
        {(row.slot, row.shard): row for row in df.collect()}
        for df in (sharded_df, reversed_df)
    )
    assert sorted(assignments) == [divmod(position, 4) for position in range(len(rows))]
    assert assignments == reversed_assignments and keeps_extra_columns(
        assignments[0, 0]
    )

    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=4)
    written = pq.read_table(tmp_path / "shards/shard=1/part=1")
    assert written["text"].to_pylist() == [assignments[slot, 1].text for slot in (4, 5)]


def test_empty_input_returns_no_assignments(spark):
    assert assign_shards(documents(spark, []), shards=3).collect() == []
