"""Tests for the skew-resistant operators against brute-force reference implementations."""

import random
from collections import Counter
from itertools import accumulate, combinations, product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.helpers.results import assert_same_rows, collect_sorted_rows
from tillworks.operators import admission, paging
from tillworks.operators.components import connected_components
from tillworks.operators.cooccurrence import find_frequent_pairs
from tillworks.operators.frames import literal_rows
from tillworks.operators.joins import many_to_many_join, skew_join
from tillworks.operators.ordering import with_row_number, with_running_total
from tillworks.sources.scratch import ScratchSpace


@pytest.fixture
def scratch(spark):
    with ScratchSpace(spark) as scratch_space:
        yield scratch_space


def get_max_partition_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN 99 WHEN 2 THEN NULL ELSE id % 37 END AS key"
    left_df = spark.range(400).selectExpr("id", key_expr)
    right_df = spark.range(40).selectExpr("nullif(id % 20, 0) AS key", "id AS partner")
    joined_df = skew_join(left_df, right_df, "key", how)
    assert joined_df.columns == left_df.join(right_df, "key", how).columns
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large, hot_key):
    left_df = spark.range(20_000).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    right_df = spark.range(20_000).selectExpr("id AS key")
    assert get_max_partition_share(left_df.join(right_df, "key", "left")) > 0.5
    assert get_max_partition_share(skew_join(left_df, right_df, "key", "left")) < 0.2


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_matches_plain_join_with_skew_on_both_sides(
    spark, as_if_large, how
):
    left_df = spark.range(90).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN nullif(id, 4) ELSE 99 END AS key"
    )
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN 10 WHEN 2 THEN NULL ELSE id END AS key"
    )
    right_df = spark.range(48).selectExpr(key_expr, "id AS partner")
    assert collect_sorted_rows(
        many_to_many_join(left_df, right_df, "key", how)
    ) == collect_sorted_rows(left_df.join(right_df, "key", how))


def test_many_to_many_join_distributes_right_side_hot_key(spark, as_if_large):
    right_df = spark.range(20_000).selectExpr("id", "if(id % 2 = 0, 7, id) AS key")
    assert (
        get_max_partition_share(
            many_to_many_join(spark.range(20_000).toDF("key"), right_df, "key", "left")
        )
        < 0.2
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="join type"):
        skew_join(spark.range(1), spark.range(1), "id", "full")


def test_row_numbers_and_running_totals_continue_across_partitions(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice(["hot", "hot", None, f"g{n % 9}"]),
            rng.choice([None, -5, 1, 1, 8]),
        )
        for n in range(900)
    ]
    df = literal_rows(spark, rows, "id int, team string, amount int")

    expected_row_numbers, expected_totals = [], []
    for team in {row[1] for row in rows}:
        team_rows = [row for row in rows if row[1] == team]
        ranked_rows = sorted(
            team_rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[0])
        )
        expected_row_numbers += [
            (row[0], row_number) for row_number, row in enumerate(ranked_rows, start=1)
        ]
        expected_totals += zip(
            (row[0] for row in team_rows), accumulate(row[2] or 0 for row in team_rows)
        )

    assert_same_rows(
        collect_sorted_rows(
            with_row_number(df, "n", [desc("amount"), "id"], ["team"]), "id", "n"
        ),
        expected_row_numbers,
    )
    assert_same_rows(
        collect_sorted_rows(
            with_running_total(df, "n", "amount", ["id"], ["team"]), "id", "n"
        ),
        expected_totals,
    )
    assert collect_sorted_rows(with_row_number(df, "n", [desc("id")]), "id", "n") == [
        (n, 900 - n) for n in range(900)
    ]


@pytest.mark.parametrize("top_k_rows", [paging.TOP_K_ROWS, 0], ids=["top-k", "sorted"])
@pytest.mark.parametrize(
    ("limit", "offset"), [(4, 0), (12, 3), (2, 9), (10, 30), (5, 35), (0, 0)]
)
def test_pair_page_matches_slice_of_sorted_cross_join(
    spark, monkeypatch, top_k_rows, limit, offset
):
    monkeypatch.setattr(paging, "TOP_K_ROWS", top_k_rows)
    left_keys = ["b", "é", "a", "Z", "", "c", "😀"]
    right_keys = ["3", "1", "20", "2", "0"]
    left_df = literal_rows(spark, list(zip(left_keys)), "l string")
    right_df = literal_rows(spark, list(zip(right_keys)), "r string")
    all_pairs = [
        (n, *pair, 35)
        for n, pair in enumerate(sorted(product(left_keys, right_keys)), start=1)
    ]
    assert (
        collect_sorted_rows(
            paging.pair_page(left_df, "l", right_df, "r", limit, offset)
        )
        == all_pairs[offset : offset + limit]
    )


def test_pair_page_supports_offsets_in_the_billions(spark):
    left_df = spark.range(60_000).toDF("l")
    right_df = spark.range(50_000).toDF("r")
    page_df = paging.pair_page(
        left_df, "l", right_df, "r", limit=2, offset=2_499_999_999
    )
    assert collect_sorted_rows(page_df) == [
        (2_500_000_000, 49_999, 49_999, 3 * 10**9),
        (2_500_000_001, 50_000, 0, 3 * 10**9),
    ]


@pytest.mark.parametrize("small_basket", [0, 6, 100])
def test_frequent_pairs_are_independent_of_basket_size_threshold(
    spark, scratch, small_basket
):
    rng = random.Random(3)
    baskets = [{0, *rng.sample(range(60), rng.choice([1, 2, 3, 8]))} for _ in range(40)]
    baskets += [set(range(30, 90)), set(range(80, 120)), *[set(range(200, 212))] * 5]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_frequent_pairs(
        literal_rows(spark, rows, "basket int, item int"), scratch, small_basket
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 2
    )


def test_frequent_pairs_avoid_row_explosion_for_large_baskets(spark, scratch):
    """Enumerating every pair in these baskets would produce ten billion rows."""
    large_baskets_df = spark.range(200_000).selectExpr(
        "id div 100000 AS basket", "id - 3 * (id div 100000) AS item"
    )
    small_basket_df = spark.range(2).selectExpr("7L AS basket", "id AS item")
    assert collect_sorted_rows(
        find_frequent_pairs(large_baskets_df.union(small_basket_df), scratch)
    ) == [
        (0, 1, 2),
        *((a, b, 2) for a, b in combinations(range(99_997, 100_000), 2)),
    ]


def assert_rejections_match_reference(spark, candidates):
    """Assert that constraint violations match a sequential reference implementation.

    Each candidate is a tuple of (row ID, unique key, parent ID); the last two may be ``None``.
    """
    existing_keys, key_refs, expected = {"id stored"}, [], []
    for sequence_no, (row_id, unique_key, parent_id) in enumerate(candidates):
        key_specs = [
            ("id", row_id, True),
            ("key", unique_key, True),
            ("id", parent_id, False),
        ]
        row_refs = [
            (sequence_no, f"{key_type} {value}", is_claim)
            for key_type, value, is_claim in key_specs
            if value is not None
        ]
        violations = [ref for ref in row_refs if (ref[1] in existing_keys) == ref[2]]
        existing_keys |= (
            set() if violations else {key for _, key, is_claim in row_refs if is_claim}
        )
        key_refs += row_refs
        expected += violations
    key_refs_df = literal_rows(
        spark, key_refs, "turn bigint, key string, is_claim boolean"
    )
    with ScratchSpace(spark) as scratch:
        violations_df = admission.violations(
            key_refs_df.withColumn("is_held", col("key") == "id stored"), scratch
        )
        assert collect_sorted_rows(violations_df, "turn", "key", "is_claim") == sorted(
            expected
        )


def test_admission_handles_high_key_contention(spark, as_if_large):
    rng = random.Random(4)
    key_pool = [*map(str, range(80)), *["hot"] * 40]
    parent_ids = [*key_pool, *[None, "stored", "absent"] * 60]
    candidates = [
        (
            rng.choice(key_pool),
            rng.choice([*key_pool, *[None] * 10]),
            rng.choice(parent_ids),
        )
        for _ in range(400)
    ]
    assert_rejections_match_reference(spark, candidates)


def test_admission_handles_long_conflict_chain(spark, monkeypatch):
    monkeypatch.setattr(admission, "SEQUENTIAL_ROWS", 12_001)
    assert_rejections_match_reference(
        spark, [(str((n + 1) // 2), str(n // 2), None) for n in range(20_000)]
    )


def test_independent_conflict_chains_are_resolved_in_parallel(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    original_decide = admission._decide_in_sequence
    max_partition_shares = []

    def spy_decide_in_sequence(candidates, chains):
        max_partition_shares.append(
            get_max_partition_share(original_decide(candidates, chains))
        )
        return original_decide(candidates, chains)

    monkeypatch.setattr(admission, "_decide_in_sequence", spy_decide_in_sequence)
    candidate_rows = [
        (f"{chain_id} {(n + 1) // 2}", f"{chain_id} {n // 2}", None)
        for n in range(40)
        for chain_id in range(100)
    ]
    assert_rejections_match_reference(spark, candidate_rows)
    assert len(max_partition_shares) == 1 and max_partition_shares[0] < 0.3


def test_path_and_star_graphs_each_form_one_connected_component(spark, scratch):
    path_nodes = random.Random(0).sample(range(12), 12)
    edges = [(max(pair), min(pair)) for pair in zip(path_nodes, path_nodes[1:])] + [
        (999, leaf) for leaf in range(100, 200)
    ]
    roots = connected_components(
        literal_rows(spark, edges, "node long, root long"), scratch
    ).collect()
    assert dict(roots) == dict.fromkeys(range(1, 12), 0) | dict.fromkeys(
        [*range(101, 200), 999], 100
    )


def test_pair_total_beyond_64_bits_is_exact_and_raises_on_bigint_cast(
    spark, monkeypatch
):
    left_df = spark.range(3).toDF("a")
    right_df = spark.range(3).toDF("b")
    with monkeypatch.context() as patch:
        # Mock the row counts of both sides, since a test cannot create that many rows.
        patch.setattr(type(left_df), "first", lambda _: (2**40 + 1, 2**40))
        page_df = paging.pair_page(left_df, "a", right_df, "b", limit=1)
    assert collect_sorted_rows(page_df) == [(1, 0, 0, 2**80 + 2**40)]
    with pytest.raises(PySparkException, match="do not fit a bigint"):
        paging.with_bigint_total(page_df).collect()
