"""Exact co-occurrence counts for item pairs that share at least two baskets, for baskets of any size.

Enumerating a basket's pairs is quadratic in its size, and nearly all pairs in a very large basket occur
nowhere else. Only small baskets are therefore fully enumerated. Large baskets emit just the candidate pairs
that could occur again, found by traversing from each item in the cheaper direction, as in Chiba and
Nishizeki's four-cycle listing algorithm (SIAM J. Comput. 14, 1985).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    posexplode,
    size,
    sort_array,
    when,
)

from tillworks.operators.joins import get_shuffle_partitions, skew_join
from tillworks.sources.scratch import ScratchSpace

MAX_SMALL_BASKET_SIZE = 100


def find_frequent_pairs(
    basket_items: DataFrame,
    scratch: ScratchSpace,
    max_small_basket_size: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return ``(item_a, item_b, shared)`` for pairs that share at least two baskets, with ``item_a < item_b``.

    ``basket_items`` must hold distinct, non-null ``(basket, item)`` rows and is scanned several times.
    ``max_small_basket_size`` only selects the algorithm for each basket; it does not affect the result.
    """
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = scratch.keep(
        basket_sizes.filter(col("size") > max_small_basket_size)
    )

    pairs = _generate_small_basket_pairs(
        skew_join(basket_items, large_baskets, "basket", "left_anti")
    )
    if not large_baskets.isEmpty():
        pairs = pairs.unionByName(
            _generate_large_basket_pairs(basket_items, large_baskets, scratch)
        )
    return (
        pairs.groupBy("item_a", "item_b")
        .agg(count("*").alias("shared"))
        .filter("shared >= 2")
    )


def _generate_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    exploded = baskets.select("items", posexplode("items").alias("position", "item_a"))
    later_items = F.slice("items", col("position") + 2, size("items"))
    return exploded.select("item_a", explode(later_items).alias("item_b"))


def _generate_large_basket_pairs(
    basket_items: DataFrame, large_baskets: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per large basket and candidate pair, covering at least all pairs found in another basket."""
    item_counts = (
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter("baskets >= 2")
    )
    candidates = scratch.keep(
        skew_join(skew_join(basket_items, large_baskets, "basket"), item_counts, "item")
    )

    # If an item's basket count is at least this basket's size, it is cheaper to pair it within the basket.
    is_common = col("baskets") >= col("size")
    common_item_pairs = _generate_pairs_within_groups(
        candidates, candidates.filter(is_common), ["basket"]
    )

    overlaps = scratch.keep(
        _find_basket_overlaps(candidates.filter(~is_common), basket_items, scratch)
    )
    rare_item_pairs = _generate_pairs_within_groups(
        overlaps, overlaps, ["basket", "other"]
    ).filter("item < partner")

    pairs = common_item_pairs.unionByName(rare_item_pairs).select(
        "basket",
        least("item", "partner").alias("item_a"),
        greatest("item", "partner").alias("item_b"),
    )
    return pairs.distinct().drop("basket")


def _find_basket_overlaps(
    candidates: DataFrame, basket_items: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return ``(basket, other, item)`` for overlaps of two or more items. Every pair in an overlap is frequent.

    If a basket's overlaps are so redundant that they would generate more pairs than their union,
    as with a recurring order, they are merged into a single group.
    """
    other_baskets = basket_items.select(col("basket").alias("other"), "item")
    shared = scratch.keep(
        skew_join(other_baskets, candidates.select("basket", "item"), "item").filter(
            "basket != other"
        )
    )
    overlap_sizes = (
        shared.groupBy("basket", "other")
        .agg(count("*").alias("width"))
        .filter("width >= 2")
    )
    overlaps = scratch.keep(skew_join(shared, overlap_sizes, ["basket", "other"]))

    should_merge = F.sum(col("width").cast("double")) > F.pow(count_distinct("item"), 2)
    merge_flags = overlaps.groupBy("basket").agg(should_merge.alias("merge"))
    group_key = when(col("merge"), col("basket")).otherwise(col("other"))
    return (
        skew_join(overlaps, merge_flags, "basket")
        .select("basket", group_key.alias("other"), "item")
        .distinct()
    )


def _generate_pairs_within_groups(
    items: DataFrame, other_items: DataFrame, keys: list[str]
) -> DataFrame:
    # Repartition explicitly: the join fans out heavily, so the input size must not determine the task count.
    left = items.select(*keys, "item").repartition(
        get_shuffle_partitions(items.sparkSession), *keys, "item"
    )
    pairs = skew_join(
        left, other_items.select(*keys, col("item").alias("partner")), keys
    )
    return pairs.filter("item != partner").select("basket", "item", "partner")
