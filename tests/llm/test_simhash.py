"""SimHash groups match a brute-force pairwise comparison of fingerprints."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    documents,
    keeps_extra_columns,
    generate_text,
    read_sample_table,
)
from tillworks.llm import queries, simhash
from tillworks.operators.frames import literal_rows


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints, radius):
    ids = np.array(list(fingerprints))
    bits = np.array(list(fingerprints.values()), np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= radius
    groups = ids
    while (
        (next_groups := np.where(adjacency, groups, ids.max()).min(axis=1)) != groups
    ).any():
        groups = next_groups
    return dict(zip(ids.tolist(), groups.tolist()))


def test_sample_groups_match_brute_force(spark, sample_folder):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"])
        for row in read_sample_table(sample_folder, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in brute_force_groups(fingerprints, 2).items()
    ]
    assert sorted(
        map(tuple, queries.simhash_groups(spark, sample_folder).collect())
    ) == sorted(expected)


@pytest.mark.parametrize(("radius", "tile_size"), [(2, 2), (3, 16)])
def test_groups_match_brute_force_with_small_tiles(spark, radius, tile_size):
    rng = random.Random(radius)
    fingerprints = {0: 0, 1: 2**64 - 1, 2: 2**63, 3: 2**64 - 4}
    while len(fingerprints) < 600:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 1))
        )
        fingerprints[len(fingerprints)] = (
            rng.getrandbits(64)
            if rng.random() < 0.3
            else rng.choice(fingerprints) ^ flip_mask
        )
    rows = [
        ({"doc_id": doc_id, "digest": 0}, bits - (bits >> 63 << 64))
        for doc_id, bits in fingerprints.items()
    ]
    df = literal_rows(spark, rows, "key struct<doc_id: long, digest: long>, bits long")

    groups_df = simhash.group_fingerprints(df, radius, tile_size).select(
        "key.doc_id", "component_id"
    )
    assert dict(groups_df.collect()) == brute_force_groups(fingerprints, radius)


def test_segment_count_grows_with_corpus_size():
    segment_widths = [
        simhash._choose_segment_widths(count, 2, simhash.TILE_SIZE)
        for count in (0, 10**6, 10**10)
    ]
    assert [sum(widths) for widths in segment_widths] == [64] * 3
    assert 1 == len(segment_widths[0]) < len(segment_widths[1]) < len(segment_widths[2])


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    long_text = generate_text(1, 70_000)
    rows = [
        (5, None),
        (6, ""),
        (7, " \n"),
        (9, long_text),
        (8, long_text.upper() + " end"),
        (3, "twice"),
        (3, "twice"),
    ]
    rows += [
        (None, "twice"),
        (None, "no id"),
        (None, "NO  ID"),
        (4, "É", None, None),
        (2, "é"),
    ]
    deduplicated = simhash.drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted((row.doc_id for row in deduplicated), key=str) == [
        2,
        3,
        4,
        5,
        8,
        None,
    ]
    assert all(map(keeps_extra_columns, deduplicated))


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
