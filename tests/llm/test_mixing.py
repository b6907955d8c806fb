"""Tests that source mixing meets its targets, both overall and in every prefix of the output."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import documents, keeps_extra_columns, read_sample_table
from tillworks.llm import mixing, queries
from tillworks.operators.frames import literal_rows


def compute_expected_targets(sizes, weights, total):
    targets = {}
    while remaining := [source for source in sizes if source not in targets]:
        scale = (total - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped_targets = {
            source: 2 * sizes[source]
            for source in remaining
            if scale * weights[source] > 2 * sizes[source]
        }
        targets |= capped_targets or {
            source: scale * weights[source] for source in remaining
        }
    return targets


def build_mix_plan(docs, weights, **settings):
    weights_df = literal_rows(
        docs.sparkSession, list(weights.items()), "source string, weight double"
    )
    return mixing.plan_mix(mixing.count_document_words(docs), weights_df, **settings)


def test_each_sample_source_meets_its_word_target(spark, sample_folder):
    docs = {doc["doc_id"]: doc for doc in read_sample_table(sample_folder, "documents")}
    word_counts = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"]))
        for doc_id, doc in docs.items()
    }
    sizes, sampled_counts = Counter(), Counter()
    for doc_id, doc in docs.items():
        sizes[doc["source"]] += word_counts[doc_id]
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = compute_expected_targets(sizes, weights, 1.5 * sizes.total())

    rows = queries.source_mix(spark, sample_folder).collect()
    assert {row.doc_id: row.size for row in rows} == word_counts and len(rows) == len(
        docs
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = row.target / row.source_size
        assert (
            np.floor(epochs) * row.size
            <= row.taken
            <= np.ceil(epochs) * row.size
            <= 2 * row.size
        )
        sampled_counts[row.source] += row.taken
    assert sampled_counts == pytest.approx(targets, abs=0.5)


def test_blocks_have_equal_size_and_every_prefix_matches_target_weights(spark):
    weights = {"hot": 3.0, "small": 1.0, None: 2.0}
    texts = {n: " ".join(f"{n}.{i}" for i in range(5 + n % 23)) for n in range(300)}
    docs = documents(
        spark,
        [
            (n, text, "en", ["hot", "hot", "small", None][n % 4])
            for n, text in texts.items()
        ],
    )
    blocks = sorted(
        mixing.build_mixed_blocks(
            docs, build_mix_plan(docs, weights, block_words=8)
        ).collect()
    )

    assert [block.slot for block in blocks] == list(range(len(blocks)))
    words_by_block = [" ".join(block.texts).split() for block in blocks]
    assert sum(len(words) != 8 for words in words_by_block) <= len(weights)
    assert (
        max(Counter(word for words in words_by_block for word in words).values()) == 2
    )
    for source, weight in weights.items():
        cumulative_counts = np.cumsum([block.source == source for block in blocks])
        assert (
            np.abs(cumulative_counts - np.arange(1, len(blocks) + 1) * weight / 6).max()
            < 4
        )


def test_document_sampling_handles_edge_cases_regardless_of_input_order(spark):
    rows = [(n, "one two three", "en", "half") for n in range(20)] + [
        (30, "word " * 50_000, None, "unweighted")
    ]
    rows += [
        (40, None, "en", "blank"),
        (41, "", "en", "twice"),
        (None, "no id", "en", "twice"),
    ]
    rows += [(42, "repeated row", "en", "twice")] * 2

    def run_mix(input_rows):
        docs = documents(spark, input_rows)
        mix_plan = build_mix_plan(
            docs,
            {"half": 1.0, "twice": 9.0, "blank": 1.0, "absent": 1.0},
            total_share=42 / 50_066,
        )
        return sorted(mixing.sample_documents(docs, mix_plan).collect(), key=str)

    result = run_mix(rows)
    copies = Counter(row.doc_id for row in result)
    assert (
        (copies.pop(42), copies.pop(None)) == (4, 2)
        and copies.total() == len(copies) == 10
        and max(copies) < 20
    )
    assert result == run_mix(rows[::-1]) and keeps_extra_columns(result[0])


@pytest.mark.parametrize("slots", [1, 2, 6, 1000, 30030])
def test_golden_ratio_stride_visits_each_slot_once(slots):
    assert sorted(
        np.arange(slots) * mixing.compute_golden_ratio_stride(slots) % slots
    ) == list(range(slots))


def test_empty_input_returns_empty_mix(spark):
    assert (
        mixing.count_sampled_words(
            queries.plan_standard_mix(documents(spark, []))
        ).collect()
        == []
    )
