"""End-to-end tests that each corpus pipeline stage processes the previous stage's output."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import documents, keeps_extra_columns, generate_text

BENCHMARK_ITEM = generate_text(1000, 25)


def run_pipeline(spark, folder, rows):
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        folder / "benchmark.parquet",
    )
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_only_clean_documents_are_mixed_and_sharded(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n), "en", "a" if n < 40 else None) for n in range(80)
    ]
    low_quality_rows = [
        (100, None, None, None),
        (101, ""),
        (102, "spam " * 50_000),
        (103, generate_text(103).replace(" ", " | ")),
    ]
    duplicate_rows = [
        clean_rows[0],
        (110, generate_text(1), "en", "a"),
        (111, generate_text(2).replace(" ", "  "), "en", "a"),
    ]
    rows = run_pipeline(
        spark,
        tmp_path,
        [
            *clean_rows,
            *low_quality_rows,
            *duplicate_rows,
            (120, f"{generate_text(120)} {BENCHMARK_ITEM}", "en", "a"),
        ],
    )

    assert Counter(row.doc_id for row in rows) == {
        n: 2 if n < 40 else 1 for n in range(80)
    }
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(position, 24) for position in range(120)
    ]
    assert all(
        row.text == generate_text(row.doc_id) and keeps_extra_columns(row)
        for row in rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []) == []
