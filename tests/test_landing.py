"""Tests for ordered, exactly-once ingestion of broker records. All test data, including the password, is synthetic."""

from datetime import UTC, datetime

import pytest

from tests.helpers.results import (
    assert_same_rows,
    collect_sorted_rows,
    run_duckdb_query,
)
from tillworks.operators.frames import literal_rows
from tillworks.sources.message_log import read_log, stream_files
from tillworks.streaming import landing, queries, sql


def make_timestamp(minute):
    return datetime(2024, 3, 10, 2, minute)


def test_landed_sample_matches_reference_sql(spark, sample_folder):
    create_view_sql = (
        f"CREATE VIEW broker_records AS FROM '{sample_folder}/broker_records.parquet'"
    )
    columns, expected = run_duckdb_query(
        sample_folder, f"{create_view_sql}; {sql.LANDED_LOG}"
    )
    log_df = queries.land_broker_records(spark, sample_folder)
    assert log_df.columns == columns
    assert_same_rows(log_df.collect(), expected)


def test_landing_deduplicates_recovers_from_crash_and_omits_passwords(spark, tmp_path):
    def ingest_records(*records):
        literal_rows(spark, records, landing.RECORD_COLUMNS).write.mode(
            "append"
        ).parquet(f"{tmp_path}/broker")
        stream_df = stream_files(spark, f"{tmp_path}/broker", landing.RECORD_COLUMNS)
        landing.land_records(
            stream_df, ["carts"], f"{tmp_path}/out/log", f"{tmp_path}/out/progress"
        ).awaitTermination()
        return collect_sorted_rows(
            read_log(spark, f"{tmp_path}/out/log"), "arrival_no", "payload"
        )

    first_batch = [
        (1, 0, "carts", 0, 7, make_timestamp(9), b"\xef\xbb\xbf{}"),
        (2, 0, "carts", 0, 8, make_timestamp(1), b"\xff"),
    ]
    first_batch += [
        (3, 0, "carts", 1, 2**40, make_timestamp(5), b""),
        (4, 0, "users", 0, 1, make_timestamp(0), b"hunter2"),
    ]
    expected = [(1, ""), (2, "\ufeff{}"), (3, None)]
    assert ingest_records(*first_batch, *first_batch) == expected

    # Simulate a crash after the batch is written but before the checkpoint is committed.
    for commit_file in (tmp_path / "out/progress/commits").iterdir():
        commit_file.unlink()
    assert ingest_records() == expected
    assert ingest_records(
        (5, 1, "carts", 0, 8, make_timestamp(1), b"again"),
        (6, 1, "carts", 0, 6, make_timestamp(0), b"new"),
    ) == [*expected, (4, "new")]
    assert not any(
        b"hunter2" in path.read_bytes()
        for path in (tmp_path / "out").rglob("*")
        if path.is_file()
    )


@pytest.mark.parametrize(
    "rows",
    [[], [("carts", 2, 99, make_timestamp(30).replace(tzinfo=UTC), "é".encode())]],
)
def test_kafka_timestamps_are_independent_of_session_time_zone(spark, tmp_path, rows):
    records_df = literal_rows(
        spark,
        rows,
        "topic string, partition int, offset bigint, timestamp timestamp, value binary",
    )
    records_df.write.parquet(f"{tmp_path}/broker")
    stream_df = landing.from_kafka(
        stream_files(spark, f"{tmp_path}/broker", records_df.schema)
    )
    landing.land_records(
        stream_df, ["carts"], f"{tmp_path}/log", f"{tmp_path}/progress"
    ).awaitTermination()
    assert collect_sorted_rows(landing.read_landed(spark, f"{tmp_path}/log")) == [
        (1, "carts", make_timestamp(30), "é", 2, 99)
    ] * len(rows)
