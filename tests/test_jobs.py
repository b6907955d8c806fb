"""Tests for batch job output and idempotency."""

import hashlib
import uuid
from datetime import datetime
from decimal import Decimal

import pytest

from tests.helpers.results import (
    assert_same_rows,
    collect_sorted_rows,
    run_duckdb_query,
)
from tests.helpers.tables import (
    MESSAGE_LOG_TABLE,
    make_dataframe,
    make_message,
    make_raw_message,
    read_shop,
    uid,
    write_shop,
)
from tillworks.kpis import sql as kpis_sql
from tillworks.plans import kpi_jobs, loads, quality_job, sales_export, sql
from tillworks.quality import sql as quality_sql
from tillworks.sources.store import Store
from tillworks.sources.tables import TableFolder
from tillworks.streaming import topics
from tillworks.streaming.logged_tables import FolderWithLog


def test_kpi_outputs_are_overwritten_by_latest_run(
    spark, tmp_path, sample_folder, odd_folder
):
    for folder in (sample_folder, odd_folder):
        kpi_jobs.run_periods(
            spark,
            list(kpi_jobs.KPIS_BY_RUN_TYPE),
            TableFolder(spark, folder),
            str(tmp_path),
        )

    output_dirs = list(tmp_path.glob("*_kpis/*"))
    assert len(output_dirs) == 13
    for folder in output_dirs:
        query = getattr(
            kpis_sql, folder.name.replace("aov", "average_order_value").upper()
        )
        columns, expected = run_duckdb_query(odd_folder, query)
        output_df = spark.read.parquet(str(folder))
        assert output_df.columns == columns
        assert_same_rows(output_df.collect(), expected)


def test_failed_kpi_is_reported_without_blocking_other_kpis(spark, tmp_path):
    source = TableFolder(spark, tmp_path / "source")
    source.overwrite(
        "shop_orders",
        make_dataframe(spark, "shop_orders", [{"order_id": "o", "user_id": "u"}]),
    )
    results = kpi_jobs.run_kpis(spark, "monthly", source, str(tmp_path / "out"))
    assert collect_sorted_rows(results["churn_rate"].read(spark)) == [(100.0, 100.0)]
    assert "product_views" in str(results["conversion_funnel"].error)
    with pytest.raises(kpi_jobs.KpiFailedError):
        results["conversion_funnel"].read(spark)


def test_unknown_run_type_raises_before_writing_output(spark, tmp_path, odd_folder):
    with pytest.raises(ValueError, match="hourly"):
        kpi_jobs.run_periods(
            spark, ["daily", "hourly"], TableFolder(spark, odd_folder), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_sales_export_overwrites_all_existing_partitions(
    spark, tmp_path, odd_folder, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    order_items = [
        {
            "quantity": 2,
            "unit_price": Decimal(3),
            "created_at": datetime(2022, 7, 31, 23, 30),
        },
        {"quantity": 1},
    ]
    for folder in (odd_folder, write_shop(tmp_path / "shop", order_items=order_items)):
        sales_export.export_monthly_sales(
            spark, TableFolder(spark, folder), str(tmp_path), "exports"
        )

    totals_df = sales_export.compute_monthly_totals(
        spark.table("exports.monthly_sales")
    )
    assert collect_sorted_rows(totals_df) == [
        (2022, 7, 1, 2, 6),
        (None, None, 1, 1, None),
    ]
    assert (tmp_path / "monthly_sales" / "year=2022" / "month=7").is_dir()
    assert len(list(tmp_path.glob("monthly_sales/year=*"))) == 2


def test_product_load_continues_after_rejections_and_is_idempotent(spark, tmp_path):
    records = [
        make_message(topics.PRODUCTS, 1, 1, sku="A", category_id=uid(9)),
        make_message(topics.PRODUCT_CATEGORIES, 2, 9, name="New"),
        make_message(topics.PRODUCTS, 3, 2, sku="A", category_id=uid(9), price=4),
        make_message(topics.PRODUCTS, 4, 1, sku="A"),
        make_message(topics.PRODUCTS, 5, 1, sku="B"),
    ]
    store = Store(spark, tmp_path)
    for _ in range(2):
        version = loads.load_records(
            store,
            make_dataframe(spark, MESSAGE_LOG_TABLE, records),
            [topics.PRODUCT_CATEGORIES, topics.PRODUCTS],
        )
    assert collect_sorted_rows(version.table("products"), "product_id", "sku") == [
        (uid(1), "B"),
        (uid(2), "A"),
    ]
    assert collect_sorted_rows(
        version.quarantine("products"), "arrival_no", "reason"
    ) == [(1, "missing_parent"), (4, "key_clash")]
    assert collect_sorted_rows(spark.read.parquet(store.report_folder("products"))) == [
        ("New", 1, 4.0, None)
    ]


def test_plaintext_password_is_not_written(spark, tmp_path):
    # The password and email address are dummy test values.
    password = " made-up pässword "
    valid_message = make_message(
        topics.USERS, 1, 1, email="someone@shop.example", password=password
    )
    duplicate_message = make_message(
        topics.USERS, 2, 2, email="someone@shop.example", password=password
    )
    truncated_message = make_raw_message(topics.USERS, 3, valid_message["payload"][:-1])
    version = loads.load_records(
        Store(spark, tmp_path),
        make_dataframe(
            spark,
            MESSAGE_LOG_TABLE,
            [valid_message, duplicate_message, truncated_message],
        ),
        [topics.USERS],
    )

    assert collect_sorted_rows(version.table("shop_users"), "password_hash") == [
        (hashlib.sha256(password.encode()).hexdigest(),)
    ]
    assert collect_sorted_rows(version.quarantine("users"), "reason", "payload") == [
        ("key_clash", None),
        ("not_object", None),
    ]
    for path in tmp_path.rglob("*.parquet"):
        assert "made-up" not in str(spark.read.parquet(str(path)).collect())


def test_demographics_backfill_assigns_unique_ids_and_is_idempotent(
    spark, tmp_path, odd_folder
):
    users = read_shop(odd_folder)["shop_users"]
    store = Store(spark, tmp_path, odd_folder)
    load_time = datetime(2024, 3, 10, 2, 30)
    records = collect_sorted_rows(loads.backfill_demographics(store, load_time))

    assert [record[0] for record in records] == [
        user["user_id"] for user in users if user["demographics"] is None
    ]
    assert len({record[1] for record in records}) == len(records) > 0
    assert all(str(uuid.UUID(record[1], version=4)) == record[1] for record in records)
    assert {record[2:] for record in records} == {(load_time, load_time)}
    assert (
        collect_sorted_rows(loads.backfill_demographics(store, datetime(2025, 1, 1)))
        == records
    )
    assert store.current().table("user_demographics").count() == len(users)


def test_quality_findings_are_overwritten_by_latest_run(
    spark, tmp_path, sample_folder, odd_folder
):
    for folder in (sample_folder, odd_folder):
        counts_df = quality_job.run_checks(
            spark, FolderWithLog(spark, folder), str(tmp_path), ["time_order"]
        )
    _, expected = run_duckdb_query(odd_folder, quality_sql.CHECK_TIME_ORDER)
    assert collect_sorted_rows(counts_df) == [("time_order", len(expected))]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/time_order").collect(), expected)
