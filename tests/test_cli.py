"""End-to-end tests of typical CLI workflows."""

import pytest

from tests.helpers.results import collect_sorted_rows
from tests.helpers.tables import append_messages, make_message, make_raw_message, uid
from tillworks.cli import main
from tillworks.streaming.topics import CARTS, SESSIONS, USERS


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command with ``@`` replaced by ``tmp_path``, check its exit status and return its stdout."""

    def run_command(command_line, status=0):
        assert (
            main(
                [arg.replace("@", str(tmp_path)) for arg in command_line.split()], spark
            )
            == status
        )
        return capsys.readouterr().out

    return run_command


def test_pipeline_from_ingestion_to_reconciled_snapshot(spark, tmp_path, run):
    append_messages(
        tmp_path / "log",
        [
            make_message(USERS, 1, 0),
            make_message(CARTS, 2, 1),
            make_message(SESSIONS, 3, 0),
        ],
    )
    assert "total_users" in run(
        "load --log @/log --store @/store --progress @/loaded --topics users"
    )
    run("backfill --store @/store")
    run(
        "consume --log @/log --store @/store --progress @/progress --topics sessions carts --constraints"
    )
    run("replay --store @/store --topics carts")
    run("compact --store @/store --topics carts --results cart_status")
    assert "carts" in run("status --log @/log --store @/store")

    assert "verdict=absent" in run(
        "reconcile --source store:@/store --target @/snapshot", status=1
    )
    run("migrate --source store:@/store --target @/snapshot")
    run("reconcile --source store:@/store --target @/snapshot")
    run("register --source @/snapshot --database snapshot")
    assert collect_sorted_rows(spark.table("snapshot.carts"), "cart_id") == [(uid(1),)]
    assert collect_sorted_rows(
        spark.table("snapshot.user_demographics"), "user_id"
    ) == [(uid(0),)]

    run("publish --source @/snapshot --topics carts --output @/topics")
    assert spark.read.text(f"{tmp_path}/topics/carts").count() == 1


def test_reports(tmp_path, run, odd_folder):
    assert run(f"kpis weekly --source {odd_folder} --output @").count("written") == 3
    assert "item_count" in run(f"export --source {odd_folder} --output @")
    assert "durations" in run(
        f"check --source {odd_folder} --output @ --checks durations time_order"
    )


def test_failures_set_exit_status(tmp_path, run):
    assert "FAILED" in run("kpis monthly --source @/nowhere --output @", status=1)
    append_messages(tmp_path / "log", [make_raw_message(CARTS, 7, "{}")])
    stdout = run(
        "consume --log @/log --store @/store --progress @/progress --topics carts --on-error stop",
        status=1,
    )
    assert stdout == "carts stopped at 7: cart_id absent\n"
