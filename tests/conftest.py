"""Shared fixtures: a local Spark session and the test datasets."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from tests.helpers.odd_shop import generate_edge_case_shop
from tests.helpers.tables import uid, write_shop
from tillworks.operators import joins
from tillworks.session import build_session
from tillworks.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_folder(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("odd"), **generate_edge_case_shop(seed=1))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path):
    """Return a store seeded with one user and one product."""
    seed_folder = write_shop(
        tmp_path / "stored",
        shop_users=[{"user_id": uid(0)}],
        products=[{"product_id": uid(0)}],
    )
    return Store(spark, tmp_path / "store", seed_folder)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-table code paths on small inputs: no auto-broadcast, no partition coalescing, salted hot keys."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
