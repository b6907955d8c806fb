"""Spark configuration for the corpus operator tests."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Use few shuffle partitions, but more than one so that no operator can rely on seeing all rows in one task."""
    configure("spark.sql.shuffle.partitions", 3)
