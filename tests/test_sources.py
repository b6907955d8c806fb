"""Tests for databases, the catalog and the shared scratch folder."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import call
from urllib.parse import urlparse

import pytest

from tests.helpers.results import collect_sorted_rows
from tests.helpers.tables import read_shop, write_shop
from tillworks.sources import catalog, files, scratch
from tillworks.sources.tables import TableFolder, filter_by_pattern


def test_reregistering_picks_up_new_rows_and_columns_without_modifying_files(
    spark, tmp_path
):
    folder = write_shop(tmp_path / "it's here", carts=[{"cart_id": "c"}])
    TableFolder(spark, folder).overwrite("extra", spark.range(2))
    assert catalog.register_folder(spark, folder, "crawled", "carts|extra") == [
        "carts",
        "extra",
    ]
    TableFolder(spark, folder).overwrite(
        "extra", spark.range(3).selectExpr("id", "nullif(id, 0) AS `odd name`")
    )
    catalog.register_folder(spark, folder, "crawled", "carts|extra")

    profile = catalog.profile_database(spark, "crawled").filter("table_name = 'extra'")
    assert collect_sorted_rows(profile) == [
        ("extra", "id", 1, "bigint", 3, 3),
        ("extra", "odd name", 2, "bigint", 3, 2),
    ]
    assert spark.table("crawled.carts").count() == len(read_shop(folder)["carts"]) == 1


def test_managed_table_is_never_replaced(spark, odd_folder):
    catalog.create_database(spark, "precious")
    spark.range(5).write.saveAsTable("precious.carts")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_folder(spark, odd_folder, "precious", "carts")
    assert spark.table("precious.carts").count() == 5


def test_scratch_space_uses_shared_folder_and_deletes_only_its_own_tables(spark):
    other_df = scratch.ScratchSpace(spark).keep(spark.range(3))
    with scratch.ScratchSpace(spark) as scratch_space:
        path = Path(urlparse(scratch_space.keep(spark.range(3)).inputFiles()[0]).path)
        assert path.exists() and path.is_relative_to(
            urlparse(scratch.get_shared_folder(spark)).path
        )
    assert not path.exists() and other_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)


def test_metadata_file_is_never_overwritten(spark, tmp_path):
    files.create_json(spark, f"{tmp_path}/a.json", {"n": 1})
    with pytest.raises(FileExistsError):
        files.create_json(spark, f"{tmp_path}/a.json", {"n": 2})
    assert files.read_json(spark, f"{tmp_path}/a.json") == {"n": 1}
    assert files.list_names(spark, str(tmp_path)) == ["a.json"]


def test_table_patterns():
    names = ["carts", "cart_items", "cartxitems", "order_items"]
    assert filter_by_pattern(names, "%") == names
    assert filter_by_pattern(names, "carts|%_items") == [
        "carts",
        "cart_items",
        "order_items",
    ]
