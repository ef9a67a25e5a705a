import os

import pytest
from pyspark.errors import ParseException

from starprep.sources.storage import (
    StorageRoot, adls2_root, blob_root, check_save_mode, dbfs_root, join_path, local_root, read_folder_if_present, read_table, write_table,
)


@pytest.mark.parametrize("prefix", ["landing/2024", "/landing/2024"])
def test_container_uri_takes_a_prefix_with_or_without_slash(prefix):
    root = adls2_root("transit", "raw", prefix)
    assert root.root == "abfss://raw@transit.dfs.core.windows.net/landing/2024"
    assert root.path("/taps/") == root.root + "/taps/"
    assert root.path("taps/") == root.root + "/taps/"


def test_roots_of_other_stores():
    assert {local_root().root, local_root("./").root} == {"./"}
    assert local_root("extracts/oslo").root == "extracts/oslo"
    assert dbfs_root().root == "dbfs:/FileStore"
    assert blob_root("transit", "raw").root == "wasbs://raw@transit.blob.core.windows.net"
    assert blob_root("transit", "raw", via_mount=True).root == "dbfs:///mnt/transit-raw"


def test_only_a_missing_folder_counts_as_absent(spark, tmp_dir):
    assert read_folder_if_present(spark, f"{tmp_dir}/nothing", "a INT") is None
    with pytest.raises(ParseException):
        read_folder_if_present(spark, tmp_dir, "a NOT_A_TYPE")


def test_join_rule_drops_one_slash_each_side():
    assert join_path("a//", "//b") == "a///b"
    assert StorageRoot("file:///data/", "/landing/transit/").path("/taps.parquet") == "file:///data/landing/transit/taps.parquet"


def test_credentials_stay_out_of_repr():
    root = adls2_root("acc", "cont", account_key="made-up-test-key")  # made up for the test
    assert "made-up-test-key" not in repr(root)
    assert root.settings == {"fs.azure.account.key.acc.dfs.core.windows.net": "made-up-test-key"}


def test_save_modes_round_trip(spark, tmp_dir, small_dir):
    nation = spark.read.parquet(os.path.join(small_dir, "nation.parquet"))
    root = StorageRoot(base=tmp_dir)
    write_table(nation, root, "nation", "overwrite")
    write_table(nation, root, "nation", "append")
    assert read_table(spark, root, "nation").count() == 50
    write_table(nation, root, "nation", "overwrite")
    write_table(nation, root, "nation", "ignore")
    assert read_table(spark, root, "nation").count() == 25
    for mode in ("error", "errorifexists", "default"):
        with pytest.raises(Exception):
            write_table(nation, root, "nation", mode)
    assert read_table(spark, root, "nation").count() == 25
    with pytest.raises(ValueError):
        write_table(nation, root, "nation", "upsert")
    with pytest.raises(ValueError):
        check_save_mode("merge")
