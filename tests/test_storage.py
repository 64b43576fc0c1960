"""Tests for failure handling in stored tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fundmill.scratch import materialize, scratch_scope, get_checkpoint_dir
from fundmill.sources.stored_table import Partition, StoredTable, single_partition
from fundmill.sources.tables import create_local_dataframe
from tests.support import assert_same_rows


def rows(spark, *values):
    return create_local_dataframe(spark, values, "key int, value string")


def make_partitioned_table(spark, path) -> StoredTable:
    return StoredTable(
        spark,
        str(path),
        "key int, value string",
        [Partition("tens", F.expr("key div 10"))],
    )


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = make_partitioned_table(spark, tmp_path / "table")
    table.upsert(rows(spark, (1, "a"), (2, "b"), (11, "c")), ["key"], "first")
    unaffected_files = set(tmp_path.glob("table/tens=1/*"))
    table.upsert(rows(spark, (2, "B"), (3, "d")), ["key"], "second")
    assert_same_rows(table.read(), [(1, "a"), (2, "B"), (3, "d"), (11, "c")])
    assert set(tmp_path.glob("table/tens=1/*")) == unaffected_files
    assert not list(tmp_path.glob("table/_journal/*"))


def test_upsert_recovers_from_journal_after_crash_during_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    table = make_partitioned_table(spark, tmp_path / "table")
    table.overwrite(rows(spark, (1, "a"), (2, "b")))

    def delete_partition_and_raise(*_):
        for file in tmp_path.glob("table/tens=0/*.parquet"):
            file.unlink()
        raise RuntimeError("a crash that is made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "overwrite", delete_partition_and_raise)
        with pytest.raises(RuntimeError):
            table.upsert(rows(spark, (2, "B")), ["key"], "change")
    table.upsert(rows(spark, (2, "B")), ["key"], "change")
    assert_same_rows(table.read(), [(1, "a"), (2, "B")])


def test_failed_replace_all_preserves_existing_rows(spark, tmp_path):
    table = StoredTable(
        spark, f"{tmp_path}/table", "key int, value int", [single_partition()]
    )
    table.replace_all(rows(spark, (1, "10")))
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        table.replace_all(rows(spark, (2, "no number")))
    assert_same_rows(table.read(), [(1, 10)])


def test_append_does_not_commit_stale_temporary_files(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/table", "key int, value string")
    rows(spark, (1, "left over")).write.parquet(
        f"{table.path}/_temporary/0/task_1_0001_m_000000"
    )
    table.append(rows(spark, (1, "a")))
    assert_same_rows(table.read(), [(1, "a")])


def test_table_does_not_exist_after_failed_first_write(spark, tmp_path):
    table = make_partitioned_table(spark, tmp_path / "table")
    (tmp_path / "table/.spark-staging-1").mkdir(parents=True)
    assert not table.exists()
    table.create()
    assert table.exists()


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(rows(spark, (1, "a")))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    existing_df = materialize(rows(spark, (1, "a")))
    paths_before = set(Path(get_checkpoint_dir(spark)).iterdir())
    with scratch_scope(spark):
        assert materialize(existing_df).count() == 1
    assert set(Path(get_checkpoint_dir(spark)).iterdir()) == paths_before
    assert existing_df.count() == 1


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
