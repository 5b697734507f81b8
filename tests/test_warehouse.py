from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from playledger.reports import create_report_df
from playledger.scratch import materialize, shared_folder
from playledger.sources.warehouse import PARTITION_BYTES, Warehouse
from tests.compare import rows_of
from tests.stops import Stopped, FailBeforeCommitWarehouse

SCHEMA = "id bigint, tag string"


def create_large_df(spark):
    return spark.range(20_000).withColumn("tag", F.md5(F.col("id").cast("string")))


def test_reads_have_snapshot_isolation(spark, warehouse):
    assert warehouse.replace("t", spark.range(3)) == 3
    snapshot_df = warehouse.read("t")
    assert warehouse.replace("t", snapshot_df.where("id < 0"), {"why": "emptied"}) == 0
    assert (snapshot_df.count(), warehouse.read("t").count(), warehouse.notes("t")) == (
        3,
        0,
        {"why": "emptied"},
    )
    assert len(warehouse.superseded_folders("t")) == 1


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    with pytest.raises(Stopped):
        FailBeforeCommitWarehouse(warehouse, "t").replace("t", spark.range(9))
    assert warehouse.read("t").count() == 3


def test_conflicting_write_fails_without_overwriting_concurrent_commit(
    spark, warehouse
):
    class WriteConflictWarehouse(Warehouse):
        def publish(self, table, version):
            warehouse.merge(table, spark.range(5), ["id"])
            super().publish(table, version)

    warehouse.replace("t", spark.range(3))
    stale_writer = WriteConflictWarehouse(spark, warehouse.location)
    with pytest.raises(FileExistsError):
        stale_writer.merge("t", spark.range(9), ["id"])
    assert (stale_writer.tables(), stale_writer.read("t").count()) == (["t"], 5)


def test_reading_unknown_table_raises_lookup_error(warehouse):
    assert not warehouse.exists("t")
    with pytest.raises(LookupError):
        warehouse.read("t")


@pytest.mark.parametrize("partition_bytes", [100_000, PARTITION_BYTES])
def test_merge_replaces_rows_by_key_and_evolves_schema(
    spark, tmp_path, partition_bytes
):
    def create_keys_df(*ids):
        return create_report_df(spark, zip(ids), "id bigint")

    warehouse = Warehouse(spark, str(tmp_path), partition_bytes)
    warehouse.merge("t", create_large_df(spark), ["id"])
    warehouse.merge(
        "t",
        create_report_df(spark, [(1, "a"), (1, "b"), (2, "c")], SCHEMA),
        ["id"],
        create_keys_df(0, 1, 2, 3),
    )
    evolved_df = create_report_df(
        spark, [(3, "d", 7), (-1, None, 8)], SCHEMA + ", score int"
    )
    warehouse.merge("t", evolved_df, ["id"], create_keys_df(-1, 2, 3))

    expected = [(-1, None, 8), (1, "a", None), (1, "b", None), (3, "d", 7)]
    reopened = Warehouse(spark, str(tmp_path))
    assert rows_of(reopened.read("t").where("id < 4")) == expected
    assert (
        rows_of(reopened.read_matching("t", create_keys_df(-1, 0, 1, 2, 3))) == expected
    )
    assert reopened.read("t").count() == 20_000


def test_single_row_merge_reads_and_rewrites_one_partition(
    spark, at_scale, tmp_path, capsys
):
    warehouse = Warehouse(spark, str(tmp_path), partition_bytes=120_000)
    warehouse.replace("t", create_large_df(spark))
    warehouse.merge(
        "t", create_report_df(spark, [(1, "spreads the table")], SCHEMA), ["id"]
    )
    update_df = create_report_df(spark, [(7, "new")], "id int, tag string")
    files_before = set(warehouse.read("t").inputFiles())
    (target_file,) = warehouse.read_matching("t", update_df.select("id")).inputFiles()
    other_files = {
        path: path.read_bytes()
        for path in (
            Path(uri.removeprefix("file:")) for uri in files_before - {target_file}
        )
    }
    assert len(other_files) == 7

    for path in other_files:
        path.write_bytes(b"Damage made up for the test: reading this file would fail.")
    warehouse.merge("t", update_df, ["id"])
    for path, content in other_files.items():
        path.write_bytes(content)

    merged_df = warehouse.read("t")
    assert (
        files_before - set(merged_df.inputFiles()) == {target_file}
        and len(merged_df.inputFiles()) == 8
    )
    assert (merged_df.count(), rows_of(merged_df.where("id = 7"))) == (
        20_000,
        [(7, "new")],
    )
    superseded_dirs = {
        Path(folder.removeprefix("file:"))
        for folder in warehouse.superseded_folders("t")
    }
    assert (
        len(superseded_dirs) == 2
        and Path(target_file.removeprefix("file:")).parent in superseded_dirs
    )
    merged_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_merge_handles_empty_partitions_and_merge_key_change(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), partition_bytes=400_000)
    warehouse.replace("t", create_large_df(spark))
    warehouse.merge(
        "t",
        create_report_df(spark, [(1, "a"), (2, "b")], SCHEMA),
        ["id"],
        replacing=create_large_df(spark),
    )
    warehouse.merge("t", create_report_df(spark, [(3, "a")], SCHEMA), ["tag"])
    assert rows_of(warehouse.read("t")) == [(2, "b"), (3, "a")]
    warehouse.merge(
        "t", create_report_df(spark, [], SCHEMA), ["tag"], replacing=warehouse.read("t")
    )
    assert (warehouse.read("t").columns, warehouse.read("t").count()) == (
        ["id", "tag"],
        0,
    )


def test_merge_does_not_modify_attached_files(spark, warehouse, tmp_path):
    source_dir = tmp_path / "source"
    create_report_df(spark, [(1, "a")], SCHEMA).write.parquet(str(source_dir))
    files_before = {path: path.read_bytes() for path in source_dir.iterdir()}
    warehouse.attach("t", str(source_dir), SCHEMA)
    warehouse.merge("t", create_report_df(spark, [(1, "b")], SCHEMA), ["id"])
    assert rows_of(warehouse.read("t")) == [(1, "b")]
    assert {path: path.read_bytes() for path in source_dir.iterdir()} == files_before


def test_publish_view_writes_no_data_files(spark, warehouse, tmp_path):
    warehouse.publish_view("three", spark.range(3))
    assert spark.table("three").count() == 3
    assert not list(tmp_path.rglob("*.parquet"))


def test_materialize_writes_to_shared_folder(spark):
    shared_uri = Path(shared_folder(spark).removeprefix("file:")).as_uri()
    assert all(
        path.startswith(shared_uri) for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def mock_cluster_session(conf: dict):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        shared_folder(mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session({}))
