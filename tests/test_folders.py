from types import SimpleNamespace

import pytest

from tillwise.schema import SchemaError
from tillwise.session import overriding, run_concurrently
from tillwise.sources import folders, numbered, scratch
from tillwise.sources.tables import read_posted, write_table


def test_failed_write_preserves_previous_output_and_removes_temp_files(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(3), path)
    with pytest.raises(Exception, match="broken"):
        write_table(
            spark.range(9).filter("if(id > 5, raise_error('broken'), true)"), path
        )
    assert spark.read.parquet(path).count() == 3
    assert [entry.name for entry in tmp_path.iterdir()] == ["table"]


def test_overwrite_backs_up_previous_output(spark, tmp_path):
    original_df = write_table(spark.range(3), str(tmp_path / "table"))
    assert (
        write_table(original_df.filter("id > 0"), str(tmp_path / "table")).count() == 2
    )
    (backup_path,) = tmp_path.glob("_replaced/*/table")
    assert spark.read.parquet(str(backup_path)).count() == 3


def test_write_never_overwrites_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_table(spark.range(3), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    scratch_df = scratch.materialize(spark.range(3))
    output_df = write_table(spark.range(3), f"{tmp_path}/t")
    files = scratch_df.inputFiles()
    scratch.release_materialized(scratch_df, scratch_df, output_df)
    assert not any(folders.exists(spark, file) for file in files)
    assert output_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_read_raises_schema_error_on_missing_columns(spark, odd_dir, tmp_path):
    without_city_df = read_posted(spark, odd_dir).drop("city")
    without_city_df.write.parquet(str(tmp_path / "posted_transactions.parquet"))
    with pytest.raises(
        SchemaError, match="posted_transactions lacks the columns: city"
    ):
        read_posted(spark, tmp_path)


def test_overridden_config_is_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.openCostInBytes": "1",
    }
    with pytest.raises(ZeroDivisionError), overriding(spark, overrides):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
    assert spark.conf.getAll == original_conf


def test_versioned_table_prunes_only_versions_written_by_same_instance(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(numbered, "VERSIONS_KEPT", 2)
    for versions in ([0], [0, 1, 2, 3, 4]):
        table = numbered.VersionedTable(spark, str(tmp_path), spark.range(0).schema)
        for version in versions:
            table.store(spark.range(version), version)
    assert table.numbers() == [0, 3, 4]
    assert table.read().count() == 4
