from pathlib import Path
from types import SimpleNamespace

import pytest

from schemewatch.operators.frames import constant_frame
from schemewatch.storage import files, scratch
from schemewatch.storage.tables import SnapshotTable, Table, TableFolder, UpsertTable
from tests.support import collect_rows

SCHEMA = "key int, value string"


@pytest.fixture
def frame(spark):
    return lambda *rows: constant_frame(spark, rows, SCHEMA)


def test_missing_table_reads_as_empty(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/absent", SCHEMA)
    assert table.read().columns == ["key", "value"] and table.read().isEmpty()


def test_created_table_exposes_schema_to_parquet_readers(spark, tmp_path):
    Table(spark, f"{tmp_path}/t", SCHEMA).create()
    assert spark.read.parquet(f"{tmp_path}/t").columns == ["key", "value", "load"]


def test_append_is_idempotent_per_load(spark, tmp_path, frame):
    table = Table(spark, f"{tmp_path}/t", SCHEMA)
    for load, row in [("a", (1, "x")), ("b", (2, "y")), ("b", (2, "again"))]:
        table.append(frame(row), load)
    assert collect_rows(table.read()) == [(1, "x"), (2, "y")]
    assert (
        collect_rows(table.read_except("b"))
        == collect_rows(table.read(["a", "unknown"]))
        == [(1, "x")]
    )


def test_uncommitted_load_is_neither_read_nor_deleted(spark, tmp_path, frame):
    table = Table(spark, f"{tmp_path}/t", SCHEMA, partition_by=["value"])
    writer_without_marker = frame((1, "half")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.partitionBy("value").parquet(f"{tmp_path}/t/load=a")
    assert table.read().isEmpty()
    table.append(frame((1, "007")), "a")
    assert collect_rows(table.read()) == [(1, "007")]
    assert list(tmp_path.glob("t/load=a/value=half/*.parquet"))


@pytest.mark.parametrize("name", ["", "../up", "a b", "a~1"])
def test_append_rejects_unsafe_load_names(spark, tmp_path, frame, name):
    with pytest.raises(ValueError, match="cannot name a load"):
        Table(spark, f"{tmp_path}/t", SCHEMA).append(frame(), name)


def test_insert_absent_skips_existing_keys(spark, tmp_path, frame):
    table = Table(spark, f"{tmp_path}/t", SCHEMA, key=["key"])
    table.insert_absent(frame((1, "first")), 1)
    table.insert_absent(frame((1, "second"), (2, "new")), 2)
    assert collect_rows(table.read()) == [(1, "first"), (2, "new")]


def test_snapshot_replaces_previous_version(spark, tmp_path, frame):
    table = SnapshotTable(spark, f"{tmp_path}/t", SCHEMA)
    for version in range(11):
        table.replace(frame((version, "x")))
    assert collect_rows(table.current()) == [(10, "x")]


def test_upserts_are_preserved_across_replays_and_full_copies(
    spark, tmp_path, frame, monkeypatch
):
    monkeypatch.setattr(UpsertTable, "FULL_COPY_EVERY", 3)
    table = UpsertTable(
        spark, f"{tmp_path}/t", f"{SCHEMA}, version bigint", key=["key"]
    )
    expected = {}
    for version, key in enumerate([1, 2, 1, 3, 4, 2, 5, 5]):
        table.upsert(frame((key, f"v{version}")), version)
        table.upsert(frame((key, "replayed")), version)
        expected[key] = f"v{version}"
        assert dict(collect_rows(table.current())) == expected
    assert {Path(file).parent.name for file in table.current().inputFiles()} == {
        "load=6",
        "load=7",
    }


def test_table_names_support_special_characters(spark, tmp_path, frame):
    folder = TableFolder(spark, f"{tmp_path}/tables")
    names = ["Dataset_../x", "Dataset_a b%2F*[é]"]
    for name in names:
        folder.table(name).append(frame((1, name)), 1)
    assert folder.table_names() == names
    assert [collect_rows(folder.table(name).read()) for name in names] == [
        [(1, name)] for name in names
    ]


def test_temporary_folder_is_created_in_checkpoint_dir_and_cleaned_up(spark, frame):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch.temporary_folder(spark, "test") as temp_dir:
        frame((1, "x")).write.parquet(f"{temp_dir}/rows")
        assert Path(temp_dir).parent == checkpoint_dir
    assert checkpoint_dir.exists() and not Path(temp_dir).exists()


def test_atomic_writer_leaves_one_complete_file_after_failure_and_retries(
    spark, tmp_path
):
    base_uri = files.to_qualified_uri(spark, str(tmp_path))
    with pytest.raises(OSError), files.open_atomic_writer(base_uri, "a/b.txt") as file:
        file.write(b"half")
        raise OSError("lost the executor")
    assert not (tmp_path / "a/b.txt").exists()
    for _ in range(2):
        with files.open_atomic_writer(base_uri, "a/b.txt") as file:
            file.write(b"whole")
    assert [path.read_text() for path in tmp_path.glob("a/[!.]*")] == ["whole"]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(cluster_session, "test")
