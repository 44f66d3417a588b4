"""Test that compaction changes only the file layout and preserves the data, even when interrupted."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from schemewatch.operators.frames import constant_frame
from schemewatch.plans.compact import compact_stage
from schemewatch.storage import compaction, stretches
from schemewatch.storage.compaction import (
    Compaction,
    compact,
    plan_compactions,
    get_compaction_history,
    list_superseded_folders,
)
from schemewatch.storage.tables import DynamicTables, Table
from tests.support import collect_rows, count_rows_shuffled

SCHEMA = "table_name string, place bigint, added string, load_name string"


def write_small_loads(
    spark, output_dir: Path, num_loads: int
) -> tuple[DynamicTables, list[tuple]]:
    """Write loads of two tables with three rows each. Odd-numbered loads have an extra column."""
    expected = []
    for load in range(num_loads):
        for name in ("a", "b"):
            base_columns = {
                "table_name": [name] * 3,
                "place": range(3 * load, 3 * load + 3),
            }
            (partition_dir := output_dir / f"load={load}/table={name}").mkdir(
                parents=True
            )
            pq.write_table(
                pa.table(base_columns | ({"added": ["x"] * 3} if load % 2 else {})),
                partition_dir / "0.parquet",
            )
            expected += [
                (name, place, "x" if load % 2 else None, str(load))
                for place in base_columns["place"]
            ]
        (output_dir / f"load={load}/_SUCCESS").touch()
    return DynamicTables(spark, str(output_dir)), sorted(expected)


def test_resumed_compaction_merges_loads_into_one_file_per_table(spark, tmp_path):
    tables, expected = write_small_loads(spark, tmp_path, 200)
    pre_compaction_df = tables.read_all(SCHEMA)
    next(plan_compactions(tables, ["place"])).write()
    assert collect_rows(tables.read_all(SCHEMA)) == expected
    assert (
        list_superseded_folders(tables) == []
        and get_compaction_history(tables).isEmpty()
    )

    compacted_files = sorted(tmp_path.glob("merged/load=*/*/*.parquet"))
    compact(tables, ["place"])
    assert (
        collect_rows(tables.read_all(SCHEMA))
        == collect_rows(pre_compaction_df)
        == expected
    )
    assert sorted(tables.read_all(SCHEMA).inputFiles()) == [
        f"file://{file}" for file in compacted_files
    ]
    assert [
        pq.ParquetFile(file).read()["place"].to_pylist() for file in compacted_files
    ] == [list(range(600))] * 2
    metric_columns = [
        "loads_before",
        "files_before",
        "rows_before",
        "loads_after",
        "files_after",
        "rows_after",
    ]
    assert (
        collect_rows(get_compaction_history(tables), *metric_columns)
        == [(200, 200, 600, 1, 1, 600)] * 2
    )
    assert list_superseded_folders(tables) == sorted(
        f"{tmp_path}/load={load}" for load in range(200)
    )

    paths_before_rerun = set(tmp_path.rglob("*"))
    compact(tables, ["place"])
    assert set(tmp_path.rglob("*")) == paths_before_rerun


def test_merged_loads_keep_names_after_source_cleanup(spark, tmp_path):
    tables, expected = write_small_loads(spark, tmp_path, 4)
    compact(tables, ["place"])
    for folder in list_superseded_folders(tables):
        Path(folder, "_SUCCESS").unlink()
    late_df = constant_frame(spark, [("a", 99)], "table_name string, place bigint")
    for load in ("2", "late"):
        tables.append(late_df, load, ["place"])
    expected_subset = [row for row in expected if row[0] == "a" and row[3] == "1"] + [
        ("a", 99, None, "late")
    ]
    for _ in range(2):
        assert (
            collect_rows(tables.read_one("a", SCHEMA, ["1", "late"])) == expected_subset
        )
        assert tables.read_all(SCHEMA).count() == len(expected) + 1
        compact(tables, ["place"])
    assert (
        len(tables.finished_merges()) == 2 and len(list_superseded_folders(tables)) == 2
    )


def test_compaction_with_missing_rows_is_not_committed(spark, tmp_path, monkeypatch):
    tables, expected = write_small_loads(spark, tmp_path, 3)
    with pytest.raises(RuntimeError, match="does not hold"):
        next(plan_compactions(tables, ["place"])).finish()
    monkeypatch.setattr(
        Compaction, "_into_files", lambda self, df, before: df.where("place > 0")
    )
    with pytest.raises(RuntimeError, match="does not hold"):
        compact(tables, ["place"])
    assert collect_rows(tables.read_all(SCHEMA)) == expected


def test_range_partitions_to_target_file_size_and_skips_large_loads(spark, tmp_path):
    table = Table(spark, str(tmp_path), "key string")
    for load, num_rows in enumerate([1000] * 6 + [9000]):
        table.append(
            spark.range(0, num_rows, 1, 1).selectExpr(
                f"sha2(id || '-{load}', 256) AS key"
            ),
            load,
        )
    expected = collect_rows(table.read())
    compact(table, ["key"], target_bytes=150_000)
    assert collect_rows(table.read()) == expected and set(table.merged_loads()) == set(
        "012345"
    )
    keys_per_file = sorted(
        pq.ParquetFile(file).read()["key"].to_pylist()
        for file in tmp_path.glob("merged/load=*/*.parquet")
    )
    assert len(keys_per_file) == 3 and sum(keys_per_file, []) == sorted(
        sum(keys_per_file, [])
    )


def test_merges_large_table_in_sort_order_without_shuffle(spark, tmp_path):
    tables = DynamicTables(spark, str(tmp_path / "100% new"))
    num_rows = 200_000

    def append_load(load: int, place_expr: str) -> None:
        large_df = spark.range(0, num_rows, 1, 2).selectExpr(
            "'a' AS table_name", f"{place_expr} AS place"
        )
        combined_df = large_df.union(spark.range(1).selectExpr("'b'", "id"))
        tables.append(
            combined_df.selectExpr("*", "to_variant_object(map('at', place)) AS cells"),
            load,
            ["place"],
        )

    def compact_and_verify(num_loads: int) -> None:
        assert (
            count_rows_shuffled(
                spark, lambda: compact(tables, ["place"], target_bytes=4_000_000)
            )
            < 1000
        )
        files = sorted(
            Path(tables.loads()[str(num_loads - 1)], "table=a").rglob("*.parquet")
        )
        sort_keys = [
            key
            for file in files
            for key in pq.ParquetFile(file).read(["place"])["place"].to_pylist()
        ]
        assert len(files) > 1 and sort_keys == list(range(num_loads * num_rows))
        compacted_df = tables.read_all(f"{SCHEMA}, cells variant").where(
            "variant_get(cells, '$.at', 'bigint') = place"
        )
        expected = [
            (name, str(load), count)
            for name, count in (("a", num_rows), ("b", 1))
            for load in range(num_loads)
        ]
        assert (
            collect_rows(compacted_df.groupBy("table_name", "load_name").count())
            == expected
        )

    for load, place_expr in enumerate(["2 * id", "2 * id + 1", f"{2 * num_rows} + id"]):
        append_load(load, place_expr)
    compact_and_verify(3)
    assert collect_rows(
        get_compaction_history(tables), "table_name", "loads_before", "loads_after"
    ) == [("a", 3, 1), ("b", 3, 1)]


@pytest.mark.parametrize("place", ["nullif(id, 7)", "7L", "xxhash64(id)"])
def test_falls_back_to_shuffle_for_null_duplicate_or_unsorted_keys(
    spark, tmp_path, monkeypatch, place
):
    monkeypatch.setattr(stretches, "ROWS_PER_SORT", 4096)
    tables = DynamicTables(spark, str(tmp_path))
    for load in range(2):
        tables.append(
            spark.range(0, 40_000, 1, 1).selectExpr(
                "'a' AS table_name", f"{place} AS place"
            ),
            load,
            [],
        )
    assert count_rows_shuffled(spark, lambda: compact(tables, ["place"])) >= 80_000
    assert (
        tables.read_all(SCHEMA).count() == 80_000 and len(tables.finished_merges()) == 1
    )


def test_compacts_backlog_in_bounded_batches(spark, tmp_path, monkeypatch):
    tables, expected = write_small_loads(spark, tmp_path, 6)
    monkeypatch.setattr(compaction, "FILES_PER_MERGE", 1)
    compact(tables, ["place"], target_bytes=4500)
    assert (
        len(tables.finished_merges()) == 2
        and collect_rows(tables.read_all(SCHEMA)) == expected
    )
