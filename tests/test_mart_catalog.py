"""Tests that the mart's catalog tables expose all committed loads and no interrupted ones."""

import pytest

from schemewatch.plans.publish import publish, published_facts
from schemewatch.plans.setup import create_tables
from schemewatch.sources.extract import Extract
from schemewatch.warehouse import Run, Warehouse
from tests.site import fail_before_write
from tests.support import get_query_plan, collect_rows


def test_catalog_tables_expose_only_committed_loads(spark, sample_extract, tmp_path):
    extract = Extract(spark, sample_extract)
    warehouse = Warehouse(spark, tmp_path / "it's 100% $5", "named")

    def publish_calculations(run_id: str, calculation_ids: str) -> None:
        publish(
            warehouse,
            Run(run_id),
            extract.history.where(f"calculation_id IN ({calculation_ids})"),
            extract.register,
        )

    def assert_visible_calculations(calculation_ids: str) -> None:
        expected_df = extract.history.where(
            f"result_kind = 'scheme_kri' AND calculation_id IN ({calculation_ids})"
        )
        assert collect_rows(
            spark.table("named.scheme_ri"), "result_id"
        ) == collect_rows(expected_df, "result_id")

    create_tables(warehouse, Run("a"))
    assert (
        len(spark.catalog.listTables("named")) == 11
        and spark.table("named.risk").count() == 29
    )
    assert_visible_calculations("NULL")
    publish_calculations("a", "8")
    assert_visible_calculations("8")

    with fail_before_write("mart/load_log"):
        publish_calculations("b", "8, 9, 10")
    create_tables(warehouse, Run("b"))
    assert_visible_calculations("8")
    assert set(collect_rows(published_facts(warehouse), "calculation_id")) == {(8,)}
    assert set(collect_rows(spark.table("named.stat_ki_sum"), "calculation_id")) == {
        (8,)
    }

    # Retry the failed run only after another run has published some of the same results.
    publish_calculations("c", "9")
    for _ in range(2):
        publish_calculations("b", "8, 9, 10")
        assert_visible_calculations("8, 9, 10")
    filtered_df = spark.sql("SELECT * FROM named.scheme_ri WHERE calculation_id = 9")
    assert "calculation_id=9]" in get_query_plan(
        filtered_df
    ) and "calculation_id=8" not in get_query_plan(filtered_df)

    spark.sql("DROP DATABASE named CASCADE")
    warehouse.name_mart_tables()
    assert_visible_calculations("8, 9, 10")


def test_registration_rejects_table_name_conflicts_and_invalid_database_names(
    spark, tmp_path
):
    Warehouse(spark, tmp_path / "one", "shared").name_mart_tables()
    with pytest.raises(ValueError, match="another table"):
        Warehouse(spark, tmp_path / "other", "shared").name_mart_tables()
    with pytest.raises(ValueError, match="cannot name a database"):
        Warehouse(spark, tmp_path, "a`b").name_mart_tables()
