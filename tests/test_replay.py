"""Tests that a calculation keeps its original inputs despite later staging, compaction or register updates."""

from dataclasses import replace

import pytest

from schemewatch import cli
from schemewatch.warehouse import Run, Warehouse
from tests.site import (
    FIRST_RUN_FACTS,
    make_contribution_return,
    facts,
    job,
    run_all,
    fail_before_write,
    write_site,
)
from tests.support import collect_rows


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Fail run `a` between its score and statistic writes, then restart it after run `b` stages a correction."""
    site = write_site(spark, tmp_path_factory.mktemp("site"))
    with fail_before_write("business/statistic"):
        run_all(site, "a")
    (site / "inbox/corrected.xlsx").write_bytes(
        make_contribution_return("10/6/2024", 120)
    )
    spark.sql("SELECT 3 AS entity_key, 'new' AS entity_code").write.parquet(
        f"{site}/register/schemes_scheme", "append"
    )
    run_all(site, "b")
    cli.main(["compact", "--root", f"{site}/root"])
    job(site, "calculate", "a", "--period", "2030", "May")
    job(site, "publish", "a")
    return site


@pytest.fixture
def warehouse(spark, site) -> Warehouse:
    return Warehouse(spark, site / "root")


def test_delayed_restart_matches_immediate_restart(warehouse):
    assert [fact for fact in facts(warehouse) if fact[0] == 1] == FIRST_RUN_FACTS
    manifests = collect_rows(
        warehouse.business.manifests.read(),
        "run_id",
        "stage_loads",
        "register_run_id",
        "reporting_label",
    )
    assert manifests == [("a", ["a"], "a", "June"), ("b", ["a", "b"], "b", "June")]
