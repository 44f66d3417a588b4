"""Tests that the cost of a run scales with its batch size, not with the history in the warehouse."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from schemewatch.functions.periods import MONTHS, timestamp_ntz_literal
from schemewatch.operators.frames import constant_frame, run_concurrently
from schemewatch.plans.compact import compact_stage
from schemewatch.register import APPOINTMENT_SCHEMA, ENTITY_SCHEMA, Register
from schemewatch.scoring.conduct import late_contributions
from schemewatch.scoring.indicator import compute_current_scores, compute_score_history
from schemewatch.staging.pruning import to_epoch_micros
from schemewatch.staging.stage import LOAD_ORDER, to_stage_layout
from schemewatch.storage import tables
from schemewatch.storage.tables import Table
from tests.support import collect_rows, count_rows_read, count_rows_shuffled

SCHEMES, MEMBERS = 10, 5000


def make_monthly_contributions(spark, month: int):
    """Build one month of contributions, late in alternate months. Scheme 0 files only for the first three months."""
    return spark.range(MEMBERS * (month > 2), MEMBERS * SCHEMES, 1, 1).selectExpr(
        "'0404' AS dataset",
        "id AS row_id",
        f"string(id div {MEMBERS}) AS entity_id",
        f"{2022 + month // 12}L AS referenceperiodyear",
        f"'{MONTHS[month % 12]}' AS referenceperiod",
        f"make_timestamp_ntz({2022 + month // 12}, {month % 12 + 1}, 28, 0, int(id div {MEMBERS}), 0) time_added_to_db",
        f"struct('{10 + 10 * (month % 2)}/1/2024' AS contributions_receipt_date) AS d0404",
    )


def test_rows_read_for_current_scores_do_not_scale_with_load_count(spark, warehouse):
    schemes = [(key, "scheme", str(key), None, None, None) for key in range(SCHEMES)]
    register = Register(
        constant_frame(spark, schemes, ENTITY_SCHEMA),
        constant_frame(spark, [], APPOINTMENT_SCHEMA),
    )
    scores = []

    def collect_scores() -> None:
        scores.append(
            collect_rows(
                compute_current_scores(
                    warehouse.scoring_inputs(register), late_contributions()
                )
            )
        )

    load_tasks = [
        partial(
            warehouse.stage.take_over,
            make_monthly_contributions(spark, month),
            str(month),
        )
        for month in range(24)
    ]
    load_tasks[0]()
    baseline_reads = count_rows_read(spark, collect_scores)
    run_concurrently(spark, load_tasks[1:])
    full_history_reads = count_rows_read(spark, collect_scores)
    compact_stage(warehouse)
    assert (
        SCHEMES * MEMBERS
        <= baseline_reads
        <= max(full_history_reads, count_rows_read(spark, collect_scores))
        <= 1.25 * baseline_reads
    )
    expected = [
        ("0", 2022, "March", 10, 1),
        *((str(key), 2023, "December", 20, 4) for key in range(1, SCHEMES)),
    ]
    assert scores[1:] == [expected] * 2
    assert compute_score_history(
        warehouse.scoring_inputs(register), [late_contributions()]
    ).count() == 3 + 24 * (SCHEMES - 1)


def test_current_scores_shuffle_many_small_batches_only_once(spark, warehouse):
    schemes_df = constant_frame(
        spark, [(0, "scheme", "0", None, None, None)], ENTITY_SCHEMA
    )
    register = Register(schemes_df, constant_frame(spark, [], APPOINTMENT_SCHEMA))
    scores = []
    per_row_load_time = F.expr("time_added_to_db + INTERVAL 1 MICROSECOND * row_id")
    warehouse.stage.take_over(
        make_monthly_contributions(spark, 0).withColumn(
            "time_added_to_db", per_row_load_time
        ),
        "1",
    )

    def collect_scores() -> None:
        scores.extend(
            collect_rows(
                compute_current_scores(
                    warehouse.scoring_inputs(register), late_contributions()
                )
            )
        )

    assert count_rows_shuffled(spark, collect_scores) < 1.1 * SCHEMES * MEMBERS
    assert scores == [("0", 2022, "January", 10, 1)]


def test_unindexed_load_is_included_in_batches_and_last_load_time(spark, warehouse):
    warehouse.stage.tables.append(
        to_stage_layout(make_monthly_contributions(spark, 0)), "1", LOAD_ORDER
    )
    assert (
        collect_rows(warehouse.stage.batches(["1"]), "rows", "load_name")
        == [(MEMBERS, "1")] * SCHEMES
    )
    assert warehouse.stage.last_load_time(
        since=datetime(2022, 1, 28, 0, 9)
    ) == datetime(2022, 1, 28, 0, 9)
    assert (
        warehouse.stage.last_load_time(since=datetime(2022, 1, 28, 0, 9, 0, 1)) is None
    )


@pytest.mark.parametrize(
    "time",
    [datetime(2024, 9, 29, 2, 30, 59, 999_999), datetime(1969, 12, 31, 23, 0, 1, 5)],
)
def test_to_epoch_micros_ignores_time_zone(spark, time):
    [(epoch_micros,)] = collect_rows(
        spark.range(1).select(to_epoch_micros(timestamp_ntz_literal(time)))
    )
    assert epoch_micros == (time - datetime(1970, 1, 1)) // datetime.resolution


def make_digests_df(spark, start: int, end: int):
    return spark.range(start, end, 1, 1).selectExpr("sha2(string(id), 256) AS digest")


@pytest.fixture
def ledger(spark, tmp_path) -> Table:
    table = Table(
        spark, str(tmp_path), "digest string", key=["digest"], found_by="digest"
    )
    run_concurrently(
        spark,
        (
            partial(table.append, make_digests_df(spark, n * 2000, n * 2000 + 2000), n)
            for n in range(20)
        ),
    )
    return table


def test_small_batch_skips_files_without_matching_keys(spark, ledger):
    batch_df = make_digests_df(spark, -30, 30)
    assert count_rows_read(spark, lambda: ledger.insert_absent(batch_df, "new")) < 3000
    assert collect_rows(ledger.read(["new"])) == collect_rows(
        make_digests_df(spark, -30, 0)
    )


def test_batch_above_pushdown_limit_does_not_shuffle_stored_keys(
    spark, ledger, monkeypatch
):
    monkeypatch.setattr(tables, "PUSHED_KEYS", 10)
    batch_df = make_digests_df(spark, -100, 100)
    assert (
        count_rows_shuffled(
            spark, lambda: ledger.look_up(batch_df).repartition("digest").collect()
        )
        < 1000
    )
    assert collect_rows(
        ledger.look_up(make_digests_df(spark, -100, 2100), ignoring=["0"])
    ) == collect_rows(make_digests_df(spark, 2000, 2100))


def test_insert_absent_skips_existing_keys_without_broadcast(
    spark, ledger, no_broadcasts
):
    ledger.insert_absent(make_digests_df(spark, -5, 3000), "new")
    assert collect_rows(ledger.read(["new"])) == collect_rows(
        make_digests_df(spark, -5, 0)
    )


def test_insert_absent_reads_only_matching_partitions(spark, tmp_path, no_broadcasts):
    fact_table = Table(
        spark,
        str(tmp_path),
        "run int, id bigint",
        ["run", "id"],
        partition_by=["run"],
        found_by="run",
    )
    history_df = spark.range(50_100).withColumn("run", F.expr("int(id div 1000)"))
    fact_table.append(history_df.where("id < 49500"), "old")
    batch_df = constant_frame(
        spark, history_df.where("run >= 49").collect(), history_df.schema
    )
    assert (
        count_rows_read(spark, lambda: fact_table.insert_absent(batch_df, "new")) == 500
    )
    assert collect_rows(fact_table.read(), "id") == collect_rows(history_df, "id")
