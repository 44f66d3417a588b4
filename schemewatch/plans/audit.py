"""Audit logs: the validation and staging logs, each with one row per workbook, and the master log that merges them."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemewatch.functions.periods import timestamp_ntz_literal
from schemewatch.storage.tables import Table
from schemewatch.warehouse import Run, Warehouse

NO_ENTRY = "N.A"


def build_log_entries(routed_workbooks: DataFrame, run: Run) -> DataFrame:
    """Build audit log entries for workbooks that have been assigned a status and routed."""
    return routed_workbooks.select(
        F.lit(run.id).alias("run_id"),
        "submission_id",
        "file_name",
        F.col("file_path").alias("original_path"),
        "status",
        "status_code",
        "reason",
        F.concat_ws("/", F.lit(run.id), "area", "routed_name").alias("current_path"),
        timestamp_ntz_literal(run.clock).alias("logged_at"),
    )


def merge_logs(validation_log: DataFrame, staging_log: DataFrame) -> DataFrame:
    """Full outer join the logs into one row per workbook, keyed by run and submission as file names are not unique."""
    joined = validation_log.alias("v").join(
        staging_log.alias("s"), ["run_id", "submission_id"], "full"
    )
    return joined.selectExpr(
        "run_id",
        "submission_id",
        "coalesce(v.file_name, s.file_name) AS file_name",
        "coalesce(v.original_path, s.original_path) AS original_path",
        "v.status AS validation_status",
        "v.status_code AS validation_code",
        "s.status AS stage_status",
        "s.status_code AS stage_code",
        "coalesce(s.current_path, v.current_path) AS current_path",
        "v.logged_at AS validated_at",
        "s.logged_at AS staged_at",
    ).fillna(NO_ENTRY)


def logging_steps(
    warehouse: Warehouse,
    run: Run,
    log: Table,
    entries: DataFrame,
    export_as: str | None,
) -> list[Callable[[], None]]:
    """Return independent steps that write a run's entries to a log.

    If `export_as` is set, the steps also export the entries and the full log history as CSV.
    """
    steps = [partial(log.append, entries, run.id)]
    if export_as:
        history = log.read_except(run.id).unionByName(entries)
        steps.append(partial(warehouse.export(export_as).write, entries, run.id))
        steps.append(
            partial(warehouse.export(f"{export_as}_history").write, history, run.id)
        )
    return steps
