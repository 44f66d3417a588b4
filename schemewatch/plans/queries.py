"""Queries that run the jobs on an extract in a scratch warehouse and read back the stored output."""

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemewatch.filings import get_dataset_sheets
from schemewatch.functions.periods import PERIOD_LABEL, YEAR, timestamp_ntz_literal
from schemewatch.mart.reports import fact_summary
from schemewatch.operators.batches import LOAD_TIME
from schemewatch.operators.frames import as_struct, run_concurrently, union_all
from schemewatch.operators.ranking import max_or_default
from schemewatch.plans import publish, setup
from schemewatch.plans.end_to_end import run_all
from schemewatch.plans.stage import stage, validate_and_stage
from schemewatch.plans.validate import (
    write_rejection_details,
    export_rejects,
    export_for_rework,
    route_workbooks,
    validate,
)
from schemewatch.register import APPOINTMENT_SCHEMA
from schemewatch.scoring.deciding import DETAIL_COLUMNS
from schemewatch.scoring.queries import REPORTING_PERIOD
from schemewatch.sources.extract import DEDICATED_TABLES, Extract
from schemewatch.staging.declarations import Declarations
from schemewatch.staging.queries import SECOND_LOAD_FROM
from schemewatch.staging.stage import assign_load_times
from schemewatch.storage.schemas import LINEAGE
from schemewatch.storage.scratch import checkpoint
from schemewatch.validation.gate import validate_workbooks
from schemewatch.validation.mandatory import get_mandatory_rules
from schemewatch.validation.outcomes import VALID
from schemewatch.validation.returning import read_error_sheets
from schemewatch.warehouse import Run, Warehouse

# Default replay cutoff: returns loaded at or after this time postdate the replayed calculation.
LATER_RETURNS_FROM = datetime(2024, 8, 10)


def widen_stage_types(
    spark: SparkSession, data_dir: str, third_load_from: datetime = SECOND_LOAD_FROM
) -> DataFrame:
    """Return the type and profile statistics of every column in the accepted workbooks after each of three loads.

    The first load contains each table's earliest workbook, and the second the others received before `third_load_from`.
    """
    warehouse = Warehouse.scratch(spark)
    extract = Extract(spark, data_dir)
    routed = validate_workbooks(
        extract.filings,
        get_mandatory_rules(extract.table("field_rules")),
        extract.register,
    )
    accepted = routed.where(VALID.applies() & ~F.col("columns_collide"))
    sheets = assign_load_times(
        checkpoint(get_dataset_sheets(accepted, "received_at")), Run("1").clock
    )
    earliest = sheets.groupBy("sheet_name").agg(
        F.min_by("submission_id", LOAD_TIME).alias("submission_id")
    )
    sheets = sheets.join(
        earliest.selectExpr("submission_id", "1 AS load_no").distinct(),
        "submission_id",
        "left",
    )
    load_no_by_date = F.when(
        F.col("received_at") < timestamp_ntz_literal(third_load_from), 2
    ).otherwise(3)
    sheets = checkpoint(
        sheets.withColumn("load_no", F.coalesce("load_no", load_no_by_date))
    )

    def stage_and_profile(load_no: int) -> DataFrame:
        load_sheets = sheets.where(F.col("load_no") == load_no)
        warehouse.stage.append(
            load_sheets,
            extract.filings.sheet_rows,
            str(load_no),
            Declarations.of_datasets(),
        )
        return (
            warehouse.stage.column_profile()
            .select(F.lit(load_no).alias("load_no"), "*")
            .drop("column_rows")
        )

    return union_all(map(stage_and_profile, (1, 2, 3)))


def load_business_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business layer's schemes and trustees after loading the register twice."""
    warehouse = Warehouse.scratch(spark)
    register = Extract(spark, data_dir).register
    for run_id in ("1", "2"):
        setup.load_business_dimensions(warehouse, Run(run_id), register)
    tables = warehouse.business.entities.items()
    return union_all(
        table.read().select(F.lit(kind).alias("dimension"), "*")
        for kind, table in tables
    )


def publish_datamart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's facts after publishing the history twice: without its latest calculation, then in full."""
    warehouse = Warehouse.scratch(spark)
    extract = Extract(spark, data_dir)
    earlier = extract.history.where(
        F.col("calculation_id") != max_or_default(extract.history, "calculation_id", 0)
    )
    publish.publish(warehouse, Run("1"), earlier, extract.register)
    publish.publish(warehouse, Run("2"), extract.history, extract.register)
    return publish.published_facts(warehouse)


def query_mart_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the mart with plain SQL after each of three loads, the second of which is left uncommitted."""
    database = f"mart_{uuid.uuid4().hex}"
    extract = Extract(spark, data_dir)
    warehouse = Warehouse.scratch(spark, database)
    earlier = extract.history.where(
        F.col("calculation_id") != max_or_default(extract.history, "calculation_id", 0)
    )
    attempts = {
        1: partial(publish.publish, warehouse, Run("1"), earlier),
        2: partial(publish.write_load, warehouse.mart, Run("2"), extract.history),
        3: partial(publish.publish, warehouse, Run("3"), extract.history),
    }
    summaries = []
    for attempt_no, attempt in attempts.items():
        attempt(extract.register)
        warehouse.name_mart_tables()
        summaries.append(
            checkpoint(
                fact_summary(spark, database).select(
                    F.lit(attempt_no).alias("attempt"), "*"
                )
            )
        )
    spark.sql(f"DROP DATABASE {database} CASCADE")
    return union_all(summaries)


def parameter_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheme types, indicators and impact row in effect for the latest calculation."""
    warehouse = Warehouse.scratch(spark)
    run = Run("1")
    extract = Extract(spark, data_dir)
    publish.write_parameters(warehouse.mart, run, extract.history, extract.register)
    publish.commit_load(warehouse, run)
    return warehouse.mart.parameters.read().select(
        "calculation_id",
        "scheme_type_code",
        "kri_id",
        "risk_category_id",
        "scheme_type_weight",
        "impact_factor_id",
    )
