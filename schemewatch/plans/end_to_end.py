"""End-to-end pipeline that runs every job, from the drop folder to the mart."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from schemewatch.functions.periods import Period
from schemewatch.mart.star import LoadLabel
from schemewatch.operators.frames import run_concurrently
from schemewatch.plans.calculate import calculate_stage
from schemewatch.plans.intake import copied_register, copy_register, load_rules, take_in
from schemewatch.plans.manifest import IndicatorSet
from schemewatch.plans.publish import publish_calculations, published_facts
from schemewatch.plans.setup import (
    create_tables,
    load_business_dimensions,
    seeding_steps,
)
from schemewatch.plans.stage import validate_and_stage
from schemewatch.plans.trace import trace
from schemewatch.plans.validate import DEFAULT_OPTIONS, ValidationOptions
from schemewatch.scoring.assessment import standard_indicators
from schemewatch.sources.inbox import Inbox
from schemewatch.staging.declarations import Declarations
from schemewatch.warehouse import Run, Warehouse


def run_all(
    warehouse: Warehouse,
    run: Run,
    inbox: Inbox,
    field_rules: DataFrame,
    register_tables: Mapping[str, DataFrame],
    options: ValidationOptions = DEFAULT_OPTIONS,
    declarations: Declarations | None = None,
    period: Period | None = None,
    label: LoadLabel = "Valid",
    traced: bool = False,
    indicators: IndicatorSet = standard_indicators,
) -> DataFrame:
    """Ingest, validate, stage, score and publish, then return the mart's facts. If `traced`, also record lineage.

    Independent jobs run concurrently. After an interruption at any point, calling this again with the same run id
    resumes the run and produces the same mart.
    """
    spark = warehouse.spark
    run_concurrently(
        spark,
        [
            partial(take_in, warehouse, run, inbox, options.csv_files),
            partial(load_rules, warehouse, field_rules),
            partial(copy_register, warehouse, run, register_tables),
        ],
    )
    filings = warehouse.filings(run)
    register = copied_register(warehouse, run)
    staging_step = partial(
        validate_and_stage, warehouse, run, filings, register, options, declarations
    )
    dimensions_step = partial(load_business_dimensions, warehouse, run, register)
    seed_steps = (
        step
        for layer in (warehouse.business, warehouse.mart)
        for step in seeding_steps(layer.model, run)
    )
    run_concurrently(spark, [staging_step, dimensions_step, *seed_steps])
    calculate_stage(warehouse, run, period, indicators)
    lineage_steps = [partial(trace, warehouse, run, indicators)] if traced else []
    run_concurrently(
        spark,
        [
            partial(publish_calculations, warehouse, run, register, label),
            *lineage_steps,
        ],
    )
    create_tables(warehouse, run)
    return published_facts(warehouse)
