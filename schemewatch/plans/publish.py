"""The publishing job.

A load writes to all mart tables and is then committed by a single write to the mart's log. Uncommitted rows are
invisible to readers and to later loads, which therefore reinsert anything an interrupted load had written.
"""

from functools import partial
from typing import get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemewatch.functions.periods import timestamp_ntz_literal
from schemewatch.mart import star
from schemewatch.mart.latest import merge_scores
from schemewatch.operators.frames import constant_frame, run_concurrently, union_all
from schemewatch.plans.calculate import stored_results
from schemewatch.plans.setup import seeding_steps
from schemewatch.register import Register
from schemewatch.warehouse import FACT_TABLES, Mart, Run, Warehouse


def write_parameters(
    mart: Mart, run: Run, results: DataFrame, register: Register
) -> None:
    """Insert new scheme types, and snapshot the latest calculation's parameters unless a snapshot already exists."""
    load_id = mart.log.in_turn(run.id)
    source_types = star.scheme_type_dimension(register).withColumn(
        "loaded_at", timestamp_ntz_literal(run.clock)
    )
    steps = [
        *seeding_steps(mart.model, run),
        partial(mart.scheme_types.insert_absent, source_types, load_id),
    ]
    run_concurrently(results.sparkSession, steps)
    scheme_types = mart.scheme_types.read({*mart.log.loads(), load_id})
    model_dfs = (
        table.read()
        for table in (mart.model.risks, mart.model.categories, mart.model.impact_bands)
    )
    mart.parameters.insert_absent(
        star.parameter_snapshot(results, scheme_types, *model_dfs), load_id
    )


def write_load(
    mart: Mart,
    run: Run,
    results: DataFrame,
    register: Register,
    label: star.LoadLabel = "Valid",
) -> None:
    """Insert the result and register rows that are missing from the mart, without committing the load.

    The load id is based on its position among the committed loads. A restart therefore reuses its earlier writes,
    unless another load has committed since and may contain the same rows.
    """
    if label not in get_args(star.LoadLabel):
        raise ValueError(f"a load is labelled 'Valid' or 'Invalid', not {label!r}")
    table_sources = [
        (mart.schemes, star.scheme_dimension(register)),
        (mart.trustees, star.trustee_dimension(register)),
        (mart.statistic_totals, star.statistic_totals(results, label)),
        *(
            (table, star.facts(results, kind, label))
            for kind, table in mart.facts.items()
        ),
    ]
    load_id = mart.log.in_turn(run.id)
    inserts = (
        partial(table.insert_absent, rows, load_id) for table, rows in table_sources
    )
    run_concurrently(
        results.sparkSession,
        [partial(write_parameters, mart, run, results, register), *inserts],
    )


def commit_load(
    warehouse: Warehouse, run: Run, label: star.LoadLabel = "Valid"
) -> None:
    """Commit the run's load and make it queryable through the mart's table names."""
    log = warehouse.mart.log
    log.append(
        constant_frame(warehouse.spark, [(run.id, label, run.clock)], log.schema),
        log.in_turn(run.id),
    )
    warehouse.name_mart_tables()


def publish(
    warehouse: Warehouse,
    run: Run,
    results: DataFrame,
    register: Register,
    label: star.LoadLabel = "Valid",
) -> None:
    """Insert and commit the result and register rows that are missing from the mart. Published rows are immutable.

    `results` must contain complete calculations, since a calculation's totals are written only once.
    """
    write_load(warehouse.mart, run, results, register, label)
    commit_load(warehouse, run, label)


def publish_calculations(
    warehouse: Warehouse, run: Run, register: Register, label: star.LoadLabel = "Valid"
) -> None:
    """Publish every completed calculation that is not yet in the mart, and merge its scores.

    Usually only the current run's calculation is pending, and no earlier facts are read. Each is published under the
    id of the run that calculated it, so a later run can finish a partially published calculation.
    """
    completed = set.intersection(
        *(set(table.loads()) for table in warehouse.business.results.values())
    )
    pending = warehouse.business.calculations.read(
        completed - set(warehouse.mart.published.loads())
    )
    for calculation in pending.orderBy("calculation_id").collect():
        results = stored_results(warehouse, [calculation.run_id])
        steps = [
            partial(
                publish,
                warehouse,
                Run(calculation.run_id, run.clock),
                results,
                register,
                label,
            ),
            partial(merge_scores, warehouse.business.latest_scores, results),
        ]
        run_concurrently(warehouse.spark, steps)
        warehouse.mart.published.append(
            warehouse.business.calculations.read([calculation.run_id]),
            calculation.run_id,
        )


def published_facts(warehouse: Warehouse) -> DataFrame:
    """Union the three fact tables, adding a `fact_table` column that identifies each row's source."""
    tables = warehouse.mart.facts.items()
    facts = union_all(
        table.read().withColumn("fact_table", F.lit(FACT_TABLES[kind]))
        for kind, table in tables
    )
    return facts.select(
        "result_id", "fact_table", *facts.drop("result_id", "fact_table").columns
    )
