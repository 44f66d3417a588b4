"""Setup jobs for the business layer and the mart."""

import hashlib
from collections.abc import Callable
from functools import partial

from schemewatch import catalogue
from schemewatch.functions.periods import timestamp_ntz_literal
from schemewatch.mart import model
from schemewatch.operators.frames import run_concurrently
from schemewatch.register import SCHEME, Register
from schemewatch.warehouse import RiskModel, Run, Warehouse


def seeding_steps(tables: RiskModel, run: Run) -> list[Callable[[], None]]:
    """Return the steps that insert missing catalogue rows into the risk model tables.

    The load id is a hash of the catalogue's content, so reseeding is a no-op until the catalogue changes.
    """
    content = repr((catalogue.RISK_CATEGORIES, catalogue.RISKS, catalogue.IMPACT_BANDS))
    load_id = f"catalogue-{hashlib.sha256(content.encode()).hexdigest()[:12]}"
    seeds = (
        (tables.categories, model.risk_categories),
        (tables.risks, model.risks),
        (tables.impact_bands, model.impact_bands),
    )
    # The catalogue is a few dozen constant rows, so one file per table is enough.
    return [
        partial(
            table.insert_absent,
            build_rows(table.spark)
            .withColumn("loaded_at", timestamp_ntz_literal(run.clock))
            .coalesce(1),
            load_id,
        )
        for table, build_rows in seeds
        if not table.has(load_id)
    ]


def create_tables(warehouse: Warehouse, run: Run) -> None:
    """Create missing business and mart tables, seed the risk model in both, and register the mart's table names."""
    layers = (warehouse.business, warehouse.mart)
    seed_steps = (step for layer in layers for step in seeding_steps(layer.model, run))
    run_concurrently(
        warehouse.spark,
        [*seed_steps, *(table.create for layer in layers for table in layer.tables())],
    )
    warehouse.name_mart_tables()


def load_business_dimensions(
    warehouse: Warehouse, run: Run, register: Register
) -> None:
    """Insert new schemes and trustees into the business layer. Existing rows are never updated."""

    def load_dimension(kind: str) -> None:
        scheme_type_key = (
            "scheme_type_key" if kind == SCHEME else "NULL AS scheme_type_key"
        )
        rows = register.registered(kind).selectExpr(
            "entity_id", "entity_name", scheme_type_key
        )
        warehouse.business.entities[kind].insert_absent(rows, run.id)

    run_concurrently(
        warehouse.spark,
        (partial(load_dimension, kind) for kind in warehouse.business.entities),
    )
