"""Tests for the smaller jobs, including their behavior on reruns."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from schemewatch.operators.frames import constant_frame
from schemewatch.plans.publish import publish, published_facts
from schemewatch.plans.setup import create_tables, load_business_dimensions
from schemewatch.plans.validate import validate
from schemewatch.register import APPOINTMENT_SCHEMA, ENTITY_SCHEMA, Register
from schemewatch.sources.extract import Extract
from schemewatch.warehouse import Run
from tests.support import collect_rows

JUNE = datetime(2024, 6, 1)
JULY = datetime(2024, 7, 1)


def make_register(spark, *schemes: tuple[str, str]) -> Register:
    entities = [
        (key, "scheme", code, name, None, None)
        for key, (code, name) in enumerate(schemes)
    ]
    return Register(
        constant_frame(spark, entities, ENTITY_SCHEMA),
        constant_frame(spark, [], APPOINTMENT_SCHEMA),
    )


def test_validate_raises_when_rules_are_missing(spark, warehouse, sample_extract):
    extract = Extract(spark, sample_extract)
    with pytest.raises(LookupError, match="no mandatory-field rules"):
        validate(warehouse, Run("1"), extract.filings, extract.register)


def test_dimension_load_does_not_update_existing_scheme_name(spark, warehouse):
    load_business_dimensions(
        warehouse,
        Run("1"),
        make_register(spark, ("S", "First"), ("S", "Entered twice")),
    )
    load_business_dimensions(
        warehouse, Run("2"), make_register(spark, ("S", "Renamed"), ("s", "New"))
    )
    assert collect_rows(warehouse.business.entities["scheme"].read()) == [
        ("S", "First", None),
        ("s", "New", None),
    ]


def test_model_is_seeded_once_and_weights_sum_to_100_percent(warehouse):
    for run in (Run("1", JUNE), Run("2", JULY)):
        create_tables(warehouse, run)
    for model in (warehouse.business.model, warehouse.mart.model):
        assert collect_rows(
            model.categories.read().groupBy("loaded_at").sum("category_weight")
        ) == [(JUNE, 1)]
        totals_df = (
            model.risks.read()
            .groupBy("risk_category_id")
            .agg(F.round(F.sum("kri_weight"), 1).alias("total"))
        )
        assert collect_rows(totals_df, "total") == [(100,)] * 6


def test_republishing_preserves_existing_facts_and_parameters(
    spark, warehouse, sample_extract
):
    extract = Extract(spark, sample_extract)
    publish(
        warehouse,
        Run("1", JUNE),
        extract.history.where("calculation_id = 9"),
        extract.register,
    )
    for run_id in ("2", "3"):
        results_df = extract.history.where("calculation_id IN (9, 10)")
        publish(warehouse, Run(run_id, JULY), results_df, extract.register, "Invalid")
    assert set(
        collect_rows(published_facts(warehouse), "calculation_id", "valid_invalid")
    ) == {(9, "Valid"), (10, "Invalid")}
    assert published_facts(warehouse).count() == results_df.count()
    snapshots = warehouse.mart.parameters.read().groupBy(
        "calculation_id", "risk_loaded_at", "scheme_type_loaded_at"
    )
    assert collect_rows(snapshots.count()) == [
        (9, JUNE, JUNE, 232),
        (10, JUNE, JUNE, 232),
    ]
    with pytest.raises(ValueError, match="labelled"):
        publish(warehouse, Run("4"), results_df, extract.register, "valid")
