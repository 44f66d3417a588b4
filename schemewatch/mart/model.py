"""The risk catalogue as DataFrames."""

from pyspark.sql import DataFrame, SparkSession

from schemewatch.catalogue import (
    IMPACT_BANDS,
    RISK_CATEGORIES,
    RISKS,
    category_id,
    kri_id,
)
from schemewatch.operators.frames import as_struct, constant_frame
from schemewatch.storage import schemas


def _build_model_frame(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Build a DataFrame for a model table, omitting the trailing `loaded_at` column."""
    return constant_frame(spark, rows, as_struct(schema)[:-1])


def risk_categories(spark: SparkSession) -> DataFrame:
    rows = [
        (category_id(category.number), category.name, category.weight)
        for category in RISK_CATEGORIES
    ]
    return _build_model_frame(spark, rows, schemas.RISK_CATEGORY)


def risks(spark: SparkSession) -> DataFrame:
    measure_labels = {True: "Qualitative Measure", False: "Quantitative Measure"}
    rows = [
        (
            kri_id(risk.number),
            risk.name,
            category_id(risk.category),
            risk.weight,
            measure_labels[risk.qualitative],
        )
        for risk in RISKS
    ]
    return _build_model_frame(spark, rows, schemas.RISK)


def impact_bands(spark: SparkSession) -> DataFrame:
    """Return the impact bands, numbered from 1. Assets and members use the same thresholds."""
    rows = [
        (
            band_id,
            band.value,
            *(band.share_from, band.share_to) * 2,
            band.risk_from,
            band.risk_to,
        )
        for band_id, band in enumerate(IMPACT_BANDS, 1)
    ]
    return _build_model_frame(spark, rows, schemas.IMPACT_FACTOR)
