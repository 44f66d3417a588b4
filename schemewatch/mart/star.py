"""Dimension and fact builders for the mart's star schema."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemewatch.catalogue import (
    SCHEME_KRI,
    SCHEME_TYPE_WEIGHT,
    SCHEME_TYPE_COUNT,
    STATISTIC,
)
from schemewatch.functions.periods import PERIOD_LABEL, YEAR
from schemewatch.register import TRUSTEE, Register

# Set on every fact in a load so that reports can exclude trial or faulty loads.
LoadLabel = Literal["Valid", "Invalid"]


def scheme_dimension(register: Register) -> DataFrame:
    return register.with_providers(register.schemes()).selectExpr(
        "entity_id AS scheme_id",
        "entity_name AS scheme_name",
        "scheme_type_code",
        "trustee_id",
        "custodian_id",
        "fund_manager_id",
    )


def trustee_dimension(register: Register) -> DataFrame:
    return register.registered(TRUSTEE).selectExpr(
        "entity_id AS trustee_id", "entity_name AS trustee_name"
    )


def scheme_type_dimension(register: Register) -> DataFrame:
    return register.scheme_types().withColumn(
        "scheme_type_weight", F.lit(SCHEME_TYPE_WEIGHT)
    )


def facts(results: DataFrame, kind: str, label: LoadLabel) -> DataFrame:
    """Convert stored results of the given kind to fact rows. Statistics are rounded to two decimal places."""
    value = F.round("raw_value", 2) if kind == STATISTIC else F.col("raw_value")
    return results.where(F.col("result_kind") == kind).withColumns(
        {
            "calc_date": F.col("calculated_at").cast("date"),
            "valid_invalid": F.lit(label),
            "fact_value": value,
        }
    )


def statistic_totals(results: DataFrame, label: LoadLabel = "Valid") -> DataFrame:
    """Sum each statistic over all schemes per run, reporting it under the most frequent period in its results."""
    keys = ["calculation_id", "indicator_id"]
    per_period = (
        results.where(F.col("result_kind") == STATISTIC)
        .groupBy(*keys, YEAR, PERIOD_LABEL)
        .agg(
            F.count("*").alias("rows"),
            F.sum("raw_value").alias("total"),
            F.max("calculated_at").alias("latest"),
        )
    )
    totals = per_period.groupBy(keys).agg(
        F.sum("rows").alias("results"),
        F.round(F.sum("total"), 2).cast("decimal(30,2)").alias("total_value"),
        F.max("latest").cast("date").alias("calc_date"),
        F.lit(label).alias("valid_invalid"),
        F.max(F.struct("rows", YEAR, PERIOD_LABEL)).alias("usual"),
    )
    return totals.select("*", f"usual.{YEAR}", f"usual.{PERIOD_LABEL}").drop("usual")


def parameter_snapshot(
    results: DataFrame,
    scheme_types: DataFrame,
    risks: DataFrame,
    categories: DataFrame,
    impact_bands: DataFrame,
) -> DataFrame:
    """Snapshot the scheme types, indicators and impact row in effect for the latest run that scored schemes.

    Pass the model tables as stored, so that the snapshot records each row's load timestamp.
    """
    latest_run = results.where(F.col("result_kind") == SCHEME_KRI).agg(
        F.max("calculation_id")
    )
    top_band = impact_bands.agg(
        F.expr("max(struct(impact_factor_id, loaded_at AS impact_factor_loaded_at))")
    )
    weighted_types = (
        scheme_types.where("scheme_type_code IS NOT NULL")
        .groupBy("scheme_type_code")
        .agg(
            F.max("scheme_type_weight").alias("scheme_type_weight"),
            F.min("loaded_at").alias("scheme_type_loaded_at"),
        )
        .orderBy(F.desc("scheme_type_code"))
        .limit(SCHEME_TYPE_COUNT)
        .agg(F.collect_list(F.struct("*")))
    )
    indicators = risks.selectExpr(
        "kri_id", "risk_category_id", "loaded_at AS risk_loaded_at"
    ).join(
        categories.selectExpr(
            "risk_category_id", "loaded_at AS risk_category_loaded_at"
        ),
        "risk_category_id",
    )
    active_params = indicators.withColumns(
        {
            "calculation_id": latest_run.scalar(),
            "band": top_band.scalar(),
            "types": weighted_types.scalar(),
        }
    )
    snapshot = active_params.select(
        "calculation_id", *indicators.columns, "band.*", F.inline("types")
    )
    return snapshot.where("calculation_id IS NOT NULL")
