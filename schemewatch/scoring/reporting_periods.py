"""Current reporting periods and missing returns for each entity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemewatch import datasets
from schemewatch.functions.periods import (
    PERIOD_LABEL,
    MONTHS,
    YEAR,
    month_number,
    month_start,
    to_quarter,
)
from schemewatch.operators.batches import ENTITY, LOAD_TIME, summarise_batches
from schemewatch.operators.skew import salted_join
from schemewatch.register import SCHEME, Register
from schemewatch.storage.scratch import checkpoint

MONTHLY_DATASETS = (
    datasets.PORTFOLIO,
    datasets.HOLDINGS,
    datasets.CONTRIBUTIONS,
    datasets.ACCRUED_BENEFITS,
)


def get_latest_batches(envelopes: DataFrame) -> DataFrame:
    """Return the batch count, the latest batch and the period of its last-loaded row, per dataset and entity."""
    batches = (
        summarise_batches(envelopes, {"rows": F.count("*")}, by=["dataset"])
        .groupBy("dataset", ENTITY, LOAD_TIME)
        .agg(
            F.sum("rows").alias("rows"),
            F.max_by(F.struct(YEAR, PERIOD_LABEL), "last_row_id").alias("period"),
        )
    )
    latest_batches = batches.groupBy("dataset", ENTITY).agg(
        F.count("*").alias("batches"),
        F.max(LOAD_TIME).alias("newest_load"),
        F.max_by("rows", LOAD_TIME).alias("newest_rows"),
        *(
            F.max_by(f"period.{name}", LOAD_TIME).alias(name)
            for name in (YEAR, PERIOD_LABEL)
        ),
    )
    with_dates = latest_batches.withColumns(
        {"quarter_label": to_quarter(), "month_start": month_start()}
    )
    return with_dates.withColumn(
        "previous_month_start", F.add_months("month_start", -1)
    )


def find_missing_returns(
    envelopes: DataFrame,
    register: Register,
    monthly_datasets: Sequence[str] = MONTHLY_DATASETS,
) -> DataFrame:
    """Find the monthly returns that registered schemes have not filed, with the responsible trustee.

    A month is due once any entity has filed for it. Each year's months are stored as a 12-bit mask, so rows are
    produced only for the missing months.
    """
    monthly_rows = envelopes.where(F.col("dataset").isin(*monthly_datasets)).withColumn(
        "month", month_number()
    )
    yearly_masks = monthly_rows.groupBy(ENTITY, "dataset", YEAR).agg(
        F.expr("bit_or(shiftleft(1, month - 1)) AS filed")
    )
    filed_masks = checkpoint(yearly_masks.dropna())
    due_masks = filed_masks.groupBy("dataset", YEAR).agg(F.bit_or("filed").alias("due"))
    schemes = register.with_providers(register.registered(SCHEME))
    scheme_datasets = schemes.select(
        ENTITY, "trustee_id", F.explode(F.lit(list(monthly_datasets))).alias("dataset")
    )
    expected = salted_join(scheme_datasets, due_masks, ["dataset"], by=ENTITY).join(
        filed_masks, [ENTITY, "dataset", YEAR], "left"
    )
    missing_masks = expected.withColumn(
        "owed", F.expr("due & ~coalesce(filed, 0)")
    ).where("owed != 0")
    missing_months = missing_masks.select(
        "*", F.posexplode(F.lit(MONTHS)).alias("bit", PERIOD_LABEL)
    ).where("getbit(owed, bit) = 1")
    return missing_months.select(ENTITY, "dataset", YEAR, PERIOD_LABEL, "trustee_id")
