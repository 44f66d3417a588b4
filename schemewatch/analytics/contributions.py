"""Employer, restatement and sector-wide analytics over contributions, the largest dataset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemewatch.datasets import CONTRIBUTION_DUE_DAY
from schemewatch.functions.periods import ANNUAL, PERIOD_LABEL, MONTHS, YEAR, to_quarter
from schemewatch.functions.text import normalized_key
from schemewatch.operators.batches import (
    ENTITY,
    LOAD_TIME,
    PERIOD_KEY,
    has_period,
    aggregate_by_period,
    get_batch_rows,
    get_latest_batch_rows,
    summarise_batches,
)
from schemewatch.operators.skew import lookup_join, bucket_by_serial
from schemewatch.register import Register
from schemewatch.scoring.conduct import score_punctuality, receipt_day
from schemewatch.storage.scratch import checkpoint

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _coalesce_amount(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0)).cast("decimal(38,6)")


def summarize_employer_remittances(contributions: DataFrame) -> DataFrame:
    """Score indicator 1 (late contributions) and sum the late amounts per entity, period and employer."""
    derived_cols = {
        "employer_key": normalized_key("employer_name"),
        "day": receipt_day(),
    }
    receipts = get_latest_batch_rows(contributions).withColumns(derived_cols)
    is_late = F.col("day") > CONTRIBUTION_DUE_DAY
    measures = {
        "receipts": F.count("day"),
        "latest_day": F.max("day"),
        "late_receipts": F.count_if(is_late),
        "late_amount": _coalesce_amount(
            F.sum(F.when(is_late, F.col("contribution_amount")))
        ),
    }
    employers = aggregate_by_period(
        receipts.where("employer_name IS NOT NULL"), measures, by=["employer_key"]
    )
    return employers.where("receipts > 0").withColumn(
        "score", score_punctuality(F.col("latest_day"))
    )


def find_restatements(contributions: DataFrame) -> DataFrame:
    """Compare the first and latest batches of each period that was filed more than once."""
    batches = summarise_batches(
        contributions.where(has_period()), {"total": F.sum("contribution_amount")}
    )
    measures = {
        "batches": F.count("*"),
        "first_total": _coalesce_amount(F.min_by("total", LOAD_TIME)),
        "newest_total": _coalesce_amount(F.max_by("total", LOAD_TIME)),
        "all_batches_total": _coalesce_amount(F.sum("total")),
        "ends": F.array(F.min(LOAD_TIME), F.max(LOAD_TIME)),
    }
    restated = checkpoint(aggregate_by_period(batches, measures).where("batches > 1"))
    first_and_latest_batches = restated.select(
        *PERIOD_KEY, F.posexplode("ends").alias("end", LOAD_TIME)
    )
    lines = get_batch_rows(
        contributions.where("card_no IS NOT NULL"), first_and_latest_batches
    )
    members = lines.groupBy(*PERIOD_KEY, "card_no").agg(
        F.expr("sum(coalesce(contribution_amount, 0)) FILTER (WHERE end = 0) AS first"),
        F.expr(
            "sum(coalesce(contribution_amount, 0)) FILTER (WHERE end = 1) AS newest"
        ),
    )
    changes = {
        "members_added": F.expr("count_if(first IS NULL)"),
        "members_removed": F.expr("count_if(newest IS NULL)"),
        "members_changed": F.expr("count_if(first != newest)"),
    }
    return (
        restated.drop("ends")
        .join(aggregate_by_period(members, changes), PERIOD_KEY, "left")
        .fillna(0, list(changes))
    )


def estimate_distinct_contributors(
    contributions: DataFrame, register: Register, precision: int = 14
) -> DataFrame:
    """Estimate distinct contributor counts by tier and sector-wide, for each month, quarter and year.

    A single scan builds a HyperLogLog sketch per tier and month; all other rollup levels merge those sketches.
    With 2**precision buckets the standard error is 1.04 / sqrt(2**precision), which is 0.8% by default.
    """
    lines = contributions.where(
        F.col("card_no").isNotNull()
        & F.col(YEAR).isNotNull()
        & F.col(PERIOD_LABEL).isin(MONTHS)
    )
    sketch_aggs = [
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("card_no"), precision).alias("cards"),
    ]
    merge_aggs = [
        F.sum("row_count").alias("row_count"),
        F.hll_union_agg("cards").alias("cards"),
    ]
    tiers = register.schemes().selectExpr(
        ENTITY, "coalesce(string(tier_type), 'UNKNOWN') AS tier"
    )
    monthly = (
        lookup_join(lines, tiers, [ENTITY], bucket_by_serial("row_id"))
        .groupBy("tier", YEAR, PERIOD_LABEL)
        .agg(*sketch_aggs)
    )
    rollup_levels = monthly.withColumn(
        "tier", F.explode(F.array("tier", F.lit("ALL")))
    ).withColumn(
        PERIOD_LABEL, F.explode(F.array(PERIOD_LABEL, to_quarter(), F.lit(ANNUAL)))
    )
    totals = rollup_levels.groupBy("tier", YEAR, PERIOD_LABEL).agg(*merge_aggs)
    return totals.withColumn("contributors", F.hll_sketch_estimate("cards")).drop(
        "cards"
    )


def estimate_amount_quantiles(
    contributions: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate the sector-wide median and upper quantiles of contributions per period, using the latest batches.

    Each quantile is a filed amount with a relative rank error of at most 1 / `accuracy`. The sketch uses doubles,
    which lose precision on large amounts, so a second pass recovers the original decimal values.
    """
    amount = F.col("contribution_amount")
    lines = get_latest_batch_rows(contributions).where(amount.isNotNull())
    rounded = amount.cast("double")
    estimates = F.percentile_approx(rounded, list(QUANTILES.values()), accuracy).alias(
        "estimates"
    )
    period_stats = lines.groupBy(YEAR, PERIOD_LABEL).agg(
        F.count("*").alias("amount_count"), estimates
    )
    quantile_aggs = (
        F.min(F.when(rounded == F.get("estimates", i), amount)).alias(name)
        for i, name in enumerate(QUANTILES)
    )
    joined = lookup_join(
        lines, period_stats, [YEAR, PERIOD_LABEL], bucket_by_serial("row_id")
    )
    return joined.groupBy(YEAR, PERIOD_LABEL, "amount_count").agg(*quantile_aggs)
