"""The sector's credit exposure to each issuer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemewatch.functions.periods import PERIOD_LABEL, YEAR
from schemewatch.functions.text import trim_and_lower
from schemewatch.operators.batches import (
    ENTITY,
    PERIOD_KEY,
    aggregate_by_period,
    get_latest_batch_rows,
)
from schemewatch.operators.skew import lookup_join, bucket_by_hash, with_group_aggregate
from schemewatch.register import SCHEME, Register
from schemewatch.storage.scratch import checkpoint

UNKNOWN_ISSUER = "UNKNOWN"
_SCALE = 10**18


def _safe_share(amount_col: str, total_col: str) -> Column:
    """Return amount / total, or null unless total > 0. Divides as decimals where they fit, so equal shares tie."""
    share = (
        F.try_divide(F.try_multiply(amount_col, F.lit(_SCALE)), total_col).cast(
            "double"
        )
        / _SCALE
    )
    return F.when(
        F.col(total_col) > 0,
        F.coalesce(share, F.col(amount_col).cast("double") / F.col(total_col)),
    )


def compute_issuer_exposures(holdings: DataFrame, register: Register) -> DataFrame:
    """Compute exposure, impairments and the most concentrated scheme per period and issuer.

    Uses the latest batches of registered schemes. Issuer names are trimmed and matched case-insensitively. A scheme's
    concentration is the issuer's share of its portfolio; ties go to the lowest entity_id.
    """
    issuer = F.coalesce(
        F.nullif(trim_and_lower("issuer_name"), F.lit("")), F.lit(UNKNOWN_ISSUER)
    )
    amounts = {"held": F.sum("market_value"), "impaired": F.sum("amount_impaired")}
    positions = aggregate_by_period(
        get_latest_batch_rows(holdings).withColumn("issuer", issuer),
        amounts,
        by=["issuer"],
    )
    positions = lookup_join(
        positions, register.codes(SCHEME), [ENTITY], bucket_by_hash("issuer")
    )
    positions = checkpoint(positions.fillna(0, list(amounts)))
    positions = with_group_aggregate(
        positions, PERIOD_KEY, bucket_by_hash("issuer"), "portfolio", F.sum, "held"
    )
    positions = positions.withColumn("concentration", _safe_share("held", "portfolio"))

    sort_key = F.when(
        F.isnotnull("concentration"),
        F.struct((-F.col("concentration")).alias("rank"), ENTITY),
    )
    issuers = positions.groupBy(YEAR, PERIOD_LABEL, "issuer").agg(
        F.sum("held").alias("exposure"),
        F.sum("impaired").alias("impaired"),
        F.count("*").alias("schemes"),
        F.count_if(F.col("impaired") > 0).alias("impairing_schemes"),
        F.min(sort_key)[ENTITY].alias("top_scheme"),
        F.max("concentration").alias("top_concentration"),
    )
    issuers = checkpoint(issuers)
    with_totals = with_group_aggregate(
        issuers,
        [YEAR, PERIOD_LABEL],
        bucket_by_hash("issuer"),
        "sector",
        F.sum,
        "exposure",
    )
    sector_share = _safe_share("exposure", "sector").alias("sector_share")
    return with_totals.select(
        *issuers.columns[:-2], sector_share, *issuers.columns[-2:]
    )
