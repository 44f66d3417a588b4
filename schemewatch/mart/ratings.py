"""Supervisory metrics computed from stored results: weighted scores, impact, sector totals and an overall rating."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemewatch.catalogue import (
    IMPACT_BANDS,
    SCHEME_KRI,
    SCHEME_TYPE_WEIGHT,
    SCHEME_TYPE_COUNT,
    STATISTIC,
    TRUSTEE_KRI,
    is_score,
    stat_id,
)
from schemewatch.functions.bands import Ratio, at_most, score_by_bands, below
from schemewatch.mart import model
from schemewatch.operators.batches import ENTITY
from schemewatch.operators.ranking import last_row
from schemewatch.operators.skew import bucket_by_hash, salted_join, with_group_aggregate
from schemewatch.register import Register

RUN = "calculation_id"
RECENCY = [RUN, "result_id"]

# The statistics used to measure a scheme's share of the sector.
IMPACT_BASES = {stat_id(25): "assets", stat_id(2): "members"}


def _aggregate_by_category(
    scores: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute the indicator count, category_weight and weighted mean of each value column per key and risk category.

    `scores` has one row per key and indicator, so groups are small and downstream steps can reuse a single shuffle.
    """
    spark = scores.sparkSession
    weights = model.risks(spark).join(model.risk_categories(spark), "risk_category_id")
    weighted = scores.join(
        F.broadcast(weights), F.col("indicator_id") == F.col("kri_id")
    ).repartition(*keys)
    weight = F.col("kri_weight").cast("double")
    return weighted.groupBy(*keys, "risk_category_id").agg(
        F.count("*").alias("indicators"),
        F.max("category_weight").cast("double").alias("category_weight"),
        *(
            (F.sum(F.col(name) * weight) / F.sum(weight)).alias(name)
            for name in value_cols
        ),
    )


def risk_profiles(results: DataFrame) -> DataFrame:
    """Compute the weighted mean score per run, entity and risk category, along with the entity's overall_score.

    Both are normalised by the weights present, so a missing indicator neither raises nor lowers them.
    """
    scores = (
        results.where(is_score() & F.col("raw_value").isNotNull())
        .groupBy(RUN, ENTITY, "indicator_id")
        .agg(F.max_by("raw_value", "result_id").alias("category_score"))
    )
    window = Window.partitionBy(RUN, ENTITY)
    overall = F.expr("sum(category_score * category_weight)").over(window) / F.sum(
        "category_weight"
    ).over(window)
    categories = _aggregate_by_category(scores, [RUN, ENTITY], ["category_score"])
    return categories.withColumn("overall_score", overall).drop("category_weight")


def _select_size_results(results: DataFrame) -> DataFrame:
    """Select the results that measure scheme size and label each with its `basis`."""
    sizes = results.where(
        (F.col("result_kind") == STATISTIC) & F.col("indicator_id").isin(*IMPACT_BASES)
    )
    basis = F.coalesce(
        *(
            F.when(F.col("indicator_id") == indicator, name)
            for indicator, name in IMPACT_BASES.items()
        )
    )
    return sizes.where("raw_value IS NOT NULL").select(
        RUN, "result_id", ENTITY, basis.alias("basis"), "raw_value"
    )


def _with_impact(sizes: DataFrame, sector_keys: Sequence[str]) -> DataFrame:
    """Add each row's sector_share within its `sector_keys` group, and the impact_value for that share."""
    with_totals = with_group_aggregate(
        sizes, sector_keys, bucket_by_hash(ENTITY), "sector_total", F.sum, "raw_value"
    )
    share = Ratio(F.col("raw_value"), F.col("sector_total"))
    *lower_bands, top_band = IMPACT_BANDS
    bands = [
        below(lower_bands[0].share_from, None),
        *(below(band.share_to, band.value) for band in lower_bands),
        at_most(top_band.share_to, top_band.value),
    ]
    return with_totals.withColumns(
        {
            "sector_share": share.value,
            "impact_value": score_by_bands(share, *bands, otherwise=None),
        }
    )


def impact_bands(results: DataFrame) -> DataFrame:
    """Compute each scheme's share of sector assets and members per run, with the corresponding impact band."""
    sizes = (
        _select_size_results(results)
        .groupBy(RUN, ENTITY, "basis")
        .agg(F.max_by("raw_value", "result_id").alias("raw_value"))
    )
    return _with_impact(sizes, [RUN, "basis"]).select(
        RUN, ENTITY, "basis", "sector_share", "impact_value"
    )


def sector_rollup(results: DataFrame, register: Register) -> DataFrame:
    """Sum each run's statistics over registered schemes by scheme type, tier, trustee and for the whole sector."""
    per_scheme = (
        results.where(F.col("result_kind") == STATISTIC)
        .groupBy(RUN, "indicator_id", ENTITY)
        .agg(F.sum("raw_value").alias("value"))
    )
    groups = F.expr(
        "map('scheme_type', scheme_type_code, 'tier', string(tier_type), 'trustee', trustee_id)"
    )
    levels = F.explode(F.map_concat(groups, F.expr("map('sector', 'ALL')"))).alias(
        "level_name", "group_code"
    )
    schemes = register.with_providers(register.schemes())
    exploded = per_scheme.join(schemes, ENTITY).select(
        RUN, "indicator_id", "value", levels
    )
    return (
        exploded.fillna("UNKNOWN", ["group_code"])
        .groupBy(RUN, "indicator_id", "level_name", "group_code")
        .agg(F.count("*").alias("schemes"), F.sum("value").alias("total_value"))
    )


def _apply_mitigation(
    score: Column, relief_per_point: float, max_relief: float
) -> Column:
    """Reduce the part of a score above 1 by a fraction per mitigation point, so the score never falls below 1."""
    points = F.expr(
        "coalesce(double(regulatory_mitigation), 0) + coalesce(double(onsite_mitigation), 0)"
    )
    relief = F.least(F.greatest(points, F.lit(0)) * relief_per_point, F.lit(max_relief))
    return score - (score - 1) * relief


def _likelihood(
    results: DataFrame, schemes: DataFrame, exprs: Mapping[str, Column]
) -> DataFrame:
    """Compute each expression's weighted mean per scheme, over its own and its trustee's latest indicator scores."""
    score_key = ["result_kind", ENTITY, "indicator_id"]
    scores = results.where(is_score() & F.col("raw_value").isNotNull()).withColumns(
        dict(exprs)
    )
    latest = last_row(scores.select(*score_key, *RECENCY, *exprs), score_key, RECENCY)
    trustee_scores = latest.where(
        F.col("result_kind") == TRUSTEE_KRI
    ).withColumnRenamed(ENTITY, "trustee_id")
    inherited = salted_join(
        schemes.select(ENTITY, "trustee_id"), trustee_scores, ["trustee_id"], by=ENTITY
    )
    combined = latest.where(F.col("result_kind") == SCHEME_KRI).unionByName(
        inherited.drop("trustee_id")
    )
    # Round so that floating-point error cannot push a mean of equal scores across a band boundary.
    means = (
        F.expr(
            f"round(sum({name} * category_weight) / sum(category_weight), 9) AS {name}"
        )
        for name in exprs
    )
    categories = _aggregate_by_category(combined, [ENTITY], list(exprs))
    return categories.groupBy(ENTITY).agg(
        F.sum("indicators").alias("indicators"), *means
    )


def _latest_impact(results: DataFrame) -> DataFrame:
    """Return the higher of each scheme's latest asset and member impact bands, clamping to the top band."""
    top_band = IMPACT_BANDS[-1]
    sizes = _with_impact(
        last_row(_select_size_results(results), [ENTITY, "basis"], RECENCY), ["basis"]
    )
    impact = F.when(
        F.col("sector_share") > top_band.share_to, top_band.value
    ).otherwise(F.col("impact_value"))
    return sizes.groupBy(ENTITY).agg(F.max(impact).alias("impact_value"))


def net_risk_ratings(
    results: DataFrame,
    register: Register,
    relief_per_point: float = 0.1,
    max_relief: float = 0.6,
    type_weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Rate each registered scheme from 1 (routine supervision) to 4, based on likelihood times impact.

    - gross_score is the weighted mean of the latest scores of the scheme's own and its trustee's indicators.
    - net_score is the same mean after mitigation. The risk model does not define the value of a mitigation point,
      so it is configured through `relief_per_point` and `max_relief`.
    - impact_value is based on the scheme's latest sector share, defaulting to the lowest if no size was reported.
    - net_risk is net_score times impact_value times the weight of the scheme's type relative to an equal split.
      `type_weights` maps scheme_type_code to weight; missing types default to an equal share.
    - rating is the impact band whose risk range contains net_risk. Most schemes are too small ever to exceed the
      lowest range, so the rounded, weighted net score acts as a floor. The rating is null if there is no score.
    """
    schemes = register.with_providers(register.schemes())
    gross = F.col("raw_value").cast("double")
    scores = {
        "gross_score": gross,
        "net_score": _apply_mitigation(gross, relief_per_point, max_relief),
    }
    rated = schemes.join(_likelihood(results, schemes, scores), ENTITY, "left")
    rated = rated.join(_latest_impact(results), ENTITY, "left")
    rated = rated.fillna({"indicators": 0, "impact_value": IMPACT_BANDS[0].value})
    overrides = (
        F.when(F.col("scheme_type_code") == code, float(weight))
        for code, weight in (type_weights or {}).items()
    )
    likelihood = F.col("net_score") * (
        F.coalesce(*overrides, F.lit(float(SCHEME_TYPE_WEIGHT))) * SCHEME_TYPE_COUNT
    )
    net_risk = likelihood * F.col("impact_value")
    max_rating = IMPACT_BANDS[-1].value
    risk_bands = (below(band.risk_to, band.value) for band in IMPACT_BANDS)
    rating = F.greatest(
        score_by_bands(net_risk, *risk_bands, otherwise=max_rating),
        F.round(likelihood).cast("int"),
    )
    return rated.select(
        F.col(ENTITY).alias("scheme_id"),
        "scheme_type_code",
        "trustee_id",
        "indicators",
        *scores,
        "impact_value",
        net_risk.alias("net_risk"),
        F.when(rating > max_rating, max_rating).otherwise(rating).alias("rating"),
    )
