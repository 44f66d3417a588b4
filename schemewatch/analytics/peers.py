"""Cluster schemes into peer groups by asset allocation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemewatch.functions.bands import Ratio, count_true
from schemewatch.operators.batches import ENTITY, current, has_period, summarise_batches
from schemewatch.operators.kmeans import refine_clusters
from schemewatch.operators.ranking import with_row_number
from schemewatch.register import SCHEME, Register
from schemewatch.scoring.prudential import (
    ALLOCATION_CAPS,
    allocation_is_complete,
    allocation_limits,
)
from schemewatch.storage.scratch import checkpoint


def assign_peer_groups(
    portfolios: DataFrame, register: Register, num_groups: int = 4
) -> DataFrame:
    """Return each scheme's `peer_group` and centroid distance, based on its current shares of the seven asset classes.

    K-means is initialized with equal-sized groups ordered by government securities share, the usual heuristic for how
    conservatively a scheme invests, so the result is never worse than that baseline.
    """
    current_batches = current(
        summarise_batches(portfolios, allocation_limits().measures)
    )
    allocations = current_batches.where(has_period() & allocation_is_complete())
    shares = (
        Ratio(F.col(asset_class), F.col("total_aum")).value.alias(asset_class)
        for asset_class in ALLOCATION_CAPS
    )
    points = checkpoint(
        allocations.join(register.codes(SCHEME), ENTITY).select(ENTITY, *shares)
    )
    points = with_row_number(points, ["government_securities", ENTITY], "rank", start=0)
    group_size, remainder = divmod(points.count(), num_groups)
    start_ranks = (
        group * group_size + min(group, remainder) for group in range(num_groups)
    )
    initial_group = count_true(F.col("rank") >= rank for rank in start_ranks) - 1
    clustered = refine_clusters(points, list(ALLOCATION_CAPS), initial_group)
    return clustered.selectExpr(
        ENTITY,
        "government_securities AS government_share",
        "`group` AS peer_group",
        "distance",
    )
