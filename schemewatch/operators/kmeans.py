"""Lloyd's k-means, initialised from caller-supplied cluster assignments.

MLlib's DataFrame API only supports random initialisation. Fixed initial assignments make the clusters reproducible,
and since no iteration increases the sum of squared distances, the result is never worse than the initial clustering.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centres = dict[int, np.ndarray]


def _squared_distance(features: Sequence[str], centre: np.ndarray) -> str:
    return " + ".join(
        f"pow({feature} - ({float(coord)!r}D), 2)"
        for feature, coord in zip(features, centre, strict=True)
    )


def _nearest_centre(features: Sequence[str], centres: Centres) -> Column:
    candidates = (
        f"struct({_squared_distance(features, centre)} AS gap, {cluster_id} AS id)"
        for cluster_id, centre in centres.items()
    )
    return F.expr(f"array_min(array({', '.join(candidates)})).id")


def _update_centres(
    points: DataFrame, features: Sequence[str], old: Column, new: Column
) -> tuple[Centres, float]:
    """Return the centres of the `new` clusters and the fraction of points reassigned. Collects up to k^2 rows."""
    feature_sums = F.array(*map(F.sum, features))
    grouped = points.groupBy(old.alias("old"), new.alias("new"))
    transitions = grouped.agg(
        F.count("*").alias("size"), feature_sums.alias("totals")
    ).collect()
    centres = {}
    for cluster_id in sorted({row.new for row in transitions}):
        partials = [row for row in transitions if row.new == cluster_id]
        centres[cluster_id] = np.sum([row.totals for row in partials], axis=0) / sum(
            row.size for row in partials
        )
    num_reassigned = sum(row.size for row in transitions if row.old != row.new)
    return centres, num_reassigned / max(sum(row.size for row in transitions), 1)


def refine_clusters(
    points: DataFrame,
    features: Sequence[str],
    start: Column,
    tolerance: float = 0.005,
    max_iterations: int = 1000,
) -> DataFrame:
    """Run k-means and add each point's cluster (`group`) and `distance` to its centre. Equal points share a cluster.

    Converges once the fraction of points that would be reassigned is at most `tolerance`, and raises an error if that
    takes more than `max_iterations`. `points` is scanned once per iteration, so it should be checkpointed.
    """
    centres, _ = _update_centres(points, features, start, start)
    if not centres:
        return points.withColumns({"group": F.lit(0), "distance": F.lit(0.0)})
    assignment = start
    for iteration in range(max_iterations):
        nearest = _nearest_centre(features, centres)
        next_centres, reassigned_fraction = _update_centres(
            points, features, assignment, nearest
        )
        if iteration > 0 and reassigned_fraction <= tolerance:
            break
        assignment, centres = nearest, next_centres
    else:
        raise RuntimeError(
            f"the groups have not settled after {max_iterations} iterations"
        )
    when_clauses = " ".join(
        f"WHEN {cluster_id} THEN sqrt({_squared_distance(features, centre)})"
        for cluster_id, centre in centres.items()
    )
    return points.withColumn("group", assignment).withColumn(
        "distance", F.expr(f"CASE `group` {when_clauses} END")
    )
