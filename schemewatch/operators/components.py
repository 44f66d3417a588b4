"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each pass relabels every node with the minimum of itself and its neighbours under some ordering. A random ordering
merges a constant fraction of the nodes regardless of graph topology, so even a long chain needs only O(log n)
passes. Fully contracted components are excluded from later passes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemewatch.operators.skew import salted_join
from schemewatch.storage.scratch import checkpoint

# A merged node has its members' minimum label, so reusing the ordering lets it absorb its neighbours in the next pass.
_PASSES_PER_ORDER = 3


def _simplify_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.where("node != neighbour").selectExpr(
        "least(node, neighbour) AS node", "greatest(node, neighbour) AS neighbour"
    )
    return checkpoint(canonical_edges.distinct())


def _min_label(pass_index: int) -> Column:
    """Aggregate function: return the minimum label under this pass's ordering.

    Natural ordering is used first because it contracts, in one pass, any group whose nodes all link to the smallest.
    """
    seed = pass_index // _PASSES_PER_ORDER
    return F.min_by("name", F.xxhash64(F.lit(seed), "name")) if seed else F.min("name")


def _compute_new_labels(edges: DataFrame, pass_index: int) -> DataFrame:
    symmetric = edges.selectExpr(
        "inline(array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour)))"
    )
    candidates = symmetric.select(
        "node", F.explode(F.array("node", "neighbour")).alias("name")
    )
    return checkpoint(
        candidates.groupBy("node").agg(_min_label(pass_index).alias("name"))
    )


def _relabel_nodes(
    df: DataFrame, column: str, names: DataFrame, salt_by: str
) -> DataFrame:
    """Replace the nodes in `column` with their new labels, if any. Salting on `salt_by` handles high-degree nodes."""
    joined = salted_join(df, names.toDF(column, "new_name"), [column], salt_by, "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).select(df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node linked to another in a two-column edge list.

    Each component is identified by an arbitrary one of its nodes.
    """
    edges = _simplify_edges(edges.toDF("node", "neighbour"))
    label_history = []
    while not edges.isEmpty():
        labels = _compute_new_labels(edges, len(label_history))
        edges = _simplify_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "node", labels, "neighbour"),
                "neighbour",
                labels,
                "node",
            )
        )
        label_history.append(labels)
    components = label_history.pop() if label_history else edges
    for labels in reversed(label_history):
        components = checkpoint(_relabel_nodes(labels, "name", components, "node"))
    return components.toDF("node", "component")
