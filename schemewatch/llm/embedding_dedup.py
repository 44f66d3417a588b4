"""Cluster near-duplicate embeddings by cosine similarity, using one navigable small-world graph per shard.

1. Deduplicate identical vectors, keeping their counts.
2. Hash-partition the distinct vectors into shards of bounded size, so no cluster can overload a task. Each shard's
   graph is built once and checkpointed.
3. Query every shard with every vector. Each task searches a pair of shards in both directions, calibrates the beam
   width with a recall audit against brute force, and verifies the cosine similarities.
4. Merge the links into connected components. Each task emits at most one row per vector, regardless of link density.

The number of searches is vectors times shards, so use the largest shards that fit in executor memory.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from schemewatch.llm import small_world
from schemewatch.llm.shard_links import (
    LinkConfig,
    Shard,
    link_shards,
    normalise_vectors,
)
from schemewatch.operators.components import connected_components
from schemewatch.operators.frames import as_struct
from schemewatch.operators.skew import (
    lookup_join,
    bucket_by_hash,
    skew_join,
    with_group_aggregate,
)
from schemewatch.operators.tasks import register_pickle_by_value
from schemewatch.storage.scratch import checkpoint

SHARD_VECTORS = 2**14
# Vectors in the same node are assumed to be linked, so membership needs a similarity margin above float32 error.
_MEMBER_MARGIN = 1e-3
_AUDIT_TYPE = "struct<length:int,low:bigint,high:bigint,beam:int,recall:double>"


class EmbeddingGroups(NamedTuple):
    """Per-vector results (`vectors`), and the maximum beam width and minimum recall per shard pair (`audits`)."""

    vectors: DataFrame
    audits: DataFrame


def _embedding_hash() -> Column:
    """Hash the embedding for exact deduplication. Null if it is null, empty, zero, or has null or non-finite values."""
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    return F.when(is_valid, F.unhex(F.sha2(F.col("embedding").cast("string"), 256)))


def _normalize_embeddings(table: pa.Table) -> np.ndarray:
    return normalise_vectors(
        pc.list_flatten(table["embedding"]).to_numpy().reshape(len(table), -1)
    )


def _build_shard_graphs(
    distinct_vectors: DataFrame, config: LinkConfig, shard_vectors: int
) -> DataFrame:
    """Build a graph per shard, adding each vector's `shard`, graph `node` and shard count (`shards`) for its `length`.

    The row at `position` n of a shard also stores the per-layer adjacency lists of node n in `neighbours`.
    """

    def build_shard_graph(table: pa.Table) -> pa.Table:
        table = table.sort_by("digest").drop_columns("digest")
        layers, node_ids = small_world.build_graph(
            _normalize_embeddings(table), config.min_cosine + _MEMBER_MARGIN
        )
        neighbours = [
            [layer[node] for layer in layers if node < len(layer)]
            for node in range(len(table))
        ]
        return (
            table.append_column(
                "position", pa.array(np.arange(len(table), dtype=np.int32))
            )
            .append_column("node", pa.array(node_ids))
            .append_column(
                "neighbours", pa.array(neighbours, pa.list_(pa.list_(pa.int32())))
            )
        )

    vectors = distinct_vectors.select(
        "key", "digest", "copies", "embedding", F.size("embedding").alias("length")
    )
    shard_counts = vectors.groupBy("length").agg(
        F.ceil(F.count("*") / shard_vectors).alias("shards")
    )
    sharded = lookup_join(vectors, shard_counts, ["length"], bucket_by_hash("key"))
    sharded = sharded.withColumn("shard", F.pmod(F.xxhash64("digest"), "shards"))
    schema = f"{sharded.drop('digest').schema.toNullable().toDDL()}, position int, node int, neighbours array<array<int>>"
    return checkpoint(
        sharded.groupBy("length", "shard").applyInArrow(build_shard_graph, schema)
    )


def _deserialize_shard(table: pa.Table, config: LinkConfig) -> Shard:
    neighbours = table["neighbours"].combine_chunks()
    layer_counts = pc.list_value_length(neighbours).to_numpy()
    layer_sizes = [
        int((layer_counts > level).sum()) for level in range(layer_counts[0])
    ]
    layers = [
        pc.list_element(neighbours[:size], level).flatten().to_numpy().reshape(size, -1)
        for level, size in enumerate(layer_sizes)
    ]
    return Shard(
        _normalize_embeddings(table),
        table["copies"].to_numpy(),
        table["node"].to_numpy(),
        layers,
        config,
    )


def _query_all_shards(graphs: DataFrame, config: LinkConfig) -> DataFrame:
    """Return each linked vector's `key`, `links` and `anchor` per shard pair. A pair's first row stores its `audit`."""

    def link_shard_pair(group_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("shard", "ascending"), ("position", "ascending")])
        shards = [
            _deserialize_shard(table.filter(pc.equal(table["shard"], shard_id)), config)
            for shard_id in table["shard"].unique()
        ]
        link_counts, anchors, audits = link_shards(shards[0], shards[-1])
        keys = table["key"].to_numpy()
        output_idx = np.union1d(np.flatnonzero(link_counts), [0])
        beam_widths, recalls = zip(*audits, strict=True)
        audit = [
            (*(part.as_py() for part in group_key), max(beam_widths), min(recalls))
        ] + [None] * (len(output_idx) - 1)
        columns = {
            "key": keys[output_idx],
            "links": link_counts[output_idx],
            "anchor": keys[anchors[output_idx]],
        }
        return pa.table(columns | {"audit": pa.array(audit, audit_type)})

    audit_type = to_arrow_type(as_struct(_AUDIT_TYPE))
    replicated = graphs.withColumn("other", F.expr("explode(sequence(0L, shards - 1))"))
    replicated = replicated.withColumns(
        {"low": F.least("shard", "other"), "high": F.greatest("shard", "other")}
    )
    by_pair = replicated.drop("other", "shards").groupBy("length", "low", "high")
    return checkpoint(
        by_pair.applyInArrow(
            link_shard_pair,
            f"key bigint, links bigint, anchor bigint, audit {_AUDIT_TYPE}",
        )
    )


def find_near_duplicate_embeddings(
    vectors: DataFrame,
    config: LinkConfig = LinkConfig(),
    shard_vectors: int = SHARD_VECTORS,
) -> EmbeddingGroups:
    """Cluster near-duplicates, returning `n_links`, `component_id` and `kept` for each (vec_id, embedding) row.

    `n_links` counts the other rows found with a cosine similarity of at least `config.min_cosine`; pairs below the
    threshold are never linked. `component_id` is the smallest id in the connected component, and the row with that id
    is kept. Identical vectors are always linked.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are vectors of
    different lengths. Duplicate rows count as ordinary copies and get the same result. Rows with a null id can be
    linked but are never kept. Empty input returns no rows, and other columns are ignored.
    """
    register_pickle_by_value()
    hashed = vectors.select(
        F.col("vec_id").cast("bigint"), "embedding", _embedding_hash().alias("digest")
    )
    hashed = checkpoint(hashed.withColumn("row", F.monotonically_increasing_id()))
    valid_vectors = hashed.where("digest IS NOT NULL")
    distinct_vectors = valid_vectors.groupBy("digest").agg(
        F.min("row").alias("key"),
        F.min("vec_id").alias("first_id"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    )
    distinct_vectors = checkpoint(distinct_vectors)
    matches = _query_all_shards(
        _build_shard_graphs(distinct_vectors, config, shard_vectors), config
    )

    link_counts = matches.groupBy("key").agg(F.sum("links").alias("links"))
    components = connected_components(matches.select("key", "anchor")).toDF(
        "key", "component"
    )
    linked = distinct_vectors.join(link_counts, "key", "left").join(
        components, "key", "left"
    )
    linked = linked.selectExpr(
        "digest",
        "first_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(component, key) AS component",
    )
    with_min_id = with_group_aggregate(
        checkpoint(linked),
        ["component"],
        bucket_by_hash("digest"),
        "least",
        F.min,
        "first_id",
    )
    clustered = skew_join(
        valid_vectors.drop("embedding"), with_min_id, ["digest"], bucket_by_hash("row")
    )
    invalid_vectors = hashed.where("digest IS NULL").selectExpr(
        "vec_id", "0L", "vec_id"
    )
    result = clustered.selectExpr("vec_id", "n_links", "least AS component_id").union(
        invalid_vectors
    )
    is_canonical = F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    return EmbeddingGroups(
        result.withColumn("kept", is_canonical),
        matches.where("audit IS NOT NULL").select("audit.*"),
    )
