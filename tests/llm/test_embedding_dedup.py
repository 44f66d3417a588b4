"""Test embedding deduplication against a brute-force pairwise comparison, using synthetic vectors."""

import math

import numpy as np
import pytest

from schemewatch.llm import queries, small_world
from schemewatch.llm.embedding_dedup import find_near_duplicate_embeddings
from schemewatch.llm.shard_links import (
    LinkConfig,
    Shard,
    link_shards,
    normalise_vectors,
)
from schemewatch.operators.frames import constant_frame
from tests.llm.support import table, add_conflicting_columns
from tests.support import collect_rows


def make_embeddings_df(spark, vectors):
    rows = [
        vector if isinstance(vector, tuple) else (vec_id, vector)
        for vec_id, vector in enumerate(vectors)
    ]
    return constant_frame(spark, rows, "vec_id bigint, embedding array<double>")


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency, labels = unit_vectors @ unit_vectors.T >= 0.95, np.arange(len(vectors))
    while not np.array_equal(
        labels, labels := np.where(adjacency, labels, len(labels)).min(axis=1)
    ):
        pass
    return [
        (i, adjacency[i].sum() - 1, label, i == label) for i, label in enumerate(labels)
    ]


def generate_mixed_vectors(seed: int, num_random: int = 600) -> np.ndarray:
    """Generate random vectors, near-threshold pairs, exact duplicates, tight and loose clusters, and a long chain."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(num_random, 32))
    angles = np.arange(14)[:, None] * 0.2
    parts = [
        base,
        base[:80] + 0.33 * rng.normal(size=(80, 32)),
        np.repeat(base[100:101], 50, axis=0),
        base[101] + 1e-4 * rng.normal(size=(400, 32)),
        base[102] + 0.23 * rng.normal(size=(200, 32)),
        np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1],
    ]
    return rng.permutation(np.vstack(parts))


def make_shard(vectors: np.ndarray, config: LinkConfig = LinkConfig()) -> Shard:
    layers, vector_to_node = small_world.build_graph(
        normalise_vectors(vectors), config.min_cosine + 0.001
    )
    return Shard(
        normalise_vectors(vectors),
        np.ones(len(vectors), np.int64),
        vector_to_node,
        layers,
        config,
    )


def test_upper_layers_shrink_and_near_duplicates_share_a_node():
    shard = make_shard(generate_mixed_vectors(1, 3000))
    sizes = [len(links) for links in shard.graph.layers]
    assert len(sizes) == 3 and sizes[0] > 10 * sizes[1] > 100 * sizes[2]
    assert all(links.max() < len(links) for links in shard.graph.layers)
    assert max(map(len, shard.members)) >= 400


def test_beam_widens_to_target_recall_and_generalises_to_unseen_queries():
    rng = np.random.default_rng(2)
    vectors = normalise_vectors(rng.normal(size=(4000, 64)))
    shard = make_shard(vectors, LinkConfig(first_beam=1))
    audit = shard.audit(vectors[:0])
    assert 1 < audit.beam <= 32 and audit.recall >= 0.99
    (query_indices, nodes), _ = shard.candidates(
        normalise_vectors(vectors + 0.03 * rng.normal(size=vectors.shape)), audit.beam
    )
    assert (query_indices == nodes).sum() >= 0.98 * len(vectors)


def test_falls_back_to_full_scan_when_every_recall_audit_fails():
    vectors = generate_mixed_vectors(3, 200)
    shard = make_shard(vectors)
    for links in shard.graph.layers:
        links[:] = -1
    result = link_shards(shard, shard)
    assert result.audits[0].recall < 0.99
    assert list(zip(result.links, result.anchors, strict=True)) == [
        row[1:3] for row in brute_force_dedup(vectors)
    ]


def test_hub_degree_is_not_limited_by_beam_width():
    """The spokes are near-duplicates of the hub but not of each other, so each is a separate node."""
    spokes = 0.96 * np.eye(200)[0] + 0.28 * np.eye(200)[1:]
    result = link_shards(make_shard(np.eye(200)[:1]), make_shard(spokes))
    assert result.links.tolist() == [199] + [1] * 199 and not result.anchors.any()


@pytest.mark.parametrize("shard_vectors", [300, 10_000])
def test_groups_match_brute_force_regardless_of_shard_size(
    spark, no_broadcasts, shard_vectors
):
    vectors = generate_mixed_vectors(4)
    groups = find_near_duplicate_embeddings(
        make_embeddings_df(spark, vectors.tolist()), shard_vectors=shard_vectors
    )
    assert collect_rows(groups.vectors) == brute_force_dedup(vectors)
    num_shards = math.ceil(len(np.unique(vectors, axis=0)) / shard_vectors)
    assert collect_rows(groups.audits, "low", "high") == [
        (low, high) for low in range(num_shards) for high in range(low, num_shards)
    ]
    assert min(collect_rows(groups.audits, "recall")) >= (0.99,)


def test_handles_invalid_and_edge_case_vectors(spark):
    def make_unit_vector(cosine: float) -> list[float]:
        return [0.0, cosine, math.copysign(math.sqrt(1 - cosine**2), cosine - 0.95)]

    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, math.inf],
    ]
    edge_cases = [
        (10, [1e300, 1e300]),
        (11, [1e-300, 1e-300]),
        (11, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
        (None, [5.0]),
    ]
    near_threshold = [
        (20, make_unit_vector(1)),
        (21, make_unit_vector(0.95 + 1e-12)),
        (22, make_unit_vector(0.95 - 1e-12)),
    ]
    assert collect_rows(
        find_near_duplicate_embeddings(
            add_conflicting_columns(
                make_embeddings_df(spark, invalid + edge_cases + near_threshold)
            )
        ).vectors
    ) == [
        (None, 0, None, False),
        (None, 3, 10, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid))),
        (10, 3, 10, True),
        (11, 3, 10, False),
        (11, 3, 10, False),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_embeddings(
        make_embeddings_df(spark, [])
    ).vectors.isEmpty()


def test_sample_embeddings_match_brute_force(spark, sample_extract):
    rows = sorted(table(sample_extract, "embeddings"), key=lambda row: row["vec_id"])
    ids = [row["vec_id"] for row in rows]
    reference = brute_force_dedup(np.array([row["embedding"] for row in rows]))
    expected = [
        (ids[i], num_links, ids[label], is_canonical)
        for i, num_links, label, is_canonical in reference
    ]
    assert collect_rows(queries.embedding_groups(spark, sample_extract)) == expected
