"""Link 64-bit fingerprints within a small Hamming distance using a meet-in-the-middle search.

Two fingerprints are within distance r if their Hamming balls of radius r/2 share a variant. Each fingerprint therefore
emits every variant in its ball, the variants are shuffled, and colliding fingerprints are verified.

A ball of radius 2 has 2,081 variants, so one row per variant would exceed the size of the corpus. Instead, variants are
partitioned by their low-order bits (the *shard*), and a single row (a *bundle*) represents all of a fingerprint's
variants in one shard. Tasks expand the bundles after the shuffle. Oversized shards are split on more bits until they
fit.
"""

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemewatch.llm.tokens import index_in
from schemewatch.operators.frames import union_all
from schemewatch.operators.skew import lookup_join, bucket_by_hash
from schemewatch.operators.tasks import register_pickle_by_value
from schemewatch.storage.scratch import checkpoint

BITS = 64
MAX_SHARD_VARIANTS = 2**22
_SPLIT_BITS = 4


def _ball_size(num_bits: int, radius: int) -> int:
    return sum(comb(num_bits, num_flips) for num_flips in range(radius + 1))


def _to_signed(mask: int) -> int:
    return mask - (mask >> BITS - 1 << BITS)


def _build_mask(bits: range | tuple[int, ...]) -> int:
    return _to_signed(sum(1 << bit for bit in bits))


def _enumerate_flip_masks(bits: range, radius: int) -> list[int]:
    """Return every mask with at most `radius` of the given bits set."""
    return [
        _build_mask(subset)
        for num_flips in range(radius + 1)
        for subset in combinations(bits, num_flips)
    ]


def _select_by_flip_count(shard_bits: int, exprs: list[str]) -> Column:
    """Index into `exprs` by the Hamming distance between a bundle's shard key and its fingerprint's low-order bits."""
    return F.expr(
        f"array({', '.join(exprs)})[bit_count((fingerprint ^ shard) & {_build_mask(range(shard_bits))}L)]"
    )


def _split_bundles(bundles: DataFrame, bits: range, radius: int) -> DataFrame:
    """Extend the shard key with `bits`, splitting each bundle by its variants' values in those bits."""
    mask_exprs = [
        f"array({', '.join(f'{mask}L' for mask in _enumerate_flip_masks(bits, radius - num_flips))})"
        for num_flips in range(radius + 1)
    ]
    exploded = bundles.withColumn(
        "flip", F.explode(_select_by_flip_count(bits.start, mask_exprs))
    )
    return exploded.selectExpr(
        "fingerprint", f"shard | ((fingerprint ^ flip) & {_build_mask(bits)}L) AS shard"
    )


def _partition_variants(
    fingerprints: DataFrame, radius: int, max_shard_variants: int
) -> Iterator[DataFrame]:
    """Partition variants into shards of at most `max_shard_variants`. Shards of one distinct variant may be larger."""
    num_variants = fingerprints.count() * _ball_size(BITS, radius)
    bits = range(min((2 * num_variants // max_shard_variants).bit_length(), BITS))
    bundles = fingerprints.selectExpr("fingerprint", "0L AS shard")
    while True:
        bundles = _split_bundles(bundles, bits, radius).withColumn(
            "shard_bits", F.lit(bits.stop)
        )
        bundle_sizes = [
            f"{_ball_size(BITS - bits.stop, radius - num_flips)}L"
            for num_flips in range(radius + 1)
        ]
        shard_sizes = bundles.groupBy("shard").agg(
            F.sum(_select_by_flip_count(bits.stop, bundle_sizes)).alias("variants")
        )
        oversized = checkpoint(
            shard_sizes.where(F.col("variants") > max_shard_variants).select("shard")
        )
        if bits.stop == BITS or oversized.isEmpty():
            yield bundles
            return
        yield lookup_join(
            bundles, oversized, ["shard"], bucket_by_hash("fingerprint"), "left_anti"
        )
        bundles = checkpoint(
            lookup_join(
                bundles,
                oversized,
                ["shard"],
                bucket_by_hash("fingerprint"),
                "left_semi",
            )
        )
        bits = range(bits.stop, min(bits.stop + _SPLIT_BITS, BITS))


def _find_shared_variants(
    fingerprints: np.ndarray, shard_bits: int, shard: int, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand a shard's bundles and return the colliding variants with the indices of their source fingerprints."""
    centres = fingerprints & ~_build_mask(range(shard_bits)) | shard
    variants, source_idx = [], []
    for num_flips in range(radius + 1):
        indices = np.flatnonzero(
            np.bitwise_count((centres ^ fingerprints).view(np.uint64)) == num_flips
        )
        flip_masks = np.array(
            _enumerate_flip_masks(range(shard_bits, BITS), radius - num_flips), np.int64
        )
        variants.append((centres[indices, None] ^ flip_masks).ravel())
        source_idx.append(np.repeat(indices, len(flip_masks)))
    variants = np.concatenate(variants)
    source_idx = np.concatenate(source_idx)
    sorted_variants = np.sort(variants)
    is_shared = (
        index_in(
            variants, sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
        )
        >= 0
    )
    return variants[is_shared], source_idx[is_shared]


def _find_verified_pairs(
    fingerprints: np.ndarray,
    variants: np.ndarray,
    source_idx: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return pairs within `max_distance`, comparing fingerprints that share a variant to one hub instead of pairwise.

    The hub is within `max_distance // 2` of the variant if any of those fingerprints is. It is then within
    `max_distance` of all of them, so connectivity is preserved.
    """
    exceeds_half_distance = (
        np.bitwise_count((variants ^ fingerprints[source_idx]).view(np.uint64))
        > max_distance // 2
    )
    order = np.lexsort((source_idx, exceeds_half_distance, variants))
    _, group_starts, group_sizes = np.unique(
        variants[order], return_index=True, return_counts=True
    )
    hubs = np.repeat(source_idx[order][group_starts], group_sizes)
    pairs = np.array(
        np.divmod(
            np.unique(hubs * len(fingerprints) + source_idx[order]), len(fingerprints)
        )
    )
    return pairs[
        :,
        np.bitwise_count(
            (fingerprints[pairs[0]] ^ fingerprints[pairs[1]]).view(np.uint64)
        )
        <= max_distance,
    ]


def _find_component_roots(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def find_near_duplicate_links(
    fingerprints: DataFrame,
    max_distance: int,
    max_shard_variants: int = MAX_SHARD_VARIANTS,
) -> DataFrame:
    """Return (fingerprint, anchor) edges with the same connected components as all pairs within `max_distance`.

    `fingerprints` must be distinct and should be checkpointed. Each shard emits at most one edge per bundle,
    regardless of how many pairs match.
    """
    radius = (max_distance + 1) // 2

    def link_shard(key: tuple[pa.Scalar, ...], bundles: pa.Table) -> pa.Table:
        hashes = np.sort(bundles["fingerprint"].to_numpy())
        variants, source_idx = _find_shared_variants(
            hashes, key[0].as_py(), key[1].as_py(), radius
        )
        anchors = hashes[
            _find_component_roots(
                len(hashes),
                _find_verified_pairs(hashes, variants, source_idx, max_distance),
            )
        ]
        return pa.table(
            {
                "fingerprint": hashes[hashes != anchors],
                "anchor": anchors[hashes != anchors],
            }
        )

    register_pickle_by_value()
    shards = union_all(
        _partition_variants(fingerprints, radius, max_shard_variants)
    ).groupBy("shard_bits", "shard")
    return shards.applyInArrow(link_shard, "fingerprint bigint, anchor bigint")
