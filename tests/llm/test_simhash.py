import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from schemewatch.llm import hamming, queries
from schemewatch.llm.simhash import drop_near_duplicates, near_duplicate_groups
from schemewatch.operators.frames import constant_frame, union_all
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import sort_rows, collect_rows


def reference_simhash(text):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def generate_fingerprint_chains(seed, n_chains, chain_length):
    """Generate fingerprint chains that flip 1 to 6 bits per step, close to the Hamming distances under test."""
    rng, fingerprints = random.Random(seed), {0, -1}
    for _ in range(n_chains):
        value = rng.getrandbits(64)
        for _ in range(chain_length):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            fingerprints.add(value - (value >> 63 << 64))
    return sorted(fingerprints)


@pytest.mark.parametrize(
    ("distance", "shard_variants"),
    [(0, 2**22), (1, 500), (3, 2**22), (4, 2**22), (4, 4000)],
)
def test_connected_components_match_brute_force(spark, distance, shard_variants):
    fingerprints = generate_fingerprint_chains(distance, 30, 8) + [
        i << 40 for i in range(1, 100)
    ]
    df = constant_frame(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = collect_rows(
        hamming.find_near_duplicate_links(df, distance, shard_variants)
    )
    expected = brute_force_near_pairs(
        {value: value for value in fingerprints}, distance
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected)


def test_skewed_shard_is_split_without_losing_variants(spark):
    df = spark.range(400).select(F.shiftleft("id", 12).alias("fingerprint"))
    shard_sizes = {}
    for value, shard, shard_bits in collect_rows(
        union_all(hamming._partition_variants(df, 2, 100_000))
    ):
        flipped_bits = ((value ^ shard) % 2**shard_bits).bit_count()
        shard_sizes[shard_bits, shard] = shard_sizes.get(
            (shard_bits, shard), 0
        ) + hamming._ball_size(64 - shard_bits, 2 - flipped_bits)
    assert (
        sum(shard_sizes.values()) == 400 * 2081 and max(shard_sizes.values()) <= 100_000
    )


def test_corpus_groups_match_brute_force(spark, sample_extract):
    fingerprints = {
        doc["doc_id"]: reference_simhash(doc["text"])
        for doc in table(sample_extract, "documents")
    }
    groups = reference_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, 4)
    )
    assert any(
        fingerprints[doc_id] != fingerprints[canonical_id]
        for doc_id, canonical_id in groups.items()
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert collect_rows(queries.near_copies(spark, sample_extract)) == expected


@pytest.fixture(scope="module")
def odd_rows():
    long_text = generate_text(1, 10_000)
    return [
        *[
            (0, None),
            (1, ""),
            (2, " \t\n"),
            (3, "One two"),
            (4, "oNE\x0btwo"),
            (5, "É"),
            (6, "é"),
        ],
        *[
            (7, long_text),
            (8, long_text + " Extra."),
            (9, generate_text(2)),
            (9, generate_text(2)),
            (9, generate_text(3)),
            (None, generate_text(3)),
        ],
        *[(None, generate_text(4)), (None, generate_text(4))],
    ]


def test_grouping_handles_edge_cases(spark, odd_rows):
    groups = [0, 0, 0, 3, 3, 5, 6, 7, 7, 9, 9, 9, 9, None, None]
    rows = collect_rows(
        near_duplicate_groups(
            add_conflicting_columns(make_documents_df(spark, odd_rows))
        )
    )
    expected = [
        (doc_id, reference_simhash(text), group)
        for (doc_id, text), group in zip(odd_rows, groups, strict=True)
    ]
    assert sort_rows(
        (doc_id, value % 2**64, group) for doc_id, value, group in rows
    ) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark, odd_rows):
    deduplicated = collect_by_id(
        drop_near_duplicates(
            add_conflicting_columns(make_documents_df(spark, odd_rows))
        )
    )
    assert sort_rows(tuple(row.values()) for row in deduplicated) == sort_rows(
        odd_rows[i] for i in (0, 3, 5, 6, 7, 9, 11, 13)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
