import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from schemewatch.operators import skew
from schemewatch.operators.batches import SLICE_KEY, get_batch_rows
from schemewatch.operators.components import connected_components
from schemewatch.operators.frames import (
    constant_frame,
    ensure_parallelism,
    run_concurrently,
)
from schemewatch.operators.kmeans import refine_clusters
from schemewatch.operators.ranking import consecutive_runs, with_row_number
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_rows,
    count_rows_shuffled,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (a third on key 0, some null keys) and a lookup with duplicate and missing keys."""
    skewed_df = spark.range(3000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 > 0 THEN id % 50 END AS key", "id"
    )
    lookup_df = constant_frame(
        spark,
        [(0, "a"), (0, "b"), (1, "c"), (77, "d"), (None, "e")],
        "key bigint, value string",
    )
    return skewed_df, lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_joins_match_plain_join(skewed, how):
    skewed_df, lookup_df = skewed
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert_same_rows(
        skew.skew_join(skewed_df, lookup_df, ["key"], skew.bucket_by_hash("id"), how),
        expected_df,
    )
    assert_same_rows(
        skew.lookup_join(skewed_df, lookup_df, ["key"], skew.bucket_by_hash("id"), how),
        expected_df,
    )
    assert_same_rows(
        skew.salted_join(skewed_df, lookup_df, ["key"], "id", how), expected_df
    )


def test_many_to_many_join_matches_plain_join(skewed):
    skewed_df, lookup_df = skewed
    assert_same_rows(
        skew.many_to_many_join(skewed_df, lookup_df, ["key"], "id", "value"),
        skewed_df.join(lookup_df, "key"),
    )


def test_skew_join_spreads_hot_key_across_partitions(
    skewed, without_adaptive_execution, no_broadcasts
):
    joined_df = skew.skew_join(*skewed, ["key"], skew.bucket_by_hash("id")).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = [
        size for _, size in collect_rows(joined_df.groupBy("task").count())
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.5 * min(
        partition_sizes
    )


def test_lookup_join_broadcasts_only_below_size_threshold(skewed, monkeypatch):
    def has_broadcast_hint() -> bool:
        return "strategy=broadcast" in get_query_plan(
            skew.lookup_join(*skewed, ["key"], skew.bucket_by_hash("id")), "extended"
        )

    assert has_broadcast_hint()
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 50)
    assert not has_broadcast_hint()


@pytest.mark.parametrize(
    "how, key_type", [("inner", "bigint"), ("left_semi", "int"), ("left", "bigint")]
)
def test_selective_join_matches_plain_join(skewed, monkeypatch, how, key_type):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 50)
    skewed_df = skewed[0]
    lookup_df = skewed[1].withColumn("key", F.col("key").cast(key_type))
    joined_df = skew.lookup_join(
        skewed_df, lookup_df, ["key"], skew.bucket_by_hash("id"), how, selective=True
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))


def test_get_batch_rows_filters_before_shuffle_when_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 20_000)
    period_exprs = (
        "2024L AS referenceperiodyear",
        "'May' AS referenceperiod",
        "timestamp_seconds(id div 10) time_added_to_db",
    )
    staged_df = spark.range(200_000).selectExpr(
        "id AS row_id", "string(id div 200) AS entity_id", *period_exprs
    )
    selected_df = get_batch_rows(
        staged_df, staged_df.where("row_id % 200 = 0").select(SLICE_KEY)
    )
    actual = []
    assert (
        count_rows_shuffled(
            spark, lambda: actual.extend(collect_rows(selected_df, "row_id"))
        )
        < 20_000
    )
    assert actual == [(row_id,) for row_id in range(200_000) if row_id % 200 < 10]


@pytest.mark.parametrize("combine", [F.min, F.max, F.sum])
def test_group_aggregate_matches_window_aggregate(skewed, combine):
    skewed_df = skewed[0].where("key IS NOT NULL")
    expected_df = skewed_df.withColumn(
        "total", combine("id").over(Window.partitionBy("key"))
    )
    assert_same_rows(
        skew.with_group_aggregate(
            skewed_df, ["key"], skew.bucket_by_hash("id"), "total", combine, "id"
        ),
        expected_df,
    )


@pytest.mark.parametrize("size", [0, 3, 2000])
def test_row_numbers_are_consecutive_across_partitions(
    spark, without_adaptive_execution, size
):
    unsorted_df = spark.range(size).selectExpr("pmod(hash(id), 7) AS major", "id")
    row_numbers = [
        number
        for *_, number in collect_rows(
            with_row_number(unsorted_df, ["major", "id"], "number", start=10)
        )
    ]
    assert row_numbers == list(range(10, 10 + size))


def test_consecutive_runs_span_bitmask_boundaries(spark):
    groups = {
        "a": [1, 2, 3, 5, 63, 64, 127, 129],
        "b": [*range(-70, 200), 300],
        "c": [0],
        "d": [63, 65],
    }
    pairs = [(key, number) for key, values in groups.items() for number in values]
    numbers_df = constant_frame(spark, pairs, "key string, n bigint")
    assert collect_rows(consecutive_runs(numbers_df, ["key"], "n")) == [
        ("a", 1, 3),
        ("a", 63, 64),
        ("b", -70, 199),
    ]


def test_connected_components_match_brute_force_search(spark):
    rng = random.Random(1)
    chain_edges = [(node, node + 1) for node in range(150)]
    star_edges = [(500, node) for node in range(501, 600)]
    random_edges = [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(100)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, (7, 7), (2, 1), (900, 900)]
    expected = []
    for endpoints in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [component for component in expected if component & endpoints]
        expected = [
            component for component in expected if component not in overlapping
        ] + [endpoints.union(*overlapping)]
    components_df = connected_components(
        constant_frame(spark, edges, "a bigint, b bigint")
    )
    components = (
        components_df.groupBy("component")
        .agg(F.collect_list("node").alias("nodes"))
        .collect()
    )
    assert sorted(sorted(row.nodes) for row in components) == sorted(
        map(sorted, expected)
    )


def test_graph_without_edges_has_no_components(spark):
    assert connected_components(
        constant_frame(spark, [], "a string, b string")
    ).isEmpty()


def test_kmeans_finds_well_separated_clusters_despite_poor_initialisation(spark):
    noise = np.random.default_rng(0).normal(scale=0.1, size=(60, 2))
    points = [
        (point_id, 10.0 * (point_id // 20) + dx, dy)
        for point_id, (dx, dy) in enumerate(noise)
    ]
    points_df = constant_frame(spark, points, "id int, x double, y double")
    clustered_df = refine_clusters(
        points_df,
        ["x", "y"],
        start=F.expr("CASE WHEN id < 12 THEN 0 WHEN id < 47 THEN 1 ELSE 2 END"),
    )
    assert collect_rows(clustered_df, "id", "group") == [
        (point_id, point_id // 20) for point_id in range(60)
    ]
    assert max(distance for (distance,) in collect_rows(clustered_df, "distance")) < 0.5


def test_kmeans_merges_identical_points_from_different_initial_clusters(spark):
    points_df = constant_frame(
        spark, [(point_id, 0.1) for point_id in range(8)], "id int, x double"
    )
    clustered_df = refine_clusters(points_df, ["x"], start=F.col("id") % 4)
    assert len(set(collect_rows(clustered_df, "group"))) == 1
    assert (
        max(distance for (distance,) in collect_rows(clustered_df, "distance")) < 1e-12
    )


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]


def test_ensure_parallelism_repartitions_only_when_scan_leaves_cores_idle(spark):
    num_cores = spark.sparkContext.defaultParallelism
    balanced_df = spark.range(100 * num_cores, numPartitions=num_cores)
    skewed_df = balanced_df.where("id < 100")
    empty_df = balanced_df.where("id < 0")
    assert ensure_parallelism(balanced_df) is balanced_df
    assert ensure_parallelism(empty_df) is empty_df
    repartitioned_df = ensure_parallelism(skewed_df)
    assert repartitioned_df.select(F.spark_partition_id()).distinct().count() == min(
        num_cores, 100
    )
    assert_same_rows(repartitioned_df, skewed_df)
