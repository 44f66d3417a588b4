import math

import numpy as np
import pyarrow as pa
import pytest

from schemewatch.llm import multi_index, queries
from schemewatch.llm.codebooks import Codebooks
from schemewatch.llm.multi_index import (
    build_index,
    centroids_per_half,
    calibrate_search_budget,
    find_nearest_neighbours,
    search,
)
from schemewatch.operators.frames import constant_frame
from tests.llm.support import table, add_conflicting_columns
from tests.support import collect_rows


def vectors(spark, rows):
    return constant_frame(spark, list(rows), "vec_id bigint, embedding array<double>")


def recall(result_df, points, query_ids, k=10):
    """Return recall@k against a brute-force search, asserting that ranks and distances are exact."""
    rows, hits = collect_rows(result_df), 0
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        ground_truth = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:k]
        neighbours = [row[1:] for row in rows if row[0] == query_id]
        assert [rank for rank, _, _ in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(neighbours, key=lambda row: (row[2], row[1]))
        assert all(
            math.isclose(distance, distances[vec_id], rel_tol=1e-12)
            for _, vec_id, distance in neighbours
        )
        hits += len({vec_id for _, vec_id, _ in neighbours} & set(ground_truth))
    return hits / (k * len(query_ids))


def test_cells_are_probed_by_ascending_summed_distance():
    points = np.random.default_rng(0).normal(size=(200, 7))
    codebooks = Codebooks.fit(points, 6)
    query = points[0] + 0.3
    centroids = np.array(
        [[*front, *back] for front in codebooks.front for back in codebooks.back]
    )
    assert (
        list(codebooks.nearest_cells(query))
        == np.argsort(np.linalg.norm(centroids - query, axis=1)).tolist()
    )


def test_search_on_clustered_vectors_scans_small_fraction_of_index(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(20, 16))[rng.integers(20, size=5000)] + rng.normal(
        0, 0.1, (5000, 16)
    )
    df = vectors(spark, enumerate(points.tolist()))
    index = build_index(df)
    search_budget = calibrate_search_budget(index, df.where("vec_id % 50 = 1"), 10)
    assert index.cell_sizes.sum() == len(points) and search_budget < len(points) / 5
    assert (
        recall(
            search(index, df.where("vec_id % 50 = 0"), 10, search_budget),
            points,
            range(0, 5000, 50),
        )
        >= 0.9
    )


def test_scan_fraction_decreases_as_clustered_dataset_grows(spark):
    rng, scan_fractions = np.random.default_rng(3), []
    for count in (1000, 4000, 16000):
        centres = rng.normal(size=(count // 50, 16))
        points = centres[rng.integers(len(centres), size=count)] + rng.normal(
            0, 0.2, (count, 16)
        )
        df = vectors(spark, enumerate(points.tolist()))
        index = build_index(df)
        query_df = df.where("vec_id % 100 = 0")
        search_budget = calibrate_search_budget(index, query_df, 10)
        assert (
            recall(
                search(index, query_df, 10, search_budget), points, range(0, count, 100)
            )
            >= 0.9
        )
        scan_fractions.append(search_budget / count)
    assert scan_fractions[0] > 2 * scan_fractions[1] > 4 * scan_fractions[2]


def test_codebook_size_scales_with_row_count_up_to_training_sample_limit():
    assert [centroids_per_half(count) for count in (1, 80_000, 8_000_000, 10**9)] == [
        1,
        101,
        1001,
        2000,
    ]
    assert centroids_per_half(10**9, max_training_vectors=40_000) == 4000


def test_reranking_in_small_batches_returns_exact_neighbours(monkeypatch):
    monkeypatch.setattr(multi_index, "_VALUES_AT_ONCE", 200)
    points = np.random.default_rng(4).integers(1, 4, (60, 3)).astype(float)
    entries = pa.table(
        {"vec_id": range(60), "embedding": points.tolist(), "cell": [0] * 60}
    )
    actual = np.concatenate(
        [
            batch["vec_id"]
            for batch in multi_index._IndexBlock(entries, 3).nearest(entries, 5)
        ]
    )
    for query_id, neighbour_ids in enumerate(actual.reshape(60, 5).tolist()):
        order = np.argsort(
            np.linalg.norm(points - points[query_id], axis=1), kind="stable"
        )
        assert neighbour_ids == order[order != query_id][:5].tolist()


def test_skewed_cell_is_split_across_blocks_and_ties_break_by_smallest_id(spark):
    points = np.random.default_rng(2).normal(size=(1500, 8))
    points[::3] = points[0]
    df = vectors(spark, enumerate(points.tolist()))
    index = build_index(df)
    query_df = df.where("vec_id < 12")
    assert (
        recall(
            search(
                index,
                query_df,
                10,
                calibrate_search_budget(index, query_df, 10, target_recall=1),
            ),
            points,
            range(12),
        )
        == 1
    )
    block_sizes_df = (
        multi_index._assign_to_blocks(index, query_df, 1, 100)
        .where("visited IS NULL")
        .groupBy("block")
        .count()
    )
    assert max(size for _, size in collect_rows(block_sizes_df)) < 150


def test_ignores_invalid_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1.0, 3.0]),
        (1, [1.0, 3.0]),
        (2, [1.0, -3.0]),
        (2, [9.0, 9.0]),
    ]
    invalid_rows = [
        (3, None),
        (4, []),
        (5, [0.0, -0.0]),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
    ]
    df = add_conflicting_columns(
        vectors(spark, [*valid_rows, *invalid_rows, (9, [1.0]), (None, [1.0, 0.0])])
    )
    actual = collect_rows(find_nearest_neighbours(df, df.where("vec_id != 2")))
    assert actual == [(0, 1, 1, 3.0), (0, 2, 2, 3.0), (1, 1, 0, 3.0), (1, 2, 2, 6.0)]


def test_searches_vectors_with_less_common_dimensions(spark):
    df = vectors(
        spark,
        [(0, [1.0, 0.0]), (1, [1.0, 3.0]), (2, [9.0, 0.0]), (3, [1.0]), (4, [5.0])],
    )
    assert collect_rows(
        find_nearest_neighbours(df, df.where("vec_id IN (0, 3)"), k=1)
    ) == [(0, 1, 1, 3.0), (3, 1, 4, 4.0)]


@pytest.mark.parametrize(
    ("pairs", "asked"),
    [([], "true"), ([(0, [2.0])], "true"), ([(0, [1.0]), (1, [2.0])], "false")],
)
def test_returns_no_rows_without_candidates_or_queries(spark, pairs, asked):
    df = vectors(spark, pairs)
    result_df = find_nearest_neighbours(df, df.where(asked))
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "distance"]
        and result_df.collect() == []
    )


def test_sample_embeddings_meet_target_recall(spark, sample_extract):
    rows = sorted(table(sample_extract, "embeddings"), key=lambda row: row["vec_id"])
    points = np.array([row["embedding"] for row in rows])
    assert (
        recall(
            queries.embedding_neighbours(spark, sample_extract),
            points,
            range(0, len(points), 100),
        )
        >= 0.9
    )
