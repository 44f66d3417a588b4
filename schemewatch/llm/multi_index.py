"""Approximate nearest neighbour search by Euclidean distance, using an inverted multi-index.

Inputs are DataFrames of (vec_id, embedding). Each query probes cells, nearest first, until it has enough candidates,
which are then reranked by exact distance. This search budget is calibrated against brute force, so recall holds on any
data: well-clustered vectors need only a small fraction of the index, while unclustered ones need a large fraction.

Neither side is broadcast. Entries are ordered by cell and partitioned into equal-sized blocks, so a large cell spans
many blocks, and each query is shuffled to the blocks that it probes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schemewatch.llm.codebooks import Codebooks
from schemewatch.llm.tokens import splitmix64
from schemewatch.operators.frames import empty_frame, union_all
from schemewatch.operators.tasks import Columns, map_batches
from schemewatch.storage.scratch import checkpoint

MAX_TRAINING_VECTORS = 20_000
CALIBRATION_QUERIES = 100
TARGET_RECALL = 0.97
RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, distance double"
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, cell int, distance double"
_ENTRIES_PER_CELL = 8
_TRAINING_VECTORS_PER_CENTROID = 10
_BLOCK_VALUES = 2**22
_VALUES_AT_ONCE = 2**20


@dataclass(frozen=True)
class MultiIndex:
    """`entries` holds each indexed vector and its `cell`. The other fields are bounded by the training sample size."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    dimensions: int


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid_vectors = vectors.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_vectors.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _to_matrix(rows: pa.RecordBatch | pa.Table, dimensions: int) -> np.ndarray:
    return (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dimensions)
    )


def _sample_vectors(vectors: DataFrame, size: int) -> pa.Table:
    return vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(size).toArrow()


def centroids_per_half(
    num_vectors: int, max_training_vectors: int = MAX_TRAINING_VECTORS
) -> int:
    """Return the codebook size that gives about eight vectors per cell, capped by what the training sample supports.

    The default sample supports 32 million vectors, with 32 MB of cell sizes; doubling it supports four times as many.
    Beyond that, all vectors are still indexed but cells grow larger.
    """
    max_centroids = max(max_training_vectors // _TRAINING_VECTORS_PER_CENTROID, 1)
    return min(math.isqrt(num_vectors // _ENTRIES_PER_CELL) + 1, max_centroids)


def build_index(
    vectors: DataFrame, max_training_vectors: int = MAX_TRAINING_VECTORS
) -> MultiIndex | None:
    """Index the valid vectors, training centroids on at most `max_training_vectors`. Return None if none are valid."""
    valid_vectors = checkpoint(_clean_vectors(vectors))
    most_common_size = (
        valid_vectors.groupBy(F.size("embedding").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    if most_common_size is None:
        return None
    dimensions, num_vectors = most_common_size
    valid_vectors = valid_vectors.where(F.size("embedding") == dimensions)
    num_centroids = centroids_per_half(num_vectors, max_training_vectors)
    codebooks = Codebooks.fit(
        _to_matrix(_sample_vectors(valid_vectors, max_training_vectors), dimensions),
        num_centroids,
    )

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            cells = codebooks.cells_of(_to_matrix(batch, dimensions))
            yield {
                "vec_id": batch["vec_id"],
                "embedding": batch["embedding"],
                "cell": cells,
            }

    schema = (
        f"vec_id bigint, embedding {dict(valid_vectors.dtypes)['embedding']}, cell int"
    )
    entries = checkpoint(map_batches(valid_vectors, quantise, schema))
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(codebooks.cell_count, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(entries, codebooks, cell_sizes, dimensions)


class _IndexBlock:
    """A block of index entries held in memory by one task."""

    def __init__(self, entries: pa.RecordBatch | pa.Table, dimensions: int) -> None:
        entries = entries.sort_by("vec_id")
        self.ids = entries["vec_id"].to_numpy()
        self.cells = entries["cell"].to_numpy()
        self.vectors = _to_matrix(entries, dimensions)
        self._squares = np.square(self.vectors).sum(axis=1)

    def _eligible(self, queries: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return a query-by-entry mask that excludes self-matches and, if `visited` is present, unprobed cells."""
        eligible = queries["vec_id"].to_numpy()[:, None] != self.ids
        if "visited" in queries.schema.names:
            bitmaps = np.frombuffer(
                b"".join(queries["visited"].to_pylist()), np.uint8
            ).reshape(len(queries), -1)
            eligible &= np.unpackbits(bitmaps, axis=1).view(bool)[
                :, self.cells - queries["cell"][0].as_py()
            ]
        return eligible

    def _shortlist(
        self, query_vectors: np.ndarray, eligible: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, entry) index pairs using one matrix product, with a wide rounding error margin."""
        entry_idx = np.flatnonzero(eligible.any(axis=0))
        eligible = eligible[:, entry_idx]
        if len(entry_idx) > k:
            approx_scores = (
                self._squares[entry_idx] - 2 * query_vectors @ self.vectors[entry_idx].T
            )
            margin = 1e-9 * (
                self._squares[entry_idx]
                + np.square(query_vectors).sum(axis=1, keepdims=True)
            )
            upper_bound = np.partition(
                np.where(eligible, approx_scores + margin, np.inf), k - 1, axis=1
            )[:, k - 1, None]
            eligible &= ~(approx_scores - margin > upper_bound)
        query_idx, candidate_idx = np.nonzero(eligible)
        return query_idx, entry_idx[candidate_idx]

    def nearest(self, queries: pa.RecordBatch | pa.Table, k: int) -> Iterator[Columns]:
        """Yield each query's `k` nearest eligible entries by exact distance."""
        dimensions = self.vectors.shape[1]
        batch_size = max(_VALUES_AT_ONCE // len(self.ids), 1)
        for batch in (
            queries.slice(start, batch_size)
            for start in range(0, len(queries), batch_size)
        ):
            query_vectors = _to_matrix(batch, dimensions)
            query_idx, entry_idx = self._shortlist(
                query_vectors, self._eligible(batch), k
            )
            # Duplicate vectors tie, so the candidates can span the whole block. Chunk them to bound memory use.
            chunks = np.array_split(
                np.arange(len(entry_idx)),
                len(entry_idx) * dimensions // _VALUES_AT_ONCE + 1,
            )
            differences = (
                self.vectors[entry_idx[chunk]] - query_vectors[query_idx[chunk]]
                for chunk in chunks
            )
            distances = np.sqrt(
                np.concatenate([np.square(chunk).sum(axis=1) for chunk in differences])
            )
            ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
            top_k = np.lexsort((distances, query_idx))[ranks < k]
            yield {
                "query_id": batch["vec_id"].to_numpy()[query_idx[top_k]],
                "vec_id": self.ids[entry_idx[top_k]],
                "cell": self.cells[entry_idx[top_k]],
                "distance": distances[top_k],
            }


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return matches.withColumn("rank", rank).where(F.col("rank") <= k)


def _filter_valid_queries(index: MultiIndex, queries: DataFrame) -> DataFrame:
    return _clean_vectors(queries).where(F.size("embedding") == index.dimensions)


def _count_entries_before(
    index: MultiIndex, query: np.ndarray, cells: list[int]
) -> list[int]:
    """Count the entries that a query scans before reaching each of `cells`, stopping once all are reached."""
    probe_order = index.codebooks.nearest_cells(query)
    target_cells = set(cells)
    entries_before = {}
    num_scanned = 0
    while len(entries_before) < len(target_cells):
        if (cell := next(probe_order)) in target_cells:
            entries_before[cell] = num_scanned
        num_scanned += index.cell_sizes.item(cell)
    return [entries_before[cell] for cell in cells]


def _select_probe_cells(
    codebooks: Codebooks, cell_sizes: np.ndarray, query: np.ndarray, search_budget: int
) -> np.ndarray:
    """Select the query's nearest non-empty cells until they cover `search_budget` entries. Return them sorted by id."""
    cells = []
    for cell in codebooks.nearest_cells(query):
        if size := cell_sizes.item(cell):
            cells.append(cell)
            if (search_budget := search_budget - size) <= 0:
                break
    return np.sort(cells)


def calibrate_search_budget(
    index: MultiIndex, queries: DataFrame, k: int, target_recall: float = TARGET_RECALL
) -> int:
    """Estimate how many entries a query must scan to reach `target_recall`.

    Ground-truth neighbours for a sample of CALIBRATION_QUERIES queries are found by brute force over the whole index.
    The budget is based on the number of entries scanned before each neighbour's cell is reached.
    """
    dimensions = index.dimensions
    sample = _sample_vectors(_filter_valid_queries(index, queries), CALIBRATION_QUERIES)
    if len(sample) == 0:
        return k + 1

    def brute_force_search(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in filter(len, batches):
            yield from _IndexBlock(batch, dimensions).nearest(sample, k)

    ground_truth = _select_top_k(
        map_batches(index.entries, brute_force_search, _MATCH_SCHEMA), k
    ).toArrow()
    query_ids = ground_truth["query_id"].to_numpy()
    cells = ground_truth["cell"].to_numpy()
    depths = []
    for query_id, vector in zip(
        sample["vec_id"].to_numpy(), _to_matrix(sample, dimensions), strict=True
    ):
        depths += _count_entries_before(
            index, vector, cells[query_ids == query_id].tolist()
        )
    depth = np.quantile(depths, target_recall, method="higher") if depths else 0
    return max(int(depth), k) + 1


def _assign_to_blocks(
    index: MultiIndex, queries: DataFrame, search_budget: int, block_size: int
) -> DataFrame:
    """Union entries and query probes, each with its `block`. A probe's `visited` is a cell bitmap offset by `cell`."""
    codebooks = index.codebooks
    cell_sizes = index.cell_sizes
    dimensions = index.dimensions
    cell_ends = np.cumsum(cell_sizes)
    block_starts = np.arange(0, cell_ends[-1], block_size)
    first_cells = np.searchsorted(cell_ends, block_starts, side="right")
    end_cells = (
        np.searchsorted(cell_ends, np.minimum(block_starts + block_size, cell_ends[-1]))
        + 1
    )

    def assign_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        ends = np.cumsum(cell_sizes)
        for batch in batches:
            cell = batch["cell"].to_numpy()
            id_hash = splitmix64(batch["vec_id"].to_numpy()).view(np.int64)
            block = (ends[cell] - 1 - id_hash % cell_sizes[cell]) // block_size
            yield {name: batch[name] for name in batch.schema.names} | {"block": block}

    def build_cell_bitmap(block: int, cells: np.ndarray) -> bytes:
        visited = np.zeros(end_cells[block] - first_cells[block], bool)
        visited[cells - first_cells[block]] = True
        return np.packbits(visited).tobytes()

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row, vector in enumerate(_to_matrix(batch, dimensions)):
                cells = _select_probe_cells(
                    codebooks, cell_sizes, vector, search_budget
                )
                starts, ends = np.searchsorted(cells, first_cells), np.searchsorted(
                    cells, end_cells
                )
                blocks = np.flatnonzero(ends > starts)
                bitmaps = [
                    build_cell_bitmap(block, cells[starts[block] : ends[block]])
                    for block in blocks
                ]
                query = {
                    name: batch[name].take(np.full(len(blocks), row))
                    for name in batch.schema.names
                }
                yield query | {
                    "cell": first_cells[blocks],
                    "block": blocks,
                    "visited": bitmaps,
                }

    assigned_entries = map_batches(
        index.entries, assign_entries, f"{index.entries.schema.toDDL()}, block int"
    )
    probes = map_batches(
        queries,
        route_queries,
        f"{queries.schema.toDDL()}, cell int, block int, visited binary",
    )
    return assigned_entries.unionByName(probes, allowMissingColumns=True)


def search(
    index: MultiIndex, queries: DataFrame, k: int, search_budget: int
) -> DataFrame:
    """Return each query's `k` nearest neighbours, probing its nearest cells to cover `search_budget` entries."""
    dimensions = index.dimensions
    num_entries = int(index.cell_sizes.sum())
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_size = max(
        min(math.ceil(num_entries / num_partitions), _BLOCK_VALUES // dimensions), 1
    )

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Buffer one block's entries at a time and stream its query probes against them."""
        block_id, entries, block = None, [], None
        for batch in batches:
            parts, starts, lengths = np.unique(
                batch["part"].to_numpy(), return_index=True, return_counts=True
            )
            for part, rows in zip(
                parts, map(batch.slice, starts, lengths), strict=True
            ):
                if part // 2 != block_id:
                    block_id, entries, block = part // 2, [], None
                if part % 2 == 0:
                    entries.append(rows)
                elif entries:
                    block = block or _IndexBlock(
                        pa.Table.from_batches(entries), dimensions
                    )
                    yield from block.nearest(rows, k)

    # Queries are small but expensive to route, so use more partitions than their data size alone would warrant.
    repartitioned = _filter_valid_queries(index, queries).repartition(
        num_partitions, F.xxhash64("vec_id")
    )
    rows = _assign_to_blocks(index, repartitioned, search_budget, block_size)
    rows = rows.withColumn(
        "part", 2 * F.col("block") + F.isnotnull("visited").cast("int")
    )
    matches = map_batches(
        rows.repartitionById(num_partitions, "block").sortWithinPartitions("part"),
        rerank,
        _MATCH_SCHEMA,
    )
    return _select_top_k(matches, k).select("query_id", "rank", "vec_id", "distance")


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = TARGET_RECALL,
    max_training_vectors: int = MAX_TRAINING_VECTORS,
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per query as (query_id, rank, vec_id, distance).

    A query never matches the vector with its own id, and ties are broken by the smaller id. One index is built per
    vector length, and each query searches only vectors of the same length. Rows with a null id are dropped, as are
    vectors that are null, all zero, or contain a null or non-finite value. Rows with the same id and length are
    deduplicated to the smallest vector. Empty input returns no rows, and other columns are ignored.
    """
    results = [empty_frame(vectors.sparkSession, RESULT_SCHEMA)]
    for (dimensions,) in (
        _clean_vectors(queries).select(F.size("embedding")).distinct().collect()
    ):
        if index := build_index(
            vectors.where(F.size("embedding") == dimensions), max_training_vectors
        ):
            results.append(
                search(
                    index,
                    queries,
                    k,
                    calibrate_search_budget(index, queries, k, target_recall),
                )
            )
    return union_all(results)
