"""Token alignment between two tokenizers, for cross-tokenizer distillation or label projection.

`with_alignment` links the tokens of each document whose byte ranges overlap, and splits the text into groups at shared
token boundaries. `count_token_pairs` aggregates the links into a translation table between the two vocabularies, and
`with_agreement` scores how typical each document's links are according to that table.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schemewatch.llm.batches import map_text_blocks
from schemewatch.llm.documents import unused_column_name, with_derived_columns
from schemewatch.llm.lockstep import EncodedBlock, merge
from schemewatch.llm.tokenizer_pair import PairEncoder, TokenizerPair
from schemewatch.storage.scratch import checkpoint, temporary_folder

COLUMNS = {
    "n_a": "bigint",
    "n_b": "bigint",
    "n_groups": "bigint",
    "n_links": "bigint",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "links": "array<struct<a:int,b:int>>",
    "groups": "string",
    "id_pairs": "array<struct<a_id:int,b_id:int,links:int>>",
}
MAX_BROADCAST_PAIRS = 2**19


def _build_list_array(offsets: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    entries = pa.StructArray.from_arrays(
        [values.astype(np.int32) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(offsets, entries)


class _AlignedBlock:
    """Token alignment for a block of texts, with one method per entry in COLUMNS."""

    def __init__(self, a: EncodedBlock, b: EncodedBlock) -> None:
        self._a, self._b, self._links = a, b, merge(a, b)
        self._first_links = np.searchsorted(self._links.a, a.offsets)
        self._a_cuts, self._b_cuts = (
            side[self._links.closes] + 1 for side in (self._links.a, self._links.b)
        )

    @cached_property
    def _text_of_link(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.n_links())), self.n_links())

    def n_a(self) -> np.ndarray:
        return np.diff(self._a.offsets).astype(np.int64)

    def n_b(self) -> np.ndarray:
        return np.diff(self._b.offsets).astype(np.int64)

    def n_groups(self) -> np.ndarray:
        return np.diff(np.searchsorted(self._a_cuts, self._a.offsets, side="right"))

    def n_links(self) -> np.ndarray:
        return np.diff(self._first_links)

    def a_ids(self) -> pa.Array:
        return pa.ListArray.from_arrays(self._a.offsets, self._a.ids)

    def b_ids(self) -> pa.Array:
        return pa.ListArray.from_arrays(self._b.offsets, self._b.ids)

    def links(self) -> pa.Array:
        a = self._links.a - self._a.offsets[self._text_of_link]
        b = self._links.b - self._b.offsets[self._text_of_link]
        return _build_list_array(self._first_links, a=a, b=b)

    def groups(self) -> pa.Array:
        """Serialize the groups. Each id is looked up with its leading delimiter, so a text's output is contiguous."""
        sizes = np.diff([self._a_cuts, self._b_cuts], prepend=0).T.ravel()
        from_b = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        ids = np.empty(len(from_b), np.int32)
        ids[~from_b], ids[from_b] = self._a.ids, self._b.ids

        delimiters = [",", "|", ";", ""]
        starts = np.cumsum(sizes) - sizes
        id_offsets = self._a.offsets + self._b.offsets
        delimiter_idx = np.zeros(len(ids) + 1, np.int32)
        (
            delimiter_idx[starts[1::2]],
            delimiter_idx[starts[::2]],
            delimiter_idx[id_offsets],
        ) = (1, 2, 3)
        id_strings = pa.array(np.arange(ids.max(initial=0) + 1)).cast(pa.string())
        prefixed_ids = pa.concat_arrays(
            [
                pc.binary_join_element_wise(prefix, id_strings, "")
                for prefix in delimiters
            ]
        )
        _, offsets_buffer, data_buffer = prefixed_ids.take(
            delimiter_idx[:-1] * len(id_strings) + ids
        ).buffers()
        text_offsets = pa.py_buffer(np.frombuffer(offsets_buffer, np.int32)[id_offsets])
        return pa.StringArray.from_buffers(
            len(id_offsets) - 1, text_offsets, data_buffer
        )

    def id_pairs(self) -> pa.Array:
        shape = (
            len(self._first_links),
            self._a.ids.max(initial=0) + 1,
            self._b.ids.max(initial=0) + 1,
        )
        link_coords = (
            self._text_of_link,
            self._a.ids[self._links.a],
            self._b.ids[self._links.b],
        )
        unique_keys, link_counts = np.unique(
            np.ravel_multi_index(link_coords, shape), return_counts=True
        )
        text_idx, a_id, b_id = np.unravel_index(unique_keys, shape)
        return _build_list_array(
            np.searchsorted(text_idx, np.arange(shape[0])),
            a_id=a_id,
            b_id=b_id,
            links=link_counts,
        )


def with_alignment(
    docs: DataFrame, tokenizers: TokenizerPair, columns: Sequence[str] = tuple(COLUMNS)
) -> DataFrame:
    """Encode each full text, prefixed with a space, with both tokenizers and add `columns`. Requires no shuffle.

    - `a_ids` and `b_ids`: the token ids. Special token strings are encoded as plain text;
    - `links`: the zero-based positions of every pair of A and B tokens whose byte ranges overlap;
    - `groups`: the ids between shared token boundaries, formatted as `a1,a2|b1;a3|b2,b3`;
    - `id_pairs`: each distinct pair of linked ids, with its link count;
    - `n_a`, `n_b`, `n_groups` and `n_links`.

    A text that is null, empty or cannot be reconstructed from its tokens yields zeros, empty lists and ''. Duplicate
    rows get the same result and an empty DataFrame stays empty. Other columns are preserved unless overwritten.
    """
    # Broadcast plain values so executors can deserialize them without this package. The encoder cache is per task.
    broadcast_models = docs.sparkSession.sparkContext.broadcast(tuple(tokenizers))
    encoder_cache = []

    def align_block(texts: pa.Array) -> pa.StructArray:
        if not encoder_cache:
            encoder_cache.append(PairEncoder(TokenizerPair(*broadcast_models.value)))
        block = _AlignedBlock(*encoder_cache[0].encode(texts.to_pylist()))
        return pa.StructArray.from_arrays(
            [getattr(block, name)() for name in columns], list(columns)
        )

    alignment_col = map_text_blocks(
        align_block,
        f"struct<{','.join(f'{name}:{COLUMNS[name]}' for name in columns)}>",
    )
    return with_derived_columns(
        docs, alignment_col, lambda result: {name: result[name] for name in columns}
    )


def count_token_pairs(aligned_df: DataFrame) -> DataFrame:
    """Count the rows linking each (a_id, b_id) pair as `documents`, and flag each a_id's most frequent pairs as `best`.

    The output size is bounded by the two vocabularies, and each a_id window partition by the size of B's vocabulary.
    """
    counts = (
        aligned_df.select(F.inline("id_pairs"))
        .groupBy("a_id", "b_id")
        .agg(F.count("*").alias("documents"))
    )
    return counts.withColumn(
        "best",
        F.col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def _join_pair_counts(
    pairs: DataFrame, counts: DataFrame, max_broadcast_pairs: int
) -> DataFrame:
    """Broadcast-join up to `max_broadcast_pairs` of the most frequent pairs, and shuffle-join any others."""
    join_keys = ["a_id", "b_id"]
    log_count = F.floor(F.log2("documents"))
    remaining_capacity = max_broadcast_pairs
    for bucket, num_pairs in sorted(
        counts.groupBy(log_count).count().collect(), reverse=True
    ):
        if (remaining_capacity := remaining_capacity - num_pairs) < 0:
            common = F.broadcast(counts.where(log_count > bucket))
            rare = counts.where(log_count <= bucket)
            return pairs.join(common, join_keys).unionByName(
                pairs.join(common, join_keys, "left_anti").join(rare, join_keys)
            )
    return pairs.join(F.broadcast(counts), join_keys)


def with_agreement(
    aligned_df: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace `id_pairs` with two aggregates of each row's links, based on `count_token_pairs` over all rows.

    `n_best` counts the links whose pair is the most frequent for its A id, including ties, and `count_sum` sums the
    pair counts of all links. Both are 0 for rows without tokens. Duplicate rows are counted separately. The input is
    materialized so that the aggregation and the join do not each encode the texts; drop unneeded columns first.
    """
    spark = aligned_df.sparkSession
    row_id_col = unused_column_name(aligned_df, "row")
    with temporary_folder(spark, "alignment") as temp_dir:
        aligned_df.withColumn(
            row_id_col, F.monotonically_increasing_id()
        ).write.parquet(f"{temp_dir}/rows")
        staged_df = spark.read.parquet(f"{temp_dir}/rows")
        pairs = _join_pair_counts(
            staged_df.select(row_id_col, F.inline("id_pairs")),
            checkpoint(count_token_pairs(staged_df)),
            max_broadcast_pairs,
        )
        row_totals = pairs.groupBy(row_id_col).agg(
            F.expr("sum(if(best, links, 0)) AS n_best"),
            F.expr("sum(links * documents) AS count_sum"),
        )
        joined_df = (
            staged_df.drop("id_pairs", "n_best", "count_sum")
            .join(row_totals, row_id_col, "left")
            .drop(row_id_col)
        )
        return checkpoint(
            joined_df.withColumns(
                {name: F.coalesce(name, F.lit(0)) for name in ("n_best", "count_sum")}
            )
        )
