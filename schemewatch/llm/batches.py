"""Helpers for running Python text transformations on executors in size-bounded Arrow blocks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from schemewatch.llm.documents import text_or_empty
from schemewatch.operators.tasks import Columns, map_batches, register_pickle_by_value

BLOCK_BYTES = 2**19


def text_bytes() -> Column:
    """Return the text column as binary, because Spark tolerates malformed UTF-8 in strings and Arrow does not."""
    return text_or_empty().cast("binary")


def decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def iter_block_slices(
    values: pa.Array, block_size: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Return slices of about `block_size` bytes for texts, or elements for lists. Values are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    block_idx = (
        np.cumsum(lengths.fill_null(0).to_numpy().astype(np.int64) + 1) // block_size
    )
    starts = np.flatnonzero(np.diff(block_idx, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def map_text_blocks(
    func: Callable[[pa.Array], np.ndarray | pa.Array], return_type: str
) -> Column:
    """Apply `func` as an Arrow UDF. It takes a block of UTF-8 texts and returns one value per text."""
    register_pickle_by_value()

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                pa.array(func(texts[block])) for block in iter_block_slices(texts)
            )

    return F.arrow_udf(process_batches, return_type)(text_bytes())


def flat_map_texts(
    docs: DataFrame,
    passthrough_col: Column,
    func: Callable[[list[str]], tuple[np.ndarray, Columns]],
    schema: str,
) -> DataFrame:
    """Map each text to zero or more rows, each with its document's `passthrough_col` value.

    `func` takes a block of texts. It returns the index in the block of each output row's text, and the new columns.
    """
    input_df = docs.select(passthrough_col, text_bytes())
    passthrough_field = input_df.schema[0]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            passthrough_values, texts = batch.columns
            for block in iter_block_slices(texts):
                text_idx, columns = func(decode_texts(texts[block]))
                yield {
                    passthrough_field.name: passthrough_values[block].take(text_idx),
                    **columns,
                }

    return map_batches(
        input_df,
        process_batches,
        StructType([passthrough_field, *StructType.fromDDL(schema)]),
    )
