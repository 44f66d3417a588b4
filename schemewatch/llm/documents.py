"""Helpers for identifying documents and joining results onto them while preserving their other columns."""

from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemewatch.operators.skew import lookup_join

DOCUMENT_KEY = "document"


def document_key() -> Column:
    """Return a key that identifies a document even with duplicate or null ids. Keys sort by `doc_id`, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnumbered"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def unused_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}_{suffix}") not in existing_names
    )


def with_derived_columns(
    df: DataFrame, value: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Evaluate `value` once per row and add the columns that `derive` builds from it."""
    temp_col = unused_column_name(df, "value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(derive(F.col(temp_col))))
        .drop(temp_col)
    )


def with_findings(
    docs: DataFrame,
    findings: DataFrame,
    derive: Callable[[Column], Mapping[str, Column]],
    rare: bool = True,
) -> DataFrame:
    """Left-join `findings`, keyed by DOCUMENT_KEY, onto `docs` and add the columns that `derive` builds.

    `derive` receives the matching row as a struct, or null if there is none. If `rare` is true, the findings are
    size-checked and broadcast when small enough. Otherwise the join shuffles the document texts.
    """
    key_col = unused_column_name(docs, "key")
    finding_col = unused_column_name(docs, "found")
    value_cols = [name for name in findings.columns if name != DOCUMENT_KEY]
    lookup = findings.select(
        F.col(DOCUMENT_KEY).alias(key_col), F.struct(*value_cols).alias(finding_col)
    )
    keyed = docs.withColumn(key_col, document_key())
    joined = (
        lookup_join(keyed, lookup, [key_col], how="left")
        if rare
        else keyed.join(lookup, key_col, "left")
    )
    return joined.withColumns(dict(derive(F.col(finding_col)))).drop(
        key_col, finding_col
    )


def _join_on_document_key(
    docs: DataFrame, doc_keys: DataFrame, how: str
) -> tuple[DataFrame, str]:
    key_col = unused_column_name(docs, "key")
    return (
        lookup_join(
            docs.withColumn(key_col, document_key()),
            doc_keys.select(DOCUMENT_KEY).toDF(key_col),
            [key_col],
            how=how,
        ),
        key_col,
    )


def exclude_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose key is not in the DOCUMENT_KEY column of `doc_keys`."""
    unmatched, key_col = _join_on_document_key(docs, doc_keys, "left_anti")
    return unmatched.drop(key_col)


def select_one_row_per_document(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return one arbitrary row of `docs` for each document in `doc_keys`."""
    matched, key_col = _join_on_document_key(docs, doc_keys, "left_semi")
    return matched.dropDuplicates([key_col]).drop(key_col)
