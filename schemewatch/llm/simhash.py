"""Near-duplicate detection using SimHash fingerprints of word shingles (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemewatch.llm.batches import map_text_blocks
from schemewatch.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    select_one_row_per_document,
    exclude_documents,
)
from schemewatch.llm.hamming import BITS, find_near_duplicate_links
from schemewatch.operators.components import connected_components
from schemewatch.operators.skew import bucket_by_hash, skew_join
from schemewatch.storage.scratch import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Matches the seed of Spark's built-in xxhash64.
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(_SEED),
    )
    bit_counts = np.zeros(BITS, np.int64)
    shingle_count = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        shingle_count += len(bits)
    return np.packbits(2 * bit_counts > shingle_count).tobytes()


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of `text`: a bit is set if it is set in the XXH64 of more than half of the shingles.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than one shingle is treated as a
    single shingle, and a null or blank text has fingerprint 0.
    """

    def hash_texts(texts: pa.Array) -> np.ndarray:
        packed = b"".join(_simhash(text, shingle_words) for text in texts.to_pylist())
        return np.frombuffer(packed, ">i8").astype(np.int64)

    return map_text_blocks(hash_texts, "bigint")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, with the smallest document key in its group as `first`.

    Fingerprints are deduplicated before the search, so exact duplicates add nothing to its cost.
    """
    fingerprints = checkpoint(
        docs.select(
            document_key().alias(DOCUMENT_KEY),
            fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    distinct_fingerprints = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.min(DOCUMENT_KEY).alias("first"), F.count("*").alias("rows")
        )
    )
    components = connected_components(
        find_near_duplicate_links(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    duplicates = distinct_fingerprints.join(components, "fingerprint", "left").where(
        "rows > 1 OR component IS NOT NULL"
    )
    duplicates = checkpoint(
        duplicates.select(
            "fingerprint",
            "first",
            F.coalesce("component", "fingerprint").alias("group"),
        )
    )
    groups = duplicates.groupBy("group").agg(F.min("first").alias("group_first"))
    representatives = skew_join(
        duplicates.drop("first"), groups, ["group"], bucket_by_hash("fingerprint")
    ).drop("group")
    members = skew_join(
        fingerprints,
        representatives,
        ["fingerprint"],
        bucket_by_hash(DOCUMENT_KEY),
        "left",
    )
    return members.select(
        DOCUMENT_KEY,
        "fingerprint",
        F.coalesce("group_first", DOCUMENT_KEY).alias("first"),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. Null and blank texts form a group like
    any other. A group whose ids are all null has a null `component_id`.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return members.select(
        f"{DOCUMENT_KEY}.doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group, unchanged. If that row is duplicated, keep only one copy."""
    members = _assign_duplicate_groups(docs, shingle_words, max_distance)
    row_counts = members.groupBy(
        DOCUMENT_KEY, (F.col(DOCUMENT_KEY) == F.col("first")).alias("stays")
    ).count()
    duplicate_keys = checkpoint(row_counts.where("NOT stays OR count > 1"))
    repeated_representatives = duplicate_keys.where("stays")
    unique_docs = exclude_documents(docs, duplicate_keys)
    return (
        unique_docs
        if repeated_representatives.isEmpty()
        else unique_docs.union(
            select_one_row_per_document(docs, repeated_representatives)
        )
    )
