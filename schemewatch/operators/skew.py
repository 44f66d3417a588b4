"""Skew-resistant joins and group aggregates for data with hot keys.

Each key's rows are split into buckets, and the bucket is added to the key in every shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemewatch.storage.scratch import checkpoint

BUCKET = "piece"
MAX_BUCKETS = 1024
NUM_SALTS = 8
BROADCAST_BYTES = 32 * 2**20
# The Bloom filter allocates one 64-bit word per this many keys, up to the broadcast size limit.
_KEYS_PER_WORD = 4
_BYTES_PER_WORD = 32


def bucket_by_hash(column: Column | str) -> Column:
    """Distribute a key's rows evenly across buckets by hashing a column that varies within the key."""
    return F.pmod(F.xxhash64(column), F.lit(MAX_BUCKETS))


def bucket_by_serial(serial: Column | str) -> Column:
    """Bucket serial numbers in blocks of 1024, so a small sheet stays together and a large one spans many buckets."""
    return bucket_by_hash(F.shiftright(serial, 10))


def join_by_bucket(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join rows that have a BUCKET column to a lookup of any size. Supports inner, left, semi and anti joins.

    Unlike plain salting, the lookup is replicated only for buckets that exist, so small keys add no overhead.
    Set `tasks` to fix the partition count if the joined rows cost far more than their shuffle size suggests.
    """
    replicated = rows.select(*on, BUCKET).distinct().join(lookup, list(on))
    join_keys = [*on, BUCKET]
    if not tasks:
        return rows.join(replicated, join_keys, how)
    # Join on a single struct column; otherwise Spark removes constant join keys and adds another shuffle.
    sides = rows, replicated.dropna(subset=[BUCKET])
    left, right = (
        side.withColumn("_key", F.struct(*join_keys)).repartition(tasks, "_key")
        for side in sides
    )
    joined = left.join(right.drop(*join_keys).hint("merge"), "_key", how)
    return joined.select(*join_keys, *joined.drop("_key", *join_keys).columns)


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    bucket: Column,
    how: str = "inner",
) -> DataFrame:
    """Return the same result as `rows.join(lookup, on, how)`, distributing each key's rows across buckets."""
    return join_by_bucket(rows.withColumn(BUCKET, bucket), lookup, on, how).drop(BUCKET)


def _add_salt(
    rows: DataFrame, lookup: DataFrame, by: str
) -> tuple[DataFrame, DataFrame]:
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(by), F.lit(NUM_SALTS)))
    return salted, lookup.withColumn(
        "salt", F.explode(F.expr(f"sequence(0L, {NUM_SALTS - 1}L)"))
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], by: str, how: str = "inner"
) -> DataFrame:
    """Join on salted keys. Use instead of `skew_join` when `rows` is costly to recompute and `lookup` is much smaller.

    The lookup is replicated NUM_SALTS times, and `by` determines each row's salt. Both sides then come directly from
    a shuffle, which lets adaptive query execution (AQE) split any partition that is still skewed.
    """
    salted, replicated = _add_salt(rows, lookup, by)
    return salted.join(replicated, [*on, "salt"], how).drop("salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_by: str, right_by: str
) -> DataFrame:
    """Inner join DataFrames that may both have hot keys, splitting them by `left_by` and `right_by` respectively."""
    salted, replicated = _add_salt(right, left, right_by)
    return skew_join(replicated, salted, [*on, "salt"], bucket_by_hash(left_by)).drop(
        "salt"
    )


def _is_broadcast_disabled(df: DataFrame) -> bool:
    return df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    )


def _fits_broadcast(df: DataFrame) -> bool:
    """Check that broadcasts are enabled and `df` fits, estimating each row as its text size plus 8 bytes per column."""
    if _is_broadcast_disabled(df):
        return False
    size_bytes = df.selectExpr(
        f"sum(octet_length(string(struct(*))) + {8 * len(df.columns)})"
    ).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def _apply_bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Pre-filter rows with a size-bounded broadcast Bloom filter built from `keys`. False positives may remain."""
    # Equal values only hash equally if they have the same type and use binary collation.
    hashable = rows.select(keys.columns).dtypes == keys.dtypes and all(
        "collate" not in dtype for _, dtype in keys.dtypes
    )
    if not hashable or _is_broadcast_disabled(rows):
        return rows
    num_words = (
        min(keys.count() // _KEYS_PER_WORD, BROADCAST_BYTES // _BYTES_PER_WORD) + 1
    )
    digest = F.col("_digest")
    filter_index = F.col("_word_no")
    filter_word = F.col("_word")
    word_index = F.shiftrightunsigned(digest, 18) % num_words
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    key_hash = F.xxhash64(*keys.columns).alias("_digest")
    bloom_filter = (
        keys.select(key_hash)
        .groupBy(word_index.alias("_word_no"))
        .agg(F.bit_or(bits).alias("_word"))
    )
    might_contain = (filter_index == word_index) & (
        filter_word.bitwiseAND(bits) == bits
    )
    return (
        rows.select("*", key_hash)
        .join(F.broadcast(bloom_filter), might_contain, "left_semi")
        .drop("_digest")
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    bucket: Column | None = None,
    how: str = "inner",
    selective: bool = False,
) -> DataFrame:
    """Join a large table to a lookup, avoiding a shuffle of the large table where possible.

    The lookup is materialised eagerly and broadcast if small enough; AQE would do the same, but only after shuffling
    the large table. Otherwise both sides are shuffled; pass `bucket` to distribute repeated keys. With `selective`,
    inner and semi joins use a Bloom filter to drop most unmatched rows before the shuffle.
    """
    lookup = checkpoint(lookup)
    if _fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    if selective and how in ("inner", "semi", "left_semi"):
        rows = _apply_bloom_filter(rows, lookup.select(*on))
    return (
        rows.join(lookup, list(on), how)
        if bucket is None
        else skew_join(rows, lookup, on, bucket, how)
    )


def with_group_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    name: str,
    agg_func: Callable[[Column | str], Column],
    value: Column | str,
) -> DataFrame:
    """Add `agg_func(value) OVER (PARTITION BY keys)` as column `name`, where `agg_func` is min, max or sum.

    Rows are pre-aggregated, so the window processes only one row per bucket. Rows with a null key get null.
    """
    rows = rows.withColumn(BUCKET, bucket)
    per_bucket = rows.groupBy(*keys, BUCKET).agg(agg_func(value).alias(name))
    per_group = per_bucket.withColumn(
        name, agg_func(name).over(Window.partitionBy(*keys))
    )
    return rows.join(per_group, [*keys, BUCKET], "left").drop(BUCKET)
