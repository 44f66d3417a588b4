"""Assign node ids for a trie of any size without materialising the trie or its prefixes.

In sorted order, the words under a node are contiguous. Each word introduces the nodes beyond its common prefix with
the previous word, so its node at a given depth is the last one introduced at that depth. A node id packs the rank of
the word that introduced it with the node's depth. No hashing is involved, so equal ids imply equal prefixes. The work
is linear in the number of characters, regardless of word length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemewatch.operators.ranking import with_row_number

ROOT = 0
WORDS_PER_BLOCK = 2**14
_DEPTH_BITS = 30


def _common_prefix_length(left: str, right: str) -> Column:
    """Return the length of the common prefix of two different words."""
    char_matches = F.zip_with(
        F.split(left, ""), F.split(right, ""), lambda x, y: x.eqNullSafe(y)
    )
    return F.array_position(char_matches, False) - 1


def trie_paths(words: DataFrame, words_per_block: int = WORDS_PER_BLOCK) -> DataFrame:
    """Return the `node` at every `depth` from 0 (ROOT) to the word's length, for distinct words (word_id, word).

    Shallow depths contain every word, which would skew a window partitioned by depth alone. Node ids are therefore
    forward-filled within blocks of consecutive words, and only one row per block and depth is compared across blocks.
    """
    ranked = with_row_number(words.select("word_id", "word"), ["word"], "rank")
    previous_words = ranked.selectExpr("rank + 1 AS rank", "word AS previous")
    prefix_length = F.coalesce(
        _common_prefix_length("word", "previous"), F.lit(0)
    ).alias("shared")
    word_lengths = ranked.join(previous_words, "rank", "left").select(
        "word_id", "rank", F.length("word").alias("length"), prefix_length
    )
    word_depths = word_lengths.selectExpr(
        "*",
        f"rank div {words_per_block} AS block",
        "explode(sequence(0, length)) AS depth",
    )
    new_node_id = F.when(
        F.col("depth") > F.col("shared"),
        F.shiftleft("rank", _DEPTH_BITS) + F.col("depth"),
    )

    preceding_window = (
        Window.partitionBy("depth")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_per_block = word_depths.groupBy("block", "depth").agg(
        F.max(new_node_id).alias("last")
    )
    inherited_nodes = last_per_block.select(
        "block", "depth", F.max("last").over(preceding_window).alias("inherited")
    )
    node_in_block = F.max(new_node_id).over(
        Window.partitionBy("block", "depth").orderBy("rank")
    )
    node = F.coalesce(node_in_block, "inherited", F.lit(ROOT)).alias("node")
    return word_depths.join(inherited_nodes, ["block", "depth"]).select(
        "word_id", "depth", node
    )
