"""Group rare spelling variants under a frequent word at edit distance 1.

A position in a word is keyed by two integers: the node of its prefix in the trie of all words, and the node of its
suffix in the trie of the reversed words. The index has one such pair for every character of a word, which is
*skipped*, and for every gap where a character could be inserted. Two words that skip at the same pair differ by a
substitution; if one skips where the other has a gap, they differ by an insertion. Words that share a pair are
therefore exactly one edit apart, and no verification step is needed.

A pair has at most one word per letter of the alphabet, plus one with a gap. They are counted and compared with window
functions, without a self-join.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schemewatch.llm.documents import text_or_empty
from schemewatch.llm.trie_nodes import trie_paths
from schemewatch.operators.frames import run_concurrently
from schemewatch.operators.skew import bucket_by_hash, skew_join
from schemewatch.storage.scratch import checkpoint

LATIN_WORD = r"[A-Za-zÀ-ÿ]+"


def word_occurrences(docs: DataFrame, pattern: str = LATIN_WORD) -> DataFrame:
    """Return `doc_id` and `word` for every match of `pattern`, after lowercasing A to Z.

    Null and empty texts produce no rows, long texts are not truncated, and duplicate rows are counted each time. Other
    columns are ignored.
    """
    text = text_or_empty()
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all(lowercased, F.lit(pattern), 0)).alias("word"),
    )


def node_pairs(vocabulary: DataFrame) -> DataFrame:
    """Index distinct words (word_id, word, n), returning word_id and n for each `prefix` and `suffix` node pair.

    `skips` is true for a character and false for a gap. Deleting any letter in a run of identical letters gives the
    same word, so `shortens` is true only for the first.
    """
    reversed_vocabulary = vocabulary.withColumn("word", F.reverse("word"))
    prefixes, suffixes = run_concurrently(
        vocabulary.sparkSession,
        [lambda: trie_paths(vocabulary), lambda: trie_paths(reversed_vocabulary)],
    )
    letters = F.posexplode(F.array_append(F.split("word", ""), F.lit(None))).alias(
        "before", "letter"
    )
    gaps = vocabulary.withColumn("length", F.length("word")).select(
        "word_id", "n", "length", letters
    )
    gaps = (
        gaps.withColumn("after", F.col("length") - F.col("before"))
        .join(prefixes.toDF("word_id", "before", "prefix"), ["word_id", "before"])
        .join(suffixes.toDF("word_id", "after", "suffix"), ["word_id", "after"])
    )
    word_window = Window.partitionBy("word_id").orderBy("before")
    positions = gaps.withColumns(
        {
            "beyond_letter": F.lead("suffix").over(word_window),
            "first_of_run": ~F.lag("letter")
            .over(word_window)
            .eqNullSafe(F.col("letter")),
        }
    )
    stack_expr = "stack(2, suffix, false, false, beyond_letter, true, first_of_run) AS (suffix, skips, shortens)"
    return positions.selectExpr("word_id", "n", "prefix", stack_expr).where(
        "suffix IS NOT NULL"
    )


def _summarise_neighbours(pairs: DataFrame) -> DataFrame:
    """Return each word's neighbour count (n_near) and the most frequent of it and its neighbours (best_id, best_n)."""
    pair_window = Window.partitionBy("prefix", "suffix")
    substitutions = F.count_if("skips").over(pair_window) - 1
    deletions = F.when(
        F.col("shortens"), F.count_if(~F.col("skips")).over(pair_window)
    ).otherwise(0)
    insertions = F.count_if("shortens").over(pair_window)
    pair_stats = pairs.select(
        "word_id",
        F.when(F.col("skips"), substitutions + deletions)
        .otherwise(insertions)
        .alias("near"),
        F.min(F.struct((-F.col("n")).alias("rarity"), "word_id"))
        .over(pair_window)
        .alias("best"),
    )
    totals = pair_stats.groupBy("word_id").agg(
        F.sum("near").alias("n_near"), F.min("best").alias("best")
    )
    return totals.selectExpr(
        "word_id", "n_near", "best.word_id AS best_id", "-best.rarity AS best_n"
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve (word, form) chains to their roots by pointer doubling. Many words may share a root, skewing the join."""
    roots = forms.toDF("word", "root")
    while True:
        next_hops = roots.toDF("root", "further")
        joined = checkpoint(
            skew_join(roots, next_hops, ["root"], bucket_by_hash("word"), "left")
        )
        if joined.where("further IS NOT NULL").isEmpty():
            return roots
        roots = joined.selectExpr("word", "coalesce(further, root) AS root")


def spelling_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
) -> DataFrame:
    """Group spelling variants among `word` values with at least `min_length` code points and `min_count` occurrences.

    Words are neighbours if they differ by one inserted, deleted or substituted code point. Each word gets a row with
    its count `n`, its neighbour count `n_near`, and:

    - `form`: its most frequent neighbour, if that occurs at least `dominance` times as often (`form_n`), else null.
      Ties go to the first in code-point order;
    - `root`: the end of its chain of forms, or the word itself if it has no form.

    Null and empty words are excluded, and empty input produces no rows. Other columns are ignored.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must exceed 1, or two words could be each other's form"
        )
    eligible_words = occurrences.select("word").where(
        F.length("word") >= max(min_length, 1)
    )
    counts = checkpoint(
        eligible_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )
    vocabulary = checkpoint(
        counts.orderBy("word").withColumn("word_id", F.monotonically_increasing_id())
    )

    word_lookup = vocabulary.selectExpr("word_id AS best_id", "word AS best")
    neighbour_stats = vocabulary.join(
        _summarise_neighbours(node_pairs(vocabulary)), "word_id"
    ).join(word_lookup, "best_id")
    is_variant = F.col("best_n") >= dominance * F.col("n")
    form_columns = {
        "form": F.when(is_variant, F.col("best")),
        "form_n": F.when(is_variant, F.col("best_n")),
    }
    words = checkpoint(
        neighbour_stats.withColumns(form_columns).select(
            "word", "n", "n_near", *form_columns
        )
    )
    words_with_roots = words.join(
        _resolve_roots(words.select("word", "form").dropna()), "word", "left"
    )
    return words_with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
