"""Column expressions for processing all regex matches in a text using built-in Spark functions."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark does not eliminate common subexpressions inside lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the nth match of `pattern` in `text` with the nth element of `replacements`."""
    segments = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda gap, replacement: F.concat_ws("", gap, replacement),
    )
    return F.array_join(segments, "")


def total(values: Column, func: Callable[[Column], Column]) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + func(x))


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the running sum or maximum of an array of non-negative integers.

    Doubling the stride on each pass (Hillis-Steele) takes O(n log n); appending to an accumulator would take O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1), array, scan_step
        )

    return bind_once(values.cast("array<int>"), scan)


def match_ends(text: Column, pattern: str) -> Column:
    """Return the exclusive end offset of each match, in code points."""
    gaps = F.split(text, pattern)
    matches = extract_matches(text, pattern)
    return prefix_scan(
        F.array_compact(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
    )
