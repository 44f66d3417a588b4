"""Expressions for normalizing and comparing free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's built-in trim only removes ASCII spaces.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)


def as_column(value: Column | str) -> Column:
    """Return a Column, accepting either a Column or a column name like Spark's built-in functions."""
    return F.col(value) if isinstance(value, str) else value


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def trim_and_lower(text: Column | str) -> Column:
    """Trim and lowercase the text."""
    return F.lower(trim_whitespace(text))


def normalized_key(text: Column | str) -> Column:
    """Build a comparison key that ignores case, ASCII spaces, hyphens and underscores."""
    return F.translate(F.lower(text), " -_", "")


def snake_case(text: Column | str) -> Column:
    """Convert already lowercased text to snake_case, e.g. 'value  (d)' becomes 'value_d'."""
    return F.btrim(F.regexp_replace(text, "[^a-z0-9]+", "_"), F.lit("_"))
