"""Expressions for the layout-independent sheet format: a header array per sheet and a string array per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from schemewatch.functions.text import as_column, trim_and_lower

# Cell values treated as null. A single space is not a null marker.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# Staging column names are truncated to PostgreSQL's identifier limit so that tables can be exchanged with it.
STAGED_NAME_LENGTH = 63


def clean_headers(headers: Column | str) -> Column:
    """Trim and lowercase headers, replacing nulls with empty strings."""
    return F.transform(
        headers, lambda header: F.coalesce(trim_and_lower(header), F.lit(""))
    )


def to_staged_names(headers: Column | str) -> Column:
    """Truncate normalized headers to form staging column names."""
    return F.transform(
        headers, lambda header: F.substring(header, 1, STAGED_NAME_LENGTH)
    )


def has_duplicates(names: Column | str) -> Column:
    return F.size(F.array_distinct(names)) < F.size(names)


def header_position(headers: Column | str, name: Column | str) -> Column:
    """Return the 1-based position of the first header equal to `name` (a literal or a column), or 0 if absent."""
    return F.array_position(headers, name).cast("int")


def cell_at(position: Column | str, cells: Column | str = "cells") -> Column:
    """Return the cell at a position from `header_position`, or null if the header is absent or the row too short."""
    return F.get(cells, as_column(position) - 1)


def first_position_map(names: str) -> Column:
    """Map each distinct name in an array column to the position of its first occurrence."""
    distinct_names = F.array_distinct(names)
    return F.map_from_arrays(
        distinct_names,
        F.transform(distinct_names, lambda name: header_position(names, name)),
    )


def cells_by_name(positions: Column | str) -> Column:
    """Map each name to the row's cell value, using positions from `first_position_map`."""
    return F.transform_values(positions, lambda _, position: cell_at(position))


def pad_or_truncate(cells: Column | str, width: Column | str) -> Column:
    """Return exactly `width` cells, padding short rows with nulls and dropping cells beyond the last header."""
    cells, width = as_column(cells), as_column(width)
    padding = F.array_repeat(F.lit(None).cast("string"), width - F.size(cells))
    return F.when(F.size(cells) == width, cells).otherwise(
        F.slice(F.concat(cells, padding), 1, width)
    )


def replace_null_markers(cells: Column | str) -> Column:
    return F.transform(cells, lambda cell: F.when(~cell.isin(*NULL_MARKERS), cell))


def has_value(cells: Column | str) -> Column:
    """Check whether any cell is non-null. Unlike `exists`, `array_max` supports whole-stage code generation."""
    return F.array_max(cells).isNotNull()
