"""Parsers for numbers and dates entered by filers. Invalid values become null."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, LongType, StringType

from schemewatch.functions.text import as_column

AMOUNT_TYPE = DecimalType(24, 6)

# Anchor with `\z` because `$` would accept a trailing newline.
_NUMBER_PATTERN = r"^\p{IsWhite_Space}*(-?[0-9]{1,17}(\.[0-9]+)?)\p{IsWhite_Space}*\z"
_SCIENTIFIC_PATTERN = r"^\p{IsWhite_Space}*(-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]{1,3})?)\p{IsWhite_Space}*\z"
_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def parse_amount(text: Column | str) -> Column:
    """Parse a plain decimal, rounded to six places. Values with thousands separators or exponents become null."""
    return F.nullif(F.regexp_extract(text, _NUMBER_PATTERN, 1), F.lit("")).cast(
        AMOUNT_TYPE
    )


def parse_scientific(text: Column | str) -> Column:
    """A number that may have an exponent, as when a spreadsheet stores 0.004 as '4.0000000000000001E-3'."""
    # Normalize zeros first: Spark's overflow check uses the exponent even when the value is zero.
    number = F.regexp_replace(
        F.regexp_extract(text, _SCIENTIFIC_PATTERN, 1), r"^-?[0.]+[eE].*", "0"
    )
    return F.nullif(number, F.lit("")).try_cast(AMOUNT_TYPE)


def parse_stored_number(text: Column | str) -> Column:
    """Parse a number with `parse_amount`, falling back to scientific notation."""
    return F.coalesce(
        parse_amount(text),
        F.when(as_column(text).rlike("[eE]"), parse_scientific(text)),
    )


def parse_whole_number(
    text: Column | str, parser: Callable[[Column | str], Column] = parse_amount
) -> Column:
    """Parse an integer. A zero fraction is accepted because spreadsheets often write 2023 as '2023.0'."""
    number = parser(text)
    return F.when(number % 1 == 0, number.try_cast("bigint"))


def parse_date(text: Column | str) -> Column:
    """Parse a valid day/month/year date, regardless of the session's time zone or parser policy."""
    text = as_column(text)
    day = F.substring_index(text, "/", 1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year = F.substring_index(text, "/", -1)
    return F.when(
        text.rlike(_DATE_PATTERN), F.concat_ws("-", year, month, day).try_cast("date")
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days between two day/month/year strings, negative if `end` is before `start`."""
    return F.datediff(parse_date(end), parse_date(start))


def get_parser(
    data_type: DataType, allow_scientific: bool = False
) -> Callable[[Column], Column]:
    """Return the cell parser for `data_type`, which must be a type that a return can declare."""
    number_parser = parse_stored_number if allow_scientific else parse_amount
    parsers = {
        StringType(): as_column,
        LongType(): lambda text: parse_whole_number(text, number_parser),
        AMOUNT_TYPE: number_parser,
        DateType(): parse_date,
    }
    if data_type not in parsers:
        raise ValueError(f"cells cannot be read as {data_type.simpleString()}")
    return parsers[data_type]
