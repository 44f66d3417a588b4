"""Reporting period helpers. A period is a year and a label: an English month name, Q1 to Q4, or Annual."""

from datetime import datetime
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from schemewatch.functions.text import as_column

YEAR = "referenceperiodyear"
PERIOD_LABEL = "referenceperiod"

MONTHS = (
    "January February March April May June July August September October November December"
).split()
QUARTERS = ["Q1", "Q2", "Q3", "Q4"]
ANNUAL = "Annual"
VALID_YEAR_RANGE = (1900, 9999)


class Period(NamedTuple):
    year: int
    label: str

    @classmethod
    def month_before(cls, timestamp: datetime) -> "Period":
        return cls(timestamp.year - (timestamp.month == 1), MONTHS[timestamp.month - 2])


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return the wall-clock time as a timestamp_ntz literal, regardless of the session or system time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def _lookup_label(label: Column | str, mapping: dict[str, str | int]) -> Column:
    """Look up a label in a literal map, returning null if it is missing."""
    entries = ", ".join(f"{key!r}, {value!r}" for key, value in mapping.items())
    return F.try_element_at(F.expr(f"map({entries})"), as_column(label))


def month_number(label: Column | str = PERIOD_LABEL) -> Column:
    """Return the month number (1 to 12) for an exact month name."""
    return _lookup_label(
        label, {month: index + 1 for index, month in enumerate(MONTHS)}
    )


def month_of_quarter(label: Column | str = PERIOD_LABEL) -> Column:
    """Return the month's position within its quarter (1 to 3)."""
    return _lookup_label(
        label, {month: index % 3 + 1 for index, month in enumerate(MONTHS)}
    )


def to_quarter(label: Column | str = PERIOD_LABEL) -> Column:
    """Map an exact month name to its quarter. Quarter labels pass through unchanged."""
    month_to_quarter = {
        month: QUARTERS[index // 3] for index, month in enumerate(MONTHS)
    }
    return _lookup_label(
        label, month_to_quarter | {quarter: quarter for quarter in QUARTERS}
    )


def first_month_of_quarter(quarter: Column | str = PERIOD_LABEL) -> Column:
    return _lookup_label(quarter, dict(zip(QUARTERS, MONTHS[::3], strict=True)))


def previous_month(
    year: Column | str = YEAR, label: Column | str = PERIOD_LABEL
) -> tuple[Column, Column]:
    """Return the previous month's year and name. The name is null unless the label is an exact month name."""
    year_offset = (as_column(label) == MONTHS[0]).cast("int")
    month_name = _lookup_label(
        label, {month: MONTHS[index - 1] for index, month in enumerate(MONTHS)}
    )
    return F.try_subtract(year, year_offset), month_name


def month_start(
    year: Column | str = YEAR, label: Column | str = PERIOD_LABEL
) -> Column:
    """Return the first day of the month, or null for non-month labels and out-of-range years."""
    year = as_column(year)
    return F.make_date(
        F.when(year.between(*VALID_YEAR_RANGE), year), month_number(label), F.lit(1)
    )


class Grain(Enum):
    """The time granularity of an indicator."""

    MONTH = "month"
    QUARTER = "quarter"
    YEAR = "year"

    def label(self) -> Column:
        """Return a row's period label at this grain. The monthly grain keeps the submitted label unchanged."""
        if self is Grain.QUARTER:
            return to_quarter()
        return F.lit(ANNUAL) if self is Grain.YEAR else F.col(PERIOD_LABEL)
