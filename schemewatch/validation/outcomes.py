"""Workbook routing outcomes: status, status code, destination area, file name suffix and reason."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemewatch.functions.filenames import file_name, with_suffix


class Outcome(NamedTuple):
    status: str
    status_code: str
    area: str
    suffix: str | None = None
    reason: str | None = None

    def applies(self) -> Column:
        """Return whether a routed workbook has this outcome."""
        return (
            (F.col("area") == self.area)
            & (F.col("status") == self.status)
            & F.col("suffix").eqNullSafe(self.suffix)
        )


# Validation outcomes.
INVALID_RESUBMISSION = Outcome(
    "INVALID_RESUBMISSION", "INVRES", "INVALID", reason="INVALID_RESUBMISSION"
)
CORRUPT = Outcome("CORRUPT", "CRPT", "INVALID", "_CORRUPT", "CORRUPT")
RESUBMISSION = Outcome(
    "RESUBMISSION", "RESUB", "RESUBMISSION", "_RESUBMISSION_ERROR", "RESUBMISSION"
)
MISSING_FIELDS = Outcome(
    "INVALID", "INV", "INVALID", "_INVALID_ERROR", "MISSING_FIELDS"
)
# The reason is set from the entity_fault of the first sheet that fails the entity check.
INVALID_ENTITY = Outcome("INVALID", "INV", "INVALID", "_ENTITY_ERROR")
VALID = Outcome("VALID", "VLD", "VALID")

# Staging outcomes.
ALREADY_STAGED = Outcome(
    "RESUBMISSION", "RESUB", "NOT_ADDED_TO_STAGE", "_RESUBMISSION_ERROR", "RESUBMISSION"
)
DUPLICATE_COLUMN = Outcome(
    "DUPLICATE_COLUMN",
    "DUPCO",
    "NOT_ADDED_TO_STAGE",
    "_DUPLICATE_COLUMN_ERROR",
    "DUPLICATE_COLUMN",
)
STAGED = Outcome("VALID", "VLD", "SUCCESSFULLY_ADDED_TO_STAGE")


def route(
    workbooks: DataFrame, *cases: tuple[Column, Outcome], otherwise: Outcome
) -> DataFrame:
    """Assign each workbook the outcome of the first matching case, and add its file_name and routed_name."""

    def to_struct(outcome: Outcome) -> Column:
        return F.struct(
            *(
                F.lit(value).cast("string").alias(name)
                for name, value in outcome._asdict().items()
            )
        )

    first_match = F.coalesce(
        *(F.when(condition, to_struct(outcome)) for condition, outcome in cases),
        to_struct(otherwise)
    )
    routed = workbooks.withColumn("outcome", first_match).withColumns(
        {field: F.col("outcome")[field] for field in Outcome._fields}
    )
    name_columns = {
        "file_name": file_name(),
        "routed_name": with_suffix(file_name(), F.col("suffix")),
    }
    return routed.drop("outcome").withColumns(name_columns)
