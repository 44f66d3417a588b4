"""Expressions for parsing and classifying submitted file names. Paths use '/' as the separator."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from schemewatch.functions.text import as_column

# Extensions are case-sensitive. Legacy .xls files count as workbooks, so they are logged, but cannot be read.
_WORKBOOK_PATTERN = r"\.(xlsx|xls|XLS)\z"
_REJECT_SUFFIX_PATTERN = r"(_ERROR\.xlsx|_CORRUPT\.xls)\z"


def file_name(path: Column | str = "file_path") -> Column:
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column | str = "file_path") -> Column:
    """Return the path before the last '/', or an empty string for a top-level file."""
    return F.regexp_extract(path, "(?s)^(.*)/", 1)


def is_workbook(path: Column | str = "file_path") -> Column:
    return as_column(path).rlike(_WORKBOOK_PATTERN)


def is_xlsx(path: Column | str = "file_path") -> Column:
    return as_column(path).endswith(".xlsx")


def is_csv(path: Column | str = "file_path") -> Column:
    return as_column(path).endswith(".csv")


def is_submission_file(include_csv: bool) -> Column:
    """Check whether a file is eligible for validation: a workbook, or a CSV file if `include_csv` is set."""
    return is_workbook() | is_csv() if include_csv else is_workbook()


def has_reject_suffix(path: Column | str = "file_path") -> Column:
    """Check whether the file name still has the suffix from an earlier rejection."""
    return as_column(path).rlike(_REJECT_SUFFIX_PATTERN)


def extract_dataset_code(name: Column | str) -> Column:
    """'Dataset_0404' for 'Dataset_0404-June.xlsx'; null if no hyphen follows the first character."""
    return F.nullif(F.regexp_extract(name, "(?s)^(.+?)-", 1), F.lit(""))


def with_suffix(name: Column | str, suffix: Column) -> Column:
    """The name a reject is returned under: 'a.v2.xlsx' becomes 'a_CORRUPT.xlsx'. A null suffix keeps the name."""
    stem = F.substring_index(name, ".", 1)
    extension = F.substring_index(name, ".", -1)
    return F.coalesce(F.concat(stem, suffix, F.lit("."), extension), name)
