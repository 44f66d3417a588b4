from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from schemewatch.functions import cells, filenames, parsing, periods, text
from schemewatch.functions.bands import (
    Ratio,
    at_most,
    score_by_bands,
    below,
    exactly,
    zero_tolerance_score,
)
from schemewatch.operators.frames import constant_frame


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input in `cases` to its expected output."""

    def assert_cases(column_fn, cases: dict, input_type: str = "string") -> None:
        df = constant_frame(spark, [(value,) for value in cases], f"x {input_type}")
        assert (
            dict(
                zip(
                    cases,
                    (row[0] for row in df.select(column_fn(F.col("x"))).collect()),
                    strict=True,
                )
            )
            == cases
        )

    return assert_cases


def test_trim_whitespace_handles_unicode_whitespace(check):
    ideographic_space = chr(0x3000)
    zero_width_space = chr(0x200B)
    check(
        text.trim_whitespace,
        {f"\t\xa0a b\r\n{ideographic_space}": "a b", " ": "", None: None},
    )
    check(text.trim_whitespace, {zero_width_space: zero_width_space})


def test_normalized_key_ignores_only_case_spaces_hyphens_and_underscores(check):
    check(
        text.normalized_key,
        {"Lack-of_Comm unication": "lackofcommunication", "É\t.": "é\t."},
    )


def test_snake_case(check):
    check(
        text.snake_case,
        {"value  (d)": "value_d", "card no.": "card_no", "région": "r_gion", "()": ""},
    )


def test_parse_amount(check):
    valid_amounts = {" 7.5\t": "7.5", "-0.0000005": "-0.000001", "0.0000004": "0"}
    valid_amounts |= {"9" * 17 + ".9999999": "1e17", "1." + "0" * 60: "1"}
    check(
        parsing.parse_amount,
        {cell: Decimal(amount) for cell, amount in valid_amounts.items()},
    )
    check(
        parsing.parse_amount,
        dict.fromkeys(
            ["1,250.00", "1e3", ".5", "5.", "+5", "1" * 18, "nil", "", "٣", None]
        ),
    )


def test_parse_whole_number(check):
    check(parsing.parse_whole_number, {"2023.0": 2023, "-4": -4, "2023.5": None})


def test_parse_date(check):
    check(
        parsing.parse_date,
        {
            "5/3/2023": date(2023, 3, 5),
            "29/02/2024": date(2024, 2, 29),
            "1/1/0001": date(1, 1, 1),
        },
    )
    invalid_dates = [
        "29/02/2023",
        "0/1/2024",
        "2024-01-05",
        " 1/1/2024",
        "1/1/2024\n",
        "1/1/24",
        "1/1/0000",
    ]
    check(parsing.parse_date, dict.fromkeys(invalid_dates))


def test_to_quarter_requires_exact_labels(check):
    check(periods.to_quarter, {"March": "Q1", "October": "Q4", "Q2": "Q2"})
    check(periods.to_quarter, dict.fromkeys(["MARCH", "March ", "Annual"]))


def test_previous_month_handles_year_boundary(check):
    cases = {"January": (2023, "December"), "June": (2024, "May")}
    check(lambda label: F.struct(*periods.previous_month(F.lit(2024), label)), cases)
    assert periods.Period.month_before(datetime(2024, 1, 31)) == (2023, "December")
    assert periods.Period.month_before(datetime(2024, 7, 1)) == (2024, "June")


def test_month_start_is_null_for_out_of_range_years(check):
    cases = {1900: date(1900, 5, 1), 1899: None, 2**62: None}
    check(lambda year: periods.month_start(year, F.lit("May")), cases, "bigint")


def test_score_is_null_for_null_and_nan(check):
    bands = (exactly(0, 1), below(1, 2), at_most(2, 3))
    cases = {0: 1, 0.5: 2, 1: 3, 2: 3, 2.1: 4, None: None, float("nan"): None}
    check(lambda x: score_by_bands(x, *bands, otherwise=4), cases, "double")
    check(zero_tolerance_score, {0: 1, 1: 4, None: None}, "bigint")


def test_ratio_threshold_comparison_avoids_floating_point_error(check):
    assert 0.07 / 0.7 > 0.1
    cases = {
        ("0.07", "0.7"): 1,
        ("-0.07", "-0.7"): 1,
        ("0.070001", "0.7"): 4,
        ("7", "-1"): 1,
        ("1", "0"): None,
    }
    check(
        lambda x: score_by_bands(
            Ratio(x["top"], x["bottom"]), at_most(0.1, 1), otherwise=4
        ),
        {tuple(map(Decimal, operands)): score for operands, score in cases.items()},
        "struct<top:decimal(24,6),bottom:decimal(24,6)>",
    )


def test_filename_functions(check):
    check(filenames.parent_folder, {"a/b/c.xlsx": "a/b", "c.xlsx": ""})
    check(
        filenames.is_workbook,
        {
            "a.xlsx": True,
            "a.XLS": True,
            "a.XLSX": False,
            "a.xlsx\n": False,
            "axlsx": False,
        },
    )
    check(
        filenames.has_reject_suffix,
        {"a_ENTITY_ERROR.xlsx": True, "a_CORRUPT.xls": True, "a_CORRUPT.xlsx": False},
    )
    check(
        filenames.extract_dataset_code,
        {"Dataset_0404-a-b.csv": "Dataset_0404", "-a-b": "-a", "-a": None, "a": None},
    )
    suffix_cases = {"a.v2.xls": "a_CORRUPT.xls", ".xls": "_CORRUPT.xls"}
    check(lambda name: filenames.with_suffix(name, F.lit("_CORRUPT")), suffix_cases)


def test_rows_are_padded_or_truncated_to_header_length(check):
    cases = {(): [None, None], ("a",): ["a", None], ("a", "b", "c"): ["a", "b"]}
    check(lambda row: cells.pad_or_truncate(row, F.lit(2)), cases, "array<string>")


def test_null_markers_are_replaced_and_single_space_is_preserved(check):
    cases = {("N/A", "", " ", "na", "NULL", None): [None, None, " ", "na", None, None]}
    check(cells.replace_null_markers, cases, "array<string>")
