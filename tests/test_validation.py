"""Tests for workbook validation, error reports and staging, with hand-computed expected results."""

import csv
import hashlib
import io
import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from schemewatch.datasets import declared_schema
from schemewatch.filings import get_dataset_sheets
from schemewatch.plans.stage import stage
from schemewatch.plans.validate import (
    ValidationOptions,
    export_rejects,
    export_for_rework,
    validate,
)
from schemewatch.sources.extract import Extract
from schemewatch.staging.declarations import Declarations
from schemewatch.staging.queries import infer_stage_types
from schemewatch.staging.stage import assign_load_times
from schemewatch.validation import follow_up
from schemewatch.validation.fingerprint import fingerprint_workbooks
from schemewatch.validation.gate import validate_workbooks
from schemewatch.validation.mandatory import get_mandatory_rules
from schemewatch.validation.queries import track_rejected_returns
from schemewatch.warehouse import Run
from tests.support import collect_rows, write_extract

BASE_TIME = datetime(2024, 7, 1)
ENVELOPE_HEADERS = [
    "ReportCode",
    "Entity_ID",
    "EntityName",
    "ReferencePeriodYear",
    "ReferencePeriod",
]
REGISTER = {
    "register_entities": [
        {"entity_key": 1, "entity_kind": "scheme", "entity_code": "A"},
        {"entity_key": 2, "entity_kind": "trustee", "entity_code": "T"},
        {"entity_key": 3, "entity_kind": "custodian", "entity_code": "T"},
    ],
    "appointments": [
        {"provider_key": 2, "is_active": False},
        {"provider_key": 3, "is_active": True},
    ],
}
RULES = [
    {
        "line_no": line_no,
        "dataset_code": "Dataset_0404",
        "field_name": field,
        "rule_text": "Mandatory Field",
    }
    for line_no, field in enumerate(["Entity_ID", "Card No."])
]


def row(
    entity_id: str | None = "A", period: str | None = "May", *more: str | None
) -> list:
    return ["R", entity_id, "Name", "2024", period, *more]


def sheet(*rows: list, name: str = "Dataset_9", more: tuple = ()) -> tuple:
    return name, [*ENVELOPE_HEADERS, *more], rows


@pytest.fixture
def extract_of(spark, tmp_path_factory):
    def build_extract(workbooks: dict[str, list[tuple]], first_id: int = 1) -> Extract:
        """Build an extract, assigning the workbooks increasing submission IDs in the order given."""
        submissions, sheet_rows = [], []
        for submission_id, (path, sheets) in enumerate(workbooks.items(), first_id):
            sheet_metadata = [
                {"sheet_name": name, "headers": headers} for name, headers, _ in sheets
            ]
            submissions.append(
                {
                    "submission_id": submission_id,
                    "file_path": path,
                    "received_at": BASE_TIME,
                    "sheets": sheet_metadata,
                }
            )
            sheet_rows += [
                {
                    "submission_id": submission_id,
                    "sheet_no": sheet_no,
                    "row_no": row_no,
                    "cells": cells,
                }
                for sheet_no, (_, _, rows) in enumerate(sheets, 1)
                for row_no, cells in enumerate(rows, 2)
            ]
        tables = REGISTER | {
            "submissions": submissions,
            "sheet_rows": sheet_rows,
            "field_rules": RULES,
        }
        return Extract(
            spark, write_extract(tmp_path_factory.mktemp("extract"), **tables)
        )

    return build_extract


def test_validation_assigns_first_matching_status(extract_of):
    two_rows = [row(), row(period="June")]
    cases = {
        "early.xlsx": (
            [sheet(*two_rows, name="Dataset_0404")],
            "INV",
            "early_INVALID_ERROR.xlsx",
        ),
        "first.xlsx": ([sheet(*two_rows)], "VLD", "first.xlsx"),
        "copy.v2.xlsx": (
            [sheet(two_rows[0], [], two_rows[1])],
            "RESUB",
            "copy_RESUBMISSION_ERROR.xlsx",
        ),
        "late.xlsx": (
            [sheet(*two_rows, name="Dataset_0404")],
            "RESUB",
            "late_RESUBMISSION_ERROR.xlsx",
        ),
        "reordered.xlsx": ([sheet(*two_rows[::-1])], "VLD", "reordered.xlsx"),
        "a_INVALID_ERROR.xlsx": ([sheet(row())], "INVRES", "a_INVALID_ERROR.xlsx"),
        "old.xls": ([sheet(row())], "CRPT", "old_CORRUPT.xls"),
        "twice.xlsx": (
            [sheet(row(), more=("entityname ",))],
            "CRPT",
            "twice_CORRUPT.xlsx",
        ),
        "half.xlsx": (
            [sheet(row()), sheet(row("nobody", None))],
            "INV",
            "half_INVALID_ERROR.xlsx",
        ),
        "mixed.xlsx": ([sheet(row(), row("B"))], "INV", "mixed_ENTITY_ERROR.xlsx"),
        "ended.xlsx": ([sheet(row("T"))], "INV", "ended_ENTITY_ERROR.xlsx"),
        "headers.xlsx": ([sheet()], "INV", "headers_ENTITY_ERROR.xlsx"),
        "cover.xlsx": ([sheet(row(None), name="Cover")], "VLD", "cover.xlsx"),
    }
    extract = extract_of(
        {name: sheets for name, (sheets, _, _) in cases.items()} | {"notes.pdf": []}
    )
    validated_df = validate_workbooks(
        extract.filings,
        get_mandatory_rules(extract.table("field_rules")),
        extract.register,
    )
    expected = [
        (name, status_code, routed_name)
        for name, (_, status_code, routed_name) in sorted(cases.items())
    ]
    assert (
        collect_rows(validated_df, "file_name", "status_code", "routed_name")
        == expected
    )


def test_fingerprints_of_long_sheets_ignore_blank_rows_but_not_order(extract_of):
    rows = [[str(i % 7)] for i in range(9000)]
    swapped_rows = [*rows[:4093], rows[4094], rows[4093], *rows[4095:]]
    single_row_variants = [[["a", "b"]], [["ab"]], [[None, "ab"]], [["null", "ab"]]]
    variants = [
        rows,
        [*[[]] * 5000, *rows],
        swapped_rows,
        rows[:-1],
        *single_row_variants,
    ]
    extract = extract_of(
        {f"{i}.xlsx": [sheet(*variant)] for i, variant in enumerate(variants)}
    )
    fingerprints = [
        fingerprint
        for _, fingerprint in collect_rows(
            fingerprint_workbooks(extract.filings), "submission_id", "fingerprint"
        )
    ]
    assert (
        fingerprints[0] == fingerprints[1]
        and len(set(fingerprints)) == len(variants) - 1
    )


def test_fingerprint_is_stable_across_releases(extract_of):
    """Pin the hashing algorithm with an independent implementation, since ledgers store fingerprints permanently."""

    def digest(value) -> str:
        text = (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )
        return hashlib.sha256(text.encode()).hexdigest()

    rows = [row('É"'), row(None), *(row(str(i)) for i in range(9000))]
    block_hashes = (
        digest("".join(map(digest, rows[start : start + 4096])))
        for start in range(0, len(rows), 4096)
    )
    expected = digest(
        digest(
            digest([header.lower() for header in ENVELOPE_HEADERS])
            + "".join(block_hashes)
        )
    )
    extract = extract_of({"a.xlsx": [sheet(*[[]] * 100, *rows)]})
    assert collect_rows(fingerprint_workbooks(extract.filings), "fingerprint") == [
        (expected,)
    ]


def test_options_disable_rules_and_filter_reports_by_file_name(warehouse, extract_of):
    incomplete_sheets = [sheet(row(period=None))]
    extract = extract_of(
        {
            "a.xlsx": [sheet(row(), name="Dataset_0404")],
            "b.xlsx": incomplete_sheets,
            "b/c.xlsx": incomplete_sheets,
        }
    )
    options = ValidationOptions(use_rules=False, report_pattern="^b")
    validate(warehouse, Run("1"), extract.filings, extract.register, options)
    assert dict(
        collect_rows(warehouse.validation_log.read(), "submission_id", "status_code")
    ) == {1: "VLD", 2: "INV", 3: "INV"}
    assert collect_rows(
        warehouse.error_reports.read(), "submission_id", "report_sheet"
    ) == [(2, "Dataset_9_ERROR")]


def test_staging_handles_many_tables_and_wide_schemas(warehouse, extract_of):
    table_names = [
        *(f"Dataset_{i}" for i in range(150)),
        "Dataset_" + "é" * 200,
        "Dataset_" + "é" * 201,
    ]
    extra_columns = tuple(f"column {i}" for i in range(300))
    sheets = [
        sheet(row("A", "May", name), name=name, more=("Note",)) for name in table_names
    ]
    extract = extract_of(
        {
            "a.xlsx": sheets,
            "b.xlsx": [sheet(row("A", "May", *extra_columns), more=extra_columns)],
        }
    )
    for submission_id in (1, 2):
        sheets_df = get_dataset_sheets(
            extract.filings.submissions.where(F.col("submission_id") == submission_id),
            "received_at",
        )
        warehouse.stage.append(
            assign_load_times(sheets_df, BASE_TIME),
            extract.filings.sheet_rows,
            str(submission_id),
            Declarations(),
        )
    assert len(list(Path(warehouse.stage.tables.path).glob("load=1/table=*"))) == len(
        table_names
    )
    assert collect_rows(warehouse.stage.origins()) == sorted(
        [*((name, 1) for name in table_names), ("Dataset_9", 2)]
    )
    assert collect_rows(
        warehouse.stage.submitted(table_names[-1], ["entity_id", "note"]).select(
            "submitted.*"
        )
    ) == [("A", table_names[-1])]
    submitted_df = warehouse.stage.submitted(
        "Dataset_9", ["entity_id", *extra_columns]
    ).select("submitted.*")
    assert collect_rows(submitted_df) == [
        ("A", *[None] * len(extra_columns)),
        ("A", *extra_columns),
    ]


def test_field_mapping_uses_untruncated_header(warehouse, extract_of):
    long_header = (
        "Total net assets available for benefits  (L = J plus statement of changes)"
    )
    same_prefix_header = "Contribution Amount" + " " * 44 + "(previous month)"
    headers = (
        same_prefix_header,
        "Contribution Amount",
        "contribution-amount",
        "Ghana Card Number",
        "Basic Salary",
        "Branch",
    )
    contributions = sheet(
        row("A", "May", "7", "1E+2", "5", "N1", "1,5"),
        name="Dataset_0404",
        more=headers,
    )
    extract = extract_of(
        {
            "a.xlsx": [
                contributions,
                sheet(
                    row("A", "May", "0e999"), name="Dataset_0203", more=(long_header,)
                ),
            ]
        }
    )
    sheets_df = get_dataset_sheets(extract.filings.submissions, "received_at")
    declarations = Declarations.of_official_forms()
    warehouse.stage.append(
        assign_load_times(sheets_df, BASE_TIME),
        extract.filings.sheet_rows,
        "1",
        declarations,
    )
    staged_df = warehouse.stage.typed("Dataset_0404", declared_schema("0404"))
    assert collect_rows(staged_df, "contribution_amount", "card_no", "unreadable") == [
        (100, "N1", ["basic_salary"])
    ]
    assert collect_rows(warehouse.stage.returns("0203"), "total_net_assets") == [(0,)]
    assert collect_rows(declarations.undeclared(sheets_df), "column_name") == [
        ("branch",),
        (same_prefix_header.lower(),),
    ]


def test_type_inference_uses_majority_cell_type(warehouse, extract_of):
    columns = {
        "whole": ["2023.0", " 1e1", "1,250.00"],
        "fraction": ["4.0000000000000001E-3", "1", "1e18"],
        "day": ["29/2/2024", "1/1/2020", "29/2/2023"],
        "half": ["1", "x", None],
        "empty": [None] * 3,
    }
    rows = [list(cells) for cells in zip(*columns.values(), strict=True)]
    extract = extract_of({"a.xlsx": [("Dataset_9", list(columns), rows)]})
    assert collect_rows(
        infer_stage_types(extract.spark, extract.folder).drop("table_name")
    ) == [
        ("day", "date", 3, 1, None, date(2020, 1, 1), date(2024, 2, 29)),
        ("empty", "string", 0, 0, None, None, None),
        ("fraction", "decimal", 3, 1, Decimal("1.004"), None, None),
        ("half", "string", 2, 0, None, None, None),
        ("whole", "bigint", 3, 1, 2033, None, None),
    ]
    sheets_df = assign_load_times(
        get_dataset_sheets(extract.filings.submissions, "received_at"), BASE_TIME
    )
    warehouse.stage.append(sheets_df, extract.filings.sheet_rows, "1", Declarations())
    type_mismatches = collect_rows(
        warehouse.stage.misfits(), "row_no", "column_name", "text"
    )
    assert type_mismatches == [
        (4, "day", "29/2/2023"),
        (4, "fraction", "1e18"),
        (4, "whole", "1,250.00"),
    ]


def test_rejected_return_is_replaced_by_next_accepted_return(
    spark, extract_of, monkeypatch
):
    def make_return(period: str, is_valid: bool, note: str = "") -> list[tuple]:
        return [
            sheet(
                row("A", period, note),
                row("A" if is_valid else "B", period),
                more=("Note",),
            )
        ]

    monkeypatch.setattr(follow_up, "_SHEETS_PER_PIECE", 2)
    submissions = [
        ("June", True),
        ("May", False),
        ("May", False),
        ("June", False),
        ("May", True),
        ("May", True, "again"),
    ]
    submissions += [("July", False), (None, False)]
    extract = extract_of(
        {
            f"{i}.xlsx": make_return(*submission)
            for i, submission in enumerate(submissions)
        }
    )
    assert collect_rows(
        track_rejected_returns(spark, extract.folder),
        "submission_id",
        "status",
        "replaced_by",
        "days_open",
    ) == [
        (2, "REPLACED", 5, 0),
        (3, "REPLACED", 5, 0),
        (4, "EARLIER_STANDS", None, None),
        (7, "OUTSTANDING", None, 0),
        (8, "UNIDENTIFIED", None, None),
    ]
