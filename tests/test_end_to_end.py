"""End-to-end pipeline tests, from inbox files to the data mart."""

import csv
import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest
from pyspark.sql.types import LongType, StringType

from schemewatch import datasets
from schemewatch.functions.cells import NULL_MARKERS
from schemewatch.mart.latest import latest_scores
from schemewatch.plans import queries, sql
from schemewatch.plans.publish import published_facts
from schemewatch.storage.tables import LoadFolders
from schemewatch.warehouse import Warehouse
from tests.site import (
    ENVELOPE_HEADERS,
    ENVELOPE_VALUES,
    FIRST_RUN_FACTS,
    make_contribution_return,
    facts,
    job,
    run_all,
)
from tests.support import sort_rows, collect_rows, run_sql, write_extract
from tests.xlsx import grid_to_table, reference_read_workbook, build_workbook


def reference_cast(text: str | None, data_type):
    if data_type == StringType():
        return text
    if not re.fullmatch(
        r"-?[0-9]{1,17}(\.[0-9]+)?([eE][+-]?[0-9]{1,3})?", (text or "").strip()
    ):
        return None
    number = Decimal(text.strip()).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    return number if data_type != LongType() else None if number % 1 else int(number)


def compute_reference_facts(data_dir: str, tmp_dir: Path) -> list[tuple]:
    """Compute the expected facts: parse and cast in plain Python, then validate and score in SQL."""
    table_names = ("field_rules", "register_entities", "appointments")
    tables = {
        name: run_sql(data_dir, f"FROM {name}").to_pylist() for name in table_names
    }
    files = run_sql(
        data_dir, "FROM inbox_files ORDER BY received_at, file_path"
    ).to_pylist()
    submissions, sheet_rows = [], []
    for submission_id, file in enumerate(files):
        grids = reference_read_workbook(file["file_bytes"])
        submission = file | {
            "submission_id": submission_id,
            "read_error": "bad" if grids is None else None,
            "sheets": [],
        }
        submissions.append(submission)
        for sheet_no, (name, grid) in enumerate(grids or [], 1):
            headers, body = grid_to_table(grid, NULL_MARKERS)
            sheet = {
                "submission_id": submission_id,
                "sheet_no": sheet_no,
                "sheet_name": name,
                "headers": headers,
            }
            submission["sheets"].append(sheet)
            sheet_rows += [
                sheet | {"row_no": row_no, "cells": cells}
                for row_no, cells in body.items()
            ]
    parsed_extract = write_extract(
        tmp_dir / "opened", submissions=submissions, sheet_rows=sheet_rows, **tables
    )
    status_by_submission = dict(
        collect_rows(
            run_sql(parsed_extract, sql.STAGED_WORKBOOKS_SQL), "submission_id", "status"
        )
    )

    returns = {}
    for row in sheet_rows:
        dataset = row["sheet_name"].removeprefix("Dataset_")
        if (
            status_by_submission.get(row["submission_id"]) == "VALID"
            and dataset in datasets.FIELDS
        ):
            fields = [
                re.sub("[^a-z0-9]+", "_", (header or "").lower()).strip("_")
                for header in row["headers"]
            ]
            cells = dict(zip(fields[::-1], row["cells"][::-1], strict=True))
            field_types = datasets.ENVELOPE_FIELDS | datasets.FIELDS[dataset]
            loaded_at = datetime(2024, 1, 1) + timedelta(
                minutes=row["submission_id"], seconds=row["sheet_no"]
            )
            typed_row = {
                name: reference_cast(cells.get(name), data_type)
                for name, data_type in field_types.items()
            }
            returns.setdefault(dataset, []).append(
                typed_row | {"time_added_to_db": loaded_at, "row_id": row["row_no"]}
            )
    staged_extract = write_extract(tmp_dir / "staged", returns, **tables)

    fact_table_by_kind = {
        "scheme_kri": "scheme_ri",
        "trustee_kri": "trustee_ri",
        "statistic": "stat_ki",
    }
    return sort_rows(
        (
            entity,
            indicator,
            fact_table_by_kind[kind],
            year,
            label,
            value and value.quantize(Decimal("0.01"), ROUND_HALF_UP),
        )
        for _, kind, entity, indicator, year, label, value, _, _ in collect_rows(
            run_sql(staged_extract, sql.CALCULATION_RESULTS_SQL)
        )
    )


def test_mitigation_columns_with_form_headers_are_published_to_mart(spark, site):
    forms = {
        "Dataset_0601": {"Type of Complaint(s)": "Lack of communication"},
        "Dataset_0606": {"KRI_ID_0004-Risk Management": 9, "KRI_ID_0004-Regulatory": 2},
        "Dataset_0607": {"KRI_ID_0004-Onsite": 3},
    }
    sheets = {
        name: [[*ENVELOPE_HEADERS, *cells], [*ENVELOPE_VALUES, *cells.values()]]
        for name, cells in forms.items()
    }
    (site / "inbox/mitigation.xlsx").write_bytes(build_workbook(sheets))
    run_all(site, "a")
    published_df = published_facts(Warehouse(spark, site / "root")).where(
        "indicator_id = 'KRI_ID_0004'"
    )
    assert collect_rows(
        published_df, "referenceperiod", "regulatory_mitigation", "onsite_mitigation"
    ) == [("Q2", 2, 3)]


def test_rejected_sheet_omitted_from_validation_report_is_exported_with_rows(site):
    job(site, "load-rules", "a", "--rules", f"{site}/rules.csv")
    job(site, "copy-register", "a", "--register", f"{site}/register")
    job(site, "take-in", "a", "--inbox", f"{site}/inbox")
    job(site, "validate", "a", "--report-pattern", "^nothing")
    (site / "rules.csv").write_text(
        (site / "rules.csv").read_text().replace("Ghana Card Number", "Entity_ID")
    )
    job(site, "load-rules", "b", "--rules", f"{site}/rules.csv")
    job(site, "return-rejects", "a")
    [row] = csv.DictReader(
        (site / "root/exports/returned/a/INVALID/2/sheet-1.csv")
        .read_text()
        .splitlines()
    )
    assert (row["contribution amount"], row["ERROR_CODE"]) == ("5", "0::1")


class SimulatedFailure(Exception):
    pass


def test_run_produces_same_mart_after_repeated_failures(spark, site, monkeypatch):
    failure_points = [
        "intake/opened",
        "stage/returns",
        "stage/ledger",
        "business/statistic",
        "mart/scheme_ri",
    ]
    original_save = LoadFolders._save

    def failing_save(table, writer, load):
        if (
            failure_points
            and table.path.endswith(failure_points[0])
            and load in ("a", "00000001-a")
        ):
            raise SimulatedFailure(failure_points.pop(0))
        original_save(table, writer, load)

    monkeypatch.setattr(LoadFolders, "_save", failing_save)
    while failure_points:
        with pytest.raises(SimulatedFailure):
            run_all(site, "a")
        (site / "inbox/arrived meanwhile.xlsx").write_bytes(
            make_contribution_return("1/6/2024", 1)
        )
    run_all(site, "a")
    run_all(site, "a")
    warehouse = Warehouse(spark, site / "root")
    assert facts(warehouse) == FIRST_RUN_FACTS
    assert collect_rows(warehouse.stage.origins()) == [
        ("Dataset_0303", 1),
        ("Dataset_0404", 1),
    ]
    assert collect_rows(warehouse.master_log.read(), "submission_id", "stage_code") == [
        (1, "VLD"),
        (2, "N.A"),
    ]


@pytest.mark.parametrize(
    "name", ["validate", "return-rejects", "trace", "stage", "calculate"]
)
def test_job_reports_missing_upstream_step(spark, tmp_path, name):
    with pytest.raises(LookupError, match="run a has not"):
        job(tmp_path, name, "a")
