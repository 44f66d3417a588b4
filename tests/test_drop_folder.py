"""Test that raw files in a watched folder are staged exactly once, regardless of batching or job failures."""

import os
from pathlib import Path

import pytest

from schemewatch import cli
from schemewatch.streaming.drop_folder import get_file_outcomes
from schemewatch.warehouse import Warehouse
from tests.site import ENVELOPE_HEADERS, ENVELOPE_VALUES, job, fail_before_write
from tests.support import count_bytes_to_driver, collect_rows
from tests.xlsx import build_workbook


def table(amount: int, card: str = "N1", more: tuple = ()) -> list[list]:
    return [
        [*ENVELOPE_HEADERS, "Ghana Card Number", "Contribution Amount", *more],
        [*ENVELOPE_VALUES, card, amount, *more],
    ]


def to_csv_bytes(rows: list[list]) -> bytes:
    return "".join(",".join(map(str, row)) + "\n" for row in rows).encode()


def to_xlsx_bytes(rows: list[list]) -> bytes:
    return build_workbook({"Dataset_0404": rows})


COLLIDING_HEADERS_TABLE = table(9, more=("x" * 63 + "a", "x" * 63 + "b"))
# (path, content, expected status, routed file name) in arrival order. The invalid and corrupt files are synthetic.
FILES = [
    ("z/first.xlsx", to_xlsx_bytes(table(1)), "VALID", "first.xlsx"),
    ("_hidden/_second.xlsx", to_xlsx_bytes(table(2)), "VALID", "_second.xlsx"),
    (
        "wide.xlsx",
        to_xlsx_bytes(COLLIDING_HEADERS_TABLE),
        "DUPLICATE_COLUMN",
        "wide_DUPLICATE_COLUMN_ERROR.xlsx",
    ),
    (
        "Dataset_0404-wide.csv",
        to_csv_bytes(COLLIDING_HEADERS_TABLE),
        "DUPLICATE_COLUMN",
        "Dataset_0404-wide_DUPLICATE_COLUMN_ERROR.csv",
    ),
    (
        "Dataset_0404-gap.csv",
        to_csv_bytes(table(8, card="")),
        "INVALID",
        "Dataset_0404-gap_INVALID_ERROR.csv",
    ),
    (
        "Dataset_0404-copy.csv",
        to_csv_bytes(table(2)),
        "RESUBMISSION",
        "Dataset_0404-copy_RESUBMISSION_ERROR.csv",
    ),
    (
        "a [1] 5%/Dataset_0404-é: 3.csv",
        to_csv_bytes(table(3)),
        "VALID",
        "Dataset_0404-é: 3.csv",
    ),
    (
        "copy.xlsx",
        to_xlsx_bytes(table(3)),
        "RESUBMISSION",
        "copy_RESUBMISSION_ERROR.xlsx",
    ),
    ("no code.csv", to_csv_bytes(table(7)), "CORRUPT", "no code_CORRUPT.csv"),
    ("Dataset_0404-cut.csv", b'a\n"b', "CORRUPT", "Dataset_0404-cut_CORRUPT.csv"),
    ("empty.xlsx", b"", "CORRUPT", "empty_CORRUPT.xlsx"),
]
EXPECTED_OUTCOMES = sorted(
    (path, status, name, ["Dataset_0404"] * (status == "VALID"), status == "VALID")
    for path, _, status, name in FILES
)


@pytest.fixture
def warehouse(spark, site) -> Warehouse:
    job(site, "load-rules", "a", "--rules", f"{site}/rules.csv")
    return Warehouse(spark, site / "root")


def drop(site: Path, file_indices: range) -> None:
    for index in file_indices:
        path = site / "drop" / FILES[index][0]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(FILES[index][1])
        os.utime(path, ns=(10**18 + index * 10**15 + 500_000,) * 2)


def catch_up(site: Path, *options: str) -> None:
    cli.main(
        [
            "watch",
            "--root",
            f"{site}/root",
            "--inbox",
            f"{site}/drop",
            "--register",
            f"{site}/register",
            *options,
        ]
    )


def test_stages_files_exactly_once_across_restarts(site, warehouse):
    drop(site, range(5))
    with fail_before_write("logs/master"):
        catch_up(site, "--csv")
    drop(site, range(5, len(FILES)))
    for _ in range(2):
        catch_up(site, "--csv")
        assert collect_rows(get_file_outcomes(warehouse)) == EXPECTED_OUTCOMES
    assert len(warehouse.arrivals.loads()) == 3
    assert collect_rows(warehouse.master_log.read(), "original_path") == [
        outcome[:1] for outcome in EXPECTED_OUTCOMES
    ]
    assert collect_rows(
        warehouse.error_reports.read(), "report_sheet", "error_code"
    ) == [("Dataset_0404_ERROR", "0::1")]
    staged_rows = collect_rows(
        warehouse.scoring_inputs(None).returns("0404"),
        "time_added_to_db",
        "contribution_amount",
    )
    assert [amount for _, amount in staged_rows] == [1, 2, 3]
    remaining_files = {
        str(path.relative_to(site / "drop")): path.read_bytes()
        for path in (site / "drop").rglob("*.*")
    }
    assert remaining_files == {path: content for path, content, *_ in FILES}


def test_splits_backlog_into_batches_and_ignores_csv_by_default(site, warehouse):
    drop(site, range(5))
    catch_up(site, "--files-per-batch", "1")
    assert len(warehouse.arrivals.loads()) == 2
    assert collect_rows(get_file_outcomes(warehouse), "file_path", "status") == sorted(
        (file[0], file[2]) for file in FILES[:3]
    )


def test_file_listing_is_not_collected_to_driver(spark, site, warehouse):
    def measure_driver_bytes(num_folders: int) -> int:
        for index in range(num_folders):
            (site / "drop" / str(index)).mkdir(parents=True, exist_ok=True)
            (site / "drop" / str(index) / "cover letter.txt").write_text("no return")
        return count_bytes_to_driver(spark, lambda: catch_up(site))

    baseline_bytes = measure_driver_bytes(20)
    assert measure_driver_bytes(1000) < 1.5 * baseline_bytes
