"""Helpers for running CLI jobs against a test site: a regulator with a single scheme and synthetic returns."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from schemewatch import cli
from schemewatch.plans.publish import published_facts
from schemewatch.storage.tables import LoadFolders
from schemewatch.warehouse import Warehouse
from tests.support import collect_rows
from tests.xlsx import RawCell, build_workbook

ENVELOPE_HEADERS = [
    "ReportCode",
    "Entity_ID",
    "EntityName",
    "ReferencePeriodYear",
    "ReferencePeriod",
]
ENVELOPE_VALUES = ["R", "S", "Scheme", 2024, "May"]


def make_contribution_return(
    receipt_date: str, amount: int, card: str | None = "N1"
) -> bytes:
    """Build a return workbook with contribution and valuation sheets, using the headers from the regulator's forms."""
    contribution_headers = [
        "Ghana Card Number",
        "Contributions Receipt Date",
        "Contribution Amount",
    ]
    return build_workbook(
        {
            "Dataset_0404": [
                ENVELOPE_HEADERS + contribution_headers,
                [*ENVELOPE_VALUES, card, receipt_date, amount],
            ],
            "Dataset_0303": [
                [*ENVELOPE_HEADERS, "PSA Fees"],
                [*ENVELOPE_VALUES, RawCell("><v>4.0000000000000001E-3</v>")],
            ],
        }
    )


def write_site(spark: SparkSession, site: Path) -> Path:
    """Write an inbox with one late and one incomplete return, a rules CSV and a single-scheme register."""
    (site / "inbox/2024").mkdir(parents=True)
    (site / "inbox/2024/_may.xlsx").write_bytes(
        make_contribution_return("20/6/2024", 100)
    )
    (site / "inbox/Dataset_0404-b.xlsx").write_bytes(
        make_contribution_return("1/6/2024", 5, card=None)
    )
    (site / "rules.csv").write_text(
        "dataset_code_id,datafield name,validation for submission deadline\n"
        "Dataset_0404,Ghana Card Number,Mandatory Field\n"
    )
    for kind, (key, code) in {"scheme": (1, "S"), "scheme_type": (2, "T2")}.items():
        entity_df = spark.sql(f"SELECT {key} AS entity_key, '{code}' AS entity_code")
        entity_df.write.parquet(f"{site}/register/schemes_{kind}")
    return site


def job(site: Path, job_name: str, run_id: str, *options: str) -> None:
    cli.main(
        [
            job_name,
            "--root",
            f"{site}/root",
            "--run-id",
            run_id,
            "--clock",
            "2024-07-05T09:00",
            *options,
        ]
    )


def run_all(site: Path, run_id: str, *options: str) -> None:
    source_options = [
        "--inbox",
        f"{site}/inbox",
        "--rules",
        f"{site}/rules.csv",
        "--register",
        f"{site}/register",
    ]
    job(site, "run-all", run_id, *source_options, "--regulator", "PSA", *options)


def facts(warehouse: Warehouse) -> list[tuple]:
    return collect_rows(
        published_facts(warehouse),
        "calculation_id",
        "indicator_id",
        "referenceperiod",
        "fact_value",
    )


FIRST_RUN_FACTS = [
    (1, "KRI_ID_0001", "May", 4),
    (1, "KRI_ID_0016", "May", 4),
    (1, "KRI_ID_0028", "June", 1),
    (1, "STAT_ID_0003", "May", 100),
    (1, "STAT_ID_0022", "May", None),
]


@contextmanager
def fail_before_write(table_path: str) -> Iterator[None]:
    """Inject a failure just before a write to `table_path` and assert that the enclosed block raises it."""
    original_save = LoadFolders._save

    def failing_save(table, writer, load):
        if table.path.endswith(table_path):
            raise OSError("lost the cluster")
        original_save(table, writer, load)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="lost the cluster"
    ):
        patch.setattr(LoadFolders, "_save", failing_save)
        yield
