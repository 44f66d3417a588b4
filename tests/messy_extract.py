"""A small extract in which nearly everything that may go wrong does. All of its content is made up for the tests.

Values are drawn from short lists, so that keys repeat, load times tie and ratios fall exactly on thresholds.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql.types import LongType, StringType

from schemewatch import datasets
from tests.support import write_extract
from tests.xlsx import build_workbook

SCHEMES = [f"S{index}" for index in range(40)]
PROVIDERS = {
    "trustee": ["T0", "T1", "T2", "T3", "S1"],
    "custodian": ["C0", "C1", "T3"],
    "fund_manager": ["F0", "F1", "S2"],
}
FILERS = [
    *SCHEMES,
    *sorted({code for codes in PROVIDERS.values() for code in codes} - set(SCHEMES)),
    "s3",
    "S4 ",
    "É9",
]

PERIOD_LABELS = [
    "December",
    "January",
    "January",
    "February",
    "February",
    "March",
    "April",
]
EDGE_CASE_PERIOD_LABELS = ["Q1", "Q4", "Annual", "MARCH", "March ", "", None]
DATES = [
    "14/1/2024",
    "15/01/2024",
    "1/1/2024",
    "06/01/2024",
    "1/3/2024",
    "29/02/2024",
    "31/12/2024",
    "1/1/2025",
]
EDGE_CASE_DATES = [
    "29/02/2023",
    "2024-01-05",
    " 1/1/2024",
    "1/1/2024\n",
    "1/1/24",
    "1/1/0000",
    "1/1/0001",
    "5/10/1582",
]
AMOUNTS = [
    "0",
    "0.07",
    "0.1",
    "0.7",
    "1",
    "1",
    "2",
    "3",
    "7",
    "10",
    "10",
    "100",
    "-10",
    "0.013",
    "0.005",
    "0.000001",
]
CARD_NUMBERS = ["N1", "N2", "N3", "n1", "N2\t", "PENDING", "", "N4", "N5"]
TEXT_VALUES_BY_FIELD = {
    "type_of_complaint": [
        *[datasets.LACK_OF_COMMUNICATION] * 4,
        datasets.NON_PAYMENT,
        datasets.INACCURATE_INFORMATION,
        "lack-of_Communication",
        "Lack of\tcommunication",
    ],
    "employment_status": [datasets.UPCOMING_RETIREE, "Employed"],
    "review_status": ["Misleading", "misleading", "Fair"],
    "plan_available": ["YES", "NO", "No"],
    "plan_tested": ["YES", "NO"],
    "remediation": ["YES", "NO", "NO MITIGATION NEEDED"],
    "issuer_name": ["Bank\xa0", " "],
    "for_scheme": [None, None, *SCHEMES[:8]],
    "employer_name": ["Acme Mills", "ACME-MILLS", "Évora", " _-"],
}

STATISTICS = ["STAT_ID_0002", "STAT_ID_0025", "STAT_ID_0030"]
INDICATORS = [f"KRI_ID_{number:04d}" for number in range(20, 31)]

FILE_STEMS = ["Dataset_0404-June", "Dataset_0301-v1.2", "return"]
EDGE_CASE_FILE_STEMS = ["-a-b", ".hidden", "_é %-x", "0404-"]
EDGE_CASE_FILE_SUFFIXES = [
    ".xls",
    ".XLS",
    ".XLSX",
    ".csv",
    "_ERROR.xlsx",
    "_CORRUPT.xls",
    "_CORRUPT.xlsx",
]
SHEET_NAMES = ["Dataset_0404", "Dataset_0301", "Dataset_0602"]
EDGE_CASE_SHEET_NAMES = [
    "Dataset_",
    "Dataset_a/b %é*",
    "Dataset_" + "é" * 200,
    "dataset_0404",
    "Cover",
]
MALFORMED_SHEETS = [
    None,
    {"sheet_name": None, "headers": ["a"]},
    {"sheet_name": "Dataset_0404", "headers": None},
]
LONG_HEADER = "remarks " * 8
EXTRA_HEADERS = [
    "Branch",
    'Checked "by"',
    "a.b",
    "`tick`",
    "Région",
    None,
    "Submission_ID",
    "submitted",
    "card no",
    "ENTITY_ID",
    f"{LONG_HEADER}first",
    f"{LONG_HEADER}second",
    "Surname",
]
NUMERIC_CELL_VALUES = [
    "10",
    " 7.5\t",
    "1,250.00",
    "nil",
    "-0.0000005",
    "1e3",
    ".5",
    "1" * 18,
    "0.07",
    "7",
]


class _ExtractGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.ids = iter(self.random.sample(range(-1000, 10**6), 200_000))

    def rarely(self, chance: float = 0.08) -> bool:
        return self.random.random() < chance

    def pick(self, values, edge_cases=(None,), chance: float = 0.08):
        return self.random.choice(list(edge_cases if self.rarely(chance) else values))

    def time(self) -> datetime:
        days = self.random.choice([0, 1, 9, 100, 184])
        microseconds = self.random.randrange(2)
        return datetime(2024, 3, 29, 2, 30) + timedelta(
            days=days, microseconds=microseconds
        )

    def register(self) -> dict:
        kind_code_pairs = [("scheme_type", code) for code in [*"ABCDEFGHI", "A", None]]
        kind_code_pairs += [
            ("scheme", code)
            for code in [*SCHEMES[:-2], "never filed", "S0", "S5", None]
        ]
        kind_code_pairs += [
            (kind, code)
            for kind, codes in PROVIDERS.items()
            for code in [*codes, codes[0], None]
        ]
        keys = self.random.sample(range(1, 500), len(kind_code_pairs))
        entities = [
            {
                "entity_key": key,
                "entity_kind": kind,
                "entity_code": code,
                "entity_name": self.pick([f"Name {key}"]),
                "scheme_type_key": self.pick(keys[:11], [None, 999, keys[-1]]),
                "tier_type": self.pick([1, 2, 2, 3, 3]),
            }
            for key, (kind, code) in zip(keys, kind_code_pairs, strict=True)
        ]
        appointments = [
            {
                "scheme_key": self.pick(keys[11:53], [None, 999, keys[-1]]),
                "provider_key": self.pick(
                    keys[53:56] + keys[57:], [None, 999, keys[12]]
                ),
                "is_active": self.pick([True, True, False]),
            }
            for _ in range(220)
        ]
        return {"register_entities": entities, "appointments": appointments}

    def field(self, name: str, data_type):
        if data_type == LongType():
            return self.pick([0, 1, 2, 10, 30], [None, None, -1, 2**63 - 1])
        if data_type != StringType():
            return self.pick(
                map(Decimal, AMOUNTS),
                [None, None, None, Decimal("99999999999999999.999999")],
            )
        if "date" in name:
            return self.pick(DATES, [None, *EDGE_CASE_DATES], chance=0.2)
        is_id_field = "card" in name or name in ("id_number", "social_security_no")
        return self.pick(
            TEXT_VALUES_BY_FIELD.get(name, CARD_NUMBERS if is_id_field else ["a", " "])
        )

    def returns(self, dataset: str) -> list[dict]:
        rows = []
        for entity_id in ["S0"] * 15 + FILERS:
            for _ in range(self.random.randrange(6)):
                loaded_at = self.time()
                periods = self.random.sample(
                    PERIOD_LABELS, self.random.choice([1, 3, 5])
                )
                for _ in range(self.random.choice([1, 2, 5, 12])):
                    period = self.pick(periods, EDGE_CASE_PERIOD_LABELS)
                    row = {
                        "row_id": next(self.ids),
                        "reportcode": self.pick(["R"]),
                        "entity_id": entity_id,
                        "entityname": self.pick(["Name"]),
                        "referenceperiodyear": self.pick(
                            [2024 - (period == "December")], [None, 0, -(2**63)], 0.04
                        ),
                        "referenceperiod": period,
                        "time_added_to_db": loaded_at,
                        "null_struct": self.rarely(0.02),
                    }
                    rows.append(
                        row
                        | {
                            name: self.field(name, data_type)
                            for name, data_type in datasets.FIELDS[dataset].items()
                        }
                    )
        if dataset == datasets.ACCRUED_BENEFITS:
            for row in rows[::2]:
                row.update(card_no="N9", employer_enrolment_no="a")
                row.update(
                    contribution_a=1, gain_b=self.pick([0], [-1]), withdrawal_c=0
                )
        return rows

    def balance_sheets(self) -> list[dict]:
        def generate_fields() -> dict:
            return {
                name: self.field(name, data_type)
                for name, data_type in datasets.BALANCE_SHEET_FIELDS.items()
            }

        return [
            row | self.pick([generate_fields()], [{}], 0.2)
            for row in self.returns(datasets.NOMINEES)
        ]

    def history(self) -> list[dict]:
        def generate_result(kind: str) -> dict:
            calculation_id = self.random.choice([1, 2, 9, 10])
            is_statistic = kind == "statistic"
            return {
                "result_id": next(self.ids),
                "calculation_id": calculation_id,
                "calculated_at": datetime(
                    2023, calculation_id, self.random.choice([1, 2]), 23, 59
                ),
                "result_kind": kind,
                "entity_id": self.random.choice(
                    PROVIDERS["trustee"] if kind == "trustee_kri" else FILERS
                ),
                "indicator_id": self.random.choice(
                    STATISTICS if is_statistic else INDICATORS
                ),
                "referenceperiodyear": self.pick([2023]),
                "referenceperiod": self.pick(PERIOD_LABELS),
                "raw_value": self.pick(
                    map(Decimal, AMOUNTS if is_statistic else "1234")
                ),
                "regulatory_mitigation": self.pick([0, 1, 3]),
                "onsite_mitigation": self.pick([0, 2]),
            }

        kinds = ["scheme_kri", "scheme_kri", "trustee_kri", "statistic"]
        return [generate_result(self.pick(kinds, ["draft"])) for _ in range(1500)]

    def sheet(self) -> tuple[str, list, list[list]]:
        name = self.pick(SHEET_NAMES, EDGE_CASE_SHEET_NAMES, 0.2)
        entity_id = self.pick(FILERS[:20] + FILERS[-12:])
        values_by_header = {
            "ReportCode": ["R"],
            " Entity_ID\xa0": [entity_id],
            "ENTITYNAME": ["Name", " ", "null"],
            "ReferencePeriodYear\n": ["2024", "2024", "2024.0", "2024.5"],
            "ReferencePeriod": ["March"],
            "Card No.": CARD_NUMBERS[:3],
            "Contributions Receipt Date": DATES + EDGE_CASE_DATES,
            "Contribution Amount": NUMERIC_CELL_VALUES,
            "Total AUM": NUMERIC_CELL_VALUES,
            "Investment  Receivables": NUMERIC_CELL_VALUES,
        }
        headers = [header for header in values_by_header if not self.rarely(0.02)]
        headers += self.pick(
            [[], self.random.sample(EXTRA_HEADERS, 2)], [EXTRA_HEADERS[-3:-1]], 0.15
        )
        self.random.shuffle(headers)
        data_rows = [
            [
                self.pick(
                    values_by_header.get(header, ["x", None]), [None, "S1"], 0.015
                )
                for header in headers
            ]
            for _ in range(self.pick([1, 2, 4], [0]))
        ]
        return name, headers, data_rows

    def stored_rows(self, num_columns: int, data_rows: list[list]) -> list[dict]:
        """Build numbered sheet rows, with occasional missing or extra cells, blank rows and large row number gaps."""
        blank_row = self.random.choice([[], [None] * num_columns + ["beyond"]])
        rows = []
        for cells in data_rows:
            rows += self.pick(
                [[cells]], [[blank_row, cells], [[*cells, "surplus"]], [cells[:-1]]]
            )
        row_numbers = sorted(
            self.random.sample(range(self.random.choice([20, 20_000])), len(rows))
        )
        return [
            {"row_no": row_no, "cells": cells}
            for row_no, cells in zip(row_numbers, rows, strict=True)
        ]

    def submission(self, index: int, sheets: list[tuple]) -> dict:
        stem = self.pick(FILE_STEMS, EDGE_CASE_FILE_STEMS, 0.3)
        suffix = self.pick([".xlsx"], EDGE_CASE_FILE_SUFFIXES, 0.12)
        sheet_metadata = [
            {"sheet_name": name, "headers": headers} for name, headers, _ in sheets
        ]
        return {
            "submission_id": next(self.ids),
            "file_path": self.random.choice(
                [f"in/{index}/{stem}", f"in/{stem}{index}", f"{stem}{index}"]
            )
            + suffix,
            "received_at": self.time(),
            "created_at": self.pick([self.time()]),
            "read_error": self.pick([None], ["unreadable", ""], 0.04),
            "sheets": self.pick(
                [sheet_metadata],
                [None, [*sheet_metadata, self.random.choice(MALFORMED_SHEETS)]],
            ),
        }

    def filings(self) -> dict:
        submissions = []
        sheet_rows = []
        files = []
        previous_workbooks = [[]]
        for index in range(300):
            sheets = self.pick(
                [[self.sheet() for _ in range(self.pick([1, 1, 2], [0]))]],
                previous_workbooks,
                0.3,
            )
            previous_workbooks.append(sheets)
            if self.rarely():
                step = self.random.choice([1, -1])
                sheets = [
                    ("Dataset_0602", headers, data_rows[::step])
                    for _, headers, data_rows in sheets
                ]
            submission = self.submission(index, sheets)
            submissions.append(submission)
            for sheet_no, (_, headers, data_rows) in enumerate(sheets, 1):
                sheet_key = {
                    "submission_id": submission["submission_id"],
                    "sheet_no": sheet_no,
                }
                sheet_rows += [
                    sheet_key | row for row in self.stored_rows(len(headers), data_rows)
                ]
            content = build_workbook(
                {name: [headers, *data_rows] for name, headers, data_rows in sheets}
            )
            files.append(
                submission
                | {
                    "file_bytes": (
                        content if submission["read_error"] is None else content[:99]
                    )
                }
            )
        return {
            "submissions": submissions,
            "sheet_rows": sheet_rows,
            "inbox_files": files,
        }


RULES = [
    ("Dataset_0404 ", "Card No.\xa0", "Mandatory Field"),
    ("Dataset_0404", "Entity_ID", " mandatory field\t"),
    ("Dataset_0404", "CARD NO.", "MANDATORY FIELD"),
    ("Dataset_0404", "Surname", "Optional Field"),
    ("Dataset_0404", None, "Mandatory Field"),
    ("Dataset_0602", "ReportCode", "Mandatory Field"),
    ("dataset_0301", "Évaluation", "Mandatory Field"),
    ("Dataset_0301", None, "Mandatory Field"),
    ("Dataset_", " ", "Mandatory Field"),
    (None, "Branch", "Mandatory Field"),
    (None, None, None),
]


def write_messy_extract(output_dir: Path, seed: int) -> str:
    generator = _ExtractGenerator(seed)
    columns = ("dataset_code", "field_name", "rule_text")
    return write_extract(
        output_dir,
        returns={dataset: generator.returns(dataset) for dataset in datasets.FIELDS},
        field_rules=[
            dict(zip(columns, rule, strict=True), line_no=-index)
            for index, rule in enumerate(RULES)
        ],
        calculation_history=generator.history(),
        **generator.register(),
        **generator.filings(),
        trustee_balance_sheets=generator.balance_sheets(),
    )
