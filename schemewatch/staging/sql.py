"""DuckDB SQL equivalents of the staging queries."""

from schemewatch.datasets import ENVELOPE, FIELDS
from schemewatch.functions.sql import date, number, parse_scientific
from schemewatch.staging.form_headers import get_header_aliases
from schemewatch.validation.sql import SHEETS_CTE

NORMALIZED_HEADERS = f"""
WITH {SHEETS_CTE}
SELECT *, count(*) OVER (PARTITION BY submission_id, sheet_no, staged_name) > 1 AS collides
FROM (
    SELECT submission_id, sheet_no, generate_subscripts(headers, 1)::INT AS column_no,
           unnest(headers) AS clean_header, unnest(names) AS staged_name
    FROM dataset_sheets
)
"""

_DECLARED_HEADERS = ", ".join(
    f"('Dataset_{dataset}', '{header}')"
    for dataset, fields in FIELDS.items()
    for field in (*ENVELOPE, *fields)
    for header in (field, get_header_aliases().get(dataset, {}).get(field, field))
)


def _normalize_header(header: str) -> str:
    return f"trim(regexp_replace({header}, '[^a-z0-9]+', '_', 'g'), '_')"


UNDECLARED_COLUMNS = f"""
WITH {SHEETS_CTE}
SELECT sheet_name AS table_name, column_name, count(DISTINCT (submission_id, sheet_no)) AS sheets,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM (SELECT *, unnest(headers) AS column_name FROM dataset_sheets)
ANTI JOIN (VALUES {_DECLARED_HEADERS}) known(form, header)
    ON form = sheet_name AND ({_normalize_header("header")} = {_normalize_header("column_name")} OR header = left(column_name, 63))
GROUP BY ALL
"""

TYPED_CONTRIBUTIONS = f"""
WITH {SHEETS_CTE},
texts AS (
    SELECT submission_id, sheet_no, row_no, entity_id,
           row_cells[list_position(headers, 'referenceperiodyear')] AS year_text,
           row_cells[list_position(headers, 'referenceperiod')] AS referenceperiod,
           row_cells[list_position(headers, 'card no.')] AS card_no,
           row_cells[list_position(headers, 'contributions receipt date')] AS date_text,
           row_cells[list_position(headers, 'contribution amount')] AS amount_text
    FROM data_rows WHERE sheet_name = 'Dataset_0404'
),
typed AS (
    SELECT *, CASE WHEN {number("year_text")} % 1 = 0 THEN ({number("year_text")})::BIGINT END AS referenceperiodyear,
           {date("date_text")} AS receipt_date, {number("amount_text")} AS contribution_amount
    FROM texts
)
SELECT submission_id, sheet_no, row_no, entity_id, referenceperiodyear, referenceperiod, card_no, receipt_date,
       contribution_amount,
       list_filter([
           CASE WHEN amount_text IS NOT NULL AND contribution_amount IS NULL THEN 'contribution_amount' END,
           CASE WHEN date_text IS NOT NULL AND receipt_date IS NULL THEN 'receipt_date' END,
           CASE WHEN year_text IS NOT NULL AND referenceperiodyear IS NULL THEN 'referenceperiodyear' END
       ], lambda name: name IS NOT NULL) AS unreadable
FROM typed
"""

STAGE_COLUMN_PROFILE = f"""
WITH {SHEETS_CTE},
staged AS (
    SELECT *, count(*) OVER (PARTITION BY sheet_name) AS table_rows FROM data_rows WHERE list_unique(names) = len(names)
)
SELECT table_name, column_name, table_rows, count(cell) AS filled_cells
FROM (SELECT sheet_name AS table_name, table_rows, unnest(names) AS column_name, unnest(row_cells) AS cell FROM staged)
GROUP BY ALL
"""

INFERRED_COLUMN_PROFILE = f"""
WITH {SHEETS_CTE},
cells AS (
    SELECT *, {parse_scientific("cell")} AS n, {date("cell")} AS d FROM (
        SELECT c.sheet_name AS table_name, column_name, row_cells[list_position(c.headers, column_name)] AS cell
        FROM (SELECT *, unnest(list_distinct(headers)) AS column_name FROM dataset_sheets) c
        LEFT JOIN data_rows USING (submission_id, sheet_no)
    )
)
SELECT table_name, column_name,
       CASE WHEN count(n) > count(cell) / 2 THEN if(bool_and(n = round(n)), 'bigint', 'decimal')
            WHEN count(d) > count(cell) / 2 THEN 'date' ELSE 'string' END AS column_type,
       count(cell) AS filled_cells,
       count(cell) - CASE column_type WHEN 'string' THEN count(cell) WHEN 'date' THEN count(d) ELSE count(n) END
           AS misfit_cells,
       if(column_type IN ('bigint', 'decimal'), sum(n), NULL) AS number_total,
       if(column_type = 'date', min(d), NULL) AS first_date, if(column_type = 'date', max(d), NULL) AS last_date
FROM cells GROUP BY table_name, column_name
"""
