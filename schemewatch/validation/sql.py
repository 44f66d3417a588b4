"""DuckDB SQL equivalents of the validation checks and workbook routing."""

from schemewatch.functions.sql import number, trim_whitespace

MANDATORY_RULES = f"""
WITH kept AS (
    SELECT line_no, {trim_whitespace("dataset_code")} AS dataset_code, lower({trim_whitespace("field_name")}) AS field_name
    FROM field_rules WHERE lower({trim_whitespace("rule_text")}) = 'mandatory field'
)
SELECT *, CASE WHEN field_name IS NOT NULL THEN
    (SELECT count(DISTINCT other.field_name) FROM kept other WHERE other.field_name < kept.field_name)::INT
END AS error_code
FROM kept
"""

ENVELOPE_FIELDS = "['reportcode', 'entity_id', 'entityname', 'referenceperiodyear', 'referenceperiod']"

# CTEs for all sheets, the dataset sheets of readable workbooks, and those sheets' data rows.
SHEETS_CTE = f"""
tabs AS (
    SELECT submission_id, received_at, ends_with(file_path, '.xlsx') AND read_error IS NULL AS opened,
           sheet_no::INT AS sheet_no, tab.sheet_name,
           list_transform(coalesce(tab.headers, []), lambda h: coalesce(lower({trim_whitespace("h")}), '')) AS headers
    FROM (SELECT *, unnest(sheets) AS tab, generate_subscripts(sheets, 1) AS sheet_no FROM submissions)
),
dataset_sheets AS (
    SELECT *, list_transform(headers, lambda h: left(h, 63)) AS names
    FROM tabs WHERE opened AND starts_with(sheet_name, 'Dataset_')
),
data_rows AS (
    SELECT s.*, r.row_no, list_transform(s.headers, lambda h, i: r.cells[i]) AS row_cells,
           r.cells[list_position(s.headers, 'entity_id')] AS entity_id
    FROM dataset_sheets s JOIN sheet_rows r USING (submission_id, sheet_no)
    WHERE list_count(r.cells[1:len(s.headers)]) > 0
)"""

FIELD_CHECKS_CTE = f"""
rules AS ({MANDATORY_RULES}),
demands AS (
    SELECT dataset_code, list(field_name ORDER BY line_no) AS fields
    FROM rules WHERE field_name IS NOT NULL GROUP BY ALL
),
required AS (
    SELECT s.*, coalesce(d.fields, {ENVELOPE_FIELDS}) AS required_fields
    FROM dataset_sheets s LEFT JOIN demands d ON d.dataset_code = s.sheet_name
),
row_gaps AS (
    SELECT submission_id, sheet_no, row_no,
           list_filter(required_fields, lambda f: row_cells[list_position(r.headers, f)] IS NULL) AS gaps
    FROM required JOIN data_rows r USING (submission_id, sheet_no)
),
field_checks AS (
    SELECT *, len(missing_columns) = 0 AND failing_rows = 0 AS passed
    FROM (
        SELECT submission_id, sheet_no, sheet_name, required_fields,
               list_sort(list_distinct(list_filter(required_fields, lambda f: NOT list_contains(headers, f))))
                   AS missing_columns,
               count(row_no) AS data_rows, count(*) FILTER (len(gaps) > 0) AS failing_rows
        FROM required LEFT JOIN row_gaps USING (submission_id, sheet_no)
        GROUP BY submission_id, sheet_no, sheet_name, required_fields, headers
    )
)"""

ENTITY_CHECKS_CTE = """
filer_kinds AS (
    SELECT entity_code AS entity_id,
           arg_min(entity_kind, list_position(['scheme', 'trustee', 'custodian', 'fund_manager'], entity_kind))
               AS entity_kind
    FROM register_entities WHERE entity_kind IN ('scheme', 'trustee', 'custodian', 'fund_manager') GROUP BY ALL
),
sheet_ids AS (
    SELECT submission_id, sheet_no, count(ids.present) AS distinct_ids,
           CASE WHEN count(ids.present) = 1 THEN max(ids.entity_id) END AS entity_id
    FROM dataset_sheets
    LEFT JOIN (SELECT DISTINCT submission_id, sheet_no, entity_id, true AS present FROM data_rows) ids
        USING (submission_id, sheet_no)
    GROUP BY submission_id, sheet_no
),
entity_checks AS (
    SELECT s.*, k.entity_kind, coalesce(k.entity_kind = 'scheme', false) OR EXISTS (
        SELECT 1 FROM appointments a JOIN register_entities p ON p.entity_key = a.provider_key
        WHERE a.is_active AND p.entity_code = s.entity_id AND p.entity_kind = k.entity_kind
    ) AS passed
    FROM sheet_ids s LEFT JOIN filer_kinds k USING (entity_id)
)"""

CONTENTS_CTE = """
sheet_contents AS (
    SELECT submission_id, sheet_no, s.sheet_name, s.headers, count(row_no) AS data_rows,
           list(row_cells ORDER BY row_no) FILTER (row_no IS NOT NULL) AS body
    FROM dataset_sheets s LEFT JOIN data_rows USING (submission_id, sheet_no)
    GROUP BY submission_id, sheet_no, s.sheet_name, s.headers
),
contents AS (
    SELECT submission_id, coalesce(sum(data_rows), 0)::BIGINT AS data_rows,
           coalesce(list(sheet_name ORDER BY sheet_no) FILTER (sheet_no IS NOT NULL), []) AS sheet_names,
           coalesce(list(array_to_string(headers[1:5], '') ORDER BY sheet_no) FILTER (sheet_no IS NOT NULL), [])
               AS first_five_columns,
           to_json(list({'headers': headers, 'body': body} ORDER BY sheet_no))::VARCHAR AS content
    FROM submissions LEFT JOIN sheet_contents USING (submission_id)
    WHERE ends_with(file_path, '.xlsx') AND read_error IS NULL
    GROUP BY submission_id
)"""

# All of the CTEs above, plus a `gate` CTE that lists every workbook with its outcome.
VALIDATION_CTE = f"""{SHEETS_CTE}, {FIELD_CHECKS_CTE}, {ENTITY_CHECKS_CTE}, {CONTENTS_CTE},
faults AS (
    SELECT submission_id, file_path, received_at, string_split(file_path, '/')[-1] AS file_name, content, data_rows,
           submission_id IN (SELECT submission_id FROM dataset_sheets WHERE list_unique(names) < len(names))
               AS collides,
           CASE
               WHEN ends_with(file_path, '_ERROR.xlsx') OR ends_with(file_path, '_CORRUPT.xls') THEN 'sent back'
               WHEN content IS NULL OR submission_id IN (
                   SELECT submission_id FROM dataset_sheets WHERE list_unique(headers) < len(headers)
               ) THEN 'corrupt'
               WHEN submission_id IN (SELECT submission_id FROM field_checks WHERE NOT passed) THEN 'fields'
               WHEN submission_id IN (SELECT submission_id FROM entity_checks WHERE NOT passed) THEN 'entity'
               ELSE 'none'
           END AS fault
    FROM submissions LEFT JOIN contents USING (submission_id)
    WHERE ends_with(file_path, '.xlsx') OR ends_with(file_path, '.xls') OR ends_with(file_path, '.XLS')
),
verdicts AS (
    SELECT *, CASE WHEN fault NOT IN ('sent back', 'corrupt') AND EXISTS (
        SELECT 1 FROM faults earlier WHERE earlier.fault = 'none' AND earlier.content = w.content AND (
            earlier.received_at < w.received_at
            OR earlier.received_at = w.received_at AND earlier.submission_id < w.submission_id
        )
    ) THEN 'copy' ELSE fault END AS verdict
    FROM faults w
),
gate AS (
    SELECT *, CASE WHEN suffix IS NULL THEN file_name
                   ELSE string_split(file_name, '.')[1] || suffix || '.' || string_split(file_name, '.')[-1]
              END AS routed_name
    FROM verdicts JOIN (VALUES
        ('sent back', 'INVALID_RESUBMISSION', 'INVRES', 'INVALID', NULL),
        ('corrupt', 'CORRUPT', 'CRPT', 'INVALID', '_CORRUPT'),
        ('copy', 'RESUBMISSION', 'RESUB', 'RESUBMISSION', '_RESUBMISSION_ERROR'),
        ('fields', 'INVALID', 'INV', 'INVALID', '_INVALID_ERROR'),
        ('entity', 'INVALID', 'INV', 'INVALID', '_ENTITY_ERROR'),
        ('none', 'VALID', 'VLD', 'VALID', NULL)
    ) outcomes(verdict, status, status_code, area, suffix) USING (verdict)
)"""

MANDATORY_FIELD_CHECK = (
    f"WITH {SHEETS_CTE}, {FIELD_CHECKS_CTE} SELECT * FROM field_checks"
)

SHEET_ENTITY_CHECK = (
    f"WITH {SHEETS_CTE}, {ENTITY_CHECKS_CTE} SELECT * FROM entity_checks"
)

MISSING_FIELD_REPORT = f"""
WITH {SHEETS_CTE}, {FIELD_CHECKS_CTE},
coded AS (SELECT list_sort(list(DISTINCT field_name) FILTER (field_name IS NOT NULL)) AS coded_fields FROM rules)
SELECT submission_id, sheet_no, row_no, sheet_name || '_ERROR' AS report_sheet,
       CASE WHEN len(gaps) = 0 THEN 'NO_ERROR' ELSE array_to_string(
           list_transform(gaps, lambda f: coalesce((list_position(coded_fields, f) - 1)::VARCHAR, 'None')), '-'
       ) END || '::' || len(gaps) AS error_code,
       'MISSING_COLUMNS:' || CASE WHEN len(gaps) = 0 THEN 'NO_ERROR' ELSE array_to_string(gaps, '-') END
           || '::NULL_VALUES:' || len(gaps) AS error_description
FROM (SELECT *, (SELECT coded_fields FROM coded) AS coded_fields FROM field_checks WHERE NOT passed)
JOIN row_gaps USING (submission_id, sheet_no)
"""

ENTITY_ERROR_REPORT = f"""
WITH {SHEETS_CTE}, {ENTITY_CHECKS_CTE},
usual AS (
    SELECT submission_id, sheet_no, entity_id AS common_id FROM data_rows WHERE entity_id IS NOT NULL
    GROUP BY submission_id, sheet_no, entity_id
    QUALIFY row_number() OVER (PARTITION BY submission_id, sheet_no ORDER BY count(*) DESC, entity_id) = 1
),
marked AS (
    SELECT submission_id, sheet_no, row_no, sheet_name || '_ERROR' AS report_sheet, r.entity_id, common_id,
           CASE WHEN common_id IS NULL THEN 'MISSING:E'
                WHEN r.entity_id = common_id AND common_id IN (SELECT entity_id FROM filer_kinds) THEN 'COMMON:NE'
                ELSE 'UNCOMMON:E' END AS error_code
    FROM data_rows r JOIN entity_checks USING (submission_id, sheet_no) LEFT JOIN usual USING (submission_id, sheet_no)
    WHERE NOT passed
)
SELECT *, CASE error_code WHEN 'MISSING:E' THEN 'MISSING Entity_ID : ERROR'
                          WHEN 'COMMON:NE' THEN 'Common Entity_ID : NO_ERROR'
                          ELSE 'Different Entity_ID : ERROR' END AS error_description
FROM marked
"""

# Omits the fingerprint, whose value is implementation-defined. first_submission_id compares content directly.
LEDGER_WITHOUT_FINGERPRINT = f"""
WITH {SHEETS_CTE}, {CONTENTS_CTE}
SELECT submission_id, string_split(file_path, '/')[-1] AS file_name, created_at, modified_at, sheet_names,
       first_five_columns, data_rows,
       first(submission_id) OVER (PARTITION BY content ORDER BY received_at, submission_id) AS first_submission_id
FROM submissions JOIN contents USING (submission_id)
"""


def _first_non_null(header: str) -> str:
    cell = f"row_cells[list_position(s.headers, '{header}')]"
    return f"first({cell} ORDER BY row_no) FILTER ({cell} IS NOT NULL)"


REJECTION_TRACKING = f"""
WITH {VALIDATION_CTE},
filed AS (
    SELECT *, CASE WHEN {number("year_text")} % 1 = 0 THEN ({number("year_text")})::BIGINT END AS referenceperiodyear
    FROM (
        SELECT submission_id, sheet_no, s.sheet_name, {_first_non_null("entity_id")} AS entity_id,
               {_first_non_null("referenceperiodyear")} AS year_text,
               {_first_non_null("referenceperiod")} AS referenceperiod
        FROM dataset_sheets s LEFT JOIN data_rows USING (submission_id, sheet_no) GROUP BY ALL
    ) JOIN (SELECT submission_id, received_at, status AS outcome, collides FROM gate) USING (submission_id)
),
matched AS (
    SELECT r.*, count(m.submission_id) AS matches,
           min({{'at': m.received_at, 'id': m.submission_id}}) FILTER (
               m.received_at > r.received_at OR m.received_at = r.received_at AND m.submission_id > r.submission_id
           ) AS later
    FROM filed r LEFT JOIN (FROM filed WHERE outcome = 'VALID' AND NOT collides) m
        USING (sheet_name, entity_id, referenceperiodyear, referenceperiod)
    WHERE r.outcome = 'INVALID' GROUP BY ALL
)
SELECT submission_id, sheet_no, sheet_name, entity_id, referenceperiodyear, referenceperiod,
       CASE WHEN entity_id IS NULL OR referenceperiodyear IS NULL OR referenceperiod IS NULL THEN 'UNIDENTIFIED'
            WHEN later IS NOT NULL THEN 'REPLACED' WHEN matches > 0 THEN 'EARLIER_STANDS' ELSE 'OUTSTANDING'
       END AS status,
       later.id AS replaced_by,
       (if(status = 'OUTSTANDING', (SELECT max(received_at) FROM submissions), later."at")::DATE
            - received_at::DATE)::INT AS days_open
FROM matched
"""
