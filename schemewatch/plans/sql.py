"""DuckDB SQL equivalents of the jobs' stored output."""

from schemewatch.functions.sql import (
    MONTHS,
    PERIOD_KEY,
    SCHEMES,
    codes,
    date,
    month,
    quarter,
    parse_scientific,
    latest_batch_rows,
)
from schemewatch.mart.sql import CATALOGUE
from schemewatch.scoring import sql as scoring
from schemewatch.validation.sql import (
    ENTITY_ERROR_REPORT,
    ENVELOPE_FIELDS,
    VALIDATION_CTE,
    MANDATORY_RULES,
    MISSING_FIELD_REPORT,
)

STORED_RULES_SQL = (
    f"SELECT line_no, dataset_code, field_name, error_code FROM ({MANDATORY_RULES})"
)

VALIDATED_WORKBOOKS_SQL = f"WITH {VALIDATION_CTE} SELECT submission_id, file_name, status, status_code, area, routed_name FROM gate"

STAGED_WORKBOOKS_SQL = f"""
WITH {VALIDATION_CTE}
SELECT g.submission_id, CASE WHEN collides THEN 'DUPLICATE_COLUMN' ELSE 'VALID' END AS status,
       CASE WHEN collides THEN 'DUPCO' ELSE 'VLD' END AS status_code,
       CASE WHEN collides THEN 'NOT_ADDED_TO_STAGE' ELSE 'SUCCESSFULLY_ADDED_TO_STAGE' END AS area,
       list_sort(list_distinct(list(r.sheet_name))) AS staged_tables, count(r.row_no) AS staged_rows
FROM gate g LEFT JOIN data_rows r ON r.submission_id = g.submission_id AND NOT collides
WHERE g.status = 'VALID' GROUP BY g.submission_id, collides
"""

MASTER_LOG_SQL = f"""
WITH {VALIDATION_CTE}
SELECT submission_id, file_name, file_path AS original_path,
       status AS validation_status, status_code AS validation_code,
       CASE WHEN status != 'VALID' THEN 'N.A' WHEN collides THEN 'DUPLICATE_COLUMN' ELSE 'VALID' END AS stage_status,
       CASE WHEN status != 'VALID' THEN 'N.A' WHEN collides THEN 'DUPCO' ELSE 'VLD' END AS stage_code
FROM gate
"""

REWORKED_ROWS_SQL = f"""
WITH {VALIDATION_CTE},
first_sheets AS (
    SELECT submission_id, sheet_no, headers, left(file_name, strpos(file_name[2:], '-')) AS dataset_code
    FROM gate JOIN tabs USING (submission_id) WHERE status = 'INVALID' AND sheet_no = 1 AND contains(file_name[2:], '-')
)
SELECT submission_id, row_no, dataset_code,
       len(list_filter(wanted, lambda f: cells[list_position(headers, f)] IS NULL))::INT AS null_values,
       list_sort(list_distinct(list_filter(wanted, lambda f: NOT list_contains(headers, f)))) AS added_columns
FROM (SELECT *, coalesce(fields, {ENVELOPE_FIELDS}) AS wanted FROM first_sheets LEFT JOIN demands USING (dataset_code))
JOIN sheet_rows USING (submission_id, sheet_no)
"""

RETURNED_SHEETS_SQL = f"""
WITH {VALIDATION_CTE},
entity_faults AS (
    SELECT submission_id, arg_min(
        CASE WHEN distinct_ids > 1 THEN 'MIXED_ENTITY' WHEN entity_id IS NULL THEN 'NO_ENTITY'
             WHEN entity_kind IS NULL THEN 'UNKNOWN_ENTITY' ELSE 'INACTIVE_PROVIDER' END, sheet_no) AS entity_fault
    FROM entity_checks WHERE NOT passed GROUP BY ALL
),
failing AS (
    SELECT submission_id, sheet_no, 'fields' AS verdict FROM field_checks WHERE NOT passed
    UNION ALL SELECT submission_id, sheet_no, 'entity' FROM entity_checks WHERE NOT passed
),
reported AS (
    SELECT submission_id, sheet_no, verdict, count(*) AS lines,
           count(*) FILTER (error_code NOT IN ('NO_ERROR::0', 'COMMON:NE')) AS errors
    FROM (
        SELECT submission_id, sheet_no, 'fields' AS verdict, error_code FROM ({MISSING_FIELD_REPORT})
        UNION ALL SELECT submission_id, sheet_no, 'entity', error_code FROM ({ENTITY_ERROR_REPORT})
    ) GROUP BY ALL
),
files AS (
    SELECT submission_id, sheet_no, verdict, sheet_name || '_ERROR' AS report_sheet,
           headers || ['ERROR_CODE', 'ERROR_DESCRIPTION'] AS headers,
           coalesce(lines, 0) AS report_rows, coalesce(errors, 0) AS error_rows
    FROM failing JOIN dataset_sheets USING (submission_id, sheet_no)
    LEFT JOIN reported USING (submission_id, sheet_no, verdict)
)
SELECT submission_id, coalesce(sheet_no, 0) AS sheet_no, area, routed_name,
       CASE verdict WHEN 'fields' THEN 'MISSING_FIELDS' WHEN 'entity' THEN entity_fault ELSE status END AS reason,
       report_sheet, headers, report_rows, error_rows
FROM gate LEFT JOIN entity_faults USING (submission_id) LEFT JOIN files USING (submission_id, verdict)
WHERE status != 'VALID'
"""

REGISTER_COPIES_SQL = """
SELECT unnest([1, 2]) AS run_id, * FROM (
    SELECT 'schemes_' || entity_kind AS table_name, entity_key, entity_code, entity_name, scheme_type_key, tier_type
    FROM register_entities
    UNION ALL BY NAME
    SELECT 'schemes_appointment' AS table_name, scheme_key, provider_key, is_active FROM appointments
)
"""

BUSINESS_DIMENSIONS_SQL = """
SELECT entity_kind AS dimension, entity_code AS entity_id, entity_name,
       CASE WHEN entity_kind = 'scheme' THEN scheme_type_key END AS scheme_type_key
FROM register_entities WHERE entity_kind IN ('scheme', 'trustee') AND entity_code IS NOT NULL
QUALIFY entity_key = min(entity_key) OVER (PARTITION BY entity_kind, entity_code)
"""

CALCULATION_RESULTS_SQL = f"""
SELECT (SELECT coalesce(max(calculation_id), 0) + 1 FROM calculation_history) AS calculation_id, *
FROM (
    SELECT if(indicator_id IN ('KRI_ID_0024', 'KRI_ID_0025'), 'trustee_kri', 'scheme_kri') AS result_kind,
           entity_id, indicator_id, referenceperiodyear, referenceperiod, score::DECIMAL(38,6) AS raw_value,
           regulatory_mitigation, onsite_mitigation
    FROM ({scoring.ALL_SCORES}) LEFT JOIN ({scoring.MITIGATION_VALUES}) USING ({PERIOD_KEY}, indicator_id)
    UNION ALL
    SELECT 'statistic', *, NULL, NULL FROM (
        {scoring.PORTFOLIO_STATISTICS} UNION ALL {scoring.MEMBERSHIP_STATISTICS}
        UNION ALL {scoring.MEMBER_ACCOUNT_STATISTICS} UNION ALL {scoring.FINANCIAL_STATEMENT_STATISTICS}
        UNION ALL {scoring.MEMBER_MOVEMENT_STATISTICS}
    )
    WHERE indicator_id NOT BETWEEN 'STAT_ID_0010' AND 'STAT_ID_0013'
)
"""

# Excludes the evidence's reasons, which are free text.
EVIDENCE_WITHOUT_REASONS_SQL = f"""
SELECT entity_id, indicator_id, score IS NOT NULL AS scored, referenceperiodyear, referenceperiod, metric, score
FROM (
    SELECT entity_code AS entity_id, printf('KRI_ID_%04d', number) AS indicator_id FROM (
        SELECT entity_code, unnest(range(1, 24) || [27, 28, 29]) AS number FROM {codes("scheme")}
        UNION ALL SELECT entity_code, unnest([24, 25]) FROM {codes("trustee")}
    )
)
LEFT JOIN ({scoring.ALL_SCORES}) USING (entity_id, indicator_id)
"""

PUBLISHED_FACTS_SQL = """
SELECT result_id, fact_table, calculation_id, calculated_at::DATE AS calc_date, 'Valid' AS valid_invalid, entity_id,
       indicator_id, referenceperiodyear, referenceperiod,
       CASE WHEN result_kind = 'statistic' THEN round(raw_value::DECIMAL(38,6), 2) ELSE raw_value END::DECIMAL(38,6)
           AS fact_value,
       regulatory_mitigation, onsite_mitigation
FROM calculation_history
JOIN (VALUES ('scheme_kri', 'scheme_ri'), ('trustee_kri', 'trustee_ri'), ('statistic', 'stat_ki'))
    tables(result_kind, fact_table) USING (result_kind)
"""

PARAMETER_SNAPSHOT_SQL = f"""
SELECT * FROM (
    SELECT (SELECT max(calculation_id) FROM calculation_history WHERE result_kind = 'scheme_kri') AS calculation_id,
           unnest((SELECT list(entity_code ORDER BY entity_code DESC)[1:8] FROM {codes("scheme_type")}))
               AS scheme_type_code,
           kri_id, risk_category_id, 0.125 AS scheme_type_weight, 4 AS impact_factor_id
    FROM {CATALOGUE}
)
WHERE calculation_id IS NOT NULL
"""

# Indicator numbers by source dataset: first for indicator slices, then for statistic values.
_SLICED_INDICATORS = {
    "0201": [18],
    "0204": [20, 21],
    "0205": [22],
    "0301": [8, 10, 12, 14],
    "0302": [11, 13, 15],
    "0303": [9, 16],
    "0402": [23],
    "0403": [23],
    "0404": [1],
    "0405": [19],
    "0406": [17],
    "0503": [24],
    "0504": [25],
    "0601": [2, 4, 5, 6, 7, 29],
    "0602": [3],
    "0604": [28],
    "0605": [27],
}
_SUMMED_INDICATORS = {
    "0201": [29],
    "0202": range(14, 22),
    "0203": [26, 27, 28, 37],
    "0204": [5],
    "0205": [38],
    "0208": [2, 6, 7, 8, 9],
    "0301": [1, 23, 24, 25, *range(30, 37)],
    "0404": [3, 22],
    "0405": [4, 39],
}


def _format_indicator_dataset_pairs(numbers_by_dataset: dict) -> str:
    return ", ".join(
        f"({number}, '{code}')"
        for code, numbers in numbers_by_dataset.items()
        for number in numbers
    )


_COMMON_COLUMNS = f"row_id, time_added_to_db, {PERIOD_KEY}"
_IS_LATEST_BATCH = "time_added_to_db = max(time_added_to_db) OVER (PARTITION BY indicator_id, entity_id, dataset)"
_IS_FIRST_ROW_OF_LATEST_BATCH = """row_number() OVER (
    PARTITION BY indicator_id, entity_id, dataset ORDER BY time_added_to_db DESC, row_id) = 1"""
_FIRST_MONTH = f"{MONTHS}[3 * try_cast(right(label, 1) AS INT) - 2]"

RESULT_LINEAGE_SQL = f"""
WITH results AS MATERIALIZED (
    SELECT calculation_id, entity_id, indicator_id, result_kind != 'statistic' AS is_score,
           right(indicator_id, 2)::INT AS n, referenceperiodyear AS year, referenceperiod AS label
    FROM ({CALCULATION_RESULTS_SQL})
),
pairs AS MATERIALIZED (
    FROM results JOIN (
        SELECT dataset, {_COMMON_COLUMNS} FROM other_returns UNION ALL SELECT '0302', {_COMMON_COLUMNS} FROM holdings
        UNION ALL SELECT '0404', {_COMMON_COLUMNS} FROM contributions UNION ALL SELECT '0405', {_COMMON_COLUMNS} FROM accrued_benefits
        UNION ALL SELECT '0601', {_COMMON_COLUMNS} FROM complaints
    ) USING (entity_id)
),
scored_year AS (FROM pairs WHERE is_score AND referenceperiodyear = year),
uses AS (
    FROM pairs WHERE NOT is_score AND (n, dataset) IN ({_format_indicator_dataset_pairs(_SUMMED_INDICATORS)})
        AND referenceperiodyear = year AND referenceperiod = label
    UNION ALL
    FROM scored_year WHERE (n, dataset) IN ({_format_indicator_dataset_pairs(_SLICED_INDICATORS)}) AND CASE
        WHEN n IN (23, 25) THEN true WHEN n IN (2, 3, 4, 5, 6, 7, 9, 18, 21, 22) THEN {quarter()} = label
        ELSE referenceperiod = label END
    QUALIFY if(n = 25, {_IS_FIRST_ROW_OF_LATEST_BATCH}, {_IS_LATEST_BATCH})
    UNION ALL
    FROM scored_year
    WHERE (n, dataset) IN ((2, '0403'), (8, '0603'), (11, '0301'), (13, '0205'), (22, '0301'), (29, '0403'))
        AND referenceperiod = if(n IN (2, 22), {_FIRST_MONTH}, label)
    QUALIFY n IN (2, 13) OR if(n = 29, {_IS_LATEST_BATCH}, {_IS_FIRST_ROW_OF_LATEST_BATCH})
    UNION ALL
    FROM pairs WHERE is_score AND (n, dataset) IN ((17, '0406'), (19, '0405'))
        AND referenceperiodyear::HUGEINT * 12 + {month()} = year::HUGEINT * 12 + {month("label")} - 1
    QUALIFY {_IS_LATEST_BATCH}
    UNION ALL
    FROM pairs WHERE is_score AND n = 21 AND dataset IN ('0401', '0402')
    UNION ALL BY NAME
    SELECT calculation_id, indicator_id, '0301' AS dataset, p.row_id, p.entity_id
    FROM (
        SELECT *, unnest([custodian_id, fund_manager_id]) AS provider FROM results JOIN {SCHEMES} USING (entity_id)
        WHERE is_score AND n = 14
    ) s JOIN {latest_batch_rows("0301")} p ON p.entity_id = provider AND referenceperiodyear = year AND referenceperiod = label
        AND coalesce(for_scheme, s.entity_id) = s.entity_id
    QUALIFY p.row_id = min(p.row_id) OVER (PARTITION BY s.entity_id, provider)
)
SELECT calculation_id, dataset, row_id, entity_id, list_sort(list(DISTINCT indicator_id)) AS indicator_ids
FROM uses GROUP BY ALL
"""

_EARLIER_RETURNS = ", ".join(
    f"{table} AS (FROM main.{table} WHERE time_added_to_db < '2024-08-10')"
    for table in (
        "contributions",
        "accrued_benefits",
        "holdings",
        "complaints",
        "other_returns",
    )
)

CHANGED_RESULTS_SQL = f"""
SELECT entity_id, indicator_id, o.referenceperiodyear AS old_year, o.referenceperiod AS old_period,
       o.raw_value AS old_value, coalesce(used, 0) AS old_rows,
       n.referenceperiodyear AS new_year, n.referenceperiod AS new_period, n.raw_value AS new_value,
       CASE WHEN o.result_kind IS NULL THEN 'ADDED' WHEN n.result_kind IS NULL THEN 'DROPPED'
            WHEN old_year != new_year OR old_period != new_period THEN 'OTHER_PERIOD'
            WHEN old_value IS DISTINCT FROM new_value THEN 'RESTATED' ELSE 'UNCHANGED' END AS change_kind
FROM (WITH {_EARLIER_RETURNS} FROM ({CALCULATION_RESULTS_SQL})) o
FULL JOIN ({CALCULATION_RESULTS_SQL}) n USING (entity_id, indicator_id)
LEFT JOIN (
    WITH {_EARLIER_RETURNS}
    SELECT entity_id, indicator_id, count(*) AS used
    FROM (SELECT entity_id, unnest(indicator_ids) AS indicator_id FROM ({RESULT_LINEAGE_SQL})) GROUP BY ALL
) USING (entity_id, indicator_id)
"""

LARGE_DATASET_SCORES_SQL = f"""
SELECT entity_id, indicator_id, referenceperiodyear, referenceperiod, metric, score FROM ({scoring.ALL_SCORES})
WHERE right(indicator_id, 2)::INT IN (1, 2, 4, 5, 6, 7, 11, 13, 15, 19, 29)
"""

FACTS_BY_ATTEMPT_SQL = f"""
SELECT attempt, fact_table, calculation_id,
       coalesce(if(fact_table = 'trustee_ri', NULL, s.scheme_type_code), 'NONE') AS scheme_type_code,
       coalesce(risk_category_id, 'NONE') AS risk_category_id,
       count(*) AS facts, count(DISTINCT f.entity_id) AS entities,
       count(DISTINCT if(fact_table = 'trustee_ri', t.entity_code, s.entity_id)) AS registered_entities,
       sum(fact_value) AS total_value
FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM ({PUBLISHED_FACTS_SQL})) f
LEFT JOIN {SCHEMES} s ON s.entity_id = f.entity_id
LEFT JOIN {codes("trustee")} t ON t.entity_code = f.entity_id
LEFT JOIN {CATALOGUE} ON kri_id = indicator_id
WHERE attempt = 3 OR calculation_id < (SELECT max(calculation_id) FROM calculation_history)
GROUP BY ALL
"""

COLUMN_TYPES_BY_LOAD_SQL = f"""
WITH {VALIDATION_CTE},
accepted AS (FROM data_rows SEMI JOIN (FROM gate WHERE status = 'VALID' AND NOT collides) USING (submission_id)),
loaded AS (
    SELECT *, CASE
        WHEN submission_id IN (
            SELECT first(submission_id ORDER BY received_at, submission_id) FROM accepted GROUP BY sheet_name
        ) THEN 1
        WHEN received_at < '2024-04-01' THEN 2 ELSE 3 END AS came_with
    FROM accepted
),
cells AS (
    SELECT *, {parse_scientific("cell")} AS n, {date("cell")} AS d,
           came_with = min(if(cell IS NULL, NULL, came_with)) OVER (PARTITION BY table_name, column_name) AS decides
    FROM (
        SELECT load_no, came_with, sheet_name AS table_name, table_rows,
               unnest(names) AS column_name, unnest(row_cells) AS cell
        FROM (
            SELECT *, count(*) OVER (PARTITION BY load_no, sheet_name) AS table_rows
            FROM loaded JOIN (VALUES (1), (2), (3)) loads(load_no) ON came_with <= load_no
        )
    )
)
SELECT load_no, table_name, column_name,
       CASE WHEN count(n) FILTER (decides) > count(cell) FILTER (decides) / 2
                THEN if(bool_and(n = round(n)), 'bigint', 'decimal')
            WHEN count(d) FILTER (decides) > count(cell) FILTER (decides) / 2 THEN 'date'
            WHEN count(cell) > 0 THEN 'string' END AS column_type,
       table_rows, count(cell) AS filled_cells,
       count(cell) - CASE column_type WHEN 'string' THEN count(cell) WHEN 'date' THEN count(d) ELSE count(n) END
           AS misfit_cells,
       if(column_type IN ('bigint', 'decimal'), sum(n), NULL) AS number_total,
       if(column_type = 'date', min(d), NULL) AS first_date, if(column_type = 'date', max(d), NULL) AS last_date
FROM cells GROUP BY load_no, table_name, column_name, table_rows
"""
