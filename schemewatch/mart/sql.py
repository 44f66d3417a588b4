"""DuckDB SQL equivalents of the mart tables and ratings."""

from schemewatch.catalogue import RISK_CATEGORIES, RISKS, category_id, kri_id
from schemewatch.functions.sql import SCHEMES, compare_ratio

_CATEGORY_WEIGHTS = {category.number: category.weight for category in RISK_CATEGORIES}
_CATALOGUE_ROWS = ", ".join(
    f"('{kri_id(risk.number)}', '{category_id(risk.category)}', {risk.weight}, {_CATEGORY_WEIGHTS[risk.category]})"
    for risk in RISKS
)
CATALOGUE = f"(VALUES {_CATALOGUE_ROWS}) catalogue(kri_id, risk_category_id, kri_weight, category_weight)"

SCHEME_DIMENSION_SQL = f"""
SELECT entity_id AS scheme_id, entity_name AS scheme_name, scheme_type_code, trustee_id, custodian_id, fund_manager_id
FROM {SCHEMES}
"""

STATISTIC_TOTALS_SQL = """
SELECT calculation_id, indicator_id, count(*) OVER run AS results,
       round(sum(raw_value) OVER run, 2)::DECIMAL(30,2) AS total_value,
       (max(calculated_at) OVER run)::DATE AS calc_date,
       'Valid' AS valid_invalid, referenceperiodyear, referenceperiod
FROM (
    SELECT *, count(*) OVER (PARTITION BY calculation_id, indicator_id, referenceperiodyear, referenceperiod) AS alike
    FROM calculation_history WHERE result_kind = 'statistic'
)
WINDOW run AS (PARTITION BY calculation_id, indicator_id)
QUALIFY row_number() OVER (run ORDER BY alike DESC, referenceperiodyear DESC, referenceperiod DESC) = 1
"""

LATEST_SCORES_SQL = """
SELECT result_kind, entity_id, indicator_id, calculation_id, referenceperiodyear, referenceperiod, raw_value AS score,
       lead(raw_value) OVER newest_first AS previous_score, score - previous_score AS score_change
FROM (
    SELECT * FROM calculation_history WHERE result_kind IN ('scheme_kri', 'trustee_kri')
    QUALIFY result_id = max(result_id) OVER (PARTITION BY result_kind, entity_id, indicator_id, calculation_id)
)
WINDOW newest_first AS (PARTITION BY result_kind, entity_id, indicator_id ORDER BY calculation_id DESC)
QUALIFY row_number() OVER newest_first = 1
"""

SECTOR_ROLLUP_SQL = f"""
SELECT calculation_id, indicator_id, level_name, coalesce(code, 'UNKNOWN') AS group_code,
       count(DISTINCT entity_id) AS schemes, sum(raw_value) AS total_value
FROM (
    SELECT *, unnest(['scheme_type', 'tier', 'trustee', 'sector']) AS level_name,
           unnest([scheme_type_code, tier_type::VARCHAR, trustee_id, 'ALL']) AS code
    FROM calculation_history JOIN {SCHEMES} USING (entity_id) WHERE result_kind = 'statistic'
)
GROUP BY ALL
"""

RISK_PROFILES_SQL = f"""
SELECT calculation_id, entity_id, risk_category_id, indicators, category_score,
       sum(category_score * category_weight) OVER entity / sum(category_weight) OVER entity AS overall_score
FROM (
    SELECT calculation_id, entity_id, risk_category_id, category_weight, count(*) AS indicators,
           sum(raw_value * kri_weight) / sum(kri_weight) AS category_score
    FROM (
        SELECT * FROM calculation_history WHERE result_kind IN ('scheme_kri', 'trustee_kri') AND raw_value IS NOT NULL
        QUALIFY result_id = max(result_id) OVER (PARTITION BY calculation_id, entity_id, indicator_id)
    )
    JOIN {CATALOGUE} ON kri_id = indicator_id
    GROUP BY ALL
)
WINDOW entity AS (PARTITION BY calculation_id, entity_id)
"""

IMPACT_BANDS_SQL = f"""
SELECT calculation_id, entity_id, basis, raw_value::DOUBLE / nullif(total, 0)::DOUBLE AS sector_share,
       CASE WHEN total = 0 OR {compare_ratio("raw_value", "total", "< 0")} THEN NULL
            WHEN {compare_ratio("raw_value", "total", "< 0.01")} THEN 1
            WHEN {compare_ratio("raw_value", "total", "< 0.05")} THEN 2
            WHEN {compare_ratio("raw_value", "total", "< 0.1")} THEN 3
            WHEN {compare_ratio("raw_value", "total", "<= 0.84")} THEN 4 END AS impact_value
FROM (
    SELECT *, CASE indicator_id WHEN 'STAT_ID_0025' THEN 'assets' ELSE 'members' END AS basis,
           sum(raw_value) OVER (PARTITION BY calculation_id, indicator_id) AS total
    FROM (
        SELECT * FROM calculation_history
        WHERE result_kind = 'statistic' AND raw_value IS NOT NULL AND indicator_id IN ('STAT_ID_0025', 'STAT_ID_0002')
        QUALIFY result_id = max(result_id) OVER (PARTITION BY calculation_id, entity_id, indicator_id)
    )
)
"""
