"""SQL fragments for the DuckDB reference queries that the tests compare Spark results against.

Each package's `sql` module reimplements its queries in simple SQL, without optimizing for scale. The reference
queries hardcode their own thresholds and strings so that they cannot inherit a bug from the Spark code.
"""

MONTHS = (
    "['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October', "
    "'November', 'December']"
)
PERIOD_KEY = "entity_id, referenceperiodyear, referenceperiod"

_WHITESPACE_PATTERN = r"[\s\x0B\x85\p{Z}]+"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def normalized_key(text: str) -> str:
    return f"regexp_replace(lower({text}), '[ _-]', '', 'g')"


def date(text: str) -> str:
    is_valid = f"regexp_full_match({text}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}') AND {text} NOT LIKE '%/0000'"
    return f"CASE WHEN {is_valid} THEN try_strptime({text}, '%d/%m/%Y')::DATE END"


def number(text: str) -> str:
    is_valid = (
        rf"regexp_full_match({trim_whitespace(text)}, '-?[0-9]{{1,17}}(\.[0-9]+)?')"
    )
    return f"CASE WHEN {is_valid} THEN try_cast({trim_whitespace(text)} AS DECIMAL(24,6)) END"


def parse_scientific(text: str) -> str:
    is_valid = rf"regexp_full_match({trim_whitespace(text)}, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]{{1,3}})?')"
    return f"CASE WHEN {is_valid} THEN try_cast({trim_whitespace(text)} AS DECIMAL(24,6)) END"


def month(label: str = "referenceperiod") -> str:
    return f"list_position({MONTHS}, {label})"


def quarter(label: str = "referenceperiod") -> str:
    return f"CASE WHEN {label} IN ('Q1', 'Q2', 'Q3', 'Q4') THEN {label} ELSE 'Q' || (({month(label)} + 2) // 3) END"


def month_start() -> str:
    return f"CASE WHEN referenceperiodyear BETWEEN 1900 AND 9999 THEN make_date(referenceperiodyear, {month()}, 1) END"


def compare_ratio(numerator: str, denominator: str, comparison: str) -> str:
    """Build an exact ratio comparison by cross-multiplying, e.g. `compare_ratio('a', 'b', '< 0.1')`."""
    return f"sign({denominator}) * ({numerator}) {comparison} * abs({denominator})"


def returns(dataset: str) -> str:
    """Return a table name or subquery for one dataset's rows, with its fields as top-level columns."""
    tables = {
        "0302": "holdings",
        "0404": "contributions",
        "0405": "accrued_benefits",
        "0601": "complaints",
    }
    common_cols = f"row_id, reportcode, entityname, time_added_to_db, {PERIOD_KEY}"
    return tables.get(
        dataset,
        f"(SELECT {common_cols}, d{dataset}.* FROM other_returns WHERE dataset = '{dataset}')",
    )


def latest_batch_rows(dataset: str) -> str:
    return f"""(
        SELECT * FROM {returns(dataset)} WHERE referenceperiodyear IS NOT NULL AND referenceperiod IS NOT NULL
        QUALIFY time_added_to_db = max(time_added_to_db) OVER (PARTITION BY {PERIOD_KEY})
    )"""


def codes(kind: str) -> str:
    return f"""(
        SELECT DISTINCT entity_code FROM register_entities WHERE entity_kind = '{kind}' AND entity_code IS NOT NULL
    )"""


def _provider_subquery(kind: str) -> str:
    return f"""(
        SELECT p.entity_code FROM appointments a JOIN register_entities p ON p.entity_key = a.provider_key
        WHERE a.is_active AND a.scheme_key = s.entity_key AND p.entity_kind = '{kind}' ORDER BY p.entity_key LIMIT 1
    )"""


SCHEMES = f"""(
    SELECT s.entity_code AS entity_id, s.entity_name, t.tier_type,
           CASE WHEN t.entity_key IS NULL THEN s.scheme_type_key::VARCHAR ELSE t.entity_code END AS scheme_type_code,
           {_provider_subquery("trustee")} AS trustee_id,
           {_provider_subquery("custodian")} AS custodian_id,
           {_provider_subquery("fund_manager")} AS fund_manager_id
    FROM (
        SELECT * FROM register_entities WHERE entity_kind = 'scheme' AND entity_code IS NOT NULL
        QUALIFY entity_key = min(entity_key) OVER (PARTITION BY entity_code)
    ) s
    LEFT JOIN register_entities t ON t.entity_key = s.scheme_type_key AND t.entity_kind = 'scheme_type'
)"""
