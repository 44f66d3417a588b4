"""DuckDB SQL implementations of the scores and statistics."""

from schemewatch.functions.sql import (
    MONTHS,
    PERIOD_KEY,
    SCHEMES,
    codes,
    date,
    month,
    month_start,
    quarter,
    compare_ratio,
    returns,
    latest_batch_rows,
)

_ORDER_BY_LATEST = "ORDER BY time_added_to_db DESC, row_id DESC"
_FIRST_MONTH = f"{MONTHS}[3 * right(s.referenceperiod, 1)::INT - 2]"
_ZERO_TOLERANCE_SCORE = "CASE WHEN metric = 0 THEN 1 ELSE 4 END"
_BATCH_AND_PERIOD = "(time_added_to_db, referenceperiodyear, referenceperiod)"
_IS_CURRENT = f"""
    {_BATCH_AND_PERIOD} IS NOT DISTINCT FROM first({_BATCH_AND_PERIOD}) OVER (PARTITION BY entity_id {_ORDER_BY_LATEST})"""
_IS_LATEST_BATCH = (
    f"time_added_to_db = max(time_added_to_db) OVER (PARTITION BY {PERIOD_KEY})"
)


def _slice_cte(
    dataset: str, period_expr: str = "referenceperiod", kind: str = "scheme"
) -> str:
    """Build the CTE of rows to score, with `period_expr` as referenceperiod and the original label as filed_label."""
    return f"""
    WITH slice AS (
        SELECT * FROM (
            SELECT * FROM (
                SELECT * REPLACE ({period_expr} AS referenceperiod), referenceperiod AS filed_label FROM {returns(dataset)}
            ) QUALIFY {_IS_CURRENT}
        )
        WHERE referenceperiodyear IS NOT NULL AND referenceperiod IS NOT NULL AND entity_id IN {codes(kind)}
    )"""


def _select_first_rows(rows: str) -> str:
    return f"(SELECT * FROM {rows} QUALIFY row_id = min(row_id) OVER (PARTITION BY {PERIOD_KEY}))"


def _score_query(metrics_sql: str, score_expr: str = _ZERO_TOLERANCE_SCORE) -> str:
    return f" SELECT {PERIOD_KEY}, metric, {score_expr} AS score FROM ({metrics_sql}) WHERE metric IS NOT NULL"


def _score_aggregate(metric_expr: str, score_expr: str = _ZERO_TOLERANCE_SCORE) -> str:
    return _score_query(
        f"SELECT {PERIOD_KEY}, {metric_expr} AS metric FROM slice GROUP BY {PERIOD_KEY}",
        score_expr,
    )


def _score_ratio(operands_sql: str, bands: dict[str, int], times: int = 1) -> str:
    """Build a query that scores `n / d` from `operands_sql` by the first matching band, defaulting to 4."""
    cases = " ".join(
        f"WHEN {compare_ratio(f'n * {times}', 'd', comparison)} THEN {score}"
        for comparison, score in bands.items()
    )
    metrics_sql = f"SELECT *, n::DOUBLE / d::DOUBLE * {times} AS metric FROM ({operands_sql}) WHERE d != 0"
    return _score_query(metrics_sql, f"CASE {cases} ELSE 4 END")


def _score_by_thresholds(*thresholds: int) -> str:
    cases = " ".join(
        f"WHEN metric <= {threshold} THEN {score}"
        for score, threshold in enumerate(thresholds, 1)
    )
    return f"CASE {cases} ELSE 4 END"


def _count_nulls(columns: str) -> str:
    return " + ".join(f"({column} IS NULL)::INT" for column in columns.split())


LATE_CONTRIBUTIONS = _slice_cte("0404") + _score_aggregate(
    f"max(day({date('contributions_receipt_date')}))::INT", _score_by_thresholds(14)
)

UNPAID_CONTRIBUTIONS = _slice_cte("0601", quarter()) + _score_ratio(
    f"""
    SELECT {PERIOD_KEY}, CASE WHEN employers = 0 THEN 0 ELSE complaints END AS n, greatest(employers, 1) AS d
    FROM (
        SELECT *, (
            SELECT count(*) FROM {returns("0403")} e
            WHERE e.entity_id = s.entity_id AND e.referenceperiodyear = s.referenceperiodyear
              AND e.referenceperiod = {_FIRST_MONTH}
        ) AS employers
        FROM (
            SELECT {PERIOD_KEY},
                   count(*) FILTER (type_of_complaint = 'Non Payment of contributions Tier #2') AS complaints
            FROM slice GROUP BY ALL
        ) s
    )""",
    {"= 0": 1, "<= 0.1": 4, "< 0.3": 2},
)

MIS_SELLING = _slice_cte("0602", quarter()) + _score_aggregate(
    "count(*) FILTER (review_status = 'Misleading')"
)

POOR_COMMUNICATION = _slice_cte("0601", quarter()) + _score_aggregate(
    "count(*) FILTER (type_of_complaint = 'Lack of communication')",
    _score_by_thresholds(4, 10, 20),
)

INACCURATE_INFORMATION = _slice_cte("0601", quarter()) + _score_aggregate(
    "count(*) FILTER (type_of_complaint = 'Inaccurate information to scheme members')"
)

RETIREE_COMMUNICATION = _slice_cte("0601", quarter()) + _score_aggregate(
    """count(*) FILTER (
        type_of_complaint = 'Lack of communication' AND employment_status = '59 years and above(upcoming retiree)'
    )""",
    _score_by_thresholds(4, 10, 20),
)

UNRESOLVED_COMPLAINTS = _slice_cte("0601", quarter()) + _score_query(f"""
    SELECT {PERIOD_KEY}, count(*) FILTER (carried) AS metric
    FROM (
        SELECT *, EXISTS (
            SELECT 1 FROM slice later
            WHERE later.entity_id = s.entity_id AND later.referenceperiodyear = s.referenceperiodyear
              AND later.referenceperiod = s.referenceperiod AND later.complaint_no IS NOT DISTINCT FROM s.complaint_no
              AND {month("later.filed_label")} = {month("s.filed_label")} + 1
        ) AS carried
        FROM slice s
    )
    GROUP BY ALL""")

BENCHMARK_DEVIATION = _slice_cte("0301") + _score_ratio(
    f"""SELECT {PERIOD_KEY}, abs(net_return - benchmark_return) AS n, abs(benchmark_return) AS d
        FROM {_select_first_rows("slice")} JOIN {_select_first_rows(latest_batch_rows("0603"))} USING ({PERIOD_KEY})""",
    {"< 30": 1, "< 60": 2, "< 80": 3},
    times=100,
)

UNIT_PRICE_CHANGE = _slice_cte("0303", quarter()) + _score_aggregate(
    "CASE WHEN count(unit_price) >= 2 THEN count(DISTINCT unit_price) END",
    _score_by_thresholds(1),
)

ALLOCATION_LIMITS = _slice_cte("0301") + _score_query(f"""
    SELECT *, ({compare_ratio("government_securities", "total_aum", "> 0.75")})::INT
            + ({compare_ratio("local_government_securities", "total_aum", "> 0.25")})::INT
            + ({compare_ratio("corporate_debt", "total_aum", "> 0.35")})::INT
            + ({compare_ratio("bank_securities", "total_aum", "> 0.35")})::INT
            + ({compare_ratio("shares", "total_aum", "> 0.20")})::INT
            + ({compare_ratio("collective_schemes", "total_aum", "> 0.15")})::INT
            + ({compare_ratio("alternative_investments", "total_aum", "> 0.25")})::INT AS metric
    FROM {_select_first_rows("slice")} WHERE total_aum != 0""")

IMPAIRMENT = _slice_cte("0302") + _score_ratio(
    f"""SELECT {PERIOD_KEY}, sum(amount_impaired) AS n, total_aum AS d
        FROM slice JOIN {_select_first_rows(latest_batch_rows("0301"))} USING ({PERIOD_KEY}) GROUP BY ALL""",
    {"< 0.1": 1, "< 0.2": 2, "< 0.3": 3},
)

RECEIVABLES = _slice_cte("0301") + _score_ratio(
    f"SELECT *, investment_receivables AS n, total_aum AS d FROM {_select_first_rows('slice')}",
    {"< 1": 1, "< 2": 2, "< 3": 3},
    times=100,
)

LIQUIDITY = _slice_cte("0302") + _score_query(
    f"""
    SELECT *, n::DOUBLE / d::DOUBLE AS metric
    FROM (
        SELECT {PERIOD_KEY},
               coalesce(sum(market_value) FILTER ({date("maturity_date")} - {date("reporting_date")} <= 365), 0) AS n
        FROM slice GROUP BY ALL
    )
    JOIN (SELECT {PERIOD_KEY}, sum(yearly_projected_withdrawals) AS d FROM {returns("0205")} GROUP BY ALL)
        USING ({PERIOD_KEY})
    JOIN {SCHEMES} USING (entity_id)
    WHERE d != 0 AND tier_type IN (2, 3)""",
    f"""if(tier_type = 2 AND {compare_ratio("n", "d", ">= 0.2")} OR {compare_ratio("n", "d", ">= 0.5")}, 4, 1)""",
)

AUM_RECONCILIATION = _slice_cte("0301") + _score_query(f"""
    SELECT {PERIOD_KEY}, (count(*) FILTER (total_aum != reported))::INT AS metric
    FROM (
        SELECT *, (
            SELECT p.total_aum FROM {latest_batch_rows("0301")} p
            WHERE p.entity_id = s.provider AND p.referenceperiodyear = s.referenceperiodyear
              AND p.referenceperiod = s.referenceperiod AND coalesce(p.for_scheme, s.entity_id) = s.entity_id
            ORDER BY p.row_id LIMIT 1
        ) AS reported
        FROM (
            SELECT {PERIOD_KEY}, total_aum, unnest([custodian_id, fund_manager_id]) AS provider
            FROM {_select_first_rows("slice")} JOIN {SCHEMES} USING (entity_id) WHERE total_aum IS NOT NULL
        ) s
    )
    GROUP BY ALL""")
_DAYS_HELD = f"({date('reporting_date')} - {date('date_of_investment')})"

ACCRUED_INTEREST = _slice_cte("0302") + _score_aggregate(
    f"""round(max(
        abs(face_value * (coupon_rate_percent / 364) * greatest(30.33, {_DAYS_HELD}) - accrued_interest_month) / 364
    ) FILTER ({_DAYS_HELD} IS NOT NULL), 9)""",
    "CASE WHEN metric = 0 THEN 1 WHEN metric <= 0.0027 THEN 2 ELSE 4 END",
)

FEE_CAPS = _slice_cte("0303") + _score_aggregate(
    """(max(regulator_fees) > 0.0033 IS TRUE)::INT + (max(trustee_fees) > 0.013 IS TRUE)::INT
       + (max(fund_manager_fees) > 0.005 IS TRUE)::INT + (max(custodian_fees) > 0.0028 IS TRUE)::INT"""
)

_MONTH_INDEX = f"referenceperiodyear::HUGEINT * 12 + {month()}"

SUSPENSE_BALANCE = _slice_cte("0406") + _score_query(
    f"""
    SELECT *, (balance - previous)::DECIMAL(38,6) AS metric
    FROM (SELECT {PERIOD_KEY}, {_MONTH_INDEX} AS month, sum(total_balance) AS balance FROM slice GROUP BY ALL)
    JOIN (
        SELECT entity_id, {_MONTH_INDEX} + 1 AS month, sum(total_balance) AS previous
        FROM {latest_batch_rows("0406")} GROUP BY ALL
    ) USING (entity_id, month)""",
    "CASE WHEN balance = 0 AND previous = 0 THEN 1 WHEN balance = previous THEN 3 ELSE 4 END",
)

TRANSFER_DELAY = _slice_cte("0201", quarter()) + _score_aggregate(
    f"max({date('date_of_allocation')} - {date('date_of_receipt')})::INT",
    _score_by_thresholds(5),
)

_ACCOUNT_TOTAL = "entity_id, card_no, employer_enrolment_no, sum(contribution_a + gain_b + withdrawal_c) AS total"

UNCREDITED_RETURNS = _slice_cte("0405") + _score_query(f"""
    SELECT {PERIOD_KEY}, count(unmoved) AS metric
    FROM (
        SELECT referenceperiodyear, referenceperiod, {_MONTH_INDEX} AS month, {_ACCOUNT_TOTAL} FROM slice GROUP BY ALL
    )
    LEFT JOIN (
        SELECT *, true AS unmoved
        FROM (SELECT {_MONTH_INDEX} + 1 AS month, {_ACCOUNT_TOTAL} FROM {latest_batch_rows("0405")} GROUP BY ALL)
        WHERE total != 0
    ) USING (entity_id, month, card_no, employer_enrolment_no, total)
    WHERE month IS NOT NULL GROUP BY ALL""")

PAYMENT_DELAY = _slice_cte("0204") + _score_aggregate(
    f"max({date('date_of_payment')} - {date('date_of_request')})::INT",
    _score_by_thresholds(60),
)

UNKNOWN_BENEFICIARIES = _slice_cte("0204", quarter()) + _score_query(f"""
    SELECT {PERIOD_KEY}, count(*) - count(known) AS metric
    FROM slice LEFT JOIN (
        SELECT entity_id, card_no AS beneficiary_card_no, true AS known FROM {returns("0401")}
        UNION SELECT entity_id, id_number, true FROM {returns("0402")}
    ) USING (entity_id, beneficiary_card_no)
    GROUP BY ALL""")

UNCLAIMED_BENEFITS = _slice_cte("0205", quarter()) + _score_ratio(
    f"""SELECT entity_id, referenceperiodyear, s.referenceperiod, sum(current_value) AS n, total_aum AS d
        FROM slice s JOIN {_select_first_rows(latest_batch_rows("0301"))} p USING (entity_id, referenceperiodyear)
        WHERE s.filed_label = {_FIRST_MONTH} AND p.referenceperiod = s.filed_label GROUP BY ALL""",
    {"<= 0.01": 1},
)

_EMPTY_EMPLOYER_CELLS = _count_nulls(
    "reportcode entityname filed_label registration_no town industry_category telephone date_of_enrolment "
    "employer_status number_of_employees number_of_contributors"
)
_EMPTY_MEMBER_CELLS = _count_nulls(
    "reportcode entityname referenceperiod id_number surname first_name date_of_birth gender marital_status hometown "
    "email_address employer_enrolment_no date_joined_scheme"
)

DATA_COMPLETENESS = _slice_cte("0403", "'Annual'") + _score_query(
    f"""
    SELECT *, (employers + coalesce(members, 0))::BIGINT AS metric
    FROM (SELECT {PERIOD_KEY}, sum({_EMPTY_EMPLOYER_CELLS}) AS employers FROM slice GROUP BY ALL)
    LEFT JOIN (
        SELECT entity_id, referenceperiodyear, sum({_EMPTY_MEMBER_CELLS}) AS members
        FROM (
            SELECT * FROM {returns("0402")}
            QUALIFY time_added_to_db = max(time_added_to_db) OVER (PARTITION BY entity_id, referenceperiodyear)
        )
        GROUP BY ALL
    ) USING (entity_id, referenceperiodyear)""",
    _score_by_thresholds(0, 4, 9),
)

_SCAN_COLUMNS = " ".join(
    f"{target}_{threat}"
    for target in ("network", "client", "system", "server")
    for threat in ("disruption", "fraud", "bullying", "malicious_code")
)

CYBER_FINDINGS = _slice_cte("0503", kind="trustee") + _score_aggregate(
    f"sum(16 - ({_count_nulls(_SCAN_COLUMNS)}))::BIGINT", _score_by_thresholds(3, 8, 12)
)

BUSINESS_CONTINUITY = _slice_cte("0504", "'Annual'", "trustee") + _score_query(
    f"""
    SELECT *, CASE WHEN plan_available = 'NO' THEN 6 ELSE
        1 + CASE WHEN plan_tested = 'NO' THEN 2 ELSE 1 END
          + CASE remediation WHEN 'NO MITIGATION NEEDED' THEN 0 WHEN 'YES' THEN 1 ELSE 2 END
    END AS metric
    FROM {_select_first_rows("slice")}""",
    _score_by_thresholds(2, 3, 5),
)

REPORT_SUBMISSION = _slice_cte("0605") + _score_aggregate(
    "max(submission_status)", "CASE metric WHEN 0 THEN 1 WHEN 1 THEN 2 ELSE 4 END"
)

SANCTIONS = _slice_cte("0604") + _score_query(
    f"""
    SELECT {PERIOD_KEY}, count(*) AS metric FROM slice GROUP BY ALL
    UNION ALL
    SELECT entity_code, 2024, 'June', 0 FROM {codes("scheme")}
    WHERE entity_code NOT IN (SELECT entity_id FROM {returns("0604")})""",
    "CASE WHEN metric = 0 THEN 1 WHEN metric <= 4 THEN 3 ELSE 4 END",
)

COMPLAINT_RATE = _slice_cte("0601") + _score_ratio(
    f"""SELECT * FROM (SELECT {PERIOD_KEY}, count(*) AS n FROM slice GROUP BY ALL)
        JOIN (SELECT {PERIOD_KEY}, sum(number_of_contributors) AS d FROM {latest_batch_rows("0403")} GROUP BY ALL)
            USING ({PERIOD_KEY})""",
    {"= 0": 1, "< 10": 3},
    times=100,
)

_SQL_BY_INDICATOR = {
    1: LATE_CONTRIBUTIONS,
    2: UNPAID_CONTRIBUTIONS,
    3: MIS_SELLING,
    4: POOR_COMMUNICATION,
    5: INACCURATE_INFORMATION,
    6: RETIREE_COMMUNICATION,
    7: UNRESOLVED_COMPLAINTS,
    8: BENCHMARK_DEVIATION,
    9: UNIT_PRICE_CHANGE,
    10: ALLOCATION_LIMITS,
    11: IMPAIRMENT,
    12: RECEIVABLES,
    13: LIQUIDITY,
    14: AUM_RECONCILIATION,
    15: ACCRUED_INTEREST,
    16: FEE_CAPS,
    17: SUSPENSE_BALANCE,
    18: TRANSFER_DELAY,
    19: UNCREDITED_RETURNS,
    20: PAYMENT_DELAY,
    21: UNKNOWN_BENEFICIARIES,
    22: UNCLAIMED_BENEFITS,
    23: DATA_COMPLETENESS,
    24: CYBER_FINDINGS,
    25: BUSINESS_CONTINUITY,
    27: REPORT_SUBMISSION,
    28: SANCTIONS,
    29: COMPLAINT_RATE,
}


def _union_scores(*indicator_numbers: int) -> str:
    return " UNION ALL ".join(
        f"""SELECT {PERIOD_KEY}, 'KRI_ID_{number:04d}' AS indicator_id, metric::DOUBLE AS metric, score
            FROM ({_SQL_BY_INDICATOR[number]})"""
        for number in indicator_numbers
    )


def _score_history_query(*indicator_numbers: int) -> str:
    """Build a query that scores the latest batch of every period instead of only the current period."""
    return _union_scores(*indicator_numbers).replace(_IS_CURRENT, _IS_LATEST_BATCH)


ALL_SCORES = _union_scores(*_SQL_BY_INDICATOR)
COMPLAINT_SCORE_HISTORY = _score_history_query(2, 4, 5, 6, 7)
PORTFOLIO_SCORE_HISTORY = _score_history_query(8, 10, 11, 12, 13, 14, 15)
OPERATIONAL_SCORE_HISTORY = _score_history_query(1, 17, 18, 19, 20, 21, 22)


def _statistics_query(
    dataset: str,
    aggregates: dict[int, str],
    period_dataset: str | None = None,
    rows=returns,
) -> str:
    return " UNION ALL ".join(f"""
        SELECT entity_id, 'STAT_ID_{number:04d}' AS indicator_id, referenceperiodyear, referenceperiod,
               ({aggregate})::DECIMAL(38,6) AS stat_value
        FROM (
            SELECT {PERIOD_KEY} FROM {returns(period_dataset or dataset)}
            QUALIFY row_number() OVER (PARTITION BY entity_id {_ORDER_BY_LATEST}) = 1
        )
        LEFT JOIN {rows(dataset)} USING ({PERIOD_KEY})
        WHERE referenceperiodyear IS NOT NULL AND referenceperiod IS NOT NULL AND entity_id IN {codes("scheme")}
        GROUP BY {PERIOD_KEY}""" for number, aggregate in aggregates.items())


# Compute the mean in integer millionths, rounding half away from zero, to avoid floating-point arithmetic.
_MEAN_RETURN = """
    (
        sign(sum(net_return))
        * ((abs(sum(net_return)) * 2000000 + count(net_return))::HUGEINT // nullif(2 * count(net_return), 0))
    )::DECIMAL(30,0) * 0.000001"""

PORTFOLIO_STATISTICS = " UNION ALL ".join(
    [
        _statistics_query("0301", {1: "sum(total_aum)"}, period_dataset="0302"),
        _statistics_query(
            "0301",
            {
                23: "sum(investment_receivables)",
                24: "sum(bank_balances)",
                25: "sum(total_aum)",
            },
        ),
        _statistics_query(
            "0301",
            {
                30: _MEAN_RETURN,
                31: "sum(alternative_investments)",
                32: "sum(bank_securities)",
            },
        ),
        _statistics_query(
            "0301",
            {33: "sum(government_securities)", 34: "sum(local_government_securities)"},
        ),
        _statistics_query("0301", {35: "sum(corporate_debt)", 36: "sum(shares)"}),
    ]
)
MEMBERSHIP_STATISTICS = _statistics_query(
    "0208",
    {2: "sum(active_members)"}
    | dict.fromkeys((6, 7, 8, 9), "count(employees_at_end)")
    | dict.fromkeys((10, 11, 12, 13), "count(employees_at_start)"),
)
MEMBER_ACCOUNT_STATISTICS = " UNION ALL ".join(
    [
        _statistics_query(
            "0404", {3: "sum(contribution_amount)", 22: "sum(contribution_receivables)"}
        ),
        _statistics_query("0405", {4: "sum(value_d)", 39: "sum(value_d)"}),
    ]
)
LATEST_BATCH_MEMBER_ACCOUNT_STATISTICS = " UNION ALL ".join(
    [
        _statistics_query(
            "0404",
            {3: "sum(contribution_amount)", 22: "sum(contribution_receivables)"},
            rows=latest_batch_rows,
        ),
        _statistics_query(
            "0405", {4: "sum(value_d)", 39: "sum(value_d)"}, rows=latest_batch_rows
        ),
    ]
)
FINANCIAL_STATEMENT_STATISTICS = " UNION ALL ".join(
    [
        _statistics_query(
            "0202",
            {
                14: "sum(net_investment_income)",
                15: "sum(brokerage_fees)",
                16: "sum(audit_fees)",
            },
        ),
        _statistics_query(
            "0202",
            {
                17: "sum(trustee_fees)",
                18: "sum(custodian_fees)",
                19: "sum(fund_manager_fees)",
            },
        ),
        _statistics_query(
            "0202", {20: "sum(regulator_fees)", 21: "sum(total_admin_expenses)"}
        ),
        _statistics_query(
            "0203", {26: "sum(benefits_payable)", 27: "sum(admin_expenses_payable)"}
        ),
        _statistics_query(
            "0203", {28: "sum(total_liabilities)", 37: "sum(total_net_assets)"}
        ),
    ]
)
MEMBER_MOVEMENT_STATISTICS = " UNION ALL ".join(
    [
        _statistics_query("0204", {5: "sum(accrued_benefits)"}),
        _statistics_query("0201", {29: "count(card_no)"}),
        _statistics_query("0205", {38: "sum(current_value)"}, period_dataset="0401"),
    ]
)

_ENVELOPES = f"""(
    SELECT dataset, row_id, time_added_to_db, {PERIOD_KEY} FROM other_returns
    UNION ALL SELECT '0302', row_id, time_added_to_db, {PERIOD_KEY} FROM holdings
    UNION ALL SELECT '0404', row_id, time_added_to_db, {PERIOD_KEY} FROM contributions
    UNION ALL SELECT '0405', row_id, time_added_to_db, {PERIOD_KEY} FROM accrued_benefits
    UNION ALL SELECT '0601', row_id, time_added_to_db, {PERIOD_KEY} FROM complaints
)"""

CURRENT_PERIODS = f"""
SELECT dataset, entity_id, count(DISTINCT time_added_to_db) OVER (PARTITION BY dataset, entity_id) AS batches,
       time_added_to_db AS newest_load,
       count(*) OVER (PARTITION BY dataset, entity_id, time_added_to_db) AS newest_rows,
       referenceperiodyear, referenceperiod, {quarter()} AS quarter_label, {month_start()} AS month_start,
       ({month_start()} - INTERVAL 1 MONTH)::DATE AS previous_month_start
FROM {_ENVELOPES}
QUALIFY row_number() OVER (PARTITION BY dataset, entity_id {_ORDER_BY_LATEST}) = 1
"""

FILING_GAPS = f"""
WITH filed AS (
    SELECT DISTINCT dataset, {PERIOD_KEY} FROM {_ENVELOPES}
    WHERE dataset IN ('0301', '0302', '0404', '0405') AND referenceperiodyear IS NOT NULL AND {month()} IS NOT NULL
),
due AS (SELECT DISTINCT dataset, referenceperiodyear, referenceperiod FROM filed)
SELECT * FROM (SELECT entity_id, unnest((SELECT list(due) FROM due), recursive := true), trustee_id FROM {SCHEMES})
ANTI JOIN filed USING (dataset, {PERIOD_KEY})
"""


def _select_mitigation_rows(dataset: str) -> str:
    return f"""(
        SELECT entity_id, referenceperiodyear, served AS referenceperiod, d{dataset}
        FROM (
            SELECT *, unnest([referenceperiod, {quarter()}]) AS served FROM other_returns
            WHERE dataset = '{dataset}' AND referenceperiodyear IS NOT NULL
              AND referenceperiod NOT IN ('Q1', 'Q2', 'Q3', 'Q4')
        )
        WHERE served IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY entity_id, referenceperiodyear, served ORDER BY time_added_to_db, row_id
        ) = 1
    )"""


_MITIGATION_BY_INDICATOR = " UNION ALL ".join(
    f"""SELECT {PERIOD_KEY}, 'KRI_ID_{number:04d}' AS indicator_id,
        {"NULL::BIGINT" if number == 1 else f"d0606.kri_{number:04d}"} AS regulatory_mitigation,
        d0607.kri_{number:04d} AS onsite_mitigation FROM deciding"""
    for number in (*range(1, 17), 18, 19, 20)
)
MITIGATION_VALUES = f"""
WITH deciding AS (SELECT * FROM {_select_mitigation_rows("0606")} FULL JOIN {_select_mitigation_rows("0607")} USING ({PERIOD_KEY}))
SELECT * FROM ({_MITIGATION_BY_INDICATOR}) WHERE regulatory_mitigation IS NOT NULL OR onsite_mitigation IS NOT NULL
"""

TRUSTEE_SCORES_BY_SCHEME = """
SELECT DISTINCT h.result_id, s.entity_code AS scheme_id, h.entity_id AS trustee_id, h.calculation_id, h.indicator_id,
       h.referenceperiodyear, h.referenceperiod, h.raw_value AS score
FROM calculation_history h
JOIN register_entities t ON t.entity_kind = 'trustee' AND t.entity_code = h.entity_id
JOIN appointments a ON a.is_active AND a.provider_key = t.entity_key
JOIN register_entities s ON s.entity_kind = 'scheme' AND s.entity_key = a.scheme_key AND s.entity_code IS NOT NULL
WHERE h.result_kind = 'trustee_kri'
"""

TRUSTEE_HEALTH = f"""
WITH sheets AS (
    SELECT *, [capital < required_capital, income < expenses, independent_directors < 1,
               current_assets < current_liabilities] AS fails
    FROM (FROM trustee_balance_sheets QUALIFY {_IS_CURRENT})
    QUALIFY row_id = min(row_id) OVER (PARTITION BY entity_id)
),
judged AS (
    SELECT *, CASE WHEN row_id IS NULL THEN 'NO_RETURN'
                   WHEN referenceperiodyear IS NULL OR referenceperiod IS NULL THEN 'NO_PERIOD'
                   WHEN list_count(fails) = 0 THEN 'NO_FIGURES' END AS reason
    FROM {codes("trustee")} t(entity_id) LEFT JOIN sheets USING (entity_id)
)
SELECT {PERIOD_KEY}, list_count(fails)::INT AS checks_made,
       list_filter(['capital', 'earnings', 'governance', 'liquidity'], lambda name, i: fails[i]) AS failed_checks,
       len(failed_checks)::INT AS metric, least(metric + 1, 4) AS score, reason
FROM judged WHERE reason IS NULL
UNION ALL BY NAME SELECT entity_id, reason FROM judged WHERE reason IS NOT NULL
"""


def _deciding_inputs_query(
    number: int, scores_sql: str, inputs_sql: str, predicate: str
) -> str:
    """Build a query that summarises each score's inputs and identifies the row that determined it.

    `inputs_sql` selects rows with a value (`x`), a card number (`card`) and start and end dates (`a`, `b`).
    The deciding row is the first by row_id that satisfies `predicate`.
    """
    deciding_columns = ", ".join(
        f"first({column} ORDER BY row_id) FILTER (decides) AS {alias}"
        for column, alias in [
            ("row_id", "deciding_row_id"),
            ("card", "card_no"),
            ("a", "start_date"),
            ("b", "end_date"),
        ]
    )
    return f"""
    SELECT entity_id, 'KRI_ID_{number:04d}' AS indicator_id, referenceperiodyear, referenceperiod, score,
           count(row_id) AS input_rows, min(x)::DECIMAL(38,6) AS low_value, max(x)::DECIMAL(38,6) AS high_value,
           {deciding_columns}
    FROM ({scores_sql}) LEFT JOIN (
        SELECT entity_id, row_id, x, card, a, b, {predicate} AS decides FROM ({inputs_sql}) WHERE x IS NOT NULL
    ) USING (entity_id) GROUP BY ALL"""


def _select_delays(slice_cte: str, card_col: str, start_col: str, end_col: str) -> str:
    return f"{slice_cte} SELECT *, {card_col} AS card, {date(start_col)} AS a, {date(end_col)} AS b, b - a AS x FROM slice"


_NULL_DATES = "NULL::DATE AS a, NULL::DATE AS b"
_IS_LONGEST_DELAY = "x = max(x) OVER (PARTITION BY entity_id)"
_ROW_TOTAL = "contribution_a + gain_b + withdrawal_c"
_UNCHANGED_ACCOUNT_ROWS = f"""{_slice_cte("0405")}
    SELECT * FROM (
        SELECT *, card_no AS card, {_NULL_DATES},
               sum({_ROW_TOTAL}) OVER (PARTITION BY entity_id, card_no, employer_enrolment_no) AS x
        FROM slice WHERE {_ROW_TOTAL} IS NOT NULL
    ) s WHERE x != 0 AND x = (
        SELECT sum({_ROW_TOTAL}) FROM {latest_batch_rows("0405")} p
        WHERE p.entity_id = s.entity_id AND p.card_no = s.card_no AND p.employer_enrolment_no = s.employer_enrolment_no
          AND p.referenceperiodyear::HUGEINT * 12 + {month("p.referenceperiod")}
            = s.referenceperiodyear::HUGEINT * 12 + {month("s.referenceperiod")} - 1)"""
_PRICES = f"{_slice_cte('0303', quarter())} SELECT *, unit_price AS x, NULL::VARCHAR AS card, {_NULL_DATES} FROM slice"
_TRANSFERS = _select_delays(
    _slice_cte("0201", quarter()), "card_no", "date_of_receipt", "date_of_allocation"
)
_PAYMENTS = _select_delays(
    _slice_cte("0204"), "beneficiary_card_no", "date_of_request", "date_of_payment"
)

DECIDING_INPUTS = " UNION ALL ".join(
    [
        _deciding_inputs_query(
            9,
            UNIT_PRICE_CHANGE,
            _PRICES,
            "x != first(x) OVER (PARTITION BY entity_id ORDER BY row_id)",
        ),
        _deciding_inputs_query(18, TRANSFER_DELAY, _TRANSFERS, _IS_LONGEST_DELAY),
        _deciding_inputs_query(19, UNCREDITED_RETURNS, _UNCHANGED_ACCOUNT_ROWS, "true"),
        _deciding_inputs_query(20, PAYMENT_DELAY, _PAYMENTS, _IS_LONGEST_DELAY),
    ]
)
