"""DuckDB SQL equivalents of the drill-down queries."""

from schemewatch.functions.sql import (
    PERIOD_KEY,
    codes,
    date,
    normalized_key,
    month_start,
    returns,
    latest_batch_rows,
    trim_whitespace,
)

WITHDRAWALS_BY_TYPE = f"""
SELECT {PERIOD_KEY}, type_of_benefit, count(*) AS withdrawals, sum(accrued_benefits) AS total_benefits
FROM {returns("0204")}
WHERE referenceperiodyear IS NOT NULL AND referenceperiod IS NOT NULL AND entity_id IN {codes("scheme")}
GROUP BY ALL
"""

FIELD_COMPLETENESS = " UNION ALL ".join(f"""
    SELECT entity_id, '{dataset}' AS dataset, referenceperiodyear::BIGINT AS referenceperiodyear, field_name,
           count(*) AS total_rows, count(*) - count(cell) AS null_cells, count(cell) / count(*) AS filled_share
    FROM (
        SELECT COLUMNS(* EXCLUDE (row_id, reportcode, entityname, time_added_to_db, referenceperiod))::VARCHAR
        FROM {latest_batch_rows(dataset)}
    ) UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (entity_id, referenceperiodyear))))
    GROUP BY ALL""" for dataset in ("0402", "0403"))

LOOSE_COMPLAINT_TYPES = f"""
SELECT entity_id, scored_type, count(*) AS loose_rows, count(*) FILTER (type_of_complaint = scored_type) AS exact_rows,
       count(DISTINCT type_of_complaint) AS spellings
FROM complaints JOIN (VALUES
    ('Lack of communication'), ('Non Payment of contributions Tier #2'), ('Inaccurate information to scheme members')
) scored(scored_type) ON {normalized_key("type_of_complaint")} = {normalized_key("scored_type")}
GROUP BY ALL
"""

UNIT_PRICE_CHANGES = f"""
SELECT entity_id, valuation_date, unit_price, lag(unit_price) OVER history AS previous_price,
       (valuation_date - lag(valuation_date) OVER history)::INT AS gap_days,
       (unit_price - previous_price)::DOUBLE / nullif(previous_price, 0)::DOUBLE * 100 AS change_percent
FROM (
    SELECT *, {date("date_of_valuation")} AS valuation_date FROM {returns("0303")}
    WHERE valuation_date IS NOT NULL AND unit_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity_id, valuation_date ORDER BY time_added_to_db DESC, row_id DESC) = 1
)
WINDOW history AS (PARTITION BY entity_id ORDER BY valuation_date)
"""

UNCHANGED_BALANCE_PERIODS = f"""
WITH monthly AS (
    SELECT entity_id, card_no, employer_enrolment_no, {month_start()} AS month,
           sum(contribution_a + gain_b + withdrawal_c) AS account_total
    FROM {latest_batch_rows("0405")} WHERE card_no IS NOT NULL AND employer_enrolment_no IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL HAVING account_total != 0
),
marked AS (
    SELECT *, (
        lag(account_total) OVER account = account_total AND date_diff('month', lag(month) OVER account, month) = 1
    ) IS NOT TRUE AS starts
    FROM monthly WINDOW account AS (PARTITION BY entity_id, card_no, employer_enrolment_no ORDER BY month)
)
SELECT entity_id, card_no, employer_enrolment_no, min(month) AS first_month, max(month) AS last_month,
       count(*)::INT AS month_count, account_total
FROM (
    SELECT *, sum(starts::INT) OVER (PARTITION BY entity_id, card_no, employer_enrolment_no ORDER BY month) AS stretch
    FROM marked
)
GROUP BY entity_id, card_no, employer_enrolment_no, account_total, stretch HAVING count(*) >= 2
"""

CONTRIBUTION_RESTATEMENTS = f"""
WITH lines AS (
    SELECT *, coalesce(contribution_amount, 0) AS amount,
           time_added_to_db = min(time_added_to_db) OVER period AS in_first,
           time_added_to_db = max(time_added_to_db) OVER period AS in_newest
    FROM contributions WHERE referenceperiodyear IS NOT NULL AND referenceperiod IS NOT NULL
    WINDOW period AS (PARTITION BY {PERIOD_KEY})
),
compared AS (
    SELECT *, sum(amount) FILTER (in_first) OVER member AS was, sum(amount) FILTER (in_newest) OVER member AS now
    FROM lines WINDOW member AS (PARTITION BY {PERIOD_KEY}, card_no)
)
SELECT {PERIOD_KEY}, count(DISTINCT time_added_to_db) AS batches, sum(amount) FILTER (in_first) AS first_total,
       sum(amount) FILTER (in_newest) AS newest_total, sum(amount) AS all_batches_total,
       count(DISTINCT card_no) FILTER (was IS NULL AND now IS NOT NULL) AS members_added,
       count(DISTINCT card_no) FILTER (was IS NOT NULL AND now IS NULL) AS members_removed,
       count(DISTINCT card_no) FILTER (was != now) AS members_changed
FROM compared GROUP BY ALL HAVING batches >= 2
"""

EMPLOYER_REMITTANCES = f"""
SELECT {PERIOD_KEY}, {normalized_key("employer_name")} AS employer_key, count(*) AS receipts, max(day)::INT AS latest_day,
       count(*) FILTER (day > 14) AS late_receipts,
       coalesce(sum(contribution_amount) FILTER (day > 14), 0) AS late_amount,
       CASE WHEN max(day) > 14 THEN 4 ELSE 1 END AS score
FROM (SELECT *, day({date("contributions_receipt_date")}) AS day FROM {latest_batch_rows("0404")})
WHERE employer_name IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT upper({trim_whitespace("card_no")}) AS card,
           if(regexp_matches(social_security_no, '[0-9]'), upper({trim_whitespace("social_security_no")}), NULL) AS number
    FROM contributions WHERE regexp_matches(card_no, '[0-9]')
),
reach(card_no, card) AS (
    SELECT card, card FROM links
    UNION
    SELECT reach.card_no, other.card FROM reach JOIN links USING (card) JOIN links other USING (number)
)
SELECT card_no, min(card) AS cluster_card, count(DISTINCT card) AS cards, count(DISTINCT number) AS social_numbers
FROM reach JOIN links USING (card) GROUP BY ALL
"""

RECONCILED_MEMBERS = f"""
WITH payments AS (
    SELECT {PERIOD_KEY}, {month_start()} AS m, card_no, sum(contribution_amount) AS total,
           bool_or(contribution_amount IS NULL) AS gaps
    FROM {latest_batch_rows("0404")} WHERE m IS NOT NULL GROUP BY ALL
),
accounts AS (
    SELECT {PERIOD_KEY}, {month_start()} AS m, card_no, sum(contribution_a) AS total,
           bool_or(contribution_a IS NULL) AS gaps
    FROM {latest_batch_rows("0405")} WHERE m IS NOT NULL GROUP BY ALL
),
month_before AS (SELECT entity_id, (m + INTERVAL 1 MONTH)::DATE AS m, card_no, total, gaps FROM accounts),
cards AS (
    SELECT DISTINCT {PERIOD_KEY}, m, card_no FROM (FROM payments UNION ALL FROM accounts)
    SEMI JOIN payments USING (entity_id, m) SEMI JOIN accounts USING (entity_id, m)
    SEMI JOIN month_before USING (entity_id, m) WHERE card_no IS NOT NULL
)
SELECT entity_id, c.referenceperiodyear, c.referenceperiod, card_no, coalesce(p.total, 0) AS paid,
       coalesce(a.total, 0) - coalesce(b.total, 0) AS credited, paid - credited AS difference,
       CASE WHEN a.gaps IS NULL THEN 'NO_ACCOUNT' WHEN b.gaps IS NULL THEN 'NEW_ACCOUNT'
            WHEN p.gaps OR a.gaps OR b.gaps THEN 'INCOMPLETE' WHEN difference = 0 THEN 'MATCHED'
            WHEN difference > 0 THEN 'UNDER_CREDITED' ELSE 'OVER_CREDITED' END AS status
FROM cards c LEFT JOIN payments p USING (entity_id, m, card_no) LEFT JOIN accounts a USING (entity_id, m, card_no)
LEFT JOIN month_before b USING (entity_id, m, card_no)
"""

ISSUER_EXPOSURES = f"""
WITH positions AS (
    SELECT {PERIOD_KEY}, coalesce(nullif(lower({trim_whitespace("issuer_name")}), ''), 'UNKNOWN') AS issuer,
           coalesce(sum(market_value), 0) AS held, coalesce(sum(amount_impaired), 0) AS written_down
    FROM {latest_batch_rows("0302")} WHERE entity_id IN {codes("scheme")} GROUP BY ALL
),
shares AS (
    SELECT *, CASE WHEN portfolio > 0 THEN (held * 1000000)::HUGEINT / (portfolio * 1000000)::HUGEINT END AS share
    FROM (
        SELECT *, sum(held) OVER (PARTITION BY {PERIOD_KEY}) AS portfolio,
               sum(held) OVER (PARTITION BY referenceperiodyear, referenceperiod) AS sector
        FROM positions
    )
)
SELECT referenceperiodyear, referenceperiod, issuer, sum(held) AS exposure, sum(written_down) AS impaired,
       count(*) AS schemes, count(*) FILTER (written_down > 0) AS impairing_schemes,
       CASE WHEN sector > 0 THEN sum(held) / sector END AS sector_share,
       first(entity_id ORDER BY share DESC, entity_id) FILTER (share IS NOT NULL) AS top_scheme,
       max(share) AS top_concentration
FROM shares GROUP BY referenceperiodyear, referenceperiod, issuer, sector
"""
