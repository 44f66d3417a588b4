"""DuckDB queries for the expected output of each stream once it has caught up."""

from schemewatch.functions.sql import PERIOD_KEY
from schemewatch.scoring.sql import (
    INACCURATE_INFORMATION,
    POOR_COMMUNICATION,
    RETIREE_COMMUNICATION,
)
from schemewatch.validation.sql import VALIDATION_CTE

# Assumes submissions are streamed in order of arrival, so the earliest duplicate is the one staged.
STAGED_CONTENTS = f"""
WITH {VALIDATION_CTE}
SELECT min(submission_id) AS lowest_submission_id, count(*) AS copies,
       first(submission_id ORDER BY received_at, submission_id) AS staged_submission_id, min(data_rows) AS staged_rows
FROM gate WHERE fault = 'none' AND NOT collides GROUP BY content
"""

CONTRIBUTION_TOTALS = f"""
SELECT {PERIOD_KEY}, max(time_added_to_db) AS newest_load, count(*) FILTER (stands) AS standing_rows,
       sum(contribution_amount) FILTER (stands) AS standing_amount,
       sum(contribution_receivables) FILTER (stands) AS standing_receivables,
       sum(contribution_amount) AS all_batches_amount
FROM (SELECT *, time_added_to_db = max(time_added_to_db) OVER (PARTITION BY {PERIOD_KEY}) AS stands FROM contributions)
WHERE referenceperiodyear IS NOT NULL AND referenceperiod IS NOT NULL
GROUP BY ALL
"""

COMMUNICATION_SCORES = " UNION ALL ".join(
    f"""SELECT entity_id, 'KRI_ID_{number:04d}' AS indicator_id, referenceperiodyear, referenceperiod, metric, score
        FROM ({statement})"""
    for number, statement in {
        4: POOR_COMMUNICATION,
        5: INACCURATE_INFORMATION,
        6: RETIREE_COMMUNICATION,
    }.items()
)
