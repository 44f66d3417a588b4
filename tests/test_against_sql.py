"""Compare each query that can be expressed in SQL with its reference SQL, on both sample and messy data."""

import pytest
from schemewatch.mart import queries as mart
from schemewatch.validation import queries as validation
from schemewatch.validation import sql as validation_sql
from tests.support import assert_same_rows, collect_rows, run_sql


def test_fingerprints_match_iff_contents_match(spark, any_extract):
    ledger_df = validation.build_workbook_ledger(spark, any_extract)
    assert_same_rows(
        ledger_df.drop("fingerprint"),
        run_sql(any_extract, validation_sql.LEDGER_WITHOUT_FINGERPRINT),
    )
    pairs = set(collect_rows(ledger_df, "fingerprint", "first_submission_id"))
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({first_submission_id for _, first_submission_id in pairs})
    )
