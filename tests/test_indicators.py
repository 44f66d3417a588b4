"""Indicator tests with hand-calculated cases below, at and above every threshold. Each case uses a separate entity."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from itertools import count

import pytest
from pyspark.sql import functions as F

from schemewatch import datasets as d
from schemewatch.analytics.queries import reconcile_member_contributions
from schemewatch.functions.bands import at_most, score_by_bands
from schemewatch.scoring import conduct, queries
from schemewatch.scoring.indicator import compute_current_scores, compute_score_history
from schemewatch.scoring.prudential import ALLOCATION_CAPS
from schemewatch.sources.extract import Extract
from tests.support import collect_rows, write_extract

ROW_IDS = count()
NO_SCORE = None
RECEIVABLES_FIELDS = {"investment_receivables": 3, "total_aum": 100}
INACCURACY_FIELDS = {"type_of_complaint": d.INACCURATE_INFORMATION}


def make_row(
    dataset: str,
    label: str | None = "January",
    year: int | None = 2024,
    batch: int = 1,
    **fields,
) -> dict:
    typed_fields = {
        name: Decimal(str(value)) if isinstance(value, float) else value
        for name, value in fields.items()
    }
    envelope = {
        "referenceperiodyear": year,
        "referenceperiod": label,
        "reportcode": "R",
        "entityname": "Name",
    }
    return (
        {
            "dataset": dataset,
            "row_id": next(ROW_IDS),
            "time_added_to_db": datetime(2024, 8, batch),
        }
        | envelope
        | typed_fields
    )


def make_complaint_rows(
    num_complaints: int, complaint_type: str | None = None, **fields
) -> list[dict]:
    return [
        make_row(d.COMPLAINTS, type_of_complaint=complaint_type, **fields)
        for _ in range(num_complaints)
    ]


def make_non_payment_rows(num_complaints: int, num_employers: int) -> list[dict]:
    return [
        *make_complaint_rows(num_complaints, d.NON_PAYMENT),
        *make_complaint_rows(1),
        *(make_row(d.EMPLOYERS) for _ in range(num_employers)),
    ]


def make_benchmark_rows(net_return: float, benchmark_return: float) -> list[dict]:
    return [
        make_row(d.PORTFOLIO, net_return=net_return),
        make_row(d.BENCHMARKS, batch=2, benchmark_return=benchmark_return),
    ]


def make_allocation_rows(**amounts) -> list[dict]:
    return [
        make_row(
            d.PORTFOLIO,
            **dict.fromkeys(ALLOCATION_CAPS, 0) | {"total_aum": 100} | amounts,
        )
    ]


def make_maturity_rows(
    market_value: int, maturity_date: str = "31/12/2024"
) -> list[dict]:
    holding = make_row(
        d.HOLDINGS,
        market_value=market_value,
        reporting_date="1/1/2024",
        maturity_date=maturity_date,
    )
    return [holding, make_row(d.UNCLAIMED_BENEFITS, yearly_projected_withdrawals=100)]


def make_interest_rows(
    reported_interest: float, investment_date: str = "1/1/2024"
) -> list[dict]:
    """Build a holding that accrues interest of 1 per day, reported 100 days into the year."""
    terms = {
        "face_value": 3640,
        "coupon_rate_percent": 0.1,
        "reporting_date": "10/4/2024",
    }
    return [
        make_row(
            d.HOLDINGS,
            date_of_investment=investment_date,
            accrued_interest_month=reported_interest,
            **terms,
        )
    ]


def make_suspense_rows(previous_balance: int, current_balance: int) -> list[dict]:
    december_row = make_row(
        d.SUSPENSE_ACCOUNTS, "December", 2023, total_balance=previous_balance
    )
    return [
        december_row,
        make_row(d.SUSPENSE_ACCOUNTS, batch=2, total_balance=current_balance),
    ]


def make_account_row(gain: int, **period) -> dict:
    amounts = {"contribution_a": 0, "gain_b": gain, "withdrawal_c": 0}
    return make_row(
        d.ACCRUED_BENEFITS, card_no="N", employer_enrolment_no="E", **amounts, **period
    )


def make_incomplete_employer_row(num_missing: int) -> dict:
    complete_fields = dict.fromkeys(d.FIELDS[d.EMPLOYERS], "") | {
        "number_of_employees": 1,
        "number_of_contributors": 1,
    }
    return make_row(d.EMPLOYERS, **dict(list(complete_fields.items())[num_missing:]))


def make_continuity_plan_rows(*answers: str | None) -> list[dict]:
    return [
        make_row(
            d.CONTINUITY_PLANS,
            **dict(zip(d.FIELDS[d.CONTINUITY_PLANS], answers, strict=True)),
        )
    ]


DECEMBER = {"label": "December", "year": 2023}
VOLUME_SCORE_CASES = [(4, 1), (5, 2), (10, 2), (11, 3), (20, 3), (21, 4)]


def write_indicator_extract(
    output_dir,
    rows_by_entity: dict[str, list[dict]],
    providers=(),
    appointments=(),
    tier: int = 2,
) -> str:
    """Write an extract that registers each entity as both a scheme (keys from 1) and a trustee (keys from 101)."""
    entities = [
        {"entity_key": 0, "entity_kind": "scheme_type", "tier_type": tier},
        *providers,
    ]
    returns = {}
    for key, (code, rows) in enumerate(rows_by_entity.items(), 1):
        entities.append(
            {
                "entity_key": key,
                "entity_kind": "scheme",
                "entity_code": code,
                "scheme_type_key": 0,
            }
        )
        entities.append(
            {"entity_key": 100 + key, "entity_kind": "trustee", "entity_code": code}
        )
        for row in rows:
            returns.setdefault(row["dataset"], []).append({"entity_id": code} | row)
    active_appointments = [
        {"scheme_key": scheme, "provider_key": provider, "is_active": True}
        for scheme, provider in appointments
    ]
    return write_extract(
        output_dir,
        returns,
        register_entities=entities,
        appointments=active_appointments,
    )


def test_aum_reconciliation_uses_first_custodian_row_with_matching_or_null_scheme(
    spark, tmp_path
):
    rows_by_entity = {
        code: [make_row(d.PORTFOLIO, total_aum=100)]
        for code in ("named", "unnamed", "alone")
    }
    custodian_aum = [("other", 1), ("named", 100), (None, 99), ("unnamed", 100)]
    rows_by_entity["alone"] += [
        make_row(d.PORTFOLIO, entity_id="C", for_scheme=code, total_aum=aum)
        for code, aum in custodian_aum
    ]
    custodian = {"entity_key": 50, "entity_kind": "custodian", "entity_code": "C"}
    extract = write_indicator_extract(
        tmp_path, rows_by_entity, [custodian], appointments=[(1, 50), (2, 50)]
    )
    scores = collect_rows(
        queries.aum_reconciliation(spark, extract), "entity_id", "score"
    )
    assert dict(scores) == {"named": 1, "unnamed": 4, "alone": 1}


@pytest.mark.parametrize(("tier", "scores"), [(1, []), (3, [("49", 1), ("50", 4)])])
def test_liquidity_thresholds_depend_on_tier(spark, tmp_path, tier, scores):
    extract = write_indicator_extract(
        tmp_path,
        {str(value): make_maturity_rows(value) for value in (49, 50)},
        tier=tier,
    )
    assert (
        collect_rows(queries.liquidity(spark, extract), "entity_id", "score") == scores
    )


@pytest.mark.parametrize(
    ("query", "indicator", "dataset", "bad", "good", "periods"),
    [
        (
            queries.backfill_complaint_scores,
            5,
            d.COMPLAINTS,
            INACCURACY_FIELDS,
            {},
            "Q1 Q2",
        ),
        (
            queries.backfill_portfolio_scores,
            12,
            d.PORTFOLIO,
            RECEIVABLES_FIELDS,
            RECEIVABLES_FIELDS | {"total_aum": 500},
            "January April",
        ),
        (
            queries.backfill_operational_scores,
            21,
            d.WITHDRAWALS,
            {},
            {"beneficiary_card_no": "N1"},
            "Q1 Q2",
        ),
    ],
    ids=["complaints", "portfolio", "operational"],
)
def test_backfill_uses_corrected_filings(
    spark, tmp_path, query, indicator, dataset, bad, good, periods
):
    rows = [
        make_row(dataset, **bad),
        make_row(dataset, "April", batch=2, **bad),
        make_row(dataset, batch=3, **good),
    ]
    extract = write_indicator_extract(
        tmp_path, {"S": [*rows, make_row(d.NOMINEES, card_no="N1")]}
    )
    scores_df = query(spark, extract).where(
        F.col("indicator_id") == f"KRI_ID_{indicator:04d}"
    )
    assert dict(collect_rows(scores_df, "referenceperiod", "score")) == dict(
        zip(periods.split(), (1, 4), strict=True)
    )


def test_filing_gaps_reports_missing_months_filed_by_other_entities(spark, tmp_path):
    rows_by_entity = {
        "prompt": [make_row(d.HOLDINGS), make_row(d.HOLDINGS, "March")],
        "sloppy": [make_row(d.HOLDINGS, "MARCH")],
    }
    rows_by_entity["sloppy"] += [make_row(d.HOLDINGS), make_row(d.PORTFOLIO, "Q1")]
    gaps_df = queries.filing_gaps(
        spark,
        write_indicator_extract(tmp_path, rows_by_entity, appointments=[(2, 101)]),
    )
    assert collect_rows(gaps_df) == [("sloppy", d.HOLDINGS, 2024, "March", "prompt")]


def test_member_contributions_are_reconciled_with_balance_change(spark, tmp_path):
    amounts_by_card = {
        "INCOMPLETE": ([None], [5], [5]),
        "MATCHED": ([3, 4], [17], [10]),
        "NEW_ACCOUNT": ([7], [7], []),
        "NO_ACCOUNT": ([7], [], [1]),
        "OVER_CREDITED": ([], [11], [10]),
        "UNDER_CREDITED": ([7], [12], [10]),
        "left": ([], [], [10]),
    }
    rows = [make_row(d.CONTRIBUTIONS, card_no="corrected away", contribution_amount=1)]
    for card, (payments, closing_balances, opening_balances) in amounts_by_card.items():
        rows += [
            make_row(d.CONTRIBUTIONS, batch=2, card_no=card, contribution_amount=amount)
            for amount in payments
        ]
        rows += [
            make_row(d.ACCRUED_BENEFITS, card_no=card, contribution_a=amount)
            for amount in closing_balances
        ]
        rows += [
            make_row(
                d.ACCRUED_BENEFITS,
                "December",
                2023,
                card_no=card,
                contribution_a=amount,
            )
            for amount in opening_balances
        ]
    actual_df = reconcile_member_contributions(
        spark, write_indicator_extract(tmp_path, {"S": rows})
    )
    expected = [
        (card, card, difference)
        for card, difference in zip(amounts_by_card, [0, 0, 0, 8, -1, 5], strict=False)
    ]
    assert collect_rows(actual_df, "card_no", "status", "difference") == expected


def test_thresholds_and_denominators_are_configurable(spark, tmp_path):
    inputs = Extract(
        spark,
        write_indicator_extract(
            tmp_path,
            {
                "S": [
                    *make_non_payment_rows(1, 0),
                    make_row(d.EMPLOYERS, number_of_contributors=20),
                ]
            },
        ),
    )
    per_contributor = conduct.unpaid_contributions(
        population=F.sum("number_of_contributors")
    )
    lenient_indicator = replace(
        per_contributor,
        score=score_by_bands(per_contributor.metric, at_most(0.1, 1), otherwise=4),
    )
    assert collect_rows(
        compute_current_scores(inputs, lenient_indicator), "metric", "score"
    ) == [(0.05, 1)]
    with pytest.raises(ValueError, match="different names"):
        compute_score_history(inputs, [per_contributor, lenient_indicator])
