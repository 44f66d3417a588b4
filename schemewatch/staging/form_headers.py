"""Header aliases for the regulator's return forms, where a header differs from its field name."""

from schemewatch import datasets
from schemewatch.catalogue import RISKS

_SCAN_TARGETS = {
    "network": "network",
    "client": "client service",
    "system": "system",
    "server": "server",
}
_SCAN_THREATS = {
    "disruption": "service disruption",
    "fraud": "fraud",
    "bullying": "cyber bullying",
    "malicious_code": "malicious code",
}


def _build_mitigation_headers(suffix: str) -> dict[str, str]:
    return {
        datasets.mitigation_field(risk.number): f"kri_id_{risk.number:04d}-{suffix}"
        for risk in RISKS
    }


# Headers as they appear on the forms, including misspellings, keyed by dataset and field. {regulator} is a
# placeholder for the regulator's short name.
_FORM_HEADERS = {
    datasets.TRANSFERS: {
        "card_no": "ghana card no.",
        "other_scheme_id": "other parties scheme id",
        "transfer_side": "transfer party",
        "date_of_receipt": "date of receipt of accrued benefits",
        "date_of_allocation": "date of allocation of accrued benefits received",
        "accrued_benefit": "accrued benefit (d = a plus c)",
    },
    datasets.INCOME_AND_FEES: {
        "net_investment_income": "net investment income (f=d-e)",
        "brokerage_fees": "brokerage fees/levies/commissions (e)",
        "audit_fees": "audit fees (h)",
        "trustee_fees": "nab fees - trustee (j)",
        "custodian_fees": "nab fees - custodian (l)",
        "fund_manager_fees": "nab fees - fund manager (k)",
        "regulator_fees": "nab fees - {regulator} (i)",
        "total_admin_expenses": "total administrative expenses (m=hplusiplusjpluskpluslplusq)",
    },
    datasets.NET_ASSETS: {
        "benefits_payable": "liabilities - benefits payable (f)",
        "admin_expenses_payable": "liabilities - administrative expenses payable (g)",
        "total_liabilities": "total liabilities (h = f plus g)",
        "total_net_assets": "total net assets available for benefits  (l = j plus statement ",
    },
    datasets.WITHDRAWALS: {
        "beneficiary_card_no": "beneficiary ghana card id no.",
        "paid_or_payable": "indicate paid / payable",
        "accrued_benefits": "accrued benefits d = (aplusb)",
    },
    datasets.UNCLAIMED_BENEFITS: {
        "card_no": "ghana card id",
        "current_value": "current value of accrued benefits",
        "months_unclaimed": "number of months held as unclaimed",
    },
    datasets.MEMBERSHIP: {
        "active_members": "number of active members",
        "employees_at_start": "number of employees at the beginning of the period",
        "employees_at_end": "number of employees at the end of the period",
    },
    datasets.PORTFOLIO: {
        "total_aum": "total assets under management",
        "local_government_securities": "local government / statutory agency securities",
        "corporate_debt": "corporate debt securities",
        "shares": "ordinary shares / preference shares",
        "collective_schemes": "collective investment scheme",
        "net_return": "total portfolio return (net return)",
        "gross_return": "total portfolio return (gross return)",
    },
    datasets.HOLDINGS: {
        "face_value": "face value (ghs)",
        "market_value": "market value (ghs)",
        "accrued_interest_month": "accrued interest / coupon for the month",
        "amount_impaired": "amount impaired (ghs)",
    },
    datasets.VALUATIONS: {
        "regulator_fees": "{regulator} fees",
        "custodian_fees": "fund custodian fees",
    },
    datasets.NOMINEES: {"card_no": "ghana card number"},
    datasets.MEMBERS: {"employer_enrolment_no": "eerno"},
    datasets.EMPLOYERS: {
        "registration_no": "rgd / roc number",
        "telephone": "telephone numbers",
        "date_of_enrolment": "date of enrolment to the scheme",
    },
    datasets.CONTRIBUTIONS: {
        "social_security_no": "social security number",
        "card_no": "ghana card number",
    },
    datasets.ACCRUED_BENEFITS: {
        "employer_enrolment_no": "ssnit employer enrolment number",
        "card_no": "ghana card id",
        "value_d": "value (d) =(aplusb-c)",
    },
    datasets.SUSPENSE_ACCOUNTS: {"total_balance": "total balance as at reporting date"},
    datasets.VULNERABILITY_TESTS: {
        f"{target}_{threat}": f"{target_header} scanning_{threat_header}"
        for target, target_header in _SCAN_TARGETS.items()
        for threat, threat_header in _SCAN_THREATS.items()
    }
    | {"system_disruption": "system scanning_servcie disruption"},
    datasets.CONTINUITY_PLANS: {
        "plan_available": "availability of a bcp",
        "plan_tested": "testing of bcp",
        "remediation": "remediation/mitigation",
    },
    datasets.COMPLAINTS: {
        "complaint_no": "compliant id_number",
        "date_of_receipt": "date of receipt of complaint",
        "card_no": "ghana card number",
        "employer_name": "name of current employer",
        "type_of_complaint": "type of complaint(s)",
        "description_of_complaint": "description of complaint(s)",
        "days_run": "days run (date as now - date of receipt)",
    },
    datasets.ADVERTISING_REVIEWS: {"review_status": "status"},
    datasets.BENCHMARKS: {"equity_index": "gse index", "benchmark_return": "gfim"},
    datasets.SANCTIONS: {"sanction_amount": "sanctions amount"},
    datasets.REPORT_DELIVERY: {"submission_status": "status"},
    datasets.REGULATORY_MITIGATION: _build_mitigation_headers("regulatory"),
    datasets.ONSITE_MITIGATION: _build_mitigation_headers("onsite"),
}


def get_header_aliases(regulator: str = "regulator") -> dict[str, dict[str, str]]:
    """Return the aliases for `Declarations.of_datasets`, substituting in the regulator's short name."""
    return {
        dataset: {
            field: header.format(regulator=regulator.lower())
            for field, header in headers.items()
        }
        for dataset, headers in _FORM_HEADERS.items()
    }
