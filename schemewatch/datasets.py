"""Dataset codes and schemas for the returns that entities file. Each dataset has a four-digit code.

Dates are stored as the submitted strings and parsed where they are used.
"""

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from schemewatch.functions.parsing import AMOUNT_TYPE

SHEET_PREFIX = "Dataset_"

# The columns that every sheet starts with, in the order they are reported when missing.
ENVELOPE = (
    "reportcode",
    "entity_id",
    "entityname",
    "referenceperiodyear",
    "referenceperiod",
)

# Complaint types and employment status counted by indicators, spelled exactly as on the return form.
NON_PAYMENT = "Non Payment of contributions Tier #2"
LACK_OF_COMMUNICATION = "Lack of communication"
INACCURATE_INFORMATION = "Inaccurate information to scheme members"
UPCOMING_RETIREE = "59 years and above(upcoming retiree)"

# Contributions are due by this day of the month.
CONTRIBUTION_DUE_DAY = 14


def mitigation_field(indicator: int) -> str:
    return f"kri_{indicator:04d}"


def _fields(text: str = "", amounts: str = "", counts: str = "") -> dict[str, DataType]:
    field_groups = ((text, StringType()), (amounts, AMOUNT_TYPE), (counts, LongType()))
    return {
        name: data_type for names, data_type in field_groups for name in names.split()
    }


_SCAN_FINDINGS = " ".join(
    f"{target}_{threat}"
    for target in ("network", "client", "system", "server")
    for threat in ("disruption", "fraud", "bullying", "malicious_code")
)

TRANSFERS = "0201"
INCOME_AND_FEES = "0202"
NET_ASSETS = "0203"
WITHDRAWALS = "0204"
UNCLAIMED_BENEFITS = "0205"
MEMBERSHIP = "0208"
PORTFOLIO = "0301"
HOLDINGS = "0302"
VALUATIONS = "0303"
NOMINEES = "0401"
MEMBERS = "0402"
EMPLOYERS = "0403"
CONTRIBUTIONS = "0404"
ACCRUED_BENEFITS = "0405"
SUSPENSE_ACCOUNTS = "0406"
VULNERABILITY_TESTS = "0503"
CONTINUITY_PLANS = "0504"
COMPLAINTS = "0601"
ADVERTISING_REVIEWS = "0602"
BENCHMARKS = "0603"
SANCTIONS = "0604"
REPORT_DELIVERY = "0605"
REGULATORY_MITIGATION = "0606"
ONSITE_MITIGATION = "0607"

FIELDS: dict[str, dict[str, DataType]] = {
    TRANSFERS: _fields(
        text="card_no other_scheme_id transfer_side date_of_receipt date_of_allocation",
        amounts="accrued_benefit",
    ),
    INCOME_AND_FEES: _fields(
        amounts="net_investment_income brokerage_fees audit_fees trustee_fees custodian_fees fund_manager_fees "
        "regulator_fees total_admin_expenses",
    ),
    NET_ASSETS: _fields(
        amounts="benefits_payable admin_expenses_payable total_liabilities total_net_assets"
    ),
    WITHDRAWALS: _fields(
        text="beneficiary_card_no type_of_benefit date_of_request paid_or_payable date_of_payment",
        amounts="accrued_benefits",
    ),
    UNCLAIMED_BENEFITS: _fields(
        text="card_no",
        amounts="current_value yearly_projected_withdrawals",
        counts="months_unclaimed",
    ),
    MEMBERSHIP: _fields(counts="active_members employees_at_start employees_at_end"),
    PORTFOLIO: _fields(
        text="for_scheme",
        amounts="total_aum investment_receivables government_securities local_government_securities corporate_debt "
        "bank_securities shares collective_schemes alternative_investments bank_balances net_return gross_return",
    ),
    HOLDINGS: _fields(
        text="investment_id instrument issuer_name asset_class date_of_investment maturity_date reporting_date",
        amounts="coupon_rate_percent face_value market_value accrued_interest_month amount_impaired",
    ),
    VALUATIONS: _fields(
        text="date_of_valuation",
        amounts="unit_price unit_number daily_nav regulator_fees trustee_fees fund_manager_fees custodian_fees",
    ),
    NOMINEES: _fields(text="card_no surname"),
    MEMBERS: _fields(
        text="id_number surname first_name date_of_birth gender marital_status hometown email_address "
        "employer_enrolment_no date_joined_scheme",
    ),
    EMPLOYERS: _fields(
        text="registration_no town industry_category telephone date_of_enrolment employer_status",
        counts="number_of_employees number_of_contributors",
    ),
    CONTRIBUTIONS: _fields(
        text="surname first_name other_names social_security_no card_no employee_number date_of_birth "
        "employer_name hired_date contributions_receipt_date contributions_allocation_date",
        amounts="contribution_amount contribution_receivables basic_salary",
    ),
    ACCRUED_BENEFITS: _fields(
        text="employer_enrolment_no employer_name card_no surname first_name",
        amounts="contribution_a gain_b withdrawal_c value_d",
    ),
    SUSPENSE_ACCOUNTS: _fields(amounts="known_source unknown_source total_balance"),
    VULNERABILITY_TESTS: _fields(text=_SCAN_FINDINGS),
    CONTINUITY_PLANS: _fields(text="plan_available plan_tested remediation"),
    COMPLAINTS: _fields(
        text="complaint_no date_of_receipt name_of_complainant card_no employer_name type_of_complaint "
        "description_of_complaint employment_status status_of_complaint",
        counts="days_run",
    ),
    ADVERTISING_REVIEWS: _fields(text="date_of_review type_of_message review_status"),
    BENCHMARKS: _fields(amounts="equity_index benchmark_return"),
    SANCTIONS: _fields(text="date_of_sanction offence", amounts="sanction_amount"),
    REPORT_DELIVERY: _fields(text="report_name", counts="submission_status"),
    REGULATORY_MITIGATION: _fields(
        counts=" ".join(map(mitigation_field, range(2, 30)))
    ),
    ONSITE_MITIGATION: _fields(counts=" ".join(map(mitigation_field, range(1, 30)))),
}

# A trustee's own financials and board composition. This return has no dataset code yet.
BALANCE_SHEET_FIELDS = _fields(
    amounts="total_assets current_assets total_liabilities current_liabilities capital required_capital "
    "income expenses",
    counts="directors independent_directors",
)

ENVELOPE_FIELDS: dict[str, DataType] = {
    name: LongType() if name == "referenceperiodyear" else StringType()
    for name in ENVELOPE
}

# Load order is defined by time_added_to_db (one timestamp per loaded sheet), then row_id.
LOAD_FIELDS: dict[str, DataType] = {
    "time_added_to_db": TimestampNTZType(),
    "row_id": LongType(),
}
COMMON_FIELDS = ENVELOPE_FIELDS | LOAD_FIELDS


def to_struct_type(fields: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def declared_schema(dataset: str) -> StructType:
    """Return the schema of a dataset's sheet: the envelope columns and its declared fields."""
    return to_struct_type(ENVELOPE_FIELDS | FIELDS[dataset])


def returns_schema(dataset: str) -> StructType:
    """Return the schema of a dataset's staged rows, as read by the scoring code."""
    return to_struct_type(COMMON_FIELDS | FIELDS[dataset])
