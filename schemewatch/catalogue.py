"""The supervisor's risk model: categories, indicators, their weights and the impact bands."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of the `result_kind` column in stored results.
SCHEME_KRI = "scheme_kri"
TRUSTEE_KRI = "trustee_kri"
STATISTIC = "statistic"


def kri_id(number: int) -> str:
    return f"KRI_ID_{number:04d}"


def stat_id(number: int) -> str:
    return f"STAT_ID_{number:04d}"


def category_id(number: int) -> str:
    return f"RCATID_{number:03d}"


def is_score() -> Column:
    """Return whether a stored result is a risk score rather than a statistic."""
    return F.col("result_kind").isin(SCHEME_KRI, TRUSTEE_KRI)


class RiskCategory(NamedTuple):
    number: int
    name: str
    weight: Decimal


class Risk(NamedTuple):
    number: int
    name: str
    category: int
    weight: Decimal
    qualitative: bool = False


class ImpactBand(NamedTuple):
    """A range of sector asset or membership shares and its corresponding range on the 1 to 16 risk scale."""

    value: int
    share_from: Decimal
    share_to: Decimal
    risk_from: int
    risk_to: int


# The weight of each category in the overall score.
RISK_CATEGORIES = (
    RiskCategory(1, "Employer", Decimal("0.12")),
    RiskCategory(2, "Market conduct", Decimal("0.13")),
    RiskCategory(3, "Prudential", Decimal("0.21")),
    RiskCategory(4, "Operational A", Decimal("0.17")),
    RiskCategory(5, "Governance", Decimal("0.22")),
    RiskCategory(6, "Operational B", Decimal("0.15")),
)

# Each indicator with its category and its weight, in percent, within that category.
RISKS = (
    Risk(1, "Late contributions", 1, Decimal("50")),
    Risk(2, "Unpaid contributions", 1, Decimal("50")),
    Risk(3, "Mis-selling", 2, Decimal("26")),
    Risk(4, "Poor communication", 2, Decimal("14")),
    Risk(5, "Inaccurate information", 2, Decimal("20")),
    Risk(6, "Communication with upcoming retirees", 2, Decimal("20")),
    Risk(7, "Unresolved complaints", 2, Decimal("20")),
    Risk(8, "Deviation from the benchmark", 3, Decimal("12")),
    Risk(9, "Unit price change", 3, Decimal("12")),
    Risk(10, "Allocation limits", 3, Decimal("12")),
    Risk(11, "Impaired holdings", 3, Decimal("10")),
    Risk(12, "Investment receivables", 3, Decimal("10")),
    Risk(13, "Liquidity", 3, Decimal("12")),
    Risk(14, "Reconciliation of assets", 3, Decimal("10")),
    Risk(15, "Accrued interest", 3, Decimal("12")),
    Risk(16, "Fee caps", 3, Decimal("10")),
    Risk(17, "Suspense balance", 4, Decimal("18.33")),
    Risk(18, "Transfer delay", 4, Decimal("16.67")),
    Risk(19, "Uncredited returns", 4, Decimal("16.67")),
    Risk(20, "Payment delay", 4, Decimal("16.67")),
    Risk(21, "Unknown beneficiaries", 4, Decimal("18.33"), qualitative=True),
    Risk(22, "Unclaimed benefits", 4, Decimal("13.33")),
    Risk(23, "Data completeness", 6, Decimal("30"), qualitative=True),
    Risk(24, "Cyber findings", 6, Decimal("23.33"), qualitative=True),
    Risk(25, "Business continuity", 6, Decimal("30"), qualitative=True),
    Risk(26, "Trustee financial health", 6, Decimal("16.67"), qualitative=True),
    Risk(27, "Report submission", 5, Decimal("36.67"), qualitative=True),
    Risk(28, "Sanctions", 5, Decimal("31.67"), qualitative=True),
    Risk(29, "Complaint rate", 5, Decimal("31.67"), qualitative=True),
)

IMPACT_BANDS = (
    ImpactBand(1, Decimal("0"), Decimal("0.01"), 1, 4),
    ImpactBand(2, Decimal("0.01"), Decimal("0.05"), 4, 8),
    ImpactBand(3, Decimal("0.05"), Decimal("0.1"), 8, 12),
    ImpactBand(4, Decimal("0.1"), Decimal("0.84"), 12, 16),
)

# The model supports eight equally weighted scheme types.
SCHEME_TYPE_COUNT = 8
SCHEME_TYPE_WEIGHT = Decimal("0.125")
