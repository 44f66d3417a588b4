"""Drill-downs for individual indicators and statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schemewatch import datasets
from schemewatch.functions.bands import Ratio
from schemewatch.functions.parsing import parse_date
from schemewatch.functions.periods import (
    VALID_YEAR_RANGE,
    PERIOD_LABEL,
    MONTHS,
    YEAR,
    month_number,
)
from schemewatch.functions.text import normalized_key
from schemewatch.operators.batches import (
    ENTITY,
    LOAD_TIME,
    aggregate_by_period,
    aggregate_latest_batches,
    get_latest_batch_rows,
)
from schemewatch.operators.ranking import consecutive_runs, last_row
from schemewatch.register import SCHEME, Register
from schemewatch.scoring.operational import ACCOUNT_KEY, get_complete_account_rows

SCORED_COMPLAINT_TYPES = (
    datasets.LACK_OF_COMMUNICATION,
    datasets.NON_PAYMENT,
    datasets.INACCURATE_INFORMATION,
)


def summarize_withdrawals_by_type(
    withdrawals: DataFrame, register: Register
) -> DataFrame:
    """Count and sum each registered scheme's withdrawals by period and benefit type, across all batches."""
    measures = {
        "withdrawals": F.count("*"),
        "total_benefits": F.sum("accrued_benefits").cast("decimal(38,6)"),
    }
    return aggregate_by_period(withdrawals, measures, by=["type_of_benefit"]).join(
        register.codes(SCHEME), ENTITY
    )


def compute_field_completeness(df: DataFrame, dataset: str) -> DataFrame:
    """Compute null counts and fill rates per entity, year and field, using the dataset's latest batches."""
    fields = list(datasets.FIELDS[dataset])
    counts = {"total_rows": F.count("*")} | {
        field: F.expr(f"count_if({field} IS NULL)") for field in fields
    }
    per_year = aggregate_latest_batches(df, counts).groupBy(
        ENTITY, F.lit(dataset).alias("dataset"), YEAR
    )
    per_field = per_year.agg(*(F.sum(name).alias(name) for name in counts)).unpivot(
        [ENTITY, "dataset", YEAR, "total_rows"], fields, "field_name", "null_cells"
    )
    return per_field.selectExpr(
        ENTITY,
        "dataset",
        YEAR,
        "field_name",
        "total_rows",
        "null_cells",
        "(total_rows - null_cells) / total_rows AS filled_share",
    )


def count_misspelled_complaint_types(complaints: DataFrame) -> DataFrame:
    """Count normalized and exact type matches per entity and scored type. The indicators count only exact matches."""
    spellings = complaints.groupBy(ENTITY, "type_of_complaint").count()
    type_literals = [F.lit(complaint_type) for complaint_type in SCORED_COMPLAINT_TYPES]
    type_lookup = F.map_from_arrays(
        F.array(*map(normalized_key, type_literals)), F.array(*type_literals)
    )
    matched = spellings.withColumn(
        "scored_type",
        F.try_element_at(type_lookup, normalized_key("type_of_complaint")),
    )
    return (
        matched.where("scored_type IS NOT NULL")
        .groupBy(ENTITY, "scored_type")
        .agg(
            F.sum("count").alias("loose_rows"),
            F.expr("sum(if(type_of_complaint = scored_type, count, 0)) AS exact_rows"),
            F.count("*").alias("spellings"),
        )
    )


def compute_price_changes(valuations: DataFrame) -> DataFrame:
    """Compute unit price changes between valuation dates, after deduplicating to one row per entity and day."""
    valuation_date = parse_date("date_of_valuation").alias("valuation_date")
    prices = valuations.select(
        ENTITY, valuation_date, "unit_price", LOAD_TIME, "row_id"
    )
    daily = last_row(
        prices.dropna(), [ENTITY, "valuation_date"], [LOAD_TIME, "row_id"]
    ).drop(LOAD_TIME, "row_id")
    entity_window = Window.partitionBy(ENTITY).orderBy("valuation_date")
    with_previous = daily.withColumns(
        {
            "previous_price": F.lag("unit_price").over(entity_window),
            "gap_days": F.datediff(
                "valuation_date", F.lag("valuation_date").over(entity_window)
            ),
        }
    )
    change = Ratio(
        F.col("unit_price") - F.col("previous_price"),
        F.col("previous_price"),
        times=100,
    )
    return with_previous.withColumn("change_percent", change.value)


def find_unchanged_balance_periods(accrued_benefits: DataFrame) -> DataFrame:
    """Find runs of two or more consecutive months in which a member account had the same non-zero balance."""
    key_cols = [ENTITY, *ACCOUNT_KEY]
    monthly_balances = (
        get_complete_account_rows(get_latest_batch_rows(accrued_benefits))
        .where(
            F.col(YEAR).between(*VALID_YEAR_RANGE) & F.col(PERIOD_LABEL).isin(MONTHS)
        )
        .groupBy(*key_cols, (F.col(YEAR) * 12 + month_number() - 1).alias("month"))
        .agg(F.sum("account_total").cast("decimal(38,6)").alias("account_total"))
        .where("account_total != 0")
    )
    return consecutive_runs(
        monthly_balances, [*key_cols, "account_total"], "month"
    ).selectExpr(
        *key_cols,
        *(
            f"make_date({bound} DIV 12, {bound} % 12 + 1, 1) AS {bound}_month"
            for bound in ("first", "last")
        ),
        "int(last - first + 1) AS month_count",
        "account_total",
    )
