"""Storage, type inference and schema evolution for all submitted columns, declared or not.

Filers can submit arbitrary headers, so each row stores its cells in two VARIANT objects: `submitted` holds the raw
text, and `parsed` holds the values that parse as a number or date. Spark shreds both into one Parquet column per
header, so reading one column does not scan the others.

A column's type is stored as metadata and determines which object it is read from. It is inferred from the majority of
non-empty cells in the first load that has any. The type is then fixed, except that bigint widens to decimal when a load
contains a fractional value. Stored rows are independent of the type, so widening rewrites no data and cells with a type
mismatch keep their raw text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemewatch.functions.cells import cells_by_name
from schemewatch.functions.parsing import AMOUNT_TYPE, parse_date, parse_scientific

COLUMN_KEY = ["table_name", "column_name"]
VARIANT_COLUMNS_SCHEMA = "submitted variant, parsed variant"
_NUMERIC_TYPES = ("bigint", "decimal")


def to_variant_key(name: Column) -> Column:
    """Encode a column name using only characters that are valid in a VARIANT path."""
    return F.concat(F.lit("_"), F.url_encode(name))


def build_variant_columns(positions_col: str) -> list[Column]:
    """Build `submitted` and `parsed` from a row's `cells` and a map of column key to position."""

    def parse_cell(_: Column, cell: Column) -> Column:
        return F.coalesce(
            parse_scientific(cell).cast("variant"), parse_date(cell).cast("variant")
        )

    parsed = F.map_filter(
        F.transform_values(cells_by_name(positions_col), parse_cell),
        lambda _, value: value.isNotNull(),
    )
    return [
        F.to_variant_object(cells_by_name(positions_col)).alias("submitted"),
        F.to_variant_object(parsed).alias("parsed"),
    ]


def read_typed_column(name: str, column_type: str | None = None) -> Column:
    """Read a column as `column_type`, or as raw text if no type is given. Empty or mismatched cells are null."""
    path = F.concat(F.lit("$['"), to_variant_key(F.lit(name)), F.lit("']"))
    if column_type in (None, "string"):
        return F.try_variant_get("submitted", path, "string")
    return F.try_variant_get(
        "parsed",
        path,
        AMOUNT_TYPE.simpleString() if column_type == "decimal" else column_type,
    )


def cells_of(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode to one row per cell, including empty ones, with table_name, column `key`, `text`, `number` and `day`."""
    raw = F.col("submitted").cast("map<string,string>")
    parsed = F.col("parsed").cast("map<string,variant>")
    zipped = F.map_zip_with(
        raw,
        parsed,
        lambda _, text, value: F.struct(text.alias("text"), value.alias("value")),
    )
    cells = df.select("table_name", *keep_cols, F.explode(zipped).alias("key", "cell"))
    value = F.col("cell.value")
    typed_cols = {
        "text": F.col("cell.text"),
        "number": value.try_cast(AMOUNT_TYPE),
        "day": value.try_cast("date"),
    }
    return cells.withColumns(typed_cols).drop("cell")


def _aggregate_cell_stats(cells: DataFrame) -> DataFrame:
    stats = cells.groupBy("table_name", "key").agg(
        F.count("*").alias("column_rows"),
        F.count("text").alias("filled_cells"),
        F.count("number").alias("numbers"),
        F.count_if(F.col("number") % 1 != 0).alias("fractions"),
        F.count("day").alias("days"),
        F.sum("number").cast("decimal(38,6)").alias("number_total"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
    return stats.withColumn(
        "column_name", F.url_decode(F.substr("key", F.lit(2)))
    ).drop("key")


def evolve_column_types(current_types: DataFrame, cells: DataFrame) -> DataFrame:
    """Infer or widen column types from a load's cells. A type stays null until the column has a non-empty cell."""
    non_empty_count = F.col("filled_cells")
    has_fractions = F.col("fractions") > 0
    majority_type = F.when(2 * F.col("numbers") > non_empty_count, "bigint").when(
        2 * F.col("days") > non_empty_count, "date"
    )
    base_type = F.coalesce(
        "column_type", majority_type, F.when(non_empty_count > 0, "string")
    )
    widened_type = F.when((base_type == "bigint") & has_fractions, "decimal").otherwise(
        base_type
    )
    return current_types.join(_aggregate_cell_stats(cells), COLUMN_KEY, "full").select(
        *COLUMN_KEY, widened_type.alias("column_type")
    )


def _when_column_type(if_numeric: Column, if_date: Column) -> Column:
    return F.when(F.col("column_type").isin(*_NUMERIC_TYPES), if_numeric).when(
        F.col("column_type") == "date", if_date
    )


def is_type_mismatch() -> Column:
    """Return whether a cell is non-empty and does not parse as the column_type on its row."""
    return F.isnotnull("text") & _when_column_type(F.isnull("number"), F.isnull("day"))


def profile_columns(column_types: DataFrame, cells: DataFrame) -> DataFrame:
    """Profile each column: type, rows whose sheet has it, non-empty and mismatched cells, and sum or date range."""
    count_cols = ["column_rows", "filled_cells", "misfit_cells"]
    stats = column_types.join(_aggregate_cell_stats(cells), COLUMN_KEY, "left")
    stats = stats.withColumn(
        "misfit_cells",
        F.col("filled_cells") - _when_column_type(F.col("numbers"), F.col("days")),
    )
    total = F.when(
        F.col("column_type").isin(*_NUMERIC_TYPES), F.col("number_total")
    ).alias("number_total")
    dates = (
        F.when(F.col("column_type") == "date", F.col(name)).alias(name)
        for name in ("first_date", "last_date")
    )
    return stats.select(*COLUMN_KEY, "column_type", *count_cols, total, *dates).fillna(
        0, count_cols
    )
