"""Reader for an extract: a folder containing each job input as a Parquet table named `<table>.parquet`."""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from schemewatch import datasets
from schemewatch.datasets import COMMON_FIELDS
from schemewatch.filings import SHEET_ROW_SCHEMA, SUBMISSION_SCHEMA, Filings
from schemewatch.functions.filenames import is_csv
from schemewatch.operators.batches import list_batches
from schemewatch.operators.frames import union_all
from schemewatch.register import APPOINTMENT_SCHEMA, ENTITY_SCHEMA, Register
from schemewatch.sources.inbox import TableInbox
from schemewatch.storage.schemas import FIELD_RULES, RESULT_HISTORY

# The four large datasets have dedicated tables. The rest share other_returns, with one struct column per dataset.
DEDICATED_TABLES = {
    datasets.HOLDINGS: "holdings",
    datasets.CONTRIBUTIONS: "contributions",
    datasets.ACCRUED_BENEFITS: "accrued_benefits",
    datasets.COMPLAINTS: "complaints",
}
STACKED_TABLE = "other_returns"

_DATASET_STRUCTS = {
    f"d{code}": datasets.to_struct_type(datasets.FIELDS[code])
    for code in datasets.FIELDS
    if code not in DEDICATED_TABLES
}

SCHEMAS: dict[str, StructType | str] = {
    "inbox_files": "file_path string, received_at timestamp_ntz, file_bytes binary",
    "submissions": SUBMISSION_SCHEMA,
    "sheet_rows": SHEET_ROW_SCHEMA,
    "field_rules": FIELD_RULES,
    "register_entities": ENTITY_SCHEMA,
    "appointments": APPOINTMENT_SCHEMA,
    **{
        table: datasets.returns_schema(code) for code, table in DEDICATED_TABLES.items()
    },
    STACKED_TABLE: datasets.to_struct_type(
        COMMON_FIELDS | {"dataset": StringType()} | _DATASET_STRUCTS
    ),
    "calculation_history": RESULT_HISTORY,
    "trustee_balance_sheets": datasets.to_struct_type(
        COMMON_FIELDS | datasets.BALANCE_SHEET_FIELDS
    ),
}


class Extract:
    """Reads extract tables with explicit schemas, avoiding a schema inference job on each read."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, bytes_per_batch: int = 64 * 2**30) -> DataFrame:
        """Read a table as a stream, capping the micro-batch size to limit the work lost on a replay."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", bytes_per_batch
        )
        # The braces make the path a glob, so it can match either a single file or a folder.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    @cached_property
    def _stacked(self) -> DataFrame:
        return self.table(STACKED_TABLE)

    def returns(self, dataset: str) -> DataFrame:
        """Return the staged rows of one dataset, with its fields as top-level columns."""
        if dataset in DEDICATED_TABLES:
            return self.table(DEDICATED_TABLES[dataset])
        return self._stacked.where(F.col("dataset") == dataset).select(
            *COMMON_FIELDS, f"d{dataset}.*"
        )

    def table_of(self, dataset: str) -> str:
        return DEDICATED_TABLES.get(dataset, STACKED_TABLE)

    def stacked(self, codes: Sequence[str]) -> DataFrame:
        """Union the given datasets, with a `dataset` column and all of their fields. Scans each table once."""
        dfs = [
            self.returns(code).withColumn("dataset", F.lit(code))
            for code in codes
            if code in DEDICATED_TABLES
        ]
        if stacked_codes := [code for code in codes if code not in DEDICATED_TABLES]:
            when_clauses = defaultdict(str)
            for code in stacked_codes:
                for name in datasets.FIELDS[code]:
                    when_clauses[name] += f" WHEN '{code}' THEN d{code}.{name}"
            fields = (
                f"CASE dataset{cases} END AS {name}"
                for name, cases in when_clauses.items()
            )
            df = self._stacked.where(F.col("dataset").isin(stacked_codes))
            dfs.append(df.selectExpr("dataset", *COMMON_FIELDS, *fields))
        return union_all(dfs)

    def envelopes(self) -> DataFrame:
        """Return `dataset` and the common columns for every staged row. Scans each table once."""
        df = self._stacked.select("dataset", *COMMON_FIELDS)
        for code, table in DEDICATED_TABLES.items():
            df = df.union(self.table(table).select(F.lit(code), *COMMON_FIELDS))
        return df

    def batches(self) -> DataFrame:
        return list_batches(self.envelopes())

    def narrowed(
        self,
        codes: Collection[str],
        selector: Callable[[DataFrame, Collection[str]], DataFrame],
    ) -> "Extract":
        """Return the extract unpruned. It has no batch index, so finding the batches would cost a full scan."""
        return self

    def records_by_table(self) -> dict[str, DataFrame]:
        """Return each staged returns table with `dataset`, the common columns and a struct per dataset (e.g. d0404)."""
        tables = {STACKED_TABLE: self._stacked}
        for code, table in DEDICATED_TABLES.items():
            fields = F.struct(*datasets.FIELDS[code]).alias(f"d{code}")
            tables[table] = self.table(table).select(
                F.lit(code).alias("dataset"), *COMMON_FIELDS, fields
            )
        return tables

    def records(self, codes: Sequence[str]) -> DataFrame:
        df = union_all(self.records_by_table().values()).where(
            F.col("dataset").isin(*codes)
        )
        return df.select("dataset", *COMMON_FIELDS, *(f"d{code}" for code in codes))

    @cached_property
    def register(self) -> Register:
        return Register(self.table("register_entities"), self.table("appointments"))

    @cached_property
    def filings(self) -> Filings:
        """The filings, with CSV files marked as read errors because the upstream reader gives them no sheet name."""
        read_error = F.coalesce("read_error", F.when(is_csv(), "not a workbook"))
        return Filings(
            self.table("submissions").withColumn("read_error", read_error),
            self.table("sheet_rows"),
        )

    @cached_property
    def inbox(self) -> TableInbox:
        return TableInbox(self.table("inbox_files"))

    @cached_property
    def history(self) -> DataFrame:
        return self.table("calculation_history")
