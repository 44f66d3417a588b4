"""Warehouse layout: all tables maintained by the jobs, under a single root directory."""

from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from schemewatch.catalogue import SCHEME_KRI, STATISTIC, TRUSTEE_KRI
from schemewatch.filings import Filings
from schemewatch.register import SCHEME, TRUSTEE, Register
from schemewatch.staging.inputs import StagedInputs
from schemewatch.staging.stage import Stage
from schemewatch.storage import schemas
from schemewatch.storage.catalog import register_tables
from schemewatch.storage.scratch import new_scratch_path
from schemewatch.storage.tables import (
    CsvExport,
    DynamicTables,
    SnapshotTable,
    Table,
    TableFolder,
    UpsertTable,
)

# The mart's fact table for each kind of result.
FACT_TABLES = {SCHEME_KRI: "scheme_ri", TRUSTEE_KRI: "trustee_ri", STATISTIC: "stat_ki"}


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """A single pipeline run. Its id identifies the loads it writes; reuse the same id to restart the run."""

    id: str
    clock: datetime = field(default_factory=_utc_now)

    def __post_init__(self) -> None:
        if self.clock.tzinfo is not None:
            raise ValueError(
                "a run's clock is a time without zone, like all times in the warehouse"
            )


class RiskModel:
    """Risk catalogue tables. The business layer and the mart each keep a copy."""

    def __init__(self, folder: TableFolder) -> None:
        self.categories = folder.table(
            "risk_category", schemas.RISK_CATEGORY, key=["risk_category_id"]
        )
        self.risks = folder.table("risk", schemas.RISK, key=["kri_id"])
        self.impact_bands = folder.table(
            "impact_factor_values", schemas.IMPACT_FACTOR, key=["impact_factor_id"]
        )

    def tables(self) -> list[Table]:
        return [self.categories, self.risks, self.impact_bands]


class Business:
    """Business layer tables, written by calculation runs."""

    def __init__(self, folder: TableFolder) -> None:
        self.model = RiskModel(folder)
        self.entities = {
            kind: folder.table(kind, schemas.BUSINESS_ENTITY, key=["entity_id"])
            for kind in (SCHEME, TRUSTEE)
        }
        self.calculations = folder.table("calculation", schemas.CALCULATION)
        self.manifests = folder.table("calculation_inputs", schemas.CALCULATION_INPUTS)
        self.replay_differences = folder.table(
            "replay_difference", schemas.REPLAY_DIFFERENCE
        )
        self.assessments = folder.table("assessment", schemas.ASSESSMENT)
        self.evidence = folder.table("evidence", schemas.EVIDENCE)
        self.results = {
            kind: folder.table(kind, schemas.RESULT) for kind in FACT_TABLES
        }
        self.lineage = DynamicTables(folder.spark, f"{folder.path}/lineage")
        score_key = ["result_kind", "entity_id", "indicator_id"]
        self.latest_scores = UpsertTable(
            folder.spark, f"{folder.path}/latest_kri", schemas.LATEST_SCORE, score_key
        )

    def tables(self) -> list[Table]:
        """Return the append-only tables, excluding the risk model tables."""
        return [
            *self.entities.values(),
            self.calculations,
            self.assessments,
            self.evidence,
            *self.results.values(),
        ]


class Mart:
    """Data mart tables: the star schema, the `log` of completed loads, and the published calculations."""

    def __init__(self, folder: TableFolder) -> None:
        run_key = "calculation_id"
        self.model = RiskModel(folder)
        self.log = folder.table("load_log", schemas.MART_LOAD)
        logged_table = partial(folder.table, confirmed_by=self.log)
        self.schemes = logged_table("scheme", schemas.SCHEME, key=["scheme_id"])
        self.trustees = logged_table("trustee", schemas.TRUSTEE, key=["trustee_id"])
        self.scheme_types = logged_table(
            "scheme_type", schemas.SCHEME_TYPE, key=["scheme_type_key"]
        )
        self.facts = {
            kind: logged_table(
                name,
                schemas.FACT,
                key=[run_key, "result_id"],
                partition_by=[run_key],
                found_by=run_key,
            )
            for kind, name in FACT_TABLES.items()
        }
        self.statistic_totals = logged_table(
            "stat_ki_sum", schemas.STATISTIC_TOTAL, key=[run_key, "indicator_id"]
        )
        self.parameters = logged_table(
            "calculation_parameter_value", schemas.PARAMETER_SNAPSHOT, key=[run_key]
        )
        self.published = folder.table("calculation", schemas.CALCULATION)

    def tables(self) -> list[Table]:
        """Return the star schema tables, dimensions before facts, excluding the risk model tables."""
        dimensions = [self.schemes, self.trustees, self.scheme_types]
        return [
            *dimensions,
            *self.facts.values(),
            self.statistic_totals,
            self.parameters,
        ]


class Warehouse:
    """All warehouse tables. If `mart_database` is set, jobs also register the mart tables in the Spark catalog."""

    def __init__(
        self, spark: SparkSession, root: str, mart_database: str | None = None
    ) -> None:
        self.spark = spark
        self.mart_database = mart_database
        self.root = str(root).rstrip("/")
        intake, validation, stage, logs = map(
            self._folder, ["intake", "validation", "stage", "logs"]
        )

        self.arrivals = intake.table("arrivals", schemas.ARRIVAL)
        self.opened = intake.table(
            "opened", schemas.PARSED_WORKBOOK, partition_by=["part"]
        )

        self.rules = SnapshotTable(
            spark, f"{validation.path}/mandatory_fields", schemas.MANDATORY_FIELDS
        )
        self.validated = validation.table(
            "workbooks", schemas.ROUTED_WORKBOOK, partition_by=["area"]
        )
        self.error_reports = validation.table(
            "error_reports", schemas.ERROR_REPORT, partition_by=["sheet"]
        )
        self.returned = validation.table("returned", schemas.RETURNED_SHEET)
        self.upload = validation.table(
            "upload", schemas.REWORKED_ROW, partition_by=["dataset"]
        )

        self.staged = stage.table(
            "workbooks", schemas.ROUTED_WORKBOOK, partition_by=["area"]
        )
        self.staged_sheets = stage.table("sheets", schemas.STAGED_SHEET)
        self.ledger = stage.table("ledger", schemas.LEDGER, found_by="fingerprint")
        self.stage = Stage(
            tables=DynamicTables(spark, f"{stage.path}/returns"),
            index=stage.table("batches", schemas.STAGED_BATCH),
            types=stage.table("columns", schemas.STAGE_COLUMN),
        )
        self.register_copies = self._folder("stage/register")
        self.register_snapshots = stage.table(
            "register_snapshots", schemas.REGISTER_SNAPSHOT
        )

        self.validation_log = logs.table("validation", schemas.JOB_LOG)
        self.staging_log = logs.table("staging", schemas.JOB_LOG)
        self.master_log = logs.table("master", schemas.MASTER_LOG)

        self.business = Business(self._folder("business"))
        self.mart = Mart(self._folder("mart"))

    @classmethod
    def scratch(
        cls, spark: SparkSession, mart_database: str | None = None
    ) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory, for trial runs."""
        return cls(spark, new_scratch_path(spark, "warehouse"), mart_database)

    def _folder(self, name: str) -> TableFolder:
        return TableFolder(self.spark, f"{self.root}/{name}")

    def export(self, name: str) -> CsvExport:
        return CsvExport(self.spark, f"{self.root}/exports/{name}")

    def outbox(self, run: Run) -> str:
        """Return the output directory for files that the run sends back to filers."""
        return f"{self.root}/exports/returned/{run.id}"

    def filings(self, run: Run) -> Filings:
        """Return the workbooks ingested by the run."""
        if not self.opened.has(run.id):
            raise LookupError(f"run {run.id} has not taken in the drop folder")
        return Filings.from_parts(self.opened.read([run.id]))

    def validated_in(self, run: Run) -> DataFrame:
        """Return the run's workbooks with their validation results."""
        if not self.validated.has(run.id):
            raise LookupError(f"run {run.id} has not been validated")
        return self.validated.read([run.id])

    def scorable_loads(self) -> list[str]:
        """Return the staged load ids, excluding runs that stopped before writing to the ledger."""
        return sorted(
            set(self.stage.tables.loads())
            - (set(self.staged.loads()) - set(self.ledger.loads()))
        )

    def scoring_inputs(self, register: Register) -> StagedInputs:
        """Return the staged data currently available for scoring."""
        return StagedInputs(self.stage, self.scorable_loads(), register)

    def name_mart_tables(self) -> None:
        """Sync the catalog tables in `mart_database`, if set, with the mart's completed loads."""
        if self.mart_database:
            tables = [*self.mart.model.tables(), *self.mart.tables()]
            register_tables(
                self.spark,
                self.mart_database,
                f"{self.root}/catalog/{self.mart_database}",
                tables,
            )
