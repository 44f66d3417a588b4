"""Watch the drop folder, validating and staging raw files as they arrive.

Once per catch-up, the executors list the folder and compare it with earlier arrivals. A file-source stream on the folder
itself would load every file's status onto the driver at each start, so the stream reads a queue instead, with one small
message per bounded-size batch. A batch ingests all unseen files up to the cutoff time in its message, and any files newer
than the last batch are ingested in a final pass.

Each batch is a regular run. It persists its file list first and every step is idempotent, so an interrupted run can simply
be restarted. The ledger deduplicates against all previously staged content, regardless of its age or file format.
"""

import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import DataFrame

from schemewatch.operators.ranking import max_or_default
from schemewatch.plans.intake import take_files, unseen_files
from schemewatch.plans.stage import validate_and_stage
from schemewatch.plans.validate import ValidationOptions
from schemewatch.register import Register
from schemewatch.sources.inbox import FolderInbox
from schemewatch.staging.declarations import Declarations
from schemewatch.storage.files import resolve_hadoop_path, write_text_atomic
from schemewatch.storage.scratch import temporary_folder
from schemewatch.streaming import running
from schemewatch.streaming.backlog import MAX_TIMESTAMP, Backlog
from schemewatch.validation import outcomes
from schemewatch.warehouse import Run, Warehouse

RUN_PREFIX = "drop-"
FILES_PER_BATCH = 100_000


@dataclass(frozen=True)
class DropFolder:
    """A read-only source folder tree. `register` is called for every batch to get the current register."""

    warehouse: Warehouse
    folder: str
    register: Callable[[], Register]
    csv_files: bool = False
    use_rules: bool = True
    declarations: Declarations | None = None
    files_per_batch: int = FILES_PER_BATCH

    def __post_init__(self) -> None:
        if self.files_per_batch < 1:
            raise ValueError("a batch must hold at least one file")

    def _runs(self) -> list[str]:
        return sorted(
            run_id
            for run_id in self.warehouse.arrivals.loads()
            if run_id.startswith(RUN_PREFIX)
        )

    def _is_finished(self, run_id: str) -> bool:
        warehouse = self.warehouse
        logs = warehouse.validation_log, warehouse.staging_log, warehouse.master_log
        return all(
            table.has(run_id)
            for table in (warehouse.error_reports, warehouse.ledger, *logs)
        )

    def _process(
        self, run: Run, inbox: FolderInbox, previous_run: Run | None = None
    ) -> None:
        """Validate and stage a run's files. A new run ingests all of `inbox`; a resumed run reuses its saved file list."""
        options = ValidationOptions(
            self.use_rules,
            export_logs=False,
            csv_files=self.csv_files,
            staged_only=True,
        )
        take_files(self.warehouse, run, inbox, inbox.listing, previous_run)
        filings = self.warehouse.filings(run)
        validate_and_stage(
            self.warehouse, run, filings, self.register(), options, self.declarations
        )

    def _backlog(self, temp_folder: str) -> Backlog:
        """Resume the last run if it was interrupted, then build a backlog of the files that no run has seen."""
        inbox = FolderInbox.scan(self.warehouse.spark, self.folder)
        runs = self._runs()
        if runs and not self._is_finished(runs[-1]):
            self._process(Run(runs[-1]), inbox)
        return Backlog(
            replace(inbox, listing=unseen_files(self.warehouse, inbox, self.csv_files)),
            f"{temp_folder}/files",
        )

    def _follow(
        self, cutoffs: Sequence[int], ingest_until: Callable[[int], None]
    ) -> None:
        """Enqueue one message per batch cutoff time, then stream the queue and call `ingest_until` with each cutoff."""
        spark = self.warehouse.spark
        queue_path = f"{self.warehouse.root}/intake/drop_folder_queue"
        file_system, messages_path = resolve_hadoop_path(spark, f"{queue_path}/batches")
        file_system.mkdirs(messages_path)
        for cutoff in cutoffs:
            write_text_atomic(
                spark, f"{queue_path}/batches/{uuid.uuid4().hex}.csv", str(cutoff)
            )

        def process_message(message: DataFrame, _: int) -> None:
            message_cutoff = max_or_default(message, "until", -MAX_TIMESTAMP)
            # Messages with equal modification times arrive in any order. Ingest earlier cutoffs first to keep batches separate.
            for cutoff in (
                *(earlier for earlier in cutoffs if earlier < message_cutoff),
                message_cutoff,
            ):
                ingest_until(cutoff)

        stream = spark.readStream.option("maxFilesPerTrigger", 1).csv(
            f"{queue_path}/batches", "until bigint"
        )
        running.start(
            stream, process_message, f"{queue_path}/progress", every=None
        ).awaitTermination()

    def catch_up(self) -> None:
        """Stage all pending files in order of arrival. The result does not depend on how they are batched."""
        with temporary_folder(self.warehouse.spark, "backlog") as temp_folder:
            backlog, run_numbers, previous_run = (
                self._backlog(temp_folder),
                count(len(self._runs()) + 1),
                None,
            )

            def ingest_until(cutoff: int) -> None:
                nonlocal previous_run
                if batch_inbox := backlog.take(cutoff):
                    run = Run(f"{RUN_PREFIX}{next(run_numbers):08d}")
                    self._process(run, batch_inbox, previous_run)
                    previous_run = run

            self._follow(backlog.batch_ends(self.files_per_batch), ingest_until)
            ingest_until(MAX_TIMESTAMP)

    def watch(self, poll_interval_seconds: float) -> None:
        """Poll the folder and stage new files until interrupted."""
        while True:
            self.catch_up()
            time.sleep(poll_interval_seconds)


def get_file_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each file's final status and routed_name, with its staging tables and staged row count."""
    rejected = warehouse.validated.read().where(~outcomes.VALID.applies())
    processed = rejected.unionByName(warehouse.staged.read())
    files = processed.select("submission_id", "file_path", "status", "routed_name")
    return warehouse.stage.rows_by_submission(files).drop("submission_id")
