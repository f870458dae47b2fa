"""Run execution and state tracking for the person extract.

Each attempt writes its baseline, changes and deliveries to its own folder. The run log is the
source of truth for which attempts succeeded, and success is logged last. A failed or killed run
therefore never becomes a baseline, and its changes are included in the next run.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from crewledger.jobs.deliveries import STANDARD_DELIVERIES, Delivery
from crewledger.operators import changes
from crewledger.plans.extract.documents import person_documents
from crewledger.plans.extract.layout import DOCUMENT_SCHEMA, PERSON_ID
from crewledger.sources.formats import PARQUET
from crewledger.sources.schemas import TEXT, make_struct
from crewledger.sources.tables import Tables
from crewledger.storage.log import RecordLog
from crewledger.storage.paths import StoragePath

logger = logging.getLogger(__name__)

STARTED = "started"
SUCCEEDED = "succeeded"
FAILED = "failed"

_PREVIOUS_SCHEMA = StructType(
    [field for field in DOCUMENT_SCHEMA if field.name != PERSON_ID]
)
_CHANGE_SCHEMA = StructType(
    [
        *make_struct(change_type=TEXT),
        *DOCUMENT_SCHEMA,
        *make_struct(previous=_PREVIOUS_SCHEMA),
    ]
)


@dataclass(frozen=True)
class Run:
    """A successful run. ``delivered`` maps each delivery name to its output path."""

    run_id: str
    as_of: date
    folder: StoragePath
    changes_only: bool
    compared_with: str | None
    delivered: dict[str, StoragePath]

    def baseline(self) -> DataFrame:
        """Read the full document snapshot saved by this run."""
        return _read_parquet(self.folder / "baseline", DOCUMENT_SCHEMA)

    def changes(self) -> DataFrame:
        """For a changes-only run, the documents that differed from ``compared_with``."""
        return _read_parquet(self.folder / "changes", _CHANGE_SCHEMA)

    def received_by(self, delivery: Delivery) -> DataFrame:
        """Read back the output this run wrote for the given delivery."""
        return delivery.read(self.delivered[delivery.name], self.changes_only)


class ExtractRuns:
    """Executes and tracks the runs of one extract under a single folder."""

    def __init__(self, folder: StoragePath):
        self.folder = folder
        self.log = RecordLog(folder / "run_log")

    def successes(self) -> list[Run]:
        """Return the successful runs, oldest first."""
        return [
            self._as_run(entry) for entry in self.log if entry["status"] == SUCCEEDED
        ]

    def next_run_id(self) -> str:
        """Return the first id in ``run_1``, ``run_2``, ... that no successful run has used."""
        used_ids = {run.run_id for run in self.successes()}
        return next(
            run_id for number in count(1) if (run_id := f"run_{number}") not in used_ids
        )

    def run(
        self,
        tables: Tables,
        run_id: str,
        effective_date: date,
        deliveries: Sequence[Delivery] = STANDARD_DELIVERIES,
        changes_only: bool = False,
        baseline_only: bool = False,
        run_time: datetime | None = None,
    ) -> Run:
        """Build the documents once, save them as the next baseline, and write every delivery.

        With ``changes_only``, only documents that changed since the last successful run are
        delivered; with ``baseline_only``, deliveries are skipped. The call is idempotent: a run id
        that has already succeeded is not rerun, so a scheduler can safely retry.
        """
        if changes_only and baseline_only:
            raise ValueError("a run cannot be both changes-only and baseline-only")
        successful_runs = self.successes()
        for prior_run in successful_runs:
            if prior_run.run_id == run_id:
                if prior_run.as_of != effective_date:
                    raise ValueError(
                        f"run {run_id!r} was already made for {prior_run.as_of}"
                    )
                return prior_run

        baseline_run = successful_runs[-1] if successful_runs and changes_only else None
        entry = {
            "run_id": run_id,
            "as_of": effective_date.isoformat(),
            "attempt": f"attempt-{len(self.log):08d}",
            "changes_only": changes_only,
            "compared_with": baseline_run.run_id if baseline_run else None,
        }
        folder, run_time = self.folder / entry["attempt"], run_time or datetime.now()
        self.log.append({**entry, "status": STARTED})
        try:
            documents = _write_and_reload(
                person_documents(tables, effective_date), folder / "baseline"
            )
            if changes_only:
                baseline_df = (
                    baseline_run.baseline() if baseline_run else documents.limit(0)
                )
                changes_df = changes.changes_only(documents, baseline_df, [PERSON_ID])
                documents = _write_and_reload(changes_df, folder / "changes")
            delivered = {
                delivery.name: delivery.write(documents, folder, run_time).name
                for delivery in (() if baseline_only else deliveries)
            }
        except Exception:
            self.log.append({**entry, "status": FAILED})
            raise
        entry = {**entry, "status": SUCCEEDED, "delivered": delivered}
        self.log.append(entry)
        logger.info("run %s wrote %s", run_id, folder)
        return self._as_run(entry)

    def _as_run(self, entry: dict) -> Run:
        folder = self.folder / entry["attempt"]
        return Run(
            run_id=entry["run_id"],
            as_of=date.fromisoformat(entry["as_of"]),
            folder=folder,
            changes_only=entry["changes_only"],
            compared_with=entry["compared_with"],
            delivered={
                name: folder / file for name, file in entry["delivered"].items()
            },
        )


def _write_and_reload(df: DataFrame, path: StoragePath) -> DataFrame:
    PARQUET.writer(df).save(str(path))
    return _read_parquet(path, df.schema)


def _read_parquet(path: StoragePath, schema: StructType) -> DataFrame:
    return PARQUET.reader(path.spark, schema).load(str(path))
