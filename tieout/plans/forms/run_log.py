"""Persistent log of the submissions that each load started, completed or failed to load."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct, when

from tieout.parameters import local_now
from tieout.plans.forms import SUBMISSION_KEY
from tieout.plans.forms.batches import PROCESS_NAME
from tieout.sources.locations import Location
from tieout.sources.stored_table import StoredTable

# The form load's process code, its statuses, and the fallback SQLSTATE for errors without one.
PROCESS_CODE = "1005"
RUNNING = "Running"
SUCCESSFUL = "Successful"
FAILED = "Failed"
GENERAL_ERROR = "HY000"

_LOG_ENTRY_SCHEMA = """
    run_id string, attempt int, process_code string, process string,
    codigo_formato string, fecha_corte date, tipo_entidad int, codigo_entidad bigint,
    sk_lote bigint, status string, n_facts bigint, sql_state string, message string,
    logged_at timestamp_ntz
"""


def log_table(location: Location) -> StoredTable:
    """Return the log table for all runs at ``location``, partitioned by run id."""
    return StoredTable.declare(location, _LOG_ENTRY_SCHEMA, "run_id")


@dataclass(frozen=True)
class RunLog:
    """One run's partition of the append-only log table, with entries per submission and batch."""

    table: StoredTable
    process: str = PROCESS_NAME
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    attempt: int = 1

    def record(
        self, submissions: DataFrame, status: str, error: Exception | None = None
    ) -> None:
        """Log a status for the submissions, including ``sk_lote`` and ``n_facts`` if present."""
        sql_state = error.getSqlState() if isinstance(error, PySparkException) else None
        detail_columns = [
            name for name in ("sk_lote", "n_facts") if name in submissions.columns
        ]
        entry = {
            "run_id": self.run_id,
            "attempt": self.attempt,
            "process_code": PROCESS_CODE,
            "process": self.process,
            "sk_lote": None,
            "status": status,
            "n_facts": None,
            "sql_state": error and (sql_state or GENERAL_ERROR),
            "message": error and f"{type(error).__name__}: {error}".splitlines()[0],
            "logged_at": local_now().isoformat(),
        }
        constants = {
            name: lit(value)
            for name, value in entry.items()
            if name not in detail_columns
        }
        entries = (
            submissions.select(*SUBMISSION_KEY, *detail_columns)
            .distinct()
            .withColumns(constants)
        )
        self.table.append(entries, clustered=True)

    @contextmanager
    def recording_failure(self, submissions: DataFrame) -> Iterator[None]:
        """Log any exception in the block as a failure of the submissions, then re-raise it."""
        try:
            yield
        except Exception as error:
            self.record(submissions, FAILED, error)
            raise

    def entries(self) -> DataFrame:
        """Return the log entries from all attempts of this run."""
        return self.table.read([(self.run_id,)])

    def next_attempt(self) -> Self:
        """Return a copy whose attempt number is one above the highest logged for this run."""
        return replace(
            self, attempt=(self.entries().agg(F.max("attempt")).first()[0] or 0) + 1
        )

    def finished(self) -> DataFrame:
        """Return the submissions loaded successfully by any attempt of this run."""
        return (
            self.entries()
            .filter(col("status") == SUCCESSFUL)
            .select(*SUBMISSION_KEY)
            .distinct()
        )

    def outcomes(self) -> DataFrame:
        """Return each submission's latest status, attempt and fact count, and its failure count."""
        status = col("status")
        latest_entry = F.max(struct("attempt", "logged_at", "status", "n_facts"))
        n_failed = count_distinct(
            when(status == FAILED, struct("attempt", "logged_at"))
        )
        return (
            self.entries()
            .groupBy(*SUBMISSION_KEY)
            .agg(latest_entry.alias("last"), n_failed.alias("n_failed"))
            .select(
                *SUBMISSION_KEY,
                "last.status",
                "last.attempt",
                "n_failed",
                "last.n_facts",
            )
        )
