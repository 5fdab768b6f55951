"""Reload a single submission at a scheduler's request."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import astuple, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tieout.functions.logic import all_of
from tieout.parameters import parse_date, parse_flag, parse_integer
from tieout.plans.forms import SUBMISSION_KEY
from tieout.plans.forms.backfill import InjectedFailure
from tieout.plans.forms.batches import PROCESS_NAME
from tieout.plans.forms.load import FormLoad, create_load_on_copy
from tieout.plans.forms.run_log import FAILED, RUNNING, SUCCESSFUL
from tieout.plans.forms.steps import CAST, DELETE, INSERT, StepRecorder
from tieout.sources.tables import Tables, create_small_df

# Default request parameters for the built-in queries.
DEFAULT_REQUEST = {
    "form": "453",
    "cut_date": "2024-09-30",
    "entity_type": "41",
    "entity_code": "7",
    "homologated_type": "1",
    "homologated": "true",
}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Submission:
    """The ``SUBMISSION_KEY`` values that identify one submission."""

    form: str
    cut_date: date
    entity_type: int
    entity_code: int

    @classmethod
    def parse(
        cls,
        form: str,
        cut_date: str,
        entity_type: str,
        entity_code: str,
        homologated_type: str = "",
        homologated: str = "false",
    ) -> Submission:
        """Parse a submission from string parameters.

        If ``homologated`` is true, a non-empty ``homologated_type`` overrides ``entity_type``.
        """
        if not form:
            raise ValueError("the form code is missing")
        filing_type = parse_integer("entity type", entity_type, bits=32)
        if parse_flag("homologation flag", homologated) and homologated_type:
            filing_type = parse_integer("homologated type", homologated_type, bits=32)
        code = parse_integer("entity code", entity_code)
        return cls(form, parse_date("cut date", cut_date), filing_type, code)

    def __str__(self) -> str:
        entity = f"{self.entity_type}/{self.entity_code}"
        return f"form {self.form} of entity {entity} at {self.cut_date}"

    def rows_in(self, form_rows: DataFrame) -> DataFrame:
        """Filter to this submission's rows.

        Plain equality predicates are pushed down to the scan to prune partitions and row groups.
        """
        key_values = zip(SUBMISSION_KEY, astuple(self))
        return form_rows.filter(
            all_of(col(name) == value for name, value in key_values)
        )


def reload_submission(load: FormLoad, **parameters: str) -> str:
    """Reload one submission for a scheduler, given the string parameters of ``Submission.parse``.

    Errors are reported in the JSON response rather than raised. ``state`` indicates success,
    ``logs`` holds the timestamped log lines, and ``steps`` holds each step's start, end or error
    events, so the caller can tell whether a failure occurred after the old facts were deleted.
    """
    steps, succeeded = StepRecorder(), False
    try:
        submission = Submission.parse(**parameters)
        steps.say(f"{RUNNING}: {submission}, run {load.log.run_id}")
        rows = submission.rows_in(load.tables["form_rows"])
        if rows.isEmpty():
            with steps.step(CAST):
                _raise_submission_not_found(submission, rows, load)
        replace(load, steps=steps).run(rows)
        steps.say(f"{SUCCESSFUL}: {submission}")
        succeeded = True
    except Exception as error:
        steps.say(f"{FAILED}: {error}")
    return json.dumps({"state": succeeded, "logs": steps.lines, "steps": steps.events})


def _raise_submission_not_found(
    submission: Submission, rows: DataFrame, load: FormLoad
) -> None:
    error = LookupError(f"there are no rows for {submission}")
    key_ddl = rows.select(*SUBMISSION_KEY).schema.toDDL()
    key_df = create_small_df(rows.sparkSession, [astuple(submission)], key_ddl)
    load.log.record(key_df, FAILED, error)
    raise error


@dataclass(frozen=True)
class FailingLoad(FormLoad):
    """A load that injects a failure at the start of its delete or insert step."""

    failing_step: str | None = None

    def remove_facts(self, delete_keys: DataFrame, locks: ExitStack) -> int:
        if self.failing_step == DELETE:
            raise InjectedFailure("stopped before removing any fact")
        return super().remove_facts(delete_keys, locks)

    def store_facts(
        self, append_fn: Callable[[], None], transmissions: DataFrame
    ) -> None:
        if self.failing_step == INSERT:
            raise InjectedFailure("stopped before storing any fact")
        super().store_facts(append_fn, transmissions)


def simulate_load_failures(load: FormLoad, **parameters: str) -> list[dict]:
    """Return the responses of three reloads: a failed delete, a failed insert and a success."""
    attempts = (
        FailingLoad(**vars(load), failing_step=step) for step in (DELETE, INSERT, None)
    )
    return [
        json.loads(reload_submission(attempt, **parameters)) for attempt in attempts
    ]


def form_load_one(
    spark: SparkSession, data_dir: str, process: str = PROCESS_NAME, **parameters: str
) -> DataFrame:
    """Reload one submission, if it exists, and return the full fact table."""
    load = create_load_on_copy(Tables(spark, data_dir), process=process)
    response = json.loads(reload_submission(load, **(DEFAULT_REQUEST | parameters)))
    if not response["state"]:
        _log.warning("%s", response["logs"][-1])
        if not load.log.entries().filter(col("status") == RUNNING).isEmpty():
            raise RuntimeError(f"the load broke off midway: {response['logs'][-1]}")
    return load.warehouse.facts.read()


def form_load_step_log(
    spark: SparkSession, data_dir: str, **parameters: str
) -> DataFrame:
    """Return the step events a scheduler receives when a reload fails twice and then succeeds."""
    responses = simulate_load_failures(
        create_load_on_copy(Tables(spark, data_dir)), **(DEFAULT_REQUEST | parameters)
    )
    events = (
        (
            call_no,
            seq,
            event["step"],
            event["event"],
            event["n_rows"],
            response["state"],
        )
        for call_no, response in enumerate(responses, 1)
        for seq, event in enumerate(response["steps"], 1)
    )
    schema = (
        "call_no int, seq int, step string, event string, n_rows bigint, state boolean"
    )
    return create_small_df(spark, events, schema)
