"""Telling a load's caller, step by step, how far the load has got."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tieout.parameters import local_now

# A load's steps, in their order.
CAST = "cast"
BATCH = "batch"
DELETE = "delete"
INSERT = "insert"

_MAX_LOGGED_VALUES = 20

_log = logging.getLogger(__name__)


class Step:
    """What a running step can tell of itself: as functions, since finding out costs jobs."""

    def note(self, describe: Callable[[], str]) -> None:
        """Offer a further log line."""

    def count(self, measure: Callable[[], int]) -> None:
        """Offer the step's number of rows."""

    def count_growth(self, measure: Callable[[], int]) -> None:
        """Offer the step's number of rows as the growth of something from now to its end."""


class StepLogger:
    """Logs the start and the end of each step, and asks for no details."""

    @contextmanager
    def step(self, name: str) -> Iterator[Step]:
        """The block is the named step."""
        _log.info("%s: start", name)
        yield Step()
        _log.info("%s: end", name)


class StepRecorder(StepLogger, Step):
    """Keeps time-stamped ``lines`` with all details, and the ``events`` (step, event, n_rows)."""

    def __init__(self):
        self.lines: list[str] = []
        self.events: list[dict] = []
        self._measure: Callable[[], int] = int

    def say(self, message: str) -> None:
        """Add a log line."""
        _log.info("%s", message)
        self.lines.append(f"{local_now():%d/%m/%Y %H:%M:%S} - {message}")

    @contextmanager
    def step(self, name: str) -> Iterator[Step]:
        self._record(name, "start")
        try:
            yield self
            n_rows = self._measure()
        except Exception as error:
            self._record(name, "error", detail=f", {error}")
            raise
        self._record(name, "end", n_rows, f", {n_rows} rows")

    def note(self, describe: Callable[[], str]) -> None:
        self.say(f"{self.events[-1]['step']}: {describe()}")

    def count(self, measure: Callable[[], int]) -> None:
        self._measure = measure

    def count_growth(self, measure: Callable[[], int]) -> None:
        before = measure()
        self._measure = lambda: measure() - before

    def _record(
        self, step: str, event: str, n_rows: int | None = None, detail: str = ""
    ) -> None:
        self.events.append({"step": step, "event": event, "n_rows": n_rows})
        self.say(f"{step}: {event}{detail}")


def format_distinct_values(rows: DataFrame, column: str) -> str:
    """A column's distinct values for a log line, which says so if there are more than it shows."""
    values = rows.select(column).distinct().orderBy(column).take(_MAX_LOGGED_VALUES + 1)
    shown = ", ".join(str(value) for (value,) in values[:_MAX_LOGGED_VALUES])
    return f"{shown} and more" if len(values) > _MAX_LOGGED_VALUES else shown
