"""Reconciliation job: compare extract files with stored target queries and write the results."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from decimal import Decimal

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from tieout.operators.reconcile import TOLERANCE, reconcile
from tieout.parameters import local_now, parse_date, parse_integer
from tieout.plans.extracts.reading import land
from tieout.plans.recon.results import (
    BAD_PARAMETER,
    CODEC,
    NO_CUT_DATE,
    WRITE_ERROR,
    WRITTEN,
    ResultStore,
    RunReport,
)
from tieout.plans.recon.rules import (
    THROUGH_2024,
    ReconciliationTask,
    Period,
    Rule,
    RuleValidationError,
    Target,
    build_reconciliation_tasks,
    plan_query,
    validate_query_execution,
    read_rules,
)
from tieout.session import map_in_parallel
from tieout.sizing import is_small
from tieout.sources.extract_files import ExtractFiles
from tieout.sources.scratch import materialize, scratch_scope, create_work_dir
from tieout.sources.tables import Tables

# Validation dates used by the predefined queries.
EARLY_VALIDATION_DATE = date(2025, 1, 15)
FINAL_VALIDATION_DATE = date(2025, 4, 1)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Reconciliation:
    """A single validation run.

    ``period`` parameterizes the target queries. With ``limit_source`` it also filters the extracts;
    otherwise they are assumed to be filtered to the period already.
    """

    tables: Mapping[str, DataFrame]
    extracts: ExtractFiles
    results: ResultStore
    period: Period
    validation_date: date
    tolerance: Decimal = TOLERANCE
    limit_source: bool = False

    def run_all(self) -> list[RunReport]:
        """Reconcile every rule with each origin that has files for it, and store the reports."""
        rules = read_rules(self.tables["recon_rules"])
        tasks = build_reconciliation_tasks(rules, self.extracts.inventory)
        reports = map_in_parallel(
            lambda task: self._report(rules.get(task.rule_id), task), tasks
        )
        self.results.write_reports(reports, self.validation_date)
        return reports

    def run_one(self, rule_id: int, origin: str) -> RunReport:
        """Reconcile one rule with one origin."""
        rule_filter = col("id_parametro") == rule_id
        rules = read_rules(self.tables["recon_rules"].filter(rule_filter))
        inventory_df = self.extracts.inventory.filter(
            rule_filter & (col("origen") == origin)
        )
        (task,) = build_reconciliation_tasks([rule_id], inventory_df)
        return self._report(rules.get(rule_id), replace(task, origin=origin))

    def _report(self, rule: Rule | None, task: ReconciliationTask) -> RunReport:
        try:
            outcome, detail = self._run(self._lined_up(rule, task), task), ""
        except RuleValidationError as validation_error:
            outcome, detail = validation_error.verdict, str(validation_error)
        except (PySparkException, Py4JJavaError) as error:
            outcome, detail = WRITE_ERROR, str(error)
        report = RunReport(task.rule_id, task.origin, outcome, detail)
        _log.log(logging.INFO if report.succeeded else logging.WARNING, "%s", report)
        return report

    def _lined_up(self, rule: Rule | None, task: ReconciliationTask) -> Target:
        if rule is None:
            raise RuleValidationError("no_rule", "the rule table has no such id")
        query_df = plan_query(
            self.results.folder.spark, rule.filled_query(self.period), self.tables
        )
        target = Target.of(query_df, rule)
        verdict = task.fit(target.width)
        if verdict != "ok":
            raise RuleValidationError(
                verdict, f"the query has {target.width} columns; {task}"
            )
        return target

    def _run(self, target: Target, task: ReconciliationTask) -> str:
        origin, rule_id = task.origin, task.rule_id
        source_df = target.align(self.extracts.read(origin, rule_id, target.width))
        if self.limit_source:
            source_df = source_df.filter(self.period.contains(col("fecha_corte")))
        try:
            with scratch_scope():
                # Both sides are read again after hot key detection. Materialize large ones to
                # avoid parsing the files or running the query twice.
                sides = [
                    df if is_small(df) else materialize(df, CODEC)
                    for df in (source_df, target.rows)
                ]
                if all(side.dropna(subset="fecha_corte").isEmpty() for side in sides):
                    return NO_CUT_DATE
                reconciled_df = reconcile(
                    *sides, replace(target.comparison, tolerance=self.tolerance)
                )
                is_full_source = not self.limit_source
                self.results.write(
                    reconciled_df, origin, rule_id, self.validation_date, is_full_source
                )
        except (PySparkException, Py4JJavaError):
            # Check whether the query caused the error. Only failed runs incur this extra execution.
            validate_query_execution(target.rows)
            raise
        return WRITTEN


def run_scheduled(
    tables: Mapping[str, DataFrame],
    results: ResultStore,
    *,
    rule_id: str,
    origin: str,
    cut_date: str,
    operator: str,
    validation_date: str = "",
    extracts: ExtractFiles | None = None,
    tolerance: Decimal = TOLERANCE,
) -> RunReport:
    """Scheduler entry point: reconcile one rule and origin from string parameters.

    Parameters are validated before any data is read. The validation date defaults to today in
    Bogota, and the extracts to those in the ``extract_records`` table. A failed run writes nothing.
    """
    try:
        parsed_rule_id = parse_integer("rule id", rule_id)
        period = Period(operator, parse_date("cut date", cut_date))
        run_date = parse_date(
            "validation date", validation_date or local_now().date().isoformat()
        )
    except ValueError as error:
        _log.warning("%s", error)
        return RunReport(None, origin, BAD_PARAMETER, str(error))
    if extracts is None:
        extract_filter = (col("id_parametro") == parsed_rule_id) & (
            col("origen") == origin
        )
        extracts = land(tables["extract_records"].filter(extract_filter))
    run = Reconciliation(
        tables, extracts, results, period, run_date, tolerance, limit_source=True
    )
    return run.run_one(parsed_rule_id, origin)


def raise_write_errors(*reports: RunReport) -> None:
    """Raise if a write failed, since the results are incomplete. Invalid rules are only reported."""
    failed_reports = [report for report in reports if report.outcome == WRITE_ERROR]
    if failed_reports:
        raise RuntimeError(f"results could not be written: {failed_reports}")


def recon_run(
    spark: SparkSession, data_dir: str, validation_date: date = FINAL_VALIDATION_DATE
) -> DataFrame:
    """Reconcile every rule's extract against its target query and return the stored results."""
    return _run_all_rules(Tables(spark, data_dir), validation_date).read()


def recon_run_report(
    spark: SparkSession, data_dir: str, validation_date: date = FINAL_VALIDATION_DATE
) -> DataFrame:
    """Run a full reconciliation and return its scorecard: each rule's outcome and label counts."""
    return _run_all_rules(Tables(spark, data_dir), validation_date).scorecard()


def recon_run_one_rule(
    spark: SparkSession, data_dir: str, **parameters: str
) -> DataFrame:
    """Run one rule (the first by default) and return its stored results, or no rows on failure."""
    results = _create_result_store(spark)
    _run_first_rule(Tables(spark, data_dir), results, **parameters)
    return results.read()


def recon_rerun_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts per partition after two full runs on early data and a rerun with late data."""
    tables = Tables(spark, data_dir)
    results = _create_result_store(spark)
    early_df = tables["extract_records"].filter(
        to_date("extraido_en") < EARLY_VALIDATION_DATE
    )
    first_run = Reconciliation(
        tables, land(early_df), results, THROUGH_2024, EARLY_VALIDATION_DATE
    )
    for run in (first_run, replace(first_run, validation_date=FINAL_VALIDATION_DATE)):
        raise_write_errors(*run.run_all())
    _run_first_rule(tables, results)
    return results.partition_counts()


def _create_result_store(spark: SparkSession) -> ResultStore:
    return ResultStore(create_work_dir(spark, "reconciliation"))


def _run_all_rules(tables: Tables, validation_date: date) -> ResultStore:
    records_df = tables["extract_records"]
    results = _create_result_store(records_df.sparkSession)
    run = Reconciliation(
        tables, land(records_df), results, THROUGH_2024, validation_date
    )
    raise_write_errors(*run.run_all())
    return results


def _run_first_rule(tables: Tables, results: ResultStore, **parameters: str) -> None:
    defaults = {
        "rule_id": str(tables["recon_rules"].agg(F.min("id_parametro")).first()[0]),
        "origin": "teradata",
        "cut_date": "2024-07-31",
        "operator": ">=",
        "validation_date": FINAL_VALIDATION_DATE.isoformat(),
    }
    raise_write_errors(run_scheduled(tables, results, **(defaults | parameters)))
