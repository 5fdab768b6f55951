"""Reconciliation rules: validate stored target queries and align extracts to them by position."""

from __future__ import annotations

import itertools
import logging
import operator
import re
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import ArrayType, DateType, StructField

from tieout.functions.values import (
    AMOUNT_TYPE,
    amount,
    date_text,
    parse_as,
    text_amount,
)
from tieout.operators.reconcile import Comparison
from tieout.session import map_in_parallel
from tieout.sources.extract_records import (
    field_at,
    build_file_inventory,
    build_folder_inventory,
)
from tieout.sources.scratch import materialize
from tieout.sources.tables import Tables, create_small_df

# Column names that identify the cut date in a target query.
CUT_DATE_NAMES = ("TIE_FECHA", "FECHA_CORTE")

OPERATORS = {
    "=": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}

# SQLSTATE classes that indicate a query or data error rather than a cluster failure.
_QUERY_ERROR_SQLSTATE_CLASSES = ("0A", "21", "22", "42", "P0")
# Plan nodes that allow arbitrary code execution, even from a SELECT.
_CODE_EXECUTION_PATTERN = re.compile(
    r'"class":"[\w.]+\.(?:ScriptTransformation|CallMethodViaReflection)"'
)

_log = logging.getLogger(__name__)


class RuleValidationError(Exception):
    """Raised when a rule can't be reconciled.

    ``verdict`` is the reason: ``no_rule``, ``bad_query``, ``no_date``, ``no_extract`` or ``width``.
    """

    def __init__(self, verdict: str, detail: str):
        super().__init__(f"{verdict}: {detail}")
        self.verdict = verdict


@dataclass(frozen=True)
class Period:
    """A run's cut date filter, defined by a comparison operator and a date."""

    operator: str
    cut_date: date

    def __post_init__(self):
        if self.operator not in OPERATORS:
            raise ValueError(
                f"the operator is one of {' '.join(OPERATORS)}, not {self.operator!r}"
            )

    def contains(self, date_col: Column) -> Column:
        return OPERATORS[self.operator](date_col, lit(self.cut_date))


THROUGH_2024 = Period("<=", date(2024, 12, 31))


@dataclass(frozen=True)
class Rule:
    """A row of the rule table."""

    id: int
    query: str
    forms: str
    report: str
    measures: str

    def names_measure(self, column: str) -> bool:
        """Return whether the column is in the rule's comma-separated measures, ignoring case."""
        return column.upper() in self.measures.upper().split(",")

    def filled_query(self, period: Period) -> str:
        """Return the query with its placeholders substituted."""
        substitutions = {
            "{formatos}": self.forms,
            "{informe}": self.report,
            "{fecha_corte}": period.cut_date.isoformat(),
            "{operador}": period.operator,
        }
        return re.sub(
            r"\{\w+\}", lambda match: substitutions.get(match[0], match[0]), self.query
        )


@dataclass(frozen=True)
class ReconciliationTask:
    """A rule and origin to reconcile, with the statistics of their extract folder."""

    rule_id: int
    origin: str | None = None
    n_files: int = 0
    n_records: int = 0
    min_width: int | None = None
    max_width: int | None = None

    def fit(self, width: int) -> str:
        """Return 'ok' if the extract matches the target's column count, else the failure reason."""
        if not self.n_records:
            return "no_extract"
        return "ok" if {self.min_width, self.max_width} <= {None, width} else "width"


@dataclass(frozen=True)
class Target:
    """A rule's warehouse side, with columns ``fecha_corte`` and ``valor1`` to ``valorN``."""

    rows: DataFrame
    comparison: Comparison

    @classmethod
    def of(cls, query_df: DataFrame, rule: Rule) -> Target:
        """Build a target, matching the cut date and measures by name. Other columns are keys."""
        date_flags = [name.upper() in CUT_DATE_NAMES for name in query_df.columns]
        if sum(date_flags) != 1:
            raise RuleValidationError(
                "no_date", f"exactly one column must be named as in {CUT_DATE_NAMES}"
            )
        value_names = (f"valor{n}" for n in itertools.count(1))
        renamed_df = query_df.toDF(
            *("fecha_corte" if is_date else next(value_names) for is_date in date_flags)
        )
        original_names = dict(zip(renamed_df.columns, query_df.columns))
        del original_names["fecha_corte"]

        measures = tuple(
            name for name in original_names if rule.names_measure(original_names[name])
        )
        keys = tuple(name for name in original_names if name not in measures)
        casts = {
            name: amount(col(name), renamed_df.schema[name].dataType)
            for name in measures
        }
        if renamed_df.schema["fecha_corte"].dataType != DateType():
            casts["fecha_corte"] = date_text(col("fecha_corte").cast("string"))
        target_df = renamed_df.withColumns(casts).select("fecha_corte", *original_names)
        return cls(target_df, Comparison(keys, measures))

    @property
    def width(self) -> int:
        return 1 + len(self.comparison.values)

    def align(self, extract_df: DataFrame) -> DataFrame:
        """Cast and rename an extract's string fields to the target schema, by position."""

        def cast_field(raw_col: Column, field: StructField) -> Column:
            is_measure = field.name in self.comparison.measures
            value = (
                text_amount(raw_col)
                if is_measure
                else parse_as(raw_col, field.dataType)
            )
            return value.alias(field.name)

        fields = enumerate(self.rows.schema, start=1)
        return extract_df.select(
            *(cast_field(field_at(n), field) for n, field in fields)
        )


def read_rules(rules_df: DataFrame) -> dict[int, Rule]:
    """Collect the rules by id. This is a small config table, and each row needs its own plan."""
    columns = ("id_parametro", "query_azure", "formatos", "informe", "alias_comparar")
    return {
        row.id_parametro: Rule(*row)
        for row in sorted(rules_df.select(*columns).collect())
    }


def plan_query(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Plan a query without executing it, rejecting anything that could modify data.

    The SQL is wrapped in a subquery, where Spark's grammar accepts only queries. The given tables
    are bound as CTEs, so no temp views remain in the session; other names resolve in the catalog.
    """
    tokens = set(re.findall(r"\w+", query.lower()))
    referenced_tables = {
        name: tables[name] for name in tables if name.lower() in tokens
    }
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{{name}}})" for name in referenced_tables
    )
    body = query.rstrip("; \t\r\n")
    if referenced_tables:
        ctes = f"WITH {ctes}"
        body = body.replace("{", "{{").replace("}", "}}")
    with _translate_query_errors():
        query_df = spark.sql(f"{ctes} SELECT * FROM (\n{body}\n)", **referenced_tables)
    if _CODE_EXECUTION_PATTERN.search(
        query_df._jdf.queryExecution().analyzed().toJSON()
    ):
        raise RuleValidationError(
            "bad_query", "a target query may not call scripts or Java methods"
        )
    return query_df


def validate_query_execution(query_df: DataFrame) -> None:
    """Execute a query against the noop sink to surface data-dependent errors."""
    with _translate_query_errors():
        query_df.write.format("noop").mode("overwrite").save()


def _materialize_query(query_df: DataFrame) -> DataFrame:
    """Materialize a query using positional column names, as it may have duplicate names."""
    positional_df = query_df.toDF(*(f"column{n}" for n in range(len(query_df.columns))))
    with _translate_query_errors():
        return materialize(positional_df).toDF(*query_df.columns)


@contextmanager
def _translate_query_errors() -> Iterator[None]:
    try:
        yield
    except PySparkException as error:
        sql_state = error.getSqlState() or ""
        if isinstance(error, AnalysisException) or sql_state.startswith(
            _QUERY_ERROR_SQLSTATE_CLASSES
        ):
            raise RuleValidationError(
                "bad_query", str(error).strip().splitlines()[0]
            ) from error
        raise


def validate_rule_queries(
    rules: Mapping[int, Rule],
    tables: Mapping[str, DataFrame],
    period: Period,
    keep: bool = True,
) -> dict[int, DataFrame | RuleValidationError]:
    """Run each rule's query and return its result or error, so a bad rule never blocks the others.

    With ``keep``, results are materialized so that reading them doesn't rerun the query.
    """
    spark = tables["recon_rules"].sparkSession

    def validate_rule(rule: Rule) -> DataFrame | RuleValidationError:
        try:
            query_df = plan_query(spark, rule.filled_query(period), tables)
            if keep:
                return _materialize_query(query_df)
            validate_query_execution(query_df)
            return query_df
        except RuleValidationError as error:
            _log.warning("rule %s is refused: %s", rule.id, error)
            return error

    return dict(zip(rules, map_in_parallel(validate_rule, rules.values())))


def build_validated_targets(
    tables: Mapping[str, DataFrame], period: Period, keep: bool = True
) -> dict[int, Target | RuleValidationError]:
    """Run ``validate_rule_queries`` on all rules and convert each valid result to a ``Target``."""
    rules = read_rules(tables["recon_rules"])

    def build_target(
        rule: Rule, result: DataFrame | RuleValidationError
    ) -> Target | RuleValidationError:
        try:
            return Target.of(result, rule) if isinstance(result, DataFrame) else result
        except RuleValidationError as error:
            return error

    results = validate_rule_queries(rules, tables, period, keep)
    return {
        rule_id: build_target(rules[rule_id], result)
        for rule_id, result in results.items()
    }


def build_reconciliation_tasks(
    rule_ids: Collection[int], inventory_df: DataFrame
) -> list[ReconciliationTask]:
    """Build a task per origin and rule in the file inventory, then one per rule with no files."""
    folders = sorted(build_folder_inventory(inventory_df).collect())
    tasks = [
        ReconciliationTask(folder.id_parametro, folder.origen, *folder[2:])
        for folder in folders
    ]
    ids_without_files = sorted(set(rule_ids) - {task.rule_id for task in tasks})
    return tasks + [ReconciliationTask(rule_id) for rule_id in ids_without_files]


def check_rules(
    tables: Mapping[str, DataFrame], inventory_df: DataFrame, period: Period
) -> DataFrame:
    """Report, per rule and origin, whether the target query and extract files are compatible."""
    targets = build_validated_targets(tables, period, keep=False)

    def check_task(task: ReconciliationTask) -> tuple:
        target = targets.get(task.rule_id)
        if not isinstance(target, Target):
            return target.verdict if target else "no_rule", None, None
        comparison = target.comparison
        return task.fit(target.width), len(comparison.keys), len(comparison.measures)

    return create_small_df(
        inventory_df.sparkSession,
        [
            (task.rule_id, task.origin, *check_task(task), task.n_files, task.n_records)
            for task in build_reconciliation_tasks(targets, inventory_df)
        ],
        "id_parametro bigint, origen string, verdict string, n_keys int, n_measures int,"
        " n_files bigint, n_records bigint",
    )


def union_rule_targets(tables: Mapping[str, DataFrame], period: Period) -> DataFrame:
    """Union all valid rules' targets in one schema: cut date, string keys and decimal measures."""

    def to_common_schema(rule_id: int, target: Target) -> DataFrame:
        keys = (col(key).cast("string") for key in target.comparison.keys)
        return target.rows.select(
            lit(rule_id).cast("bigint"),
            "fecha_corte",
            array(*keys).cast("array<string>"),
            array(*target.comparison.measures).cast(ArrayType(AMOUNT_TYPE)),
        )

    empty_df = create_small_df(
        tables["recon_rules"].sparkSession,
        [],
        "id_parametro bigint, fecha_corte_az date, key_values array<string>,"
        " measures array<decimal(29,2)>",
    )
    targets = build_validated_targets(tables, period).items()
    valid_dfs = (
        to_common_schema(rule_id, target)
        for rule_id, target in targets
        if isinstance(target, Target)
    )
    return reduce(DataFrame.union, valid_dfs, empty_df)


def recon_rule_check(
    spark: SparkSession, data_dir: str, period: Period = THROUGH_2024
) -> DataFrame:
    """Check before a run that each rule's target query is compatible with its extract files."""
    tables = Tables(spark, data_dir)
    return check_rules(tables, build_file_inventory(tables["extract_records"]), period)


def recon_target_query(
    spark: SparkSession, data_dir: str, period: Period = THROUGH_2024
) -> DataFrame:
    """Return the results of the rule table's queries, split into cut date, keys and measures."""
    return union_rule_targets(Tables(spark, data_dir), period)
