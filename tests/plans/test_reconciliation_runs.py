"""Tests for rule-driven reconciliation: output rows, validation errors and stored results."""

import re
from collections import Counter, defaultdict
from datetime import date
from functools import partial
from itertools import chain

import pyarrow.parquet as pq
import pytest

from tests.by_hand import (
    as_amount,
    as_date,
    as_whole,
    build_labelled_pairs,
    split_csv_fields,
)
from tests.made_up import FEB, JAN, extract_records, make_df, write_data_dir
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    list_parquet_files,
    connect_duckdb,
    fetch_sql_records,
    collect_sorted_rows,
)
from tieout.operators.reconcile import CORRECT, INCONSISTENT, LABELS, SURPLUS
from tieout.parameters import local_now
from tieout.plans.extracts.reading import land
from tieout.plans.recon.column_mapping import recon_column_mapping
from tieout.plans.recon.results import (
    BAD_PARAMETER,
    NO_CUT_DATE,
    PARTITION_COLUMNS,
    WRITE_ERROR,
    WRITTEN,
    ResultStore,
)
from tieout.plans.recon.rules import (
    CUT_DATE_NAMES,
    THROUGH_2024,
    Period,
    RuleValidationError,
    plan_query,
    recon_rule_check,
    recon_target_query,
)
from tieout.plans.recon.runs import (
    EARLY_VALIDATION_DATE,
    FINAL_VALIDATION_DATE,
    Reconciliation,
    raise_write_errors,
    recon_rerun_overwrite,
    recon_run,
    recon_run_one_rule,
    recon_run_report,
    run_scheduled,
)
from tieout.plans.validation import warehouse_load_and_validate
from tieout.sizing import SMALL_INPUT_BYTES
from tieout.sources.schemas import TABLE_SCHEMAS, RECON_RULES

QUERY = "SELECT saldo, tie_fecha, entidad FROM sums WHERE tie_fecha {operador} DATE '{fecha_corte}'"
SUMS_SCHEMA = "tie_fecha date, entidad string, saldo double"
EXTRACT_LINES = ["day,total,name", "2024-01-31,1.05,Sur", "2024-02-29,9,Sur"]
DEFAULT_PARAMS = {
    "rule_id": "1",
    "origin": "oracle",
    "cut_date": "2024-01-31",
    "operator": ">=",
}
PARSERS_BY_TYPE = {
    "date32[day]": as_date,
    "string": lambda text: text,
    "int32": partial(as_whole, bits=32),
    "int64": as_whole,
}


def compute_expected_targets(data_dir, period):
    """Map each valid rule to its target rows (cut date first), column types and measure indices."""
    targets = {}
    for rule in fetch_sql_records("FROM recon_rules", data_dir):
        params = {
            "fecha_corte": period.cut_date,
            "operador": period.operator,
            **vars(rule),
        }
        # DuckDB rounds a double by its binary value, whereas Spark uses its shortest string form.
        query = re.sub(
            r"CAST\((\S+) AS", r"CAST(\1::VARCHAR AS", rule.query_azure.format(**params)
        )
        table = connect_duckdb(data_dir).sql(query).to_arrow_table()
        date_cols = [
            name for name in table.column_names if name.upper() in CUT_DATE_NAMES
        ]
        if len(date_cols) == 1:
            table = table.select(
                sorted(table.column_names, key=lambda name: name not in date_cols)
            )
            measure_names = rule.alias_comparar.lower().split(",")
            measure_indices = [
                i
                for i, name in enumerate(table.column_names)
                if name.lower() in measure_names
            ]
            rows = [
                tuple(
                    as_amount(value) if i in measure_indices else value
                    for i, value in enumerate(row)
                )
                for row in collect_sorted_rows(table)
            ]
            targets[rule.id_parametro] = (
                rows,
                list(map(str, table.schema.types)),
                measure_indices,
            )
    return targets


def compute_expected_run(
    data_dir,
    validation_date,
    period=THROUGH_2024,
    records="true",
    date_filter=lambda cut_date: True,
):
    """Return the rows a run should store for extracts matching the SQL predicate ``records``."""
    grouped_records, expected = defaultdict(list), []
    for record in fetch_sql_records(
        f"FROM extract_records WHERE csv_text > '' AND {records}", data_dir
    ):
        grouped_records[record.origen, record.id_parametro].append(record)
    targets = compute_expected_targets(data_dir, period)
    for (origin, rule_id), lines in grouped_records.items():
        target_rows, types, measure_indices = targets.get(rule_id, ([], [], []))
        headers = {line.file_name: line.csv_text for line in lines if line.line_no == 0}
        if {header.count(",") + 1 for header in headers.values()} != {len(types)}:
            continue
        parsers = [
            as_amount if i in measure_indices else PARSERS_BY_TYPE[dtype]
            for i, dtype in enumerate(types)
        ]
        csv_lines = (
            line.csv_text
            for line in lines
            if line.line_no and line.file_name in headers
        )
        raw_rows = (split_csv_fields(text, len(types)) for text in csv_lines)
        source_rows = [
            tuple(parse(text) for parse, text in zip(parsers, fields))
            for fields in raw_rows
        ]
        labelled_pairs = build_labelled_pairs(
            [row for row in source_rows if date_filter(row[0])],
            target_rows,
            measure_indices,
        )
        expected += [
            (origin, rule_id, validation_date, *to_stored_row(*pair))
            for pair in labelled_pairs
        ]
    return [row for row in expected if row[3] is not None]


def to_stored_row(source_row, target_row, label):
    _, *values = (
        "" if value is None else str(value)
        for value in chain(*zip(source_row, target_row))
    )
    if label == SURPLUS:
        values[3] = values[4]
    return source_row[0] or target_row[0], *values, *[None] * (11 - len(values)), label


def compute_expected_first_rule(data_dir):
    start_date = date(2024, 7, 31)
    predicate = "id_parametro = 1 AND origen = 'teradata'"
    period = Period(">=", start_date)
    return compute_expected_run(
        data_dir,
        FINAL_VALIDATION_DATE,
        period,
        predicate,
        lambda d: d and d >= start_date,
    )


def make_test_tables(spark, queries, extracts):
    rules = [
        (rule_id, query, "453", "CARTERA", "Saldo,absent")
        for rule_id, query in enumerate(queries, 1)
    ]
    return {
        "recon_rules": make_df(spark, RECON_RULES, *rules),
        "sums": make_df(spark, SUMS_SCHEMA, (JAN, "Sur", 1.0), (FEB, "Sur", 2.0)),
        "extract_records": extract_records(
            spark, {("oracle", rule_id, "f"): extracts[rule_id] for rule_id in extracts}
        ),
    }


def test_full_run_matches_reference(spark, tiny_data):
    assert_same_rows(
        recon_run(spark, tiny_data),
        compute_expected_run(tiny_data, FINAL_VALIDATION_DATE),
    )


def test_rules_query_loaded_warehouse_facts(spark, tiny_data, tmp_path):
    pq.write_table(
        run_reference_sql("facts_after_load", tiny_data),
        tmp_path / "form_facts.parquet",
    )
    for name in TABLE_SCHEMAS.keys() - {"form_facts"}:
        (tmp_path / f"{name}.parquet").symlink_to(f"{tiny_data}/{name}.parquet")
    expected = compute_expected_run(str(tmp_path), FINAL_VALIDATION_DATE)
    assert collect_sorted_rows(expected) != collect_sorted_rows(
        compute_expected_run(tiny_data, FINAL_VALIDATION_DATE)
    )
    assert_same_rows(warehouse_load_and_validate(spark, tiny_data), expected)


def test_single_rule_run_matches_reference(spark, tiny_data):
    assert_same_rows(
        recon_run_one_rule(spark, tiny_data), compute_expected_first_rule(tiny_data)
    )


def test_reruns_overwrite_only_their_partitions(spark, tiny_data):
    early_filter = f"extraido_en < DATE '{EARLY_VALIDATION_DATE}'"
    runs = [
        compute_expected_run(tiny_data, d, records=early_filter)
        for d in (EARLY_VALIDATION_DATE, FINAL_VALIDATION_DATE)
    ]
    partition_counts = {}
    for run in [*runs, compute_expected_first_rule(tiny_data)]:
        run_counts = defaultdict(Counter)
        for origin, rule_id, validation_date, cut_date, *_, label in run:
            run_counts[origin, validation_date, cut_date, rule_id][label] += 1
        partition_counts |= run_counts
    expected = [
        (*key, counts.total(), *(counts[label] for label in LABELS))
        for key, counts in partition_counts.items()
    ]
    assert_same_rows(recon_rerun_overwrite(spark, tiny_data), expected)


def test_target_queries_match_reference(spark, tiny_data):
    expected = []
    for rule_id, (rows, _, measure_indices) in compute_expected_targets(
        tiny_data, THROUGH_2024
    ).items():
        for row in rows:
            keys = [
                value for i, value in enumerate(row) if i and i not in measure_indices
            ]
            key_strings = [None if key is None else str(key) for key in keys]
            expected.append(
                (rule_id, row[0], key_strings, [row[i] for i in measure_indices])
            )
    assert_same_rows(recon_target_query(spark, tiny_data), expected)


def test_each_rule_gets_a_status_and_failures_are_isolated(spark, folder):
    invalid_cast_query = "SELECT int(entidad) AS saldo, tie_fecha, entidad FROM sums"
    queries = [
        QUERY,
        "SELECT FROM",
        invalid_cast_query,
        "SELECT saldo FROM sums",
        QUERY,
        QUERY,
    ]
    extracts = dict.fromkeys([1, 2, 3, 4, 7], EXTRACT_LINES) | {
        5: ["day,total", "2024-01-31,1"]
    }
    extracts[1] = [*EXTRACT_LINES, "undated,1,Sur"]
    data_dir = write_data_dir(make_test_tables(spark, queries, extracts), folder)
    expected_checks = [
        (1, "oracle", "ok", 1, 1, 1, 3),
        (2, "oracle", "bad_query", None, None, 1, 2),
        (3, "oracle", "bad_query", None, None, 1, 2),
        (4, "oracle", "no_date", None, None, 1, 2),
        (5, "oracle", "width", 1, 1, 1, 1),
        (6, None, "no_extract", 1, 1, 0, 0),
        (7, "oracle", "no_rule", None, None, 1, 2),
    ]
    assert_same_rows(recon_rule_check(spark, data_dir), expected_checks)
    expected_reports = [
        (1, "oracle", WRITTEN, 1, 1, 0, 0, 1),
        *(row[:3] + (0,) * 5 for row in expected_checks[1:]),
    ]
    assert_same_rows(
        recon_run_report(spark, data_dir).drop("fecha_validacion"), expected_reports
    )


# Synthetic examples of malicious rule queries.
@pytest.mark.parametrize(
    "text",
    [
        "DROP TABLE guarded",
        "INSERT INTO guarded SELECT 2",
        "WITH two AS (SELECT 2) INSERT INTO guarded SELECT * FROM two",
        "FROM guarded INSERT OVERWRITE guarded SELECT 2",
        "SELECT 1) ; DROP TABLE guarded; SELECT (1",
        "EXECUTE IMMEDIATE 'DROP TABLE guarded'",
        "SELECT java_method('java.lang.System', 'gc')",
        "SELECT " + "1, " * 200 + "java_method('java.lang.System', 'gc')",
        "SELECT IDENTIFIER('ref' || 'lect')('java.lang.System', 'gc') AS x",
        "SELECT 1 WHERE EXISTS (SELECT try_reflect('java.lang.System', 'gc'))",
        "SELECT TRANSFORM(id) USING 'true' FROM guarded",
    ],
    ids=lambda text: text[:30],
)
def test_rejects_queries_that_could_modify_data(spark, text):
    spark.range(1).write.saveAsTable("guarded", mode="ignore")
    with pytest.raises(RuleValidationError, match="bad_query"):
        plan_query(spark, text, {})
    assert spark.table("guarded").collect() == [(0,)]


@pytest.mark.parametrize(
    "wrong",
    [{"operator": "<>"}, {"cut_date": "31/01/2024"}, {"rule_id": "1 OR 1=1"}],
    ids=str,
)
def test_validates_parameters_before_reading_data(folder, wrong):
    assert (
        run_scheduled({}, ResultStore(folder), **(DEFAULT_PARAMS | wrong)).outcome
        == BAD_PARAMETER
    )
    assert not folder.entries()


@pytest.mark.parametrize(
    ("change", "outcome"),
    [
        ({"rule_id": "2"}, "no_rule"),
        ({"origin": "teradata"}, "no_extract"),
        ({"cut_date": "2030-01-31"}, NO_CUT_DATE),
    ],
)
def test_failed_run_writes_nothing(spark, folder, change, outcome):
    tables = make_test_tables(spark, [QUERY], {1: EXTRACT_LINES})
    report = run_scheduled(tables, ResultStore(folder), **(DEFAULT_PARAMS | change))
    assert (report.outcome, report.succeeded, folder.entries()) == (outcome, False, {})


def test_large_inputs_are_scanned_once(spark, folder, settings):
    settings({SMALL_INPUT_BYTES: 0})
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    tables = make_test_tables(spark, [QUERY], {1: EXTRACT_LINES})
    tables["sums"] = tables["sums"].mapInArrow(count_rows, SUMS_SCHEMA)
    results = ResultStore(folder / "results")
    assert run_scheduled(tables, results, **DEFAULT_PARAMS).outcome == WRITTEN
    assert_same_rows(results.read().select("estado"), [(CORRECT,), (INCONSISTENT,)])
    assert rows_read.value == 2


def test_write_error_is_reported(spark, folder):
    (folder / "tables").write_json("a file where the tables' folder should be")
    report = run_scheduled(
        make_test_tables(spark, [QUERY], {1: EXTRACT_LINES}),
        ResultStore(folder),
        **DEFAULT_PARAMS,
    )
    assert report.outcome == WRITE_ERROR
    with pytest.raises(RuntimeError, match="could not be written"):
        raise_write_errors(report)


def test_rerun_is_idempotent_and_uses_current_date(spark, folder):
    tables = make_test_tables(spark, [QUERY], {1: EXTRACT_LINES})
    results = ResultStore(folder)
    today = local_now().date()
    for _ in range(2):
        assert run_scheduled(tables, results, **DEFAULT_PARAMS).succeeded
    stored_df = results.read().select(*PARTITION_COLUMNS, "estado")
    assert_same_rows(
        stored_df, [(today, JAN, 1, CORRECT), (today, FEB, 1, INCONSISTENT)]
    )


def test_mid_run_failure_preserves_previous_results(spark, folder):
    results = ResultStore(folder)
    run_scheduled(
        make_test_tables(spark, [QUERY], {1: EXTRACT_LINES}), results, **DEFAULT_PARAMS
    )
    files_before = list_parquet_files(folder)
    divide_by_zero_query = f"{QUERY} AND 1 / (saldo - 2) < 0"
    report = run_scheduled(
        make_test_tables(spark, [divide_by_zero_query], {1: EXTRACT_LINES}),
        results,
        **DEFAULT_PARAMS,
    )
    assert (report.outcome, list_parquet_files(folder)) == ("bad_query", files_before)


def test_undated_rows_are_cleared_only_when_a_full_run_finds_none(spark, folder):
    results = ResultStore(folder)
    lines_with_undated = [*EXTRACT_LINES, "undated,1,Sur"]

    def run_and_count_undated(query, lines, **options):
        tables = make_test_tables(spark, [query], {1: lines})
        files = land(tables["extract_records"])
        reconciliation = Reconciliation(
            tables, files, results, THROUGH_2024, FINAL_VALIDATION_DATE, **options
        )
        return (
            reconciliation.run_one(1, "oracle").succeeded,
            results.read_undated().count(),
        )

    assert run_and_count_undated(QUERY, lines_with_undated) == (True, 1)
    assert run_and_count_undated(QUERY, lines_with_undated) == (True, 1)
    assert run_and_count_undated(QUERY, lines_with_undated, limit_source=True) == (
        True,
        1,
    )
    assert run_and_count_undated(f"{QUERY} AND 1 / (saldo - 2) < 0", EXTRACT_LINES) == (
        False,
        1,
    )
    assert run_and_count_undated(QUERY, EXTRACT_LINES) == (True, 0)


def test_mappings_are_proposed_for_swapped_and_extra_fields_only(spark, folder):
    swapped_lines = [
        "name,day,note,total",
        "SUR,2024-01-31,x,1",
        "Sur,2024-02-29,y,2.00",
    ]
    data_dir = write_data_dir(
        make_test_tables(spark, [QUERY] * 2, {1: EXTRACT_LINES, 2: swapped_lines}),
        folder,
    )
    mappings_df = recon_column_mapping(spark, data_dir)
    expected = [
        (2, "name", "entidad", "key"),
        (2, "day", "tie_fecha", "cut_date"),
        (2, "note", None, "key"),
        (2, "total", "saldo", "measure"),
    ]
    assert_same_rows(
        mappings_df.select("id_parametro", "field_name", "column_name", "role"),
        expected,
    )
