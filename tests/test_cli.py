"""End-to-end tests for the CLI commands, from arguments to JSON output."""

import json

import pytest
from pyspark.sql.functions import day

from tests.made_up import (
    FEB,
    JAN,
    extract_records,
    make_form_row,
    form_rows,
    make_form_tables,
    make_df,
    write_data_dir,
)
from tests.support import assert_same_rows, run_reference_sql
from tieout.cli import main
from tieout.operators.reconcile import CORRECT, INCONSISTENT
from tieout.plans.forms.warehouse import Warehouse
from tieout.plans.recon.results import ResultStore
from tieout.sources.schemas import RECON_RULES


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        exit_code = main(command.split())
        result = json.loads(capsys.readouterr().out.splitlines()[-1])
        assert exit_code == (0 if result["state"] else 1)
        return result

    return run_command


def test_reconciles_files_against_catalog_tables(spark, run, tmp_path):
    spark.sql("CREATE DATABASE ledger")
    rule = (1, "SELECT TIE_FECHA, SALDO FROM totals", "", "", "saldo")
    make_df(spark, RECON_RULES, rule).write.saveAsTable("ledger.recon_rules")
    make_df(spark, "TIE_FECHA date, SALDO int", (JAN, 5)).write.saveAsTable(
        "ledger.totals"
    )
    partition_dir = tmp_path / "files" / "origen=oracle" / "id_parametro=1"
    partition_dir.mkdir(parents=True)
    (partition_dir / "january.csv").write_text("day,total\n2024-01-31,5.4\n")
    common_args = (
        f"--database ledger --extracts {tmp_path}/files --results {tmp_path}/results"
        " --cut-date 2024-01-31 --catalog-prefix ledger.labels_"
    )
    rule_command = (
        f"reconcile-rule {common_args} --validation-date 2025-01-02 --origin oracle"
    )
    assert run(f"reconcile-all {common_args} --validation-date 2025-01-01")["state"]
    assert run(f"{rule_command} --rule 1 --tolerance 1")["state"]
    stored_df = spark.table("ledger.labels_oracle").select(
        day("fecha_validacion"), "estado"
    )
    assert_same_rows(stored_df, [(1, INCONSISTENT), (2, CORRECT)])
    failed_result = run(f"{rule_command} --rule 2")
    assert (failed_result["state"], failed_result["runs"][0]["outcome"]) == (
        False,
        "no_rule",
    )


def test_warehouse_lifecycle(spark, run, folder):
    data_dir = write_data_dir(
        make_form_tables(spark, make_form_row(), make_form_row(entity=8)),
        folder / "data",
    )
    common_args = f"--data {data_dir} --warehouse {folder.path}/warehouse"
    form_rows(spark, make_form_row(day=FEB)).write.parquet(f"{folder.path}/inbox/first")

    assert "no warehouse" in run(f"load-forms {common_args}")["error"]
    expected_fact_counts = {
        "create-warehouse": 0,
        "load-submission --form 453 --cut-date 2024-01-31 --entity-type 1 --entity-code 7": 2,
        "load-forms": 4,
        f"follow-forms --inbox {folder.path}/inbox --value-columns 12": 6,
        "repair-facts --batch-id 900": 6,
    }
    for command, n_facts in expected_fact_counts.items():
        assert run(f"{command} {common_args}")["state"]
        assert Warehouse.open(folder / "warehouse").facts.read().count() == n_facts


def test_downstream_commands_read_loaded_facts(spark, run, folder):
    query = "SELECT max(fcsc_fecha_balance) tie_fecha, sum(fcsc_columna_valor) s FROM form_facts"
    tables = make_form_tables(spark, make_form_row(), make_form_row(entity=8)) | {
        "recon_rules": make_df(spark, RECON_RULES, (1, query, "", "", "s")),
        "extract_records": extract_records(
            spark, {("oracle", 1, "f"): ["day,sum", f"{JAN},201"]}
        ),
    }
    common_args = f"--data {write_data_dir(tables, folder / 'data')} --warehouse {folder.path}/warehouse"
    validate_command = (
        f"validate-warehouse {common_args} --reports {folder.path}/reports"
    )

    assert run(f"create-warehouse {common_args} --entity-buckets 2")["state"]
    assert run(validate_command) == {"state": False, "pending": 2}
    assert run(f"load-forms {common_args}")["state"]
    assert run(validate_command) == {"state": True, "pending": 0}
    assert run(
        f"reconcile-all {common_args} --results {folder.path}/results --cut-date {JAN}"
    )["state"]
    assert_same_rows(
        ResultStore(folder / "results").read().select("estado"), [(CORRECT,)]
    )
    assert (
        run(f"query form_pending_loads {common_args} --out {folder.path}/queue")["rows"]
        == 2
    )
    assert {
        row.state for row in spark.read.parquet(f"{folder.path}/queue").collect()
    } == {"loaded"}


def test_query_writes_output_but_never_overwrites(run, tiny_data, tmp_path):
    command = f"query batch_lineage --data {tiny_data} --out {tmp_path}/out"
    assert run(command) == {
        "state": True,
        "rows": run_reference_sql("batch_lineage", tiny_data).num_rows,
    }
    assert run(command)["state"] is False
