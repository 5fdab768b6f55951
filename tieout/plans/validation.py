"""Post-load warehouse validation, using independent commands that share only persisted data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tieout.parameters import local_now
from tieout.plans.extracts.reading import land
from tieout.plans.facts.audits import integrity_audit
from tieout.plans.forms.load import FormLoad
from tieout.plans.forms.load_queue import PENDING_STATES, get_load_states
from tieout.plans.forms.warehouse import Warehouse
from tieout.plans.recon.results import ResultStore
from tieout.plans.recon.rules import THROUGH_2024
from tieout.plans.recon.runs import (
    FINAL_VALIDATION_DATE,
    Reconciliation,
    raise_write_errors,
)
from tieout.session import map_in_parallel, run_in_parallel
from tieout.sources.locations import Location
from tieout.sources.scratch import scratch_scope, create_work_dir
from tieout.sources.stored_table import StoredTable
from tieout.sources.tables import Tables


def validate_loaded(tables: Mapping[str, DataFrame], reports_dir: Location) -> int:
    """Write today's load queue and integrity audit, and return the number of pending submissions.

    The ``load_queue`` and ``integrity_audit`` tables go under ``reports_dir``, partitioned by day.
    """
    today = local_now().date()
    checks = {
        "load_queue": lambda: get_load_states(tables["form_rows"], tables),
        "integrity_audit": lambda: integrity_audit(tables["form_facts"], tables),
    }

    def write_check_results(name: str) -> DataFrame:
        result_df = checks[name]().withColumn("checked_on", lit(today))
        table = StoredTable(reports_dir / name, result_df.schema, ("checked_on",))
        with table.writing([(today,)]):
            table.rewrite([(today,)], result_df)
        return table.read([(today,)])

    with scratch_scope():
        queue_df, _ = map_in_parallel(write_check_results, checks)
    return queue_df.filter(col("state").isin(*PENDING_STATES)).count()


def load_and_validate(
    data_dir: str, warehouse_dir: Location, reports_dir: Location
) -> ResultStore:
    """Load the input forms, then run all rules, the load queue check and the audit on the result.

    Raises if any submission is still new or outdated. Reruns are idempotent.
    """
    spark = warehouse_dir.spark
    results = ResultStore(reports_dir / "reconciliation")
    inputs = Tables(spark, data_dir)
    FormLoad.into(Warehouse.open(warehouse_dir), inputs).run(inputs["form_rows"])

    def read_loaded_tables() -> Tables:
        return Tables(spark, [warehouse_dir.path, data_dir])

    def reconcile_all() -> None:
        extracts = land(inputs["extract_records"])
        run = Reconciliation(
            read_loaded_tables(), extracts, results, THROUGH_2024, FINAL_VALIDATION_DATE
        )
        raise_write_errors(*run.run_all())

    _, n_pending = run_in_parallel(
        reconcile_all, lambda: validate_loaded(read_loaded_tables(), reports_dir)
    )
    if n_pending:
        raise RuntimeError(
            f"{n_pending} submissions are still new or outdated; see {reports_dir.path}"
        )
    return results


def warehouse_load_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the forms into a warehouse and return the results of a full reconciliation against it."""
    inputs = Tables(spark, data_dir)
    work_dir = create_work_dir(spark, "validation")
    Warehouse.create(
        work_dir / "warehouse", inputs["form_facts"], inputs["batch_register"]
    )
    return load_and_validate(
        data_dir, work_dir / "warehouse", work_dir / "reports"
    ).read()
