"""The jobs on the command line.

Each command prints its outcome as one line of JSON and exits with 0 on success and 1 on failure.
"""

import argparse
import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.catalogue import discover_queries
from tieout.operators.reconcile import TOLERANCE
from tieout.parameters import local_now, parse_date
from tieout.plans.extracts.reading import land
from tieout.plans.facts.changes import backfill_entities, purge_superseded
from tieout.plans.facts.relinking import relink_layout
from tieout.plans.forms.backfill import backfill
from tieout.plans.forms.batches import PROCESS_NAME
from tieout.plans.forms.load import FormLoad
from tieout.plans.forms.parallel_loads import (
    load_entities_concurrently,
    load_forms_concurrently,
)
from tieout.plans.forms.single_load import reload_submission
from tieout.plans.forms.warehouse import Warehouse
from tieout.plans.recon.results import ResultStore, RunReport
from tieout.plans.recon.rules import Period
from tieout.plans.recon.runs import Reconciliation, run_scheduled
from tieout.plans.validation import validate_loaded
from tieout.session import start_session
from tieout.sources.claims import RetryPolicy
from tieout.sources.extract_files import ExtractFiles
from tieout.sources.locations import Location
from tieout.sources.schemas import build_form_row_schema
from tieout.sources.tables import Tables, read_catalog_tables
from tieout.streaming.deliveries import Inbox, start_stream
from tieout.streaming.forms import ContinuousLoad

_READ_WAREHOUSE_HELP = (
    "read form_facts and batch_register from this warehouse, not from the input"
)

_log = logging.getLogger(__name__)


def reconcile_rule(spark: SparkSession, args: Namespace) -> dict:
    """Reconcile one rule with one origin."""
    results = ResultStore(Location(spark, args.results))
    report = run_scheduled(
        _get_tables_with_warehouse(spark, args),
        results,
        rule_id=args.rule,
        origin=args.origin,
        cut_date=args.cut_date,
        operator=args.operator,
        validation_date=args.validation_date,
        extracts=_find_extract_files(spark, args),
        tolerance=args.tolerance,
    )
    return _summarize_reconciliation([report], results, args)


def reconcile_all(spark: SparkSession, args: Namespace) -> dict:
    """Reconcile every rule with each origin that has files for it."""
    period = Period(args.operator, parse_date("cut date", args.cut_date))
    day = parse_date("validation date", args.validation_date)
    tables = _get_tables_with_warehouse(spark, args)
    results = ResultStore(Location(spark, args.results))
    extracts = _find_extract_files(spark, args) or land(tables["extract_records"])
    run = Reconciliation(
        tables, extracts, results, period, day, args.tolerance, args.limit_source
    )
    return _summarize_reconciliation(run.run_all(), results, args)


def create_warehouse(spark: SparkSession, args: Namespace) -> dict:
    """Start a warehouse from the input's facts and batch register."""
    tables = _get_input_tables(spark, args)
    folder = Location(spark, args.warehouse)
    Warehouse.create(
        folder, tables["form_facts"], tables["batch_register"], args.entity_buckets
    )
    return {"state": True}


def load_submission(spark: SparkSession, args: Namespace) -> dict:
    """Reload one submission."""
    names = (
        "form",
        "cut_date",
        "entity_type",
        "entity_code",
        "homologated_type",
        "homologated",
    )
    parameters = {name: getattr(args, name) for name in names}
    return json.loads(reload_submission(_create_form_load(spark, args), **parameters))


def load_forms(spark: SparkSession, args: Namespace) -> dict:
    """Load every submission in the input."""
    load = _create_form_load(spark, args)
    rows = load.tables["form_rows"]
    if args.backfill:
        backfill(load, rows, args.backfill)
    elif args.forms_together:
        load_forms_concurrently(load, rows)
    elif args.entities_together:
        load_entities_concurrently(load, rows, args.entities_together)
    else:
        load.run(rows)
    return {"state": True, "run_id": args.backfill or load.log.run_id}


def follow_forms(spark: SparkSession, args: Namespace) -> dict:
    """Load form rows as they are delivered to a folder, resuming where the last call stopped."""
    load = _create_form_load(spark, args)
    state = load.warehouse.folder / "arrivals"
    inbox = Inbox(
        Location(spark, args.inbox), build_form_row_schema(args.value_columns)
    )
    job = ContinuousLoad(load, state / "accepted")
    start_stream(
        inbox.stream(), job.absorb, state / "checkpoint", args.every
    ).awaitTermination()
    return {"state": True, "run_id": load.log.run_id}


def repair_facts(spark: SparkSession, args: Namespace) -> dict:
    """Move facts to the layout in force, purge superseded ones and fill in missing entities."""
    tables = _get_input_tables(spark, args)
    warehouse = _open_warehouse(spark, args)
    facts = warehouse.facts
    register = warehouse.register.read()
    relink_layout(facts, tables, args.batch_id)
    purged = purge_superseded(facts, register).agg(F.sum("n_removed")).first()[0]
    backfill_entities(facts, register, tables["entities"], args.batch_id)
    return {"state": True, "purged": purged or 0}


def validate_warehouse(spark: SparkSession, args: Namespace) -> dict:
    """Store the load queue and the audit of the loaded facts; fail if a submission is pending."""
    n_pending = validate_loaded(
        _get_tables_with_warehouse(spark, args), Location(spark, args.reports)
    )
    return {"state": n_pending == 0, "pending": n_pending}


def query(spark: SparkSession, args: Namespace) -> dict:
    """Run a ready-made query and store its result as Parquet in a new folder."""
    folders = (
        [_open_warehouse(spark, args).folder.path, args.data]
        if args.warehouse
        else args.data
    )
    discover_queries()[args.name](spark, folders).write.parquet(args.out)
    return {"state": True, "rows": spark.read.parquet(args.out).count()}


def _get_input_tables(spark: SparkSession, args: Namespace) -> Mapping[str, DataFrame]:
    return (
        read_catalog_tables(spark, args.database)
        if args.database
        else Tables(spark, args.data)
    )


def _get_tables_with_warehouse(
    spark: SparkSession, args: Namespace
) -> Mapping[str, DataFrame]:
    """The input tables, with the facts and the register of the warehouse if one is given."""
    loaded = _open_warehouse(spark, args).tables() if args.warehouse else {}
    return ChainMap(loaded, _get_input_tables(spark, args))


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse.open(Location(spark, args.warehouse))


def _find_extract_files(spark: SparkSession, args: Namespace) -> ExtractFiles | None:
    return (
        ExtractFiles.found_in(Location(spark, args.extracts)) if args.extracts else None
    )


def _create_form_load(spark: SparkSession, args: Namespace) -> FormLoad:
    retry = RetryPolicy(args.retries, args.retry_pause)
    return FormLoad.into(
        _open_warehouse(spark, args),
        _get_input_tables(spark, args),
        args.process,
        retry=retry,
    )


def _summarize_reconciliation(
    reports: Sequence[RunReport], results: ResultStore, args: Namespace
) -> dict:
    if args.catalog_prefix:
        for origin in {report.origin for report in reports if report.succeeded}:
            results.table_of(origin).expose_as(f"{args.catalog_prefix}{origin}")
    return {
        "state": all(r.succeeded for r in reports),
        "runs": list(map(asdict, reports)),
    }


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tieout", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable, *parents: ArgumentParser, **more) -> ArgumentParser:
        name = job.__name__.replace("_", "-")
        options = commands.add_parser(name, help=job.__doc__, parents=parents, **more)
        options.set_defaults(job=job)
        return options

    options = command(reconcile_rule, _build_reconcile_options())
    options.add_argument("--rule", required=True, help="the rule's id")
    options.add_argument("--origin", required=True, help="the legacy system")

    options = command(reconcile_all, _build_reconcile_options())
    options.add_argument(
        "--limit-source", action="store_true", help="cut extracts to the period"
    )

    options = command(create_warehouse, _build_warehouse_options())
    options.add_argument(
        "--entity-buckets", type=int, help="by default chosen from the size"
    )

    options = command(load_submission, _build_load_options())
    for name in ("--form", "--cut-date", "--entity-type", "--entity-code"):
        options.add_argument(name, required=True)
    options.add_argument(
        "--homologated-type", default="", help="the type it now files under"
    )
    options.add_argument("--homologated", default="false", help="true to use that type")

    manner = command(load_forms, _build_load_options()).add_mutually_exclusive_group()
    manner.add_argument(
        "--backfill", metavar="NAME", help="date by date; repeat NAME to resume"
    )
    manner.add_argument(
        "--forms-together", action="store_true", help="one load per form, at once"
    )
    manner.add_argument(
        "--entities-together", type=int, metavar="N", help="N loads, at once"
    )

    options = command(follow_forms, _build_load_options())
    options.add_argument(
        "--inbox", required=True, help="folder into which Parquet files arrive"
    )
    options.add_argument(
        "--value-columns", type=int, required=True, help="of the widest form"
    )
    options.add_argument(
        "--every", help="such as '5 minutes'; without it, stop when caught up"
    )

    options = command(repair_facts, _build_warehouse_options())
    options.add_argument(
        "--batch-id", type=int, required=True, help="marks the updated facts"
    )

    options = command(validate_warehouse, _build_warehouse_options())
    options.add_argument(
        "--reports", required=True, help="folder of the queue and the audit"
    )

    purposes = (f"{n}\n    {inspect.getdoc(q)}" for n, q in discover_queries().items())
    as_written = argparse.RawDescriptionHelpFormatter
    options = command(query, epilog="\n".join(purposes), formatter_class=as_written)
    options.add_argument("name", choices=discover_queries(), metavar="NAME")
    options.add_argument("--data", required=True, help="folder of the input tables")
    options.add_argument("--warehouse", help=_READ_WAREHOUSE_HELP)
    options.add_argument("--out", required=True, help="folder for the result")
    return parser


def _build_input_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder of the input tables")
    source.add_argument("--database", help="catalog database of the input tables")
    return options


def _build_reconcile_options() -> ArgumentParser:
    options = _build_input_options()
    options.add_argument("--warehouse", help=_READ_WAREHOUSE_HELP)
    options.add_argument("--results", required=True, help="folder of the result tables")
    options.add_argument("--cut-date", required=True, help="yyyy-MM-dd")
    options.add_argument(
        "--operator", default="=", help="how cut dates relate to --cut-date"
    )
    options.add_argument("--validation-date", default=local_now().date().isoformat())
    options.add_argument("--tolerance", type=Decimal, default=TOLERANCE)
    options.add_argument(
        "--extracts", help="tree of CSV files to read, not extract_records"
    )
    options.add_argument(
        "--catalog-prefix", help="list result tables as this and their origin"
    )
    return options


def _build_warehouse_options() -> ArgumentParser:
    options = _build_input_options()
    options.add_argument(
        "--warehouse", required=True, help="folder of facts, register and log"
    )
    return options


def _build_load_options() -> ArgumentParser:
    options = _build_warehouse_options()
    options.add_argument(
        "--process", default=PROCESS_NAME, help="name in the batch register"
    )
    options.add_argument("--retries", type=int, default=RetryPolicy.retries)
    options.add_argument(
        "--retry-pause", type=float, default=RetryPolicy.pause, help="in seconds"
    )
    return options


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        outcome = args.job(start_session(), args)
    except Exception as error:
        _log.exception("%s failed", args.job.__name__)
        outcome = {"state": False, "error": str(error)}
    print(json.dumps(outcome))
    return 0 if outcome["state"] else 1
