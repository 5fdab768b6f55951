"""Streaming ingestion and monitoring of form rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    struct,
    to_date,
    trunc,
)
from pyspark.sql.types import StructType

from tieout.functions.aggregates import sums
from tieout.operators.joins import lookup_join
from tieout.plans.calendar import collect_cut_dates
from tieout.plans.forms import (
    BALANCE,
    ENTITY_KEY,
    FORM_TRANSMISSION_KEY,
    SUBMISSION_KEY,
)
from tieout.plans.forms.balance import count_rejected_cells
from tieout.plans.forms.batches import filter_form_load_entries
from tieout.plans.forms.cells import cell_amount
from tieout.plans.forms.layout import with_entity_id
from tieout.plans.forms.load import FormLoad, create_load_on_copy
from tieout.sources.locations import Location
from tieout.sources.scratch import materialize, create_work_dir
from tieout.sources.stored_table import Partition
from tieout.sources.tables import Tables
from tieout.streaming.deliveries import split_by_arrival, replay_deliveries
from tieout.streaming.live_table import (
    IncrementalAggregateTable,
    create_delivery_table,
    write_delivery,
)

# A row that arrives more than this many days after its cut date is late.
FILING_DAYS = 30


@dataclass(frozen=True)
class ContinuousLoad:
    """Incrementally updates the fact table to match a batch load of all rows received.

    A new row can change the facts of earlier rows with the same line key, so incoming rows are
    stored in ``accepted`` and each submission affected by a delivery is fully reloaded.
    """

    load: FormLoad
    accepted: Location

    def absorb(self, rows: DataFrame, delivery_id: int) -> None:
        """Store a delivery's rows and reload the affected submissions."""
        affected_partitions = [(cut_date,) for cut_date in collect_cut_dates(rows)]
        if not affected_partitions:
            return
        accepted = create_delivery_table(self.accepted, rows.schema, "fecha_corte")
        write_delivery(accepted, rows, delivery_id)
        stored_rows = accepted.read(affected_partitions)
        is_new = col("delivery") == delivery_id
        new_rows, prior_rows = (
            stored_rows.filter(condition).drop("delivery")
            for condition in (is_new, ~is_new)
        )
        affected_keys = materialize(new_rows.select(*SUBMISSION_KEY).distinct())
        affected_keys = affected_keys.union(
            self._entangled_with(affected_keys, affected_partitions)
        )
        # All new rows must be loaded, but few of their submissions have prior rows to fetch.
        prior_keys = prior_rows.select(*SUBMISSION_KEY).distinct()
        reload_keys = materialize(
            lookup_join(prior_keys, affected_keys, SUBMISSION_KEY, "semi")
        )
        reload_rows = materialize(
            lookup_join(prior_rows, reload_keys, SUBMISSION_KEY, "semi")
        )
        self.load.run(new_rows.dropna(subset=SUBMISSION_KEY).union(reload_rows))

    def _entangled_with(
        self, submissions: DataFrame, partitions: list[Partition]
    ) -> DataFrame:
        """Expand unlisted entities' submission keys to all unlisted entities sharing a batch id.

        Identical facts from these entities are indistinguishable, so one load must count them all.
        """
        batch_key = ("fecha_corte", "sk_lote")
        register = self.load.warehouse.register.read(partitions)
        batch_entities = filter_form_load_entries(register).select(
            *batch_key, *ENTITY_KEY
        )
        unlisted = with_entity_id(
            batch_entities, self.load.tables["entities"], "anti"
        ).distinct()
        batches = lookup_join(
            submissions, unlisted, ["fecha_corte", *ENTITY_KEY], "inner"
        )
        forms = batches.select("codigo_formato", *batch_key).distinct()
        return lookup_join(unlisted, forms, batch_key, "inner").select(*SUBMISSION_KEY)


def current_transmissions(
    folder: Location, schema: StructType
) -> IncrementalAggregateTable:
    """Create a table of each submission's latest transmission, with its row count and balance."""
    received_bounds = (
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )

    def aggregate_delivery(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*FORM_TRANSMISSION_KEY).agg(
            count("*").alias("n_rows"),
            F.sum(cell_amount(BALANCE)).alias("balance"),
            F.min("recibido_en").alias("first_received"),
            F.max("recibido_en").alias("last_received"),
        )

    def merge_partials(partials: DataFrame) -> DataFrame:
        latest = F.max(struct("last_received", "cidt", "n_rows", "balance")).alias(
            "latest"
        )
        return (
            partials.groupBy(*FORM_TRANSMISSION_KEY)
            .agg(*sums("n_rows", "balance"), *received_bounds)
            .groupBy(*SUBMISSION_KEY)
            .agg(latest, count("*").alias("n_cidt"), *received_bounds)
            .select(
                *SUBMISSION_KEY,
                "latest.cidt",
                "n_cidt",
                "latest.n_rows",
                "latest.balance",
                "first_received",
                "last_received",
            )
        )

    return IncrementalAggregateTable.declare(
        folder, schema, aggregate_delivery, merge_partials, "fecha_corte"
    )


def daily_intake(folder: Location, schema: StructType) -> IncrementalAggregateTable:
    """Track row, submission, late-row and rejected-cell counts per arrival day and form."""
    date_columns = ("received_month", "received_day")

    def aggregate_delivery(rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("received_day", to_date("recibido_en"))
            .withColumn("received_month", trunc("received_day", "month"))
            .groupBy(*date_columns, *SUBMISSION_KEY)
            .agg(
                count("*").alias("n_rows"),
                count_if(datediff("received_day", "fecha_corte") > FILING_DAYS).alias(
                    "n_late"
                ),
                F.sum(count_rejected_cells(rows)).alias("n_rejected_cells"),
            )
        )

    def merge_partials(partials: DataFrame) -> DataFrame:
        return partials.groupBy(*date_columns, "codigo_formato").agg(
            F.sum("n_rows").alias("n_rows"),
            count_distinct("fecha_corte", *ENTITY_KEY).alias("n_submissions"),
            *sums("n_late", "n_rejected_cells"),
        )

    return IncrementalAggregateTable.declare(
        folder, schema, aggregate_delivery, merge_partials, "received_month"
    )


def stream_form_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the forms one delivery at a time and return the full fact table."""
    tables = Tables(spark, data_dir)
    folder = create_work_dir(spark, "stream")
    job = ContinuousLoad(create_load_on_copy(tables), folder / "accepted")
    replay_deliveries(
        split_by_arrival((tables["form_rows"], "recibido_en")), job.absorb, folder
    )
    return job.load.warehouse.facts.read()


def stream_submission_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all form deliveries and return the latest transmission for each submission."""
    rows = Tables(spark, data_dir)["form_rows"]
    folder = create_work_dir(spark, "stream")
    table = current_transmissions(folder / "submissions", rows.schema)
    replay_deliveries(split_by_arrival((rows, "recibido_en")), table.absorb, folder)
    return table.read()


def stream_filing_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all form deliveries and return the daily intake metrics."""
    rows = Tables(spark, data_dir)["form_rows"]
    folder = create_work_dir(spark, "stream")
    table = daily_intake(folder / "intake", rows.schema)
    replay_deliveries(split_by_arrival((rows, "recibido_en")), table.absorb, folder)
    return table.read().drop("received_month")
