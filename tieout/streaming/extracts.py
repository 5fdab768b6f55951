"""Streaming deduplication and reconciliation of extract records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    trunc,
    unhex,
)
from pyspark.sql.types import StructType

from tieout.functions.aggregates import sum_if, sums
from tieout.functions.values import date_text
from tieout.operators.joins import lookup_join, prefilter_by_keys
from tieout.operators.reconcile import (
    CORRECT,
    LABELS,
    difference,
    is_break,
    label_counts,
    reconcile,
)
from tieout.plans.calendar import collect_cut_dates
from tieout.plans.extracts.reading import cast_detail_records
from tieout.plans.recon.accounts import (
    ACCOUNT_COMPARISON,
    JOIN_KEY,
    normalize_warehouse_accounts,
)
from tieout.sources.extract_records import FILE_KEY, FOLDER_KEY, filter_data_records
from tieout.sources.locations import Location
from tieout.sources.scratch import materialize, create_work_dir
from tieout.sources.stored_table import StoredTable
from tieout.sources.tables import Tables
from tieout.streaming.deliveries import split_by_arrival, replay_deliveries
from tieout.streaming.live_table import (
    IncrementalAggregateTable,
    create_delivery_table,
    write_delivery,
)


@dataclass(frozen=True)
class RecordDeduplicator:
    """Deduplicates records, keeping the first occurrence's metadata and an occurrence count.

    Writes are append-only: each delivery adds unseen records to ``texts`` and one narrow row per
    distinct record to ``sightings``. Only digests are read back to detect duplicates. Duplicate
    records start with the same cut date, so the lookup is pruned to the month partitions present
    in the delivery.
    """

    texts: StoredTable
    sightings: StoredTable

    def absorb(self, records: DataFrame, delivery_id: int) -> None:
        """Deduplicate and store a delivery. Reprocessing a delivery is idempotent."""
        dedup_columns = {
            "cut_month": trunc(date_text(substring("csv_text", 1, 10)), "month"),
            "digest": unhex(sha2(to_json(struct(*FOLDER_KEY, "csv_text")), 256)),
            "first_seen": col("extraido_en"),
            "last_seen": col("extraido_en"),
            "n_copies": lit(1),
        }
        occurrences = filter_data_records(records).withColumns(dedup_columns)
        incoming = materialize(_merge_duplicates(occurrences, "cut_month", "csv_text"))
        months = [
            tuple(month) for month in incoming.select("cut_month").distinct().collect()
        ]
        prior_digests = (
            self.texts.read(months)
            .filter(col("delivery") < delivery_id)
            .select("digest")
        )
        seen_digests = prefilter_by_keys(prior_digests, incoming, ["digest"])
        write_delivery(
            self.texts,
            lookup_join(incoming, seen_digests, ["digest"], "anti"),
            delivery_id,
        )
        write_delivery(self.sightings, incoming, delivery_id)

    def read(self) -> DataFrame:
        """Return the deduplicated records across all processed deliveries."""
        texts = self.texts.read().select("digest", "csv_text")
        merged = _merge_duplicates(self.sightings.read())
        return lookup_join(merged, texts, ["digest"], "inner").drop("digest")


def distinct_records(folder: Location, schema: StructType) -> RecordDeduplicator:
    """Create a deduplicator for ``schema``, backed by new or existing tables in ``folder``."""
    key_ddl = (
        StructType([schema[name] for name in FOLDER_KEY])
        .add("digest", "binary")
        .toDDL()
    )
    arrival_type = schema["extraido_en"].dataType.simpleString()
    texts_schema = StructType.fromDDL(f"{key_ddl}, csv_text string, cut_month date")
    sightings_schema = StructType.fromDDL(
        f"{key_ddl}, first_seen {arrival_type}, record_id bigint, file_name string,"
        f" last_seen {arrival_type}, n_copies bigint"
    )
    texts = create_delivery_table(folder / "texts", texts_schema, "cut_month")
    return RecordDeduplicator(
        texts, create_delivery_table(folder / "sightings", sightings_schema)
    )


def _merge_duplicates(occurrences: DataFrame, *extra_columns: str) -> DataFrame:
    group_keys = ("digest", *FOLDER_KEY, *extra_columns)
    merged = occurrences.groupBy(*group_keys).agg(
        F.min(struct("first_seen", "record_id", "file_name")).alias("first"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_copies").alias("n_copies"),
    )
    return merged.select(*group_keys, "first.*", "last_seen", "n_copies")


@dataclass(frozen=True)
class LandingReconciliation:
    """Reconciles incoming account records against the warehouse and tracks a verdict per file."""

    report_rows: DataFrame
    labelled: StoredTable
    verdicts: IncrementalAggregateTable

    @classmethod
    def declare(cls, folder: Location, report_rows: DataFrame) -> LandingReconciliation:
        """Create the job, backed by new or existing tables in ``folder``."""
        schema = StructType.fromDDL(
            "file_name string, record_id bigint, row_id bigint, fecha_corte date,"
            " diferencia decimal(38,2), estado string"
        )
        verdicts = IncrementalAggregateTable.declare(
            folder / "verdicts", schema, _aggregate_file_counts, _compute_file_verdicts
        )
        return cls(
            report_rows, create_delivery_table(folder / "labelled", schema), verdicts
        )

    def absorb(self, records: DataFrame, delivery_id: int) -> None:
        """Reconcile a delivery against the warehouse rows filtered to its cut dates."""
        source = materialize(cast_detail_records(records, "file_name"))
        in_period = col("tie_fecha").isin(collect_cut_dates(source))
        target = normalize_warehouse_accounts(self.report_rows.filter(in_period))
        labelled = reconcile(
            source,
            prefilter_by_keys(target, source, JOIN_KEY),
            ACCOUNT_COMPARISON,
            "left",
        )
        labelled = labelled.withColumn("diferencia", difference("saldo"))
        write_delivery(self.labelled, labelled, delivery_id)
        self.verdicts.absorb(self.labelled.read([(delivery_id,)]), delivery_id)


def _aggregate_file_counts(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("file_name").agg(
        count_distinct("record_id").alias("n_records"),
        *label_counts(),
        sum_if(is_break(), F.abs("diferencia")).alias("abs_diferencia"),
    )


def _compute_file_verdicts(partials: DataFrame) -> DataFrame:
    metric_columns = (
        "n_records",
        *(f"n_{label}" for label in LABELS),
        "abs_diferencia",
    )
    break_count = sum(col(f"n_{label}") for label in LABELS if label != CORRECT)
    totals = partials.groupBy("file_name").agg(*sums(*metric_columns))
    return totals.withColumn("passed", break_count == 0)


def stream_extract_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all deliveries and return the first occurrence of each distinct extract record."""
    records = Tables(spark, data_dir)["extract_records"]
    folder = create_work_dir(spark, "stream")
    deduplicator = distinct_records(folder / "records", records.schema)
    replay_deliveries(
        split_by_arrival((records, "extraido_en")), deduplicator.absorb, folder
    )
    return deduplicator.read().select(
        "record_id", *FILE_KEY, "first_seen", "last_seen", "n_copies"
    )


def stream_extract_recon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all deliveries and return the reconciliation verdict per account extract file."""
    tables = Tables(spark, data_dir)
    folder = create_work_dir(spark, "stream")
    job = LandingReconciliation.declare(folder / "results", tables["report_rows"])
    replay_deliveries(
        split_by_arrival((tables["extract_records"], "extraido_en")), job.absorb, folder
    )
    return job.verdicts.read()
