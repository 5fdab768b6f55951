"""Streaming reconciliation for a parallel run of the legacy system and the warehouse."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    timestamp_diff,
    when,
)
from pyspark.sql.types import StructType

from tieout.operators.joins import prefilter_by_keys
from tieout.operators.reconcile import (
    difference,
    coalesce_sides,
    label,
    join_sides,
    reconcile_unmatched,
)
from tieout.plans.extracts.reading import cast_detail_records
from tieout.plans.recon.accounts import (
    ACCOUNT_COMPARISON,
    JOIN_KEY,
    MEASURES,
    union_sides_with_id,
    split_sides_with_id,
    normalize_warehouse_accounts,
)
from tieout.sources.locations import Location
from tieout.sources.scratch import create_work_dir
from tieout.sources.stored_table import StoredTable
from tieout.sources.tables import Tables
from tieout.streaming.deliveries import split_by_arrival, replay_deliveries
from tieout.streaming.live_table import create_delivery_table, write_delivery

# Sentinel partition for unmatched rows; real delivery ids start at 0.
_UNMATCHED_DELIVERY_ID = -1


def both_sides(records: DataFrame, report_rows: DataFrame) -> DataFrame:
    """Union extract records and warehouse rows, batch or streaming, under one typed schema."""
    source = cast_detail_records(
        records.withColumnRenamed("extraido_en", "arrived"), "arrived"
    )
    target = normalize_warehouse_accounts(
        report_rows.withColumnRenamed("cargado_en", "arrived"), "arrived"
    )
    return union_sides_with_id(source, target, "arrived", *JOIN_KEY, *MEASURES)


@dataclass(frozen=True)
class ParallelRunReconciliation:
    """Matches rows with equal join keys whose arrival times are at most ``patience`` apart.

    Matches are final and are written with the delivery that completes them. Unmatched rows may
    still match late-arriving data, so they are only reported on demand. Spark's built-in
    stream-stream join would have to drop that late data.
    """

    arrivals: StoredTable
    results: StoredTable
    patience: timedelta

    @classmethod
    def declare(
        cls, folder: Location, max_lag: timedelta = timedelta(hours=240)
    ) -> ParallelRunReconciliation:
        """Create the job, backed by new or existing tables in ``folder``."""
        arrivals_schema = StructType.fromDDL(
            "side int, id bigint, arrived timestamp_ntz, fecha_corte date, formato int,"
            " entidad string, cuenta string, saldo decimal(29,2), cantidad decimal(29,2)"
        )
        results_schema = StructType.fromDDL(
            "record_id bigint, row_id bigint, fecha_corte date, diferencia decimal(38,2),"
            " estado string"
        )
        return cls(
            create_delivery_table(folder / "arrivals", arrivals_schema, "fecha_corte"),
            create_delivery_table(folder / "labelled", results_schema),
            max_lag,
        )

    def absorb(self, rows: DataFrame, delivery_id: int) -> None:
        """Store a delivery of ``both_sides`` rows and write the matches that involve them."""
        arrival_ranges = (
            rows.groupBy("fecha_corte")
            .agg(F.min("arrived"), F.max("arrived"))
            .collect()
        )
        if not arrival_ranges:
            return
        write_delivery(self.arrivals, rows, delivery_id)
        cut_dates, min_arrivals, max_arrivals = zip(*arrival_ranges)
        time_bounds = (
            min(min_arrivals) - self.patience,
            max(max_arrivals) + self.patience,
        )
        earliest, latest = (
            lit(bound.isoformat()).cast("timestamp_ntz") for bound in time_bounds
        )
        stored_rows = self.arrivals.read([(cut_date,) for cut_date in cut_dates])
        candidates = stored_rows.filter(col("arrived").between(earliest, latest))
        candidates = prefilter_by_keys(
            candidates,
            self.arrivals.read([(cut_date, delivery_id) for cut_date in cut_dates]),
            JOIN_KEY,
        )
        write_delivery(
            self.results,
            _select_result_columns(self._new_pairs(candidates, delivery_id)),
            delivery_id,
        )

    def _new_pairs(self, arrivals: DataFrame, delivery_id: int) -> DataFrame:
        """Join new source rows to all target rows, and prior source rows to new target rows only.

        This emits each match once. Arrival times are bucketed into intervals of twice ``patience``,
        and each source row joins only to the buckets that overlap its match window.
        """
        max_lag_us = self.patience // timedelta(microseconds=1)
        epoch = lit("1970-01-01").cast("timestamp_ntz")

        def time_bucket(offset_us: int) -> Column:
            timestamp_us = (
                timestamp_diff("microsecond", epoch, col("arrived")) + offset_us
            )
            return timestamp_us - pmod(timestamp_us, 2 * max_lag_us + 1)

        source, target = split_sides_with_id(
            arrivals.filter(col("delivery") <= delivery_id)
        )
        is_new = col("delivery") == delivery_id
        candidate_buckets = explode(
            array_distinct(array(time_bucket(-max_lag_us), time_bucket(max_lag_us)))
        )
        source = source.withColumn("period", candidate_buckets).withColumn(
            "source_is_new", is_new
        )
        source_is_new_flags = explode(
            when(is_new, lit([True, False])).otherwise(lit([True]))
        )
        target = target.withColumn("period", time_bucket(0)).withColumn(
            "source_is_new", source_is_new_flags
        )
        bucketed_comparison = replace(
            ACCOUNT_COMPARISON,
            keys=(*ACCOUNT_COMPARISON.keys, "period", "source_is_new"),
        )
        lag_us = F.abs(timestamp_diff("microsecond", col("arrived"), col("arrived_az")))
        matches = join_sides(source, target, bucketed_comparison, "inner").filter(
            lag_us <= max_lag_us
        )
        return matches.withColumn("estado", label(ACCOUNT_COMPARISON))

    def report_unpaired(self) -> None:
        """Write the currently unmatched rows, overwriting any previous report."""
        self.results.empty_partitions([(_UNMATCHED_DELIVERY_ID,)])
        ids = posexplode(array(*ACCOUNT_COMPARISON.row_ids)).alias("side", "id")
        matched_ids = (
            self.results.read()
            .filter(col("delivery") != _UNMATCHED_DELIVERY_ID)
            .select(ids)
            .distinct()
        )
        unmatched_rows = self.arrivals.read().join(matched_ids, ["side", "id"], "anti")
        labelled = reconcile_unmatched(
            *split_sides_with_id(unmatched_rows), ACCOUNT_COMPARISON
        )
        write_delivery(
            self.results, _select_result_columns(labelled), _UNMATCHED_DELIVERY_ID
        )

    def read(self) -> DataFrame:
        """Return all matches so far, plus the unmatched rows from the latest report."""
        return self.results.read().drop("delivery")


def _select_result_columns(labelled: DataFrame) -> DataFrame:
    balance_diff = difference("saldo").alias("diferencia")
    return labelled.select(
        *ACCOUNT_COMPARISON.row_ids,
        *coalesce_sides("fecha_corte"),
        balance_diff,
        "estado",
    )


def stream_recon_two_sided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a parallel run and return labelled rows, allowing either side to lag by ten days."""
    tables = Tables(spark, data_dir)
    folder = create_work_dir(spark, "stream")
    job = ParallelRunReconciliation.declare(folder / "results")
    sides = (tables["extract_records"], "extraido_en"), (
        tables["report_rows"],
        "cargado_en",
    )
    replay_deliveries(split_by_arrival(*sides), job.absorb, folder, both_sides)
    job.report_unpaired()
    return job.read()
