"""Repair warehouse balances by merging in the legacy extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tieout.functions.logic import all_not_null
from tieout.operators.joins import lookup_join
from tieout.operators.reconcile import measures_within_tolerance, of_target
from tieout.parameters import local_now
from tieout.plans.extracts.reading import cast_detail_records
from tieout.plans.recon.accounts import (
    ACCOUNT_COMPARISON,
    JOIN_KEY,
    MEASURES,
    normalize_warehouse_accounts,
)
from tieout.sources.locations import Location
from tieout.sources.scratch import materialize, create_work_dir
from tieout.sources.stored_table import StoredTable
from tieout.sources.tables import Tables

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def store_balances(report_rows: DataFrame, location: Location) -> StoredTable:
    """Write warehouse rows to a merge target table; ``action`` records each row's merge outcome."""
    rows = normalize_warehouse_accounts(report_rows, "informe", "cargado_en")
    return StoredTable.copy_of(
        rows.withColumn("action", lit(KEPT)), location, "fecha_corte"
    )


def merge_extract(balances: StoredTable, source: DataFrame) -> None:
    """Upsert the latest source record for each key and delete keys absent from the source.

    Only cut date partitions present in the source are rewritten. Target rows are deduplicated by
    key, keeping the smallest id, and rows with an incomplete key are left unchanged. Both sides are
    reduced to one row per key before the join to avoid skew.

    Inserted rows get the merge timestamp and the most common report for their form, so that the
    rules select them.
    """
    latest = F.max(struct("extraido_en", "record_id", *MEASURES)).alias("latest")
    latest_source = source.dropna(subset=JOIN_KEY).groupBy(*JOIN_KEY).agg(latest)
    latest_source = materialize(
        latest_source.select(*JOIN_KEY, *(f"latest.{measure}" for measure in MEASURES))
    )
    cut_dates = balances.partitions_of(latest_source)

    with balances.writing(cut_dates):
        target = balances.read(cut_dates)
        other_cols = [
            name
            for name in target.columns
            if name not in ("row_id", *JOIN_KEY, *MEASURES)
        ]
        target_measures = (col(measure).alias(f"{measure}_az") for measure in MEASURES)
        first_row = F.min(struct("row_id", *target_measures, *other_cols)).alias(
            "first"
        )
        deduplicated_target = (
            target.dropna(subset=JOIN_KEY)
            .groupBy(*JOIN_KEY)
            .agg(first_row)
            .select("*", "first.*")
        )

        action = (
            when(col("first").isNull(), INSERTED)
            .when(measures_within_tolerance(ACCOUNT_COMPARISON), KEPT)
            .otherwise(UPDATED)
        )
        measures = {
            m: when(action == KEPT, of_target(m)).otherwise(col(m)) for m in MEASURES
        }
        merged = latest_source.join(deduplicated_target, list(JOIN_KEY), "left")
        merged = lookup_join(merged, _get_most_common_reports(target), ["formato"])
        insert_defaults = {
            "informe": col("usual"),
            "cargado_en": lit(local_now().isoformat()),
        }
        metadata_cols = {
            name: when(action == INSERTED, value).otherwise(col(name))
            for name, value in insert_defaults.items()
        }
        merged = merged.withColumns({"action": action, **measures, **metadata_cols})
        null_key_rows = target.filter(~all_not_null(JOIN_KEY))
        balances.rewrite(cut_dates, merged.select(*target.columns).union(null_key_rows))


def _get_most_common_reports(balances: DataFrame) -> DataFrame:
    report_counts = balances.groupBy("formato", "informe").count().dropna()
    most_common = F.max(struct("count", "informe"))["informe"].alias("usual")
    return report_counts.groupBy("formato").agg(most_common)


def recon_repair_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the legacy extract into a copy of the warehouse balances and return the result."""
    tables = Tables(spark, data_dir)
    balances = store_balances(
        tables["report_rows"], create_work_dir(spark, "repair") / "report_rows"
    )
    merge_extract(
        balances, cast_detail_records(tables["extract_records"], "extraido_en")
    )
    return balances.read().select("row_id", *JOIN_KEY, *MEASURES, "action")
