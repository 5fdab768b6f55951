"""Determine which submissions still need loading, based on their stored facts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, when, zeroifnull

from tieout.functions.aggregates import sum_if
from tieout.operators.joins import lookup_join
from tieout.plans.facts import (
    FACT_DATE,
    FACT_ID_COLUMNS,
    FACT_PARTITION_COLUMNS,
    FACT_VALUE_COLUMNS,
)
from tieout.plans.facts.changes import STORED_SUBMISSION_KEY, join_all_form_versions
from tieout.plans.facts.reports import fact_amount
from tieout.plans.forms import FORM_TRANSMISSION_KEY, SUBMISSION_KEY
from tieout.plans.forms.balance import count_expected_facts
from tieout.plans.forms.batches import with_batch_id, with_shared_batch_flag
from tieout.plans.forms.layout import with_entity_id
from tieout.plans.forms.typed_facts import build_typed_facts, with_counted_line_dates
from tieout.sources.scratch import materialize
from tieout.sources.tables import Tables

NEW = "new"
OUTDATED = "outdated"
LOADED = "loaded"
NOTHING_TO_LOAD = "nothing_to_load"
PENDING_STATES = (NEW, OUTDATED)


def get_load_states(rows: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each submission's expected and stored fact counts and its load ``state``.

    A submission is ``loaded`` if the counts match and all stored facts are current. With no stored
    facts it is ``new``, or ``nothing_to_load`` if none are expected. Otherwise it is ``outdated``:
    it was resubmitted, rows arrived late, its entity has since been listed, or a load was
    interrupted.
    """
    expected = count_expected_facts(rows, tables).select(
        *SUBMISSION_KEY, col("n_facts").alias("n_expected")
    )
    n_expected = col("n_expected")
    n_stored = col("n_stored")
    state = (
        when(n_stored == 0, when(n_expected == 0, NOTHING_TO_LOAD).otherwise(NEW))
        .when((n_stored == n_expected) & (n_stored == col("n_current")), LOADED)
        .otherwise(OUTDATED)
    )
    joined = lookup_join(
        summarize_stored_facts(rows, tables), expected, SUBMISSION_KEY
    ).fillna(0, "n_expected")
    return joined.select(
        *SUBMISSION_KEY, "n_expected", "n_stored", "n_current", state.alias("state")
    )


def summarize_stored_facts(
    rows: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count (``n_stored``) and sum (``total``) the facts a load would replace, per submission.

    Facts match on form and date, plus entity id or, if they have none, batch id. When entities
    share a batch, only facts identical to the submission's own are counted. ``n_current`` counts
    the facts whose batch id and entity id match what a load would assign now.
    """
    facts = tables["form_facts"]
    register = tables["batch_register"]
    batched = with_batch_id(rows.select(*FORM_TRANSMISSION_KEY).distinct(), register)
    batched = with_shared_batch_flag(batched, register)
    transmissions = materialize(with_entity_id(batched, tables["entities"]))
    candidate_keys = join_all_form_versions(transmissions, tables["form_versions"])
    candidate_keys = candidate_keys.withColumnRenamed("ent_id", "fcsc_ent_id")
    fact_totals = facts.groupBy(*STORED_SUBMISSION_KEY, "sk_lote")
    fact_totals = materialize(
        fact_totals.agg(count("*").alias("n"), F.sum(fact_amount()).alias("total"))
    )

    submission_batch_key = (*SUBMISSION_KEY, "sk_lote")
    current = transmissions.select(
        *submission_batch_key, lit(True).alias("is_current")
    ).distinct()
    entity_keys = candidate_keys.select(
        *SUBMISSION_KEY, *STORED_SUBMISSION_KEY
    ).distinct()
    by_entity = lookup_join(
        lookup_join(fact_totals, entity_keys, STORED_SUBMISSION_KEY, "inner"),
        current,
        submission_batch_key,
    )

    is_unlisted = col("fcsc_ent_id").isNull()
    unshared_batches = candidate_keys.filter("NOT batch_is_shared")
    unshared_batches = unshared_batches.select(
        *submission_batch_key, *FACT_PARTITION_COLUMNS, is_unlisted.alias("is_current")
    )
    stored_batch_key = (*FACT_PARTITION_COLUMNS, "sk_lote")
    by_batch = lookup_join(
        fact_totals.filter(is_unlisted),
        unshared_batches.distinct(),
        stored_batch_key,
        "inner",
    )

    combined = transmissions.select(*SUBMISSION_KEY)
    for matches in (
        by_entity,
        by_batch,
        _count_matching_facts(rows, transmissions, tables),
    ):
        combined = combined.unionByName(
            matches.select(*SUBMISSION_KEY, "n", "total", "is_current"), True
        )
    return combined.groupBy(*SUBMISSION_KEY).agg(
        zeroifnull(F.sum("n")).alias("n_stored"),
        sum_if(col("is_current"), "n").alias("n_current"),
        F.sum("total").alias("total"),
    )


def _count_matching_facts(
    rows: DataFrame, transmissions: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the stored copies of each expected fact for unlisted entities with a shared batch."""
    ambiguous = materialize(transmissions.filter("batch_is_shared AND ent_id IS NULL"))
    ambiguous_rows = materialize(
        lookup_join(rows, ambiguous.select(*SUBMISSION_KEY), SUBMISSION_KEY, "semi")
    )
    dated_rows = lookup_join(
        with_counted_line_dates(ambiguous_rows),
        ambiguous,
        FORM_TRANSMISSION_KEY,
        "inner",
        nulls_match=True,
    )
    match_columns = (*FACT_ID_COLUMNS, FACT_DATE, *FACT_VALUE_COLUMNS, "sk_lote")
    expected = build_typed_facts(
        dated_rows, tables, *SUBMISSION_KEY, "sk_lote", "copies"
    )
    expected = expected.groupBy(*SUBMISSION_KEY, *match_columns).agg(
        F.sum("copies").alias("copies")
    )
    orphans = (
        tables["form_facts"]
        .filter("fcsc_ent_id IS NULL")
        .groupBy(*match_columns)
        .count()
    )
    matched = lookup_join(expected, orphans, match_columns, "inner", nulls_match=True)
    n_stored = least("copies", "count")
    metrics = {
        "n": n_stored,
        "total": fact_amount() * n_stored,
        "is_current": lit(True),
    }
    return matched.withColumns(metrics)


def form_pending_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load queue, showing which submissions are new, outdated or already loaded."""
    tables = Tables(spark, data_dir)
    return get_load_states(tables["form_rows"], tables)
