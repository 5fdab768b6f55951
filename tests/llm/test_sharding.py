from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, sha2
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan
from tieout.llm.queries import N_SHARDS, read_documents, sharded_documents
from tieout.llm.sharding import assign_shards, build_lookup_table, write_shards


def test_slot_counts_per_shard_differ_by_at_most_one():
    slot_counts = Counter(build_lookup_table(range(37), 10_007))
    assert (
        len(slot_counts) == 37
        and max(slot_counts.values()) - min(slot_counts.values()) == 1
    )
    assert build_lookup_table([5, 2, 9], 101) == build_lookup_table([9, 5, 2], 101)


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(range(50))
    after = build_lookup_table([n for n in range(50) if n != 17])
    n_reassigned = sum(old != new for old, new in zip(before, after) if old != 17)
    assert n_reassigned < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, n_slots", [([], 7), ([1, 1], 7), ([1], 9), (range(9), 7)]
)
def test_lookup_table_rejects_invalid_arguments(shards, n_slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, n_slots)


def test_writes_each_row_once_to_its_assigned_shard(spark, folder):
    table = build_lookup_table(range(5), 101)
    rows = [(n, f"text {n}") for n in range(50)] + EDGE_CASE_ROWS

    def get_expected_shard(doc_id):
        key_hash = 42 if doc_id is None else xxh64_intdigest(str(doc_id).encode(), 42)
        return table[(key_hash - 2**64 * (key_hash >= 2**63)) % 101]

    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "SHARD", lit("old")
    )
    written = write_shards(docs, (folder / "shards").path, range(5), n_slots=101)
    assert_same_rows(
        written,
        [(*row, *CONFLICTING_COLUMNS, get_expected_shard(row[0])) for row in rows],
    )
    assert {f"shard={n}" for n in range(5)} <= (folder / "shards").entries().keys()
    with pytest.raises(AnalysisException):
        write_shards(docs, (folder / "shards").path, range(5))


def test_shard_assignment_avoids_shuffles_and_python_udfs(spark, tiny_data):
    plan = get_physical_plan(
        assign_shards(read_documents(spark, tiny_data), range(8), key="source")
    )
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )


def test_empty_input(spark, folder):
    assert write_shards(
        documents(spark, []), (folder / "shards").path, range(3)
    ).isEmpty()


def test_query_lists_every_document(spark, tiny_data):
    manifest = sharded_documents(spark, tiny_data)
    expected = read_documents(spark, tiny_data).select("doc_id", sha2("text", 256))
    assert_same_rows(manifest.select("doc_id", "text_sha256"), expected)
    assert manifest.select("shard").distinct().count() > 0.8 * N_SHARDS
