import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_reference_sql, get_physical_plan
from tieout.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_frequent_digests,
)
from tieout.llm.queries import exact_duplicates

ROWS = [(n, "hot" if n % 3 == 0 else f"text {n % 350}") for n in range(900)]
ROWS += [*EDGE_CASE_ROWS, (897, "hot"), (None, "hot"), (901, "Hot"), (902, "hot ")]


def brute_force_duplicate_groups(rows):
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0), reverse=True
    ):
        groups[row[1] or ""].append(row)
    return groups


@pytest.mark.parametrize("counters", [30, 20_000])
def test_groups_match_brute_force_regardless_of_frequent_digest_count(spark, counters):
    docs = with_conflicting_columns(documents(spark, ROWS))
    groups = brute_force_duplicate_groups(ROWS)
    expected = [
        (
            doc_id,
            group[0][0],
            len(group),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for rank, (doc_id, _) in enumerate(group)
    ]
    assert_same_rows(find_exact_duplicates(docs, counters), expected)

    deduped = drop_exact_duplicates(docs, counters)
    assert deduped.columns == docs.columns
    assert_same_rows(
        deduped, [(*group[0], *CONFLICTING_COLUMNS) for group in groups.values()]
    )
    assert "Python" not in get_physical_plan(
        deduped
    ) and "BroadcastHashJoin" in get_physical_plan(deduped)


def test_frequent_digests_are_bounded_and_include_all_heavy_hitters(spark):
    value = (
        when(col("id") % 3 == 0, -1).when(col("id") % 7 == 0, -2).otherwise(col("id"))
    )
    digest = (value % 4000).cast("string").cast("binary").alias("digest")
    digests = spark.range(0, 30_000, 1, 5).select(col("id").alias("doc_id"), digest)
    counts = Counter(bytes(row.digest) for row in digests.collect())
    frequent = {
        bytes(row.digest): row.group_size
        for row in find_frequent_digests(digests, 100).collect()
    }
    assert {b"-1", b"-2"} <= frequent.keys() and len(frequent) <= 100
    assert frequent == {digest: counts[digest] for digest in frequent}


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, tiny_data):
    assert_same_rows(
        exact_duplicates(spark, tiny_data),
        run_reference_sql("exact_duplicates", tiny_data),
    )
