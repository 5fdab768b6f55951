"""Tests for partitioned table writes: partition isolation, locking and crash recovery."""

import os
import time
from functools import partial
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, raise_error, when

from tests.made_up import make_df
from tests.support import assert_same_rows, list_parquet_files, stopping_at
from tieout.session import map_in_parallel
from tieout.sources.claims import LEASE_SECONDS, RetryPolicy, WriteConflict, claim
from tieout.sources.locations import Location
from tieout.sources.stored_table import StoredTable

ROWS = [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, "x/y=%z")]
SCHEMA_DDL = "n int, part string"


@pytest.fixture
def table(spark, folder):
    return StoredTable.copy_of(
        make_df(spark, SCHEMA_DDL, *ROWS), folder / "table", "part"
    )


def rewrite_first(table, rows):
    table.rewrite([("a",)], rows)


def append_prepared(table, rows):
    with table.prepared_append(rows) as commit:
        commit()


def test_unwritten_table_is_empty(folder):
    assert (
        StoredTable.declare(folder / "absent", SCHEMA_DDL, "part").read().collect()
        == []
    )


def test_reads_partitions_with_null_or_special_character_values(table):
    assert_same_rows(table.read([(None,), ("x/y=%z",), ("absent",)]), ROWS[3:])


def test_replace_partitions_preserves_other_partition_files(spark, table):
    files_before = list_parquet_files(table.section("b").folder)
    table.replace_partitions(make_df(spark, SCHEMA_DDL, (9, "a"), (8, "new")))
    assert_same_rows(table.read(), [(9, "a"), (8, "new"), *ROWS[2:]])
    assert list_parquet_files(table.section("b").folder) == files_before


def test_rewrite_can_read_own_table_and_empty_a_partition(table):
    partitions = [("a",), ("b",)]
    table.rewrite(partitions, table.read(partitions).filter("n = 2"))
    assert_same_rows(table.read(), [(2, "a"), *ROWS[3:]])
    assert table.read([("b",)]).isEmpty() and not list_parquet_files(
        table.section("b").folder
    )


def test_rewrite_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="part=b"):
        table.rewrite([("a",)], make_df(spark, SCHEMA_DDL, (1, "b")))
    assert_same_rows(table.read(), ROWS)


def test_next_writer_completes_interrupted_rewrite(table):
    partitions = [("a",), ("b",)]
    with stopping_at(StoredTable, "_write_no_rows"):
        table.rewrite(partitions, table.read(partitions).filter("n = 2"))
    table.empty_partitions([("a",)])
    with table.writing([("a",)]):
        assert_same_rows(table.read(), [(2, "a"), *ROWS[3:]])


def test_recovery_keeps_files_published_by_interrupted_rewrite(table):
    partitions = [("a",), ("b",)]
    with stopping_at(Location, "move_into", after=True):
        table.rewrite(partitions, table.read(partitions).filter("n > 1"))
    with table.reading([("b",)]):
        assert_same_rows(table.read(), ROWS[1:])


def test_recovery_publishes_staged_files_without_rewriting_them(table):
    with stopping_at(StoredTable, "_publish"):
        rewrite_first(table, table.read([("a",)]))
    staged_files = {file.name for file in list_parquet_files(table.folder / "_staged")}
    with table.writing():
        assert staged_files and staged_files <= {
            file.name for file in list_parquet_files(table.section("a").folder)
        }


@pytest.mark.parametrize("write", [StoredTable.append, append_prepared, rewrite_first])
def test_writer_with_expired_lease_publishes_nothing(spark, table, monkeypatch, write):
    after_expiry = time.monotonic() + 2 * LEASE_SECONDS
    with pytest.raises(WriteConflict, match="lapsed"), table.writing():
        monkeypatch.setattr("tieout.sources.claims.monotonic", lambda: after_expiry)
        write(table, make_df(spark, SCHEMA_DDL, (9, "a")))
    with table.writing():
        assert_same_rows(table.read(), ROWS)


def test_lease_is_renewed_after_storage_error(folder, monkeypatch):
    calls, original_write = [], Location.write_json

    def fail_once(location, value):
        calls.append(value)
        if len(calls) == 2:
            raise OSError("made up for the test")
        original_write(location, value)

    monkeypatch.setattr(Location, "write_json", fail_once)
    with claim(folder, ["a"], lease=1):
        time.sleep(0.7)
    assert len(calls) > 2


def test_read_locks_are_shared_but_exclude_writers(table):
    with table.reading([("a",)]), table.reading([("a",)]):
        with pytest.raises(WriteConflict), table.writing():
            pass
    with table.writing([("a",)]), pytest.raises(WriteConflict), table.reading([("a",)]):
        pass


def test_concurrent_appends_lose_no_rows(spark, table):
    new_rows = [(n, "a") for n in range(10, 18)]
    map_in_parallel(lambda row: table.append(make_df(spark, SCHEMA_DDL, row)), new_rows)
    assert_same_rows(table.read(), ROWS + new_rows)


def test_prepared_append_survives_rewrite_and_is_visible_only_after_commit(
    spark, table
):
    with table.prepared_append(make_df(spark, SCHEMA_DDL, (9, "a"))) as commit:
        rewrite_first(table, table.read([("a",)]).filter("n = 2"))
        assert_same_rows(table.read(), ROWS[1:])
        commit()
    assert_same_rows(table.read(), [*ROWS[1:], (9, "a")])


def test_failed_or_uncommitted_prepared_append_is_discarded(spark, table):
    rows = make_df(spark, SCHEMA_DDL, (9, "a"))
    with table.prepared_append(rows):
        pass
    failing_df = table.read().withColumn("n", raise_error("made up"))
    with pytest.raises(Exception, match="made up"):
        append_prepared(table, failing_df)
    assert_same_rows(table.read(), ROWS)
    assert not (table.folder / "_staged").entries()


def test_failed_append_output_is_not_published_by_next_append(spark, table):
    fail_on_last_row = when(col("id") == 19, raise_error("made up")).otherwise(
        col("id")
    )
    rows = spark.range(0, 20, 1, 20).select(
        fail_on_last_row.alias("n"), lit("a").alias("part")
    )
    with pytest.raises(Exception, match="made up"):
        table.append(rows, clustered=True)
    table.append(make_df(spark, SCHEMA_DDL, (6, "a")))
    assert_same_rows(table.read(), [*ROWS, (6, "a")])


@pytest.mark.parametrize(
    "write", [partial(StoredTable.append, clustered=True), rewrite_first]
)
def test_task_retries_do_not_duplicate_rows(spark, table, write):
    def fail_after_writing(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a lost executor, made up for the test")

    rows = table.read([("a",)]).withColumn("n", col("n") + 10)
    write(table, rows.mapInArrow(fail_after_writing, rows.schema))
    assert_same_rows(table.read().filter("n > 10"), [(11, "a"), (12, "a")])


def test_writers_conflict_only_on_shared_partitions(table):
    with table.writing([("a",)]):
        with table.writing([("b",)]):
            pass
        for partitions in ([("b",), ("a",)], None):
            with pytest.raises(WriteConflict), table.writing(partitions):
                pass
    with table.writing():
        pass


def test_partially_written_lock_on_other_resource_does_not_conflict(
    folder, monkeypatch
):
    other_lock = folder / "claim-unfinished"
    Path(other_lock.path).touch()
    monkeypatch.setattr(
        "tieout.sources.claims.sleep", lambda seconds: other_lock.write_json(["b"])
    )
    with claim(folder, ["a"]):
        pass


def test_persistently_unreadable_lock_is_treated_as_held(folder, monkeypatch):
    monkeypatch.setattr("tieout.sources.claims.sleep", lambda seconds: None)
    Path((folder / "claim-unfinished").path).touch()
    with pytest.raises(WriteConflict), claim(folder, ["a"]):
        pass


def test_stale_lock_expires(folder):
    (folder / "claim-dead").write_json(["a"])
    with pytest.raises(WriteConflict), claim(folder, ["a"]):
        pass
    os.utime((folder / "claim-dead").path, (0, time.time() - LEASE_SECONDS - 1))
    with claim(folder, ["a"]):
        pass


def test_conflicts_are_retried_fifteen_times_a_minute_apart(monkeypatch):
    delays = []
    monkeypatch.setattr("tieout.sources.claims.sleep", delays.append)

    def write():
        raise WriteConflict("taken")

    with pytest.raises(WriteConflict):
        RetryPolicy().run(write)
    assert delays == pytest.approx([60] * 15, rel=0.1)
