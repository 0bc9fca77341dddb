"""Replays, folding and stops in a table that is written in batches."""

import threading
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from headcount.sources import batch_table, files
from headcount.sources.batch_table import BatchTable
from headcount.sources.housekeeping import Housekeeper
from tests.builders import to_multiset, collect_multiset


def summed(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


@pytest.fixture
def table(spark, tmp_path):
    return BatchTable(
        spark, str(tmp_path / "table"), "key string, total bigint", ["key"], summed
    )


@pytest.fixture
def batch(spark):
    return spark.sql("VALUES ('a', 1L), ('a', 1L), ('b', 5L)").toDF("key", "total")


def test_new_table_is_empty(table):
    table.compact()
    assert table.read().columns == ["key", "total"]
    assert table.read().count() == 0


def test_batch_replay_is_idempotent(table, batch):
    for batch_id in (0, 0, 3, 3):
        table.add_once(batch, batch_id)
    assert collect_multiset(table.read()) == to_multiset(("a", 4), ("b", 10))


def test_rejects_stale_batch_id_after_checkpoint_loss(table, batch):
    table.add_once(batch, 7)
    with pytest.raises(ValueError, match="progress was lost"):
        table.add_once(batch, 0)


def test_tiered_compaction_leaves_one_directory_per_set_bit_of_batch_count(
    table, batch, monkeypatch
):
    monkeypatch.setattr(batch_table, "FAN_IN", 2)
    for num_batches in range(1, 10):
        table.add(batch)
        table.housekeeper.wait()
        assert len(table.version().folders) == num_batches.bit_count()
    assert collect_multiset(table.read()) == to_multiset(("a", 18), ("b", 45))


def test_interrupt_before_commit_leaves_table_unchanged(table, batch, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    table.add_once(batch, 0)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "create_text", raise_interrupt)
        table.add_once(batch, 1)
    assert collect_multiset(table.read()) == to_multiset(("a", 2), ("b", 5))
    table.add_once(batch, 1)
    assert collect_multiset(table.read()) == to_multiset(("a", 4), ("b", 10))
    assert [Path(path).name for path in table.superseded()] == ["000000000001.json"]


def test_finds_latest_version_across_version_directories(table, batch, monkeypatch):
    monkeypatch.setattr(batch_table, "VERSIONS_PER_SHELF", 2)
    for batch_id in range(3):
        table.add_once(batch, batch_id)
    Path(table.path, "_versions/000000002").mkdir()
    assert table.version().last_batch == 2


def test_readers_are_isolated_from_failed_and_successful_compaction(table, batch):
    table.load_batches(batch.withColumn("day", F.explode(F.lit([1, 2]))), "day")
    table.add_once(batch, 0)
    snapshot_df = table.read()
    expected = to_multiset(("a", 6), ("b", 15))

    failing_predicate = F.assert_true(F.col("key") == "a").isNull()
    failing_table = replace(table, merge=lambda rows: rows.filter(failing_predicate))
    with pytest.raises(PySparkException):
        failing_table.compact()
    assert collect_multiset(table.read()) == expected

    table.compact()
    assert collect_multiset(table.read()) == collect_multiset(snapshot_df) == expected
    assert not table.version().needs_merging


def test_concurrent_writers_do_not_lose_rows(table, batch, monkeypatch):
    def create_after_concurrent_commit(*args):
        monkeypatch.undo()
        table.add_once(batch, 0)
        files.create_text(*args)

    monkeypatch.setattr(files, "create_text", create_after_concurrent_commit)
    table.add(batch)
    assert collect_multiset(table.read()) == to_multiset(("a", 4), ("b", 10))
    assert table.version().last_batch == 0


def test_concurrent_compactions_do_not_double_count_rows(table, batch):
    def merge_with_concurrent_compaction(rows):
        table.compact()
        return summed(rows)

    table.add(batch)
    replace(table, merge=merge_with_concurrent_compaction).compact()
    assert collect_multiset(table.read()) == to_multiset(("a", 2), ("b", 5))


def test_slow_background_compaction_does_not_block_writes(table, batch, monkeypatch):
    resume_event = threading.Event()
    original_fold = BatchTable.fold
    monkeypatch.setattr(batch_table, "FAN_IN", 2)
    monkeypatch.setattr(
        BatchTable, "fold", lambda self: resume_event.wait(300) and original_fold(self)
    )
    for _ in range(3):
        table.add(batch)
    assert len(table.version().folders) == 3
    resume_event.set()
    table.housekeeper.wait()
    assert len(table.version().folders) == 1
    assert collect_multiset(table.read()) == to_multiset(("a", 6), ("b", 15))


def test_key_lookup_reads_one_file_after_compaction(spark, table, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for _ in range(2):
        table.add(spark.range(5000).selectExpr("string(id) AS key", "id AS total"))
    table.compact()
    assert len(table.read().inputFiles()) == 8
    assert len(table.read("1234").inputFiles()) == 1
    assert collect_multiset(table.read("1234")) == to_multiset(("1234", 2468))
    assert table.read("x").inputFiles() == table.read("x").collect() == []


def test_cleanup_bounds_file_count_and_preserves_files_from_previous_runs(table, batch):
    table.add(batch)
    previous_run_paths = set(Path(table.path).rglob("*"))
    no_grace_table = replace(table, housekeeper=Housekeeper(grace=timedelta(0)))
    max_file_count = 0
    for _ in range(100):
        no_grace_table.add(batch.coalesce(1))
        no_grace_table.housekeeper.wait()
        max_file_count = max(
            max_file_count, len(list(Path(table.path).rglob("[!._]*.*")))
        )
    assert max_file_count <= 20
    assert previous_run_paths < set(Path(table.path).rglob("*"))
    assert collect_multiset(table.read()) == to_multiset(("a", 202), ("b", 505))


def test_cleanup_retains_files_within_grace_period(table, batch):
    long_grace_table = replace(table, housekeeper=Housekeeper(grace=timedelta(hours=1)))
    long_grace_table.add(batch)
    snapshot_df = long_grace_table.read()
    long_grace_table.compact()
    assert collect_multiset(snapshot_df) == to_multiset(("a", 2), ("b", 5))
