"""Tests that streaming results are unaffected by batching, input order, restarts and replays."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from headcount.functions.clock import MINUTE_MS
from headcount.jobs import upkeep
from headcount.operators import records
from headcount.operators.serving import CITIES, SERVING_TABLES
from headcount.plans import serving, streams
from headcount.sources.housekeeping import Housekeeper
from headcount.sources.log import FileLog
from headcount.sources.serving_store import FileStore, Releases
from headcount.sources.tables import SCHEMAS, table_path
from headcount.streaming import drills
from headcount.streaming.events import EventBursts
from headcount.streaming.ingest import start_ingest
from headcount.streaming.reports import CountryWindows, TopTopics
from headcount.streaming.resends import DistinctMessages
from tests.builders import (
    make_archive_df,
    assert_matches_sql,
    to_multiset,
    make_log_rows,
    make_message,
    collect_multiset,
    write_file,
)

STREAMED_TABLES = ("rsvp_log", "api_requests")
CASES = [
    (serving.stream_ingest, serving.SERVING_TABLES_SQL),
    (streams.stream_country_windows, streams.COUNTRY_WINDOWS_SQL),
    (streams.stream_state_windows, streams.STATE_WINDOWS_SQL),
    (streams.stream_top_topics, streams.TOP_TOPICS_SQL),
    (streams.stream_drop_resends, streams.DISTINCT_MESSAGES_SQL),
    (streams.stream_event_tallies, streams.EVENT_COUNTS_SQL),
    (streams.stream_event_bursts, streams.EVENT_BURSTS_SQL),
    (streams.stream_lookup_hit_rates, streams.HIT_RATES_SQL),
]


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    for checksum in [
        *last_commit.parent.glob(f".{last_commit.name}.*"),
        *last_commit.parent.glob(f"{last_commit.name}.*"),
    ]:
        checksum.unlink()


class IncrementalLog:
    """File-backed test log that appends one Parquet file per `send` call."""

    def __init__(self, spark, folder: Path):
        folder.mkdir()
        self.folder = folder
        self.log = FileLog(spark, str(folder))
        self.sent = 0

    def send(self, *values: bytes):
        write_file(
            self.folder / f"{self.sent}.parquet",
            "rsvp_log",
            make_log_rows(values, self.sent),
        )
        self.sent += len(values)
        return self.log.stream()


@pytest.fixture
def inbox(spark, tmp_path):
    return IncrementalLog(spark, tmp_path / "log")


@pytest.mark.parametrize(
    ("query", "statement"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_matches_sql_with_out_of_order_batches_restarts_and_replay(
    spark, awkward_tables, tmp_path, monkeypatch, query, statement
):
    tables_dir = tmp_path / "tables"
    work_dir = tmp_path / "work"
    monkeypatch.setattr(f"{query.__module__}.new_folder", lambda *_: str(work_dir))
    for batch_index in range(3):
        for name in SCHEMAS if batch_index == 0 else STREAMED_TABLES:
            rows = pq.read_table(table_path(awkward_tables, name)).to_pylist()
            random.Random(0).shuffle(rows)
            batch_rows = rows[batch_index::3] if name in STREAMED_TABLES else rows
            write_file(
                tables_dir / f"{name}.parquet/{batch_index}.parquet", name, batch_rows
            )
        result_df = query(spark, str(tables_dir))
        if batch_index == 1:
            delete_last_commit(work_dir / "progress")
    assert_matches_sql(result_df, awkward_tables, statement)


def test_ingest_processes_new_files_and_skips_empty_batches(spark, inbox, tmp_path):
    store = FileStore(spark, str(tmp_path / "tables"))
    query = start_ingest(inbox.log, store, str(tmp_path / "progress"))
    try:
        inbox.send(b"unreadable")
        query.processAllAvailable()
        assert store.table(CITIES).version().number == 0
        inbox.send(make_message())
        query.processAllAvailable()
        assert collect_multiset(store.read(CITIES)) == to_multiset(("us", "Reno"))
    finally:
        query.stop()


def test_ingest_with_restart_recovers_partially_written_batch(
    spark, awkward_tables, tmp_path
):
    log_path = table_path(awkward_tables, "rsvp_log")
    store = drills.ingest_with_restart(spark, log_path, str(tmp_path))
    table_versions = {
        table.name: store.table(table).version().number for table in SERVING_TABLES
    }
    assert table_versions == {
        "cities": 4,
        "events_by_id": 4,
        "groups_by_city": 3,
        "events_by_group": 3,
    }
    records_df = records.from_log(spark.read.parquet(log_path))
    for table in SERVING_TABLES:
        assert collect_multiset(
            store.read(table).select(*table.columns)
        ) == collect_multiset(table.build(records_df))


def test_ingest_restarts_with_new_checkpoint_on_populated_tables(
    spark, inbox, tmp_path
):
    store = FileStore(spark, str(tmp_path / "tables"))
    for city in ("Reno", "Ely"):
        inbox.send(make_message(group_city=city))
        start_ingest(
            inbox.log, store, str(tmp_path / f"progress-{city}"), None
        ).awaitTermination()
    assert collect_multiset(store.read(CITIES)) == to_multiset(
        ("us", "Reno"), ("us", "Ely")
    )


def test_rebuild_during_ingest_loses_no_messages(spark, inbox, tmp_path):
    releases = Releases(spark, str(tmp_path / "tables"))
    checkpoint_dir = str(tmp_path / "progress")
    archive_df = make_archive_df(spark, [{"group_city": "Archived"}])

    def ingest_and_read_cities(city: str) -> set[str]:
        inbox.send(make_message(group_city=city))
        query.processAllAvailable()
        return {row.group_city for row in releases.read(CITIES).collect()}

    query = start_ingest(inbox.log, releases, checkpoint_dir)
    try:
        assert ingest_and_read_cities("A") == {"A"}
        with Releases(spark, releases.root).draft() as draft:
            snapshot_df = inbox.log.read()
            assert ingest_and_read_cities("During") == {"A", "During"}
            upkeep.load_history(draft, archive_df, snapshot_df)
        assert ingest_and_read_cities("B") == {"Archived", "A", "During", "B"}
        query.stop()
        query = start_ingest(inbox.log, releases, checkpoint_dir)
        assert ingest_and_read_cities("C") == {"Archived", "A", "During", "B", "C"}
    finally:
        query.stop()


def test_cleanup_deletes_only_superseded_releases_from_current_run(spark, tmp_path):
    manager_with_cleanup = Releases(
        spark, str(tmp_path), housekeeper=Housekeeper(timedelta(0))
    )
    release_dirs = []
    for manager in (
        Releases(spark, str(tmp_path)),
        manager_with_cleanup,
        manager_with_cleanup,
    ):
        with manager.draft() as draft:
            release_dirs.append(Path(draft.root))
    manager_with_cleanup.housekeeper.reclaim(spark)
    assert [path.exists() for path in release_dirs] == [True, False, True]


def test_relay_with_restart_stops_mid_stream_and_replays(
    spark, awkward_tables, tmp_path
):
    log = drills.relay_with_restart(
        spark, table_path(awkward_tables, "feed_lines"), str(tmp_path)
    )
    committed_batches = {
        checkpoint: sorted(
            path.name for path in (tmp_path / checkpoint / "commits").glob("[0-9]")
        )
        for checkpoint in ("progress", "progress-before-commit")
    }
    assert committed_batches == {
        "progress": ["0"],
        "progress-before-commit": ["0", "1", "2"],
    }
    assert set(collect_multiset(log.scan().select("partition", "offset")).values()) == {
        1
    }


def test_late_message_merges_two_bursts(spark, inbox, tmp_path):
    bursts = EventBursts(spark, str(tmp_path / "bursts"))

    def send_and_collect(*minutes: float):
        stream = inbox.send(
            *(make_message(mtime=int(minute * MINUTE_MS)) for minute in minutes)
        )
        results = bursts.catch_up(stream).collect()
        return {
            (row.start_ms / MINUTE_MS, row.end_ms / MINUTE_MS, row.messages)
            for row in results
        }

    assert send_and_collect(0, 30, 90, 100) == set()
    assert send_and_collect(110, 140.5) == {(90, 110, 3)}
    assert send_and_collect(60) == {(0, 110, 6)}
    assert send_and_collect(5, 111) == {(0, 140.5, 9)}


def test_top_topic_change_leaves_no_stale_rows(spark, inbox, tmp_path):
    top_topics = TopTopics(spark, str(tmp_path / "top"))

    def send_and_collect(*topics: str):
        result_df = top_topics.catch_up(inbox.send(make_message(group_topics=topics)))
        return collect_multiset(result_df.select("item", "total"))

    assert send_and_collect("b", "b", "a") == to_multiset(*[("b", 2)] * 6)
    assert send_and_collect("a", "c") == to_multiset(*[("a", 2)] * 6)
    assert send_and_collect("c", "c") == to_multiset(*[("c", 3)] * 6)


def test_deduplication_preserves_raw_bytes(spark, inbox, tmp_path):
    deduplicator = DistinctMessages(spark, str(tmp_path / "distinct"))
    # Synthetic values that are invalid UTF-8 and would be indistinguishable if decoded.
    deduplicator.catch_up(inbox.send(b"\xff", b"\xfe", b"", b"\xff"))
    deduplicated_df = deduplicator.catch_up(inbox.send(b"\xff", None)).select(
        "offset", "value", "copies"
    )
    assert collect_multiset(deduplicated_df) == to_multiset(
        (0, b"\xff", 3), (1, b"\xfe", 1)
    )


def test_start_rejects_existing_output_without_checkpoint(spark, inbox, tmp_path):
    deduplicator = DistinctMessages(spark, str(tmp_path / "distinct"))
    deduplicator.catch_up(inbox.send(make_message()))
    deduplicator.progress = str(tmp_path / "elsewhere")
    with pytest.raises(ValueError, match="count messages twice"):
        deduplicator.start(inbox.send(make_message()))


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, inbox, tmp_path
):
    original_conf = spark.conf.getAll
    query = CountryWindows(spark, str(tmp_path / "windows")).start(
        inbox.send(make_message()), None
    )
    query.awaitTermination()
    assert any(
        "rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.getAll == original_conf
