"""Tests for the serving tables and their lookups."""

import pytest
from pyspark.errors import AnalysisException

from headcount.functions.clock import DAY_MS
from headcount.jobs import upkeep
from headcount.operators import lookups, records
from headcount.operators.serving import (
    CITIES,
    EVENTS_BY_GROUP,
    EVENTS_BY_ID,
    GROUPS_BY_CITY,
    SERVING_TABLES,
)
from headcount.sources.batch_table import BatchTable
from headcount.sources.log import FileLog
from headcount.sources.serving_store import FileStore, Releases
from headcount.sources.tables import read_table, table_path
from tests.builders import (
    IN_WINDOW_MS,
    make_archive_df,
    to_multiset,
    make_log_df,
    make_message,
    to_datetime,
    collect_multiset,
)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Return a store with two batches upserted out of order, newest first."""
    older_batch = [
        make_message(),
        make_message(event_id="x", group_id=9, group_city="Ely", group_name="Ely Club"),
    ]
    newer_batch = [
        make_message(
            event_id=" 080", group_id=9, event_name=None, group_topics=None, mtime=None
        ),
        make_message(event_id="81", group_id=None, group_country="fr"),
        make_message(
            event_id="82",
            group_city=None,
            group_country="de",
            group_topics=["a", None, "a"],
        ),
    ]
    file_store = FileStore(spark, str(tmp_path_factory.mktemp("tables")))
    for log_df in (
        make_log_df(spark, newer_batch, 10),
        make_log_df(spark, older_batch),
    ):
        for table in SERVING_TABLES:
            file_store.upsert(table, table.writes(records.from_log(log_df)))
    return file_store


def look_up(store, lookup, key, *columns):
    return collect_multiset(
        lookup.one(store.read(lookup.table), key).select(*columns or "*")
    )


def test_excludes_countries_without_city(store):
    assert collect_multiset(lookups.countries(store.read(CITIES))) == to_multiset(
        ("us",), ("fr",)
    )
    assert look_up(store, lookups.CITIES_OF_COUNTRY, "us") == to_multiset(
        ("us", "Reno"), ("us", "Ely")
    )


def test_latest_message_overwrites_entire_row_including_nulls(store):
    assert look_up(
        store, lookups.EVENT_BY_ID, 80, "event_name", "group_topics"
    ) == to_multiset((None, []))
    assert look_up(store, lookups.EVENT_BY_ID, "+82 ", "group_topics") == to_multiset(
        (["a", None, "a"],)
    )


def test_relocated_group_is_listed_in_both_cities(store):
    assert look_up(store, lookups.GROUPS_OF_CITY, "Ely") == to_multiset(
        ("Ely", 9, "Ely Club")
    )
    assert look_up(store, lookups.GROUPS_OF_CITY, "Reno", "group_id") == to_multiset(
        (8,), (9,)
    )


def test_shared_event_is_listed_under_both_groups(store):
    for group_id, expected_events in {
        8: to_multiset((80, "Hike"), (82, "Hike")),
        9: to_multiset((80, None)),
    }.items():
        assert (
            look_up(store, lookups.EVENTS_OF_GROUP, group_id, "event_id", "event_name")
            == expected_events
        )


@pytest.mark.parametrize(
    "lookup", lookups.KEYED_LOOKUPS, ids=lambda lookup: lookup.route
)
def test_unknown_and_invalid_keys_return_no_rows(store, lookup):
    for key in ("US", "reno", "81", "8.0", "9" * 30):
        result_df = lookup.one(store.read(lookup.table), key)
        assert result_df.columns == lookup.table.columns
        assert result_df.isEmpty()


def test_lookup_predicate_is_pushed_down_through_merge(store, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", 1000)
    lookups.EVENTS_OF_GROUP.one(store.read(EVENTS_BY_GROUP), "08").explain()
    assert "EqualTo(group_id,8)" in capsys.readouterr().out


@pytest.mark.parametrize("table", SERVING_TABLES, ids=lambda table: table.name)
def test_merge_log_is_idempotent(spark, awkward_tables, tmp_path, table):
    stored_df = read_table(spark, awkward_tables, table.stored_as)
    log_df = read_table(spark, awkward_tables, "rsvp_log")
    merged_df = upkeep.merge_log(table, stored_df, log_df, str(tmp_path / "once"))
    remerged_df = upkeep.merge_log(table, merged_df, log_df, str(tmp_path / "twice"))
    assert collect_multiset(remerged_df.drop("outcome")) == collect_multiset(
        merged_df.drop("outcome")
    )
    assert merged_df.drop("outcome").dtypes == stored_df.dtypes
    assert remerged_df.filter("outcome = 'inserted'").isEmpty()


def test_merge_log_fails_if_output_path_exists(spark, awkward_tables, tmp_path):
    stored_df = read_table(spark, awkward_tables, CITIES.stored_as)
    with pytest.raises(AnalysisException, match="already exists"):
        upkeep.merge_log(
            CITIES, stored_df, make_log_df(spark, [make_message()]), str(tmp_path)
        )


def test_compacting_daily_batches_preserves_lookup_results(spark, tmp_path):
    updates = [(0, "A"), (0, "B"), (1, "C"), (3, None)]
    archive_df = make_archive_df(
        spark,
        [
            {"arrived_at": to_datetime(day * DAY_MS), "group_name": name}
            for day, name in updates
        ],
    )
    daily_store = FileStore(spark, str(tmp_path))
    versions_df = upkeep.load_daily_batches(daily_store, GROUPS_BY_CITY, archive_df)
    assert collect_multiset(versions_df.select("group_name")) == to_multiset(
        ("B",), ("C",), (None,)
    )
    assert len(list(tmp_path.rglob("day=*"))) == 3
    for _ in range(2):
        assert look_up(daily_store, lookups.GROUPS_OF_CITY, "Reno") == to_multiset(
            ("Reno", 8, None)
        )
        daily_store.table(GROUPS_BY_CITY).compact()


def test_rebuild_publishes_all_tables_atomically(spark, tmp_path, monkeypatch):
    releases = Releases(spark, str(tmp_path))
    late_archive_df = make_archive_df(
        spark, [{"arrived_at": to_datetime(IN_WINDOW_MS + DAY_MS)}]
    )

    def rebuild(name: str) -> None:
        log = FileLog(spark, str(tmp_path / f"log-{name}"))
        log.append(make_log_df(spark, [make_message(event_name=name)]))
        upkeep.rebuild(late_archive_df, log, releases)

    def get_served_event_names():
        return look_up(releases.current(), lookups.EVENT_BY_ID, 80, "event_name")

    def fail_on_cities_load(table, df, original_load=BatchTable.load):
        if table.path.endswith(CITIES.name):
            raise OSError("disk full")
        original_load(table, df)

    assert get_served_event_names() == to_multiset()
    rebuild("first")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(BatchTable, "load", fail_on_cities_load)
        rebuild("broken")
    assert get_served_event_names() == to_multiset(("first",))
    assert releases.live() == [releases.current()]
    rebuild("second")
    assert get_served_event_names() == to_multiset(("second",))


def test_rebuild_matches_tables_built_from_all_records(spark, awkward_tables, tmp_path):
    archive_df = read_table(spark, awkward_tables, "rsvp_archive")
    log_df = read_table(spark, awkward_tables, "rsvp_log")
    releases = Releases(spark, str(tmp_path))
    upkeep.rebuild(
        archive_df, FileLog(spark, table_path(awkward_tables, "rsvp_log")), releases
    )
    all_records_df = records.archive_to_records(archive_df).unionByName(
        records.from_log(log_df), True
    )
    for table in (CITIES, GROUPS_BY_CITY, EVENTS_BY_ID, EVENTS_BY_GROUP):
        rebuilt_df = releases.current().read(table).select(*table.columns)
        assert collect_multiset(rebuilt_df) == collect_multiset(
            table.build(all_records_df)
        )
