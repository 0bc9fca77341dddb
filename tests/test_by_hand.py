"""Tests with hand-computed results, for queries whose reference SQL could share a bug with the code.

The garbled names and malformed messages are synthetic test data.
"""

import pytest

from headcount.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, WEEK_MS, to_ms
from headcount.plans import audits, event_reports, lookups, topics, traffic
from headcount.sources.tables import SCHEMAS
from tests.builders import (
    make_archive_rows,
    to_multiset,
    document,
    make_log_rows,
    make_message,
    to_datetime,
    collect_multiset,
    wrapped,
    write_file,
)

NOON_MS = to_ms("2024-01-15 12:00")


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query on the given tables; all others are empty."""

    def run_query(query, **tables):
        for name in SCHEMAS:
            write_file(tmp_path / f"{name}.parquet", name, tables.get(name, []))
        return collect_multiset(query(spark, str(tmp_path)))

    return run_query


def make_timed_log_rows(*timed_values) -> list[dict]:
    rows = make_log_rows([value for _, value in timed_values])
    return [
        {**row, "timestamp": to_datetime(ms)}
        for row, (ms, _) in zip(rows, timed_values)
    ]


def requests(*request_specs) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "route": route,
            "argument": argument,
            "requested_at": to_datetime(ms),
        }
        for request_id, (route, argument, ms) in enumerate(request_specs)
    ]


def test_as_of_lookup_returns_latest_state_at_request_time(answer):
    log_rows = make_timed_log_rows(
        (10, make_message(event_name="First")),
        (20, make_message(event_name="Overtaken")),
        (20, make_message(event_name=None, time=5, group_city="Ely")),
        (25, make_message(event_name="No group", group_id=None)),
    )
    request_rows = requests(
        ("q3", "80", 9), ("q3", "080", 10), ("q3", "80", 30), ("q3", "7", 30)
    )
    assert answer(
        lookups.event_details_as_of,
        rsvp_log=log_rows,
        api_requests=request_rows * 2,
        stored_events=[{"event_id": 80, "event_name": "Old"}],
    ) == to_multiset(
        (0, 80, "stored", "Old", None, None, None),
        (1, 80, "log", "First", to_ms("2024-02-01"), "Trail Club", "Reno"),
        (2, 80, "log", None, 5, "Trail Club", "Ely"),
        (3, 7, "none", None, None, None, None),
    )


def test_legacy_decoder_drops_messages_with_quotes_and_garbles_accents(answer):
    values = [
        make_message(),
        make_message(event_id="1", group_name='Say "hi"'),
        make_message(event_id="2", group_topics=["Café"]),
        make_message(event_id="3", group_state="É"),
        document(event_id=None).encode(),
        b"junk",
    ]
    assert answer(
        audits.legacy_decode_damage, rsvp_log=make_log_rows(values)
    ) == to_multiset((0, 1, "lost", "1"), (0, 2, "garbled", "2"), (0, 4, "lost", None))


def test_drop_audit_reports_first_failed_check_per_target(answer):
    incomplete_message = make_message(
        event_id="x", group_id=None, group_state="", group_topics=[None]
    )
    values = [None, b"{}", incomplete_message]
    outcomes_by_target = {
        "country_report": ["no_mtime", "accepted"],
        "state_report": ["no_mtime", "accepted"],
        "topic_report": ["no_mtime", "no_topic_name"],
        "cities": ["no_group_city", "accepted"],
        "groups": ["no_group_city", "no_group_id"],
        "events": ["no_event_id", "bad_event_id"],
    }
    assert answer(
        audits.output_drop_audit, rsvp_log=make_log_rows(values)
    ) == to_multiset(
        *(
            (target, outcome, 1)
            for target, outcomes in outcomes_by_target.items()
            for outcome in ["unreadable", *outcomes]
        )
    )


def test_consistency_audit_detects_each_mismatch_type(answer):
    reno = {"group_country": "us", "group_city": "Reno"}
    assert answer(
        audits.serving_consistency_audit,
        stored_cities=[reno],
        stored_city_groups=[{"group_city": "Reno", "group_id": 1}],
        stored_events=[
            {"event_id": 1, **reno},
            {"event_id": 2, "group_topics": ["a", "b"]},
            {"event_id": 3},
        ],
        stored_group_events=[
            {"group_id": 1, "event_id": 1, **reno},
            {"group_id": 2, "event_id": 1, **reno, "group_country": "US"},
            {"group_id": 1, "event_id": 2, "group_topics": ["b", "a"]},
            {"group_id": 1, "event_id": 4},
        ],
    ) == to_multiset(
        ("listing_missing", 1, 2),
        ("city_missing", 1, 2),
        ("details_differ", 2, None),
        ("group_row_missing", 3, None),
        ("event_missing", 4, 1),
    )


def test_lateness_buckets_have_exclusive_upper_bounds(answer):
    delays = [-1, 0, MINUTE_MS - 1, MINUTE_MS, HOUR_MS, HOUR_MS + 1, DAY_MS]
    log_rows = make_timed_log_rows(
        *((NOON_MS, make_message(mtime=NOON_MS - delay)) for delay in delays)
    )
    assert answer(traffic.message_lateness, rsvp_log=log_rows) == to_multiset(
        (NOON_MS, "ahead", 1, -1, 0),
        (NOON_MS, "under_1m", 2, MINUTE_MS - 1, 0),
        (NOON_MS, "under_1h", 1, MINUTE_MS, 0),
        (NOON_MS, "under_1d", 2, HOUR_MS + 1, 1),
        (NOON_MS, "later", 1, DAY_MS, 1),
    )


def test_late_message_corrects_report_runs_up_to_arrival_time(answer):
    two_pm_ms = NOON_MS + 2 * HOUR_MS
    three_pm_ms = NOON_MS + 3 * HOUR_MS
    log_rows = make_timed_log_rows(
        (two_pm_ms - 1, make_message(mtime=NOON_MS)),
        (three_pm_ms, make_message(mtime=NOON_MS + HOUR_MS - 1)),
    )
    assert answer(traffic.late_report_corrections, rsvp_log=log_rows) == to_multiset(
        (two_pm_ms, "us", 1, 2, three_pm_ms), (three_pm_ms, "us", 1, 2, three_pm_ms)
    )


def test_traffic_anomalies_flag_spikes_then_drops_as_baseline_shifts(answer):
    start_ms = to_ms("2023-12-20 09:00")
    high_traffic = [{"mtime": start_ms + day * DAY_MS} for day in range(5)] * 5
    low_traffic = [{"mtime": start_ms, "group_country": "fr"}] * 4
    assert answer(
        traffic.traffic_anomalies,
        rsvp_archive=make_archive_rows(high_traffic + low_traffic) * 2,
    ) == to_multiset(
        *(("us", start_ms + day * DAY_MS, 5, 0, "spike") for day in range(4)),
        *(("us", start_ms + day * DAY_MS, 0, 5, "drop") for day in range(5, 9)),
    )


def test_trending_topics_compare_against_previous_calendar_week(answer):
    monday_ms = to_ms("2024-01-01")
    topics_by_mtime = {
        monday_ms - 1: ["a", "a", "b"],
        monday_ms: [*"aabbcc", None],
        monday_ms + 2 * WEEK_MS: ["a"],
    }
    archive_rows = make_archive_rows(
        [{"mtime": ms, "group_topics": names} for ms, names in topics_by_mtime.items()]
    )
    assert answer(topics.trending_topics, rsvp_archive=archive_rows * 2) == to_multiset(
        ("us", monday_ms - WEEK_MS, "a", 2, 0, 1),
        ("us", monday_ms - WEEK_MS, "b", 1, 0, 2),
        ("us", monday_ms, "c", 2, 0, 1),
        ("us", monday_ms, "b", 2, 1, 2),
        ("us", monday_ms + 2 * WEEK_MS, "a", 1, 0, 1),
    )


def test_name_is_repaired_only_if_correct_form_is_more_frequent(answer):
    names = ["Café", "Cafu00e9", "Café", "Zoë", "Zou00eb", "Zou00eb"]
    city_group_rows = [
        {"group_id": group_id, "group_city": "Reno", "group_name": name}
        for group_id, name in enumerate(["Cafu00e9", "Cafu00e9", "Zou00eb", "Café"])
    ]
    assert answer(
        audits.stored_name_repairs,
        rsvp_archive=make_archive_rows([{"group_name": name} for name in names]),
        stored_city_groups=city_group_rows,
    ) == to_multiset(("groups_by_city", "group_name", "Cafu00e9", 2, "Café"))


def test_attendance_counts_only_latest_rsvp_per_member(answer):
    def make_rsvp(member_id: str, mtime: int, response: str, guests: str) -> bytes:
        rsvp_fields = f'"member":{{"member_id":{member_id}}},"response":"{response}","guests":{guests}'
        return wrapped(f"{document(mtime=mtime)[:-1]},{rsvp_fields}}}")

    values = [
        *(
            make_rsvp("1", 2, "yes", "3"),
            make_rsvp("1", 1, "no", "0"),
            make_rsvp("1", 3, "Yes", "9"),
        ),
        *(make_rsvp("2", 5, "yes", "1"), make_rsvp("2", 5, "no", "1")),
        *(
            make_rsvp("3", 1, "yes", "-1"),
            make_rsvp("4", 1, "yes", '"2"'),
            make_rsvp("5", 1, "yes", "2147483648"),
        ),
        *(make_rsvp('"6"', 1, "yes", "1"), make_rsvp("7.0", 1, "no", "1")),
    ]
    actual = answer(event_reports.event_attendance, rsvp_log=make_log_rows(values))
    assert actual == to_multiset(("80", 4, 1, 3, 7))


def test_lookup_service_returns_expected_responses(answer):
    request_specs = [
        ("q1", "x"),
        ("q2", "us"),
        ("q2", None),
        ("q3", " 080"),
        ("q3", "8.0"),
        ("q3", "5"),
    ]
    request_specs += [
        ("q4", "Reno"),
        ("q5", "8"),
        ("q5", "8"),
        ("q5", "9"),
        ("report", "1"),
    ]
    event_json_prefix = (
        '{"event_id":80,"event_name":"é\\u001f\\n","time":null,"group_topics":["a",null],'
        '"group_name":"Trail Club","group_country":"us","group_city":"Reno"'
    )
    assert answer(
        lookups.lookup_service_run,
        api_requests=requests(*((*request, 0) for request in request_specs)) * 2,
        rsvp_log=make_log_rows(
            [make_message(event_name="é\x1f\n", time=None, group_topics=["a", None])]
        ),
        stored_events=[{"event_id": 80, "time": 1}],
        stored_cities=[{"group_country": "fr", "group_city": "Nice"}],
    ) == to_multiset(
        ("q1", "x", 1, "found", '"fr"'),
        ("q1", "x", 1, "found", '"us"'),
        ("q2", "us", 1, "found", '"Reno"'),
        ("q2", None, 1, "bad_request", None),
        ("q3", " 080", 1, "found", event_json_prefix + "}"),
        ("q3", "8.0", 1, "bad_request", None),
        ("q3", "5", 1, "not_found", None),
        (
            "q4",
            "Reno",
            1,
            "found",
            '{"group_city":"Reno","group_name":"Trail Club","group_id":8}',
        ),
        ("q5", "8", 2, "found", event_json_prefix + ',"group_id":8}'),
        ("q5", "9", 1, "not_found", None),
    )
