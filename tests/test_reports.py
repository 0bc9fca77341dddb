"""Tests for report windows, documents and the report store."""

import json
from collections import Counter
from pathlib import Path

import pytest

from headcount.functions.clock import DAY_MS, HOUR_MS
from headcount.jobs import hourly
from headcount.operators import event_reports, records, report_documents, reports
from headcount.operators.reports import COUNTRIES, STATES, TOPICS
from headcount.sources.report_store import ReportStore
from tests.builders import (
    IN_WINDOW_MS,
    RUN,
    RUN_MS,
    make_archive_df,
    to_multiset,
    make_log_df,
    make_message,
    collect_multiset,
)


def entries(df):
    return collect_multiset(
        records.filter_not_null(df, "place").select(
            "question", "place", "item", "total"
        )
    )


def fetch_documents(store, run_ms=RUN_MS) -> dict[int, str]:
    chunks_by_question = {
        question: store.documents.fetch(question, run_ms) for question in (1, 2, 3)
    }
    return {
        question: b"".join(chunks).decode()
        for question, chunks in chunks_by_question.items()
        if chunks
    }


def read_files(folder) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in Path(folder).rglob("[pq]*.*")}


@pytest.mark.parametrize("report", reports.REPORTS)
def test_window_includes_start_and_excludes_end(spark, report):
    start = RUN_MS - (report.hours + 1) * HOUR_MS
    end = RUN_MS - HOUR_MS
    times = {"early": start - 1, "first": start, "last": end - 1, "late": end}
    times["yesterday"] = start - DAY_MS
    messages = [
        make_message(mtime=t, group_country=name, group_state=name)
        for name, t in times.items()
    ]
    report_df = hourly.compute_run(
        "2024-01-16 05:59:59", make_log_df(spark, messages), [report]
    )
    assert collect_multiset(report_df.select("place", "run_ms")) == to_multiset(
        ("first", RUN_MS), ("last", RUN_MS)
    )


@pytest.mark.parametrize("hours", [3, 6])
def test_clock_windows_wrap_at_midnight_on_any_date(spark, hours):
    times_df = spark.range(-48, 48).selectExpr("id", f"id * {HOUR_MS} + 1 AS mtime")
    result_df = times_df.select(
        "id", *(reports.in_clock_window(run_hour, hours) for run_hour in range(24))
    )
    for hour, *in_window in result_df.collect():
        expected_hours = {(hour + offset) % 24 for offset in range(2, hours + 2)}
        assert in_window == [run_hour in expected_hours for run_hour in range(24)]


def test_rejects_invalid_questions_and_hours():
    for question in (0, 4, "01", None):
        with pytest.raises(ValueError, match="no question"):
            reports.get_report(question)
    with pytest.raises(ValueError, match="0 to 23"):
        reports.in_clock_window(24, 6)


def test_compute_for_all_runs_matches_individual_runs(spark, awkward_tables):
    log_df = spark.read.parquet(f"{awkward_tables}/rsvp_log.parquet")
    records_df = records.from_log(log_df)
    for run_ms in (RUN_MS - 4 * HOUR_MS, RUN_MS + 3 * HOUR_MS):
        result_df = reports.compute_for_all_runs(records_df).filter(
            f"run_ms = {run_ms}"
        )
        assert (
            entries(result_df)
            == entries(reports.compute_for_run(records_df, run_ms))
            != to_multiset()
        )


def test_backfill_handles_extreme_timestamps(spark, tmp_path):
    times = [2**63 - 1, -(2**63), 17 * 10**14, -1]
    archive_df = make_archive_df(spark, [{"mtime": time} for time in times])
    store = ReportStore(spark, str(tmp_path))
    hourly.backfill(archive_df, COUNTRIES, store)
    assert entries(store.read()) == to_multiset(*[(1, "us", "", 1)] * 18)
    assert (
        event_reports.count_active_events(
            records.archive_to_records(archive_df)
        ).count()
        == 18
    )


def test_hourly_run_writes_expected_json_documents(spark, tmp_path):
    log_df = make_log_df(
        spark,
        [
            make_message(group_name='Café "Ü"\n', group_topics=["b", "b", "a"]),
            make_message(group_name="Ants", group_topics=["a", None, None, None]),
            make_message(group_name="Ants", group_topics=None),
            make_message(group_name=None, group_topics=[]),
            make_message(
                group_country="fr", group_state="", group_name=None, group_topics=[None]
            ),
            make_message(group_country=None, group_state=None),
            make_message(mtime=None),
        ],
    )
    store = ReportStore(spark, str(tmp_path))
    hourly.run_hourly_reports(RUN, log_df, store)
    expected = {
        1: '{"time_start":"22:00","time_end":"4:00","statistics":[{"fr":1},{"us":4}]}',
        2: '{"time_start":"1:00","time_end":"4:00","statistics":'
        '[{"":[]},{"NV":["Ants","Ants","Café \\"Ü\\"\\n"]}]}',
        3: '{"time_start":"22:00","time_end":"4:00","statistics":[{"us":{"a":2}}]}',
    }
    assert fetch_documents(store) == expected
    for question, text in expected.items():
        assert (
            tmp_path / f"documents/2024-01-16/q{question}_5.json"
        ).read_bytes() == text.encode()
    assert collect_multiset(store.sizes()) == to_multiset(
        (1, RUN_MS, 2), (2, RUN_MS, 2), (3, RUN_MS, 1)
    )


def test_large_document_is_single_compact_file_built_from_bounded_fragments(
    spark, tmp_path
):
    totals = {
        "Hot 😀": 300_000,
        "Warm [": 1001,
        **{f"] Club {n}": 1 for n in range(6000)},
    }
    rows = [
        (2, RUN_MS, state, name, n)
        for state in ("AA", "BB")
        for name, n in totals.items()
    ]
    schema = "question int, run_ms long, place string, item string, total long"
    rows = spark.createDataFrame(rows, schema)
    store = ReportStore(spark, str(tmp_path))
    report_keys_df = rows.select("question", "run_ms").distinct()
    store.write(rows, report_keys_df)

    names = sorted(Counter(totals).elements())
    expected_doc = {
        "time_start": "1:00",
        "time_end": "4:00",
        "statistics": [{"AA": names}, {"BB": names}],
    }
    expected_json = json.dumps(expected_doc, ensure_ascii=False, separators=(",", ":"))
    assert list(read_files(tmp_path / "documents").values()) == [expected_json.encode()]
    chunks = sorted(
        store.documents.read_pieces(STATES, RUN_MS, piece_bytes=100_001).collect()
    )
    assert len(chunks) > 50
    assert (
        "".join(chunk.text for chunk in chunks)
        == fetch_documents(store)[2]
        == expected_json
    )
    max_commas = max(
        row.text.count(",")
        for row in report_documents.build_fragments(rows, report_keys_df).collect()
    )
    assert max_commas < report_documents.NAMES_PER_FRAGMENT


def test_rerun_overwrites_only_selected_reports_even_with_empty_input(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    log_df = make_log_df(spark, [make_message()])
    hourly.run_hourly_reports("2024-01-16 06:00", log_df, store)
    other_run_files = read_files(tmp_path)
    hourly.run_hourly_reports(RUN, log_df, store)
    hourly.run_hourly_reports(RUN, make_log_df(spark, []), store, [COUNTRIES, STATES])

    assert other_run_files.items() <= read_files(tmp_path).items()
    assert entries(store.read_run(RUN_MS)) == to_multiset((3, "us", "Outdoors", 1))
    statistics = {
        key: json.loads(text)["statistics"]
        for key, text in fetch_documents(store).items()
    }
    assert statistics == {1: [], 2: [], 3: [{"us": {"Outdoors": 1}}]}


def test_store_does_not_serve_report_from_different_day(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path / "reports"))
    assert store.read().count() == 0
    hourly.run_hourly_reports(RUN, make_log_df(spark, [make_message()]), store)
    assert fetch_documents(store, RUN_MS + DAY_MS) == {}
    assert store.read_run(RUN_MS + DAY_MS).count() == 0
    assert all(
        "question=3/" in path for path in store.read_run(RUN_MS, [TOPICS]).inputFiles()
    )


def test_partial_backfill_resumes_without_double_counting(spark, tmp_path):
    archive_df = make_archive_df(
        spark, [{"mtime": IN_WINDOW_MS + hour * HOUR_MS} for hour in range(8)]
    )
    resumed_store, reference_store = (
        ReportStore(spark, str(tmp_path / name)) for name in ("one", "other")
    )
    hourly.backfill(archive_df.filter("msg_id < 3"), STATES, resumed_store)
    hourly.backfill(archive_df.union(archive_df), STATES, resumed_store)
    hourly.backfill(archive_df, STATES, reference_store)
    assert collect_multiset(resumed_store.read()) == collect_multiset(
        reference_store.read()
    )
    assert resumed_store.read().groupBy().sum("total").first()[0] == 8 * STATES.hours
