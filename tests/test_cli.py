"""End-to-end CLI tests, from captured feed lines to printed output."""

import json

import pytest

from headcount.cli import main
from headcount.functions.clock import HOUR_MS
from headcount.sources.tables import SCHEMAS, table_path
from tests.builders import RUN, make_archive_rows, document, to_datetime, write_file


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command and return its stdout, expanding ``@name`` to a path under ``tmp_path``."""

    def run_command(*args: str) -> str:
        assert (
            main(
                [
                    str(tmp_path / arg[1:]) if arg.startswith("@") else arg
                    for arg in args
                ]
            )
            is None
        )
        return capsys.readouterr().out

    texts = [
        document(group_name="Café"),
        "",
        document(event_id="81", group_country="fr"),
    ]
    feed_rows = [
        {"line_id": n, "received_at": to_datetime(n), "line": text}
        for n, text in enumerate(texts)
    ]
    write_file(tmp_path / "lines/0.parquet", "feed_lines", feed_rows)
    return run_command


def parse_output_values(output: str, key: str) -> list:
    return sorted(json.loads(line)[key] for line in output.splitlines())


def test_feed_to_report_end_to_end(run, tmp_path):
    run("publish", "--lines", "@lines", "--log", "@log")
    run("report", "--log", "@log", "--reports", "@reports", "--run-time", RUN)
    report_json = run(
        "fetch", "2", "--reports", "@reports", "--run-time", "2024-01-16T06:30+01:00"
    )
    assert json.loads(report_json) == {
        "time_start": "1:00",
        "time_end": "4:00",
        "statistics": [{"NV": ["Café", "Trail Club"]}],
    }
    assert "no report 2" in main(["fetch", "2", "--reports", str(tmp_path / "reports")])


def test_backfilled_and_clock_hour_reports_are_fetched_as_stored(run, tmp_path):
    write_file(
        tmp_path / "archive/0.parquet",
        "rsvp_archive",
        make_archive_rows([{"mtime": 0}]),
    )
    run("publish", "--lines", "@lines", "--log", "@log")
    run("backfill", "1", "--archive", "@archive", "--reports", "@reports")
    run("clock", "5", "--log", "@log", "--reports", "@reports")
    assert run(
        "fetch", "1", "--reports", "@reports", "--run-time", "1970-01-01 02:00"
    ) == ('{"time_start":"19:00","time_end":"1:00","statistics":[{"us":1}]}')
    expected = (
        '{"time_start":"22:00","time_end":"4:00","statistics":[{"fr":1},{"us":1}]}'
    )
    assert run("fetch", "1", "--reports", "@reports", "--clock-hour", "5") == expected

    run("render", "--log", "@log", "--reports", "@rendered")
    assert (tmp_path / "rendered/documents/clock/q1_5.json").read_text() == expected
    assert run("fetch", "1", "--reports", "@rendered", "--run-time", RUN) == expected
    assert run("fetch", "3", "--reports", "@rendered", "--clock-hour", "0").endswith(
        ":[]}"
    )


def test_rows_seeded_after_rebuild_are_served_from_custom_table_names(run, tmp_path):
    for name in SCHEMAS:
        rows = [{"event_id": 5}] if name == "stored_events" else []
        write_file(tmp_path / f"data/{name}.parquet", name, rows)
    table_args = ["@tables", "--table-name", "events_by_id=happenings"]
    run("publish", "--lines", "@lines", "--log", "@log")
    run(
        "rebuild",
        "--archive",
        "@data/rsvp_archive.parquet",
        "--log",
        "@log",
        "--releases",
        *table_args,
    )
    run("seed", "--data", "@data", "--tables", *table_args)
    for key, expected_ids in {"5": [5], "80": [80], "6": [], "x": []}.items():
        response = json.loads(
            run("lookup", "event", key, "--list", "--tables", *table_args)
        )
        assert [entry["event_id"] for entry in response] == expected_ids
    assert len(list(tmp_path.glob("tables/release-*/happenings"))) == 1


def test_feed_to_lookups_end_to_end(run):
    run(
        "relay",
        "--lines",
        "@lines",
        "--log",
        "@log",
        "--progress",
        "@relayed",
        "--once",
    )
    run(
        "mirror",
        "--log",
        "@log",
        "--copy",
        "@copy",
        "--progress",
        "@mirrored",
        "--once",
    )
    run(
        "ingest",
        "--log",
        "@copy",
        "--tables",
        "@tables",
        "--progress",
        "@ingested",
        "--once",
    )
    countries = run("lookup", "countries", "--tables", "@tables")
    assert parse_output_values(countries, "group_country") == ["fr", "us"]
    assert parse_output_values(
        run("lookup", "cities", "fr", "--tables", "@tables"), "group_city"
    ) == ["Reno"]
    assert parse_output_values(
        run("lookup", "event", "80", "--tables", "@tables"), "group_name"
    ) == ["Café"]
    assert parse_output_values(
        run("lookup", "groups", "Reno", "--tables", "@tables"), "group_id"
    ) == [8]
    assert parse_output_values(
        run("lookup", "events", "8", "--tables", "@tables"), "event_id"
    ) == [80, 81]


def test_ingest_resumes_from_rebuilt_or_seeded_tables(run, awkward_tables):
    archive_path, log_path = (
        table_path(awkward_tables, name) for name in ("rsvp_archive", "rsvp_log")
    )
    run("publish", "--lines", "@lines", "--log", "@log")
    run(
        "rebuild",
        "--archive",
        archive_path,
        "--log",
        log_path,
        "--releases",
        "@rebuilt",
    )
    run("seed", "--data", awkward_tables, "--tables", "@seeded")
    for tables_dir in ("@rebuilt", "@seeded"):
        run(
            "ingest",
            "--log",
            "@log",
            "--tables",
            tables_dir,
            "--progress",
            f"{tables_dir}-at",
            "--once",
        )
        unused_paths = run("compact", "--tables", tables_dir)
        assert (unused_paths.count("/rows-"), unused_paths.count(".json")) == (8, 8)
        assert parse_output_values(
            run("lookup", "event", "81", "--tables", tables_dir), "group_country"
        ) == ["fr"]
        assert parse_output_values(
            run("lookup", "event", "7", "--tables", tables_dir), "event_id"
        ) == [7]


def test_streaming_commands_print_results(run, awkward_tables):
    run("publish", "--lines", "@lines", "--log", "@log")
    show_args = ["--once", "--show", "--destination"]
    assert (
        parse_output_values(
            run("follow", "countries", "--log", "@log", *show_args, "@a"), "total"
        )
        == [1] * 12
    )
    tally_output = run("tally", "--log", "@log", "--tables", "@empty", *show_args, "@b")
    assert parse_output_values(tally_output, "is_new") == [True, True]
    requests_path = table_path(awkward_tables, "api_requests")
    hit_rates = run(
        "watch", "--requests", requests_path, "--tables", "@empty", *show_args, "@c"
    )
    assert (
        sum(parse_output_values(hit_rates, "hits"))
        == 0
        < sum(parse_output_values(hit_rates, "misses"))
    )


def test_batch_commands_write_expected_row_counts(run, spark, tmp_path, awkward_tables):
    run("publish", "--lines", "@lines", "--log", "@log")
    run("decode", "--log", "@log", "--records", "@records")
    run("report", "--records", "@records", "--reports", "@reports", "--run-time", RUN)
    run("query", "list_countries", "--data", awkward_tables, "--output", "@countries")
    run(
        "retire",
        "--log",
        "@log",
        "--archive",
        "@old",
        "--quarantine",
        "@bad",
        "--trimmed",
        "@new",
    )
    expected_counts = {
        "old": 2,
        "new": 0,
        "records": 2,
        "reports/rows": 9,
        "countries": 4,
    }
    assert {
        path: spark.read.parquet(f"{tmp_path}/{path}").count()
        for path in expected_counts
    } == expected_counts


def test_query_accepts_parameters_via_set_option(run, awkward_tables):
    base_args = ["--data", awkward_tables, "--set"]
    report_output = run(
        "query", "country_report", *base_args, "run_time=2024-01-13T19:45"
    )
    assert set(parse_output_values(report_output, "time_end")) == {"18:00"}
    hours_output = run("query", "clock_hours", *base_args, "run_hour=7")
    assert {
        mtime // HOUR_MS % 24 for mtime in parse_output_values(hours_output, "mtime")
    } == set(range(6))


@pytest.mark.parametrize("words", ["fetch 4 --reports x", "query nothing --data x"])
def test_rejects_invalid_arguments(words):
    with pytest.raises(SystemExit):
        main(words.split())
