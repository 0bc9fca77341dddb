"""Reports, serving tables and analyses over a feed of event RSVPs."""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.functions.clock import HOUR_MS
from headcount.jobs import hourly, relay, upkeep
from headcount.jobs.record_table import RecordTable
from headcount.jobs.retention import REPORT_LOOKBACK_HOURS, Retention
from headcount.operators import answers
from headcount.operators.reports import get_report, to_run_ms
from headcount.operators.serving import EVENTS_BY_ID, SERVING_TABLES
from headcount.plans.catalog import all_queries
from headcount.sources.housekeeping import Housekeeper
from headcount.sources.log import open_log
from headcount.sources.report_store import ReportStore
from headcount.sources.serving_store import (
    Releases,
    ServingStore,
    for_each_table,
    open_store,
)
from headcount.sources.tables import SCHEMAS, read_table, stream_files
from headcount.streaming.events import EventBursts, EventCounts
from headcount.streaming.hit_rates import LookupHitRates
from headcount.streaming.ingest import start_ingest
from headcount.streaming.relay import start_mirror, start_relay
from headcount.streaming.reports import CountryWindows, StateWindows, TopTopics
from headcount.streaming.resends import DistinctMessages
from headcount.streaming.runner import DEFAULT_INTERVAL, LiveResult

Arguments = argparse.Namespace

_LOOKUP_ROUTES = {
    "countries": "q1",
    "cities": "q2",
    "event": "q3",
    "groups": "q4",
    "events": "q5",
}
_LIVE_RESULTS = {
    "countries": CountryWindows,
    "states": StateWindows,
    "topics": TopTopics,
    "bursts": EventBursts,
    "distinct": DistinctMessages,
}
_LOCATION_HELP = {
    "lines": "captured feed lines, in Parquet",
    "log": "the message log: a Parquet path or kafka://host:port/topic",
    "copy": "the log to copy to",
    "records": "the record table's folder",
    "archive": "archived messages, in Parquet",
    "quarantine": "the folder for expired messages that can't be read",
    "trimmed": "a new folder for the messages that stay in the log",
    "requests": "lookup requests, in Parquet",
    "reports": "the report store's folder",
    "tables": "the serving tables: a folder or cassandra://keyspace",
    "releases": "the folder that holds complete sets of serving tables",
    "progress": "a folder for the stream's progress; give the same one to resume",
    "destination": "the folder to write to",
    "data": "a folder of input tables",
}


def _publish(spark: SparkSession, given: Arguments) -> None:
    """Append captured feed lines to the log."""
    relay.publish(_read(spark, given.lines, "feed_lines"), open_log(spark, given.log))


def _relay(spark: SparkSession, given: Arguments) -> None:
    """Publish feed lines to the log as they are captured."""
    lines = stream_files(spark, given.lines, SCHEMAS["feed_lines"], deal_by=["line_id"])
    log = open_log(spark, given.log)
    start_relay(lines, log, given.progress, given.interval).awaitTermination()


def _mirror(spark: SparkSession, given: Arguments) -> None:
    """Keep a copy of the log."""
    source = open_log(spark, given.log)
    copy = open_log(spark, given.copy)
    start_mirror(source, copy, given.progress, given.interval).awaitTermination()


def _decode(spark: SparkSession, given: Arguments) -> None:
    """Add the log's new messages to a typed record table, or to its quarantine."""
    RecordTable(spark, given.records).add(open_log(spark, given.log).read())


def _retire(spark: SparkSession, given: Arguments) -> None:
    """Move the messages that no report needs any more to the archive, and write a trimmed log."""
    retention = Retention(spark, given.archive, given.quarantine, given.trimmed)
    retention.run(open_log(spark, given.log).read(), given.run_time, given.hours)


def _report(spark: SparkSession, given: Arguments) -> None:
    """Compute and store the three reports of one hour, from the log or from a record table."""
    source = (
        open_log(spark, given.log).read()
        if given.log
        else RecordTable(spark, given.records)
    )
    hourly.run_hourly_reports(given.run_time, source, ReportStore(spark, given.reports))


def _clock(spark: SparkSession, given: Arguments) -> None:
    """Store the three reports of an hour of the day, over all dates in the log."""
    log = open_log(spark, given.log).read()
    hourly.store_hour_of_day_reports(given.hour, log, ReportStore(spark, given.reports))


def _render(spark: SparkSession, given: Arguments) -> None:
    """Store the JSON documents of every run and of every hour of the day that the log covers."""
    hourly.publish_documents(
        open_log(spark, given.log).read(), ReportStore(spark, given.reports)
    )


def _backfill(spark: SparkSession, given: Arguments) -> None:
    """Store one report for every hour of the archive."""
    archive = _read(spark, given.archive, "rsvp_archive")
    hourly.backfill(
        archive, get_report(given.question), ReportStore(spark, given.reports)
    )


def _fetch(spark: SparkSession, given: Arguments) -> str | None:
    """Print a stored JSON document: that of a run, or that of an hour of the day."""
    store = ReportStore(spark, given.reports)
    if given.clock_hour is None:
        slot = f"{given.run_time:%Y-%m-%d %H:00}"
        pieces = store.documents.fetch(given.question, to_run_ms(given.run_time))
    else:
        slot = f"{given.clock_hour}:00"
        pieces = store.clock_documents.fetch(given.question, given.clock_hour * HOUR_MS)
    if pieces is None:
        return f"no report {given.question} is stored for {slot}"
    return sys.stdout.buffer.writelines(pieces)


def _ingest(spark: SparkSession, given: Arguments) -> None:
    """Keep the four serving tables up to date from the log."""
    housekeeper = Housekeeper(given.reclaim_after)
    log = open_log(spark, given.log)
    store = _store(spark, given, housekeeper)
    start_ingest(log, store, given.progress, given.interval).awaitTermination()
    housekeeper.wait()


def _seed(spark: SparkSession, given: Arguments) -> None:
    """Load the stored tables of earlier runs into the serving tables."""
    for store in Releases(spark, given.tables, dict(given.table_name)).live():
        for table in SERVING_TABLES:
            upkeep.seed(store, table, read_table(spark, given.data, table.stored_as))


def _rebuild(spark: SparkSession, given: Arguments) -> None:
    """Build the serving tables anew from the archive and the log, and publish them together."""
    archive = _read(spark, given.archive, "rsvp_archive")
    log = open_log(spark, given.log)
    upkeep.rebuild(
        archive, log, Releases(spark, given.releases, dict(given.table_name))
    )


def _compact(spark: SparkSession, given: Arguments) -> None:
    """Compact the serving tables, and print the files and folders that are no longer in use."""
    store = Releases(spark, given.tables, dict(given.table_name)).current()
    for_each_table(spark, lambda table: store.table(table).compact())
    for table in SERVING_TABLES:
        for path in store.table(table).superseded():
            print(path)


def _lookup(spark: SparkSession, given: Arguments) -> str | None:
    """Print all countries, a country's cities, an event, a city's groups or a group's events."""
    request = (_store(spark, given).read, _LOOKUP_ROUTES[given.what], given.key)
    if given.key is None and given.what != "countries":
        return f"the lookup of {given.what} needs a key"
    if given.list:
        return sys.stdout.writelines(answers.stream_response(*request))
    return _print_lines(_to_json_lines(answers.get_response_rows(*request)))


def _follow(spark: SparkSession, given: Arguments) -> None:
    """Keep a report, the bursts or a log without resends current from the log."""
    result = _LIVE_RESULTS[given.what](spark, given.destination)
    _run_live_result(result, open_log(spark, given.log).stream(), given)


def _tally(spark: SparkSession, given: Arguments) -> None:
    """Keep a running count per event, marking the events that the serving tables lack."""
    stored = _store(spark, given).read(EVENTS_BY_ID)
    result = EventCounts(spark, given.destination, stored)
    _run_live_result(result, open_log(spark, given.log).stream(), given)


def _watch(spark: SparkSession, given: Arguments) -> None:
    """Keep hourly hit rates of the lookup requests against the serving tables."""
    result = LookupHitRates(spark, given.destination, _store(spark, given).read)
    _run_live_result(
        result, stream_files(spark, given.requests, SCHEMAS["api_requests"]), given
    )


def _query(spark: SparkSession, given: Arguments) -> None:
    """Run a ready-made query, and print its rows or write them to a new folder."""
    rows = all_queries()[given.name](spark, given.data, **dict(given.set))
    if given.output:
        rows.write.parquet(given.output)
    else:
        _print_lines(_to_json_lines(rows))


def _run_live_result(result: LiveResult, stream: DataFrame, given: Arguments) -> None:
    result.table.housekeeper.grace = given.reclaim_after
    result.start(stream, given.interval).awaitTermination()
    result.table.housekeeper.wait()
    if given.show:
        _print_lines(_to_json_lines(result.read()))


def _store(
    spark: SparkSession, given: Arguments, housekeeper: Housekeeper | None = None
) -> ServingStore:
    return open_store(spark, given.tables, dict(given.table_name), housekeeper)


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _to_json_lines(rows: DataFrame) -> DataFrame:
    return rows.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))


def _print_lines(lines: DataFrame) -> None:
    for (line,) in lines.toLocalIterator():
        print(line)


def _parameter(text: str) -> tuple[str, str | int]:
    name, value = text.split("=", 1)
    return name, int(value) if value.removeprefix("-").isdigit() else value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="headcount", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable, *locations: str) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for location in locations:
            command.add_argument(
                f"--{location}", required=True, help=_LOCATION_HELP[location]
            )
        if {"tables", "releases"} & {*locations}:
            command.add_argument(
                "--table-name",
                type=lambda text: text.split("=", 1),
                action="append",
                default=[],
                metavar="TABLE=NAME",
                help="what one of the serving tables is called in the store",
            )
        return command

    add(_publish, "lines", "log")
    streams = [
        add(_relay, "lines", "log", "progress"),
        add(_mirror, "log", "copy", "progress"),
    ]
    add(_decode, "log", "records")
    retire = add(_retire, "log", "archive", "quarantine", "trimmed")
    report = add(_report, "reports")
    report_source = report.add_mutually_exclusive_group(required=True)
    for location in ("log", "records"):
        report_source.add_argument(f"--{location}", help=_LOCATION_HELP[location])
    backfill = add(_backfill, "archive", "reports")
    fetch = add(_fetch, "reports")
    add(_clock, "log", "reports").add_argument("hour", type=int, choices=range(24))
    add(_render, "log", "reports")
    streams.append(ingest := add(_ingest, "log", "tables", "progress"))
    add(_seed, "data", "tables")
    add(_rebuild, "archive", "log", "releases")
    add(_compact, "tables")
    lookup = add(_lookup, "tables")
    follow = add(_follow, "log", "destination")
    tally = add(_tally, "log", "tables", "destination")
    live_results = [follow, tally, add(_watch, "requests", "tables", "destination")]
    query = add(_query, "data")

    for command in live_results:
        command.add_argument(
            "--show", action="store_true", help="print the result at the end"
        )
    for command in streams + live_results:
        command.add_argument(
            "--interval", default=DEFAULT_INTERVAL, help="time between batches"
        )
        command.add_argument(
            "--once",
            action="store_const",
            const=None,
            dest="interval",
            default=DEFAULT_INTERVAL,
            help="work off what is there, then end",
        )
    for command in (ingest, *live_results):
        command.add_argument(
            "--reclaim-after",
            type=lambda text: timedelta(minutes=float(text)),
            metavar="MINUTES",
            help="remove this run's own files so long after they were superseded (default: never)",
        )
    for command in (report, fetch, retire):
        command.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=datetime.now(timezone.utc),
            help="ISO date and time, in UTC unless it has a zone (default: now)",
        )
    for command in (backfill, fetch):
        command.add_argument("question", choices=["1", "2", "3"])
    fetch.add_argument(
        "--clock-hour", type=int, choices=range(24), help="in place of a run time"
    )
    retire.add_argument(
        "--hours", type=int, default=REPORT_LOOKBACK_HOURS, help="hours to keep"
    )
    lookup.add_argument(
        "--list", action="store_true", help="print one JSON list, not rows"
    )
    lookup.add_argument("what", choices=list(_LOOKUP_ROUTES))
    lookup.add_argument("key", nargs="?", help="a country, event id, city or group id")
    follow.add_argument("what", choices=list(_LIVE_RESULTS))
    query.add_argument("name", choices=sorted(all_queries()), metavar="name")
    query.add_argument("--output", help="a new folder for the result, in Parquet")
    query.add_argument(
        "--set",
        type=_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="one of the query's further arguments, such as run_time",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> str | None:
    """Run one command. Returns a message if it failed."""
    given = _build_parser().parse_args(arguments)
    builder = SparkSession.builder.appName("headcount").config(
        "spark.ui.enabled", "false"
    )
    return given.run(builder.getOrCreate(), given)
