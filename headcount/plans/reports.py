"""Compute, store, rerun and fetch the three hourly reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.functions.clock import hour_number
from headcount.jobs import hourly
from headcount.jobs.record_table import RecordTable
from headcount.operators import lookups
from headcount.operators.records import filter_not_null, prefilter_by_time
from headcount.operators.reports import (
    COUNTRIES,
    REPORTS,
    STATES,
    TOPICS,
    Report,
    get_mtime_range,
    to_run_ms,
)
from headcount.plans import common_sql as sql
from headcount.plans.common import RUN_TIME, open_folder_log, format_report_rows
from headcount.sources.report_store import ReportStore
from headcount.sources.scratch import new_folder, materialize
from headcount.sources.tables import read_table


def country_report(
    spark: SparkSession, folder: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Count messages per country in the six-hour window before the last full hour."""
    return _compute_run_report(spark, folder, COUNTRIES, run_time)


COUNTRY_REPORT_SQL = f"""
WITH {sql.LOG_RECORDS}
SELECT group_country, count(*) AS messages, '22:00' AS time_start, '4:00' AS time_end
FROM logged WHERE {sql.IN_SIX_HOUR_WINDOW} AND group_country IS NOT NULL GROUP BY 1
"""


def state_groups_report(
    spark: SparkSession, folder: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Count messages by state and group name in the three-hour window before the last full hour."""
    return _compute_run_report(spark, folder, STATES, run_time)


STATE_GROUPS_REPORT_SQL = f"""
WITH {sql.LOG_RECORDS}
SELECT group_state, group_name, count(*) AS messages, '1:00' AS time_start, '4:00' AS time_end
FROM logged WHERE {sql.IN_THREE_HOUR_WINDOW} AND group_state IS NOT NULL AND group_name IS NOT NULL
GROUP BY 1, 2
"""


def top_topic_report(
    spark: SparkSession, folder: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Find each country's most frequent topic in the six-hour window before the last full hour."""
    return _compute_run_report(spark, folder, TOPICS, run_time)


TOP_TOPIC_REPORT_SQL = f"""
WITH {sql.LOG_RECORDS}
SELECT group_country, topic, count(*) AS occurrences, '22:00' AS time_start, '4:00' AS time_end
FROM {sql.occurrences("logged")} WHERE {sql.IN_SIX_HOUR_WINDOW} AND group_country IS NOT NULL GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY group_country ORDER BY occurrences DESC, topic) = 1
"""


def hourly_report_run(
    spark: SparkSession, folder: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Run the hourly job and return its three JSON documents as read back from storage."""
    store = _create_report_store(spark)
    hourly.run_hourly_reports(run_time, open_folder_log(spark, folder).read(), store)
    documents = store.documents.read_whole(REPORTS, to_run_ms(run_time))
    report_sizes = F.broadcast(store.sizes(to_run_ms(run_time)))
    return report_sizes.join(documents, "question")


REPORT_DOCUMENTS_SQL = f"""
WITH {sql.LOG_RECORDS},
entries AS (
    SELECT 1 AS question, group_country AS place, json_object(group_country, messages) AS entry
    FROM ({COUNTRY_REPORT_SQL})
    UNION ALL
    SELECT 2, group_state, json_object(group_state, coalesce(
        list(group_name ORDER BY group_name) FILTER (group_name IS NOT NULL), []))
    FROM logged WHERE {sql.IN_THREE_HOUR_WINDOW} AND group_state IS NOT NULL GROUP BY group_state
    UNION ALL
    SELECT 3, group_country, json_object(group_country, json_object(topic, occurrences))
    FROM ({TOP_TOPIC_REPORT_SQL}))
SELECT question, {sql.at(RUN_TIME)} AS run_ms, count(entry) AS entries,
       json_object('time_start', time_start, 'time_end', '4:00', 'statistics',
           coalesce(list(entry ORDER BY place) FILTER (entry IS NOT NULL), []))::VARCHAR AS document
FROM (VALUES (1, '22:00'), (2, '1:00'), (3, '22:00')) AS questions (question, time_start)
LEFT JOIN entries USING (question) GROUP BY question, time_start
"""


def report_document_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all dated and hour-of-day reports as JSON and read them back to compute checksums."""
    store = _create_report_store(spark)
    dated_docs, hour_of_day_docs = hourly.publish_documents(
        open_folder_log(spark, folder).read(), store
    )
    run_ms = F.col("run_ms")
    metadata_columns = ["question", "byte_count", "sha256"]
    dated_docs = store.documents.checksums(dated_docs).select(
        F.lit("dated"), run_ms, *metadata_columns
    )
    hour_of_day_docs = store.clock_documents.checksums(hour_of_day_docs)
    hour_of_day_docs = hour_of_day_docs.select(
        F.lit("clock"), hour_number(run_ms), *metadata_columns
    )
    return dated_docs.union(hour_of_day_docs).toDF("kind", "slot", *metadata_columns)


PUBLISHED_DOCUMENTS_SQL = rf"""
WITH {sql.LOG_RECORDS}, timed AS (FROM logged WHERE mtime IS NOT NULL),
covered AS (
    SELECT *, mtime >= run_ms - {4 * sql.HOUR} AS is_recent, unnest(['dated', 'clock']) AS kind,
           unnest([run_ms, {sql.clock_hour("run_ms")}]) AS slot
    FROM {sql.explode_to_runs("timed", 6)}),
top_topics AS (
    SELECT kind, slot, group_country, topic, count(*) AS total FROM {sql.occurrences("covered")}
    WHERE group_country IS NOT NULL GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY kind, slot, group_country ORDER BY -total, topic) = 1),
entries AS (
    SELECT kind, slot, 1 AS question, group_country AS place, json_object(place, count(*)) AS entry
    FROM covered WHERE place IS NOT NULL GROUP BY kind, slot, place
    UNION ALL
    SELECT kind, slot, 2, group_state, json_object(group_state, coalesce(
        list(group_name ORDER BY group_name) FILTER (group_name IS NOT NULL), []))
    FROM covered WHERE is_recent AND group_state IS NOT NULL GROUP BY kind, slot, group_state
    UNION ALL
    SELECT kind, slot, 3, group_country, json_object(group_country, json_object(topic, total))
    FROM top_topics),
slots AS (
    SELECT *, unnest([1, 2, 3]) AS question, unnest([7, 4, 7]) * {sql.HOUR} AS reach
    FROM (SELECT DISTINCT kind, slot, run_ms FROM covered WHERE kind = 'dated'
          UNION ALL SELECT 'clock', range, range * {sql.HOUR} FROM range(24))),
rendered AS (
    SELECT kind, slot, question, json_object(
        'time_start', {sql.label("run_ms - reach")},
        'time_end', {sql.label(f"run_ms - {sql.HOUR}")},
        'statistics', coalesce(list(entry ORDER BY place) FILTER (entry IS NOT NULL), [])) AS json
    FROM slots LEFT JOIN entries USING (kind, slot, question)
    GROUP BY kind, slot, question, run_ms, reach)
SELECT kind, slot, question, strlen(document) AS byte_count, sha256(document) AS sha256
FROM (SELECT *, {sql.lower_case_escapes("json")} AS document FROM rendered)
"""


def reports_from_records(
    spark: SparkSession, folder: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Decode the log into a record table and compute a run's reports, reading only its dates."""
    table = RecordTable(spark, new_folder(spark, "records"))
    table.add(open_folder_log(spark, folder).read())
    rows = hourly.compute_run(run_time, table)
    return filter_not_null(rows, "item").select("question", "place", "item", "total")


ONE_RUN_SQL = f"""
SELECT 1 AS question, group_country AS place, '' AS item, messages AS total
FROM ({COUNTRY_REPORT_SQL})
UNION ALL SELECT 2, group_state, group_name, messages FROM ({STATE_GROUPS_REPORT_SQL})
UNION ALL SELECT 3, group_country, topic, occurrences FROM ({TOP_TOPIC_REPORT_SQL})
"""


def clock_hour_reports(
    spark: SparkSession, folder: str, run_hour: int = 5
) -> DataFrame:
    """Store and return the three reports by hour of day, across all dates in the log."""
    store = _create_report_store(spark)
    hourly.store_hour_of_day_reports(
        run_hour, open_folder_log(spark, folder).read(), store
    )
    return filter_not_null(store.read_by_clock_hour(), "item").select(
        "question", "place", "item", "total"
    )


CLOCK_HOUR_REPORTS_SQL = f"""
WITH {sql.LOG_RECORDS},
night AS (FROM logged WHERE {sql.clock_hour("mtime")} IN (22, 23, 0, 1, 2, 3))
SELECT 1 AS question, group_country AS place, '' AS item, count(*) AS total
FROM night WHERE group_country IS NOT NULL GROUP BY group_country
UNION ALL
SELECT 2, group_state, group_name, count(*) FROM night
WHERE {sql.clock_hour("mtime")} IN (1, 2, 3) AND group_state IS NOT NULL AND group_name IS NOT NULL
GROUP BY group_state, group_name
UNION ALL
(SELECT 3, group_country, topic, count(*) FROM {sql.occurrences("night")}
 WHERE group_country IS NOT NULL GROUP BY group_country, topic
 QUALIFY row_number() OVER (PARTITION BY group_country ORDER BY count(*) DESC, topic) = 1)
"""


def report_fetch(
    spark: SparkSession,
    folder: str,
    first_run: str = "2024-01-12 07:00",
    last_run: str = "2024-01-16 06:00",
) -> DataFrame:
    """Store the reports for a range of runs, then resolve all report requests from the store."""
    store = _create_report_store(spark)
    hourly.store_runs(first_run, last_run, open_folder_log(spark, folder).read(), store)
    return lookups.resolve_report_requests(
        read_table(spark, folder, "api_requests"), store.sizes()
    )


REPORT_FETCH_SQL = f"""
WITH {sql.LOG_RECORDS},
sizes AS (
    SELECT '1' AS argument, run_ms, count(DISTINCT group_country) AS entries
    FROM {sql.explode_to_runs("logged", 6)} GROUP BY run_ms
    UNION ALL
    SELECT '2', run_ms, count(DISTINCT group_state) FROM {sql.explode_to_runs("logged", 3)} GROUP BY run_ms
    UNION ALL
    SELECT '3', run_ms, count(DISTINCT group_country)
    FROM {sql.explode_to_runs(sql.occurrences("logged"), 6)} GROUP BY run_ms),
asked AS (
    SELECT DISTINCT request_id, argument,
           {sql.floor_to(sql.epoch_ms("requested_at"), sql.HOUR)} AS run_ms,
           CASE WHEN coalesce(argument, '') NOT IN ('1', '2', '3') THEN 'wrong_question'
                WHEN run_ms BETWEEN {sql.at("2024-01-12 07:00")} AND {sql.at("2024-01-16 06:00")}
                THEN 'ok' ELSE 'missing' END AS status,
           CASE WHEN status = 'ok' THEN run_ms - {sql.HOUR} END AS end_ms
    FROM api_requests WHERE route = 'report')
SELECT request_id, run_ms, status,
       {sql.label(f"end_ms - if(argument = '2', 3, 6) * {sql.HOUR}")} AS time_start,
       {sql.label("end_ms")} AS time_end,
       CASE WHEN status = 'ok' THEN coalesce(entries, 0) END AS entries
FROM asked LEFT JOIN sizes USING (argument, run_ms)
"""


def report_slot_rerun(
    spark: SparkSession, folder: str, rerun_time: str = "2024-01-13 19:00"
) -> DataFrame:
    """Store three on-schedule country report runs, then rerun the middle one with late data."""
    run_times = [
        datetime.fromisoformat(rerun_time) + timedelta(hours=hours)
        for hours in (-1, 0, 1)
    ]
    mtime_range = get_mtime_range(
        to_run_ms(run_times[0]), to_run_ms(run_times[-1]), [COUNTRIES]
    )
    log = materialize(
        prefilter_by_time(open_folder_log(spark, folder).scan(), *mtime_range)
    )
    store = _create_report_store(spark)
    for run_time in run_times:
        log_snapshot = log.filter(
            F.col("timestamp") < F.timestamp_millis(F.lit(to_run_ms(run_time)))
        )
        hourly.run_hourly_reports(run_time, log_snapshot, store, [COUNTRIES])
    hourly.run_hourly_reports(rerun_time, log, store, [COUNTRIES])
    return format_report_rows(store.read(), COUNTRIES)


REPORT_SLOT_RERUN_SQL = f"""
WITH {sql.LOG_RECORDS}
SELECT run_ms, group_country, count(*) AS messages FROM {sql.explode_to_runs("logged", 6)}
WHERE group_country IS NOT NULL
  AND run_ms BETWEEN {sql.at("2024-01-13 18:00")} AND {sql.at("2024-01-13 20:00")}
  AND ({sql.epoch_ms("arrived_at")} < run_ms OR run_ms = {sql.at("2024-01-13 19:00")})
GROUP BY 1, 2
"""


def hourly_country_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return the country report for every hour covered by the archive."""
    return format_report_rows(
        _backfill_report(spark, folder, COUNTRIES), COUNTRIES, labels=True
    )


COUNTRY_BACKFILL_SQL = f"""
WITH {sql.ARCHIVE_RECORDS}
SELECT run_ms, group_country, count(*) AS messages,
       {sql.label(f"run_ms - {7 * sql.HOUR}")} AS time_start,
       {sql.label(f"run_ms - {sql.HOUR}")} AS time_end
FROM {sql.explode_to_runs("archived", 6)} WHERE mtime IS NOT NULL AND group_country IS NOT NULL
GROUP BY 1, 2
"""


def hourly_state_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return the state report for every hour covered by the archive."""
    return format_report_rows(_backfill_report(spark, folder, STATES), STATES)


STATE_BACKFILL_SQL = f"""
WITH {sql.ARCHIVE_RECORDS}
SELECT run_ms, group_state, group_name, count(*) AS messages FROM {sql.explode_to_runs("archived", 3)}
WHERE mtime IS NOT NULL AND group_state IS NOT NULL AND group_name IS NOT NULL GROUP BY 1, 2, 3
"""


def hourly_topic_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return each country's top topic for every hour covered by the archive."""
    return format_report_rows(_backfill_report(spark, folder, TOPICS), TOPICS)


TOPIC_BACKFILL_SQL = f"""
WITH {sql.ARCHIVE_RECORDS}
SELECT run_ms, group_country, topic, count(*) AS occurrences
FROM {sql.explode_to_runs(sql.occurrences("archived"), 6)}
WHERE mtime IS NOT NULL AND group_country IS NOT NULL GROUP BY 1, 2, 3
QUALIFY row_number() OVER (PARTITION BY run_ms, group_country ORDER BY occurrences DESC, topic) = 1
"""


def _create_report_store(spark: SparkSession) -> ReportStore:
    return ReportStore(spark, new_folder(spark, "reports"))


def _compute_run_report(
    spark: SparkSession, folder: str, report: Report, run_time: str
) -> DataFrame:
    rows = hourly.compute_run(run_time, open_folder_log(spark, folder).read(), [report])
    return format_report_rows(rows, report, labels=True).drop("run_ms")


def _backfill_report(spark: SparkSession, folder: str, report: Report) -> DataFrame:
    store = _create_report_store(spark)
    hourly.backfill(read_table(spark, folder, "rsvp_archive"), report, store)
    return store.read()
