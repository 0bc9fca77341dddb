"""Run streaming queries until they catch up with their input and return their results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.operators.reports import COUNTRIES, STATES, TOPICS
from headcount.plans import common_sql as sql
from headcount.plans.common import open_folder_log, format_report_rows, format_output
from headcount.sources.scratch import new_folder
from headcount.sources.tables import read_table, stream_table
from headcount.streaming.events import EventBursts, EventCounts
from headcount.streaming.hit_rates import LookupHitRates
from headcount.streaming.reports import CountryWindows, StateWindows, TopTopics
from headcount.streaming.resends import DistinctMessages


def stream_country_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's country report, updated incrementally as messages arrive."""
    view = CountryWindows(spark, new_folder(spark, "country-windows"))
    return format_report_rows(
        view.catch_up(open_folder_log(spark, folder).stream()), COUNTRIES
    )


COUNTRY_WINDOWS_SQL = f"""
WITH {sql.LOG_RECORDS}
SELECT run_ms, group_country, count(*) AS messages FROM {sql.explode_to_runs("logged", 6)}
WHERE mtime IS NOT NULL AND group_country IS NOT NULL GROUP BY 1, 2
"""


def stream_state_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's state report, built from the stream and finalized at its run time."""
    view = StateWindows(spark, new_folder(spark, "state-windows"))
    return format_report_rows(
        view.catch_up(open_folder_log(spark, folder).stream()), STATES
    )


STATE_WINDOWS_SQL = f"""
WITH {sql.LOG_RECORDS}
SELECT run_ms, group_state, group_name, count(*) AS messages FROM {sql.explode_to_runs("logged", 3)}
WHERE {sql.epoch_ms("arrived_at")} < run_ms AND group_state IS NOT NULL AND group_name IS NOT NULL
GROUP BY 1, 2, 3
"""


def stream_top_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top topic per country and run, updated incrementally as messages arrive."""
    view = TopTopics(spark, new_folder(spark, "top-topics"))
    return format_report_rows(
        view.catch_up(open_folder_log(spark, folder).stream()), TOPICS
    )


TOP_TOPICS_SQL = f"""
WITH {sql.LOG_RECORDS}
SELECT run_ms, group_country, topic, count(*) AS occurrences
FROM {sql.explode_to_runs(sql.occurrences("logged"), 6)}
WHERE mtime IS NOT NULL AND group_country IS NOT NULL GROUP BY 1, 2, 3
QUALIFY row_number() OVER (PARTITION BY run_ms, group_country ORDER BY occurrences DESC, topic) = 1
"""


def stream_drop_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a deduplicated log and return each message's first position and copy count."""
    view = DistinctMessages(spark, new_folder(spark, "distinct-messages"))
    deduplicated = view.catch_up(stream_table(spark, folder, "rsvp_log"))
    arrived_ms = F.unix_millis("timestamp").alias("arrived_ms")
    return format_output(
        deduplicated.select("partition", "offset", arrived_ms, "copies")
    )


DISTINCT_MESSAGES_SQL = f"""
SELECT "partition" AS log_partition, "offset" AS log_offset, {sql.epoch_ms("timestamp")} AS arrived_ms,
       count(*) OVER (PARTITION BY value) AS copies
FROM rsvp_log WHERE octet_length(value) > 0
QUALIFY row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") = 1
"""


def stream_event_tallies(spark: SparkSession, folder: str) -> DataFrame:
    """Return a running message count per event, flagging events missing from the serving store."""
    stored_events = read_table(spark, folder, "stored_events")
    view = EventCounts(spark, new_folder(spark, "event-tallies"), stored_events)
    return view.catch_up(open_folder_log(spark, folder).stream())


EVENT_COUNTS_SQL = f"""
WITH {sql.LOG_EVENTS}
SELECT event_id, count(*) AS messages, count(DISTINCT group_id) AS hosts,
       min({sql.epoch_ms("arrived_at")}) AS first_seen_ms, max({sql.epoch_ms("arrived_at")}) AS last_seen_ms,
       first(event_name ORDER BY {sql.LOG_NEWEST_FIRST}) AS event_name,
       event_id NOT IN (SELECT event_id FROM stored_events) AS is_new
FROM logged_events GROUP BY event_id
"""


def stream_event_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts per event: sessions of three or more messages at most 30 minutes apart."""
    view = EventBursts(spark, new_folder(spark, "event-bursts"))
    return view.catch_up(open_folder_log(spark, folder).stream())


EVENT_BURSTS_SQL = f"""
WITH {sql.LOG_RECORDS},
marked AS (
    SELECT event_id, mtime,
           mtime - lag(mtime) OVER (PARTITION BY event_id ORDER BY mtime) > 1800000 AS apart
    FROM logged WHERE mtime IS NOT NULL AND event_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (apart) OVER (PARTITION BY event_id ORDER BY mtime) AS burst
    FROM marked)
SELECT event_id, min(mtime) AS start_ms, max(mtime) AS end_ms, count(*) AS messages
FROM numbered GROUP BY event_id, burst HAVING messages >= 3
"""


def stream_lookup_hit_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Count hits, misses and bad requests per route and hour in the lookup request stream."""
    view = LookupHitRates(
        spark,
        new_folder(spark, "hit-rates"),
        lambda table: read_table(spark, folder, table.stored_as),
    )
    return view.catch_up(stream_table(spark, folder, "api_requests"))


HIT_RATES_SQL = f"""
WITH judged AS (
    SELECT DISTINCT request_id, route, requested_at, {sql.numeric("argument")} AS id,
           argument IS NULL OR (route IN ('q3', 'q5') AND id IS NULL) AS bad,
           CASE route WHEN 'q2' THEN argument IN (SELECT group_country FROM stored_cities)
                      WHEN 'q3' THEN id IN (SELECT event_id FROM stored_events)
                      WHEN 'q4' THEN argument IN (SELECT group_city FROM stored_city_groups)
                      ELSE id IN (SELECT group_id FROM stored_group_events) END AS hit
    FROM api_requests WHERE route IN ('q2', 'q3', 'q4', 'q5'))
SELECT route, {sql.floor_to(sql.epoch_ms("requested_at"), sql.HOUR)} AS hour_ms,
       count(*) FILTER (hit) AS hits, count(*) FILTER (NOT hit AND NOT bad) AS misses,
       count(*) FILTER (bad) AS bad_requests
FROM judged GROUP BY 1, 2
"""
