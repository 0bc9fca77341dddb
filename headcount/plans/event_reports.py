"""Report variants that count distinct events or groups and use place display names."""

from pyspark.sql import DataFrame, SparkSession

from headcount.operators import attendance, event_reports
from headcount.operators.reports import STATES, TOPICS
from headcount.plans import common_sql as sql
from headcount.plans.common import RUN_TIME, archived, logged, read_window_records
from headcount.sources.tables import read_table


def distinct_events_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact distinct event count per country for every run over the archive."""
    return event_reports.count_active_events(archived(spark, folder))


DISTINCT_EVENTS_SQL = f"""
SELECT run_ms, group_country, count(DISTINCT event_id) AS events
FROM {sql.explode_to_runs("rsvp_archive", 6)}
WHERE mtime IS NOT NULL AND group_country IS NOT NULL AND event_id IS NOT NULL GROUP BY 1, 2
"""


def new_events_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count new events per country, with its display name, for every run over the archive."""
    place_names = read_table(spark, folder, "place_names")
    return event_reports.new_events(archived(spark, folder), place_names)


NEW_EVENTS_SQL = f"""
WITH created AS (
    FROM rsvp_archive WHERE mtime IS NOT NULL AND group_country IS NOT NULL AND event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY mtime, msg_id) = 1)
SELECT run_ms, group_country, coalesce(place_name, group_country) AS country_name,
       count(*) AS new_events
FROM {sql.explode_to_runs("created", 6)} LEFT JOIN place_names ON place_code = group_country
GROUP BY 1, 2, 3
"""


def us_state_groups_report(
    spark: SparkSession, folder: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Return the display name and distinct active group names for each US state."""
    window_records = read_window_records(
        spark, folder, STATES, run_time, "group_country"
    )
    return event_reports.build_state_directories(
        window_records, read_table(spark, folder, "place_names"), "us"
    )


US_STATE_GROUPS_SQL = f"""
WITH {sql.LOG_RECORDS}
SELECT group_state, coalesce(place_name, group_state) AS state_name,
       count(DISTINCT group_name) AS name_count,
       coalesce(string_agg(DISTINCT group_name, '|' ORDER BY group_name), '') AS group_names
FROM logged LEFT JOIN place_names ON place_code = 'us-' || group_state
WHERE {sql.IN_THREE_HOUR_WINDOW} AND group_country = 'us' AND group_state IS NOT NULL GROUP BY 1, 2
"""


def event_topic_report(
    spark: SparkSession, folder: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Return each country's top topic by distinct event count rather than message count."""
    window_records = read_window_records(spark, folder, TOPICS, run_time, "event_id")
    return event_reports.get_top_event_topics(window_records)


EVENT_TOPIC_SQL = f"""
WITH {sql.LOG_RECORDS},
latest AS (
    FROM logged WHERE {sql.IN_SIX_HOUR_WINDOW} AND group_country IS NOT NULL AND event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY group_country, event_id ORDER BY {sql.LOG_NEWEST_FIRST}) = 1),
counted AS (SELECT *, count(*) OVER (PARTITION BY group_country) AS events FROM latest)
SELECT group_country, topic, count(DISTINCT event_id) AS topic_events, events
FROM {sql.occurrences("counted")} GROUP BY group_country, topic, events
QUALIFY row_number() OVER (PARTITION BY group_country ORDER BY topic_events DESC, topic) = 1
"""


def event_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute expected attendance per event from each member's latest RSVP, including guests."""
    return attendance.compute_expected_attendance(
        logged(spark, folder, *attendance.FIELDS)
    )


EVENT_ATTENDANCE_SQL = f"""
WITH {sql.LOG_RECORDS},
standing AS (
    SELECT event_id, document ->> '$.response' AS response,
           {sql.json_integer("document", "member.member_id")} AS member_id,
           greatest(try_cast({sql.json_integer("document", "guests")} AS INT), 0) AS brought
    FROM logged
    WHERE event_id IS NOT NULL AND mtime IS NOT NULL AND member_id IS NOT NULL
      AND response IN ('yes', 'no')
    QUALIFY row_number() OVER (
        PARTITION BY event_id, member_id ORDER BY mtime DESC, {sql.LOG_NEWEST_FIRST}) = 1)
SELECT event_id, count(*) FILTER (response = 'yes') AS yes_members,
       count(*) FILTER (response = 'no') AS no_members,
       sum(if(response = 'yes', brought, 0))::BIGINT AS guests, yes_members + guests AS attendance
FROM standing GROUP BY 1
"""
