"""Queries over the full history of events and groups."""

from pyspark.sql import DataFrame, SparkSession

from headcount.functions.clock import to_ms
from headcount.operators import history
from headcount.plans import common_sql as sql
from headcount.plans.common import RUN_TIME, archived, logged, format_output


def event_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 2 history of each archived event's name and start time."""
    return format_output(history.build_event_versions(archived(spark, folder)))


EVENT_VERSIONS_SQL = f"""
WITH {sql.ARCHIVE_RECORDS},
messages AS (
    SELECT {sql.numeric("event_id")} AS id, event_name, "time", arrived_at, msg_id
    FROM archived WHERE id IS NOT NULL AND group_id IS NOT NULL),
marked AS (
    SELECT *, row_number() OVER in_order = 1
              OR event_name IS DISTINCT FROM lag(event_name) OVER in_order
              OR "time" IS DISTINCT FROM lag("time") OVER in_order AS changed
    FROM messages WINDOW in_order AS (PARTITION BY id ORDER BY arrived_at, msg_id)),
numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY id ORDER BY arrived_at, msg_id)::INT AS version
    FROM marked)
SELECT id AS event_id, version, event_name, "time" AS event_time, count(*) AS messages,
       min({sql.epoch_ms("arrived_at")}) AS valid_from_ms,
       lead(valid_from_ms) OVER (PARTITION BY id ORDER BY version) AS valid_to_ms
FROM numbered GROUP BY 1, 2, 3, 4
"""


def group_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archived group's last known name and location, with activity metrics."""
    return history.build_group_profiles(archived(spark, folder))


GROUP_DIRECTORY_SQL = f"""
WITH {sql.ARCHIVE_RECORDS}
SELECT group_id,
       any_value(group_name ORDER BY {sql.ARCHIVE_NEWEST_FIRST}) AS group_name,
       any_value(group_city ORDER BY {sql.ARCHIVE_NEWEST_FIRST}) AS group_city,
       any_value(group_country ORDER BY {sql.ARCHIVE_NEWEST_FIRST}) AS group_country,
       count(*) AS messages, count(DISTINCT event_id) AS events,
       count(DISTINCT {sql.numeric("event_id")}) AS served_events,
       min({sql.epoch_ms("arrived_at")}) AS first_seen_ms, max({sql.epoch_ms("arrived_at")}) AS last_seen_ms
FROM archived WHERE group_id IS NOT NULL GROUP BY 1
"""


def upcoming_events_by_city(
    spark: SparkSession, folder: str, now: str = RUN_TIME
) -> DataFrame:
    """Return the top ten upcoming events in each city by message count."""
    fields = [
        "event_id",
        "event_name",
        "time",
        "group_id",
        "group_country",
        "group_city",
    ]
    return format_output(
        history.get_top_upcoming_events(logged(spark, folder, *fields), to_ms(now))
    )


UPCOMING_EVENTS_SQL = f"""
WITH {sql.LOG_EVENTS},
latest AS (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS messages FROM logged_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {sql.LOG_NEWEST_FIRST}) = 1)
SELECT event_id, group_country, group_city,
       row_number() OVER (PARTITION BY group_country, group_city
                          ORDER BY messages DESC, "time", event_id)::INT AS city_rank,
       event_name, "time" AS event_time, messages
FROM latest
WHERE group_country IS NOT NULL AND group_city IS NOT NULL AND "time" >= {sql.at(RUN_TIME)}
QUALIFY city_rank <= 10
"""
