"""The five API lookups, resolved in batch for a table of requests."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.jobs import upkeep
from headcount.operators import answers, lookups
from headcount.operators.serving import CITIES
from headcount.operators.skew import HotKeys
from headcount.plans import common_sql as sql
from headcount.plans.common import open_folder_log, logged, format_output
from headcount.sources.scratch import new_folder
from headcount.sources.serving_store import FileStore, for_each_table
from headcount.sources.tables import read_table

# Physical table names in the keyspace written by earlier runs.
KEYSPACE_NAMES = {
    "events_by_id": "event_by_event_id",
    "groups_by_city": "groups_by_city_and_group_id",
    "events_by_group": "event_by_group_id",
}

_KNOWN_CITIES = f"""{sql.LOG_RECORDS},
known AS (
    SELECT group_country, group_city FROM stored_cities
    UNION SELECT group_country, group_city FROM logged
    WHERE group_country IS NOT NULL AND group_city IS NOT NULL)"""
_EVENT_REQUESTS = f"""
asked AS (
    SELECT DISTINCT request_id, requested_at, {sql.numeric("argument")} AS event_id
    FROM api_requests WHERE route = 'q3')"""


def _request_counts_sql(route: str, key_expr: str, alias: str) -> str:
    return f"""(
    SELECT {key_expr} AS {alias}, count(DISTINCT request_id) AS requests
    FROM api_requests WHERE route = '{route}' GROUP BY 1)"""


def list_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return all countries that have a city in the stored table or the log."""
    return lookups.countries(_read_known_cities(spark, folder))


COUNTRIES_SQL = f"WITH {_KNOWN_CITIES} SELECT DISTINCT group_country FROM known"


def cities_of_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cities of each requested country from the stored table and the log."""
    cities = CITIES.merge(_read_known_cities(spark, folder))
    request_counts = lookups.CITIES_OF_COUNTRY.demand(_read_requests(spark, folder))
    # Detect skewed countries from the stored table to avoid parsing the log twice.
    hot_keys = HotKeys.of(
        read_table(spark, folder, CITIES.stored_as), ["group_country"]
    )
    return hot_keys.join(cities, request_counts, deal_by="group_city")


CITIES_OF_COUNTRY_SQL = f"""
WITH {_KNOWN_CITIES}
SELECT group_country, group_city, requests
FROM known JOIN {_request_counts_sql("q2", "argument", "group_country")} USING (group_country)
"""


def event_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored name, time, topics, group and location of each requested event."""
    events = read_table(spark, folder, "stored_events")
    responses = format_output(
        lookups.resolve_event_requests(_read_requests(spark, folder), events)
    )
    return responses.withColumn(
        "topics", F.when(F.col("status") == "found", F.col("topics"))
    )


EVENT_DETAILS_SQL = f"""
WITH {_EVENT_REQUESTS},
stored AS (SELECT event_id, {sql.OUTPUT_EVENT_COLUMNS} FROM stored_events)
SELECT request_id,
       CASE WHEN asked.event_id IS NULL THEN 'bad_request'
            WHEN stored.event_id IS NULL THEN 'not_found' ELSE 'found' END AS status,
       asked.event_id, stored.* EXCLUDE (event_id)
FROM asked LEFT JOIN stored ON stored.event_id = asked.event_id
"""


def groups_of_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored groups of each requested city. Cities are matched by name only."""
    return _run_lookup(spark, folder, lookups.GROUPS_OF_CITY)


GROUPS_OF_CITY_SQL = f"""
SELECT group_city, group_id, group_name, requests
FROM stored_city_groups JOIN {_request_counts_sql("q4", "argument", "group_city")} USING (group_city)
"""


def events_of_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return the details of all stored events for each requested group."""
    return _run_lookup(spark, folder, lookups.EVENTS_OF_GROUP)


EVENTS_OF_GROUP_SQL = f"""
SELECT group_id, event_id, {sql.OUTPUT_EVENT_COLUMNS}, requests
FROM stored_group_events
JOIN {_request_counts_sql("q5", sql.numeric("argument"), "group_id")} USING (group_id)
"""


def event_details_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return point-in-time event details as of each request's timestamp."""
    stored_events = read_table(spark, folder, "stored_events")
    updates = logged(
        spark, folder, "event_id", "group_id", *lookups.REPLAY_DETAIL_COLUMNS
    )
    return format_output(
        lookups.replay_event_requests(
            _read_requests(spark, folder), stored_events, updates
        )
    )


EVENT_DETAILS_AS_OF_SQL = f"""
WITH {sql.LOG_EVENTS}, {_EVENT_REQUESTS},
last_of_instant AS (
    FROM logged_events QUALIFY row_number() OVER (
        PARTITION BY event_id, arrived_at ORDER BY {sql.LOG_NEWEST_FIRST}) = 1),
from_log AS (
    SELECT request_id, asked.event_id, 'log' AS source, event_name, "time" AS event_time,
           group_name, group_city
    FROM asked ASOF JOIN last_of_instant AS written
      ON written.event_id = asked.event_id AND requested_at >= arrived_at)
FROM from_log
UNION ALL
SELECT request_id, asked.event_id, if(stored_events.event_id IS NULL, 'none', 'stored'),
       event_name, "time", group_name, group_city
FROM asked ANTI JOIN from_log USING (request_id)
LEFT JOIN stored_events ON stored_events.event_id = asked.event_id
WHERE asked.event_id IS NOT NULL
"""


def _merged_table_sql(
    stored_table: str, updates_table: str, keys: str, columns: str
) -> str:
    return f"""(
    SELECT {columns} FROM {stored_table} ANTI JOIN {updates_table} USING ({keys})
    UNION ALL SELECT {columns} FROM {sql.latest_by_key(updates_table, keys)})"""


def lookup_service_run(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    names: Mapping[str, str] = KEYSPACE_NAMES,
) -> DataFrame:
    """Seed a serving store from the stored tables, apply the log, and build JSON responses."""
    store = FileStore(spark, root or new_folder(spark, "tables"), names)
    for_each_table(
        spark,
        lambda table: upkeep.seed(
            store, table, read_table(spark, folder, table.stored_as)
        ),
    )
    upkeep.apply_log(store, open_folder_log(spark, folder).read())
    return answers.build_responses(store.read, _read_requests(spark, folder))


_EVENT_REPLY_COLUMNS = (
    'event_id, event_name, "time", group_topics, group_name, group_country, group_city'
)
_GROUP_REPLY_COLUMNS = "group_city, group_name, group_id"
LOOKUP_REPLIES_SQL = f"""
WITH {_KNOWN_CITIES},
listed AS (FROM logged WHERE group_city IS NOT NULL AND group_id IS NOT NULL),
hosted AS (
    SELECT * REPLACE ({sql.numeric("event_id")} AS event_id,
                      coalesce(group_topics, []) AS group_topics)
    FROM logged WHERE {sql.numeric("event_id")} IS NOT NULL AND group_id IS NOT NULL),
entries (route, key, entry) AS (
    SELECT DISTINCT 'q1', '', to_json(group_country) FROM known
    UNION ALL SELECT 'q2', group_country, to_json(group_city) FROM known
    UNION ALL SELECT 'q3', event_id::VARCHAR, to_json(served)
    FROM {_merged_table_sql("stored_events", "hosted", "event_id", _EVENT_REPLY_COLUMNS)} AS served
    UNION ALL SELECT 'q4', group_city, to_json(served)
    FROM {_merged_table_sql("stored_city_groups", "listed", "group_city, group_id", _GROUP_REPLY_COLUMNS)} AS served
    UNION ALL SELECT 'q5', group_id::VARCHAR, to_json(served)
    FROM {_merged_table_sql("stored_group_events", "hosted", "group_id, event_id", f"{_EVENT_REPLY_COLUMNS}, group_id")}
        AS served),
asked AS (
    SELECT route, argument, count(DISTINCT request_id) AS requests,
           CASE WHEN route = 'q1' THEN '' WHEN route IN ('q2', 'q4') THEN argument
                ELSE {sql.numeric("argument")}::VARCHAR END AS key
    FROM api_requests WHERE route IN ('q1', 'q2', 'q3', 'q4', 'q5') GROUP BY 1, 2)
SELECT route, argument, requests,
       CASE WHEN key IS NULL THEN 'bad_request' WHEN entry IS NULL THEN 'not_found'
            ELSE 'found' END AS status,
       {sql.lower_case_escapes("entry")} AS entry
FROM asked LEFT JOIN entries USING (route, key)
"""


def _read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_requests")


def _read_known_cities(spark: SparkSession, folder: str) -> DataFrame:
    log_cities = CITIES.writes(logged(spark, folder, *CITIES.fields))
    return read_table(spark, folder, CITIES.stored_as).unionByName(log_cities)


def _run_lookup(spark: SparkSession, folder: str, lookup: lookups.Lookup) -> DataFrame:
    stored_rows = read_table(spark, folder, lookup.table.stored_as)
    return format_output(
        lookup.all_requested(stored_rows, _read_requests(spark, folder))
    )
