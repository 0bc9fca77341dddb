"""Maintain the four serving tables: streaming ingest, bulk upsert, rebuild and compaction."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.jobs import upkeep
from headcount.operators.records import LOG_ERA
from headcount.operators.serving import (
    CITIES,
    EVENTS_BY_GROUP,
    EVENTS_BY_ID,
    GROUPS_BY_CITY,
    SERVING_TABLES,
    ServingTable,
)
from headcount.plans import common_sql as sql
from headcount.plans.common import open_folder_log, format_output
from headcount.sources.scratch import new_folder
from headcount.sources.serving_store import FileStore, Releases
from headcount.sources.tables import read_table, table_path
from headcount.streaming.drills import ingest_during_rebuild, ingest_with_restart
from headcount.streaming.ingest import start_ingest

_CITY_GROUP_WRITES = (
    "(FROM logged WHERE group_city IS NOT NULL AND group_id IS NOT NULL)"
)
_CITY_WRITES = (
    "(FROM logged WHERE group_country IS NOT NULL AND group_city IS NOT NULL)"
)


def _all_tables_sql(source: str, order_by: str) -> str:
    events = f"""(
    SELECT * REPLACE ({sql.numeric("event_id")} AS event_id) FROM {source}
    WHERE {sql.numeric("event_id")} IS NOT NULL AND group_id IS NOT NULL)"""
    city_groups = (
        f"(FROM {source} WHERE group_city IS NOT NULL AND group_id IS NOT NULL)"
    )
    return f"""
SELECT 'events_by_group' AS table_name, group_id, event_id, {sql.OUTPUT_EVENT_COLUMNS}
FROM {sql.latest_by_key(events, "group_id, event_id", order_by)}
UNION ALL BY NAME
SELECT 'events_by_id' AS table_name, event_id, {sql.OUTPUT_EVENT_COLUMNS}
FROM {sql.latest_by_key(events, "event_id", order_by)}
UNION ALL BY NAME
SELECT 'groups_by_city' AS table_name, group_city, group_id, group_name
FROM {sql.latest_by_key(city_groups, "group_city, group_id", order_by)}
UNION ALL BY NAME
SELECT DISTINCT 'cities' AS table_name, group_country, group_city FROM {source}
WHERE group_country IS NOT NULL AND group_city IS NOT NULL
"""


def _upsert_sql(target: str, source: str, keys: str, values: str) -> str:
    return f"""
WITH {sql.LOG_EVENTS}, winners AS {sql.latest_by_key(source, keys)}
SELECT {keys}, {values}, 'kept' AS outcome FROM {target} ANTI JOIN winners USING ({keys})
UNION ALL SELECT {keys}, {values}, 'replaced' FROM winners SEMI JOIN {target} USING ({keys})
UNION ALL SELECT {keys}, {values}, 'inserted' FROM winners ANTI JOIN {target} USING ({keys})
"""


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log into four empty serving tables and return their union."""
    work_dir = new_folder(spark, "ingest")
    store = FileStore(spark, f"{work_dir}/tables")
    start_ingest(
        open_folder_log(spark, folder), store, f"{work_dir}/progress", interval=None
    ).awaitTermination()
    store.housekeeper.wait()
    return _union_serving_tables(store)


SERVING_TABLES_SQL = (
    f"WITH {sql.LOG_RECORDS} {_all_tables_sql('logged', sql.LOG_NEWEST_FIRST)}"
)


def stream_ingest_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the log with a mid-batch restart and return events by group with source offsets."""
    store = ingest_with_restart(
        spark, table_path(folder, "rsvp_log"), new_folder(spark, "ingest")
    )
    events = store.read(EVENTS_BY_GROUP).select(
        *EVENTS_BY_GROUP.columns,
        F.col("arrival.partition").alias("source_partition"),
        F.col("arrival.offset").alias("source_offset"),
    )
    return format_output(events)


SOURCED_GROUP_EVENTS_SQL = f"""
WITH {sql.LOG_EVENTS}
SELECT group_id, event_id, {sql.OUTPUT_EVENT_COLUMNS},
       log_partition AS source_partition, log_offset AS source_offset
FROM {sql.latest_by_key("logged_events", "group_id, event_id")}
"""


def cities_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the log into the stored cities table and flag the inserted rows."""
    is_new = (F.col("outcome") == "inserted").alias("is_new")
    return _upsert_from_log(spark, folder, CITIES).select(*CITIES.columns, is_new)


CITIES_UPSERT_SQL = f"""
WITH {sql.LOG_RECORDS}
SELECT group_country, group_city, bool_and(is_new) AS is_new
FROM (SELECT group_country, group_city, false AS is_new FROM stored_cities
      UNION ALL SELECT group_country, group_city, true FROM {_CITY_WRITES})
GROUP BY 1, 2
"""


def groups_by_city_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the log into ``groups_by_city``. A group that moved keeps a row in both cities."""
    return _upsert_from_log(spark, folder, GROUPS_BY_CITY)


GROUPS_BY_CITY_UPSERT_SQL = _upsert_sql(
    "stored_city_groups", _CITY_GROUP_WRITES, "group_city, group_id", "group_name"
)


def events_by_id_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the log into ``events_by_id``. The latest message overwrites the entire row."""
    return _upsert_from_log(spark, folder, EVENTS_BY_ID)


EVENTS_BY_ID_UPSERT_SQL = _upsert_sql(
    "stored_events", "logged_events", "event_id", sql.OUTPUT_EVENT_COLUMNS
)


def events_by_group_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the log into ``events_by_group``. An event has one row per hosting group."""
    return _upsert_from_log(spark, folder, EVENTS_BY_GROUP)


EVENTS_BY_GROUP_UPSERT_SQL = _upsert_sql(
    "stored_group_events",
    "logged_events",
    "group_id, event_id",
    sql.OUTPUT_EVENT_COLUMNS,
)


def serving_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all four tables from the archive and log, and return the published events by id."""
    releases = Releases(spark, new_folder(spark, "releases"))
    archive = read_table(spark, folder, "rsvp_archive")
    upkeep.rebuild(archive, open_folder_log(spark, folder), releases)
    source = (
        F.when(F.col("arrival.era") == LOG_ERA, "log")
        .otherwise("archive")
        .alias("source")
    )
    return format_output(
        releases.read(EVENTS_BY_ID).select(*EVENTS_BY_ID.columns, source)
    )


REBUILT_EVENTS_SQL = f"""
WITH {sql.LOG_EVENTS}, {sql.ARCHIVE_RECORDS},
archived_events AS (
    SELECT * REPLACE ({sql.numeric("event_id")} AS event_id) FROM archived
    WHERE {sql.numeric("event_id")} IS NOT NULL AND group_id IS NOT NULL)
SELECT event_id, {sql.OUTPUT_EVENT_COLUMNS}, 'log' AS source
FROM {sql.latest_by_key("logged_events", "event_id")}
UNION ALL
(SELECT event_id, {sql.OUTPUT_EVENT_COLUMNS}, 'archive'
 FROM archived_events ANTI JOIN logged_events USING (event_id)
 QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {sql.ARCHIVE_NEWEST_FIRST}) = 1)
"""


def serving_cutover(
    spark: SparkSession, folder: str, grace_seconds: int | None = 0
) -> DataFrame:
    """Cut over to rebuilt serving tables during streaming ingest and return their final rows.

    The replaced tables are deleted if ``grace_seconds`` have elapsed by the end of the run.
    """
    grace_period = None if grace_seconds is None else timedelta(seconds=grace_seconds)
    archive = read_table(spark, folder, "rsvp_archive")
    log_path = table_path(folder, "rsvp_log")
    releases = ingest_during_rebuild(
        archive, log_path, new_folder(spark, "cutover"), grace_period
    )
    return _union_serving_tables(releases.current())


ALL_HISTORY_TABLES_SQL = f"""
WITH {sql.LOG_RECORDS}, {sql.ARCHIVE_RECORDS}, history AS (FROM logged UNION ALL BY NAME FROM archived)
{_all_tables_sql("history", f"msg_id IS NOT NULL, {sql.LOG_NEWEST_FIRST}, msg_id DESC")}
"""


def serving_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``groups_by_city`` from the archive in daily batches and return the compacted table."""
    store = FileStore(spark, new_folder(spark, "tables"))
    keys = GROUPS_BY_CITY.keys
    archive = read_table(spark, folder, "rsvp_archive")
    versions = upkeep.load_daily_batches(store, GROUPS_BY_CITY, archive)
    store.table(GROUPS_BY_CITY).compact()
    dropped_counts = versions.groupBy(*keys).agg(
        (F.count("*") - 1).alias("versions_dropped")
    )
    written_ms = F.unix_millis("arrival.at").alias("written_ms")
    compacted = store.read(GROUPS_BY_CITY).select(*GROUPS_BY_CITY.columns, written_ms)
    return compacted.join(dropped_counts, keys)


COMPACTED_GROUPS_SQL = f"""
SELECT group_city, group_id, first(group_name ORDER BY {sql.ARCHIVE_NEWEST_FIRST}) AS group_name,
       max({sql.epoch_ms("arrived_at")}) AS written_ms,
       count(DISTINCT {sql.floor_to(sql.epoch_ms("arrived_at"), sql.DAY)}) - 1 AS versions_dropped
FROM rsvp_archive WHERE group_city IS NOT NULL AND group_id IS NOT NULL GROUP BY 1, 2
"""


def _union_serving_tables(store: FileStore) -> DataFrame:
    tables = [
        format_output(
            store.read(table).select(
                F.lit(table.name).alias("table_name"), *table.columns
            )
        )
        for table in reversed(SERVING_TABLES)
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def _upsert_from_log(
    spark: SparkSession, folder: str, table: ServingTable
) -> DataFrame:
    target_df = read_table(spark, folder, table.stored_as)
    log_df = open_folder_log(spark, folder).read()
    return format_output(
        upkeep.merge_log(table, target_df, log_df, new_folder(spark, table.name))
    )
