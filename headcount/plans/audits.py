"""Data quality audits for the log and the serving tables."""

from pyspark.sql import DataFrame, SparkSession

from headcount.operators import audits
from headcount.operators.serving import SERVING_TABLES
from headcount.plans import common_sql as sql
from headcount.plans.common import archived, open_folder_log, logged, format_output
from headcount.sources.tables import read_table


def output_drop_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the messages each report and serving table accepts or drops, by drop reason."""
    return audits.count_dropped_messages(open_folder_log(spark, folder).read())


DROPPED_MESSAGES_SQL = f"""
WITH {sql.LOG_RECORDS},
verdicts AS (
    SELECT CASE WHEN mtime IS NULL THEN 'no_mtime'
                WHEN group_country IS NULL THEN 'no_group_country'
                ELSE 'accepted' END AS country_report,
           CASE WHEN mtime IS NULL THEN 'no_mtime' WHEN group_state IS NULL THEN 'no_group_state'
                ELSE 'accepted' END AS state_report,
           CASE WHEN country_report <> 'accepted' THEN country_report
                WHEN list_count(group_topics) > 0 THEN 'accepted'
                ELSE 'no_topic_name' END AS topic_report,
           CASE WHEN group_city IS NULL THEN 'no_group_city'
                WHEN group_country IS NULL THEN 'no_group_country' ELSE 'accepted' END AS cities,
           CASE WHEN group_city IS NULL THEN 'no_group_city'
                WHEN group_id IS NULL THEN 'no_group_id' ELSE 'accepted' END AS "groups",
           CASE WHEN event_id IS NULL THEN 'no_event_id'
                WHEN {sql.numeric("event_id")} IS NULL THEN 'bad_event_id'
                WHEN group_id IS NULL THEN 'no_group_id' ELSE 'accepted' END AS events
    FROM logged
    UNION ALL
    SELECT 'unreadable' AS verdict, verdict, verdict, verdict, verdict, verdict
    FROM envelopes ANTI JOIN logged USING (log_partition, log_offset))
SELECT target, outcome, count(*) AS messages
FROM (UNPIVOT verdicts ON COLUMNS(*) INTO NAME target VALUE outcome) GROUP BY 1, 2
"""


def log_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the offset range, offset gaps and out-of-order arrivals for each log partition."""
    return format_output(
        audits.compute_partition_stats(read_table(spark, folder, "rsvp_log"))
    )


PARTITION_EXTENTS_SQL = """
WITH steps AS (
    SELECT *, coalesce("offset" - lag("offset") OVER in_order - 1, 0) AS skipped,
           "timestamp" < lag("timestamp") OVER in_order AS reversed
    FROM rsvp_log WINDOW in_order AS (PARTITION BY "partition" ORDER BY "offset"))
SELECT "partition" AS log_partition, count(*) AS messages, min("offset") AS first_offset,
       max("offset") AS last_offset, count(*) FILTER (skipped > 0) AS gaps,
       sum(skipped)::BIGINT AS missing_offsets, max(skipped) AS largest_gap,
       count(*) FILTER (reversed) AS time_reversals,
       sum(coalesce(octet_length(value), 0))::BIGINT AS value_bytes
FROM steps GROUP BY 1
"""


def field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the feed's fields to detect schema drift: new fields the jobs silently ignore."""
    return audits.profile_fields(open_folder_log(spark, folder).read())


FIELD_CENSUS_SQL = f"""
WITH {sql.LOG_RECORDS},
paths AS (
    SELECT {sql.epoch_ms("arrived_at")} AS seen_ms, unnest(list_distinct(list_concat(
        json_keys(document),
        ['event.' || name FOR name IN json_keys(document, '$.event')],
        ['group.' || name FOR name IN json_keys(document, '$.group')]))) AS path
    FROM logged)
SELECT path,
       path IN ('mtime', 'event', 'group', 'event.event_id', 'event.event_name', 'event.time',
                'group.group_id', 'group.group_name', 'group.group_city', 'group.group_state',
                'group.group_country', 'group.group_topics') AS declared,
       count(*) AS messages, min(seen_ms) AS first_seen_ms, max(seen_ms) AS last_seen_ms
FROM paths GROUP BY path
"""


def legacy_decode_damage(spark: SparkSession, folder: str) -> DataFrame:
    """Find messages the legacy backslash-stripping decoder lost or corrupted, for reprocessing."""
    return format_output(
        audits.find_legacy_decode_errors(open_folder_log(spark, folder).read())
    )


LEGACY_DAMAGE_SQL = f"""
WITH {sql.LOG_RECORDS},
stripped AS (
    SELECT log_partition, log_offset, replace(text, chr(92), '')[2:-2] AS document FROM logged),
before AS {sql.parse_documents("stripped")}
SELECT proper.log_partition, proper.log_offset,
       if(before.document IS NULL, 'lost', 'garbled') AS damage, proper.event_id
FROM logged AS proper LEFT JOIN before USING (log_partition, log_offset)
WHERE before.document IS NULL
   OR before.event_name IS DISTINCT FROM proper.event_name
   OR before.group_name IS DISTINCT FROM proper.group_name
   OR before.group_city IS DISTINCT FROM proper.group_city
   OR before.group_topics IS DISTINCT FROM proper.group_topics
"""


def stored_name_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Map stored names corrupted by the legacy decoder to their correct spelling in the archive."""
    return audits.find_name_repairs(
        _read_stored_tables(spark, folder), archived(spark, folder)
    )


NAME_REPAIRS_SQL = f"""
WITH stored AS (
    SELECT 'cities' AS table_name, * FROM stored_cities
    UNION ALL BY NAME SELECT 'groups_by_city' AS table_name, * FROM stored_city_groups
    UNION ALL BY NAME SELECT 'events_by_id' AS table_name, * FROM stored_events
    UNION ALL BY NAME SELECT 'events_by_group' AS table_name, * FROM stored_group_events),
seen AS (
    SELECT field, line, count(*) AS times
    FROM (UNPIVOT rsvp_archive ON event_name, group_name, group_city INTO NAME field VALUE line)
    GROUP BY 1, 2),
spellings AS (
    SELECT field, replace({sql.WRAPPED_LINE}, chr(92), '')[2:-2] AS garbled,
           first(line ORDER BY times DESC, line) AS proper
    FROM seen GROUP BY 1, 2)
SELECT table_name, field, garbled, count(*) AS stored_rows, proper
FROM (UNPIVOT stored ON event_name, group_name, group_city INTO NAME field VALUE garbled)
JOIN spellings USING (field, garbled) WHERE proper <> garbled GROUP BY 1, 2, 3, 5
"""


def serving_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find inconsistencies between the four stored serving tables."""
    return audits.find_serving_inconsistencies(**_read_stored_tables(spark, folder))


SERVING_DISAGREEMENTS_SQL = f"""
SELECT 'event_missing' AS problem, event_id, group_id
FROM stored_group_events ANTI JOIN stored_events USING (event_id)
UNION ALL
SELECT 'listing_missing', event_id, group_id
FROM stored_group_events ANTI JOIN stored_city_groups USING (group_id, group_city)
WHERE group_city IS NOT NULL
UNION ALL
SELECT 'city_missing', event_id, group_id
FROM stored_group_events ANTI JOIN stored_cities USING (group_country, group_city)
WHERE group_country IS NOT NULL AND group_city IS NOT NULL
UNION ALL
SELECT 'group_row_missing', event_id, NULL
FROM stored_events ANTI JOIN stored_group_events USING (event_id)
UNION ALL
SELECT 'details_differ', event_id, NULL
FROM (SELECT event_id, {sql.EVENT_COLUMNS} FROM stored_events
      EXCEPT SELECT event_id, {sql.EVENT_COLUMNS} FROM stored_group_events)
SEMI JOIN stored_group_events USING (event_id)
"""


def stale_city_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups that the city lookup still lists under a previous city."""
    stored_df = read_table(spark, folder, "stored_city_groups")
    return audits.find_stale_listings(
        stored_df, logged(spark, folder, "group_id", "group_city")
    )


STALE_LISTINGS_SQL = f"""
WITH {sql.LOG_RECORDS},
placed AS (FROM logged WHERE group_id IS NOT NULL AND group_city IS NOT NULL),
homes AS (
    SELECT group_id, first(group_city ORDER BY {sql.LOG_NEWEST_FIRST}) AS current_city
    FROM placed GROUP BY 1),
listings AS (
    SELECT group_id, group_city AS listed_city, max({sql.epoch_ms("arrived_at")}) AS last_seen_ms
    FROM (FROM placed UNION ALL BY NAME FROM stored_city_groups) GROUP BY 1, 2)
SELECT group_id, listed_city, current_city, last_seen_ms
FROM listings JOIN homes USING (group_id) WHERE listed_city <> current_city
"""


def ambiguous_city_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find city names used in several countries, whose groups a lookup by name would conflate."""
    return audits.find_ambiguous_city_names(archived(spark, folder))


SHARED_CITY_NAMES_SQL = """
WITH seen AS (
    SELECT DISTINCT group_city, group_country, group_id FROM rsvp_archive
    WHERE group_city IS NOT NULL AND group_country IS NOT NULL AND group_id IS NOT NULL),
names AS (
    SELECT group_city, count(DISTINCT group_country) AS countries,
           count(DISTINCT group_id) AS listed_groups
    FROM seen GROUP BY 1 HAVING countries > 1)
SELECT group_city, group_country, countries, count(*) AS country_groups, listed_groups
FROM seen JOIN names USING (group_city) GROUP BY 1, 2, 3, 5
"""


def _read_stored_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        table.name: read_table(spark, folder, table.stored_as)
        for table in SERVING_TABLES
    }
