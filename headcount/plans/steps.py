"""Run individual steps of the relay, report and ingest jobs over a full table.

Use these to debug an incorrect report or table by inspecting one step's output on real data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.functions.clock import hour_of_day, utc_text
from headcount.functions.document import RECORD_FIELDS, parse_record
from headcount.functions.envelope import wrap
from headcount.functions.fields import numeric_id, topic_list
from headcount.jobs import hourly, relay, upkeep
from headcount.operators import feed, records, reports, serving
from headcount.operators.reports import COUNTRIES, STATES, TOPICS, Report
from headcount.plans import common_sql as sql
from headcount.plans.common import (
    RUN_TIME,
    archived,
    open_folder_log,
    logged,
    read_window_records,
    format_report_rows,
    format_output,
)
from headcount.plans.reports import REPORT_DOCUMENTS_SQL
from headcount.plans.serving import EVENTS_BY_ID_UPSERT_SQL, SERVING_TABLES_SQL
from headcount.sources.document_store import CHUNK_BYTES
from headcount.sources.log import FileLog
from headcount.sources.report_store import ReportStore
from headcount.sources.scratch import new_folder
from headcount.sources.serving_store import FileStore
from headcount.sources.tables import ensure_parallelism, read_table, table_path
from headcount.streaming.drills import ingest_with_restart
from headcount.streaming.relay import start_mirror

_LONG_FORM_COLUMNS = ["question", "run_ms", "place", "item", "total"]
_OUTPUT_RECORD_COLUMNS = f"""mtime, event_id, event_name, "time" AS event_time, group_id, group_name,
       group_city, group_state, group_country, {sql.JOINED_TOPICS} AS topics"""


def drop_keepalives(spark: SparkSession, folder: str) -> DataFrame:
    """Filter empty keepalive lines out of the feed."""
    return feed.without_keepalives(read_table(spark, folder, "feed_lines")).drop(
        "received_at"
    )


NON_EMPTY_LINES_SQL = "SELECT line_id, line FROM feed_lines WHERE line <> ''"


def envelope_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each feed line in the log's wire format."""
    value = wrap(F.col("line")).cast("string").alias("value")
    return _read_feed_lines(spark, folder).select("line_id", value)


WRAPPED_LINES_SQL = f"SELECT line_id, {sql.WRAPPED_LINE} AS value FROM feed_lines"


def topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the feed to a new log and return each line's partition and offset."""
    log = FileLog(spark, new_folder(spark, "log"))
    relay.publish(read_table(spark, folder, "feed_lines"), log)
    return format_output(log.scan().select("line_id", "partition", "offset"))


PUBLISHED_POSITIONS_SQL = f"""
WITH tens AS (SELECT *, {sql.floor_to("line_id", 10)} AS ten FROM feed_lines)
SELECT line_id, (line_id - ten)::INT AS log_partition,
       (ten - (SELECT min(ten) FROM tens)) // 10 AS log_offset
FROM tens WHERE line <> ''
"""


def topic_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each log message's partition, offset, arrival time, size and checksum."""
    return _build_manifest(open_folder_log(spark, folder))


LOG_MANIFEST_SQL = f"""
SELECT "partition" AS log_partition, "offset" AS log_offset, {sql.epoch_ms("timestamp")} AS arrived_ms,
       octet_length(value)::INT AS value_bytes, md5(value) AS value_md5
FROM rsvp_log
"""


def topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log into a mirror and return the mirror's manifest, as in ``topic_scan``."""
    work_dir = new_folder(spark, "mirror")
    mirror = FileLog(spark, f"{work_dir}/log")
    start_mirror(
        open_folder_log(spark, folder), mirror, f"{work_dir}/progress", interval=None
    ).awaitTermination()
    return _build_manifest(mirror)


MIRROR_MANIFEST_SQL = LOG_MANIFEST_SQL


def rsvp_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each feed line with the declared schema; ``readable`` is false for malformed lines."""
    lines = records.with_pushdown_barrier(
        _read_feed_lines(spark, folder), "record", parse_record(F.col("line"))
    )
    return format_output(
        lines.select(
            "line_id", F.col("record").isNotNull().alias("readable"), "record.*"
        )
    )


PARSED_LINES_SQL = f"""
SELECT line_id, document IS NOT NULL AS readable, {_OUTPUT_RECORD_COLUMNS}
FROM feed_lines
LEFT JOIN {sql.parse_documents("(SELECT line_id, line AS document FROM feed_lines)")} USING (line_id)
"""


def nested_project(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the nested fields of each parseable log message into columns."""
    flattened = logged(spark, folder, *RECORD_FIELDS)
    return format_output(flattened.select("partition", "offset", *RECORD_FIELDS))


FLAT_RECORDS_SQL = f"""
WITH {sql.LOG_RECORDS} SELECT log_partition, log_offset, {_OUTPUT_RECORD_COLUMNS} FROM logged
"""


def id_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archived event id with its integer value, or null if it can't be cast."""
    return _select_from_archive(
        spark, folder, "event_id", numeric_id(F.col("event_id")).alias("event_number")
    )


EVENT_NUMBERS_SQL = f"""
SELECT msg_id, event_id, {sql.numeric("event_id")} AS event_number FROM rsvp_archive
"""


def topic_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archived topic list in the serving tables' format, serialized as JSON."""
    return _select_from_archive(
        spark, folder, F.to_json(topic_list(F.col("group_topics"))).alias("topics")
    )


TOPIC_LISTS_SQL = """
SELECT msg_id,
       to_json(coalesce([entry.topic_name FOR entry IN group_topics], []))::VARCHAR AS topics
FROM rsvp_archive
"""


def message_time(spark: SparkSession, folder: str) -> DataFrame:
    """Format each archived ``mtime`` as a UTC timestamp string."""
    return _select_from_archive(
        spark, folder, "mtime", utc_text(F.col("mtime")).alias("message_time")
    )


MESSAGE_TIMES_SQL = f"""
SELECT msg_id, mtime, strftime({sql.MESSAGE_TIMESTAMP}, '%Y-%m-%d %H:%M:%S.%g') AS message_time
FROM rsvp_archive
"""


def message_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the UTC hour of day from each archived ``mtime``."""
    return _select_from_archive(
        spark, folder, "mtime", hour_of_day(F.col("mtime")).alias("message_hour")
    )


MESSAGE_HOURS_SQL = f"""
SELECT msg_id, mtime, {sql.clock_hour("mtime")} AS message_hour FROM rsvp_archive
"""


def require_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return archived rows that have the event id and group id required by the event tables."""
    return records.filter_valid_events(archived(spark, folder)).select(
        "msg_id", "event_id", "group_id"
    )


VALID_EVENT_ROWS_SQL = f"""
SELECT msg_id, {sql.numeric("event_id")} AS event_id, group_id FROM rsvp_archive
WHERE {sql.numeric("rsvp_archive.event_id")} IS NOT NULL AND group_id IS NOT NULL
"""


def trailing_hours(
    spark: SparkSession, folder: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Return the log messages in a run's six-hour window."""
    window_records = read_window_records(spark, folder, COUNTRIES, run_time)
    return format_output(window_records.select("partition", "offset", "mtime"))


RUN_WINDOW_SQL = f"""
WITH {sql.LOG_RECORDS} SELECT log_partition, log_offset, mtime FROM logged WHERE {sql.IN_SIX_HOUR_WINDOW}
"""


def clock_hours(spark: SparkSession, folder: str, run_hour: int = 5) -> DataFrame:
    """Return the archived rows in the six-hour window of a run at ``run_hour`` on any day."""
    in_window = reports.in_clock_window(run_hour, COUNTRIES.hours)
    return archived(spark, folder).filter(in_window).select("msg_id", "mtime")


CLOCK_WINDOW_SQL = f"""
SELECT msg_id, mtime FROM rsvp_archive WHERE {sql.clock_hour("mtime")} IN (22, 23, 0, 1, 2, 3)
"""


def explode_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the log into one row per topic occurrence counted by the topic reports."""
    mentions = reports.explode_mentions(logged(spark, folder, *TOPICS.fields), [TOPICS])
    topic = F.col("item").alias("topic")
    return format_output(mentions.select("partition", "offset", "group_country", topic))


TOPIC_OCCURRENCES_SQL = f"""
WITH {sql.LOG_RECORDS}
SELECT log_partition, log_offset, group_country, topic FROM {sql.occurrences("logged")}
WHERE mtime IS NOT NULL AND group_country IS NOT NULL
"""


def count_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the country report's counts over the full archive, without a time window."""
    return format_report_rows(
        _compute_all_time_totals(spark, folder, COUNTRIES), COUNTRIES
    )


ALL_TIME_COUNTRIES_SQL = f"""
WITH {sql.ARCHIVE_RECORDS}
SELECT group_country, count(*) AS messages FROM archived
WHERE mtime IS NOT NULL AND group_country IS NOT NULL GROUP BY 1
"""


def groups_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the state report's counts over the full archive, without a time window."""
    return format_report_rows(_compute_all_time_totals(spark, folder, STATES), STATES)


ALL_TIME_STATES_SQL = f"""
WITH {sql.ARCHIVE_RECORDS}
SELECT group_state, group_name, count(*) AS messages FROM archived
WHERE mtime IS NOT NULL AND group_state IS NOT NULL AND group_name IS NOT NULL GROUP BY 1, 2
"""


def topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each topic's occurrences per country over the full archive."""
    return format_report_rows(_compute_all_time_totals(spark, folder, TOPICS), TOPICS)


ALL_TIME_TOPICS_SQL = f"""
WITH {sql.ARCHIVE_RECORDS}
SELECT group_country, topic, count(*) AS occurrences FROM {sql.occurrences("archived")}
WHERE mtime IS NOT NULL AND group_country IS NOT NULL GROUP BY 1, 2
"""


def top_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's top topic over the full archive."""
    return format_report_rows(
        reports.get_top_items(
            _compute_all_time_totals(spark, folder, TOPICS), ["place"]
        ),
        TOPICS,
    )


ALL_TIME_TOP_TOPIC_SQL = f"""{ALL_TIME_TOPICS_SQL}
QUALIFY row_number() OVER (PARTITION BY group_country ORDER BY occurrences DESC, topic) = 1
"""


def hourly_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all three reports for every run over the log, in long format."""
    return reports.compute_for_all_runs(
        logged(spark, folder, *reports.get_required_fields())
    ).select(*_LONG_FORM_COLUMNS)


EVERY_RUN_SQL = f"""
WITH {sql.LOG_RECORDS}, timed AS (FROM logged WHERE mtime IS NOT NULL)
SELECT 1 AS question, run_ms, group_country AS place, '' AS item, count(*) AS total
FROM {sql.explode_to_runs("timed", 6)} WHERE group_country IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 2, run_ms, group_state, group_name, count(*)
FROM {sql.explode_to_runs("timed", 3)} WHERE group_state IS NOT NULL GROUP BY 2, 3, 4
UNION ALL
(SELECT 3, run_ms, group_country, topic, count(*)
 FROM {sql.explode_to_runs(sql.occurrences("timed"), 6)} WHERE group_country IS NOT NULL GROUP BY 2, 3, 4
 QUALIFY row_number() OVER (PARTITION BY run_ms, group_country ORDER BY count(*) DESC, topic) = 1)
"""


def report_write(
    spark: SparkSession, folder: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Write one run's three reports in long format and read them back."""
    store = ReportStore(spark, new_folder(spark, "reports"))
    hourly.run_hourly_reports(run_time, open_folder_log(spark, folder).read(), store)
    return records.filter_not_null(store.read(), "place").select(*_LONG_FORM_COLUMNS)


STORED_RUN_SQL = f"FROM ({EVERY_RUN_SQL}) WHERE run_ms = {sql.at(RUN_TIME)}"


def _document_chunks_sql(question: int) -> str:
    return f"""
WITH letters AS (
    SELECT run_ms, unnest(letters) AS letter, generate_subscripts(letters, 1) AS number
    FROM (SELECT run_ms, regexp_extract_all(document, '(?s).') AS letters
          FROM ({REPORT_DOCUMENTS_SQL}) WHERE question = {question})),
placed AS (
    SELECT *, sum(strlen(letter)) OVER (ORDER BY number) - strlen(letter) AS start FROM letters)
SELECT run_ms, (start // {CHUNK_BYTES})::BIGINT AS piece,
       string_agg(letter, '' ORDER BY number) AS text
FROM placed GROUP BY 1, 2
"""


def state_report(
    spark: SparkSession, folder: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Run only the state report and return its stored JSON document in numbered chunks."""
    return _build_document_chunks(spark, folder, STATES, run_time)


STATE_DOCUMENT_SQL = _document_chunks_sql(STATES.question)


def topic_report(
    spark: SparkSession, folder: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Run only the topic report and return its stored JSON document in numbered chunks."""
    return _build_document_chunks(spark, folder, TOPICS, run_time)


TOPIC_DOCUMENT_SQL = _document_chunks_sql(TOPICS.question)


def _archived_table_sql(keys: str, values: str, required_column: str) -> str:
    return f"""
WITH {sql.ARCHIVE_RECORDS},
numbered AS (SELECT * REPLACE ({sql.numeric("event_id")} AS event_id) FROM archived)
SELECT {keys}, {values} FROM numbered WHERE {required_column} IS NOT NULL AND group_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {sql.ARCHIVE_NEWEST_FIRST}) = 1
"""


def cities(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ``cities`` table from the archive only."""
    return serving.CITIES.build(archived(spark, folder))


ARCHIVED_CITIES_SQL = """
SELECT DISTINCT group_country, group_city FROM rsvp_archive
WHERE group_country IS NOT NULL AND group_city IS NOT NULL
"""


def groups_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ``groups_by_city`` table from the archive only."""
    return serving.GROUPS_BY_CITY.build(archived(spark, folder))


ARCHIVED_CITY_GROUPS_SQL = _archived_table_sql(
    "group_city, group_id", "group_name", "group_city"
)


def events_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ``events_by_id`` table from the archive only."""
    return format_output(serving.EVENTS_BY_ID.build(archived(spark, folder)))


ARCHIVED_EVENTS_SQL = _archived_table_sql(
    "event_id", sql.OUTPUT_EVENT_COLUMNS, "event_id"
)


def events_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ``events_by_group`` table from the archive only."""
    return format_output(serving.EVENTS_BY_GROUP.build(archived(spark, folder)))


ARCHIVED_GROUP_EVENTS_SQL = _archived_table_sql(
    "group_id, event_id", sql.OUTPUT_EVENT_COLUMNS, "event_id"
)


def keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a store with the stored events, upsert the log as one batch, and return the result."""
    store = FileStore(spark, new_folder(spark, "tables"))
    table = serving.EVENTS_BY_ID
    upkeep.seed(store, table, read_table(spark, folder, table.stored_as))
    store.upsert(table, table.writes(logged(spark, folder, *table.fields)))
    return format_output(store.read(table).select(*table.columns))


UPSERTED_EVENTS_SQL = f"SELECT * EXCLUDE (outcome) FROM ({EVENTS_BY_ID_UPSERT_SQL})"


def stream_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the log with a restart and return a table that received the failed batch twice."""
    store = ingest_with_restart(
        spark, table_path(folder, "rsvp_log"), new_folder(spark, "ingest")
    )
    return format_output(
        store.read(serving.EVENTS_BY_ID).select(*serving.EVENTS_BY_ID.columns)
    )


RESUMED_EVENTS_SQL = f"""
SELECT * EXCLUDE (table_name, group_id) FROM ({SERVING_TABLES_SQL})
WHERE table_name = 'events_by_id'
"""


def _read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, folder, "feed_lines"), ["line_id"])


def _build_manifest(log: FileLog) -> DataFrame:
    manifest = log.scan().select(
        "partition",
        "offset",
        F.unix_millis("timestamp").alias("arrived_ms"),
        F.length("value").alias("value_bytes"),
        F.md5("value").alias("value_md5"),
    )
    return format_output(manifest)


def _select_from_archive(
    spark: SparkSession, folder: str, *columns: str | Column
) -> DataFrame:
    return archived(spark, folder).select("msg_id", *columns)


def _compute_all_time_totals(
    spark: SparkSession, folder: str, report: Report
) -> DataFrame:
    messages = records.deduplicate_messages(archived(spark, folder), *report.fields)
    return reports.count_mentions(reports.explode_mentions(messages, [report]))


def _build_document_chunks(
    spark: SparkSession, folder: str, report: Report, run_time: str
) -> DataFrame:
    store = ReportStore(spark, new_folder(spark, "reports"))
    hourly.run_hourly_reports(
        run_time, open_folder_log(spark, folder).read(), store, [report]
    )
    run_ms = reports.to_run_ms(run_time)
    chunks = store.documents.read_pieces(report, run_ms)
    return chunks.select(F.lit(run_ms).cast("long").alias("run_ms"), "*")
