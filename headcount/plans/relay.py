"""Ingest the captured feed into the message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.functions.clock import hour_start
from headcount.functions.envelope import unwrap
from headcount.jobs import hourly, relay
from headcount.operators import reports
from headcount.plans import common_sql as sql
from headcount.plans.common import format_report_rows
from headcount.sources.log import FileLog
from headcount.sources.report_store import ReportStore
from headcount.sources.scratch import new_folder
from headcount.sources.tables import read_table, table_path
from headcount.streaming.drills import relay_with_restart


def feed_relay(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the captured lines to a new log and return each message with its source line ID."""
    log = FileLog(spark, new_folder(spark, "log"))
    relay.publish(read_table(spark, folder, "feed_lines"), log)
    return log.scan().select("line_id", F.col("value").cast("string"))


FEED_RELAY_SQL = (
    f"SELECT line_id, {sql.WRAPPED_LINE} AS value FROM feed_lines WHERE line <> ''"
)


def feed_relay_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed to a log with a restart and replay, then aggregate the log by hour."""
    log = relay_with_restart(
        spark, table_path(folder, "feed_lines"), new_folder(spark, "relay")
    )
    by_hour = log.scan().groupBy(
        hour_start(F.unix_millis("timestamp")).alias("hour_ms")
    )
    return by_hour.agg(
        F.count("*").alias("messages"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
        F.sum(F.length(unwrap(F.col("value"))["document"])).alias("line_chars"),
    )


RELAYED_HOURS_SQL = f"""
SELECT {sql.floor_to(sql.epoch_ms("received_at"), sql.HOUR)} AS hour_ms, count(*) AS messages,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id,
       sum(length(line))::BIGINT AS line_chars
FROM feed_lines WHERE line <> '' GROUP BY 1
"""


def feed_catch_up(
    spark: SparkSession, folder: str, run_time: str = "2024-01-16 10:00"
) -> DataFrame:
    """Append the feed backlog to a copy of the log and store one run's reports over the result.

    Returns each country's stored message count, top topic and number of newly appended messages.
    """
    log = FileLog(spark, new_folder(spark, "log"))
    log.append(read_table(spark, folder, "rsvp_log"))
    first_new_offset = relay.publish(read_table(spark, folder, "feed_lines"), log)
    store = ReportStore(spark, new_folder(spark, "reports"))
    run_ms = reports.to_run_ms(run_time)
    hourly.run_hourly_reports(run_time, log.read(), store)

    def read_report(report: reports.Report) -> DataFrame:
        return format_report_rows(store.read_run(run_ms, [report]), report).drop(
            "run_ms"
        )

    new_messages = log.read().filter(F.col("offset") >= first_new_offset)
    new_counts = hourly.compute_run(run_time, new_messages, [reports.COUNTRIES])
    feed_counts = new_counts.select("place", "total").toDF("group_country", "from_feed")
    return (
        read_report(reports.COUNTRIES)
        .join(feed_counts, "group_country", "left")
        .join(read_report(reports.TOPICS), "group_country", "left")
        .fillna(0, ["from_feed", "occurrences"])
    )


FEED_CATCH_UP_SQL = f"""
WITH {sql.ENVELOPES},
extended AS (
    SELECT document, false AS fed FROM envelopes
    UNION ALL SELECT line, true FROM feed_lines WHERE line <> ''),
covered AS (
    FROM {sql.parse_documents("extended")} WHERE group_country IS NOT NULL
    AND mtime >= {sql.at("2024-01-16 03:00")} AND mtime < {sql.at("2024-01-16 09:00")}),
counts AS (
    SELECT group_country, count(*) AS messages, count(*) FILTER (fed) AS from_feed
    FROM covered GROUP BY 1),
leaders AS (
    SELECT group_country, topic, count(*) AS occurrences FROM {sql.occurrences("covered")}
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY group_country ORDER BY occurrences DESC, topic) = 1)
SELECT group_country, messages, from_feed, topic, coalesce(occurrences, 0) AS occurrences
FROM counts LEFT JOIN leaders USING (group_country)
"""
