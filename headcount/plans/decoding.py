"""Queries that decode raw log messages into JSON documents and records, and archive them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.functions.clock import hour_of_day, is_valid_epoch_ms, utc_text
from headcount.functions.fields import numeric_id
from headcount.jobs.record_table import RecordTable
from headcount.jobs.retention import REPORT_LOOKBACK_HOURS, Retention
from headcount.operators import records
from headcount.plans import common_sql as sql
from headcount.plans.common import RUN_TIME, open_folder_log, format_output
from headcount.sources.scratch import new_folder
from headcount.sources.tables import read_table


def envelope_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's envelope form (wrapped, bare, missing or broken) and JSON document."""
    decoded_df = records.decode_envelopes(open_folder_log(spark, folder).read())
    return format_output(decoded_df.select("partition", "offset", "form", "document"))


ENVELOPE_DECODE_SQL = f"""
WITH {sql.ENVELOPES} SELECT log_partition, log_offset, form, document FROM envelopes
"""


def log_to_records(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the log into record and quarantine tables, and return one row per message."""
    table = RecordTable(spark, new_folder(spark, "records"))
    table.add(open_folder_log(spark, folder).read())
    mtime = F.col("mtime")
    parsed_df = table.records().select(
        "partition",
        "offset",
        F.lit("record").alias("status"),
        mtime,
        utc_text(mtime).alias("message_time"),
        F.when(is_valid_epoch_ms(mtime), hour_of_day(mtime)).alias("message_hour"),
        F.col("event_id").alias("event_id_text"),
        numeric_id(F.col("event_id")).alias("event_id"),
        "event_name",
        "time",
        "group_id",
        "group_name",
        "group_city",
        "group_state",
        "group_country",
        "group_topics",
    )
    quarantined_df = table.quarantine().select(
        "partition", "offset", F.lit("quarantined").alias("status")
    )
    return format_output(parsed_df).unionByName(
        format_output(quarantined_df), allowMissingColumns=True
    )


LOG_TO_RECORDS_SQL = f"""
WITH {sql.LOG_RECORDS},
timed AS (
    SELECT *, {sql.MESSAGE_TIMESTAMP} AS made FROM logged)
SELECT log_partition, log_offset, 'record' AS status, mtime,
       strftime(made, '%Y-%m-%d %H:%M:%S.%g') AS message_time, hour(made)::INT AS message_hour,
       event_id AS event_id_text, {sql.numeric("timed.event_id")} AS event_id, event_name,
       "time" AS event_time, group_id, group_name, group_city, group_state, group_country,
       {sql.JOINED_TOPICS} AS topics
FROM timed
UNION ALL BY NAME
SELECT log_partition, log_offset, 'quarantined' AS status
FROM envelopes ANTI JOIN logged USING (log_partition, log_offset)
"""


def log_retention(
    spark: SparkSession,
    folder: str,
    run_time: str = RUN_TIME,
    hours: int = REPORT_LOOKBACK_HOURS,
) -> DataFrame:
    """Run log retention against a copy of the archive and return each message's destination."""
    work_dir = new_folder(spark, "retention")
    retention = Retention(
        spark, f"{work_dir}/archive", f"{work_dir}/quarantine", f"{work_dir}/log"
    )
    read_table(spark, folder, "rsvp_archive").write.parquet(retention.archive)
    retention.run(open_folder_log(spark, folder).read(), run_time, hours)

    def tag_destination(
        df: DataFrame, destination: str, arrival_col: str, *extra_cols: str
    ) -> DataFrame:
        added_cols = {
            "destination": F.lit(destination),
            "arrived_ms": F.unix_millis(arrival_col),
        }
        return format_output(
            df.withColumns(added_cols).select(
                "partition", "offset", *added_cols, *extra_cols
            )
        )

    newly_archived_df = records.filter_not_null(retention.archived(), "partition")
    return (
        tag_destination(
            newly_archived_df,
            "archive",
            "arrived_at",
            "msg_id",
            "mtime",
            "event_id",
            "group_id",
        )
        .unionByName(
            tag_destination(retention.quarantined(), "quarantine", "timestamp"), True
        )
        .unionByName(tag_destination(retention.kept(), "log", "timestamp"), True)
    )


MESSAGE_DESTINATIONS_SQL = f"""
WITH {sql.LOG_RECORDS},
starts AS (
    SELECT log_partition, min(log_offset) AS start FROM envelopes
    WHERE {sql.epoch_ms("arrived_at")} >= {sql.at("2024-01-15 22:00")} GROUP BY 1),
moved AS (
    FROM logged LEFT JOIN starts USING (log_partition) WHERE coalesce(log_offset < start, true))
SELECT log_partition, log_offset, 'archive' AS destination, {sql.epoch_ms("arrived_at")} AS arrived_ms,
       (SELECT coalesce(max(msg_id), 0) FROM rsvp_archive)
           + row_number() OVER (ORDER BY log_partition, log_offset) AS msg_id,
       mtime, event_id, group_id
FROM moved
UNION ALL BY NAME
SELECT log_partition, log_offset, if(log_offset >= start, 'log', 'quarantine') AS destination,
       {sql.epoch_ms("arrived_at")} AS arrived_ms
FROM envelopes ANTI JOIN moved USING (log_partition, log_offset)
LEFT JOIN starts USING (log_partition)
"""
