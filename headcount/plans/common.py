"""Input readers, defaults and output formatting shared across queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.functions.fields import joined_topics
from headcount.operators import records, reports
from headcount.sources.log import FileLog
from headcount.sources.tables import read_table, table_path

RUN_TIME = "2024-01-16 05:00"

_OUTPUT_ALIASES = {
    "time": "event_time",
    "group_topics": "topics",
    "partition": "log_partition",
    "offset": "log_offset",
}
_REPORT_COLUMNS = {
    reports.COUNTRIES: {"place": "group_country", "total": "messages"},
    reports.STATES: {"place": "group_state", "item": "group_name", "total": "messages"},
    reports.TOPICS: {"place": "group_country", "item": "topic", "total": "occurrences"},
}


def open_folder_log(spark: SparkSession, folder: str) -> FileLog:
    """Open the message log in ``folder``."""
    return FileLog(spark, table_path(folder, "rsvp_log"))


def logged(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    """Read the log in ``folder`` as records with the given ``fields``."""
    return records.from_log(open_folder_log(spark, folder).read(), fields)


def read_window_records(
    spark: SparkSession,
    folder: str,
    report: reports.Report,
    run_time: str,
    *extra_fields: str
) -> DataFrame:
    """Read the log records in the window that ``report`` covers at ``run_time``."""
    start_ms, end_ms = report.window(reports.to_run_ms(run_time))
    log_df = open_folder_log(spark, folder).read()
    return records.parse_log_between(
        log_df, start_ms, end_ms, [*report.fields, *extra_fields]
    )


def archived(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive in ``folder`` as records."""
    return records.archive_to_records(read_table(spark, folder, "rsvp_archive"))


def format_output(df: DataFrame) -> DataFrame:
    """Format query output: join topics into a string and rename columns to avoid SQL keywords."""
    if "group_topics" in df.columns:
        df = df.withColumn("group_topics", joined_topics(F.col("group_topics")))
    return df.withColumnsRenamed(_OUTPUT_ALIASES)


def format_report_rows(
    df: DataFrame, report: reports.Report, labels: bool = False
) -> DataFrame:
    """Apply a report's column names to its long-format rows, dropping markers and null items."""
    run_cols = [name for name in df.columns if name == "run_ms"]
    report_cols = [
        F.col(old).alias(new) for old, new in _REPORT_COLUMNS[report].items()
    ]
    label_cols = reports.window_labels() if labels else []
    return records.filter_not_null(df, "item").select(
        *run_cols, *report_cols, *label_cols
    )
