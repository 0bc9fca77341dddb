"""Streaming versions of the three hourly reports, updated incrementally from the log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount.operators import records, reports
from headcount.streaming.runner import LiveResult

_ENTRY_KEYS = ["run_ms", "place", "item"]


class _LiveReport(LiveResult):
    schema = "run_ms bigint, place string, item string, total bigint"
    keys = _ENTRY_KEYS


class CountryWindows(_LiveReport):
    """Count messages per run and country. Late messages update the past runs they belong to.

    Running counts are kept in the state store, and each batch writes only those that changed.
    """

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return _running_totals(_mentions_by_run(stream_df, reports.COUNTRIES))

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*_ENTRY_KEYS).agg(F.max("total").alias("total"))


class TopTopics(_LiveReport):
    """Track the top topic per run and country.

    The state store holds every topic's running count. Counts only increase, so the top topic is
    either the previous one or one updated by the batch, and only top topics need to be written.
    """

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return _running_totals(_mentions_by_run(stream_df, reports.TOPICS))

    def merge(self, df: DataFrame) -> DataFrame:
        return reports.get_top_items(df, ["run_ms", "place"])


class StateWindows(_LiveReport):
    """Count messages per run, state and group name, as of the run time.

    A message counts only if it arrived before the run. The cutoff uses the message's timestamp, so
    processing a backlog gives the same result as running on time. Keys are high-cardinality and
    short-lived, so the query is stateless and each batch writes increments.
    """

    def changes(self, stream_df: DataFrame) -> DataFrame:
        mentions_df = records.filter_not_null(
            _mentions_by_run(stream_df, reports.STATES), "item"
        )
        on_time_df = mentions_df.filter(F.unix_millis("arrived_at") < F.col("run_ms"))
        return on_time_df.select(*_ENTRY_KEYS, F.lit(1).alias("total"))

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*_ENTRY_KEYS).agg(F.sum("total").alias("total"))


def _mentions_by_run(stream_df: DataFrame, report: reports.Report) -> DataFrame:
    records_df = records.from_log(stream_df, report.fields)
    return reports.explode_to_runs(
        reports.explode_mentions(records_df, [report]), report.hours
    )


def _running_totals(mentions_df: DataFrame) -> DataFrame:
    return mentions_df.groupBy(*_ENTRY_KEYS).agg(F.count("*").alias("total"))
