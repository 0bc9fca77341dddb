"""Deduplicate the message log so that resent messages do not inflate the reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount.sources.log import LOG_COLUMNS
from headcount.sources.tables import SCHEMAS
from headcount.streaming.runner import LiveResult


class DistinctMessages(LiveResult):
    """Keep the earliest message for each distinct value, with its occurrence count in ``copies``.

    The result includes the log columns, so any report can run on it. Values are compared byte for
    byte; ``fingerprint`` is only an optimization that lets the sort skip most of those comparisons.
    """

    schema = f"{SCHEMAS['rsvp_log']}, fingerprint bigint, copies bigint"
    keys = ["fingerprint"]

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.length("value") > 0).select(
            *LOG_COLUMNS,
            F.xxhash64("value").alias("fingerprint"),
            F.lit(1).alias("copies"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        earliest = F.min(F.struct("timestamp", "partition", "offset"))
        return (
            df.groupBy("fingerprint", "value")
            .agg(earliest.alias("earliest"), F.sum("copies").alias("copies"))
            .select("earliest.*", "value", "fingerprint", "copies")
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*LOG_COLUMNS, "copies")
