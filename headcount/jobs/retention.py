"""Trim the log to the reports' lookback window and archive older messages."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.functions.clock import HOUR_MS
from headcount.functions.document import RECORD_FIELDS
from headcount.operators import records
from headcount.operators.reports import GRACE_HOURS, REPORTS, to_run_ms
from headcount.operators.skew import HotKeys, broadcast_or_salted_join
from headcount.sources import files
from headcount.sources.log import LOG_COLUMNS
from headcount.sources.scratch import materialize
from headcount.sources.tables import SCHEMAS

REPORT_LOOKBACK_HOURS = GRACE_HOURS + max(report.hours for report in REPORTS)

_POSITION_COLUMNS = ["partition", "offset"]


@dataclass(frozen=True)
class Retention:
    """Retention job that splits a log into archive, quarantine and trimmed Parquet directories.

    Each output is append-only and skips (partition, offset) pairs it already contains, so runs are
    idempotent, even after an interruption. The source log is never modified: switch to the
    ``trimmed`` one afterwards.
    """

    spark: SparkSession
    archive: str
    quarantine: str
    trimmed: str

    def run(
        self,
        log: DataFrame,
        run_time: datetime | str,
        retention_hours: int = REPORT_LOOKBACK_HOURS,
    ) -> None:
        """Retain each partition from its first message at most ``retention_hours`` before the run.

        Earlier messages are archived with new ids in log order, or quarantined if they can't be
        parsed. The trimmed log is written last.
        """
        cutoff = F.timestamp_millis(
            F.lit(to_run_ms(run_time) - retention_hours * HOUR_MS)
        )
        recent_df = log.filter(F.col("timestamp") >= cutoff)
        start_offsets = materialize(
            recent_df.groupBy("partition").agg(F.min("offset").alias("start"))
        )
        joined_df = broadcast_or_salted_join(
            log.select(*LOG_COLUMNS), start_offsets, ["partition"], "offset", "left"
        )
        is_retained = F.coalesce(F.col("offset") >= F.col("start"), F.lit(False))

        parsed_df = records.parse_log(joined_df.filter(~is_retained))
        expired_df = materialize(
            parsed_df.withColumn("value", F.when(~F.col("readable"), F.col("value")))
        )
        self._add_to_archive(expired_df.filter("readable"))
        self._add_messages(expired_df.filter("NOT readable"), self.quarantine)
        self._add_messages(joined_df.filter(is_retained), self.trimmed)

    def archived(self) -> DataFrame:
        """Read the archive. Rows that came from the log have their ``partition`` and ``offset``."""
        return self._read(
            self.archive, f"{SCHEMAS['rsvp_archive']}, partition int, offset bigint"
        )

    def quarantined(self) -> DataFrame:
        """Read the expired, unparseable messages in their original log format."""
        return self._read(self.quarantine, SCHEMAS["rsvp_log"])

    def kept(self) -> DataFrame:
        """Read the trimmed log."""
        return self._read(self.trimmed, SCHEMAS["rsvp_log"])

    def _add_to_archive(self, expired_df: DataFrame) -> None:
        archive_df = self.archived()
        new_df = expired_df.join(
            records.filter_not_null(archive_df, *_POSITION_COLUMNS),
            _POSITION_COLUMNS,
            "anti",
        )
        new_df = materialize(
            new_df.select(
                F.lit(0).alias("all"), "arrived_at", *RECORD_FIELDS, *_POSITION_COLUMNS
            )
        )
        numbered_df = HotKeys.of(new_df, ["all"]).with_row_numbers(
            new_df, _POSITION_COLUMNS, "number"
        )
        min_id, max_id = archive_df.agg(F.min("msg_id"), F.max("msg_id")).first()
        new_count, base_id = new_df.count(), max_id or 0
        if base_id + new_count >= 2**63:
            base_id = min_id - new_count - 1
        topic_structs = F.transform(
            "group_topics", lambda name: F.struct(name.alias("topic_name"))
        )
        msg_id = F.lit(base_id).cast("long") + F.col("number")
        output_df = numbered_df.withColumns(
            {"msg_id": msg_id, "group_topics": topic_structs}
        )
        output_df.select(*archive_df.columns).write.mode("append").parquet(self.archive)

    def _add_messages(self, messages: DataFrame, path: str) -> None:
        if files.exists(self.spark, path):
            messages = messages.join(
                self._read(path, SCHEMAS["rsvp_log"]), _POSITION_COLUMNS, "anti"
            )
        messages.select(*LOG_COLUMNS).write.mode("append").parquet(path)

    def _read(self, path: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[path] * files.exists(self.spark, path)
        )
