"""Decode the log once into a typed table, so that downstream jobs don't have to reparse it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.functions.clock import is_valid_epoch_ms, utc_date
from headcount.functions.document import RECORD_FIELDS, RECORD_TYPES
from headcount.operators import records
from headcount.sources import files
from headcount.sources.log import LOG_COLUMNS
from headcount.sources.tables import SCHEMAS

_BLOCK_BITS = 14
_PARTITION_COLUMNS = ["status", "message_date"]
_SCHEMA = ", ".join(
    [
        SCHEMAS["rsvp_log"],
        *(f"{name} {dtype}" for name, dtype in RECORD_TYPES.items()),
        "status string, message_date date",
    ]
)


@dataclass(frozen=True)
class RecordTable:
    """The decoded log under ``root``, written to two status partitions in a single pass.

    ``status=record`` is partitioned by UTC ``message_date``; a missing or out-of-range ``mtime``
    gives a null date. ``status=quarantined`` keeps unparseable messages with their original bytes.
    """

    spark: SparkSession
    root: str

    def add(self, log: DataFrame) -> None:
        """Decode and append the messages whose (partition, offset) is not in the table yet.

        Append-only and idempotent: a rerun adds no rows, and passing a trimmed log removes none.
        """
        if files.exists(self.spark, self.root):
            log = self._new_messages(log)
        is_readable = F.col("readable")
        mtime = F.col("mtime")
        parsed_df = records.parse_log(log).withColumns(
            {
                "value": F.when(~is_readable, F.col("value")),
                "status": F.when(is_readable, "record").otherwise("quarantined"),
                "message_date": F.when(is_valid_epoch_ms(mtime), utc_date(mtime)),
            }
        )
        output_df = parsed_df.select(
            *LOG_COLUMNS, *RECORD_FIELDS, *_PARTITION_COLUMNS
        ).hint("rebalance", *_PARTITION_COLUMNS)
        output_df.write.partitionBy(*_PARTITION_COLUMNS).mode("append").parquet(
            self.root
        )

    def records(self) -> DataFrame:
        """Return the parsed records. Filtering on ``message_date`` prunes partitions."""
        records_df = (
            self._read().filter(F.col("status") == "record").drop("status", "value")
        )
        return records.with_log_arrival(records_df).drop("timestamp")

    def between(self, start_ms: int, end_ms: int) -> DataFrame:
        """Return the records with ``start_ms <= mtime < end_ms``, pruning other date partitions."""
        first_ms = F.lit(start_ms)
        last_ms = F.lit(end_ms - 1)
        message_date = F.col("message_date")
        is_valid_range = is_valid_epoch_ms(first_ms) & is_valid_epoch_ms(last_ms)
        pruned_df = self.records().filter(
            message_date.between(utc_date(first_ms), utc_date(last_ms))
            | ~is_valid_range
        )
        return records.filter_by_mtime(pruned_df, start_ms, end_ms)

    def quarantine(self) -> DataFrame:
        """Return the unparseable messages in their original log format."""
        return (
            self._read().filter(F.col("status") == "quarantined").select(*LOG_COLUMNS)
        )

    def _new_messages(self, log: DataFrame) -> DataFrame:
        """Return messages not yet stored, using offset-block checksums to narrow the anti join."""
        position_keys = ["partition", "offset"]
        existing_df = self._read()

        def summarize_blocks(df: DataFrame) -> DataFrame:
            blocks = df.groupBy(
                "partition", F.shiftright("offset", _BLOCK_BITS).alias("block")
            )
            return blocks.agg(
                F.count("*").alias("messages"),
                F.bit_xor(F.xxhash64("offset")).alias("checksum"),
                F.min(F.unix_micros("timestamp")).alias("first_us"),
            )

        summary_keys = ["partition", "block", "messages", "checksum"]
        changed_blocks = summarize_blocks(log).join(
            summarize_blocks(existing_df), summary_keys, "anti"
        )
        first_us = changed_blocks.agg(F.min("first_us")).first()[0]
        is_recent = F.col("timestamp") >= F.timestamp_micros(
            F.lit(first_us).cast("long")
        )
        return log.filter(is_recent).join(
            existing_df.filter(is_recent), position_keys, "anti"
        )

    def _read(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(self.root)
