"""Flattened RSVP records, the input to every report and table.

A record has the document's fields under their leaf names, with ``group_topics`` as an array of
names, plus ``arrived_at`` and ``arrival``. The latter is a struct that sorts in arrival order for
last-write-wins resolution: stored rows come first, then the archive, then the log.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headcount.functions.document import RECORD_FIELDS, parse_record
from headcount.functions.envelope import may_contain_timestamp, unwrap
from headcount.functions.fields import numeric_id
from headcount.functions.json_text import parse_single_value, bind_once

STORED_ERA, ARCHIVE_ERA, LOG_ERA = range(3)
ARRIVAL_TYPE = "struct<era:int,at:timestamp,partition:int,offset:bigint>"


def arrival(
    era: int, timestamp: Column | None, partition: Column | int, offset: Column | int
) -> Column:
    """Build the sort key that orders writes by arrival."""
    parts = {"era": era, "at": timestamp, "partition": partition, "offset": offset}
    return F.struct(*(F.lit(part).alias(name) for name, part in parts.items())).cast(
        ARRIVAL_TYPE
    )


def initial_arrival() -> Column:
    """Return the ``arrival`` for rows stored by previous runs."""
    return arrival(STORED_ERA, None, 0, 0)


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if downstream filters reference it.

    Catalyst pushes filters through a projection by inlining its expressions. It doesn't push
    them through a generator, so the value is produced by exploding a single-element array.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def decode_envelopes(log: DataFrame) -> DataFrame:
    """Add each message's ``form`` and its JSON ``document``."""
    decoded = with_pushdown_barrier(log, "envelope", unwrap(F.col("value")))
    return decoded.select(*log.columns, "envelope.*")


def parse_log(log: DataFrame, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Parse ``fields`` from each message and add a ``readable`` flag for successful parses."""
    parsed = with_pushdown_barrier(log, "record", _parse_value(tuple(fields)))
    readable = F.col("record").isNotNull().alias("readable")
    return with_log_arrival(parsed.select(*log.columns, readable, "record.*"))


@cache
def _parse_value(fields: tuple[str, ...]) -> Column:
    """Parse ``value`` as plain or double-encoded JSON. Cached, as the Column is slow to build."""
    document = parse_single_value(F.col("value").cast("string"))
    return bind_once(document, lambda text: parse_record(text, fields))


def with_log_arrival(messages: DataFrame) -> DataFrame:
    """Add ``arrived_at`` and ``arrival`` from the log's timestamp, partition and offset."""
    timestamp = F.col("timestamp")
    sort_key = arrival(LOG_ERA, timestamp, F.col("partition"), F.col("offset"))
    return messages.withColumns({"arrived_at": timestamp, "arrival": sort_key})


def from_log(log: DataFrame, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Parse a batch or streaming log into records, dropping malformed messages.

    Catalyst can't prune columns inside a JSON parse, so pass only the required ``fields``.
    """
    return (
        parse_log(log, fields).filter("readable").drop("readable", "value", "timestamp")
    )


def parse_log_between(
    log: DataFrame, start_ms: int, end_ms: int, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Return records with ``start_ms <= mtime < end_ms``, prefiltering to reduce parsing."""
    candidates = prefilter_by_time(log, start_ms, end_ms)
    return filter_by_mtime(from_log(candidates, fields), start_ms, end_ms)


def prefilter_by_time(log: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Filter unparsed messages to a window, allowing false positives. No-op for long windows."""
    predicate = may_contain_timestamp(F.col("value"), start_ms, end_ms)
    return log if predicate is None else log.filter(predicate)


def archive_to_records(archive: DataFrame) -> DataFrame:
    """Convert archive rows to records, keeping duplicates from repeated loads."""
    return archive.withColumns(
        {
            "group_topics": F.col("group_topics.topic_name"),
            "arrival": arrival(ARCHIVE_ERA, F.col("arrived_at"), 0, F.col("msg_id")),
        }
    )


def deduplicate_messages(archived: DataFrame, *columns: str | Column) -> DataFrame:
    """Deduplicate archived messages, returning ``msg_id`` and ``columns``.

    Rows that share a ``msg_id`` are identical, so only the selected columns need to be shuffled.
    """
    return archived.select("msg_id", *columns).distinct()


def filter_by_mtime(records: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Keep the records with ``start_ms <= mtime < end_ms``."""
    return records.filter((F.col("mtime") >= start_ms) & (F.col("mtime") < end_ms))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Supports Parquet predicate pushdown."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def filter_valid_events(records: DataFrame) -> DataFrame:
    """Keep records with a ``group_id`` and a numeric ``event_id``, which is cast to an integer."""
    with_numeric_ids = records.withColumn("event_id", numeric_id(F.col("event_id")))
    return filter_not_null(with_numeric_ids, "event_id", "group_id")


def get_latest_by_key(
    df: DataFrame, keys: list[str], columns: list[str], *aggregates: Column
) -> DataFrame:
    """Return each key's latest ``columns`` by arrival, including nulls, plus any ``aggregates``.

    Partial aggregation runs before the shuffle, so hot keys don't cause skew.
    """
    latest = F.max_by(F.struct(*columns), "arrival").alias("winner")
    aggregated = df.groupBy(*keys).agg(latest, *aggregates)
    return aggregated.select(
        *("winner.*" if name == "winner" else name for name in aggregated.columns)
    )
