"""Streaming jobs that write to a message log from the captured feed or another log."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from headcount.operators import feed
from headcount.sources.log import MessageLog
from headcount.streaming.runner import DEFAULT_INTERVAL, start_query


def start_relay(
    lines_df: DataFrame,
    log: MessageLog,
    checkpoint_dir: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Publish a stream of lines. A file-backed log commits each batch once, even on replay."""
    return start_query(
        log.stream_writer(feed.to_messages(lines_df)), checkpoint_dir, interval
    )


def start_mirror(
    source: MessageLog,
    sink: MessageLog,
    checkpoint_dir: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Replicate one log to another unchanged, e.g. from a short-retention topic to files."""
    return start_query(sink.stream_writer(source.stream()), checkpoint_dir, interval)
