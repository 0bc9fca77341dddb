"""Publish captured feed lines to the message log."""

from pyspark.sql import DataFrame

from headcount.operators import feed
from headcount.sources.log import MessageLog
from headcount.sources.tables import ensure_parallelism


def publish(lines: DataFrame, log: MessageLog) -> int:
    """Append the lines as messages at the end of the log, and return their first offset."""
    first_offset = log.end_offset()
    offset_shift = feed.compute_offset_shift(lines, first_offset)
    log.append(feed.to_messages(ensure_parallelism(lines, ["line_id"]), offset_shift))
    return first_offset
