"""Convert captured feed lines to log messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount.functions.clock import floor_div
from headcount.functions.envelope import wrap

# Applies to file-based logs only. A broker assigns partitions itself.
LOG_PARTITIONS = 10


def without_keepalives(lines: DataFrame) -> DataFrame:
    """Drop null and empty keep-alive lines. Whitespace is not trimmed."""
    return lines.filter(F.col("line") != "")


def to_messages(lines: DataFrame, offset_shift: int = 0) -> DataFrame:
    """Wrap each line as a message, skipping keep-alives. Accepts batch or streaming input.

    Lines are partitioned round-robin by ``line_id``. Partition and offset depend only on the line,
    so they need no shuffle or counter and are deterministic across task retries.
    """
    line_id = F.col("line_id")
    return without_keepalives(lines).select(
        (floor_div(line_id, LOG_PARTITIONS) + offset_shift).alias("offset"),
        F.pmod(line_id, F.lit(LOG_PARTITIONS)).cast("int").alias("partition"),
        F.col("received_at").alias("timestamp"),
        wrap(F.col("line")).alias("value"),
        line_id,
    )


def compute_offset_shift(lines: DataFrame, offset: int) -> int:
    """Return the ``offset_shift`` that places the first of ``lines`` at ``offset``."""
    first_line_id = lines.agg(F.min("line_id")).first()[0] or 0
    return offset - first_line_id // LOG_PARTITIONS
