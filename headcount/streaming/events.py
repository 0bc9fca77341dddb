"""Per-event aggregates, updated incrementally from the log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headcount.functions.clock import MINUTE_MS, floor_div
from headcount.operators import records
from headcount.operators.records import ARRIVAL_TYPE
from headcount.streaming.runner import KeyCheckedResult, LiveResult


class EventCounts(KeyCheckedResult):
    """Tracks each event's message count, host count and latest name.

    Events missing from ``stored_events`` are flagged as new. The table has one row per event and
    host, which keeps host counts exact and row size bounded.
    """

    schema = (
        f"event_id bigint, group_id bigint, event_name string, arrival {ARRIVAL_TYPE}, "
        "messages bigint, first_seen timestamp, known boolean"
    )
    keys = ["event_id", "group_id"]

    def __init__(self, spark: SparkSession, destination: str, stored_events: DataFrame):
        super().__init__(spark, destination, stored_events.select("event_id"))

    def changes(self, stream: DataFrame) -> DataFrame:
        parsed_df = records.from_log(stream, [*self.keys, "event_name"])
        return records.filter_valid_events(parsed_df).select(
            *self.keys,
            "event_name",
            "arrival",
            F.lit(1).alias("messages"),
            F.col("arrived_at").alias("first_seen"),
            F.lit(None).cast("boolean").alias("known"),
        )

    def prepare(self, batch: DataFrame) -> DataFrame:
        return self.mark_known(self.merge(batch).drop("known"))

    def merge(self, df: DataFrame) -> DataFrame:
        return self._add_up(df, self.keys).drop("parts")

    def read(self) -> DataFrame:
        return self._add_up(self.table.read(), ["event_id"]).select(
            "event_id",
            "messages",
            F.col("parts").alias("hosts"),
            F.unix_millis("first_seen").alias("first_seen_ms"),
            F.unix_millis("arrival.at").alias("last_seen_ms"),
            "event_name",
            (~F.col("known")).alias("is_new"),
        )

    @staticmethod
    def _add_up(df: DataFrame, keys: list[str]) -> DataFrame:
        return records.get_latest_by_key(
            df,
            keys,
            ["event_name", "arrival"],
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.bool_and("known").alias("known"),
            F.count("*").alias("parts"),
        )


class EventBursts(LiveResult):
    """Detects bursts per event: sessions of at least ``MIN_MESSAGES`` with gaps up to ``GAP_MS``.

    Smaller sessions are stored too, since a late message can extend one or merge two.
    """

    GAP_MS = 30 * MINUTE_MS
    MIN_MESSAGES = 3

    schema = "event_id string, start_ms bigint, end_ms bigint, messages bigint"
    keys = ["event_id", "start_ms"]

    def changes(self, stream: DataFrame) -> DataFrame:
        fields = ["mtime", "event_id"]
        return records.filter_not_null(
            records.from_log(stream, fields), *fields
        ).select(
            "event_id",
            F.col("mtime").alias("start_ms"),
            F.col("mtime").alias("end_ms"),
            F.lit(1).alias("messages"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        """Merge bursts that overlap or are at most ``GAP_MS`` apart.

        Bursts starting in the same half-hour bucket always merge, so they are pre-aggregated before
        the shuffle. This limits skew: even a hot key has at most one row per bucket to sort.
        """
        aggregations = [
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("messages").alias("messages"),
        ]
        window = Window.partitionBy("event_id").orderBy("start_ms")
        prev_max_end = F.max("end_ms").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.groupBy("event_id", floor_div(F.col("start_ms"), self.GAP_MS))
            .agg(*aggregations)
            .withColumn(
                "apart", F.col("start_ms") > F.try_add(prev_max_end, F.lit(self.GAP_MS))
            )
            .withColumn("burst", F.count_if("apart").over(window))
            .groupBy("event_id", "burst")
            .agg(*aggregations)
            .drop("burst")
        )

    def read(self) -> DataFrame:
        return self.table.read().filter(F.col("messages") >= self.MIN_MESSAGES)
