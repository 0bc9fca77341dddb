"""Event versions, group profiles and activity rankings derived from message history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headcount.functions.fields import numeric_id
from headcount.operators.records import (
    filter_not_null,
    get_latest_by_key,
    filter_valid_events,
)
from headcount.operators.skew import UNSLICED, HotKeys


def build_event_versions(records: DataFrame) -> DataFrame:
    """Build one row per event version: a run of consecutive messages with the same name and time.

    Hot events are split into slices, and runs are detected within each slice. A run that spans a
    slice boundary is merged by assigning its parts the same version number.
    """
    details = F.struct("event_name", "time").alias("details")
    messages = filter_valid_events(records).select("event_id", "arrival", details)
    sliced = HotKeys.of(messages, ["event_id"]).with_slices(
        messages.distinct(), ["arrival"]
    )
    runs = _version_runs_per_slice(sliced)
    version = F.col("run") + F.coalesce("versions_before", F.lit(0))
    return (
        runs.join(_slice_boundaries(runs), ["event_id", "slice"], "left")
        .groupBy("event_id", version.cast("int").alias("version"), "details")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("from_ms").alias("valid_from_ms"),
            F.max_by(F.coalesce("to_ms", "next_slice_ms"), "slice").alias(
                "valid_to_ms"
            ),
        )
        .select(
            "event_id",
            "version",
            "details.*",
            "messages",
            "valid_from_ms",
            "valid_to_ms",
        )
    )


def _version_runs_per_slice(messages: DataFrame) -> DataFrame:
    slice_window = Window.partitionBy("event_id", "slice")
    arrival_window = slice_window.orderBy("arrival")
    changed = ~F.col("details").eqNullSafe(F.lag("details").over(arrival_window))
    cumulative_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        messages.withColumn("changed", changed)
        .withColumn("run", F.count_if("changed").over(cumulative_window))
        .groupBy("event_id", "slice", "run", "details")
        .agg(
            F.count("*").alias("messages"),
            F.min(F.unix_millis("arrival.at")).alias("from_ms"),
        )
        .withColumn("to_ms", F.lead("from_ms").over(slice_window.orderBy("run")))
    )


def _slice_boundaries(runs: DataFrame) -> DataFrame:
    """Return the version offset and the next slice's start time for each slice of a hot event."""
    slices = (
        runs.filter(F.col("slice") != UNSLICED)
        .groupBy("event_id", "slice")
        .agg(
            F.count("*").alias("runs"),
            F.min("from_ms").alias("from_ms"),
            F.min_by("details", "run").alias("opening"),
            F.max_by("details", "run").alias("closing"),
        )
    )
    event_window = Window.partitionBy("event_id").orderBy("slice")
    continues_run = (
        F.col("opening").eqNullSafe(F.lag("closing").over(event_window)).cast("long")
    )
    return slices.withColumn("new_versions", F.col("runs") - continues_run).select(
        "event_id",
        "slice",
        (F.sum("new_versions").over(event_window) - F.col("runs")).alias(
            "versions_before"
        ),
        F.lead("from_ms").over(event_window).alias("next_slice_ms"),
    )


def build_group_profiles(archived: DataFrame) -> DataFrame:
    """Return each group's latest non-null name, city and country, with message and event counts.

    The three aggregations run separately so that the distinct message count shuffles only IDs.
    """

    def last_non_null(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.col("arrival"))).alias(
            name
        )

    attribute_columns = ["group_name", "group_city", "group_country"]
    records = filter_not_null(archived, "group_id")
    attributes = records.groupBy("group_id").agg(
        *map(last_non_null, attribute_columns),
        F.unix_millis(F.min("arrived_at")).alias("first_seen_ms"),
        F.unix_millis(F.max("arrived_at")).alias("last_seen_ms"),
    )
    message_counts = records.groupBy("group_id").agg(
        F.count_distinct("msg_id").alias("messages")
    )
    event_counts = (
        records.select("group_id", "event_id")
        .distinct()
        .groupBy("group_id")
        .agg(
            F.count("event_id").alias("events"),
            F.count_distinct(numeric_id(F.col("event_id"))).alias("served_events"),
        )
    )
    profiles = attributes.join(message_counts, "group_id").join(
        event_counts, "group_id"
    )
    return profiles.select(
        "group_id",
        *attribute_columns,
        "messages",
        "events",
        "served_events",
        "first_seen_ms",
        "last_seen_ms",
    )


def get_top_upcoming_events(
    records: DataFrame, now_ms: int, per_city: int = 10
) -> DataFrame:
    """Return each city's top events by message count that start at or after ``now_ms``."""
    city_keys = ["group_country", "group_city"]
    events = get_latest_by_key(
        filter_valid_events(records),
        ["event_id"],
        [*city_keys, "event_name", "time"],
        F.count("*").alias("messages"),
    )
    rank_window = Window.partitionBy(*city_keys).orderBy(
        F.desc("messages"), "time", "event_id"
    )
    return (
        filter_not_null(events, *city_keys)
        .filter(F.col("time") >= now_ms)
        .withColumn("city_rank", F.row_number().over(rank_window))
        .filter(F.col("city_rank") <= per_city)
        .select("event_id", *city_keys, "city_rank", "event_name", "time", "messages")
    )
