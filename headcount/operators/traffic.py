"""Message volume over time and late-arrival metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    hour_number,
    hour_of_day,
    hour_start,
)
from headcount.operators import reports
from headcount.operators.records import (
    deduplicate_messages,
    filter_not_null,
    filter_by_mtime,
)

# Exclusive upper bound of each delay band, in milliseconds.
DELAY_BANDS = {
    "ahead": 0,
    "under_1m": MINUTE_MS,
    "under_1h": HOUR_MS,
    "under_1d": DAY_MS,
}
BASELINE_DAYS = 7


def summarize_lateness(records: DataFrame) -> DataFrame:
    """Return message counts, maximum delay and first-run misses per arrival hour and delay band."""
    arrived_ms = F.unix_millis("arrived_at")
    mtime = F.col("mtime")
    band_cases = [
        F.when(mtime > arrived_ms - limit, band) for band, limit in DELAY_BANDS.items()
    ]
    missed_first_run = hour_number(arrived_ms) >= reports.first_run_hour(
        hour_number(mtime)
    )
    return (
        filter_not_null(records, "mtime")
        .groupBy(
            hour_start(arrived_ms).alias("hour_ms"),
            F.coalesce(*band_cases, F.lit("later")).alias("band"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.max(F.try_subtract(arrived_ms, mtime)).alias("max_delay_ms"),
            F.count_if(missed_first_run).alias("missed_first_run"),
        )
    )


def find_late_corrections(records: DataFrame) -> DataFrame:
    """Find runs and countries where late data raised the count ``published`` by an on-time run."""
    arrived_ms = F.unix_millis("arrived_at")
    hourly_df = (
        reports.explode_mentions(records, [reports.COUNTRIES])
        .groupBy("group_country", "hour", hour_number(arrived_ms))
        .agg(F.count("*").alias("messages"), F.max(arrived_ms).alias("last_ms"))
    )
    on_time_count = F.when(
        F.col("last_ms") < F.col("run_ms"), F.col("messages")
    ).otherwise(0)
    return (
        reports.explode_to_runs(hourly_df, reports.COUNTRIES.hours)
        .groupBy("run_ms", "group_country")
        .agg(
            F.sum(on_time_count).alias("published"),
            F.sum("messages").alias("corrected"),
            F.max("last_ms").alias("complete_ms"),
        )
        .filter(F.col("corrected") > F.col("published"))
    )


def compute_hourly_profile(archive_df: DataFrame) -> DataFrame:
    """Return each country's message count and share for all 24 hours of the day."""
    hour = hour_of_day(F.col("mtime")).alias("hour")
    country_hours_df = (
        deduplicate_messages(
            filter_not_null(archive_df, "mtime", "group_country"), "group_country", hour
        )
        .groupBy("group_country", "hour")
        .count()
        .groupBy("group_country")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
                "by_hour"
            ),
            F.sum("count").alias("total"),
        )
        .withColumn("message_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    message_count = F.coalesce(F.try_element_at("by_hour", "message_hour"), F.lit(0))
    share = (message_count / F.col("total")).alias("share")
    return country_hours_df.select(
        "group_country", "message_hour", message_count.alias("messages"), share
    )


def count_hourly_messages(
    archive_df: DataFrame, start_ms: int, end_ms: int
) -> DataFrame:
    """Count ``messages`` per country and ``hour_ms`` in a time range. Empty hours are omitted."""
    in_range_df = filter_by_mtime(
        filter_not_null(archive_df, "group_country"), start_ms, end_ms
    )
    return (
        deduplicate_messages(
            in_range_df, "group_country", hour_start(F.col("mtime")).alias("hour_ms")
        )
        .groupBy("group_country", "hour_ms")
        .agg(F.count("*").alias("messages"))
    )


def detect_anomalies(
    archive_df: DataFrame, start_ms: int, end_ms: int, factor: int = 3, margin: int = 5
) -> DataFrame:
    """Find hours with a ``spike`` or ``drop`` in a country's traffic.

    The baseline (``usual``) is the median count for the same hour over the previous seven days. An
    hour is anomalous if either count is at least ``factor`` times the other plus ``margin``. An
    hour with no messages on all eight days never qualifies, so no country-hour grid is needed.
    """
    if margin < 1:
        raise ValueError("the margin must be at least 1")
    day_offset = F.col("days_later")
    message_count = F.col("messages")
    baseline = F.col("usual")
    prior_counts = F.sort_array(
        F.collect_list(F.when(day_offset > 0, message_count)), asc=False
    )
    with_baseline_df = (
        count_hourly_messages(archive_df, start_ms - BASELINE_DAYS * DAY_MS, end_ms)
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_DAYS))))
        .withColumn("hour_ms", F.col("hour_ms") + day_offset * DAY_MS)
        .filter((F.col("hour_ms") >= start_ms) & (F.col("hour_ms") < end_ms))
        .groupBy("group_country", "hour_ms")
        .agg(
            F.sum(F.when(day_offset == 0, message_count).otherwise(0)).alias(
                "messages"
            ),
            F.coalesce(F.get(prior_counts, BASELINE_DAYS // 2), F.lit(0)).alias(
                "usual"
            ),
        )
    )
    anomaly_kind = F.when(message_count >= factor * baseline + margin, "spike").when(
        baseline >= factor * message_count + margin, "drop"
    )
    return filter_not_null(with_baseline_df.withColumn("kind", anomaly_kind), "kind")
