"""Forecast next week's hourly traffic per country from the preceding weeks.

High-volume countries use the median for each hour of the week, which is robust to a single outage
or spike. Low-volume countries are too sparse for that, so their weekly volume is distributed by
their day-of-week and hour-of-day seasonality. The estimates are blended by expected hourly volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headcount.functions.clock import HOUR_MS, WEEK_MS
from headcount.operators.traffic import count_hourly_messages

_HOURS_PER_WEEK = WEEK_MS // HOUR_MS

# Additive smoothing keeps the seasonality of low-volume countries stable.
_WEEKDAY_PSEUDOCOUNT = 20
_HOUR_PSEUDOCOUNT = 1
_MESSAGES_FOR_EQUAL_BLEND = 100

# Counts above factor * median + margin are one-off spikes rather than seasonality, and are capped.
_RUSH_FACTOR, _RUSH_MARGIN = 3, 5


def forecast_next_week(
    archive_df: DataFrame, start_ms: int, weeks: int = 4
) -> DataFrame:
    """Return ``predicted`` message counts per country and hour for the week from ``start_ms``.

    ``start_ms`` must be on an hour boundary. Only the preceding ``weeks`` are used for training;
    ``actual`` and ``week_before`` are included for comparison.
    """
    if start_ms % HOUR_MS or weeks < 1:
        raise ValueError(
            "the forecast starts on a whole hour and needs at least one week"
        )
    sorted_counts = F.sort_array("past")
    median = F.col("median")
    expected = F.col("expected")
    outlier_cap = F.ceil(_RUSH_FACTOR * median + _RUSH_MARGIN)
    median_weight = expected / (expected + _MESSAGES_FOR_EQUAL_BLEND)
    return (
        _count_by_hour_of_week(archive_df, start_ms, weeks)
        .withColumn(
            "median", (sorted_counts[(weeks - 1) // 2] + sorted_counts[weeks // 2]) / 2
        )
        .withColumn(
            "usual",
            sum(F.least(sorted_counts[week], outlier_cap) for week in range(weeks)),
        )
        .withColumn("expected", _seasonal_estimate("usual"))
        .filter(expected > 0)
        .select(
            "group_country",
            (start_ms + F.col("slot") * HOUR_MS).alias("hour_ms"),
            "actual",
            F.col("past")[0].alias("week_before"),
            (median_weight * median + (1 - median_weight) * expected / weeks).alias(
                "predicted"
            ),
        )
    )


def _seasonal_estimate(count_col: str) -> Column:
    """Scale the country's ``count_col`` total by the row's smoothed weekday and hour-of-day shares."""

    def sum_by(*partition_cols: Column) -> Column:
        return F.sum(count_col).over(
            Window.partitionBy("group_country", *partition_cols)
        )

    def smoothed_share(bucket: Column, num_buckets: int, pseudocount: int) -> Column:
        return (sum_by(bucket) + pseudocount) / (sum_by() + num_buckets * pseudocount)

    weekday_share = smoothed_share(F.floor(F.col("slot") / 24), 7, _WEEKDAY_PSEUDOCOUNT)
    hour_share = smoothed_share(F.col("slot") % 24, 24, _HOUR_PSEUDOCOUNT)
    return sum_by() * weekday_share * hour_share


def _count_by_hour_of_week(
    archive_df: DataFrame, start_ms: int, weeks: int
) -> DataFrame:
    """Return 168 rows per country: ``slot``, its ``actual`` count and ``past`` counts, newest first."""
    hour_offset = F.floor((F.col("hour_ms") - start_ms) / HOUR_MS)
    hourly_counts = count_hourly_messages(
        archive_df, start_ms - weeks * WEEK_MS, start_ms + WEEK_MS
    )
    series = hourly_counts.groupBy("group_country").agg(
        F.map_from_entries(F.collect_list(F.struct(hour_offset, "messages"))).alias(
            "by_hour"
        )
    )
    actual, *past_counts = (
        F.coalesce(
            F.try_element_at("by_hour", F.col("slot") - lag * _HOURS_PER_WEEK), F.lit(0)
        )
        for lag in range(weeks + 1)
    )
    slots = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_HOURS_PER_WEEK - 1)))
    return series.withColumn("slot", slots).select(
        "group_country",
        "slot",
        actual.alias("actual"),
        F.array(*past_counts).alias("past"),
    )
