"""Approximate aggregations using Spark's built-in mergeable, bounded-size sketches.

Only sketches are shuffled, never messages. They are merged in two stages, first within a few
hundred buckets of input partitions, so no single task has to merge a sketch from every input task.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount.functions.clock import DAY_MS, floor_div
from headcount.operators.records import filter_not_null

REACH_COLUMNS = {"events": "event_id", "active_groups": "group_id"}
LEAD_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

_TASKS_PER_LANE = 512
_HLL_LOG2_BUCKETS = 14  # standard error 0.8%, at most about 8 KB
_KLL_SIZE = 2048  # rank error about 0.15%


def build_daily_reach_sketches(records: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of event and group IDs per country and epoch ``day``."""
    # Hash the IDs first: the sketch ignores empty strings, which are valid IDs.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.col(field).isNotNull(), F.xxhash64(field)), _HLL_LOG2_BUCKETS
        )
        for field in REACH_COLUMNS.values()
    ]
    return (
        _with_merge_bucket(filter_not_null(records, "mtime", "group_country"))
        .groupBy(
            "lane", "group_country", floor_div(F.col("mtime"), DAY_MS).alias("day")
        )
        .agg(*(sketch.alias(name) for name, sketch in zip(REACH_COLUMNS, sketches)))
        .groupBy("group_country", "day")
        .agg(*(F.hll_union_agg(name).alias(name) for name in REACH_COLUMNS))
    )


def estimate_trailing_reach(daily_sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct events and groups per country over the ``days`` before each midnight."""
    end_days = F.explode(F.sequence(F.col("day") + 1, F.col("day") + days))
    windows_df = daily_sketches.withColumn("end_day", end_days).withColumn(
        "end_ms", F.try_multiply("end_day", F.lit(DAY_MS))
    )
    return (
        filter_not_null(windows_df, "end_ms")
        .groupBy("end_ms", "group_country")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in REACH_COLUMNS
            )
        )
    )


def estimate_frequent_topics(
    records: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return all topics with at least ``share`` of occurrences, and none below ``share - error``.

    A frequent-items sketch tracking n items has an error of at most 2.7 / n of the ``total``. It is
    sized to keep that below ``error / 2``, and the threshold is the midpoint of the two bounds.
    """
    if not 0 < error < share <= 1:
        raise ValueError("need 0 < error < share <= 1")
    threshold = share - error / 2
    max_tracked = math.ceil(8 / error)
    top_k = min(max_tracked, math.ceil(1 / (share - error)))
    occurrences_df = records.select(F.explode("group_topics").alias("topic"))
    return (
        _with_merge_bucket(filter_not_null(occurrences_df, "topic"))
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(topic, {max_tracked})").alias("sketch"),
            F.count("*").alias("total"),
        )
        # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("total").alias("total"),
        )
        .select(F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total")
        .toDF("topic", "occurrences", "total")
        .filter(F.col("occurrences") >= threshold * F.col("total"))
    )


def estimate_lead_time_quantiles(records: DataFrame) -> DataFrame:
    """Estimate per-country quantiles of the lead time from RSVP to event start.

    The KLL sketch stores 64-bit values, so each estimate is an observed lead time.
    """
    valid_df = filter_not_null(records, "group_country").filter(
        (F.col("mtime") >= 0) & (F.col("time") >= 0)
    )
    quantiles = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).alias(name)
        for name, rank in LEAD_QUANTILES.items()
    ]
    return (
        _with_merge_bucket(valid_df)
        .groupBy("lane", "group_country")
        .agg(
            F.kll_sketch_agg_bigint(F.col("time") - F.col("mtime"), _KLL_SIZE).alias(
                "sketch"
            )
        )
        .groupBy("group_country")
        .agg(F.kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"))
        .select(
            "group_country",
            F.kll_sketch_get_n_bigint("sketch").alias("messages"),
            *quantiles,
        )
    )


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", F.floor(F.spark_partition_id() / _TASKS_PER_LANE))
