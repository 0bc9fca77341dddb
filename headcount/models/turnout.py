"""Predict an event's first-week message count from its first day of data.

A linear regression fits the log growth from first day to first week. Its features are the
first-day count, the count in the second half of that day, and the lead time until the event.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headcount.functions.clock import DAY_MS, WEEK_MS
from headcount.operators.records import deduplicate_messages, filter_not_null
from headcount.operators.skew import HotKeys

_DEFAULT_LEAD_TIME_DAYS = 7.0
_MAX_LEAD_TIME_DAYS = 60.0
_RIDGE_PENALTY = 1e-3


def compute_first_week_stats(archived: DataFrame) -> DataFrame:
    """Return each event's first-seen time, first-day statistics and ``first_week`` count."""
    records = filter_not_null(archived, "event_id").withColumn(
        "at_us", F.unix_micros("arrived_at")
    )
    first_seen = records.groupBy("event_id").agg(F.min("at_us").alias("first_seen_us"))
    messages = deduplicate_messages(records, "event_id", "at_us", "time")

    def in_window(window_ms: int) -> Column:
        return F.col("at_us") - F.col("first_seen_us") < window_ms * 1000

    return (
        HotKeys.of(records, ["event_id"])
        .join(messages, first_seen, deal_by="msg_id")
        .groupBy(
            "event_id", F.floor(F.col("first_seen_us") / 1000).alias("first_seen_ms")
        )
        .agg(
            F.count_if(in_window(DAY_MS)).alias("first_day"),
            F.count_if(in_window(DAY_MS) & ~in_window(DAY_MS // 2)).alias(
                "second_half_day"
            ),
            F.max(F.when(in_window(DAY_MS), F.col("time"))).alias("announced_time"),
            F.count_if(in_window(WEEK_MS)).alias("first_week"),
        )
    )


def predict_first_week(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Add ``predicted`` to ``scoring_df``. Both inputs come from ``compute_first_week_stats``.

    Predicted growth is clamped between none and the largest seen in training, so the prediction
    equals ``first_day`` if the training data is empty or shows no growth.
    """
    label = F.log(F.col("first_week") / F.col("first_day")).alias("label")
    log_growth = F.lit(0.0)
    if max_log_growth := training_df.agg(F.max(label)).first()[0]:
        features = _build_features()
        examples = training_df.select(
            array_to_vector(F.array(*features)).alias("features"), label
        )
        model = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal").fit(examples)
        terms = (
            float(weight) * value for weight, value in zip(model.coefficients, features)
        )
        log_growth = _clamp(sum(terms, F.lit(model.intercept)), 0.0, max_log_growth)
    return scoring_df.withColumn("predicted", F.col("first_day") * F.exp(log_growth))


def _build_features() -> list[Column]:
    lead_time_days = (
        F.col("announced_time").cast("double") - F.col("first_seen_ms")
    ) / DAY_MS
    lead_time_days = F.coalesce(lead_time_days, F.lit(_DEFAULT_LEAD_TIME_DAYS))
    return [
        F.log("first_day"),
        F.log1p("second_half_day"),
        F.log1p(_clamp(lead_time_days, 0.0, _MAX_LEAD_TIME_DAYS)),
        F.log(_clamp(lead_time_days, 1.0, WEEK_MS / DAY_MS)),
    ]


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
