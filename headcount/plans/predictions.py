"""Train models on the archive and apply them to held-out data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.functions.clock import WEEK_MS, to_ms
from headcount.models import country, forecast, segments, suggestions, turnout
from headcount.operators.records import filter_not_null
from headcount.operators.topics import get_group_topic_sets
from headcount.plans.common import archived
from headcount.sources.scratch import materialize


def country_traffic_forecast(
    spark: SparkSession, folder: str, week_start: str = "2024-01-05"
) -> DataFrame:
    """Forecast hourly message counts per country for the given week from the previous four."""
    return forecast.forecast_next_week(archived(spark, folder), to_ms(week_start))


def event_turnout_model(
    spark: SparkSession, folder: str, week_start: str = "2023-12-29"
) -> DataFrame:
    """Predict first-week turnout for events first seen in the week beginning at ``week_start``.

    The model is trained only on events whose first week ended before ``week_start``.
    """
    events = materialize(turnout.compute_first_week_stats(archived(spark, folder)))
    first_seen = F.col("first_seen_ms")
    start_ms = to_ms(week_start)
    train_events = events.filter(first_seen < start_ms - WEEK_MS)
    test_events = events.filter(
        (first_seen >= start_ms) & (first_seen < start_ms + WEEK_MS)
    )
    predictions = turnout.predict_first_week(train_events, test_events)
    return predictions.select("event_id", "first_day", "first_week", "predicted")


def missing_country_model(
    spark: SparkSession, folder: str, since: str = "2024-01-05"
) -> DataFrame:
    """Train on messages that arrived before ``since`` and predict the country of the rest."""
    records = archived(spark, folder)
    is_train = F.col("arrived_at") < F.timestamp_millis(F.lit(to_ms(since)))
    return country.predict_country(
        records.filter(~is_train), country.learn_rules(records.filter(is_train))
    )


def group_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster groups into at most 16 segments by topic similarity."""
    return segments.segment_groups(get_group_topic_sets(archived(spark, folder)))


def topic_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five additional topics per group and return them with its held-out topic."""
    topic_sets = materialize(
        suggestions.hold_out_last_topic(get_group_topic_sets(archived(spark, folder)))
    )
    suggested_topics = suggestions.suggest_topics(
        topic_sets, filter_not_null(topic_sets, "hidden_topic")
    )
    return suggested_topics.select(
        "group_id", "suggestion_rank", "topic", "hidden_topic"
    )
