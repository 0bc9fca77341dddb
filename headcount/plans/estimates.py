"""Approximate aggregations over the archive using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from headcount.operators import sketches
from headcount.plans.common import archived
from headcount.sources.scratch import materialize


def approx_weekly_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize daily sketches and estimate weekly distinct events and groups per country."""
    daily_sketches = sketches.build_daily_reach_sketches(archived(spark, folder))
    return sketches.estimate_trailing_reach(materialize(daily_sketches, "daily-reach"))


def approx_heavy_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return estimated counts for topics that account for at least 0.5% of all occurrences."""
    return sketches.estimate_frequent_topics(archived(spark, folder))


def approx_lead_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of the lead time between RSVP and event start for each country."""
    return sketches.estimate_lead_time_quantiles(archived(spark, folder))
