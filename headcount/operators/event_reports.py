"""Variants of the hourly reports that count distinct events or groups instead of messages.

Events are keyed by the raw ``event_id`` string: non-numeric IDs count, and ``007`` is not ``7``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headcount.functions.clock import floor_div, hour_number
from headcount.functions.fields import topic_list, topic_set
from headcount.operators import reports
from headcount.operators.records import filter_not_null, get_latest_by_key

_RUNS_PER_MASK = 48


def count_active_events(records: DataFrame) -> DataFrame:
    """Return the exact number of distinct ``events`` in the window, per run and country.

    The runs that include an event are stored as a bitmask, one per two days of runs. Masks are
    combined map-side, so the shuffle carries one row per event instead of one per event and run.
    """
    hours = reports.COUNTRIES.hours
    first_run = F.col("first_run")
    spans = F.sequence(
        *(floor_div(first_run + delta, _RUNS_PER_MASK) for delta in (0, hours - 1))
    )
    span_start = F.col("span") * _RUNS_PER_MASK
    # The first run can precede the span, so shift left by an extra ``hours`` bits, then shift back.
    window_bits = F.lit((1 << hours) - 1).cast("long")
    shifted = F.call_function(
        "shiftleft", window_bits, (first_run - span_start + hours).cast("int")
    )
    masks = (
        filter_not_null(records, "mtime", "group_country", "event_id")
        .withColumn("first_run", reports.first_run_hour(hour_number(F.col("mtime"))))
        .withColumn("span", F.explode(spans))
        .groupBy("group_country", "event_id", "span")
        .agg(F.bit_or(F.shiftright(shifted, hours)).alias("mask"))
    )
    exploded = masks.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(_RUNS_PER_MASK - 1)))
    )
    counts = (
        exploded.filter(F.bit_get("mask", "bit") == 1)
        .groupBy((span_start + F.col("bit")).alias("run"), "group_country")
        .agg(F.count("*").alias("events"))
    )
    return reports.with_run_ms(counts, F.col("run")).select(
        "run_ms", "group_country", "events"
    )


def new_events(archived: DataFrame, place_names: DataFrame) -> DataFrame:
    """Count events whose earliest message falls in the window, per run and country."""
    earliest = F.min(F.struct("mtime", "msg_id", "group_country")).alias("earliest")
    hourly_counts = (
        filter_not_null(archived, "mtime", "group_country", "event_id")
        .groupBy("event_id")
        .agg(earliest)
        .groupBy(
            hour_number(F.col("earliest.mtime")).alias("hour"), "earliest.group_country"
        )
        .count()
    )
    counts = (
        reports.explode_to_runs(hourly_counts, reports.COUNTRIES.hours)
        .groupBy("run_ms", "group_country")
        .agg(F.sum("count").alias("new_events"))
    )
    country_name = F.coalesce("place_name", "group_country").alias("country_name")
    enriched = _with_place_name(counts, place_names, F.col("group_country"))
    return enriched.select("run_ms", "group_country", country_name, "new_events")


def build_state_directories(
    records: DataFrame, place_names: DataFrame, country: str
) -> DataFrame:
    """Return the display name and ``|``-delimited distinct group names per state of ``country``.

    Names are deduplicated before ``collect_list``, so a state's task holds only its own result.
    """
    names_by_state = (
        filter_not_null(records, "group_state")
        .filter(F.col("group_country") == country)
        .select("group_state", "group_name")
        .distinct()
        .groupBy("group_state")
        .agg(F.sort_array(F.collect_list("group_name")).alias("names"))
    )
    place_code = F.concat(F.lit(f"{country}-"), F.col("group_state"))
    return _with_place_name(names_by_state, place_names, place_code).select(
        "group_state",
        F.coalesce("place_name", "group_state").alias("state_name"),
        F.size("names").cast("long").alias("name_count"),
        F.array_join("names", "|").alias("group_names"),
    )


def get_top_event_topics(records: DataFrame) -> DataFrame:
    """Return each country's top topic and total ``events``, using each event's latest message."""
    event_keys = ["group_country", "event_id"]
    events = get_latest_by_key(
        filter_not_null(records, *event_keys), event_keys, ["group_topics"]
    )
    # Append a null topic to every event; its count is the country's total number of events.
    topics = F.array_append(topic_set(topic_list(F.col("group_topics"))), F.lit(None))
    event_topics = events.select("group_country", F.explode(topics).alias("topic"))
    topic, count = F.col("topic"), F.col("count")
    top_topic = F.min(
        F.when(topic.isNotNull(), F.struct((-count).alias("behind"), topic))
    )
    countries = (
        event_topics.groupBy("group_country", "topic")
        .count()
        .groupBy("group_country")
        .agg(top_topic.alias("best"), F.max(count).alias("events"))
    )
    return filter_not_null(countries, "best").select(
        "group_country",
        "best.topic",
        (-F.col("best.behind")).alias("topic_events"),
        "events",
    )


def _with_place_name(
    df: DataFrame, place_names: DataFrame, place_code: Column
) -> DataFrame:
    return df.join(place_names, F.col("place_code") == place_code, "left")
