"""Audit the log and serving tables for missing, dropped, corrupted or inconsistent data."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headcount.functions.document import (
    DECLARED_PATHS,
    extract_field_paths,
    parse_record,
)
from headcount.functions.envelope import legacy_unwrap, wrap
from headcount.functions.fields import numeric_id
from headcount.operators import serving
from headcount.operators.records import (
    filter_not_null,
    decode_envelopes,
    parse_log,
    with_pushdown_barrier,
)
from headcount.operators.skew import salted_join

OFFSETS_PER_BLOCK = 1 << 15
NAME_FIELDS = ["event_name", "group_name", "group_city"]


def count_dropped_messages(log: DataFrame) -> DataFrame:
    """Count accepted messages, and dropped messages by reason, per report or table (``target``)."""

    def require(name: str, value: Column | None = None) -> tuple[str, Column]:
        return f"no_{name}", F.col(name) if value is None else value

    def validate(*checks: tuple[str, Column]) -> Column:
        outcome = F.when(~F.col("readable"), "unreadable")
        for reason, value in checks:
            outcome = outcome.when(value.isNull(), reason)
        return outcome.otherwise("accepted")

    topic_check = require("topic_name", F.array_min("group_topics"))
    numeric_id_check = ("bad_event_id", numeric_id(F.col("event_id")))
    targets = {
        "country_report": validate(require("mtime"), require("group_country")),
        "state_report": validate(require("mtime"), require("group_state")),
        "topic_report": validate(
            require("mtime"), require("group_country"), topic_check
        ),
        "cities": validate(require("group_city"), require("group_country")),
        "groups": validate(require("group_city"), require("group_id")),
        "events": validate(require("event_id"), numeric_id_check, require("group_id")),
    }
    return (
        parse_log(log)
        .groupBy(*(outcome.alias(target) for target, outcome in targets.items()))
        .count()
        .unpivot("count", list(targets), "target", "outcome")
        .groupBy("target", "outcome")
        .agg(F.sum("count").alias("messages"))
    )


def compute_partition_stats(
    log: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Return the offset range, offset gaps and out-of-order arrivals of each log partition.

    A partition can be too large to sort in one task, so consecutive messages are compared within
    blocks of offsets first, and then across block boundaries.
    """
    message_ranges = log.select(
        "partition",
        F.call_function("div", F.col("offset"), F.lit(offsets_per_block)).alias(
            "block"
        ),
        *(F.col("offset").alias(f"{bound}_offset") for bound in ("first", "last")),
        *(F.col("timestamp").alias(f"{bound}_time") for bound in ("first", "last")),
        F.lit(1).alias("messages"),
        *(F.lit(0).alias(name) for name in ("gaps", "missing_offsets", "largest_gap")),
        F.lit(0).alias("time_reversals"),
        F.coalesce(F.length("value"), F.lit(0)).alias("value_bytes"),
    )
    blocks = _merge_offset_ranges(message_ranges, "partition", "block")
    return _merge_offset_ranges(blocks, "partition").drop("first_time", "last_time")


def _merge_offset_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Aggregate offset ranges by ``keys``, including gaps and time reversals between ranges."""
    offset_window = Window.partitionBy(*keys).orderBy("first_offset")
    gap_size = F.col("first_offset") - F.lag("last_offset").over(offset_window) - 1
    ranges_with_gaps = ranges.withColumns(
        {
            "skipped": F.coalesce(gap_size, F.lit(0)),
            "reversed": F.col("first_time") < F.lag("last_time").over(offset_window),
        }
    )
    return ranges_with_gaps.groupBy(*keys).agg(
        F.sum("messages").alias("messages"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.min_by("first_time", "first_offset").alias("first_time"),
        F.max_by("last_time", "last_offset").alias("last_time"),
        (F.sum("gaps") + F.count_if(F.col("skipped") > 0)).alias("gaps"),
        F.sum(F.col("missing_offsets") + F.col("skipped")).alias("missing_offsets"),
        F.max(F.greatest("largest_gap", "skipped")).alias("largest_gap"),
        (F.sum("time_reversals") + F.count_if("reversed")).alias("time_reversals"),
        F.sum("value_bytes").alias("value_bytes"),
    )


def profile_fields(log: DataFrame) -> DataFrame:
    """Profile field paths in readable messages: count, first and last seen, and declared status."""
    documents = decode_envelopes(log)
    seen_ms = F.unix_millis("timestamp")
    return (
        documents.select(
            F.explode(extract_field_paths(F.col("document"))).alias("path"), "timestamp"
        )
        .groupBy("path")
        .agg(
            F.col("path").isin(DECLARED_PATHS).alias("declared"),
            F.count("*").alias("messages"),
            F.min(seen_ms).alias("first_seen_ms"),
            F.max(seen_ms).alias("last_seen_ms"),
        )
    )


def find_legacy_decode_errors(log: DataFrame) -> DataFrame:
    """Find readable messages that the legacy decoder dropped or corrupted.

    Only messages for which the two decoders produce different text need to be parsed.
    """
    fields = [*NAME_FIELDS, "group_topics"]
    document = F.col("document")
    legacy_text = F.col("old_text")
    decoded = with_pushdown_barrier(
        decode_envelopes(log), "old_text", legacy_unwrap(F.col("value"))
    )
    mismatched = decoded.filter(document != legacy_text)
    parsed = with_pushdown_barrier(
        mismatched, "new", parse_record(document, ["event_id", *fields])
    )
    with_legacy = with_pushdown_barrier(
        filter_not_null(parsed, "new"), "old", parse_record(legacy_text, fields)
    )

    def get_fields(record_col: str) -> Column:
        return F.struct(*(f"{record_col}.{name}" for name in fields))

    error_type = F.when(F.col("old").isNull(), "lost").when(
        get_fields("old") != get_fields("new"), "garbled"
    )
    classified = with_legacy.select(
        "partition", "offset", error_type.alias("damage"), "new.event_id"
    )
    return filter_not_null(classified, "damage")


def find_name_repairs(tables: dict[str, DataFrame], records: DataFrame) -> DataFrame:
    """Find names in ``tables`` that are legacy-decoder corruptions of a name in ``records``.

    Returns one row per table, field and garbled name, with ``stored_rows`` and the ``proper`` name.
    If several names decode to the same value, the most frequent is chosen. No repair is returned
    when that name equals the stored one.
    """

    def count_names(df: DataFrame) -> DataFrame:
        fields = [name for name in NAME_FIELDS if name in df.columns]
        unpivoted = filter_not_null(df.unpivot([], fields, "field", "name"), "name")
        return unpivoted.groupBy("field", "name").count()

    name = F.col("name")
    needs_escaping = name.rlike(r'[^ -~]|["\\]')
    garbled = F.when(needs_escaping, legacy_unwrap(wrap(name))).otherwise(name)
    most_frequent = F.min_by("name", F.struct(-F.col("count"), "name")).alias("proper")
    corrections = (
        count_names(records)
        .groupBy("field", garbled.alias("garbled"))
        .agg(most_frequent)
        .filter(F.col("proper") != F.col("garbled"))
    )
    per_table = [
        count_names(df).select(F.lit(table), "*") for table, df in tables.items()
    ]
    stored_names = reduce(DataFrame.union, per_table).toDF(
        "table_name", "field", "garbled", "stored_rows"
    )
    return stored_names.join(corrections, ["field", "garbled"]).select(
        *stored_names.columns, "proper"
    )


def find_serving_inconsistencies(
    cities: DataFrame,
    groups_by_city: DataFrame,
    events_by_id: DataFrame,
    events_by_group: DataFrame,
) -> DataFrame:
    """Check consistency across serving tables, returning one row per event row and ``problem``."""

    def find_orphans(
        df: DataFrame, parent: DataFrame, keys: list[str], salt_col: str
    ) -> DataFrame:
        return salted_join(
            filter_not_null(df, *keys), parent.select(*keys), keys, salt_col, "anti"
        )

    orphans = {
        "event_missing": find_orphans(
            events_by_group, events_by_id, ["event_id"], "group_id"
        ),
        "listing_missing": find_orphans(
            events_by_group, groups_by_city, serving.GROUPS_BY_CITY.keys, "event_id"
        ),
        "city_missing": find_orphans(
            events_by_group, cities, serving.CITIES.keys, "event_id"
        ),
    }
    problems = [
        df.select(F.lit(problem).alias("problem"), "event_id", "group_id")
        for problem, df in orphans.items()
    ]
    problems.append(_find_unmatched_events(events_by_id, events_by_group))
    return reduce(DataFrame.unionByName, problems)


def _find_unmatched_events(
    events_by_id: DataFrame, events_by_group: DataFrame
) -> DataFrame:
    """Find events in ``events_by_id`` that are missing or different in ``events_by_group``.

    Unlike a join, grouping treats nulls as equal and handles events with many groups.
    """
    shared_cols = serving.EVENTS_BY_ID.columns
    combined = events_by_id.select(
        *shared_cols, F.lit(True).alias("by_id")
    ).unionByName(events_by_group.select(*shared_cols, F.lit(False).alias("by_id")))
    variants = combined.groupBy(*shared_cols).agg(
        F.bool_or("by_id").alias("in_events"),
        F.bool_or(~F.col("by_id")).alias("in_groups"),
    )
    in_events = F.col("in_events")
    in_groups = F.col("in_groups")
    problem = F.when(~F.bool_or(in_groups), "group_row_missing").when(
        F.bool_or(in_events & ~in_groups), "details_differ"
    )
    unmatched = filter_not_null(
        variants.groupBy("event_id").agg(problem.alias("problem")), "problem"
    )
    return unmatched.select(
        "problem", "event_id", F.lit(None).cast("long").alias("group_id")
    )


def find_stale_listings(groups_by_city: DataFrame, records: DataFrame) -> DataFrame:
    """Find listings whose city differs from the one in the group's latest message.

    Messages are aggregated before the window, so a high-volume group has only one row per city.
    """
    listing_keys = ["group_id", "group_city"]
    listings = (
        filter_not_null(records, *listing_keys)
        .select(*listing_keys, "arrival")
        .unionByName(groups_by_city.select(*listing_keys), allowMissingColumns=True)
        .groupBy(*listing_keys)
        .agg(F.max("arrival").alias("arrival"))
    )
    current_city = F.max_by("group_city", "arrival").over(
        Window.partitionBy("group_id")
    )
    return listings.select(
        "group_id",
        F.col("group_city").alias("listed_city"),
        current_city.alias("current_city"),
        F.unix_millis("arrival.at").alias("last_seen_ms"),
    ).filter(F.col("listed_city") != F.col("current_city"))


def find_ambiguous_city_names(records: DataFrame) -> DataFrame:
    """Find city names that occur in several countries, with per-country and total group counts."""
    required_cols = ["group_city", "group_country", "group_id"]
    # A null country marks the rollup row, so one aggregation produces both counts.
    country_rollup = F.explode(F.array("group_country", F.lit(None)))
    group_counts = (
        filter_not_null(records, *required_cols)
        .withColumn("group_country", country_rollup)
        .groupBy("group_city", "group_country")
        .agg(F.count_distinct("group_id").alias("country_groups"))
    )
    city_window = Window.partitionBy("group_city")
    city_stats = group_counts.select(
        "group_city",
        "group_country",
        F.count("group_country").over(city_window).alias("countries"),
        "country_groups",
        F.max("country_groups").over(city_window).alias("listed_groups"),
    )
    return filter_not_null(city_stats, "group_country").filter(F.col("countries") > 1)
