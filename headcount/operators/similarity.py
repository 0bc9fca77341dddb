"""Find groups in the same city with nearly identical topics: likely duplicates or affiliates.

This is a set similarity join using prefix filtering (Wang, Li and Feng, "Can we beat the prefix
filtering?", SIGMOD 2012). With topics sorted by ascending frequency, two similar sets must share
two topics in their prefixes. Only those candidates are compared, which finds every match without
a cross join within each city. Large sets would produce too many topic pairs and use single-topic
signatures instead, so every set has at most about as many signatures as topics.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headcount.functions.fields import topic_set
from headcount.operators.records import (
    filter_not_null,
    get_latest_by_key,
    with_pushdown_barrier,
)
from headcount.operators.skew import HotKeys, broadcast_or_salted_join
from headcount.operators.topics import count_groups_per_topic
from headcount.sources.scratch import materialize

_LOCATION_COLUMNS = ["group_country", "group_city"]
_LARGE_SET_THRESHOLD = 40


def find_similar_groups(
    records: DataFrame, threshold: float = 0.8, min_topics: int = 5
) -> DataFrame:
    """Find same-city pairs ``group_a < group_b`` with Jaccard ``similarity >= threshold``.

    Uses each group's latest message that has a country, a city and a topic list. Identical sets
    are deduplicated before the similarity join and expanded back to groups afterwards.
    """
    exact_threshold = Fraction(str(threshold))
    if not 1 < exact_threshold * min_topics <= min_topics:
        raise ValueError(
            "the threshold must be at most 1, and imply at least two shared topics"
        )
    required_columns = [*_LOCATION_COLUMNS, "group_topics"]
    members = materialize(
        get_latest_by_key(
            filter_not_null(records, "group_id", *required_columns),
            ["group_id"],
            required_columns,
        )
        .withColumn("topics", F.sort_array(topic_set(F.col("group_topics"))))
        .filter(F.size("topics") >= min_topics)
        .withColumn(
            "set_id",
            F.unhex(F.sha2(F.to_json(F.struct(*_LOCATION_COLUMNS, "topics")), 256)),
        )
        .drop("group_topics")
    )
    topic_sets = materialize(members.drop("group_id").distinct())
    self_pairs = topic_sets.select("set_id", "set_id", F.lit(1.0))
    return _expand_to_group_pairs(
        members, _find_similar_sets(topic_sets, exact_threshold).union(self_pairs)
    )


def build_signatures(topic_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build one ``(set_id, size, signature)`` row for each prefix signature of each set.

    Two sets match on pairs of rare topics if neither is large, and on single topics otherwise.
    """
    exploded = topic_sets.select(
        "set_id", *_LOCATION_COLUMNS, F.explode("topics").alias("topic")
    )
    topics_by_frequency = F.sort_array(F.collect_list(F.struct("groups", "topic")))[
        "topic"
    ]
    size = F.size("topics").cast("long")
    max_missing = F.floor(
        size * (threshold.denominator - threshold.numerator) / threshold.denominator
    )

    def slice_prefix(offset: Column | int, min_overlap: int) -> Column:
        return F.slice(
            "topics", offset + 1, max_missing.cast("int") + min_overlap - offset
        )

    def hash_pairs(first: Column, position: Column) -> Column:
        return F.transform(
            slice_prefix(position + 1, 2),
            lambda second: F.xxhash64(*_LOCATION_COLUMNS, first, second),
        )

    pair_hashes = F.flatten(F.transform(slice_prefix(0, 1), hash_pairs))
    topic_hashes = F.transform(
        slice_prefix(0, 1), lambda topic: F.xxhash64(*_LOCATION_COLUMNS, topic)
    )
    may_match_large = (
        size * threshold.denominator > _LARGE_SET_THRESHOLD * threshold.numerator
    )
    signatures = F.array(
        F.when(size <= _LARGE_SET_THRESHOLD, pair_hashes),
        F.when(may_match_large, topic_hashes),
    )
    return (
        broadcast_or_salted_join(
            exploded, count_groups_per_topic(topic_sets), ["topic"], deal_by="set_id"
        )
        .groupBy("set_id", *_LOCATION_COLUMNS)
        .agg(topics_by_frequency.alias("topics"))
        .select(
            "set_id",
            size.alias("size"),
            F.explode(F.flatten(F.array_compact(signatures))),
        )
        .toDF("set_id", "size", "signature")
    )


def _find_similar_sets(topic_sets: DataFrame, threshold: Fraction) -> DataFrame:
    signatures = materialize(build_signatures(topic_sets, threshold))
    other_signatures = signatures.toDF("other_id", "other_size", "signature")
    min_size = F.least("size", "other_size")
    max_size = F.greatest("size", "other_size")
    candidates = materialize(
        HotKeys.of(signatures, ["signature"], paired=True)
        .join(signatures, other_signatures, deal_by="set_id")
        .filter(F.col("set_id") < F.col("other_id"))
        .filter(min_size * threshold.denominator >= max_size * threshold.numerator)
        .select("set_id", "other_id")
        .distinct()
    )
    topics = topic_sets.select("set_id", "topics")
    with_topics = broadcast_or_salted_join(
        candidates, topics, ["set_id"], deal_by="other_id"
    )
    set_pairs = broadcast_or_salted_join(
        with_topics, topics.toDF("other_id", "other_topics"), ["other_id"], "set_id"
    )
    intersection_size = F.size(F.array_intersect("topics", "other_topics")).cast("long")
    overlap = F.col("shared")
    size_sum = (F.size("topics") + F.size("other_topics")).cast("long")
    # overlap / (size_sum - overlap) >= threshold, rearranged to use integer arithmetic.
    is_similar = (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )
    return (
        with_pushdown_barrier(set_pairs, "shared", intersection_size)
        .filter(is_similar)
        .select(
            "set_id", "other_id", (overlap / (size_sum - overlap)).alias("similarity")
        )
    )


def _expand_to_group_pairs(members: DataFrame, set_pairs: DataFrame) -> DataFrame:
    hot_keys = HotKeys.of(members, ["set_id"], paired=True)
    left_groups = hot_keys.join(
        members.drop("topics"), set_pairs, deal_by="group_id"
    ).select(
        "group_id",
        *_LOCATION_COLUMNS,
        "similarity",
        (F.col("set_id") == F.col("other_id")).alias("same_set"),
        F.col("other_id").alias("set_id"),
    )
    right_groups = members.select("set_id", F.col("group_id").alias("partner"))
    return (
        hot_keys.join(left_groups, right_groups, deal_by="group_id")
        .filter(~F.col("same_set") | (F.col("group_id") < F.col("partner")))
        .select(
            F.least("group_id", "partner").alias("group_a"),
            F.greatest("group_id", "partner").alias("group_b"),
            *_LOCATION_COLUMNS,
            "similarity",
        )
    )
