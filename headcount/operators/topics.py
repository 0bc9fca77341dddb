"""Topic rankings, trends and co-occurrence within groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headcount.functions.clock import DAY_MS, floor_div
from headcount.functions.fields import topic_set
from headcount.operators import reports
from headcount.operators.records import (
    deduplicate_messages,
    filter_not_null,
    get_latest_by_key,
)
from headcount.operators.skew import HotKeys, fits_broadcast, salted_join
from headcount.sources.scratch import materialize

_POSITIONS_PER_TASK = 64
_DAYS_FROM_MONDAY_TO_EPOCH = 3


def rank_topics(records: DataFrame) -> DataFrame:
    """Rank all topics within each country and compute their share of its occurrences."""
    counts_df = materialize(
        reports.count_mentions(reports.explode_mentions(records, [reports.TOPICS]))
    )
    country_totals_df = counts_df.groupBy("place").agg(
        F.sum("total").alias("country_total")
    )
    hot_keys = HotKeys.of(counts_df, ["place"])
    sortable_df = counts_df.withColumn("behind", -F.col("total"))
    ranked_df = hot_keys.with_row_numbers(sortable_df, ["behind", "item"], "rank")
    return hot_keys.join(ranked_df, country_totals_df, deal_by="item").select(
        F.col("place").alias("group_country"),
        F.col("item").alias("topic"),
        F.col("total").alias("occurrences"),
        F.col("rank").cast("int").alias("topic_rank"),
        (F.col("total") / F.col("country_total")).alias("share"),
    )


def compute_family_shares(records: DataFrame, families_df: DataFrame) -> DataFrame:
    """Return the occurrence count, distinct topic count and top topic per country and family.

    ``families_df`` maps each ``topic`` to a ``family``. An unmapped topic forms its own family.
    """
    counts_df = reports.count_mentions(
        reports.explode_mentions(records, [reports.TOPICS])
    )
    return (
        counts_df.join(families_df, F.col("item") == F.col("topic"), "left")
        .withColumns(
            {"group_country": F.col("place"), "family": F.coalesce("family", "item")}
        )
        .groupBy("group_country", "family")
        .agg(
            F.sum("total").alias("occurrences"),
            F.count("*").alias("topics"),
            F.min_by("item", F.struct(-F.col("total"), "item")).alias("top_topic"),
        )
    )


def find_weekly_trending_topics(archive_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each country's top topics by week-over-week gain. Weeks start on Monday."""
    week = floor_div(floor_div(F.col("mtime"), DAY_MS) + _DAYS_FROM_MONDAY_TO_EPOCH, 7)
    messages_df = deduplicate_messages(
        filter_not_null(archive_df, "mtime", "group_country"),
        "group_country",
        week.alias("week"),
        "group_topics",
    )
    previous_week_window = (
        Window.partitionBy("group_country", "topic")
        .orderBy("week")
        .rangeBetween(-1, -1)
    )
    previous_count = F.coalesce(
        F.sum("occurrences").over(previous_week_window), F.lit(0)
    )
    gain = F.col("occurrences") - F.col("previous_occurrences")
    rank_window = Window.partitionBy("group_country", "week").orderBy(
        gain.desc(), "topic"
    )
    week_ms = F.try_multiply(
        F.col("week") * 7 - _DAYS_FROM_MONDAY_TO_EPOCH, F.lit(DAY_MS)
    )
    return (
        messages_df.withColumn("topic", F.explode("group_topics"))
        .filter(F.col("topic").isNotNull())
        .groupBy("group_country", "week", "topic")
        .agg(F.count("*").alias("occurrences"))
        .withColumn("previous_occurrences", previous_count)
        .filter(gain > 0)
        .withColumn("trend_rank", F.row_number().over(rank_window))
        .filter(F.col("trend_rank") <= top_n)
        .withColumn("week", week_ms)
        .withColumnRenamed("week", "week_ms")
    )


def get_group_topic_sets(records: DataFrame) -> DataFrame:
    """Return the distinct ``topics`` in each group's latest non-null list, dropping empty sets."""
    latest_df = get_latest_by_key(
        filter_not_null(records, "group_id", "group_topics"),
        ["group_id"],
        ["group_topics"],
    )
    topic_sets_df = latest_df.select(
        "group_id", topic_set(F.col("group_topics")).alias("topics")
    )
    return topic_sets_df.filter(F.size("topics") > 0)


def count_groups_per_topic(topic_sets_df: DataFrame) -> DataFrame:
    """Count the ``groups`` that list each ``topic``."""
    topics_df = topic_sets_df.select(F.explode("topics").alias("topic"))
    return topics_df.groupBy("topic").agg(F.count("*").alias("groups"))


def count_cooccurrences(
    topic_sets_df: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """For each pair ``topic_a < topic_b``, sum the ``weight`` of the groups that list both.

    Pairs are generated within each group's list and partially aggregated before being shuffled.
    Long lists are split into chunks of positions to distribute the work across tasks.
    """
    chunk_starts = F.sequence(
        F.lit(0), F.size("topics") - 2, F.lit(_POSITIONS_PER_TASK)
    )
    chunk = F.slice("topics", F.col("start") + 1, _POSITIONS_PER_TASK)
    following_topics = F.slice(
        "topics", F.col("start") + F.col("position") + 2, F.size("topics")
    )
    return (
        topic_sets_df.filter(F.size("topics") > 1)
        .withColumns({"topics": F.sort_array("topics"), "weight": F.lit(weight)})
        .withColumn("start", F.explode(chunk_starts))
        .repartition("group_id", "start")
        .select("*", F.posexplode(chunk).alias("position", "topic_a"))
        .select("topic_a", F.explode(following_topics).alias("topic_b"), "weight")
        .groupBy("topic_a", "topic_b")
        .agg(F.sum("weight").alias("weight"))
    )


def with_group_counts(pairs_df: DataFrame, topic_sets_df: DataFrame) -> DataFrame:
    """Add each topic's group count as ``groups_a`` and ``groups_b``.

    Popular topics appear in many pairs, so the join is salted unless the counts can be broadcast.
    """
    counts_df = materialize(count_groups_per_topic(topic_sets_df))
    can_broadcast = fits_broadcast(counts_df)
    for side, other_side in ("ab", "ba"):
        side_counts_df = counts_df.toDF(f"topic_{side}", f"groups_{side}")
        if can_broadcast:
            pairs_df = pairs_df.join(F.broadcast(side_counts_df), f"topic_{side}")
        else:
            pairs_df = salted_join(
                materialize(pairs_df),
                side_counts_df,
                [f"topic_{side}"],
                f"topic_{other_side}",
            )
    return pairs_df


def symmetrize_pairs(pairs_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Emit the pair in the first two columns in both directions, as ``src_col`` and ``dst_col``."""
    first_col, second_col, *other_cols = pairs_df.columns
    directions = [(first_col, second_col), (second_col, first_col)]
    edges = [
        F.struct(F.col(a).alias(src_col), F.col(b).alias(dst_col))
        for a, b in directions
    ]
    return pairs_df.select(F.inline(F.array(*edges)), *other_cols)


def compute_pair_lifts(topic_sets_df: DataFrame, min_groups: int = 2) -> DataFrame:
    """Compute the lift of topic pairs that co-occur in at least ``min_groups`` groups."""
    topic_sets_df = materialize(topic_sets_df)
    pair_count = F.col("weight")
    marginal_product = F.col("groups_a").cast("double") * F.col("groups_b")
    lift = pair_count.cast("double") * topic_sets_df.count() / marginal_product
    return (
        with_group_counts(
            count_cooccurrences(topic_sets_df).filter(pair_count >= min_groups),
            topic_sets_df,
        )
        .withColumns({"pair_groups": pair_count, "lift": lift})
        .select("topic_a", "topic_b", "pair_groups", "groups_a", "groups_b", "lift")
    )
