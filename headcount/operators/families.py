"""Detect families (communities) of topics that co-occur in groups' topic lists.

Two topics are linked by the groups that list both, with each group's weight split across its list.
Topics move to the family where their edge weight most exceeds the expected weight, which increases
modularity (Barber and Clark, "Detecting network communities by propagating labels under
constraints", 2009).

Topic pairs are never generated. A topic's edge weight to a family is derived from how many members
of that family each of its groups lists.
"""

import itertools
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headcount.operators.skew import HotKeys, fits_broadcast, broadcast_or_salted_join
from headcount.sources.scratch import materialize

# Total edge weight that one group adds to each of its topics. Integer weights keep the sums exact.
_EDGE_WEIGHT_PER_GROUP = 720_720


@dataclass(frozen=True)
class _CommunityAssignment:
    """Each topic's current ``family``, ``best`` family and modularity ``gain`` from moving."""

    topics: DataFrame
    modularity: Decimal
    keenest: str | None


def detect_topic_families(topic_sets: DataFrame) -> DataFrame:
    """Assign each topic a ``family``, named after the member listed by the most groups.

    The search stops only when no move increases modularity. Simultaneous moves can cancel out each
    other's gains, so an iteration with no improvement is retried with a smaller sample of moves.
    The best move is always included, and on its own it is guaranteed to increase modularity.
    """
    search = _ModularitySearch(topic_sets)
    current = search.assess(search.start)
    fraction = 1.0
    for attempt in itertools.count():
        if current.keenest is None:
            break
        is_sampled = F.pmod(F.xxhash64("topic", F.lit(attempt)), F.lit(2**40)) < int(
            fraction * 2**40
        )
        should_move = (F.col("gain") > 0) & (
            is_sampled | (F.col("topic") == current.keenest)
        )
        family = F.when(should_move, F.col("best")).otherwise(F.col("family"))
        proposed = search.assess(current.topics.withColumn("family", family))
        if proposed.modularity > current.modularity:
            current = proposed
            fraction = min(0.8, 2 * fraction)
        else:
            fraction /= 4

    members = current.topics
    families = members.groupBy("family").agg(
        F.min_by("topic", F.struct(-F.col("groups"), "topic")).alias("name"),
        F.count("*").alias("family_topics"),
    )
    return broadcast_or_salted_join(
        members, families, ["family"], deal_by="topic"
    ).select(
        "topic",
        F.col("name").alias("family"),
        F.col("groups").alias("topic_groups"),
        "family_topics",
    )


class _ModularitySearch:
    """Holds the weighted (group, topic) rows and scores family assignments by modularity."""

    def __init__(self, topic_sets: DataFrame):
        other_topic_count = F.size("topics") - 1
        weighted_sets = materialize(topic_sets).withColumns(
            {
                "others": other_topic_count,
                "weight": F.ceil(
                    _EDGE_WEIGHT_PER_GROUP / F.greatest(other_topic_count, F.lit(1))
                ),
                "anchor": F.array_min(
                    F.transform("topics", lambda topic: F.xxhash64(topic))
                ),
            }
        )
        listings = weighted_sets.withColumn("topic", F.explode("topics")).drop("topics")
        strength = F.sum(F.col("weight") * F.col("others")).alias("strength")
        # Each group votes for its min-hash topic as the initial family of all its topics, so a long
        # topic list spans few families even in the first iteration.
        self.start = materialize(
            listings.groupBy("topic", "anchor")
            .agg(strength)
            .groupBy("topic")
            .agg(
                F.sum("strength").alias("strength"),
                F.min_by("anchor", F.struct(-F.col("strength"), "anchor")).alias(
                    "family"
                ),
            )
        )
        self.listings = listings.drop("anchor", "others")
        self.all_strength = self.start.agg(F.sum("strength")).first()[0] or 0
        self.hot = (
            None if fits_broadcast(self.start) else HotKeys.of(listings, ["topic"])
        )

    def assess(self, members: DataFrame) -> _CommunityAssignment:
        """Compute modularity and per-topic gains, scaled by a constant to keep them integers."""
        candidates = self._ties(members.select("topic", "strength", "family"))
        is_own = F.col("is_own")
        other_strength = F.col("option.family_strength") - F.when(
            is_own, F.col("strength")
        ).otherwise(0)
        score = _decimal_product(
            F.col("tie"), F.lit(self.all_strength)
        ) - _decimal_product(F.col("strength"), other_strength)
        best = F.max(F.struct(score.alias("worth"), "is_own", "option.family"))
        topics = materialize(
            candidates.groupBy("topic", "strength", "family").agg(
                F.max("groups").alias("groups"),
                F.max(F.when(is_own, score)).alias("worth"),
                best["family"].alias("best"),
                (best["worth"] - F.max(F.when(is_own, score))).alias("gain"),
            )
        )
        max_gain_topic = F.max_by(
            "topic", F.when(F.col("gain") > 0, F.struct("gain", "topic"))
        )
        return _CommunityAssignment(
            topics, *topics.agg(F.sum("worth"), max_gain_topic).first()
        )

    def _ties(self, members: DataFrame) -> DataFrame:
        """Compute each topic's edge weight (``tie``) to every family (``option``) in its groups."""
        strengths = members.groupBy("family").agg(
            F.sum("strength").alias("family_strength")
        )
        if self.hot:
            enriched = HotKeys.of(members, ["family"]).join(
                members, strengths, deal_by="topic"
            )
            joined = self.hot.join(self.listings, enriched, deal_by="group_id")
        else:
            enriched = members.join(F.broadcast(strengths), "family")
            joined = self.listings.join(F.broadcast(enriched), "topic")
        family = F.struct(
            F.struct("family", "family_strength").alias("option"),
            F.collect_list(F.struct("topic", "strength", "family")).alias("members"),
        )
        family_with_count = F.struct("listed.option", F.size("listed.members"))
        is_own = F.col("option.family") == F.col("family")
        return (
            joined.repartition("group_id")
            .groupBy("group_id", "weight", "family", "family_strength")
            .agg(family.alias("listed"))
            .groupBy("group_id", "weight")
            .agg(
                F.flatten(F.collect_list("listed.members")).alias("topics"),
                F.collect_list(family_with_count).alias("options"),
            )
            .select("weight", "options", F.inline("topics"))
            .select("*", F.inline("options").alias("option", "listed"))
            .groupBy("topic", "strength", "family", "option", is_own.alias("is_own"))
            .agg(
                F.sum(F.col("weight") * (F.col("listed") - is_own.cast("int"))).alias(
                    "tie"
                ),
                F.count("*").alias("groups"),
            )
        )


def _decimal_product(left: Column, right: Column) -> Column:
    return left.cast("decimal(19,0)") * right.cast("decimal(19,0)")
