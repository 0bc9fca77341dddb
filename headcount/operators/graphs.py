"""Graph algorithms over groups connected by shared events or topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount.operators.records import filter_not_null, filter_valid_events
from headcount.operators.skew import (
    HotKeys,
    get_hot_key_threshold,
    make_reusable_join,
    salted_join,
)
from headcount.operators.topics import symmetrize_pairs, get_group_topic_sets
from headcount.sources.scratch import materialize

# Iterations per query plan before the result is materialized to truncate the lineage.
_HOPS_PER_PASS = 4
_STEPS_PER_PLAN = 4


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``vertex`` of a two-column edge list with a representative of its ``component``.

    Each pass merges every vertex into the lowest-hashing vertex within a few hops and contracts
    the graph. This removes a constant fraction of the vertices, so even a long chain needs only
    O(log n) passes (Bögeholz, Brand and Todor, "In-database connected component
    analysis", ICDE 2020).
    """
    not_self_loop = F.col("vertex") != F.col("neighbour")
    edges = materialize(
        symmetrize_pairs(links, "vertex", "neighbour").filter(not_self_loop).distinct()
    )
    passes = []
    while edge_count := edges.count():
        hot_keys = _find_hot_vertices(edges, edge_count)
        labels = materialize(_propagate_min_labels(edges, hot_keys, seed=len(passes)))
        passes.append((labels, edge_count))
        for _ in range(2):
            relabelled = hot_keys.join(edges, labels, deal_by="neighbour")
            edges = relabelled.select("neighbour", "component").toDF(
                "vertex", "neighbour"
            )
        edges = materialize(edges.filter(not_self_loop).distinct())

    components = passes.pop()[0] if passes else edges.toDF("vertex", "component")
    for labels, edge_count in reversed(passes):
        members = labels.toDF("member", "vertex")
        resolved = _find_hot_vertices(members, edge_count).join(
            members, components, "member", how="left"
        )
        components = resolved.select("member", F.coalesce("component", "vertex"))
        components = components.toDF("vertex", "component")
    return components


def _propagate_min_labels(edges: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    def propagate(labelled_edges: DataFrame) -> DataFrame:
        endpoints = labelled_edges.withColumn(
            "vertex", F.explode(F.array("vertex", "neighbour"))
        )
        min_label = F.min_by("component", F.xxhash64("component", F.lit(seed)))
        return endpoints.groupBy("vertex").agg(min_label.alias("component"))

    labels = propagate(edges.withColumn("component", F.col("vertex")))
    for _ in range(_HOPS_PER_PASS - 1):
        labels = propagate(hot_keys.join(edges, labels, deal_by="neighbour"))
    return labels


def _find_hot_vertices(df: DataFrame, max_rows: int) -> HotKeys:
    """Detect hot vertices, skipping sampling in later passes that are too small to have any."""
    if max_rows < get_hot_key_threshold(df.sparkSession):
        return HotKeys(["vertex"])
    return HotKeys.of(df, ["vertex"])


def find_cohosting_networks(records: DataFrame) -> DataFrame:
    """Assign each group to a network of groups transitively connected by shared events.

    Each of an event's groups is linked to its smallest group ID, which avoids all-pairs edges.
    """
    event_hosts = materialize(
        filter_valid_events(records).select("event_id", "group_id").distinct()
    )
    first_hosts = event_hosts.groupBy("event_id").agg(
        F.min("group_id").alias("first_host")
    )
    links = materialize(
        salted_join(event_hosts, first_hosts, ["event_id"], deal_by="group_id")
        .groupBy("group_id", "first_host")
        .agg(F.count_if(F.col("group_id") == F.col("first_host")).alias("events"))
    )
    components = connected_components(links.select("group_id", "first_host"))
    groups = materialize(
        links.groupBy("group_id")
        .agg(F.sum("events").alias("events"))
        .join(components.withColumnRenamed("vertex", "group_id"), "group_id", "left")
        .withColumn("component", F.coalesce("component", "group_id"))
    )
    networks = groups.groupBy("component").agg(
        F.min("group_id").alias("network_id"),
        F.count("*").alias("network_groups"),
        F.sum("events").alias("network_events"),
    )
    return salted_join(groups, networks, ["component"], "group_id").drop(
        "component", "events"
    )


def rank_related_groups(
    archived: DataFrame,
    origin_id: int | None = None,
    steps: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Score each group's proximity to ``origin_id``, by default the group with the most messages.

    Runs personalised PageRank on the bipartite graph of groups and topics. In each step, a group
    distributes its ``score`` evenly across its topics, and a topic its total across its groups.
    """
    topic_sets = materialize(get_group_topic_sets(archived))
    if origin_id is None:
        origin_id = _find_most_active_group(archived, topic_sets)
    origin = F.lit(origin_id).cast("long")
    restart = (F.col("group_id") == origin).cast("double")
    edges = topic_sets.select("group_id", F.explode("topics").alias("topic"))

    def compute_contributions(scored_sets: DataFrame) -> DataFrame:
        """Compute each topic's contribution per group: the mean of its incoming score shares."""
        shares = scored_sets.withColumn("share", F.col("score") / F.size("topics"))
        topic_shares = shares.select(F.explode("topics").alias("topic"), "share")
        return topic_shares.groupBy("topic").agg(F.avg("share").alias("offer"))

    scored = topic_sets.withColumn("score", restart)
    join_edges = make_reusable_join(
        edges, compute_contributions(scored), "topic", deal_by="group_id"
    )
    score = (damping * F.sum("offer") + (1 - damping) * restart).alias("score")
    for step in range(1, steps + 1):
        contributions = (
            compute_contributions(scored)
            if step % _STEPS_PER_PLAN
            else materialize(compute_contributions(scored))
        )
        scored = (
            join_edges(contributions)
            .groupBy("group_id")
            .agg(score)
            .join(topic_sets, "group_id")
        )
    return scored.select("group_id", origin.alias("origin_id"), "score")


def _find_most_active_group(archived: DataFrame, candidates: DataFrame) -> int | None:
    most_active = (
        filter_not_null(archived, "group_id")
        .groupBy("group_id")
        .agg(F.count_distinct("msg_id").alias("messages"))
        .join(candidates, "group_id", "semi")
        .orderBy(F.desc("messages"), "group_id")
        .first()
    )
    return most_active.group_id if most_active else None
