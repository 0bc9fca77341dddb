"""Segment groups with similar interests by running k-means on their topic sets.

Each group is a unit vector with equal weights for its topics. Centroids are stored in a table keyed
by segment and topic to support any number of topics. Identical sets are clustered as one point.
"""

import itertools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headcount.operators.skew import HotKeys, fits_broadcast, broadcast_or_salted_join
from headcount.sources.scratch import materialize

_SEEDS_PER_SEGMENT = 8
_MIN_GROWTH = 1.02


@dataclass(frozen=True)
class _Centroids:
    """Per-segment vector sums (``summed`` by topic), their squared norms, and group counts."""

    sums: DataFrame
    groups: dict[int, int]
    squared: dict[int, float]

    @classmethod
    def of(cls, assignments: DataFrame) -> "_Centroids":
        # Append a null topic to each set so that the same aggregation also counts groups.
        exploded = assignments.withColumn(
            "topic", F.explode(F.array_append("topics", F.lit(None)))
        )
        weight = F.when(F.col("topic").isNull(), 1).otherwise(
            1 / F.sqrt(F.size("topics"))
        )
        weighted_sum = F.sum(F.col("groups") * weight).alias("summed")
        return cls.stored(exploded.groupBy("segment", "topic").agg(weighted_sum))

    @classmethod
    def stored(cls, sums: DataFrame) -> "_Centroids":
        sums = materialize(sums)
        is_count = F.col("topic").isNull()
        rows = sums.groupBy("segment").agg(
            F.sum(F.when(is_count, F.col("summed"))),
            F.sum(F.when(~is_count, F.col("summed") ** 2)),
        )
        rows = rows.collect()
        return cls(
            sums,
            {row[0]: round(row[1]) for row in rows},
            {row[0]: row[2] for row in rows},
        )

    @property
    def spread(self) -> float:
        """Return the inertia: the sum of squared distances from each group to its centroid."""
        return sum(
            size - self.squared[segment] / size for segment, size in self.groups.items()
        )

    def distance(self, segment: Column, dot_product: Column) -> Column:
        """Return the squared distance from unit vector x to centroid m: 1 - 2 x.m + m.m."""
        size = _map_lookup(self.groups, segment)
        return (
            1
            - 2 * dot_product / size
            + _map_lookup(self.squared, segment) / size / size
        )


def segment_groups(
    topic_sets: DataFrame, segments: int = 16, tolerance: float = 1e-3, seed: int = 7
) -> DataFrame:
    """Return each group's ``segment`` and its squared ``distance`` from the segment's centroid.

    Iteration stops once the relative decrease in inertia is at most ``tolerance``.
    """
    groups = materialize(topic_sets.withColumn("topics", F.sort_array("topics")))
    distinct_sets = groups.groupBy("topics").agg(F.min("group_id"), F.count("*"))
    distinct_sets = materialize(distinct_sets.toDF("topics", "set_id", "groups"))
    if distinct_sets.isEmpty():
        defaults = {
            "topic_count": F.lit(0),
            "segment": F.lit(0),
            "distance": F.lit(0.0),
        }
        return groups.select("group_id").withColumns(defaults)

    kmeans = _KMeansSearch(distinct_sets)
    centroids = kmeans.starting_points(segments, seed)
    previous_inertia = float("inf")
    while True:
        assignments = materialize(kmeans.nearest(centroids))
        centroids = _Centroids.of(assignments)
        if centroids.spread >= (1 - tolerance) * previous_inertia - 1e-9:
            break
        previous_inertia = centroids.spread

    dot_product = F.filter("products", lambda x: x["segment"] == F.col("segment"))[0][
        "product"
    ]
    distance = F.greatest(centroids.distance(F.col("segment"), dot_product), F.lit(0.0))
    distances = assignments.join(kmeans.products(centroids), "set_id")
    distances = materialize(
        distances.select("topics", "segment", distance.alias("distance"))
    )
    return broadcast_or_salted_join(
        groups, distances, ["topics"], deal_by="group_id"
    ).select("group_id", F.size("topics").alias("topic_count"), "segment", "distance")


class _KMeansSearch:
    """K-means initialization and assignment over a materialized table of distinct topic sets."""

    def __init__(self, topic_sets: DataFrame):
        self.sets = topic_sets
        weight = (1 / F.sqrt(F.size("topics"))).alias("entry")
        self.listings = topic_sets.select(
            "set_id", weight, F.explode("topics").alias("topic")
        )
        # The number of (set, topic) rows bounds the number of (segment, topic) centroid rows.
        self.hot = (
            None
            if fits_broadcast(self.listings)
            else HotKeys.of(self.listings, ["topic"])
        )

    def products(self, centroids: _Centroids) -> DataFrame:
        """Compute each set's dot ``products`` with the centroid sums it shares a topic with."""
        if self.hot:
            joined = self.hot.join(self.listings, centroids.sums, deal_by="set_id")
        else:
            joined = self.listings.repartition("set_id").join(
                F.broadcast(centroids.sums), "topic"
            )
        return (
            joined.groupBy("set_id", "segment")
            .agg(F.sum(F.col("entry") * F.col("summed")).alias("product"))
            .groupBy("set_id")
            .agg(F.collect_list(F.struct("segment", "product")).alias("products"))
        )

    def nearest(self, centroids: _Centroids) -> DataFrame:
        """Assign each set to its nearest ``segment``, which may share no topics with it."""
        sq_norms = {
            key: centroids.squared[key] / size**2
            for key, size in centroids.groups.items()
        }
        min_norm_id = min(sorted(sq_norms), key=sq_norms.get)
        fallback = _segment_cost_struct(
            F.lit(1 + sq_norms[min_norm_id]), F.lit(min_norm_id)
        )
        candidates = F.transform(
            "products",
            lambda x: _segment_cost_struct(
                centroids.distance(x["segment"], x["product"]), x["segment"]
            ),
        )
        segment = F.least(F.array_min(candidates), fallback)["segment"].alias("segment")
        joined = self.sets.join(self.products(centroids), "set_id", "left")
        return joined.select(*self.sets.columns, segment)

    def starting_points(self, segments: int, seed: int) -> _Centroids:
        """Oversample seeds, expand them via shared topics, then merge down to ``segments``.

        Most sets share no topics, so distance alone is not enough to choose initial centroids.
        """
        ids = self.sets.select("set_id").orderBy(F.xxhash64(F.lit(seed), "set_id"))
        seeds = {
            row.set_id: n
            for n, row in enumerate(ids.take(_SEEDS_PER_SEGMENT * segments))
        }
        seeded = self.sets.withColumn("segment", _map_lookup(seeds, F.col("set_id")))
        centroids = _Centroids.of(seeded.dropna(subset="segment"))
        assigned_count = 0
        while sum(centroids.groups.values()) >= _MIN_GROWTH * assigned_count:
            assigned_count = sum(centroids.groups.values())
            centroids = _Centroids.of(self._most_alike(centroids))
        merged = _map_lookup(
            _merge_centroids(centroids, segments), F.col("segment")
        ).alias("segment")
        sums = centroids.sums.groupBy(merged, "topic").agg(
            F.sum("summed").alias("summed")
        )
        return _Centroids.stored(sums)

    def _most_alike(self, centroids: _Centroids) -> DataFrame:
        def cosine_cost(candidate: Column) -> Column:
            norm = F.sqrt(_map_lookup(centroids.squared, candidate["segment"]))
            return _segment_cost_struct(
                -candidate["product"] / norm, candidate["segment"]
            )

        segment = F.array_min(F.transform("products", cosine_cost))["segment"]
        return self.sets.join(self.products(centroids), "set_id").withColumn(
            "segment", segment
        )


def _merge_centroids(centroids: _Centroids, max_segments: int) -> dict[int, int]:
    """Merge segments by smallest inertia increase (Ward) and return an old-to-new ID mapping."""
    sums = F.collect_list(F.struct("segment", "summed")).alias("sums")
    by_topic = centroids.sums.dropna(subset="topic").groupBy("topic").agg(sums)
    pairs = by_topic.withColumn("one", F.explode("sums")).withColumn(
        "other", F.explode("sums")
    )
    dot_product = F.sum(F.col("one.summed") * F.col("other.summed"))
    gram_matrix = np.zeros((max(centroids.groups) + 1,) * 2)
    for i, j, value in (
        pairs.groupBy("one.segment", "other.segment").agg(dot_product).collect()
    ):
        gram_matrix[i, j] = value

    clusters = {segment: [segment] for segment in sorted(centroids.groups)}
    while len(clusters) > max_segments:
        active = list(clusters)
        sizes = np.array(
            [sum(centroids.groups[old] for old in clusters[key]) for key in active]
        )
        sq_norms = gram_matrix[active, active]
        merged_sq_norms = (
            np.add.outer(sq_norms, sq_norms) + 2 * gram_matrix[np.ix_(active, active)]
        )
        unmerged_terms = np.add.outer(sq_norms / sizes, sq_norms / sizes)
        costs = unmerged_terms - merged_sq_norms / np.add.outer(sizes, sizes)
        np.fill_diagonal(costs, np.inf)
        target, source = (
            active[index] for index in np.unravel_index(costs.argmin(), costs.shape)
        )
        clusters[target] += clusters.pop(source)
        gram_matrix[target] += gram_matrix[source]
        gram_matrix[:, target] += gram_matrix[:, source]
    return {
        old: new for new, old_ids in enumerate(clusters.values()) for old in old_ids
    }


def _segment_cost_struct(cost: Column, segment: Column) -> Column:
    return F.struct(cost.alias("cost"), segment.alias("segment"))


def _map_lookup(values: dict[int, float], key: Column) -> Column:
    """Look up ``key`` in a map built as SQL, as passing literals to the JVM one by one is slow."""
    literals = itertools.chain.from_iterable(values.items())
    sql_literals = (
        f"{value!r}D" if isinstance(value, float) else str(value) for value in literals
    )
    return F.try_element_at(F.expr(f"map({', '.join(sql_literals)})"), key)
