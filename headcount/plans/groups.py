"""Similarity and graph queries over groups."""

from pyspark.sql import DataFrame, SparkSession

from headcount.operators import graphs, similarity
from headcount.plans import common_sql as sql
from headcount.plans.common import archived


def approx_similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate or affiliated groups: same-city pairs with near-identical topics."""
    return similarity.find_similar_groups(archived(spark, folder))


SIMILAR_GROUPS_SQL = f"""
WITH {sql.ARCHIVE_RECORDS},
described AS (
    SELECT group_id, group_country, group_city, list_distinct(group_topics) AS topics FROM archived
    WHERE group_id IS NOT NULL AND group_country IS NOT NULL AND group_city IS NOT NULL
      AND group_topics IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY {sql.ARCHIVE_NEWEST_FIRST}) = 1)
SELECT a.group_id AS group_a, b.group_id AS group_b, group_country, group_city,
       len(list_intersect(a.topics, b.topics)) / list_unique(a.topics || b.topics) AS similarity
FROM described AS a JOIN described AS b USING (group_country, group_city)
WHERE group_a < group_b AND len(a.topics) >= 5 AND len(b.topics) >= 5 AND similarity >= 0.8
"""


def cohost_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of groups linked by co-hosted events."""
    return graphs.find_cohosting_networks(archived(spark, folder))


COHOST_NETWORKS_SQL = f"""
WITH RECURSIVE hostings AS (
    SELECT DISTINCT {sql.numeric("event_id")} AS event, group_id FROM rsvp_archive
    WHERE event IS NOT NULL AND group_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.group_id, b.group_id AS other
    FROM hostings AS a JOIN hostings AS b USING (event)),
reached (group_id, other) AS (
    FROM links
    UNION SELECT reached.group_id, links.other
    FROM reached JOIN links ON links.group_id = reached.other),
members AS (SELECT group_id, min(other) AS network_id FROM reached GROUP BY 1),
networks AS (
    SELECT network_id, count(DISTINCT group_id) AS network_groups,
           count(DISTINCT event) AS network_events
    FROM members JOIN hostings USING (group_id) GROUP BY 1)
SELECT group_id, network_id, network_groups, network_events
FROM members JOIN networks USING (network_id)
"""


def related_groups(
    spark: SparkSession, folder: str, origin_id: int | None = None
) -> DataFrame:
    """Score groups by shared-topic proximity to ``origin_id`` (default: the most active group)."""
    return graphs.rank_related_groups(archived(spark, folder), origin_id)


RELATED_GROUPS_SQL = f"""
WITH RECURSIVE {sql.GROUP_TOPICS},
ties AS (
    SELECT *, count(*) OVER (PARTITION BY group_id) AS topics,
           count(*) OVER (PARTITION BY topic) AS members
    FROM listings),
origin AS (
    SELECT group_id FROM archived SEMI JOIN listings USING (group_id)
    GROUP BY 1 ORDER BY count(*) DESC, group_id LIMIT 1),
walk (step, group_id, score) AS (
    SELECT DISTINCT 0, group_id, (group_id = (FROM origin))::DOUBLE FROM listings
    UNION ALL
    SELECT step + 1, group_id, 0.85 * sum(offer) + 0.15 * (group_id = (FROM origin))::DOUBLE
    FROM (SELECT step, topic, sum(score / topics / members) AS offer
          FROM walk JOIN ties USING (group_id) WHERE step < 10 GROUP BY 1, 2)
    JOIN listings USING (topic) GROUP BY step, group_id)
SELECT group_id, (FROM origin) AS origin_id, score FROM walk WHERE step = 10
"""
