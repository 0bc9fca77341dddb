"""Topic rankings, trends and associations."""

from pyspark.sql import DataFrame, SparkSession

from headcount.operators import families, topics
from headcount.operators.reports import TOPICS
from headcount.plans import common_sql as sql
from headcount.plans.common import RUN_TIME, archived, read_window_records


def topic_ranking(
    spark: SparkSession, folder: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Rank all topics per country by occurrence count in the topic report's window."""
    return topics.rank_topics(read_window_records(spark, folder, TOPICS, run_time))


TOPIC_RANKING_SQL = f"""
WITH {sql.LOG_RECORDS}
SELECT group_country, topic, count(*) AS occurrences,
       row_number() OVER (PARTITION BY group_country ORDER BY occurrences DESC, topic)::INT
           AS topic_rank,
       occurrences / sum(occurrences) OVER (PARTITION BY group_country) AS share
FROM {sql.occurrences("logged")} WHERE {sql.IN_SIX_HOUR_WINDOW} AND group_country IS NOT NULL GROUP BY 1, 2
"""


def trending_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's five fastest-growing topics for each week of the archive."""
    return topics.find_weekly_trending_topics(archived(spark, folder))


TRENDING_TOPICS_SQL = f"""
WITH {sql.ARCHIVE_RECORDS},
counts AS (
    SELECT group_country, epoch_ms(date_trunc('week', epoch_ms(mtime))) AS week_ms, topic,
           count(*) AS occurrences
    FROM {sql.occurrences("archived")}
    WHERE mtime IS NOT NULL AND group_country IS NOT NULL GROUP BY 1, 2, 3),
compared AS (
    SELECT now.*, coalesce(before.occurrences, 0) AS previous_occurrences
    FROM counts AS now LEFT JOIN counts AS before
      ON before.group_country = now.group_country AND before.topic = now.topic
     AND before.week_ms = now.week_ms - {7 * sql.DAY})
SELECT *, row_number() OVER (PARTITION BY group_country, week_ms
                             ORDER BY previous_occurrences - occurrences, topic)::INT AS trend_rank
FROM compared WHERE occurrences > previous_occurrences QUALIFY trend_rank <= 5
"""


def topic_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of topics that co-occur in groups, with their lift."""
    return topics.compute_pair_lifts(
        topics.get_group_topic_sets(archived(spark, folder))
    )


TOPIC_PAIRS_SQL = f"""
WITH {sql.GROUP_TOPICS},
counted AS (SELECT *, count(*) OVER (PARTITION BY topic) AS topic_groups FROM listings)
SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS pair_groups,
       a.topic_groups AS groups_a, b.topic_groups AS groups_b,
       pair_groups * (SELECT count(DISTINCT group_id) FROM listings) / (groups_a * groups_b) AS lift
FROM counted AS a JOIN counted AS b ON a.group_id = b.group_id AND a.topic < b.topic
GROUP BY 1, 2, 4, 5 HAVING pair_groups >= 2
"""


def topic_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster co-occurring topics into families, each named after its top topic."""
    return families.detect_topic_families(
        topics.get_group_topic_sets(archived(spark, folder))
    )


def topic_family_report(
    spark: SparkSession, folder: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Aggregate a run's topic counts by family to reveal themes spread over many small topics."""
    window_records = read_window_records(spark, folder, TOPICS, run_time)
    return topics.compute_family_shares(
        window_records, topic_communities(spark, folder)
    )
