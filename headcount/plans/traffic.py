"""Traffic over time: lateness, corrections, hour-of-day profiles and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from headcount.functions.clock import to_ms
from headcount.operators import traffic
from headcount.plans import common_sql as sql
from headcount.plans.common import archived, logged


def message_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize arrival delays per hour and count messages that miss the reports' grace period."""
    return traffic.summarize_lateness(logged(spark, folder, "mtime"))


LATENESS_SQL = f"""
WITH {sql.LOG_RECORDS},
delays AS (
    SELECT mtime, {sql.epoch_ms("arrived_at")} AS arrived_ms, arrived_ms - mtime AS delay
    FROM logged WHERE mtime IS NOT NULL)
SELECT {sql.floor_to("arrived_ms", sql.HOUR)} AS hour_ms,
       CASE WHEN delay < 0 THEN 'ahead' WHEN delay < 60000 THEN 'under_1m'
            WHEN delay < {sql.HOUR} THEN 'under_1h' WHEN delay < {sql.DAY} THEN 'under_1d'
            ELSE 'later' END AS band,
       count(*) AS messages, max(delay) AS max_delay_ms,
       count(*) FILTER (arrived_ms >= {sql.floor_to("mtime", sql.HOUR)} + {2 * sql.HOUR})
           AS missed_first_run
FROM delays GROUP BY 1, 2
"""


def late_report_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published and corrected values of hourly country counts affected by late data."""
    return traffic.find_late_corrections(
        logged(spark, folder, "mtime", "group_country")
    )


LATE_CORRECTIONS_SQL = f"""
WITH {sql.LOG_RECORDS}
SELECT run_ms, group_country, count(*) FILTER ({sql.epoch_ms("arrived_at")} < run_ms) AS published,
       count(*) AS corrected, max({sql.epoch_ms("arrived_at")}) AS complete_ms
FROM {sql.explode_to_runs("logged", 6)} WHERE mtime IS NOT NULL AND group_country IS NOT NULL
GROUP BY 1, 2 HAVING published <> corrected
"""


def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each country's archived traffic by UTC hour of day."""
    return traffic.compute_hourly_profile(archived(spark, folder))


HOUR_OF_DAY_PROFILE_SQL = f"""
WITH {sql.ARCHIVE_RECORDS},
counts AS (
    SELECT group_country, {sql.clock_hour("mtime")} AS message_hour, count(*) AS counted
    FROM archived WHERE mtime IS NOT NULL AND group_country IS NOT NULL GROUP BY 1, 2),
grid AS (
    SELECT group_country, sum(counted) AS total, unnest(range(24))::INT AS message_hour
    FROM counts GROUP BY 1)
SELECT group_country, message_hour, coalesce(counted, 0) AS messages, messages / total AS share
FROM grid LEFT JOIN counts USING (group_country, message_hour)
"""


def traffic_anomalies(
    spark: SparkSession, folder: str, start: str = "2023-12-15", end: str = "2024-01-12"
) -> DataFrame:
    """Return the hours in ``[start, end)`` in which a country's traffic spikes or drops."""
    return traffic.detect_anomalies(archived(spark, folder), to_ms(start), to_ms(end))


ANOMALIES_SQL = f"""
WITH {sql.ARCHIVE_RECORDS},
counts AS (
    SELECT group_country, {sql.floor_to("mtime", sql.HOUR)} AS hour_ms, count(*) AS counted
    FROM archived WHERE mtime IS NOT NULL AND group_country IS NOT NULL GROUP BY 1, 2),
grid AS (
    SELECT group_country,
           unnest(range({sql.at("2023-12-08")}, {sql.at("2024-01-12")}, {sql.HOUR})) AS hour_ms
    FROM counts GROUP BY 1),
compared AS (
    SELECT group_country, hour_ms, coalesce(counted, 0) AS messages,
           median(messages) OVER (PARTITION BY group_country, hour_ms % {sql.DAY} ORDER BY hour_ms
                                  ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)::BIGINT AS usual
    FROM grid LEFT JOIN counts USING (group_country, hour_ms))
SELECT *, CASE WHEN messages >= 3 * usual + 5 THEN 'spike'
               WHEN usual >= 3 * messages + 5 THEN 'drop' END AS kind
FROM compared WHERE hour_ms >= {sql.at("2023-12-15")} AND kind IS NOT NULL
"""
