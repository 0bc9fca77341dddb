"""Compute the three hourly reports as DataFrames.

Reports run on the hour (UTC). Windows are based on ``mtime`` and end one hour before the run to
allow for late-arriving messages: the 05:00 run of a six-hour report covers 22:00 to 04:00.
All three share one long-format schema, ``(question, run_ms, place, item, total)``:

1. message count per country, with an empty item;
2. message count per state and group name. A null name still produces an entry for its state;
3. most frequent topic per country, with its occurrence count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headcount.functions.clock import (
    DAY_MS,
    HOUR_MS,
    hour_label,
    hour_number,
    hour_of_day,
    to_ms,
)
from headcount.functions.fields import topic_list

# Full hours between the end of a window and its run.
GRACE_HOURS = 1


@dataclass(frozen=True, order=True)
class Report:
    """A report definition: its question number, window length and source fields."""

    question: int
    hours: int
    place: str
    item: str | None = None

    @property
    def fields(self) -> list[str]:
        return ["mtime", self.place, *filter(None, [self.item])]

    def window(self, run_ms: int) -> tuple[int, int]:
        """Return the half-open ``mtime`` range ``[start, end)`` that a run covers."""
        end_ms = run_ms - GRACE_HOURS * HOUR_MS
        return end_ms - self.hours * HOUR_MS, end_ms


# The three reports, with their client-facing question numbers and window lengths in hours.
COUNTRIES = Report(question=1, hours=6, place="group_country")
STATES = Report(question=2, hours=3, place="group_state", item="group_name")
TOPICS = Report(question=3, hours=6, place="group_country", item="group_topics")
REPORTS = (COUNTRIES, STATES, TOPICS)


def get_report(question: int | str) -> Report:
    """Return the report with the given question number."""
    for report in REPORTS:
        if str(question) == str(report.question):
            return report
    raise ValueError(f"there is no question {question!r}; ask for 1, 2 or 3")


def get_required_fields(reports: Sequence[Report] = REPORTS) -> list[str]:
    """Return the record fields required by ``reports``."""
    return sorted({field for report in reports for field in report.fields})


def to_run_ms(timestamp: datetime | str) -> int:
    """Truncate ``timestamp`` to the hour to get its run time in epoch milliseconds."""
    return to_ms(timestamp) // HOUR_MS * HOUR_MS


def get_mtime_range(
    first_run_ms: int, last_run_ms: int, reports: Sequence[Report]
) -> tuple[int, int]:
    """Return the ``mtime`` range covered by a series of runs."""
    longest = max(reports, key=lambda report: report.hours)
    return longest.window(first_run_ms)[0], longest.window(last_run_ms)[1]


def compute_for_run(
    records: DataFrame, run_ms: int, reports: Sequence[Report] = REPORTS
) -> DataFrame:
    """Compute the reports for one run in a single pass over ``records``."""
    mentions = explode_mentions(records, reports).filter(
        in_run_window(run_ms, _window_hours())
    )
    report_rows = keep_top_topics(count_mentions(mentions), reports)
    return report_rows.withColumn("run_ms", F.lit(run_ms).cast("long"))


def compute_for_all_runs(
    records: DataFrame, reports: Sequence[Report] = REPORTS
) -> DataFrame:
    """Compute the reports for every run that has a message in its window.

    Messages are pre-aggregated by hour, so only the hourly counts are replicated across runs.
    """
    return sum_by_run(compute_hourly_totals(records, reports), reports)


def compute_hourly_totals(
    records: DataFrame, reports: Sequence[Report] = REPORTS
) -> DataFrame:
    """Count mentions per question, ``hour``, place and item."""
    return count_mentions(explode_mentions(records, reports), "hour")


def sum_by_run(
    hourly: DataFrame, reports: Sequence[Report] = REPORTS, by_clock: bool = False
) -> DataFrame:
    """Roll up hourly totals into reports per run. ``by_clock`` maps all dates to 1970-01-01."""
    if by_clock:
        hourly = hourly.withColumn("hour", F.pmod("hour", F.lit(24)))
    run_ms = F.col("run_ms") % DAY_MS if by_clock else F.col("run_ms")
    run_totals = (
        explode_to_runs(hourly, _window_hours())
        .groupBy("question", run_ms.alias("run_ms"), "place", "item")
        .agg(F.sum("total").alias("total"))
    )
    return keep_top_topics(run_totals, reports)


def compute_for_clock_hour(
    records: DataFrame, run_hour: int, reports: Sequence[Report] = REPORTS
) -> DataFrame:
    """Compute the reports for an hour of the day, aggregating its window across all dates.

    The output has ``run_hour`` instead of ``run_ms``.
    """
    mentions = explode_mentions(records, reports).filter(
        in_clock_window(run_hour, _window_hours())
    )
    return keep_top_topics(count_mentions(mentions), reports).withColumn(
        "run_hour", F.lit(run_hour)
    )


def in_run_window(run_ms: int, window_hours: Column | int) -> Column:
    """Check whether ``mtime`` is in the window of the given run."""
    hours_ago = run_ms // HOUR_MS - hour_number(F.col("mtime"))
    return (hours_ago - GRACE_HOURS).between(1, window_hours)


def in_clock_window(run_hour: int, window_hours: Column | int) -> Column:
    """Check whether ``mtime`` is in the window of a run at ``run_hour`` on any date."""
    if run_hour not in range(24):
        raise ValueError(f"the run hour must be 0 to 23, not {run_hour!r}")
    hours_ago = F.pmod(run_hour - hour_of_day(F.col("mtime")), F.lit(24))
    return (hours_ago - GRACE_HOURS).between(1, window_hours)


def explode_mentions(records: DataFrame, reports: Sequence[Report]) -> DataFrame:
    """Explode each record into one row per report item, with its question, hour and place."""
    reports = sorted(reports)
    items = {
        COUNTRIES: F.array(F.lit("")),
        STATES: F.array("group_name"),
        TOPICS: topic_list(F.col("group_topics")),
    }
    exploded = records.filter(F.col("mtime").isNotNull()).select(
        "*",
        hour_number(F.col("mtime")).alias("hour"),
        F.posexplode(F.concat(*(items[report] for report in reports))).alias(
            "position", "item"
        ),
    )
    # Every report but the last adds exactly one item, so an item's position identifies its report.
    question = F.lit(reports[-1].question)
    place = F.col(reports[-1].place)
    for position, report in enumerate(reports[:-1]):
        matches_report = F.col("position") == position
        question = F.when(matches_report, report.question).otherwise(question)
        place = F.when(matches_report, F.col(report.place)).otherwise(place)
    return (
        exploded.withColumns({"question": question, "place": place})
        .filter(F.col("place").isNotNull())
        .filter(F.col("item").isNotNull() | (F.col("question") == STATES.question))
        .drop("position")
    )


def count_mentions(mentions: DataFrame, *extra_keys: str) -> DataFrame:
    """Count mentions per question, place, item and any ``extra_keys``."""
    grouped = mentions.groupBy("question", *extra_keys, "place", "item")
    return grouped.agg(F.count("*").alias("total"))


def keep_top_topics(counts: DataFrame, reports: Sequence[Report]) -> DataFrame:
    """Keep only the top topic per country, leaving the other reports' rows unchanged."""
    if TOPICS not in reports:
        return counts
    passthrough_key = F.when(F.col("question") != TOPICS.question, F.col("item")).alias(
        "alone"
    )
    keys = [name for name in counts.columns if name not in ("item", "total")]
    return get_top_items(counts, [*keys, passthrough_key]).drop("alone")


def first_run_hour(hour: Column) -> Column:
    """Return the hour number of the first run whose window contains ``hour``."""
    return hour + (GRACE_HOURS + 1)


def explode_to_runs(df: DataFrame, window_hours: Column | int) -> DataFrame:
    """Replicate each row for every run whose window contains its ``hour``, adding ``run_ms``."""
    first_run = first_run_hour(F.col("hour"))
    runs = df.withColumn(
        "run", F.explode(F.sequence(first_run, first_run + window_hours - 1))
    )
    return with_run_ms(runs, F.col("run")).drop("run")


def with_run_ms(df: DataFrame, run_hour: Column) -> DataFrame:
    """Add ``run_ms``, dropping rows where it would overflow a 64-bit integer."""
    runs = df.withColumn("run_ms", F.try_multiply(run_hour, F.lit(HOUR_MS)))
    return runs.filter(F.col("run_ms").isNotNull())


def get_top_items(counts: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Return the ``item`` with the highest ``total`` per key. Ties go to the smallest item."""
    top_item = F.min(F.struct((-F.col("total")).alias("behind"), "item")).alias("best")
    return (
        counts.groupBy(*keys)
        .agg(top_item)
        .withColumns({"item": F.col("best.item"), "total": -F.col("best.behind")})
        .drop("best")
    )


def window_labels() -> list[Column]:
    """Build ``time_start`` and ``time_end`` for a question and run, e.g. ``22:00`` and ``4:00``."""
    end = hour_number(F.col("run_ms")) - GRACE_HOURS
    start = end - _window_hours()
    return [hour_label(start).alias("time_start"), hour_label(end).alias("time_end")]


def _window_hours() -> Column:
    hours = F.lit(None)
    for report in REPORTS:
        hours = F.when(F.col("question") == report.question, report.hours).otherwise(
            hours
        )
    return hours
