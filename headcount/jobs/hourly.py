"""Compute and store reports. Jobs are idempotent: each overwrites only its own reports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.functions.clock import DAY_MS, HOUR_MS, hour_number
from headcount.jobs.record_table import RecordTable
from headcount.operators import records, reports
from headcount.operators.reports import REPORTS, Report
from headcount.sources.report_store import ReportStore
from headcount.sources.scratch import materialize

# The raw log needs a full scan. A record table is pruned to the window's date partitions.
Source = DataFrame | RecordTable


def run_hourly_reports(
    run_time: datetime | str,
    source: Source,
    store: ReportStore,
    report_specs: Sequence[Report] = REPORTS,
) -> None:
    """Compute the reports for ``run_time``'s hour and store them as rows and as JSON."""
    run_ms = reports.to_run_ms(run_time)
    slots = _slots(store.spark, "run_ms", range(run_ms, run_ms + 1), report_specs)
    store.write(compute_run(run_time, source, report_specs), slots)


def compute_run(
    run_time: datetime | str, source: Source, report_specs: Sequence[Report] = REPORTS
) -> DataFrame:
    """Compute one run's rows. The source is read once, so all reports see the same messages."""
    run_ms = reports.to_run_ms(run_time)
    return reports.compute_for_run(
        _read_report_records(source, run_ms, run_ms, report_specs), run_ms, report_specs
    )


def store_runs(
    first_run: datetime | str,
    last_run: datetime | str,
    source: Source,
    store: ReportStore,
) -> None:
    """Store all hourly reports from ``first_run`` through ``last_run``, including empty ones."""
    first_ms = reports.to_run_ms(first_run)
    last_ms = reports.to_run_ms(last_run)
    report_df = reports.compute_for_all_runs(
        _read_report_records(source, first_ms, last_ms, REPORTS)
    )
    slots = _slots(
        store.spark, "run_ms", range(first_ms, last_ms + 1, HOUR_MS), REPORTS
    )
    store.write_many(
        report_df.filter(F.col("run_ms").between(first_ms, last_ms)), slots
    )


def backfill(archive: DataFrame, report: Report, store: ReportStore) -> None:
    """Store ``report`` for every hour that has an archived message in its window.

    Safe to rerun after an interruption: existing reports are overwritten, not duplicated.
    """
    valid_df = records.filter_not_null(
        records.archive_to_records(archive), "mtime", report.place
    )
    deduplicated_df = records.deduplicate_messages(valid_df, *report.fields)
    store.write_many(reports.compute_for_all_runs(deduplicated_df, [report]))


def store_hour_of_day_reports(
    run_hour: int, log: DataFrame, store: ReportStore
) -> None:
    """Store the three reports for an hour of the day, aggregated over all dates in the log."""
    report_df = reports.compute_for_clock_hour(
        records.from_log(log, reports.get_required_fields()), run_hour
    )
    slots = _slots(store.spark, "run_hour", range(run_hour, run_hour + 1), REPORTS)
    store.write_by_clock_hour(report_df, slots)


def publish_documents(
    log: DataFrame, store: ReportStore
) -> tuple[DataFrame, DataFrame]:
    """Store JSON-only reports for every run with a message and for every hour of the day.

    Returns the run slots and the hour-of-day slots. The log is parsed once, and both outputs
    reuse the same hourly aggregates.
    """
    parsed_df = materialize(
        records.from_log(log, reports.get_required_fields()).select(
            *reports.get_required_fields()
        )
    )
    hours = (
        parsed_df.select(hour_number(F.col("mtime")).alias("hour")).dropna().distinct()
    )
    runs = reports.explode_to_runs(hours, max(report.hours for report in REPORTS))
    run_slots = materialize(
        _explode_by_report(runs.select("run_ms").distinct(), REPORTS)
    )
    hour_of_day_slots = _slots(
        store.spark, "run_ms", range(0, DAY_MS, HOUR_MS), REPORTS
    )
    hourly_totals = materialize(reports.compute_hourly_totals(parsed_df))
    store.documents.write(reports.sum_by_run(hourly_totals), run_slots)
    store.clock_documents.write(
        reports.sum_by_run(hourly_totals, by_clock=True), hour_of_day_slots
    )
    return run_slots, hour_of_day_slots


def _read_report_records(
    source: Source, first_ms: int, last_ms: int, report_specs: Sequence[Report]
) -> DataFrame:
    start_ms, end_ms = reports.get_mtime_range(first_ms, last_ms, report_specs)
    if isinstance(source, RecordTable):
        return source.between(start_ms, end_ms)
    return records.parse_log_between(
        source, start_ms, end_ms, reports.get_required_fields(report_specs)
    )


def _slots(
    spark: SparkSession, run_col: str, runs: range, report_specs: Sequence[Report]
) -> DataFrame:
    runs_df = spark.range(runs.start, runs.stop, runs.step, numPartitions=1).toDF(
        run_col
    )
    return _explode_by_report(runs_df, report_specs)


def _explode_by_report(runs: DataFrame, report_specs: Sequence[Report]) -> DataFrame:
    return runs.withColumn(
        "question", F.explode(F.lit([report.question for report in report_specs]))
    )
