"""Store reports as rows and as JSON documents. Each report is overwritten independently.

    <root>/rows/question=1/run_date=2024-01-16/run_hour=5/   long-format rows, in Parquet
    <root>/by_clock_hour/question=1/run_hour=5/              the same, for reports across all dates
    <root>/documents/                                        both kinds as JSON

Every report has a marker row holding only its ``entries`` count. This distinguishes an empty report
from a missing one, and lets a rerun with no results overwrite a previously non-empty partition.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.functions.clock import HOUR_MS, hour_of_day, utc_date
from headcount.operators.reports import REPORTS, Report
from headcount.sources import files
from headcount.sources.document_store import DocumentStore
from headcount.sources.scratch import materialize, run_concurrently

_SMALL_REPORT_ROWS = 1_000_000
_PARTITION_COLUMNS = ["question", "run_date", "run_hour"]
_ENTRY_SCHEMA = "place string, item string, total bigint, entries bigint"
_ROW_SCHEMA = (
    f"run_ms bigint, {_ENTRY_SCHEMA}, question int, run_date date, run_hour int"
)


@dataclass(frozen=True)
class ReportStore:
    """Reads and writes the reports under ``root``."""

    spark: SparkSession
    root: str

    @property
    def documents(self) -> DocumentStore:
        """The JSON document store for dated runs."""
        return DocumentStore(self.spark, f"{self.root}/documents")

    @property
    def clock_documents(self) -> DocumentStore:
        """The JSON document store for hour-of-day reports."""
        return DocumentStore(self.spark, f"{self.root}/documents", by_clock=True)

    def write(self, rows: DataFrame, slots: DataFrame) -> None:
        """Overwrite a few reports, identified by ``question`` and ``run_ms`` in ``slots``.

        Rows are rebalanced so that a small report gets one file and a large report gets many.
        """
        rows = materialize(rows)
        output_df = _with_partition_columns(_with_markers(rows, slots))
        self._write_dated(rows, slots, output_df.hint("rebalance", *_PARTITION_COLUMNS))

    def write_many(self, rows: DataFrame, slots: DataFrame | None = None) -> None:
        """Like ``write``, but for hundreds of reports. ``slots`` defaults to those in ``rows``."""
        rows = materialize(rows)
        if slots is None:
            slots = rows.select("question", "run_ms").distinct()
        output_df = _with_partition_columns(_with_markers(rows, slots))
        if rows.count() > _SMALL_REPORT_ROWS:
            output_df = output_df.hint("rebalance", *_PARTITION_COLUMNS)
        else:
            # File open overhead dominates here, and Spark ignores it when sizing tasks.
            output_df = output_df.repartition(
                self.spark.sparkContext.defaultParallelism, *_PARTITION_COLUMNS
            )
        self._write_dated(rows, slots, output_df)

    def read(self) -> DataFrame:
        """Read the rows of all dated reports."""
        return self._scan("rows", [""], _ROW_SCHEMA)

    def read_run(self, run_ms: int, reports: Sequence[Report] = REPORTS) -> DataFrame:
        """Read the rows of one run without listing or opening other partitions."""
        days, hour = divmod(run_ms // HOUR_MS, 24)
        run_partition = f"run_date={date(1970, 1, 1) + timedelta(days)}/run_hour={hour}"
        folders = [f"question={report.question}/{run_partition}" for report in reports]
        return self._scan("rows", folders, _ROW_SCHEMA)

    def sizes(self, run_ms: int | None = None) -> DataFrame:
        """Return ``question``, ``run_ms`` and ``entries`` per report, optionally for one run."""
        rows = self.read() if run_ms is None else self.read_run(run_ms)
        return rows.filter(F.col("entries").isNotNull()).select(
            "question", "run_ms", "entries"
        )

    def write_by_clock_hour(self, rows: DataFrame, slots: DataFrame) -> None:
        """Overwrite the reports identified by ``question`` and ``run_hour`` in ``slots``."""
        rows, partition_columns = materialize(rows), ["question", "run_hour"]
        output_df = _with_markers(rows, slots).hint("rebalance", *partition_columns)
        run_ms = {"run_ms": F.col("run_hour").cast("long") * HOUR_MS}
        run_concurrently(
            self.spark,
            lambda: self._write_rows("by_clock_hour", output_df, partition_columns),
            lambda: self.clock_documents.write(
                rows.withColumns(run_ms), slots.withColumns(run_ms)
            ),
        )

    def read_by_clock_hour(self) -> DataFrame:
        """Read the rows of all hour-of-day reports."""
        return self._scan(
            "by_clock_hour", [""], f"{_ENTRY_SCHEMA}, question int, run_hour int"
        )

    def _write_dated(
        self, rows: DataFrame, slots: DataFrame, output_df: DataFrame
    ) -> None:
        run_concurrently(
            self.spark,
            lambda: self._write_rows("rows", output_df, _PARTITION_COLUMNS),
            lambda: self.documents.write(rows, slots),
        )

    def _write_rows(
        self, dataset: str, rows: DataFrame, partition_columns: list[str]
    ) -> None:
        writer = rows.sortWithinPartitions(
            *partition_columns, "place", "item"
        ).write.partitionBy(*partition_columns)
        overwrite_writer = writer.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        overwrite_writer.parquet(f"{self.root}/{dataset}")

    def _scan(self, dataset: str, folders: list[str], schema: str) -> DataFrame:
        base = f"{self.root}/{dataset}"
        paths = [
            f"{base}/{name}"
            for name in folders
            if files.exists(self.spark, f"{base}/{name}")
        ]
        reader = self.spark.read.schema(schema)
        return (
            reader.option("basePath", base).parquet(*paths)
            if paths
            else reader.parquet()
        )


def _with_markers(rows: DataFrame, slots: DataFrame) -> DataFrame:
    combined_df = rows.unionByName(slots, allowMissingColumns=True)
    markers = combined_df.groupBy(*slots.columns).agg(
        F.count_distinct("place").alias("entries")
    )
    return rows.unionByName(markers, allowMissingColumns=True)


def _with_partition_columns(rows: DataFrame) -> DataFrame:
    run_ms = F.col("run_ms")
    return rows.withColumns(
        {"run_date": utc_date(run_ms), "run_hour": hour_of_day(run_ms)}
    )
