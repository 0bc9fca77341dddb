"""Store each report as a single compact UTF-8 JSON file, regardless of size.

    <root>/2024-01-16/q1_5.json   question 1 for the 05:00 run on that date
    <root>/clock/q1_5.json        question 1 for that hour of day, across all dates

Fragments are rendered in parallel. A file can have only one writer, so a single task then streams
a document's fragments to it, one batch at a time. An existing document is replaced atomically.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.functions.clock import DAY_MS, HOUR_MS
from headcount.operators import report_documents
from headcount.operators.reports import Report, get_report
from headcount.sources import files
from headcount.sources.tasks import (
    Batches,
    create_file,
    map_batches,
    open_file,
    ship_library,
)

CHUNK_BYTES = 1 << 20

_SLOT_COLUMNS = ["question", "run_ms"]
_SLOT_SCHEMA = "question int, run_ms bigint"


@dataclass(frozen=True)
class DocumentStore:
    """JSON documents under ``root``. With ``by_clock``, only the hour of ``run_ms`` is used."""

    spark: SparkSession
    root: str
    by_clock: bool = False

    def write(self, rows: DataFrame, slots: DataFrame) -> None:
        """Overwrite the document for each ``question`` and ``run_ms`` in ``slots``."""
        ship_library(self.spark)
        (
            report_documents.build_fragments(rows, slots)
            .repartition(*_SLOT_COLUMNS)
            .sortWithinPartitions(*_SLOT_COLUMNS, *report_documents.FRAGMENT_ORDER)
            .select(*_SLOT_COLUMNS, "text")
            .foreachPartition(partial(_write_documents, self._addresses()))
        )

    def fetch(self, question: int | str, run_ms: int) -> Iterator[bytes] | None:
        """Return a document as an iterator of byte chunks, or None if it doesn't exist."""
        path = self.path(get_report(question), run_ms)
        return (
            files.read_pieces(self.spark, path)
            if files.exists(self.spark, path)
            else None
        )

    def path(self, report: Report, run_ms: int) -> str:
        """Return the document path for a report and run."""
        return _Addresses(self.root, self.by_clock).of(report.question, run_ms)

    def read_whole(self, reports: list[Report], run_ms: int) -> DataFrame:
        """Read a run's stored reports as ``question`` and ``document`` rows, up to 2 GB each."""
        paths = [self.path(report, run_ms) for report in reports]
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        return self.spark.read.text(existing_paths, wholetext=True).select(
            _parse_question(F.col("_metadata.file_name")).alias("question"),
            F.col("value").alias("document"),
        )

    def read_pieces(
        self, report: Report, run_ms: int, piece_bytes: int = CHUNK_BYTES
    ) -> DataFrame:
        """Read a document of any size in parallel chunks.

        Each row has a chunk index (``piece``) and the characters starting in that chunk (``text``).
        """
        size = files.size(self.spark, self.path(report, run_ms))
        num_chunks = -(-size // piece_bytes)
        num_partitions = min(num_chunks, self.spark.sparkContext.defaultParallelism)
        read = partial(
            _read_chunks, self._addresses().of(report.question, run_ms), piece_bytes
        )
        chunk_ids = self.spark.range(0, num_chunks, numPartitions=num_partitions)
        return map_batches(chunk_ids, read, "piece bigint, text string")

    def checksums(self, slots: DataFrame) -> DataFrame:
        """Compute the ``byte_count`` and ``sha256`` of each document listed in ``slots``."""
        cores = self.spark.sparkContext.defaultParallelism
        schema = f"{_SLOT_SCHEMA}, byte_count bigint, sha256 string"
        repartitioned_df = slots.select(*_SLOT_COLUMNS).repartition(cores)
        return map_batches(
            repartitioned_df, partial(_compute_checksums, self._addresses()), schema
        )

    def _addresses(self) -> "_Addresses":
        return _Addresses(files.qualify_path(self.spark, self.root), self.by_clock)


@dataclass(frozen=True)
class _Addresses:
    root: str
    by_clock: bool

    def of(self, question: int, run_ms: int) -> str:
        days, ms_of_day = divmod(run_ms, DAY_MS)
        try:
            folder = "clock" if self.by_clock else date(1970, 1, 1) + timedelta(days)
        except OverflowError:
            folder = f"day{days}"
        return f"{self.root}/{folder}/q{question}_{ms_of_day // HOUR_MS}.json"


def _parse_question(file_name: Column) -> Column:
    return F.regexp_extract(file_name, r"^q(\d+)_", 1).cast("int")


def _write_documents(addresses: _Addresses, rows: Iterator[tuple]) -> None:
    for slot, slot_rows in groupby(rows, itemgetter(0, 1)):
        with create_file(addresses.of(*slot)) as file:
            for text in report_documents.insert_commas(map(itemgetter(2), slot_rows)):
                file.write(text.encode())


def _read_chunks(uri: str, piece_bytes: int, batches: Batches) -> Batches:
    def find_utf8_boundary(raw: bytes, position: int) -> int:
        while position < len(raw) and raw[position] & 0xC0 == 0x80:
            position += 1
        return position

    with open_file(uri) as file:
        for chunk_id in (
            index for batch in batches for index in batch["id"].to_pylist()
        ):
            raw = file.read_at(piece_bytes + 3, chunk_id * piece_bytes)
            text = raw[
                find_utf8_boundary(raw, 0) : find_utf8_boundary(raw, piece_bytes)
            ].decode()
            yield pa.record_batch({"piece": [chunk_id], "text": [text]})


def _compute_checksums(addresses: _Addresses, batches: Batches) -> Batches:
    for batch in batches:
        sizes, checksums = [], []
        for slot in batch.to_pylist():
            with open_file(addresses.of(**slot)) as file:
                checksums.append(hashlib.file_digest(file, "sha256").hexdigest())
                sizes.append(file.tell())
        batch_with_sizes = batch.append_column(
            "byte_count", pa.array(sizes, pa.int64())
        )
        yield batch_with_sizes.append_column("sha256", pa.array(checksums, pa.string()))
