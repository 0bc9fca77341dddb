"""Recovery drills: interrupt a streaming job at a critical point, then resume it to completion.

They verify on real data and storage that a restart causes no data loss or duplicates.
"""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.jobs.upkeep import load_history
from headcount.operators.serving import CITIES, EVENTS_BY_ID, ServingTable
from headcount.sources import files
from headcount.sources.housekeeping import Housekeeper
from headcount.sources.log import FileLog
from headcount.sources.scratch import run_concurrently
from headcount.sources.serving_store import FileStore, Releases
from headcount.sources.tables import SCHEMAS, stream_files
from headcount.streaming.ingest import start_ingest
from headcount.streaming.relay import start_relay

_NUM_BATCHES = 3


class PlannedStop(Exception):
    """Raised to fail a streaming query deliberately."""


@dataclass(frozen=True)
class _FailingStore(FileStore):
    """Simulates a partial write: the second batch reaches only two of the four tables."""

    def upsert(self, table: ServingTable, updates: DataFrame) -> None:
        if self.table(table).version().folders and table not in (CITIES, EVENTS_BY_ID):
            raise PlannedStop(f"stopping before the second batch reaches {table.name}")
        super().upsert(table, updates)


def ingest_with_restart(spark: SparkSession, log_path: str, folder: str) -> FileStore:
    """Ingest a log into a new store in ``folder``, failing and restarting in the second batch."""
    log = FileLog(
        spark,
        *_prepare_micro_batches(
            spark, log_path, SCHEMAS["rsvp_log"], f"{folder}/input"
        ),
    )
    tables_path = f"{folder}/tables"
    checkpoint = f"{folder}/progress"
    try:
        start_ingest(
            log, _FailingStore(spark, tables_path), checkpoint, None
        ).awaitTermination()
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise
    store = FileStore(spark, tables_path)
    start_ingest(log, store, checkpoint, None).awaitTermination()
    return store


def ingest_during_rebuild(
    archive: DataFrame, log_path: str, folder: str, grace: timedelta | None = None
) -> Releases:
    """Ingest a log in three parts: before a rebuild, during it, and after the cutover.

    The rebuild reads only the first part, and ingestion resumes from its checkpoint for each part.
    If ``grace`` is set and has elapsed by the end, the first release is deleted.
    """
    spark = archive.sparkSession
    checkpoint = f"{folder}/progress"
    releases = Releases(spark, f"{folder}/tables", housekeeper=Housekeeper(grace))
    messages = FileLog(spark, log_path).scan()
    replay_log = FileLog(spark, f"{folder}/log")

    def ingest(batch_index: int) -> None:
        replay_log.append(
            messages.filter(F.pmod("offset", F.lit(_NUM_BATCHES)) == batch_index)
        )
        start_ingest(replay_log, releases, checkpoint, None).awaitTermination()

    with releases.draft():
        pass
    ingest(0)
    with releases.draft() as draft:
        snapshot = replay_log.read()
        run_concurrently(
            spark, lambda: load_history(draft, archive, snapshot), lambda: ingest(1)
        )
    ingest(2)
    releases.housekeeper.wait()
    releases.housekeeper.reclaim(spark)
    return releases


def relay_with_restart(spark: SparkSession, lines_path: str, folder: str) -> FileLog:
    """Relay feed lines to a new log in ``folder``, restarting after the first batch.

    The restart uses a copy of the checkpoint without its commit log, so the batch is replayed. This
    simulates the worst case: a failure after a batch is published but before it is committed.
    """
    schema = SCHEMAS["feed_lines"]
    path, files_per_batch = _prepare_micro_batches(
        spark, lines_path, schema, f"{folder}/input"
    )
    lines = stream_files(spark, path, schema, files_per_batch, deal_by=["line_id"])
    log = FileLog(spark, f"{folder}/log")

    query = start_relay(lines, log, f"{folder}/progress", interval="1 day")
    try:
        while query.isActive and query.lastProgress is None:
            query.awaitTermination(0.02)
    finally:
        query.stop()

    precommit_checkpoint = f"{folder}/progress-before-commit"
    for name in files.list_names(spark, f"{folder}/progress"):
        if name != "commits":
            files.copy(
                spark, f"{folder}/progress/{name}", f"{precommit_checkpoint}/{name}"
            )
    start_relay(lines, log, precommit_checkpoint, interval=None).awaitTermination()
    return log


def _prepare_micro_batches(
    spark: SparkSession, path: str, schema: str, staging_path: str
) -> tuple[str, int]:
    """Return a path and files-per-batch limit that stream a table in several micro-batches.

    A file can't span batches, so a table with too few files is first split into ``staging_path``.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < _NUM_BATCHES:
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / _NUM_BATCHES)
        ).parquet(staging_path)
        path = staging_path
        df = spark.read.schema(schema).parquet(staging_path)
    return path, math.ceil(len(df.inputFiles()) / _NUM_BATCHES)
