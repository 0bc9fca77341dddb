"""Shared utilities for starting streaming queries and writing micro-batches to result tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from headcount.sources import files
from headcount.sources.batch_table import BatchTable

DEFAULT_INTERVAL = "1 second"

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_query(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to, and resumes from, ``checkpoint_dir``.

    A micro-batch is triggered every ``interval``. If None, process all available data and stop.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


class LiveResult(ABC):
    """Base class for a result table under ``destination`` that is updated every micro-batch.

    Late data is always accepted, so there are no watermarks. Instead, ``merge`` combines partial
    results in any order, and batches replayed after a restart are detected and skipped.
    """

    schema: str
    keys: list[str]

    def __init__(self, spark: SparkSession, destination: str):
        self.table = BatchTable(
            spark, f"{destination}/result", self.schema, self.keys, self.merge
        )
        self.progress = f"{destination}/progress"

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are written to the result table."""

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Conform a batch of ``changes`` to ``schema`` using steps a streaming query can't run."""
        return batch_df

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Combine rows matching ``schema`` from one or more batches."""

    def read(self) -> DataFrame:
        """Return the result as of the latest batch."""
        return self.table.read()

    def start(
        self, stream_df: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start processing ``stream_df``, resuming from the last checkpoint."""
        if self.table.version().folders and not files.exists(
            stream_df.sparkSession, self.progress
        ):
            raise ValueError(
                f"{self.progress} is gone; starting over would count messages twice"
            )
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        )
        with _stream_defaults(stream_df.sparkSession):
            return start_query(writer, self.progress, interval)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data currently available in ``stream_df`` and return the result."""
        self.start(stream_df, interval=None).awaitTermination()
        self.table.housekeeper.wait()
        return self.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.add_once(self.prepare(batch_df), batch_id):
            # The state store only advances when a batch is evaluated, even if its rows are unused.
            batch_df.write.format("noop").mode("append").save()


class KeyCheckedResult(LiveResult, ABC):
    """A live result whose batches are checked against ``stored_keys_df`` as of query start.

    The keys are partitioned, sorted and cached once, so only the batch side of the join shuffles.
    """

    def __init__(
        self, spark: SparkSession, destination: str, stored_keys_df: DataFrame
    ):
        super().__init__(spark, destination)
        self._checked = stored_keys_df.columns
        known_keys_df = stored_keys_df.distinct().withColumn("known", F.lit(True))
        self._known = known_keys_df.sortWithinPartitions(*self._checked)

    def mark_known(self, df: DataFrame) -> DataFrame:
        """Add a boolean ``known`` column that is true if the row's key is among the stored keys."""
        joined_df = df.join(self._known, self._checked, "left")
        return joined_df.withColumn("known", F.col("known").isNotNull())

    def start(
        self, stream_df: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        with _stream_defaults(stream_df.sparkSession):
            self._known.persist()
        return super().start(stream_df, interval)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        try:
            return super().catch_up(stream_df)
        finally:
            self._known.unpersist()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for any configs the session has not set.

    State is never evicted, so it must stay off the executor heap. State partitions are fixed at
    first start and every batch processes all of them, so use one per core if the count is known.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if spark.conf.get("spark.dynamicAllocation.enabled", "false") == "false":
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
