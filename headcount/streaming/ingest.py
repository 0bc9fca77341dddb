"""Streaming ingest job that updates the four serving tables from the message log."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from headcount.operators import records
from headcount.sources.log import MessageLog
from headcount.sources.serving_store import ServingStore, for_each_table
from headcount.streaming.runner import DEFAULT_INTERVAL, start_query


def start_ingest(
    source: MessageLog,
    destination: ServingStore,
    checkpoint_dir: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Upsert each micro-batch of parsed messages into the four serving tables.

    A batch is committed only after all four upserts succeed. An interrupted batch is replayed on
    restart: tables that already applied it are unchanged, and the others catch up.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df.persist()
        try:
            if batch_df.count():
                for_each_table(
                    batch_df.sparkSession,
                    lambda table: destination.upsert(table, table.writes(batch_df)),
                )
        finally:
            batch_df.unpersist()

    records_df = records.from_log(source.stream())
    return start_query(
        records_df.writeStream.foreachBatch(upsert_batch), checkpoint_dir, interval
    )
