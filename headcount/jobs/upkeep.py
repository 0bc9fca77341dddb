"""Batch maintenance jobs for the serving tables: log merges, store seeding and full rebuilds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount.functions.clock import utc_date
from headcount.operators import records
from headcount.operators.serving import EVENT_DETAIL_COLUMNS, ServingTable
from headcount.sources.log import MessageLog
from headcount.sources.scratch import materialize
from headcount.sources.serving_store import FileStore, Releases, for_each_table


def merge_log(
    table: ServingTable, existing_df: DataFrame, log_df: DataFrame, path: str
) -> DataFrame:
    """Upsert the log into ``existing_df``, write it to the new directory ``path`` and read it back.

    The files contain exactly the table's columns. They are partitioned by ``outcome``, so change
    consumers can skip unchanged rows.
    """
    changes_df = records.from_log(log_df, table.fields)
    merged_df = table.upsert(existing_df, changes_df).sortWithinPartitions(
        "outcome", *table.keys
    )
    merged_df.write.partitionBy("outcome").parquet(path)
    return existing_df.sparkSession.read.schema(merged_df.schema).parquet(path)


def seed(store: FileStore, table: ServingTable, existing_df: DataFrame) -> None:
    """Seed a store with rows from previous runs. Any message takes precedence over them."""
    store.table(table).load(table.stored_writes(existing_df))


def load_daily_batches(
    store: FileStore, table: ServingTable, archive_df: DataFrame
) -> DataFrame:
    """Load the archive into a table as one batch per UTC arrival date.

    Each batch contains that day's latest write per key. Returns all batches, read from the store.
    """
    arrival_date = utc_date(F.unix_millis("arrival.at"))
    writes_df = table.writes(records.archive_to_records(archive_df)).withColumn(
        "day", arrival_date
    )
    daily_df = records.get_latest_by_key(
        writes_df, [*table.keys, "day"], [*table.values, "arrival"]
    )
    return store.table(table).load_batches(daily_df, "day")


def apply_log(store: FileStore, log_df: DataFrame) -> None:
    """Upsert a whole log into all four tables of a store, parsing it once."""
    _upsert_all_tables(store, records.from_log(log_df))


def rebuild(archive_df: DataFrame, log: MessageLog, releases: Releases) -> None:
    """Rebuild all four tables from the archive and the log, and publish them as one release.

    Ingestion can run concurrently without losing its progress.
    """
    with releases.draft() as draft:
        load_history(draft, archive_df, log.read())


def load_history(store: FileStore, archive_df: DataFrame, log_df: DataFrame) -> None:
    """Upsert the archive and the log into all four tables of a store."""
    _upsert_all_tables(
        store,
        records.archive_to_records(archive_df).unionByName(
            records.from_log(log_df), True
        ),
    )


def _upsert_all_tables(store: FileStore, changes_df: DataFrame) -> None:
    """Read and deduplicate the changes once, then upsert them into every table. Each table's key is
    a subset of (event, group, country, city), so only the latest message per combination is needed.
    """
    dedup_keys = ["event_id", "group_id", "group_country", "group_city"]
    value_columns = [
        *(name for name in EVENT_DETAIL_COLUMNS if name not in dedup_keys),
        "arrival",
    ]
    latest_df = materialize(
        records.get_latest_by_key(changes_df, dedup_keys, value_columns)
    )
    for_each_table(
        store.spark, lambda table: store.table(table).load(table.writes(latest_df))
    )
