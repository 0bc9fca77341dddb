"""Storage backends for the four serving tables: Parquet folders or an external keyed store.

Every store takes ``names``, a mapping from logical to physical table names.
"""

import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.operators.serving import SERVING_TABLES, ServingTable
from headcount.sources import files
from headcount.sources.batch_table import BatchTable
from headcount.sources.housekeeping import Housekeeper
from headcount.sources.scratch import run_concurrently

_OPEN = "_OPEN"
_READY = "_READY"
_ABANDONED = "_ABANDONED"


class ServingStore(Protocol):
    """The store interface used by the ingest job and lookups."""

    def read(self, table: ServingTable, key: str | int | None = None) -> DataFrame:
        """Read one row per primary key, optionally filtered by the lookup ``key``."""

    def upsert(self, table: ServingTable, updates: DataFrame) -> None:
        """Upsert a batch of rows. Replaying the same batch is idempotent."""


@dataclass(frozen=True)
class FileStore:
    """Stores each table as Parquet in its own folder under ``root``."""

    spark: SparkSession
    root: str
    names: Mapping[str, str] = field(default_factory=dict)
    housekeeper: Housekeeper = field(default_factory=Housekeeper, compare=False)

    def table(self, table: ServingTable) -> BatchTable:
        """Return the underlying ``BatchTable``, for bulk loads and maintenance."""
        path = f"{self.root}/{self.names.get(table.name, table.name)}"
        schema = table.write_schema
        return BatchTable(
            self.spark, path, schema, table.keys, table.merge, self.housekeeper
        )

    def read(self, table: ServingTable, key: str | int | None = None) -> DataFrame:
        return self.table(table).read(key)

    def upsert(self, table: ServingTable, updates: DataFrame) -> None:
        self.table(table).add(updates)


@dataclass(frozen=True)
class ConnectorStore:
    """Stores the tables in a database that treats appends as upserts, such as Cassandra.

    The connector package must be on the cluster, and the tables must exist with their primary keys.
    Within a batch the latest arrival wins; across batches the last write wins.
    """

    spark: SparkSession
    options: dict[str, str] = field(default_factory=dict)
    connector: str = "org.apache.spark.sql.cassandra"
    names: Mapping[str, str] = field(default_factory=dict)

    def read(self, table: ServingTable, key: str | int | None = None) -> DataFrame:
        df = self.spark.read.load(**self._address(table))
        return df if key is None else df.filter(F.col(table.keys[0]) == key)

    def upsert(self, table: ServingTable, updates: DataFrame) -> None:
        merged_df = table.merge(updates).select(*table.columns)
        merged_df.write.save(mode="append", **self._address(table))

    def _address(self, table: ServingTable) -> dict[str, str]:
        name = self.names.get(table.name, table.name)
        return {"format": self.connector, "table": name, **self.options}


@dataclass(frozen=True)
class Releases:
    """Swaps all four serving tables under ``root`` atomically, without stopping ingestion.

    Readers see the latest published release, or the tables directly in ``root`` if there is none.
    Writes go to both the current release and every draft release. A rebuild opens its draft before
    reading the log, so each message reaches it through either the backfill or live ingestion.
    """

    spark: SparkSession
    root: str
    names: Mapping[str, str] = field(default_factory=dict)
    housekeeper: Housekeeper = field(default_factory=Housekeeper, compare=False)

    def read(self, table: ServingTable, key: str | int | None = None) -> DataFrame:
        return self.current().read(table, key)

    def upsert(self, table: ServingTable, updates: DataFrame) -> None:
        # Write to the current release last, so it never serves rows missing from its successor.
        for store in reversed(self.live()):
            store.upsert(table, updates)

    def current(self) -> FileStore:
        """Return the release currently served to readers."""
        return self.live()[0]

    def live(self) -> list[FileStore]:
        """Return the current release, followed by any drafts in progress."""
        pattern = f"{self.root}/release-*/{{{_OPEN},{_READY},{_ABANDONED}}}"
        markers = {
            tuple(path.split("/")[-2:])
            for path in files.glob_paths(self.spark, pattern)
        }
        current = max(
            (name for name, marker in markers if marker == _READY), default=""
        )
        drafts = {
            name
            for name, _ in markers
            if name > current and (name, _ABANDONED) not in markers
        }
        return [self._release(name) for name in [current, *sorted(drafts)]]

    @contextmanager
    def draft(self) -> Iterator[FileStore]:
        """Yield an empty release that receives all new writes, and publish it on a clean exit."""
        store = self._release(f"release-{time.time_ns()}-{uuid.uuid4().hex[:8]}")
        files.create_text(self.spark, f"{store.root}/{_OPEN}", "")
        self.housekeeper.note_made(store.root)
        try:
            yield store
        except BaseException:
            files.create_text(self.spark, f"{store.root}/{_ABANDONED}", "")
            self.housekeeper.note_superseded(store.root)
            raise
        current_store = self.current()
        files.create_text(self.spark, f"{store.root}/{_READY}", "")
        self.housekeeper.wait()
        self.housekeeper.note_superseded(min(current_store.root, store.root))

    def _release(self, name: str) -> FileStore:
        root = f"{self.root}/{name}" if name else self.root
        return FileStore(self.spark, root, self.names, self.housekeeper)


def open_store(
    spark: SparkSession,
    location: str,
    names: Mapping[str, str] | None = None,
    cleaner: Housekeeper | None = None,
) -> ServingStore:
    """Open the store at ``cassandra://keyspace`` or at a folder path."""
    url, names = urlsplit(location), dict(names or {})
    if unknown_tables := names.keys() - {table.name for table in SERVING_TABLES}:
        raise ValueError(f"there is no serving table called {min(unknown_tables)}")
    if url.scheme == "cassandra":
        options = {"keyspace": url.netloc, **dict(parse_qsl(url.query))}
        return ConnectorStore(spark, options, names=names)
    return Releases(spark, location, names, cleaner or Housekeeper())


def for_each_table(spark: SparkSession, action: Callable[[ServingTable], None]) -> None:
    """Run ``action`` on all serving tables concurrently."""
    run_concurrently(spark, *(partial(action, table) for table in SERVING_TABLES))
