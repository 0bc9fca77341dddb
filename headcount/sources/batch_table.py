"""A merge-on-read Parquet table for streaming results written in batches.

Parquet files are immutable, so each batch goes to a new folder and readers combine the folders
with the table's ``merge`` query: the latest row per key, a sum per key, and so on. Write cost thus
scales with the size of the batch, not the size of the table.

A small version file lists the active folders. It is written last and nothing is ever overwritten,
so an interrupted write leaves the table unchanged. On a version conflict, a writer retries its
commit against the newer version, so bulk loads and compactions can run concurrently with a stream.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.sources import files
from headcount.sources.housekeeping import Housekeeper

FAN_IN = 8
VERSIONS_PER_SHELF = 1000

# Sentinel compaction levels for folders that only a major compaction rewrites.
_UNMERGED, _COMPACTED = -2, -1
_KEY_RANGES_FILE = "_key_ranges.json"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``folders`` maps each folder to its level (number of minor compactions)."""

    number: int = 0
    last_batch: int = -1
    folders: dict[str, int] = field(default_factory=dict)

    @property
    def needs_merging(self) -> bool:
        return len(self.folders) > 1 or _UNMERGED in self.folders.values()

    @property
    def due_for_folding(self) -> list[str]:
        """The folders at the lowest compaction level that has at least ``FAN_IN`` folders."""
        level_counts = Counter(level for level in self.folders.values() if level >= 0)
        lowest_level = min(
            (level for level, count in level_counts.items() if count >= FAN_IN),
            default=None,
        )
        return [name for name, level in self.folders.items() if level == lowest_level]


@dataclass(frozen=True)
class BatchTable:
    """A table at ``path``. Bulk loads and compactions range-partition their files by ``keys``.

    ``merge`` takes and returns a DataFrame with ``schema``. Merging arbitrary subsets and then
    their partial results must be equivalent to merging all rows at once.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: list[str]
    merge: Callable[[DataFrame], DataFrame]
    housekeeper: Housekeeper = field(default_factory=Housekeeper, compare=False)

    def read(self, key: str | int | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to one value of the first key column.

        A filtered read prunes files by key range, but always scans the few uncompacted batches.
        """
        version = self.version()
        if key is None:
            df = self._scan(list(version.folders))
        else:
            paths = [
                path
                for folder in version.folders
                for path in self._holding(folder, key)
            ]
            df = self._scan(paths).filter(F.col(self.keys[0]) == key)
        return self.merge(df) if version.needs_merging else df

    def add(self, df: DataFrame, batch_id: int = -1) -> None:
        """Merge a batch into the table. Replays are safe only if ``merge`` is idempotent."""
        folder = self._new_folder()
        self.merge(df).sortWithinPartitions(*self.keys).write.parquet(
            f"{self.path}/{folder}"
        )
        if self._commit(folder, 0, batch_id=batch_id).due_for_folding:
            self.housekeeper.in_background(self.path, self.fold)

    def add_once(self, df: DataFrame, batch_id: int) -> bool:
        """Merge a micro-batch exactly once. Skip a replay of the last batch and return False."""
        last_batch = self.version().last_batch
        if batch_id < last_batch:
            raise ValueError(
                f"{self.path} already holds batch {last_batch} and can't take {batch_id}: "
                "the stream's progress was lost or belongs to another table"
            )
        if batch_id > last_batch:
            self.add(df, batch_id)
        return batch_id > last_batch

    def load(self, df: DataFrame) -> None:
        """Bulk load rows. Unlike a batch, they aren't rewritten until the next major compaction."""
        self._commit(self._write_in_ranges(df), _COMPACTED)

    def load_batches(self, df: DataFrame, batch_column: str) -> DataFrame:
        """Write multiple unmerged batches in one job and return a scan of the written rows.

        ``df`` must include ``batch_column``, which partitions the output into subfolders.
        """
        folder = self._new_folder()
        batches = df.hint("rebalance", batch_column).sortWithinPartitions(
            batch_column, *self.keys
        )
        batches.write.partitionBy(batch_column).parquet(f"{self.path}/{folder}")
        self._commit(folder, _UNMERGED)
        return self._scan([folder])

    def fold(self) -> None:
        """Run a minor compaction, merging folders of the same level concurrently with new writes.

        Both the folder count and write amplification thus grow only logarithmically.
        """
        while folders := (version := self.version()).due_for_folding:
            next_level = version.folders[folders[0]] + 1
            self._commit(
                self._write_in_ranges(self._scan(folders)), next_level, replaced=folders
            )

    def compact(self) -> None:
        """Run a major compaction into one folder, which readers can then scan without merging."""
        version = self.version()
        if version.needs_merging or 0 in version.folders.values():
            folders = list(version.folders)
            self._commit(
                self._write_in_ranges(self._scan(folders)), _COMPACTED, replaced=folders
            )

    def superseded(self) -> list[str]:
        """List old version files and the folders only they reference, for a retention job.

        No writer will commit these paths, but a slow reader may still be scanning them.
        """
        current, paths = self.version(), set()
        for path in files.glob_paths(self.spark, f"{self.path}/_versions/*/*.json"):
            if (old := self._read_version(path)).number < current.number:
                paths.add(self._version_path(old.number))
                paths |= {
                    f"{self.path}/{name}"
                    for name in old.folders.keys() - current.folders
                }
        return sorted(path for path in paths if files.exists(self.spark, path))

    def version(self) -> TableVersion:
        """Return the latest committed version."""
        with self.housekeeper.lock:
            shard_path = files.find_last_match(self.spark, f"{self.path}/_versions/*")
            last_shard = int(shard_path.rpartition("/")[2]) if shard_path else -1
            # An interrupted commit can leave the latest shard empty.
            for shard in range(last_shard, -1, -1):
                if latest_path := files.find_last_match(
                    self.spark, f"{self._shelf(shard)}/*.json"
                ):
                    return self._read_version(latest_path)
        return TableVersion()

    def _commit(
        self, folder: str, level: int, replaced: Sequence[str] = (), batch_id: int = -1
    ) -> TableVersion:
        with self.housekeeper.lock:
            while True:
                old = self.version()
                if not old.folders.keys() >= set(replaced):
                    # A concurrent writer has already compacted the same rows.
                    self._release(f"{self.path}/{folder}")
                    return old
                retained = {
                    name: old_level
                    for name, old_level in old.folders.items()
                    if name not in replaced
                }
                new = TableVersion(
                    old.number + 1,
                    max(old.last_batch, batch_id),
                    retained | {folder: level},
                )
                path = self._version_path(new.number)
                with suppress(FileExistsError):
                    files.create_text(self.spark, path, json.dumps(asdict(new)))
                    break
            self.housekeeper.note_made(path)
            self._release(
                self._version_path(old.number), *(f"{self.path}/{n}" for n in replaced)
            )
            return new

    def _release(self, *paths: str) -> None:
        for path in paths:
            self.housekeeper.note_superseded(path)
        self.housekeeper.reclaim(self.spark)

    def _read_version(self, path: str) -> TableVersion:
        return TableVersion(**json.loads(files.read_text(self.spark, path)))

    def _version_path(self, number: int) -> str:
        return f"{self._shelf(number // VERSIONS_PER_SHELF)}/{number:012d}.json"

    def _shelf(self, shard: int) -> str:
        """Return a shard's path. Sharding avoids listing every version file to find the latest."""
        return f"{self.path}/_versions/{shard:09d}"

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.path}/{path}" for path in paths))

    def _holding(self, folder: str, key: str | int) -> list[str]:
        ranges_path = f"{self.path}/{folder}/{_KEY_RANGES_FILE}"
        if not files.exists(self.spark, ranges_path):
            return [folder]
        ranges = json.loads(files.read_text(self.spark, ranges_path))
        return [
            f"{folder}/{name}"
            for name, min_key, max_key in ranges
            if min_key <= key <= max_key
        ]

    def _write_in_ranges(self, df: DataFrame) -> str:
        folder, key = self._new_folder(), self.keys[0]
        partitioned = (
            self.merge(df)
            .repartitionByRange(*self.keys)
            .sortWithinPartitions(*self.keys)
        )
        partitioned.write.parquet(f"{self.path}/{folder}")
        if dict(partitioned.dtypes)[key] in ("string", "int", "bigint"):
            by_file = self._scan([folder]).groupBy("_metadata.file_name")
            ranges = by_file.agg(F.min(key), F.max(key)).dropna().collect()
            files.create_text(
                self.spark,
                f"{self.path}/{folder}/{_KEY_RANGES_FILE}",
                json.dumps(ranges),
            )
        return folder

    def _new_folder(self) -> str:
        folder = f"rows-{uuid.uuid4().hex}"
        self.housekeeper.note_made(f"{self.path}/{folder}")
        return folder
