"""Skew-resistant joins and window operations.

Aggregations don't need skew handling because they are partially aggregated map-side. Joins and
windows do: they shuffle all rows for a key to one task. These helpers detect hot keys by sampling
and split only those keys, so a table without hot keys gets the regular plan. The choice of hot
keys affects only how the work is partitioned, never the result.
"""

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headcount.sources.scratch import materialize

HOT_KEY_ROWS_SETTING = "spark.headcount.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
BROADCAST_BYTES_SETTING = "spark.headcount.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
UNSLICED = -1

# Split only the N most frequent keys; any other key holds less than 1/N of the rows.
_MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_MIN_SALT_BUCKETS = 16
_MAX_SALT_BUCKETS_PER_TASK = 4


def get_task_count(spark: SparkSession) -> int:
    """Return the parallelism for work whose cost Spark can't estimate from input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count for a key to be considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the JSON-serialized size of ``df`` is within the broadcast limit."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= max_bytes


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot values of the ``keys`` columns, grouped by salt bucket count."""

    keys: list[str]
    hashes_by_shares: dict[int, list[int]] = field(default_factory=dict)
    paired: bool = False

    @classmethod
    def of(cls, df: DataFrame, keys: list[str], paired: bool = False) -> "HotKeys":
        """Detect hot keys in a sample of ``df`` and assign salt buckets according to their cost.

        Cost is the key's row count, or its square if ``paired`` (rows are joined to each other).
        """
        spark = df.sparkSession
        exponent = 2 if paired else 1
        row_threshold = get_hot_key_threshold(spark) ** (1 / exponent)
        sample_threshold = min(row_threshold, _SAMPLED_ROWS_PER_HOT_KEY)
        hot_key_counts = (
            df.selectExpr(f"{_key_hash_sql(keys)} AS hash")
            .sample(sample_threshold / row_threshold, seed=0)
            .groupBy("hash")
            .count()
            .filter(F.col("count") >= sample_threshold)
            .orderBy(F.desc("count"))
            .take(_MAX_HOT_KEYS)
        )
        max_buckets = _MAX_SALT_BUCKETS_PER_TASK * get_task_count(spark)
        hashes_by_buckets = defaultdict(list)
        for key_hash, count in hot_key_counts:
            doublings = math.floor(exponent * math.log2(count / sample_threshold))
            hashes_by_buckets[
                min(max(_MIN_SALT_BUCKETS, 2 << doublings), max_buckets)
            ].append(key_hash)
        return cls(keys, dict(hashes_by_buckets), paired)

    def join(
        self, left_df: DataFrame, right_df: DataFrame, deal_by: str, how: str = "inner"
    ) -> DataFrame:
        """Perform a salted inner, left, semi or anti join. ``right_df`` can be of any size.

        Hot-key rows in ``left_df`` are salted by a hash of ``deal_by``, and those in ``right_df``
        are replicated to every salt bucket.
        """
        if not self.hashes_by_shares:
            return left_df.join(right_df, self.keys, how)
        salted_keys = [*self.keys, "salt"]
        salted_df = left_df.withColumn(
            "salt", F.pmod(F.xxhash64(deal_by), self._shares())
        )
        replicated_df = right_df.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), self._shares() - 1))
        )
        if self.paired:
            # Repartition explicitly, or Spark would coalesce the buckets because they are small.
            salted_df = salted_df.repartition(
                get_task_count(left_df.sparkSession), *salted_keys
            )
        return salted_df.join(replicated_df, salted_keys, how).drop("salt")

    def with_slices(self, df: DataFrame, order_by: list[str]) -> DataFrame:
        """Add a ``slice`` column that range-partitions each hot key into similarly sized slices.

        Slice IDs increase with ``order_by``; other keys get ``UNSLICED``. The number of slices is
        at most the number of hot keys plus the number of tasks.
        """
        unsliced_df = df.withColumn("slice", F.lit(UNSLICED))
        if not self.hashes_by_shares:
            return unsliced_df
        is_hot = self._shares() > 1
        num_tasks = get_task_count(df.sparkSession)
        partitioned_df = df.filter(is_hot).repartitionByRange(
            num_tasks, *self.keys, *order_by
        )
        # Range bounds are resampled on every evaluation, so materialize to keep slice IDs stable.
        sliced_df = materialize(
            partitioned_df.withColumn("slice", F.spark_partition_id())
        )
        return unsliced_df.filter(~is_hot).unionByName(sliced_df)

    def fill_forward(
        self, df: DataFrame, order_by: list[str], column: str
    ) -> DataFrame:
        """Forward-fill nulls in ``column`` within each key, ordered by ``order_by``."""
        last_non_null = F.max_by(
            column, F.when(F.col(column).isNotNull(), F.struct(*order_by))
        )
        running_df = self._scan(
            df, order_by, column, lambda name: F.last(name, True), last_non_null
        )
        return running_df.withColumn(column, F.coalesce("within", "before")).select(
            *df.columns
        )

    def with_row_numbers(
        self, df: DataFrame, order_by: list[str], output_col: str
    ) -> DataFrame:
        """Add a 1-based row number within each key, ordered by ``order_by``."""
        running_df = self._scan(
            df.withColumn(output_col, F.lit(1)),
            order_by,
            output_col,
            F.sum,
            F.count("*"),
        )
        row_number = F.col("within") + F.coalesce("before", F.lit(0))
        return running_df.select(*df.columns, row_number.alias(output_col))

    def _scan(
        self,
        df: DataFrame,
        order_by: list[str],
        column: str,
        running_agg: Callable[[str], Column],
        slice_agg: Column,
    ) -> DataFrame:
        """Compute a running aggregate ``within`` each row's slice and over slices ``before`` it.

        The two parts are joined by key, so keys must not be null.
        """
        sliced_df = self.with_slices(df, order_by)
        slice_key = [*self.keys, "slice"]
        frame_start = Window.unboundedPreceding
        current_row = Window.currentRow
        prior_slices_window = (
            Window.partitionBy(*self.keys).orderBy("slice").rowsBetween(frame_start, -1)
        )
        running_window = (
            Window.partitionBy(*slice_key)
            .orderBy(*order_by)
            .rowsBetween(frame_start, current_row)
        )
        slice_prefixes_df = (
            sliced_df.filter(F.col("slice") != UNSLICED)
            .groupBy(*slice_key)
            .agg(slice_agg.alias("before"))
            .withColumn("before", running_agg("before").over(prior_slices_window))
        )
        running_df = sliced_df.withColumn(
            "within", running_agg(column).over(running_window)
        )
        if not self.hashes_by_shares:
            return running_df.withColumn("before", F.lit(None))
        return running_df.join(slice_prefixes_df, slice_key, "left")

    def _shares(self) -> Column:
        """Return the salt bucket count for each row's key, or 1 if the key is not hot.

        Built as SQL because passing thousands of literals to the JVM individually is slow.
        """
        key_hash = _key_hash_sql(self.keys)
        cases = [
            f"WHEN {key_hash} IN ({', '.join(f'{value}L' for value in hashes)}) THEN {num_buckets}L"
            for num_buckets, hashes in self.hashes_by_shares.items()
        ]
        return F.expr(f"CASE {' '.join(cases)} ELSE 1L END")


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    deal_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join, salting the hot keys of ``left_df``, which is read twice and should be cheap."""
    return HotKeys.of(left_df, keys).join(left_df, right_df, deal_by, how)


def broadcast_or_salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    deal_by: str,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``right_df`` is small enough, otherwise a salted join.

    ``right_df`` is read twice and should be cheap to compute.
    """
    if fits_broadcast(right_df):
        return left_df.join(F.broadcast(right_df), keys, how)
    return salted_join(left_df, right_df, keys, deal_by, how)


def make_reusable_join(
    left_df: DataFrame,
    example_df: DataFrame,
    key: str,
    deal_by: str,
    gather: bool = False,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins ``left_df`` on ``key`` to any table the size of ``example_df``.

    The table is broadcast if it is small enough; ``gather`` then repartitions ``left_df`` by
    ``deal_by`` first, so grouping the result by it needs no shuffle. Otherwise the join is salted.
    """
    if fits_broadcast(example_df):
        partitioned_df = left_df.repartition(deal_by) if gather else left_df
        return lambda right_df: partitioned_df.join(F.broadcast(right_df), key)
    hot_keys = HotKeys.of(left_df, [key])
    return lambda right_df: hot_keys.join(left_df, right_df, deal_by)


def _key_hash_sql(keys: list[str]) -> str:
    """Return SQL that hashes keys as strings, so join sides with different integer types match."""
    return "xxhash64(" + ", ".join(f"string(`{name}`)" for name in keys) + ")"
