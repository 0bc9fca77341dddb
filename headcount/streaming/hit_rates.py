"""Hit rates of client lookups against the serving tables."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.functions.clock import hour_start
from headcount.operators.lookups import KEYED_LOOKUPS
from headcount.operators.serving import ServingTable
from headcount.streaming.runner import KeyCheckedResult

_OUTCOMES = ["hits", "misses", "bad_requests"]


class LookupHitRates(KeyCheckedResult):
    """Count hits, misses and bad requests per route and hour from a request stream.

    Every request ID stays in the state store, so duplicates are dropped however late they arrive.
    """

    schema = "route string, hour_ms bigint, " + ", ".join(
        f"{name} bigint" for name in _OUTCOMES
    )
    keys = ["route", "hour_ms"]

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        read_table: Callable[[ServingTable], DataFrame],
    ):
        route_key_dfs = [
            read_table(lookup.table).select(
                F.lit(lookup.route).alias("route"),
                F.col(lookup.key).cast("string").alias("key"),
            )
            for lookup in KEYED_LOOKUPS
        ]
        super().__init__(
            spark, destination, reduce(DataFrame.unionByName, route_key_dfs)
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        route = F.col("route")
        argument = F.col("argument")
        key_cols = [
            F.when(route == lookup.route, lookup.key_of(argument).cast("string"))
            for lookup in KEYED_LOOKUPS
        ]
        hour = hour_start(F.unix_millis("requested_at"))
        return (
            stream_df.filter(route.isin([lookup.route for lookup in KEYED_LOOKUPS]))
            .select(
                "request_id",
                route,
                hour.alias("hour_ms"),
                F.coalesce(*key_cols).alias("key"),
            )
            .dropDuplicates(["request_id"])
        )

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        is_known = F.col("known")
        is_invalid = F.col("key").isNull()
        outcome_cols = {
            name: F.when(condition, F.col("count")).otherwise(0)
            for name, condition in zip(
                _OUTCOMES, (is_known, ~is_known & ~is_invalid, is_invalid)
            )
        }
        request_counts_df = batch_df.groupBy(*self.keys, "key").count()
        return self.mark_known(request_counts_df).withColumns(outcome_cols)

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in _OUTCOMES)
        )
