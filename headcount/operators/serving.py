"""Definitions and upsert logic for the four keyed serving tables used by the lookups.

A write replaces the entire row for its key, including nulls, and the last write wins. Arrival is
a property of the message, so writes are idempotent and can be applied in any order.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headcount.functions.fields import topic_list
from headcount.operators.records import (
    ARRIVAL_TYPE,
    initial_arrival,
    filter_not_null,
    get_latest_by_key,
    filter_valid_events,
)
from headcount.sources.tables import SCHEMAS

EVENT_DETAIL_COLUMNS = [
    "event_name",
    "time",
    "group_name",
    "group_country",
    "group_city",
    "group_topics",
]


@dataclass(frozen=True)
class ServingTable:
    """A keyed serving table. The first key column is the lookup key."""

    name: str
    stored_as: str
    keys: list[str]
    values: list[str]

    @property
    def columns(self) -> list[str]:
        return [*self.keys, *self.values]

    @property
    def fields(self) -> list[str]:
        """The record fields required by ``writes``. An event is only stored if it has a group."""
        return sorted(
            {*self.columns, *(["group_id"] if "event_id" in self.keys else [])}
        )

    @property
    def write_schema(self) -> str:
        """The output schema of ``writes``. Key-only tables don't need ``arrival``."""
        return SCHEMAS[self.stored_as] + (
            f", arrival {ARRIVAL_TYPE}" if self.values else ""
        )

    def writes(self, records: DataFrame) -> DataFrame:
        """Convert records to writes for this table, dropping those with an incomplete key."""
        if "event_id" in self.keys:
            topics = topic_list(F.col("group_topics"))
            records = filter_valid_events(records).withColumn("group_topics", topics)
        return self._as_writes(filter_not_null(records, *self.keys))

    def stored_writes(self, stored: DataFrame) -> DataFrame:
        """Convert rows stored by previous runs to writes that any message supersedes."""
        return self._as_writes(stored.withColumn("arrival", initial_arrival()))

    def merge(self, writes: DataFrame, *aggregates: Column) -> DataFrame:
        """Return the latest write per key, with any ``aggregates`` over all of the key's writes."""
        if self.values:
            return get_latest_by_key(
                writes, self.keys, [*self.values, "arrival"], *aggregates
            )
        return (
            writes.groupBy(*self.keys).agg(*aggregates)
            if aggregates
            else writes.distinct()
        )

    def build(self, records: DataFrame) -> DataFrame:
        """Build the table from ``records`` alone."""
        return self.merge(self.writes(records)).select(*self.columns)

    def upsert(self, stored: DataFrame, records: DataFrame) -> DataFrame:
        """Upsert ``records`` into ``stored``. ``outcome`` is kept, replaced or inserted."""
        existing = self.stored_writes(stored).withColumn("old", F.lit(True))
        incoming = self.writes(records).withColumn("old", F.lit(False))
        outcome = (
            F.when(F.bool_and("old"), "kept")
            .when(F.bool_or("old"), "replaced")
            .otherwise("inserted")
        )
        merged = self.merge(existing.unionByName(incoming), outcome.alias("outcome"))
        return merged.select(*self.columns, "outcome")

    def _as_writes(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns, *(["arrival"] if self.values else []))


CITIES = ServingTable("cities", "stored_cities", ["group_country", "group_city"], [])
GROUPS_BY_CITY = ServingTable(
    "groups_by_city", "stored_city_groups", ["group_city", "group_id"], ["group_name"]
)
EVENTS_BY_ID = ServingTable(
    "events_by_id", "stored_events", ["event_id"], EVENT_DETAIL_COLUMNS
)
EVENTS_BY_GROUP = ServingTable(
    "events_by_group",
    "stored_group_events",
    ["group_id", "event_id"],
    EVENT_DETAIL_COLUMNS,
)
SERVING_TABLES = (CITIES, GROUPS_BY_CITY, EVENTS_BY_ID, EVENTS_BY_GROUP)
