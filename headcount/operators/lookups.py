"""The five lookups over the serving tables, for a single key or a batch of requests.

Text keys match exactly. IDs are compared as integers, so ``08`` matches 8. An unknown key or a
non-numeric ID matches nothing and does not raise an error.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headcount.functions.clock import hour_start
from headcount.functions.fields import numeric_id
from headcount.operators import serving
from headcount.operators.records import (
    LOG_ERA,
    arrival,
    initial_arrival,
    filter_not_null,
    filter_valid_events,
)
from headcount.operators.reports import REPORTS, window_labels
from headcount.operators.skew import HotKeys, salted_join
from headcount.sources.scratch import materialize

REPLAY_DETAIL_COLUMNS = ["event_name", "time", "group_name", "group_city"]


@dataclass(frozen=True)
class Lookup:
    """A lookup service route and its serving table, which is queried by its first key column."""

    route: str
    table: serving.ServingTable
    numeric: bool = False

    @property
    def key(self) -> str:
        return self.table.keys[0]

    def key_of(self, argument: Column) -> Column:
        """Convert a request argument to a lookup key, or null if it is invalid."""
        return numeric_id(argument) if self.numeric else argument

    def one(self, df: DataFrame, argument: str | int) -> DataFrame:
        """Return the rows for one key. The filter is pushed down to files sorted by that key."""
        matches_key = F.col(self.key) == self.key_of(F.lit(str(argument)))
        return df.filter(matches_key).select(*self.table.columns)

    def asked(self, requests: DataFrame, *columns: str) -> DataFrame:
        """Select ``request_id``, the key and ``columns`` for this route, keeping duplicates."""
        key = self.key_of(F.col("argument")).alias(self.key)
        return requests.filter(F.col("route") == self.route).select(
            "request_id", key, *columns
        )

    def demand(self, requests: DataFrame) -> DataFrame:
        """Count the distinct ``requests`` for each requested key."""
        valid_requests = filter_not_null(self.asked(requests), self.key)
        return valid_requests.groupBy(self.key).agg(
            F.count_distinct("request_id").alias("requests")
        )

    def all_requested(self, df: DataFrame, requests: DataFrame) -> DataFrame:
        """Return each requested key's stored rows once, with the key's ``requests`` count."""
        return salted_join(
            df, self.demand(requests), [self.key], deal_by=self.table.keys[-1]
        )


# Keyed routes, named as they appear in requests. Route q1 is served by ``countries``.
CITIES_OF_COUNTRY = Lookup("q2", serving.CITIES)
EVENT_BY_ID = Lookup("q3", serving.EVENTS_BY_ID, numeric=True)
GROUPS_OF_CITY = Lookup("q4", serving.GROUPS_BY_CITY)
EVENTS_OF_GROUP = Lookup("q5", serving.EVENTS_BY_GROUP, numeric=True)
KEYED_LOOKUPS = (CITIES_OF_COUNTRY, EVENT_BY_ID, GROUPS_OF_CITY, EVENTS_OF_GROUP)


def countries(cities: DataFrame) -> DataFrame:
    """Return the distinct countries that have a known city."""
    return cities.select("group_country").distinct()


def resolve_event_requests(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Join event requests to stored details. ``status`` is found, not_found or bad_request."""
    found = events.withColumn("status", F.lit("found"))
    joined = _left_join_requests(EVENT_BY_ID.asked(requests), found, ["event_id"])
    unmatched_status = F.when(F.col("event_id").isNull(), "bad_request").otherwise(
        "not_found"
    )
    status = F.coalesce("status", unmatched_status).alias("status")
    return joined.select("request_id", status, *serving.EVENTS_BY_ID.columns)


def replay_event_requests(
    requests: DataFrame, stored: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the response to each event request as of its request time, with its ``source``.

    This as-of join unions stored rows, later writes and requests into one timeline per event and
    forward-fills the latest response, so a request never matches more than one write.
    """

    def build_response(source: str) -> Column:
        return F.struct(F.lit(source).alias("source"), *REPLAY_DETAIL_COLUMNS).alias(
            "answer"
        )

    # Use the maximum partition and offset so a request sees messages with the same timestamp.
    request_arrival = arrival(LOG_ERA, F.col("requested_at"), 2**31 - 1, 2**63 - 1)
    event_requests = filter_not_null(
        EVENT_BY_ID.asked(requests, "requested_at"), "event_id"
    ).distinct()
    timeline = materialize(
        stored.select(
            "event_id", initial_arrival().alias("arrival"), build_response("stored")
        )
        .unionByName(
            filter_valid_events(records).select(
                "event_id", "arrival", build_response("log")
            )
        )
        .unionByName(
            event_requests.select(
                "event_id", request_arrival.alias("arrival"), "request_id"
            ),
            True,
        )
    )
    hot_keys = HotKeys.of(timeline, ["event_id"])
    filled = hot_keys.fill_forward(timeline, ["arrival", "request_id"], "answer")
    return filter_not_null(filled, "request_id").select(
        "request_id",
        "event_id",
        F.coalesce("answer.source", F.lit("none")).alias("source"),
        *(f"answer.{name}" for name in REPLAY_DETAIL_COLUMNS),
    )


def resolve_report_requests(requests: DataFrame, report_sizes: DataFrame) -> DataFrame:
    """Join each report request to the labels and size of the stored report for its date and hour.

    ``status`` is ok, missing (that hour has no report) or wrong_question.
    """
    is_valid_question = F.col("argument").isin(
        [str(report.question) for report in REPORTS]
    )
    report_requests = requests.filter(F.col("route") == "report").select(
        "request_id",
        hour_start(F.unix_millis("requested_at")).alias("run_ms"),
        F.when(is_valid_question, F.col("argument").try_cast("int")).alias("question"),
    )
    summaries = report_sizes.select("*", *window_labels())
    status = (
        F.when(F.col("question").isNull(), "wrong_question")
        .when(F.col("entries").isNull(), "missing")
        .otherwise("ok")
    )
    return _left_join_requests(
        report_requests, summaries, ["question", "run_ms"]
    ).select(
        "request_id",
        "run_ms",
        status.alias("status"),
        "time_start",
        "time_end",
        "entries",
    )


def _left_join_requests(
    requests: DataFrame, responses: DataFrame, keys: list[str]
) -> DataFrame:
    """Deduplicate requests and left join them to their responses, salting hot keys."""
    return HotKeys.of(requests, keys).join(
        requests.distinct(), responses, "request_id", "left"
    )
