"""Build the lookup service's compact JSON responses, for a single request or in bulk."""

import re
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headcount.functions.json_text import compact_json, string_literal
from headcount.operators import lookups
from headcount.operators.serving import CITIES
from headcount.operators.skew import salted_join
from headcount.sources.scratch import materialize

# Reads a serving table, optionally filtered by a lookup key.
Reader = Callable[..., DataFrame]

COUNTRIES_ROUTE = "q1"

# The fields of each route's entries, in response order.
_EVENT_FIELDS = (
    "event_id event_name time group_topics group_name group_country group_city".split()
)
_ENTRY_FIELDS = {
    "q1": ["group_country"],
    "q2": ["group_city"],
    "q3": _EVENT_FIELDS,
    "q4": ["group_city", "group_name", "group_id"],
    "q5": [*_EVENT_FIELDS, "group_id"],
}
_LOOKUPS_BY_ROUTE = {lookup.route: lookup for lookup in lookups.KEYED_LOOKUPS}


def get_response_rows(
    read_table: Reader, route: str, argument: str | None = None
) -> DataFrame:
    """Return the stored rows matching a request. An invalid or unknown key matches no rows."""
    if route == COUNTRIES_ROUTE:
        return lookups.countries(read_table(CITIES))
    lookup = _LOOKUPS_BY_ROUTE[route]
    key = (
        _parse_numeric_id(argument)
        if lookup.numeric and argument is not None
        else argument
    )
    df = (
        read_table(lookup.table).limit(0)
        if key is None
        else read_table(lookup.table, key)
    )
    return df.select(*lookup.table.columns)


def stream_response(
    read_table: Reader, route: str, argument: str | None = None
) -> Iterator[str]:
    """Yield a request's JSON array response in chunks; ``[]`` for an invalid or unknown key."""
    entries = get_response_rows(read_table, route, argument).select(_entry_json(route))
    yield "["
    for index, (entry,) in enumerate(entries.toLocalIterator()):
        yield f",{entry}" if index else entry
    yield "]"


def build_responses(read_table: Reader, requests: DataFrame) -> DataFrame:
    """Return one row per ``route``, ``argument`` and response ``entry``, with a ``requests`` count.

    ``status`` is found, or else not_found or bad_request on a single row with a null entry.
    """
    join_keys = ["route", "key"]
    request_key = F.when(F.col("route") == COUNTRIES_ROUTE, "")
    countries = get_response_rows(read_table, COUNTRIES_ROUTE)
    entry_dfs = [
        countries.select(
            F.lit(COUNTRIES_ROUTE), F.lit(""), _entry_json(COUNTRIES_ROUTE)
        )
    ]
    for route, lookup in _LOOKUPS_BY_ROUTE.items():
        key = F.col(lookup.key).cast("string")
        entry_dfs.append(
            read_table(lookup.table).select(F.lit(route), key, _entry_json(route))
        )
        argument_key = lookup.key_of(F.col("argument")).cast("string")
        request_key = request_key.when(F.col("route") == route, argument_key)
    entries = reduce(DataFrame.union, entry_dfs).toDF(*join_keys, "entry")
    request_counts = materialize(
        requests.filter(F.col("route").isin(*_ENTRY_FIELDS))
        .groupBy("route", "argument")
        .agg(F.count_distinct("request_id").alias("requests"))
        .withColumn("key", request_key)
    )
    matched = salted_join(entries, request_counts, join_keys, deal_by="entry")
    unmatched = salted_join(
        request_counts,
        entries.select(*join_keys).distinct(),
        join_keys,
        "argument",
        "anti",
    )
    status = F.when(F.col("key").isNull(), "bad_request").otherwise("not_found")
    return (
        matched.withColumn("status", F.lit("found"))
        .unionByName(unmatched.withColumn("status", status), allowMissingColumns=True)
        .select("route", "argument", "requests", "status", "entry")
    )


def _entry_json(route: str) -> Column:
    fields = _ENTRY_FIELDS[route]
    return (
        string_literal(F.col(*fields))
        if len(fields) == 1
        else compact_json(F.struct(*fields))
    )


def _parse_numeric_id(text: str) -> int | None:
    """Parse ``text`` the same way as ``numeric_id``, without running a Spark job."""
    match = re.fullmatch(r"\s*([+-]?)0*([0-9]{1,19})\s*", text, re.ASCII)
    number = int(match[1] + match[2]) if match else None
    return number if number is not None and -(2**63) <= number < 2**63 else None
