"""Conversions of individual record fields: string ids and topic arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def numeric_id(text: Column) -> Column:
    """Cast a string id to a long, or return null if it isn't numeric.

    Numeric means an optional sign and ASCII digits that fit in 64 bits, ignoring surrounding
    ASCII whitespace: `` 007 `` is 7, while ``7.0``, ``1e3`` and ``abc`` are null.
    """
    return F.when(text.rlike(r"\A\s*[+-]?[0-9]+\s*\z"), text.try_cast("long"))


def topic_list(names: Column) -> Column:
    """Normalize topic names for the serving tables: a null array becomes an empty one."""
    return F.coalesce(names, F.array().cast("array<string>"))


def topic_set(names: Column) -> Column:
    """Return the distinct non-null names, in order of first appearance."""
    return F.array_except(names, F.array(F.lit(None).cast("string")))


def joined_topics(names: Column) -> Column:
    """Join the non-null names in order with ``|``; return an empty string if there are none."""
    return F.concat_ws("|", names)
