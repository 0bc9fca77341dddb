"""Filter a corpus by a materialized id table, which is usually, but not always, much smaller."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount.operators.skew import broadcast_or_salted_join


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``ids`` on ``doc_id``, preserving all document columns."""
    return _join_on_doc_id(documents, ids, "anti")


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join ``documents`` with ``ids`` on ``doc_id``, preserving all document columns."""
    return _join_on_doc_id(documents, ids, "semi")


def _join_on_doc_id(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    wrapped = documents.select("doc_id", F.struct("*").alias("row"))
    wrapped = wrapped.withColumn("text", F.col("row.text"))
    return broadcast_or_salted_join(
        wrapped, ids.select("doc_id"), ["doc_id"], "text", how
    ).select("row.*")
