"""Predict a message's country from its group's city, state and name.

The model is a decision list (Yarowsky, "Decision lists for lexical ambiguity resolution", 1994).
Each feature seen in training maps to its most frequent country with a confidence score, and the
highest-confidence matching rule is applied. The model is a DataFrame, so it can be of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headcount.operators.records import filter_not_null
from headcount.operators.skew import HotKeys, salted_join

FIELDS = ["group_city", "group_state", "group_name"]
FEATURE_SETS = [
    ["group_city"],
    ["group_state"],
    ["group_name"],
    ["group_city", "group_state"],
    ["group_city", "group_name"],
    [],
]


def learn_rules(records: DataFrame) -> DataFrame:
    """Learn the most frequent ``country`` and its ``confidence`` for each feature key (``clue``).

    Smoothing lowers the confidence of rare features. The empty feature set matches every message,
    so there is always a fallback rule.
    """
    votes = F.col("votes")
    return (
        filter_not_null(records, "group_country")
        .groupBy(*FIELDS, "group_country")
        .count()
        .withColumn("clue", _explode_feature_keys())
        .groupBy("clue", "group_country")
        .agg(F.sum("count").alias("votes"))
        .groupBy("clue")
        .agg(
            F.min_by("group_country", F.struct(-votes, "group_country")).alias(
                "country"
            ),
            (F.max(votes) / (F.sum(votes) + 1)).alias("confidence"),
        )
    )


def predict_country(archive_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return deduplicated messages with their actual ``group_country`` and ``predicted_country``.

    Messages repeat their group's fields, so each distinct combination is scored only once.
    """
    keyed_df = archive_df.withColumn("profile", _fingerprint(FIELDS))
    features = (
        keyed_df.select("profile", *FIELDS)
        .distinct()
        .select("profile", _explode_feature_keys().alias("clue"))
    )
    best_country = F.min_by("country", F.struct(-F.col("confidence"), "country"))
    predictions = (
        salted_join(features, rules, ["clue"], deal_by="profile")
        .groupBy("profile")
        .agg(best_country.alias("predicted_country"))
    )
    messages = keyed_df.select("msg_id", "group_country", "profile").distinct()
    return (
        HotKeys.of(keyed_df, ["profile"])
        .join(messages, predictions, "msg_id", "left")
        .drop("profile")
    )


def _explode_feature_keys() -> Column:
    return F.explode(F.array(*map(_fingerprint, FEATURE_SETS)))


def _fingerprint(fields: list[str]) -> Column:
    """Hash ``fields``. xxhash64 skips nulls, so each value follows its name to avoid collisions."""
    hash_inputs = [part for name in fields for part in (F.lit(name), F.col(name))]
    return F.xxhash64(F.lit(len(fields)), *hash_inputs)
