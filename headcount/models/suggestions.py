"""Suggest additional topics for each group using association rules between topics.

A rule A -> B is scored by its confidence: the fraction of groups listing A that also list B.
Each candidate takes its highest score across the group's topics. Popularity breaks ties and is
the fallback when there are too few rules.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from headcount.operators.skew import HotKeys, make_reusable_join
from headcount.operators.topics import (
    count_groups_per_topic,
    count_cooccurrences,
    with_group_counts,
)
from headcount.sources.scratch import materialize

# Added to each topic's group count so that low-support rules don't get full confidence.
_SCORE_SMOOTHING = 3
_RULES_PER_PAGE = 16


def hold_out_last_topic(topic_sets: DataFrame, min_topics: int = 3) -> DataFrame:
    """Move the last topic of each large enough set to ``hidden_topic`` for evaluation."""
    size = F.size("topics")
    has_holdout = size >= min_topics
    return topic_sets.select(
        "group_id",
        F.slice("topics", 1, size - has_holdout.cast("int")).alias("topics"),
        F.when(has_holdout, F.element_at("topics", -1)).alias("hidden_topic"),
    )


def suggest_topics(
    topic_sets: DataFrame, target_groups: DataFrame, count: int = 5
) -> DataFrame:
    """Return ``count`` ranked topics for each of ``target_groups``, learned from ``topic_sets``.

    Other columns of ``target_groups`` are passed through. A group with n topics excludes at most n
    candidates, so its best ones are among the top ``count + n`` rules of each of its topics.
    Pruning the rest gives exactly the same result as using all rules.
    """
    passthrough_cols = [name for name in target_groups.columns if name != "topics"]
    existing_topics = target_groups.select(
        "group_id",
        (F.size("topics") + count).alias("reach"),
        F.explode("topics").alias("topic"),
    )
    return (
        generate_candidates(topic_sets, existing_topics)
        .groupBy("group_id", "topic")
        .agg(F.max("score").alias("score"), F.max("groups").alias("groups"))
        .join(existing_topics, ["group_id", "topic"], "anti")
        .withColumn("suggestion_rank", F.row_number().over(_ranking_window("group_id")))
        .filter(F.col("suggestion_rank") <= count)
        .join(target_groups.select(*passthrough_cols), "group_id")
        .select(*passthrough_cols, "suggestion_rank", "topic")
    )


def generate_candidates(topic_sets: DataFrame, existing_topics: DataFrame) -> DataFrame:
    """Return the top ``reach`` rules per group and ``topic``, plus ``reach`` popular topics.

    Rules with a null antecedent (``given``) represent overall popularity. No row carries a group's
    full topic list.
    """
    antecedents = existing_topics.withColumnRenamed("topic", "given")
    antecedents = antecedents.unionByName(
        antecedents.drop("given").distinct(), allowMissingColumns=True
    )
    rules = materialize(
        _get_top_rules(
            topic_sets, antecedents.groupBy("given").agg(F.max("reach").alias("reach"))
        )
    )
    page_starts = F.explode(F.sequence(F.lit(1), "reach", F.lit(_RULES_PER_PAGE)))
    pages = antecedents.withColumn("first", page_starts).select(
        "group_id", "reach", _page_join_key("given", "first")
    )
    join_rules = make_reusable_join(pages, rules, "page", "group_id", gather=True)
    candidates = join_rules(rules).filter(F.col("position") <= F.col("reach"))
    return candidates.select("group_id", "topic", "groups", "score")


def _get_top_rules(topic_sets: DataFrame, rank_limits: DataFrame) -> DataFrame:
    """Return the top rules per ``given`` topic, up to the largest ``reach`` among its groups."""
    pairs = with_group_counts(count_cooccurrences(topic_sets), topic_sets)

    def build_rule(lhs: str, rhs: str) -> Column:
        score = F.col("weight") / (F.col(f"groups_{lhs}") + _SCORE_SMOOTHING)
        source_cols = {
            "given": f"topic_{lhs}",
            "topic": f"topic_{rhs}",
            "groups": f"groups_{rhs}",
        }
        fields = (F.col(old).alias(new) for new, old in source_cols.items())
        return F.struct(*fields, score.alias("score"))

    popular_topics = count_groups_per_topic(topic_sets).withColumn("score", F.lit(0.0))
    source_key = F.concat_ws(" ", F.lit("from"), "given")
    rules = materialize(
        pairs.select(F.inline(F.array(build_rule("a", "b"), build_rule("b", "a"))))
        .unionByName(popular_topics, allowMissingColumns=True)
        .withColumns(
            {
                "source": source_key,
                "weakness": -F.col("score"),
                "rarity": -F.col("groups"),
            }
        )
    )
    hot_keys = HotKeys.of(rules, ["source"])
    ranked = hot_keys.with_row_numbers(
        rules, ["weakness", "rarity", "topic"], "position"
    )
    return (
        hot_keys.join(
            ranked,
            rank_limits.select(source_key.alias("source"), "reach"),
            deal_by="topic",
        )
        .filter(F.col("position") <= F.col("reach"))
        .select(
            _page_join_key("given", "position"), "position", "topic", "groups", "score"
        )
    )


def _page_join_key(topic_col: str, position_col: str) -> Column:
    """Build the join key for one page of a topic's ranked rules. The topic may be null.

    A few groups with long topic lists need many rules; paging avoids that fan-out for the rest.
    """
    page_number = F.ceil(F.col(position_col) / _RULES_PER_PAGE)
    return F.concat_ws(" of ", page_number.cast("string"), topic_col).alias("page")


def _ranking_window(key: str) -> WindowSpec:
    return Window.partitionBy(key).orderBy(F.desc("score"), F.desc("groups"), "topic")
