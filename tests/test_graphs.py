"""Tests comparing the graph and similarity operators with brute-force results."""

import itertools
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from headcount.operators import families, graphs, records, similarity, topics
from headcount.plans.topics import topic_family_report, topic_ranking
from tests.builders import make_archive_df, to_multiset, collect_multiset


def make_topic_sets_df(spark, topic_sets):
    return spark.createDataFrame(
        list(enumerate(topic_sets)), "group_id long, topics array<string>"
    )


def to_clusters(pairs) -> set[frozenset]:
    members_by_label = defaultdict(set)
    for member, label in pairs:
        members_by_label[label].add(member)
    return set(map(frozenset, members_by_label.values()))


def test_connected_components_of_long_chain_star_and_cycle(spark, as_if_large):
    chain = range(5000)
    star = range(-400, -1)
    cycle = [2**63 - 1, -(2**63), 7000]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], node) for node in star),
        *itertools.permutations(cycle, 2),
        (9000, 9000),
    ]
    component_rows = graphs.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert to_clusters(component_rows) == {
        frozenset(chain),
        frozenset(star),
        frozenset(cycle),
    }
    assert len(component_rows) == len(chain) + len(star) + len(cycle)


def test_scores_propagate_from_origin_group_and_sum_to_one(spark):
    topic_sets = [["a", "b"], ["b", "c"], ["c"], ["island"], [None]]
    archive_df = make_archive_df(
        spark,
        [{"group_id": n, "group_topics": names} for n, names in enumerate(topic_sets)],
    )
    related_df = graphs.rank_related_groups(
        records.archive_to_records(archive_df), origin_id=2, steps=2, damping=0.5
    )
    scores = {row.group_id: row.score for row in related_df.collect()}
    assert scores == {0: 1 / 32, 1: 1 / 4, 2: 23 / 32, 3: 0.0}


def test_cooccurrences_include_all_pairs_of_long_topic_lists(spark):
    topic_sets = [
        [f"t{n:03}" for n in range(size)] for size in (200, 129, 65, 64, 2, 1)
    ]
    expected = Counter(
        pair for names in topic_sets for pair in itertools.combinations(names, 2)
    )
    result_df = topics.count_cooccurrences(
        make_topic_sets_df(spark, [names[::-1] for names in topic_sets])
    )
    assert collect_multiset(result_df) == to_multiset(
        *((*pair, count) for pair, count in expected.items())
    )


@pytest.mark.parametrize("large", [False, True])
def test_family_detection_recovers_planted_communities(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(2)
    communities = [
        [f"{theme} {n}" for n in range(12)]
        for theme in ("music", "sport", "food", "code")
    ]
    all_topics = list(itertools.chain(*communities))
    topic_sets = [
        {*rng.sample(rng.choice(communities), 5), rng.choice(all_topics)}
        for _ in range(400)
    ]
    topic_sets += [{"alone"}, {"", "twin"}]

    family_rows = families.detect_topic_families(
        make_topic_sets_df(spark, map(sorted, topic_sets))
    ).collect()
    expected = [*communities, ["alone"], ["", "twin"]]
    assert to_clusters(row[:2] for row in family_rows) == set(map(frozenset, expected))
    group_counts = Counter(itertools.chain(*topic_sets))
    for row in family_rows:
        family = next(members for members in expected if row.topic in members)
        assert row.family == min(
            family, key=lambda topic: (-group_counts[topic], topic)
        )
        assert (row.topic_groups, row.family_topics) == (
            group_counts[row.topic],
            len(family),
        )


def test_no_single_topic_move_improves_modularity(spark):
    rng = random.Random(4)
    topic_sets = [
        {f"t{int(rng.gauss(n % 50, 4))}" for _ in range(n % 6 + 1)} for n in range(150)
    ]
    family_rows = families.detect_topic_families(
        make_topic_sets_df(spark, map(sorted, topic_sets))
    ).collect()
    family_by_topic = {row.topic: row.family for row in family_rows}

    weights_to_family = Counter()
    strengths = Counter()
    family_strengths = Counter()
    for names in topic_sets:
        for topic, neighbor in itertools.permutations(names, 2):
            weights_to_family[topic, family_by_topic[neighbor]] += Fraction(
                1, len(names) - 1
            )
            strengths[topic] += Fraction(1, len(names) - 1)
            family_strengths[family_by_topic[topic]] += Fraction(1, len(names) - 1)

    def modularity_gain(topic: str, family: str) -> Fraction:
        strength_without_topic = family_strengths[family] - strengths[topic] * (
            family == family_by_topic[topic]
        )
        return (
            weights_to_family[topic, family]
            - strengths[topic] * strength_without_topic / strengths.total()
        )

    assert len(family_strengths) > 2
    for topic, family in family_by_topic.items():
        assert modularity_gain(topic, family) >= max(
            modularity_gain(topic, candidate) for candidate in family_strengths
        )


def test_family_shares_aggregate_topics_and_keep_unmapped_ones(spark):
    families_df = spark.createDataFrame(
        [("a", "b"), ("b", "b"), ("c", "c")], ["topic", "family"]
    )
    topic_lists = [["a", "a", "b", None], ["b", "new"], None]
    rows = [{"group_topics": names} for names in topic_lists] + [
        {"group_country": None}
    ]
    result_df = topics.compute_family_shares(
        records.archive_to_records(make_archive_df(spark, rows)), families_df
    )
    assert collect_multiset(result_df) == to_multiset(
        ("us", "b", 4, 2, "a"), ("us", "new", 1, 1, "new")
    )


def test_family_report_preserves_occurrence_totals(spark, awkward_tables):
    family_totals_df, topic_totals_df = (
        query(spark, awkward_tables).groupBy("group_country").sum("occurrences")
        for query in (topic_family_report, topic_ranking)
    )
    assert collect_multiset(family_totals_df) == collect_multiset(topic_totals_df)


@pytest.mark.parametrize(("threshold", "min_topics"), [(0.8, 5), (0.5, 3), (1.0, 2)])
def test_similar_groups_match_brute_force_jaccard(spark, threshold, min_topics):
    rng = random.Random(3)
    topic_names = [f"t{n}" for n in range(90)]
    base_sets = [rng.sample(topic_names, size) for size in (4, 5, 8, 9, 10, 20, 45)]

    def make_variant(base: list[str], num_extra: int) -> set[str]:
        return {
            *base[rng.randrange(len(base) // 4 + 1) :],
            *rng.sample(topic_names, num_extra),
        }

    extra_counts = [0, 0, 0, 1, 1, 2, 5] * 5
    groups = [
        (rng.choice("AB"), make_variant(base, num_extra))
        for base in base_sets
        for num_extra in extra_counts
    ]
    all_pairs = itertools.combinations(enumerate(groups), 2)
    overrides = [
        {
            "group_id": group_id,
            "group_city": city,
            "group_topics": [*sorted(group_topics), None],
        }
        for group_id, (city, group_topics) in enumerate(groups)
    ]
    expected = [
        (id_a, id_b, "us", city_a, len(topics_a & topics_b) / len(topics_a | topics_b))
        for (id_a, (city_a, topics_a)), (id_b, (city_b, topics_b)) in all_pairs
        if city_a == city_b
        and min(len(topics_a), len(topics_b)) >= min_topics
        and len(topics_a & topics_b) / len(topics_a | topics_b) >= threshold
    ]
    records_df = records.archive_to_records(make_archive_df(spark, overrides))
    assert collect_multiset(
        similarity.find_similar_groups(records_df, threshold, min_topics)
    ) == to_multiset(*expected)
    assert len(expected) > 100


def test_long_topic_lists_match_with_bounded_signature_count(spark):
    topic_lists = [[f"t{n}" for n in range(start, start + 1000)] for start in (0, 100)]
    overrides = [
        {"group_id": n, "group_topics": names} for n, names in enumerate(topic_lists)
    ]
    records_df = records.archive_to_records(make_archive_df(spark, overrides))
    (pair,) = similarity.find_similar_groups(records_df).collect()
    assert math.isclose(pair.similarity, 900 / 1100)
    topic_sets_df = records_df.withColumnsRenamed(
        {"group_id": "set_id", "group_topics": "topics"}
    )
    signatures_df = similarity.build_signatures(topic_sets_df, Fraction(4, 5))
    assert (signatures_df.columns, signatures_df.count()) == (
        ["set_id", "size", "signature"],
        2 * 201,
    )


def test_rejects_threshold_too_low_for_candidate_filter():
    with pytest.raises(ValueError, match="two shared topics"):
        similarity.find_similar_groups(None, threshold=0.2, min_topics=5)
