"""Test that the models outperform their baselines on held-out data without data leakage."""

import itertools
import math
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from headcount.functions.clock import DAY_MS, HOUR_MS, WEEK_MS, to_ms
from headcount.models import country, forecast, segments, suggestions, turnout
from headcount.operators import records
from headcount.plans import common_sql as sql
from headcount.plans import predictions
from headcount.plans.common import archived
from tests.builders import (
    make_archive_df,
    make_archive_rows,
    to_multiset,
    connect_duckdb,
    to_datetime,
    collect_multiset,
    write_file,
)

WEEK = to_ms("2024-01-05")


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_tables")


def messages(folder: str, columns: str) -> list[tuple]:
    return (
        connect_duckdb(folder)
        .sql(f"WITH {sql.ARCHIVE_RECORDS} SELECT {columns} FROM archived")
        .fetchall()
    )


def read_topic_lists(folder: str) -> dict[int, list[str]]:
    query = f"WITH {sql.GROUP_TOPICS} SELECT group_id, group_topics FROM latest_lists"
    topics_by_group = {
        group_id: [topic for topic in dict.fromkeys(topics) if topic is not None]
        for group_id, topics in connect_duckdb(folder).sql(query).fetchall()
    }
    return {group_id: topics for group_id, topics in topics_by_group.items() if topics}


def test_country_traffic_forecast_beats_baselines(spark, folder, sample_tables):
    hourly_counts = Counter(
        (country_code, mtime // HOUR_MS * HOUR_MS)
        for country_code, mtime in messages(folder, "group_country, mtime")
        if None not in (country_code, mtime)
    )
    train_counts = Counter(
        country_code
        for country_code, hour in hourly_counts.elements()
        if 0 < WEEK - hour <= 4 * WEEK_MS
    )
    results = predictions.country_traffic_forecast(spark, folder).collect()
    assert to_multiset(*(row[:4] for row in results)) == to_multiset(
        *(
            (
                country_code,
                hour,
                hourly_counts[country_code, hour],
                hourly_counts[country_code, hour - WEEK_MS],
            )
            for country_code in train_counts
            for hour in range(WEEK, WEEK + WEEK_MS, HOUR_MS)
        )
    )
    assert all(0 <= row.predicted < math.inf for row in results)
    if folder == sample_tables:
        forecasts = [
            (r.predicted, r.week_before, train_counts[r.group_country] / 672)
            for r in results
        ]
        model_sse, *baseline_sses = (
            math.dist(series, [r.actual for r in results]) ** 2
            for series in zip(*forecasts)
        )
        assert model_sse < 0.7 * min(baseline_sses)


def test_forecast_uses_only_four_week_training_window(spark, awkward_tables):
    full_df = archived(spark, awkward_tables)
    train_df = records.filter_by_mtime(full_df, WEEK - 4 * WEEK_MS, WEEK)
    actual_df, expected_df = (
        forecast.forecast_next_week(df, WEEK).drop("actual")
        for df in (full_df, train_df)
    )
    assert collect_multiset(actual_df) == collect_multiset(expected_df)


def test_forecast_is_robust_to_single_traffic_spike(spark):
    steady_rows = [
        {"mtime": hour} for hour in range(WEEK - 4 * WEEK_MS, WEEK, HOUR_MS)
    ] * 2
    archive_df = make_archive_df(
        spark, steady_rows + [{"mtime": WEEK - 10 * DAY_MS}] * 700
    )
    predicted = [
        row.predicted for row in forecast.forecast_next_week(archive_df, WEEK).collect()
    ]
    assert predicted == pytest.approx([2] * 168, rel=0.2)


def test_turnout_model_beats_baseline(spark, sample_tables):
    arrivals = defaultdict(list)
    for event_id, arrival_ms in messages(
        sample_tables, f"event_id, {sql.epoch_ms('arrived_at')}"
    ):
        arrivals[event_id].append(arrival_ms)
    del arrivals[None]
    counts = {
        event_id: tuple(
            sum(arrival_ms < min(times) + window_ms for arrival_ms in times)
            for window_ms in (DAY_MS, WEEK_MS)
        )
        for event_id, times in arrivals.items()
    }
    test_ids = [
        event_id
        for event_id, times in arrivals.items()
        if WEEK - WEEK_MS <= min(times) < WEEK
    ]
    train_ids = [
        event_id
        for event_id, times in arrivals.items()
        if min(times) < WEEK - 2 * WEEK_MS
    ]

    results = predictions.event_turnout_model(spark, sample_tables).collect()
    assert to_multiset(*(row[:3] for row in results)) == to_multiset(
        *((event_id, *counts[event_id]) for event_id in test_ids)
    )
    assert all(row.first_day <= row.predicted < math.inf for row in results)
    mean_log_turnout = fmean(math.log(counts[event_id][1]) for event_id in train_ids)
    model_error = fmean(
        math.log(row.predicted / row.first_week) ** 2 for row in results
    )
    assert model_error < 0.3 * fmean(
        (mean_log_turnout - math.log(row.first_week)) ** 2 for row in results
    )


@pytest.mark.parametrize("training_events", [0, 1, 30])
def test_turnout_model_uses_only_first_day_features(
    spark, tmp_path, as_if_large, training_events
):
    def make_event_rows(
        event_id: str, first_ms: int, offsets_ms: list[int], **fields
    ) -> list[dict]:
        later_rows = [
            {"arrived_at": to_datetime(first_ms + ms), **fields} for ms in offsets_ms
        ]
        return [
            {"event_id": event_id, **row}
            for row in [{"arrived_at": to_datetime(first_ms)}, *later_rows]
        ]

    rows = make_event_rows("quiet", WEEK - DAY_MS, [])
    rows += make_event_rows(
        "busy", WEEK - DAY_MS, [DAY_MS] * 40 + [WEEK_MS - 1, WEEK_MS], time=2**63 - 1
    )
    for n in range(training_events):
        rows += make_event_rows(
            f"old {n}", n * DAY_MS, [HOUR_MS] * (n % 3) + [2 * DAY_MS] * (1 + n % 4)
        )
    write_file(
        tmp_path / "rsvp_archive.parquet", "rsvp_archive", make_archive_rows(rows) * 2
    )

    busy, quiet = sorted(
        predictions.event_turnout_model(spark, str(tmp_path)).collect()
    )
    assert (busy[1:3], quiet[1:3]) == ((1, 42), (1, 1))
    assert busy.predicted == quiet.predicted
    assert 1 < busy.predicted < 10 if training_events else busy.predicted == 1


def test_turnout_model_handles_events_with_no_growth(spark):
    events_df = turnout.compute_first_week_stats(
        records.archive_to_records(make_archive_df(spark, [{"time": None}]))
    )
    assert turnout.predict_first_week(events_df, events_df).first().predicted == 1


def test_missing_country_model_beats_majority_baseline(spark, folder, sample_tables):
    rows = messages(folder, f"{sql.epoch_ms('arrived_at')}, msg_id, group_country")
    train_counts = Counter(
        country_code
        for arrival_ms, _, country_code in rows
        if arrival_ms < WEEK and country_code is not None
    )
    results = predictions.missing_country_model(spark, folder).collect()
    assert to_multiset(*(row[:2] for row in results)) == to_multiset(
        *(row[1:] for row in rows if row[0] >= WEEK)
    )
    assert {row.predicted_country for row in results} <= set(train_counts)
    if folder == sample_tables:
        labelled_rows = [row for row in results if row.group_country is not None]
        error_count = sum(
            row.predicted_country != row.group_country for row in labelled_rows
        )
        majority_country = max(train_counts, key=train_counts.get)
        assert error_count < 0.2 * sum(
            row.group_country != majority_country for row in labelled_rows
        )


def test_country_prediction_has_no_label_leakage(spark):
    french_row = {"group_city": "Nice", "group_state": None, "group_name": "Boules"}
    unseen_row = {"group_city": "New", "group_state": "ZZ", "group_name": None}
    train_df = make_archive_df(
        spark, [{}] * 5 + [{**french_row, "group_country": "fr"}] * 3
    )
    test_df = make_archive_df(
        spark, [french_row, {**french_row, "group_country": None}, unseen_row]
    )

    def fit_and_predict(df):
        rules = country.learn_rules(df)
        return [
            row[2] for row in sorted(country.predict_country(test_df, rules).collect())
        ]

    assert fit_and_predict(train_df) == ["fr", "fr", "us"]
    assert fit_and_predict(train_df.filter("false")) == [None] * 3


def test_group_segments_beat_single_cluster_baseline(spark, folder, sample_tables):
    topics_by_group = read_topic_lists(folder)

    def compute_squared_centroid_distances(group_ids) -> dict[int, float]:
        vectors = {
            g: Counter(
                dict.fromkeys(topics_by_group[g], len(topics_by_group[g]) ** -0.5)
            )
            for g in group_ids
        }
        vector_sum = sum(vectors.values(), Counter())
        return {
            group_id: sum(
                (vector[topic] - vector_sum[topic] / len(group_ids)) ** 2
                for topic in vector_sum
            )
            for group_id, vector in vectors.items()
        }

    results = predictions.group_segments(spark, folder).collect()
    assert to_multiset(*(row[:2] for row in results)) == to_multiset(
        *((g, len(topics)) for g, topics in topics_by_group.items())
    )
    assert {row.segment for row in results} <= set(range(16))
    for segment in range(16):
        distances = {
            row.group_id: row.distance for row in results if row.segment == segment
        }
        assert distances == pytest.approx(
            compute_squared_centroid_distances(distances), abs=1e-9
        )
    assignments = {
        (frozenset(topics_by_group[row.group_id]), row.segment) for row in results
    }
    assert len(assignments) == len(dict(assignments))
    if folder == sample_tables:
        assert sum(row.distance for row in results) < 0.85 * sum(
            compute_squared_centroid_distances(topics_by_group).values()
        )


def test_segmentation_handles_fewer_distinct_topic_sets_than_segments(spark):
    topic_lists = [["a", "b"], ["b", "a"], [""]]
    topic_sets_df = spark.createDataFrame(
        list(enumerate(topic_lists)), ["group_id", "topics"]
    )
    results = sorted(segments.segment_groups(topic_sets_df).collect())
    assert results[0].segment == results[1].segment != results[2].segment
    assert [row.distance for row in results] == pytest.approx([0, 0, 0])


def test_segmentation_recovers_synthetic_clusters_from_100_000_topics(spark):
    topics_expr = "transform(sequence(0, 59), n -> concat(id % 8, '/', pmod(xxhash64(id, n), 12500)))"
    topic_sets_df = spark.range(8000).selectExpr(
        "id AS group_id", f"array_distinct({topics_expr}) AS topics"
    )
    result_df = segments.segment_groups(topic_sets_df, segments=8).selectExpr(
        "group_id % 8", "segment"
    )
    assert list(collect_multiset(result_df).values()) == [1000] * 8
    assert len(collect_multiset(result_df.select("segment"))) == 8


def test_candidates_per_group_are_at_most_quadratic_in_its_topic_count(spark):
    topic_lists = [[f"t{n}" for n in range(300)], ["t0", "other"]]
    topic_sets_df = spark.createDataFrame(
        list(enumerate(topic_lists)), ["group_id", "topics"]
    )
    exploded_df = topic_sets_df.selectExpr(
        "group_id", "size(topics) + 5 AS reach", "explode(topics) AS topic"
    )
    candidates_df = suggestions.generate_candidates(topic_sets_df, exploded_df)
    assert not [dtype for _, dtype in candidates_df.dtypes if "array" in dtype]
    candidate_counts = dict(candidates_df.groupBy("group_id").count().collect())
    assert candidate_counts[0] <= 301 * 305 and candidate_counts[1] <= 3 * 7


def test_topic_suggestions_match_brute_force_rule_ranking(spark, folder, sample_tables):
    topics_by_group = read_topic_lists(folder)
    held_out = {
        group_id: topics.pop()
        for group_id, topics in topics_by_group.items()
        if len(topics) >= 3
    }
    popularity = Counter(itertools.chain(*topics_by_group.values()))
    cooccurrences = Counter(
        pair
        for topics in topics_by_group.values()
        for pair in itertools.permutations(topics, 2)
    )

    def get_top_five_topics(group_topics: list[str], rules: bool) -> list[str]:
        def sort_key(topic: str):
            score = max(
                cooccurrences[antecedent, topic] / (popularity[antecedent] + 3)
                for antecedent in group_topics
            )
            return -score * rules, -popularity[topic], topic

        return sorted(popularity.keys() - set(group_topics), key=sort_key)[:5]

    results = predictions.topic_suggestions(spark, folder).collect()
    assert to_multiset(*results) == to_multiset(
        *(
            (group_id, rank, topic, held_out_topic)
            for group_id, held_out_topic in held_out.items()
            for rank, topic in enumerate(
                get_top_five_topics(topics_by_group[group_id], rules=True), 1
            )
        )
    )
    if folder == sample_tables:
        baseline_hits = sum(
            held_out[group_id]
            in get_top_five_topics(topics_by_group[group_id], rules=False)
            for group_id in held_out
        )
        assert sum(row.topic == row.hidden_topic for row in results) > 2 * baseline_hits
