"""Tests that sketch estimates stay within their error bounds relative to exact results."""

import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from headcount.functions.clock import DAY_MS
from headcount.operators import sketches
from headcount.plans import estimates
from tests.builders import connect_duckdb


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def many(spark, monkeypatch):
    """Return a DataFrame that far exceeds sketch capacity and spans several merge groups."""
    monkeypatch.setattr(sketches, "_TASKS_PER_LANE", 3)
    return spark.range(0, 400_000, 1, 12).withColumn("group_country", F.lit("us"))


def read_archive_columns(folder: str, columns: str) -> list[tuple]:
    return connect_duckdb(folder).sql(f"SELECT {columns} FROM rsvp_archive").fetchall()


def assert_heavy_hitters(results, exact_counts: Counter) -> None:
    total = exact_counts.total()
    estimated_counts = {row.topic: row.occurrences for row in results}
    assert {row.total for row in results} == {total}
    assert {
        topic for topic, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimated_counts)
    for topic, estimate in estimated_counts.items():
        assert exact_counts[topic] >= 0.004 * total
        assert abs(estimate - exact_counts[topic]) <= 0.001 * total


def assert_quantiles(row, lead_times: list[int]) -> None:
    lead_times = sorted(lead_times)
    assert row.messages == len(lead_times)
    assert row.p50_ms <= row.p90_ms <= row.p99_ms
    for name, quantile in sketches.LEAD_QUANTILES.items():
        min_rank = bisect.bisect_left(lead_times, row[name]) + 1
        max_rank = bisect.bisect(lead_times, row[name])
        tolerance = 0.01 * len(lead_times) + 1
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance <= quantile * len(lead_times) <= max_rank + tolerance
        )


def test_weekly_reach(spark, folder):
    ids_by_window = defaultdict(lambda: (set(), set()))
    for mtime, country, *ids in read_archive_columns(
        folder, "mtime, group_country, event_id, group_id"
    ):
        for day_offset in (
            range(1, 8) if mtime is not None and country is not None else ()
        ):
            for distinct_ids, value in zip(
                ids_by_window[(mtime // DAY_MS + day_offset) * DAY_MS, country], ids
            ):
                distinct_ids.add(value)
    estimated_counts = {
        row[:2]: row[2:]
        for row in estimates.approx_weekly_reach(spark, folder).collect()
    }
    assert estimated_counts.keys() == ids_by_window.keys()
    for window, id_sets in ids_by_window.items():
        assert estimated_counts[window] == pytest.approx(
            [len(ids - {None}) for ids in id_sets], rel=0.02
        )


def test_reach_sketches_have_bounded_size_and_error(many):
    df = many.selectExpr(
        "*", "id * 1000 AS mtime", "string(id) AS event_id", "bigint(NULL) AS group_id"
    )
    daily_sketches_df = sketches.build_daily_reach_sketches(df)
    assert daily_sketches_df.agg(F.max(F.length("events"))).first()[0] < 20_000
    total_reach = (
        sketches.estimate_trailing_reach(daily_sketches_df)
        .filter(F.col("end_ms") == 6 * DAY_MS)
        .first()
    )
    assert (total_reach.events, total_reach.active_groups) == (
        pytest.approx(400_000, rel=0.03),
        0,
    )


def test_heavy_hitter_topics(spark, folder):
    names = [
        entry["topic_name"]
        for (entry,) in read_archive_columns(folder, "unnest(group_topics)")
    ]
    exact_counts = Counter(name for name in names if name is not None)
    assert_heavy_hitters(
        estimates.approx_heavy_topics(spark, folder).collect(), exact_counts
    )


def test_heavy_hitters_near_threshold_with_long_tail(many):
    topic_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 251 = 0 THEN 'out' ELSE string(id) END"
    exact_counts = Counter(
        "in" if n % 200 == 0 else "out" if n % 251 == 0 else n for n in range(400_000)
    )
    df = many.selectExpr(f"array({topic_expr}, NULL) AS group_topics")
    assert_heavy_hitters(sketches.estimate_frequent_topics(df).collect(), exact_counts)


def test_lead_time_quantiles(spark, folder):
    lead_times = defaultdict(list)
    for country, mtime, time in read_archive_columns(
        folder, 'group_country, mtime, "time"'
    ):
        if None not in (country, mtime, time) and min(mtime, time) >= 0:
            lead_times[country].append(time - mtime)
    results = estimates.approx_lead_time_quantiles(spark, folder).collect()
    assert sorted(row.group_country for row in results) == sorted(lead_times)
    for row in results:
        assert_quantiles(row, lead_times[row.group_country])


def test_quantiles_preserve_precision_for_large_lead_times(many):
    df = many.selectExpr("*", "0L AS mtime", f"{2**62 + 1} + id * 1024 AS time")
    lead_times = [2**62 + 1 + n * 1024 for n in range(400_000)]
    assert_quantiles(sketches.estimate_lead_time_quantiles(df).first(), lead_times)
