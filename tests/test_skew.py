"""Tests that skew handling splits hot keys without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from headcount.operators import audits, history, records, skew
from headcount.operators.skew import HotKeys
from tests.builders import make_archive_df, to_multiset, to_datetime, collect_multiset


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the keys are 0, a few are null, the rest are unique."""
    return spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 > 1 THEN id END AS key",
        "CASE WHEN id IN (1, 900, 903, 2700) THEN -id END AS value",
    )


@pytest.fixture(autouse=True)
def hot_from_500_rows(configure):
    configure(skew.HOT_KEY_ROWS_SETTING, 500)


def test_detects_only_hot_keys(rows):
    assert list(map(len, HotKeys.of(rows, ["key"]).hashes_by_shares.values())) == [1]
    assert HotKeys.of(rows, ["id"]).hashes_by_shares == {}


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    right_df = spark.range(0, 3000, 7).selectExpr(
        "int(id) AS key", "explode(array(1, 2)) AS label"
    )
    joined_df = skew.salted_join(rows, right_df, ["key"], "id", how)
    assert collect_multiset(joined_df) == collect_multiset(
        rows.join(right_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, rows, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    joined_df = skew.salted_join(rows, spark.range(3000).toDF("key"), ["key"], "id")
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("key") == 0))
        .collect()
    )
    assert max(count for _, count in partition_counts) < 500


def test_slices_are_balanced_and_ordered(rows):
    sliced_df = HotKeys.of(rows, ["key"]).with_slices(rows, ["id"])
    slice_stats_df = (
        sliced_df.filter("key = 0")
        .groupBy("slice")
        .agg(F.min("id"), F.max("id"), F.count("*"))
    )
    _, min_ids, max_ids, sizes = zip(*sorted(slice_stats_df.collect()))
    assert all(
        max_id < next_min_id for max_id, next_min_id in zip(max_ids, min_ids[1:])
    )
    assert max(sizes) < 300
    assert sliced_df.filter(f"slice = {skew.UNSLICED}").count() == 2000


def test_forward_fill_spans_all_null_slices(rows):
    expected_col = F.last("value", ignorenulls=True).over(
        Window.partitionBy("key").orderBy("id")
    )
    filled_df = HotKeys.of(rows, ["key"]).fill_forward(rows, ["id"], "value")
    assert collect_multiset(filled_df) == collect_multiset(
        rows.withColumn("value", expected_col)
    )


def test_row_numbers_are_consecutive_across_slices(rows):
    expected_col = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    numbered_df = HotKeys.of(rows, ["key"]).with_row_numbers(rows, ["id"], "number")
    assert collect_multiset(numbered_df) == collect_multiset(
        rows.withColumn("number", expected_col)
    )


def test_fits_broadcast_respects_configured_threshold(rows, configure):
    assert skew.fits_broadcast(rows)
    configure(skew.BROADCAST_BYTES_SETTING, 10_000)
    assert not skew.fits_broadcast(rows)
    assert skew.fits_broadcast(rows.filter("id < 0"))


def test_versions_span_slices_with_identical_arrival_times(spark):
    names = ["A"] * 900 + [None] * 300 + ["A"] + ["B"] * 500
    archive_df = make_archive_df(
        spark, [{"event_name": name, "arrived_at": to_datetime(5)} for name in names]
    )
    versions_df = history.build_event_versions(records.archive_to_records(archive_df))
    assert collect_multiset(
        versions_df.select("version", "event_name", "messages", "valid_to_ms")
    ) == to_multiset(
        (1, "A", 900, 5), (2, None, 300, 5), (3, "A", 1, 5), (4, "B", 500, None)
    )


@pytest.mark.parametrize("offsets_per_block", [1, 7])
def test_partition_stats_are_independent_of_offset_block_size(
    spark, awkward_tables, offsets_per_block
):
    log_df = spark.read.parquet(f"{awkward_tables}/rsvp_log.parquet")
    stats_df = audits.compute_partition_stats(log_df, offsets_per_block)
    assert collect_multiset(stats_df) == collect_multiset(
        audits.compute_partition_stats(log_df, 2**62)
    )
