"""Tests for ID parsing, topic list helpers and date/time arithmetic."""

from datetime import datetime

from pyspark.sql import functions as F

from headcount.functions import clock, fields
from tests.builders import to_datetime


def apply_to_values(spark, column_fn, values, data_type: str) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_numeric_id_parses_only_valid_int64_strings(spark):
    valid_ids = {" 007 ": 7, "+7": 7, "-0": 0, "\t7\r\n": 7, "0" * 30 + "1": 1}
    boundary_ids = {str(number): number for number in (2**63 - 1, -(2**63))}
    invalid_ids = [
        None,
        "",
        " ",
        "+",
        "7.0",
        "1e3",
        "7 7",
        "abc",
        "٧",
        "\x007",
        "\xa07",
        str(2**63),
    ]
    cases = {**valid_ids, **boundary_ids, **dict.fromkeys(invalid_ids)}
    assert apply_to_values(spark, fields.numeric_id, cases, "string") == list(
        cases.values()
    )


def test_topic_helpers_handle_nulls_and_duplicates(spark):
    topic_lists = [None, [], [None], ["b", None, "", "b", "a"]]
    data_type = "array<string>"
    assert apply_to_values(spark, fields.topic_list, topic_lists, data_type) == [
        [],
        *topic_lists[1:],
    ]
    assert apply_to_values(spark, fields.topic_set, topic_lists, data_type) == [
        None,
        [],
        [],
        ["b", "", "a"],
    ]
    assert apply_to_values(spark, fields.joined_topics, topic_lists, data_type) == [
        "",
        "",
        "",
        "b||b|a",
    ]


def test_hour_functions_are_exact_across_int64_range(spark):
    hour_ms = clock.HOUR_MS
    times = [
        0,
        1,
        -1,
        hour_ms - 1,
        hour_ms,
        -hour_ms,
        -hour_ms - 1,
        2**53 + 1,
        2**63 - 1,
        -(2**63),
    ]
    assert apply_to_values(spark, clock.hour_number, times, "long") == [
        time // hour_ms for time in times
    ]
    assert apply_to_values(spark, clock.hour_of_day, times, "long") == [
        time // hour_ms % 24 for time in times
    ]


def test_utc_text_ignores_dst_and_returns_null_when_out_of_range(spark):
    texts = [
        "1970-01-01 00:00:00.000",
        "2024-03-10 02:30:09.050",
        "9999-12-31 23:59:59.999",
    ]
    times = [clock.to_ms(text) for text in texts]
    actual = apply_to_values(
        spark, clock.utc_text, [*times, -1, times[-1] + 1, 2**63 - 1, None], "long"
    )
    assert actual == [*texts, None, None, None, None]


def test_naive_timestamps_are_treated_as_utc():
    assert clock.to_ms("2024-01-16 05:00") == 1_705_381_200_000
    assert clock.to_ms(datetime(2024, 1, 16, 5)) == clock.to_ms(
        "2024-01-16T00:00-05:00"
    )
    assert clock.to_ms(to_datetime(0, us=-1)) == -1
