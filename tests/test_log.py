"""Tests for log publishing, decoding into the record table, and the shared scratch folder."""

from datetime import date
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from headcount.functions.clock import DAY_MS
from headcount.jobs import relay
from headcount.jobs.record_table import RecordTable
from headcount.operators import records
from headcount.sources import scratch
from headcount.sources.log import FileLog
from headcount.streaming.relay import start_mirror
from tests.builders import (
    IN_WINDOW_MS,
    to_multiset,
    make_log_df,
    make_message,
    to_datetime,
    collect_multiset,
    table,
    wrapped,
)


def make_feed_lines_df(spark, lines_by_id: dict[int, str | None]):
    rows = [
        {"line_id": line_id, "received_at": to_datetime(0), "line": line}
        for line_id, line in lines_by_id.items()
    ]
    return table(spark, "feed_lines", rows)


def test_publish_assigns_unused_offsets(spark, tmp_path):
    log = FileLog(spark, str(tmp_path / "log"))
    log.append(make_log_df(spark, [b"old"], first_offset=4_300_000_000))
    lines_df = make_feed_lines_df(
        spark, {-(2**63): "a", -1: " ", 0: "", 5: None, 9: "a", 2**63 - 1: "z"}
    )
    assert relay.publish(lines_df, log) == 4_300_000_001
    relay.publish(make_feed_lines_df(spark, {9: "again"}), log)

    values = [bytes(row.value) for row in log.scan().orderBy("offset").collect()]
    assert values == [b"old", *map(wrapped, ["a", " ", "a", "z", "again"])]
    assert set(collect_multiset(log.scan().select("partition", "offset")).values()) == {
        1
    }


def test_publish_raises_on_write_failure(spark, tmp_path):
    (tmp_path / "file").write_text("in the way")
    with pytest.raises(Py4JJavaError):
        relay.publish(
            make_feed_lines_df(spark, {1: "a"}),
            FileLog(spark, str(tmp_path / "file/log")),
        )


def test_file_log_rejects_mixed_batch_and_streaming_writes(spark, tmp_path):
    source = FileLog(spark, str(tmp_path / "source"))
    target = FileLog(spark, str(tmp_path / "copy"))
    source.append(make_log_df(spark, [b"a"]))
    start_mirror(source, target, str(tmp_path / "progress"), None).awaitTermination()
    with pytest.raises(ValueError, match="written by a stream"):
        target.append(make_log_df(spark, [b"b"], 1))
    with pytest.raises(ValueError, match="written in batches"):
        source.stream_writer(target.stream())


def test_record_table_deduplicates_messages_and_prunes_date_partitions(spark, tmp_path):
    record_table = RecordTable(spark, str(tmp_path / "records"))
    # The malformed values are synthetic test data.
    values = [
        make_message(),
        b"\xff",
        make_message(mtime=-1),
        None,
        make_message(mtime=IN_WINDOW_MS - DAY_MS),
    ]
    record_table.add(make_log_df(spark, values[:3]))
    record_table.add(make_log_df(spark, values[:3]))
    record_table.add(make_log_df(spark, values[1:], first_offset=1))

    expected_dates = to_multiset(
        (0, date(2024, 1, 16)), (2, None), (4, date(2024, 1, 15))
    )
    assert (
        collect_multiset(record_table.records().select("offset", "message_date"))
        == expected_dates
    )
    assert collect_multiset(
        record_table.quarantine().select("offset", "value")
    ) == to_multiset((1, b"\xff"), (3, None))
    expected_df = records.from_log(make_log_df(spark, values))
    assert collect_multiset(
        record_table.records().select(*expected_df.columns)
    ) == collect_multiset(expected_df)
    assert collect_multiset(
        record_table.between(-5, IN_WINDOW_MS).select("offset")
    ) == to_multiset((2,), (4,))

    for pruned_file in tmp_path.glob("records/*/message_date=2024-01-15/*.parquet"):
        pruned_file.write_bytes(b"never opened")
    assert collect_multiset(
        record_table.between(IN_WINDOW_MS, IN_WINDOW_MS + 1).select("offset")
    ) == to_multiset((0,))


def test_scratch_data_is_written_to_configured_shared_folder(spark):
    shared_folder = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    materialized_df = scratch.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert {
        path.startswith(f"file://{shared_folder}/")
        for path in materialized_df.inputFiles()
    } == {True}
    assert scratch.new_folder(spark, "sets").startswith(f"{shared_folder}/sets-")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_rejects_cluster_without_shared_folder(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
