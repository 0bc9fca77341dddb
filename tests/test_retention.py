"""Tests that log retention neither loses nor duplicates messages."""

import pytest

from headcount.functions.clock import HOUR_MS
from headcount.functions.document import RECORD_FIELDS
from headcount.jobs.retention import Retention
from headcount.operators import records
from tests.builders import (
    RUN,
    RUN_MS,
    make_archive_df,
    to_multiset,
    make_message,
    to_datetime,
    collect_multiset,
    table,
)

HORIZON_MS = RUN_MS - 7 * HOUR_MS
POSITION_COLUMNS = ["partition", "offset"]


def test_interrupted_run_completes_on_retry(spark, tmp_path, monkeypatch):
    # The malformed values are synthetic test data.
    messages = [
        (0, 1, HORIZON_MS - 1, make_message(group_topics=["a", None])),
        (0, 2, HORIZON_MS - 9, b"\xff"),
        (0, 3, HORIZON_MS, None),
        (0, 4, HORIZON_MS - 5, make_message()),
        (1, 0, HORIZON_MS - 1, make_message(group_topics=None)),
    ]
    rows = [
        {
            "partition": partition,
            "offset": offset,
            "timestamp": to_datetime(ms),
            "value": value,
        }
        for partition, offset, ms, value in messages
    ]
    log_df = table(spark, "rsvp_log", rows)
    retention = Retention(
        spark, *(str(tmp_path / name) for name in ("archive", "bad", "log"))
    )
    make_archive_df(spark, [{"msg_id": 2**63 - 2}, {"msg_id": 10}]).write.parquet(
        retention.archive
    )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Retention, "_add_messages", raise_interrupt)
        retention.run(log_df, RUN)
    assert retention.kept().isEmpty()
    for _ in range(2):
        retention.run(log_df, RUN)

    archive_df = retention.archived()
    assert collect_multiset(
        archive_df.select("msg_id", *POSITION_COLUMNS)
    ) == to_multiset((8, 0, 1), (9, 1, 0), (10, None, None), (2**63 - 2, None, None))
    actual_df = records.archive_to_records(archive_df)
    expected_df = records.from_log(log_df).filter("offset < 2")
    columns = [*POSITION_COLUMNS, "arrived_at", *RECORD_FIELDS]
    assert collect_multiset(
        actual_df.filter("msg_id < 10").select(*columns)
    ) == collect_multiset(expected_df.select(*columns))
    assert collect_multiset(retention.quarantined()) == collect_multiset(
        log_df.filter("offset = 2")
    )
    assert collect_multiset(retention.kept()) == collect_multiset(
        log_df.filter("offset > 2")
    )
