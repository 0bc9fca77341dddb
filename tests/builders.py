"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from headcount.functions.clock import to_ms
from headcount.sources.tables import SCHEMAS

RUN = "2024-01-16 05:00"
RUN_MS = to_ms(RUN)
IN_WINDOW_MS = to_ms("2024-01-16 02:30")

DEFAULT_RECORD = {
    "mtime": IN_WINDOW_MS,
    "event_id": "80",
    "event_name": "Hike",
    "time": to_ms("2024-02-01"),
    "group_id": 8,
    "group_name": "Trail Club",
    "group_city": "Reno",
    "group_state": "NV",
    "group_country": "us",
    "group_topics": ["Outdoors"],
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<struct<topic_name:string>>": pa.list_(
        pa.struct([("topic_name", pa.string())])
    ),
}


def to_datetime(ms: int, us: int = 0) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(
        milliseconds=ms, microseconds=us
    )


def record(**overrides) -> dict:
    """Build a record from the defaults and ``overrides``, converting topic names to structs."""
    fields = {**DEFAULT_RECORD, **overrides}
    if fields["group_topics"] is not None:
        fields["group_topics"] = [
            {"topic_name": name} for name in fields["group_topics"]
        ]
    return fields


def document(**overrides) -> str:
    fields = record(**overrides)
    event = {name: fields[name] for name in ("event_id", "event_name", "time")}
    group = {name: value for name, value in fields.items() if name.startswith("group_")}
    return json.dumps(
        {"mtime": fields["mtime"], "event": event, "group": group}, ensure_ascii=False
    )


def wrapped(text: str) -> bytes:
    return json.dumps(text).encode()


def make_message(**overrides) -> bytes:
    return wrapped(document(**overrides))


def table(spark, table_name: str, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_log_rows(values, first_offset: int = 0) -> list[dict]:
    """Build log rows in a single partition, with timestamps one millisecond apart."""
    return [
        {
            "offset": offset,
            "partition": 0,
            "timestamp": to_datetime(IN_WINDOW_MS + offset),
            "value": value,
        }
        for offset, value in enumerate(values, first_offset)
    ]


def make_log_df(spark, values, first_offset: int = 0):
    return table(spark, "rsvp_log", make_log_rows(values, first_offset))


def make_archive_rows(row_overrides) -> list[dict]:
    return [
        {
            "msg_id": msg_id,
            "arrived_at": to_datetime(IN_WINDOW_MS + msg_id),
            **record(**overrides),
        }
        for msg_id, overrides in enumerate(row_overrides)
    ]


def make_archive_df(spark, row_overrides):
    return table(spark, "rsvp_archive", make_archive_rows(row_overrides))


def make_arrow_table(table_name: str, rows) -> pa.Table:
    columns = [column.split(" ") for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(list(rows), schema)


def write_file(path: Path, table_name: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)


def collect_multiset(df) -> Counter:
    """Collect a DataFrame's rows into a multiset of tuples."""
    return Counter(_to_hashable(row) for row in df.collect())


def to_multiset(*rows) -> Counter:
    return Counter(_to_hashable(row) for row in rows)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(df, data_dir: str, query: str) -> None:
    expected = connect_duckdb(data_dir).sql(query)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    actual_rows = _sort_rows(df.collect())
    expected_rows = _sort_rows(expected.fetchall())
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def _to_hashable(value):
    if isinstance(value, (list, tuple)):
        return tuple(_to_hashable(element) for element in value)
    return bytes(value) if isinstance(value, bytearray) else value


def _sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: repr([v for v in row if type(v) is not float])
    )


def _values_match(value, other) -> bool:
    if type(value) is float and type(other) is float:
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return type(value) is type(other) and value == other
