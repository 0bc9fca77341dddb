"""Tests for the wire format and record schema, using Python's ``json`` module as the reference.

The corrupted messages in this file are synthetic test data.
"""

import json
import random
import runpy

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from headcount.functions import json_text
from headcount.functions.document import RECORD_FIELDS, extract_field_paths
from headcount.functions.envelope import may_contain_timestamp, unwrap, wrap
from headcount.functions.json_text import string_literal
from headcount.operators import records
from tests.builders import (
    IN_WINDOW_MS,
    to_multiset,
    document,
    make_log_df,
    make_message,
    collect_multiset,
    wrapped,
)

NOT_JSON = object()
EDGE_CASE_TEXTS = [
    "",
    " ",
    '"',
    "\\",
    "\\u00E9",
    "\\\\u00E9É",
    "\\É\\\\É",
    "a/b",
    "[x]",
    "\x00\x1f\x7f\x80",
    "\b\f\n\r\t",
    " �￿",
    "😀é",
]


def parse_strict_json(text: str):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return NOT_JSON


def expected_envelope(value: bytes | None) -> tuple[str, str | None]:
    if not value:
        return "missing", None
    try:
        text = value.decode()
    except UnicodeDecodeError:
        return "broken", None
    content = parse_strict_json(text)
    if isinstance(content, str):
        return "wrapped", content
    return ("bare", text) if isinstance(content, dict) else ("broken", None)


def expected_record(value: bytes | None) -> tuple | None:
    def get_typed_field(parent, key, expected_type):
        field_value = (parent if type(parent) is dict else {}).get(key)
        if expected_type is str and type(field_value) is int:
            return str(field_value)
        return field_value if type(field_value) is expected_type else None

    parsed = parse_strict_json(expected_envelope(value)[1] or "")
    if not isinstance(parsed, dict):
        return None
    event = parsed.get("event")
    group = parsed.get("group")
    topics = get_typed_field(group, "group_topics", list)
    return (
        get_typed_field(parsed, "mtime", int),
        get_typed_field(event, "event_id", str),
        get_typed_field(event, "event_name", str),
        get_typed_field(event, "time", int),
        get_typed_field(group, "group_id", int),
        *(
            get_typed_field(group, f"group_{name}", str)
            for name in ("name", "city", "state", "country")
        ),
        (
            None
            if topics is None
            else [get_typed_field(entry, "topic_name", str) for entry in topics]
        ),
    )


def make_corrupted_messages(count: int) -> list[bytes]:
    """Generate messages with bytes truncated, dropped or added, inside or outside the envelope."""
    rng = random.Random(5)
    fuzz_tokens = b"{ } [ ] \" \\ , : ' 0 - . e null NaN /**/ \xff \xc3 \0".split() + [
        b" ",
        b"\n",
    ]

    def corrupt(data: bytes) -> bytes:
        random_index = rng.randrange(len(data))
        index = rng.choice(
            [0, len(data) - 1, len(data), random_index, random_index, random_index]
        )
        suffix = data[index:]
        return data[:index] + rng.choice(
            [b"", suffix[1:], rng.choice(fuzz_tokens) + suffix, suffix + data]
        )

    valid_document = document(group_name='Café "Ü"\t\\', group_topics=["a", None, "b"])
    mutators = [
        lambda: corrupt(wrapped(valid_document)),
        lambda: corrupt(valid_document.encode()),
        lambda: wrapped(corrupt(valid_document.encode()).decode(errors="replace")),
    ]
    return [rng.choice(mutators)() for _ in range(count)]


IRREGULAR_DOCUMENTS = [
    "{}",
    " {\n} ",
    '{"mtime":1} ',
    '{"mtime":"1","group":{"group_id":1.5,"group_name":"stands"}}',
    '{"mtime":{"a":[1]},"event":[1],"group":{"group_id":"","group_city":"stands"}}',
    '{"mtime":true,"event":"{\\"event_id\\":\\"1\\"}","group":""}',
    '{"event":{"event_id":123456789012345678901234567890,"time":1e3,"event_name":-7}}',
    '{"group":{"group_topics":{"topic_name":"x"},"group_state":"stands"},"mtime":3}',
    '{"group":{"group_topics":["a",{"topic_name":"x"},null,[1],{"topic_name":5},{}]},"mtime":3}',
    '{"group":{"group_topics":[7],"group_name":"stands"},"mtime":3}',
    '{"group":{"group_country":["us"],"group_city":true,"group_name":"stands"}}',
    '{"event":{"event_name":{"a":1},"event_id":1.5},"group":{"group_state":1e3,"group_city":1.0}}',
    '{"group":{"group_topics":[{"topic_name":{"x":1}},{"topic_name":false},{"topic_name":"a"}]}}',
    '{"group":{"group_topics":["{\\"topic_name\\":\\"a\\"}",{"topic_name":1,"topic_name":"_"}]}}',
    '{"group":{"group_country":"[\\"us\\"]","group_city":"true","group_name":"1.5\\\\"}}',
    '{"mtime":1},7310575183467344229] junk',
    '{"mtime":1,"7310575183467344229":true} junk}',
    '{"mtime":1,"mtime":2}',
    '{"MTIME":1,"complaint":"none","group":{"group_name":"�"}}',
    '[{"mtime":1}]',
    '{"mtime":1}{"mtime":2}',
    '{"mtime":1},{"mtime":2}',
    '{"mtime":1}]',
    '{"mtime":1,}',
    '{"mtime":01}',
    "{'mtime':1}",
    '{"other":NaN}',
    '{"a":"}',
    "null",
    '"{}"',
]
VALUES = [
    None,
    b"",
    b"\xef\xbb\xbf{}",
    b' "{}" ',
    b'"{\\"a\\":\\"\xe9\\"}"',
    *(text.encode() for text in IRREGULAR_DOCUMENTS),
    *map(wrapped, IRREGULAR_DOCUMENTS),
    *make_corrupted_messages(3000),
]


def test_envelope_decoding_matches_strict_json(spark):
    decoded_rows = (
        records.decode_envelopes(make_log_df(spark, VALUES)).orderBy("offset").collect()
    )
    for value, row in zip(VALUES, decoded_rows, strict=True):
        assert (row.form, row.document) == expected_envelope(value), value


def test_record_parsing_matches_strict_json(spark):
    parsed_rows = (
        records.parse_log(make_log_df(spark, VALUES)).orderBy("offset").collect()
    )
    for value, row in zip(VALUES, parsed_rows, strict=True):
        actual = tuple(row[name] for name in RECORD_FIELDS) if row.readable else None
        assert actual == expected_record(value), value
    assert 500 < sum(row.readable for row in parsed_rows) < 2500


@pytest.mark.parametrize("field", ["mtime", "event_name", "group_topics"])
def test_field_pruning_preserves_values(spark, field):
    log_df = make_log_df(spark, VALUES)
    pruned_df = records.from_log(log_df, [field])
    full_df = records.from_log(log_df)
    assert collect_multiset(pruned_df.select("offset", field)) == collect_multiset(
        full_df.select("offset", field)
    )


def test_end_marker_differs_on_each_module_load():
    assert runpy.run_path(json_text.__file__)["END_MARK"] != json_text.END_MARK


def test_int64_overflow_parses_as_null(spark):
    log_df = make_log_df(
        spark, [make_message(mtime=2**63), make_message(mtime=2**63 - 1)]
    )
    result_df = records.from_log(log_df).select("mtime", "group_city")
    assert collect_multiset(result_df) == to_multiset(
        (None, "Reno"), (2**63 - 1, "Reno")
    )


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.text() | st.text('\\u"AÉ\x7f'), min_size=60, max_size=200))
def test_wrap_matches_json_dumps_and_round_trips(spark, texts):
    line_col = F.col("line")
    lines_df = spark.createDataFrame(
        [(text,) for text in texts + EDGE_CASE_TEXTS], "line string"
    )
    result_df = lines_df.select(
        line_col,
        wrap(line_col),
        string_literal(line_col),
        unwrap(wrap(line_col))["document"],
    )
    for text, value, literal, round_tripped in result_df.collect():
        assert bytes(value) == wrapped(text)
        assert literal == json.dumps(text, ensure_ascii=False)
        assert round_tripped == text


def test_field_paths_expand_only_objects_one_level_deep(spark):
    cases = {
        "{}": [],
        '{"a":null,"a":1,"A":{"b":1}} ': ["a", "A"],
        '{"event":{"x":{"y":1},"x":2},"event.x":1}': ["event", "event.x"],
        '{"event":"{\\"x\\":1}","group":{"group_id":"x"}}': [
            "event",
            "group",
            "group.group_id",
        ],
        '{"event":[{"x":1}],"group":{}}': ["event", "group"],
        '{"a":1}{"b":2}': None,
        '{"7310575183467344229":true}': ["7310575183467344229"],
        "[]": None,
    }
    documents_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(documents_df.select("text", extract_field_paths(F.col("text"))).collect())
        == cases
    )


@pytest.mark.parametrize(
    "start_ms", [IN_WINDOW_MS, 1_705_399_000_000, 999_999_000_000, -5, 10**8]
)
def test_timestamp_prefilter_keeps_all_messages_in_window(spark, start_ms):
    end_ms = start_ms + 21_600_000
    times = [start_ms - 1, end_ms - 1, end_ms, *range(start_ms, end_ms, 499_999)]
    escaped = "".join(
        f"\\u{ord(character):04x}" for character in document(mtime=start_ms)
    )
    log_df = make_log_df(
        spark, [*(make_message(mtime=time) for time in times), f'"{escaped}"'.encode()]
    )
    result_df = records.parse_log_between(log_df, start_ms, end_ms, ["mtime"]).select(
        "mtime"
    )
    assert collect_multiset(result_df) == to_multiset(
        *((t,) for t in [*times, start_ms] if start_ms <= t < end_ms)
    )


def test_timestamp_prefilter_skips_messages_from_other_days(spark):
    log_df = make_log_df(
        spark,
        [make_message(mtime=IN_WINDOW_MS - days * 86_400_000) for days in range(5)],
    )
    is_candidate = may_contain_timestamp(F.col("value"), IN_WINDOW_MS, IN_WINDOW_MS + 1)
    assert collect_multiset(
        log_df.filter(is_candidate).select("offset")
    ) == to_multiset((0,))


def test_filters_do_not_duplicate_from_json_in_query_plan(spark, sample_tables, capsys):
    records_df = records.from_log(
        spark.read.parquet(f"{sample_tables}/rsvp_log.parquet")
    )
    from_json_counts = []
    for df in (
        records_df,
        records_df.filter("mtime > 0 AND group_id > 0 AND event_id <> ''"),
    ):
        df.explain()
        from_json_counts.append(capsys.readouterr().out.count("from_json"))
    assert from_json_counts[0] == from_json_counts[1] > 0
