"""Tests for token records: binary format, lossless round trips and corruption detection."""

import random
import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from headcount.llm import queries, token_records
from headcount.llm.crc32c import crc32c
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    connect_duckdb,
    random_words,
    vocabulary,
)


def bitwise_crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def masked_crc(data: bytes) -> bytes:
    checksum = bitwise_crc32c(data)
    return struct.pack(
        "<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) & 0xFFFFFFFF
    )


def expected_records(rows) -> list[tuple[int, int, bytes]]:
    tokenizer = Tokenizer.from_str(vocabulary().definition)
    records = []
    offset = 0
    for doc_id, text in sorted((doc_id, text or "") for doc_id, text in rows):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        records.append((doc_id, offset, np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    return records


@settings(deadline=None, database=None, max_examples=30)
@given(
    st.lists(st.binary(max_size=9) | st.binary(min_size=120, max_size=700), max_size=6)
)
def test_crc32c_matches_bitwise_reference(payloads):
    assert crc32c([b"123456789", *payloads]).tolist() == [
        0xE3069283,
        *map(bitwise_crc32c, payloads),
    ]


def test_frame_contains_length_and_payload_with_masked_checksums():
    length = struct.pack("<Q", 3)
    assert token_records.encode_frames([b"abc"]) == [
        length + masked_crc(length) + b"abc" + masked_crc(b"abc")
    ]


def test_detects_corruption_in_any_byte():
    (frame,) = token_records.encode_frames([b"made-up payload"])
    for position in range(len(frame)):
        with pytest.raises(token_records.CorruptRecordError):
            token_records.decode_frames(
                [bytes(byte ^ (i == position) for i, byte in enumerate(frame))]
            )


def test_records_round_trip_with_ordered_and_shuffled_reads(spark, tmp_path):
    rng = random.Random(1)
    output_dir = str(tmp_path / "token records")
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(rng, n)) for n in [30_000, *range(60)]),
    ]
    rows = [*zip(rng.sample(range(-100, 100), len(texts)), texts), (2**63 - 1, "b")]
    rows += [rows[3], (2**63 - 1, "a")]
    token_records.write_records(
        documents(spark, [*rows, (None, "x")]), output_dir, vocabulary(), 5
    )

    expected = expected_records(rows)
    assert (
        sorted(map(tuple, token_records.read_records(spark, output_dir).collect()))
        == expected
    )
    epochs = (
        token_records.read_shuffled(spark, output_dir, seed) for seed in (1, 1, 2)
    )
    first_rows, same_seed_rows, other_seed_rows = (epoch.collect() for epoch in epochs)
    assert first_rows == same_seed_rows != other_seed_rows
    assert sorted(map(tuple, other_seed_rows)) == sorted(
        (doc_id, ids) for doc_id, _, ids in expected
    )
    with pytest.raises(AnalysisException, match="already exists"):
        token_records.write_records(documents(spark, rows), output_dir, vocabulary())


def test_read_ignores_unindexed_shards_and_fails_on_corrupt_shard(spark, tmp_path):
    token_records.write_records(
        documents(spark, [(1, "some words")]), str(tmp_path), vocabulary()
    )
    (shard,) = tmp_path.glob("*.records")
    (tmp_path / "shard-000000-of-a-lost-task.records").write_bytes(shard.read_bytes())
    assert len(token_records.read_records(spark, str(tmp_path)).collect()) == 1
    shard.write_bytes(shard.read_bytes()[:-6] + bytes(6))
    with pytest.raises(PythonException, match="CorruptRecordError"):
        token_records.read_records(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records(spark, tmp_path):
    token_records.write_records(documents(spark, []), str(tmp_path), vocabulary())
    assert token_records.read_records(spark, str(tmp_path)).collect() == []


def test_sample_data_digests_match_reference(spark, sample_tables):
    rows = (
        connect_duckdb(sample_tables)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    records = expected_records(rows)
    actual = sorted(
        map(tuple, queries.token_record_digests(spark, sample_tables).collect())
    )
    assert actual == [
        (doc_id, offset, len(ids) // 4, zlib.crc32(ids))
        for doc_id, offset, ids in records
    ]
