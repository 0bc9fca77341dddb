"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

Records are framed like TFRecord files. All numbers are little-endian::

    frame    uint64 length | uint32 masked CRC-32C(length) | payload | uint32 masked CRC-32C(payload)
    payload  int64 doc_id | uint8 bytes per id | token ids

A Parquet table named ``index``, with one row per record, is stored alongside the shards. It is
written last, and only the files it references belong to the dataset.
"""

import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headcount.llm.crc32c import masked_crc32c
from headcount.llm.subwords import Vocabulary
from headcount.llm.tables import select_document_texts
from headcount.llm.words import lengths_to_offsets
from headcount.llm.workers import attempt_file_name, slice_batches, split_by_size
from headcount.operators.skew import get_task_count
from headcount.sources import files
from headcount.sources.tasks import Batches, create_file, map_batches, open_file

INDEX_SCHEMA = (
    "doc_id long, shard int, file string, offset long, length long, n_tokens long"
)

_HEADER = struct.Struct("<QI")
_TRAILER = struct.Struct("<I")
_PREAMBLE = struct.Struct("<qB")
_READ_BYTES = 2 << 20


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def write_records(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    num_shards: int | None = None,
) -> None:
    """Write one record per document to a new ``folder``, in ascending ``doc_id`` order.

    Each record holds the token ids of the full, untruncated text followed by the end id. Null text
    is treated as empty. Rows with duplicate ids each get a record, ordered by text. Rows with a
    null id are dropped and other columns are ignored. Empty input produces an empty index and no
    shards.
    """
    spark = documents.sparkSession
    sorted_texts = (
        select_document_texts(documents)
        .repartitionByRange(num_shards or get_task_count(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    write_fn = partial(_write_shard, files.qualify_path(spark, folder), vocabulary)
    map_batches(sorted_texts, write_fn, INDEX_SCHEMA).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, which lists each record's ``file``, frame ``offset`` and frame ``length``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each shard sequentially for ``doc_id``, ``start`` (global token offset) and ``ids``.

    Token ids are packed as little-endian uint32. A corrupt or truncated shard fails the job.
    """
    shards = read_index(spark, folder).groupBy("shard", "file")
    shards = shards.agg(
        F.sum("length").alias("size"), F.sum("n_tokens").alias("tokens")
    )
    # This unpartitioned window processes only one row per shard.
    start = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    repartitioned = shards.select("file", "size", start.alias("start")).repartition(
        get_task_count(spark)
    )
    scan_fn = partial(_scan_shards, files.qualify_path(spark, folder))
    return map_batches(repartitioned, scan_fn, "doc_id long, start long, ids binary")


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read all records in a random order determined by ``seed``. Only the index is shuffled."""
    index = read_index(spark, folder)
    sort_keys = [F.xxhash64(F.lit(seed), "doc_id"), "shard", "offset"]
    shuffled = index.repartitionByRange(
        get_task_count(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return read_at(shuffled, folder)


def read_at(entries: DataFrame, folder: str) -> DataFrame:
    """Read ``doc_id`` and ``ids`` for the given index entries, preserving their order."""
    fetch_fn = partial(_fetch_records, files.qualify_path(entries.sparkSession, folder))
    locations = entries.select("file", "offset", "length")
    return map_batches(locations, fetch_fn, "doc_id long, ids binary")


def encode_frames(payloads: list[bytes]) -> list[bytes]:
    """Frame each payload with a checksummed length header and a payload checksum trailer."""
    length_crcs = masked_crc32c(
        [len(payload).to_bytes(8, "little") for payload in payloads]
    )
    payloads_with_crcs = zip(
        payloads, length_crcs.tolist(), masked_crc32c(payloads).tolist()
    )
    return [
        _HEADER.pack(len(payload), length_crc) + payload + _TRAILER.pack(payload_crc)
        for payload, length_crc, payload_crc in payloads_with_crcs
    ]


def decode_frames(frames: list[bytes]) -> list[bytes]:
    """Extract the payloads, validating the frames by re-encoding with ``encode_frames``."""
    payloads = [frame[_HEADER.size : -_TRAILER.size] for frame in frames]
    if encode_frames(payloads) != frames:
        raise CorruptRecordError("a record doesn't match its length or checksums")
    return payloads


def _write_shard(folder: str, vocabulary: Vocabulary, batches: Batches) -> Batches:
    shard_id = TaskContext.get().partitionId()
    file_name = attempt_file_name(shard_id, ".records")
    slices = slice_batches(batches, "text")
    first_batch, bytes_written = next(slices, None), 0
    if first_batch is None:
        return
    with create_file(f"{folder}/{file_name}") as file:
        for batch in chain([first_batch], slices):
            token_ids, bytes_per_id = (
                vocabulary.encode(batch["text"]),
                vocabulary.dtype.itemsize,
            )
            rows = zip(batch["doc_id"].to_pylist(), token_ids.packed())
            frames = encode_frames(
                [_PREAMBLE.pack(doc_id, bytes_per_id) + ids for doc_id, ids in rows]
            )
            offsets = bytes_written + lengths_to_offsets(
                [len(frame) for frame in frames]
            )
            bytes_written += file.write(b"".join(frames))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(frames), shard_id, np.int32),
                    "file": pa.repeat(file_name, len(frames)),
                    "offset": offsets[:-1],
                    "length": np.diff(offsets),
                    "n_tokens": token_ids.lengths,
                }
            )


def _scan_shards(folder: str, batches: Batches) -> Batches:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        start = shard["start"]
        with open_file(f"{folder}/{shard['file']}") as file:
            if file.size() != shard["size"]:
                raise CorruptRecordError(
                    f"{shard['file']} doesn't have the size in the index"
                )
            for frames in _iter_frame_batches(file):
                doc_ids, token_ids = _decode_payloads(decode_frames(frames))
                starts = start + lengths_to_offsets(
                    [len(packed) // 4 for packed in token_ids]
                )
                yield pa.record_batch(
                    {"doc_id": doc_ids, "start": starts[:-1], "ids": token_ids}
                )
                start = starts[-1]


def _iter_frame_batches(file: pa.NativeFile) -> Iterator[list[bytes]]:
    remaining_bytes = file.size()
    stream = pa.BufferedInputStream(file, _READ_BYTES)
    while remaining_bytes:
        frames = []
        target_remaining = max(0, remaining_bytes - _READ_BYTES)
        while remaining_bytes > target_remaining:
            header = stream.read(_HEADER.size)
            body_size = int.from_bytes(header[:8], "little") + _TRAILER.size
            remaining_bytes -= _HEADER.size + body_size
            if remaining_bytes < 0:
                raise CorruptRecordError("a record reaches past the end of its file")
            frames.append(header + stream.read(body_size))
        yield frames


def _fetch_records(folder: str, batches: Batches) -> Batches:
    for batch in batches:
        for span in split_by_size(batch["length"].to_numpy(), _READ_BYTES):
            entries = sorted(
                enumerate(batch[span].to_pylist()), key=lambda pair: pair[1]["file"]
            )
            frames = [b""] * len(entries)
            for file_name, file_entries in groupby(
                entries, key=lambda pair: pair[1]["file"]
            ):
                with open_file(f"{folder}/{file_name}") as file:
                    for position, entry in file_entries:
                        frames[position] = file.read_at(
                            entry["length"], entry["offset"]
                        )
            yield pa.record_batch(
                list(_decode_payloads(decode_frames(frames))), ["doc_id", "ids"]
            )


def _decode_payloads(payloads: Iterable[bytes]) -> tuple[list[int], list[bytes]]:
    doc_ids, packed_ids = [], []
    for payload in payloads:
        doc_id, bytes_per_id = _PREAMBLE.unpack_from(payload)
        token_ids = np.frombuffer(payload, f"<u{bytes_per_id}", offset=_PREAMBLE.size)
        doc_ids.append(doc_id)
        packed_ids.append(token_ids.astype("<u4").tobytes())
    return doc_ids, packed_ids
