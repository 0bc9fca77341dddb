"""Parse WARC records (ISO 28500), and read and write WARC files with one gzip member per record."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount.llm.words import lengths_to_offsets
from headcount.llm.workers import attempt_file_name, slice_batches
from headcount.operators.skew import get_task_count
from headcount.sources import files
from headcount.sources.tasks import Batches, create_file, map_batches, open_file

Fields = list[tuple[str, str]]

INDEX_SCHEMA = "record_id string, file string, offset long, length long"

_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
_FIELD_PATTERN = re.compile(r"\n([^:\s]++)[ \t]*+:[ \t]*+((?:.*[^ \t\r\n])?)")
_CONTINUATION_PATTERN = re.compile(r"\r?\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\ncontent-length:[ \t]*+([0-9]+)", re.IGNORECASE
)
_RECORD_ID_PATTERN = re.compile(
    rb"\n(?:warc-record-id:[ \t]*+(\S+)|\r?\n)", re.IGNORECASE
)
_BLANK_LINES_PATTERN = re.compile(rb"[\r\n]*+")
_READ_BYTES = 4 << 20


@dataclass(frozen=True)
class Record:
    """A WARC record: ordered header fields and a content block."""

    fields: Fields
    block: bytes

    @classmethod
    def parse(cls, raw: bytes) -> "Record":
        """Parse the first record in ``raw``. Raises ``ValueError`` if it is invalid or truncated."""
        version, fields, body = split_message(raw)
        length = field(fields, "Content-Length") or ""
        if not (
            version.startswith("WARC/")
            and length.isdecimal()
            and int(length) <= len(body)
        ):
            raise ValueError("not a whole WARC record")
        return cls(fields, body[: int(length)])

    def __getitem__(self, name: str) -> str | None:
        return self._by_name.get(name.lower())

    @cached_property
    def _by_name(self) -> dict[str, str]:
        return {name.lower(): value for name, value in reversed(self.fields)}

    def __bytes__(self) -> bytes:
        """Serialize the record, percent-encoding line breaks in fields to prevent header injection."""
        lines = [
            f"{key}: {value}"
            for key, value in self.fields
            if key.lower() != "content-length"
        ]
        escaped_lines = (
            line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
        )
        header = "\r\n".join(
            ["WARC/1.1", *escaped_lines, f"Content-Length: {len(self.block)}"]
        )
        return b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), self.block)


def split_message(raw: bytes) -> tuple[str, Fields, bytes]:
    """Split a WARC record or HTTP message into its start line, header fields and body."""
    header, *rest = _HEADER_END_PATTERN.split(raw, maxsplit=1)
    text = header.decode(errors="replace")
    if "\n " in text or "\n\t" in text:
        text = _CONTINUATION_PATTERN.sub(" ", text)
    return (
        text.partition("\n")[0].strip(),
        _FIELD_PATTERN.findall(text),
        rest[0] if rest else b"",
    )


def field(fields: Fields, name: str) -> str | None:
    """Return the first value of the header field ``name``, matched case-insensitively."""
    name = name.lower()
    return next((value for key, value in fields if key.lower() == name), None)


def digest(content: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def write_archives(records: DataFrame, folder: str, level: int = 3) -> DataFrame:
    """Write each partition's ``record`` values to a ``.warc.gz`` file in the new ``folder``.

    Returns the ``index`` table committed alongside the files, which maps each ``record_id`` to its
    file ``path`` and the ``offset`` and ``length`` of its gzip member. Null records are dropped.
    """
    spark = records.sparkSession
    folder_uri = files.qualify_path(spark, folder)
    write_partition = partial(_write_archive, folder_uri, level)
    map_batches(
        records.select("record").dropna(), write_partition, INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")
    index_df = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    return index_df.withColumn("path", F.concat(F.lit(f"{folder_uri}/"), "file")).drop(
        "file"
    )


def read_archives(paths: DataFrame) -> DataFrame:
    """Read every ``record`` from the plain or gzipped WARC files at the URIs in column ``path``.

    Each file is streamed by a single task. A corrupt or truncated file fails the job.
    """
    partitioned_paths = (
        paths.select("path")
        .dropna()
        .distinct()
        .repartition(get_task_count(paths.sparkSession))
    )
    return map_batches(partitioned_paths, _read_archives, "record binary")


def _write_archive(folder: str, level: int, batches: Batches) -> Batches:
    slices = slice_batches(batches, "record")
    if (first_batch := next(slices, None)) is None:
        return
    name = attempt_file_name(TaskContext.get().partitionId(), ".warc.gz")
    bytes_written = 0
    with create_file(f"{folder}/{name}") as file:
        for batch in chain([first_batch], slices):
            records = batch["record"].to_pylist()
            members = [zlib.compress(record, level, wbits=31) for record in records]
            offsets = bytes_written + lengths_to_offsets(
                [len(member) for member in members]
            )
            bytes_written += file.write(b"".join(members))
            record_ids = [
                match and match[1] for match in map(_RECORD_ID_PATTERN.search, records)
            ]
            record_ids = [raw and raw.decode(errors="replace") for raw in record_ids]
            yield pa.record_batch(
                {
                    "record_id": pa.array(record_ids, pa.string()),
                    "file": pa.repeat(name, len(records)),
                    "offset": offsets[:-1],
                    "length": np.diff(offsets),
                }
            )


def _read_archives(batches: Batches) -> Batches:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_file(path) as file:
            stream = io.BufferedReader(file, _READ_BYTES)
            is_gzip = stream.peek(2).startswith(b"\x1f\x8b")
            for records in _iter_record_batches(
                gzip.GzipFile(fileobj=stream) if is_gzip else stream
            ):
                yield pa.record_batch({"record": pa.array(records, pa.binary())})


def _iter_record_batches(stream: BinaryIO) -> Iterator[list[bytes]]:
    buffer = b""
    while chunk := stream.read(max(_READ_BYTES, len(buffer))):
        buffer, records, start = buffer + chunk, [], 0
        while True:
            start = _BLANK_LINES_PATTERN.match(buffer, start).end()
            if not b"WARC/".startswith(buffer[start : start + 5]):
                raise ValueError("not a WARC record")
            if not (header_end := _HEADER_END_PATTERN.search(buffer, start)):
                break
            if not (
                length_match := _CONTENT_LENGTH_PATTERN.search(
                    buffer, start, header_end.start()
                )
            ):
                raise ValueError("a WARC record has no length")
            if (end := header_end.end() + int(length_match[1])) > len(buffer):
                break
            records.append(buffer[start:end] + b"\r\n\r\n")
            start = end
        buffer = buffer[start:]
        yield records
    if buffer:
        raise ValueError("the last WARC record is cut off")
