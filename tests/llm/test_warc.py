"""Tests for WARC files and their derived records. All pages and responses are synthetic."""

import gzip
import io
import json
import time
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from headcount.llm import warc, warc_derivatives
from headcount.llm.warc import Record
from headcount.llm.web_pages import Page
from tests.llm.corpus import make_df

HTML = "Content-Type: text/html"
PAGE = (
    '<!DOCTYPE html><html><head><title>A &amp; B</title><meta name=robots content="no>index">'
    '<script>var end = "</p>";</script><style>p {}</style></head><body><!-- <p>hidden</p> -->'
    "<h1>Caf&eacute;</h1><p>One <b>bold</b>\n word<br>1 < 2<P><a href='/x?a=1&amp;b'>link</a>"
).encode()
TEXT = "A & B\nCafé\nOne bold word\n1 < 2\nlink"


def response(name: str, body: bytes, *headers: str, kind: str = "response") -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", f"<urn:test:{name}>"),
        ("WARC-Date", "2024-01-16T05:00:00Z"),
        ("WARC-Target-URI", f"https://example.org/{name}"),
    ]
    return bytes(Record(fields, block))


def records(spark, raw_records):
    return make_df(spark, [(raw,) for raw in raw_records], "record binary")


def derived(spark, *raw_records) -> list[Record]:
    rows = warc_derivatives.derive_records(
        records(spark, raw_records), most_inflated_bytes=10_000
    ).collect()
    return [Record.parse(bytes(row.record)) for row in rows]


def test_derived_records_reference_response_and_preserve_headers_and_digests(spark):
    raw = response("a", PAGE, HTML, "Link: one", "Link: two,\r\n three")
    metadata, conversion, *duplicates = derived(
        spark, raw, raw, response("b", b"", kind="request")
    )
    assert duplicates == [metadata, conversion]
    assert (conversion["WARC-Type"], conversion.block.decode()) == ("conversion", TEXT)
    assert metadata["WARC-Record-ID"] != conversion["WARC-Record-ID"]
    for record in (metadata, conversion):
        assert record["WARC-Refers-To"] == "<urn:test:a>"
        assert record["WARC-Target-URI"] == "https://example.org/a"
        assert record["WARC-Refers-To-Date"] == "2024-01-16T05:00:00Z"
        assert record["WARC-Block-Digest"] == warc.digest(record.block)
        assert record["Source-Block-Digest"] == warc.digest(Record.parse(raw).block)
        assert record["Source-Payload-Digest"] == warc.digest(PAGE)
    metadata_block = json.loads(metadata.block)
    assert list(map(tuple, metadata_block["warc_headers"])) == Record.parse(raw).fields
    assert metadata_block["http_headers"][1:] == [
        ["Link", "one"],
        ["Link", "two, three"],
    ]
    assert metadata_block["metas"] == [{"name": "robots", "content": "no>index"}]
    assert (metadata_block["title"], metadata_block["links"]) == ("A & B", ["/x?a=1&b"])
    assert warc.digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_extracts_text_or_reports_error_for_each_body_type(spark):
    gzipped = gzip.compress(PAGE)
    chunked = b"9;x\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:9],
        len(gzipped) - 9,
        gzipped[9:],
    )
    cases = {
        "chunks": (
            TEXT,
            chunked,
            "Transfer-Encoding: chunked",
            "Content-Encoding: gzip",
        ),
        "header": ("é", b"\xe9", f"{HTML}; charset=ISO-8859-1"),
        "meta": ("я", b"<meta charset=windows-1251>\xff", HTML),
        "mark": ("é", "é".encode("utf-16"), HTML),
        "unknown": ("�", b"\xff", f"{HTML}; charset=none"),
        "plain": (" <b>\n", b" <b>\n", "Content-Type: text/plain"),
        "empty": ("", b"", HTML),
        "long": ("\n".join(["word"] * 200_000), b"<p>word" * 200_000, HTML),
        "image": (None, b"\x89PNG", "Content-Type: image/png"),
        "bomb": (None, gzip.compress(bytes(10**6)), "Content-Encoding: gzip"),
    }
    responses = [response(name, *args) for name, (_, *args) in cases.items()]
    actual = derived(spark, *responses, None, b"junk", responses[0][:-9])
    texts = {
        r["WARC-Refers-To"]: r.block.decode()
        for r in actual
        if r["WARC-Type"] == "conversion"
    }
    assert [texts.get(f"<urn:test:{name}>") for name in cases] == [
        case[0] for case in cases.values()
    ]
    metadata_blocks = [
        json.loads(record.block)
        for record in actual
        if record["WARC-Type"] == "metadata"
    ]
    assert ["problem" in block for block in metadata_blocks] == [False] * 9 + [True] * 4


def test_archives_round_trip_with_full_and_offset_reads(spark, tmp_path):
    responses = [
        response(str(n), b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n" * n)
        for n in range(20)
    ]
    index_df = warc.write_archives(
        records(spark, [*responses, None]).repartition(3), str(tmp_path)
    )
    assert sorted(
        row.record for row in warc.read_archives(index_df).collect()
    ) == sorted(responses)
    for row in index_df.collect():
        archive_bytes = Path(unquote(urlsplit(row.path).path)).read_bytes()
        member = gzip.decompress(archive_bytes[row.offset : row.offset + row.length])
        assert Record.parse(member)["WARC-Record-ID"] == row.record_id


def test_reads_uncompressed_file_and_fails_on_truncated_file(spark, tmp_path):
    path = tmp_path / "plain.warc"
    raw = response("a", PAGE)
    paths_df = make_df(spark, [(path.as_uri(),)], "path string")
    path.write_bytes(raw * 2)
    assert [row.record for row in warc.read_archives(paths_df).collect()] == [raw] * 2
    path.write_bytes(raw + raw[:-20])
    with pytest.raises(PythonException, match="cut off"):
        warc.read_archives(paths_df).collect()


@pytest.mark.parametrize("read_bytes", [1, 7, 100])
def test_parses_records_across_read_boundaries(monkeypatch, read_bytes):
    monkeypatch.setattr(warc, "_READ_BYTES", read_bytes)
    responses = [response("a", b"\r\n" * length) for length in range(40)]
    assert (
        sum(warc._iter_record_batches(io.BytesIO(b"".join(responses))), []) == responses
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    index_df = warc.write_archives(
        warc_derivatives.derive_records(records(spark, [])), str(tmp_path)
    )
    assert (
        warc_derivatives.describe_records(warc.read_archives(index_df)).collect() == []
    )


def test_escapes_crlf_to_prevent_header_injection():
    parsed = Record.parse(
        bytes(Record([("WARC-Target-URI", "a\r\nWARC-Type: x")], b""))
    )
    assert parsed.fields == [
        ("WARC-Target-URI", "a%0D%0AWARC-Type: x"),
        ("Content-Length", "0"),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"<>/!-='\" &#;9a", "script", "<a ", "<meta ", "</title>"])
    )
)
def test_extracts_text_from_arbitrary_markup(fragments):
    assert Page.parse("".join(fragments)).text.encode() is not None


@pytest.mark.parametrize(
    "opening", ["<a ", "<!--", "<script>", '<a b="', "<a b= ", "&#9", "9"]
)
def test_parses_unclosed_markup_in_linear_time(opening):
    start = time.process_time()
    Page.parse("&#" + opening * 100_000)
    assert time.process_time() - start < 5
