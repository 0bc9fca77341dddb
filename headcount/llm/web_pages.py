"""Decode HTTP response bodies and extract page text, titles and links.

The markup patterns also match at the end of the input, so unclosed markup is parsed in linear time.
"""

import codecs
import html
import re
import zlib
from dataclasses import dataclass

from headcount.llm.warc import Fields, field

# HTML elements that start a new line, and those whose content is never rendered.
_BLOCK_TAGS = (
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr li main nav ol option p pre section "
    "summary table td th title tr ul"
).split()
_HIDDEN_TAGS = "script style noscript template".split()

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | ({"|".join(_HIDDEN_TAGS)})(?=[\s/>]).*?(?:</\1\s*>|\Z)
            | (/?[a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)
            | [!?/][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_LINE_BREAK_TAGS = frozenset(_BLOCK_TAGS) | {f"/{name}" for name in _BLOCK_TAGS}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_CHARSET_PATTERN = re.compile(
    r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE | re.ASCII
)
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*+([0-9a-fA-F]++)[^\n]*+\n")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{99,};?")


@dataclass(frozen=True)
class Page:
    """A parsed HTML page: visible text (one line per block element), title, meta tags and links."""

    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[str]

    @classmethod
    def parse(cls, markup: str) -> "Page":
        leading_text, *parts = _MARKUP_PATTERN.split(markup)
        lines = []
        fragments = [leading_text]
        title = None
        metas = []
        links = []
        for tag, attributes, text in zip(parts[1::4], parts[2::4], parts[3::4]):
            tag = tag and tag.lower()
            if tag in _LINE_BREAK_TAGS and fragments:
                lines.append(_normalize_text(fragments))
                if tag == "/title" and title is None:
                    title = lines[-1]
                fragments = []
            elif tag == "meta":
                metas.append(_parse_attributes(attributes))
            elif tag == "a":
                links.append(_parse_attributes(attributes).get("href"))
            if text:
                fragments.append(text)
        text = "\n".join(filter(None, [*lines, _normalize_text(fragments)]))
        return cls(text, title, metas, list(filter(None, links)))


def decode_http_body(headers: Fields, body: bytes, max_bytes: int) -> bytes:
    """Dechunk and decompress ``body``. Raises ``ValueError`` if it can't be decoded."""
    if "chunked" in (field(headers, "Transfer-Encoding") or "").lower():
        chunks, position = [], 0
        while (size_match := _CHUNK_SIZE_PATTERN.match(body, position)) and (
            size := int(size_match[1], 16)
        ):
            position = min(size_match.end() + size, len(body))
            chunks.append(body[size_match.end() : position])
        # Some crawlers dechunk the body but keep the Transfer-Encoding header.
        body = b"".join(chunks) if chunks or size_match else body
    encoding = (field(headers, "Content-Encoding") or "identity").lower()
    if encoding == "identity":
        return body
    decompressor = zlib.decompressobj(wbits=zlib.MAX_WBITS | 32)
    try:
        decompressed = decompressor.decompress(body, max_bytes)
    except zlib.error as error:
        raise ValueError(f"can't undo the content encoding {encoding}") from error
    if not decompressor.eof:
        raise ValueError(f"the compressed body is cut off or exceeds {max_bytes} bytes")
    return decompressed


def decode(body: bytes, content_type: str) -> str:
    """Decode ``body`` using the charset from its BOM, header or markup, falling back to UTF-8."""
    if body.startswith(codecs.BOM_UTF8):
        return body.decode("utf-8-sig", "replace")
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    charset_match = _CHARSET_PATTERN.search(content_type) or _CHARSET_PATTERN.search(
        body[:1024].decode("latin-1")
    )
    try:
        # Some codecs produce lone surrogates, which can't be stored as UTF-8.
        text = body.decode(charset_match[1] if charset_match else "utf-8", "replace")
        return text.encode(errors="replace").decode()
    except (LookupError, UnicodeError):
        return body.decode(errors="replace")


def _normalize_text(fragments: list[str]) -> str:
    return " ".join(_unescape("".join(fragments)).split())


def _parse_attributes(source: str) -> dict[str, str]:
    matches = _ATTRIBUTE_PATTERN.findall(source)
    return {name.lower(): _unescape("".join(values)) for name, *values in matches}


def _unescape(text: str) -> str:
    return (
        html.unescape(_OVERLONG_CHARREF_PATTERN.sub("�", text)) if "&" in text else text
    )
