"""Strict JSON handling on top of Spark's permissive JSON functions.

By default, ``from_json`` accepts single quotes and NaN and ignores content after the first value.
``STRICT_JSON_OPTIONS`` disables the first two. To detect trailing content, the ``END_MARK``
sentinel is appended so that the parser only reaches it if the input held exactly one value. Each
process generates a random sentinel, so input data cannot spoof it.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_MARK = str(10**37 + secrets.randbelow(9 * 10**37))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def starts_with_token(text: Column, character: str) -> Column:
    """Check whether the first character after any JSON whitespace is ``character``."""
    return text.startswith(character) | text.rlike(rf"\A[ \t\r\n]+[{character}]")


def parse_single_value(text: Column) -> Column:
    """Parse ``text`` as exactly one JSON value; null if it is malformed or not valid UTF-8.

    A string literal yields its content; any other value yields its JSON text.
    """

    def extract_value(items: Column) -> Column:
        value = F.get(items, 0)
        # Invalid UTF-8 decodes to U+FFFD, so only values that contain it need the slow check.
        is_utf8 = ~value.contains("\ufffd") | F.is_valid_utf8(text)
        return F.when(
            (F.size(items) == 2) & (F.get(items, 1) == END_MARK) & is_utf8, value
        )

    json_array = F.concat(F.lit("["), text, F.lit(f",{END_MARK}]"))
    return bind_once(
        F.from_json(json_array, "array<string>", STRICT_JSON_OPTIONS), extract_value
    )


def is_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON object."""
    return starts_with_token(text, "{") & parse_single_value(text).isNotNull()


def append_sentinel_key(text: Column) -> Column:
    """Add ``END_MARK`` as the last key of ``text``; null unless it ends with a closing brace.

    If parsing finds the key, ``is_object`` holds without a separate check. A missing key is
    inconclusive: the object may be empty or have trailing whitespace.
    """
    with_sentinel = F.concat(_trim_bytes(text, 0, 1), F.lit(f',"{END_MARK}":true}}'))
    return F.when(text.endswith("}"), with_sentinel)


def compact_json(value: Column) -> Column:
    """Serialize a struct to JSON with explicit nulls, short escapes and lowercase hex digits."""
    text = F.to_json(value, {"ignoreNullFields": "false"})
    return bind_once(F.split(text, r"\\u"), _join_with_lower_case_hex)


def string_literal(text: Column, ascii_only: bool = False) -> Column:
    """Encode ``text`` as a JSON string literal, with short escapes and lowercase hex digits.

    With ``ascii_only``, every character outside U+0020 to U+007E is escaped.
    """
    json_array = F.to_json(
        F.array(text), {"writeNonAsciiCharacterAsCodePoint": str(ascii_only)}
    )
    normalized = bind_once(F.split(json_array, r"\\u"), _join_with_lower_case_hex)
    if ascii_only:
        normalized = bind_once(normalized, _escape_delete_character)
    return F.when(
        text.isNotNull(),
        bind_once(normalized, lambda encoded: _trim_bytes(encoded, 1, 1)),
    )


def _escape_delete_character(text: Column) -> Column:
    escaped = F.replace(text, F.lit("\x7f"), F.lit("\\u007f"))
    return F.when(text.contains("\x7f"), escaped).otherwise(text)


def _join_with_lower_case_hex(pieces: Column) -> Column:
    """Rejoin JSON text split on backslash-``u``, lowercasing the hex digits of Unicode escapes.

    A split point is a Unicode escape unless an odd number of backslashes precedes it.
    """

    def lowercase_hex(piece: Column, index: Column) -> Column:
        previous = F.get(pieces, index - 1)
        is_escaped = previous.endswith("\\") & previous.rlike(r"(?<!\\)(?:\\\\)*+\\\z")
        hex_digits = F.lower(F.substring(piece, 1, 4))
        return F.when((index == 0) | is_escaped, piece).otherwise(
            F.overlay(piece, hex_digits, 1)
        )

    return F.array_join(F.transform(pieces, lowercase_hex), "\\u")


def _trim_bytes(text: Column, leading: int, trailing: int) -> Column:
    """Trim ASCII characters from the ends. Slicing bytes avoids counting all the characters."""
    num_bytes = F.octet_length(text) - (leading + trailing)
    return F.substring(text.cast("binary"), leading + 1, num_bytes).cast("string")
