"""The log's wire format: a JSON document, double-encoded as a JSON string."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from headcount.functions.json_text import (
    starts_with_token,
    parse_single_value,
    string_literal,
    bind_once,
)

_TIME_PREFIX_STEP_MS = 1_000_000
_MAX_TIME_PREFIXES = 200


def wrap(line: Column) -> Column:
    """Encode a feed line as a message value: one ASCII-only JSON string literal."""
    return string_literal(line, ascii_only=True).cast("binary")


def unwrap(value: Column) -> Column:
    """Decode a message value into a struct of ``form`` and ``document``.

    ``wrapped`` values yield the literal's content, JSON or not, and ``bare`` objects pass through
    as text. ``missing`` (null or empty) and ``broken`` (anything else) values have a null document.
    """
    text = value.cast("string")

    def build_result(form: str, document: Column | None = None) -> Column:
        return F.struct(
            F.lit(form).alias("form"), F.lit(document).cast("string").alias("document")
        )

    def classify(content: Column) -> Column:
        return (
            F.when(value.isNull() | (F.length(value) == 0), build_result("missing"))
            .when(content.isNull(), build_result("broken"))
            .when(starts_with_token(text, '"'), build_result("wrapped", content))
            .when(starts_with_token(text, "{"), build_result("bare", text))
            .otherwise(build_result("broken"))
        )

    return bind_once(parse_single_value(text), classify)


def legacy_unwrap(value: Column) -> Column:
    """Reproduce the legacy decoder: remove backslashes, then the first and last character.

    This corrupts quoted names and turns an escaped U+00E9 into ``u00e9``. It is kept only to
    detect that corruption.
    """
    return bind_once(
        F.replace(value.cast("string"), F.lit("\\")),
        lambda text: F.substring(text, 2, F.length(text) - 2),
    )


def may_contain_timestamp(value: Column, start_ms: int, end_ms: int) -> Column | None:
    """Build a prefilter that is false only if ``value`` has no integer in ``[start_ms, end_ms)``.

    Timestamps in a short window share a prefix, and searching for it is much cheaper than parsing.
    Values with a Unicode-escaped digit always pass, so there are no false negatives.
    Returns None if the window is too long, or too close to 1970, for the search to be worthwhile.
    """
    prefixes = range(
        start_ms // _TIME_PREFIX_STEP_MS, (end_ms - 1) // _TIME_PREFIX_STEP_MS + 1
    )
    if prefixes.start < 100 or len(prefixes) > _MAX_TIME_PREFIXES:
        return None
    text = value.cast("string")
    has_match = text.rlike(r"\\u003")
    # A regex that starts with a literal is much faster than one that starts with an alternation.
    for stem in sorted({prefix // 100 for prefix in prefixes}):
        suffixes = "|".join(
            f"{prefix % 100:02d}" for prefix in prefixes if prefix // 100 == stem
        )
        has_match = text.rlike(f"{stem}(?:{suffixes})") | has_match
    return has_match
