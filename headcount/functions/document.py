"""The declared schema of an RSVP document, and its conversion to a flat record."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from headcount.functions.json_text import (
    END_MARK,
    STRICT_JSON_OPTIONS,
    is_object,
    bind_once,
    append_sentinel_key,
)

# The JSON path of each record field, mapped to its data type in the record.
RECORD_PATHS = {
    "mtime": "bigint",
    "event.event_id": "string",
    "event.event_name": "string",
    "event.time": "bigint",
    "group.group_id": "bigint",
    "group.group_name": "string",
    "group.group_city": "string",
    "group.group_state": "string",
    "group.group_country": "string",
    "group.group_topics": "array<string>",
}
# A member's response isn't part of the record, but its fields can be requested in the same way.
ANSWER_PATHS = {"response": "string", "guests": "bigint", "member.member_id": "bigint"}

SECTIONS = ("event", "group")
DECLARED_PATHS = [*SECTIONS, *RECORD_PATHS]
RECORD_TYPES = {path.rpartition(".")[2]: dtype for path, dtype in RECORD_PATHS.items()}
RECORD_FIELDS = tuple(RECORD_TYPES)

_PATHS = RECORD_PATHS | ANSWER_PATHS
_FIELD_TYPES = {path.rpartition(".")[2]: dtype for path, dtype in _PATHS.items()}
_FIELD_SECTIONS = {
    field: path.rpartition(".")[0] for field, path in zip(_FIELD_TYPES, _PATHS)
}

# Spark coerces any JSON value into a string field. Match prefixes that suggest a type mismatch.
_MAYBE_NON_STRING_PATTERN = r"\n(?:[\[{]|true|false|-?[0-9]+[.eE])"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+")'
_STRING_TAG = "_"


def parse_record(document: Column, fields: Sequence[str] = RECORD_FIELDS) -> Column:
    """Parse a document into a flat struct of ``fields``; null unless it is one valid JSON object.

    Missing and wrongly typed fields become null without affecting the others; only integers are
    coerced to strings. ``group_topics`` becomes an array of names. Unrequested fields are skipped,
    so requesting fewer is faster.

    A clean document is parsed once. Any other takes a slower fallback path, which distinguishes
    syntax errors from type mismatches, and actual strings from values coerced to strings.
    """
    fast_parse = F.from_json(
        append_sentinel_key(document),
        f"{_build_schema(fields, 'struct<topic_name string>')}, `{END_MARK}` boolean, complaint string",
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "complaint"},
    )

    def flatten_or_reparse(parsed: Column) -> Column:
        values = _extract_fields(parsed, fields)
        if "group_topics" in values:
            values["group_topics"] = values["group_topics"]["topic_name"]
        is_clean = parsed[END_MARK] & parsed["complaint"].isNull()
        if string_cols := [
            value for name, value in values.items() if "string" in _FIELD_TYPES[name]
        ]:
            is_clean &= ~F.concat_ws("\n", F.lit(""), *string_cols).rlike(
                _MAYBE_NON_STRING_PATTERN
            )
        fallback_parse = _parse_with_tagged_strings(document, fields)
        return F.when(is_clean, _build_struct(values)).when(
            is_object(document), fallback_parse
        )

    return bind_once(fast_parse, flatten_or_reparse)


def extract_field_paths(document: Column) -> Column:
    """Return the distinct keys of a document and its ``SECTIONS``; null if not a JSON object."""

    def get_top_level_keys(keys: Column) -> Column:
        has_sentinel = F.try_element_at(keys, F.lit(-1)) == END_MARK
        return F.when(has_sentinel, F.slice(keys, 1, F.size(keys) - 1)).when(
            is_object(document), F.json_object_keys(document)
        )

    def get_section_paths(parsed: Column, section: str) -> Column:
        keys = F.coalesce(F.map_keys(parsed[section]), F.array())
        return F.transform(keys, lambda key: F.concat(F.lit(f"{section}."), key))

    sections = F.from_json(
        document, ", ".join(f"`{name}` map<string,string>" for name in SECTIONS)
    )
    return F.array_union(
        bind_once(
            F.json_object_keys(append_sentinel_key(document)), get_top_level_keys
        ),
        bind_once(
            sections,
            lambda parsed: F.concat(
                *(get_section_paths(parsed, name) for name in SECTIONS)
            ),
        ),
    )


def _parse_with_tagged_strings(document: Column, fields: Sequence[str]) -> Column:
    """Prefix every string with a tag before parsing, so untagged values are known non-strings."""

    def untag_string(raw: Column) -> Column:
        is_integer = raw.rlike(r"\A-?[0-9]+\z")
        return F.when(raw.startswith(_STRING_TAG), F.substr(raw, F.lit(2))).when(
            is_integer, raw
        )

    def extract_topic_name(entry: Column) -> Column:
        topic = F.from_json(
            F.when(entry.startswith("{"), entry), f"{_STRING_TAG}topic_name string"
        )
        return bind_once(topic[f"{_STRING_TAG}topic_name"], untag_string)

    def untag_record(parsed: Column) -> Column:
        values = _extract_fields(parsed, fields, _STRING_TAG)
        values |= {
            name: untag_string(raw)
            for name, raw in values.items()
            if _FIELD_TYPES[name] == "string"
        }
        if "group_topics" in values:
            values["group_topics"] = F.transform(
                values["group_topics"], extract_topic_name
            )
        return _build_struct(values)

    tagged = F.regexp_replace(document, _STRING_LITERAL, f'"{_STRING_TAG}$1')
    return bind_once(
        F.from_json(tagged, _build_schema(fields, "string", _STRING_TAG)), untag_record
    )


def _extract_fields(
    parsed: Column, fields: Sequence[str], tag: str = ""
) -> dict[str, Column]:
    return {
        name: (
            parsed[tag + _FIELD_SECTIONS[name]] if _FIELD_SECTIONS[name] else parsed
        )[tag + name]
        for name in fields
    }


def _build_struct(values: dict[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in values.items()))


def _build_schema(fields: Sequence[str], topic_type: str, tag: str = "") -> str:
    types = {**_FIELD_TYPES, "group_topics": f"array<{topic_type}>"}

    def get_field_ddl(section: str) -> list[str]:
        return [
            f"`{tag}{name}` {types[name]}"
            for name in fields
            if _FIELD_SECTIONS[name] == section
        ]

    sections = sorted({_FIELD_SECTIONS[name] for name in fields} - {""})
    section_ddl = [
        f"`{tag}{name}` struct<{', '.join(get_field_ddl(name))}>" for name in sections
    ]
    return ", ".join([*get_field_ddl(""), *section_ddl])
