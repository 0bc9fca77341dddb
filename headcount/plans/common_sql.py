"""DuckDB SQL fragments shared by the reference queries."""

HOUR = 3_600_000
DAY = 24 * HOUR

ENVELOPES = """
texts AS (SELECT *, try(decode(value)) AS text FROM rsvp_log),
forms AS (
    SELECT *, CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'missing'
                   WHEN try(json_type(text)) = 'VARCHAR' THEN 'wrapped'
                   WHEN try(json_type(text)) = 'OBJECT' THEN 'bare'
                   ELSE 'broken' END AS form
    FROM texts),
envelopes AS (
    SELECT "partition" AS log_partition, "offset" AS log_offset, "timestamp" AS arrived_at,
           value, text, form,
           CASE form WHEN 'wrapped' THEN text ->> '$' WHEN 'bare' THEN text END AS document
    FROM forms)"""

WRAPPED_LINE = r"""('"' || array_to_string([
    CASE WHEN c IN ('"', '\') THEN '\' || c
         WHEN c = '' OR unicode(c) BETWEEN 32 AND 126 THEN c
         WHEN unicode(c) IN (8, 9, 10, 12, 13) THEN '\' || substr('btn.fr', unicode(c) - 7, 1)
         WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
         ELSE printf('\u%04x\u%04x', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024)
    END FOR c IN string_split(line, '')], '') || '"')"""

LOG_NEWEST_FIRST = "arrived_at DESC, log_partition DESC, log_offset DESC"
ARCHIVE_NEWEST_FIRST = "arrived_at DESC, msg_id DESC"
JOINED_TOPICS = "coalesce(array_to_string(group_topics, '|'), '')"
EVENT_COLUMNS = (
    'event_name, "time", group_name, group_country, group_city, group_topics'
)
OUTPUT_EVENT_COLUMNS = (
    f'event_name, "time" AS event_time, group_name, group_country, group_city, '
    f"{JOINED_TOPICS} AS topics"
)


def floor_to(value: str, unit: int) -> str:
    """Return SQL that rounds ``value`` down to a multiple of ``unit``."""
    return f"(({value}) - ((({value}) % {unit}) + {unit}) % {unit})"


def epoch_ms(timestamp: str) -> str:
    """Return SQL that converts a timestamp expression to epoch milliseconds."""
    return f"({floor_to(f'epoch_us({timestamp})', 1000)} // 1000)"


def at(utc_datetime: str) -> str:
    """Return SQL that converts a UTC datetime literal to epoch milliseconds."""
    return f"epoch_ms(TIMESTAMP '{utc_datetime}')"


def clock_hour(time_ms: str) -> str:
    """Return SQL that extracts the UTC hour of day from epoch milliseconds."""
    return f"(((({time_ms}) % {DAY}) + {DAY}) % {DAY} // {HOUR})::INT"


def label(time_ms: str) -> str:
    """Return SQL that formats epoch milliseconds as an hour label such as ``4:00``."""
    return f"({clock_hour(time_ms)} || ':00')"


def numeric(id_expr: str) -> str:
    """Return SQL that parses a string ID as an integer, yielding null if it is invalid."""
    digits = (
        rf"regexp_extract({id_expr}, '^[ \t\n\v\f\r]*([+-]?[0-9]+)[ \t\n\v\f\r]*$', 1)"
    )
    return f"try_cast({digits} AS BIGINT)"


def explode_to_runs(relation: str, hours: int) -> str:
    """Return SQL that repeats each row per ``run_ms`` whose ``hours`` window contains its mtime."""
    first_run_ms = f"{floor_to('mtime', HOUR)} + {2 * HOUR}"
    return f"(SELECT *, {first_run_ms} + unnest(range({hours})) * {HOUR} AS run_ms FROM {relation})"


def occurrences(relation: str) -> str:
    """Return SQL that explodes ``group_topics`` into one row per non-null ``topic``."""
    return f"(FROM (SELECT *, unnest(group_topics) AS topic FROM {relation}) WHERE topic IS NOT NULL)"


def json_integer(value: str, path: str) -> str:
    """Return SQL that extracts the 64-bit integer at a JSON ``path``, or null if there is none."""
    return (
        f"CASE WHEN json_type({value}, '$.{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast({value} ->> '$.{path}' AS BIGINT) END"
    )


def json_text(value: str, path: str) -> str:
    """Return SQL that extracts the string or integer at a JSON ``path`` as text, otherwise null."""
    text = f"json_extract_string({value}, '$.{path}')"
    return (
        f"CASE WHEN json_type({value}, '$.{path}') = 'VARCHAR' "
        f"OR regexp_full_match({text}, '-?[0-9]+') THEN {text} END"
    )


def lower_case_escapes(json: str) -> str:
    """Return SQL that casts JSON to text and lowercases the hex digits in Unicode escapes."""
    parts = rf"regexp_extract_all(({json})::VARCHAR, '\\u....|\\.|[^\\]+')"
    return rf"array_to_string([if(part[:2] = '\u', lower(part), part) FOR part IN {parts}], '')"


def latest_by_key(relation: str, keys: str, order_by: str = LOG_NEWEST_FIRST) -> str:
    """Return SQL that selects the latest row per key. ``order_by`` must sort newest first."""
    window_spec = f"PARTITION BY {keys} ORDER BY {order_by}"
    return f"(FROM {relation} QUALIFY row_number() OVER ({window_spec}) = 1)"


def parse_documents(relation: str) -> str:
    """Return SQL that parses ``document`` into record fields, keeping only JSON objects."""
    return f"""(
    SELECT * EXCLUDE (object), {json_integer("object", "mtime")} AS mtime,
           {json_text("object", "event.event_id")} AS event_id,
           {json_text("object", "event.event_name")} AS event_name,
           {json_integer("object", "event.time")} AS "time",
           {json_integer("object", "group.group_id")} AS group_id,
           {json_text("object", "group.group_name")} AS group_name,
           {json_text("object", "group.group_city")} AS group_city,
           {json_text("object", "group.group_state")} AS group_state,
           {json_text("object", "group.group_country")} AS group_country,
           CASE WHEN json_type(object, '$.group.group_topics') = 'ARRAY' THEN
               [{json_text("entry", "topic_name")}
                FOR entry IN json_extract(object, '$.group.group_topics[*]')]
           END AS group_topics
    FROM (SELECT *, CASE WHEN try(json_type(document)) = 'OBJECT' THEN document END AS object
          FROM {relation})
    WHERE object IS NOT NULL)"""


LOG_RECORDS = f"{ENVELOPES},\nlogged AS {parse_documents('envelopes')}"
LOG_EVENTS = f"""{LOG_RECORDS},
logged_events AS (
    SELECT * REPLACE ({numeric("event_id")} AS event_id) FROM logged
    WHERE {numeric("event_id")} IS NOT NULL AND group_id IS NOT NULL)"""
ARCHIVE_RECORDS = """
archived AS (
    SELECT DISTINCT * REPLACE ([entry.topic_name FOR entry IN group_topics] AS group_topics)
    FROM rsvp_archive)"""
GROUP_TOPICS = f"""{ARCHIVE_RECORDS},
latest_lists AS (
    FROM archived WHERE group_id IS NOT NULL AND group_topics IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY {ARCHIVE_NEWEST_FIRST}) = 1),
listings AS (SELECT DISTINCT group_id, topic FROM {occurrences("latest_lists")})"""

MESSAGE_TIMESTAMP = (
    f"CASE WHEN mtime >= 0 AND mtime < {at('10000-01-01')} THEN epoch_ms(mtime) END"
)
IN_SIX_HOUR_WINDOW = (
    f"mtime >= {at('2024-01-15 22:00')} AND mtime < {at('2024-01-16 04:00')}"
)
IN_THREE_HOUR_WINDOW = (
    f"mtime >= {at('2024-01-16 01:00')} AND mtime < {at('2024-01-16 04:00')}"
)
