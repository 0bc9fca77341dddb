"""Generate small input tables with a high density of edge cases.

Values are drawn from small pools, so ties, duplicates and hot keys are frequent. All data,
including the malformed messages, is synthetic.
"""

import random
from pathlib import Path

from headcount.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, to_ms
from tests.builders import document, to_datetime, record, wrapped, write_file

# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
NAMES = [
    "Chess",
    "chess",
    "Chess ",
    "",
    'Say "hi"',
    "a\\b\tc\n",
    "Café",
    "Café",
    "～",
    "😀",
]
GARBLED_NAMES = ["Cafu00e9", "ud83dude00", "abtcn"]
TOPICS = [*NAMES, "Go", "Tea", "Maps", "a|b"]
COUNTRIES = ["us", "us", "us", "US", "", "fr"]
STATES = ["NV", "NV", "", "QT", "nv"]
CITIES = ["Reno", "Reno", "Reno", "reno", "Reno ", "", "Orléans"]
EVENT_IDS = [
    "7",
    "7",
    "7",
    "007",
    " 7\t",
    "+7",
    "-7",
    "0",
    "",
    "abc",
    "7.0",
    "9" * 19,
    "٧",
]
EDGE_CASE_TIMES = [
    0,
    -1,
    -HOUR_MS,
    -HOUR_MS - 1,
    1_705_370_000,
    to_ms("2031-03-09 07:30"),
]
MALFORMED_MESSAGES = [
    None,
    b"",
    b" ",
    b"\xff\xfe",
    b"[]",
    b'"[]"',
    b"12",
    b'"{\\"mtime\\":1"',
    b"{}{}",
]
BOUNDARY_HOURS = [
    to_ms(text)
    for text in (
        "2024-01-13 14:00",
        "2024-01-13 18:00",
        "2024-01-15 23:00",
        "2024-01-16 03:00",
    )
]


def write_tables(data_dir: Path, seed: int) -> None:
    for name, rows in tables(seed).items():
        write_file(data_dir / f"{name}.parquet", name, rows)


def tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    group_ids = [rng.choice([1, 1, rng.randrange(40)]) for _ in range(90)]
    group_events = {
        (group_id, rng.choice([7, rng.randrange(60)])): _random_details(rng)
        for group_id in group_ids
    }
    events = {
        event_id: details
        for (_, event_id), details in group_events.items()
        if rng.random() < 0.8
    }
    events.update({rng.randrange(70): _random_details(rng) for _ in range(12)})
    city_groups = {(rng.randrange(40), rng.choice(CITIES)) for _ in range(70)}
    cities = {(rng.choice(COUNTRIES), rng.choice(CITIES)) for _ in range(12)}
    return {
        "feed_lines": _generate_feed_rows(rng),
        "rsvp_log": _generate_log_rows(rng),
        "rsvp_archive": _with_duplicates(rng, _generate_archive_rows(rng)),
        "api_requests": _with_duplicates(rng, _generate_request_rows(rng)),
        "stored_events": [
            {"event_id": event_id, **details} for event_id, details in events.items()
        ],
        "stored_group_events": [
            {"group_id": group_id, "event_id": event_id, **details}
            for (group_id, event_id), details in group_events.items()
        ],
        "stored_city_groups": [
            {
                "group_id": group_id,
                "group_city": city,
                "group_name": _choice_or_none(rng, NAMES + GARBLED_NAMES),
            }
            for group_id, city in sorted(city_groups)
        ],
        "stored_cities": _with_duplicates(
            rng,
            [
                {"group_country": code, "group_city": city}
                for code, city in sorted(cities)
            ],
        ),
        "place_names": [
            {"place_code": code, "place_name": f"Land of {code}"}
            for code in ("us", "us-NV", "us-", "")
        ],
    }


def _choice_or_none(rng: random.Random, choices):
    return None if rng.random() < 0.08 else rng.choice(choices)


def _random_boundary_time(rng: random.Random) -> int:
    offset_ms = rng.randrange(-6, 7) * 30 * MINUTE_MS
    return rng.choice(BOUNDARY_HOURS) + offset_ms + rng.choice([-1, 0, 0, 1, 59_999])


def _random_details(rng: random.Random) -> dict:
    overlapping_topics = rng.sample(TOPICS[:7], rng.choice([5, 6, 7]))
    random_topics = [
        _choice_or_none(rng, TOPICS) for _ in range(rng.choice([0, 1, 2, 3, 4, 20]))
    ]
    return {
        "event_name": _choice_or_none(rng, ["Hike"] * 25 + NAMES),
        "time": _choice_or_none(
            rng, [to_ms("2024-01-16 05:00")] * 8 + [to_ms("2024-01-16 05:00") - 1, -5]
        ),
        "group_name": _choice_or_none(rng, NAMES),
        "group_country": _choice_or_none(rng, COUNTRIES),
        "group_city": _choice_or_none(rng, CITIES),
        "group_topics": _choice_or_none(rng, [overlapping_topics, random_topics]),
    }


def _random_fields(rng: random.Random, default_mtime_ms: int) -> dict:
    group_id = rng.choice([1, rng.randrange(80), rng.randrange(80)])
    event_ids = (
        EVENT_IDS
        if group_id < 20
        else [str((group_id + rng.choice([0] * 9 + [1])) // 2)]
    )
    return {
        "mtime": _choice_or_none(
            rng, [default_mtime_ms] * 12 + [rng.choice(EDGE_CASE_TIMES)]
        ),
        "event_id": _choice_or_none(rng, event_ids),
        "group_id": _choice_or_none(rng, [group_id]),
        "group_state": _choice_or_none(rng, STATES),
        **_random_details(rng),
    }


def _random_document(rng: random.Random) -> str:
    fields = _random_fields(rng, _random_boundary_time(rng))
    type_mismatches = [
        {"mtime": "soon"},
        {"event_id": 7},
        {"group_id": "1"},
        {"time": [1]},
    ]
    type_mismatches += [
        {"group_country": ["us"], "event_id": 1.5},
        {"group_topics": [True, "Go"]},
    ]
    return document(**{**fields, **rng.choice([{}] * 30 + type_mismatches)})


def _generate_feed_rows(rng: random.Random) -> list[dict]:
    edge_case_lines = [
        None,
        "",
        " ",
        "not json",
        '{"notice":"slow down"}',
        "\x7f\x1f\\u00E9",
    ]
    return [
        {
            "line_id": 3 * i - 40,
            "received_at": to_datetime(_random_boundary_time(rng)),
            "line": (
                rng.choice(edge_case_lines)
                if rng.random() < 0.2
                else _random_document(rng)
            ),
        }
        for i in range(120)
    ]


def _generate_log_rows(rng: random.Random) -> list[dict]:
    rows, last_offsets = [], {}
    for _ in range(600):
        partition = rng.choice([0, 0, 1, 5])
        last_offsets[partition] = last_offsets.get(partition, -9) + rng.choice(
            [1] * 12 + [2, 40_000]
        )
        text = _random_document(rng)
        duplicate = rng.choice(rows)["value"] if rows else b"{}"
        values = [wrapped(text)] * 14 + [
            text.encode(),
            duplicate,
            rng.choice(MALFORMED_MESSAGES),
            b"{}",
        ]
        rows.append(
            {
                "offset": last_offsets[partition],
                "partition": partition,
                "timestamp": to_datetime(
                    _random_boundary_time(rng), rng.choice([0, 0, 600])
                ),
                "value": rng.choice(values),
            }
        )
    return rows


def _generate_archive_rows(rng: random.Random) -> list[dict]:
    rows = []
    for msg_id in rng.sample(range(-100, 5000), 900):
        day_ms = to_ms("2023-12-08") + rng.randrange(35) * DAY_MS
        spike_ms = to_ms("2023-12-25 09:00")
        mtime_ms = rng.choice(
            [day_ms, day_ms, day_ms - 1, day_ms + rng.randrange(DAY_MS), spike_ms]
        )
        arrived_at = to_datetime(mtime_ms, rng.choice([0, 0, 600]))
        rows.append(
            {
                "msg_id": msg_id,
                "arrived_at": arrived_at,
                **record(**_random_fields(rng, mtime_ms)),
            }
        )
    return rows


def _generate_request_rows(rng: random.Random) -> list[dict]:
    ids = [*EVENT_IDS, *map(str, range(1, 70, 9))]
    arguments_by_route = {
        "report": ["1", "2", "3", "3", "4", " 1", "01", ""],
        "q1": [None],
        "q2": [*COUNTRIES, "zz"],
        "q3": ids,
        "q4": [*CITIES, "Atlantis"],
        "q5": ids,
    }
    rows = []
    for request_id in range(500):
        route = rng.choice(list(arguments_by_route))
        requested_ms = _random_boundary_time(rng) + rng.choice(
            [0] * 8 + [-2 * DAY_MS, DAY_MS]
        )
        rows.append(
            {
                "request_id": request_id,
                "requested_at": to_datetime(requested_ms),
                "route": route,
                "argument": _choice_or_none(rng, arguments_by_route[route]),
            }
        )
    return rows


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 12
