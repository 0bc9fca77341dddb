"""Tests for chat formatting: turn order, loss masks and exact round trips, on synthetic turns."""

import hashlib
import itertools
import random
from dataclasses import replace

import pytest

from headcount.llm import chat, chat_audit
from headcount.llm.chat_template import INSTRUCT, RoleMarkers
from tests.builders import to_multiset, collect_multiset
from tests.llm.corpus import make_df

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def turns(spark, rows):
    return make_df(spark, rows, "conv_id long, turn long, role string, text string")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_loss_mask_follows_template(spark):
    rows = [
        (1, 7, "assistant", "Hi\\</s>"),
        (1, 2, "user", "[INST]?"),
        (1, -1, "system", None),
    ]
    assistant_markers = replace(INSTRUCT.roles["assistant"], loss_on_suffix=True)
    template = replace(
        INSTRUCT, roles={**INSTRUCT.roles, "assistant": assistant_markers}
    )
    segments_df = chat.format_conversations(turns(spark, rows), template)
    assert [
        (row.text, row.loss)
        for row in segments_df.orderBy("position", "part").collect()
    ] == [
        *[("<<SYS>>\n", False), ("", False), ("\n<</SYS>>\n", False)],
        *[("[INST] ", False), ("[\\INST]?", False), (" [/INST]\n", False)],
        *[("<s>", False), ("Hi\\\\<\\/s>", True), ("</s>\n", True)],
    ]


@pytest.mark.parametrize("large", [False, True])
def test_role_order_validation_matches_sequential_state_machine(
    spark, request, monkeypatch, large
):
    if large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(chat, "_TURNS_PER_STRETCH", 3)
    sequences = [
        "".join(seq) for n in range(1, 5) for seq in itertools.product(ROLES, repeat=n)
    ]
    sequences += ["ua" * 300, "s" + "ua" * 200 + "a" + "ua" * 50]
    expected = []
    for conv_id, sequence in enumerate(sequences):
        states = [INSTRUCT.start]
        for role_code in sequence:
            states.append(
                INSTRUCT.transitions.get(states[-1], {}).get(ROLES[role_code])
            )
        status = {None: "out_of_order", "answered": "complete"}.get(
            states[-1], "unfinished"
        )
        expected += [
            (conv_id, n, bool(state), status) for n, state in enumerate(states[1:], 1)
        ]
    rows = [
        (key, n, ROLES[r], "")
        for key, seq in enumerate(sequences)
        for n, r in enumerate(seq)
    ]
    texts_df = chat.format_conversations(turns(spark, rows[::-1]), INSTRUCT).filter(
        "part = 1"
    )
    assert collect_multiset(
        texts_df.select("conv_id", "position", "in_order", "status")
    ) == to_multiset(*expected)


def test_formatting_round_trips_arbitrary_text_and_roles(spark):
    rng = random.Random(1)
    fragments = [*INSTRUCT.controls, *"\\\\<<[[/s> \n$😀", "INST]", "{role}", "\\0"]

    def make_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    roles = [*ROLES.values(), "assistant", None, "[/ROLE]", "\\"]
    rows = [
        (
            rng.randrange(60),
            rng.choice([None, 1, 2, 2, 5]),
            rng.choice(roles),
            make_fuzz_text() or None,
        )
        for _ in range(900)
    ]
    rows += [*rows[:40], (99, 0, "assistant", "</s>\\ " * 200_000)]
    segments_df = chat.format_conversations(
        turns(spark, [*rows, (None, 0, "user", "x")]), INSTRUCT
    )
    sorted_segments = sorted(
        segments_df.collect(), key=lambda row: (row.conv_id, row.position, row.part)
    )

    expected = []
    for conv_id, conv_segments in itertools.groupby(
        sorted_segments, lambda row: row.conv_id
    ):
        formatted = "".join(row.text for row in conv_segments)
        sort_keys = [
            (n is None, n or 0, r or "", t or "")
            for key, n, r, t in rows
            if key == conv_id
        ]
        expected_turns = [row[2:] for row in sorted(sort_keys)]
        assert list(INSTRUCT.parse(formatted)) == expected_turns
        loss_text = "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        conv_digest = sha256(
            "".join(f"{role}\n{text}\n" for role, text in expected_turns)
        )
        expected.append(
            (
                conv_id,
                len(expected_turns),
                conv_digest,
                len(loss_text),
                sha256(loss_text),
                len(formatted),
            )
        )
    digests_df = chat_audit.digest_conversations(segments_df, INSTRUCT)
    assert collect_multiset(digests_df.drop("status")) == to_multiset(*expected)


def test_empty_input_returns_no_segments(spark):
    segments_df = chat.format_conversations(turns(spark, []), INSTRUCT)
    assert chat_audit.digest_conversations(segments_df, INSTRUCT).collect() == []


@pytest.mark.parametrize(
    "change",
    [
        {"start": "nowhere"},
        {"controls": (*INSTRUCT.controls, "#")},
        {"roles": {"user": RoleMarkers("User: ", "</s>")}},
        {"other": RoleMarkers("<s>", "</s>")},
    ],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT, **change)
