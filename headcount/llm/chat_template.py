"""Declarative chat templates: role markers, allowed role order and control strings."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

ROLE_PLACEHOLDER = "{role}"

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class RoleMarkers:
    """The prefix and suffix around a role's text, and which parts count towards the training loss."""

    prefix: str
    suffix: str
    loss_on_text: bool = False
    loss_on_suffix: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A conversation format and the finite-state machine that validates its turn order.

    ``transitions[state][role]`` is the next state; a role that isn't listed there is out of order.
    Roles without markers fall back to ``other``, whose prefix contains ``ROLE_PLACEHOLDER``. Texts
    and role names are escaped by doubling backslashes and inserting a backslash after the first
    character of every control string.
    """

    roles: Mapping[str, RoleMarkers]
    other: RoleMarkers
    controls: tuple[str, ...]
    transitions: Mapping[str, Mapping[str, str]]
    start: str
    accepting: tuple[str, ...]

    def __post_init__(self):
        targets = {
            target for edges in self.transitions.values() for target in edges.values()
        }
        if unknown := {self.start, *self.accepting, *targets} - self.transitions.keys():
            raise ValueError(
                f"these states have no entry in transitions: {sorted(unknown)}"
            )
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters and can't hold a backslash"
            )
        if self.other.prefix.count(ROLE_PLACEHOLDER) != 1:
            raise ValueError(
                f"the prefix for other roles must hold {ROLE_PLACEHOLDER} once"
            )
        markers = [self.other.suffix, *self.other.prefix.split(ROLE_PLACEHOLDER)]
        markers += [
            text for role in self.roles.values() for text in (role.prefix, role.suffix)
        ]
        if not all(
            any(control in marker for control in self.controls) for marker in markers
        ):
            raise ValueError(
                "every marker must hold a control string, or a text could forge it"
            )

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in ``text``. Reversed by ``unescape``."""
        lookarounds = (
            f"(?<={_escape_regex(control[0])})(?={_escape_regex(control[1:])})"
            for control in self.controls
        )
        first_chars = _escape_regex("".join({control[0] for control in self.controls}))
        pattern = rf"[\\{first_chars}](?:(?<=\\)|{'|'.join(lookarounds)})"
        return F.regexp_replace(text, pattern, r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and unescaped text of each turn in a formatted conversation."""
        position = 0
        while position < len(formatted):
            if not (prefix_match := self._prefixes.match(formatted, position)):
                raise ValueError(f"no turn starts at character {position}")
            if prefix_match["name"] is None:
                role = next(
                    name
                    for name, markers in self.roles.items()
                    if markers.prefix == prefix_match[0]
                )
            else:
                role = self.unescape(prefix_match["name"])
            suffix = self.roles.get(role, self.other).suffix
            end = formatted.index(suffix, prefix_match.end())
            yield role, self.unescape(formatted[prefix_match.end() : end])
            position = end + len(suffix)

    @cached_property
    def _prefixes(self) -> re.Pattern:
        known_prefixes = sorted(
            (role.prefix for role in self.roles.values()), key=len, reverse=True
        )
        fallback_pattern = "(?P<name>.*?)".join(
            map(re.escape, self.other.prefix.split(ROLE_PLACEHOLDER))
        )
        return re.compile(
            "|".join([*map(re.escape, known_prefixes), fallback_pattern]), re.DOTALL
        )


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)


# An optional system turn, followed by alternating user and assistant turns.
INSTRUCT = ChatTemplate(
    roles={
        "system": RoleMarkers("<<SYS>>\n", "\n<</SYS>>\n"),
        "user": RoleMarkers("[INST] ", " [/INST]\n"),
        "assistant": RoleMarkers("<s>", "</s>\n", loss_on_text=True),
    },
    other=RoleMarkers(f"[ROLE]{ROLE_PLACEHOLDER}[/ROLE]", "</s>\n"),
    controls=(
        "<<SYS>>",
        "<</SYS>>",
        "[INST]",
        "[/INST]",
        "<s>",
        "</s>",
        "[ROLE]",
        "[/ROLE]",
    ),
    transitions={
        "new": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    start="new",
    accepting=("answered",),
)
