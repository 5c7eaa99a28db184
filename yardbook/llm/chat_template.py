r"""Chat template rendering and parsing, with a round-trip check to decide what needs escaping.

::

    dialogue = "<s>" turn*
    turn     = "<<SYS>>\n" content "\n<</SYS>>"
             | "[INST] " content " [/INST]"
             | "[REPLY] " content "</s>"
             | "[ROLE] " content " [TEXT] " content " [/ROLE]"

Content cannot contain control strings. Within content, ``&lt;``, ``&#91;`` and ``&amp;`` are the
escape sequences for ``<``, ``[`` and ``&``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

BOS_TOKEN = "<s>"
ASSISTANT = "assistant"

# Opening and closing delimiters for each built-in role.
ROLE_DELIMITERS = {
    "system": ("<<SYS>>\n", "\n<</SYS>>"),
    "user": ("[INST] ", " [/INST]"),
    ASSISTANT: ("[REPLY] ", "</s>"),
}
# Opening delimiter, role/text separator and closing delimiter for any other role.
CUSTOM_ROLE_DELIMITERS = ("[ROLE] ", " [TEXT] ", " [/ROLE]")

CONTROL_STRINGS = (
    BOS_TOKEN,
    *(
        delim.strip()
        for delims in (*ROLE_DELIMITERS.values(), CUSTOM_ROLE_DELIMITERS)
        for delim in delims
    ),
)

_CHAR_TO_ENTITY = {"<": "&lt;", "[": "&#91;", "&": "&amp;"}
_ENTITY_TO_CHAR = {entity: char for char, entity in _CHAR_TO_ENTITY.items()}
_CONTROL_PATTERN = re.compile("|".join(map(re.escape, CONTROL_STRINGS)))
_ENTITY_PATTERN = re.compile("|".join(_ENTITY_TO_CHAR))
# Characters to escape at each level: none, the first character of each control string, and the
# first character of each control string or entity.
_ESCAPE_LEVELS = (
    None,
    re.compile(f"(?={_CONTROL_PATTERN.pattern})."),
    re.compile(f"(?={_CONTROL_PATTERN.pattern}|{_ENTITY_PATTERN.pattern})."),
)


class Turn(NamedTuple):
    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A parsed turn and the offsets of its escaped text in the dialogue."""

    turn: Turn
    start: int
    end: int


class TemplateError(ValueError):
    """Raised when text does not match the chat template grammar."""


def unescape(content: str) -> str:
    return _ENTITY_PATTERN.sub(lambda match: _ENTITY_TO_CHAR[match[0]], content)


def _find_content_end(dialogue: str, start: int, closing: str) -> int:
    """Return the content's end offset. The next control string must belong to ``closing``."""
    match = _CONTROL_PATTERN.search(dialogue, start)
    end = match.start() - closing.index(closing.strip()) if match else -1
    if end < start or not dialogue.startswith(closing, end):
        raise TemplateError(f"expected {closing!r} after position {start}")
    return end


def _parse_turn_header(dialogue: str, offset: int) -> tuple[str, int, str]:
    """Return the role, text start offset and closing delimiter of the turn at ``offset``."""
    for role, (opening, closing) in ROLE_DELIMITERS.items():
        if dialogue.startswith(opening, offset):
            return role, offset + len(opening), closing
    opening, separator, closing = CUSTOM_ROLE_DELIMITERS
    if not dialogue.startswith(opening, offset):
        raise TemplateError(f"expected a turn at position {offset}")
    end = _find_content_end(dialogue, offset + len(opening), separator)
    return (
        unescape(dialogue[offset + len(opening) : end]),
        end + len(separator),
        closing,
    )


def parse(dialogue: str) -> list[ParsedTurn]:
    """Parse a dialogue from left to right, without backtracking."""
    if not dialogue.startswith(BOS_TOKEN):
        raise TemplateError(f"expected {BOS_TOKEN!r} at the start")
    turns, offset = [], len(BOS_TOKEN)
    while offset < len(dialogue):
        role, start, closing = _parse_turn_header(dialogue, offset)
        end = _find_content_end(dialogue, start, closing)
        turns.append(ParsedTurn(Turn(role, unescape(dialogue[start:end])), start, end))
        offset = end + len(closing)
    return turns


def _render_turn(turn: Turn, escape_level: int) -> str:
    pattern = _ESCAPE_LEVELS[escape_level]
    role, text = (
        (pattern.sub(lambda match: _CHAR_TO_ENTITY[match[0]], s) for s in turn)
        if pattern
        else turn
    )
    if turn.role in ROLE_DELIMITERS:
        return text.join(ROLE_DELIMITERS[turn.role])
    opening, separator, closing = CUSTOM_ROLE_DELIMITERS
    return f"{opening}{role}{separator}{text}{closing}"


def _parse_if_round_trips(
    dialogue: str, turns: Sequence[Turn]
) -> list[ParsedTurn] | None:
    """Return the parsed turns of ``dialogue`` if they equal ``turns``, otherwise ``None``."""
    try:
        parsed = parse(dialogue)
    except TemplateError:
        return None
    return (
        parsed if [parsed_turn.turn for parsed_turn in parsed] == list(turns) else None
    )


def render(turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn]]:
    """Render a dialogue that round-trips to ``turns`` and return it with its parsed turns.

    Text is first inserted verbatim. Until the round trip succeeds, the escape level is raised for
    each turn that fails on its own, so text without conflicts is never changed.
    """
    levels = [0] * len(turns)
    for _ in _ESCAPE_LEVELS:
        rendered = [_render_turn(turn, level) for turn, level in zip(turns, levels)]
        dialogue = BOS_TOKEN + "".join(rendered)
        if (parsed := _parse_if_round_trips(dialogue, turns)) is not None:
            return dialogue, parsed
        conflicts = (
            not _parse_if_round_trips(BOS_TOKEN + text, [turn])
            for text, turn in zip(rendered, turns)
        )
        levels = [
            level + has_conflict for level, has_conflict in zip(levels, conflicts)
        ]
    raise TemplateError("no escaping makes the dialogue parse back to its turns")
