"""A chat template whose output can be parsed back losslessly.

Every special token contains ``<`` or ``[``. In roles and texts, those two characters and ``&`` are
escaped as entities, so message content cannot inject a turn delimiter.
"""

import re
from collections.abc import Mapping, Sequence

_BOS_TOKEN = "<s>"
_ROLE_DELIMITERS = {
    "system": ("<<SYS>> ", " <</SYS>>"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("[ANSWER] ", "</s>"),
}
_ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}

_ROLE_BY_OPENING_TAG = {
    opening: role for role, (opening, _) in _ROLE_DELIMITERS.items()
}
_OPENINGS, _CLOSINGS = (
    "|".join(map(re.escape, tags)) for tags in zip(*_ROLE_DELIMITERS.values())
)
_TURN_PATTERN = re.compile(
    rf"(?:({_OPENINGS})|\[ROLE\] ([^<\[]*) \[TEXT\] )([^<\[]*)(?:{_CLOSINGS}| \[/TEXT\])"
)


def escape(text: str) -> str:
    for character, entity in _ENTITIES.items():
        text = text.replace(character, entity)
    return text


def unescape(text: str) -> str:
    for character, entity in reversed(_ENTITIES.items()):
        text = text.replace(entity, character)
    return text


def render(messages: Sequence[Mapping[str, str]]) -> str:
    """Render messages with ``role`` and ``content`` keys as a single string."""
    parts = [_BOS_TOKEN]
    for message in messages:
        role = message["role"]
        opening, closing = _ROLE_DELIMITERS.get(role) or (
            f"[ROLE] {escape(role)} [TEXT] ",
            " [/TEXT]",
        )
        parts += [opening, escape(message["content"]), closing]
    return "".join(parts)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse the output of ``render``, or consecutive turns from it, into (role, text) pairs."""
    turns = []
    position = len(_BOS_TOKEN) if formatted.startswith(_BOS_TOKEN) else 0
    while position < len(formatted):
        match = _TURN_PATTERN.match(formatted, position)
        if match is None:
            raise ValueError(f"no turn starts at character {position}")
        opening, custom_role, text = match.groups()
        role = _ROLE_BY_OPENING_TAG[opening] if opening else unescape(custom_role)
        turns.append((role, unescape(text)))
        position = match.end()
    return turns
