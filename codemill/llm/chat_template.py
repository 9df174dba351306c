"""Chat template that renders each turn as ``<turn>ROLE<text>TEXT</turn>`` followed by a line feed.

Roles and texts are escaped so they cannot inject a turn or a tokenizer's special token. A backslash is inserted
after the first character of each control string, and existing backslashes are doubled to keep escaping reversible.
"""

import re

BEGIN, BODY, END = "<turn>", "<text>", "</turn>"
CONTROL_STRINGS = (BEGIN, BODY, END, "<|")
TURN_SUFFIX = END + "\n"

_NEEDS_ESCAPE = re.compile(rf"\\|(?={'|'.join(map(re.escape, CONTROL_STRINGS))})<")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    return _NEEDS_ESCAPE.sub(r"\g<0>\\", text) if "<" in text or "\\" in text else text


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def turn_prefix(role: str) -> str:
    """Return the role header that precedes a turn's text."""
    return BEGIN + escape(role) + BODY


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted turns back into their original ``(role, text)`` pairs."""
    turns = (
        turn.removeprefix(BEGIN).partition(BODY)
        for turn in formatted.split(TURN_SUFFIX)[:-1]
    )
    return [(unescape(role), unescape(text)) for role, _, text in turns]
