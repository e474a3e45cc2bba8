"""A chat template and a deterministic parser for its output.

    conversation = { turn }
    turn         = turn_start, role, newline, text, turn_end, newline

Neither field may contain a special token, and roles may not contain newlines. In both fields, the parser decodes
numeric character references such as `&#60;`, but only for `&`, newline and the first character of each special token.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A turn and the code point offsets of its text in the formatted conversation."""

    turn: Turn
    start: int
    end: int


class MalformedChatError(ValueError):
    """Raised when text is not a valid sequence of turns."""


class ChatTemplate:
    """Delimits turns with two special tokens (ChatML by default). Tokens in `reserved` never appear in the output."""

    def __init__(
        self,
        turn_start: str = "<|im_start|>",
        turn_end: str = "<|im_end|>",
        reserved: Sequence[str] = ("<|endoftext|>",),
    ):
        special_tokens = [turn_start, turn_end, *reserved]
        if any(
            not token or token[0] in "&#;0123456789" or "\n" in token
            for token in special_tokens
        ):
            raise ValueError(
                "A control string must be one line and must not begin with a character of a reference"
            )
        self.turn_start = turn_start
        self.turn_end = turn_end
        self._control = re.compile("|".join(map(re.escape, special_tokens)))
        code_points = "|".join(
            str(ord(char))
            for char in sorted({"&", "\n", *(token[0] for token in special_tokens)})
        )
        self._reference = re.compile(f"&#({code_points});")
        # Patterns that can break a field's round trip, in the order they must be escaped.
        escape_patterns = [
            f"(?={self._reference.pattern}).",
            f"(?={self._control.pattern}).",
        ]
        self._in_text = [re.compile(pattern) for pattern in escape_patterns]
        self._in_role = [
            re.compile(escape_patterns[0]),
            re.compile(f"{escape_patterns[1]}|\n"),
        ]

    def render(self, turn: Turn) -> tuple[str, int]:
        """Return text that parses back to exactly this turn, and the number of escape passes applied.

        The turn is first rendered unescaped. Each failed round trip escapes one more kind of conflict, so a turn
        without conflicts is left unchanged.
        """
        candidate = turn
        for escape_passes in range(len(self._in_text) + 1):
            if escape_passes:
                role_re = self._in_role[escape_passes - 1]
                text_re = self._in_text[escape_passes - 1]
                candidate = Turn(
                    role_re.sub(_to_char_reference, candidate.role),
                    text_re.sub(_to_char_reference, candidate.text),
                )
            rendered = (
                f"{self.turn_start}{candidate.role}\n{candidate.text}{self.turn_end}\n"
            )
            if self._reads_as(rendered, turn):
                return rendered, escape_passes
        raise MalformedChatError(
            f"The control strings are ambiguous around {turn.text[:80]!r}"
        )

    def parse(self, formatted: str) -> list[ParsedTurn]:
        """Parse a formatted conversation into unescaped turns in a single left-to-right pass."""
        turns, pos = [], 0
        while pos < len(formatted):
            role_start = pos + len(self.turn_start)
            end_match = (
                self._control.search(formatted, role_start)
                if formatted.startswith(self.turn_start, pos)
                else None
            )
            end = end_match.start() if end_match else pos
            start = formatted.find("\n", role_start, end) + 1
            if not start or not formatted.startswith(f"{self.turn_end}\n", end):
                raise MalformedChatError(f"No complete turn begins at position {pos}")
            turn = Turn(
                self.unescape(formatted[role_start : start - 1]),
                self.unescape(formatted[start:end]),
            )
            turns.append(ParsedTurn(turn, start, end))
            pos = end + len(self.turn_end) + 1
        return turns

    def unescape(self, field: str) -> str:
        """Decode the character references in a rendered role or text to restore its original value."""
        return self._reference.sub(lambda match: chr(int(match[1])), field)

    def _reads_as(self, rendered: str, turn: Turn) -> bool:
        try:
            return [parsed.turn for parsed in self.parse(rendered)] == [turn]
        except MalformedChatError:
            return False


def _to_char_reference(match: re.Match) -> str:
    return f"&#{ord(match[0])};"
