"""Chat template that escapes control tokens, so content cannot inject a turn or end one early."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

# Control strings from common chat templates, which a tokenizer may read as special tokens.
COMMON_CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|",
)


@dataclass(frozen=True)
class Template:
    """Formats a turn as ``begin + role + body + text + end``.

    In roles and text, the markers and ``reserved`` strings are escaped by inserting a backslash
    after their first character. Existing backslashes are doubled.
    """

    begin: str = "<|start|>"
    body: str = "<|message|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = COMMON_CONTROL_TOKENS

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "a control string has two or more characters and no backslash"
            )

    @property
    def markers(self) -> tuple[str, ...]:
        return self.begin, self.body, self.end

    @property
    def controls(self) -> tuple[str, ...]:
        return *self.markers, *self.reserved

    @cached_property
    def _unsafe(self) -> re.Pattern:
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        return re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        return self._unsafe.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def header(self, role: str) -> str:
        """Return the role header that precedes a turn's text."""
        return f"{self.begin}{self.escape(role)}{self.body}"

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted turns into unescaped ``(role, text)`` pairs."""
        turn_pattern = "(.*?)".join(map(re.escape, self.markers))
        matches = re.findall(turn_pattern, formatted, re.DOTALL)
        return [(self.unescape(role), self.unescape(text)) for role, text in matches]
