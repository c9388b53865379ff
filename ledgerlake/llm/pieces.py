"""Cutting texts into pieces that tokenizers encode independently, and remembering their ids."""

from __future__ import annotations

import re
from collections.abc import Iterable

# A space that doesn't stand alone between two visible characters.
_UNEVEN = re.compile(r"\s | \s")
_LONE_SPACE = re.compile(r"(?<=\S)(?= \S)")
# Signs that are one word by themselves where they follow a word.
TAIL = ".,;:!?#%&*$|"


class Memo(dict):
    """Results by key in one worker process; it starts afresh when it is full.

    Long keys are not kept, so a memo's memory has a bound whatever the texts hold.
    """

    def __init__(self, entries: int = 600_000, longest: int = 48):
        super().__init__()
        self.entries, self.longest = entries, longest

    def make_room(self) -> None:
        if len(self) >= self.entries:
            self.clear()

    def forget_long(self, keys: Iterable) -> None:
        for key in keys:
            if len(key) > self.longest:
                del self[key]

    def keep(self, key, value):
        if len(key) <= self.longest:
            self.make_room()
            self[key] = value
        return value


def pieces(text: str) -> list[str]:
    """Cut a text before every space that stands alone between two visible characters.

    No word of a tokenizer's split pattern spans such a cut, so the ids of the pieces, put one
    after the other, are the ids of the text.
    """
    if _UNEVEN.search(text):
        return _LONE_SPACE.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + p for p in rest]]
